"""Licence notices that the scan looks for: short public standard wordings.

A licence has one wording or a list of them. ``TELLING`` are words that are
often the only difference between two licences of a family, besides the version.
"""

from itertools import product

TELLING = ("affero lesser library nc nd sa noncommercial commercial sharealike share noderivatives noderivs derivatives "
           "derivative")
_CC_PARTS = {"BY": ["Attribution"], "NC": ["NonCommercial", "Non-Commercial"], "SA": ["ShareAlike", "Share Alike"],
             "ND": ["NoDerivatives", "NoDerivs", "No Derivatives", "No Derivative Works"]}
_CC = [(kind, version) for kind in ("BY", "BY-SA", "BY-NC", "BY-ND", "BY-NC-SA", "BY-NC-ND")
       for version in ("1.0", "2.0", "2.5", "3.0", "4.0")]
_GNU = {"GPL-1.0": ("", "1"), "GPL-2.0": ("", "2"), "GPL-3.0": ("", "3"), "LGPL-2.0": ("Library ", "2"),
        "LGPL-2.1": ("Lesser ", "2.1"), "LGPL-3.0": ("Lesser ", "3"), "AGPL-3.0": ("Affero ", "3")}
_GNU_TERMS = "is free software: you can redistribute it and/or modify it under the terms of the GNU {}General Public License "
_BSD = (
    "Redistribution and use in source and binary forms, with or without modification, are permitted provided that "
    "the following conditions are met: Redistributions of source code must retain the above copyright notice, "
    "this list of conditions and the following disclaimer. Redistributions in binary form must reproduce the "
    "above copyright notice, this list of conditions and the following disclaimer in the documentation and/or other "
    "materials provided with the distribution.")
_BSD_ADVERTISING = (
    " All advertising materials mentioning features or use of this software must display the following "
    "acknowledgement: This product includes software developed by the")
_BSD_NAMES = [
    f" {names} be used to endorse or promote products derived from this software without specific prior written permission."
    for names in ("Neither the name of the copyright holder nor the names of its contributors may",
                  "The name of the author may not")]

NOTICES = {
    "MIT (notice)": "Released under the MIT License.",
    "Apache-2.0 (notice)": "Licensed under the Apache License, Version 2.0.",
    "BSD-2-Clause (notice)": "Released under the BSD 2-Clause License.",
    "BSD-3-Clause (notice)": "Released under the BSD 3-Clause License.",
    "CC0-1.0 (notice)": "Licensed under CC0 1.0.",
    **{f"{name} (notice)": [f"This work is licensed under the GNU {kind}General Public License, version {version}.",
                            f"licensed under the GNU {kind}General Public License v{version}"]
       for name, (kind, version) in _GNU.items()},
    **{f"CC-{kind}-{version} (notice)": f"Licensed under CC {kind} {version}." for kind, version in _CC},
    "MIT": (
        "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated "
        "documentation files (the \"Software\"), to deal in the Software without restriction, including without "
        "limitation the rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell copies of the "
        "Software, and to permit persons to whom the Software is furnished to do so, subject to the following "
        "conditions: The above copyright notice and this permission notice shall be included in all copies or "
        "substantial portions of the Software."),
    "ISC": (
        "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby "
        "granted, provided that the above copyright notice and this permission notice appear in all copies."),
    "BSD-2-Clause": _BSD,
    "BSD-3-Clause": [_BSD + names for names in _BSD_NAMES],
    "BSD-4-Clause": [_BSD + _BSD_ADVERTISING + names for names in _BSD_NAMES],
    "Apache-2.0": (
        "Licensed under the Apache License, Version 2.0 (the \"License\"); you may not use this file except in "
        "compliance with the License. You may obtain a copy of the License at http://www.apache.org/licenses/LICENSE-2.0 "
        "Unless required by applicable law or agreed to in writing, software distributed under the License is "
        "distributed on an \"AS IS\" BASIS, WITHOUT WARRANTIES OR CONDITIONS OF ANY KIND, either express or implied."),
    **{name: _GNU_TERMS.format(kind) + "as published by the Free Software Foundation, either version "
       f"{version} of the License, or (at your option) any later version." for name, (kind, version) in _GNU.items()},
    **{f"{name} (only)": [
        _GNU_TERMS.format(kind) + f"version {version} as published by the Free Software Foundation",
        _GNU_TERMS.format(kind) + f"as published by the Free Software Foundation, version {version}"]
       for name, (kind, version) in _GNU.items()},
    **{f"GFDL-{version}": (
        "Permission is granted to copy, distribute and/or modify this document under the terms of the GNU Free "
        f"Documentation License, Version {version} or any later version published by the Free Software Foundation")
       for version in ("1.1", "1.2", "1.3")},
    **{f"CC-{kind}-{version}": [f"licensed under Creative Commons {' '.join(parts)} {version}"
                                for parts in product(*[_CC_PARTS[part] for part in kind.split("-")])]
       for kind, version in _CC},
    "CC0-1.0": [
        "has waived all copyright and related or neighboring rights to",
        "The laws of most jurisdictions throughout the world automatically confer exclusive Copyright and Related Rights "
        "(defined below) upon the creator and subsequent owner(s)"],
    "Unlicense": (
        "This is free and unencumbered software released into the public domain. Anyone is free to copy, modify, "
        "publish, use, compile, sell, or distribute this software, either in source code form or as a compiled binary, "
        "for any purpose, commercial or non-commercial, and by any means."),
    "0BSD": (
        "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby "
        "granted. THE SOFTWARE IS PROVIDED \"AS IS\" AND THE AUTHOR DISCLAIMS ALL WARRANTIES WITH REGARD TO THIS SOFTWARE"),
    "Zlib": (
        "Permission is granted to anyone to use this software for any purpose, including commercial applications, and to "
        "alter it and redistribute it freely, subject to the following restrictions"),
    "BSL-1.0": [
        "Distributed under the Boost Software License, Version 1.0.",
        "Permission is hereby granted, free of charge, to any person or organization obtaining a copy of the software and "
        "accompanying documentation covered by this license (the \"Software\") to use, reproduce, display, distribute, "
        "execute, and transmit the Software, and to prepare derivative works of the Software"],
    "EPL-1.0": (
        "This program and the accompanying materials are made available under the terms of the Eclipse Public License "
        "v1.0 which accompanies this distribution"),
    "EPL-2.0": (
        "This program and the accompanying materials are made available under the terms of the Eclipse Public License 2.0"),
    "WTFPL": (
        "Everyone is permitted to copy and distribute verbatim or modified copies of this license document, and changing "
        "it is allowed as long as the name is changed."),
    "MPL-1.1": (
        "The contents of this file are subject to the Mozilla Public License Version 1.1 (the \"License\"); you may not "
        "use this file except in compliance with the License."),
    "MPL-2.0": (
        "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0. If a copy of the MPL was "
        "not distributed with this file, You can obtain one at http://mozilla.org/MPL/2.0/."),
}
