"""Find licence texts in documents, also reworded or damaged ones.

The templates' winnowed 3-word fingerprints form an inverted index. Documents that
share a fingerprint with a template are its candidates. There the template is
aligned to the document word by word, within a band around the place that the
fingerprint suggests. An alignment that matches enough of the template is a hit,
reported with its coverage and its place. Licences of a family may differ in a
single word, such as the version or "Affero". So a hit must have all such words of its
template, and no others.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tastemap.llm.decontamination import Fingerprints
from tastemap.llm.license_texts import NOTICES, TELLING
from tastemap.llm.words import Words, lists_of, map_texts

SHARED = 4  # words in a row that make a candidate
GRAM = 3
COVERAGE = 0.9
BEST = np.int64(2 ** 32)  # an alignment's state is matches * BEST + its first word


def align(template: np.ndarray, text: np.ndarray, shift: int, band: int) -> tuple[int, int, int]:
    """Matched words, and the first and the last of them in the text, of the best alignment.

    Word i of the template may match words i + shift - band to i + shift + band.
    Words may be missing or added on either side. Of equally good
    alignments the one that begins last and ends first counts.
    """
    offsets = np.arange(-band, band + 1) + shift
    state, best = np.zeros(2 * band + 1, dtype=np.int64), (0, 0, 0)
    for i, word in enumerate(template):
        at = i + offsets
        same = (at >= 0) & (at < len(text)) & (text[np.clip(at, 0, len(text) - 1)] == word)
        matched = np.where(state > 0, state + BEST, BEST + at)
        skipped = np.append(state[1:], 0)  # the template's word is missing
        state = np.maximum.accumulate(np.maximum(np.where(same, matched, 0), np.maximum(skipped, 0)))
        top = int(state.argmax())
        if state[top] // BEST > best[0]:
            best = int(state[top] // BEST), int(state[top] % BEST), int(at[top])
    return best


def telling_words(index: Fingerprints) -> list[tuple[set[int], set[int]]]:
    """For every template the words that a hit must have, and those that it must not have.

    Numbers must be there if the template has them. Others may stand in between, such as list numbers.
    """
    kinds, numbers = (set(_hashes(x).tolist()) for x in (TELLING, "0 1 2 3 4 5 6 7 8 9"))
    own = [set(index.hash[a:b].tolist()) for a, b in zip(index.first, index.first[1:])]
    return [(words & (kinds | numbers), kinds - words) for words in own]


def _hashes(text: str) -> np.ndarray:
    data = np.frombuffer(text.encode(), dtype=np.uint8)
    return Words(data, np.array([0, len(data)])).hash


def find_licenses(docs: DataFrame, keep: list[str], text: str = "text",
                  templates: dict[str, str | list[str]] | None = None,
                  coverage: float = COVERAGE) -> DataFrame:
    """Columns ``keep`` of every document and ``licenses``: array<struct<license, coverage, start, stop>>.

    ``start`` and ``stop`` are code points, stop exclusive. Where hits overlap, the one
    that matches more words stays, then the one with the higher coverage. Null and
    empty texts have none. A template may have several wordings. Templates are a parameter and
    small, so their index is sent to every task.
    """
    templates = NOTICES if templates is None else templates
    wordings = [(name, w) for name, own in templates.items() for w in ([own] if isinstance(own, str) else own)]
    index = Fingerprints(pa.array([w for _, w in wordings], pa.string()), SHARED, GRAM)
    sent = docs.sparkSession.sparkContext.broadcast((pa.array([n for n, _ in wordings], pa.string()), index, telling_words(index)))

    def describe(data: np.ndarray, bounds: np.ndarray) -> list[pa.Array]:
        names, index, telling = sent.value
        words = Words(data, bounds)
        seeds = [index.seeds(words, size, k) for size, k in index.schemes]
        p, q = (np.concatenate(x) for x in zip(*seeds)) if seeds else (np.zeros(0, int),) * 2
        item, doc = index.item[q], np.searchsorted(words.first, p, side="right") - 1
        size = (index.first[1:] - index.first[:-1])[item]
        band = np.maximum(4, size // 8)
        shift = p - q + index.first[item] - words.begin[p]
        order = np.lexsort((shift, item, doc))
        hits: list[tuple] = []
        last = (-1, -1, 0)
        for i in order:
            if last[:2] == (doc[i], item[i]) and shift[i] - last[2] <= band[i] // 2:
                continue  # the same place, within the band that was aligned
            own = slice(words.first[doc[i]], words.first[doc[i] + 1])
            near = words.hash[own][max(0, shift[i] - band[i]):max(0, shift[i] + size[i] + band[i])]
            needed, barred = telling[item[i]]
            if not needed <= set(near.tolist()):
                continue
            last = doc[i], item[i], shift[i]
            template = index.hash[index.first[item[i]]:index.first[item[i] + 1]]
            count, first, end = align(template, words.hash[own], int(shift[i]), int(band[i]))
            found = set(words.hash[own][first:end + 1].tolist())
            if count >= coverage * len(template) and needed <= found and not barred & found:
                hits.append((int(doc[i]), -count, -count / len(template), int(item[i]), first + own.start, end + own.start))
        kept: list[tuple] = []
        for hit in sorted(hits):
            if not any(k[0] == hit[0] and k[4] <= hit[5] and hit[4] <= k[5] for k in reversed(kept) if k[0] == hit[0]):
                kept.append(hit)
        kept.sort(key=lambda h: (h[0], h[4]))
        place = [[int(np.count_nonzero((data[bounds[h[0]]:b] & 0xC0) != 0x80)) for b in (words.start[h[4]], words.stop[h[5]])] for h in kept]
        spans = pa.StructArray.from_arrays([
            names.take(pa.array([h[3] for h in kept], pa.int64())), pa.array([-h[2] for h in kept], pa.float64()),
            pa.array([x[0] for x in place], pa.int32()), pa.array([x[1] for x in place], pa.int32())],
            ["license", "coverage", "start", "stop"])
        return [lists_of(np.array([h[0] for h in kept], dtype=np.int64), spans, len(bounds) - 1)]

    return map_texts(docs, keep, text, "licenses array<struct<license:string,coverage:double,start:int,stop:int>>", describe)


def license_report(docs: DataFrame) -> DataFrame:
    """One row per document: how many licence texts it has, their names, and where they stand."""
    found = find_licenses(docs, ["doc_id"])
    return found.select("doc_id", F.size("licenses").cast("long").alias("n_licenses"),
                        F.array_join("licenses.license", ", ").alias("names"), "licenses")
