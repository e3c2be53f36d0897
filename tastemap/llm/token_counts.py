"""Count the tokens of every section of a document, encoding each document once.

Encoding sections one by one would miscount, since a token may cross from one section
into the next. Here whole texts are encoded. The bytes of a byte-level token are
known, so running sums give every token's place, and each is matched to the
section whose range of bytes holds it. A token that crosses a boundary belongs to the section
with its first byte. The counts of a document's sections always add up to its tokens.
"""

from __future__ import annotations

import re

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tastemap.llm.byte_pairs import encoder, read_ranks
from tastemap.llm.words import lists_of, map_texts


def section_tokens(docs: DataFrame, vocabulary: str, keep: list[str], text: str = "text", end: str = "\n") -> DataFrame:
    """Columns ``keep`` of every document and ``sections``: array<struct<start, stop, n_tokens>>.

    A section ends after every match of the regular expression ``end``, by default
    with its line, and with the text. ``start`` and ``stop`` are code points, stop
    exclusive. Null and empty texts have no sections.
    """
    ranks = tuple(read_ranks(vocabulary).items())
    sizes = np.zeros(max(rank for _, rank in ranks) + 1, dtype=np.int64)
    for token, rank in ranks:
        sizes[rank] = len(token)
    sent = docs.sparkSession.sparkContext.broadcast((vocabulary, ranks, sizes))
    cut = re.compile(end.encode())

    def describe(data: np.ndarray, bounds: np.ndarray) -> list[pa.Array]:
        name, ranks, sizes = sent.value
        encoding = encoder(name, ranks)
        owner, columns = [], ([], [], [])
        for i, (begin, stop) in enumerate(zip(bounds, bounds[1:])):
            body = data[begin:stop].tobytes()
            if not body:
                continue
            edges = np.unique([0, *(m.end() for m in cut.finditer(body)), len(body)])
            ids = np.array(encoding.encode_ordinary(body.decode()), dtype=np.int64)
            first_byte = np.cumsum(sizes[ids]) - sizes[ids]
            chars = np.concatenate([[0], np.cumsum((data[begin:stop] & 0xC0) != 0x80)])[edges]
            owner.append(np.full(len(edges) - 1, i))
            for column, values in zip(columns, (chars[:-1], chars[1:], np.diff(np.searchsorted(first_byte, edges)))):
                column.append(values)
        fields = [pa.array(np.concatenate(c) if c else np.zeros(0, int), kind)
                  for c, kind in zip(columns, (pa.int32(), pa.int32(), pa.int64()))]
        return [lists_of(np.concatenate(owner) if owner else np.zeros(0, int),
                         pa.StructArray.from_arrays(fields, ["start", "stop", "n_tokens"]), len(bounds) - 1)]

    return map_texts(docs, keep, text, "sections array<struct<start:int,stop:int,n_tokens:bigint>>", describe)


def section_token_report(docs: DataFrame, vocabulary: str) -> DataFrame:
    """One row per line of every document, numbered from 0, with its place and tokens.

    A document without text has one row without a section.
    """
    return section_tokens(docs, vocabulary, ["doc_id"]).select("doc_id", F.posexplode_outer("sections").alias("section", "s")).select(
        "doc_id", "section", "s.start", "s.stop", F.coalesce("s.n_tokens", F.lit(0)).alias("n_tokens"))
