"""Words and word n-grams of Arrow text batches as NumPy arrays.

A word is a run of ASCII letters and digits and of any characters beyond
ASCII; A-Z count as a-z. Words are handled as 64-bit hashes. Work arrays cover a few
megabytes of text at a time, so their size doesn't depend on the batch.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

CHUNK_BYTES = 2_000_000
LOWER = np.arange(256, dtype=np.uint8)
LOWER[65:91] += 32
IN_WORD = np.zeros(256, dtype=bool)
IN_WORD[48:58] = IN_WORD[97:123] = IN_WORD[128:] = True
BASE = 0x9E3779B97F4A7C15  # odd, so it has an inverse modulo 2**64
NOTHING = np.uint64(2 ** 64 - 1)


@lru_cache(maxsize=2)
def _powers(size: int) -> tuple[np.ndarray, np.ndarray]:
    up = np.full(size, BASE, dtype=np.uint64)
    down = np.full(size, pow(BASE, -1, 2 ** 64), dtype=np.uint64)
    up[0] = down[0] = 1
    return np.multiply.accumulate(up), np.multiply.accumulate(down)


def mixed(x: np.ndarray) -> np.ndarray:
    """Spread every bit of 64-bit numbers over all bits (a bijection)."""
    x = x ^ (x >> np.uint64(33))
    x = x * np.uint64(0xFF51AFD7ED558CCD)
    x ^= x >> np.uint64(33)
    x *= np.uint64(0xC4CEB9FE1A85EC53)
    return x ^ (x >> np.uint64(33))


class Words:
    """The words of some texts: ``hash``, byte offsets ``start`` and ``stop``, and ``first``.

    Text i owns words first[i] to first[i + 1]; ``begin`` and ``end`` hold, for
    every word, where its text's words begin and end.
    """

    def __init__(self, data: np.ndarray, bounds: np.ndarray):
        size = len(data)
        low = LOWER[data]
        inside = IN_WORD[low]
        starts, stops = inside.copy(), inside.copy()
        starts[1:] &= ~inside[:-1]
        stops[:-1] &= ~inside[1:]
        cuts = bounds[(bounds > 0) & (bounds < size)]  # a word never spans two texts
        starts[cuts], stops[cuts - 1] = inside[cuts], inside[cuts - 1]
        self.start, self.stop = np.flatnonzero(starts), np.flatnonzero(stops) + 1
        up, down = _powers(1 << max(12, int(size).bit_length()))
        sums = np.zeros(size + 1, dtype=np.uint64)
        np.cumsum((low.astype(np.uint64) + np.uint64(1)) * up[:size], out=sums[1:])
        self.hash = mixed((sums[self.stop] - sums[self.start]) * down[self.start])
        self.first = np.searchsorted(self.start, bounds)
        counts = np.diff(self.first)
        self.begin = np.repeat(self.first[:-1], counts)
        self.end = np.repeat(self.first[1:], counts)

    def grams(self, k: int) -> np.ndarray:
        """A hash of the k words from each word on; the largest number where the text ends sooner."""
        n = len(self.hash)
        out = np.full(n, NOTHING, dtype=np.uint64)
        if n >= k:
            total = np.zeros(n - k + 1, dtype=np.uint64)
            for j in range(k):
                total = total * np.uint64(BASE) + self.hash[j:n - k + 1 + j]
            out[:n - k + 1] = np.minimum(mixed(total), NOTHING - np.uint64(1))
            out[np.arange(n) + k > self.end] = NOTHING
        return out


def winnowed(grams: np.ndarray, window: int) -> np.ndarray:
    """Positions of the rightmost smallest hash in every ``window`` consecutive hashes."""
    n = len(grams) - window + 1
    if n <= 0:
        return np.zeros(0, dtype=np.int64)
    least, at = grams[:n].copy(), np.arange(n)
    for j in range(1, window):
        here = grams[j:n + j]
        better = here <= least
        least[better] = here[better]
        at[better] = np.flatnonzero(better) + j
    at = np.unique(at)
    return at[grams[at] != NOTHING]


def text_chunks(column: pa.Array) -> Iterator[tuple[int, int, np.ndarray, np.ndarray]]:
    """Cut a string column into (first row, end row, bytes, bounds) of about two megabytes.

    A longer text is a chunk of its own. Nulls count as empty texts.
    """
    column = pc.fill_null(column, "").cast(pa.large_string())
    offsets = np.frombuffer(column.buffers()[1], dtype=np.int64)[column.offset:column.offset + len(column) + 1]
    body = column.buffers()[2]
    data = np.frombuffer(body, dtype=np.uint8) if body else np.zeros(0, dtype=np.uint8)
    row = 0
    while row < len(column):
        end = max(row + 1, int(np.searchsorted(offsets, offsets[row] + CHUNK_BYTES, side="right")) - 1)
        bounds = offsets[row:end + 1]
        yield row, end, data[bounds[0]:bounds[-1]], bounds - bounds[0]
        row = end


def map_texts(docs: DataFrame, keep: list[str], text: str, added: str,
              describe: Callable[[np.ndarray, np.ndarray], list[pa.Array]]) -> DataFrame:
    """Columns ``keep`` of every document and the columns ``added`` that ``describe`` makes.

    ``describe`` gets the bytes and bounds of a few texts and returns one Arrow
    array per added column (a DDL string), with one value per text.
    """
    kept = docs.select(*keep).schema
    names = [f"k{i}" for i in range(len(keep))]
    at = keep.index(text) if text in keep else len(keep)  # a kept text travels once
    source = docs.select(*keep, *[F.col(text).alias("_text")] * (at == len(keep))).toDF(*names, *["body"] * (at == len(keep)))
    outer = ", ".join(f"k{i} {f.dataType.simpleString()}" for i, f in enumerate(kept))
    made = [part.strip().split(" ")[0] for part in _columns(added)]

    def run(batches):
        for batch in batches:
            for row, end, data, bounds in text_chunks(batch.column(at)):
                part = batch.slice(row, end - row)
                yield pa.RecordBatch.from_arrays([*part.columns[:len(names)], *describe(data, bounds)], [*names, *made])

    return source.mapInArrow(run, f"{outer}, {added}" if keep else added).toDF(*keep, *made)


def keeping_columns(docs: DataFrame, text: str, work: Callable[[DataFrame, str], DataFrame]) -> DataFrame:
    """Run ``work`` on documents whose columns have neutral names, and give the names back.

    ``work`` gets the documents and the text column's neutral name, and returns
    the same columns. So no column of the caller's can clash with one that ``work`` adds.
    """
    names = docs.columns
    return work(docs.toDF(*[f"c{i}" for i in range(len(names))]), f"c{names.index(text)}").toDF(*names)


def _columns(ddl: str) -> list[str]:
    """The column definitions of a DDL string, cut at commas outside of brackets."""
    out, depth = [""], 0
    for c in ddl:
        depth += (c in "<(") - (c in ">)")
        if c == "," and not depth:
            out.append("")
        else:
            out[-1] += c
    return out


def lists_of(owners: np.ndarray, values: pa.Array, count: int) -> pa.Array:
    """Arrow lists, one for each of ``count`` rows, of values sorted by the row that owns them."""
    return pa.ListArray.from_arrays(pa.array(np.searchsorted(owners, np.arange(count + 1)), pa.int32()), values)
