"""Rearrange texts for training on filling in the middle.

A text is cut at two of its token boundaries into prefix, middle and suffix, and
the middle moves to the end. Tokens are runs of ASCII letters and single other characters.

Cuts are looked up in a learned index from a boundary's rank to its character
offset. Straight segments predict every offset to within ``MOST_ERROR``, and one stored
byte per boundary corrects the prediction exactly. So a text of any length needs an
eighth of the memory that its offsets would take, and a lookup reads one segment and one byte.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tastemap.llm.words import keeping_columns, text_chunks

PREFIX, SUFFIX, MIDDLE = "<P>", "<S>", "<M>"
MOST_ERROR = 126  # leaves room for rounding in a signed byte
SLICE_BYTES = 1_000_000
LETTER = np.zeros(256, dtype=bool)
LETTER[65:91] = LETTER[97:123] = True


def fit_segments(offsets: np.ndarray, most_error: int = MOST_ERROR) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Cover rising offsets by straight segments: their first ranks, their slopes, and every rank's residual.

    A segment starts on a boundary and reaches as far as one slope keeps all its
    predictions within ``most_error``.
    """
    starts, slopes, residuals = [], [], []
    at, reach = 0, 1024
    while at < len(offsets):
        rise = offsets[at + 1:at + reach] - offsets[at]
        run = np.arange(1, len(rise) + 1)
        least = np.maximum.accumulate((rise - most_error) / run)
        most = np.minimum.accumulate((rise + most_error) / run)
        fits = int(np.searchsorted(least > most, True))
        if fits == len(rise) and at + reach < len(offsets):
            reach *= 2
            continue
        slope = (least[fits - 1] + most[fits - 1]) / 2 if fits else 0.0
        starts.append(at)
        slopes.append(slope)
        residuals.append(np.append(0, rise[:fits] - np.rint(slope * run[:fits]).astype(np.int64)).astype(np.int8))
        at, reach = at + fits + 1, max(1024, 2 * fits)
    return np.array(starts, dtype=np.int64), np.array(slopes), np.concatenate([*residuals, np.zeros(0, np.int8)])


class BoundaryIndex:
    """Character offsets of the token boundaries in some texts, by rank.

    Text i has the boundaries ``first[i]`` to ``first[i + 1]``, both included: a text's end is the
    beginning of the next. Offsets count from the first text's beginning.
    """

    def __init__(self, data: np.ndarray, bounds: np.ndarray):
        letters = LETTER[data]
        begins = (data & 0xC0) != 0x80  # the first byte of each character
        tokens = begins.copy()
        tokens[1:] &= ~(letters[1:] & letters[:-1])
        tokens[bounds[bounds < len(data)]] = True
        parts = [fit_segments(offsets) + (offsets,) for offsets in self._slices(tokens, begins)]
        sizes = np.cumsum([0, *[len(p[2]) for p in parts]])
        self.starts = np.concatenate([p[0] + n for p, n in zip(parts, sizes)])
        self.slopes = np.concatenate([p[1] for p in parts])
        self.bases = np.concatenate([p[3][p[0]] for p in parts])
        self.residuals = np.concatenate([p[2] for p in parts])
        counts = np.add.reduceat(np.append(tokens, False), bounds, dtype=np.int64)[:-1]
        self.first = np.cumsum(np.append(0, np.where(np.diff(bounds) > 0, counts, 0)))

    @staticmethod
    def _slices(tokens: np.ndarray, begins: np.ndarray) -> Iterator[np.ndarray]:
        """Offsets of the boundaries, a megabyte of text at a time, and of the end."""
        chars = 0
        for at in range(0, len(tokens), SLICE_BYTES):
            before = np.cumsum(begins[at:at + SLICE_BYTES])
            yield chars + before[tokens[at:at + SLICE_BYTES]] - 1
            chars += int(before[-1])
        yield np.array([chars])

    def offset(self, rank: np.ndarray) -> np.ndarray:
        """The exact offsets of boundaries: predicted, then corrected."""
        at = np.searchsorted(self.starts, rank, side="right") - 1
        return self.bases[at] + np.rint(self.slopes[at] * (rank - self.starts[at])).astype(np.int64) + self.residuals[rank]


def middle_of(text: pa.Array, one: pa.Array, other: pa.Array) -> pa.Array:
    """Each text's token count, and its middle's character offsets by two random numbers."""
    out = []
    for row, end, data, bounds in text_chunks(text):
        index = BoundaryIndex(data, bounds)
        first, n = index.first[:-1], np.diff(index.first)
        cuts = np.sort([x.slice(row, end - row).to_numpy(zero_copy_only=False) % (n + 1) for x in (one, other)], axis=0)
        start, stop = index.offset(first + cuts) - index.offset(first)
        out.append(np.stack([n, start, stop]))
    n, start, stop = np.concatenate(out, axis=1) if out else np.zeros((3, 0), dtype=np.int64)
    return pa.StructArray.from_arrays([pa.array(x, pa.int64()) for x in (n, start, stop)], ["n", "start", "stop"])


def _random(key: Column, seed: int, which: int) -> Column:
    """The which-th 32-bit number that the key and the seed give."""
    digits = F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(key.cast("string"), F.lit(""))), 256)
    return F.conv(F.substring(digits, 8 * which + 1, 8), 16, 10).cast("bigint")


def _rearranged(docs: DataFrame, key: str, text: str, plain_pct: int = 10, suffix_first_pct: int = 20, seed: int = 1) -> DataFrame:
    """Add ``cut``, ``form`` and ``output`` to documents whose texts aren't null."""
    body = F.col(text)
    cuts = F.arrow_udf(middle_of, "struct<n:bigint,start:bigint,stop:bigint>")
    cut = docs.select("*", cuts(body, _random(F.col(key), seed, 0), _random(F.col(key), seed, 1)).alias("cut"))
    marked = body.contains(PREFIX) | body.contains(SUFFIX) | body.contains(MIDDLE)
    plain = (body == "") | marked | (_random(F.col(key), seed, 2) % 100 >= 100 - plain_pct)
    form = F.when(plain, "plain").when(_random(F.col(key), seed, 3) % 100 < suffix_first_pct, "spm").otherwise("psm")
    start, stop = F.col("cut.start").cast("int"), F.col("cut.stop").cast("int")
    before, after = F.substring(body, F.lit(1), start), F.substring(body, stop + 1, F.length(body))
    middle = F.substring(body, start + 1, stop - start)
    return cut.withColumn("form", form).withColumn("output", F.when(F.col("form") == "plain", body).when(
        F.col("form") == "psm", F.concat(F.lit(PREFIX), before, F.lit(SUFFIX), after, F.lit(MIDDLE), middle)).otherwise(
        F.concat(F.lit(SUFFIX), after, F.lit(PREFIX), before, F.lit(MIDDLE), middle)))


def rearrange(docs: DataFrame, key: str = "doc_id", text: str = "text", **chances: int) -> DataFrame:
    """The same rows and columns with the texts rearranged.

    Most texts become ``<P>prefix<S>suffix<M>middle``, and ``suffix_first_pct`` percent of them (20)
    ``<S>suffix<P>prefix<M>middle``. Plain texts stay as they are: ``plain_pct`` percent of all (10), empty and null
    ones, and those that hold a marker already. The key decides all chances, so repeated rows come out
    alike; null keys share their chances.
    """
    at = docs.columns.index(key)

    def work(rows: DataFrame, body: str) -> DataFrame:
        filled = rows.select("*", F.coalesce(body, F.lit("")).alias("filled"))
        made = _rearranged(filled, f"c{at}", "filled", **chances)
        return made.select(*[F.when(F.col(body).isNotNull(), F.col("output")).alias(c) if c == body else c for c in rows.columns])
    return keeping_columns(docs, text, work)


def restore(output: Column, form: Column) -> Column:
    """The text behind a rearranged one of the form ``psm``, ``spm`` or ``plain``."""
    halves, middle = F.substring_index(output, MIDDLE, 1), F.substring_index(output, MIDDLE, -1)
    halves = F.substring(halves, len(PREFIX) + 1, 2 ** 31 - 1)
    return (F.when(form == "psm", F.concat(F.substring_index(halves, SUFFIX, 1), middle, F.substring_index(halves, SUFFIX, -1)))
            .when(form == "spm", F.concat(F.substring_index(halves, PREFIX, -1), middle, F.substring_index(halves, PREFIX, 1)))
            .otherwise(output))


def infilling_report(docs: DataFrame) -> DataFrame:
    """Per document: tokens, form, lengths, and digests of the output and of the text restored from it.

    Null texts count as empty. Lengths are null for plain texts.
    """
    made = _rearranged(docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text")), "doc_id", "text")
    moved = F.col("form") != "plain"
    return made.select(
        "doc_id", F.col("cut.n").alias("n"), "form", F.when(moved, F.col("cut.start")).alias("prefix_chars"),
        F.when(moved, F.col("cut.stop") - F.col("cut.start")).alias("middle_chars"), F.sha2("output", 256).alias("output_sha256"),
        F.sha2(restore(F.col("output"), F.col("form")), 256).alias("restored_sha256"))
