"""Score document quality with gradient-boosted trees over text statistics.

The trees are grown on histograms of binned statistics, from at most 20,000
labelled documents (``SAMPLE_ROWS``): the model is small, and its accuracy no longer
depends on more rows. Every document is then described and scored where it
lies: the trees are flattened into arrays, and a batch walks down all of them
level by level.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tastemap.llm.words import NOTHING, Words, keeping_columns, map_texts

SAMPLE_ROWS = 20_000
TREES, DEPTH, BINS, RATE = 60, 4, 64, 0.15
KEEP_FROM = 0.3
# Byte classes counted per text, as shares of its bytes.
CLASSES = {"upper": b"ABCDEFGHIJKLMNOPQRSTUVWXYZ", "digit": b"0123456789", "space": b" \t", "line": b"\n",
           "full_stop": b".", "comma": b",;:", "shout": b"!?", "bar": b"|<>{}[]\\/", "symbol": b"#$%&*@^~=+_",
           "beyond_ascii": bytes(range(128, 256))}


def describe_texts(data: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """One row of statistics per text. Texts without bytes have zeros."""
    texts = len(bounds) - 1
    words = Words(data, bounds)
    size, count = np.diff(bounds), np.diff(words.first)
    per_byte, per_word = 1 / np.maximum(size, 1), 1 / np.maximum(count, 1)

    def total(flags: np.ndarray, edges: np.ndarray) -> np.ndarray:
        return np.diff(np.concatenate([[0], np.cumsum(flags)])[edges])

    out = [np.log1p(size), np.log1p(count)]
    for members in CLASSES.values():
        table = np.zeros(256, dtype=np.int32)
        table[list(members)] = 1
        out.append(total(table[data], bounds) * per_byte)
    length = words.stop - words.start
    again = np.zeros(len(length), dtype=np.int32)
    again[1:] = (words.hash[1:] == words.hash[:-1]) & (words.begin[1:] == words.begin[:-1])
    out += [total(length, words.first) * per_word, total(length > 15, words.first) * per_word,
            total(length < 3, words.first) * per_word, total(again, words.first) * per_word]
    owner = np.searchsorted(words.first, np.arange(len(length)), side="right") - 1
    for k in (1, 5):  # the share of words, and of 5-word passages, that are new to the text
        grams = words.grams(k)
        at = np.flatnonzero(grams != NOTHING)
        order = np.lexsort((grams[at], owner[at]))
        value, text = grams[at][order], owner[at][order]
        new = np.ones(len(at), dtype=bool)
        new[1:] = (value[1:] != value[:-1]) | (text[1:] != text[:-1])
        out.append(np.bincount(text[new], minlength=texts) / np.maximum(np.bincount(text, minlength=texts), 1))
    return np.stack(out, axis=1).astype(np.float32)


@dataclass
class FlatTrees:
    """Complete trees as arrays: node i's children are 2i + 1 and 2i + 2."""

    start: float
    feature: np.ndarray  # trees x inner nodes
    limit: np.ndarray  # larger values go right
    leaf: np.ndarray  # trees x leaves

    def score(self, x: np.ndarray) -> np.ndarray:
        """Probability of label 1 for every row of ``x``."""
        total, rows = np.full(len(x), self.start), np.arange(len(x))
        for feature, limit, leaf in zip(self.feature, self.limit, self.leaf):
            node = np.zeros(len(x), dtype=np.int64)
            for _ in range(DEPTH):
                node = 2 * node + 1 + (x[rows, feature[node]] > limit[node])
            total += leaf[node - len(feature)]
        return 1 / (1 + np.exp(-total))


def grow_trees(x: np.ndarray, y: np.ndarray) -> FlatTrees:
    """Boost trees for the logistic loss, choosing splits from gradient histograms.

    Without rows every score is one half; with one label only, scores stay near it.
    """
    share = (y.sum() + 0.5) / (len(y) + 1)
    inner, leaves = 2 ** DEPTH - 1, 2 ** DEPTH
    model = FlatTrees(float(np.log(share / (1 - share))), np.zeros((TREES, inner), dtype=np.int64),
                      np.full((TREES, inner), np.inf, dtype=np.float32), np.zeros((TREES, leaves)))
    if not len(y):
        return model
    cuts = [np.unique(np.quantile(column, np.linspace(0, 1, BINS + 1)[1:-1])).astype(np.float32) for column in x.T]
    binned = np.stack([np.searchsorted(c, column, side="left") for c, column in zip(cuts, x.T)])
    margin = np.full(len(y), model.start)
    for tree in range(TREES):
        chance = 1 / (1 + np.exp(-margin))
        slope, weight = y - chance, chance * (1 - chance)
        node = np.zeros(len(y), dtype=np.int64)
        for level in range(DEPTH):
            first, width = 2 ** level - 1, 2 ** level
            best = np.full(width, 1e-3)
            for f, bins in enumerate(binned):
                cell = (node - first) * BINS + bins
                g = np.bincount(cell, slope, width * BINS).reshape(width, BINS).cumsum(axis=1)
                h = np.bincount(cell, weight, width * BINS).reshape(width, BINS).cumsum(axis=1)
                gain = g ** 2 / (h + 1) + (g[:, -1:] - g) ** 2 / (h[:, -1:] - h + 1) - g[:, -1:] ** 2 / (h[:, -1:] + 1)
                gain = gain[:, :len(cuts[f])]
                if gain.shape[1]:
                    at = gain.argmax(axis=1)
                    better = np.flatnonzero(gain[np.arange(width), at] > best)
                    best[better] = gain[better, at[better]]
                    model.feature[tree, first + better] = f
                    model.limit[tree, first + better] = cuts[f][at[better]]
            node = 2 * node + 1 + (x[np.arange(len(y)), model.feature[tree, node]] > model.limit[tree, node])
        leaf = node - inner
        model.leaf[tree] = RATE * np.bincount(leaf, slope, leaves) / (np.bincount(leaf, weight, leaves) + 1)
        margin += model.leaf[tree, leaf]
    return model


def fit_quality(docs: DataFrame, labels: DataFrame, key: str = "doc_id", text: str = "text",
                label: str = "quality", rows: int = SAMPLE_ROWS) -> FlatTrees:
    """Fit on the ``rows`` labelled documents whose ids have the smallest hashes.

    Only the text's statistics are inputs. Rows without an id or a label are not used.
    The sample is sorted, since equally good splits are told apart by the rounding of sums:
    the same documents give the same trees however they are partitioned.
    """
    chosen = (labels.select(F.col(key).alias("id"), F.col(label).cast("double").alias("label")).dropna()
              .orderBy(F.xxhash64("id"), "label").limit(rows))
    sample = docs.select(F.col(key).alias("id"), F.col(text).alias("body")).join(F.broadcast(chosen), "id")
    table = map_texts(sample, ["label"], "body", "stats binary", lambda data, bounds: [
        pa.array([row.tobytes() for row in describe_texts(data, bounds)], pa.binary())]).toArrow()
    table = table.sort_by([("stats", "ascending"), ("label", "ascending")])
    x = np.frombuffer(b"".join(table["stats"].to_pylist()), dtype=np.float32)
    return grow_trees(x.reshape(table.num_rows, -1 if table.num_rows else 1), table["label"].to_numpy())


def score_quality(docs: DataFrame, model: FlatTrees, keep: list[str], text: str = "text") -> DataFrame:
    """Columns ``keep`` of every document and its ``score`` from 0 to 1. Null counts as an empty text."""
    sent = docs.sparkSession.sparkContext.broadcast(model)
    return map_texts(docs, keep, text, "score double", lambda data, bounds: [
        pa.array(sent.value.score(describe_texts(data, bounds)))])


def held_out(key: str = "doc_id"):
    """True for the fifth of all ids that is kept for measuring accuracy."""
    return F.crc32(F.coalesce(F.col(key).cast("string"), F.lit(""))) % 5 == 0


def quality_report(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """Score every document with a model that never saw the held-out labels."""
    model = fit_quality(docs, labels.where(~held_out()))
    return score_quality(docs, model, ["doc_id"]).select(
        "doc_id", held_out().alias("held_out"), "score", (F.col("score") >= KEEP_FROM).cast("int").alias("predicted"))


def keep_good(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """The documents that the model doesn't reject, with their own columns."""
    model = fit_quality(docs, labels.where(~held_out()))
    return keeping_columns(docs, "text", lambda own, text: score_quality(own, model, own.columns, text)
                           .where(F.col("score") >= KEEP_FROM).drop("score"))
