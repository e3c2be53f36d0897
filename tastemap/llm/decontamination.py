"""Find benchmark passages in training documents by winnowing.

Both sides are cut into 5-word hashes and keep the smallest of every 6 in a
row. Two texts that share 10 words in a row then always share a kept hash at
the same place. Each shared hash is extended word by word to both sides. Runs of at
least 10 shared words are hits. An item of fewer than 10 words is found as a
whole: its only hash covers all of it.

The benchmark is a query set against all documents. Its fingerprints are sent
to the tasks in blocks of a bounded size, one scan of the documents a block.
So documents are never shuffled for matching, only the hits of several blocks are.
"""

from __future__ import annotations

from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tastemap.llm.words import Words, keeping_columns, lists_of, map_texts, text_chunks, winnowed
from tastemap.session import materialize

SHARED = 10
GRAM = 5
BLOCK_BYTES = 16_000_000  # benchmark text in one block; its fingerprints take a few times as much


class Fingerprints:
    """Winnowed fingerprints of some passages, ready to be looked up.

    ``schemes`` maps (window words, gram words) to sorted hashes and their word
    positions. A passage shorter than ``shared`` words has a scheme of its own length.
    """

    def __init__(self, texts: pa.Array, shared: int, gram: int):
        parts = [Words(data, bounds) for _, _, data, bounds in text_chunks(texts)]
        lengths = np.concatenate([np.diff(w.first) for w in parts] or [np.zeros(0, int)])
        self.first = np.concatenate([[0], np.cumsum(lengths)]).astype(np.int64)
        self.hash = np.concatenate([w.hash for w in parts] or [np.zeros(0, np.uint64)])
        self.item = np.repeat(np.arange(len(lengths)), lengths)
        self.schemes = {}
        for size in sorted({int(min(n, shared)) for n in lengths if n}):
            k = gram if size == shared else size
            hashes, places, base = [], [], 0
            for w in parts:
                grams = w.grams(k)
                at = winnowed(grams, size - k + 1)
                words = (w.end - w.begin)[at]
                at = at[words >= shared if size == shared else words == size]
                hashes.append(grams[at])
                places.append(at + base)
                base += len(w.hash)
            hashes, places = np.concatenate(hashes), np.concatenate(places)
            order = np.argsort(hashes, kind="stable")
            self.schemes[size, k] = hashes[order], places[order]

    def seeds(self, words: Words, size: int, k: int) -> tuple[np.ndarray, np.ndarray]:
        """Pairs of word positions, in the texts and in the passages, that share a kept hash."""
        known, places = self.schemes[size, k]
        grams = words.grams(k)
        at = winnowed(grams, size - k + 1)
        low = np.searchsorted(known, grams[at], side="left")
        at, low = at[low < len(known)], low[low < len(known)]
        same = known[low] == grams[at]
        at, low = at[same], low[same]
        many = np.searchsorted(known, grams[at], side="right") - low
        step = np.arange(many.sum()) - np.repeat(np.cumsum(many) - many, many)
        return np.repeat(at, many), places[np.repeat(low, many) + step]

    def runs(self, words: Words) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Shared runs: first word and end word in the texts, and the passage."""
        found = []
        for size, k in self.schemes:
            p, q = self.seeds(words, size, k)
            item = self.item[q]
            left, right = np.zeros(len(p), int), np.zeros(len(p), int)
            for reach, sign in ((left, -1), (right, 1)):
                going = np.ones(len(p), dtype=bool)
                # Rightwards from the seed's first word, so its own words are compared as well.
                for j in range(1, size - k + 1) if sign < 0 else range(size):
                    a, b = p + sign * j, q + sign * j
                    going &= (a >= words.begin[p]) & (a < words.end[p]) & (b >= self.first[item]) & (b < self.first[item + 1])
                    going &= words.hash[np.clip(a, 0, len(words.hash) - 1)] == self.hash[np.clip(b, 0, len(self.hash) - 1)]
                    reach += going
            full = left + right >= size
            found.append((p[full] - left[full], p[full] + right[full], item[full]))
        return tuple(np.concatenate(x) for x in zip(*found)) if found else (np.zeros(0, int),) * 3


def find_passages(docs: DataFrame, benchmark: DataFrame, keep: list[str], text: str = "text",
                  item: str = "item_id", item_text: str = "text", block_bytes: int = BLOCK_BYTES) -> DataFrame:
    """Columns ``keep`` of every document with n_words, ``hits`` and ``items``.

    ``hits`` lists the runs of words shared with the benchmark as struct(first, last) word
    numbers; ``items`` lists the benchmark items they come from, as strings.
    Null or wordless texts and items share nothing. Items with the same id count once.
    """
    spark = docs.sparkSession
    query = benchmark.select(F.col(item).cast("string").alias("id"), F.col(item_text).alias("body")).where("id is not null")
    total = query.select(F.sum(F.octet_length("body"))).first()[0] or 0
    blocks = max(1, -(-total // block_bytes))
    query = query.withColumn("block", F.pmod(F.xxhash64("id", "body"), F.lit(blocks)))
    schema = "n_words bigint, hits array<struct<first:int,last:int>>, items array<string>"

    def matcher(number: int):
        rows = query.where(F.col("block") == number).select("id", "body").toArrow().combine_chunks()
        ids = rows.column("id").combine_chunks().cast(pa.string())
        return _matcher(spark.sparkContext.broadcast((ids, Fingerprints(rows.column("body").combine_chunks(), SHARED, GRAM))))

    if blocks == 1:
        return map_texts(docs, keep, text, schema, matcher(0))
    # Numbered once and written, so every block finds the same documents under the same numbers. Only hits are gathered.
    names = [f"c{i}" for i in range(len(keep))]
    numbered = materialize(docs.select(*keep, text).toDF(*names, "body").withColumn("row", F.monotonically_increasing_id()), "numbered")
    parts = [map_texts(numbered, ["row"], "body", schema, matcher(number)).where(F.size("hits") > 0) for number in range(blocks)]
    merged = reduce(DataFrame.unionByName, parts).groupBy("row").agg(
        F.array_sort(F.flatten(F.collect_list("hits"))).alias("hits"), F.array_distinct(F.flatten(F.collect_list("items"))).alias("items"))
    counted = map_texts(numbered, ["row", *names], "body", "n_words bigint", lambda data, bounds: [
        pa.array(np.diff(Words(data, bounds).first), pa.int64())])
    none = [F.coalesce(c, F.from_json(F.lit("[]"), merged.schema[c].dataType)).alias(c) for c in ("hits", "items")]
    return counted.join(merged, "row", "left").select(*names, "n_words", *none).toDF(*keep, "n_words", "hits", "items")


def _matcher(sent):
    def describe(data: np.ndarray, bounds: np.ndarray) -> list[pa.Array]:
        ids, prints = sent.value
        words, texts = Words(data, bounds), len(bounds) - 1
        begin, end, item = prints.runs(words)
        depth = np.zeros(len(words.hash) + 1, dtype=np.int64)
        np.add.at(depth, begin, 1)
        np.add.at(depth, end, -1)
        hit = np.cumsum(depth)[:-1] > 0
        edge = np.arange(len(hit))
        first = np.flatnonzero(hit & ((edge == words.begin) | ~np.roll(hit, 1)))
        last = np.flatnonzero(hit & ((edge + 1 == words.end) | ~np.roll(hit, -1)))
        owner = np.searchsorted(words.first, first, side="right") - 1
        base = words.first[owner]
        spans = pa.StructArray.from_arrays([pa.array(first - base, pa.int32()), pa.array(last - base, pa.int32())], ["first", "last"])
        pairs = np.unique(np.stack([np.searchsorted(words.first, begin, side="right") - 1, item]), axis=1)
        return [pa.array(np.diff(words.first), pa.int64()), lists_of(owner, spans, texts),
                lists_of(pairs[0], ids.take(pa.array(pairs[1])), texts)]
    return describe


def contamination_report(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """Per document: its words, how many lie in benchmark passages, and the items' number and digest."""
    found = find_passages(docs, benchmark, ["doc_id"])
    # Runs found in different blocks may overlap; each word counts once.
    n_hit = F.aggregate("hits", F.struct(F.lit(0).alias("n"), F.lit(-1).alias("last")), lambda acc, h: F.struct(
        (acc["n"] + F.greatest(h["last"] - F.greatest(h["first"] - 1, acc["last"]), F.lit(0))).alias("n"),
        F.greatest(acc["last"], h["last"]).alias("last")), lambda acc: acc["n"].cast("long"))
    items = F.array_sort(F.array_distinct("items"))
    return found.select("doc_id", "n_words", n_hit.alias("n_hit"), F.size(items).cast("long").alias("n_items"),
                        F.sha2(F.array_join(items, ","), 256).alias("items_sha256"), (n_hit > 0).alias("contaminated"))


def decontaminate(docs: DataFrame, benchmark: DataFrame, text: str = "text") -> DataFrame:
    """The documents that share no passage with the benchmark, with their own columns."""
    return keeping_columns(docs, text, lambda own, body: find_passages(own, benchmark, own.columns, body)
                           .where(F.size("hits") == 0).drop("n_words", "hits", "items"))
