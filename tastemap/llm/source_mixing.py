"""Mix the sources of a corpus to target weights.

Every source's documents lie on a line of words, in an order that their keys decide, and the line is
cut into blocks. A source's target is a number of words, so a number of blocks, the last one in part. A
splitting tree deals the blocks to output shards: it halves the shards again and again, and at every
fork draws how many blocks of each source go left, from the multivariate hypergeometric distribution. So each
shard gets its exact share of blocks, and sources are mixed in it as by a thorough shuffle of all blocks,
without one. A shard takes the next blocks of each source's permutation, so no two shards share a draw.
A source whose target exceeds its size is drawn again in another permutation.

Only one row per source reaches the driver: its name and its number of words.
"""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tastemap.llm.words import keeping_columns
from tastemap.session import materialize

WORD = r"[^\x20\x09-\x0D]"
SPACE = r"[\x20\x09-\x0D]"
BLOCK_WORDS = 16_384
MOST_BLOCKS = 400_000_000  # a mix of more words has longer blocks: the tree's draws are exact up to a billion
ROWS_PER_GROUP = 20_000


def target_words(sizes: Sequence[int], weights: Sequence[float], most_copies: float = 3.0) -> list[float]:
    """Shares of the whole size by weight, none above ``most_copies`` times its own size.

    What a source can't take is shared by weight among those that still can.
    """
    targets, open_to, left = [0.0] * len(sizes), set(range(len(sizes))), float(sum(sizes))
    while open_to:
        unit = left / sum(weights[i] for i in open_to)
        full = {i for i in open_to if weights[i] * unit > most_copies * sizes[i]}
        for i in full or open_to:
            targets[i] = most_copies * sizes[i] if full else weights[i] * unit
        left -= sum(targets[i] for i in full)
        open_to = open_to - full if full else set()
    return targets


def splitting_tree(blocks: np.ndarray, shards: int, rng: np.random.Generator) -> np.ndarray:
    """How many blocks of each source every shard gets: one row per shard. Totals differ by one at most."""
    if shards == 1:
        return blocks[None, :]
    left = shards // 2
    total = int(blocks.sum())
    share = total * left // shards
    taken = rng.multivariate_hypergeometric(blocks, share, method="marginals")
    return np.vstack([splitting_tree(taken, left, rng), splitting_tree(blocks - taken, shards - left, rng)])


def _turns(size: int, target: int, length: int, rng: np.random.Generator) -> tuple[list[tuple[int, int, int]], int, int]:
    """The permutations of a source's blocks, how many blocks it draws, and the words of the last one.

    A permutation is (blocks drawn, factor, shift): its turn t is block (factor * t + shift) mod all blocks.
    """
    count = -(-size // length)
    copies, rest = divmod(target, size) if size else (0, 0)
    turns, last = [], length
    for copy in range(copies + (rest > 0)):
        factor = int(rng.integers(1, count + 1))
        while np.gcd(factor, count) != 1:
            factor += 1
        shift = int(rng.integers(count))
        drawn = count
        if copy == copies:
            # The line's last block is shorter. Where its turn comes early, the blocks after it make up for that.
            short_turn = (count - 1 - shift) * pow(factor, -1, count) % count
            missing = count * length - size
            drawn = -(-rest // length)
            if drawn > short_turn:
                drawn = max(short_turn + 1, -(-(rest + missing) // length))
                last = rest + (missing if drawn > short_turn + 1 else 0) - (drawn - 1) * length
            else:
                last = rest - (drawn - 1) * length
        turns.append((drawn, factor, shift))
    return turns, sum(t[0] for t in turns), last


def _plan(sources: list[tuple[str | None, int]], targets: list[float], shards: int, length: int, seed: int) -> pd.DataFrame:
    """Which turns of each source's permutations go to which shard: one row per source, copy and shard."""
    rng = np.random.default_rng(seed)
    decks = [_turns(size, round(target), length, rng) for (_, size), target in zip(sources, targets)]
    quotas = splitting_tree(np.array([d[1] for d in decks], dtype=np.int64), shards, rng)
    ends = np.cumsum(quotas, axis=0)
    rows = []
    for i, ((name, size), (turns, drawn, last)) in enumerate(zip(sources, decks)):
        base = 0
        for copy, (count, factor, shift) in enumerate(turns):
            for shard in range(shards):
                begin = max(base, int(ends[shard, i] - quotas[shard, i]))
                end = min(base + count, int(ends[shard, i]))
                if begin < end:
                    rows.append((name, copy, shard, begin, end, base, factor, shift, -(-size // length), drawn, last))
            base += count
    return pd.DataFrame(rows, columns=["name", "copy", "shard", "begin", "end", "base", "factor", "shift", "blocks", "drawn", "last"])


def _draws(spark, plan: pd.DataFrame, length: int) -> DataFrame:
    """One row per drawn block: source, copy, block, shard, turn and the words it may give."""
    table = spark.createDataFrame(plan.astype({"name": object}).to_dict("split")["data"] if len(plan) else [],
                                  "name string, copy int, shard int, begin bigint, end bigint, base bigint, factor bigint, "
                                  "shift bigint, blocks bigint, drawn bigint, last bigint")
    turn = F.explode(F.sequence(F.col("begin"), F.col("end") - 1)).alias("turn")
    return table.select("*", turn).select(
        F.struct(F.col("name").alias("s")).alias("source"), "copy", "shard", "turn",
        F.pmod(F.col("factor") * (F.col("turn") - F.col("base")) + F.col("shift"), F.col("blocks")).alias("block"),
        F.when(F.col("turn") == F.col("drawn") - 1, F.col("last")).otherwise(length).alias("words"))


def word_count(text: Column) -> Column:
    """Runs of characters other than space and the ASCII controls from tab to carriage return."""
    return F.regexp_count(F.coalesce(text, F.lit("")), F.lit(f"{WORD}++")).cast("bigint")


def _drawn(docs: DataFrame, key: str, source: str, text: str, weights: Sequence[float], shards: int, seed: int) -> DataFrame:
    """Every document once for each drawn block that it reaches into, or once with a null ``shard``.

    Adds ``size``, ``source_size``, ``target``, ``place`` (which tells documents apart), ``shard``, ``copy``, ``turn``,
    ``first`` (word) and ``taken`` (words).
    """
    groups = -(-docs.count() // ROWS_PER_GROUP) or 1
    order = F.xxhash64(F.lit(seed), F.col(key))
    sized = docs.select("*", F.struct(F.col(source).cast("string").alias("s")).alias("_source"), word_count(F.col(text)).alias("size"),
                        order.alias("_order"), F.pmod(order, F.lit(groups)).alias("_group"))
    # Two narrow columns and the texts are read here; the sums are few.
    sums = materialize(sized.groupBy("_source", "_group").agg(F.sum("size").alias("_words")), "source-sizes")
    totals = sums.groupBy("_source").agg(F.sum("_words").alias("words")).collect()
    sources = sorted(((r["_source"]["s"], r["words"]) for r in totals), key=lambda s: (s[0] is None, s[0] or ""))
    sizes = [words for _, words in sources]
    targets = target_words(sizes, [weights[i % len(weights)] for i in range(len(sources))])
    length = max(BLOCK_WORDS, -(-sum(sizes) // MOST_BLOCKS))
    spark = docs.sparkSession
    draws = _draws(spark, _plan(sources, targets, shards, length, seed), length)
    known = spark.createDataFrame([((name,), size, target) for (name, size), target in zip(sources, targets)],
                                  "_source struct<s:string>, source_size bigint, target double")
    before = Window.partitionBy("_source").orderBy("_group").rowsBetween(Window.unboundedPreceding, -1)
    starts = sums.select("_source", "_group", F.coalesce(F.sum("_words").over(before), F.lit(0)).alias("_base"))
    within = Window.partitionBy("_source", "_group").orderBy("_order", key, "size")
    lined = (sized.withColumn("place", F.row_number().over(within))
             .withColumn("_end", F.sum("size").over(within.rowsBetween(Window.unboundedPreceding, 0)))
             .join(starts, ["_source", "_group"]).join(known, "_source")
             .withColumn("_end", F.col("_base") + F.col("_end")).withColumn("_start", F.col("_end") - F.col("size")))
    reached = F.when(F.col("size") > 0, F.sequence(F.floor(F.col("_start") / length), F.floor((F.col("_end") - 1) / length)))
    pieces = lined.select("*", F.explode_outer(reached).alias("_block"))
    here = draws.select(F.col("source").alias("_source"), F.col("block").alias("_block"), "copy", "shard", "turn", "words")
    dealt = pieces.join(here, ["_source", "_block"], "left")
    begin = F.greatest(F.col("_start"), F.col("_block") * length)
    end = F.least(F.col("_end"), F.col("_block") * length + F.col("words"))
    return dealt.select(*docs.columns, "size", "source_size", "target", F.struct("_source", "_group", "place").alias("place"),
                        "copy", "shard", "turn", (begin - F.col("_start")).alias("first"),
                        F.when(F.col("turn").isNotNull(), F.greatest(end - begin, F.lit(0))).otherwise(0).alias("taken"))


def _words_between(text: Column, first: Column, count: Column) -> Column:
    """``count`` words of a text after the ``first`` ones, with the space before them and any space that ends the text."""
    word = f"{SPACE}*+{WORD}++"
    pattern = F.concat(F.lit(f"^(?:{word}){{"), first.cast("string"), F.lit(f"}}+((?:{word}){{"), count.cast("string"),
                       F.lit(f"}}+(?:{SPACE}*+\\z)?)"))
    return F.call_function("regexp_extract", text, pattern, F.lit(1))


def mix_sources(docs: DataFrame, weights: Sequence[float], shards: int, key: str = "doc_id", source: str = "source",
                text: str = "text", seed: int = 1) -> DataFrame:
    """The mixed corpus: the documents' own columns, with ``shard`` in front, dealt and ordered for writing.

    Sources take ``weights`` in order of their names (null last), over and over. Together they keep the corpus's size in words,
    and none is taken more than three times. A document at the edge of a block may be cut between two words;
    its parts are rows of their own. Each shard is in one partition, in shuffled order. Documents without words are left out.
    Null texts count as empty. Rows that repeat a key count as documents of their own.
    """
    names = [f"c{i}" for i in range(len(docs.columns))]
    key, source, text = (names[docs.columns.index(c)] for c in (key, source, text))
    dealt = _drawn(docs.toDF(*names), key, source, text, weights, shards, seed).where("taken > 0")
    body = F.when(F.col("taken") == F.col("size"), F.col(text)).otherwise(_words_between(F.col(text), F.col("first"), F.col("taken")))
    mixed = dealt.select("shard", *[body.alias(c) if c == text else c for c in names],
                         F.xxhash64(F.lit(seed), "shard", "copy", "place", "first").alias("_shuffled"))
    return (mixed.repartitionById(shards, "shard").sortWithinPartitions("shard", "_shuffled").drop("_shuffled")
            .toDF("shard", *docs.columns))


def mixing_report(docs: DataFrame, weights: Sequence[float] = (5, 2, 1), shards: int = 16) -> DataFrame:
    """Per document: its words, its source's words and target, and how many words the mix takes, repeats counted."""
    dealt = _drawn(docs.select("doc_id", "source", "text"), "doc_id", "source", "text", weights, shards, seed=1)
    return (dealt.groupBy("doc_id", "place", "size", "source_size", "target").agg(F.sum("taken").alias("taken"))
            .select("doc_id", "size", "source_size", "target", "taken"))
