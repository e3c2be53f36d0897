"""Deal documents to shards by jump consistent hashing, in Spark SQL expressions.

A key walks through rising shard numbers: from shard b it jumps to
floor((b + 1) / r), where r is the next number in (0, 1] of a random sequence
that depends on the key alone. The last stop below the shard count is its
shard. With one more shard, only keys whose walk stops at the new number move.
No ring or assignment table is kept.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

# A walk takes about ln(shards) jumps. One that would take more stops where it is,
# whatever the shard count, so it stays consistent too.
MAX_JUMPS = 64
ROWS_PER_GROUP = 2_000


def jump_shard(key: Column, shards: int) -> Column:
    """struct(shard, grown): the key's shard among ``shards``, and among one more."""
    def jump(at, i):
        uniform = (F.shiftrightunsigned(F.xxhash64(key, i), 11) + 1) / F.lit(float(2 ** 53))
        beyond = F.least(F.floor((at["next"] + 1) / uniform), F.lit(shards + 1)).cast("int")
        return F.when(at["next"] < shards, F.struct(at["next"].alias("shard"), beyond.alias("next"))).otherwise(at)

    begin = F.struct(F.lit(0).alias("shard"), F.lit(0).alias("next"))
    return F.aggregate(F.sequence(F.lit(1), F.lit(min(shards, MAX_JUMPS))), begin, jump, lambda at: F.struct(
        at["shard"].alias("shard"), F.when(at["next"] == shards, shards).otherwise(at["shard"]).alias("grown")))


def assign_shards(docs: DataFrame, shards: int = 16, key: str = "doc_id", text: str = "text") -> DataFrame:
    """Every document's key with size, checksum, ``shard``, ``slot`` and ``grown_shard``.

    ``size`` is the text's UTF-8 bytes plus one; a null text counts as empty.
    ``slot`` numbers a shard's documents from 0 without gaps, by groups of
    about 2,000 keys, so no task sorts a whole shard. Null keys share one shard.
    Rows with the same key share a shard and get different slots.
    """
    groups = max(1, -(-docs.count() // (shards * ROWS_PER_GROUP)))
    body = F.coalesce(F.col(text), F.lit(""))
    placed = docs.select(
        key, (F.octet_length(body) + 1).cast("long").alias("size"), F.crc32(body).alias("text_crc32"),
        jump_shard(F.col(key), shards).alias("to"),
        F.pmod(F.xxhash64(F.lit("slot"), F.col(key)), F.lit(groups)).alias("group"))
    placed = placed.select(key, "size", "text_crc32", "to.shard", "to.grown", "group")
    before = Window.partitionBy("shard").orderBy("group").rowsBetween(Window.unboundedPreceding, -1)
    offsets = placed.groupBy("shard", "group").count().select(
        "shard", "group", F.coalesce(F.sum("count").over(before), F.lit(0)).alias("offset"))
    within = Window.partitionBy("shard", "group").orderBy(key, "text_crc32", "size")
    return (placed.withColumn("place", F.row_number().over(within)).join(offsets, ["shard", "group"])
            .select(key, "size", "text_crc32", F.lit("key").alias("law"), "shard",
                    (F.col("offset") + F.col("place") - 1).alias("slot"), F.col("grown").alias("grown_shard")))
