"""User and item factors kept current between trainings, from the feed stream.

A user's factors against fixed item factors solve the user's normal equations, which are sums over
their ratings; likewise for items. So an epoch adds what its ratings change to the sums of the users and
items they belong to, and solves only those anew. A first rating of a pair adds one to the count
and its outer product to the matrix; a later rating only changes the right-hand side.

Two epoch-folder tables lie under the output root:

* ``current/batch_id=N`` - the latest line of every pair that the epoch changed
* ``factors/batch_id=N`` - new sums and factors of every user and item that it changed

Readers take each key's newest row. An epoch reads only earlier epochs' folders, so a
replayed epoch rewrites exactly the same rows.
"""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tastemap.operators.factors import factor_rank, solved
from tastemap.session import scratch_path
from tastemap.sources.tables import read_factors, table_path
from tastemap.streaming.feed import read_epochs, read_feed_stream, run_to_end, valid_stream, with_trigger

CURRENT_SCHEMA = "user_id bigint, item_id bigint, latest struct<ts:bigint,offset:bigint,rating:double>"
FACTORS_SCHEMA = "side string, id bigint, n bigint, gram array<double>, rhs array<double>, features array<double>"
REG = 0.1


def _newest(rows: DataFrame, keys: list[str]) -> DataFrame:
    """Each key's row of the latest epoch."""
    values = [c for c in rows.columns if c not in [*keys, "batch_id"]]
    newest = F.max_by(F.struct(*values), "batch_id").alias("_row")
    return rows.groupBy(*keys).agg(newest).select(*keys, "_row.*")


def changed_sums(changes: DataFrame, fixed: DataFrame, side: str, other: str, rank: int) -> DataFrame:
    """What ``changes`` (user_id, item_id, more, gain) add to each id's normal equations: side, id, n, gram, rhs.

    ``more`` is 1 for a pair's first rating and 0 for a later one; ``gain`` is the change of its rating.
    """
    y = [F.get("_y", F.lit(a)).cast("double") for a in range(rank)]
    joined = changes.join(fixed.select(F.col("id").alias(f"{other}_id"), F.col("features").alias("_y")), f"{other}_id")
    gram = [F.sum(F.col("more") * y[a] * y[b]) for a in range(rank) for b in range(a, rank)]
    return joined.groupBy(F.lit(side).alias("side"), F.col(f"{side}_id").alias("id")).agg(
        F.sum("more").cast("bigint").alias("n"), F.array(*gram).alias("gram"), F.array(*[F.sum(F.col("gain") * v) for v in y]).alias("rhs"))


def epoch_processor(root: str, user_factors: DataFrame, item_factors: DataFrame, reg: float = REG):
    """foreachBatch function that updates the factors of the users and items in an epoch."""
    rank = factor_rank(item_factors)

    def process(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession

        def earlier(name: str, schema: str) -> DataFrame:
            return read_epochs(spark, f"{root}/{name}", schema).where(F.col("batch_id") < batch_id)

        lines = batch.groupBy("user_id", "item_id").agg(F.max(F.struct("ts", "offset", "rating")).alias("latest"))
        before = earlier("current", CURRENT_SCHEMA).groupBy("user_id", "item_id").agg(F.max("latest").alias("before"))
        changed = (lines.join(before, ["user_id", "item_id"], "left").where("before is null or latest > before")
                   .persist(StorageLevel.MEMORY_AND_DISK))
        try:
            changed.drop("before").write.mode("overwrite").parquet(f"{root}/current/batch_id={batch_id}")
            changes = changed.select("user_id", "item_id", F.col("before").isNull().cast("int").alias("more"),
                                     (F.col("latest.rating") - F.coalesce("before.rating", F.lit(0.0))).alias("gain"))
            added = (changed_sums(changes, item_factors, "user", "item", rank)
                     .unionByName(changed_sums(changes, user_factors, "item", "user", rank)))
            known = _newest(earlier("factors", FACTORS_SCHEMA).drop("features"), ["side", "id"]).toDF("side", "id", "_n", "_gram", "_rhs")

            def total(name: str) -> F.Column:
                return F.when(F.col("_n").isNull(), F.col(name)).otherwise(F.zip_with(name, f"_{name}", lambda a, b: a + b)).alias(name)

            sums = added.join(known, ["side", "id"], "left").select(
                "side", "id", (F.col("n") + F.coalesce("_n", F.lit(0))).alias("n"), total("gram"), total("rhs"))
            sums.withColumn("features", solved(rank, reg)).write.mode("overwrite").parquet(f"{root}/factors/batch_id={batch_id}")
        finally:
            changed.unpersist()
    return process


def start_current_factors(spark: SparkSession, feed_path: str, root: str, checkpoint_dir: str, user_factors: DataFrame,
                          item_factors: DataFrame, max_files_per_trigger: int | None = None, trigger: dict | None = None):
    valid = valid_stream(read_feed_stream(spark, feed_path, max_files_per_trigger))
    writer = (valid.writeStream.foreachBatch(epoch_processor(root, user_factors, item_factors))
              .option("checkpointLocation", checkpoint_dir))
    return with_trigger(writer, trigger).start()


def read_current_factors(spark: SparkSession, root: str) -> DataFrame:
    """The newest factors of every user and item: side, id, n, features (to 9 decimals)."""
    rows = read_epochs(spark, f"{root}/factors", FACTORS_SCHEMA).select("side", "id", "n", "features", "batch_id")
    return _newest(rows, ["side", "id"]).withColumn("features", F.transform("features", lambda x: F.round(x, 9)))


def stream_current_factors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the factor stream over a data folder's feed and saved factors; return the current factors."""
    root = scratch_path(spark, "current-factors")
    run_to_end(start_current_factors(spark, table_path(data_dir, "rating_feed"), f"{root}/state", f"{root}/checkpoint",
                                     read_factors(spark, data_dir, "user"), read_factors(spark, data_dir, "item")))
    return read_current_factors(spark, f"{root}/state")
