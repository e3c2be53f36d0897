"""A current-rating table kept up to date from the feed stream.

The stream is aggregated per (user_id, item_id) with Spark's stateful
streaming aggregation: the latest line by (ts, offset) and the line count.
In update mode each epoch emits only the keys it changed, and the sink
writes them to that epoch's folder. Both aggregates only grow, so the
current row of a key is the maximum over everything written for it; this
makes the table independent of arrival order and batch boundaries, and a
replayed or half-written epoch harmless.

Every ``compact_every`` epochs the merged table (one row per key) is written
as a snapshot in a fresh folder and committed with a marker that names the folder; readers
merge the newest committed snapshot with the epochs after it only.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tastemap.session import scratch_path
from tastemap.sources.tables import table_path
from tastemap.streaming.feed import (
    commit_snapshot, new_snapshot_folder, newest_snapshot, read_epochs, read_feed_stream, run_to_end,
    valid_stream, with_trigger)

UPDATES_SCHEMA = ("user_id bigint, item_id bigint, "
                  "latest struct<ts:bigint,offset:bigint,rating:double>, n_lines bigint")
COMPACT_EVERY = 10


def current_updates(valid: DataFrame) -> DataFrame:
    """Per (user_id, item_id): latest line by ts then offset, and n_lines."""
    return (valid.groupBy("user_id", "item_id")
            .agg(F.max(F.struct("ts", "offset", "rating")).alias("latest"),
                 F.count(F.lit(1)).alias("n_lines")))


def _merge(rows: DataFrame) -> DataFrame:
    return (rows.groupBy("user_id", "item_id")
            .agg(F.max("latest").alias("latest"), F.max("n_lines").alias("n_lines")))


def merged_updates(spark: SparkSession, out_dir: str, epoch: int | None = None) -> DataFrame:
    """One row per key (user_id, item_id, latest, n_lines) over all epochs.

    While ``epoch`` is being written, only it and what came before count, and only
    snapshots older than it: a replayed epoch never reads what it is about to replace.
    """
    snap = newest_snapshot(spark, f"{out_dir}/snapshots", epoch)
    epochs = read_epochs(spark, f"{out_dir}/updates", UPDATES_SCHEMA)
    if epoch is not None:
        epochs = epochs.where(F.col("batch_id") <= epoch)
    if snap is None:
        return _merge(epochs.drop("batch_id"))
    rows = epochs.where(F.col("batch_id") > snap["batch_id"]).drop("batch_id")
    return _merge(spark.read.schema(UPDATES_SCHEMA).parquet(snap["folder"]).unionByName(rows))


def upsert_writer(out_dir: str, compact_every: int = COMPACT_EVERY):
    """foreachBatch sink: the epoch's changed keys, then a periodic committed snapshot."""
    def write(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(f"{out_dir}/updates/batch_id={batch_id}")
        if compact_every and (batch_id + 1) % compact_every == 0:
            folder = new_snapshot_folder(f"{out_dir}/snapshots", batch_id)
            merged_updates(batch.sparkSession, out_dir, batch_id).write.parquet(folder)
            commit_snapshot(batch.sparkSession, f"{out_dir}/snapshots", batch_id, folder)
    return write


def start_current_ratings(spark: SparkSession, feed_path: str, out_dir: str,
                          checkpoint_dir: str, max_files_per_trigger: int | None = None,
                          trigger: dict | None = None, compact_every: int = COMPACT_EVERY):
    updates = current_updates(valid_stream(
        read_feed_stream(spark, feed_path, max_files_per_trigger)))
    writer = (updates.writeStream.outputMode("update")
              .foreachBatch(upsert_writer(out_dir, compact_every))
              .option("checkpointLocation", checkpoint_dir))
    return with_trigger(writer, trigger).start()


def read_current_ratings(spark: SparkSession, out_dir: str) -> DataFrame:
    """The merged table: user_id, item_id, rating, ts, updated_offset, n_lines."""
    merged = merged_updates(spark, out_dir)
    return merged.select("user_id", "item_id", F.col("latest.rating").alias("rating"),
                         F.col("latest.ts").alias("ts"),
                         F.col("latest.offset").alias("updated_offset"), "n_lines")


def upsert_current_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the current-rating stream over a data folder's feed; return the table."""
    root = scratch_path(spark, "current")
    run_to_end(start_current_ratings(spark, table_path(data_dir, "rating_feed"),
                                     f"{root}/table", f"{root}/checkpoint"))
    return read_current_ratings(spark, f"{root}/table")
