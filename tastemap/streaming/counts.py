"""Running counts over the feed stream: ratings, distinct ids, splits, rejects.

Small complete-mode aggregates (per split, per reject reason, the total)
rewrite their whole result each epoch into that epoch's folder; readers take
the newest epoch. Distinct users and items are kept by streaming
deduplication into an exactly-once file sink, so the state and the sink
hold each id once however often it is seen.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tastemap.operators.splits import SPLITS, one_row_per_split, split_of
from tastemap.session import scratch_path
from tastemap.sources.tables import table_path
from tastemap.streaming.feed import (
    classified_stream, epoch_writer, latest_epoch, read_epochs, read_feed_stream,
    run_to_end, valid_stream, with_trigger)


def _complete(frame: DataFrame, out_dir: str, checkpoint_dir: str, trigger: dict | None = None):
    writer = (frame.writeStream.outputMode("complete").foreachBatch(epoch_writer(out_dir))
              .option("checkpointLocation", checkpoint_dir))
    return with_trigger(writer, trigger).start()


def start_split_counts(spark, feed_path, out_dir, checkpoint_dir, max_files_per_trigger=None,
                       trigger=None):
    valid = valid_stream(read_feed_stream(spark, feed_path, max_files_per_trigger))
    counts = valid.groupBy(split_of(F.col("ts")).alias("split")).agg(F.count(F.lit(1)).alias("n"))
    return _complete(counts, out_dir, checkpoint_dir, trigger)


def read_split_counts(spark: SparkSession, out_dir: str) -> DataFrame:
    """Three rows, split and n; a split no line reached has n = 0."""
    last = latest_epoch(read_epochs(spark, out_dir, "split string, n bigint"))
    wide = last.agg(*[F.coalesce(F.sum(F.when(F.col("split") == s, F.col("n"))), F.lit(0))
                      .cast("bigint").alias(f"{s}_n") for s in SPLITS])
    return one_row_per_split(wide, ["n"])


def start_reject_counts(spark, feed_path, out_dir, checkpoint_dir, max_files_per_trigger=None,
                        trigger=None):
    lines = classified_stream(read_feed_stream(spark, feed_path, max_files_per_trigger))
    counts = (lines.groupBy(F.coalesce(F.col("reason"), F.lit("valid")).alias("reason"))
              .agg(F.count(F.lit(1)).alias("n")))
    return _complete(counts, out_dir, checkpoint_dir, trigger)


def read_reject_counts(spark: SparkSession, out_dir: str) -> DataFrame:
    return latest_epoch(read_epochs(spark, out_dir, "reason string, n bigint"))


def start_rating_stats(spark, feed_path, out_dir, checkpoint_dir, max_files_per_trigger=None,
                       trigger=None):
    """Two queries: the running line count, and the distinct user and item ids."""
    valid = valid_stream(read_feed_stream(spark, feed_path, max_files_per_trigger))
    total = valid.agg(F.count(F.lit(1)).alias("n_ratings"))
    ids = (valid.select(F.inline(F.array(
        F.struct(F.lit("user").alias("kind"), F.col("user_id").alias("id")),
        F.struct(F.lit("item").alias("kind"), F.col("item_id").alias("id")))))
        .dropDuplicates(["kind", "id"]))
    q_total = _complete(total, f"{out_dir}/total", f"{checkpoint_dir}/total", trigger)
    q_ids = with_trigger(ids.writeStream.format("parquet")
                         .option("checkpointLocation", f"{checkpoint_dir}/ids"),
                         trigger).start(f"{out_dir}/ids")
    return [q_total, q_ids]


def read_rating_stats(spark: SparkSession, out_dir: str) -> DataFrame:
    total = latest_epoch(read_epochs(spark, f"{out_dir}/total", "n_ratings bigint"))
    total = total.agg(F.coalesce(F.sum("n_ratings"), F.lit(0)).cast("bigint").alias("n_ratings"))
    ids = spark.read.schema("kind string, id bigint").parquet(f"{out_dir}/ids")
    distinct = ids.agg(F.count(F.when(F.col("kind") == "user", 1)).alias("n_users"),
                       F.count(F.when(F.col("kind") == "item", 1)).alias("n_items"))
    return total.crossJoin(distinct)


def _run(spark, data_dir, name, start, read):
    root = scratch_path(spark, name)
    queries = start(spark, table_path(data_dir, "rating_feed"), f"{root}/out", f"{root}/checkpoint")
    for query in queries if isinstance(queries, list) else [queries]:
        run_to_end(query)
    return read(spark, f"{root}/out")


def stream_split_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    return _run(spark, data_dir, "split-counts", start_split_counts, read_split_counts)


def stream_reject_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    return _run(spark, data_dir, "reject-counts", start_reject_counts, read_reject_counts)


def stream_rating_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    return _run(spark, data_dir, "rating-stats", start_rating_stats, read_rating_stats)
