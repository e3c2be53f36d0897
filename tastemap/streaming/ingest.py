"""Exactly-once ingest of the rating feed into typed and quarantine tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tastemap.session import scratch_path
from tastemap.sources.tables import table_path
from tastemap.streaming.feed import classified_stream, read_feed_stream, run_to_end, with_trigger


def start_ingest(spark: SparkSession, feed_path: str, out_dir: str, checkpoint_dir: str,
                 max_files_per_trigger: int | None = None, trigger: dict | None = None):
    """Start the two sinks: valid rows to ``out_dir/ratings``, rejects to ``out_dir/quarantine``.

    Both use Spark's file sink, whose commit log makes each epoch's files
    visible exactly once, and keep their own checkpoint; late lines are
    appended whatever their lateness (no watermark drops them).
    """
    classified = classified_stream(read_feed_stream(spark, feed_path, max_files_per_trigger))
    valid = (classified.where(F.col("reason").isNull())
             .select("offset", "user_id", "item_id", "rating", "ts", "arrived"))
    rejects = (classified.where(F.col("reason").isNotNull())
               .select("offset", "value", "reason", "arrived"))
    queries = []
    for name, frame in (("ratings", valid), ("quarantine", rejects)):
        writer = (frame.writeStream.format("parquet")
                  .option("checkpointLocation", f"{checkpoint_dir}/{name}"))
        queries.append(with_trigger(writer, trigger).start(f"{out_dir}/{name}"))
    return queries


def ingest_feed(spark: SparkSession, feed_path: str, out_dir: str, checkpoint_dir: str,
                max_files_per_trigger: int | None = None) -> DataFrame:
    """Process everything landed so far; returns the typed ratings table."""
    for query in start_ingest(spark, feed_path, out_dir, checkpoint_dir, max_files_per_trigger):
        run_to_end(query)
    return spark.read.parquet(f"{out_dir}/ratings")


def ingest_rating_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest a data folder's ``rating_feed`` into a fresh ratings table."""
    root = scratch_path(spark, "ingest")
    return ingest_feed(spark, table_path(data_dir, "rating_feed"), f"{root}/tables",
                       f"{root}/checkpoints")
