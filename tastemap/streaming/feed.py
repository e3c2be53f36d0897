"""The rating feed as a stream, and helpers shared by the streaming jobs."""

from __future__ import annotations

import re
import uuid


from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tastemap.sources.rating_lines import classify_rating_lines

FEED_SCHEMA = "offset bigint, arrived timestamp, value string"


def stream_path(path: str) -> str:
    """A path the file source accepts: folders as they are, a single file as a glob.

    The streaming file source watches folders; a single landed file is
    watched through a one-file glob on its own name.
    """
    if re.search(r"[*?\[{]", path) or not re.search(r"\.[A-Za-z0-9]+$", path.rstrip("/")):
        return path
    path = path.rstrip("/")
    return f"{path[:-1]}[{path[-1]}]"


def read_feed_stream(spark: SparkSession, path: str,
                     max_files_per_trigger: int | None = None) -> DataFrame:
    """Stream the landed feed (Parquet files of offset, arrived, value)."""
    reader = spark.readStream.schema(FEED_SCHEMA)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return reader.parquet(stream_path(path))


def classified_stream(feed: DataFrame) -> DataFrame:
    """Feed lines with parsed fields and a reject reason (null when valid)."""
    return classify_rating_lines(feed)


def valid_stream(feed: DataFrame) -> DataFrame:
    """Valid feed lines: offset, arrived, user_id, item_id, rating, ts."""
    return (classified_stream(feed).where(F.col("reason").isNull())
            .select("offset", "arrived", "user_id", "item_id", "rating", "ts"))


AVAILABLE_NOW = {"availableNow": True}


def with_trigger(writer, trigger: dict | None):
    """Apply a trigger given as keyword arguments of ``DataStreamWriter.trigger``.

    ``None`` means process everything landed so far and stop; a long-running
    deployment passes e.g. ``{"processingTime": "1 minute"}``.
    """
    return writer.trigger(**(trigger or AVAILABLE_NOW))


def run_to_end(query: StreamingQuery) -> None:
    """Wait for an available-now query and surface its failure, if any."""
    query.awaitTermination()
    error = query.exception()
    if error is not None:
        raise RuntimeError(f"streaming query {query.name or query.id} failed: {error}")


def epoch_writer(out_dir: str):
    """foreachBatch sink writing each epoch's rows to ``out_dir/batch_id=N``.

    A replayed epoch overwrites its own folder, so the sink is idempotent.
    """
    def write(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(f"{out_dir}/batch_id={batch_id}")
    return write


def read_epochs(spark: SparkSession, out_dir: str, schema: str) -> DataFrame:
    """All rows written by ``epoch_writer`` with their ``batch_id``; empty if none yet."""
    try:
        return spark.read.schema(f"{schema}, batch_id bigint").parquet(out_dir)
    except Exception as error:  # nothing written yet: the folder does not exist
        if "PATH_NOT_FOUND" in str(error) or "does not exist" in str(error):
            return spark.createDataFrame([], f"{schema}, batch_id bigint")
        raise


def latest_epoch(epochs: DataFrame) -> DataFrame:
    """Rows of the most recent epoch (for complete-mode results)."""
    last = epochs.agg(F.max("batch_id").alias("batch_id"))
    return epochs.join(last, "batch_id", "left_semi").drop("batch_id")


def new_snapshot_folder(base: str, epoch: int) -> str:
    """A fresh folder for a snapshot of everything up to ``epoch``, replayed or not."""
    return f"{base}/upto={epoch}-{uuid.uuid4().hex[:12]}"


def commit_snapshot(spark: SparkSession, base: str, epoch: int, folder: str) -> None:
    """Let readers use a finished snapshot: its marker names the folder."""
    spark.createDataFrame([(folder,)], "folder string").write.mode("overwrite").parquet(
        f"{base}/commits/batch_id={epoch}")


def newest_snapshot(spark: SparkSession, base: str, before: int | None = None) -> Row | None:
    """batch_id and folder of the newest committed snapshot, of those older than ``before`` if given."""
    commits = read_epochs(spark, f"{base}/commits", "folder string")
    if before is not None:
        commits = commits.where(F.col("batch_id") < before)
    return commits.orderBy(F.desc("batch_id")).first()
