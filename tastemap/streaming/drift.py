"""A saved factor model's error on newly arriving ratings, month by month.

Every epoch scores its own lines and writes them once. A line that is delivered again may land in any
later epoch; readers count the delivery of lowest offset, in the month in which that one arrived.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tastemap.operators.evaluation import predict_with_factors
from tastemap.session import scratch_path
from tastemap.sources.tables import read_factors, table_path
from tastemap.streaming.feed import epoch_writer, read_epochs, read_feed_stream, run_to_end, valid_stream, with_trigger

SCORED_SCHEMA = "user_id bigint, item_id bigint, rating double, ts bigint, offset bigint, month date, prediction double"
DAY_MICROS = 86_400_000_000


def start_model_drift(spark: SparkSession, feed_path: str, out_dir: str, checkpoint_dir: str, user_factors: DataFrame,
                      item_factors: DataFrame, max_files_per_trigger: int | None = None, trigger: dict | None = None):
    valid = valid_stream(read_feed_stream(spark, feed_path, max_files_per_trigger))
    # The month in UTC, whatever the session's time zone.
    month = F.trunc(F.date_from_unix_date(F.floor(F.unix_micros("arrived") / DAY_MICROS).cast("int")), "month")
    scored = predict_with_factors(valid.withColumn("month", month).drop("arrived"), user_factors, item_factors, how="left")
    writer = scored.writeStream.foreachBatch(epoch_writer(out_dir)).option("checkpointLocation", checkpoint_dir)
    return with_trigger(writer, trigger).start()


def read_model_drift(spark: SparkSession, out_dir: str) -> DataFrame:
    """Per month: month, n_ratings, n_scored, model_rmse, and mean_rmse of always guessing the scored lines' mean."""
    first = F.min_by(F.struct("month", "prediction"), "offset").alias("first")
    lines = (read_epochs(spark, out_dir, SCORED_SCHEMA).groupBy("user_id", "item_id", "rating", "ts").agg(first)
             .select("rating", "first.*"))
    scored = F.when(F.col("prediction").isNotNull(), F.col("rating"))
    return lines.groupBy("month").agg(
        F.count("*").alias("n_ratings"), F.count("prediction").alias("n_scored"),
        F.round(F.sqrt(F.avg(F.pow(F.col("prediction") - F.col("rating"), 2))), 6).alias("model_rmse"),
        F.round(F.sqrt(F.var_pop(scored)), 6).alias("mean_rmse"))


def stream_model_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the drift stream over a data folder's feed and saved factors; return the monthly errors."""
    root = scratch_path(spark, "model-drift")
    run_to_end(start_model_drift(spark, table_path(data_dir, "rating_feed"), f"{root}/out", f"{root}/checkpoint",
                                 read_factors(spark, data_dir, "user"), read_factors(spark, data_dir, "item")))
    return read_model_drift(spark, f"{root}/out")
