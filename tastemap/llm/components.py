"""Connected components of a link table."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tastemap.session import materialize


def connected_components(links: DataFrame, a: str, b: str) -> DataFrame:
    """``id`` and ``root`` (the component's smallest id) of everything that has a link.

    Each round gives every node the smallest label among its neighbours and
    then that label's own label, so distances shrink by more than half. Labels are
    written under the checkpoint folder every round, so a lost executor costs
    no more than the round at hand.
    """
    both = materialize(links.select(F.col(a).alias("id"), F.col(b).alias("other"))
                       .union(links.select(b, a)).distinct(), "links")
    labels = materialize(both.groupBy("id").agg(F.min("other").alias("m"))
                         .select("id", F.least("id", "m").alias("root")), "labels")
    while True:
        near = (both.join(labels.withColumnRenamed("id", "other"), "other")
                .groupBy("id").agg(F.min("root").alias("near")))
        lower = labels.join(near, "id").select("id", "root", F.least("root", "near").alias("low"))
        above = labels.select(F.col("id").alias("low"), F.col("root").alias("top"))
        labels = materialize(lower.join(above, "low").select(
            "id", F.least("low", "top").alias("root"), (F.least("low", "top") < F.col("root")).alias("moved")), "labels")
        if not labels.where("moved").head(1):
            return labels.select("id", "root")
        labels = labels.select("id", "root")
