"""Lines of the ``user::item::rating::ts`` rating log and personal profiles.

A line is valid when, trimmed of space, tab and CR around it and around each
field and split on '::', it has at least four fields: integer user and item
ids, a finite decimal rating and an integer timestamp; later fields are
ignored. Invalid lines are quarantined with the first failing check:

* ``fields`` - fewer than four fields (blank lines included)
* ``id``     - user or item id is not a 64-bit integer
* ``rating`` - the rating is not a finite decimal number
* ``ts``     - the timestamp is not a 64-bit integer
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tastemap.functions.text import as_finite_double, as_int64, field, split_trimmed

REASON_FIELDS = "fields"
REASON_ID = "id"
REASON_RATING = "rating"
REASON_TS = "ts"


def parse_rating_line(value: Column) -> Column:
    """Struct of the parsed fields and the reject reason (null when valid)."""
    fields = split_trimmed(value, "::")
    user = as_int64(field(fields, 0))
    item = as_int64(field(fields, 1))
    rating = as_finite_double(field(fields, 2))
    ts = as_int64(field(fields, 3))
    reason = (F.when(F.size(fields) < 4, F.lit(REASON_FIELDS))
              .when(user.isNull() | item.isNull(), F.lit(REASON_ID))
              .when(rating.isNull(), F.lit(REASON_RATING))
              .when(ts.isNull(), F.lit(REASON_TS)))
    return F.struct(user.alias("user_id"), item.alias("item_id"),
                    rating.alias("rating"), ts.alias("ts"), reason.alias("reason"))


def classify_rating_lines(lines: DataFrame) -> DataFrame:
    """Add the parsed fields and ``reason`` to every line of ``lines.value``."""
    return (lines.withColumn("_p", parse_rating_line(F.col("value")))
            .select("*", "_p.*").drop("_p"))


def feed_ratings(feed: DataFrame) -> DataFrame:
    """Valid rating-log lines as typed rows: offset, user_id, item_id, rating, ts.

    Repeated text at different offsets stays as separate rows.
    """
    return (classify_rating_lines(feed).where(F.col("reason").isNull())
            .select("offset", "user_id", "item_id", "rating", "ts"))


def feed_rejects(feed: DataFrame) -> DataFrame:
    """Quarantined rating-log lines: offset, value as stored, reason."""
    return (classify_rating_lines(feed).where(F.col("reason").isNotNull())
            .select("offset", "value", "reason"))


def profile_ratings(lines: DataFrame) -> DataFrame:
    """Valid personal-profile lines with rating > 0, repeats kept (lazy)."""
    return (classify_rating_lines(lines)
            .where(F.col("reason").isNull() & (F.col("rating") > 0))
            .select("user_id", "item_id", "rating", "ts"))


class NoPositiveRatingsError(ValueError):
    """Raised when a personal profile file holds no usable positive rating."""


def read_personal_ratings(lines: DataFrame) -> DataFrame:
    """Profile ratings, failing clearly when no positive rating remains.

    The check is one ``isEmpty`` probe; the rows themselves stay lazy.
    """
    ratings = profile_ratings(lines)
    if ratings.isEmpty():
        raise NoPositiveRatingsError(
            "no personal rating remains: every line is invalid or has rating <= 0")
    return ratings
