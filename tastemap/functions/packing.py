"""Lists of ids as columns that take few bytes when they are shuffled.

Spark compresses what it shuffles, but finds little to compress in 64-bit ids. The high bits of a sorted
list's ids hardly change, so each id is split into 16, 16 and 32 bits that are kept in arrays of
their own. Any 64-bit id can be split. Ids of other types are kept as they are.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

HALF = 2 ** 15


def _short(bits: Column) -> Column:
    return (bits.bitwiseAND(F.lit(2 * HALF - 1)) - HALF).cast("smallint")


def packed_ids(ids: Column, kind: T.DataType) -> Column:
    """An array of ids of type ``kind`` as a struct of arrays; ``low`` has one entry per id."""
    if not isinstance(kind, T.LongType):
        return F.struct(ids.alias("low"))
    return F.struct(F.transform(ids, _short).alias("low"),
                    F.transform(ids, lambda i: _short(F.shiftright(i, 16))).alias("middle"),
                    F.transform(ids, lambda i: F.shiftright(i, 32).cast("int")).alias("high"))


def packed_slice(packed: Column, kind: T.DataType, start: Column) -> Column:
    """The packed ids from the 1-based place ``start`` on."""
    names = ("low", "middle", "high") if isinstance(kind, T.LongType) else ("low",)
    return F.struct(*[F.slice(packed[n], start, F.size(packed["low"])).alias(n) for n in names])


def unpacked_id(packed: Column, kind: T.DataType, low: Column, at: Column) -> Column:
    """The id at the 0-based place ``at``, whose entry of ``low`` is given."""
    if not isinstance(kind, T.LongType):
        return low
    return (F.shiftleft(F.get(packed["high"], at).cast("bigint"), 32)
            + F.shiftleft((F.get(packed["middle"], at) + F.lit(HALF)).cast("bigint"), 16) + (low + F.lit(HALF)))


def with_packed_values(lists: DataFrame, column: str) -> DataFrame:
    """Replace an array column by its distinct values and one byte per entry that says which; see ``packed_value``.

    Ratings repeat a few values. Lists of more than 128 different values keep them all, without ``codes``.
    """
    known, few = F.array_distinct(column), F.size("_known") <= 128
    code = F.transform(column, lambda v: (F.array_position("_known", v) - 1).cast("tinyint"))
    return lists.withColumn("_known", known).withColumn(column, F.struct(
        F.when(few, F.col("_known")).otherwise(F.col(column)).alias("known"), F.when(few, code).alias("codes"))).drop("_known")


def packed_value(packed: Column, at: Column) -> Column:
    """The value at the 0-based place ``at``."""
    return F.get(packed["known"], F.when(packed["codes"].isNull(), at).otherwise(F.get(packed["codes"], at).cast("int")))
