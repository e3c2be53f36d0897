"""Fingerprint documents with bottom-k sketches, in Spark SQL expressions.

A sketch holds the 128 smallest hashes of a text's 5-word shingles, in order.
Sketches of parts merge into the sketch of the whole. Two sketches estimate how
alike two texts are, how much of one lies in the other, and how many
different shingles a text has, with a standard error below 0.05 for likeness.
"""

from __future__ import annotations

from pyspark.ml.feature import Bucketizer
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

SIZE = 128
SHINGLE = 5
WORD = r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+"


def with_sketch(docs: DataFrame, text: str, name: str, size: int = SIZE) -> DataFrame:
    """Add the sketch of a text column as array<bigint>.

    A text of fewer than five words has one shingle of all its words. Null
    and wordless texts have an empty sketch.
    """
    rest = docs.columns
    words = docs.select("*", F.regexp_extract_all(F.lower(F.coalesce(F.col(text), F.lit(""))), F.lit(WORD), F.lit(0)).alias("_words"))
    # Beyond the end get() is null, which leaves a hash as it is.
    hashes = F.transform(F.col("_words"), lambda w, i: F.xxhash64(w, *[F.get("_words", i + j) for j in range(1, SHINGLE)]))
    hashed = words.select("*", F.slice(hashes, F.lit(1), F.greatest(F.size("_words") - (SHINGLE - 1), F.least(
        F.size("_words"), F.lit(1)))).alias("_hashes"))
    return hashed.select(*rest, F.slice(F.array_sort(F.array_distinct("_hashes")), 1, size).alias(name))


def merge_sketches(sketches: DataFrame, by: list[str], sketch: str, size: int = SIZE) -> DataFrame:
    """The sketch of everything in each group, from the sketches of its parts.

    Distinct hashes are shuffled once. Then only a group's ``size`` smallest leave a task, so no task gathers a large group.
    """
    hashes = sketches.select(*by, F.explode(sketch).alias("h")).distinct()
    rank = F.row_number().over(Window.partitionBy(*by).orderBy("h"))
    return (hashes.withColumn("_rank", rank).where(F.col("_rank") <= size)
            .groupBy(*by).agg(F.array_sort(F.collect_list("h")).alias(sketch)))


def _union(a: Column, b: Column, size: int) -> Column:
    return F.slice(F.array_sort(F.array_union(a, b)), 1, size)


def resemblance(a: Column, b: Column, size: int = SIZE) -> Column:
    """Estimated Jaccard similarity; 1 for two empty sketches."""
    both = _union(a, b, size)
    return F.when(F.size(both) == 0, F.lit(1.0)).otherwise(
        F.size(F.array_intersect(F.array_intersect(both, a), b)) / F.size(both)).cast("double")


def distinct_shingles(a: Column, size: int = SIZE) -> Column:
    """Estimated number of different shingles; exact below ``size``."""
    largest = (F.element_at(a, -1).cast("double") + 2.0 ** 63) / 2.0 ** 64
    return F.when(F.size(a) < size, F.size(a).cast("double")).otherwise((size - 1) / largest)


def containment(a: Column, b: Column, size: int = SIZE) -> Column:
    """Estimated share of a's shingles that b has; 1 for an empty a."""
    shared = resemblance(a, b, size) * distinct_shingles(_union(a, b, size), size)
    return F.when(F.size(a) == 0, F.lit(1.0)).otherwise(F.least(F.lit(1.0), shared / distinct_shingles(a, size)))


def printed(sketch: Column) -> Column:
    """A sketch as hexadecimal text; equal texts print alike."""
    return F.array_join(F.transform(sketch, lambda h: F.lower(F.hex(h))), ",")


def with_next(docs: DataFrame, key: str, text: str, rows_per_range: int = 500, most_ranges: int = 20_000) -> DataFrame:
    """Key, ``body``, ``sketch``, and ``next_body`` and ``next_sketch`` of the document with the next lower key.

    The lowest key is followed by the highest; null keys come last. Documents
    are dealt once, by ranges of keys with about equally many rows. The first of
    each range also goes to the range before it, so no task needs all rows.
    """
    spark = docs.sparkSession
    rows = docs.select(F.col(key).alias("key"), F.coalesce(F.col(text), F.lit("")).alias("body"),
                       (-F.col(key).cast("double")).alias("_order"))
    ranges = min(most_ranges, rows.count() // rows_per_range)
    cuts = sorted(set(rows.select("_order").approxQuantile("_order", [i / ranges for i in range(1, ranges)], 0.2 / ranges))) if ranges > 1 else []
    if cuts:
        rows = Bucketizer(splits=[float("-inf"), *cuts, float("inf")], inputCol="_order", outputCol="_range",
                          handleInvalid="keep").transform(rows).withColumn("_range", F.col("_range").cast("int"))
    else:
        rows = rows.withColumn("_range", F.lit(0))
    # At most one row a range: the ranges' highest keys, each with the range that ends just above it.
    heads = rows.groupBy("_range").agg(F.max("key").alias("key")).orderBy("_range").collect()
    guests = spark.createDataFrame([(h["key"], heads[i - 1]["_range"]) for i, h in enumerate(heads)] or [(None, 0)],
                                   f"head {rows.schema['key'].dataType.simpleString()}, _before int")
    own = F.struct(F.col("_range"), F.lit(False).alias("_guest"))
    dealt = rows.join(F.broadcast(guests), F.col("key").eqNullSafe(F.col("head")), "left").select(
        "key", "body", F.explode(F.when(F.col("_before").isNull(), F.array(own)).otherwise(
            F.array(own, F.struct(F.col("_before").alias("_range"), F.lit(True).alias("_guest"))))).alias("_at"))
    sketched = with_sketch(dealt.select("key", "body", "_at.*").repartition("_range"), "body", "sketch")
    order = Window.partitionBy("_range").orderBy("_guest", F.desc_nulls_last("key"), "body")
    following = sketched.select("*", F.lead("body").over(order).alias("next_body"), F.lead("sketch").over(order).alias("next_sketch"))
    return following.where(~F.col("_guest")).drop("_guest", "_range")


def fingerprint_report(docs: DataFrame) -> DataFrame:
    """Fingerprint every document and an edited copy, and compare it with the copy and the next document.

    In the edited copy, the next document's beginning replaces the last third.
    """
    pairs = with_next(docs, "doc_id", "text")
    third = F.floor(F.length("body") / 3).cast("int")
    edited = F.concat(F.left("body", F.length("body") - third), F.left("next_body", third))
    both = with_sketch(pairs.withColumn("edited", edited), "edited", "edited_sketch")
    return both.select(
        F.col("key").alias("doc_id"), F.length("body").cast("long").alias("n_chars"), F.sha2("edited", 256).alias("edited_sha256"),
        printed(F.col("sketch")).alias("fingerprint"), printed(F.col("edited_sketch")).alias("edited_fingerprint"),
        resemblance(F.col("sketch"), F.col("edited_sketch")).alias("near_edited"),
        resemblance(F.col("sketch"), F.col("next_sketch")).alias("near_next"))
