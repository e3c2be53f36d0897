"""Positions of regular-expression matches, as Spark SQL expressions."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

CONTEXT_CHARS = 40


def with_matches(df: DataFrame, text: str, patterns: dict[str, str]) -> DataFrame:
    """Add one array column per named pattern with its leftmost non-overlapping matches.

    Elements are struct(start, stop, value, before, after): code-point offsets
    (stop exclusive), the matched text and up to 40 characters on either side.
    A null text has no matches. The text between matches is only cut out of
    documents that have any.
    """
    rest = df.columns
    found = df.select("*", *[F.regexp_extract_all(F.coalesce(F.col(text), F.lit("")), F.lit(p), F.lit(0))
                             .alias(f"_found_{name}") for name, p in patterns.items()])
    return found.select(*rest, *[_located(F.col(text), F.col(f"_found_{name}"), p).alias(name)
                                 for name, p in patterns.items()])


def running(values: Column, merge: Callable[[Column, Column], Column]) -> Column:
    """Running totals of an array, by an associative ``merge`` that ignores null on its right.

    Every pass doubles how far back a total reaches, so 20 passes serve a million values.
    """
    passes = F.slice(F.array(*[F.lit(2 ** i) for i in range(31)]), F.lit(1), F.ceil(F.log2(F.greatest(F.size(values), F.lit(1)))).cast("int"))
    return F.aggregate(passes, values, lambda acc, back: F.transform(acc, lambda x, i: merge(x, F.get(acc, i - back))))


def _sum(a: Column, b: Column) -> Column:
    return a + F.coalesce(b, F.lit(0))


def _located(text: Column, values: Column, pattern: str) -> Column:
    """Matches with offsets, from the lengths of the matches and of the gaps between them."""
    gaps = F.split(text, pattern, -1)
    edges = F.transform(gaps, lambda g: F.struct(
        F.length(g).alias("size"), F.right(g, F.lit(CONTEXT_CHARS)).alias("tail"),
        F.left(g, F.lit(CONTEXT_CHARS)).alias("head")))
    parts = F.arrays_zip(values.alias("value"), edges.alias("gap"),
                         F.slice(edges, 2, F.size(values)).alias("next"))
    sized = F.transform(F.slice(parts, 1, F.size(values)), lambda p: F.struct(
        (p["gap"]["size"] + F.length(p["value"])).alias("size"), p["value"].alias("value"),
        p["gap"]["tail"].alias("before"), p["next"]["head"].alias("after")))
    placed = let(sized, lambda own: F.zip_with(own, running(F.transform(own, lambda p: p["size"]), _sum), lambda p, stop: F.struct(
        (stop - F.length(p["value"])).alias("start"), stop.alias("stop"), p["value"].alias("value"),
        p["before"].alias("before"), p["after"].alias("after"))))
    return F.when(F.size(values) > 0, placed).otherwise(
        F.expr("cast(array() as array<struct<start:int,stop:int,value:string,before:string,after:string>>)"))


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """``body(value)``, with the value computed once even where ``body`` uses it for every element of an array."""
    return F.get(F.transform(F.array(value), body), F.lit(0))


def apart_from(spans: Column, others: Column) -> Column:
    """Those ``spans`` that overlap none of the ``others``. The spans are in order and don't overlap each other."""
    end = F.lit(2 ** 31 - 1)

    def mark(own: bool):
        return lambda s: F.struct(s["start"].alias("start"), F.lit(own).alias("own"), s["stop"].alias("stop"))

    def flags(marks: Column) -> Column:
        reached = running(F.transform(marks, lambda m: F.when(m["own"], 0).otherwise(m["stop"])), F.greatest)
        ahead = F.reverse(running(F.reverse(F.transform(marks, lambda m: F.when(m["own"], end).otherwise(m["start"]))), F.least))
        seen = F.filter(F.arrays_zip(marks.alias("mark"), reached.alias("reached"), ahead.alias("ahead")), lambda z: z["mark"]["own"])
        return F.transform(seen, lambda z: (z["reached"] <= z["mark"]["start"]) & (z["ahead"] >= z["mark"]["stop"]))

    marks = F.array_sort(F.concat(F.transform(spans, mark(True)), F.transform(others, mark(False))))
    free = F.filter(F.arrays_zip(spans.alias("span"), let(marks, flags).alias("free")), lambda z: z["free"])
    return F.when((F.size(spans) > 0) & (F.size(others) > 0), F.transform(free, lambda z: z["span"])).otherwise(spans)


CHUNK_CHARS = 512


def replace_spans(text: Column, spans: Column, label: Callable[[Column], Column]) -> Column:
    """The text with ``label(span)`` in place of every span. The first of several overlapping spans covers them all.

    The text is cut into short chunks once, so that no span needs to look for its place from the text's beginning.
    """
    def between(chunks: Column, start: Column, stop: Column) -> Column:
        first, last = F.floor(start / CHUNK_CHARS).cast("int"), F.floor(stop / CHUNK_CHARS).cast("int")
        begin, end = start - first * CHUNK_CHARS, stop - last * CHUNK_CHARS
        head, tail = F.coalesce(F.get(chunks, first), F.lit("")), F.coalesce(F.get(chunks, last), F.lit(""))
        return F.when(first == last, F.substring(head, begin + 1, end - begin)).otherwise(F.concat(
            F.substring(head, begin + 1, F.lit(CHUNK_CHARS)), F.array_join(F.slice(chunks, first + 2, last - first - 1), ""),
            F.substring(tail, F.lit(1), end)))

    def joined(chunks: Column, ordered: Column) -> Column:
        reached = F.concat(F.array(F.lit(0)), running(F.transform(ordered, lambda s: s["stop"]), F.greatest))
        gaps = F.filter(F.arrays_zip(ordered.alias("span"), reached.alias("from")),
                        lambda g: g["span"].isNull() | (g["span"]["start"] >= g["from"]))
        return F.array_join(F.transform(gaps, lambda g: F.when(g["span"].isNull(), between(chunks, g["from"], F.length(text))).otherwise(
            F.concat(between(chunks, g["from"], g["span"]["start"]), label(g["span"])))), "")

    chunks = F.regexp_extract_all(text, F.lit(f"(?s).{{1,{CHUNK_CHARS}}}"), F.lit(0))
    return let(chunks, lambda c: let(F.array_sort(spans), lambda ordered: joined(c, ordered)))


def span_list(spans: Column) -> Column:
    """``kind:start:stop`` of every span (struct with start, rank, stop, kind), comma-joined in order."""
    return F.array_join(F.transform(F.array_sort(spans), lambda s: F.concat_ws(
        ":", s["kind"], s["start"].cast("string"), s["stop"].cast("string"))), ",")


def as_spans(matches: Column, kind: str, rank: int) -> Column:
    """Matches as sortable spans: by start, then by the rank of their kind."""
    return F.transform(matches, lambda m: F.struct(
        m["start"].alias("start"), F.lit(rank).alias("rank"), m["stop"].alias("stop"), F.lit(kind).alias("kind")))


def count_of(spans: Column, kind: str) -> Column:
    """How many of the spans are of one kind."""
    return F.size(F.filter(spans, lambda s: s["kind"] == kind)).cast("long")
