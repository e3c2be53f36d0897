"""Find credentials by pattern, and random-looking strings by a battery of tests, in Spark SQL.

Three patterns always count: an assignment to a secret-like name, a cloud
access key and a long hexadecimal string. Any other long string is tested if it mixes
letters and digits or has capitals. Its encoding (hexadecimal, base 32 or base 64)
is inferred from its characters; without digits, only the encoding's letters
count. Three tests ask whether it could have been drawn at random from that alphabet:

* chi-squared: all symbols are equally frequent;
* runs: the symbols move between the alphabet's halves as often as chance would;
* serial correlation: neighbouring symbols are unrelated.

A small p-value means structure, such as a path or an identifier made of words. The
Benjamini-Hochberg procedure decides which strings are dismissed as structured.
It runs separately in each band of lengths, since short strings carry less
evidence, so that among the strings dismissed in a band at most ``rate`` are
expected to be truly random. The rest are reported as ``random``.

Strings of small letters without digits are not tested: these tests can't tell them from long words.
"""

from __future__ import annotations

from itertools import chain

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tastemap.llm.match_spans import apart_from, as_spans, count_of, replace_spans, span_list, with_matches
from tastemap.llm.words import keeping_columns
from tastemap.session import materialize

NAMED = r"""(?i:password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?"""
PATTERNS = {
    "assign": NAMED + r"[A-Za-z0-9+/_.=-]+",
    "access": r"AKIA[A-Z0-9]+",
    "hex": r"[0-9a-f]{32,}",
    "random": r"(?<![A-Za-z0-9+/_-])[A-Za-z0-9+/_-]{20,}+={0,2}",
}
KINDS = list(PATTERNS)
HEX = "0123456789abcdef"
BASE32 = "ABCDEFGHIJKLMNOPQRSTUVWXYZ234567"
BASE64 = "ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789+/"
CAPITALS = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
LETTERS = CAPITALS + CAPITALS.lower()
BANDS = (32, 48, 96)  # lengths at which a new band begins
GRID = 20  # steps per power of ten to which p-values are rounded up


def alphabet_of(value: Column) -> Column:
    """The alphabet a string is written in; null if it has no letters, or neither digits nor capitals."""
    return (F.when(~value.rlike("[A-Za-z]"), F.lit(None))
            .when(value.rlike("^[A-Z]+$"), F.lit(CAPITALS))
            .when(value.rlike("^[A-Za-z]*[A-Z][A-Za-z]*$"), F.lit(LETTERS))
            .when(~value.rlike("[0-9]"), F.when(value.rlike("[A-Z]") & value.rlike("[a-z]"), F.lit(LETTERS + "+/")))
            .when(value.rlike("^(?:[0-9a-f]+|[0-9A-F]+)$"), F.lit(HEX))
            .when(value.rlike("^[A-Z2-7]+$"), F.lit(BASE32)).otherwise(F.lit(BASE64)))


def _tail(z: Column) -> Column:
    """Upper tail of the normal distribution (logistic approximation, error below 0.0002)."""
    z = F.least(F.greatest(z, F.lit(-8.0)), F.lit(8.0))
    return 1 / (1 + F.exp(1.5976 * z + 0.070566 * z * z * z))


def with_randomness(strings: DataFrame, value: str = "value") -> DataFrame:
    """Add ``p``: how likely a string at least this structured is if it was drawn at random.

    Null where no encoding fits. The smallest of the three p-values counts,
    times three.
    """
    rest = strings.columns
    plain = F.translate(F.col(value), "-_=", "+/")
    df = strings.withColumn("_alphabet", alphabet_of(plain))
    df = df.withColumn("_plain", F.when(F.col("_alphabet") == HEX, F.lower(plain)).otherwise(plain))
    df = df.withColumn("_k", F.length("_alphabet").cast("double")).withColumn("_n", F.length("_plain").cast("double"))
    symbols = F.transform(F.split("_plain", ""), lambda c: F.call_function("instr", F.col("_alphabet"), c) - 1)
    counts = F.transform(F.split("_alphabet", ""),
                         lambda c: F.length("_plain") - F.length(F.replace(F.col("_plain"), c, F.lit(""))))
    df = df.withColumn("_symbols", symbols).withColumn("_squares", F.aggregate(
        counts, F.lit(0.0), lambda acc, c: acc + c * c))
    k, n = F.col("_k"), F.col("_n")
    middle, spread = (k - 1) / 2, (k * k - 1) / 12
    pairs = F.zip_with(F.slice("_symbols", F.lit(1), F.size("_symbols") - 1),
                       F.slice("_symbols", F.lit(2), F.size("_symbols") - 1),
                       lambda a, b: F.struct(((a > middle) != (b > middle)).cast("int").alias("turn"),
                                             ((a - middle) * (b - middle)).alias("product")))
    df = df.withColumn("_sums", F.aggregate(
        pairs, F.struct(F.lit(0).alias("turns"), F.lit(0.0).alias("product")),
        lambda acc, x: F.struct((acc["turns"] + x["turn"]).alias("turns"), (acc["product"] + x["product"]).alias("product"))))
    ratio = (k / n * F.col("_squares") - n) / (k - 1)
    wide = 2 / (9 * (k - 1))
    uniform = _tail((F.cbrt(ratio) - (1 - wide)) / F.sqrt(wide))
    runs = 2 * _tail(F.abs(F.col("_sums.turns") - (n - 1) / 2) / F.sqrt((n - 1) / 4))
    serial = 2 * _tail(F.abs(F.col("_sums.product") / spread) / F.sqrt(n - 1))
    return df.select(*rest, F.when(F.col("_alphabet").isNotNull(), F.least(
        F.lit(1.0), 3 * F.least(uniform, runs, serial))).alias("p"))


def _band(length: Column) -> Column:
    return sum(((length >= b).cast("int") for b in BANDS), F.lit(0))


def dismissal_levels(tested: DataFrame, rate: float) -> DataFrame:
    """Benjamini-Hochberg per length band: ``band`` and the highest p-value that is dismissed.

    P-values are rounded up to a fixed grid, so the ranking works on a few
    hundred counts per band, not on the strings.
    """
    steps = tested.where("p is not null").select(
        _band(F.length("value")).alias("band"), F.floor(-F.log10("p") * GRID).alias("step")).groupBy("band", "step").count()
    upward = Window.partitionBy("band").orderBy(F.desc("step"))
    ranked = steps.select("band", F.pow(F.lit(10.0), -F.col("step") / GRID).alias("p"),
                          F.sum("count").over(upward).alias("rank"),
                          F.sum("count").over(Window.partitionBy("band")).alias("tests"))
    return ranked.where(F.col("p") <= rate * F.col("rank") / F.col("tests")).groupBy("band").agg(F.max("p").alias("level"))


def find_secrets(docs: DataFrame, keep: list[str], text: str = "text", rate: float = 0.05) -> DataFrame:
    """Columns ``keep`` of every document, and ``spans``: array<struct<start, rank, stop, kind>>.

    Null and empty texts have an empty array, and repeated rows are treated alike. Kept columns may have any
    names. Time grows with a text's length, however many matches it holds. A random string inside a pattern's
    match is not listed again. Offsets count code points. Matches are
    written once under the checkpoint folder, so texts are read in one pass.
    """
    names = [f"c{i}" for i in range(len(keep))]
    m = with_matches(docs.select(*keep, text).toDF(*names, "_text"), "_text", PATTERNS)
    secret = F.filter("assign", lambda s: F.length(F.regexp_replace(s["value"], "^" + NAMED, "")) >= 8)
    access = F.filter("access", lambda s: F.length(s["value"]) >= 16)
    known = F.concat(as_spans(secret, "assign", 0), as_spans(access, "access", 1), as_spans(F.col("hex"), "hex", 2))
    found = materialize(m.select(*names, known.alias("_known"), apart_from(F.col("random"), known).alias("_random"),
                                 F.monotonically_increasing_id().alias("_row")), "secrets")
    strings = found.select(F.explode("_random").alias("s")).select("s.value").distinct()
    tested = materialize(with_randomness(strings), "random-strings")
    levels = {r["band"]: r["level"] for r in dismissal_levels(tested, rate).collect()}  # a row per band at most
    level = F.coalesce(*[F.when(_band(F.length("value")) == b, F.lit(p)) for b, p in levels.items()], F.lit(0.0))
    kept = tested.where(F.col("p").isNotNull() & (F.pow(F.lit(10.0), -F.floor(-F.log10("p") * GRID) / GRID) > level))
    extra = (found.where(F.size("_random") > 0).select("_row", F.explode("_random").alias("s"))
             .select("_row", F.col("s.value").alias("value"), F.struct(
                 F.col("s.start").alias("start"), F.lit(3).alias("rank"), F.col("s.stop").alias("stop"),
                 F.lit("random").alias("kind")).alias("span"))
             .join(kept.select("value"), "value", "left_semi").groupBy("_row").agg(F.collect_list("span").alias("_extra")))
    return found.join(extra, "_row", "left").select(*names, F.array_sort(F.concat(
        "_known", F.coalesce("_extra", F.slice("_known", 1, 0)))).alias("spans")).toDF(*keep, "spans")


def mask_secrets(docs: DataFrame, text: str = "text") -> DataFrame:
    """The same rows and columns with every secret replaced by ``[SECRET]``; of an assignment, the name stays.

    Texts without secrets, null ones included, stay as they are. Repeated rows are treated alike.
    """
    def work(rows: DataFrame, body: str) -> DataFrame:
        found = find_secrets(rows, rows.columns, body)
        named = F.transform("spans", lambda s: F.struct(
            (s["start"] + F.when(s["kind"] == "assign", F.length(F.regexp_extract(F.substring(
                body, s["start"] + 1, s["stop"] - s["start"]), "^" + NAMED, 0))).otherwise(0)).alias("start"), s["stop"].alias("stop")))
        clean = replace_spans(F.col(body), named, lambda s: F.lit("[SECRET]"))
        return found.select(*[F.when(F.size("spans") > 0, clean).otherwise(F.col(c)).alias(c) if c == body else c for c in rows.columns])
    return keeping_columns(docs, text, work)


def secrets_report(docs: DataFrame) -> DataFrame:
    """Per document: counts of the patterns' matches, their digest, and all spans as ``kind:start:stop``."""
    found = find_secrets(docs, ["doc_id"])
    base = F.filter("spans", lambda s: s["rank"] < 3)
    return found.select("doc_id", *[count_of(F.col("spans"), k).alias(f"n_{k}") for k in KINDS[:3]],
                        F.sha2(span_list(base), 256).alias("base_sha256"), span_list(F.col("spans")).alias("spans"))
