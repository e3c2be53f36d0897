"""Find personal data by weak supervision, wholly in Spark SQL expressions.

Four strict patterns (email, ip, card, phone) always count. Matches that they
reject, and looser candidates (local phone numbers, social-security and bank
account numbers, names after a title or with a known given name), are decided
by the corpus itself:

1. a structure, a gazetteer and a context labeler each vote +1, -1 or 0;
2. expectation-maximisation estimates each labeler's reliability from how
   often the votes agree, and gives every vote pattern a probability;
3. a naive-Bayes span classifier over kind, votes, length and surroundings is
   trained on those probabilities and decides the loose candidates.

Training reads only counts per combination of votes and features. There are
at most a few thousand combinations whatever the size of the corpus.
"""

from __future__ import annotations

import math
from itertools import chain

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tastemap.llm.match_spans import apart_from, count_of, replace_spans, span_list, with_matches
from tastemap.llm.words import keeping_columns
from tastemap.session import materialize

# Each run of mailbox characters is tried once, from its start or the last match's end.
STRICT = {
    "email": r"(?:(?<![A-Za-z0-9._%+-])|\G)[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
    "ip": r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}",
    "card": r"[0-9](?:[\x20-]?[0-9]){11,}+",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}
TITLES = "Mr|Mrs|Ms|Dr|Prof|Herr|Frau|Monsieur|Madame|Mme|Señor|Señora|Sr|Sra"
GIVEN_NAMES = ("James|Mary|John|Patricia|Robert|Jennifer|Michael|Linda|William|Elizabeth|David|Barbara|Richard|"
               "Susan|Joseph|Jessica|Thomas|Sarah|Charles|Karen|Daniel|Nancy|Matthew|Anna|Hans|Peter|Klaus|Ursula|"
               "Wolfgang|Sabine|Jean|Marie|Pierre|Claire|Michel|Isabelle|José|María|Carlos|Carmen|Juan|Lucía|Wei|"
               "Mohammed|Fatima|Priya|Yuki|Olga|Ivan")
PLACES = "Street|Road|University|Church|County|Island|Day"
# A capitalised word, also O'Brien, McDonald or Smith-Jones, with any initials and particles before it.
# Open repeats are possessive: a list of names can be as long as a text.
NAME = (r"(?:(?:van|von|der|den|de|del|della|di|da|dos|du|la|le|el|al|bin|ibn|zu) )*+(?:\p{Lu}\. ?)*+"
        r"\p{Lu}(?:[\p{L}\p{M}]++|(?=['’]\p{Lu}))(?:['’-]\p{Lu}[\p{L}\p{M}]*+)*+")
ACCOUNT_LENGTHS = {"NO": 15, "BE": 16, "DK|FI|NL": 18, "AT|LU": 20, "CH": 21, "DE|GB|IE": 22, "ES|SE": 24, "PT": 25,
                   "FR|IT": 27, "PL": 28}
# Where the country's length is known, a word in capitals after the number is not taken for its last group.
ACCOUNTS = "|".join([*(rf"(?:{c})[0-9]{{2}}(?: ?[0-9A-Z]){{{n - 4}}}(?!\w)" for c, n in ACCOUNT_LENGTHS.items()),
                     r"[A-Z]{2}[0-9]{2}(?: ?[0-9A-Z]{4}){2,7}(?: ?[0-9A-Z]{1,3})?(?!\w)"])
LOOSE = {
    "person": (rf"(?<!\w)(?:(?:(?:{TITLES})\.? ){{1,5}}+|(?:{GIVEN_NAMES})(?:-\p{{Lu}}[\p{{L}}\p{{M}}]*+){{0,3}}+ )"
               rf"{NAME}(?: (?!(?:{PLACES})\b){NAME})*+"),
    "national_id": r"(?<![\w-])[0-9]{3}-[0-9]{2}-[0-9]{4}(?![\w-])",
    "bank_account": rf"(?<!\w)(?=[A-Z]{{2}}[0-9]{{2}})(?:{ACCOUNTS})",
    "local_phone": r"(?<![\w+-])(?:1[-. ])?(?:\([0-9]{3}\) ?|[0-9]{3}[-. ])[0-9]{3}[-. ][0-9]{4}(?!\w)",
}
KINDS = [*STRICT, *LOOSE]
HELPFUL_CUES = (r"(?i)(?:e-?mail|mail|phone|tel|call|fax|mobile|contact|card|visa|mastercard|account|iban|ssn|"
                r"social security|dear|name|address|signed|born|patient|customer|host|login)[^\p{L}]*$")
MISLEADING_CUES = (r"(?i)(?:version|release|isbn|issn|doi|order|invoice|sku|serial|part|item|page|section|chapter|"
                   r"build|patch|figure|table|street|avenue|university|saint)[^\p{L}]*$")
PROBABLE = 0.9  # a loose candidate needs this much belief


def _strict_ok(kind: str, value: Column) -> Column:
    digits = F.regexp_replace(value, "[^0-9]", "")
    if kind == "ip":
        part = "0*(?:25[0-5]|2[0-4][0-9]|1[0-9][0-9]|[0-9]{1,2})"
        return value.rlike(rf"^{part}(?:\.{part}){{3}}$")
    if kind == "card":
        return F.length(digits).between(12, 19) & F.when(
            F.length(digits) <= 19, F.call_function("luhn_check", digits)).otherwise(False)
    if kind == "phone":
        return F.length(digits).between(9, 15)
    return F.lit(True)


def _structure_vote(kind: str, value: Column) -> Column:
    if kind in STRICT:
        return F.when(_strict_ok(kind, value), 1).otherwise(-1)
    if kind == "national_id":
        return F.when(value.rlike("^(?:000|666|9)|-00-|-0000$"), -1).otherwise(1)
    if kind == "person":
        return F.when(value.rlike(rf"^(?:{TITLES})\b"), 1).otherwise(0)
    if kind == "local_phone":
        return F.when(value.rlike(r"^(?:1[-. ])?\(?[2-9]"), 1).otherwise(-1)
    return F.when(F.length(F.replace(value, F.lit(" "), F.lit(""))).between(15, 34), 1).otherwise(-1)


def _gazetteer_vote(kind: str, value: Column) -> Column:
    known = {"email": r"(?i)\.(?:com|org|net|edu|gov|io|de|fr|es|uk|eu|info)$", "card": r"^(?:3[47]|4|5[1-5]|6)",
             "phone": r"^\+(?:1|3[0-9]|4[0-9]|5[1-8]|6[0-6]|7|8[1246]|9[0-58])",
             "person": rf"(?:^|[ -])(?:{GIVEN_NAMES})(?:[ -]|$)",
             "bank_account": f"^(?:{'|'.join(ACCOUNT_LENGTHS)})"}
    denied = {"ip": r"^(?:0|10|127|255|192\.168)\.", "person": f" (?:{PLACES})(?: |$)"}
    vote = F.when(value.rlike(denied[kind]), -1) if kind in denied else F.when(F.lit(False), -1)
    return (vote.when(value.rlike(known[kind]), 1) if kind in known else vote).otherwise(0)


def _candidates(kind: str) -> Column:
    """Every match of a kind with its votes and the classifier's features.

    A local phone number within an international one is no match of its own.
    """
    matches = F.col(kind)
    if kind == "local_phone":
        matches = apart_from(matches, F.filter("phone", lambda p: _strict_ok("phone", p["value"])))
    return F.transform(matches, lambda m: F.struct(
        m["start"].alias("start"), m["stop"].alias("stop"), F.lit(kind).alias("kind"),
        (_strict_ok(kind, m["value"]) if kind in STRICT else F.lit(False)).alias("strict"),
        _structure_vote(kind, m["value"]).alias("structure"), _gazetteer_vote(kind, m["value"]).alias("gazetteer"),
        F.when(m["before"].rlike(HELPFUL_CUES), 1).when(m["before"].rlike(MISLEADING_CUES), -1)
        .otherwise(0).alias("context"),
        F.least(F.floor(F.length(m["value"]) / 8), F.lit(4)).cast("int").alias("size"),
        F.when(m["before"].rlike(r"(?:^|[\s(\"'<:])$") & m["after"].rlike(r"^(?:$|[\s)\"'>.,;])"), 1)
        .otherwise(0).alias("apart")))


VOTES = ("structure", "gazetteer", "context")
FEATURES = ("kind", *VOTES, "size", "apart")


def labeler_beliefs(counts: list[dict], rounds: int = 30) -> list[float]:
    """Probability that each vote pattern marks personal data, by expectation-maximisation.

    ``counts`` has one dict per combination with the votes, ``kind`` and ``n``.
    Labelers vote independently given the truth. Pseudo-counts keep each
    labeler better than a coin toss where the corpus says little.
    """
    belief = [1 / (1 + math.exp(-2.0 * sum(c[v] for v in VOTES))) for c in counts]
    for _ in range(rounds):
        share, table = {}, {}
        for c, p in zip(counts, belief):
            for truth, w in ((1, p * c["n"]), (0, (1 - p) * c["n"])):
                share[c["kind"], truth] = share.get((c["kind"], truth), 1.0) + w
                for v in VOTES:
                    table[v, c[v], truth] = table.get((v, c[v], truth), 0.0) + w
        def reliability(v: str, vote: int, truth: int) -> float:
            prior = {1: (1.0, 4.0, 8.0), 0: (8.0, 4.0, 1.0)}[truth]  # for votes -1, 0, 1
            return ((table.get((v, vote, truth), 0.0) + prior[vote + 1])
                    / (sum(table.get((v, x, truth), 0.0) for x in (-1, 0, 1)) + sum(prior)))
        belief = []
        for c in counts:
            odds = math.log(share.get((c["kind"], 1), 1.0) / share.get((c["kind"], 0), 1.0)) + sum(
                math.log(reliability(v, c[v], 1) / reliability(v, c[v], 0)) for v in VOTES)
            belief.append(1 / (1 + math.exp(-max(-30.0, min(30.0, odds)))))
    return belief


def span_classifier(counts: list[dict], belief: list[float]) -> dict[str, float]:
    """Naive-Bayes log odds of each ``feature=value``, and ``prior``, from weighted combinations."""
    total = {1: 1.0, 0: 1.0}
    seen: dict[tuple[str, int], float] = {}
    for c, p in zip(counts, belief):
        for truth, w in ((1, p * c["n"]), (0, (1 - p) * c["n"])):
            total[truth] += w
            for f in FEATURES:
                seen[f"{f}={c[f]}", truth] = seen.get((f"{f}={c[f]}", truth), 0.0) + w
    weights = {name: math.log((seen.get((name, 1), 0.0) + 1) / (total[1] + 2))
               - math.log((seen.get((name, 0), 0.0) + 1) / (total[0] + 2)) for name, _ in seen}
    return weights | {"prior": math.log(total[1] / total[0])}


def find_personal_data(docs: DataFrame, keep: list[str], text: str = "text") -> DataFrame:
    """Columns ``keep`` of every document, and ``spans``: array<struct<start, stop, kind, strict>>.

    Null and empty texts have an empty array. Repeated documents are treated
    alike and stay. Kept columns may have any names. Time grows with a text's length,
    however many matches it holds. Offsets count code points. The candidates are written once
    under the checkpoint folder, so the texts are read in a single pass.
    """
    names = [f"c{i}" for i in range(len(keep))]
    matched = with_matches(docs.select(*keep, text).toDF(*names, "_text"), "_text", STRICT | LOOSE)
    found = materialize(matched.select(
        *names, F.concat(*[_candidates(k) for k in KINDS]).alias("_candidates")), "personal-data")
    counts = [r.asDict() for r in found.select(F.explode("_candidates").alias("c")).select("c.*")
              .groupBy(*FEATURES).agg(F.count("*").alias("n")).collect()]
    weights = span_classifier(counts, labeler_beliefs(counts))
    table = F.create_map(*[F.lit(x) for x in chain.from_iterable(weights.items())])

    def odds(c: Column) -> Column:
        return sum((F.coalesce(F.try_element_at(table, F.concat(F.lit(f"{f}="), c[f].cast("string"))), F.lit(0.0))
                    for f in FEATURES), F.lit(weights["prior"]))

    # A rejected match of a strict pattern is evidence for training, never a span.
    accepted = F.filter("_candidates", lambda c: c["strict"] | (
        c["kind"].isin(*LOOSE) & (odds(c) > math.log(PROBABLE / (1 - PROBABLE)))))
    return found.select(*names, F.transform(accepted, lambda c: F.struct(
        c["start"], c["stop"], c["kind"], c["strict"])).alias("spans")).toDF(*keep, "spans")


def redact(docs: DataFrame, text: str = "text") -> DataFrame:
    """The same rows and columns with every personal-data span replaced by ``[KIND]``.

    Overlapping spans are covered by the first of them. Texts without spans,
    null ones included, stay as they are.
    """
    return keeping_columns(docs, text, _redacted)


def _redacted(docs: DataFrame, text: str) -> DataFrame:
    found = find_personal_data(docs, docs.columns, text)
    clean = replace_spans(F.col(text), F.col("spans"), lambda s: F.concat(F.lit("["), F.upper(s["kind"]), F.lit("]")))
    return found.select(*[F.when(F.size("spans") > 0, clean).otherwise(F.col(c)).alias(c) if c == text else F.col(c)
                          for c in docs.columns])


def personal_data_report(docs: DataFrame) -> DataFrame:
    """Per document: counts of the strict kinds, their digest, and all spans as ``kind:start:stop``."""
    found = find_personal_data(docs, ["doc_id"])
    order = F.create_map(*chain.from_iterable((F.lit(k), F.lit(i)) for i, k in enumerate(KINDS)))

    def listed(spans):
        return span_list(F.transform(spans, lambda s: F.struct(
            s["start"].alias("start"), F.element_at(order, s["kind"]).alias("rank"), s["stop"].alias("stop"),
            s["kind"].alias("kind"))))

    strict = F.filter("spans", lambda s: s["strict"])
    return found.select("doc_id", *[count_of(strict, k).alias(f"n_{k}") for k in STRICT],
                        F.sha2(listed(strict), 256).alias("base_sha256"), listed(F.col("spans")).alias("spans"))
