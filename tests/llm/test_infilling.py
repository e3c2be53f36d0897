"""Texts rearranged for filling in the middle, against plain Python. All texts are made up for the tests."""

from __future__ import annotations

import hashlib
import re

import numpy as np
import pytest
from pyspark.sql import functions as F

from tastemap.llm import infilling

LONG = "Some words, 日本 and 12 numbers.\n" * 40_000
TEXTS = [None, "", "a", "?!", "one two", "¡ünïcode 日本 😀!  \n\n two", "has a <S> marker", LONG, "x" * 100_000, *[f"text number {i}, né" for i in range(60)]]


def sha(text: str) -> str:
    return hashlib.sha256(text.encode()).hexdigest()


def expected(key: int | None, text: str | None) -> tuple:
    text = text or ""
    tokens = re.findall(r"[A-Za-z]+|[^A-Za-z]", text)
    digits = sha(f"1:{'' if key is None else key}")
    chance = [int(digits[8 * i:8 * i + 8], 16) for i in range(4)]
    a, b = sorted(chance[i] % (len(tokens) + 1) for i in (0, 1))
    prefix, middle, suffix = ("".join(tokens[part]) for part in (slice(0, a), slice(a, b), slice(b, None)))
    if not text or any(m in text for m in ("<P>", "<S>", "<M>")) or chance[2] % 100 >= 90:
        return key, len(tokens), "plain", None, None, sha(text), sha(text)
    form = "spm" if chance[3] % 100 < 20 else "psm"
    output = f"<S>{suffix}<P>{prefix}<M>{middle}" if form == "spm" else f"<P>{prefix}<S>{suffix}<M>{middle}"
    return key, len(tokens), form, len(prefix), len(middle), sha(output), sha(text)


def test_report_equals_plain_python(spark):
    rows = [*enumerate(TEXTS), (4, "one two"), (None, "a text without a key")]
    got = infilling.infilling_report(spark.createDataFrame(rows, "doc_id bigint, text string")).collect()
    assert sorted(map(tuple, got), key=str) == sorted((expected(*r) for r in rows), key=str)
    assert {"plain", "psm", "spm"} == {r.form for r in got}


def test_other_columns_stay(spark):
    docs = spark.createDataFrame([(i, t, "own") for i, t in enumerate(TEXTS)], "output int, form string, cut string")
    made = infilling.rearrange(docs, "output", "form")
    assert made.columns == docs.columns
    got = {r.output: r.form for r in made.where("cut = 'own'").collect()}
    assert got[0] is None and {i: sha(t or "") for i, t in got.items()} == {i: expected(i, t)[5] for i, t in enumerate(TEXTS)}
    assert infilling.rearrange(docs.limit(0), "output", "form").count() == 0


@pytest.mark.parametrize("jump", [1, 3, 50_000])
def test_every_offset_is_looked_up_exactly(jump):
    rng = np.random.default_rng(5)
    offsets = np.cumsum(np.where(rng.random(20_000) < 0.01, jump, rng.integers(1, 9, 20_000)))
    starts, slopes, residuals = infilling.fit_segments(offsets)
    rank = np.arange(len(offsets))
    at = np.searchsorted(starts, rank, side="right") - 1
    predicted = offsets[starts[at]] + np.rint(slopes[at] * (rank - starts[at])).astype(int)
    assert (predicted + residuals == offsets).all()
    assert np.abs(residuals.astype(int)).max() <= 127 and len(starts) < 1_000


def test_restore_undoes_both_forms(spark):
    rows = [("<P>a<<S>c<M>b", "psm", "a<bc"), ("<S>c<P>a<M>b", "spm", "abc"), ("<P>", "plain", "<P>")]
    made = spark.createDataFrame(rows, "output string, form string, text string")
    assert made.where(infilling.restore(F.col("output"), F.col("form")) != F.col("text")).count() == 0
