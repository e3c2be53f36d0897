"""Edge lines of the text inputs. Every line here is made up for the tests."""

from __future__ import annotations

import os
import tempfile

import pytest

from tastemap.plans import inputs, inputs_sql
from tastemap.sources import rating_lines, title_lines
from tests.conftest import assert_same_rows, duck


def _lines(spark, values, with_offset=False):
    if with_offset:
        return spark.createDataFrame(list(enumerate(values)), "offset bigint, value string")
    return spark.createDataFrame([(v,) for v in values], "value string")


def test_rating_line_reasons(spark):
    values = ["1::10::4.5::978300760", " 2 :: 20 ::\t3 :: 978300761\r", "", "1::10", "x::10::4::5",
              "1::10::nan::5", "1::10::4,5::5", "1::10::4::123x", "007::10::5::-3::extra",
              "1::10::inf::1", "99999999999999999999::1::1::1", "1::2::1e999::3"]
    rows = rating_lines.classify_rating_lines(_lines(spark, values, True)).orderBy("offset").collect()
    reasons = [r.reason for r in rows]
    assert reasons == [None, None, "fields", "fields", "id", "rating", "rating", "ts", None,
                       "rating", "id", "rating"]
    assert (rows[1].user_id, rows[1].item_id, rows[1].rating, rows[1].ts) == (2, 20, 3.0, 978300761)
    assert (rows[8].user_id, rows[8].item_id, rows[8].rating, rows[8].ts) == (7, 10, 5.0, -3)


def test_personal_ratings_keep_positive_and_fail_when_none(spark):
    kept = rating_lines.read_personal_ratings(_lines(
        spark, ["5::1::4::9", "5::2::0::9", "5::3::-1::9", "5::4::nan::9", "5::1::4::9"]))
    assert sorted(r.item_id for r in kept.collect()) == [1, 1]
    with pytest.raises(rating_lines.NoPositiveRatingsError):
        rating_lines.read_personal_ratings(_lines(spark, ["5::1::0::9", "", "5::2::-1::3"]))


def test_title_lines_keep_text_and_reject_conflicts(spark):
    values = ['2::"Quoted" Title, The (1999)::Drama', "3::Café: Part II (2001)", "4::A::x",
              "4::B", "5::Same", "5::Same", "x::Bad", "6", ""]
    titles = dict(title_lines.catalog_titles(_lines(spark, values)).collect())
    assert titles == {2: '"Quoted" Title, The (1999)', 3: "Café: Part II (2001)", 5: "Same"}
    rejects = sorted((r.value, r.reason) for r in title_lines.title_rejects(_lines(spark, values)).collect())
    assert rejects == [("", "fields"), ("4::A::x", "conflict"), ("4::B", "conflict"),
                       ("6", "fields"), ("x::Bad", "id")]


@pytest.mark.parametrize("read,sql", [(inputs.feed_ratings, inputs_sql.FEED_LINE_REJECTS_SQL),
                                      (inputs.pipe_ratings, inputs_sql.PIPE_LINE_REJECTS_SQL),
                                      (inputs.catalog_titles, inputs_sql.TITLE_LINE_REJECTS_SQL)])
def test_readers_quarantine_what_they_reject(spark, sf_small, read, sql):
    path = os.path.join(tempfile.mkdtemp(prefix="tastemap-rejects-"), "rejects")
    read(spark, sf_small, path)
    assert_same_rows(spark.read.parquet(path).collect(), duck(sf_small).execute(sql).fetchall(), read.__name__)
