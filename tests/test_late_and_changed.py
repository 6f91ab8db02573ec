"""Copies that come late, articles dated in the future, and inputs that change. All rows are made up for the tests."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from textframe.functions.stats import t_two_sided_p
from textframe.plans import frequency, inputs
from textframe.plans.matrix import local_quadratic
from textframe.sources.tables import SCHEMAS

DAY = dt.datetime(2024, 5, 1, 12, tzinfo=dt.timezone.utc)
HOUR = dt.timedelta(hours=1)


def article(i: int, published: dt.datetime, received: dt.datetime) -> tuple:
    row = {"article_id": i, "feed": "wire", "published_at": published, "received_at": received, "heading": "calm sea", "places": [], "topics": ["ships"], "body": "calm"}
    return tuple(row[f.name] for f in SCHEMAS["articles"])


def test_lines_follow_new_deliveries(spark, tmp_path):
    path = str(tmp_path / "text_lines.parquet")

    def deliver(line: int, text: str) -> None:
        row = {"line_id": line, "work_id": 1, "line_no": line, "text": text, "revision": 1, "loaded_at": DAY}
        spark.createDataFrame([tuple(row[f.name] for f in SCHEMAS["text_lines"])], SCHEMAS["text_lines"]).write.mode("append").parquet(path)

    deliver(1, "one two")
    assert inputs.tokens(spark, str(tmp_path)).count() == 2
    deliver(2, "three four")
    assert inputs.tokens(spark, str(tmp_path)).count() == 4


def test_language_without_shared_words(spark, monkeypatch):
    rows = [("de", "a", 0.1, 0.2), ("de", "b", 0.2, 0.3), ("de", "c", 0.4, 0.1), ("de", "d", 0.3, 0.3), ("fr", "x", 0.5, None), ("fr", "a", None, 0.2)]
    table = spark.createDataFrame(rows, "language string, word string, proportion double, baseline double")
    monkeypatch.setattr(frequency, "compare_frequencies", lambda *a: table)
    found = {r.language: r for r in frequency.frequency_correlation(spark, "").collect()}
    assert found["de"].n == 4 and found["de"].r is not None
    assert found["fr"].n == 0 and found["fr"].r is None and found["fr"].p_value is None


def test_short_series_keep_their_own_values(spark):
    rows = [("one", 1900, 0.5), *(("four", 1900 + k, v) for k, v in enumerate((0.1, 0.4, 0.2, 0.3)))]
    found = local_quadratic(spark.createDataFrame(rows, "term string, year int, share double"), "term", "year", "share", 0.75)
    assert found.where(F.col("fitted") == F.col("share")).count() == 5


def test_tail_against_closed_forms():
    for t in (0.0, 0.3, 2.0, 40.0):
        assert t_two_sided_p(t, 2) == pytest.approx(1 - t / (2 + t * t) ** 0.5, rel=1e-9)
    assert t_two_sided_p(1.0, 1) == pytest.approx(0.5, rel=1e-12)
    assert t_two_sided_p(6.0, 1e6) == pytest.approx(1.9732e-9, rel=1e-3)
    assert t_two_sided_p(None, 3) is None
