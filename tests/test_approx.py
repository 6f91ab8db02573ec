"""Approximate jobs stay within their stated error bounds (checked against exact DuckDB results)."""

import math

from tests.conftest import duck, scale_dir
from textframe.plans import frequency
from textframe.plans.frequency import _COUNTS

DATA = scale_dir("sf0.01")


def test_distinct_words_within_five_percent(spark):
    exact = dict(duck(DATA).execute(
        "WITH" + _COUNTS + " SELECT work_id, count(DISTINCT word) FROM tokens GROUP BY work_id").fetchall())
    got = {r.work_id: r.distinct_words for r in frequency.approx_distinct_words(spark, DATA).collect()}
    assert set(got) == set(exact)
    for work, d in exact.items():
        assert abs(got[work] - d) <= 0.05 * d


def test_top_words_bounds(spark):
    con = duck(DATA)
    counts = dict(con.execute("WITH" + _COUNTS + " SELECT word, count(*) FROM tokens GROUP BY word").fetchall())
    total = sum(counts.values())
    c50 = sorted(counts.values(), reverse=True)[49]
    got = {r.word: r.n for r in frequency.approx_top_words(spark, DATA).collect()}
    assert len(got) <= 50
    for word, n in got.items():
        assert abs(n - counts[word]) <= 0.001 * total
        assert counts[word] >= c50 - 0.002 * total
    for word, c in counts.items():
        if c > c50 + 0.002 * total:
            assert word in got


def test_tf_quantiles_rank_bounds(spark):
    con = duck(DATA)
    rows = con.execute("WITH" + _COUNTS + " SELECT work_id, n / sum(n) OVER (PARTITION BY work_id) FROM counts").fetchall()
    per_work: dict[int, list[float]] = {}
    for work, tf in rows:
        per_work.setdefault(work, []).append(tf)
    for r in frequency.approx_tf_quantiles(spark, DATA).collect():
        values = sorted(per_work[r.work_id])
        words = len(values)
        assert r.words == words
        slack = max(1, math.ceil(0.01 * words))
        for p, got in ((0.5, r.p50), (0.9, r.p90)):
            target = math.ceil(p * words)
            lo = values[max(target - slack, 1) - 1]
            hi = values[min(target + slack, words) - 1]
            assert lo - 1e-12 <= got <= hi + 1e-12
