import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from textframe.functions.stats import pearson_test, t_two_sided_p
from textframe.plans.matrix import local_quadratic


def test_correlation_worked_example(spark):
    pts = spark.createDataFrame([(1.0, 2.0), (2.0, 1.0), (3.0, 4.0), (4.0, 3.0), (5.0, None)], "x double, y double")
    pairs = pts.where(F.col("x").isNotNull() & F.col("y").isNotNull())
    sums = pairs.agg(F.count("*").alias("n"), F.regr_sxx("y", "x").alias("sxx"),
                     F.regr_syy("y", "x").alias("syy"), F.regr_sxy("y", "x").alias("sxy"))
    s = pearson_test(F.col("n"), F.col("sxx"), F.col("syy"), F.col("sxy"))
    r = sums.select(*[s[k].alias(k) for k in s]).first()
    assert r.r == pytest.approx(0.6)
    assert r.t == pytest.approx(1.060660, abs=1e-6)
    assert r.df == 2
    assert r.p_value == pytest.approx(0.4, abs=1e-9)
    assert (r.conf_low, r.conf_high) == pytest.approx((-0.852933, 0.990128), abs=1e-6)


def test_fit_worked_example(spark):
    pts = spark.createDataFrame([(1.0, 2.0), (2.0, 1.0), (3.0, 4.0), (4.0, 3.0)], "x double, y double")
    r = pts.agg(F.regr_slope("y", "x").alias("b"), F.regr_intercept("y", "x").alias("a"),
                F.regr_r2("y", "x").alias("r2")).first()
    assert (r.b, r.a, r.r2) == pytest.approx((0.6, 1.0, 0.36))


@pytest.mark.parametrize("t,df,p", [(2.0, 10, 0.07338803), (0.0, 5, 1.0), (-3.5, 3, 0.03947177), (1.96, 1000, 0.05027)])
def test_t_p_values(t, df, p):
    assert t_two_sided_p(t, df) == pytest.approx(p, abs=1e-5)


def test_undefined_statistics_are_null(spark):
    pts = spark.createDataFrame([(1.0, 1.0), (2.0, 1.0), (3.0, 1.0)], "x double, y double")
    sums = pts.agg(F.count("*").alias("n"), F.regr_sxx("y", "x").alias("sxx"),
                   F.regr_syy("y", "x").alias("syy"), F.regr_sxy("y", "x").alias("sxy"))
    s = pearson_test(F.col("n"), F.col("sxx"), F.col("syy"), F.col("sxy"))
    r = sums.select(*[s[k].alias(k) for k in s]).first()
    assert r.r is None and r.t is None and r.p_value is None and r.conf_low is None


def _loess_brute(xs, ys, span=0.75):
    out = []
    m = len(xs)
    q = math.ceil(span * m)
    for x0 in xs:
        order = sorted(range(m), key=lambda i: (abs(xs[i] - x0), xs[i]))[:q]
        big_d = max(abs(xs[i] - x0) for i in order)
        w = np.array([1.0 if big_d == 0 else (1 - (abs(xs[i] - x0) / big_d) ** 3) ** 3 for i in order])
        u = np.array([xs[i] - x0 for i in order], dtype=float)
        design = np.vstack([np.ones_like(u), u, u * u]).T
        y = np.array([ys[i] for i in order])
        coef = np.linalg.solve(design.T @ (design * w[:, None]), design.T @ (w * y))
        out.append(coef[0])
    return out


def test_local_quadratic_matches_brute_force(spark):
    rng = np.random.default_rng(5)
    xs = sorted(rng.choice(np.arange(1800, 1900), size=20, replace=False).tolist())
    ys = rng.random(20).tolist()
    df = spark.createDataFrame([("t", int(x), float(y)) for x, y in zip(xs, ys)], "term string, year int, share double")
    got = {r.year: r.fitted for r in local_quadratic(df, "term", "year", "share").collect()}
    for x, want in zip(xs, _loess_brute(xs, ys)):
        assert got[x] == pytest.approx(want, rel=1e-6, abs=1e-9)


def test_frequency_correlation_matches_direct_computation(spark):
    from tests.conftest import duck, scale_dir
    from textframe.plans import frequency

    data = scale_dir("sf0.01")
    rows = duck(data).execute(frequency.COMPARE_FREQUENCIES_SQL).fetchall()
    by_lang: dict[str, list[tuple[float, float]]] = {}
    for lang, _, prop, base, _ in rows:
        if prop is not None and base is not None:
            by_lang.setdefault(lang, []).append((prop, base))
    got = {r.language: r for r in frequency.frequency_correlation(spark, data).collect()}
    assert set(got) == set(by_lang)
    for lang, pts in by_lang.items():
        x = np.array([p for p, _ in pts])
        y = np.array([b for _, b in pts])
        n = len(pts)
        r = float(np.corrcoef(x, y)[0, 1])
        t = r * math.sqrt((n - 2) / (1 - r * r))
        row = got[lang]
        assert row.n == n and row.df == n - 2
        assert row.r == pytest.approx(r, abs=1e-9)
        assert row.t == pytest.approx(t, rel=1e-7)
        assert row.p_value == pytest.approx(t_two_sided_p(t, n - 2), rel=1e-7)
        half = 1.959964 / math.sqrt(n - 3)
        assert (row.conf_low, row.conf_high) == pytest.approx(
            (math.tanh(math.atanh(r) - half), math.tanh(math.atanh(r) + half)), abs=1e-9)
