import pytest
from pyspark.sql import functions as F

from textframe.operators.frequency import tf_idf, top_n_ties


def test_tf_idf_worked_example(spark):
    counts = spark.createDataFrame(
        [("d1", "a", 2), ("d1", "b", 1), ("d2", "a", 1), ("d2", "c", 3)], "document string, term string, n long"
    )
    rows = {(r.document, r.term): r for r in tf_idf(counts, ["document"], term="term").collect()}
    expect = {
        ("d1", "a"): (0.666667, 0.0, 0.0),
        ("d1", "b"): (0.333333, 0.693147, 0.231049),
        ("d2", "a"): (0.25, 0.0, 0.0),
        ("d2", "c"): (0.75, 0.693147, 0.519860),
    }
    for key, (tf, idf, w) in expect.items():
        r = rows[key]
        assert (r.tf, r.idf, r.tf_idf) == pytest.approx((tf, idf, w), abs=1e-6)


def test_tf_sums_to_one(spark):
    counts = spark.createDataFrame([(d, f"w{i}", i + d) for d in range(3) for i in range(1, 6)],
                                   "document long, term string, n long")
    sums = tf_idf(counts, ["document"], term="term").groupBy("document").agg(F.sum("tf").alias("s")).collect()
    assert all(abs(r.s - 1) < 1e-12 for r in sums)


def test_top_n_keeps_ties(spark):
    df = spark.createDataFrame([("g", 5), ("g", 3), ("g", 3), ("g", 1), ("h", 2)], "g string, v long")
    got = sorted((r.g, r.v) for r in top_n_ties(df, ["g"], F.col("v").desc(), 2).collect())
    assert got == [("g", 3), ("g", 3), ("g", 5), ("h", 2)]
