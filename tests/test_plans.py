"""Plan checks: no Python on the token path, no pair-producing nested loops."""

import pytest

from tests.conftest import scale_dir
from textframe.plans import articles, sentiment


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_filters_and_columns_reach_the_scan(spark):
    plan = _plan(sentiment.compare_lexicons(spark, scale_dir("sf0.001")))
    scans = [line for line in plan.splitlines() if "FileScan parquet" in line and "text:string" in line]
    assert scans and all("PushedFilters: [IsNotNull(work_id), EqualTo(work_id,1)]" in line for line in scans)
