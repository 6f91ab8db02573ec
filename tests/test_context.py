"""Words around lines, and authors compared in many blocks."""

from __future__ import annotations

import random
from textframe.plans import authors
from tests.conftest import assert_same_rows, scale_dir


def test_authors_in_blocks(spark, monkeypatch):
    monkeypatch.setattr(authors, "BLOCK_AUTHORS", 4)
    data_dir = scale_dir("sf0.001")
    assert_same_rows(authors.similar_authors(spark, data_dir), authors.SIMILAR_AUTHORS_SQL, data_dir)


def test_author_weights_are_not_copied_for_each_pair_of_blocks(spark, monkeypatch):
    monkeypatch.setattr(authors, "BLOCK_AUTHORS", 4)
    plan = authors.similar_authors(spark, scale_dir("sf0.001"))._jdf.queryExecution().executedPlan().toString()
    assert "Generate" not in plan
    assert plan.count("Exchange hashpartitioning") == 1  # each author's best partners
