"""Connected components of an edge table, by alternating large and small stars.

Every round points nodes at smaller neighbours with one aggregation and one
join per star (Kiveris et al., "Connected Components in MapReduce and
Beyond", 2014). No component is ever held by one task or by the driver.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from textframe.session import SavedTable


def _state(edges: DataFrame) -> tuple:
    return tuple(edges.agg(F.count("*"), F.bit_xor(F.xxhash64("a", "b"))).first())


def connected_components(edges: DataFrame) -> DataFrame:
    """``(node, component)`` for each node that links to a smaller one.

    ``edges`` has two long columns, ``a`` and ``b``, in any order and with
    repeats. ``component`` is the smallest node reachable; a node missing
    from the result is the smallest of its own component.
    """
    ordered = edges.where("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
    table = SavedTable(ordered.distinct())
    state = _state(table.rows)
    while state[0]:
        both = table.rows.union(table.rows.select("b", "a"))
        least = both.groupBy("a").agg(F.min("b").alias("m")).select("a", F.least("a", "m").alias("m"))
        large = SavedTable(both.join(least, "a").where("b > a").select(F.col("b").alias("a"), F.col("m").alias("b")).distinct())
        least = large.rows.groupBy("a").agg(F.min("b").alias("m"))
        moved = large.rows.join(least, "a").where("b <> m").select(F.col("b").alias("a"), F.col("m").alias("b"))
        new = SavedTable(moved.union(least).distinct())
        table.drop()
        large.drop()
        table, before = new, state
        state = _state(table.rows)
        if state == before:
            break
    return table.rows.select(F.col("a").alias("node"), F.col("b").alias("component"))
