"""Connected groups of nodes, in many separate graphs at once."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from textframe.session import SavedTable


def connected_groups(edges: DataFrame, by: list[str]) -> DataFrame:
    """``(by..., node, first)`` for each node of ``edges(by..., a, b)``: the first node, in order, that it is connected with.

    In every round a node takes the least name known among its neighbours,
    then the name that this one's bearer has by now, so names cross a graph
    in few rounds. Rounds are joins on single nodes: neither a large graph
    nor a node with many edges is gathered in one task.
    """
    both = SavedTable(edges.select(*by, "a", "b").union(edges.select(*by, F.col("b").alias("a"), F.col("a").alias("b"))).distinct())
    names = SavedTable(both.rows.groupBy(*by, F.col("a").alias("node")).agg(F.min(F.least("a", "b")).alias("first")))
    while True:
        heard = both.rows.join(names.rows.withColumnRenamed("node", "b"), [*by, "b"]).groupBy(*by, F.col("a").alias("node")).agg(F.min("first").alias("heard"))
        nearer = names.rows.join(heard, [*by, "node"]).select(*by, "node", F.col("first").alias("before"), F.least("first", "heard").alias("now"))
        bearers = names.rows.select(*by, F.col("node").alias("now"), F.col("first").alias("theirs"))
        new = SavedTable(nearer.join(bearers, [*by, "now"]).select(*by, "node", "before", F.least("now", "theirs").alias("first")))
        names.drop()
        names = new
        if names.rows.where("first < before").isEmpty():
            both.drop()
            return names.rows.drop("before")
        names.rows = names.rows.drop("before")
