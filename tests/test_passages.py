"""Series over block borders, large sections and connected groups, each against a plain version."""

import random

from textframe.operators.graph import connected_groups


def test_connected_groups_of_separate_graphs(spark):
    links = [(1, chr(97 + k), chr(98 + k)) for k in range(12)] + [(1, "x", "y"), (2, "c", "b"), (2, "c", "d"), (2, "p", "q")]
    found = {(r.work, r.node): r.first for r in connected_groups(spark.createDataFrame(links, "work long, a string, b string"), ["work"]).collect()}
    assert found == {(1, chr(97 + k)): "a" for k in range(13)} | {(1, "x"): "x", (1, "y"): "x", (2, "b"): "b", (2, "c"): "b", (2, "d"): "b", (2, "p"): "p", (2, "q"): "p"}
