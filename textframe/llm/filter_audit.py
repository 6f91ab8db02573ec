"""How text filters interact: what each removes in every order of applying them.

Each document is reduced to a mask with a bit for each filter that it fails.
Whatever the order, a filter's removals follow from the number of documents
with each mask, so the texts are read once and orders are compared on at most
32 numbers for each part of the collection.
"""

from __future__ import annotations

import json
from itertools import permutations
from math import factorial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from textframe.llm.text_trie import mark_copies

#: Bits: few words, many repeated words, many capitals, marks of code or tables, copy of an earlier document.
FILTERS = "ABCDE"
COPY = 1 << FILTERS.index("E")


def failed_filters(text: Column) -> Column:
    """Mask of the filters that look at one text: under 200 words, under half of them distinct, over 2 % capitals, any of ``#$%&*|``."""
    words = F.array_remove(F.split(text, r"[\x20\x09-\x0D]+"), "")
    capitals = F.length(text) - F.length(F.translate(text, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", ""))
    fails = [F.size(words) < 200, 2 * F.size(F.array_distinct(words)) < F.size(words), 100 * capitals > 2 * F.length(text), text.rlike(r"[#$%&*|]")]
    return sum((f.cast("int") * (1 << k) for k, f in enumerate(fails)), F.lit(0))


def orders() -> list[dict]:
    """Every step of every order of the filters: its filter's bit and the bits of those before."""
    steps = []
    for order in permutations(FILTERS):
        before = 0
        for k, letter in enumerate(order, 1):
            bit = 1 << FILTERS.index(letter)
            steps.append({"filter_order": "".join(order), "step": k, "bit": bit, "before": before})
            before |= bit
    return steps


def audit_filters(docs: DataFrame, labels: DataFrame, part_col: str = "source", id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Counts for each value of ``part_col``, order of the five filters and step.

    ``labels`` has ``id_col``, ``quality`` and ``toxic`` (0 or 1, null: 0); a
    document with several labels has the greatest. A null text counts as
    empty and a null part as an empty string. A copy is a document whose text
    a smaller id has anywhere in ``docs``; repeated rows of one id aren't
    copies of each other. An empty table gives no rows. ``shapley`` is the
    sum over all orders of what the step's filter removes. Further columns of
    ``docs`` are ignored.
    """
    part, text = (F.coalesce(F.col(c).cast("string"), F.lit("")) for c in (part_col, text_col))
    rows = docs.select(F.col(id_col).alias("id"), text.alias("text"), F.concat_ws(" ", failed_filters(text).cast("string"), part).alias("row"))
    marked = mark_copies(rows, "id", "text", "row")
    mask = F.substring_index("row", " ", 1).cast("int") + F.when(F.col("copy"), COPY).otherwise(0)
    reduced = marked.select("id", F.expr("substring(row, locate(' ', row) + 1)").alias("part"), mask.alias("mask"), "times")
    judged = labels.groupBy(F.col(id_col).alias("id")).agg(F.coalesce(F.max("quality") == 1, F.lit(False)).alias("good"), F.coalesce(F.max("toxic") == 1, F.lit(False)).alias("toxic"))
    counts = reduced.join(judged, "id", "left").groupBy("part", "mask").agg(
        F.sum("times").alias("n"), F.sum(F.when(F.col("good"), F.col("times")).otherwise(0)).alias("good"), F.sum(F.when(F.col("toxic"), F.col("times")).otherwise(0)).alias("toxic"))
    masks = counts.groupBy("part").agg(F.collect_list(F.struct("mask", "n", "good", "toxic")).alias("masks"))  # at most 32

    def total(value: str, wanted) -> Column:
        return F.aggregate(F.filter("masks", wanted), F.lit(0).cast("long"), lambda acc, m: acc + m[value])

    bit, before = F.col("bit"), F.col("before")
    fails, earlier = (lambda m: m["mask"].bitwiseAND(bit) > 0), (lambda m: m["mask"].bitwiseAND(before) > 0)
    removed = lambda m: fails(m) & ~earlier(m)
    # A document that fails k filters is removed by each of them in one k-th of the orders.
    among = F.array(*(F.lit(factorial(len(FILTERS)) // k) for k in range(1, len(FILTERS) + 1)))
    shares = F.aggregate(
        F.filter("masks", fails), F.lit(0).cast("long"),
        lambda acc, m: acc + m["n"] * F.element_at(among, F.bit_count(m["mask"]).cast("int")))
    steps = F.from_json(F.lit(json.dumps(orders())), "array<struct<filter_order: string, step: int, bit: int, before: int>>")
    return masks.select("part", "masks", F.inline(steps)).select(
        "part", "filter_order", "step",
        total("n", lambda m: ~fails(m) & ~earlier(m)).alias("kept"), total("n", removed).alias("removed"), total("n", lambda m: fails(m) & earlier(m)).alias("redundant"),
        total("n", lambda m: m["mask"] == bit).alias("unique_fails"), total("good", removed).alias("good_lost"), total("toxic", removed).alias("toxic_lost"), shares.alias("shapley"))
