"""Balanced contiguous shards, from prefix sums of text sizes.

Rows are sorted by text, then id, in parts; each part's total places it
among the others, so every row knows the bytes before it without a global
window. Cuts lie at equal shares of all bytes.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from textframe.session import SavedTable


def _offsets(parts: DataFrame, value: str, within: list[str] | None = None) -> DataFrame:
    """``parts`` with ``before``: the sum of ``value`` over earlier parts."""
    window = Window.partitionBy(*(within or [])).orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    return parts.withColumn("before", F.coalesce(F.sum(value).over(window), F.lit(0))).drop(value)


def shard_by_bytes(docs: DataFrame, shards: int = 24, id_col: str = "doc_id", text_col: str = "text", overhead: int = 8, whole: float = 0.25) -> DataFrame:
    """``(id_col, size, text_crc32, law, shard, slot, grown_shard)``, one row per row of ``docs``.

    ``size`` is the text's UTF-8 bytes plus ``overhead``; a null text has no
    bytes and the checksum of an empty one. Equal texts lie together: a
    group of up to ``whole`` of a shard's bytes stays in one shard, a larger
    one is cut like other rows. ``slot`` numbers a shard's rows from 0.
    ``law`` is ``bytes`` and ``grown_shard`` null, since more shards move
    every cut. Shards may be empty if there are few rows. Further columns of
    ``docs`` are ignored.
    """
    text = F.coalesce(F.col(text_col), F.lit(""))
    small = docs.select(
        F.col(id_col).alias("id"), (F.octet_length(text) + F.lit(overhead)).cast("long").alias("size"), F.crc32(text).alias("text_crc32"), F.xxhash64(text).alias("same")
    )
    rows = SavedTable(small.repartitionByRange("same", "id").withColumn("part", F.spark_partition_id())).rows
    total = rows.agg(F.sum("size")).first()[0] or 1
    starts = _offsets(rows.groupBy("part").agg(F.sum("size").alias("bytes")), "bytes")
    order = Window.partitionBy("part").orderBy("same", "id").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    placed = rows.withColumn("upto", F.sum("size").over(order)).join(starts, "part").withColumn("begin", F.col("before") + F.col("upto") - F.col("size"))
    placed = SavedTable(placed.select("id", "size", "text_crc32", "same", "part", "begin")).rows
    groups = placed.groupBy("same").agg(F.count("*").alias("rows"), F.min("begin").alias("first"), F.sum("size").alias("bytes"))
    groups = groups.where((F.col("rows") > 1) & (F.col("bytes") * shards <= whole * total)).select("same", (F.col("first") + F.col("bytes") / 2).alias("middle"))
    middle = F.coalesce("middle", F.col("begin") + F.col("size") / 2)
    cut = SavedTable(placed.join(groups, "same", "left").withColumn("shard", F.least(F.floor(middle * shards / total), F.lit(shards - 1)).cast("int"))).rows
    counts = _offsets(cut.groupBy("shard", "part").agg(F.count("*").alias("rows")), "rows", ["shard"])
    number = F.row_number().over(Window.partitionBy("shard", "part").orderBy("begin", "id"))
    return cut.withColumn("number", number).join(counts, ["shard", "part"]).select(
        F.col("id").alias(id_col), "size", "text_crc32", F.lit("bytes").alias("law"), "shard", (F.col("before") + F.col("number") - 1).alias("slot"), F.lit(None).cast("int").alias("grown_shard")
    )
