"""Keep a per-work word count table current as line deliveries arrive.

The store has a compacted base and an append-only log:

* ``base/upto=N``: the count table ``(work_id, word, n)`` and the current
  version of every line, folding in all batches up to ``N``;
* ``log/batch=K``: for each batch applied since, the line versions it
  applied (``kind='line'``) and the word count changes they cause
  (``kind='delta'``): +1 for each word of a new version, -1 for each word
  of the version it replaces. One batch is written in one job.

The count table is the base plus the deltas of later batches, zero sums
left out. ``compact`` folds the log into a new base, so reads and merges
stay proportional to the recent log, not to every batch ever applied.

A delivery is applied only if its revision is newer than the stored
version of its line, so copies, older revisions and a batch applied a
second time change nothing. Revisions are compared on the narrow
``(line_id, revision)`` columns; stored text is read only for the lines
being replaced.
"""

from __future__ import annotations

import uuid

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from textframe.functions.text import word_array
from textframe.session import work_path
from textframe.sources.lines import current_lines
from textframe.sources.tables import read_table
from textframe.sources.versions import read_version, write_version

LOG_SCHEMA = (
    "kind string, line_id bigint, work_id bigint, revision int, text string, word string, dn bigint, batch bigint"
)
LINES_SCHEMA = "line_id bigint, work_id bigint, revision int, text string"
COUNTS_SCHEMA = "work_id bigint, word string, n bigint"


def _read(spark: SparkSession, path: str, schema: str) -> DataFrame | None:
    try:
        return spark.read.schema(schema).parquet(path)
    except AnalysisException:
        return None


def _base_version(spark: SparkSession, store: str) -> int:
    """The batch number folded into the newest complete base (0 when there is none).

    A base counts only once its marker row is written, after its tables.
    """
    marks = _read(spark, f"{store}/base_marks", "upto bigint")
    if marks is None:
        return 0
    found = marks.agg(F.max("upto")).first()[0]
    return int(found) if found is not None else 0


def _state(spark: SparkSession, store: str) -> tuple[int, DataFrame, DataFrame, DataFrame]:
    """``(upto, base counts, base lines, log after upto)``."""
    upto = _base_version(spark, store)
    counts, lines = (read_version(spark, f"{store}/base/upto={upto}", name) if upto else None for name in ("counts", "lines"))
    log = _read(spark, f"{store}/log", LOG_SCHEMA)
    counts = counts if counts is not None else spark.createDataFrame([], COUNTS_SCHEMA)
    lines = lines if lines is not None else spark.createDataFrame([], LINES_SCHEMA)
    log = log.where(F.col("batch") > upto) if log is not None else spark.createDataFrame([], LOG_SCHEMA)
    return upto, counts, lines, log


def _stored_lines(lines: DataFrame, log: DataFrame) -> DataFrame:
    """All stored line versions: base lines and lines applied since."""
    return lines.unionByName(log.where(F.col("kind") == "line").select("line_id", "work_id", "revision", "text"))


def _word_deltas(lines: DataFrame, sign: int) -> DataFrame:
    return lines.select("work_id", F.explode(word_array("text")).alias("word")).groupBy(
        "work_id", "word"
    ).agg((F.count("*") * F.lit(sign)).alias("dn"))


def apply_batch(spark: SparkSession, store: str, deliveries: DataFrame) -> None:
    """Merge one batch of line deliveries into the count store."""
    upto, _, base_lines, log = _state(spark, store)
    last = log.agg(F.max("batch")).first()[0]
    batch = int(last if last is not None else upto) + 1
    stored = _stored_lines(base_lines, log)
    incoming = current_lines(deliveries).select("line_id", "work_id", "revision", "text")
    held = stored.groupBy("line_id").agg(F.max("revision").alias("_held"))
    newer = incoming.join(held, "line_id", "left").where(
        F.col("_held").isNull() | (F.col("revision") > F.col("_held"))
    )
    replaced = stored.join(
        newer.where(F.col("_held").isNotNull()).select("line_id", F.col("_held").alias("revision")),
        ["line_id", "revision"],
    ).dropDuplicates(["line_id"]).select("work_id", "text")
    deltas = (
        _word_deltas(newer.select("work_id", "text"), 1)
        .unionByName(_word_deltas(replaced, -1))
        .groupBy("work_id", "word").agg(F.sum("dn").alias("dn"))
        .where(F.col("dn") != 0)
    )
    log_rows = newer.select(
        F.lit("line").alias("kind"), "line_id", "work_id", "revision", "text",
        F.lit(None).cast("string").alias("word"), F.lit(None).cast("long").alias("dn"),
    ).unionByName(deltas.select(
        F.lit("delta").alias("kind"), F.lit(None).cast("long").alias("line_id"), "work_id",
        F.lit(None).cast("int").alias("revision"), F.lit(None).cast("string").alias("text"), "word", "dn",
    )).withColumn("batch", F.lit(batch).cast("long"))
    log_rows.write.mode("append").partitionBy("batch").parquet(f"{store}/log")


def word_counts(spark: SparkSession, store: str) -> DataFrame:
    """The current ``(work_id, word, n)`` table of the store."""
    _, counts, _, log = _state(spark, store)
    deltas = log.where(F.col("kind") == "delta").select("work_id", "word", F.col("dn").alias("n"))
    return counts.unionByName(deltas).groupBy("work_id", "word").agg(F.sum("n").alias("n")).where(
        F.col("n") > 0
    )


def compact(spark: SparkSession, store: str) -> int:
    """Fold the log into a new base; returns the batch number the base covers."""
    upto, _, base_lines, log = _state(spark, store)
    last = log.agg(F.max("batch")).first()[0]
    if last is None:
        return upto
    counts = word_counts(spark, store)
    lines = _stored_lines(base_lines, log).withColumn("loaded_at", F.lit(None).cast("timestamp"))
    current = current_lines(lines).select("line_id", "work_id", "revision", "text")
    write_version(spark, f"{store}/base/upto={int(last)}", {"counts": counts, "lines": current})
    spark.createDataFrame([(int(last),)], "upto bigint").write.mode("append").parquet(f"{store}/base_marks")
    return int(last)


def delivery_batches(lines: DataFrame, batches: int = 4) -> list[DataFrame]:
    """Cut deliveries into ``batches`` consecutive ``loaded_at`` ranges."""
    instant = lambda micros: F.timestamp_micros(F.lit(int(micros)))
    bounds = lines.select(F.unix_micros("loaded_at").alias("t")).approxQuantile(
        "t", [i / batches for i in range(1, batches)], 0.001
    )
    edges = [None, *sorted(set(bounds)), None]
    parts = []
    for lo, hi in zip(edges[:-1], edges[1:]):
        cond = F.lit(True)
        if lo is not None:
            cond = cond & (F.col("loaded_at") > instant(lo))
        if hi is not None:
            cond = cond & (F.col("loaded_at") <= instant(hi))
        parts.append(lines.where(cond))
    return parts


def work_word_counts_upsert(spark: SparkSession, data_dir: str, store: str | None = None,
                            batches: int = 4) -> DataFrame:
    """Apply all line deliveries batch by batch in arrival order, compact, return the count table."""
    store = store or work_path(spark, f"word_count_store/{uuid.uuid4().hex}")
    deliveries = read_table(spark, data_dir, "text_lines")
    for batch in delivery_batches(deliveries, batches):
        apply_batch(spark, store, batch)
    compact(spark, store)
    return word_counts(spark, store)


# Reference SQL (DuckDB): the count table equals word counts over current lines.
WORK_WORD_COUNTS_UPSERT_SQL = r"""
WITH current_lines AS (
    SELECT * FROM text_lines
    QUALIFY row_number() OVER (PARTITION BY line_id ORDER BY revision DESC, loaded_at DESC) = 1
),
words AS (
    SELECT work_id, UNNEST(regexp_extract_all(lower(text), '[\p{L}\p{M}\p{N}_]+(?:[''’][\p{L}\p{M}\p{N}_]+)*')) AS word
    FROM current_lines
)
SELECT work_id, word, count(*) AS n FROM words GROUP BY ALL"""
