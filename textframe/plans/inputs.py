"""Cleaned inputs shared by the jobs: current lines, tokens and word lists."""

from __future__ import annotations

import hashlib

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from textframe.functions.text import word_array
from textframe.operators.context import add_line_context
from textframe.operators.segments import number_lines
from textframe.operators.tokenize import tokenize_words
from textframe.sources.articles import earliest_deliveries
from textframe.sources.current import delivered_files, read_layers, stored_layers
from textframe.sources.lexicons import stop_word_set
from textframe.sources.lines import current_lines
from textframe.session import work_path
from textframe.sources.tables import SCHEMAS, read_table, table_path


_layers: dict[tuple[str, str, frozenset[str]], list[str]] = {}


def line_layers(spark: SparkSession, data_dir: str, create: bool = True) -> list[str] | None:
    """Layers of the lasting table of current lines (``sources/current.py``), after merging new files.

    None without any delivered file, or without a table if ``create`` is false.
    """
    source = table_path(data_dir, "text_lines")
    key = (spark.sparkContext.applicationId, source, frozenset(delivered_files(spark, source)))
    if key[2] and key not in _layers:
        store = work_path(spark, f"current_lines/{hashlib.sha1(source.encode()).hexdigest()}")
        if layers := stored_layers(spark, source, store, create):
            _layers[key] = layers
    return _layers.get(key)


def lines(spark: SparkSession, data_dir: str, work_id: int | list[int] | None = None) -> DataFrame:
    """Current version of every delivered line (of one work or several if ``work_id`` is given).

    De-duplicating deliveries shuffles all the text once. The result is a
    lasting table in the shared checkpoint directory: later jobs and
    applications read it, and new files are merged into it. It is ordered by
    work and line, so a filter on works skips most of it.

    A revision corrects a line's text only, so a line never changes work:
    before the table exists, a request for some works filters the raw
    deliveries, where the filter reaches the Parquet scan, and
    de-duplicates only those works.
    """
    chosen = F.lit(True) if work_id is None else F.col("work_id").isin(work_id)
    layers = line_layers(spark, data_dir, create=work_id is None)
    if layers is None:
        return current_lines(read_table(spark, data_dir, "text_lines").where(chosen))
    return read_layers(spark, layers).where(chosen)


def running_words(spark: SparkSession, data_dir: str, following: int, work_id: int | list[int] | None = None) -> DataFrame:
    """``(line_id, work_id, line_no, words)``: each line's words, then up to ``following`` more of its work.

    Runs of ``following + 1`` words in ``words`` are those of the work's whole
    text that start in the line. Lines without words are left out.
    """
    found = lines(spark, data_dir, work_id).select("line_id", "work_id", "line_no", word_array("text").alias("words"))
    if not following:
        return found.where(F.size("words") > 0)
    return add_line_context(found, following).select("line_id", "work_id", "line_no", F.concat("words", "words_after").alias("words"))


def numbered_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Current lines with ``linenumber`` and ``chapter`` in reading order per work."""
    return number_lines(lines(spark, data_dir))


def tokens(spark: SparkSession, data_dir: str, keep: list[str] | None = None,
           work_id: int | list[int] | None = None) -> DataFrame:
    """One row per word of every current line: ``keep + [pos, word]``."""
    keep = keep or ["work_id", "line_no"]
    return tokenize_words(lines(spark, data_dir, work_id).select(*keep, "text"), keep=keep)


def stop_words(spark: SparkSession, data_dir: str, lists: list[str] | None = None,
               extra: list[str] | None = None) -> DataFrame:
    """Normalized stop words of the chosen lists (all by default)."""
    return stop_word_set(read_table(spark, data_dir, "stop_words"), lists, extra)


def without_stop_words(df: DataFrame, stops: DataFrame, col: str = "word") -> DataFrame:
    """Drop rows whose ``col`` is a stop word (anti join, broadcast by size)."""
    return df.join(stops.withColumnRenamed("word", col), col, "left_anti")


def articles(spark: SparkSession, data_dir: str, task_bytes: int | None = None) -> DataFrame:
    """Each article once: its earliest delivery.

    With ``task_bytes``, articles are dealt by id into tasks of about that many
    bytes of body text, so what a task holds doesn't grow with the table.
    """
    deliveries = read_table(spark, data_dir, "articles")
    if task_bytes:
        size = deliveries.agg(F.sum(F.octet_length("body").cast("long"))).first()[0] or 0
        deliveries = deliveries.repartition(size // task_bytes + 1, "article_id")
    return earliest_deliveries(deliveries)


def catalog_language(works: DataFrame) -> DataFrame:
    """``(work_id, language)`` with the language trimmed and lower-cased; missing dropped."""
    lang = F.lower(F.trim(F.col("language")))
    return works.select("work_id", lang.alias("language")).where(
        F.col("language").isNotNull() & (F.col("language") != "")
    )


def work_groups(spark: SparkSession, data_dir: str, by: str) -> DataFrame:
    """``(work_id, by)`` for works with a value in the catalog column ``by``; languages are cleaned, others as stored."""
    works = read_table(spark, data_dir, "works")
    groups = catalog_language(works) if by == "language" else works.select("work_id", by).where(F.col(by).isNotNull())
    return groups.distinct()


# Reference SQL (DuckDB dialect) for the shared inputs; the per-job SQL in
# the sibling modules builds on these common table expressions. Tables are
# views named after the archive tables.
CURRENT_LINES_SQL = r"""
current_lines AS (
    SELECT * FROM text_lines
    QUALIFY row_number() OVER (PARTITION BY line_id ORDER BY revision DESC, loaded_at DESC) = 1
),
numbered AS (
    SELECT *,
        row_number() OVER (PARTITION BY work_id ORDER BY line_no, line_id) AS linenumber,
        sum(CASE WHEN regexp_matches(text, '^(?i)chapter [0-9ivxlc]') THEN 1 ELSE 0 END)
            OVER (PARTITION BY work_id ORDER BY line_no, line_id ROWS UNBOUNDED PRECEDING) AS chapter,
        regexp_extract_all(lower(text), '[\p{L}\p{M}\p{N}_]+(?:[''’][\p{L}\p{M}\p{N}_]+)*') AS w
    FROM current_lines
),
tokens AS (
    SELECT work_id, line_no, linenumber, chapter,
        CAST(UNNEST(range(1, len(w) + 1)) AS INTEGER) AS pos, UNNEST(w) AS word
    FROM numbered
),
stops AS (SELECT DISTINCT lower(trim(word)) AS word FROM stop_words)"""
