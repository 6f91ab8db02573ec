"""Concordance: chosen words with the words around them."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from textframe.functions.text import word_array
from textframe.operators.context import add_line_context
from textframe.plans import inputs


def keyword_in_context(spark: SparkSession, data_dir: str, words: list[str] | None = None, width: int = 5) -> DataFrame:
    """Every occurrence of ``words`` (default: the negators), with up to ``width`` words on either side.

    Context crosses line breaks but stays within the work. ``pos`` is the
    word's place among its line's words.
    """
    if words is None:
        words = sorted(r.word for r in inputs.stop_words(spark, data_dir, ["negators"]).where("word is not null").collect())
    lines = inputs.lines(spark, data_dir).select("line_id", "work_id", "line_no", word_array("text").alias("words"))
    near = add_line_context(lines, width).where(F.arrays_overlap("words", F.array(*map(F.lit, words)).cast("array<string>")))
    series = near.select("line_id", "work_id", "line_no", F.concat("words_before", "words", "words_after").alias("all"),
                         F.size("words_before").alias("skip"), F.size("words").alias("size"))
    # Places in "all" count from 1.
    places = F.filter(F.sequence(F.col("skip") + 1, F.col("skip") + F.col("size")), lambda i: F.get("all", i - 1).isin(words))
    start = lambda i: F.greatest(i - width, F.lit(1))
    found = F.transform(places, lambda i: F.struct(
        (i - F.col("skip")).alias("pos"), F.get("all", i - 1).alias("word"),
        F.array_join(F.slice("all", start(i), i - start(i)), " ").alias("before"), F.array_join(F.slice("all", i + 1, width), " ").alias("after"),
    ))
    return series.select("line_id", "work_id", "line_no", F.inline(found)).select("line_id", "pos", "work_id", "line_no", "word", "before", "after")


# Reference SQL (DuckDB) stating what the job above returns.
KEYWORD_IN_CONTEXT_SQL = "WITH" + inputs.CURRENT_LINES_SQL + r""",
placed AS (SELECT line_id, work_id, line_no, CAST(UNNEST(range(1, len(w) + 1)) AS INTEGER) AS pos, UNNEST(w) AS word FROM numbered),
around AS (
    SELECT line_id, pos, work_id, line_no, word,
        coalesce(string_agg(word, ' ') OVER (reading ROWS BETWEEN 5 PRECEDING AND 1 PRECEDING), '') AS before,
        coalesce(string_agg(word, ' ') OVER (reading ROWS BETWEEN 1 FOLLOWING AND 5 FOLLOWING), '') AS after
    FROM placed WINDOW reading AS (PARTITION BY work_id ORDER BY line_no, line_id, pos)
)
SELECT * FROM around WHERE word IN (SELECT lower(trim(word)) FROM stop_words WHERE lexicon = 'negators')"""
