"""N-gram jobs: bigram counts, neighbours, bigram tf-idf and the bigram graph.

Bigrams are formed from all words of a line, before stop words are
removed, so removing a stop word never joins two words that were not
adjacent. With ``collapse``, they also cross the lines of a work.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from textframe.operators.frequency import tf_idf, top_n_ties
from textframe.operators.tokenize import bigram_words
from textframe.operators.tokenize import tokenize_ngrams as ngram_rows
from textframe.plans import inputs
from textframe.session import materialize


def ngram_counts(spark: SparkSession, data_dir: str, n: int = 2, work_id: int | list[int] | None = None,
                 collapse: bool = False) -> DataFrame:
    """Occurrences of every n-gram, stop words kept: within a line, or across lines of a work with ``collapse``."""
    words = inputs.running_words(spark, data_dir, n - 1 if collapse else 0, work_id)
    return ngram_rows(words, n=n, text="words", keep=[], out="bigram").groupBy("bigram").agg(F.count("*").alias("n"))


def line_bigrams(spark: SparkSession, data_dir: str, keep: list[str] | None = None, work_id: int | list[int] | None = None,
                 collapse: bool = False) -> DataFrame:
    """``keep + [pos, word1, word2]`` for every adjacent word pair of current lines; ``collapse`` adds pairs across lines."""
    return bigram_words(inputs.running_words(spark, data_dir, int(collapse), work_id), text="words", keep=keep or [])


def bigrams_without_stop_words(spark: SparkSession, data_dir: str, keep: list[str] | None = None,
                               work_id: int | list[int] | None = None, collapse: bool = False) -> DataFrame:
    """Bigrams in which neither word is a stop word."""
    return without_stop_words(line_bigrams(spark, data_dir, keep, work_id, collapse), inputs.stop_words(spark, data_dir))


def without_stop_words(pairs: DataFrame, stops: DataFrame) -> DataFrame:
    """``pairs`` in which neither ``word1`` nor ``word2`` is a stop word."""
    return inputs.without_stop_words(inputs.without_stop_words(pairs, stops, "word1"), stops, "word2")


def count_bigrams(spark: SparkSession, data_dir: str, work_id: int | list[int] | None = None, collapse: bool = False) -> DataFrame:
    """``(word1, word2, n)`` of bigrams without stop words, in all or chosen works."""
    return bigrams_without_stop_words(spark, data_dir, None, work_id, collapse).groupBy("word1", "word2").agg(F.count("*").alias("n"))


def collocations(spark: SparkSession, data_dir: str, work_id: int | list[int] | None = None, floor: int = 20,
                 least: float = 10.83) -> DataFrame:
    """Neighbouring words that occur together more than ``floor`` times and more often than chance explains.

    ``strength`` is the log-likelihood ratio of the pair's two-by-two table
    (Dunning, 1993); 10.83 is the 0.1 % point of chi-square. Pairs may cross
    lines. All counts come from the table of distinct pairs.
    """
    pairs = materialize(line_bigrams(spark, data_dir, None, work_id, collapse=True).groupBy("word1", "word2").agg(F.count("*").alias("n")))
    starts, ends = (pairs.groupBy(w).agg(F.sum("n").alias(out)) for w, out in (("word1", "a"), ("word2", "b")))
    kept = without_stop_words(pairs.where(F.col("n") > floor), inputs.stop_words(spark, data_dir))
    found = kept.join(starts, "word1").join(ends, "word2").withColumn("all", pairs.agg(F.sum("n")).scalar())
    n, a, b, total = (F.col(c).cast("double") for c in ("n", "a", "b", "all"))
    expected = a * b / total
    # Each cell differs from its expected count by the same amount; log1p keeps the small ratios of large cells exact.
    cell = lambda seen, row, column, sign: F.when(seen > 0, seen * F.log1p(sign * (n - expected) * total / (row * column))).otherwise(0.0)
    strength = 2 * (cell(n, a, b, 1) + cell(a - n, a, total - b, -1) + cell(b - n, total - a, b, -1) + cell(total - a - b + n, total - a, total - b, 1))
    scored = found.select("word1", "word2", "n", expected.alias("expected"), strength.alias("strength"))
    return scored.where((F.col("n") > F.col("expected")) & (F.col("strength") > least))


def neighbour_words(spark: SparkSession, data_dir: str, target: str | None = None) -> DataFrame:
    """Words right after and right before ``target`` (default: the first negator by code point)."""
    if target is None:
        goal = inputs.stop_words(spark, data_dir, ["negators"]).agg(F.min("word")).scalar()
    else:
        goal = F.lit(target)
    pairs = line_bigrams(spark, data_dir).where((F.col("word1") == goal) | (F.col("word2") == goal))
    sides = pairs.select(
        F.explode(
            F.array(
                F.when(F.col("word1") == goal, F.struct(F.lit("after").alias("side"), F.col("word2").alias("neighbour"))),
                F.when(F.col("word2") == goal, F.struct(F.lit("before").alias("side"), F.col("word1").alias("neighbour"))),
            )
        ).alias("_s")
    ).where(F.col("_s").isNotNull())
    return sides.groupBy(F.col("_s.side").alias("side"), F.col("_s.neighbour").alias("neighbour")).agg(
        F.count("*").alias("n")
    )


def ngram_tf_idf(spark: SparkSession, data_dir: str, k: int = 12) -> DataFrame:
    """The ``k`` bigrams of highest tf-idf per work, ties kept."""
    pairs = bigrams_without_stop_words(spark, data_dir, keep=["work_id"])
    counts = pairs.groupBy("work_id", F.concat_ws(" ", "word1", "word2").alias("bigram")).agg(
        F.count("*").alias("n")
    )
    weighted = tf_idf(counts, ["work_id"], term="bigram")
    return top_n_ties(weighted, ["work_id"], F.col("tf_idf").desc(), k).select(
        "work_id", "bigram", "n", "tf", "idf", "tf_idf"
    )


def bigram_graph(spark: SparkSession, data_dir: str, threshold: int = 20) -> DataFrame:
    """Edges of bigrams seen more than ``threshold`` times (no digit-bearing words), and their vertices."""
    edges = count_bigrams(spark, data_dir).where(
        (F.col("n") > threshold) & ~F.col("word1").rlike(r"\d") & ~F.col("word2").rlike(r"\d")
    )
    return graph_rows(edges.select(F.col("word1").alias("src"), F.col("word2").alias("dst"), "n"), "n")


def graph_rows(edges: DataFrame, weight: str) -> DataFrame:
    """Edges and vertices of a directed graph as one long table with a ``kind`` column.

    The edge table feeds both parts, so it is materialized once.
    """
    edges = materialize(edges)
    edge_rows = edges.select(F.lit("edge").alias("kind"), "src", "dst", weight)
    vertices = edges.select(F.explode(F.array("src", "dst")).alias("src")).distinct()
    vertex_rows = vertices.select(
        F.lit("vertex").alias("kind"), "src", F.lit(None).cast("string").alias("dst"),
        F.lit(None).cast(edges.schema[weight].dataType).alias(weight),
    )
    return edge_rows.unionByName(vertex_rows)


# Reference SQL (DuckDB) stating what the jobs above return.
_BIGRAMS = inputs.CURRENT_LINES_SQL + r""",
bigrams AS (
    SELECT work_id, UNNEST(list_transform(range(1, len(w)), lambda i: [w[i], w[i + 1]])) AS b FROM numbered
),
kept AS (
    SELECT work_id, b[1] AS word1, b[2] AS word2 FROM bigrams
    WHERE b[1] NOT IN (SELECT word FROM stops) AND b[2] NOT IN (SELECT word FROM stops)
)"""

NGRAM_COUNTS_SQL = "WITH" + _BIGRAMS + r"""
SELECT b[1] || ' ' || b[2] AS bigram, count(*) AS n FROM bigrams GROUP BY ALL"""

COUNT_BIGRAMS_SQL = "WITH" + _BIGRAMS + r"""
SELECT word1, word2, count(*) AS n FROM kept GROUP BY ALL"""

NEIGHBOUR_WORDS_SQL = "WITH" + _BIGRAMS + r""",
target AS (SELECT min(lower(trim(word))) AS t FROM stop_words WHERE lexicon = 'negators')
SELECT 'after' AS side, b[2] AS neighbour, count(*) AS n FROM bigrams, target WHERE b[1] = t GROUP BY ALL
UNION ALL
SELECT 'before', b[1], count(*) FROM bigrams, target WHERE b[2] = t GROUP BY ALL"""

NGRAM_TF_IDF_SQL = "WITH" + _BIGRAMS + r""",
counts AS (SELECT work_id, word1 || ' ' || word2 AS bigram, count(*) AS n FROM kept GROUP BY ALL),
weighted AS (
    SELECT work_id, bigram, n, n / sum(n) OVER (PARTITION BY work_id) AS tf,
        ln((SELECT count(DISTINCT work_id) FROM counts) / count(*) OVER (PARTITION BY bigram)) AS idf
    FROM counts
)
SELECT work_id, bigram, n, tf, idf, tf * idf AS tf_idf FROM weighted
QUALIFY rank() OVER (PARTITION BY work_id ORDER BY tf * idf DESC) <= 12"""

BIGRAM_GRAPH_SQL = "WITH" + _BIGRAMS + r""",
edges AS (
    SELECT word1, word2, count(*) AS n FROM kept GROUP BY ALL
    HAVING count(*) > 20 AND NOT regexp_matches(word1, '[0-9]') AND NOT regexp_matches(word2, '[0-9]')
)
SELECT 'edge' AS kind, word1 AS src, word2 AS dst, n FROM edges
UNION ALL
SELECT DISTINCT 'vertex', w, CAST(NULL AS VARCHAR), CAST(NULL AS BIGINT)
FROM (SELECT word1 AS w FROM edges UNION SELECT word2 FROM edges)"""


COLLOCATIONS_SQL = "WITH" + inputs.CURRENT_LINES_SQL + r""",
pairs AS (
    SELECT word AS word1, lead(word) OVER (PARTITION BY work_id ORDER BY linenumber, pos) AS word2 FROM tokens
),
counts AS (SELECT word1, word2, count(*) AS n FROM pairs WHERE word2 IS NOT NULL GROUP BY ALL),
margins AS (
    SELECT word1, word2, CAST(n AS DOUBLE) AS n, CAST(sum(n) OVER (PARTITION BY word1) AS DOUBLE) AS a,
        CAST(sum(n) OVER (PARTITION BY word2) AS DOUBLE) AS b, CAST(sum(n) OVER () AS DOUBLE) AS t
    FROM counts
),
cells AS (
    SELECT word1, word2, n AS pairs, a * b / t AS expected,
        UNNEST([n, a - n, b - n, t - a - b + n]) AS o, UNNEST([a * b / t, a * (t - b) / t, (t - a) * b / t, (t - a) * (t - b) / t]) AS e
    FROM margins WHERE n > 20 AND n > a * b / t
)
SELECT word1, word2, CAST(pairs AS BIGINT) AS n, expected, 2 * sum(CASE WHEN o > 0 THEN o * ln(o / e) ELSE 0 END) AS strength
FROM cells WHERE word1 NOT IN (SELECT word FROM stops) AND word2 NOT IN (SELECT word FROM stops)
GROUP BY ALL HAVING strength > 10.83"""
