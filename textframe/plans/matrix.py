"""Document-term matrix jobs over the stored press and address matrices and raw text."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from textframe.operators.frequency import count_terms, rank_within, tf_idf, top_n_ties
from textframe.operators.matrix import (
    as_vectors,
    from_sparse_rows,
    summed_cells,
    to_sparse_rows,
    vocabulary,
    with_term_ids,
)
from textframe.operators.tokenize import tokenize_words
from textframe.plans import inputs
from textframe.plans.corpus import chapter_word_counts
from textframe.session import materialize, work_path
from textframe.sources.tables import read_table
from textframe.sources.versions import write_version

#: Bytes of text whose words one task counts: each distinct word of an article takes it several hundred bytes.
TASK_BYTES = 4 << 20


def press_cells(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summed non-zero ``(document, term, count)`` cells of the press matrix."""
    return summed_cells(read_table(spark, data_dir, "press_counts"))


def press_matrix(spark: SparkSession, data_dir: str) -> tuple[DataFrame, DataFrame, DataFrame]:
    """Cells with ids, the vocabulary and one sparse row per document."""
    cells = materialize(press_cells(spark, data_dir))
    vocab = vocabulary(cells)
    size = vocab.agg(F.count("*")).scalar()
    with_ids = with_term_ids(cells, vocab)
    return with_ids, vocab, to_sparse_rows(with_ids, ["document"], size)


def press_matrix_import(spark: SparkSession, data_dir: str, output: str | None = None) -> DataFrame:
    """Write the press vocabulary and sparse vectors; return the clean cells with term ids.

    Each document's row holds its vector twice: as ``size`` / ``indices`` /
    ``values`` arrays and as ``features``, which ``read_vectors`` gives as an MLlib vector.
    """
    base = output or work_path(spark, f"press_matrix/{uuid.uuid4().hex}")
    cells, vocab, rows = press_matrix(spark, data_dir)
    write_version(spark, base, {"vocabulary": vocab, "vectors": as_vectors(rows)})
    return cells.select("document", "term", "term_id", "count")


def from_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Press matrix built as sparse vectors, then read back into non-zero triplets."""
    _, vocab, rows = press_matrix(spark, data_dir)
    return from_sparse_rows(rows, ["document"], vocab)


def text_to_matrix(spark: SparkSession, data_dir: str, task_bytes: int = TASK_BYTES) -> DataFrame:
    """Article body words straight to ``(article_id, term, term_id, count)`` triplets."""
    bodies = inputs.articles(spark, data_dir, task_bytes).select("article_id", "body")
    words = tokenize_words(bodies, text="body", keep=["article_id"], word="term")
    counts = materialize(count_terms(words, ["article_id"], term="term", out="count"))
    return with_term_ids(counts, vocabulary(counts)).select("article_id", "term", "term_id", "count")


def matrix_vocabulary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Terms of the address matrix with ids, document counts and totals."""
    cells = read_table(spark, data_dir, "address_counts")
    per_term = cells.groupBy("term").agg(
        F.countDistinct("document").alias("documents"), F.sum("count").alias("total")
    )
    return per_term.join(vocabulary(cells), "term").select("term", "term_id", "documents", "total")


def _shape(cells: DataFrame, name: str) -> DataFrame:
    return cells.agg(
        F.countDistinct("document").alias("documents"),
        F.countDistinct("term").alias("terms"),
        F.count("*").alias("cells"),
    ).select(
        F.lit(name).alias("matrix"), "documents", "terms", "cells",
        (F.lit(1.0) - F.col("cells") / (F.col("documents") * F.col("terms"))).alias("sparsity"),
    )


def matrix_shape(spark: SparkSession, data_dir: str) -> DataFrame:
    """Documents, terms, non-zero cells and sparsity of each stored matrix."""
    press = _shape(press_cells(spark, data_dir), "press")
    address = _shape(summed_cells(read_table(spark, data_dir, "address_counts")), "address")
    return press.unionByName(address)


def document_lookup(spark: SparkSession, data_dir: str, document: int | None = None) -> DataFrame:
    """Terms of one press document by summed count (default: the smallest document id)."""
    press = read_table(spark, data_dir, "press_counts")
    goal = press.agg(F.min("document")).scalar() if document is None else F.lit(document)
    cells = summed_cells(press.where(F.col("document") == goal))
    return rank_within(cells, ["document"], [F.col("count").desc(), F.col("term").asc()]).select(
        "term", "count", "rank"
    )


def to_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Chapter word counts as one sparse count vector per chapter over a shared vocabulary."""
    works = read_table(spark, data_dir, "works").select("work_id")
    cells = materialize(chapter_word_counts(spark, data_dir).join(works, "work_id", "left_semi")
                        .withColumnRenamed("word", "term"))
    vocab = vocabulary(cells)
    size = vocab.agg(F.count("*")).scalar()
    return to_sparse_rows(with_term_ids(cells, vocab), ["work_id", "chapter"], size, value="n")


def address_tf_idf(spark: SparkSession, data_dir: str, k: int = 10) -> DataFrame:
    """The ``k`` terms of highest tf-idf per dated address, ties kept."""
    cells = read_table(spark, data_dir, "address_counts")
    weighted = tf_idf(cells, ["document"], term="term", n="count")
    return top_n_ties(weighted, ["document"], F.col("tf_idf").desc(), k).select(
        "document", "term", "count", "tf", "idf", "tf_idf"
    )


def _yearly(cells: DataFrame) -> DataFrame:
    year = F.regexp_extract("document", r"^(\d{4})", 1)
    return cells.withColumn("year", F.when(year != "", year.cast("int"))).where(F.col("year").isNotNull())


def term_trends(spark: SparkSession, data_dir: str, terms: list[str] | None = None,
                top: int = 6) -> DataFrame:
    """Zero-filled yearly count and share of chosen terms (default: the largest totals)."""
    cells = _yearly(read_table(spark, data_dir, "address_counts"))
    if terms is None:
        totals = read_table(spark, data_dir, "address_counts").groupBy("term").agg(
            F.sum("count").alias("t"))
        terms = [r["term"] for r in totals.orderBy(F.col("t").desc(), F.col("term").asc()).limit(top).collect()]
    year_totals = cells.groupBy("year").agg(F.sum("count").alias("year_total"))
    chosen = cells.where(F.col("term").isin(terms)).groupBy("year", "term").agg(
        F.sum("count").alias("count"))
    grid = year_totals.select("year", "year_total", F.explode(F.array(*[F.lit(t) for t in terms])).alias("term"))
    return grid.join(chosen, ["year", "term"], "left").select(
        "year",
        "term",
        F.coalesce(F.col("count"), F.lit(0)).cast("long").alias("count"),
        "year_total",
        (F.coalesce(F.col("count"), F.lit(0)) / F.col("year_total")).alias("share"),
    )


def local_quadratic(points: DataFrame, group: str, x: str, y: str, span: float = 0.75) -> DataFrame:
    """Local quadratic regression (tricube weights) of ``y`` on ``x`` at every ``x`` of each group.

    For each point x0 the ``ceil(span * m)`` nearest points of its group
    (m points in the group; distance ties go to the earlier x) are
    weighted by ``(1 - (d / D)^3)^3`` with D their largest distance, and
    ``y = a + b (x - x0) + c (x - x0)^2`` is fitted by weighted least
    squares; the fitted value is ``a``, or ``y`` itself where fewer than
    three points have weight. A group is one series (a term's
    years), so pairing points inside it is bounded by the series length.
    """
    from pyspark.sql import Window

    target = points.select(group, F.col(x).alias("_x0"), F.col(y).alias("_y0"))
    near = points.select(group, F.col(x).alias("_x"), F.col(y).alias("_y"))
    pairs = target.join(near, group).withColumn("_u", (F.col("_x") - F.col("_x0")).cast("double"))
    w_pt = Window.partitionBy(group, "_x0")
    ranked = pairs.withColumn("_m", F.count("*").over(w_pt)).withColumn(
        "_r", F.row_number().over(w_pt.orderBy(F.abs("_u"), F.col("_x")))
    ).where(F.col("_r") <= F.ceil(F.col("_m") * F.lit(span)))
    with_d = ranked.withColumn("_D", F.max(F.abs("_u")).over(w_pt))
    weight = F.when(F.col("_D") == 0, F.lit(1.0)).otherwise(
        F.pow(1 - F.pow(F.abs("_u") / F.col("_D"), 3), 3)
    )
    u = F.col("_u")
    w = weight
    sums = with_d.groupBy(group, "_x0", "_y0").agg(
        F.count_if(w > 0).alias("_points"),
        *[F.sum(w * F.pow(u, k)).alias(f"s{k}") for k in range(5)],
        *[F.sum(w * F.pow(u, k) * F.col("_y")).alias(f"t{k}") for k in range(3)],
    )
    s = {k: F.col(f"s{k}") for k in range(5)}
    t = {k: F.col(f"t{k}") for k in range(3)}
    det = s[0] * (s[2] * s[4] - s[3] * s[3]) - s[1] * (s[1] * s[4] - s[2] * s[3]) + s[2] * (s[1] * s[3] - s[2] * s[2])
    det_a = t[0] * (s[2] * s[4] - s[3] * s[3]) - s[1] * (t[1] * s[4] - t[2] * s[3]) + s[2] * (t[1] * s[3] - t[2] * s[2])
    return sums.select(
        group, F.col("_x0").alias(x), F.col("_y0").alias(y),
        F.when(F.col("_points") < 3, F.col("_y0")).otherwise(F.try_divide(det_a, det)).alias("fitted"),
    )


def smooth_trends(spark: SparkSession, data_dir: str, terms: list[str] | None = None,
                  span: float = 0.75) -> DataFrame:
    """Local quadratic smoothing of the chosen terms' yearly shares."""
    trends = term_trends(spark, data_dir, terms).select("term", "year", "share")
    return local_quadratic(trends, "term", "year", "share", span).select("term", "year", "share", "fitted")


# Reference SQL (DuckDB) stating what the jobs above return.
_PRESS = r"""
cells AS (SELECT document, term, CAST(sum(count) AS BIGINT) AS count FROM press_counts GROUP BY ALL HAVING sum(count) > 0),
vocab AS (SELECT term, CAST(row_number() OVER (ORDER BY term) - 1 AS INTEGER) AS term_id FROM (SELECT DISTINCT term FROM cells))"""

PRESS_MATRIX_IMPORT_SQL = "WITH" + _PRESS + r"""
SELECT document, term, term_id, count FROM cells JOIN vocab USING (term)"""

FROM_MATRIX_SQL = "WITH" + _PRESS + r"""
SELECT document, term, count FROM cells"""

MATRIX_VOCABULARY_SQL = r"""
SELECT term, CAST(row_number() OVER (ORDER BY term) - 1 AS INTEGER) AS term_id,
    count(DISTINCT document) AS documents, CAST(sum(count) AS BIGINT) AS total
FROM address_counts GROUP BY term"""

MATRIX_SHAPE_SQL = "WITH" + _PRESS + r""",
address AS (SELECT document, term, sum(count) AS count FROM address_counts GROUP BY ALL HAVING sum(count) > 0),
shapes AS (
    SELECT 'press' AS matrix, count(DISTINCT document) AS documents, count(DISTINCT term) AS terms, count(*) AS cells FROM cells
    UNION ALL
    SELECT 'address', count(DISTINCT document), count(DISTINCT term), count(*) FROM address
)
SELECT matrix, documents, terms, cells, 1 - cells / (documents * terms) AS sparsity FROM shapes"""

DOCUMENT_LOOKUP_SQL = r"""
WITH doc AS (SELECT min(document) AS d FROM press_counts),
cells AS (SELECT term, CAST(sum(count) AS BIGINT) AS count FROM press_counts, doc
          WHERE document = d GROUP BY term HAVING sum(count) > 0)
SELECT term, count, row_number() OVER (ORDER BY count DESC, term) AS rank FROM cells"""

TEXT_TO_MATRIX_SQL = r"""
WITH firsts AS (SELECT * FROM articles QUALIFY row_number() OVER (PARTITION BY article_id ORDER BY received_at) = 1),
words AS (
    SELECT article_id, UNNEST(regexp_extract_all(lower(body), '[\p{L}\p{M}\p{N}_]+(?:[''’][\p{L}\p{M}\p{N}_]+)*')) AS term
    FROM firsts
),
counts AS (SELECT article_id, term, count(*) AS count FROM words GROUP BY ALL),
vocab AS (SELECT term, CAST(row_number() OVER (ORDER BY term) - 1 AS INTEGER) AS term_id FROM (SELECT DISTINCT term FROM counts))
SELECT article_id, term, term_id, count FROM counts JOIN vocab USING (term)"""

ADDRESS_TF_IDF_SQL = r"""
WITH weighted AS (
    SELECT document, term, count, count / sum(count) OVER (PARTITION BY document) AS tf,
        ln((SELECT count(DISTINCT document) FROM address_counts) / count(*) OVER (PARTITION BY term)) AS idf
    FROM address_counts
)
SELECT document, term, count, tf, idf, tf * idf AS tf_idf FROM weighted
QUALIFY rank() OVER (PARTITION BY document ORDER BY tf * idf DESC) <= 10"""

TERM_TRENDS_SQL = r"""
WITH cells AS (
    SELECT CAST(regexp_extract(document, '^([0-9]{4})', 1) AS INTEGER) AS year, term, count
    FROM address_counts WHERE regexp_matches(document, '^[0-9]{4}')
),
chosen AS (SELECT term FROM address_counts GROUP BY term ORDER BY sum(count) DESC, term LIMIT 6),
years AS (SELECT year, CAST(sum(count) AS BIGINT) AS year_total FROM cells GROUP BY year),
counts AS (SELECT year, term, sum(count) AS count FROM cells WHERE term IN (SELECT term FROM chosen) GROUP BY ALL)
SELECT y.year, c.term, CAST(coalesce(k.count, 0) AS BIGINT) AS count, y.year_total,
    coalesce(k.count, 0) / y.year_total AS share
FROM years y CROSS JOIN chosen c LEFT JOIN counts k ON k.year = y.year AND k.term = c.term"""

TO_MATRIX_SQL = "WITH" + inputs.CURRENT_LINES_SQL + r""",
cells AS (
    SELECT work_id, CAST(chapter AS BIGINT) AS chapter, word AS term, count(*) AS n
    FROM tokens WHERE chapter > 0 AND word NOT IN (SELECT word FROM stops)
        AND work_id IN (SELECT work_id FROM works)
    GROUP BY ALL
),
vocab AS (SELECT term, CAST(row_number() OVER (ORDER BY term) - 1 AS INTEGER) AS term_id FROM (SELECT DISTINCT term FROM cells))
SELECT work_id, chapter, CAST((SELECT count(*) FROM vocab) AS INTEGER) AS size,
    list(term_id ORDER BY term_id) AS indices, list(CAST(n AS DOUBLE) ORDER BY term_id) AS "values"
FROM cells JOIN vocab USING (term) GROUP BY work_id, chapter"""

SMOOTH_TRENDS_SQL = r"""
WITH trends AS (""" + TERM_TRENDS_SQL + r"""
),
pairs AS (
    SELECT a.term, a.year AS x0, a.share AS y0, b.share AS y, CAST(b.year - a.year AS DOUBLE) AS u,
        count(*) OVER (PARTITION BY a.term, a.year) AS m,
        row_number() OVER (PARTITION BY a.term, a.year ORDER BY abs(b.year - a.year), b.year) AS r
    FROM trends a JOIN trends b ON a.term = b.term
),
near AS (SELECT *, max(abs(u)) OVER (PARTITION BY term, x0) AS d FROM pairs WHERE r <= ceil(0.75 * m)),
weighted AS (SELECT *, CASE WHEN d = 0 THEN 1.0 ELSE pow(1 - pow(abs(u) / d, 3), 3) END AS w FROM near),
sums AS (
    SELECT term, x0, y0, sum(w) AS s0, sum(w * u) AS s1, sum(w * u * u) AS s2, sum(w * u * u * u) AS s3,
        sum(w * u * u * u * u) AS s4, sum(w * y) AS t0, sum(w * u * y) AS t1, sum(w * u * u * y) AS t2
    FROM weighted GROUP BY term, x0, y0
),
solved AS (
    SELECT *, s0 * (s2 * s4 - s3 * s3) - s1 * (s1 * s4 - s2 * s3) + s2 * (s1 * s3 - s2 * s2) AS det,
        t0 * (s2 * s4 - s3 * s3) - s1 * (t1 * s4 - t2 * s3) + s2 * (t1 * s3 - t2 * s2) AS det_a
    FROM sums
)
SELECT term, CAST(x0 AS INTEGER) AS year, y0 AS share, CASE WHEN det <> 0 THEN det_a / det END AS fitted
FROM solved"""
