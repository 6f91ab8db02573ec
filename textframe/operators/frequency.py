"""Word counts, term frequency, tf-idf, ranks and top-k selections.

Counts are ``(document, term, n)`` triplets, the canonical sparse form.
Document totals and document frequencies are aggregated from the
triplets (never from tokens again) and joined back; the number of
documents enters as a scalar subquery, computed once and inlined as a
constant.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from textframe.session import materialize


def count_terms(tokens: DataFrame, by: list[str], term: str = "word", out: str = "n") -> DataFrame:
    """Occurrences per ``by + [term]`` (partial aggregation before the shuffle)."""
    return tokens.groupBy(*by, term).agg(F.count("*").alias(out))


def add_totals(counts: DataFrame, doc: list[str], n: str = "n", out: str = "total",
               reuse: bool = True) -> DataFrame:
    """Attach each document's total of ``n`` (aggregated, then joined back).

    The counts feed both sides of the join, so they are materialized once
    (``reuse``) rather than recomputed from the text for each side.
    """
    counts = materialize(counts) if reuse else counts
    totals = counts.groupBy(*doc).agg(F.sum(n).alias(out))
    return counts.join(totals, doc)


def term_frequency(counts: DataFrame, doc: list[str], n: str = "n",
                   total: str = "total", out: str = "tf", reuse: bool = True) -> DataFrame:
    """``tf = n / total`` with the document's total attached."""
    return add_totals(counts, doc, n, total, reuse).withColumn(
        out, F.col(n).cast("double") / F.col(total)
    )


def tf_idf(counts: DataFrame, doc: list[str], term: str = "word", n: str = "n") -> DataFrame:
    """Add ``total``, ``tf``, ``idf = ln(N / df)`` and ``tf_idf`` to one-row-per-cell counts.

    ``N`` is the number of documents present in ``counts``; ``df`` the
    number holding the term. Terms in every document get idf 0.
    """
    counts = materialize(counts)
    with_tf = term_frequency(counts, doc, n, reuse=False)
    doc_freq = counts.groupBy(term).agg(F.count("*").alias("_df"))
    n_docs = counts.select(*doc).distinct().agg(F.count("*")).scalar()
    return (
        with_tf.join(doc_freq, term)
        .withColumn("idf", F.ln(n_docs.cast("double") / F.col("_df")))
        .withColumn("tf_idf", F.col("tf") * F.col("idf"))
        .drop("_df")
    )


def top_n_ties(df: DataFrame, by: list[str], order: Column | list[Column], k: int) -> DataFrame:
    """Rows whose rank within ``by`` is at most ``k``; every row tied with the k-th stays.

    Spark plans ``rank() <= k`` with a partial group limit before the
    shuffle, so a large group ships only its candidates.
    """
    order = order if isinstance(order, list) else [order]
    w = Window.partitionBy(*by).orderBy(*order) if by else Window.orderBy(*order)
    return df.withColumn("_rank", F.rank().over(w)).where(F.col("_rank") <= k).drop("_rank")


def rank_within(df: DataFrame, by: list[str], order: list[Column], out: str = "rank") -> DataFrame:
    """1-based position within ``by`` by ``order`` (no ties), as a bigint."""
    w = Window.partitionBy(*by).orderBy(*order)
    return df.withColumn(out, F.row_number().over(w).cast("long"))


def top_k_global(df: DataFrame, order: list[Column], k: int) -> DataFrame:
    """The first ``k`` rows by ``order`` over the whole table (a top-k report).

    Planned as ``TakeOrderedAndProject``: each partition keeps its own
    ``k`` best rows and only those reach the final merge.
    """
    return df.orderBy(*order).limit(k)
