"""Sparse document-term matrices: triplets, vocabularies and sparse vectors.

Triplets ``(document, term, count)`` are the canonical form. A matrix is
a vocabulary ``(term, term_id)`` plus one row per document holding
``size``, ascending ``indices`` and their ``values``. Vectors are
assembled per document after aggregation, so a task never holds more than
one document's terms.
"""

from __future__ import annotations

from pyspark.ml.linalg import VectorUDT
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructField, StructType

from textframe.operators.ordering import term_ids


def summed_cells(triplets: DataFrame, doc: str = "document", term: str = "term",
                 value: str = "count") -> DataFrame:
    """Repeated cells added, cells summing to 0 (or less) dropped."""
    return triplets.groupBy(doc, term).agg(F.sum(value).alias(value)).where(F.col(value) > 0)


def vocabulary(triplets: DataFrame, term: str = "term") -> DataFrame:
    """``(term, term_id)`` with 0-based ids in code-point order of the term."""
    return term_ids(triplets.select(term), term=term)


def with_term_ids(triplets: DataFrame, vocab: DataFrame, term: str = "term") -> DataFrame:
    """Attach ``term_id`` to each cell."""
    return triplets.join(vocab, term)


def to_sparse_rows(cells: DataFrame, doc: list[str], size: Column, value: str = "count") -> DataFrame:
    """One row per document: ``size``, ascending ``indices`` and double ``values``."""
    entries = F.array_sort(F.collect_list(F.struct(F.col("term_id").alias("i"),
                                                   F.col(value).cast("double").alias("v"))))
    return cells.groupBy(*doc).agg(entries.alias("_e")).select(
        *doc,
        size.cast("int").alias("size"),
        F.transform("_e", lambda e: e["i"]).alias("indices"),
        F.transform("_e", lambda e: e["v"]).alias("values"),
    )


def from_sparse_rows(rows: DataFrame, doc: list[str], vocab: DataFrame,
                     value: str = "count") -> DataFrame:
    """Non-zero cells of sparse rows, with the term looked up by id."""
    cells = rows.select(
        *doc, F.inline(F.arrays_zip(F.col("indices").alias("term_id"), F.col("values").alias("v")))
    ).where(F.col("v") != 0)
    return cells.join(vocab, "term_id").select(*doc, "term", F.col("v").cast("long").alias(value))


def as_vectors(rows: DataFrame, out: str = "features") -> DataFrame:
    """Sparse rows with the fields of an MLlib sparse vector in ``out``; ``read_vectors`` reads the written table."""
    fields = F.struct(F.lit(0).cast("tinyint").alias("type"), "size", "indices", "values")
    return rows.withColumn(out, fields)


def read_vectors(spark: SparkSession, path: str, column: str = "features") -> DataFrame:
    """A written table of ``as_vectors``, with ``column`` as MLlib vectors."""
    stored = spark.read.parquet(path).schema
    return spark.read.schema(StructType([StructField(column, VectorUDT()) if f.name == column else f for f in stored])).parquet(path)
