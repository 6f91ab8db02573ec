"""From raw documents to packed training sequences, one operator a stage.

Each stage is a function of (spark, docs, data_dir); its result is written
as Parquet and read again as the next stage's ``docs``. All but the last
return the columns of ``documents``. Rows with null ids or texts, repeated
rows and repeated ids pass through like others; an empty table stays empty.
"""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from textframe.llm.decontamination import match_benchmark
from textframe.llm.jobs import new_ledger, table
from textframe.llm.ngram_join import BROADCAST_ROWS, near_duplicates
from textframe.llm.packing import pack_sequences
from textframe.llm.secrets import redacted, scan_versions
from textframe.llm.toxicity import fit_toxicity, labelled_sample, score_toxicity
from textframe.session import materialize

ROW = "row of the file"


def drop_toxic(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents that don't score above 0.5, by a model fitted on the labelled ones; all of them if none is labelled."""
    model = fit_toxicity(labelled_sample(docs, table(spark, data_dir, "labels")))
    return score_toxicity(docs, model).where("score <= 0.5").drop("score")


def numbered(docs: DataFrame) -> DataFrame:
    """``docs`` with a number for each row, ``ROW``, that stays the same in every scan.

    It comes from the row's file and place there. Rows that don't come from files are written first.
    """
    try:
        return docs.withColumn(ROW, F.xxhash64("_metadata.file_path", "_metadata.row_index"))
    except AnalysisException:
        return numbered(materialize(docs))


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """The document with the least id of each group of near-duplicates, and all texts without words."""
    rows = numbered(docs)
    groups = near_duplicates(rows.select(ROW, "text"), id_col=ROW).join(rows.select(ROW, "doc_id"), ROW)
    groups = materialize(groups.select(ROW, "component_id", F.struct(F.col("doc_id").isNull(), "doc_id", ROW).alias("place")))
    first = groups.groupBy("component_id").agg(F.min("place").alias("first"), F.count("*").alias("rows")).where("rows > 1")
    extra = materialize(groups.join(first, "component_id").where("place <> first").select(ROW))
    if extra.count() <= BROADCAST_ROWS:
        extra = F.broadcast(extra)
    return rows.join(extra, ROW, "left_anti").select(*docs.columns)


def drop_benchmark_quotes(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents that quote no benchmark item."""
    return match_benchmark(docs, table(spark, data_dir, "benchmark")).where(F.size("matches") == 0).drop("matches")


def redact_secrets(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """All documents, with a mark in place of each secret; ``n_chars`` follows the new text."""
    scanned = scan_versions(docs, new_ledger(spark)).withColumn("text", redacted("text"))
    changed = F.when(F.size("findings") > 0, F.length("text")).otherwise(F.col("n_chars")).cast(docs.schema["n_chars"].dataType)
    return scanned.withColumn("n_chars", changed).select(*docs.columns)


def pack(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Places of all documents' pieces in sequences of 4096 tokens."""
    return pack_sequences(docs)


STAGES = [
    ("toxicity", drop_toxic),
    ("near_duplicates", drop_near_duplicates),
    ("benchmark_quotes", drop_benchmark_quotes),
    ("secrets", redact_secrets),
    ("packing", pack),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """All stages over ``documents``."""
    docs = table(spark, data_dir, "documents")
    for _, stage in STAGES[:-1]:
        docs = materialize(stage(spark, docs, data_dir))
    return STAGES[-1][1](spark, docs, data_dir)
