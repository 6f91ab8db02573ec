"""Declared schemas and readers for the archive tables.

Every table is read with an explicit schema, so a scan never infers types
and column pruning and filter pushdown reach the Parquet reader.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

SCHEMAS: dict[str, T.StructType] = {
    "works": T.StructType([
        T.StructField("work_id", T.LongType()),
        T.StructField("title", T.StringType()),
        T.StructField("author", T.StringType()),
        T.StructField("language", T.StringType()),
        T.StructField("first_published", T.IntegerType()),
        T.StructField("subjects", T.ArrayType(T.StringType())),
        T.StructField("added_at", T.TimestampType()),
    ]),
    "text_lines": T.StructType([
        T.StructField("line_id", T.LongType()),
        T.StructField("work_id", T.LongType()),
        T.StructField("line_no", T.LongType()),
        T.StructField("text", T.StringType()),
        T.StructField("revision", T.IntegerType()),
        T.StructField("loaded_at", T.TimestampType()),
    ]),
    "articles": T.StructType([
        T.StructField("article_id", T.LongType()),
        T.StructField("feed", T.StringType()),
        T.StructField("published_at", T.TimestampType()),
        T.StructField("received_at", T.TimestampType()),
        T.StructField("heading", T.StringType()),
        T.StructField("places", T.ArrayType(T.StringType())),
        T.StructField("topics", T.ArrayType(T.StringType())),
        T.StructField("body", T.StringType()),
    ]),
    "press_counts": T.StructType([
        T.StructField("document", T.LongType()),
        T.StructField("term", T.StringType()),
        T.StructField("count", T.LongType()),
    ]),
    "address_counts": T.StructType([
        T.StructField("document", T.StringType()),
        T.StructField("term", T.StringType()),
        T.StructField("count", T.LongType()),
    ]),
    "lexicon_entries": T.StructType([
        T.StructField("lexicon", T.StringType()),
        T.StructField("word", T.StringType()),
        T.StructField("sentiment", T.StringType()),
        T.StructField("score", T.IntegerType()),
    ]),
    "stop_words": T.StructType([
        T.StructField("word", T.StringType()),
        T.StructField("lexicon", T.StringType()),
    ]),
}


def table_path(data_dir: str, name: str) -> str:
    """Location of table ``name`` under ``data_dir`` (one Parquet dataset each)."""
    return os.path.join(data_dir, f"{name}.parquet")


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read one archive table with its declared schema."""
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(data_dir, name))
