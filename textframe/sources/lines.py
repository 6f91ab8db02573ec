"""Current and curated line tables from raw line deliveries.

Lines arrive as deliveries: late re-deliveries repeat a row exactly and a
corrected line arrives again with a higher ``revision``. The current
version of a line is its highest revision.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from textframe.session import work_path
from textframe.sources.versions import read_version, write_version


def current_lines(lines: DataFrame) -> DataFrame:
    """Keep one row per ``line_id``: its highest revision, copies once.

    A ``row_number() == 1`` filter over ``line_id``; Spark plans it with a
    partial group limit before the shuffle, so every line id is reduced to
    one row map-side and the exchange carries each line at most once per
    input partition. Line ids are spread evenly, so no task is hot.
    """
    w = Window.partitionBy("line_id").orderBy(
        F.col("revision").desc(), F.col("loaded_at").desc()
    )
    return (
        lines.withColumn("_rank", F.row_number().over(w))
        .where(F.col("_rank") == 1)
        .drop("_rank")
    )


CURATED_COLUMNS = ["line_id", "work_id", "line_no", "text", "revision", "loaded_at"]


def split_curated(lines: DataFrame, works: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Current lines split into usable rows and quarantined rows with a reason.

    Usable means the work is in the catalog and the text is not null;
    empty and blank texts are lines and stay.
    """
    current = current_lines(lines)
    known = works.select("work_id").distinct().withColumn("_known", F.lit(True))
    tagged = current.join(known, "work_id", "left").withColumn(
        "reason",
        F.when(F.col("text").isNull(), F.lit("null text"))
        .when(F.col("_known").isNull(), F.lit("unknown work")),
    )
    clean = tagged.where(F.col("reason").isNull()).select(*CURATED_COLUMNS)
    quarantine = tagged.where(F.col("reason").isNotNull()).select(*CURATED_COLUMNS, "reason")
    return clean, quarantine


def curate_lines(
    spark: SparkSession,
    lines: DataFrame,
    works: DataFrame,
    output: str | None = None,
) -> DataFrame:
    """Write the curated line table and its quarantine; return the curated table.

    Both tables go to ``output`` (by default a fresh folder under the
    session's checkpoint directory) as a new version; ``read_version`` gives
    its tables ``lines`` and ``quarantine``. The content depends only on the
    input, so a rerun or a restart after a stop gives the same table.
    """
    base = output or work_path(spark, f"curated_lines/{uuid.uuid4().hex}")
    clean, quarantine = split_curated(lines, works)
    write_version(spark, base, {"lines": clean, "quarantine": quarantine})
    return read_version(spark, base, "lines")
