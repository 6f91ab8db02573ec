"""Result tables that are written together and can be written again.

Every run writes to a new folder below the same place and is recorded once all
its tables are complete. Readers take the newest recorded run, so a run that
was stopped half-way leaves nothing that they see or that the next one meets.
"""

from __future__ import annotations

import uuid

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

FINISHED = "folder string, finished_at timestamp"


def write_version(spark: SparkSession, base: str, tables: dict[str, DataFrame]) -> None:
    """Write ``tables`` by name as the newest version at ``base``."""
    folder = uuid.uuid4().hex
    for name, table in tables.items():
        table.write.parquet(f"{base}/versions/{folder}/{name}")
    spark.createDataFrame([(folder,)], "folder string").withColumn("finished_at", F.current_timestamp()).coalesce(1).write.mode("append").parquet(f"{base}/finished")


def read_version(spark: SparkSession, base: str, name: str) -> DataFrame | None:
    """Table ``name`` of the newest finished version at ``base``; None if there is none."""
    try:
        newest = spark.read.schema(FINISHED).parquet(f"{base}/finished").orderBy(F.desc("finished_at"), "folder").first()
    except AnalysisException:
        return None
    return newest and spark.read.parquet(f"{base}/versions/{newest.folder}/{name}")
