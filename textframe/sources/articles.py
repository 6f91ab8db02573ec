"""The article feed without re-sent copies."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def earliest_deliveries(articles: DataFrame) -> DataFrame:
    """One row per ``article_id``: the delivery with the earliest ``received_at``.

    Re-sent copies differ only in arrival time, so the earliest one is the
    article. Planned as a grouped top-1 with a map-side partial limit.
    """
    w = Window.partitionBy("article_id").orderBy(F.col("received_at").asc())
    return (
        articles.withColumn("_rank", F.row_number().over(w))
        .where(F.col("_rank") == 1)
        .drop("_rank")
    )
