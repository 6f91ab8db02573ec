"""Dense 1-based numbering of rows in a total order, without a single-task sort.

A window without ``partitionBy`` (or one partitioned by a key that may
hold a large share of the rows) sorts everything in one task. Here the
rows are cut into ordered buckets whose order agrees with the full
order; each bucket is numbered by its own window and a small per-bucket
count table gives every bucket its starting offset.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from textframe.session import materialize


def number_in_order(
    df: DataFrame,
    buckets: list[tuple[Column, bool]],
    order: list[Column],
    by: list[str] | None = None,
    out: str = "order",
    start: int = 1,
) -> DataFrame:
    """Number rows within ``by`` by ``order``, counting from ``start``.

    ``buckets`` are ``(key, ascending)`` pairs whose order must agree with
    ``order``: every row of an earlier bucket comes first in ``order``.
    The numbering has no ties.
    """
    by = by or []
    names = [f"_bk{i}" for i in range(len(buckets))]
    keyed = materialize(df)
    for name, (key, _) in zip(names, buckets):
        keyed = keyed.withColumn(name, key)
    sort_exprs = [F.col(n).asc() if up else F.col(n).desc() for n, (_, up) in zip(names, buckets)]
    sizes = keyed.groupBy(*by, *names).agg(F.count("*").alias("_size"))
    earlier = (
        Window.partitionBy(*by).orderBy(*sort_exprs) if by else Window.orderBy(*sort_exprs)
    ).rowsBetween(Window.unboundedPreceding, -1)
    offsets = sizes.select(
        *by, *names, F.coalesce(F.sum("_size").over(earlier), F.lit(0)).alias("_offset")
    )
    inside = Window.partitionBy(*by, *names).orderBy(*order)
    return (
        keyed.join(offsets, [*by, *names])
        .withColumn(
            out, (F.row_number().over(inside) + F.col("_offset") + F.lit(start - 1)).cast("long")
        )
        .drop(*names, "_offset")
    )


def term_ids(terms: DataFrame, term: str = "term", out: str = "term_id",
             prefix_chars: int = 2) -> DataFrame:
    """0-based ids for the distinct values of ``term`` in ascending code-point order.

    Spark compares strings by their UTF-8 bytes, which is code-point
    order; the buckets are the terms' leading characters, which sort the
    same way, so no single task sorts the whole vocabulary.
    """
    return number_in_order(
        terms.select(term).distinct(),
        buckets=[(F.substring(F.col(term), 1, prefix_chars), True)],
        order=[F.col(term).asc()],
        out=out,
        start=0,
    ).withColumn(out, F.col(out).cast("int"))
