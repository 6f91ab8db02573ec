"""Near-duplicate vectors: an exact range join on the angle between them.

Pivots split the vectors into cells by the nearest pivot. By the triangle
inequality, a vector within the range of some member of another cell is at
most twice the range farther from that cell's pivot than from its own, so it
is copied there and cells join independently. Large cells are joined in
blocks of bounded size.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from textframe.llm.components import connected_components
from textframe.session import SavedTable

#: Members of a cell, and all vectors copied to it, in one block.
MEMBERS, COPIES = 2048, 16384
MOST_PIVOTS = 1024


def _unit(column: pa.Array) -> np.ndarray:
    x = column.flatten().to_numpy(zero_copy_only=False).astype(float).reshape(len(column), -1)
    x = x / np.abs(x).max(axis=1, keepdims=True)
    return x / np.linalg.norm(x, axis=1, keepdims=True)


def _cells(pivots: np.ndarray, reach: float):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if not batch.num_rows:
                continue
            angle = np.arccos(np.clip(_unit(batch.column("v")) @ pivots.T, -1, 1))
            row, cell = np.nonzero(angle <= angle.min(axis=1, keepdims=True) + 2 * reach + 1e-9)
            home = angle.argmin(axis=1)[row] == cell
            for k in range(0, len(row), 20_000):
                at = pa.array(row[k : k + 20_000])
                yield pa.record_batch([pa.array(cell[k : k + 20_000], pa.int32()), pa.array(home[k : k + 20_000]), *(batch.column(c).take(at) for c in ("node", "copies", "v"))],
                                      ["cell", "home", "node", "copies", "v"])
    return run


def _links(least: float):
    def run(table: pa.Table) -> pa.Table:
        table = table.combine_chunks()
        x, node, copies = _unit(table.column("v").combine_chunks()), table.column("node").to_numpy(), table.column("copies").to_numpy()
        left, right = (np.flatnonzero(table.column(c).to_numpy()) for c in ("left", "right"))
        close = np.concatenate([np.zeros((0, len(right)), bool), *(x[left[k : k + 256]] @ x[right].T >= least for k in range(0, len(left), 256))])
        close &= node[left][:, None] != node[right][None]
        links = close @ copies[right].astype(float)
        # A star for each group of vectors linked in this block.
        a, b = close.any(axis=1), close.any(axis=0)
        close, first, second = close[np.ix_(a, b)], node[left[a]].copy(), node[right[b]].copy()
        most = np.iinfo(np.int64).max
        while close.size:
            new = np.minimum(second, np.where(close, first[:, None], most).min(axis=0))
            back = np.minimum(first, np.where(close, new[None], most).min(axis=1))
            if (new == second).all() and (back == first).all():
                break
            first, second = back, new
        used = links > 0
        return pa.table({
            "node": np.concatenate([node[left[used]], node[right[b]]]),
            "links": np.concatenate([links[used], np.zeros(len(second))]).astype(np.int64),
            "root": np.concatenate([first, second]),
        })
    return run


def near_vectors(vectors: DataFrame, id_col: str = "vec_id", vector_col: str = "embedding", least: float = 0.9) -> DataFrame:
    """``(id_col, n_links, component_id, kept)``, one row per row of ``vectors``.

    Two vectors link if their cosine, in double precision, is at least
    ``least``. A vector that is null, empty, zero or has a null or
    non-finite component links with nothing, and neither do vectors of
    different lengths. ``component_id`` is the smallest id that links
    reach, the row's own included; ``kept`` marks the row with that id.
    Repeated rows count as separate vectors. Further columns are ignored.
    """
    v = F.col(vector_col)
    finite = F.forall(v, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf"))) & F.exists(v, lambda x: x != 0)
    source = vectors.select(F.col(id_col).cast("long").alias("id"), F.when(finite, v).alias("v"))
    rows = SavedTable(source.withColumns({"row": F.monotonically_increasing_id(), "k1": F.xxhash64("v"), "k2": F.xxhash64(F.lit(1), "v")})).rows
    classes = SavedTable(rows.where("v is not null").groupBy("k1", "k2").agg(F.min("row").alias("node"), F.count("*").alias("copies"), F.first("v").alias("v"))).rows
    found = None
    for length, n in [(r[0], r[1]) for r in classes.groupBy(F.size("v")).count().collect()]:
        own = classes.where(F.size("v") == length)
        chosen = own.orderBy(F.xxhash64("node")).limit(min(MOST_PIVOTS, -(-n // MEMBERS))).select("v").toArrow()
        pivots = _unit(chosen.column("v").combine_chunks())
        kind = dict(classes.dtypes)["v"]
        copied = SavedTable(own.select("node", "copies", "v").mapInArrow(_cells(pivots, float(np.arccos(least))), f"cell int, home boolean, node long, copies long, v {kind}")).rows
        sizes = copied.groupBy("cell").agg(F.ceil(F.count_if("home") / MEMBERS).cast("int").alias("lefts"), F.ceil(F.count("*") / COPIES).cast("int").alias("rights")).where("lefts > 0")
        part = lambda count: F.pmod(F.xxhash64("node"), F.col(count)).cast("int")
        both = copied.join(F.broadcast(sizes), "cell").withColumns({"i": part("lefts"), "j": part("rights")})
        # Every block (i, j) gets members of part i as its left side and copies of part j as its right side.
        blocks = F.explode(F.concat(
            F.transform(F.sequence(F.lit(0), F.col("lefts") - 1), lambda i: F.struct(i.alias("i"), F.col("j").alias("j"), (F.col("home") & (i == F.col("i"))).alias("left"), F.lit(True).alias("right"))),
            F.filter(
                F.transform(F.sequence(F.lit(0), F.col("rights") - 1), lambda j: F.struct(F.col("i").alias("i"), j.alias("j"), F.col("home").alias("left"), F.lit(False).alias("right"))),
                lambda x: x["left"] & (x["j"] != F.col("j")),
            ),
        ))
        sent = both.select("cell", "node", "copies", "v", blocks.alias("at")).select("cell", "at.*", "node", "copies", "v")
        linked = sent.groupBy("cell", "i", "j").applyInArrow(_links(least), "node long, links long, root long")
        found = linked if found is None else found.union(linked)
    if found is None:
        return rows.select(F.col("id").alias(id_col), F.lit(0).cast("long").alias("n_links"), F.col("id").alias("component_id"), F.col("id").isNotNull().alias("kept"))
    found = SavedTable(found).rows
    links = found.groupBy("node").agg(F.sum("links").alias("links"))
    roots = connected_components(found.select(F.col("node").alias("a"), F.col("root").alias("b")))
    known = classes.select("k1", "k2", "node", "copies").join(links, "node", "left").join(roots, "node", "left").select(
        "k1", "k2", (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("n_links"), F.coalesce("component", "node").alias("root"))
    # Invalid vectors all have the key of null: negative roots keep them apart.
    every = rows.join(known, ["k1", "k2"], "left").withColumn("root", F.coalesce("root", -1 - F.col("row")))
    least_id = every.where("root >= 0").groupBy("root").agg(F.min("id").alias("least"))
    return every.join(least_id, "root", "left").select(
        F.col("id").alias(id_col), F.coalesce("n_links", F.lit(0)).cast("long").alias("n_links"), F.coalesce("least", "id").alias("component_id"),
        F.coalesce(F.col("id") == F.coalesce("least", "id"), F.lit(False)).alias("kept"))
