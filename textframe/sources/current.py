"""A lasting table of the current lines, which takes in new deliveries only.

The table is a list of layers. The first holds the current version of every
line; each later one holds the lines that a merge added or replaced, and the
versions they replace. A merge reads the new files and, of the stored lines,
only ids and revisions. Applications find the newest list of layers in the
store, so all of them share one copy of the text.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from textframe.session import SavedTable
from textframe.sources.lines import current_lines
from textframe.sources.tables import SCHEMAS
from textframe.sources.versions import read_version, write_version

#: Layers after which the next merge writes the whole table as one again.
MOST_LAYERS = 8


def delivered_files(spark: SparkSession, path: str) -> dict[str, str]:
    """The data files at ``path``: what tells each state of a file apart, and its address."""
    folder = spark._jvm.org.apache.hadoop.fs.Path(path)
    files = folder.getFileSystem(spark._jsc.hadoopConfiguration()).listFiles(folder, True)
    found = {}
    while files.hasNext():
        f = files.next()
        if not f.getPath().getName().startswith(("_", ".")):
            found[f"{f.getPath()} {f.getLen()} {f.getModificationTime()}"] = f.getPath().toString()
    return found


def read_layers(spark: SparkSession, layers: list[str]) -> DataFrame:
    """The current lines that ``layers`` hold together."""
    lines = spark.read.schema(SCHEMAS["text_lines"]).parquet(*(f"{layer}/lines" for layer in layers))
    if len(layers) == 1:
        return lines
    replaced = spark.read.schema("line_id long, revision int").parquet(*(f"{layer}/replaced" for layer in layers[1:]))
    return lines.join(replaced, ["line_id", "revision"], "left_anti").select(*SCHEMAS["text_lines"].names)


def _write_lines(lines: DataFrame, layer: str) -> None:
    """In order of work and line, so that a filter on works skips most files."""
    lines.repartitionByRange("work_id", "line_no").sortWithinPartitions("work_id", "line_no").write.parquet(f"{layer}/lines")


def _write_newer(spark: SparkSession, layers: list[str], deliveries: DataFrame, layer: str) -> None:
    held = read_layers(spark, layers).select("line_id", F.col("revision").alias("held"))
    joined = current_lines(deliveries).join(held, "line_id", "left")
    newer = SavedTable(joined.where(F.col("held").isNull() | (F.col("revision") > F.col("held"))))
    newer.rows.where("held is not null").select("line_id", F.col("held").alias("revision")).write.parquet(f"{layer}/replaced")
    _write_lines(newer.rows.select(*SCHEMAS["text_lines"].names), layer)
    newer.drop()


def stored_layers(spark: SparkSession, deliveries: str, store: str, create: bool = True) -> list[str] | None:
    """The layers in ``store`` for the files now at ``deliveries``, after merging those it lacks.

    The table is written anew if a merged file has changed or is gone. With
    ``create`` false, a store that holds no table yet gives None.
    """
    files = delivered_files(spark, deliveries)
    state = read_version(spark, store, "merged")
    if state is None and not create:
        return None
    merged = [] if state is None else state.orderBy("number").collect()
    layers, known = list(dict.fromkeys(r.layer for r in merged)), {r.file for r in merged}
    new = files.keys() - known
    if layers and known == files.keys():
        return layers
    layer = f"{store}/layers/{uuid.uuid4().hex}"
    source = spark.read.schema(SCHEMAS["text_lines"])
    if not layers or known - files.keys() or len(layers) >= MOST_LAYERS:
        merged, layers, new = [], [], files.keys()
        _write_lines(current_lines(source.parquet(deliveries)), layer)
    else:
        _write_newer(spark, layers, source.parquet(*(files[f] for f in sorted(new))), layer)
    rows = [(r.number, r.layer, r.file) for r in merged] + [(len(layers), layer, f) for f in sorted(new)]
    write_version(spark, store, {"merged": spark.createDataFrame(rows, "number int, layer string, file string").coalesce(1)})
    return [*layers, layer]
