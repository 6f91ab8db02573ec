"""Session settings and the shared working area.

Jobs that write intermediate or result tables (curated lines, stream
checkpoints, fitted models, count stores) put them under the cluster's
shared checkpoint directory, read from the session's
``spark.checkpoint.dir`` setting.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession

CHECKPOINT_KEY = "spark.checkpoint.dir"
_local_root: str | None = None


def checkpoint_root(spark: SparkSession) -> str:
    """The shared checkpoint directory of this session: its setting, or else what ``setCheckpointDir`` named.

    On a cluster it must be a shared folder. Only a local-mode
    session without either gets a private temporary folder (one per
    process), so that tests and single-machine runs work out of the box.
    """
    global _local_root
    root = spark.conf.get(CHECKPOINT_KEY, None) or spark.sparkContext.getCheckpointDir()
    if root:
        return root.rstrip("/")
    if not spark.sparkContext.master.startswith("local"):
        raise RuntimeError(
            f"{CHECKPOINT_KEY} is not set; point it at a folder every executor can reach"
        )
    if _local_root is None:
        _local_root = tempfile.mkdtemp(prefix="textframe-")
    return _local_root


def work_path(spark: SparkSession, name: str) -> str:
    """A path for ``name`` inside the shared checkpoint directory."""
    return f"{checkpoint_root(spark)}/textframe/{name}"


def builder(app: str = "textframe", master: str | None = None) -> SparkSession.Builder:
    """A session builder with the settings these jobs are tuned for.

    Adaptive execution re-plans joins and coalesces partitions from
    runtime statistics, splits skewed join partitions, and turns joins
    whose measured side is small into broadcast joins.
    """
    b = (
        SparkSession.builder.appName(app)
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.sql.adaptive.advisoryPartitionSizeInBytes", "128m")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.ui.enabled", "false")
        .config("spark.sql.streaming.stateStore.providerClass",
                "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider")
    )
    if master:
        b = b.master(master)
    return b


class SavedTable:
    """``df`` written once as Parquet in the shared checkpoint directory.

    ``rows`` reads it back: with column pruning, with known sizes and with
    its lineage cut, so a lost executor re-reads files instead of computing
    again. ``drop`` deletes the files once nothing needs them.
    """

    def __init__(self, df: DataFrame):
        self._spark = df.sparkSession
        self._path = work_path(self._spark, f"tables/{uuid.uuid4().hex}")
        df.write.parquet(self._path)
        self.rows = self._spark.read.schema(df.schema).parquet(self._path)

    def drop(self) -> None:
        path = self._spark._jvm.org.apache.hadoop.fs.Path(self._path)
        path.getFileSystem(self._spark._jsc.hadoopConfiguration()).delete(path, True)


def materialize(df: DataFrame) -> DataFrame:
    """Write ``df`` once and read it back, for an intermediate that feeds several branches of a plan."""
    return SavedTable(df).rows
