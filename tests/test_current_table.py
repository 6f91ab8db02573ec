"""The lasting table of current lines takes in new files and nothing else."""

import datetime
import os

from textframe.sources.current import MOST_LAYERS, read_layers, stored_layers
from textframe.sources.tables import SCHEMAS

DAY = datetime.datetime(2024, 5, 1)


def deliver(spark, folder, *lines):
    rows = [(line, 1, line, text, revision, DAY + datetime.timedelta(revision)) for line, text, revision in lines]
    spark.createDataFrame(rows, SCHEMAS["text_lines"]).coalesce(1).write.mode("append").parquet(folder)


def texts(spark, layers):
    return sorted((r.line_id, r.text) for r in read_layers(spark, layers).collect())


def test_new_files_are_merged_once(spark, tmp_path):
    folder, store = str(tmp_path / "lines"), str(tmp_path / "store")
    assert stored_layers(spark, deliver(spark, folder, (1, "a", 1), (2, "b", 1), (2, "b", 1)) or folder, store, create=False) is None
    first = stored_layers(spark, folder, store)
    assert texts(spark, first) == [(1, "a"), (2, "b")]
    assert stored_layers(spark, folder, store) == first and len(os.listdir(f"{store}/layers")) == 1

    deliver(spark, folder, (1, "a", 1), (2, "corrected", 2), (3, None, 1))  # a copy, a correction and a new line
    second = stored_layers(spark, folder, store)
    assert second[:1] == first and texts(spark, second) == [(1, "a"), (2, "corrected"), (3, None)]
    assert spark.read.parquet(f"{second[1]}/lines").count() == 2

    deliver(spark, folder, (2, "again", 3), (2, "b", 1))
    third = stored_layers(spark, folder, store)
    assert texts(spark, third) == [(1, "a"), (2, "again"), (3, None)]


def test_many_layers_or_a_missing_file_write_the_table_anew(spark, tmp_path):
    folder, store = str(tmp_path / "lines"), str(tmp_path / "store")
    for n in range(MOST_LAYERS + 1):
        deliver(spark, folder, (7, f"text {n}", n + 1))
        layers = stored_layers(spark, folder, store)
    assert len(layers) == 1 and texts(spark, layers) == [(7, f"text {MOST_LAYERS}")]
    newest = max((f for f in os.listdir(folder) if f.endswith(".parquet")), key=lambda f: os.stat(f"{folder}/{f}").st_mtime_ns)
    os.remove(f"{folder}/{newest}")
    assert texts(spark, stored_layers(spark, folder, store)) == [(7, f"text {MOST_LAYERS - 1}")]
