import os

from pyspark.sql import Window
from pyspark.sql import functions as F

from tests.conftest import scale_dir
from textframe.functions.text import word_array
from textframe.plans import inputs
from textframe.sources.tables import read_table
from textframe.streaming import upsert

DATA = scale_dir("sf0.01")


def _split_feed(spark, folder, parts):
    """Write the article feed as ``parts`` files in arrival order; return their paths."""
    feed = read_table(spark, DATA, "articles").withColumn(
        "_part", F.ntile(parts).over(Window.orderBy("received_at"))
    )
    paths = []
    for p in range(1, parts + 1):
        path = os.path.join(folder, f"part-{p}")
        feed.where(F.col("_part") == p).drop("_part").coalesce(1).write.parquet(path)
        paths.append(path)
    return paths


def _rows(df, cols):
    return sorted(tuple(r) for r in df.select(*cols).collect())


def _timely(df):
    return df.where(F.col("published_at").isNotNull()
                    & (F.col("received_at") <= F.col("published_at") + F.expr("INTERVAL 6 hours")))


def test_upsert_in_batches_equals_counts_over_current_lines(spark, tmp_path):
    store = str(tmp_path / "store")
    deliveries = read_table(spark, DATA, "text_lines")
    batches = upsert.delivery_batches(deliveries, 3)
    for batch in batches:
        upsert.apply_batch(spark, store, batch)
        if batch is batches[1]:
            upsert.compact(spark, store)
    before = _rows(upsert.word_counts(spark, store), ["work_id", "word", "n"])
    upsert.apply_batch(spark, store, batches[1])
    assert _rows(upsert.word_counts(spark, store), ["work_id", "word", "n"]) == before
    upsert.compact(spark, store)
    assert _rows(upsert.word_counts(spark, store), ["work_id", "word", "n"]) == before
    current = inputs.lines(spark, DATA)
    want = current.select("work_id", F.explode(word_array("text")).alias("word")).groupBy("work_id", "word") \
        .agg(F.count("*").alias("n"))
    assert before == _rows(want, ["work_id", "word", "n"])


def _feed_folder(spark, tmp_path, parts):
    staged = _split_feed(spark, str(tmp_path / "staged"), parts)
    source = tmp_path / "source"
    source.mkdir()
    for i, path in enumerate(staged):
        for f in os.listdir(path):
            if f.endswith(".parquet"):
                os.link(os.path.join(path, f), source / f"p{i:02d}-{f}")
    return str(source)
