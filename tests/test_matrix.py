import datetime

from pyspark.ml.linalg import SparseVector
from pyspark.sql import functions as F

from tests.conftest import scale_dir
from textframe.operators.matrix import as_vectors, from_sparse_rows, read_vectors, summed_cells, to_sparse_rows, vocabulary, with_term_ids
from textframe.plans import inputs, matrix
from textframe.sources.tables import read_table


def test_round_trip_is_exact(spark):
    cells = spark.createDataFrame(
        [(1, "b", 2), (1, "a", 1), (1, "a", 3), (2, "c", 0), (2, "b", 5), (3, "z", 1), (3, "z", -1)],
        "document long, term string, count long",
    )
    clean = summed_cells(cells)
    vocab = vocabulary(clean)
    rows = to_sparse_rows(with_term_ids(clean, vocab), ["document"], F.lit(3))
    back = from_sparse_rows(rows, ["document"], vocab)
    assert sorted(tuple(r) for r in back.collect()) == [(1, "a", 4), (1, "b", 2), (2, "b", 5)]
    r = rows.where("document = 1").first()
    assert (r.size, r.indices, r.values) == (3, [0, 1], [4.0, 2.0])


def test_press_round_trip(spark):
    data = scale_dir("odd")
    back = matrix.from_matrix(spark, data)
    want = summed_cells(read_table(spark, data, "press_counts"))
    assert sorted(tuple(r) for r in back.collect()) == sorted(tuple(r) for r in want.collect())


def test_vectors_are_written_without_python_steps(spark, tmp_path):
    rows = as_vectors(spark.createDataFrame([("x", 4, [0, 3], [1.0, 2.5]), ("y", 4, [], [])], "document string, size int, indices array<int>, values array<double>"))
    assert "Python" not in rows._jdf.queryExecution().toString()
    rows.write.parquet(str(tmp_path / "vectors"))
    back = {r.document: r.features for r in read_vectors(spark, str(tmp_path / "vectors")).collect()}
    assert back == {"x": SparseVector(4, [0, 3], [1.0, 2.5]), "y": SparseVector(4, [], [])}


def test_text_is_dealt_into_tasks_of_bounded_size(spark, archive):
    """More text makes more tasks, not larger ones, and the cells don't depend on it."""
    day = datetime.datetime(2024, 1, 1)
    data = archive(articles=[(i, "feed", day, day + datetime.timedelta(hours=h), "", [], [], f"one two w{i % 7} " * 10) for i in range(60) for h in (1, 2)])
    assert inputs.articles(spark, data, task_bytes=1000).rdd.getNumPartitions() >= 12
    few, many = (sorted(map(tuple, matrix.text_to_matrix(spark, data, task_bytes=size).collect())) for size in (1 << 20, 1000))
    assert few == many and len(few) == 180 and {row[3] for row in few} == {10}
