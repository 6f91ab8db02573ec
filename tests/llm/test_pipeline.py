"""The pipeline's stages on a small folder. All texts and credentials here are made up for the test."""

import random

import corpus_pipeline
from textframe.llm.jobs import document_toxicity
from textframe.session import materialize


def test_stages(spark, tmp_path):
    random.seed(3)
    prose = lambda n: " ".join(random.choice("abcdefgh") + str(random.randrange(90)) for _ in range(n))
    quote, copied = prose(30), prose(80)
    rows = [(k, prose(50) + (" grobble" if k % 4 == 0 else ""), k % 4 == 0) for k in range(400)]
    rows += [(500, copied, False), (501, copied + " x1", False), (502, prose(30) + " " + quote, False), (503, "password = hunter22 " + prose(20), False), (504, None, False), (None, prose(9), False)]
    docs = spark.createDataFrame([(i, t, "en", "s", len(t or "")) for i, t, _ in rows], "doc_id long, text string, lang string, source string, n_chars long")
    docs.write.parquet(str(tmp_path / "documents.parquet"))
    spark.createDataFrame([(i, 1, int(x)) for i, _, x in rows[:400]], "doc_id long, quality int, toxic int").write.parquet(str(tmp_path / "labels.parquet"))
    spark.createDataFrame([(1, quote)], "item_id long, text string").write.parquet(str(tmp_path / "benchmark.parquet"))
    now = spark.read.parquet(str(tmp_path / "documents.parquet"))
    for _, stage in corpus_pipeline.STAGES[:-1]:
        now = materialize(stage(spark, now, str(tmp_path)))
        assert now.columns == docs.columns
    kept = {r.doc_id: r.text for r in now.collect()}
    clean = {i for i, _, toxic in rows if not toxic}
    assert set(kept) == clean - {501, 502}
    assert kept[503].startswith("[secret] ") and kept[504] is None
    assert {r.doc_id for r in corpus_pipeline.run(spark, str(tmp_path)).collect()} == set(kept)


def test_no_document_is_dropped_as_toxic_without_labels(spark, tmp_path):
    docs = spark.createDataFrame([(1, "a clean text"), (2, None), (None, "another one")], "doc_id long, text string")
    docs.write.parquet(str(tmp_path / "documents.parquet"))
    spark.createDataFrame([], "doc_id long, quality int, toxic int").write.parquet(str(tmp_path / "labels.parquet"))
    assert corpus_pipeline.drop_toxic(spark, docs, str(tmp_path)).count() == 3
    assert [(r.score, r.predicted) for r in document_toxicity(spark, str(tmp_path)).collect()] == [(0.5, 1)] * 3
