from datetime import datetime

import pytest
from pyspark.sql import functions as F

from tests.conftest import scale_dir
from textframe.plans import corpus, matrix
from textframe.sources import lines
from textframe.sources.lines import split_curated
from textframe.sources.tables import read_table
from textframe.sources.versions import read_version

T1, T2 = datetime(2025, 1, 1), datetime(2025, 2, 1)


def test_curation_keeps_current_usable_lines(spark, archive):
    data = archive(
        works=[(1, "A", None, "en", 1900, ["poetry"], T1)],
        text_lines=[
            (10, 1, 1, "first", 1, T1), (10, 1, 1, "first", 1, T1),      # delivered twice
            (11, 1, 2, "old", 1, T1), (11, 1, 2, "new", 2, T2),          # corrected later
            (12, 1, 3, "   ", 1, T1),                                    # blank lines are lines
            (13, 1, 4, None, 1, T1),                                     # null text
            (14, 9, 1, "orphan", 1, T1),                                 # work not in the catalog
            (15, 1, 5, "fixed", 2, T2), (15, 1, 5, None, 1, T1),         # null only in an old version
        ],
    )
    clean, quarantine = split_curated(read_table(spark, data, "text_lines"), read_table(spark, data, "works"))
    assert sorted((r.line_id, r.text, r.revision) for r in clean.collect()) == [
        (10, "first", 1), (11, "new", 2), (12, "   ", 1), (15, "fixed", 2)
    ]
    assert sorted((r.line_id, r.reason) for r in quarantine.collect()) == [(13, "null text"), (14, "unknown work")]


def test_curation_rerun_gives_the_same_table(spark):
    data = scale_dir("odd")
    first = corpus.curate_lines(spark, data)
    second = corpus.curate_lines(spark, data)
    assert sorted(tuple(r) for r in first.collect()) == sorted(tuple(r) for r in second.collect())
    assert first.count() == first.select("line_id").distinct().count()


def test_curation_starts_again_on_one_output_after_a_stop(spark, tmp_path, monkeypatch):
    data, out = scale_dir("odd"), str(tmp_path / "curated")
    whole = sorted(map(tuple, corpus.curate_lines(spark, data).collect()))
    split = lines.split_curated
    # The second of the two tables can't be written, so the run stops between its writes.
    stop = F.raise_error(F.lit("stopped")).cast("string")
    monkeypatch.setattr(lines, "split_curated", lambda *tables: (split(*tables)[0], spark.range(1).select(stop.alias("reason"))))
    with pytest.raises(Exception, match="stopped"):
        corpus.curate_lines(spark, data, out)
    assert read_version(spark, out, "lines") is None
    monkeypatch.setattr(lines, "split_curated", split)
    for _ in range(2):
        assert sorted(map(tuple, corpus.curate_lines(spark, data, out).collect())) == whole
    assert read_version(spark, out, "quarantine").count() > 0


def test_press_import_writes_vocabulary_and_vectors(spark, tmp_path):
    data = scale_dir("odd")
    cells = matrix.press_matrix_import(spark, data, output=str(tmp_path / "press"))
    vocab = read_version(spark, str(tmp_path / "press"), "vocabulary")
    vectors = read_version(spark, str(tmp_path / "press"), "vectors")
    assert sorted(r.term_id for r in vocab.collect()) == list(range(vocab.count()))
    assert cells.where("count <= 0").count() == 0
    assert vectors.count() == cells.select("document").distinct().count()
    nonzero = sum(len(r.indices) for r in vectors.collect())
    assert nonzero == cells.count()
