"""The commonest words follow new deliveries without reading old text."""

import datetime

from textframe.plans import frequency, inputs
from textframe.sources.tables import SCHEMAS

DAY = datetime.datetime(2024, 5, 1)


def test_new_lines_update_the_top_words(spark, tmp_path, monkeypatch):
    def deliver(first, texts, revision=1):
        rows = [(first + i, 1, first + i, text, revision, DAY) for i, text in enumerate(texts)]
        spark.createDataFrame(rows, SCHEMAS["text_lines"]).coalesce(1).write.mode("append").parquet(str(tmp_path / "text_lines.parquet"))

    top = lambda: [tuple(r) for r in frequency.approx_top_words(spark, str(tmp_path), k=2).collect()]
    deliver(1, ["moon sea", "Moon", None] * 100)
    assert top() == [("moon", 200), ("sea", 100)]

    deliver(1001, ["sea wind sea"] * 70)
    read = []
    plain = frequency.read_layers
    monkeypatch.setattr(frequency, "read_layers", lambda spark, layers: read.append(layers) or plain(spark, layers))
    assert top() == [("sea", 240), ("moon", 200)]
    assert read == [inputs.line_layers(spark, str(tmp_path))[1:]]

    deliver(1001, ["wind"] * 70, revision=2)  # too many corrections for the sketches
    assert top() == [("moon", 200), ("sea", 100)]
