from datetime import datetime

from textframe.plans import sentiment
from textframe.sources.versions import read_version

T0 = datetime(2025, 1, 1)


def _lines(texts, work_id=1):
    return [(i + 1, work_id, i + 1, t, 1, T0) for i, t in enumerate(texts)]


def test_negation_worked_example(spark, archive):
    data = archive(
        text_lines=_lines(["not good not good never bad", "Good bad"]),
        # Made-up lexicon and stop lists for the test.
        lexicon_entries=[("scored", "good", None, 3), ("scored", " Bad", None, -2), ("polar", "good", "positive", None)],
        stop_words=[("not", "negators"), ("never", "negators"), ("the", "short")],
    )
    rows = {(r.negator, r.word): (r.score, r.n, r.contribution)
            for r in sentiment.negated_sentiment(spark, data).collect()}
    assert rows == {("not", "good"): (3, 2, 6), ("never", "bad"): (-2, 1, -2)}


def test_trajectory_counts_both_classes(spark, archive):
    texts = ["good bad", *["x"] * 80, "good good"]
    data = archive(
        text_lines=_lines(texts),
        lexicon_entries=[("polar", "good", "positive", None), ("polar", "bad", "negative", None),
                         ("polar", "bad", "positive", None), ("polar", "bad", "positive", None)],
        stop_words=[("the", "short")],
    )
    rows = {r.block: (r.positive, r.negative, r.sentiment)
            for r in sentiment.work_sentiment_trajectory(spark, data).collect()}
    assert rows == {0: (2, 1, 1), 1: (2, 0, 2)}


def test_lexicon_validation_quarantines_and_flags(spark, archive, tmp_path):
    data = archive(lexicon_entries=[
        ("scored", "Good ", None, 3), ("scored", "good", None, 2), ("scored", "zero", None, 0),
        ("scored", "big", None, 9), ("polar", "fine", "positive", None), ("polar", "odd", "joy", None),
        ("emotion", "glad", "joy", None), ("emotion", "glad", "joy", None), ("emotion", "sad", "sadness", 1),
        ("other", "x", None, 1), ("polar", "  ", "negative", None), ("scored", "ok", "positive", 1),
    ])
    clean = sentiment.lexicon_validation(spark, data, output=str(tmp_path / "lex"))
    rows = {(r.lexicon, r.word, r.sentiment, r.score): r.conflict for r in clean.collect()}
    assert rows == {
        ("scored", "good", None, 3): True, ("scored", "good", None, 2): True,
        ("polar", "fine", "positive", None): False, ("emotion", "glad", "joy", None): False,
    }
    quarantine = read_version(spark, str(tmp_path / "lex"), "quarantine")
    assert quarantine.count() == 7
    assert quarantine.where("reason is null").count() == 0
