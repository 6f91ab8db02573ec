"""N-grams and word pairs that cross the lines of a work."""

import datetime
import random
from collections import Counter

import pytest

from tests.conftest import duck, scale_dir
from textframe.plans import corpus, ngrams

DAY = datetime.datetime(2024, 5, 1)


@pytest.fixture()
def works(archive):
    """Two works of short, blank and missing lines; two lines share a number. Returns the folder and the works' words."""
    random.seed(5)
    rows, words = [], {1: [], 2: []}
    for line in range(1, 41):
        work, text = 1 + line % 2, random.choice([None, " ", "Moon", "the sea", "sea, moon the SEA"])
        rows.append((line, work, min(line, 38), text, 1, DAY))
        words[work] += (text or "").lower().replace(",", "").split()
    return archive(text_lines=rows, stop_words=[("the", "common")]), words


@pytest.mark.parametrize("n", [1, 2, 3, 7])
def test_collapsed_ngrams_are_those_of_the_joined_text(spark, works, n):
    data, words = works
    want = Counter(" ".join(w[i : i + n]) for w in words.values() for i in range(len(w) - n + 1))
    assert {r.bigram: r.n for r in ngrams.ngram_counts(spark, data, n, collapse=True).collect()} == want
    rows = corpus.tokenize_ngrams(spark, data, n, collapse=True).collect()
    assert Counter(r.ngram for r in rows) == want


def test_chosen_works(spark, works):
    data, words = works
    want = Counter(p for p in zip(words[2], words[2][1:]) if "the" not in p)
    got = ngrams.count_bigrams(spark, data, work_id=[2], collapse=True).collect()
    assert {(r.word1, r.word2): r.n for r in got} == want


def test_collocations_of_one_work(spark, archive):
    text = "red kite " + "blue sky " * 3 + "red sky"
    data = archive(text_lines=[(i, 1 + i % 2, i, text if i % 2 else "other words", 1, DAY) for i in range(1, 61)], stop_words=[("x", "y")])
    got = {(r.word1, r.word2): r.n for r in ngrams.collocations(spark, data, work_id=2).collect()}
    assert got == {("red", "kite"): 30, ("kite", "blue"): 30, ("blue", "sky"): 90, ("sky", "blue"): 60, ("sky", "red"): 59}


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
def test_collocations_match_reference_sql(spark, scale):
    data = scale_dir(scale)
    want = {row[:3]: row[3:] for row in duck(data).execute(ngrams.COLLOCATIONS_SQL).fetchall()}
    got = {tuple(r)[:3]: tuple(r)[3:] for r in ngrams.collocations(spark, data).collect()}
    assert got.keys() == want.keys() and len(want) > 10
    for pair, figures in want.items():
        assert got[pair] == pytest.approx(figures, rel=1e-9)
