import pytest
from pyspark.sql import functions as F

from textframe.operators.tokenize import bigram_words, tokenize_ngrams, tokenize_sentences, tokenize_words


def test_word_edges(spark):
    df = spark.createDataFrame(
        [(1, "Don't co-ordinate _k_ 3.14 Éçeau"), (2, None), (3, ""), (4, "   ")], "id long, text string"
    )
    rows = tokenize_words(df).orderBy("id", "pos").collect()
    assert [r.word for r in rows] == ["don't", "co", "ordinate", "_k_", "3", "14", "éçeau"]
    assert [r.pos for r in rows] == list(range(1, 8))
    assert {r.id for r in rows} == {1}


def test_curly_apostrophe_and_decomposed_forms_stay_distinct(spark):
    composed, decomposed = "café", "café"
    df = spark.createDataFrame([(f"It’s {composed} {decomposed}",)], "text string")
    words = [r.word for r in tokenize_words(df).orderBy("pos").collect()]
    assert words == ["it’s", composed, decomposed]


@pytest.mark.parametrize("n", [1, 2, 3, 5])
def test_ngram_count_per_line(spark, n):
    texts = ["", "one", "one two", "a b c d e f", None, "x y z"]
    df = spark.createDataFrame([(i, t) for i, t in enumerate(texts)], "id long, text string")
    got = {r.id: r.c for r in tokenize_ngrams(df, n=n).groupBy("id").agg(F.count("*").alias("c")).collect()}
    for i, t in enumerate(texts):
        m = len(t.split()) if t else 0
        assert got.get(i, 0) == max(m - n + 1, 0)


def test_ngram_text_and_position(spark):
    df = spark.createDataFrame([("The cat sat down",)], "text string")
    rows = tokenize_ngrams(df, n=3).orderBy("pos").collect()
    assert [(r.pos, r.ngram) for r in rows] == [(1, "the cat sat"), (2, "cat sat down")]


def test_bigram_words(spark):
    df = spark.createDataFrame([("a b c",), ("solo",), (None,)], "text string")
    rows = bigram_words(df).orderBy("pos").collect()
    assert [(r.pos, r.word1, r.word2) for r in rows] == [(1, "a", "b"), (2, "b", "c")]


def test_sentences(spark):
    body = "Hello there. How are you?  Fine!\nMr. Smith left... Done.   "
    df = spark.createDataFrame([(1, body), (2, None), (3, "  ")], "article_id long, body string")
    rows = tokenize_sentences(df, text="body").orderBy("article_id", "sentence_no").collect()
    assert [r.sentence for r in rows] == [
        "hello there.", "how are you?", "fine!", "mr.", "smith left...", "done."
    ]
    assert [r.sentence_no for r in rows] == [1, 2, 3, 4, 5, 6]


def test_words_match_a_direct_regex(spark):
    import random

    import regex

    random.seed(17)
    alphabet = list("abcXYZ éüÅ_-'’.,0123 \t") + ["é", "ß", "’s", "--", "3.14"]
    texts = ["".join(random.choice(alphabet) for _ in range(random.randint(0, 40))) for _ in range(300)]
    df = spark.createDataFrame(list(enumerate(texts)), "id long, text string")
    got: dict[int, list[str]] = {}
    for r in tokenize_words(df).orderBy("id", "pos").collect():
        got.setdefault(r.id, []).append(r.word)
    pattern = regex.compile(r"[\p{L}\p{M}\p{N}_]+(?:['’][\p{L}\p{M}\p{N}_]+)*")
    for i, t in enumerate(texts):
        assert got.get(i, []) == pattern.findall(t.lower())
