"""Properties that hold for any input: results do not depend on partitioning; pairs are symmetric."""

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from textframe.operators.frequency import count_terms, tf_idf
from textframe.operators.segments import number_lines
from textframe.operators.tokenize import tokenize_words

WORDS = st.sampled_from(["a", "b", "c", "chapter", "Chapter 2", "CHAPTER iv", "x-y", "é", "_u_", "3.5", "don't"])
LINES = st.lists(st.one_of(st.none(), st.lists(WORDS, max_size=6).map(" ".join)), min_size=1, max_size=40)


def _rows(df):
    return sorted(tuple(r) for r in df.collect())


def _rounded(df):
    return df.select("doc", "word", "n", F.round("tf_idf", 12).alias("tf_idf"))


@settings(max_examples=12, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(texts=LINES, parts=st.integers(min_value=1, max_value=7), block=st.integers(min_value=1, max_value=9))
def test_numbering_ignores_partitioning(spark, texts, parts, block):
    rows = [(i, 1 + i % 2, 10 * i + 3, t) for i, t in enumerate(texts)]
    df = spark.createDataFrame(rows, "line_id long, work_id long, line_no long, text string")
    base = number_lines(df).select("line_id", "linenumber", "chapter")
    other = number_lines(df.repartition(parts), block_lines=block).select("line_id", "linenumber", "chapter")
    assert _rows(base) == _rows(other)


@settings(max_examples=10, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(texts=LINES, parts=st.integers(min_value=1, max_value=7))
def test_tf_idf_ignores_partitioning(spark, texts, parts):
    rows = [(i % 3, t) for i, t in enumerate(texts)]
    df = spark.createDataFrame(rows, "doc long, text string")
    one = tf_idf(count_terms(tokenize_words(df, keep=["doc"]), ["doc"]), ["doc"])
    many = tf_idf(count_terms(tokenize_words(df.repartition(parts), keep=["doc"]), ["doc"]), ["doc"])
    assert _rows(_rounded(one)) == _rows(_rounded(many))


PIECE_TEXT = st.lists(
    st.sampled_from(["Chapter", "CHAPTER I", "CHAPTER x", "chapter 2", "word", " ", "Chapter 3.", "end"]),
    max_size=5,
).map(" ".join)


@settings(max_examples=10, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(texts=st.lists(st.one_of(st.none(), PIECE_TEXT), min_size=1, max_size=12),
       block=st.integers(min_value=1, max_value=5))
def test_pattern_pieces_match_splitting_the_joined_text(spark, texts, block):
    import re

    from textframe.operators.segments import split_at_pattern

    rows = [(i + 1, 1, i + 1, t) for i, t in enumerate(texts)]
    df = spark.createDataFrame(rows, "line_id long, work_id long, line_no long, text string")
    pattern = r"Chapter|CHAPTER [\dIVXLC]"
    got = [r.piece for r in split_at_pattern(df, pattern, block_lines=block).orderBy("piece_index").collect()]
    assert got == re.split(pattern, "\n".join(t or "" for t in texts))


SENTENCE_TEXT = st.lists(
    st.sampled_from(["Hello", "there.", "Why?", "Yes!", "  ", "\n", "e.g.", "end", "...", "A"]), max_size=8
).map(" ".join)


@settings(max_examples=10, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(bodies=st.lists(st.one_of(st.none(), SENTENCE_TEXT), min_size=1, max_size=6))
def test_sentences_match_a_direct_split(spark, bodies):
    import re

    from textframe.operators.tokenize import tokenize_sentences

    df = spark.createDataFrame(list(enumerate(bodies)), "article_id long, body string")
    got = {}
    for r in tokenize_sentences(df, text="body").orderBy("article_id", "sentence_no").collect():
        got.setdefault(r.article_id, []).append(r.sentence)
    for i, body in enumerate(bodies):
        if body is None:
            assert i not in got
            continue
        pieces = [re.sub(r"^\s+|\s+$", "", p).lower() for p in re.split(r"(?<=[.!?])\s+", body)]
        assert got.get(i, []) == [p for p in pieces if p]
