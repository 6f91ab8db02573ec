import random
import re

from pyspark.sql import functions as F

from textframe.operators.ordering import number_in_order, term_ids
from textframe.operators.segments import add_section, number_lines, split_at_pattern


def _lines(spark, texts, work_id=1):
    rows = [(i + 1, work_id, i + 1, t) for i, t in enumerate(texts)]
    return spark.createDataFrame(rows, "line_id long, work_id long, line_no long, text string")


def test_chapters_worked_example(spark):
    df = _lines(spark, ["Preface", "CHAPTER I", "text", "chapter 2", "see chapter 3", "  CHAPTER 4", None])
    rows = number_lines(df).orderBy("line_no").collect()
    assert [r.chapter for r in rows] == [0, 1, 1, 2, 2, 2, 2]
    assert [r.linenumber for r in rows] == [1, 2, 3, 4, 5, 6, 7]


def test_block_numbering_matches_a_single_pass(spark):
    random.seed(7)
    texts = [random.choice(["Chapter 1", "body", "chapter x", "CHAPTER V.", None, ""]) for _ in range(500)]
    line_nos = sorted(random.sample(range(1, 5000), 500))
    rows = [(i, 1 + i % 3, ln, t) for i, (ln, t) in enumerate(zip(line_nos, texts))]
    df = spark.createDataFrame(rows, "line_id long, work_id long, line_no long, text string")
    got = {(r.work_id, r.line_no): (r.linenumber, r.chapter) for r in number_lines(df, block_lines=37).collect()}
    for work in (1, 2, 3):
        mine = sorted((ln, t) for _, w, ln, t in rows if w == work)
        chapter = 0
        for k, (ln, t) in enumerate(mine, start=1):
            if t is not None and re.match(r"(?i)chapter [\divxlc]", t):
                chapter += 1
            assert got[(work, ln)] == (k, chapter)


def test_sections_drop_the_first(spark):
    df = number_lines(_lines(spark, [f"w{i}" for i in range(25)]))
    rows = add_section(df).orderBy("line_no").collect()
    assert rows[0].line_no == 10 and rows[0].section == 1
    assert {r.section for r in rows} == {1, 2}


def test_split_at_pattern_matches_joined_text(spark):
    texts = ["Front", "Chapter One begins", "more CHAPTER 2 text", None, "CHAPTER x stays", "end Chapter"]
    df = _lines(spark, texts)
    got = [r.piece for r in split_at_pattern(df, r"Chapter|CHAPTER [\dIVXLC]", block_lines=2)
           .orderBy("piece_index").collect()]
    joined = "\n".join(t or "" for t in texts)
    assert got == re.split(r"Chapter|CHAPTER [\dIVXLC]", joined)


def test_number_in_order_by_buckets(spark):
    random.seed(3)
    rows = [(random.randint(0, 50), random.randint(0, 1000)) for _ in range(300)]
    df = spark.createDataFrame(rows, "a long, b long")
    got = number_in_order(df, buckets=[(F.floor(F.col("a") / 7), True)], order=[F.col("a"), F.col("b")], out="o")
    ordered = [(r.a, r.b) for r in got.orderBy("o").collect()]
    assert ordered == sorted(rows)
    assert sorted(r.o for r in got.collect()) == list(range(1, 301))


def test_term_ids_follow_code_points(spark):
    terms = ["b", "a", "ab", "Z", "é", "é", "aa", "b", "ß", "_x", "10", "9"]
    df = spark.createDataFrame([(t,) for t in terms], "term string")
    got = {r.term: r.term_id for r in term_ids(df, prefix_chars=1).collect()}
    expected = {t: i for i, t in enumerate(sorted(set(terms)))}
    assert got == expected
