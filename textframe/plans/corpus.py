"""Corpus jobs: curated lines, token tables, segments and catalog selections."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from textframe.functions.text import word_array
from textframe.operators.ordering import number_in_order
from textframe.operators.segments import add_section, collapse_in_order, split_at_pattern
from textframe.operators.tokenize import tokenize_ngrams as ngram_rows
from textframe.operators.tokenize import tokenize_sentences as sentence_rows
from textframe.operators.tokenize import tokenize_words
from textframe.plans import inputs
from textframe.session import materialize, work_path
from textframe.sources import lines as line_sources
from textframe.sources.versions import read_version, write_version
from textframe.sources.tables import read_table


def curate_lines(spark: SparkSession, data_dir: str, output: str | None = None) -> DataFrame:
    """Current, usable lines of every work; unusable ones go to a quarantine table."""
    return line_sources.curate_lines(
        spark, read_table(spark, data_dir, "text_lines"), read_table(spark, data_dir, "works"), output
    )


def token_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per word of every current line with work, line, chapter and position."""
    numbered = inputs.numbered_lines(spark, data_dir)
    return tokenize_words(
        numbered.select("work_id", "line_no", "chapter", "text"),
        keep=["work_id", "line_no", "chapter"],
    )


def build_token_table(spark: SparkSession, data_dir: str, output: str | None = None) -> DataFrame:
    """Write the token table as a new version at ``output`` and return it as written."""
    path = output or work_path(spark, f"tokens/{uuid.uuid4().hex}")
    write_version(spark, path, {"tokens": token_table(spark, data_dir)})
    return read_version(spark, path, "tokens")


def segment_chapters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Line and chapter numbers of every current line; front matter is chapter 0."""
    return inputs.numbered_lines(spark, data_dir).select(
        "work_id", "line_no", "linenumber", "chapter", "text"
    )


def section_words(spark: SparkSession, data_dir: str, size: int = 10) -> DataFrame:
    """Words without stop words, each in a section of ``size`` lines; section 0 dropped."""
    sectioned = add_section(inputs.numbered_lines(spark, data_dir), size=size)
    words = tokenize_words(
        sectioned.select("work_id", "section", "line_no", "text"),
        keep=["work_id", "section", "line_no"],
    )
    return inputs.without_stop_words(words, inputs.stop_words(spark, data_dir))


def segment_sections(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each non-stop word with its ten-line section."""
    return section_words(spark, data_dir).select("work_id", "section", "line_no", "pos", "word")


def chapter_word_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """``(work_id, chapter, word, n)`` for numbered chapters (chapter 0 dropped), stop words removed."""
    numbered = inputs.numbered_lines(spark, data_dir).where(F.col("chapter") > 0)
    words = tokenize_words(numbered.select("work_id", "chapter", "text"), keep=["work_id", "chapter"])
    kept = inputs.without_stop_words(words, inputs.stop_words(spark, data_dir))
    return kept.groupBy("work_id", "chapter", "word").agg(F.count("*").alias("n"))


def chapter_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each numbered chapter of a catalogued work as a document of word counts."""
    works = read_table(spark, data_dir, "works").select("work_id", "title")
    return chapter_word_counts(spark, data_dir).join(works, "work_id").select(
        "work_id",
        "chapter",
        "title",
        F.concat(F.col("title"), F.lit("_"), F.col("chapter").cast("string")).alias("document"),
        "word",
        "n",
    )


def segment_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Lines and words per chapter, with the work's number of chapters on each row."""
    numbered = inputs.numbered_lines(spark, data_dir)
    per_chapter = materialize(numbered.groupBy("work_id", "chapter").agg(
        F.count("*").alias("lines"),
        F.sum(F.size(word_array("text"))).cast("long").alias("words"),
    ))
    chapters = per_chapter.groupBy("work_id").agg(F.max("chapter").alias("chapters"))
    return per_chapter.join(chapters, "work_id").select(
        "work_id", "chapter", "lines", "words", "chapters"
    )


def remove_stop_words(spark: SparkSession, data_dir: str) -> DataFrame:
    """Word occurrences of all works without stop words (positions counted before removal)."""
    words = inputs.tokens(spark, data_dir)
    return inputs.without_stop_words(words, inputs.stop_words(spark, data_dir)).select(
        "work_id", "line_no", "pos", "word"
    )


DEFAULT_EXTRA_STOP_WORDS = ["chapter", "contents", "preface", "note"]


def custom_stop_words(spark: SparkSession, data_dir: str,
                      extra: list[str] | None = None) -> DataFrame:
    """Word counts per work after the standard stop list extended by ``extra``."""
    extra = DEFAULT_EXTRA_STOP_WORDS if extra is None else extra
    stops = inputs.stop_words(spark, data_dir, extra=extra)
    kept = inputs.without_stop_words(inputs.tokens(spark, data_dir), stops)
    return kept.groupBy("work_id", "word").agg(F.count("*").alias("n"))


def corpus_lines_with_catalog(spark: SparkSession, data_dir: str,
                              work_ids: list[int] | None = None) -> DataFrame:
    """Current lines of chosen works (default: English ones) with title and author."""
    works = read_table(spark, data_dir, "works")
    if work_ids is None:
        chosen = works.where(F.lower(F.trim(F.col("language"))) == "en")
    else:
        chosen = works.where(F.col("work_id").isin(list(work_ids)))
    return inputs.lines(spark, data_dir).join(
        chosen.select("work_id", "title", "author"), "work_id"
    ).select("work_id", "line_no", "text", "title", "author")


def works_by_metadata(spark: SparkSession, data_dir: str, subject: str = "poetry",
                      before: int = 1850) -> DataFrame:
    """Current lines of works with ``subject`` first published before ``before``."""
    works = read_table(spark, data_dir, "works").where(
        F.array_contains(F.col("subjects"), subject) & (F.col("first_published") < before)
    )
    return inputs.lines(spark, data_dir).join(
        works.select("work_id", "title", "first_published"), "work_id"
    ).select("work_id", "line_no", "text", "title", "first_published")


def chapter_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each chapter's lines joined by newlines in reading order (null lines skipped)."""
    numbered = inputs.numbered_lines(spark, data_dir)
    return collapse_in_order(numbered, ["work_id", "chapter"], "line_no").select(
        "work_id", "chapter", "lines", "text"
    )


CHAPTER_WORD = r"Chapter|CHAPTER [\dIVXLC]"


def split_chapters_by_pattern(spark: SparkSession, data_dir: str,
                              pattern: str = CHAPTER_WORD) -> DataFrame:
    """Each work's whole text cut at every chapter word, pieces lower-cased and numbered."""
    pieces = split_at_pattern(inputs.lines(spark, data_dir), pattern)
    kept = materialize(pieces.select(
        "work_id", "piece_index", F.lower(F.col("piece")).alias("piece")
    ).where(~F.col("piece").rlike(r"^\s*$")))
    numbered = number_in_order(
        kept.select("work_id", "piece_index"),
        buckets=[(F.floor(F.col("piece_index") / F.lit(1 << 16)), True)],
        order=[F.col("piece_index")],
        by=["work_id"],
        out="piece_no",
    )
    return kept.join(numbered, ["work_id", "piece_index"]).select(
        "work_id", F.col("piece_no").cast("int").alias("piece_no"), "piece"
    )


def tokenize_ngrams(spark: SparkSession, data_dir: str, n: int = 2, collapse: bool = False) -> DataFrame:
    """Every run of ``n`` consecutive words within a current line; with ``collapse``, of a work's whole text.

    ``line_no`` and ``pos`` say where a run's first word stands.
    """
    words = inputs.running_words(spark, data_dir, n - 1 if collapse else 0)
    return ngram_rows(words, n=n, text="words", keep=["work_id", "line_no"])


def tokenize_sentences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sentences of each article body in order."""
    return sentence_rows(
        inputs.articles(spark, data_dir).select("article_id", "body"),
        text="body",
        keep=["article_id"],
    )


def distinct_words_in_order(spark: SparkSession, data_dir: str, work_id: int = 1) -> DataFrame:
    """Distinct words of one work numbered by first appearance."""
    lines = inputs.lines(spark, data_dir, work_id)
    words = tokenize_words(lines.select("line_no", "text"), keep=["line_no"])
    first = words.groupBy("word").agg(F.min(F.struct("line_no", "pos")).alias("_first")).select(
        "word", F.col("_first.line_no").alias("first_line"), F.col("_first.pos").alias("first_pos")
    )
    return number_in_order(
        first,
        buckets=[(F.floor(F.col("first_line") / F.lit(1 << 12)), True)],
        order=[F.col("first_line"), F.col("first_pos")],
        out="order",
    ).select("word", "first_line", "first_pos", "order")


# Reference SQL (DuckDB) stating what the jobs above return.
BUILD_TOKEN_TABLE_SQL = "WITH" + inputs.CURRENT_LINES_SQL + r"""
SELECT work_id, line_no, CAST(chapter AS BIGINT) AS chapter, pos, word FROM tokens"""

SEGMENT_CHAPTERS_SQL = "WITH" + inputs.CURRENT_LINES_SQL + r"""
SELECT work_id, line_no, CAST(linenumber AS BIGINT) AS linenumber, CAST(chapter AS BIGINT) AS chapter, text
FROM numbered"""

SEGMENT_SECTIONS_SQL = "WITH" + inputs.CURRENT_LINES_SQL + r"""
SELECT work_id, CAST(floor(linenumber / 10) AS BIGINT) AS section, line_no, pos, word
FROM tokens WHERE floor(linenumber / 10) > 0 AND word NOT IN (SELECT word FROM stops)"""

CHAPTER_DOCUMENTS_SQL = "WITH" + inputs.CURRENT_LINES_SQL + r"""
SELECT t.work_id, CAST(t.chapter AS BIGINT) AS chapter, w.title,
    w.title || '_' || CAST(t.chapter AS VARCHAR) AS document, t.word, count(*) AS n
FROM tokens t JOIN works w USING (work_id)
WHERE t.chapter > 0 AND t.word NOT IN (SELECT word FROM stops)
GROUP BY ALL"""

SEGMENT_COUNTS_SQL = "WITH" + inputs.CURRENT_LINES_SQL + r"""
, per_chapter AS (
    SELECT work_id, CAST(chapter AS BIGINT) AS chapter, count(*) AS lines, CAST(sum(len(w)) AS BIGINT) AS words
    FROM numbered GROUP BY ALL
)
SELECT *, max(chapter) OVER (PARTITION BY work_id) AS chapters FROM per_chapter"""

REMOVE_STOP_WORDS_SQL = "WITH" + inputs.CURRENT_LINES_SQL + r"""
SELECT work_id, line_no, pos, word FROM tokens WHERE word NOT IN (SELECT word FROM stops)"""

CUSTOM_STOP_WORDS_SQL = "WITH" + inputs.CURRENT_LINES_SQL + r"""
, all_stops AS (SELECT word FROM stops UNION SELECT unnest(['chapter', 'contents', 'preface', 'note']))
SELECT work_id, word, count(*) AS n FROM tokens WHERE word NOT IN (SELECT word FROM all_stops) GROUP BY ALL"""

CORPUS_LINES_WITH_CATALOG_SQL = "WITH" + inputs.CURRENT_LINES_SQL + r"""
SELECT c.work_id, c.line_no, c.text, w.title, w.author
FROM current_lines c JOIN works w USING (work_id) WHERE lower(trim(w.language)) = 'en'"""

WORKS_BY_METADATA_SQL = "WITH" + inputs.CURRENT_LINES_SQL + r"""
SELECT c.work_id, c.line_no, c.text, w.title, w.first_published
FROM current_lines c JOIN works w USING (work_id)
WHERE list_contains(w.subjects, 'poetry') AND w.first_published < 1850"""

CHAPTER_TEXT_SQL = "WITH" + inputs.CURRENT_LINES_SQL + r"""
SELECT work_id, CAST(chapter AS BIGINT) AS chapter, count(*) AS lines,
    coalesce(string_agg(text, chr(10) ORDER BY line_no) FILTER (WHERE text IS NOT NULL), '') AS text
FROM numbered GROUP BY ALL"""

TOKENIZE_NGRAMS_SQL = "WITH" + inputs.CURRENT_LINES_SQL + r"""
SELECT work_id, line_no, CAST(UNNEST(range(1, len(w))) AS INTEGER) AS pos,
    UNNEST(list_transform(range(1, len(w)), lambda i: w[i] || ' ' || w[i + 1])) AS ngram
FROM numbered"""

DISTINCT_WORDS_IN_ORDER_SQL = "WITH" + inputs.CURRENT_LINES_SQL + r"""
, firsts AS (
    SELECT word, min(line_no) AS first_line, arg_min(pos, line_no * 1000000 + pos) AS first_pos
    FROM tokens WHERE work_id = 1 GROUP BY word
)
SELECT word, first_line, first_pos, row_number() OVER (ORDER BY first_line, first_pos) AS "order" FROM firsts"""

CURATE_LINES_SQL = "WITH" + inputs.CURRENT_LINES_SQL + r"""
SELECT line_id, work_id, line_no, text, revision, loaded_at FROM current_lines
WHERE text IS NOT NULL AND work_id IN (SELECT work_id FROM works)"""

SPLIT_CHAPTERS_BY_PATTERN_SQL = "WITH" + inputs.CURRENT_LINES_SQL + r""",
joined AS (
    SELECT work_id, regexp_split_to_array(string_agg(coalesce(text, ''), chr(10) ORDER BY line_no),
        'Chapter|CHAPTER [0-9IVXLC]') AS parts
    FROM current_lines GROUP BY work_id
),
pieces AS (SELECT work_id, UNNEST(range(1, len(parts) + 1)) AS idx, lower(UNNEST(parts)) AS piece FROM joined)
SELECT work_id, CAST(row_number() OVER (PARTITION BY work_id ORDER BY idx) AS INTEGER) AS piece_no, piece
FROM pieces WHERE NOT regexp_matches(piece, '^\s*$')"""

TOKENIZE_SENTENCES_SQL = r"""
WITH firsts AS (SELECT * FROM articles QUALIFY row_number() OVER (PARTITION BY article_id ORDER BY received_at) = 1),
pieces AS (
    SELECT article_id, list_filter(
        list_transform(string_split(regexp_replace(body, '([.!?])\s+', '\1' || chr(1), 'g'), chr(1)),
                       lambda s: lower(regexp_replace(s, '^\s+|\s+$', '', 'g'))),
        lambda s: s <> '') AS s
    FROM firsts WHERE body IS NOT NULL
)
SELECT article_id, CAST(UNNEST(range(1, len(s) + 1)) AS INTEGER) AS sentence_no, UNNEST(s) AS sentence FROM pieces"""
