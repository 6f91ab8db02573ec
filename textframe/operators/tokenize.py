"""Turn text into one row per word, n-gram, sentence or pattern-delimited piece.

Tokens come from built-in array expressions exploded with ``posexplode``,
so tokenization is a ``Generate`` node inside the scan's code-generated
stage and never crosses into Python.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType

from textframe.functions.text import WORD_PATTERN, word_array


def tokenize_words(
    df: DataFrame,
    text: str = "text",
    keep: list[str] | None = None,
    pattern: str = WORD_PATTERN,
    word: str = "word",
    pos: str = "pos",
) -> DataFrame:
    """One row per word of ``text`` with its 1-based position in the row.

    The text column is dropped; ``keep`` (default: all other columns) are
    carried to every word row. Null and blank texts give no rows.
    """
    keep = [c for c in df.columns if c != text] if keep is None else keep
    return df.select(
        *keep, F.posexplode(word_array(text, pattern)).alias("_pos0", word)
    ).select(*keep, (F.col("_pos0") + 1).alias(pos), word)


def _words(df: DataFrame, text: str, pattern: str) -> Column:
    return F.col(text) if isinstance(df.schema[text].dataType, ArrayType) else word_array(text, pattern)


def _ngram_structs(words: Column, n: int) -> Column:
    size = F.size(words)
    starts = F.when(size >= n, F.sequence(F.lit(1), size - n + 1)).otherwise(
        F.array().cast("array<int>")
    )
    return F.transform(
        starts, lambda i: F.struct(i.alias("p"), F.array_join(F.slice(words, i, n), " ").alias("g"))
    )


def tokenize_ngrams(
    df: DataFrame,
    n: int = 2,
    text: str = "text",
    keep: list[str] | None = None,
    pattern: str = WORD_PATTERN,
    out: str = "ngram",
    pos: str = "pos",
) -> DataFrame:
    """One row per run of ``n`` consecutive words inside one row of text.

    ``pos`` is the 1-based position of the run's first word; the words are
    joined by one space. Rows with fewer than ``n`` words give nothing.
    ``text`` may also hold arrays of words.
    """
    keep = [c for c in df.columns if c != text] if keep is None else keep
    with_words = df.select(*keep, _words(df, text, pattern).alias("_words"))
    return with_words.select(
        *keep, F.inline(_ngram_structs(F.col("_words"), n))
    ).select(*keep, F.col("p").alias(pos), F.col("g").alias(out))


def bigram_words(
    df: DataFrame,
    text: str = "text",
    keep: list[str] | None = None,
    pattern: str = WORD_PATTERN,
) -> DataFrame:
    """Consecutive word pairs within one row as ``(pos, word1, word2)``; ``text`` may also hold arrays of words."""
    keep = [c for c in df.columns if c != text] if keep is None else keep
    with_words = df.select(*keep, _words(df, text, pattern).alias("_w"))
    size = F.size("_w")
    pairs = F.arrays_zip(
        F.slice("_w", F.lit(1), F.greatest(size - 1, F.lit(0))).alias("word1"),
        F.slice("_w", F.lit(2), F.greatest(size - 1, F.lit(0))).alias("word2"),
    )
    return with_words.select(*keep, F.posexplode(pairs).alias("_p", "_pair")).select(
        *keep,
        (F.col("_p") + 1).alias("pos"),
        F.col("_pair.word1").alias("word1"),
        F.col("_pair.word2").alias("word2"),
    )


SENTENCE_BREAK = r"(?<=[.!?])\s+"


def tokenize_sentences(
    df: DataFrame,
    text: str = "text",
    keep: list[str] | None = None,
    out: str = "sentence",
    number: str = "sentence_no",
    breaks: str = SENTENCE_BREAK,
) -> DataFrame:
    """One row per sentence, cut after ``.``, ``!`` or ``?`` followed by white space.

    Pieces are trimmed and lower-cased; empty pieces are dropped before
    numbering. Abbreviations are not recognised.
    """
    keep = [c for c in df.columns if c != text] if keep is None else keep
    pieces = F.filter(
        F.transform(
            F.split(F.col(text), breaks),
            lambda s: F.lower(F.regexp_replace(s, r"^\s+|\s+$", "")),
        ),
        lambda s: s != "",
    )
    return df.where(F.col(text).isNotNull()).select(
        *keep, F.posexplode(pieces).alias("_n0", out)
    ).select(*keep, (F.col("_n0") + 1).alias(number), out)
