"""Text column expressions: word boundaries, headings and word cleanup.

All of them are built-in Spark SQL expressions, so they run inside
whole-stage code generation and never leave the JVM.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# A word: letters, marks, digits and underscores, optionally joined by a
# straight or curly apostrophe. Hyphens and dots split words.
WORD_PATTERN = r"[\p{L}\p{M}\p{N}_]+(?:['’][\p{L}\p{M}\p{N}_]+)*"

# A chapter heading line: "chapter" at the very start of the line, one
# space, then a digit or a Roman numeral letter; case is ignored.
CHAPTER_HEADING = r"(?i)^chapter [\divxlc]"


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def word_array(text: str | Column, pattern: str = WORD_PATTERN) -> Column:
    """Array of the words of ``text`` in order, lower-cased.

    Null text gives an empty array, so exploding it yields no rows.
    """
    return F.coalesce(
        F.regexp_extract_all(F.lower(_col(text)), F.lit(pattern), 0),
        F.array().cast("array<string>"),
    )


def is_chapter_heading(text: str | Column, pattern: str = CHAPTER_HEADING) -> Column:
    """True when the line opens a chapter; null text is never a heading."""
    return F.coalesce(_col(text).rlike(pattern), F.lit(False))


def normalized_word(word: str | Column) -> Column:
    """Lexicon and stop-list words are compared trimmed and lower-cased."""
    return F.lower(F.trim(_col(word)))
