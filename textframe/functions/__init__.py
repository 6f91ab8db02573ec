"""Column expressions shared by the operators."""

from textframe.functions.text import (
    CHAPTER_HEADING,
    WORD_PATTERN,
    is_chapter_heading,
    normalized_word,
    word_array,
)

__all__ = [
    "CHAPTER_HEADING",
    "WORD_PATTERN",
    "is_chapter_heading",
    "normalized_word",
    "word_array",
]
