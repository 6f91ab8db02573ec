"""Readers for the archive tables and the cleaned views built on them."""

from textframe.sources.tables import SCHEMAS, read_table
from textframe.sources.lines import current_lines, curate_lines
from textframe.sources.articles import earliest_deliveries
from textframe.sources.lexicons import (
    class_lexicon,
    scored_lexicon,
    stop_word_set,
    validate_lexicons,
)

__all__ = [
    "SCHEMAS",
    "read_table",
    "current_lines",
    "curate_lines",
    "earliest_deliveries",
    "class_lexicon",
    "scored_lexicon",
    "stop_word_set",
    "validate_lexicons",
]
