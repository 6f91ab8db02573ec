"""Reading-order segmentation: line numbers, chapters, sections and pieces.

Line numbers and chapter numbers are running counts in reading order
within a work. One work may hold a large share of all lines, so the
counts are never computed with one window over a whole work. Lines are
cut into fixed ranges of ``line_no`` (blocks); each block is numbered by
its own window, and a small per-block table of counts supplies the
running offset of every block. Work size therefore never bounds a task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from textframe.functions.text import CHAPTER_HEADING, is_chapter_heading

BLOCK_LINES = 1 << 16


def _block_offsets(df: DataFrame, group: list[str], sums: dict[str, str]) -> DataFrame:
    """Per (group, block): the totals of ``sums`` over all earlier blocks."""
    per_block = df.groupBy(*group, "_block").agg(
        *[F.sum(src).alias(f"_b{name}") for name, src in sums.items()]
    )
    earlier = Window.partitionBy(*group).orderBy("_block").rowsBetween(
        Window.unboundedPreceding, -1
    )
    return per_block.select(
        *group,
        "_block",
        *[F.coalesce(F.sum(f"_b{name}").over(earlier), F.lit(0)).alias(f"_off{name}")
          for name in sums],
    )


def number_lines(
    lines: DataFrame,
    group: str = "work_id",
    order: str = "line_no",
    tie: str | None = "line_id",
    text: str = "text",
    heading: str = CHAPTER_HEADING,
    block_lines: int = BLOCK_LINES,
) -> DataFrame:
    """Add ``linenumber`` (1-based rank in reading order) and ``chapter``.

    ``chapter`` counts the heading lines so far, this one included; lines
    before the first heading are chapter 0. A ``_head`` column (0/1) already
    present is used as the heading flag: computed before de-duplication it
    lets the per-block count branch shuffle only narrow rows, not the text.
    """
    if "_head" not in lines.columns:
        lines = lines.withColumn("_head", is_chapter_heading(text, heading).cast("long"))
    base = lines.withColumn("_block", F.floor(F.col(order) / F.lit(block_lines))).withColumn(
        "_one", F.lit(1).cast("long")
    )
    offsets = _block_offsets(base, [group], {"lines": "_one", "heads": "_head"})
    order_cols = [order] + ([tie] if tie and tie in lines.columns else [])
    in_block = Window.partitionBy(group, "_block").orderBy(*order_cols)
    running = in_block.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return (
        base.join(offsets, [group, "_block"])
        .withColumn("linenumber", (F.row_number().over(in_block) + F.col("_offlines")).cast("long"))
        .withColumn("chapter", (F.sum("_head").over(running) + F.col("_offheads")).cast("long"))
        .drop("_block", "_head", "_one", "_offlines", "_offheads")
    )


def number_words(lines: DataFrame, words: str = "words", group: str = "work_id", order: str = "line_no", tie: str = "line_id",
                 block_lines: int = BLOCK_LINES) -> DataFrame:
    """Add ``first_word``: the 1-based position in the group of each line's first word, lines read by ``order``, then ``tie``."""
    base = lines.withColumn("_block", F.floor(F.col(order) / F.lit(block_lines))).withColumn("_size", F.size(words).cast("long"))
    offsets = _block_offsets(base, [group], {"words": "_size"})
    earlier = Window.partitionBy(group, "_block").orderBy(order, tie).rowsBetween(Window.unboundedPreceding, -1)
    first = F.col("_offwords") + F.coalesce(F.sum("_size").over(earlier), F.lit(0)) + 1
    return base.join(offsets, [group, "_block"]).withColumn("first_word", first).drop("_block", "_size", "_offwords")


def add_section(df: DataFrame, size: int = 10, linenumber: str = "linenumber",
                out: str = "section", drop_first: bool = True) -> DataFrame:
    """Fixed-size sections of lines: ``floor(linenumber / size)``.

    Lines start at 1, so section 0 holds only ``size - 1`` lines; it is
    dropped by default.
    """
    result = df.withColumn(out, F.floor(F.col(linenumber) / F.lit(size)).cast("long"))
    return result.where(F.col(out) > 0) if drop_first else result


def collapse_in_order(
    df: DataFrame,
    group: list[str],
    order: str,
    text: str = "text",
    sep: str = "\n",
    out: str = "text",
) -> DataFrame:
    """Join each group's texts in ``order`` with ``sep``; null texts are skipped."""
    items = F.collect_list(
        F.when(F.col(text).isNotNull(), F.struct(F.col(order).alias("o"), F.col(text).alias("t")))
    )
    return df.groupBy(*group).agg(
        F.count("*").alias("lines"),
        F.array_join(F.transform(F.array_sort(items), lambda s: s["t"]), sep).alias(out),
    )


def split_at_pattern(
    lines: DataFrame,
    pattern: str,
    group: str = "work_id",
    order: str = "line_no",
    text: str = "text",
    block_lines: int = BLOCK_LINES,
) -> DataFrame:
    """Cut each group's whole text (lines joined by newlines) at every match.

    The match is removed. The pattern must not span lines, so each line
    splits into fragments on its own: its first fragment continues the
    piece open at the end of the previous line, and each match opens a new
    piece. The piece index of a fragment is the number of matches before
    it, a running count computed by blocks as in ``number_lines``. Pieces
    are then assembled from their fragments in line order.

    Returns ``(group, piece_index, piece)`` with 0-based ``piece_index``
    over all pieces, kept or not.
    """
    frags = lines.select(
        group, order, F.split(F.coalesce(F.col(text), F.lit("")), pattern, -1).alias("_frags")
    ).withColumn("_matches", (F.size("_frags") - 1).cast("long")).withColumn(
        "_block", F.floor(F.col(order) / F.lit(block_lines))
    )
    offsets = _block_offsets(frags, [group], {"m": "_matches"})
    in_block = Window.partitionBy(group, "_block").orderBy(order).rowsBetween(
        Window.unboundedPreceding, -1
    )
    placed = frags.join(offsets, [group, "_block"]).withColumn(
        "_before", F.coalesce(F.sum("_matches").over(in_block), F.lit(0)) + F.col("_offm")
    )
    exploded = placed.select(
        group, order, "_before", F.posexplode("_frags").alias("_j", "_frag")
    ).withColumn("piece_index", F.col("_before") + F.col("_j"))
    return collapse_in_order(
        exploded, [group, "piece_index"], order, text="_frag", out="piece"
    ).drop("lines")
