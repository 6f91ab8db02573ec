"""Sentiment lexicons and stop-word lists.

Both are small hand-kept tables: words are compared trimmed and
lower-cased, and exact repeats collapse. Joins against them are planned
by Spark's size rule: a broadcast hash join while the measured table is
under ``spark.sql.autoBroadcastJoinThreshold``, a shuffle join beyond it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from textframe.functions.text import normalized_word

# The ten classes of the emotion lexicon.
EMOTION_CLASSES = [
    "anger", "anticipation", "disgust", "fear", "joy",
    "negative", "positive", "sadness", "surprise", "trust",
]
POLAR_CLASSES = ["negative", "positive"]


def class_lexicon(lexicon: DataFrame, name: str, classes: list[str] | None = None) -> DataFrame:
    """Distinct ``(word, sentiment)`` rows of a class lexicon (``polar`` or ``emotion``)."""
    rows = lexicon.where(F.col("lexicon") == name)
    if classes is not None:
        rows = rows.where(F.col("sentiment").isin(classes))
    return rows.select(normalized_word("word").alias("word"), "sentiment").distinct()


def scored_lexicon(lexicon: DataFrame) -> DataFrame:
    """Distinct ``(word, score)`` rows of the scored lexicon.

    A word kept with two scores contributes both.
    """
    return (
        lexicon.where((F.col("lexicon") == "scored") & F.col("score").isNotNull())
        .select(normalized_word("word").alias("word"), "score")
        .distinct()
    )


def stop_word_set(stop_words: DataFrame, lists: list[str] | None = None,
                  extra: list[str] | None = None) -> DataFrame:
    """Distinct normalized stop words of the chosen lists (all lists by default)."""
    rows = stop_words
    if lists is not None:
        rows = rows.where(F.col("lexicon").isin(lists))
    words = rows.select(normalized_word("word").alias("word"))
    if extra:
        spark = stop_words.sparkSession
        words = words.unionByName(
            spark.createDataFrame([(w,) for w in extra], "word string")
            .select(normalized_word("word").alias("word"))
        )
    return words.distinct()


def validate_lexicons(lexicon: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Split lexicon rows into a clean table and a quarantine with a reason.

    Shapes: ``scored`` has a score in -5..5 other than 0 and no sentiment;
    ``polar`` has sentiment positive or negative and no score; ``emotion``
    has one of the ten classes and no score. A scored word kept with two
    different scores keeps both rows, flagged ``conflict``.
    """
    word = normalized_word("word")
    lex, sent, score = F.col("lexicon"), F.col("sentiment"), F.col("score")
    reason = (
        F.when(word.isNull() | (word == ""), F.lit("empty word"))
        .when(lex.isNull() | ~lex.isin("scored", "polar", "emotion"), F.lit("unknown lexicon"))
        .when((lex == "scored") & (score.isNull() | (score < -5) | (score > 5) | (score == 0)),
              F.lit("score outside -5..5 or zero"))
        .when((lex == "scored") & sent.isNotNull(), F.lit("scored entry with a class"))
        .when((lex == "polar") & (sent.isNull() | ~sent.isin(*POLAR_CLASSES)),
              F.lit("polar entry without positive or negative"))
        .when((lex == "emotion") & (sent.isNull() | ~sent.isin(*EMOTION_CLASSES)),
              F.lit("emotion entry without a known class"))
        .when((lex != "scored") & score.isNotNull(), F.lit("class entry with a score"))
    )
    tagged = lexicon.select(lex.alias("lexicon"), word.alias("word"), sent.alias("sentiment"),
                            score.alias("score"), reason.alias("reason"))
    quarantine = tagged.where(F.col("reason").isNotNull())
    valid = tagged.where(F.col("reason").isNull()).drop("reason").distinct()
    conflicts = (
        valid.where(F.col("lexicon") == "scored")
        .groupBy("word").agg(F.countDistinct("score").alias("_scores"))
        .where(F.col("_scores") > 1)
        .select("word", F.lit(True).alias("_conflict"))
    )
    clean = (
        valid.join(conflicts.withColumn("lexicon", F.lit("scored")), ["lexicon", "word"], "left")
        .select("lexicon", "word", "sentiment", "score",
                F.coalesce(F.col("_conflict"), F.lit(False)).alias("conflict"))
    )
    return clean, quarantine
