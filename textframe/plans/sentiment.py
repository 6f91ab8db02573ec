"""Lexicon sentiment jobs: trajectories, class tables, negation and word contributions.

Token tables join the lexicons on the word. The lexicons are small
fixed tables, so Spark's size rule plans these as broadcast hash joins
and the token side is never shuffled for them. A word may hold several
classes, so joins fan out on purpose: each occurrence counts once per
class its word holds.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from textframe.functions.text import normalized_word, word_array
from textframe.operators.context import add_line_context
from textframe.operators.frequency import count_terms, top_k_global, top_n_ties
from textframe.operators.ordering import number_in_order
from textframe.operators.tokenize import bigram_words, tokenize_words
from textframe.plans import inputs
from textframe.session import materialize, work_path
from textframe.sources.lexicons import (
    EMOTION_CLASSES,
    POLAR_CLASSES,
    class_lexicon,
    scored_lexicon,
    validate_lexicons,
)
from textframe.sources.tables import read_table
from textframe.sources.versions import read_version, write_version

BLOCK_LINES = 80


def _lexicon(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "lexicon_entries")


def _polar(spark: SparkSession, data_dir: str) -> DataFrame:
    return class_lexicon(_lexicon(spark, data_dir), "polar", POLAR_CLASSES)


def _block(line_no: str = "line_no", size: int = BLOCK_LINES) -> F.Column:
    return F.floor(F.col(line_no) / F.lit(size)).cast("long")


def polar_blocks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Positive and negative hits per (work, block of 80 lines), blocks with hits only."""
    hits = inputs.tokens(spark, data_dir).join(_polar(spark, data_dir), "word")
    return hits.groupBy("work_id", _block().alias("block")).agg(
        F.count_if(F.col("sentiment") == "positive").alias("positive"),
        F.count_if(F.col("sentiment") == "negative").alias("negative"),
    ).withColumn("sentiment", F.col("positive") - F.col("negative"))


def work_sentiment_trajectory(spark: SparkSession, data_dir: str) -> DataFrame:
    """Net positive minus negative words per block of 80 lines in each work."""
    return polar_blocks(spark, data_dir).select("work_id", "block", "positive", "negative", "sentiment")


def scored_trajectory(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summed scores of scored-lexicon words per block of 80 lines."""
    hits = inputs.tokens(spark, data_dir).join(scored_lexicon(_lexicon(spark, data_dir)), "word")
    return hits.groupBy("work_id", _block().alias("block")).agg(
        F.count("*").alias("hits"), F.sum("score").cast("long").alias("sentiment")
    )


def method_lexicon(lexicon: DataFrame) -> DataFrame:
    """All three lexicons as ``(method, word, value)``; classes count +1 / -1."""
    scored = scored_lexicon(lexicon).select(F.lit("scored").alias("method"), "word",
                                            F.col("score").cast("long").alias("value"))
    classes = [
        class_lexicon(lexicon, name, POLAR_CLASSES).select(
            F.lit(name).alias("method"),
            "word",
            F.when(F.col("sentiment") == "positive", F.lit(1)).otherwise(F.lit(-1)).cast("long").alias("value"),
        )
        for name in ("polar", "emotion")
    ]
    return scored.unionByName(classes[0]).unionByName(classes[1])


def compare_lexicons(spark: SparkSession, data_dir: str, work_id: int = 1) -> DataFrame:
    """One work's block sentiment under the scored, polar and emotion lexicons."""
    toks = inputs.tokens(spark, data_dir, work_id=work_id)
    hits = toks.join(method_lexicon(_lexicon(spark, data_dir)), "word")
    return hits.groupBy("method", _block().alias("block")).agg(
        F.sum("value").cast("long").alias("sentiment")
    )


def lexicon_balance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct words per class of the polar and emotion lexicons."""
    rows = _lexicon(spark, data_dir).where(
        F.col("lexicon").isin("polar", "emotion") & F.col("sentiment").isNotNull()
    )
    return rows.select("lexicon", normalized_word("word").alias("word"), "sentiment").groupBy(
        "lexicon", "sentiment"
    ).agg(F.countDistinct("word").alias("words"))


def polar_word_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Occurrences of each (word, polarity) over all works."""
    hits = inputs.tokens(spark, data_dir).join(_polar(spark, data_dir), "word")
    return count_terms(hits, ["sentiment"])


def sentiment_words(spark: SparkSession, data_dir: str, k: int = 10) -> DataFrame:
    """Words contributing most to each polarity, top ``k`` per class with ties."""
    return top_n_ties(polar_word_counts(spark, data_dir), ["sentiment"], F.col("n").desc(), k).select(
        "sentiment", "word", "n"
    )


def most_negative_chapter(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per work, the numbered chapter with the highest share of negative words, ties kept."""
    numbered = inputs.numbered_lines(spark, data_dir).where(F.col("chapter") > 0)
    words = tokenize_words(numbered.select("work_id", "chapter", "text"), keep=["work_id", "chapter"])
    negative = (
        _polar(spark, data_dir).where(F.col("sentiment") == "negative").select("word").distinct()
        .withColumn("_neg", F.lit(1))
    )
    per_chapter = words.join(negative, "word", "left").groupBy("work_id", "chapter").agg(
        F.count("_neg").alias("negative"), F.count("*").alias("words")
    ).where(F.col("negative") > 0).withColumn("ratio", F.col("negative") / F.col("words"))
    return top_n_ties(per_chapter, ["work_id"], F.col("ratio").desc(), 1).select(
        "work_id", "chapter", "negative", "words", "ratio"
    )


def negated_sentiment(spark: SparkSession, data_dir: str, k: int = 12) -> DataFrame:
    """Scored words right after a negator, with the score they wrongly add, per negator."""
    negators = inputs.stop_words(spark, data_dir, ["negators"]).withColumnRenamed("word", "word1")
    pairs = bigram_words(inputs.lines(spark, data_dir).select("text"), keep=[])
    negated = pairs.join(negators, "word1", "left_semi")
    scored = scored_lexicon(_lexicon(spark, data_dir)).withColumnRenamed("word", "word2")
    counts = negated.join(scored, "word2").groupBy(
        F.col("word1").alias("negator"), F.col("word2").alias("word"), "score"
    ).agg(F.count("*").alias("n")).withColumn("contribution", F.col("n") * F.col("score"))
    return top_n_ties(counts, ["negator"], F.abs(F.col("contribution")).desc(), k).select(
        "negator", "word", "score", "n", "contribution"
    )


def signed_contribution(spark: SparkSession, data_dir: str, floor: int = 200) -> DataFrame:
    """Signed total count of each polar word in the press matrix, for words seen often."""
    press = read_table(spark, data_dir, "press_counts")
    polar = _polar(spark, data_dir).withColumnRenamed("word", "term")
    sums = press.join(polar, "term").groupBy("term", "sentiment").agg(F.sum("count").alias("n"))
    return sums.where(F.col("n") >= floor).withColumn(
        "signed", F.when(F.col("sentiment") == "positive", F.col("n")).otherwise(-F.col("n"))
    )


def sentiment_class_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Emotion class hits per work, one column per class, 0 where absent."""
    emotion = class_lexicon(_lexicon(spark, data_dir), "emotion", EMOTION_CLASSES)
    hits = inputs.tokens(spark, data_dir).join(emotion, "word")
    return hits.groupBy("work_id").agg(
        *[F.count_if(F.col("sentiment") == c).alias(c) for c in EMOTION_CLASSES]
    )


def article_scores(spark: SparkSession, data_dir: str, articles: DataFrame | None = None) -> DataFrame:
    """Words, scored hits and net score of each article's heading and body.

    The scored lexicon is folded to one row per word (number of scores and
    their sum), so the token join is one-to-one and a single aggregate
    gives all three figures. Articles without words keep a zero row.
    """
    arts = inputs.articles(spark, data_dir) if articles is None else articles
    text = F.concat_ws(" ", F.col("heading"), F.col("body"))
    words = arts.select("article_id", F.explode_outer(word_array(text)).alias("word"))
    per_word = scored_lexicon(_lexicon(spark, data_dir)).groupBy("word").agg(
        F.count("*").alias("_k"), F.sum("score").alias("_s")
    )
    return words.join(per_word, "word", "left").groupBy("article_id").agg(
        F.count("word").alias("words"),
        F.coalesce(F.sum("_k"), F.lit(0)).cast("long").alias("hits"),
        F.coalesce(F.sum("_s"), F.lit(0)).cast("long").alias("score"),
    )


def article_sentiment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Net scored sentiment of each article."""
    return article_scores(spark, data_dir)


def emotion_words(spark: SparkSession, data_dir: str, emotion: str = "joy",
                  work_id: int = 1) -> DataFrame:
    """Occurrences of one emotion class's words in one work."""
    words = class_lexicon(_lexicon(spark, data_dir), "emotion").where(
        F.col("sentiment") == emotion
    ).select("word").distinct()
    toks = inputs.tokens(spark, data_dir, work_id=work_id)
    return count_terms(toks.join(words, "word"), [])


def works_by_mean_sentiment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Works ordered by the mean of their block sentiment, with the median beside it."""
    per_work = polar_blocks(spark, data_dir).groupBy("work_id").agg(
        F.count("*").alias("blocks"),
        F.avg("sentiment").alias("mean_sentiment"),
        F.percentile(F.col("sentiment").cast("double"), F.lit(0.5)).alias("median_sentiment"),
    )
    return number_in_order(
        per_work,
        buckets=[(F.floor("mean_sentiment"), True)],
        order=[F.col("mean_sentiment").asc(), F.col("work_id").asc()],
        out="order",
    ).select("work_id", "blocks", "mean_sentiment", "median_sentiment", "order")


def lexicon_validation(spark: SparkSession, data_dir: str, output: str | None = None) -> DataFrame:
    """Clean lexicon table; invalid entries are written to a quarantine with a reason."""
    base = output or work_path(spark, f"lexicons/{uuid.uuid4().hex}")
    clean, quarantine = validate_lexicons(_lexicon(spark, data_dir))
    write_version(spark, base, {"clean": clean, "quarantine": quarantine})
    return read_version(spark, base, "clean")


def comparison_weights(spark: SparkSession, data_dir: str, k: int = 100) -> DataFrame:
    """Each polar word in the class where its rate most exceeds its mean rate; top ``k``."""
    hits = inputs.tokens(spark, data_dir).join(_polar(spark, data_dir), "word")
    per_word = materialize(hits.groupBy("word").agg(
        *[F.count_if(F.col("sentiment") == c).alias(c) for c in POLAR_CLASSES]
    ))
    totals = {c: per_word.agg(F.sum(c)).scalar() for c in POLAR_CLASSES}
    rates = {c: F.col(c) / totals[c] for c in POLAR_CLASSES}
    mean = sum(rates.values()) / F.lit(len(POLAR_CLASSES))
    excess = {c: rates[c] - mean for c in POLAR_CLASSES}
    chosen = F.when(excess["positive"] > excess["negative"], F.lit("positive")).otherwise(F.lit("negative"))
    scored = per_word.select(
        "word", chosen.alias("class"), F.greatest(*excess.values()).alias("excess")
    )
    return top_k_global(scored, [F.col("excess").desc(), F.col("word").asc()], k)


def lexicon_candidates(spark: SparkSession, data_dir: str, width: int = 5, floor: int = 20) -> DataFrame:
    """Words missing from the polar lexicon, with the company they keep.

    ``positive`` and ``negative`` count occurrences of polar words up to
    ``width`` words away in the same work, lines crossed; ``log_ratio`` is
    above 0 where positive ones prevail. Only the surroundings of polar words
    are taken apart, and words are counted before any join.
    """
    polar = class_lexicon(read_table(spark, data_dir, "lexicon_entries"), "polar").where(F.col("sentiment").isin(POLAR_CLASSES))
    flags = polar.groupBy("word").agg(*(F.max((F.col("sentiment") == c).cast("int")).alias(c) for c in POLAR_CLASSES))
    texts = inputs.lines(spark, data_dir).select("line_id", "work_id", "line_no", word_array("text").alias("words"))
    near = add_line_context(texts, width).select(F.size("words_before").alias("skip"), F.size("words").alias("size"), F.concat("words_before", "words", "words_after").alias("all"))
    start = lambda i: F.greatest(i - width, F.lit(1))
    around = lambda i: F.struct(F.get("all", i - 1).alias("word"), F.concat(F.slice("all", start(i), i - start(i)), F.slice("all", i + 1, width)).alias("around"))
    places = F.sequence(F.col("skip") + 1, F.col("skip") + F.col("size"))
    company = near.select(F.inline(F.transform(places, around))).join(flags, "word").select(F.explode("around").alias("word"), *POLAR_CLASSES)
    met = company.groupBy("word").agg(*(F.sum(c).alias(c) for c in POLAR_CLASSES))
    known = class_lexicon(read_table(spark, data_dir, "lexicon_entries"), "polar").select("word").union(inputs.stop_words(spark, data_dir))
    common = inputs.without_stop_words(count_terms(inputs.tokens(spark, data_dir), []).where(F.col("n") >= floor), known)
    found = materialize(common.join(met, "word", "left").fillna(0, POLAR_CLASSES))
    share = lambda c: (F.col(c) + 1) / (found.agg(F.sum(c)).scalar() + 1)
    return found.select("word", "n", "positive", "negative", F.log2(share("positive") / share("negative")).alias("log_ratio"))


# Reference SQL (DuckDB) stating what the jobs above return.
_LEXICONS = inputs.CURRENT_LINES_SQL + r""",
polar AS (SELECT DISTINCT lower(trim(word)) AS word, sentiment FROM lexicon_entries
          WHERE lexicon = 'polar' AND sentiment IN ('positive', 'negative')),
scored AS (SELECT DISTINCT lower(trim(word)) AS word, score FROM lexicon_entries
           WHERE lexicon = 'scored' AND score IS NOT NULL),
emotion AS (SELECT DISTINCT lower(trim(word)) AS word, sentiment FROM lexicon_entries
            WHERE lexicon = 'emotion' AND sentiment IS NOT NULL),
polar_blocks AS (
    SELECT work_id, CAST(floor(line_no / 80) AS BIGINT) AS block,
        count(*) FILTER (WHERE sentiment = 'positive') AS positive,
        count(*) FILTER (WHERE sentiment = 'negative') AS negative
    FROM tokens JOIN polar USING (word) GROUP BY ALL
)"""

WORK_SENTIMENT_TRAJECTORY_SQL = "WITH" + _LEXICONS + r"""
SELECT work_id, block, positive, negative, positive - negative AS sentiment FROM polar_blocks"""

SCORED_TRAJECTORY_SQL = "WITH" + _LEXICONS + r"""
SELECT work_id, CAST(floor(line_no / 80) AS BIGINT) AS block, count(*) AS hits, CAST(sum(score) AS BIGINT) AS sentiment
FROM tokens JOIN scored USING (word) GROUP BY ALL"""

COMPARE_LEXICONS_SQL = "WITH" + _LEXICONS + r""",
methods AS (
    SELECT 'scored' AS method, word, CAST(score AS BIGINT) AS value FROM scored
    UNION ALL SELECT 'polar', word, CASE WHEN sentiment = 'positive' THEN 1 ELSE -1 END FROM polar
    UNION ALL SELECT 'emotion', word, CASE WHEN sentiment = 'positive' THEN 1 ELSE -1 END FROM emotion
        WHERE sentiment IN ('positive', 'negative')
)
SELECT method, CAST(floor(line_no / 80) AS BIGINT) AS block, CAST(sum(value) AS BIGINT) AS sentiment
FROM tokens JOIN methods USING (word) WHERE work_id = 1 GROUP BY ALL"""

LEXICON_BALANCE_SQL = r"""
SELECT lexicon, sentiment, count(DISTINCT lower(trim(word))) AS words FROM lexicon_entries
WHERE lexicon IN ('polar', 'emotion') AND sentiment IS NOT NULL GROUP BY ALL"""

SENTIMENT_WORDS_SQL = "WITH" + _LEXICONS + r"""
SELECT sentiment, word, count(*) AS n FROM tokens JOIN polar USING (word) GROUP BY sentiment, word
QUALIFY rank() OVER (PARTITION BY sentiment ORDER BY count(*) DESC) <= 10"""

MOST_NEGATIVE_CHAPTER_SQL = "WITH" + _LEXICONS + r""",
neg AS (SELECT DISTINCT word FROM polar WHERE sentiment = 'negative'),
per_chapter AS (
    SELECT work_id, CAST(chapter AS BIGINT) AS chapter,
        count(*) FILTER (WHERE word IN (SELECT word FROM neg)) AS negative, count(*) AS words
    FROM tokens WHERE chapter > 0 GROUP BY ALL
)
SELECT work_id, chapter, negative, words, negative / words AS ratio FROM per_chapter WHERE negative > 0
QUALIFY rank() OVER (PARTITION BY work_id ORDER BY negative / words DESC) = 1"""

NEGATED_SENTIMENT_SQL = "WITH" + _LEXICONS + r""",
negators AS (SELECT DISTINCT lower(trim(word)) AS word FROM stop_words WHERE lexicon = 'negators'),
bigrams AS (SELECT UNNEST(list_transform(range(1, len(w)), lambda i: [w[i], w[i + 1]])) AS b FROM numbered),
counts AS (
    SELECT b[1] AS negator, b[2] AS word, s.score, count(*) AS n
    FROM bigrams JOIN scored s ON s.word = b[2]
    WHERE b[1] IN (SELECT word FROM negators) GROUP BY ALL
)
SELECT negator, word, score, n, n * score AS contribution FROM counts
QUALIFY rank() OVER (PARTITION BY negator ORDER BY abs(n * score) DESC) <= 12"""

SIGNED_CONTRIBUTION_SQL = r"""
WITH polar AS (SELECT DISTINCT lower(trim(word)) AS word, sentiment FROM lexicon_entries
               WHERE lexicon = 'polar' AND sentiment IN ('positive', 'negative')),
sums AS (SELECT term, sentiment, CAST(sum(count) AS BIGINT) AS n FROM press_counts
         JOIN polar ON polar.word = press_counts.term GROUP BY ALL)
SELECT term, sentiment, n, CASE WHEN sentiment = 'positive' THEN n ELSE -n END AS signed FROM sums WHERE n >= 200"""

SENTIMENT_CLASS_TABLE_SQL = "WITH" + _LEXICONS + r"""
SELECT work_id,
    count(*) FILTER (WHERE sentiment = 'anger') AS anger,
    count(*) FILTER (WHERE sentiment = 'anticipation') AS anticipation,
    count(*) FILTER (WHERE sentiment = 'disgust') AS disgust,
    count(*) FILTER (WHERE sentiment = 'fear') AS fear,
    count(*) FILTER (WHERE sentiment = 'joy') AS joy,
    count(*) FILTER (WHERE sentiment = 'negative') AS negative,
    count(*) FILTER (WHERE sentiment = 'positive') AS positive,
    count(*) FILTER (WHERE sentiment = 'sadness') AS sadness,
    count(*) FILTER (WHERE sentiment = 'surprise') AS surprise,
    count(*) FILTER (WHERE sentiment = 'trust') AS trust
FROM tokens JOIN emotion USING (word)
WHERE sentiment IN ('anger', 'anticipation', 'disgust', 'fear', 'joy', 'negative', 'positive',
                    'sadness', 'surprise', 'trust')
GROUP BY work_id"""

ARTICLE_SENTIMENT_SQL = r"""
WITH firsts AS (SELECT * FROM articles QUALIFY row_number() OVER (PARTITION BY article_id ORDER BY received_at) = 1),
scored AS (SELECT DISTINCT lower(trim(word)) AS word, score FROM lexicon_entries
           WHERE lexicon = 'scored' AND score IS NOT NULL),
per_word AS (SELECT word, count(*) AS k, sum(score) AS s FROM scored GROUP BY word),
words AS (
    SELECT article_id, UNNEST(regexp_extract_all(lower(concat_ws(' ', heading, body)),
        '[\p{L}\p{M}\p{N}_]+(?:[''’][\p{L}\p{M}\p{N}_]+)*')) AS word
    FROM firsts
),
per_article AS (
    SELECT article_id, count(*) AS words, CAST(coalesce(sum(k), 0) AS BIGINT) AS hits,
        CAST(coalesce(sum(s), 0) AS BIGINT) AS score
    FROM words LEFT JOIN per_word USING (word) GROUP BY article_id
)
SELECT f.article_id, coalesce(words, 0) AS words, coalesce(hits, 0) AS hits, coalesce(score, 0) AS score
FROM firsts f LEFT JOIN per_article USING (article_id)"""

EMOTION_WORDS_SQL = "WITH" + _LEXICONS + r"""
SELECT word, count(*) AS n FROM tokens
WHERE work_id = 1 AND word IN (SELECT word FROM emotion WHERE sentiment = 'joy') GROUP BY word"""

WORKS_BY_MEAN_SENTIMENT_SQL = "WITH" + _LEXICONS + r""",
per_work AS (
    SELECT work_id, count(*) AS blocks, avg(positive - negative) AS mean_sentiment,
        quantile_cont(positive - negative, 0.5) AS median_sentiment
    FROM polar_blocks GROUP BY work_id
)
SELECT work_id, blocks, mean_sentiment, CAST(median_sentiment AS DOUBLE) AS median_sentiment,
    row_number() OVER (ORDER BY mean_sentiment, work_id) AS "order"
FROM per_work"""

COMPARISON_WEIGHTS_SQL = "WITH" + _LEXICONS + r""",
per_word AS (
    SELECT word, count(*) FILTER (WHERE sentiment = 'negative') AS neg,
        count(*) FILTER (WHERE sentiment = 'positive') AS pos
    FROM tokens JOIN polar USING (word) GROUP BY word
),
rates AS (
    SELECT word, neg / sum(neg) OVER () AS rn, pos / sum(pos) OVER () AS rp FROM per_word
),
excess AS (
    SELECT word, rn - (rn + rp) / 2 AS en, rp - (rn + rp) / 2 AS ep FROM rates
)
SELECT word, CASE WHEN ep > en THEN 'positive' ELSE 'negative' END AS class, greatest(en, ep) AS excess
FROM excess ORDER BY excess DESC, word LIMIT 100"""

LEXICON_VALIDATION_SQL = r"""
WITH t AS (SELECT lexicon, lower(trim(word)) AS word, sentiment, score FROM lexicon_entries),
valid AS (
    SELECT DISTINCT * FROM t WHERE word IS NOT NULL AND word <> '' AND (
        (lexicon = 'scored' AND score BETWEEN -5 AND 5 AND score <> 0 AND sentiment IS NULL)
        OR (lexicon = 'polar' AND sentiment IN ('positive', 'negative') AND score IS NULL)
        OR (lexicon = 'emotion' AND score IS NULL AND sentiment IN ('anger', 'anticipation', 'disgust',
            'fear', 'joy', 'negative', 'positive', 'sadness', 'surprise', 'trust')))
),
conflicts AS (SELECT word FROM valid WHERE lexicon = 'scored' GROUP BY word HAVING count(DISTINCT score) > 1)
SELECT lexicon, word, sentiment, score,
    (lexicon = 'scored' AND word IN (SELECT word FROM conflicts)) AS conflict
FROM valid"""


LEXICON_CANDIDATES_SQL = "WITH" + inputs.CURRENT_LINES_SQL + r""",
polar AS (SELECT DISTINCT lower(trim(word)) AS word, sentiment FROM lexicon_entries WHERE lexicon = 'polar'),
placed AS (SELECT work_id, word, row_number() OVER (PARTITION BY work_id ORDER BY linenumber, pos) AS place FROM tokens),
candidates AS (
    SELECT word, count(*) AS n FROM placed
    WHERE word NOT IN (SELECT word FROM polar WHERE word IS NOT NULL) AND word NOT IN (SELECT word FROM stops)
    GROUP BY word HAVING count(*) >= 20
),
polar_places AS (SELECT work_id, place + UNNEST([-5, -4, -3, -2, -1, 1, 2, 3, 4, 5]) AS place, sentiment FROM placed JOIN polar USING (word)),
met AS (
    SELECT word, count(*) FILTER (sentiment = 'positive') AS positive, count(*) FILTER (sentiment = 'negative') AS negative
    FROM placed JOIN polar_places USING (work_id, place) GROUP BY word
),
found AS (SELECT word, n, coalesce(positive, 0) AS positive, coalesce(negative, 0) AS negative FROM candidates LEFT JOIN met USING (word))
SELECT word, n, positive, negative,
    log2(((positive + 1) / (sum(positive) OVER () + 1)) / ((negative + 1) / (sum(negative) OVER () + 1))) AS log_ratio
FROM found"""
