"""Jobs over the clean article table (each article once, its earliest delivery)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from textframe.functions.text import word_array
from textframe.operators.frequency import count_terms, tf_idf, top_n_ties
from textframe.operators.tokenize import tokenize_words
from textframe.plans import inputs
from textframe.session import materialize


def article_distinctive_terms(spark: SparkSession, data_dir: str, k: int = 5) -> DataFrame:
    """The ``k`` body words of highest tf-idf per article, stop words removed, ties kept."""
    bodies = inputs.articles(spark, data_dir).select("article_id", "body")
    words = inputs.without_stop_words(
        tokenize_words(bodies, text="body", keep=["article_id"]), inputs.stop_words(spark, data_dir)
    )
    weighted = tf_idf(count_terms(words, ["article_id"]), ["article_id"])
    return top_n_ties(weighted, ["article_id"], F.col("tf_idf").desc(), k).select(
        "article_id", "word", "n", "tf_idf"
    )


def articles_by_place(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per place name: articles naming it, their total words and the earliest publication."""
    arts = inputs.articles(spark, data_dir).select(
        "article_id",
        "published_at",
        F.array_distinct(F.transform("places", lambda p: F.trim(p))).alias("_places"),
        F.size(word_array(F.concat_ws(" ", "heading", "body"))).cast("long").alias("_words"),
    )
    per_place = arts.select(F.explode("_places").alias("place"), "article_id", "published_at", "_words")
    return per_place.where(F.col("place").isNotNull()).groupBy("place").agg(
        F.count("*").alias("articles"),
        F.sum("_words").alias("words"),
        F.min("published_at").alias("first_published"),
    )


def rising_words(spark: SparkSession, data_dir: str, k: int = 10, least_share: float = 0.001) -> DataFrame:
    """The ``k`` words of each month whose share of the feed grew most since the month before, ties kept.

    Months are UTC. Shares are smoothed by one occurrence of every word; only
    words with more than ``least_share`` of their month's words compete.
    """
    day = F.date_add(F.lit("1970-01-01").cast("date"), F.floor(F.unix_micros("published_at") / F.lit(86_400_000_000)).cast("int"))
    texts = inputs.articles(spark, data_dir).where("published_at is not null").select(F.trunc(day, "month").alias("month"), F.concat_ws(" ", "heading", "body").alias("text"))
    counts = materialize(
        inputs.without_stop_words(tokenize_words(texts, keep=["month"]), inputs.stop_words(spark, data_dir))
        .groupBy("month", "word").agg(F.count("*").alias("n"))
    )
    totals = counts.groupBy("month").agg(F.sum("n").alias("total"))
    after = F.add_months("month", 1).alias("month")
    vocabulary = counts.agg(F.count_distinct("word")).scalar()
    frequent = counts.join(totals, "month").where(F.col("n") / F.col("total") > least_share)
    both = frequent.join(totals.select(after, F.col("total").alias("total_before")), "month").join(
        counts.select(after, "word", F.col("n").alias("previous")), ["month", "word"], "left").fillna(0, ["previous"])
    ratio = ((F.col("n") + 1) / (F.col("total") + vocabulary)) / ((F.col("previous") + 1) / (F.col("total_before") + vocabulary))
    rising = both.select("month", "word", "n", "previous", F.round(F.log2(ratio), 9).alias("log_ratio")).where("log_ratio > 0")
    return top_n_ties(rising, ["month"], F.col("log_ratio").desc(), k)


def article_tag_suggestions(spark: SparkSession, data_dir: str) -> DataFrame:
    """The likeliest topic tag of every article that came without one, ties kept.

    Naive Bayes over the words of heading and body, smoothed by one occurrence
    and learned from all tagged articles. Each article's sums start from what
    a tag gives for unseen words; only words seen with a tag are joined.
    """
    tags = F.array_distinct(F.filter("topics", lambda t: t.isNotNull()))
    articles = inputs.articles(spark, data_dir).select("article_id", F.coalesce(tags, F.array().cast("array<string>")).alias("tags"), F.concat_ws(" ", "heading", "body").alias("text"))
    words = inputs.without_stop_words(tokenize_words(articles, keep=["article_id", "tags"]), inputs.stop_words(spark, data_dir))
    counts = materialize(words.groupBy("article_id", "tags", "word").agg(F.count("*").alias("n")))
    tagged = F.size("tags") > 0
    by_tag = materialize(counts.where(tagged).select(F.explode("tags").alias("topic"), "word", "n").groupBy("topic", "word").agg(F.sum("n").alias("seen")))

    vocabulary = by_tag.select("word").distinct()
    size = vocabulary.agg(F.count("*")).scalar()
    held = articles.select(F.explode("tags").alias("topic")).groupBy("topic").agg(F.count("*").alias("articles"))
    topics = held.join(by_tag.groupBy("topic").agg(F.sum("seen").alias("words")), "topic", "left").fillna(0, ["words"])
    priors = topics.select("topic", F.ln(F.col("articles") / held.agg(F.sum("articles")).scalar()).alias("prior"), F.ln(F.greatest(F.col("words") + size, F.lit(1))).alias("unseen"))

    open_counts = counts.where(~tagged).select("article_id", "word", "n")
    lengths = open_counts.join(vocabulary, "word", "left_semi").groupBy("article_id").agg(F.sum("n").alias("length"))
    untagged = articles.where(~tagged).select("article_id").join(lengths, "article_id", "left").fillna(0, ["length"])
    each = untagged.withColumn("_topics", priors.agg(F.collect_list(F.struct("topic", "prior", "unseen"))).scalar()).select("article_id", "length", F.inline("_topics"))
    start = each.select("article_id", "topic", (F.col("prior") - F.col("length") * F.col("unseen")).alias("weight"))
    seen = open_counts.join(by_tag, "word").groupBy("article_id", "topic").agg(F.sum(F.col("n") * F.ln(F.col("seen") + 1)).alias("weight"))
    weights = start.unionByName(seen).groupBy("article_id", "topic").agg(F.sum("weight").alias("weight"))

    listed = weights.groupBy("article_id").agg(F.collect_list(F.struct("weight", "topic")).alias("all")).withColumn("most", F.array_max("all")["weight"])
    relative = listed.withColumn("all", F.transform("all", lambda t: F.struct(F.exp(t["weight"] - F.col("most")).alias("weight"), t["topic"].alias("topic"))))
    total = F.aggregate("all", F.lit(0.0), lambda total, t: total + t["weight"])
    shares = relative.withColumn("total", total).select("article_id", F.transform("all", lambda t: F.struct(F.round(t["weight"] / F.col("total"), 9).alias("probability"), t["topic"].alias("topic"))).alias("all"))
    best = F.filter("all", lambda t: t["probability"] == F.array_max("all")["probability"])
    return shares.select("article_id", F.inline(best)).select("article_id", "topic", "probability")


# Reference SQL (DuckDB) stating what the jobs above return.
_ARTICLES = r"""
firsts AS (SELECT * FROM articles QUALIFY row_number() OVER (PARTITION BY article_id ORDER BY received_at) = 1),
stops AS (SELECT DISTINCT lower(trim(word)) AS word FROM stop_words)"""

ARTICLE_DISTINCTIVE_TERMS_SQL = "WITH" + _ARTICLES + r""",
words AS (
    SELECT article_id, UNNEST(regexp_extract_all(lower(body), '[\p{L}\p{M}\p{N}_]+(?:[''’][\p{L}\p{M}\p{N}_]+)*')) AS word
    FROM firsts
),
counts AS (SELECT article_id, word, count(*) AS n FROM words WHERE word NOT IN (SELECT word FROM stops) GROUP BY ALL),
weighted AS (
    SELECT article_id, word, n, n / sum(n) OVER (PARTITION BY article_id)
        * ln((SELECT count(DISTINCT article_id) FROM counts) / count(*) OVER (PARTITION BY word)) AS tf_idf
    FROM counts
)
SELECT article_id, word, n, tf_idf FROM weighted
QUALIFY rank() OVER (PARTITION BY article_id ORDER BY tf_idf DESC) <= 5"""

ARTICLES_BY_PLACE_SQL = "WITH" + _ARTICLES + r""",
sized AS (
    SELECT article_id, published_at, list_distinct(list_transform(places, lambda p: trim(p))) AS ps,
        len(regexp_extract_all(lower(concat_ws(' ', heading, body)), '[\p{L}\p{M}\p{N}_]+(?:[''’][\p{L}\p{M}\p{N}_]+)*')) AS words
    FROM firsts
),
per_place AS (SELECT UNNEST(ps) AS place, article_id, published_at, words FROM sized)
SELECT place, count(*) AS articles, CAST(sum(words) AS BIGINT) AS words, min(published_at) AS first_published
FROM per_place WHERE place IS NOT NULL GROUP BY place"""

RISING_WORDS_SQL = "WITH" + _ARTICLES + r""",
words AS (
    SELECT CAST(date_trunc('month', published_at) AS DATE) AS month,
        UNNEST(regexp_extract_all(lower(concat_ws(' ', heading, body)), '[\p{L}\p{M}\p{N}_]+(?:[''’][\p{L}\p{M}\p{N}_]+)*')) AS word
    FROM firsts WHERE published_at IS NOT NULL
),
counts AS (SELECT month, word, count(*) AS n FROM words WHERE word NOT IN (SELECT word FROM stops WHERE word IS NOT NULL) GROUP BY ALL),
totals AS (SELECT month, sum(n) AS total FROM counts GROUP BY month),
vocabulary AS (SELECT count(DISTINCT word) AS v FROM counts),
ratios AS (
    SELECT c.month, c.word, c.n, coalesce(p.n, 0) AS previous,
        round(log2(((c.n + 1) / (t.total + v)) / ((coalesce(p.n, 0) + 1) / (b.total + v))), 9) AS log_ratio
    FROM counts c JOIN totals t ON t.month = c.month JOIN totals b ON b.month = c.month - INTERVAL 1 MONTH CROSS JOIN vocabulary
    LEFT JOIN counts p ON p.month = c.month - INTERVAL 1 MONTH AND p.word = c.word
    WHERE c.n / t.total > 0.001
)
SELECT * FROM ratios WHERE log_ratio > 0 QUALIFY rank() OVER (PARTITION BY month ORDER BY log_ratio DESC) <= 10"""


ARTICLE_TAG_SUGGESTIONS_SQL = r"""
WITH once AS (SELECT * FROM articles QUALIFY row_number() OVER (PARTITION BY article_id ORDER BY received_at) = 1),
arts AS (
    SELECT article_id, list_distinct(coalesce(list_filter(topics, lambda t: t IS NOT NULL), [])) AS tags,
        regexp_extract_all(lower(concat_ws(' ', heading, body)), '[\p{L}\p{M}\p{N}_]+(?:[''’][\p{L}\p{M}\p{N}_]+)*') AS w
    FROM once
),
words AS (
    SELECT * FROM (SELECT article_id, tags, UNNEST(w) AS word FROM arts)
    WHERE word NOT IN (SELECT lower(trim(word)) FROM stop_words WHERE word IS NOT NULL)
),
seen AS (SELECT topic, word, count(*) AS c FROM (SELECT UNNEST(tags) AS topic, word FROM words) GROUP BY ALL),
held AS (SELECT topic, count(*) AS a FROM (SELECT UNNEST(tags) AS topic FROM arts) GROUP BY ALL),
topics AS (
    SELECT topic, ln(a / (SELECT sum(a) FROM held)) AS prior,
        coalesce((SELECT sum(c) FROM seen WHERE seen.topic = held.topic), 0) + (SELECT count(DISTINCT word) FROM seen) AS below
    FROM held
),
known AS (SELECT article_id, word FROM words WHERE len(tags) = 0 AND word IN (SELECT word FROM seen)),
weights AS (
    SELECT a.article_id, t.topic, any_value(t.prior) + coalesce(sum(ln((coalesce(s.c, 0) + 1) / t.below)) FILTER (k.word IS NOT NULL), 0) AS weight
    FROM arts a CROSS JOIN topics t LEFT JOIN known k USING (article_id) LEFT JOIN seen s ON s.topic = t.topic AND s.word = k.word
    WHERE len(a.tags) = 0 GROUP BY ALL
),
relative AS (SELECT *, exp(weight - max(weight) OVER (PARTITION BY article_id)) AS r FROM weights),
shares AS (SELECT article_id, topic, round(r / sum(r) OVER (PARTITION BY article_id), 9) AS probability FROM relative)
SELECT * FROM shares QUALIFY rank() OVER (PARTITION BY article_id ORDER BY probability DESC) = 1"""
