"""Word frequency jobs: counts, tf, tf-idf, language comparisons and Zipf's law."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from textframe.functions.stats import pearson_test
from textframe.operators.frequency import (
    count_terms,
    term_frequency as add_tf,
    tf_idf as add_tf_idf,
    top_k_global,
    top_n_ties,
)
from textframe.operators.ordering import number_in_order
from textframe.operators.tokenize import tokenize_words
from textframe.plans import inputs
from textframe.sources.current import read_layers
from textframe.sources.tables import read_table
from textframe.sources.versions import read_version, write_version

TF_IDF_COLUMNS = ["word", "n", "tf", "idf", "tf_idf"]


def work_counts(spark: SparkSession, data_dir: str, by: str = "work_id") -> DataFrame:
    """``(by, word, n)`` over current lines, stop words kept; ``by`` is the work or a column of the catalog."""
    counts = count_terms(inputs.tokens(spark, data_dir), ["work_id"])
    if by == "work_id":
        return counts
    return counts.join(inputs.work_groups(spark, data_dir, by), "work_id").groupBy(by, "word").agg(F.sum("n").alias("n"))


def word_counts(spark: SparkSession, data_dir: str, floor: int | None = 600) -> DataFrame:
    """Occurrences of every non-stop word over all works, above ``floor``."""
    words = inputs.without_stop_words(
        inputs.tokens(spark, data_dir), inputs.stop_words(spark, data_dir)
    )
    counts = count_terms(words, [])
    return counts.where(F.col("n") > floor) if floor is not None else counts


def term_frequency(spark: SparkSession, data_dir: str, by: str = "work_id") -> DataFrame:
    """Each word's count, its work's total and their ratio; ``by`` as in ``work_counts``."""
    return add_tf(work_counts(spark, data_dir, by), [by]).select(by, "word", "n", "total", "tf")


def tf_idf(spark: SparkSession, data_dir: str, by: str = "work_id") -> DataFrame:
    """tf, idf and tf-idf of every word in every work; ``by`` as in ``work_counts``."""
    return add_tf_idf(work_counts(spark, data_dir, by), [by]).select(by, *TF_IDF_COLUMNS)


def work_distinctive_terms(spark: SparkSession, data_dir: str, k: int = 15, by: str = "work_id") -> DataFrame:
    """The ``k`` words of highest tf-idf per work, ties kept; ``by`` as in ``work_counts``."""
    return top_n_ties(tf_idf(spark, data_dir, by), [by], F.col("tf_idf").desc(), k)


def author_distinctive_terms(spark: SparkSession, data_dir: str, k: int = 15) -> DataFrame:
    """The ``k`` words that set each author's works apart from other authors', ties kept."""
    return work_distinctive_terms(spark, data_dir, k, "author")


def distinctive_terms_cleaned(spark: SparkSession, data_dir: str, k: int = 15,
                              lists: list[str] | None = None) -> DataFrame:
    """Top tf-idf words per work after the editorial stop list; underscores stripped last.

    Stripping happens after weighting, so two words may share a label.
    """
    lists = ["editorial"] if lists is None else lists
    words = inputs.without_stop_words(
        inputs.tokens(spark, data_dir), inputs.stop_words(spark, data_dir, lists)
    )
    weighted = add_tf_idf(count_terms(words, ["work_id"]), ["work_id"])
    return top_n_ties(weighted, ["work_id"], F.col("tf_idf").desc(), k).select(
        "work_id", "word", F.regexp_replace("word", "_", "").alias("label"), "n", "tf_idf"
    )


def language_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """``(language, word)`` for every word of a work with a catalog language."""
    langs = inputs.catalog_language(read_table(spark, data_dir, "works"))
    return inputs.tokens(spark, data_dir, keep=["work_id"]).join(langs, "work_id")


def language_word_shares(spark: SparkSession, data_dir: str) -> DataFrame:
    """Share of each word among all words of each catalog language."""
    counts = count_terms(language_tokens(spark, data_dir), ["language"])
    return add_tf(counts, ["language"], out="share").select(
        "language", "word", "n", "total", "share"
    )


BASELINE_LANGUAGE = "en"


def compare_frequencies(spark: SparkSession, data_dir: str, baseline: str = BASELINE_LANGUAGE, by: str = "language",
                        absent: bool = True) -> DataFrame:
    """Each word's share in every group of works beside its share in the ``baseline`` group.

    ``by`` is the catalog column that groups works. Words are reduced to
    their first run of ``[a-z']``; words without one become null and stay in
    the denominator. Absent shares stay null; ``absent`` false leaves out
    words that a group lacks, so the table doesn't grow with groups times
    words. One shuffle by word brings the groups together.
    """
    groups = inputs.work_groups(spark, data_dir, by)
    counts = inputs.without_stop_words(count_terms(inputs.tokens(spark, data_dir, keep=["work_id"]), ["work_id"]), inputs.stop_words(spark, data_dir))
    reduced = counts.join(groups, "work_id").groupBy(by, F.regexp_substr("word", F.lit("[a-z']+")).alias("word")).agg(F.sum("n").alias("n"))
    shares = add_tf(reduced, [by], out="proportion")
    is_baseline = F.col(by) == F.lit(baseline)
    words = shares.groupBy("word").agg(
        F.collect_list(F.when(~is_baseline, F.struct(by, "proportion"))).alias("_found"),
        F.max(F.when(is_baseline, F.col("proportion"))).alias("baseline"),
    )
    found = F.col("_found")
    if absent:
        others = groups.where(~is_baseline).agg(F.collect_set(by)).scalar()
        missing = F.transform(F.array_except("_others", F.transform("_found", lambda f: f[by])),
                              lambda g: F.struct(g.alias(by), F.lit(None).cast("double").alias("proportion")))
        words = words.withColumn("_others", others)
        found = F.when(F.col("baseline").isNull(), found).otherwise(F.concat(found, missing))
    return words.select("word", "baseline", F.inline(found)).select(
        by, "word", "proportion", "baseline", F.abs(F.col("proportion") - F.col("baseline")).alias("difference"))


def compare_authors(spark: SparkSession, data_dir: str, baseline: str | None = None) -> DataFrame:
    """Share of each word an author uses beside its share in the ``baseline`` author's works.

    The default baseline is the author of most works, the first by name among equals.
    """
    if baseline is None:
        works = inputs.work_groups(spark, data_dir, "author").groupBy("author").count()
        most = works.orderBy(F.desc("count"), "author").first()
        baseline = most.author if most else ""
    return compare_frequencies(spark, data_dir, baseline, "author", absent=False)


def frequency_correlation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pearson correlation of each language's word shares with the baseline's, with tests.

    Words count where both shares exist; a language that has none has
    ``n`` 0 and null statistics.
    """
    sums = compare_frequencies(spark, data_dir).groupBy("language").agg(
        F.count_if(F.col("proportion").isNotNull() & F.col("baseline").isNotNull()).alias("n"),
        F.regr_sxx("baseline", "proportion").alias("sxx"),
        F.regr_syy("baseline", "proportion").alias("syy"),
        F.regr_sxy("baseline", "proportion").alias("sxy"),
    )
    stats = pearson_test(F.col("n"), F.col("sxx"), F.col("syy"), F.col("sxy"))
    return sums.select(
        "language", "n", *[stats[k].alias(k) for k in ["r", "t", "df", "p_value", "conf_low", "conf_high"]]
    )


def zipf_rank(spark: SparkSession, data_dir: str) -> DataFrame:
    """Frequency rank of every word within its work (by n descending, then word)."""
    with_tf = add_tf(work_counts(spark, data_dir), ["work_id"], out="term_frequency")
    return number_in_order(
        with_tf,
        buckets=[(F.col("n"), False), (F.substring("word", 1, 1), True)],
        order=[F.col("n").desc(), F.col("word").asc()],
        by=["work_id"],
        out="rank",
    ).select("work_id", "word", "n", "total", "term_frequency", "rank")


def zipf_fit(spark: SparkSession, data_dir: str, low: int = 10, high: int = 500) -> DataFrame:
    """Least-squares fit of log10(term frequency) on log10(rank) over ranks strictly inside (low, high)."""
    mid = zipf_rank(spark, data_dir).where((F.col("rank") > low) & (F.col("rank") < high))
    y, x = F.log10("term_frequency"), F.log10("rank")
    fit = mid.agg(
        F.count("*").alias("n"),
        F.countDistinct("rank").alias("_ranks"),
        F.regr_slope(y, x).alias("slope"),
        F.regr_intercept(y, x).alias("intercept"),
        F.regr_r2(y, x).alias("r_squared"),
    )
    ok = F.col("_ranks") >= 2
    return fit.select(
        "n",
        F.when(ok, F.col("slope")).alias("slope"),
        F.when(ok, F.col("intercept")).alias("intercept"),
        F.when(ok, F.col("r_squared")).alias("r_squared"),
    )


def approx_distinct_words(spark: SparkSession, data_dir: str, rsd: float = 0.01) -> DataFrame:
    """Exact word count and HyperLogLog++ distinct-word estimate per work."""
    return inputs.tokens(spark, data_dir, keep=["work_id"]).groupBy("work_id").agg(
        F.count("*").alias("words"),
        F.approx_count_distinct("word", rsd).cast("double").alias("distinct_words"),
    )


#: Words that a sketch follows: a count is off by at most 3.5 / 2^17 of all words.
TRACKED_WORDS = 80_000
#: Share of replaced lines up to which the sketches stand for the current lines.
REPLACED_SHARE = 0.005


def _layer_sketch(spark: SparkSession, layer: str) -> DataFrame:
    """The frequent-items sketch of the words in one layer of the current lines, made when first asked for."""
    base = f"{layer}/word_sketch"
    if read_version(spark, base, "sketch") is None:
        words = tokenize_words(read_layers(spark, [layer]).select("text"), keep=[])
        write_version(spark, base, {"sketch": words.agg(F.expr(f"approx_top_k_accumulate(word, {TRACKED_WORDS})").alias("sketch"))})
    return read_version(spark, base, "sketch")


def approx_top_words(spark: SparkSession, data_dir: str, k: int = 50) -> DataFrame:
    """The ``k`` commonest words of all works, from stored sketches.

    Each layer of the current lines keeps a sketch of its words, so after a
    new delivery only the new lines' text is read. Replaced versions of lines
    stay in older sketches; once they are more than ``REPLACED_SHARE`` of all
    lines, words are counted from the current lines instead.
    """
    layers = inputs.line_layers(spark, data_dir)
    replaced = sum(spark.read.parquet(f"{layer}/replaced").count() for layer in (layers or [])[1:])
    if layers is None or replaced and replaced > REPLACED_SHARE * read_layers(spark, layers).count():
        counts = count_terms(inputs.tokens(spark, data_dir), [])
    else:
        sketches = reduce(DataFrame.unionByName, (_layer_sketch(spark, layer) for layer in layers))
        top = F.expr(f"approx_top_k_estimate(approx_top_k_combine(sketch, {TRACKED_WORDS}), {TRACKED_WORDS})")
        counts = sketches.agg(top.alias("top")).select(F.inline("top")).toDF("word", "n")
    return top_k_global(counts, [F.col("n").desc(), F.col("word").asc()], k)


def approx_tf_quantiles(spark: SparkSession, data_dir: str, accuracy: int = 10000) -> DataFrame:
    """Approximate median and 90th percentile of each work's term frequencies."""
    tf = add_tf(work_counts(spark, data_dir), ["work_id"])
    q = tf.groupBy("work_id").agg(
        F.count("*").alias("words"),
        F.percentile_approx("tf", [0.5, 0.9], accuracy).alias("_q"),
    )
    return q.select("work_id", "words", F.col("_q")[0].alias("p50"), F.col("_q")[1].alias("p90"))


def frequency_histogram(spark: SparkSession, data_dir: str, cap: float = 0.0009,
                        bins: int = 30) -> DataFrame:
    """Histogram of term frequencies below ``cap`` per work in equal-width bins."""
    tf = add_tf(work_counts(spark, data_dir), ["work_id"]).where(F.col("tf") < cap)
    width = cap / bins
    binned = tf.select("work_id", (F.floor(F.col("tf") / F.lit(width)) + 1).cast("int").alias("bin"))
    return binned.groupBy("work_id", "bin").agg(F.count("*").alias("count")).select(
        "work_id",
        "bin",
        ((F.col("bin") - 1) * F.lit(cap) / F.lit(bins)).alias("lower"),
        (F.col("bin") * F.lit(cap) / F.lit(bins)).alias("upper"),
        "count",
    )


def cloud_weights(spark: SparkSession, data_dir: str, k: int = 100) -> DataFrame:
    """The ``k`` commonest non-stop words, weighted relative to the commonest."""
    counts = word_counts(spark, data_dir, floor=None)
    top = top_k_global(counts, [F.col("n").desc(), F.col("word").asc()], k)
    largest = counts.agg(F.max("n")).scalar()
    return top.select("word", "n", (F.col("n") / largest).alias("weight"))


# Reference SQL (DuckDB) stating what the jobs above return.
_COUNTS = inputs.CURRENT_LINES_SQL + r""",
counts AS (SELECT work_id, word, count(*) AS n FROM tokens GROUP BY ALL),
weighted AS (
    SELECT work_id, word, n, n / sum(n) OVER (PARTITION BY work_id) AS tf,
        ln((SELECT count(DISTINCT work_id) FROM counts) / count(*) OVER (PARTITION BY word)) AS idf
    FROM counts
)"""

WORD_COUNTS_SQL = "WITH" + _COUNTS + r"""
SELECT word, count(*) AS n FROM tokens WHERE word NOT IN (SELECT word FROM stops)
GROUP BY word HAVING count(*) > 600"""

TERM_FREQUENCY_SQL = "WITH" + _COUNTS + r"""
SELECT work_id, word, n, CAST(sum(n) OVER (PARTITION BY work_id) AS BIGINT) AS total,
    n / sum(n) OVER (PARTITION BY work_id) AS tf
FROM counts"""

TF_IDF_SQL = "WITH" + _COUNTS + r"""
SELECT work_id, word, n, tf, idf, tf * idf AS tf_idf FROM weighted"""

WORK_DISTINCTIVE_TERMS_SQL = "WITH" + _COUNTS + r"""
SELECT work_id, word, n, tf, idf, tf * idf AS tf_idf FROM weighted
QUALIFY rank() OVER (PARTITION BY work_id ORDER BY tf * idf DESC) <= 15"""

DISTINCTIVE_TERMS_CLEANED_SQL = "WITH" + inputs.CURRENT_LINES_SQL + r""",
editorial AS (SELECT DISTINCT lower(trim(word)) AS word FROM stop_words WHERE lexicon = 'editorial'),
counts AS (
    SELECT work_id, word, count(*) AS n FROM tokens
    WHERE word NOT IN (SELECT word FROM editorial) GROUP BY ALL
),
weighted AS (
    SELECT work_id, word, n, n / sum(n) OVER (PARTITION BY work_id)
        * ln((SELECT count(DISTINCT work_id) FROM counts) / count(*) OVER (PARTITION BY word)) AS tf_idf
    FROM counts
)
SELECT work_id, word, replace(word, '_', '') AS label, n, tf_idf FROM weighted
QUALIFY rank() OVER (PARTITION BY work_id ORDER BY tf_idf DESC) <= 15"""

LANGUAGE_WORD_SHARES_SQL = "WITH" + inputs.CURRENT_LINES_SQL + r""",
langs AS (SELECT work_id, lower(trim(language)) AS language FROM works
          WHERE language IS NOT NULL AND lower(trim(language)) <> ''),
counts AS (SELECT language, word, count(*) AS n FROM tokens JOIN langs USING (work_id) GROUP BY ALL)
SELECT language, word, n, CAST(sum(n) OVER (PARTITION BY language) AS BIGINT) AS total,
    n / sum(n) OVER (PARTITION BY language) AS share
FROM counts"""

AUTHOR_DISTINCTIVE_TERMS_SQL = "WITH" + inputs.CURRENT_LINES_SQL + r""",
counts AS (SELECT author, word, count(*) AS n FROM tokens JOIN works USING (work_id) WHERE author IS NOT NULL GROUP BY ALL),
weighted AS (
    SELECT author, word, n, n / sum(n) OVER (PARTITION BY author) AS tf,
        ln((SELECT count(DISTINCT author) FROM counts) / count(*) OVER (PARTITION BY word)) AS idf
    FROM counts
)
SELECT author, word, n, tf, idf, tf * idf AS tf_idf FROM weighted
QUALIFY rank() OVER (PARTITION BY author ORDER BY tf * idf DESC) <= 15"""

COMPARE_AUTHORS_SQL = "WITH" + inputs.CURRENT_LINES_SQL + r""",
counts AS (
    SELECT author, nullif(regexp_extract(word, '[a-z'']+'), '') AS word, count(*) AS n FROM tokens JOIN works USING (work_id)
    WHERE author IS NOT NULL AND word NOT IN (SELECT word FROM stops) GROUP BY ALL
),
shares AS (SELECT author, word, n / sum(n) OVER (PARTITION BY author) AS proportion FROM counts),
most AS (SELECT author FROM works WHERE author IS NOT NULL GROUP BY author ORDER BY count(*) DESC, author LIMIT 1)
SELECT s.author, s.word, s.proportion, b.proportion AS baseline, abs(s.proportion - b.proportion) AS difference
FROM shares s LEFT JOIN shares b ON b.author = (FROM most) AND b.word IS NOT DISTINCT FROM s.word
WHERE s.author <> (FROM most)"""

COMPARE_FREQUENCIES_SQL = "WITH" + inputs.CURRENT_LINES_SQL + r""",
langs AS (SELECT work_id, lower(trim(language)) AS language FROM works
          WHERE language IS NOT NULL AND lower(trim(language)) <> ''),
reduced AS (
    SELECT language, regexp_extract(word, '[a-z'']+') AS word
    FROM tokens JOIN langs USING (work_id) WHERE word NOT IN (SELECT word FROM stops)
),
counts AS (SELECT language, nullif(word, '') AS word, count(*) AS n FROM reduced GROUP BY ALL),
shares AS (SELECT language, word, n / sum(n) OVER (PARTITION BY language) AS proportion FROM counts),
others AS (SELECT DISTINCT language FROM langs WHERE language <> 'en'),
keys AS (
    SELECT o.language, s.word FROM others o JOIN shares s ON s.language = o.language OR s.language = 'en'
    GROUP BY ALL
)
SELECT k.language, k.word, s.proportion, b.proportion AS baseline, abs(s.proportion - b.proportion) AS difference
FROM keys k
LEFT JOIN shares s ON s.language = k.language AND s.word IS NOT DISTINCT FROM k.word
LEFT JOIN shares b ON b.language = 'en' AND b.word IS NOT DISTINCT FROM k.word"""

ZIPF_RANK_SQL = "WITH" + _COUNTS + r"""
SELECT work_id, word, n, CAST(sum(n) OVER (PARTITION BY work_id) AS BIGINT) AS total,
    n / sum(n) OVER (PARTITION BY work_id) AS term_frequency,
    row_number() OVER (PARTITION BY work_id ORDER BY n DESC, word) AS rank
FROM counts"""

ZIPF_FIT_SQL = "WITH" + _COUNTS + r""",
ranked AS (
    SELECT n / sum(n) OVER (PARTITION BY work_id) AS tf,
        row_number() OVER (PARTITION BY work_id ORDER BY n DESC, word) AS rank
    FROM counts
)
SELECT count(*) AS n, regr_slope(log10(tf), log10(rank)) AS slope,
    regr_intercept(log10(tf), log10(rank)) AS intercept, regr_r2(log10(tf), log10(rank)) AS r_squared
FROM ranked WHERE rank > 10 AND rank < 500"""

FREQUENCY_HISTOGRAM_SQL = "WITH" + _COUNTS + r""",
tf AS (SELECT work_id, n / sum(n) OVER (PARTITION BY work_id) AS tf FROM counts),
binned AS (SELECT work_id, CAST(floor(tf / (CAST(0.0009 AS DOUBLE) / 30)) + 1 AS INTEGER) AS bin FROM tf WHERE tf < 0.0009)
SELECT work_id, bin, (bin - 1) * CAST(0.0009 AS DOUBLE) / 30 AS lower, bin * CAST(0.0009 AS DOUBLE) / 30 AS upper, count(*) AS count
FROM binned GROUP BY ALL"""

CLOUD_WEIGHTS_SQL = "WITH" + _COUNTS + r""",
words AS (SELECT word, count(*) AS n FROM tokens WHERE word NOT IN (SELECT word FROM stops) GROUP BY word)
SELECT word, n, n / max(n) OVER () AS weight FROM words ORDER BY n DESC, word LIMIT 100"""

APPROX_DISTINCT_WORDS_SQL = "WITH" + _COUNTS + r"""
SELECT work_id, count(*) AS words, CAST(count(DISTINCT word) AS DOUBLE) AS distinct_words FROM tokens GROUP BY work_id"""

APPROX_TOP_WORDS_SQL = "WITH" + _COUNTS + r"""
SELECT word, count(*) AS n FROM tokens GROUP BY word ORDER BY n DESC, word LIMIT 50"""
