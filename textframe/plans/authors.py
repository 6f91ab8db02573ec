"""Authors compared by the words that set them apart."""

from __future__ import annotations

import sys
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from textframe.operators.frequency import tf_idf, top_k_global, top_n_ties
from textframe.plans import inputs
from textframe.session import materialize
from textframe.sources.tables import read_table

# The function below travels to the Python workers by value.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

#: Weights, and authors, in one block.
BLOCK_WEIGHTS, BLOCK_AUTHORS = 1_000_000, 2048
#: Words multiplied at once.
WORDS = 4096
#: Words shared by a smaller part of all pairs of two blocks are added up pair by pair, about this many at once.
RARE, PAIRS = 1 / 1000, 1 << 21
BLOCK = "block long, names array<string>, author array<int>, word array<long>, weight array<double>"


def _packed(table: pa.Table) -> pa.Table:
    """One block of authors in one row: their names, and their weights in order of the words, scaled to unit length."""
    table = table.combine_chunks()
    names, author = np.unique(table.column("author").to_numpy(), return_inverse=True)
    word, weight = table.column("word").to_numpy(), table.column("weight").to_numpy()
    weight = weight / np.sqrt(np.bincount(author, weight * weight))[author]
    order = np.argsort(word, kind="stable")
    columns = {"names": pa.array(names, pa.string()), "author": pa.array(author[order], pa.int32()), "word": pa.array(word[order]), "weight": pa.array(weight[order])}
    return pa.table({"block": table.column("block")[:1], **{name: pa.ListArray.from_arrays([0, len(values)], values) for name, values in columns.items()}})


def _similarities(sizes: tuple[int, int], authors: list[np.ndarray], words: list[np.ndarray], weights: list[np.ndarray]) -> np.ndarray:
    """The sums of products of weights for all pairs of two blocks' authors."""
    similar = np.zeros(sizes)
    distinct = [np.unique(w, return_index=True, return_counts=True) for w in words]
    _, *shared = np.intersect1d(distinct[0][0], distinct[1][0], assume_unique=True, return_indices=True)
    first, n = ([d[k][at] for d, at in zip(distinct, shared)] for k in (1, 2))
    made = n[0] * n[1]
    common = np.flatnonzero(made >= RARE * similar.size)
    for low in range(0, len(common), WORDS):
        parts = []
        for k in (0, 1):
            chosen = common[low : low + WORDS]
            column = np.repeat(np.arange(len(chosen)), n[k][chosen])
            at = np.arange(len(column)) + np.repeat(first[k][chosen] - np.cumsum(n[k][chosen]) + n[k][chosen], n[k][chosen])
            parts.append(np.zeros((sizes[k], len(chosen))))
            parts[k][authors[k][at], column] = weights[k][at]
        similar += parts[0] @ parts[1].T
    rare = np.flatnonzero(made < RARE * similar.size)
    ends = np.cumsum(made[rare])
    for chosen in np.split(rare, np.searchsorted(ends, np.arange(PAIRS, ends[-1], PAIRS))) if len(rare) else []:
        which = np.repeat(chosen, made[chosen])
        place = np.arange(len(which)) - np.repeat(np.cumsum(made[chosen]) - made[chosen], made[chosen])
        a, b = first[0][which] + place // n[1][which], first[1][which] + place % n[1][which]
        similar += np.bincount(authors[0][a] * sizes[1] + authors[1][b], weights[0][a] * weights[1][b], similar.size).reshape(sizes)
    return np.round(similar, 9)


def _closest(k: int):
    """For each author of two blocks, the ``k`` most similar authors of the other block (or of the same one), ties kept."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in range(batch.num_rows):
                blocks, *fields = ([batch.column(side + name)[row] for side in ("", "other_")] for name in ("block", "names", "author", "word", "weight"))
                names, authors, words, weights = ([x.values.to_numpy(zero_copy_only=False) for x in field] for field in fields)
                similar = _similarities((len(names[0]), len(names[1])), [a.astype(np.int64) for a in authors], words, weights)
                same = blocks[0] == blocks[1]
                if same:
                    np.fill_diagonal(similar, 0)
                for table, own, others in ((similar, *names), (similar.T, *names[::-1]))[: 1 if same else 2]:
                    least = np.partition(table, -k, axis=1)[:, -k] if len(others) > k else np.zeros(len(own))
                    x, y = np.nonzero((table > 0) & (table >= least[:, None]))
                    yield pa.record_batch([pa.array(own[x], pa.string()), pa.array(others[y], pa.string()), pa.array(table[x, y])], ["author", "other", "similarity"])
    return run


def similar_authors(spark: SparkSession, data_dir: str, k: int = 5) -> DataFrame:
    """For each author, the ``k`` others whose characteristic words are most alike, ties kept.

    Similarity is the cosine of tf-idf weights over all of an author's works.
    Authors are packed once into blocks of bounded size. Tasks read pairs of
    blocks where they are stored, and only each author's best partners leave
    a pair, so neither copies of the weights nor a table of all pairs exist.
    """
    works = read_table(spark, data_dir, "works").where("author is not null").select("work_id", "author").distinct()
    by_work = inputs.tokens(spark, data_dir, ["work_id"]).groupBy("work_id", "word").agg(F.count("*").alias("n"))
    counts = by_work.join(works, "work_id").groupBy("author", "word").agg(F.sum("n").alias("n"))
    weights = materialize(tf_idf(counts, ["author"]).where("tf_idf > 0").select("author", F.xxhash64("word").alias("word"), F.col("tf_idf").alias("weight")))
    size = weights.agg(F.count("*"), F.count_distinct("author")).first()
    blocks = max(1, -(-size[0] // BLOCK_WEIGHTS), -(-size[1] // BLOCK_AUTHORS))
    packed = materialize(weights.withColumn("block", F.pmod(F.xxhash64("author"), F.lit(blocks))).groupBy("block").applyInArrow(_packed, BLOCK))
    pairs = packed.crossJoin(packed.select(*(F.col(c).alias(f"other_{c}") for c in packed.columns))).where("block <= other_block")
    return top_n_ties(pairs.mapInArrow(_closest(k), "author string, other string, similarity double"), ["author"], F.col("similarity").desc(), k)


def _nearest(k: int, scale: list[float]):
    """The ``k`` nearest authors, ties kept, for each work of a group that holds works and authors."""
    def run(table: pa.Table) -> pa.Table:
        table = table.combine_chunks()
        shares = np.array(table.column("shares").to_pylist(), float).reshape(len(table), -1)
        names, works = table.column("author").to_pylist(), table.column("work_id").to_pylist()
        authors = [i for i, work in enumerate(works) if work is None]
        found = []
        for i, work in enumerate(works):
            if work is not None and authors:
                distance = np.round(np.abs(shares[authors] - shares[i]) @ np.array(scale), 9)
                limit = np.sort(distance)[: k][-1]
                found += [(work, names[authors[j]], distance[j]) for j in np.flatnonzero(distance <= limit)]
        ids, near, distances = zip(*found) if found else ([], [], [])
        return pa.table({"work_id": pa.array(ids, pa.int64()), "author": pa.array(near, pa.string()), "distance": pa.array(distances, pa.float64())})
    return run


def likely_authors(spark: SparkSession, data_dir: str, k: int = 3, markers: int = 150) -> DataFrame:
    """For each work without a named author, the ``k`` authors whose use of common words is closest, ties kept.

    ``distance`` is Burrows's Delta (2002): the mean difference of the shares of
    the ``markers`` commonest words, each in units of its spread over the
    authors. Works meet authors in blocks of bounded size.
    """
    works = read_table(spark, data_dir, "works").select("work_id", "author").distinct()
    by_work = inputs.tokens(spark, data_dir, ["work_id"]).groupBy("work_id", "word").agg(F.count("*").alias("n"))
    text = [F.when(F.col("author").isNull(), F.col("work_id")).alias("work_id"), "author"]
    counts = materialize(by_work.join(works, "work_id").groupBy(*text, "word").agg(F.sum("n").alias("n")))
    common = top_k_global(counts.where("author is not null").groupBy("word").agg(F.sum("n").alias("n")), [F.desc("n"), F.asc("word")], markers)
    words = [r.word for r in common.collect()]
    if not words:
        return spark.createDataFrame([], "work_id long, author string, distance double")

    marked = F.collect_list(F.when(F.col("word").isin(words), F.struct("word", "n")))
    held = counts.groupBy("work_id", "author").agg(F.map_from_entries(marked).alias("held"), F.sum("n").alias("total"))
    share = lambda w: F.coalesce(F.col("held")[w], F.lit(0)) / F.col("total")
    texts = materialize(held.select("work_id", "author", F.transform(F.array(*map(F.lit, words)), share).alias("shares")))
    each = texts.where("author is not null").select(F.posexplode("shares").alias("marker", "share")).groupBy("marker")
    spread = {r.marker: r.spread for r in each.agg(F.stddev_pop("share").alias("spread"), F.min("share").alias("least"), F.max("share").alias("most")).where("least < most").collect()}
    if not spread:
        return spark.createDataFrame([], "work_id long, author string, distance double")
    scale = [1 / spread[m] / len(spread) if m in spread else 0.0 for m in range(len(words))]

    sizes = texts.agg(F.count("author"), F.count("work_id")).first()
    blocks, parts = (-(-size // BLOCK_AUTHORS) or 1 for size in sizes)
    own = lambda column, n: F.array(F.pmod(F.xxhash64(column), F.lit(n)))
    every = lambda n: F.sequence(F.lit(0), F.lit(n - 1)).cast("array<bigint>")
    is_author = F.col("author").isNotNull()
    sent = texts.withColumn("block", F.explode(F.when(is_author, own("author", blocks)).otherwise(every(blocks)))).withColumn(
        "part", F.explode(F.when(is_author, every(parts)).otherwise(own("work_id", parts))))
    near = sent.groupBy("block", "part").applyInArrow(_nearest(k, scale), "work_id long, author string, distance double")
    return top_n_ties(near, ["work_id"], F.col("distance").asc(), k)


# Reference SQL (DuckDB) stating what the job above returns.
SIMILAR_AUTHORS_SQL = "WITH" + inputs.CURRENT_LINES_SQL + r""",
counts AS (
    SELECT author, word, count(*) AS n FROM tokens JOIN (SELECT DISTINCT work_id, author FROM works) USING (work_id)
    WHERE author IS NOT NULL GROUP BY ALL
),
weighted AS (
    SELECT author, word, n / sum(n) OVER (PARTITION BY author)
        * ln((SELECT count(DISTINCT author) FROM counts) / count(*) OVER (PARTITION BY word)) AS w
    FROM counts
),
norms AS (SELECT author, sqrt(sum(w * w)) AS norm FROM weighted GROUP BY author),
products AS (
    SELECT a.author, b.author AS other, sum(a.w * b.w) AS product
    FROM weighted a JOIN weighted b ON a.word = b.word AND a.author <> b.author WHERE a.w > 0 GROUP BY ALL
),
similar_pairs AS (
    SELECT p.author, p.other, round(product / (x.norm * y.norm), 9) AS similarity
    FROM products p JOIN norms x ON x.author = p.author JOIN norms y ON y.author = p.other
)
SELECT * FROM similar_pairs WHERE similarity > 0
QUALIFY rank() OVER (PARTITION BY author ORDER BY similarity DESC) <= 5"""


LIKELY_AUTHORS_SQL = "WITH" + inputs.CURRENT_LINES_SQL + r""",
texts AS (
    SELECT CASE WHEN author IS NULL THEN work_id END AS work_id, author, word, count(*) AS n
    FROM tokens JOIN (SELECT DISTINCT work_id, author FROM works) USING (work_id) GROUP BY ALL
),
totals AS (SELECT work_id, author, sum(n) AS total FROM texts GROUP BY ALL),
common AS (SELECT word FROM texts WHERE author IS NOT NULL GROUP BY word ORDER BY sum(n) DESC, word LIMIT 150),
shares AS (
    SELECT t.work_id, t.author, c.word, coalesce(x.n, 0) / t.total AS share FROM totals t CROSS JOIN common c
    LEFT JOIN texts x ON x.work_id IS NOT DISTINCT FROM t.work_id AND x.author IS NOT DISTINCT FROM t.author AND x.word = c.word
),
markers AS (SELECT word, stddev_pop(share) AS spread FROM shares WHERE author IS NOT NULL GROUP BY word HAVING min(share) < max(share)),
distances AS (
    SELECT w.work_id, a.author, round(avg(abs(w.share - a.share) / spread), 9) AS distance
    FROM shares w JOIN shares a USING (word) JOIN markers USING (word) WHERE w.author IS NULL AND a.author IS NOT NULL GROUP BY ALL
)
SELECT * FROM distances QUALIFY rank() OVER (PARTITION BY work_id ORDER BY distance) <= 3"""
