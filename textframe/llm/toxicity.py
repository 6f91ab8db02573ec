"""Toxicity scores: logistic regression on hashed word n-grams and skip-grams.

Fitted by FTRL-proximal (McMahan et al., "Ad Click Prediction", 2013): every
coordinate has its own learning rate, and L1 keeps most weights at zero, so
the model is a short list of weights that every task can hold.
"""

from __future__ import annotations

from array import array
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from textframe.llm.hashing import PUNCTUATION, U, hash_spans, mix, small_batches, text_bytes, word_spans

BITS = 20
STEMS = (4, 6, 8)
#: Bytes of text whose features are held at once.
BYTES = 1 << 20


def features(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Each text's distinct features as slots below ``2 ** BITS``, and their n + 1 offsets.

    A feature is a word, the first few bytes of a longer word (so that
    inflected forms count together), two neighbouring words, or two words
    with one between.
    """
    raw, offsets = text_bytes(texts)
    starts, ends, rows = word_spans(raw, offsets, PUNCTUATION)
    words, owner = hash_spans(raw, starts, ends), np.repeat(np.arange(len(rows) - 1, dtype=U) << U(BITS), np.diff(rows))

    def placed(hashes: np.ndarray, owner: np.ndarray) -> np.ndarray:
        return hashes >> U(64 - BITS) | owner

    found = [placed(words, owner)]
    for length in STEMS:
        longer = ends - starts > length
        found.append(placed(mix(hash_spans(raw, starts[longer], starts[longer] + length) + U(length)), owner[longer]))
    for gap, factor in ((1, U(0x2545F4914F6CDD1D)), (2, U(0xD6E8FEB86659FD93))):
        together = owner[gap:] == owner[:-gap]
        found.append(placed(mix(words[:-gap] * factor + words[gap:]), owner[gap:])[together])
    distinct = np.unique(np.concatenate(found))
    return (distinct & U(2**BITS - 1)).astype(np.int32), np.searchsorted(distinct, np.arange(len(rows), dtype=U) << U(BITS))


def fit(slots: np.ndarray, rows: np.ndarray, labels: np.ndarray, passes: int, alpha: float = 1.0, beta: float = 1.0, l1: float = 8.0, l2: float = 1.0) -> tuple[np.ndarray, float]:
    """Weights by slot, and the bias."""
    z, n, bias_slot = np.zeros(2**BITS + 1), np.zeros(2**BITS + 1), 2**BITS

    def weights(at):
        zi = z[at]
        free = np.where(at == bias_slot, 0.0, l1)
        return np.where(np.abs(zi) <= free, 0.0, (np.sign(zi) * free - zi) / ((beta + np.sqrt(n[at])) / alpha + l2 * (free > 0)))

    for seed in range(passes):
        for i in np.random.RandomState(seed).permutation(len(labels)):
            at = np.append(slots[rows[i] : rows[i + 1]], bias_slot)
            w = weights(at)
            error = 1 / (1 + np.exp(-np.clip(w.sum(), -35, 35))) - labels[i]
            rate = (np.sqrt(n[at] + error * error) - np.sqrt(n[at])) / alpha
            z[at] += error - rate * w
            n[at] += error * error
    every = weights(np.arange(2**BITS + 1))
    return every[:-1], float(every[-1])


def _fit_task(passes: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        slots, sizes, labels = array("i"), [], []
        for batch in small_batches(batches, "text", BYTES):
            found, rows = features(batch.column("text"))
            slots.frombytes(found.tobytes())
            sizes += np.diff(rows).tolist()
            labels += batch.column("label").to_pylist()
        w, bias = fit(np.frombuffer(slots, np.int32), np.concatenate([[0], np.cumsum(sizes)]).astype(np.int64), np.array(labels, float), passes)
        used = np.flatnonzero(w)
        yield pa.record_batch([pa.array(np.append(used, -1)), pa.array(np.append(w[used], bias))], ["slot", "weight"])
    return run


def fit_toxicity(texts: DataFrame, passes: int = 5) -> dict[int, float]:
    """Weights by slot, the bias at -1, from rows of ``text`` and ``label`` (0 or 1).

    One task fits the model, so pass a sample of bounded size. A table
    without rows gives a model that scores every text 0.5.
    """
    one = texts.where("label is not null").select("text", F.col("label").cast("int").alias("label")).coalesce(1)
    return {r.slot: r.weight for r in one.mapInArrow(_fit_task(passes), "slot long, weight double").collect()}


def score_toxicity(docs: DataFrame, model: dict[int, float], text_col: str = "text") -> DataFrame:
    """``docs`` with ``score`` from 0 to 1, higher for texts likelier to be toxic.

    Null and empty texts have no features and get the score of the bias
    alone. A column of ``docs`` named ``score`` is replaced.
    """
    used = np.array(sorted(k for k in model if k >= 0), np.int64)
    weights, bias = np.array([model[k] for k in used.tolist()]), model.get(-1, 0.0)

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        table = np.zeros(2**BITS)
        table[used] = weights
        for batch in small_batches(batches, text_col, BYTES):
            slots, rows = features(batch.column(text_col))
            sums = np.concatenate([[0.0], np.cumsum(table[slots])])
            total = np.clip(sums[rows[1:]] - sums[rows[:-1]] + bias, -35, 35)
            yield pa.record_batch([*batch.columns, pa.array(1 / (1 + np.exp(-total)))], [*batch.schema.names, "score"])

    docs = docs.drop("score")
    return docs.mapInArrow(score, docs.withColumn("score", F.lit(0.0)).schema)


def labelled_sample(docs: DataFrame, labels: DataFrame, most: int = 20_000) -> DataFrame:
    """``text`` and ``label`` of at most ``most`` labelled ids, picked by a hash of the id.

    Ids whose crc32 modulo 5 is 0 are held out. An id labelled more than
    once counts as toxic if any of its labels says so; of repeated documents
    with one id, one is used.
    """
    chosen = (
        labels.where((F.crc32(F.col("doc_id").cast("string")) % 5 != 0) & F.col("toxic").isNotNull())
        .groupBy("doc_id").agg(F.max("toxic").alias("label")).orderBy(F.xxhash64("doc_id"), "doc_id").limit(most)
    )
    return docs.select("doc_id", "text").join(F.broadcast(chosen), "doc_id").dropDuplicates(["doc_id"]).select("text", "label")
