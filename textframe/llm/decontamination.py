"""Benchmark items quoted in training texts.

Items are the documents of a BM25 index and every passage of the texts is a
query. Terms are runs of three words, which unrelated passages rarely share.
A passage is skipped when the largest impacts of its terms can't reach the
threshold, over the whole index first and then over each block of entries
(block-max WAND, with the blocks' largest impacts kept in the index); the rest are scored and their items verified by the share
of five-word runs that the text repeats. Items of fewer words are looked up whole,
among the text's runs of as many words.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from textframe.llm.hashing import distinct_by_row, shingles, small_batches, word_hashes
from textframe.session import SavedTable

#: Words of an index entry; passages are twice as long and overlap by half, so some passage holds any entry whole.
ENTRY = 64
BLOCK = 64
#: Words of the runs that verify an item.
PROOF = 5
#: Words of the items in one broadcast index. More items make more indexes.
INDEX_WORDS = 2_000_000
MATCHES = "array<struct<item_id:bigint,score:double,overlap:double>>"


def _entries(words: np.ndarray, rows: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Index entries of items: each entry's item and number of terms; each term in each entry with its count there."""
    cuts = [np.arange(a, max(a + 1, z - ENTRY // 2), ENTRY) if z > a else np.zeros(0, int) for a, z in zip(rows[:-1], rows[1:])]
    ends = np.concatenate([np.zeros(0, int), *(np.append(c[1:], z) for c, z in zip(cuts, rows[1:]) if len(c))]).astype(int)
    begins = np.concatenate([np.zeros(0, int), *cuts]).astype(int)
    parts = [words[a:z] for a, z in zip(begins, ends)]
    offsets = np.concatenate([[0], np.cumsum([len(p) for p in parts])]).astype(np.int64)
    grams, at = shingles(np.concatenate([np.zeros(0, np.uint64), *parts]), offsets, 3)
    entry = np.repeat(np.arange(len(parts)), np.diff(at))
    pairs, count = np.unique(np.stack([grams, entry.astype(np.uint64)]), axis=1, return_counts=True)
    return np.repeat(np.arange(len(rows) - 1), [len(c) for c in cuts]), np.diff(at), pairs[0], pairs[1].astype(np.int64), count


def _term_counts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Entries that hold each term; in a row without a term, all entries and their terms."""
    for batch in small_batches(batches, "text"):
        _, size, terms, _, _ = _entries(*word_hashes(batch.column("text")))
        distinct, n = np.unique(terms, return_counts=True)
        yield pa.record_batch([pa.array([None, *distinct.view(np.int64).tolist()], pa.int64()), pa.array([len(size), *n.tolist()]), pa.array([int(size.sum())] + [0] * len(n))], ["term", "n", "size"])


class Index:
    """BM25 impacts by term, as shares of the score that an entry gives itself.

    ``common`` has the entries and terms of all indexes, and for each of this
    one's terms, in order, the entries that hold it. Without it this index has all items.
    """

    def __init__(self, items: list[int], texts: list[str], common: tuple[int, int, np.ndarray] | None = None, k1: float = 1.2, b: float = 0.75):
        words, rows = word_hashes(pa.array(texts, pa.string()))
        self.items = np.array(items, np.int64)
        self.item_of, size, terms, self.entry, count = _entries(words, rows)
        self.terms, where, df = np.unique(terms, return_inverse=True, return_counts=True)
        entries, total, df = common or (len(size), int(size.sum()), df)
        length = size * entries / max(1, total)
        idf = np.log1p((entries - df + 0.5) / (df + 0.5))
        impact = idf[where] * count * (k1 + 1) / (count + k1 * (1 - b + b * length[self.entry]))
        self.impact = impact / np.bincount(self.entry, impact, len(size))[self.entry] if len(size) else impact
        first = np.searchsorted(where, np.arange(len(self.terms) + 1))
        self.largest = np.maximum.reduceat(self.impact, first[:-1]) if len(self.terms) else np.zeros(0)
        # Each term's entries in blocks: the first one, the block's number and its largest impact.
        block = self.entry // BLOCK
        self.heads = np.flatnonzero((np.diff(where, prepend=-1) != 0) | (np.diff(block, prepend=-1) != 0))
        self.block, self.block_largest = block[self.heads], np.maximum.reduceat(self.impact, self.heads) if len(self.heads) else np.zeros(0)
        self.tails, self.first_block = np.append(self.heads[1:], len(where)), np.searchsorted(self.heads, first)
        self.proof, self.proof_rows = distinct_by_row(*shingles(words, rows, PROOF))
        #: For each number of words below PROOF, the items of that length by their hash.
        self.short: dict[int, dict[int, list[int]]] = {}
        self.is_short = np.diff(rows) < PROOF
        for item in np.flatnonzero(self.is_short & (np.diff(rows) > 0)).tolist():
            n = int(rows[item + 1] - rows[item])
            run = int(shingles(words[rows[item] : rows[item + 1]], np.array([0, n]), n)[0][0])
            self.short.setdefault(n, {}).setdefault(run, []).append(item)

    def lookup(self, grams: np.ndarray) -> np.ndarray:
        """Each run's term number, or -1."""
        if not len(self.terms):
            return np.full(len(grams), -1)
        at = np.minimum(np.searchsorted(self.terms, grams), len(self.terms) - 1)
        return np.where(self.terms[at] == grams, at, -1)

    def search(self, terms: np.ndarray, threshold: float) -> dict[int, float]:
        """Items with an entry that scores at least ``threshold`` for a passage of these distinct terms."""
        if self.largest[terms].sum() < threshold:
            return {}
        blocks = np.concatenate([np.arange(self.first_block[t], self.first_block[t + 1]) for t in terms])
        bound = np.bincount(self.block[blocks], self.block_largest[blocks])
        blocks = blocks[bound[self.block[blocks]] >= threshold]
        places = np.concatenate([np.zeros(0, int), *(np.arange(self.heads[k], self.tails[k]) for k in blocks)])
        found: dict[int, float] = {}
        entries, inverse = np.unique(self.entry[places], return_inverse=True)
        for entry, score in zip(entries.tolist(), np.bincount(inverse, self.impact[places]).tolist()):
            item = int(self.item_of[entry])
            if score >= threshold and not self.is_short[item]:
                found[item] = max(score, found.get(item, 0.0))
        return found

    def overlap(self, item: int, runs: np.ndarray) -> float:
        """Share of the item's five-word runs found among ``runs``."""
        own = self.proof[self.proof_rows[item] : self.proof_rows[item + 1]]
        return float(np.isin(own, runs).mean())


def _matches(index: Index, texts: pa.Array, threshold: float, overlap: float) -> list[list[dict]]:
    words, rows = word_hashes(texts)
    grams, at = shingles(words, rows, 3)
    term = index.lookup(grams)
    hits = np.flatnonzero(term >= 0)
    term, owner = term[hits], np.searchsorted(at, hits, side="right") - 1
    out: list[list[dict]] = [[] for _ in range(len(texts))]
    cuts = np.flatnonzero(np.diff(owner, prepend=-1, append=-1))
    for a, z in zip(cuts[:-1], cuts[1:]):
        row, found = int(owner[a]), {}
        step = (hits[a:z] - at[row]) // ENTRY
        for k in np.unique(np.concatenate([step, np.maximum(step - 1, 0)])):
            for item, score in index.search(np.unique(term[a:z][(step == k) | (step == k + 1)]), threshold).items():
                found[item] = max(score, found.get(item, 0.0))
        if found:
            runs, _ = shingles(words[rows[row] : rows[row + 1]], np.array([0, rows[row + 1] - rows[row]]), PROOF)
            for item, score in sorted(found.items()):
                share = index.overlap(item, runs)
                if share >= overlap:
                    out[row].append({"item_id": int(index.items[item]), "score": score, "overlap": share})
    for n, items in index.short.items():
        runs, at = shingles(words, rows, n)
        hits = np.flatnonzero(np.isin(runs, np.array(list(items), np.uint64)))
        for row, run in sorted(set(zip((np.searchsorted(at, hits, side="right") - 1).tolist(), runs[hits].tolist()))):
            out[row] = sorted(out[row] + [{"item_id": int(index.items[k]), "score": 1.0, "overlap": 1.0} for k in items[run]], key=lambda m: m["item_id"])
    return out


def match_benchmark(docs: DataFrame, items: DataFrame, text_col: str = "text", threshold: float = 0.4, overlap: float = 0.5) -> DataFrame:
    """``docs`` with ``matches``: the items of ``items(item_id, text)`` that each text quotes.

    A match has the item's BM25 score as a share of the score the item gives
    itself, at least ``threshold``, and the share of its five-word runs in
    the text, at least ``overlap``. An item of one to four words matches every
    text that holds it whole, with 1 for both. Items that are null, empty or without an
    id match nothing, and neither do null and empty texts. Repeated items
    are listed once for each time. A column named ``matches`` is replaced.
    """
    spark = docs.sparkSession
    items = items.where("item_id is not null and trim(text) <> ''").select(F.col("item_id").cast("long"), "text")
    words = items.agg(F.sum(F.size(F.split("text", r"\s+")))).first()[0] or 0
    shards = -(-words // INDEX_WORDS)
    schema = docs.drop("matches").withColumn("matches", F.array().cast(MATCHES)).schema
    result = docs.drop("matches").withColumn("matches", F.array().cast(MATCHES))
    if shards > 1:  # all indexes weigh terms alike
        counts = SavedTable(items.mapInArrow(_term_counts, "term long, n long, size long").groupBy("term").agg(F.sum("n").alias("n"), F.sum("size").alias("size"))).rows
        entries, total = counts.where("term is null").select("n", "size").first()
    for shard in range(shards):
        own = items.where(F.pmod(F.xxhash64("item_id"), F.lit(shards)) == shard)
        part, common = own.orderBy("item_id").collect(), None
        if shards > 1:
            held = own.mapInArrow(_term_counts, "term long, n long, size long").select("term").distinct().join(counts, "term").select("term", "n").toArrow()
            order = np.argsort(held.column("term").to_numpy().view(np.uint64))
            common = entries, total, held.column("n").to_numpy()[order]
        index = spark.sparkContext.broadcast(Index([r.item_id for r in part], [r.text for r in part], common))

        def run(batches: Iterator[pa.RecordBatch], index=index) -> Iterator[pa.RecordBatch]:
            for batch in small_batches(batches, text_col):
                k = batch.schema.get_field_index("matches")
                new = _matches(index.value, batch.column(text_col), threshold, overlap)
                if shards > 1:
                    new = [a + b for a, b in zip(batch.column(k).to_pylist(), new)]
                yield batch.set_column(k, batch.schema.field(k), pa.array(new, batch.schema.field(k).type))

        result = result.mapInArrow(run, schema)
    return result
