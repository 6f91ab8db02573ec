"""Text probabilities from a maximum-entropy model with word classes.

``P(word | context) = P(class | context) * P(word | class, context)``. Classes
group word endings that keep similar company. Both factors are made of two-way
choices: classes are halved by their counts down to single ones, each class down
to single endings, and each ending down to single words. Every choice is a
logistic regression on the same hashed features (the word before, and the one
before that) that starts from the counts on both sides, so probabilities add up
to one without a sum over the vocabulary. Choices between rare words keep the
odds of their counts: too little is seen of them to learn from.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from textframe.llm.hashing import U, hash_spans, mix, small_batches, text_bytes, word_spans
from textframe.session import SavedTable

ENDINGS, CLASSES = 1024, 32
#: Least number of weights for each distinct word, and the least and most bits of a slot's number: 2 ** 25 weights take 128 MB.
PER_WORD, BITS = 8, (16, 25)
#: The token after the last word of each text has a hash, an ending and a class of its own.
STOP = U(0x5701)
#: This many most frequent words go to every task. Others share a leaf with the words of their ending, where joined counts part them.
FREQUENT = 1_000_000
BATCH = 1024
#: Bytes of text that a task looks at together.
BYTES = 4 << 20
#: Size of a gradient step, and the sum of squared slopes to start from.
RATE, FIRST = np.float32(0.2), np.float32(0.1)
#: Weights are sent and added in blocks of this many.
BLOCK = 1 << 16
#: Choices between groups of words with less than this share of all tokens don't look at the context.
LEAST = 1 / 2048
#: Each task trains on at least this share of a token for every weight, so that sending weights costs less than reading texts.
TOKENS_PER_WEIGHT = 0.25


def _tokens(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Hash and ending of every token, one stop after each text's words, and the texts' offsets."""
    raw, offsets = text_bytes(texts)
    starts, ends, rows = word_spans(raw, offsets)
    at = rows[1:]
    words = np.insert(hash_spans(raw, starts, ends), at, STOP)
    endings = np.insert((hash_spans(raw, np.maximum(starts, ends - 3), ends) % U(ENDINGS)).astype(np.int64), at, ENDINGS)
    return words, endings, rows + np.arange(len(rows))


def _contexts(words: np.ndarray, rows: np.ndarray) -> np.ndarray:
    """Hashes of each token's features: the word before it, and the word before that."""
    place = np.arange(len(words)) - np.repeat(rows[:-1], np.diff(rows))
    one, two = (np.where(place >= k, np.roll(words, k), U(0)) for k in (1, 2))
    return np.stack([mix(one + U(3)), mix(two + U(5))])


class Tree:
    """Words as leaves of a tree of two-way choices, numbered from 1 by the place of their cut among the leaves."""

    def __init__(self, words: np.ndarray, counts: np.ndarray, endings: np.ndarray, other: np.ndarray, classes: np.ndarray):
        """``words`` are sorted; ``other`` has the weight of all further words of each ending."""
        self.words, self.counts = words, counts
        mass = np.concatenate([counts + 0.5, other])
        ending = np.concatenate([endings, np.arange(len(other))])
        order = np.lexsort((-mass, ending, classes[ending]))
        mass, ending = mass[order], ending[order]
        leaf = np.empty(len(order), np.int32)
        leaf[order] = np.arange(len(order))
        self.leaf, self.other, self.rest = leaf[: len(words)], leaf[len(words) :], np.log(other)
        # A choice's number, or minus it on the side before the cut; 0 above the first choice.
        self.above_leaf, self.above, self.odds = np.zeros(len(mass), np.int32), np.zeros(len(mass), np.int32), np.zeros(len(mass), np.float32)
        size, total = np.zeros(len(mass)), np.concatenate([[0.0], np.cumsum(mass)])
        starts, stops, above = np.array([0]), np.array([len(mass)]), np.array([0])
        for group in (classes[ending], ending, np.arange(len(mass))):
            cuts, whole = np.flatnonzero(np.diff(group)) + 1, []
            while len(starts):
                low, high = np.searchsorted(cuts, starts, "right"), np.searchsorted(cuts, stops)
                parted = low < high
                whole.append((starts[~parted], stops[~parted], above[~parted]))
                starts, stops, above, low, high = (x[parted] for x in (starts, stops, above, low, high))
                if not len(starts):
                    break
                half = (total[starts] + total[stops]) / 2
                after = np.clip(np.searchsorted(total[cuts], half), low, high - 1)
                before = np.maximum(after - 1, low)
                cut = cuts[np.where(half - total[cuts[before]] < total[cuts[after]] - half, before, after)]
                self.above[cut], size[cut] = above, total[stops] - total[starts]
                self.odds[cut] = np.log((total[stops] - total[cut]) / (total[cut] - total[starts]))
                starts, stops, above = np.concatenate([starts, cut]), np.concatenate([cut, stops]), np.concatenate([-cut, cut])
            starts, stops, above = (np.concatenate(x) for x in zip(*whole))
        self.above_leaf[starts] = above
        # Climb over the small choices, whose odds don't depend on the context.
        self.log = np.zeros(len(mass))
        while len(small := np.flatnonzero((self.above_leaf != 0) & (size[np.abs(self.above_leaf)] < LEAST * total[-1]))):
            above = self.above_leaf[small]
            self.log[small] -= np.log1p(np.exp(-np.sign(above) * self.odds[np.abs(above)].astype(float)))
            self.above_leaf[small] = self.above[np.abs(above)]

    def find(self, words: np.ndarray, endings: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Each token's leaf, whether it is the word's own, and the word's count there."""
        if not len(self.words):
            return self.other[endings], np.zeros(len(words), bool), np.zeros(len(words), np.int32)
        at = np.minimum(np.searchsorted(self.words, words), len(self.words) - 1)
        found = self.words[at] == words
        return np.where(found, self.leaf[at], self.other[endings]), found, np.where(found, self.counts[at], 0)

    def ways(self, leaves: np.ndarray) -> Iterator[tuple[slice, np.ndarray, np.ndarray, np.ndarray]]:
        """For each ``BATCH`` of leaves, all choices on the way to them: (batch, index of the leaf there, choice, 1 after the cut or -1)."""
        distinct, which = np.unique(leaves, return_inverse=True)
        owner, now, owners, path = np.arange(len(distinct)), self.above_leaf[distinct], [np.zeros(0, np.int64)], [np.zeros(0, np.int32)]
        while len(owner := owner[now != 0]):
            now = now[now != 0]
            owners.append(owner), path.append(now)
            now = self.above[np.abs(now)]
        owners, path = np.concatenate(owners), np.concatenate(path)
        path, size = path[np.argsort(owners, kind="stable")], np.bincount(owners, minlength=len(distinct))
        first = np.cumsum(size) - size
        for k in range(0, len(leaves), BATCH):
            own = which[k : k + BATCH]
            n = size[own]
            token = np.repeat(np.arange(len(own)), n)
            step = path.take(np.arange(len(token)) + np.repeat(first[own] - np.cumsum(n) + n, n))
            yield slice(k, k + BATCH), token, np.abs(step), np.sign(step).astype(np.float32)

    def slots(self, contexts: np.ndarray, token: np.ndarray, choice: np.ndarray, most: int) -> list[np.ndarray]:
        """For each feature, the place of every choice's weight among ``most``, a power of two."""
        salt, shift = choice.astype(U) * U(0x9E3779B97F4A7C15), U(65 - most.bit_length())
        return [((own.take(token) ^ salt) >> shift).view(np.int64) for own in contexts]

    def log_probabilities(self, weights: np.ndarray, contexts: np.ndarray, leaves: np.ndarray) -> np.ndarray:
        out = self.log[leaves]
        for part, token, choice, side in self.ways(leaves):
            logit = self.odds.take(choice) + sum(weights.take(at) for at in self.slots(contexts[:, part], token, choice, len(weights)))
            out[part] -= np.bincount(token, np.log1p(np.exp(np.minimum(-side * logit, 80))), len(out[part]))
        return out


def _count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Counts of words (kind 0), with their ending, and of pairs of neighbouring endings (kind 1)."""
    for batch in small_batches(batches, "text"):
        words, endings, rows = _tokens(batch.column("text"))
        keys, first, n = np.unique(words, return_index=True, return_counts=True)
        inner = np.ones(len(words), bool)
        inner[rows[:-1][rows[:-1] < len(words)]] = False
        pairs, m = np.unique((np.roll(endings, 1) * (ENDINGS + 1) + endings)[inner], return_counts=True)
        yield pa.record_batch([
            pa.array(np.repeat([0, 1], [len(keys), len(pairs)]), pa.int32()), pa.array(np.concatenate([keys.view(np.int64), pairs])),
            pa.array(np.concatenate([endings[first], np.zeros(len(pairs), np.int64)]), pa.int32()), pa.array(np.concatenate([n, m])),
        ], ["kind", "key", "ending", "n"])


def _classes(pairs: np.ndarray, n: np.ndarray) -> np.ndarray:
    """A class for each ending, by k-means on what stands before and after it."""
    table = np.zeros((ENDINGS + 1, ENDINGS + 1))
    np.add.at(table, (pairs // (ENDINGS + 1), pairs % (ENDINGS + 1)), n)
    table = table[:ENDINGS, :ENDINGS]
    share = np.concatenate([table, table.T], axis=1)
    weight = share.sum(axis=1)
    share = np.sqrt(share / np.maximum(weight[:, None], 1))
    left, size, _ = np.linalg.svd(share, full_matrices=False)
    points = left[:, :12] * size[:12]
    centres = points[np.argsort(-weight, kind="stable")[: CLASSES - 1]]
    for _ in range(15):
        nearest = ((points[:, None] - centres[None]) ** 2).sum(axis=2).argmin(axis=1)
        for k in range(len(centres)):
            if weight[nearest == k].sum():
                centres[k] = np.average(points[nearest == k], axis=0, weights=weight[nearest == k])
    return np.append(nearest, CLASSES - 1)


def _train(tree, start):
    """One pass of gradient steps over a task's texts; gives blocks of its weights and their squared slopes."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        choices = tree.value
        # A weight and the sum of its squared slopes lie side by side in memory, since they are used together.
        state = np.full((len(start.value), 2), FIRST)
        state[:, 0] = start.value
        weights, squares = state.T
        for batch in small_batches(batches, "text", BYTES):
            words, endings, rows = _tokens(batch.column("text"))
            contexts, leaves = _contexts(words, rows), choices.find(words, endings)[0]
            for part, token, choice, side in choices.ways(leaves):
                slots = choices.slots(contexts[:, part], token, choice, len(state))
                logit = choices.odds.take(choice) + sum(weights[at] for at in slots)
                slope = -side / (1 + np.exp(np.minimum(side * logit, 80)))
                # All of the batch's slopes count before any step, so that a common context doesn't overshoot.
                for at in slots:
                    np.add.at(squares, at, slope * slope)
                for at in slots:
                    np.add.at(weights, at, -RATE * slope / np.sqrt(squares[at]))
        for k in range(0, len(state), BLOCK):
            block = state[k : k + BLOCK]
            if (seen := block[:, 1] - FIRST).any():
                yield _pack(k // BLOCK, block[:, 0], seen)
    return run


def _pack(block: int, weights: np.ndarray, seen: np.ndarray) -> pa.RecordBatch:
    """Weights as one byte each and ``seen``, which only weighs them in the mean, as its power of two; both compressed."""
    scale = float(np.abs(weights).max()) / 127 or 1.0
    parts = np.rint(weights / scale).astype(np.int8), (seen.view(np.uint32) >> 23).astype(np.uint8)
    packed = (pa.array([pa.compress(x.tobytes(), "zstd", asbytes=True)], pa.binary()) for x in parts)
    return pa.record_batch([pa.array([block], pa.int32()), pa.array([scale]), *packed], ["block", "scale", "weights", "seen"])


def _unpack(packed: bytes, kind: type) -> np.ndarray:
    return np.frombuffer(pa.decompress(packed, BLOCK, "zstd", asbytes=True), kind)


def _mean(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Each block's mean weights, by the squared slopes they were learned from."""
    sums: dict[int, np.ndarray] = {}
    for batch in batches:
        for block, scale, weights, seen in zip(*(c.to_pylist() for c in batch.columns)):
            seen = (_unpack(seen, np.uint8).astype(np.uint32) << 23).view(np.float32)
            own = np.stack([_unpack(weights, np.int8) * np.float32(scale) * seen, seen])
            sums[block] = sums[block] + own if block in sums else own
    for block, (total, used) in sums.items():
        yield pa.record_batch([pa.array([block], pa.int32()), pa.array([(total / np.maximum(used, 1e-9)).astype(np.float16).tobytes()], pa.binary())], ["block", "weights"])


def score_texts(docs: DataFrame, training: DataFrame, text_col: str = "text", passes: int = 1) -> DataFrame:
    """The other columns of ``docs``, at least one, with columns about each text's tokens.

    Tokens are words (runs other than ASCII white space, A-Z as a-z) and one
    stop; a null or empty text is a stop alone. ``n_known`` counts tokens
    seen in ``training``, ``train_tokens`` all tokens there. ``base_score``
    sums log10 of smoothed word frequencies, ``score`` the model's log10
    probabilities. ``training`` has a column ``text_col``; if it is empty,
    all words are unknown. Columns of ``docs`` with these names are replaced.
    """
    spark = docs.sparkSession
    texts = training.select(F.col(text_col).alias("text"))
    counted = SavedTable(texts.mapInArrow(_count, "kind int, key long, ending int, n long").groupBy("kind", "key").agg(F.min("ending").alias("ending"), F.sum("n").alias("n"))).rows
    pairs = counted.where("kind = 1").select("key", "n").toArrow()
    classes = _classes(pairs.column("key").to_numpy(), pairs.column("n").to_numpy())

    vocabulary = counted.where("kind = 0").select(F.col("key").alias("word"), "ending", "n")
    sizes = np.zeros((2, ENDINGS + 1), np.int64)
    for r in vocabulary.groupBy("ending").agg(F.sum("n"), F.count("*")).collect():
        sizes[:, r[0]] = r[1:]
    tokens, distinct = sizes.sum(axis=1).tolist()
    whole = np.log10(tokens + 0.5 * (distinct + 1))
    frequent = vocabulary.orderBy(F.desc("n"), "word").limit(FREQUENT).toArrow()
    order = np.argsort(frequent.column("word").to_numpy().view(U))
    words, endings, counts = (frequent.column(k).to_numpy()[order] for k in range(3))
    others = sizes - [np.bincount(endings, counts, ENDINGS + 1), np.bincount(endings, minlength=ENDINGS + 1)]
    send = spark.sparkContext.broadcast
    tree = send(Tree(words.view(U), counts, endings, others[0] + 0.5 * (others[1] + 1), classes))

    weights = np.zeros(1 << min(max((PER_WORD * distinct).bit_length(), BITS[0]), BITS[1]), np.float16)
    fewer = texts.coalesce(max(1, int(tokens / (TOKENS_PER_WEIGHT * len(weights)))))
    for _ in range(passes):
        start = send(weights)
        parts = fewer.mapInArrow(_train(tree, start), "block int, scale double, weights binary, seen binary")
        means = parts.repartition(max(1, len(weights) // BLOCK // 8), "block").mapInArrow(_mean, "block int, weights binary").toArrow()
        start.destroy()
        weights = np.zeros(len(weights), np.float16)
        for block, mean in zip(*means.columns):
            weights[block.as_py() * BLOCK :][:BLOCK] = np.frombuffer(mean.as_buffer(), np.float16)
    model = send(weights)

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        choices, weights = tree.value, model.value.astype(np.float32)
        for batch in small_batches(batches, "text", BYTES):
            words, endings, rows = _tokens(batch.column("text"))
            leaves, found, counts = choices.find(words, endings)
            count = np.log10(counts + 0.5)
            sums = lambda x: np.add.reduceat(x, rows[:-1])
            base = sums(np.where(found, count - whole, 0.0))
            context = choices.log_probabilities(weights, _contexts(words, rows), leaves)
            total = sums((context - np.where(found, 0.0, choices.rest[endings])) / np.log(10))
            # The other words wait for their counts.
            owner = np.repeat(np.arange(len(rows) - 1), np.diff(rows))[~found]
            lists = pa.ListArray.from_arrays(pa.array(np.searchsorted(owner, np.arange(len(rows))), pa.int32()), pa.array(words[~found].view(np.int64)))
            yield pa.record_batch(
                [batch.column("kept"), pa.array(np.diff(rows)), pa.array(sums(found.astype(np.int64))), pa.array(base), pa.array(total), lists],
                ["kept", "n_tokens", "n_known", "base_score", "score", "rare"])

    others = [c for c in docs.columns if c not in (text_col, "n_tokens", "n_known", "train_tokens", "base_score", "score")]
    source = docs.select(F.struct(*others).alias("kept"), F.col(text_col).alias("text"))
    results = {"n_tokens": "long", "n_known": "long", "base_score": "double", "score": "double", "rare": "array<long>"}
    schema = source.select("kept", *(F.lit(None).cast(kind).alias(name) for name, kind in results.items())).schema
    # Rows are numbered as they are saved: numbers made anew for a second scan may differ once executors come or go.
    scored = SavedTable(source.mapInArrow(score, schema).withColumn("row", F.monotonically_increasing_id())).rows
    rare = scored.select("row", F.explode("rare").alias("word")).join(vocabulary.select("word", "n"), "word", "left")
    more = rare.groupBy("row").agg(F.count("n").alias("known"), F.sum(F.log10(F.coalesce("n", F.lit(0)) + 0.5)).alias("log"), F.count("*").alias("words"))
    parts = scored.drop("rare").join(more, "row", "left")
    log, zero = F.coalesce("log", F.lit(0.0)), F.lit(0)
    return parts.select("kept.*", "n_tokens", (F.col("n_known") + F.coalesce("known", zero)).alias("n_known"), F.lit(int(tokens)).cast("long").alias("train_tokens"),
                        (F.col("base_score") + log - F.coalesce("words", zero) * float(whole)).alias("base_score"), (F.col("score") + log).alias("score"))
