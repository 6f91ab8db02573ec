"""Packing tokenized texts into as few training sequences as possible.

Only lengths matter for packing, and there are at most ``capacity`` of them,
so the plan is made from the count of pieces of each length: bin completion
(Korf, 2002) takes the longest length left, tries undominated fillings of
its sequence and repeats the chosen one while pieces last. Pieces then look
up their place by their number among pieces of equal length, so the plan
stays equally small for any number of texts.
"""

from __future__ import annotations

import zlib
from bisect import bisect_right, insort
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from textframe.llm.hashing import small_batches
from textframe.llm.token_ids import tokenizer_text, word_encoder
from textframe.session import SavedTable

#: Parts in which pieces of one length are numbered.
PARTS = 256
Pattern = tuple[dict[int, int], int]


class _Stock:
    """Pieces left, by length."""

    def __init__(self, counts: dict[int, int]):
        self.counts, self.lengths = dict(counts), sorted(counts)

    def take(self, filling: dict[int, int], times: int) -> None:
        for length, n in filling.items():
            self.counts[length] -= n * times
            if not self.counts[length]:
                self.lengths.remove(length)

    def put_back(self, filling: dict[int, int], times: int) -> None:
        for length, n in filling.items():
            if not self.counts[length]:
                insort(self.lengths, length)
            self.counts[length] += n * times

    def times(self, filling: dict[int, int]) -> int:
        return min(self.counts[length] // n for length, n in filling.items())

    def best_fit(self, capacity: int) -> dict[int, int]:
        """The longest piece, then always the longest that still fits."""
        filling, room = {}, capacity
        while (k := bisect_right(self.lengths, room)):
            while k and self.counts[self.lengths[k - 1]] <= filling.get(self.lengths[k - 1], 0):
                k -= 1
            if not k:
                break
            length = self.lengths[k - 1]
            filling[length] = filling.get(length, 0) + 1
            room -= length
        return filling


def fewest_sequences(counts: dict[int, int], capacity: int) -> int:
    """A lower bound (Martello and Toth, 1990): pieces over half a sequence never share one, and leave only so much room."""
    number = np.zeros(capacity + 2, np.int64)
    for length, n in counts.items():
        number[length] = n
    pieces, tokens = np.cumsum(number), np.cumsum(number * np.arange(capacity + 2))
    half, small = capacity // 2, np.arange(1, capacity // 2 + 1)
    large = pieces[-1] - pieces[half]
    room = (pieces[capacity - small] - pieces[half]) * capacity - (tokens[capacity - small] - tokens[half])
    beyond = tokens[half] - tokens[small - 1] - room
    return int(max(-(-tokens[-1] // capacity), large + max(0, (-(-beyond // capacity)).max(initial=0))))


def _raised(sums: int, by: int) -> int:
    """``sums`` (one bit for each number) with every number also raised by 1 to ``by``."""
    done = 0
    while done < by:
        step = min(done + 1, by - done)
        sums |= sums << step
        done += step
    return sums


def _dominated(filling: dict[int, int], first: int, waste: int, left: int) -> bool:
    """Whether a piece left over (bits of ``left``) fits as well, or could take the place of added pieces and fill no less."""
    ones = several = 0  # sums of one added piece, and of more
    for length, n in filling.items():
        for _ in range(n - (length == first)):
            several |= (several | ones) << length
            ones |= 1 << length
    better = _raised(several | 1, waste)
    if waste:
        better |= _raised(ones << 1, waste - 1)
    return bool(better & left)


def _fillings(stock: _Stock, capacity: int, most_waste: int, effort: list[int]) -> Iterator[tuple[int, dict[int, int]]]:
    """All undominated ``(waste, filling)`` around the longest piece, least waste first, then longest pieces first.

    An exact best-fit filling precedes the others. Tables of the sums that
    shorter pieces can reach lead straight to complete fillings.
    """
    first, fit = stock.lengths[-1], stock.best_fit(capacity)
    if sum(x * n for x, n in fit.items()) == capacity:
        yield 0, fit
    room = capacity - first
    counts = {x: stock.counts[x] - (x == first) for x in stock.lengths if x <= room and stock.counts[x] > (x == first)}
    lengths = sorted(counts)
    bits = sum(1 << x for x in lengths)

    def left(filling: dict[int, int]) -> int:
        return bits & ~sum(1 << x for x, n in filling.items() if x in counts and counts[x] == n - (x == first))

    def filled(*added: int) -> dict[int, int]:
        filling = {first: 1}
        for x in added:
            filling[x] = filling.get(x, 0) + 1
        return filling

    # Exact fillings with two more pieces need no table; those with none or one are best-fit ones.
    for x in reversed(lengths):
        effort[0] -= 1
        if 2 * x < room:
            break
        y = room - x
        if y in counts and (x != y or counts[x] > 1) and not _dominated(filled(x, y), first, 0, left(filled(x, y))):
            yield 0, filled(x, y)

    within, sums, all_sums = (1 << (room + 1)) - 1, [1], 1
    for x in lengths:
        n, step = min(counts[x], room // x), 1
        while n:
            step = min(step, n)
            all_sums |= all_sums << (x * step) & within
            n, step = n - step, step * 2
        sums.append(all_sums)
    effort[0] -= 10 * len(lengths)

    def complete(k: int, rest: int, filling: dict[int, int]) -> Iterator[dict[int, int]]:
        """Ways to add pieces of the ``k`` shortest lengths that sum to ``rest``."""
        if not rest:
            yield filling
            return
        k = min(k, bisect_right(lengths, rest))
        while k and sums[k] >> rest & 1:
            effort[0] -= 1
            x = lengths[k - 1]
            for n in range(min(counts[x], rest // x), 0, -1):
                if sums[k - 1] >> (rest - n * x) & 1:
                    yield from complete(k - 1, rest - n * x, {**filling, x: filling.get(x, 0) + n})
            k -= 1

    for waste in range(min(most_waste, room) + 1):
        if all_sums >> (room - waste) & 1:
            for filling in complete(len(lengths), room - waste, {first: 1}):
                effort[0] -= 10
                if effort[0] < 0:
                    return
                if (waste or sum(filling.values()) > 3 and filling != fit) and not _dominated(filling, first, waste, left(filling)):
                    yield waste, filling


def _choices(stock: _Stock, capacity: int, spare: int, effort: list[int]) -> Iterator[tuple[int, dict[int, int], int]]:
    """``(waste, filling, sequences so filled)``: each filling as often as pieces and waste allow, then less often."""
    for waste, filling in _fillings(stock, capacity, spare, effort):
        n = min(stock.times(filling), spare // waste) if waste else stock.times(filling)
        while n:
            yield waste, filling, n
            n //= 2


def plan_sequences(counts: dict[int, int], capacity: int, effort: int = 4_000_000) -> list[Pattern]:
    """``(pieces of each length, number of such sequences)`` that use up ``counts``.

    The best-fit plan comes first. Then the undominated fillings around the
    longest piece left are tried in turn, as long as the waste so far allows
    fewer sequences than the best plan has. The search ends at the lower bound
    or after ``effort`` steps, so the plan is the best found, not always the
    best there is.
    """
    counts = {int(k): int(v) for k, v in counts.items() if v}
    if not counts:
        return []
    total, bound = sum(k * v for k, v in counts.items()), fewest_sequences(counts, capacity)
    stock, best = _Stock(counts), []
    while stock.lengths:
        filling = stock.best_fit(capacity)
        best.append((filling, stock.times(filling)))
        stock.take(*best[-1])
    least = sum(n for _, n in best)

    path: list[tuple[int, dict[int, int], int]] = []
    stock, left = _Stock(counts), [effort]
    spare = lambda: (least - 1) * capacity - total - sum(waste * n for waste, _, n in path)
    options = [_choices(stock, capacity, spare(), left)]
    while least > bound and options and left[0] > 0:
        choice = next(options[-1], None)
        if choice is None:
            options.pop()
        elif choice[0] * choice[2] <= spare():
            path.append(choice)
            stock.take(*choice[1:])
            if stock.lengths:
                options.append(_choices(stock, capacity, spare(), left))
                continue
            best, least = [(filling, n) for _, filling, n in path], sum(n for _, _, n in path)
        else:
            continue
        if path:
            stock.put_back(*path.pop()[1:])
    return best


def _cut(tokenizer, capacity: int, end_id: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = word_encoder(tokenizer.value)
        for batch in small_batches(batches, "text"):
            ids, rows = encoder.ids(batch.column("text"))
            owner, piece, start, length, crc = [], [], [], [], []
            for k, (a, b) in enumerate(zip(rows[:-1].tolist(), rows[1:].tolist())):
                own = np.append(ids[a:b], np.uint32(end_id)).astype("<u4")
                for p, at in enumerate(range(0, len(own), capacity)):
                    part = own[at : at + capacity]
                    owner.append(k), piece.append(p), start.append(at), length.append(len(part)), crc.append(zlib.crc32(part.tobytes()))
            yield pa.record_batch(
                [batch.column("id").take(pa.array(owner)), pa.array(piece, pa.int32()), *(pa.array(x, pa.int64()) for x in (start, length, crc))],
                ["id", "piece", "start", "length", "ids_crc32"],
            )
    return run


def pack_sequences(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", tokenizer: str | None = None, capacity: int = 4096, end_id: int = 1) -> DataFrame:
    """``(id_col, piece, start, length, ids_crc32, sequence_id, offset)``, one row per piece.

    A text's ids end with ``end_id``; only texts longer than ``capacity``
    are cut. ``start`` counts the text's ids before the piece and ``offset``
    the sequence's; ``ids_crc32`` is over little-endian 32-bit ids. A null
    or empty text is one piece holding ``end_id`` alone. An empty table
    gives no rows. Further columns of ``docs`` are ignored.
    """
    spark = docs.sparkSession
    shared = spark.sparkContext.broadcast(tokenizer_text(tokenizer))
    source = docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).alias("text"))
    pieces = SavedTable(
        source.mapInArrow(_cut(shared, capacity, end_id), "id long, piece int, start long, length long, ids_crc32 long")
        .withColumn("part", F.pmod(F.monotonically_increasing_id(), F.lit(PARTS)).cast("int"))
    ).rows
    parts = pieces.groupBy("length", "part").count()
    plan = plan_sequences({r.length: r.n for r in parts.groupBy("length").agg(F.sum("count").alias("n")).collect()}, capacity)

    # For each length, ranges of piece numbers: (key of the first, pieces in a sequence, first sequence, offset there).
    ranges, taken, sequence = [], {}, 0
    for filling, times in plan:
        offset = 0
        for length, n in sorted(filling.items(), reverse=True):
            ranges.append(((length << 48) + taken.get(length, 0), n, sequence, offset))
            taken[length] = taken.get(length, 0) + n * times
            offset += n * length
        sequence += times
    keys, each, first, offsets = np.array(sorted(ranges), np.int64).reshape(-1, 4).T

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            length = batch.column("length").to_numpy()
            key = (length << 48) + batch.column("number").to_numpy()
            at = np.searchsorted(keys, key, side="right") - 1
            nth = key - keys[at]
            out = [first[at] + nth // each[at], offsets[at] + nth % each[at] * length]
            yield pa.record_batch([*batch.columns[:-1], *map(pa.array, out)], [*batch.schema.names[:-1], "sequence_id", "offset"])

    before = Window.partitionBy("length").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    starts = parts.select("length", "part", F.coalesce(F.sum("count").over(before), F.lit(0)).alias("before"))
    numbered = pieces.withColumn("nth", F.row_number().over(Window.partitionBy("length", "part").orderBy("id", "piece"))).join(starts, ["length", "part"])
    ready = numbered.select(F.col("id").alias(id_col), "piece", "start", "length", "ids_crc32", (F.col("before") + F.col("nth") - 1).alias("number"))
    return ready.mapInArrow(place, f"`{id_col}` long, piece int, start long, length long, ids_crc32 long, sequence_id long, offset long")
