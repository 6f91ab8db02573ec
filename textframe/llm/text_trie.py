"""Equal texts found with compressed tries, one for each range of texts.

Texts go to ranges by their first bytes. Ranges are cut at the shortest
prefixes that tell neighbours in a sorted sample apart, so prefixes are long
only where many texts begin alike. In its range each text is inserted whole
into a trie whose terminals hold the least id; all other rows are copies.
"""

from __future__ import annotations

from bisect import bisect_right
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from textframe.llm.hashing import small_batches

#: Bytes of text in a range, and sampled texts for each.
RANGE_BYTES, SAMPLED = 48 << 20, 16
#: Bytes of text looked through for copies before any text is sent.
BATCH_BYTES = 8 << 20


def shared_length(a: bytes, b: bytes) -> int:
    """Number of first bytes that are equal."""
    low, high = 0, min(len(a), len(b))
    while low < high:
        middle = (low + high + 1) // 2
        if a[low:middle] == b[low:middle]:
            low = middle
        else:
            high = middle - 1
    return low


class Trie:
    """A node of a compressed trie: the bytes that lead to it, its branches by first byte, and the rows of the text that ends here."""

    __slots__ = ("edge", "branches", "least", "rows")

    def __init__(self, edge: bytes = b""):
        self.edge, self.branches, self.least, self.rows = edge, {}, None, None

    def _end(self, text: bytes) -> Trie:
        node, at = self, 0
        while at < len(text):
            child = node.branches.get(text[at])
            if child is None:
                child = node.branches[text[at]] = Trie(text[at:])
            elif not text.startswith(child.edge, at):
                same = shared_length(child.edge, text[at : at + len(child.edge)])
                fork = node.branches[text[at]] = Trie(child.edge[:same])
                child.edge = child.edge[same:]
                fork.branches[child.edge[0]] = child
                child = fork
            node, at = child, at + len(child.edge)
        return node

    def insert(self, text: bytes, row_id: int, row: object) -> list[tuple[int, object, int]]:
        """Add a row; gives ``(id, row, times)`` of those that now have an equal text with a smaller id."""
        node = self._end(text)
        if node.least is not None and row_id > node.least:
            return [(row_id, row, 1)]
        copies = []
        if node.least is None or row_id < node.least:
            copies = [(node.least, other, n) for other, n in (node.rows or {}).items()]
            node.least, node.rows = row_id, {}
        node.rows[row] = node.rows.get(row, 0) + 1
        return copies

    def firsts(self) -> Iterator[tuple[int, object, int]]:
        """``(id, row, times)`` of each text's rows with its least id."""
        left = [self]
        while left:
            node = left.pop()
            left += node.branches.values()
            if node.least is not None:
                yield from ((node.least, row, n) for row, n in node.rows.items())


def _shortest_cuts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    last, nth = None, 0
    for batch in batches:
        cuts = []
        for text in batch.column(0).cast(pa.binary()).to_pylist():
            nth += 1
            if last is not None and nth % SAMPLED == 0 and text != last:
                cuts.append(text[: shared_length(last, text) + 1])
            last = text
        yield pa.record_batch([pa.array(cuts, pa.binary())], ["cut"])


def range_cuts(texts: DataFrame) -> list[bytes]:
    """Where ranges of ``RANGE_BYTES`` begin, from the one column of ``texts``; a few bytes for each range."""
    size, rows = texts.agg(F.sum(F.octet_length(texts.columns[0])), F.count("*")).first()
    ranges = (size or 0) // RANGE_BYTES
    if not ranges:
        return []
    sample = texts.toDF("text").where("text is not null").sample(min(1.0, ranges * SAMPLED / rows), seed=1)
    in_order = sample.repartitionByRange(F.substring("text", 1, 64)).sortWithinPartitions("text")
    return sorted({r.cut for r in in_order.mapInArrow(_shortest_cuts, "cut binary").collect()})


SENT = "id long, row string, copy boolean, times long, text string, part int"


def mark_copies(docs: DataFrame, id_col: str, text_col: str, row_col: str) -> DataFrame:
    """``(id, row, copy, times)``: whether each row's text equals that of any smaller id.

    ``row_col`` is a string that comes along; rows equal in both columns may
    come as one, ``times`` says how many. A null text counts as empty. Rows
    without an id are never copies, nor is anything a copy of them. Copies
    within a batch of texts are found before the shuffle, so even a text that
    fills a third of the table is sent only once a batch.
    """
    source = docs.select(F.col(id_col).cast("long").alias("id"), F.col(row_col).alias("row"), F.coalesce(F.col(text_col), F.lit("")).alias("text"))
    cuts = range_cuts(source.select("text"))
    shared = docs.sparkSession.sparkContext.broadcast(cuts)

    def look_in_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in small_batches(batches, "text", BATCH_BYTES):
            texts, trie, copies = batch.column("text").cast(pa.binary()).to_pylist(), Trie(), set()
            for k, (row_id, text) in enumerate(zip(batch.column("id").to_pylist(), texts)):
                if row_id is not None:
                    copies.update(other for _, other, _ in trie.insert(text, row_id, k))
            part = [k % (len(shared.value) + 1) if k in copies else bisect_right(shared.value, text) for k, text in enumerate(texts)]
            known = pa.array([k in copies for k in range(len(texts))])
            sent = batch.column("text").take(pa.array([None if k in copies else k for k in range(len(texts))], pa.int64()))
            yield pa.record_batch([batch.column("id"), batch.column("row"), known, pa.array([1] * len(texts)), sent, pa.array(part, pa.int32())], ["id", "row", "copy", "times", "text", "part"])

    def look_in_range(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def result(rows: list[tuple]) -> pa.RecordBatch:
            ids, names, copy, times = zip(*rows) if rows else [()] * 4
            return pa.record_batch([pa.array(ids, pa.int64()), pa.array(names, pa.string()), pa.array(copy, pa.bool_()), pa.array(times, pa.int64())], ["id", "row", "copy", "times"])

        trie = Trie()
        for batch in small_batches(batches, "text", BATCH_BYTES):
            done = []
            for row_id, row, copy, text in zip(*(batch.column(c).to_pylist() for c in ("id", "row", "copy")), batch.column("text").cast(pa.binary()).to_pylist()):
                if copy or row_id is None:
                    done.append((row_id, row, copy, 1))
                else:
                    done += [(i, other, True, n) for i, other, n in trie.insert(text, row_id, row)]
            yield result(done)
        rest = []
        for i, row, n in trie.firsts():
            rest.append((i, row, False, n))
            if len(rest) == 10_000:
                yield result(rest)
                rest = []
        yield result(rest)

    sent = source.mapInArrow(look_in_batches, SENT).repartitionById(len(cuts) + 1, "part")
    return sent.mapInArrow(look_in_range, "id long, row string, copy boolean, times long")
