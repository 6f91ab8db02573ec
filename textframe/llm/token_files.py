"""Token ids of whole texts in compact files, and back.

Ids are packed by Simple-8b (Anh and Moffat, 2010): each 64-bit word holds a
4-bit selector and as many ids as fit its other 60 bits at one width. A value
too wide for 60 bits is an escape: its word has selector 0, and its upper bits
stand apart. A block holds the ids of some whole texts with the offset of each,
so that a reader takes a block's words apart in a few numpy steps. Blocks are
rows of Parquet files, which any store that Spark reaches can hold.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from textframe.llm.hashing import U, small_batches
from textframe.llm.token_ids import SpacedWordEncoder, tokenizer_text, word_encoder

#: Values in a word, by selector from 1; each takes as many of the 60 bits as there are for it.
COUNTS = (60, 30, 20, 15, 12, 10, 8, 7, 6, 5, 4, 3, 2, 1)
#: Bytes of text in a block; a longer text is a block of its own.
BLOCK_BYTES = 1 << 20
BLOCK = "part int, first long, n long, ids array<long>, sizes array<long>, words binary, escapes binary"


def pack_words(values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The 64-bit words that hold ``values``, and the upper four bits of each escaped value."""
    n = len(values)
    values = np.concatenate([values.astype(U), np.zeros(COUNTS[0], U)])  # what follows the last value packs as zeros
    selector = np.zeros(n, np.int64)
    # How many values as wide as this one a word holds, and the least of that over the next values.
    fits = (60 // np.clip(np.frexp(values.astype(float))[1], 1, 61)).astype(np.uint8)
    least = fits[:n].copy()
    for count in range(1, COUNTS[0] + 1):
        np.minimum(least, fits[count - 1 : count - 1 + n], out=least)
        if count in COUNTS:
            selector[least >= count] = COUNTS.index(count) + 1
    steps, at, heads = np.array((1, *COUNTS))[selector].tolist(), 0, []
    while at < n:
        heads.append(at)
        at += steps[at]
    heads = np.array(heads, np.int64)
    chosen = selector[heads]
    words = (chosen.astype(U) << U(60)) | (values[heads] & U(2**60 - 1))
    for k, count in enumerate(COUNTS[:-1], 1):
        own = np.flatnonzero(chosen == k)
        for j in range(1, count):
            words[own] |= values[heads[own] + j] << U(j * (60 // count))
    return words, (values[heads[chosen == 0]] >> U(60)).astype(np.uint8)


def unpack_words(words: np.ndarray, escapes: np.ndarray, n: int) -> np.ndarray:
    """The ``n`` values that ``pack_words`` packed."""
    chosen = (words >> U(60)).astype(np.int64)
    size = np.array((1, *COUNTS))[chosen]
    heads = np.cumsum(size) - size
    out = np.zeros(int(size.sum()), U)
    for k, count in enumerate((1, *COUNTS)):
        own, width = np.flatnonzero(chosen == k), 60 // count
        for j in range(count):
            out[heads[own] + j] = (words[own] >> U(j * width)) & U(2**width - 1)
    out[heads[chosen == 0]] |= escapes.astype(U) << U(60)
    return out[:n]


def _encode(tokenizer, end_id: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder, part, first = word_encoder(tokenizer.value, SpacedWordEncoder), TaskContext.get().partitionId(), 0
        for batch in small_batches(batches, "text", BLOCK_BYTES):
            ids, rows = encoder.ids(batch.column("text"))
            ids = np.insert(ids, rows[1:], np.uint32(end_id))
            words, escapes = pack_words(ids)
            cells = part, first, len(ids), batch.column("id").to_pylist(), (np.diff(rows) + 1).tolist(), words.astype("<u8").tobytes(), escapes.tobytes()
            kinds = pa.int32(), pa.int64(), pa.int64(), pa.list_(pa.int64()), pa.list_(pa.int64()), pa.binary(), pa.binary()
            yield pa.record_batch([pa.array([x], kind) for x, kind in zip(cells, kinds)], ["part", "first", "n", "ids", "sizes", "words", "escapes"])
            first += len(ids)
    return run


def write_token_ids(docs: DataFrame, path: str, id_col: str = "doc_id", text_col: str = "text", tokenizer: str | None = None, end_id: int = 0) -> None:
    """Write the ids of every text to the new folder ``path``, in ascending order of ``id_col``.

    ``tokenizer`` is the path of a byte-level tokenizers file, by default
    ``byte_bpe_50k.json`` in ``TOKENIZER_DIR``. Each text's ids end with
    ``end_id``, so a null or empty text is that id alone. Rows without an id
    come first; rows of one id are ordered by text. Texts of any length stay
    whole. Further columns of ``docs`` are ignored.
    """
    shared = docs.sparkSession.sparkContext.broadcast(tokenizer_text(tokenizer, "byte_bpe_50k.json"))
    source = docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).alias("text"))
    source.repartitionByRange("id").sortWithinPartitions("id", "text").mapInArrow(_encode(shared, end_id), BLOCK).write.parquet(path)


def _decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for block in batch.to_pylist():
            ids = unpack_words(np.frombuffer(block["words"], "<u8"), np.frombuffer(block["escapes"], np.uint8), block["n"]).astype("<u4")
            ends = np.cumsum(block["sizes"])
            starts = ends - block["sizes"]
            data = ids.tobytes()
            texts = [data[4 * a : 4 * b] for a, b in zip(starts.tolist(), ends.tolist())]
            yield pa.record_batch(
                [pa.array([block["part"]] * len(texts), pa.int32()), pa.array(block["ids"], pa.int64()), pa.array(block["first"] + starts), pa.array(texts, pa.binary())],
                ["part", "id", "start", "token_ids"])


def read_token_ids(spark: SparkSession, path: str, id_col: str = "doc_id") -> DataFrame:
    """``(id_col, start, token_ids)`` of every text that ``write_token_ids`` wrote to ``path``.

    ``start`` counts the ids of all texts before; ``token_ids`` are
    little-endian unsigned 32-bit integers.
    """
    blocks = spark.read.schema(BLOCK).parquet(path)
    before = F.coalesce(F.sum("n").over(Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    parts = blocks.groupBy("part").agg(F.sum("n").alias("n")).select("part", before.alias("before"))  # a row for each file
    texts = blocks.mapInArrow(_decode, "part int, id long, start long, token_ids binary")
    return texts.join(F.broadcast(parts), "part").select(F.col("id").alias(id_col), (F.col("start") + F.col("before")).alias("start"), "token_ids")
