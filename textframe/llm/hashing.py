"""Word and shingle hashes of whole Arrow text columns, computed in numpy.

A batch of texts is one buffer of UTF-8 bytes, so words are found and hashed
for all its rows at once. Words are maximal runs of bytes other than ASCII
white space (space and 0x09-0x0D). A null text has no words.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

U = np.uint64
_BASE = U(0x9E3779B97F4A7C15)
_BYTES = np.random.RandomState(20240229).randint(0, 2**62, 256, dtype=np.int64).astype(U) * U(2) + U(1)
_FOLDED = _BYTES.copy()
_FOLDED[65:91] = _BYTES[97:123]
_SPACE = np.zeros(256, bool)
_SPACE[[32, 9, 10, 11, 12, 13]] = True
#: Every ASCII character but letters and digits parts words.
PUNCTUATION = np.array([b < 128 and not chr(b).isalnum() for b in range(256)])
_SEGMENT = 1 << 21


def mix(h: np.ndarray) -> np.ndarray:
    """Spread every input bit over all 64 output bits."""
    h = (h ^ (h >> U(33))) * U(0xFF51AFD7ED558CCD)
    h = (h ^ (h >> U(29))) * U(0xC4CEB9FE1A85EC53)
    return h ^ (h >> U(32))


def small_batches(batches: Iterator[pa.RecordBatch], column: str, most: int = 8 << 20) -> Iterator[pa.RecordBatch]:
    """The same rows in batches of about ``most`` bytes of text, so memory doesn't depend on text lengths."""
    for batch in batches:
        _, offsets = text_bytes(batch.column(column))
        start = 0
        while start < batch.num_rows:
            stop = max(start + 1, int(np.searchsorted(offsets, offsets[start] + most, side="right")) - 1)
            yield batch.slice(start, stop - start)
            start = stop


def text_bytes(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """All bytes of a string column and the n + 1 offsets of its rows (null: no bytes)."""
    column = (column.fill_null("") if column.null_count else column).cast(pa.large_string())
    if not len(column):
        return np.zeros(0, np.uint8), np.zeros(1, np.int64)
    _, places, data = column.buffers()
    offsets = np.frombuffer(places, np.int64)[column.offset : column.offset + len(column) + 1]
    raw = np.frombuffer(data, np.uint8) if data is not None and data.size else np.zeros(0, np.uint8)
    return raw[offsets[0] : offsets[-1]], offsets - offsets[0]


def word_spans(raw: np.ndarray, offsets: np.ndarray, gaps: np.ndarray = _SPACE) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Start and end byte of every word, and the n + 1 offsets of each row's words; ``gaps`` marks bytes between words."""
    inside = ~gaps[raw]
    first, last = inside.copy(), inside.copy()
    first[1:] &= ~inside[:-1]
    last[:-1] &= ~inside[1:]
    filled = np.diff(offsets) > 0
    begins, ends = offsets[:-1][filled], offsets[1:][filled] - 1
    first[begins] = inside[begins]
    last[ends] = inside[ends]
    starts = np.flatnonzero(first)
    return starts, np.flatnonzero(last) + 1, np.searchsorted(starts, offsets)


def hash_spans(raw: np.ndarray, starts: np.ndarray, ends: np.ndarray, fold: bool = True) -> np.ndarray:
    """A 64-bit hash of each span of bytes; ``fold`` makes A-Z equal to a-z."""
    table, out, k = _FOLDED if fold else _BYTES, np.zeros(len(starts), U), 0
    while k < len(starts):
        stop = max(k + 1, int(np.searchsorted(ends, starts[k] + _SEGMENT, side="right")))
        lengths = (ends[k:stop] - starts[k:stop]).astype(np.int64)
        heads = np.cumsum(lengths) - lengths
        place = np.arange(int(lengths.sum())) - np.repeat(heads, lengths)
        powers = np.cumprod(np.full(int(lengths.max()), _BASE, U), dtype=U)
        values = table[raw[place + np.repeat(starts[k:stop], lengths)]] * powers[place]
        out[k:stop] = mix(np.add.reduceat(values, heads) + lengths.astype(U))
        k = stop
    return out


def word_hashes(column: pa.Array, fold: bool = True, gaps: np.ndarray = _SPACE) -> tuple[np.ndarray, np.ndarray]:
    """The 64-bit hash of every word, in order, and the n + 1 offsets of each row's words."""
    raw, offsets = text_bytes(column)
    starts, ends, rows = word_spans(raw, offsets, gaps)
    return hash_spans(raw, starts, ends, fold), rows


def shingles(words: np.ndarray, rows: np.ndarray, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of each row's runs of ``width`` words and their n + 1 row offsets.

    A row with fewer words, but at least one, has its whole sequence as its
    only shingle; a row without words has none.
    """
    counts = np.diff(rows)
    kept = np.where(counts >= width, counts - width + 1, (counts > 0).astype(counts.dtype))
    out_rows = np.concatenate([[0], np.cumsum(kept)]).astype(np.int64)
    begin = np.arange(out_rows[-1]) - np.repeat(out_rows[:-1], kept) + np.repeat(rows[:-1], kept)
    length = np.repeat(np.minimum(counts, width), kept)
    padded, total = np.concatenate([words, np.zeros(width, U)]), np.zeros(len(begin), U)
    for k in range(width):
        total = total * _BASE + np.where(k < length, padded[begin + k], U(0))
    return mix(total + length.astype(U)), out_rows


def distinct_by_row(values: np.ndarray, rows: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Each row's distinct values in ascending order, and their n + 1 offsets."""
    owner = np.repeat(np.arange(len(rows) - 1), np.diff(rows))
    order = np.lexsort((values, owner))
    values, owner = values[order], owner[order]
    new = np.ones(len(values), bool)
    new[1:] = (values[1:] != values[:-1]) | (owner[1:] != owner[:-1])
    return values[new], np.searchsorted(owner[new], np.arange(len(rows)))


def to_lists(values: np.ndarray, rows: np.ndarray) -> pa.Array:
    """An Arrow list column with one list of signed longs per row."""
    return pa.LargeListArray.from_arrays(pa.array(rows, pa.int64()), pa.array(values.view(np.int64), pa.int64())).cast(pa.list_(pa.int64()))
