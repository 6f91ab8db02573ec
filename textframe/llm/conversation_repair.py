"""Cheapest repair of conversations whose turns are lost, doubled, cut or mislabelled.

A repair edits the messages so that their roles read: one system message at
most, then user and assistant in turn. The least cost of mending the rest of a
conversation depends only on the role written last, so it is a vector of four
numbers. By the Four-Russians method, vectors are normalised to their least
entry, which leaves few of them, and a table gives the change of each by every
block of ``WIDTH`` messages. A conversation is looked up block by block from
its end; then its blocks are expanded from the front, where at each message
the first letter of all cheapest edits is taken.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from functools import cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from textframe.session import SavedTable

DELETE, ADD, REROLE, CUT = 4, 3, 3, 3
#: The role written last: none, system, user or assistant. ``NEXT`` follows when a user or assistant message is written.
NONE, SYSTEM, USER, ASSISTANT = range(4)
NEXT = (USER, USER, ASSISTANT, USER)
NAMES = {USER: "user", ASSISTANT: "assistant"}
#: What is still to pay at the end: a conversation may only end after an assistant, or be empty.
END = (0, 2 * ADD, ADD, 0)
#: A message is 0 (filler), 1 (must go) or 2 + 2 * place of its role's initial here, and 1 more if its text is cut off.
INITIALS = "sua"
SYMBOLS, WIDTH = 10, 4
SPACE = " \t\n\x0b\f\r"


def _kept(last: int, symbol: int) -> int | None:
    """The role written last after keeping the message, if its role may stand there."""
    initial = (symbol - 2) // 2
    if initial == 0:
        return SYSTEM if last == NONE else None
    return NEXT[last] if (initial, NEXT[last]) in ((1, USER), (2, ASSISTANT)) else None


def _choices(last: int, symbol: int, after: tuple) -> Iterator[tuple[str, int, int]]:
    """(letter, cost with all that follows, role written last) of each edit of a message, by letter."""
    yield "D", DELETE + after[last], last
    if symbol > 1:
        cut, kept = CUT * (symbol % 2), _kept(last, symbol)
        if kept is not None:
            yield "K", cut + after[kept], kept
        yield "R", REROLE + cut + after[NEXT[last]], NEXT[last]


def _before(symbol: int, after: tuple) -> tuple:
    """What is to pay from before the message, from what is to pay after it."""
    costs = [min(c for _, c, _ in _choices(last, symbol, after)) for last in range(4)]
    for _ in range(3):
        costs = [min(c, ADD + costs[NEXT[last]]) for last, c in enumerate(costs)]
    return tuple(costs)


@cache
def tables() -> tuple[list[tuple], np.ndarray, list[int], list[int]]:
    """All normalised vectors (the first is that of the end), the vector before each message, and that and the cost before each block."""
    vectors, step, cost = [END], [], []
    for vector in vectors:
        row = [(0, vector)] + [(min(w), tuple(x - min(w) for x in w)) for w in (_before(s, vector) for s in range(1, SYMBOLS))]
        vectors += dict.fromkeys(v for _, v in row if v not in vectors)
        step.append([vectors.index(v) for _, v in row])
        cost.append([c for c, _ in row])
    step, cost = np.array(step), np.array(cost)
    blocks, costs = step, cost
    for _ in range(WIDTH - 1):
        blocks, costs = step[blocks], costs[..., None] + cost[blocks]
    return vectors, step, blocks.ravel().tolist(), costs.ravel().tolist()


@cache
def _edit(last: int, symbol: int, after: int) -> tuple[str, int]:
    """The first letters, in order of the alphabet, of the cheapest edits around a message, and the role written last."""
    letters, vector = "", tables()[0][after]
    if not symbol:
        return letters, last
    costs = _before(symbol, vector)
    while True:
        found = [(letter, now) for letter, cost, now in _choices(last, symbol, vector) if cost == costs[last]]
        if costs[last] == ADD + costs[NEXT[last]] and (not found or found[0][0] > "I"):
            letters, last = letters + "I", NEXT[last]
        else:
            return letters + found[0][0], found[0][1]


def cheapest_edits(symbols: np.ndarray) -> tuple[int, list[str], list[int]]:
    """The least cost; the letters of the edits at each message, and at the end; the role written last before each."""
    _, step, blocks, costs = tables()
    count = SYMBOLS**WIDTH
    filler = -len(symbols) % WIDTH
    parts = np.concatenate([np.zeros(filler, np.int64), symbols]).reshape(-1, WIDTH)
    cost, now, after = 0, 0, []
    for code in reversed((parts @ SYMBOLS ** np.arange(WIDTH)).tolist()):
        after.append(now)
        at = now * count + code
        cost, now = cost + costs[at], blocks[at]
    cost += tables()[0][now][NONE]
    last, letters, roles = NONE, [], []
    for part, vector in zip(parts.tolist(), reversed(after)):
        vectors = [vector]
        for symbol in part[:0:-1]:
            vectors.append(int(step[vectors[-1], symbol]))
        for symbol, vector in zip(part, reversed(vectors)):
            roles.append(last)
            edit, last = _edit(last, symbol, vector)
            letters.append(edit)
    return cost, [*letters[filler:], "I" * (END[last] // ADD)], [*roles[filler:], last]


REPORT = "gaps long, blank long, duplicate long, truncated long, illegal long, cost long, audit string"
EDITS = "array<struct<row: long, place: long, role: string>>"


def _repair(rows: pa.Table) -> pa.Table:
    """One conversation's report, and its messages after repair: the row each comes from (none if added) and its new role (none if kept)."""
    rows = rows.sort_by("row")
    turn = rows.column("turn").drop_null().to_numpy()
    gaps = int(turn.max() - turn.min()) + 1 - len(np.unique(turn)) if len(turn) else 0
    blank, cut = (rows.column(c).to_numpy() for c in ("blank", "cut"))
    again = np.ones(rows.num_rows, bool)
    again[np.unique(rows.column("content").to_numpy(), return_index=True)[1]] = False
    again &= ~blank
    cut = cut & ~blank & ~again
    initials = rows.column("initial").to_pylist()
    illegal = sum(a + b not in ("su", "ua", "au") for a, b in zip(initials, initials[1:]))
    kinds = {c: 2 + 2 * k for k, c in enumerate(INITIALS)}
    symbols = np.where(blank | again, 1, np.array([kinds.get(c, 8) for c in initials]) + cut)
    cost, letters, roles = cheapest_edits(symbols)
    messages = []
    for row, edits, last in zip([*rows.column("row").to_pylist(), None], letters, roles):
        for letter in edits:
            if letter in "IR":
                messages.append({"row": row if letter == "R" else None, "place": len(messages), "role": NAMES[NEXT[last]]})
                last = NEXT[last]
            elif letter == "K":
                messages.append({"row": row, "place": len(messages), "role": None})
    report = [gaps, int(blank.sum()), int(again.sum()), int(cut.sum()), illegal, cost, "".join(letters)]
    kind = pa.list_(pa.struct([("row", pa.int64()), ("place", pa.int64()), ("role", pa.string())]))
    return pa.table([rows.column("conv")[:1], *(pa.array([x]) for x in report), pa.array([messages], kind)], ["conv", *(c.split()[0] for c in REPORT.split(", ")), "messages"])


def repair_conversations(turns: DataFrame, conv_col: str = "conv_id") -> tuple[DataFrame, DataFrame]:
    """A report on each conversation, and its messages after the cheapest repair.

    ``turns`` has ``conv_col``, ``turn``, ``role`` and ``text``; messages go
    by turn (nulls first), then role, then text. A null role or text counts as
    one space, and rows without a conversation as one conversation. Each
    message has one fault at most: ``blank`` (white space only), else
    ``duplicate`` (role and text seen earlier there), else ``truncated`` (not
    ending in ``.``, ``!`` or ``?``). Blank and duplicate messages must go.

    The report has ``conv_col``, ``gaps`` (missing turn numbers), the faults'
    counts, ``illegal`` (neighbours whose roles don't follow each other),
    ``cost`` and ``audit``: a letter for each edit in order, K (keep, free), R
    (new role), D (delete) or I (add an empty message). Of equally cheap edits
    the first in ASCII order are taken. The messages have ``conv_col``,
    ``place`` from 0, ``role`` and ``text``. Texts are never gathered by
    conversation, only a few bytes for each message. Further columns are ignored.
    """
    role, text = (F.coalesce(F.col(c), F.lit(" ")) for c in ("role", "text"))
    ordered = turns.select(F.col(conv_col).cast("long").alias("conv"), F.col("turn").cast("long").alias("turn"), role.alias("role"), text.alias("text"))
    ordered = ordered.repartitionByRange("conv", "turn").sortWithinPartitions("conv", "turn", "role", "text")
    rows = SavedTable(ordered.withColumn("row", F.monotonically_increasing_id())).rows
    trimmed = F.rtrim("text", F.lit(SPACE))
    narrow = rows.select(
        "conv", "turn", "row", F.substring("role", 1, 1).alias("initial"), F.xxhash64("role", "text").alias("content"), (trimmed == "").alias("blank"),
        (~F.substring(trimmed, -1, 1).isin(".", "!", "?")).alias("cut"))
    repaired = SavedTable(narrow.groupBy("conv").applyInArrow(_repair, f"conv long, {REPORT}, messages {EDITS}")).rows
    edits = repaired.select("conv", F.inline("messages")).withColumnRenamed("role", "new")
    messages = edits.join(rows.select("row", "role", "text"), "row", "left").select(
        F.col("conv").alias(conv_col), "place", F.coalesce("new", "role").alias("role"), F.coalesce("text", F.lit("")).alias("text"))
    return repaired.drop("messages").withColumnRenamed("conv", conv_col), messages


def _digest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    now, digest = None, None
    for batch in batches:
        done = []
        for conv, line in zip(*(c.to_pylist() for c in batch.columns)):
            if digest is not None and conv == now:
                digest.update(b"\n" + line.encode())
            else:
                if digest is not None:
                    done.append((now, digest.hexdigest()))
                now, digest = conv, hashlib.sha256(line.encode())
        yield pa.record_batch([pa.array([c for c, _ in done], pa.int64()), pa.array([d for _, d in done], pa.string())], ["conv", "sha256"])
    if digest is not None:
        yield pa.record_batch([pa.array([now], pa.int64()), pa.array([digest.hexdigest()])], ["conv", "sha256"])


def conversation_digests(messages: DataFrame, conv_col: str = "conv_id") -> DataFrame:
    """``(conv_col, sha256)`` of each conversation's ``role:text`` lines by ``place``, joined by newlines; texts stream by one at a time."""
    lines = messages.select(F.col(conv_col).alias("conv"), "place", F.concat_ws(":", "role", "text").alias("line"))
    sorted_lines = lines.repartition("conv").sortWithinPartitions("conv", "place").select("conv", "line")
    return sorted_lines.mapInArrow(_digest, "conv long, sha256 string").withColumnRenamed("conv", conv_col)
