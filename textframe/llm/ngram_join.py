"""Near-duplicate texts: an exact Jaccard join on sets of word n-grams.

If two sets link at threshold t, then under any one global order of the
n-grams the first ``n - ceil(t * n) + 1`` of each set share a member. A pair
is verified only if it passes this test under several orders.

Orders that begin with the rarest n-grams cost little: an n-gram that no
other text holds cannot be shared. So most texts are settled by the first
order, which ranks a fixed part of all n-grams first: a text with enough
n-grams of its own there has no partner. The rest are compared under orders
made from their own counts. Candidates that agree on a leading text are
verified in blocks of bounded size, a task for each pair of blocks; the few
candidates across such groups are joined as pairs.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from textframe.llm.components import connected_components
from textframe.llm.hashing import U, distinct_by_row, mix, shingles, small_batches, to_lists, word_hashes
from textframe.session import SavedTable

#: Rows up to which a table of (id, two longs) is sent to every task.
BROADCAST_ROWS = 1_000_000
#: N-grams, and texts, in one block of candidates.
BLOCK_NGRAMS, BLOCK_TEXTS = 1_000_000, 2048


def _sets(texts: pa.Array, width: int) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """N-grams by row, their offsets, and a key of two longs that equal sets share."""
    grams, rows = distinct_by_row(*shingles(*word_hashes(texts), width))
    sums = [np.concatenate([np.zeros(1, U), np.cumsum(x, dtype=U)]) for x in (grams, mix(grams + U(1)))]
    return grams, rows, *(s[rows[1:]] - s[rows[:-1]] for s in sums)


def _first_order(width: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in small_batches(batches, "text"):
            grams, rows, k1, k2 = _sets(batch.column("text"), width)
            early = (grams >> U(61)) < 3  # three eighths of all n-grams rank first
            ends = np.concatenate([[0], np.cumsum(early)])[rows]
            yield pa.record_batch(
                [batch.column("id"), pa.array(np.diff(rows)), pa.array(k1.view(np.int64)), pa.array(k2.view(np.int64)), to_lists(grams[early], ends)],
                ["id", "n", "k1", "k2", "early"],
            )
    return run


def _whole_sets(width: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in small_batches(batches, "text"):
            grams, rows, k1, k2 = _sets(batch.column("text"), width)
            out = pa.record_batch([batch.column("node"), to_lists(grams, rows)], ["node", "grams"])
            same = (k1.view(np.int64) == batch.column("k1").to_numpy()) & (k2.view(np.int64) == batch.column("k2").to_numpy())
            yield out.filter(pa.array(same))
    return run


def _overlaps(lists: list[np.ndarray]) -> np.ndarray:
    """How many members each pair of lists shares."""
    values, owner = np.concatenate(lists), np.repeat(np.arange(len(lists)), [len(x) for x in lists])
    _, column, count = np.unique(values, return_inverse=True, return_counts=True)
    shared = count[column] > 1
    owner, column = owner[shared], np.unique(column[shared], return_inverse=True)[1]
    order = np.argsort(column, kind="stable")
    owner, column, out = owner[order], column[order], np.zeros((len(lists), len(lists)), np.float32)
    for low in range(0, int(column[-1]) + 1 if len(column) else 0, 4096):
        a, b = np.searchsorted(column, [low, low + 4096])
        block = np.zeros((len(lists), 4096), np.float32)
        block[owner[a:b], column[a:b] - low] = 1
        out += block @ block.T
    return out


def _linked_in_block(percent: int):
    """Links within one pair of blocks, as a star around the first text of each linked group."""
    def run(table: pa.Table) -> pa.Table:
        table = table.combine_chunks().sort_by("node")
        nodes = table.column("node").to_numpy()
        get = lambda name: [x.values.to_numpy() for x in table.column(name)]
        close = np.ones((len(nodes), len(nodes)), bool)
        for order in ("first", "second", "third"):
            close &= _overlaps(get(order)) > 0
        np.fill_diagonal(close, False)
        grams = get("grams")
        size = np.array([len(x) for x in grams], float)
        if close.sum() > 8 * len(nodes):
            common = _overlaps(grams)
            close &= 100 * common >= percent * (size[:, None] + size - common)
        else:
            for i, j in np.argwhere(np.triu(close)):
                common = len(np.intersect1d(grams[i], grams[j], assume_unique=True))
                close[i, j] = close[j, i] = 100 * common >= percent * (size[i] + size[j] - common)
        a, b, left = [], [], np.ones(len(nodes), bool)
        for i in range(len(nodes)):
            if left[i]:
                reached = np.zeros(len(nodes), bool)
                front = np.arange(len(nodes)) == i
                while front.any():
                    reached |= front
                    front = close[front].any(axis=0) & ~reached
                left &= ~reached
                reached[i] = False
                a += nodes[reached].tolist()
                b += [int(nodes[i])] * int(reached.sum())
        return pa.table({"a": pa.array(a, pa.int64()), "b": pa.array(b, pa.int64())})
    return run


def _prefix(order: Column) -> Column:
    ranked = F.array_sort(F.transform("shared", lambda x: F.struct(order(x).alias("rank"), x["gram"].alias("gram"))))
    return F.slice(ranked, 1, F.col("room")).getField("gram")


def _room(n: str, percent: int) -> Column:
    """Length of the prefix in which linked sets must share a member."""
    return (F.col(n) - F.ceil(F.col(n) * percent / 100) + 1).cast("int")


def _candidates(docs: DataFrame, signatures: DataFrame, width: int, percent: int) -> DataFrame:
    """One row per distinct set that may have a partner: (k1, k2, node, id)."""
    early = signatures.select("row", F.explode("early").alias("gram"))
    shared = early.groupBy("gram").count().where("count > 1").select("gram")
    hits = early.join(shared, "gram").groupBy("row").agg(F.count("*").alias("hits"))
    own = F.size("early") - F.coalesce("hits", F.lit(0))
    rest = signatures.join(hits, "row", "left").where((F.col("n") > 0) & (own < _room("n", percent)))
    return rest.groupBy("k1", "k2").agg(F.min("row").alias("node"), F.min_by("id", "row").alias("id"))


def near_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", width: int = 5, percent: int = 75) -> DataFrame:
    """``(id_col, n_shingles, component_id)``, one row per row of ``docs``.

    Words are runs of characters other than ASCII white space, with A-Z as
    a-z. Two texts link if their sets of ``width``-word n-grams have
    ``100 * intersection >= percent * union``; a text of fewer words is one
    n-gram. ``component_id`` is the smallest id that links reach, the row's
    own included. A null, empty or blank text has no n-grams and no links.
    Rows with a null id link like others, but their id counts only if their
    component has no other; repeated ids are separate rows. Further columns
    of ``docs`` are ignored.
    """
    source = docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).alias("text"))
    signatures = SavedTable(
        source.mapInArrow(_first_order(width), "id long, n long, k1 long, k2 long, early array<long>")
        .withColumn("row", F.monotonically_increasing_id())
    )
    classes = SavedTable(_candidates(docs, signatures.rows, width, percent))
    keys = classes.rows.select("k1", "k2", "node", F.col("id").alias("key"))
    if classes.rows.count() <= BROADCAST_ROWS:
        keys = F.broadcast(keys)
    sets = SavedTable(
        source.join(keys, F.col("id").eqNullSafe(F.col("key"))).select("node", "k1", "k2", "text")
        .mapInArrow(_whole_sets(width), "node long, grams array<long>").dropDuplicates(["node"])
    )

    grams = sets.rows.select("node", F.size("grams").alias("n"), F.explode("grams").alias("gram"))
    known = grams.groupBy("gram").agg(F.count("*").alias("df")).where("df > 1")
    prefixes = SavedTable(
        grams.join(known, "gram").groupBy("node", "n").agg(F.collect_list(F.struct("df", "gram")).alias("shared"))
        .withColumn("own", F.col("n") - F.size("shared"))
        .withColumn("room", (_room("n", percent) - F.col("own")).cast("int")).where("room > 0")
        .select(
            "node", "n", "own",
            _prefix(lambda x: x["df"] * 1.0).alias("first"),
            _prefix(lambda x: F.floor(F.log2(x["df"])) + F.abs(F.hash(x["gram"], F.lit(2)) / 2.0**33)).alias("second"),
            _prefix(lambda x: F.floor(F.log2(x["df"]) / 2) + F.abs(F.hash(x["gram"], F.lit(3)) / 2.0**33)).alias("third"),
        )
    )
    # The leader of an n-gram is the text with the smallest share of n-grams of its own; a text follows
    # the leader it meets most often, and that leader's own leader.
    members = prefixes.rows.select("node", F.struct((F.col("own") / F.col("n")).alias("share"), "node").alias("place"), F.explode("first").alias("gram"))
    leaders = members.groupBy("gram").agg(F.min("place")["node"].alias("leader"), F.count("*").alias("texts")).where("texts > 1")
    votes = members.join(leaders, "gram").groupBy("node", "leader").count()
    followed = SavedTable(votes.groupBy("node").agg(F.max(F.struct("count", -F.col("leader")))["col2"].alias("minus")).select("node", (-F.col("minus")).alias("leader")))
    above = followed.rows.select(F.col("node").alias("leader"), F.col("leader").alias("top"))
    groups = SavedTable(followed.rows.join(above, "leader", "left").select("node", F.coalesce("top", "leader").alias("home")))

    texts = groups.rows.join(prefixes.rows, "node").join(sets.rows, "node")
    sizes = groups.rows.join(prefixes.rows.select("node", "n"), "node").groupBy("home").agg(
        F.greatest(F.ceil(F.sum("n") / BLOCK_NGRAMS), F.ceil(F.count("*") / BLOCK_TEXTS)).cast("int").alias("blocks"), F.count("*").alias("texts")
    ).where("texts > 1")
    block = F.pmod(F.xxhash64("node"), F.col("blocks")).cast("int")
    pairs = (
        texts.join(sizes, "home").withColumn("block", block)
        .withColumn("other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
        .select("home", F.least("block", "other").alias("i"), F.greatest("block", "other").alias("j"), "node", "first", "second", "third", "grams")
    )
    within = pairs.groupBy("home", "i", "j").applyInArrow(_linked_in_block(percent), "a long, b long")

    # Candidates across groups: every such pair has a text outside the n-gram's largest group.
    placed = prefixes.rows.select("node", "n", F.explode("first").alias("gram")).join(groups.rows, "node")
    main = placed.groupBy("gram", "home").count().groupBy("gram").agg(F.max_by("home", "count").alias("main"), F.count("*").alias("homes")).where("homes > 1")
    mixed = placed.join(main.select("gram", "main"), "gram")
    x = mixed.where("home <> main").select("gram", F.col("node").alias("a"), F.col("n").alias("na"), F.col("home").alias("ha"), "main")
    y = mixed.select("gram", F.col("node").alias("b"), F.col("n").alias("nb"), F.col("home").alias("hb"))
    across = x.join(y, "gram").where(
        (F.col("ha") != F.col("hb")) & ((F.col("hb") == F.col("main")) | (F.col("a") < F.col("b")))
        & (100 * F.least("na", "nb") >= percent * F.greatest("na", "nb"))
    ).select("a", "b").distinct()
    for side in ("a", "b"):
        across = across.join(prefixes.rows.select(F.col("node").alias(side), F.col("second").alias(f"second_{side}"), F.col("third").alias(f"third_{side}")), side)
    across = across.where(F.arrays_overlap("second_a", "second_b") & F.arrays_overlap("third_a", "third_b")).select("a", "b")
    for side in ("a", "b"):
        across = across.join(sets.rows.select(F.col("node").alias(side), F.col("grams").alias(f"grams_{side}")), side)
    common = F.size(F.array_intersect("grams_a", "grams_b"))
    across = across.where(100 * common >= percent * (F.size("grams_a") + F.size("grams_b") - common)).select("a", "b")

    linked = connected_components(within.union(across))
    for table in (sets, prefixes, followed, groups):
        table.drop()
    roots = classes.rows.join(linked, "node", "left").select("k1", "k2", F.coalesce("component", "node").alias("root"))
    # Texts without a partner get negative keys of their own, so that the next join doesn't send them to one task.
    alone = -1 - F.pmod("k1", F.lit(2**62))
    rows = signatures.rows.select("id", "n", "k1", "k2").join(roots, ["k1", "k2"], "left").withColumn("root", F.coalesce("root", alone))
    least = rows.where("root >= 0").groupBy("root").agg(F.min("id").alias("least"), F.count("*").alias("rows")).where("rows > 1")
    return rows.join(least, "root", "left").select(F.col("id").alias(id_col), F.col("n").alias("n_shingles"), F.coalesce("least", "id").alias("component_id"))
