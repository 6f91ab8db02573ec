"""Token files, the filter audit and conversation repair against plain versions. All texts and chat turns here are made up for the tests."""

from __future__ import annotations

import itertools
import random
import re

import numpy as np
import pytest

from textframe.llm import text_trie
from textframe.llm.conversation_repair import cheapest_edits, conversation_digests, repair_conversations
from textframe.llm.filter_audit import FILTERS, audit_filters
from textframe.llm.text_trie import Trie, mark_copies
from textframe.llm.token_files import pack_words, read_token_ids, unpack_words, write_token_ids
from textframe.llm.token_ids import SpacedWordEncoder, tokenizer_text

TEXTS = [None, "", " a", "a  b ", " \n x", "x \n\ny ", "x  <|endoftext|> y", "a\r\n\tb", "it's 's  's", "a　b  c", "Über 1 000,00  €\x1c z", "long " * 30_000]


@pytest.mark.parametrize("most", [1, 2, 50_000, 2**40, 2**63 - 1])
def test_packed_words_round_trip(most):
    draw = np.random.RandomState(3)
    for n in (0, 1, 59, 60, 61, 3000):
        values = draw.randint(0, most, n, dtype=np.int64).astype(np.uint64)
        values[1::50] = 2**64 - 1  # needs an escape
        assert (unpack_words(*pack_words(values), n) == values).all()


def test_token_files_hold_what_the_tokenizer_gives(spark, tmp_path):
    tokenizer = SpacedWordEncoder(tokenizer_text(None, "byte_bpe_50k.json"))._tokenizer
    rows = [(100 - k, t, "x") for k, t in enumerate(TEXTS)] + [(3, "again", "x"), (3, "again", "x"), (None, "no id", "x")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, part string").repartition(3)
    write_token_ids(docs, str(tmp_path / "ids"))
    want, start = [], 0
    for i, text, _ in sorted(rows, key=lambda r: (r[0] is not None, r[0] or 0)):
        ids = [*tokenizer.encode(text or "", add_special_tokens=False).ids, 0]
        want.append((i, start, ids))
        start += len(ids)
    found = read_token_ids(spark, str(tmp_path / "ids")).orderBy("start").collect()
    assert [(r.doc_id, r.start, np.frombuffer(r.token_ids, "<u4").tolist()) for r in found] == want
    write_token_ids(docs.limit(0), str(tmp_path / "none"))
    assert read_token_ids(spark, str(tmp_path / "none")).count() == 0


def test_trie_keeps_the_least_id_of_each_text():
    random.seed(2)
    rows = [(random.randrange(40), bytes(random.choices(b"ab", k=random.randrange(6)))) for _ in range(300)]
    trie, copies = Trie(), []
    for k, (i, text) in enumerate(rows):
        copies += trie.insert(text, i, k)
    least = {text: min(i for i, t in rows if t == text) for _, text in rows}
    assert sorted(k for _, k, _ in copies) == [k for k, (i, t) in enumerate(rows) if i > least[t]]
    assert sorted(k for _, k, _ in trie.firsts()) == [k for k, (i, t) in enumerate(rows) if i == least[t]]


def test_copies_over_many_ranges(spark, monkeypatch):
    monkeypatch.setattr(text_trie, "RANGE_BYTES", 400)
    random.seed(4)
    rows = [(k, "the same beginning " * 3 + str(random.randrange(150)), str(k)) for k in range(300)] + [(None, "the same beginning", "n"), (999, None, "z"), (998, "", "y")]
    docs = spark.createDataFrame(rows, "id long, text string, name string").repartition(4)
    assert len(text_trie.range_cuts(docs.select("text"))) > 3
    least = {}
    for i, text, _ in rows[:300]:
        least.setdefault(text, i)
    want = {str(k): least[t] < k for k, t, _ in rows[:300]} | {"n": False, "z": True, "y": False}
    assert {r.row: r.copy for r in mark_copies(docs, "id", "text", "name").collect()} == want


def test_filter_audit(spark):
    random.seed(6)
    words = lambda n, kinds: " ".join(str(random.randrange(kinds)) + "w" for _ in range(n))
    texts = [None, "", words(250, 9000), words(250, 20), words(250, 9000) + " $5", "LOUD " * 210, words(250, 9000).upper(), words(30, 90)]
    rows = [(k, random.choice(texts), random.choice(["a", "b b", None]), 1) for k in range(60)] + [(7, texts[2], "a", 1)]
    labels = [(k, k % 2, int(k % 3 == 0)) for k in range(0, 60, 2)] + [(2, None, None), (4, 1, 0)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string, mask int")
    found = {(r.part, r.filter_order, r.step): tuple(r)[3:] for r in audit_filters(docs, spark.createDataFrame(labels, "doc_id long, quality int, toxic int")).collect()}

    least = {t: min(i for i, u, *_ in rows if (u or "") == t) for t in {r[1] or "" for r in rows}}
    good, toxic = ({i for i, *x in labels if x[k]} for k in (0, 1))
    fails = []
    for i, text, _, _ in rows:
        text = text or ""
        w = text.split()
        tests = [len(w) < 200, 2 * len(set(w)) < len(w), 100 * len(re.findall("[A-Z]", text)) > 2 * len(text), "$" in text, least[text] < i]
        fails.append({letter for letter, t in zip(FILTERS, tests) if t})
    for part in ("a", "b b", ""):
        own = [k for k, r in enumerate(rows) if (r[2] or "") == part]
        total, want = dict.fromkeys(FILTERS, 0), {}
        for order in itertools.permutations(FILTERS):
            left = list(own)
            for step, letter in enumerate(order, 1):
                out = [k for k in left if letter in fails[k]]
                before = sum(letter in fails[k] for k in own if k not in left)
                left = [k for k in left if k not in out]
                total[letter] += len(out)
                want[part, "".join(order), step] = (
                    len(left), len(out), before, sum(fails[k] == {letter} for k in own), sum(rows[k][0] in good for k in out), sum(rows[k][0] in toxic for k in out))
        assert {k: found[k] for k in want} == {k: (*v, total[k[1][k[2] - 1]]) for k, v in want.items()}
    assert len(found) == 3 * 600
    assert audit_filters(docs.limit(0), spark.createDataFrame(labels, "doc_id long, quality int, toxic int")).count() == 0


def every_repair(symbols: list[int]) -> tuple[int, str]:
    """The cheapest and then first in order of all edits, by trying every one."""
    best = (10**6, "")

    def go(at: int, last: str, cost: int, letters: str) -> None:
        nonlocal best
        if cost > best[0]:
            return
        if at == len(symbols) and last in ("", "a"):
            best = min(best, (cost, letters))
        following = "a" if last == "u" else "u"
        if letters[-2:] != "II":
            go(at, following, cost + 3, letters + "I")
        if at < len(symbols):
            go(at + 1, last, cost + 4, letters + "D")
            if symbols[at] > 1:
                role, cut = "suax"[symbols[at] // 2 - 1], 3 * (symbols[at] % 2)
                if role == following or (role, last) == ("s", ""):
                    go(at + 1, role, cost + cut, letters + "K")
                go(at + 1, following, cost + cut + 3, letters + "R")

    go(0, "", 0, "")
    return best


def test_cheapest_edits():
    random.seed(1)
    for _ in range(400):
        symbols = [random.choice([1, 2, 3, 4, 4, 5, 6, 6, 7, 8, 9]) for _ in range(random.randrange(7))]
        cost, letters, _ = cheapest_edits(np.array(symbols, np.int64))
        assert (cost, "".join(letters)) == every_repair(symbols)


def test_repaired_conversations(spark):
    turns = [
        (1, 0, "system", "Be kind."), (1, 1, "user", "Hello?"), (1, 2, "assistant", "Hi."), (1, 2, "assistant", "Hi."), (1, 5, "user", "And now"),
        (2, None, None, None), (3, 0, "assistant", "Well."), (None, 0, "user", "Yes."), (None, 1, "assistant", "No."),
    ]
    report, messages = repair_conversations(spark.createDataFrame([(*t, 0) for t in turns], "conv_id long, turn long, role string, text string, row int"))
    assert {r.conv_id: tuple(r)[1:] for r in report.collect()} == {
        1: (2, 0, 1, 1, 1, 8, "KKKDD"), 2: (0, 1, 0, 0, 0, 4, "D"), 3: (0, 0, 0, 0, 0, 3, "IK"), None: (0, 0, 0, 0, 0, 0, "KK")}
    assert [tuple(r)[1:] for r in messages.where("conv_id = 3").orderBy("place").collect()] == [(0, "user", ""), (1, "assistant", "Well.")]
    whole = spark.createDataFrame([("system:Be kind.\nuser:Hello?\nassistant:Hi.",)], "t string").selectExpr("sha2(t, 256)").first()[0]
    digests = {r.conv_id: r.sha256 for r in conversation_digests(messages).collect()}
    assert digests[1] == whole and set(digests) == {1, 3, None}
    assert repair_conversations(spark.createDataFrame([], "conv_id long, turn long, role string, text string"))[0].count() == 0
