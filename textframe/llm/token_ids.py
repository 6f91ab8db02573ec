"""Token ids of whole texts by a public tokenizer file, word by word.

Tokens never cross from one word into the next in the tokenizers this
serves, so words are safe places to cut texts of any length, and each distinct
one needs encoding only once per Python worker.
"""

from __future__ import annotations

import os
import re
import sys
import types

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from textframe.llm.hashing import U, hash_spans, text_bytes, word_spans

#: Words of Latin letters, then ASCII marks that no special token and no English ending begins with.
PLAIN = re.compile(r"((?: ?[A-Za-zÀ-ÖØ-öø-ÿ]+)?)([-!#$%&()*+,./:;=?@]*)")
PROBES = ["Plain", "çà", "ÉÑ.", "Straße!!", "x", "word...", "(", "thingation,", "ñandúÿ"]
SPACED_PROBES = [*PROBES, " Plain", " çà!", " ÉÑ"]
#: Distinct words that a worker remembers; beyond it, it starts anew.
REMEMBERED = 4_000_000


def tokenizer_text(path: str | None = None, default: str = "word_bpe_49k.json") -> str:
    """The tokenizer file as text, to send to the tasks; by default the file of that name in ``TOKENIZER_DIR``."""
    with open(path or os.path.join(os.environ["TOKENIZER_DIR"], default), encoding="utf-8") as f:
        return f.read()


def _byte_letters() -> dict[int, str]:
    """For str.translate: Latin letters as the printable characters that stand for their UTF-8 bytes in byte-level vocabularies."""
    hidden = [b for b in range(256) if not (33 <= b <= 126 or 161 <= b <= 172 or 174 <= b <= 255)]
    shown = {b: chr(256 + hidden.index(b)) if b in hidden else chr(b) for b in range(256)}
    return {c: "".join(shown[b] for b in chr(c).encode()) for c in range(0xC0, 0x100)}


class WordEncoder:
    """Ids of each word of a text column, from ids of distinct words met so far."""

    _spans, _probes = staticmethod(word_spans), PROBES

    def __init__(self, tokenizer: str):
        from tokenizers import Tokenizer

        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        self._tokenizer = Tokenizer.from_str(tokenizer)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        self._letters = _byte_letters()
        self._plain = True
        self._plain = all(self._encode([x])[0] == self._tokenizer.encode(x, add_special_tokens=False).ids for x in self._probes)
        self._forget()

    def _encode(self, words: list[str]) -> list[list[int]]:
        """Ids of each word. Plain words go straight to the model, if that gives what the whole tokenizer gives."""
        out, rest, model, marks = [], [], self._tokenizer.model.tokenize, {"": []}
        for k, word in enumerate(words):
            found = self._plain and PLAIN.fullmatch(word)
            if found:
                letters, end = found.groups()
                if end not in marks:
                    marks[end] = [t.id for t in model(end)]
                out.append([t.id for t in model(self._shown(letters))] + marks[end] if letters else marks[end])
            else:
                out.append([])
                rest.append(k)
        for k, x in zip(rest, self._tokenizer.encode_batch_fast([words[k] for k in rest], add_special_tokens=False)):
            out[k] = x.ids
        return out

    def _shown(self, letters: str) -> str:
        """Letters as the model's vocabulary spells them."""
        return letters.lower() if letters.isascii() else letters.lower().translate(self._letters)

    def _forget(self) -> None:
        self._keys, self._begin, self._size = np.zeros(0, U), np.zeros(0, np.int64), np.zeros(0, np.int32)
        self._ids, self._used = np.zeros(1 << 16, np.uint32), 0

    def _learn(self, keys: np.ndarray, words: list[str]) -> None:
        found = self._encode(words)
        size = np.array([len(x) for x in found], np.int32)
        ids = np.array([i for x in found for i in x], np.uint32)
        if self._used + len(ids) > len(self._ids):
            self._ids = np.concatenate([self._ids, np.zeros(max(len(self._ids), len(ids)), np.uint32)])
        self._ids[self._used : self._used + len(ids)] = ids
        begin = self._used + np.cumsum(size) - size
        self._used += len(ids)
        at = np.searchsorted(self._keys, keys)
        self._keys, self._begin, self._size = np.insert(self._keys, at, keys), np.insert(self._begin, at, begin), np.insert(self._size, at, size)

    def _places(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        raw, offsets = text_bytes(texts)
        starts, ends, rows = self._spans(raw, offsets)
        distinct, first, inverse = np.unique(hash_spans(raw, starts, ends, fold=False), return_index=True, return_inverse=True)
        if len(self._keys) > REMEMBERED:
            self._forget()
        at = np.searchsorted(self._keys, distinct)
        new = np.ones(len(distinct), bool)
        inside = at < len(self._keys)
        new[inside] = self._keys[at[inside]] != distinct[inside]
        if new.any():
            data = raw.tobytes()
            self._learn(distinct[new], [data[s:e].decode() for s, e in zip(starts[first[new]].tolist(), ends[first[new]].tolist())])
            at = np.searchsorted(self._keys, distinct)
        return at[inverse], rows

    def counts(self, texts: pa.Array) -> np.ndarray:
        """Number of tokens of each text; a null text has none."""
        at, rows = self._places(texts)
        sums = np.concatenate([[0], np.cumsum(self._size[at], dtype=np.int64)])
        return sums[rows[1:]] - sums[rows[:-1]]

    def ids(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """All ids in order, and the n + 1 offsets of each text's ids."""
        at, rows = self._places(texts)
        size = self._size[at].astype(np.int64)
        ends = np.concatenate([[0], np.cumsum(size)])
        place = np.arange(ends[-1]) + np.repeat(self._begin[at] - ends[:-1], size)
        return self._ids[place], ends[rows]


def spaced_word_spans(raw: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Like ``word_spans``, but spans cover every byte: a word takes the one space before it along.

    Other white space before a word is one span and its last character
    another; white space that ends a text is one span.
    """
    starts, ends, _ = word_spans(raw, offsets)
    first = np.zeros(len(raw) + 1, bool)
    first[offsets] = True
    spaced = starts[~first[starts]]
    first[ends] = True
    first[spaced - 1] = True
    first[spaced[raw[spaced - 1] != 32]] = True
    begins = np.flatnonzero(first[:-1])
    return begins, np.append(begins[1:], len(raw))[: len(begins)], np.searchsorted(begins, offsets)


class SpacedWordEncoder(WordEncoder):
    """For byte-level tokenizers that keep white space, each space with the word after it.

    Texts with white space beyond ASCII or with special tokens' strings are encoded whole.
    """

    _spans, _probes = staticmethod(spaced_word_spans), SPACED_PROBES

    def __init__(self, tokenizer: str):
        super().__init__(tokenizer)
        special = [re.escape(t.content) for t in self._tokenizer.get_added_tokens_decoder().values()]
        self._whole = "|".join(["[\u0085\u00a0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000]", *special])

    def _shown(self, letters: str) -> str:
        return (letters if letters.isascii() else letters.translate(self._letters)).replace(" ", chr(256 + 32))

    def counts(self, texts: pa.Array) -> np.ndarray:
        return np.diff(self.ids(texts)[1])

    def ids(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        texts = texts.fill_null("")
        odd = pc.match_substring_regex(texts, self._whole)
        ids, rows = super().ids(pc.if_else(odd, "", texts))
        at = np.flatnonzero(odd.to_numpy(zero_copy_only=False))
        if not len(at):
            return ids, rows
        found = [x.ids for x in self._tokenizer.encode_batch(texts.take(pa.array(at)).to_pylist(), add_special_tokens=False)]
        size = np.zeros(len(rows), np.int64)
        size[at + 1] = [len(x) for x in found]
        return np.insert(ids, np.repeat(rows[at], size[at + 1]), np.array([i for x in found for i in x], np.uint32)), rows + np.cumsum(size)


def word_encoder(tokenizer: str, kind: type[WordEncoder] = WordEncoder) -> WordEncoder:
    """The worker's encoder for this tokenizer; it outlives the task, so later tasks know its words."""
    kept = sys.modules.setdefault("textframe_encoders", types.ModuleType("textframe_encoders")).__dict__
    key = f"{kind.__name__} {hash(tokenizer)}"
    if key not in kept:
        kept[key] = kind(tokenizer)
    return kept[key]
