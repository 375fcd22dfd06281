"""SentencePiece encoding and decoding with a table of last tokens.

In merge-based tokenisation every prefix of a text has one encoding, so its
last token is unique.  The table stores that token for each prefix: of the
vocabulary pieces that end there (found by an automaton) it is the one that
can follow the last token of the prefix before it.  Whether one token can
follow another depends on the two alone: undoing their merges, latest first,
must not show a merge across the border that would have come earlier.  The ids
are read off the table backwards.
"""

from __future__ import annotations

import os
import re
from array import array
from collections.abc import Callable
from functools import cache

import ahocorasick
import numpy as np
import pyarrow as pa
import sentencepiece
from pyspark.sql import DataFrame

from ledgerflow.llm.batches import with_columns

SPACE = "▁"
MEMO_WORDS = 500_000
MEMO_PAIRS = 400_000
START = -float("inf")


def default_model() -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")


class Memo(dict):
    """Computes a value the first time it is asked for."""

    def __init__(self, compute: Callable[[str], bytes], known: dict[str, bytes] | None = None):
        super().__init__(known or {})
        self.compute = compute

    def __missing__(self, key: str) -> bytes:
        value = self[key] = self.compute(key)
        return value


class PieceEncoder:
    """Encodes with the vocabulary and merge order of a SentencePiece BPE model with byte fallback."""

    def __init__(self, path: str):
        self.model = sentencepiece.SentencePieceProcessor(model_file=path)
        ids = range(self.model.get_piece_size())
        plain = [i for i in ids if not (self.model.is_control(i) or self.model.is_unknown(i) or self.model.is_byte(i) or self.model.is_unused(i))]
        self.texts = {i: self.model.id_to_piece(i) for i in plain}
        self.ids = {text: i for i, text in self.texts.items()}
        self.bytes = [self.model.piece_to_id(f"<0x{b:02X}>") for b in range(256)]
        self.late = {i: START if len(t) == 1 else -self.model.get_score(i) for i, t in self.texts.items()}
        unknown = {c for t in self.texts.values() for c in t if c not in self.ids}
        if unknown:
            raise ValueError(f"pieces use characters that are no pieces: {sorted(unknown)[:5]}")
        self.words = re.compile(f"{SPACE}*[^{SPACE}]+|{SPACE}+")
        if any(re.search(f"[^{SPACE}]{SPACE}", t) for t in self.texts.values()):
            self.words = re.compile("(?s).+")
        self.halves = {i: self._halves(t) for i, t in self.texts.items() if len(t) > 1}
        self.sizes = {i: len(t) for i, t in self.texts.items()}
        self.known = {t for t in self.ids if len(t) == 1}
        known = "".join(map(re.escape, sorted(self.known)))
        self.runs = re.compile(f"(?s)[{known}]+|[^{known}]+")
        self.automaton = ahocorasick.Automaton()
        for i, text in self.texts.items():
            if self.halves.get(i, True):
                self.automaton.add_word(text, (len(text), i))
        self.automaton.make_automaton()
        self.pairs: dict[int, bool] = {}
        self.memo = Memo(self._word)

    def _halves(self, text: str) -> tuple[int, int] | None:
        """The two tokens whose merge completes ``text``, or None if merging never gets there."""
        parts = list(text)
        while len(parts) > 2:
            merges = [(self.late[i], k) for k in range(len(parts) - 1) if (i := self.ids.get(parts[k] + parts[k + 1])) is not None]
            if not merges:
                return None
            k = min(merges)[1]
            parts[k : k + 2] = [parts[k] + parts[k + 1]]
        return self.ids[parts[0]], self.ids[parts[1]]

    def _follows(self, a: int, b: int) -> bool:
        """Whether merging the text of ``a`` and ``b`` leaves the two side by side."""
        limit, after = float("inf"), False
        while True:
            joined = self.ids.get(self.texts[a] + self.texts[b])
            if joined is not None and (self.late[joined] < limit or after and self.late[joined] == limit):
                return False
            if self.late[a] == START and self.late[b] == START:
                return True
            after = self.late[a] <= self.late[b]
            if after:
                limit, b = self.late[b], self.halves[b][0]
            else:
                limit, a = self.late[a], self.halves[a][1]

    def _word(self, word: str) -> bytes:
        """Ids of one word: fill the table of last tokens, then read it backwards."""
        if not self.known.issuperset(word):
            return b"".join(self._run(run) for run in self.runs.findall(word))
        return self._run(word)

    def _run(self, text: str) -> bytes:
        if text[0] not in self.known:
            return array("i", [self.bytes[b] for b in text.encode()]).tobytes()
        last, pairs, done = [-1] * (len(text) + 1), self.pairs, -1
        for end, (size, piece) in self.automaton.iter(text):
            if end == done:
                continue
            before = last[end - size]
            if before >= 0:
                pair = before << 32 | piece
                fits = pairs.get(pair)
                if fits is None:
                    fits = pairs[pair] = self._follows(before, piece)
                if not fits:
                    continue
            last[end], done = piece, end
        ids, at = [], len(text) - 1
        while at >= 0:
            ids.append(last[at])
            at -= self.sizes[last[at]]
        ids.reverse()
        return array("i", ids).tobytes()

    def encode(self, text: str) -> bytes:
        """Ids as native 32-bit integers."""
        words = self.words.findall(self.model.normalize(text))
        if len(self.memo) > MEMO_WORDS:
            self.memo = Memo(self._word, {word: self.memo[word] for word in words})
        if len(self.pairs) > MEMO_PAIRS:
            self.pairs.clear()
        return b"".join(map(self.memo.__getitem__, words))


@cache
def _encoder(path: str) -> PieceEncoder:
    return PieceEncoder(path)


def encode_pieces(docs: DataFrame, model: str | None = None, keep: list[str] | None = None) -> DataFrame:
    """``docs`` with ``ids``, the SentencePiece ids of the whole ``text``, without begin and end ids.

    Null and empty texts have no ids.  A column named ids is replaced; rows
    are independent, so repeated rows come out repeated.
    """
    path = model or default_model()

    def encode(texts: pa.Array) -> list:
        encoder = _encoder(path)
        found = [encoder.encode(t) if t else b"" for t in texts.to_pylist()]
        offsets = np.cumsum([0, *(len(x) // 4 for x in found)]).astype(np.int32)
        return [pa.ListArray.from_arrays(pa.array(offsets), pa.array(np.frombuffer(b"".join(found), np.int32)))]

    return with_columns(docs, ["text"], "ids array<int>", encode, keep)


def decode_pieces(encoded: DataFrame, model: str | None = None, keep: list[str] | None = None) -> DataFrame:
    """``encoded`` with ``decoded``, the text of the SentencePiece ids in ``ids``; null and no ids give an empty text."""
    path = model or default_model()

    def decode(ids: pa.Array) -> list:
        model = _encoder(path).model
        return [[model.decode(row) if row else "" for row in ids.to_pylist()]]

    return with_columns(encoded, ["ids"], "decoded string", decode, keep)
