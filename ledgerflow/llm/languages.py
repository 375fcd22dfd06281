"""Language identification with unigram pieces, summed over all segmentations.

Each language has a probability for every piece of a fixed public vocabulary.
A word can be cut into pieces in many ways; the forward algorithm adds up the
probabilities of all of them, so no single segmentation decides.  A text's
score for a language is the sum over its words.
"""

from __future__ import annotations

from functools import cache
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import sentencepiece
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerflow.llm.batches import rows_from, with_columns
from ledgerflow.llm.pieces import SPACE, default_model
from ledgerflow.llm.words import prefix_sums, span_hashes, word_hashes

UNKNOWN = "und"
TRAINING_TEXTS = 5000
WORD_BYTES = 64
BYTE_CHANCE = 1e-5
BYTE_SCALE = 30.0
LETTERS = np.array([b + 32 if 65 <= b < 91 else b if 97 <= b < 123 or b > 127 else 32 for b in range(256)], np.uint8)


class Languages(NamedTuple):
    """Learned names, log shares of the texts, and per piece hash its probability in each language."""

    names: list[str]
    shares: np.ndarray
    hashes: np.ndarray
    chances: np.ndarray
    lengths: list[int]


@cache
def _pieces(path: str) -> sentencepiece.SentencePieceProcessor:
    return sentencepiece.SentencePieceProcessor(model_file=path)


def _letters(texts: pa.Array) -> pa.Array:
    """Lower case, with a space for every ASCII character that is no letter."""
    low = pc.utf8_lower(texts.fill_null(""))
    _, offsets, data = low.buffers()
    plain = LETTERS[np.frombuffer(data or b"", np.uint8)]
    return pa.Array.from_buffers(pa.string(), len(low), [None, offsets, pa.py_buffer(plain)], offset=low.offset)


def learn_languages(labelled: DataFrame, texts: int = TRAINING_TEXTS, model: str | None = None) -> Languages:
    """Piece probabilities of each ``lang`` from about ``texts`` different texts of it, drawn by their hash, or all if it has fewer.

    Rows without text or lang are left out.  Without any other row no language is known.
    """
    path = model or default_model()
    labelled = labelled.select("text", "lang").where("text is not null and lang is not null")
    labelled = labelled.withColumn("hash", F.xxhash64("text"))
    found = labelled.groupBy("lang", "hash").count().groupBy("lang").agg(F.sum("count").alias("rows"), F.count("*").alias("different")).collect()
    shares = {r["lang"]: r["rows"] for r in found}
    if not shares:
        return Languages([], np.zeros(0), np.zeros(0, np.uint64), np.zeros((0, 0)), [])
    names = sorted(shares)
    drawn = labelled.sparkSession.createDataFrame([(r["lang"], min(1.0, texts / r["different"])) for r in found], "lang string, part double")
    place = F.pmod("hash", F.lit(1 << 30)) / (1 << 30)
    sample = labelled.join(F.broadcast(drawn), "lang").where(place < F.col("part")).dropDuplicates(["lang", "hash"])

    def count(texts: pa.Array, langs: pa.Array) -> dict:
        size = _pieces(path).get_piece_size()
        out = {"lang": [], "piece": [], "n": []}
        langs, texts = np.array(langs.to_pylist(), object), _letters(texts).to_pylist()
        for name in set(langs):
            ids = [i for k in np.flatnonzero(langs == name) for i in _pieces(path).encode(" ".join(texts[k].split()))]
            counts = np.bincount(np.array(ids, np.int64), minlength=size)
            found = np.flatnonzero(counts)
            out["lang"].extend([name] * len(found))
            out["piece"].extend(found.tolist())
            out["n"].extend(counts[found].tolist())
        return out

    counts = rows_from(sample, ["text", "lang"], "lang string, piece int, n long", count).groupBy("lang", "piece").agg(F.sum("n").alias("n"))
    table = np.zeros((_pieces(path).get_piece_size(), len(names)))
    for r in counts.collect():
        table[r["piece"], names.index(r["lang"])] = r["n"]
    pieces = [_pieces(path).id_to_piece(i).replace(SPACE, " ").encode() for i in range(len(table))]
    used = [i for i in np.flatnonzero(table.sum(1)) if not _pieces(path).is_byte(int(i)) and len(pieces[i]) <= WORD_BYTES]
    chances = (table[used] + 0.1) / (table.sum(0) + 0.1 * len(used))
    hashes = np.array([_hash(pieces[i]) for i in used], np.uint64)
    lengths = np.array([len(pieces[i]) for i in used])
    order = np.argsort(hashes)
    chances = chances * BYTE_SCALE ** lengths[:, None]
    total = np.array([shares[n] for n in names], float)
    return Languages(names, np.log(total / total.sum()), hashes[order], chances[order], sorted(set(lengths.tolist())))


def _hash(piece: bytes) -> np.uint64:
    sums = prefix_sums(np.frombuffer(piece, np.uint8).astype(np.uint64) + np.uint64(1))
    return span_hashes(sums, np.array([0]), np.array([len(piece)]))[0]


def _word_scores(words: list[bytes], known: Languages) -> np.ndarray:
    """Log probability of each word in each language, over all its segmentations (forward algorithm).

    Every word is led by a space.  A word longer than WORD_BYTES is cut there.
    """
    parts = [(i, word[at : at + WORD_BYTES]) for i, word in enumerate(words) for at in range(0, len(word), WORD_BYTES)]
    data = np.frombuffer(b" " + b" ".join(p for _, p in parts), np.uint8)
    sizes = np.array([len(p) + 1 for _, p in parts])
    starts = np.concatenate([[0], np.cumsum(sizes)[:-1]])
    step = np.arange(len(data)) - np.repeat(starts, sizes)
    room = np.repeat(sizes, sizes) - step
    sums = prefix_sums(data.astype(np.uint64) + np.uint64(1))
    likely = np.zeros(1 << 20, bool)
    likely[known.hashes >> np.uint64(44)] = True

    moves: dict[int, list] = {}
    for length in known.lengths:
        at = np.flatnonzero(room >= length)
        hashes = span_hashes(sums, at, at + length)
        maybe = np.flatnonzero(likely[hashes >> np.uint64(44)])
        place = np.minimum(np.searchsorted(known.hashes, hashes[maybe]), len(known.hashes) - 1)
        right = known.hashes[place] == hashes[maybe]
        at, place = at[maybe[right]], place[right]
        order = np.argsort(step[at], kind="stable")
        at, place = at[order], place[order]
        borders = np.searchsorted(step[at], np.arange(WORD_BYTES + 2))
        for s in np.flatnonzero(np.diff(borders)).tolist():
            moves.setdefault(s, []).append((length, at[borders[s] : borders[s + 1]], place[borders[s] : borders[s + 1]]))

    # State i of a word is the sum over segmentations of its first i bytes; words lie one state apart.
    shift = np.repeat(np.arange(len(parts)), sizes)
    state = np.zeros((len(data) + len(parts), len(known.names)))
    state[starts + np.arange(len(parts))] = 1.0
    by_step = np.argsort(step, kind="stable")
    borders = np.searchsorted(step[by_step], np.arange(WORD_BYTES + 2))
    for s in range(int(sizes.max(initial=0))):
        here = by_step[borders[s] : borders[s + 1]]
        at = here + shift[here]
        state[at + 1] += state[at] * (BYTE_CHANCE * BYTE_SCALE)
        for length, at, place in moves.get(s, []):
            at = at + shift[at]
            state[at + length] += state[at] * known.chances[place]
    ends = starts + sizes + np.arange(len(parts))
    scores = np.log(state[ends]) - sizes[:, None] * np.log(BYTE_SCALE)
    out = np.zeros((len(words), len(known.names)))
    np.add.at(out, np.array([i for i, _ in parts], np.int64), scores)
    return out


def _predict(learned: Broadcast):
    def predict(texts: pa.Array) -> list:
        known = learned.value
        if not known.names:
            return [[UNKNOWN] * len(texts), np.zeros(len(texts))]
        words = word_hashes(_letters(texts))
        _, first, which = np.unique(words.hashes, return_index=True, return_inverse=True)
        raw = words.data.tobytes()
        distinct = [raw[a:b] for a, b in zip(words.starts[first].tolist(), words.ends[first].tolist())]
        sums = np.zeros((len(which) + 1, len(known.names)))
        if distinct:
            np.cumsum(_word_scores(distinct, known)[which], axis=0, out=sums[1:])
        total = sums[words.bounds[1:]] - sums[words.bounds[:-1]] + known.shares
        total -= total.max(1, keepdims=True)
        chance = np.exp(total) / np.exp(total).sum(1, keepdims=True)
        spoken = pc.match_substring_regex(texts.fill_null(""), r"\p{L}").to_numpy(zero_copy_only=False)
        best = chance.argmax(1)
        names = [known.names[k] if ok else UNKNOWN for k, ok in zip(best.tolist(), spoken)]
        return [names, np.where(spoken, chance.max(1), 0.0)]

    return predict


def predict_language(docs: DataFrame, languages: Languages, keep: list[str] | None = None) -> DataFrame:
    """``docs`` with lang_pred, a learned language, and score, its probability given the whole ``text``.

    Null texts and texts without a letter are ``und`` with score 0.  Of equally
    likely languages the first by name wins.  Columns of these names are
    replaced, repeated rows stay repeated.
    """
    learned = docs.sparkSession.sparkContext.broadcast(languages)
    return with_columns(docs, ["text"], "lang_pred string, score double", _predict(learned), keep)
