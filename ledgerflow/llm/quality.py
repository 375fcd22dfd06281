"""Text quality by the vote of the nearest labelled texts.

A text becomes a vector of term weights: its byte trigrams, and the shapes and
immediate repetitions of its words.  A truncated singular value decomposition
of the labelled texts gives latent-semantic coordinates.  The labelled vectors
are few and broadcast; every text is compared with all of them in blocks of
exact cosine products, and its most similar ones vote, weighted by similarity.
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerflow.llm.batches import with_columns
from ledgerflow.llm.words import mix, word_hashes

LABELLED_ROWS = 4000
TERMS = 1024
LATENT = 48
NEIGHBOURS = 15
CLASSES = np.array([2 if 65 <= b < 91 else 1 if 97 <= b < 123 else 3 if 48 <= b < 58 else 4 if b > 127 else 0 if b <= 32 else b for b in range(256)], np.uint64)


class Voters(NamedTuple):
    weights: np.ndarray
    axes: np.ndarray
    vectors: np.ndarray
    labels: np.ndarray


def term_weights(texts: pa.Array) -> np.ndarray:
    """One row a text: square roots of the shares of its trigrams, trigram shapes and word terms, hashed to TERMS slots each."""
    words = word_hashes(texts)
    data, rows = words.data, len(texts)
    sizes = pa.compute.binary_length(texts.fill_null("")).to_numpy().astype(np.int64)
    owner = np.repeat(np.arange(rows), sizes)

    def shares(owners: np.ndarray, terms: np.ndarray) -> np.ndarray:
        slot = (mix(terms) >> np.uint64(54)).astype(np.int64)
        found = np.bincount(owners * TERMS + slot, minlength=rows * TERMS).reshape(rows, TERMS)
        return np.sqrt(found / np.maximum(found.sum(1, keepdims=True), 1)).astype(np.float32)

    def trigrams(values: np.ndarray) -> np.ndarray:
        inside = owner[2:] == owner[:-2]
        return shares(owner[2:][inside], (values[:-2] + values[1:-1] * np.uint64(257) + values[2:] * np.uint64(66049))[inside])

    first, last = CLASSES[data[words.starts]], CLASSES[data[words.ends - 1]]
    before = CLASSES[data[np.maximum(words.ends - 2, words.starts)]]
    length = np.minimum(words.ends - words.starts, 12).astype(np.uint64) // np.uint64(4)
    again = np.zeros(len(first), np.uint64)
    again[1:] = words.hashes[1:] == words.hashes[:-1]
    shape = first + last * np.uint64(257) + before * np.uint64(66049) + length * np.uint64(1 << 30)
    shape = np.where(again > 0, np.uint64(1 << 40), shape)
    of_word = np.repeat(np.arange(rows), np.diff(words.bounds))
    if len(data) < 3:
        blank = np.zeros((rows, TERMS), np.float32)
        return np.hstack([blank, blank, shares(of_word, shape)])
    return np.hstack([trigrams(data.astype(np.uint64)) * np.float32(0.5), trigrams(CLASSES[data]), shares(of_word, shape)])


def learn_voters(labelled: DataFrame, rows: int = LABELLED_ROWS) -> Voters:
    """Latent vectors of at most ``rows`` different labelled texts (text, label 0 or 1), those with the smallest text hash.

    Copies of a text are one voter with their mean label.  Rows without a text
    or label are left out; without any other row all texts will score 0.5.  A
    column ``text_hash`` is used if there is one: with it the texts of a joined
    table need not be shuffled to choose among them.
    """
    text_hash = F.col("text_hash") if "text_hash" in labelled.columns else F.xxhash64("text")
    hashed = labelled.where("text is not null and label is not null").select("text", "label", text_hash.alias("hash"))
    last = hashed.select("hash").distinct().orderBy("hash").limit(rows).agg(F.max("hash")).first()[0]
    voters = hashed.where(F.col("hash") <= F.lit(last)).groupBy("hash").agg(F.first("text").alias("text"), F.avg("label").alias("label"))
    sample = voters.orderBy("hash").select("text", "label")

    def weigh(texts: pa.Array) -> list:
        return [pa.array([row.tobytes() for row in term_weights(texts)], pa.binary())]

    found = with_columns(sample, ["text"], "terms binary", weigh, ["label"]).toArrow()
    if not found.num_rows:
        return Voters(np.ones(3 * TERMS, np.float32), np.zeros((3 * TERMS, 1), np.float32), np.zeros((1, 1), np.float32), np.full(1, 0.5, np.float32))
    terms = np.frombuffer(b"".join(found["terms"].to_pylist()), np.float32).reshape(found.num_rows, -1)
    weights = np.log((1 + len(terms)) / (1 + (terms > 0).sum(0))).astype(np.float32) + 1
    weighed = terms * weights
    axes = leading_axes(weighed, LATENT)
    return Voters(weights, axes, _unit(weighed @ axes), found["label"].to_numpy().astype(np.float32))


def leading_axes(rows: np.ndarray, count: int, rounds: int = 8) -> np.ndarray:
    """The ``count`` leading right singular vectors of ``rows``, by subspace iteration: no square matrix of all terms is built."""
    space = np.random.default_rng(0).normal(size=(rows.shape[1], count + 16)).astype(np.float32)
    for _ in range(rounds):
        space, _ = np.linalg.qr(rows.T @ (rows @ space))
    _, _, turn = np.linalg.svd(rows @ space, full_matrices=False)
    return np.ascontiguousarray((space @ turn.T)[:, :count])


def _unit(vectors: np.ndarray) -> np.ndarray:
    return vectors / np.maximum(np.linalg.norm(vectors, axis=1, keepdims=True), 1e-12)


def score_quality(docs: DataFrame, voters: Voters, keep: list[str] | None = None) -> DataFrame:
    """``docs`` with score, the weighted share of label 1 among the nearest labelled texts.

    Null and empty texts have no terms and get the share among all labelled
    texts.  Ties between neighbours go to the earlier vector.  A column named
    score is replaced; repeated rows score alike.
    """
    shared = docs.sparkSession.sparkContext.broadcast(voters)

    def score(texts: pa.Array) -> list:
        known = shared.value
        vectors = _unit((term_weights(texts) * known.weights) @ known.axes)
        out = np.full(len(vectors), known.labels.mean(), np.float64)
        count = min(NEIGHBOURS, len(known.labels))
        for at in range(0, len(vectors), 512):
            near = vectors[at : at + 512] @ known.vectors.T
            best = np.argpartition(-near, count - 1, axis=1)[:, :count]
            weight = np.maximum(np.take_along_axis(near, best, 1), 0) ** 8
            total = weight.sum(1)
            out[at : at + 512] = np.where(total > 0, (weight * known.labels[best]).sum(1) / np.maximum(total, 1e-30), out[at : at + 512])
        return [np.clip(out, 0, 1)]

    return with_columns(docs, ["text"], "score double", score, keep)
