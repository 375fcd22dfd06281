"""Remove passages that occur more than once in a corpus.

Seed and extend.  Every window of ``length`` words has an anchor: the smallest
hash among its short word sequences (winnowing), so equal windows have equal
anchors wherever they lie.  Texts meet on their anchors.  Each meeting is
extended both ways to all the windows that share the anchor: if the whole
stretch is the same elsewhere, it is repeated as a whole, else its windows are
compared one by one.  Adjoining repeated windows then make up the maximal
repeats.  Occurrences are counted, never paired, so a passage in a third of
all texts costs as much as its own rows.
"""

from __future__ import annotations

from itertools import compress

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerflow.llm.batches import bound_batches, rows_from, with_columns
from ledgerflow.llm.filters import hash_filter, holding, passes
from ledgerflow.llm.words import Words, span_hashes, prefix_sums, sequences, word_hashes
from ledgerflow.session import stored

SEED_WORDS = 8


def _minimum(values: np.ndarray, span: int) -> np.ndarray:
    """Smallest of each ``span`` consecutive values."""
    size, out = 1, values
    while size * 2 <= span:
        out = np.minimum(out[:-size], out[size:])
        size *= 2
    rest = span - size
    return np.minimum(out[: len(out) - rest], out[rest:]) if rest else out


def _repeated_inside(windows: np.ndarray, starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """Whether a stretch has a window that ``windows`` holds more than once."""
    order = np.sort(windows)
    again = np.unique(order[1:][order[1:] == order[:-1]])
    repeated = np.zeros(len(windows) + 1, np.int64)
    if len(again):
        at = np.minimum(np.searchsorted(again, windows), len(again) - 1)
        np.cumsum(again[at] == windows, out=repeated[1:])
    return repeated[starts + sizes] > repeated[starts]


def _stretches(words: Words, length: int) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """(anchor, first window, number of windows) of each stretch with one anchor, and all window hashes."""
    count = len(words.hashes) - length + 1
    if count <= 0:
        none = np.zeros(0, np.int64)
        return none.view(np.uint64), none, none, none.view(np.uint64)
    owner = np.repeat(np.arange(len(words.bounds) - 1), np.diff(words.bounds))
    anchors = _minimum(sequences(words.hashes, SEED_WORDS), length - SEED_WORDS + 1)
    inside = owner[:count] == owner[length - 1 :]
    change = np.ones(count + 1, bool)
    change[1:-1] = (anchors[1:] != anchors[:-1]) | (owner[1:count] != owner[: count - 1]) | (inside[1:] != inside[:-1])
    edges = np.flatnonzero(change)
    starts, sizes = edges[:-1], np.diff(edges)
    real = inside[starts]
    return anchors[starts[real]], starts[real], sizes[real], sequences(words.hashes, length)


def _anchor_counts(length: int):
    def count(texts: pa.Array) -> dict:
        anchors, starts, sizes, windows = _stretches(word_hashes(texts), length)
        twice = _repeated_inside(windows, starts, sizes)
        found, where = np.unique(anchors, return_inverse=True)
        total = np.bincount(where, 1 + twice, len(found)).astype(np.int64) if len(found) else np.zeros(0, np.int64)
        return {"hash": found.view(np.int64), "n": total}

    return count


def _candidates(length: int, table):
    def find(texts: pa.Array, keys: pa.Array) -> dict:
        words = word_hashes(texts)
        anchors, starts, sizes, windows = _stretches(words, length)
        worth = passes(table.value, anchors)
        anchors, starts, sizes = anchors[worth], starts[worth], sizes[worth]
        owner = np.searchsorted(words.bounds, starts, "right") - 1
        twice = _repeated_inside(windows, starts, sizes)
        offsets = np.zeros(len(sizes) + 1, np.int32)
        np.cumsum(sizes, out=offsets[1:])
        each = np.arange(offsets[-1]) + np.repeat(starts - offsets[:-1], sizes)
        return {
            "anchor": anchors.view(np.int64),
            "stretch": span_hashes(prefix_sums(windows), starts, starts + sizes).view(np.int64),
            "text_id": keys.take(pa.array(owner)),
            "start": (starts - words.bounds[owner]).astype(np.int32),
            "size": sizes.astype(np.int32),
            "twice": twice,
            "windows": pa.ListArray.from_arrays(pa.array(offsets), pa.array(windows[each].view(np.int64))),
        }

    return find


def repeated_spans(texts: DataFrame, length: int) -> DataFrame:
    """(text_id, spans) for ``texts`` (text_id, text): word ranges [start, stop) that windows of ``length`` repeated words cover."""
    counts = rows_from(texts, ["text"], "hash long, n long", _anchor_counts(length))
    repeated = counts.groupBy("hash").agg(F.sum("n").alias("n")).where("n > 1")
    table = hash_filter(repeated.select("hash"))
    columns = "anchor long, stretch long, text_id long, start int, size int, twice boolean, windows array<long>"
    found = rows_from(texts, ["text", "text_id"], columns, _candidates(length, table))
    found = stored(found.withColumn("row", F.monotonically_increasing_id()), "stretches")
    kinds = stored(
        found.groupBy("anchor", "stretch").agg(F.count("*").alias("n"), F.min("row").alias("row"), F.max("twice").alias("twice")), "kinds"
    )
    whole = found.join(kinds.where("n > 1").select("anchor", "stretch"), ["anchor", "stretch"]).select("text_id", "start", F.col("size").alias("n_windows"))

    mixed = kinds.groupBy("anchor").agg(F.count("*").alias("kinds"), F.max("twice").alias("twice")).where("kinds > 1 or twice").select("anchor")
    # Window hashes are most of the data: filters keep those that can't matter from being shuffled.
    compared = stored(kinds.join(mixed, "anchor").select("row", "n"), "compared")
    hashed = found.select("anchor", "text_id", "start", "windows", "row", F.xxhash64("row").alias("hash"))
    held = holding(hashed, "hash", hash_filter(compared.select(F.xxhash64("row").alias("hash"))), True)
    each = stored(held.join(compared, "row").select("anchor", "n", "text_id", "start", "windows"), "windows")
    counted = each.select("anchor", "n", F.explode("windows").alias("window")).groupBy("anchor", "window").agg(F.sum("n").alias("total"))
    twice = stored(counted.where("total > 1").select("anchor", "window"), "repeated-windows")
    single = each.where("n = 1").select("anchor", "text_id", "start", F.posexplode("windows").alias("offset", "window"))
    single = (
        holding(single, "window", hash_filter(twice.select(F.col("window").alias("hash"))), True)
        .join(twice, ["anchor", "window"])
        .select("text_id", (F.col("start") + F.col("offset")).alias("start"), F.lit(1).alias("n_windows"))
    )
    spans = whole.unionByName(single).distinct()
    return spans.groupBy("text_id").agg(F.collect_list(F.struct("start", (F.col("start") + F.col("n_windows") + (length - 1)).alias("stop"))).alias("spans"))


def _without(texts: pa.Array, spans: pa.Array) -> list:
    total, removed, kept = [], [], []
    for text, cut in zip(texts.cast(pa.binary()).to_pylist(), spans.to_pylist()):
        words = (text or b"").split()
        total.append(len(words))
        if cut:
            keep = np.ones(len(words), bool)
            for span in cut:
                keep[span["start"] : span["stop"]] = False
            words = list(compress(words, keep.tolist()))
        removed.append(total[-1] - len(words))
        kept.append(b" ".join(words).decode())
    return [total, removed, kept]


def remove_repeats(docs: DataFrame, length: int = 35, keep: list[str] | None = None) -> DataFrame:
    """``docs`` with n_words, n_removed and ``text`` without its repeated passages, words joined by one space.

    A word goes if any window of ``length`` words over it also starts at
    another place of the corpus, the same text included; all occurrences go.
    Null, empty and short texts have no window and lose nothing (null becomes
    empty).  A repeated row repeats its text, so both lose it.  Columns named
    n_words or n_removed are replaced; ``keep`` limits the columns carried.
    """
    carried = [c for c in (keep or docs.columns) if c != "text"]
    keyed = docs.select(*carried, "text", F.xxhash64("text").alias("_text_id"))
    spans = stored(repeated_spans(keyed.select(F.col("_text_id").alias("text_id"), "text"), length), "spans")
    touched = hash_filter(spans.select(F.col("text_id").alias("hash")))
    bound_batches(docs)
    cut = holding(keyed, "_text_id", touched, True).join(spans.select(F.col("text_id").alias("_text_id"), F.col("spans").alias("_spans")), "_text_id", "left")
    whole = holding(keyed, "_text_id", touched, False).withColumn("_spans", F.lit(None).cast(spans.schema["spans"].dataType))
    joined = cut.unionByName(whole)
    out = with_columns(joined, ["text", "_spans"], "n_words long, n_removed long, text string", _without, carried)
    order = [c for c in (keep or docs.columns) if c.lower() not in ("n_words", "n_removed")]
    return out.select(*order, *[c for c in out.columns if c not in order])
