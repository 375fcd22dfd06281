"""Exact similarity join of texts on their word shingles, and the groups it links.

Keys.  A set is divided into parts by the hashes of its shingles, into more
parts than similar sets can differ in shingles.  So two similar sets have at
least one part in common, and only sets that share a part are compared.  A part
holds several shingles: a sentence that many texts quote seldom fills one.

Comparison.  Sets that share parts gather around the smallest of them.  Each
such gathering is cut into pieces of bounded size, and every two pieces are
compared as a whole, by matrix products.  A group of thousands of near copies is
thus compared all with all, but its sets are moved once per piece, not per pair.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerflow.llm.batches import bound_batches, rows_from, with_columns
from ledgerflow.llm.filters import hash_filter, holding, passes
from ledgerflow.llm.words import mix, sequences, span_hashes, prefix_sums, word_hashes
from ledgerflow.operators.linkage import linked_groups
from ledgerflow.session import stored

DIVISIONS = 4
GATHERING_STEPS = 2
SHINGLES_IN_PIECE = 1 << 18
LEAST_WEIGHT = 256
COLUMNS_AT_ONCE = 4096
LOW_HALF = np.uint64(0xFFFFFFFF)
HALF = np.uint64(32)


def _sets(texts: pa.Array, length: int) -> Iterator[np.ndarray]:
    """Sorted distinct shingle hashes of each text; fewer words than ``length`` make one shingle."""
    words = word_hashes(texts, lower=True)
    shingles = sequences(words.hashes, length)
    for start, stop in words.spans():
        if stop - start >= length:
            yield np.unique(shingles[start : stop - length + 1])
        elif stop > start:
            yield span_hashes(prefix_sums(words.hashes[start:stop]), np.array([0]), np.array([stop - start]))
        else:
            yield np.zeros(0, np.uint64)


def _print_of(shingles: np.ndarray) -> int:
    """One hash for a set: equal sets, equal hashes."""
    return int(mix(np.array([np.sum(mix(shingles)) + np.uint64(len(shingles))])).view(np.int64)[0])


def _describe(length: int):
    def describe(texts: pa.Array) -> list:
        sets = list(_sets(texts, length))
        return [[len(s) for s in sets], [_print_of(s) if len(s) else None for s in sets]]

    return describe


def _size_classes(most: int, percent: int) -> np.ndarray:
    """Least size of each class; similar sets are of one class or of neighbouring ones."""
    bounds = [1]
    while bounds[-1] <= most:
        bounds.append(bounds[-1] * 100 // percent + 1)
    return np.array([*bounds, bounds[-1] * 100 // percent + 1])


def _divide(sets: list[np.ndarray], parts: np.ndarray, salt: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """(key, set number) of the parts that hold shingles, when set ``i`` is divided into ``parts[i]``."""
    first = np.zeros(len(sets) + 1, np.int64)
    np.cumsum(parts, out=first[1:])
    who = np.repeat(np.arange(len(sets)), [len(s) for s in sets])
    hashes = mix(np.concatenate(sets) + salt[who])
    part = first[who] + ((hashes >> HALF) * parts[who].astype(np.uint64) >> HALF).astype(np.int64)
    hashes = mix(hashes)
    # Sums of 32-bit halves are exact in the floating-point weights.
    low, high = (np.bincount(part, half, first[-1]).astype(np.uint64) for half in (hashes & LOW_HALF, hashes >> HALF))
    held = np.flatnonzero(np.bincount(part, minlength=first[-1]))
    owner = np.searchsorted(first, held, "right") - 1
    return mix(mix(low[held] + (high[held] << HALF)) + mix((held - first[owner]).astype(np.uint64)) + salt[owner]), owner


def _keys(sets: list[np.ndarray], percent: int) -> tuple[np.ndarray, np.ndarray]:
    """(key, set number): any two different sets that reach the threshold share a key.

    Sets of classes c and c + 1 meet in the parts of class c.  Similar sets
    differ in ``differ`` shingles at most, so more parts than that leave an equal
    one.  It might be empty in both: a set with so many empty parts is divided
    anew, and at last listed under its first shingles.
    """
    sizes = np.array([len(s) for s in sets])
    bounds = _size_classes(int(sizes.max()), percent)
    found = []
    for below in (0, 1):
        size_class = np.searchsorted(bounds, sizes, "right") - 1 - below
        differ = (bounds[size_class + 1] - 1) * (100 - percent) // percent
        left = np.flatnonzero((size_class >= 0) & (differ > 0))
        for division in range(DIVISIONS):
            if not len(left):
                break
            empty = np.exp(-bounds[size_class[left]] / (differ[left] + 1))
            parts = differ[left] + 1 + np.ceil(2 * differ[left] * empty).astype(np.int64)
            keys, owner = _divide([sets[i] for i in left], parts, mix((size_class[left] * DIVISIONS + division).astype(np.uint64)))
            found.append((keys, left[owner]))
            left = left[np.bincount(owner, minlength=len(left)) <= differ[left]]
        for i in left:
            first = sets[i][: sizes[i] - (percent * sizes[i] + 99) // 100 + 1]
            found.append((first, np.full(len(first), i)))
    if not found:
        return np.zeros(0, np.uint64), np.zeros(0, np.int64)
    return tuple(np.concatenate(x) for x in zip(*found))


def _listed(length: int, percent: int, table=None):
    """Keys of the distinct sets of a slice; with ``table`` only those that several sets have."""

    def listed(texts: pa.Array) -> dict:
        sets = {_print_of(s): s for s in _sets(texts, length) if len(s)}
        keys, owner = _keys(list(sets.values()), percent) if sets else (np.zeros(0, np.uint64), np.zeros(0, np.int64))
        if table is not None:
            shared = passes(table.value, keys)
            keys, owner = keys[shared], owner[shared]
        return {"key": keys.view(np.int64), "print": np.array(list(sets), np.int64)[owner]}

    return listed


def _similar(left: list[np.ndarray], right: list[np.ndarray], percent: int) -> np.ndarray:
    """Whether each set of ``left`` and each of ``right`` reach the threshold."""
    sizes = [np.array([len(s) for s in side]) for side in (left, right)]
    tokens = [np.concatenate(side) for side in (left, right)]
    common = np.intersect1d(*tokens)
    cells = []
    for token, size in zip(tokens, sizes):
        column = np.searchsorted(common, token)
        kept = common[np.minimum(column, len(common) - 1)] == token if len(common) else np.zeros(len(token), bool)
        column, row = column[kept], np.repeat(np.arange(len(size)), size)[kept]
        order = np.argsort(column, kind="stable")
        cells.append((column[order], row[order]))
    both = np.zeros((len(left), len(right)), np.float32)
    for start in range(0, len(common), COLUMNS_AT_ONCE):
        width = min(COLUMNS_AT_ONCE, len(common) - start)
        held = []
        for (column, row), size in zip(cells, sizes):
            here = slice(*np.searchsorted(column, [start, start + width]))
            held.append(np.zeros((len(size), width), np.float32))
            held[-1][row[here], column[here] - start] = 1
        both += held[0] @ held[1].T
    return (100 + percent) * both.astype(np.int64) >= percent * (sizes[0][:, None] + sizes[1])


def _joined(linked: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """For every row and column of ``linked`` the first row that it is linked to, directly or through others."""
    none = len(linked)
    rows, columns = np.arange(none), np.full(linked.shape[1], none)
    while True:
        columns = np.where(linked, rows[:, None], none).min(0)
        least = np.minimum(rows, np.where(linked, columns, none).min(1))
        if (least == rows).all():
            return rows, columns
        rows = least


def _compare(percent: int):
    """Streams (cell, side, print, shingles) sorted by cell; (src, dst) connect the similar sets of each cell."""

    def links(sides: tuple[dict, dict]) -> pa.RecordBatch:
        left, right = sides[0], sides[1] or sides[0]
        src, dst = np.zeros(0, np.int64), np.zeros(0, np.int64)
        if left and (sides[1] or len(left) > 1):
            rows, columns = _joined(_similar(list(left.values()), list(right.values()), percent))
            names = np.array(list(left), np.int64)
            other = columns < len(names)
            src = np.concatenate([names[rows], names[columns[other]]])
            dst = np.concatenate([names, np.array(list(right), np.int64)[other]])
        return pa.RecordBatch.from_pydict({"src": src[src != dst], "dst": dst[src != dst]})

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        now, sides = None, ({}, {})
        for batch in batches:
            for cell, side, name, data in zip(*(c.to_pylist() for c in batch.columns)):
                if cell != now:
                    yield links(sides)
                    now, sides = cell, ({}, {})
                sides[side][name] = np.frombuffer(data, np.uint64)
        yield links(sides)

    return compare


def similar_groups(docs: DataFrame, length: int = 4, percent: int = 85, id_column: str = "doc_id") -> DataFrame:
    """(id, n_shingles, component_id) of every row of ``docs`` (id, text).

    Two texts are linked when their distinct ``length``-word shingles, A to Z
    in lower case, overlap by ``percent`` of their union or more; the
    component is the smallest id reachable by links.  A text with fewer words
    is one shingle.  Null texts and texts without words have none and stay on
    their own.  Equal texts are linked, repeated rows too.  Other columns are
    ignored.  A row with a null id keeps its size and has the component of its
    equals, or null.
    """
    docs = docs.select(F.col(id_column).alias("id"), "text")
    described = stored(with_columns(docs, ["text"], "n int, print long", _describe(length), ["id"]), "shingled")
    known = described.where("print is not null and id is not null")
    names = stored(known.groupBy("print").agg(F.min("id").alias("first_id"), F.max("n").alias("n")), "names")
    groups = linked_groups(_links(docs.where("id is not null"), names, length, percent))
    classes = names.join(groups, F.col("print") == F.col("node"), "left").select("print", "first_id", F.coalesce("component", "print").alias("of"))
    least = classes.groupBy("of").agg(F.min("first_id").alias("component_id"))
    classes = classes.join(least, "of").select("print", "component_id")
    return described.join(classes, "print", "left").select(
        F.col("id").alias(id_column), F.col("n").cast("long").alias("n_shingles"), F.coalesce("component_id", "id").alias("component_id")
    )


def _links(docs: DataFrame, names: DataFrame, length: int, percent: int) -> DataFrame:
    """(src, dst) links that connect every group of similar sets, each set named by its hash."""
    listed = rows_from(docs, ["text"], "key long, print long", _listed(length, percent))
    shared = listed.groupBy("key").agg(F.min("print").alias("least"), F.max("print").alias("most")).where("least < most")
    table = hash_filter(shared.select(F.col("key").alias("hash")))
    lists = stored(rows_from(docs, ["text"], "key long, print long", _listed(length, percent, table)).distinct(), "lists")

    gathered = lists.withColumn("around", F.col("print"))
    for _ in range(GATHERING_STEPS):
        least = gathered.groupBy("key").agg(F.min("around").alias("least"))
        gathered = lists.join(gathered.join(least, "key").groupBy("print").agg(F.min("least").alias("around")), "print")
        gathered = stored(gathered, "gathered")
    cells, members = _cells(gathered, names)
    sets = _shingles_of(members, docs, length)

    sides = F.array(F.struct(F.lit(0).alias("side"), "around", "piece"), F.struct(F.lit(1).alias("side"), F.col("around_b").alias("around"), F.col("piece_b").alias("piece")))
    visits = cells.select(F.xxhash64("around", "piece", "around_b", "piece_b").alias("cell"), F.explode(sides).alias("s"), F.expr("around = around_b and piece = piece_b").alias("alone"))
    visits = visits.where("not alone or s.side = 0").select("cell", "s.*")
    rows = visits.join(members, ["around", "piece"]).select("cell", "side", "print").join(sets, "print")
    rows = rows.select("cell", "side", "print", "shingles").repartition("cell").sortWithinPartitions("cell")
    return stored(rows.mapInArrow(_compare(percent), "src long, dst long"), "links")


def _cells(gathered: DataFrame, names: DataFrame) -> tuple[DataFrame, DataFrame]:
    """The pairs of pieces to compare, and (around, piece, print, first_id) of the sets in them."""
    members = gathered.select("print", "around").distinct().join(names, "print")
    weight = F.sum(F.greatest("n", F.lit(LEAST_WEIGHT)))
    sizes = members.groupBy("around").agg(F.count("*").alias("members"), F.ceil(weight / SHINGLES_IN_PIECE).alias("pieces"))

    kinds = gathered.select("key", "around").distinct()
    across = kinds.join(kinds.withColumnRenamed("around", "around_b"), "key").where("around < around_b").select("around", "around_b").distinct()
    pairs = across.unionByName(sizes.where("members > 1").select("around", F.col("around").alias("around_b")))
    other = sizes.select(F.col("around").alias("around_b"), F.col("pieces").alias("pieces_b"))
    numbers = lambda count: F.explode(F.sequence(F.lit(0).cast("long"), F.col(count) - 1))
    cells = pairs.join(sizes, "around").join(other, "around_b").withColumn("piece", numbers("pieces")).withColumn("piece_b", numbers("pieces_b"))
    cells = stored(cells.where("around < around_b or piece <= piece_b").select("around", "piece", "around_b", "piece_b"), "cells")

    compared = cells.select(F.explode(F.array("around", "around_b")).alias("around")).distinct()
    placed = members.join(sizes, "around").join(compared, "around", "left_semi")
    return cells, stored(placed.select("around", F.pmod(F.xxhash64("print"), "pieces").alias("piece"), "print", "first_id"), "members")


def _shingles_of(members: DataFrame, docs: DataFrame, length: int) -> DataFrame:
    """(print, shingles) of the ``members``; only their texts are moved."""
    table = hash_filter(members.select(F.xxhash64("first_id").alias("hash")))
    bound_batches(docs)
    texts = holding(docs.withColumn("hash", F.xxhash64("id")), "hash", table, True).join(members, F.col("id") == F.col("first_id"))
    sets = rows_from(texts, ["text", "print"], "print long, shingles binary", _shingles(length))
    return stored(sets.dropDuplicates(["print"]), "sets")


def _shingles(length: int):
    def shingles(texts: pa.Array, prints: pa.Array) -> dict:
        rows = [(p, s.tobytes()) for p, s in zip(prints.to_pylist(), _sets(texts, length)) if len(s) and _print_of(s) == p]
        return {"print": [p for p, _ in rows], "shingles": [s for _, s in rows]}

    return shingles
