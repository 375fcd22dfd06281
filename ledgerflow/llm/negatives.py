"""Hard negatives for contrastive training, found with inverted multi-indexes.

Vectors are dealt to shards.  In a shard each half of the dimensions has its own
codebook, and a vector lies in the cell of its two codes.  A query bounds its
inner product with a half by the code's centre and radius, so the sum of two
such bounds holds for every vector of a cell.  A heap walks the two sorted lists
of bounds and yields cells from the largest sum on; a search stops when the next
sum proves that no unseen vector can change its answer.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from heapq import heappop, heappush

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ledgerflow.session import stored

SHARD_ROWS = 32768
QUERY_ROWS = 256
CODES = 32
ROWS_AT_ONCE = 256
EXACT_FLOAT = 2.0**53
LONG = 2**63 - 1
INDEX = "ids array<long>, labels array<long>, data binary, cells array<int>, centres binary, radii array<double>"


def codebook(rows: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Centres of ``size`` clusters, the cluster of each row and the radius of each cluster."""
    centres = rows[np.linspace(0, len(rows) - 1, size).astype(int)]
    for last in (False, False, False, False, True):
        codes = ((centres**2).sum(1) - 2 * rows @ centres.T).argmin(1)
        if not last:
            counts = np.bincount(codes, minlength=size)[:, None]
            sums = np.zeros_like(centres)
            np.add.at(sums, codes, rows)
            centres = np.where(counts > 0, sums / np.maximum(counts, 1), centres)
    radii = np.zeros(size)
    np.maximum.at(radii, codes, np.linalg.norm(rows - centres[codes], axis=1))
    return centres, codes, radii


class MultiIndex:
    """Vectors of one shard in the order of their cells; ``cells`` holds where each begins."""

    def __init__(self, ids: np.ndarray, labels: np.ndarray, vectors: np.ndarray, cells: np.ndarray, centres: np.ndarray, radii: np.ndarray):
        self.ids, self.labels, self.vectors, self.cells, self.centres = ids, labels, vectors, cells, centres
        self.size, self.half = len(radii) // 2, vectors.shape[1] // 2
        self.radii = radii.reshape(2, self.size)
        self.largest = np.abs(vectors).max(initial=0)

    @classmethod
    def build(cls, ids: np.ndarray, labels: np.ndarray, vectors: np.ndarray) -> MultiIndex:
        size, half = int(np.clip(np.sqrt(len(ids)) / 4, 1, CODES)), vectors.shape[1] // 2
        (left, first, near), (right, second, far) = codebook(vectors[:, :half], size), codebook(vectors[:, half:], size)
        cell = first * size + second
        order = np.argsort(cell, kind="stable")
        cells = np.searchsorted(cell[order], np.arange(size * size + 1)).astype(np.int32)
        return cls(ids[order], labels[order], vectors[order], cells, np.hstack([left, right]), np.concatenate([near, far]))

    def visit(self, query: np.ndarray) -> Iterator[tuple[float, np.ndarray]]:
        """Rows by falling bound of their inner product, some cells at a time, each with the bound for all rows from there on."""
        parts = (slice(None, self.half), slice(self.half, None))
        bounds = [self.centres[:, p] @ query[p] + np.linalg.norm(query[p]) * r for p, r in zip(parts, self.radii)]
        orders = [np.argsort(-b, kind="stable") for b in bounds]
        left, right = (b[o].tolist() for b, o in zip(bounds, orders))
        heap, rows, top = [(-left[0] - right[0], 0, 0)], [], None
        slack = 1e-9 * (np.abs(bounds[0]).max() + np.abs(bounds[1]).max()) + 1e-6
        while heap:
            bound, i, j = heappop(heap)
            top = -bound + slack if top is None else top
            # Each pair enters once: from above in its column, or from the left in the first row.
            if i + 1 < self.size:
                heappush(heap, (-left[i + 1] - right[j], i + 1, j))
            if i == 0 and j + 1 < self.size:
                heappush(heap, (-left[0] - right[j + 1], 0, j + 1))
            cell = orders[0][i] * self.size + orders[1][j]
            rows.extend(range(self.cells[cell], self.cells[cell + 1]))
            if len(rows) >= ROWS_AT_ONCE or rows and not heap:
                yield top, np.array(rows)
                rows, top = [], None

    def scores(self, query: np.ndarray, rows: np.ndarray) -> np.ndarray:
        """Exact inner products of whole numbers, cut to 64 bits."""
        if np.abs(query).sum() * self.largest < EXACT_FLOAT:
            return (self.vectors[rows] @ query).astype(np.int64)
        whole = [int(x) for x in query]
        return np.array([max(-LONG - 1, min(LONG, sum(int(a) * b for a, b in zip(row, whole)))) for row in self.vectors[rows]], np.int64)

    def best(self, query: np.ndarray, wanted: Callable[[np.ndarray], np.ndarray], windows: list[tuple[int, int]], count: int) -> list[tuple[np.ndarray, np.ndarray]]:
        """For each window (lowest, highest score) the first ``count`` wanted rows in it: their ids and scores.

        Higher scores come first, ties by smaller id.
        """
        found = [(np.zeros(0, np.int64), np.zeros(0, np.int64)) for _ in windows]
        for bound, rows in self.visit(query):
            if all(bound < low or len(s) == count and bound < s[-1] for (low, _), (_, s) in zip(windows, found)):
                break
            rows = rows[wanted(rows)]
            scores = self.scores(query, rows)
            for k, (low, high) in enumerate(windows):
                inside = (scores >= low) & (scores <= high)
                ids, values = np.append(found[k][0], self.ids[rows[inside]]), np.append(found[k][1], scores[inside])
                order = np.lexsort((ids, ~values))[:count]
                found[k] = ids[order], values[order]
        return found


def _build(rows: pa.Table) -> pa.Table:
    """The index of one shard; of rows that share an id the smallest (label, vector) counts."""
    ids, labels = rows["vec_id"].to_numpy(), rows["label"].to_numpy()
    vectors = rows["vector"].combine_chunks().flatten().to_numpy().reshape(len(ids), -1)
    order = np.lexsort((*vectors.T[::-1], labels, ids)) if len(np.unique(ids)) < len(ids) else np.argsort(ids)
    order = order[np.append(True, np.diff(ids[order]) > 0)]
    made = MultiIndex.build(ids[order], labels[order], vectors[order])
    columns = [rows["width"][:1], rows["part"][:1], [made.ids], [made.labels], [made.vectors.tobytes()], [made.cells], [made.centres.tobytes()], [made.radii.ravel()]]
    return pa.table(columns, names=["width", "part", *(c.split()[0] for c in INDEX.split(", "))])


def _ask(index: DataFrame, parts: int, queries: DataFrame, search: Callable, made: str) -> DataFrame:
    """``search(index, id, label, vector, scores)`` for every query in every shard.

    Shards stay whole and queries come to them in blocks, which a task reads one after the other.
    """
    names = [c.split()[0] for c in INDEX.split(", ")]
    block = F.pmod(F.xxhash64("vec_id"), F.lit(1 << 20))
    asked = (
        queries.withColumn("block", F.floor(block / F.lit(max(1, (1 << 20) * QUERY_ROWS // max(queries.count(), 1)))))
        .groupBy("width", "block")
        .agg(F.collect_list(F.struct("vec_id", "label", "vector", "scores")).alias("asked"))
        .select("width", F.explode(F.sequence(F.lit(0).cast("long"), F.lit(parts - 1).cast("long"))).alias("part"), F.col("block").cast("long").alias("turn"), "asked")
    )
    shards = index.select("width", "part", F.lit(-1).cast("long").alias("turn"), *names)
    rows = shards.unionByName(asked, allowMissingColumns=True).repartition(parts, "width", "part").sortWithinPartitions("width", "part", "turn")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        shard, place = None, None
        for batch in batches:
            for k in range(len(batch)):
                row = {name: batch.column(name)[k] for name in batch.schema.names}
                here = row["width"].as_py(), row["part"].as_py()
                if row["turn"].as_py() < 0:
                    lists = {n: row[n].values.to_numpy() for n in ("ids", "labels", "cells", "radii")}
                    data, centres = (np.frombuffer(row[n].as_py(), np.float64).reshape(-1, here[0]) for n in ("data", "centres"))
                    shard, place = MultiIndex(lists["ids"], lists["labels"], data, lists["cells"], centres, lists["radii"]), here
                elif place == here:
                    found = [r for q in row["asked"].as_py() for r in search(shard, q["vec_id"], q["label"], np.array(q["vector"]), q["scores"])]
                    if found:
                        yield pa.RecordBatch.from_arrays([pa.array(c, pa.int64()) for c in zip(*found)], names=[c.split()[0] for c in made.split(", ")])

    return rows.mapInArrow(run, made)


def _first(rows: DataFrame, count: int, *group: str) -> DataFrame:
    order = Window.partitionBy(*group).orderBy(F.desc("score"), "vec_id")
    return rows.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= count)


def hard_negatives(vectors: DataFrame, anchors: DataFrame, positives: int = 5, negatives: int = 5, least: int = 80) -> DataFrame:
    """(anchor_id, positive_id, rank, negative_id, positive_score, negative_score) for every anchor and positive.

    Both tables are (vec_id, label, vector) with whole numbers as
    array<double>; anchors are some of the vectors.  An anchor's positives are
    its ``positives`` nearest others of its label by inner product.  A positive's
    negatives are the first ``negatives`` vectors of other labels that score at
    least ``least`` percent of it and no more than it.  Ties go to the smaller
    id.  Rows with a null id, label or vector, or null or non-finite
    components, take no part; only vectors of one length meet.
    """
    finite = F.forall("vector", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))

    def usable(rows: DataFrame) -> DataFrame:
        rows = rows.select("vec_id", F.col("label").cast("long").alias("label"), "vector", F.size("vector").alias("width"))
        return rows.where(F.col("vec_id").isNotNull() & F.col("label").isNotNull() & finite & (F.col("width") > 0))

    rows = usable(vectors)
    parts = max(2 * vectors.sparkSession.sparkContext.defaultParallelism, -(-rows.count() // SHARD_ROWS))
    dealt = rows.withColumn("part", F.pmod(F.xxhash64("vec_id"), F.lit(parts)))
    index = stored(dealt.groupBy("width", "part").applyInArrow(_build, f"width int, part long, {INDEX}"), "multi-index")
    once = usable(anchors).groupBy("vec_id", "width").agg(F.min(F.struct("label", "vector")).alias("row")).select("vec_id", "width", "row.*")

    def alike(shard: MultiIndex, anchor: int, label: int, query: np.ndarray, _: None) -> list:
        wanted = lambda at: (shard.labels[at] == label) & (shard.ids[at] != anchor)
        (ids, scores), = shard.best(query, wanted, [(-LONG - 1, LONG)], positives)
        return [(anchor, i, s) for i, s in zip(ids.tolist(), scores.tolist())]

    def unlike(shard: MultiIndex, anchor: int, label: int, query: np.ndarray, scores: list[int]) -> list:
        windows = [(-(-least * s // 100), s) for s in scores]
        found = shard.best(query, lambda at: shard.labels[at] != label, windows, negatives)
        return [(anchor, high, i, s) for (_, high), (ids, values) in zip(windows, found) for i, s in zip(ids.tolist(), values.tolist())]

    asked = once.withColumn("scores", F.lit(None).cast("array<long>"))
    near = stored(_first(_ask(index, parts, asked, alike, "anchor_id long, vec_id long, score long"), positives, "anchor_id"), "positives")
    known = near.groupBy(F.col("anchor_id").alias("vec_id")).agg(F.collect_set("score").alias("scores"))
    # A positive below zero has no window: 80 % of it is more than all of it.
    far = _ask(index, parts, once.join(known, "vec_id"), unlike, "anchor_id long, positive_score long, vec_id long, score long")
    far = _first(far, negatives, "anchor_id", "positive_score").select("anchor_id", "positive_score", "rank", F.col("vec_id").alias("negative_id"), F.col("score").alias("negative_score"))
    pairs = near.select("anchor_id", F.col("vec_id").alias("positive_id"), F.col("score").alias("positive_score"))
    return pairs.join(far, ["anchor_id", "positive_score"]).select("anchor_id", "positive_id", "rank", "negative_id", "positive_score", "negative_score")
