"""Exact search for the largest inner products, with ball trees.

Vectors are dealt to shards, and each shard gets a ball tree.  A node's centre
and radius bound the inner product of a query with anything inside it.  A
query visits nodes in the order of that bound and stops when the bound falls
below its k-th best score, which it takes along from shard to shard.
"""

from __future__ import annotations

from collections.abc import Iterator
from heapq import heappop, heappush, heappushpop

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ledgerflow.session import stored

SHARD_ROWS = 8192
QUERY_ROWS = 512
SHARED_SHARDS = 16
LEAF_ROWS = 64
EXACT_FLOAT = 2.0**53
LONG = 2**63 - 1


class BallTree:
    """Nodes over rows ``first`` to ``last`` of reordered vectors; node i has children 2i + 1 and 2i + 2."""

    def __init__(self, vectors: np.ndarray, ids: np.ndarray):
        self.vectors, self.ids = vectors.astype(np.float64), ids
        self.spans: dict[int, tuple[int, int]] = {}
        order = np.arange(len(ids))
        todo = [(0, 0, len(ids))]
        balls = {}
        while todo:
            node, first, last = todo.pop()
            rows = self.vectors[order[first:last]]
            centre = rows.mean(0)
            away = np.sqrt(((rows - centre) ** 2).sum(1))
            balls[node] = (centre, away.max())
            self.spans[node] = (first, last)
            if last - first > LEAF_ROWS:
                one = rows[away.argmax()]
                other = rows[((rows - one) ** 2).sum(1).argmax()]
                middle = (first + last) // 2
                order[first:last] = order[first:last][np.argsort(rows @ (other - one), kind="stable")]
                todo += [(2 * node + 1, first, middle), (2 * node + 2, middle, last)]
        self.vectors, self.ids = self.vectors[order], self.ids[order]
        self.nodes = {node: i for i, node in enumerate(balls)}
        self.centres = np.array([c for c, _ in balls.values()])
        self.radii = np.array([r for _, r in balls.values()])

    def search(self, query: np.ndarray, own: int, k: int, best: list[tuple[int, int]]) -> None:
        """Improve ``best``, a heap of up to ``k`` (score, -id) pairs, with the rows of this tree."""
        bounds = self.centres @ query + np.sqrt(query @ query) * self.radii
        bounds += 1e-9 * np.abs(bounds) + 1e-6
        exact = np.abs(query).sum() * np.abs(self.vectors).max() < EXACT_FLOAT
        queue = [(-bounds[0], 0)]
        while queue:
            bound, node = heappop(queue)
            if len(best) == k and -bound < best[0][0]:
                return
            if 2 * node + 1 in self.nodes:
                for child in (2 * node + 1, 2 * node + 2):
                    heappush(queue, (-bounds[self.nodes[child]], child))
                continue
            first, last = self.spans[node]
            rows = self.vectors[first:last]
            scores = (rows @ query).astype(np.int64).tolist() if exact else [sum(int(a) * int(b) for a, b in zip(row, query)) for row in rows]
            for score, name in zip(scores, self.ids[first:last].tolist()):
                if name != own and len(best) < k:
                    heappush(best, (score, -name))
                elif name != own and (score, -name) > best[0]:
                    heappushpop(best, (score, -name))


def _matrix(column: pa.Array, width: int) -> np.ndarray:
    return column.flatten().to_numpy().reshape(len(column), width)


def top_inner_products(vectors: DataFrame, queries: DataFrame, k: int = 5) -> DataFrame:
    """(query_id, rank, vec_id, score): the ``k`` largest inner products of each query with other ids.

    Both tables are (vec_id, vector) with whole numbers as array<double>.
    Ties go to the smaller id, equal rows count once, and only vectors of one
    length meet.  Rows with a null id or vector, or with null or non-finite
    components, take no part.  Scores beyond 64 bits are cut to that range.
    """

    def usable(rows: DataFrame) -> DataFrame:
        finite = F.forall("vector", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
        return rows.select("vec_id", "vector", F.size("vector").alias("width")).where(F.col("vec_id").isNotNull() & finite & (F.col("width") > 0)).distinct()

    def dealt(rows: DataFrame, size: int, name: str) -> DataFrame:
        counts = rows.groupBy("width").agg(F.ceil(F.count("*") / size).alias("_parts"))
        return rows.join(F.broadcast(counts), "width").withColumn(name, F.pmod(F.xxhash64("vec_id"), F.col("_parts")))

    def block(rows: pa.Table) -> pa.Table:
        ids = rows["vec_id"].to_pylist()
        width = rows["width"][0].as_py()
        data = _matrix(rows["vector"].combine_chunks(), width).tobytes()
        part = rows["part"][0].as_py()
        return pa.table({"width": pa.array([width], pa.int32()), "part": pa.array([part], pa.int64()), "ids": pa.array([ids], pa.list_(pa.int64())), "data": pa.array([data], pa.binary())})

    packed = "width int, part long, ids array<long>, data binary"
    shards = dealt(usable(vectors), SHARD_ROWS, "part").select("width", "part", "vec_id", "vector").groupBy("width", "part").applyInArrow(block, packed)
    blocks = dealt(usable(queries), QUERY_ROWS, "part").select("width", "part", "vec_id", "vector").groupBy("width", "part").applyInArrow(block, packed)
    shards = stored(shards, "shards").withColumn("lane", F.floor(F.col("part") / SHARED_SHARDS))
    lanes = shards.select("width", "lane").distinct()
    asked = stored(blocks, "queries").join(lanes, "width").select("width", "lane", F.col("part").alias("block"), F.lit(-1).cast("long").alias("part"), "ids", "data")
    searched = shards.join(asked.select("width", "lane", "block"), ["width", "lane"]).select("width", "lane", "block", "part", "ids", "data")
    rows = asked.unionByName(searched).repartition("width", "lane", "block").sortWithinPartitions("width", "lane", "block", "part")

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        names, vectors, best = np.zeros(0, np.int64), np.zeros((0, 1)), []
        for batch in batches:
            for width, part, ids, data in zip(*(batch.column(i) for i in (0, 3, 4, 5))):
                found = np.frombuffer(data.as_py(), np.float64).reshape(-1, width.as_py())
                ids = ids.values.to_numpy()
                if part.as_py() < 0:
                    yield from result(names, best)
                    names, vectors, best = ids, found, [[] for _ in ids]
                else:
                    tree = BallTree(found, ids)
                    for name, vector, heap in zip(names.tolist(), vectors, best):
                        tree.search(vector, name, k, heap)
        yield from result(names, best)

    def result(names: np.ndarray, best: list) -> Iterator[pa.RecordBatch]:
        rows = [(name, -i, max(-LONG - 1, min(LONG, s))) for name, heap in zip(names.tolist(), best) for s, i in heap]
        if rows:
            yield pa.RecordBatch.from_arrays([pa.array(c, pa.int64()) for c in zip(*rows)], names=["query_id", "vec_id", "score"])

    found = rows.mapInArrow(search, "query_id long, vec_id long, score long").distinct()
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")
