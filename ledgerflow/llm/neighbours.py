"""Near-duplicate embeddings, found by range search on a robust-pruned flat graph.

Vectors of one label are clustered around sampled pivots that are not linked
themselves, so a dense group stays together.  Each vector goes to as many of
its nearest clusters as it takes for linked vectors to meet; a sample compared
with all vectors of its label tells how many.  Every cluster builds a graph
whose edges are pruned so that they point in different directions; the
neighbour lists a vector got in its clusters are united.  Each vector then searches its clusters greedily from
the medoid, and once inside the wanted range expands everything in range.
Every task compares its search with exact products for some vectors and, if
any link is missing, computes the products for all of them.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerflow.llm.batches import rows_from, with_columns
from ledgerflow.operators.linkage import linked_groups
from ledgerflow.session import stored

CLUSTER_ROWS = 2000
PIVOTS = 4096
WATCHED = 2048
WIDEST = 16
UNWATCHED = 4
RECALL = 0.98
SIMILAR_SIZE = 30
PARTNERS = 512
TASK_ROWS = 4000
CANDIDATES = 48
DEGREE = 16
SLACK = 1.2
BEAM = 8
AUDITED = 32
BLOCK = 256
EDGES = 1 << 20
PRODUCTS = 1 << 16


def prune(vectors: np.ndarray) -> np.ndarray:
    """Up to DEGREE neighbours of every unit vector, -1 after the last.

    Of the nearest CANDIDATES the closest is taken again and again; each one
    taken removes those that lie much closer to it than to the vector itself.
    """
    count = min(CANDIDATES, len(vectors) - 1)
    out = np.full((len(vectors), DEGREE), -1, np.int64)
    if count < 1:
        return out
    for at in range(0, len(vectors), BLOCK):
        own = np.arange(at, min(at + BLOCK, len(vectors)))
        near = vectors[own] @ vectors.T
        near[np.arange(len(own)), own] = -np.inf
        ids = np.argpartition(-near, count - 1, axis=1)[:, :count]
        away = 1 - np.take_along_axis(near, ids, 1)
        others = vectors[ids]
        for slot in range(DEGREE):
            pick = away.argmin(1)
            alive = np.isfinite(away[np.arange(len(own)), pick])
            if not alive.any():
                break
            taken = ids[np.arange(len(own)), pick]
            out[own[alive], slot] = taken[alive]
            between = 1 - np.einsum("bcd,bd->bc", others, vectors[taken])
            away[between * SLACK <= away] = np.inf
            away[np.arange(len(own)), pick] = np.inf
    return out


class Graph:
    """Neighbour lists laid end to end: those of row i lie from ``starts[i]`` to ``starts[i + 1]``."""

    def __init__(self, lists: list[list[int]]):
        self.starts = np.concatenate([[0], np.cumsum([len(x) for x in lists])]).astype(np.int64)
        self.ends = np.fromiter((i for x in lists for i in x), np.int64, self.starts[-1])

    def step(self, who: np.ndarray, rows: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """(who, neighbour) for every neighbour of ``rows``, about EDGES at a time, so that busy rows don't fill the memory."""
        counts = self.starts[rows + 1] - self.starts[rows]
        cuts = np.flatnonzero(np.diff(np.cumsum(counts) // EDGES)) + 1
        for part in np.split(np.arange(len(rows)), cuts):
            n = counts[part]
            at = np.repeat(self.starts[rows[part]] - np.cumsum(n) + n, n) + np.arange(n.sum())
            yield np.repeat(who[part], n), self.ends[at]


def range_search(vectors: np.ndarray, graph: Graph, queries: np.ndarray, least: float) -> tuple[np.ndarray, np.ndarray]:
    """(query, row) pairs of rows at ``least`` similar to the query rows, walking the neighbour lists.

    Starts are the medoid and the query's own place in the graph.
    """
    seen = np.zeros((len(queries), len(vectors)), bool)
    similar = np.full((len(queries), len(vectors)), -np.inf, np.float32)
    open_ = np.zeros_like(seen)
    everyone = np.arange(len(queries))

    def reach(who: np.ndarray, rows: np.ndarray) -> None:
        keys = who * len(vectors) + rows
        keys = np.unique(keys[~seen.ravel()[keys]])
        seen.ravel()[keys] = open_.ravel()[keys] = True
        who, rows = np.divmod(keys, len(vectors))
        for at in range(0, len(keys), PRODUCTS):
            w, r = who[at : at + PRODUCTS], rows[at : at + PRODUCTS]
            similar[w, r] = np.einsum("nd,nd->n", vectors[queries[w]], vectors[r])

    def expand(who: np.ndarray, rows: np.ndarray) -> None:
        open_[who, rows] = False
        for near in graph.step(who, rows):
            reach(*near)

    medoid = int((vectors @ vectors.mean(0)).argmax())
    reach(np.concatenate([everyone, everyone]), np.concatenate([queries, np.full(len(queries), medoid)]))
    while True:
        best = np.argpartition(-similar, min(BEAM, len(vectors)) - 1, axis=1)[:, :BEAM]
        ready = np.take_along_axis(open_, best, 1)
        if not ready.any():
            break
        expand(np.repeat(everyone, ready.sum(1)), best[ready])
    while True:
        who, rows = np.nonzero(open_ & (similar >= least))
        if not len(who):
            break
        expand(who, rows)
    return np.nonzero(similar >= least)


def _matrix(column: pa.ChunkedArray) -> np.ndarray:
    data = column.combine_chunks()
    return data.flatten().to_numpy(zero_copy_only=False).reshape(len(data), -1)


def _build(rows: pa.Table) -> pa.Table:
    nodes = rows["node"].to_numpy()
    lists = prune(_matrix(rows["vector"]))
    own, slot = np.nonzero(lists >= 0)
    a, b = nodes[own], nodes[lists[own, slot]]
    return pa.table({"node": np.concatenate([a, b]), "near": np.concatenate([b, a])})


def _search(least: float):
    def search(rows: pa.Table) -> pa.Table:
        nodes, vectors = rows["node"].to_numpy(), _matrix(rows["vector"])
        clusters, chunks, copies = _matrix(rows["clusters"]), rows["chunk"].to_numpy(), rows["copies"].to_numpy()
        unit = (rows["cluster"][0].as_py(), rows["lo"][0].as_py(), rows["hi"][0].as_py())
        place = {n: i for i, n in enumerate(nodes.tolist())}
        graph = Graph([[place[n] for n in row or () if n in place] for row in rows["near"].to_pylist()])
        audit, complete = np.linspace(0, len(nodes) - 1, min(AUDITED, len(nodes))).astype(np.int64), True
        found = [range_search(vectors, graph, audit, least - 1e-6)]
        complete = len(found[0][0]) == np.count_nonzero(vectors[audit] @ vectors.T >= least - 1e-6)
        pairs = []
        for at in range(0, len(nodes), BLOCK):
            block = np.arange(at, min(at + BLOCK, len(nodes)))
            who, row = range_search(vectors, graph, block, least - 1e-6) if complete else np.nonzero(vectors[block] @ vectors.T >= least - 1e-6)
            who = block[who]
            exact = [np.einsum("nd,nd->n", vectors[who[i : i + PRODUCTS]], vectors[row[i : i + PRODUCTS]]) for i in range(0, len(who), PRODUCTS)]
            keep = (who != row) & (np.concatenate([np.zeros(0), *exact]) >= least)
            pairs.append((who[keep].astype(np.int32), row[keep].astype(np.int32)))
        a, b = np.concatenate([p[0] for p in pairs]), np.concatenate([p[1] for p in pairs])

        counted = (chunks[a] != chunks[b]) | (unit[1] == unit[2])
        for at in range(0, len(a), PRODUCTS):
            one, two = clusters[a[at : at + PRODUCTS]], clusters[b[at : at + PRODUCTS]]
            shared = np.where((one[:, :, None] == two[:, None, :]).any(2), one, np.iinfo(np.int64).max).min(1)
            counted[at : at + PRODUCTS] &= shared == unit[0]
        links = np.bincount(a[counted], copies[b][counted], len(nodes)).astype(np.int64)
        root, before = np.arange(len(nodes)), None
        while before is None or (root != before).any():
            before = root.copy()
            np.minimum.at(root, a, before[b])
            root = root[root]
        return pa.table({"node": nodes, "links": links, "root": nodes[root]})

    return search


def near_duplicates(embeddings: DataFrame, least: float = 0.93) -> DataFrame:
    """(vec_id, n_links, component_id, kept) for every row of ``embeddings`` (vec_id, embedding, label).

    Two vectors of one label and length are linked when their cosine is
    ``least`` or more.  Null labels, null and zero vectors and vectors with
    null or non-finite components are linked with nothing.  Equal vectors are
    searched once and counted as often as they occur; repeated rows are
    further vectors.  Other columns are ignored.
    """
    values = F.transform("embedding", lambda x: x.cast("double"))
    rows = embeddings.select("vec_id", "label", values.alias("vector"))
    finite = F.forall("vector", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    usable = F.coalesce(F.col("label").isNotNull() & F.col("vec_id").isNotNull() & finite & F.exists("vector", lambda x: x != 0), F.lit(False))
    rows = rows.withColumn("kind", F.when(usable, F.xxhash64("label", "vector")))
    classes = rows.where("kind is not null").groupBy("kind").agg(F.min("vec_id").alias("node"), F.count("*").alias("copies"))
    first = rows.join(classes, (rows["kind"] == classes["kind"]) & (rows["vec_id"] == classes["node"])).dropDuplicates(["node"])
    first = stored(first.select("node", "copies", F.struct("label", F.size("vector").alias("width")).alias("of"), "vector"), "vectors")
    dealt = stored(_clustered(first, least), "clustered")
    groups = dealt.groupBy("cluster", "lo", "hi")
    edges = groups.applyInArrow(_build, "node long, near long")
    united = edges.groupBy("node").agg(F.collect_set("near").alias("near"))
    found = stored(
        dealt.join(united, "node", "left").groupBy("cluster", "lo", "hi").applyInArrow(_search(least), "node long, links long, root long"), "found"
    )
    counts = found.groupBy("node").agg(F.sum("links").alias("links"))
    linked = linked_groups(found.select(F.col("node").alias("src"), F.col("root").alias("dst")))
    named = classes.join(counts, "node", "left").join(linked, "node", "left").select(
        "kind", (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("n_links"), F.coalesce("component", "node").alias("component_id")
    )
    return rows.join(named, "kind", "left").select(
        "vec_id",
        F.coalesce("n_links", F.lit(0)).cast("long").alias("n_links"),
        F.coalesce("component_id", "vec_id").alias("component_id"),
        F.coalesce(F.col("vec_id") == F.coalesce("component_id", "vec_id"), F.lit(True)).alias("kept"),
    )


def _by_kind(vectors: pa.Array, of: pa.Array) -> Iterator[tuple[tuple, np.ndarray, np.ndarray]]:
    """((label, width), rows, unit vectors), at most BLOCK rows at a time."""
    rows: dict[tuple, list[int]] = {}
    for i, kind in enumerate(of.to_pylist()):
        rows.setdefault((kind["label"], kind["width"]), []).append(i)
    for kind, own in rows.items():
        for at in range(0, len(own), BLOCK):
            part = np.array(own[at : at + BLOCK])
            yield kind, part, _unit(vectors.take(pa.array(part)).flatten().to_numpy(zero_copy_only=False).reshape(len(part), -1))


def _unit(vectors: np.ndarray) -> np.ndarray:
    vectors = vectors / np.abs(vectors).max(1, keepdims=True)
    return vectors / np.linalg.norm(vectors, axis=1, keepdims=True)


def _drawn(first: DataFrame, share: float, seed: int, most: int) -> dict[tuple, tuple[np.ndarray, np.ndarray]]:
    """Nodes and unit vectors of a sample by hash, for each label and width."""
    sample = first.where(F.pmod(F.xxhash64(F.lit(seed), "node"), F.lit(1 << 30)) < int(share * (1 << 30))).limit(most)
    found: dict[tuple, list] = {}
    for r in sample.select("of.label", "of.width", "node", "vector").collect():
        found.setdefault((r["label"], r["width"]), []).append((r["node"], r["vector"]))
    return {k: (np.array([n for n, _ in v]), _unit(np.array([x for _, x in v]))) for k, v in found.items()}


def _apart(vectors: np.ndarray, least: float) -> np.ndarray:
    """The vectors without those linked to an earlier one that stays."""
    kept: list[int] = []
    for i, x in enumerate(vectors):
        if not kept or (vectors[kept] @ x).max() < least:
            kept.append(i)
    return vectors[kept]


def _nearest(vectors: np.ndarray, pivots: np.ndarray, count: int) -> np.ndarray:
    return np.argsort(-(vectors @ pivots.T), axis=1, kind="stable")[:, :count]


def _meeting(one: np.ndarray, two: np.ndarray) -> np.ndarray:
    """How many of their nearest pivots two vectors need until they share one, WIDEST + 1 if they share none."""
    out = np.ones(len(one), np.int64)
    apart = np.flatnonzero(one[:, 0] != two[:, 0])
    places = np.arange(1, one.shape[1] + 1, dtype=np.int8)
    needed = np.maximum(places[:, None], places)
    for at in range(0, len(apart), PRODUCTS):
        own = apart[at : at + PRODUCTS]
        out[own] = np.where(one[own][:, :, None] == two[own][:, None, :], needed, np.int8(WIDEST + 1)).min((1, 2))
    return out


def _enough(counts: np.ndarray) -> int:
    """Fewest clusters a vector with which RECALL of the links are found; ``counts[i, k]`` links of vector i need k clusters.

    It must hold for all vectors, and for those with about as many links as
    SIMILAR_SIZE others, so that a large group doesn't speak for small ones.
    """
    counts = counts[counts.sum(1) > 0]
    sizes = np.log2(counts.sum(1)).astype(np.int64)
    enough = 1
    for own in [counts, *(counts[sizes == n] for n in np.flatnonzero(np.bincount(sizes) >= SIMILAR_SIZE))]:
        found = own.sum(0).cumsum()
        good = found[:-1] >= RECALL * found[-1]
        enough = max(enough, int(good.argmax()) if good.any() else WIDEST + 1)
    return enough


def _pivots(first: DataFrame, least: float) -> dict[tuple, tuple[np.ndarray, int]]:
    """Pivots of each label and width, and to how many of the nearest a vector goes.

    The number is taken from the links of WATCHED vectors among all of their
    label, and from made-up partners that are only just linked to them, as
    real links may be rare.  Where WIDEST clusters are too few, and where all
    would be needed, the label is one cluster.
    """
    total = max(first.count(), 1)
    pivots = {k: _apart(v, least) for k, (_, v) in _drawn(first, min(1 / CLUSTER_ROWS, PIVOTS / total), 0, 2 * PIVOTS).items()}
    pivots = {k: v for k, v in pivots.items() if len(v) > 1}
    if not pivots:
        return {}
    kinds = list(pivots)
    watched = {k: (n, v, _nearest(v, pivots[k], WIDEST)) for k, (n, v) in _drawn(first, min(1, WATCHED / total), 1, 2 * WATCHED).items() if k in pivots}

    def look(vectors: pa.Array, of: pa.Array, nodes: pa.Array) -> dict:
        out = {"kind": [], "row": [], "need": [], "n": []}
        nodes = nodes.to_numpy()
        for kind, rows, units in _by_kind(vectors, of):
            if kind not in watched:
                continue
            names, known, near = watched[kind]
            who, row = np.nonzero((units @ known.T >= least) & (nodes[rows][:, None] != names))
            if not len(who):
                continue
            some, back = np.unique(who, return_inverse=True)
            need = _meeting(_nearest(units[some], pivots[kind], WIDEST)[back], near[row])
            codes, n = np.unique(row * (WIDEST + 2) + need, return_counts=True)
            out["kind"].extend([kinds.index(kind)] * len(codes))
            out["row"].extend((codes // (WIDEST + 2)).tolist())
            out["need"].extend((codes % (WIDEST + 2)).tolist())
            out["n"].extend(n.tolist())
        return out

    links = {k: np.zeros((len(v[0]), WIDEST + 2)) for k, v in watched.items()}
    seen = rows_from(first, ["vector", "of", "node"], "kind int, row int, need int, n long", look)
    for r in seen.groupBy("kind", "row", "need").agg(F.sum("n").alias("n")).collect():
        links[kinds[r["kind"]]][r["row"], r["need"]] = r["n"]

    random, out = np.random.default_rng(0), {}
    for kind, known in pivots.items():
        width = UNWATCHED
        if kind in watched:
            _, own, near = watched[kind]
            at = np.arange(PARTNERS) % len(own)
            aside = random.normal(size=(PARTNERS, own.shape[1]))
            aside = aside - np.einsum("nd,nd->n", aside, own[at])[:, None] * own[at]
            aside /= np.maximum(np.linalg.norm(aside, axis=1, keepdims=True), 1e-12)
            need = _meeting(_nearest(least * own[at] + np.sqrt(max(1 - least**2, 0)) * aside, known, WIDEST), near[at])
            width = max(_enough(links[kind]), _enough(np.bincount(need, minlength=WIDEST + 2)[None]))
        if width < min(len(known), WIDEST + 1):
            out[kind] = known, width
    return out


def _clustered(first: DataFrame, least: float) -> DataFrame:
    """Unit vectors with their nearest clusters, once for each task that compares them.

    Pivots are a sample by hash, about one in CLUSTER_ROWS vectors and PIVOTS
    at most.  A cluster of more than TASK_ROWS is cut into chunks, and every
    two chunks meet in a task.
    """
    pivots = _pivots(first, least)

    def place(vectors: pa.Array, of: pa.Array) -> list:
        units, clusters = [None] * len(vectors), [None] * len(vectors)
        for kind, rows, own in _by_kind(vectors, of):
            near = _nearest(own, *pivots[kind]) if kind in pivots else np.full((len(own), 1), -1)
            for i, x, ids in zip(rows.tolist(), own, near.tolist()):
                units[i], clusters[i] = x, ids
        return [units, clusters]

    placed = with_columns(first, ["vector", "of"], "vector array<double>, clusters array<long>", place)
    code = F.transform("clusters", lambda c: F.xxhash64("of", c))
    placed = stored(placed.withColumn("clusters", code).drop("of"), "placed")
    each = placed.withColumn("cluster", F.explode(F.array_distinct("clusters")))
    parts = each.groupBy("cluster").agg(F.ceil(F.count("*") / TASK_ROWS).cast("int").alias("parts"))
    each = each.join(parts, "cluster").withColumn("chunk", F.pmod(F.xxhash64("node"), F.col("parts")).cast("int"))
    other = F.explode(F.sequence(F.lit(0), F.col("parts") - 1))
    return each.withColumn("other", other).select(
        "node", "copies", "vector", "clusters", "cluster", "chunk", F.least("chunk", "other").alias("lo"), F.greatest("chunk", "other").alias("hi")
    )
