"""Whitened principal components of embeddings, by the Jacobi-Davidson method.

The covariance matrix is never formed.  Spark multiplies it with a few vectors
at a time: every task centres its rows and adds up ``row * (row . vector)``.  On
the driver live only a small search space and the products of its vectors.
From that space come the best eigenvectors so far (Rayleigh-Ritz); for each
that isn't exact yet, a few MINRES steps solve the projected correction
equation, and the corrections widen the space.  A vector is locked once its
residual is at the limit of double precision.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerflow.session import stored

BLOCK_BYTES = 4 << 20
INNER_STEPS = 6
SPACE = 12  # search vectors for every wanted component, before a restart
TOLERANCE = 1e-14
LARGEST = 2.0**52
EXACT = 2.0**62


class Components(NamedTuple):
    rows: int
    sums: np.ndarray
    vectors: np.ndarray
    values: np.ndarray
    trace: float
    identity_error: float


def usable_vectors(table: DataFrame, column: str = "embedding") -> DataFrame:
    """Rows whose vector has entries, all of them finite; of several lengths the most frequent, then the longest."""
    finite = F.forall(column, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    rows = table.where(finite & (F.size(column) > 0))
    width = rows.groupBy(F.size(column).alias("width")).count().orderBy(F.desc("count"), F.desc("width")).first()
    return rows.where(F.size(column) == F.lit(width["width"] if width else 0))


def whole_numbers(vectors: pa.Array, scale: int, shift: int) -> np.ndarray:
    """floor(scale * x) + shift of every entry, one row a vector; entries beyond 2^52 are cut to that."""
    width = len(vectors[0])
    values = np.floor(vectors.flatten().to_numpy(zero_copy_only=False).astype(np.float64) * scale)
    return np.clip(values, -LARGEST, LARGEST).astype(np.int64).reshape(-1, width) + shift


def centred(whole: np.ndarray, rows: int, sums: np.ndarray) -> np.ndarray:
    """Distances from the mean: the whole part of the mean is taken off as an integer, so that no digit is lost."""
    return (whole - sums // rows).astype(np.float64) - (sums % rows) / rows


def _total(blocks: DataFrame, width: int, measure: Callable[[np.ndarray], np.ndarray]) -> np.ndarray:
    """The sum of ``measure`` over all blocks of rows, one small array a task."""
    cores = blocks.sparkSession.sparkContext.defaultParallelism

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = None
        for batch in batches:
            for data in batch.column(0):
                found = measure(np.frombuffer(data.as_py(), np.int64).reshape(-1, width))
                total = found if total is None else total + found
        if total is not None:
            yield pa.RecordBatch.from_arrays([pa.array([total.tobytes()], pa.binary()), pa.array([str(total.dtype)])], names=["total", "kind"])

    parts = blocks.coalesce(2 * cores).mapInArrow(add, "total binary, kind string").collect()
    return np.sum([np.frombuffer(p["total"], p["kind"]) for p in parts], axis=0)


def _orthonormal(new: np.ndarray, space: np.ndarray) -> np.ndarray:
    """An orthonormal basis of what ``new`` adds to the orthonormal ``space``."""
    for _ in range(2):
        new = new - space @ (space.T @ new)
        new, sizes = np.linalg.qr(new / np.maximum(np.linalg.norm(new, axis=0), 1e-300))
        new = new[:, np.abs(np.diag(sizes)) > 1e-10]
    return new


def _corrections(product: Callable, locked: np.ndarray, ritz: np.ndarray, values: np.ndarray, residuals: np.ndarray) -> np.ndarray:
    """MINRES steps for (I - QQ')(V - value)(I - QQ') t = -residual, all columns side by side.

    Q holds the locked vectors and the column's own Ritz vector.
    """

    def project(block: np.ndarray) -> np.ndarray:
        block = block - locked @ (locked.T @ block)
        return block - ritz * (ritz * block).sum(0)

    size = lambda block: np.linalg.norm(block, axis=0)
    safe = lambda x: np.where(np.abs(x) > 1e-300, x, 1e-300)
    right = project(-residuals)
    beta = size(right)
    before, here = np.zeros_like(right), right / safe(beta)
    solution, step_before, step = np.zeros_like(right), np.zeros_like(right), np.zeros_like(right)
    cos_before, sin_before, cos, sin = np.ones_like(beta), np.zeros_like(beta), np.ones_like(beta), np.zeros_like(beta)
    left, link = beta.copy(), np.zeros_like(beta)
    for _ in range(INNER_STEPS):
        after = project(product(here) - here * values) - before * link
        alpha = (here * after).sum(0)
        after = after - here * alpha
        following = size(after)
        # The new column of the tridiagonal matrix under the two rotations before it.
        far, near = sin_before * link, cos_before * link
        middle, rest = cos * near + sin * alpha, cos * alpha - sin * near
        corner = np.hypot(rest, following)
        step_before, step = step, (here - step * middle - step_before * far) / safe(corner)
        cos_before, sin_before, cos, sin = cos, sin, rest / safe(corner), following / safe(corner)
        solution = solution + step * (cos * left)
        left = -sin * left
        before, here, link = here, after / safe(following), following
        if (following <= 1e-14 * beta).all():
            break
    return project(solution)


def leading_components(product: Callable[[np.ndarray], np.ndarray], width: int, wanted: int) -> tuple[np.ndarray, np.ndarray]:
    """The ``wanted`` largest eigenvalues of a symmetric matrix and their unit vectors, given its products with blocks of vectors."""
    wanted = min(wanted, width)
    most = min(width, SPACE * wanted)
    space = _orthonormal(np.random.default_rng(0).normal(size=(width, min(width, 2 * wanted))), np.zeros((width, 0)))
    products = product(space)
    while True:
        values, turn = np.linalg.eigh(space.T @ products)
        values, turn = values[::-1], turn[:, ::-1]
        best, images = space @ turn[:, :wanted], products @ turn[:, :wanted]
        residuals = images - best * values[:wanted]
        open_ = np.linalg.norm(residuals, axis=0) > TOLERANCE * max(abs(values[0]), abs(values[-1]))
        if not open_.any() or space.shape[1] == width:
            return values[:wanted], best
        new = _corrections(product, best[:, ~open_], best[:, open_], values[:wanted][open_], residuals[:, open_])
        if space.shape[1] + new.shape[1] > most:
            kept = turn[:, : 2 * wanted]
            space, products = space @ kept, products @ kept
        new = _orthonormal(new, space)
        if not new.shape[1]:
            return values[:wanted], best
        space, products = np.hstack([space, new]), np.hstack([products, product(new)])


def fit_components(vectors: DataFrame, wanted: int = 8, column: str = "embedding", scale: int = 1024, shift: int = 100_000) -> Components | None:
    """Components of floor(scale * x) + shift over all rows of :func:`usable_vectors`; None without rows.

    Repeated rows count each time.  Components without variance are left out.
    """
    first = vectors.select(column).first()
    if first is None:
        return None
    width = len(first[0])

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = max(1, BLOCK_BYTES // (8 * width))
        for batch in batches:
            for at in range(0, len(batch), rows):
                yield pa.RecordBatch.from_arrays([pa.array([whole_numbers(batch.column(0).slice(at, rows), scale, shift).tobytes()], pa.binary())], names=["data"])

    blocks = stored(vectors.select(column).mapInArrow(pack, "data binary"), "vector-blocks")
    counted = _total(blocks, width, lambda whole: np.append(whole.sum(0), len(whole)))
    rows, sums = int(counted[-1]), counted[:-1]
    trace = float(_total(blocks, width, lambda whole: np.array([(centred(whole, rows, sums) ** 2).sum()]))[0]) / rows
    if trace == 0:
        return Components(rows, sums, np.zeros((width, 0)), np.zeros(0), 0.0, 0.0)

    def product(block: np.ndarray) -> np.ndarray:
        def measure(whole: np.ndarray) -> np.ndarray:
            away = centred(whole, rows, sums)
            return (away.T @ (away @ block)).ravel()

        return _total(blocks, width, measure).reshape(block.shape) / rows

    values, axes = leading_components(product, width, wanted)
    spread = values > 1e-13 * trace
    values, axes = values[spread], axes[:, spread]

    def moments(whole: np.ndarray) -> np.ndarray:
        white = centred(whole, rows, sums) @ axes / np.sqrt(values)
        return np.vstack([white.T @ white, white.sum(0)]).ravel()

    found = _total(blocks, width, moments).reshape(-1, len(values)) / rows
    covariance = found[:-1] - np.outer(found[-1], found[-1])
    return Components(rows, sums, axes, values, trace, float(np.abs(covariance - np.eye(len(values))).max()))


def whiten(
    table: DataFrame, wanted: int = 8, column: str = "embedding", keep: tuple[str, ...] = ("vec_id",), scale: int = 1024, shift: int = 100_000
) -> DataFrame:
    """One row for each usable vector and component: its whitened coordinate and the measures of the fit.

    ``deviation`` is the exact sum of (n * x - S)^2 over the dimensions, null
    beyond 64 bits.  Rows with a null vector, or null or non-finite entries,
    are left out; empty tables and vectors without any variance give no rows.
    Kept columns of the same name as a new one are replaced by it.
    """
    made = "component int, n long, deviation long, whitened double, explained double, identity_error double"
    names = [part.split()[0] for part in made.split(", ")]
    kept = [c for c in keep if c.lower() not in names]
    vectors = usable_vectors(table, column)
    fitted = fit_components(vectors, wanted, column, scale, shift)
    schema = ", ".join([*(f"`{c}` {table.schema[c].dataType.simpleString()}" for c in kept), made])
    if fitted is None or not len(fitted.values):
        return table.sparkSession.createDataFrame([], schema)
    rows, sums, axes, values, trace, error = fitted
    shared = len(values)

    def project(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if not len(batch):
                continue
            whole = whole_numbers(batch.column(len(kept)), scale, shift)
            away = centred(whole, rows, sums)
            # 64-bit integers wrap around, so a result that fits is exact whatever came between.
            exact = ((np.int64(rows) * whole - sums) ** 2).sum(1)
            beyond = float(rows) ** 2 * (away**2).sum(1) >= EXACT
            each = np.repeat(np.arange(len(batch)), shared)
            columns = [c.take(pa.array(each)) for c in batch.columns[: len(kept)]]
            columns += [
                pa.array(np.tile(np.arange(1, shared + 1, dtype=np.int32), len(batch))),
                pa.array(np.full(len(each), rows, np.int64)),
                pa.array(exact[each], mask=beyond[each]),
                pa.array((away @ axes / np.sqrt(values)).ravel()),
                pa.array(np.tile(values / trace, len(batch))),
                pa.array(np.full(len(each), error)),
            ]
            yield pa.RecordBatch.from_arrays(columns, names=[*kept, *names])

    return vectors.select(*kept, column).mapInArrow(project, schema)
