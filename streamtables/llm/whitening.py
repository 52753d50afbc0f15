"""Whitened principal components of embeddings by Chebyshev-filtered subspace iteration.

The covariance of the vectors is never formed.  All that is needed is its product with a narrow
block of directions, which one pass over the data gives: every task multiplies its own centred
rows, and the results, as large as the block, are added up.

A polynomial of the covariance, built by the Chebyshev recurrence with one pass a degree, keeps
the part of the spectrum below the block small while everything above it grows.  After each
filter the block is made orthogonal (QR) and turned to the best directions inside it
(Rayleigh-Ritz).  The iteration ends when the residuals prove that the wanted ones are eigenvectors.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from streamtables.llm.workers import share
from streamtables.sinks.staging import staged
from streamtables.sources.tables import table_path

COMPONENTS = 32
#: Residual of an eigenvector as a share of the largest eigenvalue, highest degree of one filter, and filters at most.
TOLERANCE, DEGREE, FILTERS = 1e-12, 24, 100
#: Components with less of the largest eigenvalue than this are noise of the arithmetic.
LEAST_VARIANCE = 1e-10
#: Entries beyond this size count as not finite: their squares can't be summed with others.
LARGEST = 1e15


def finite_vectors(table: DataFrame, vector: str) -> DataFrame:
    """Rows whose ``vector`` has only finite entries, and as many of them as most such rows (of equals, the larger number)."""
    whole = table.where(F.forall(vector, lambda c: F.coalesce(F.abs(c) <= LARGEST, F.lit(False)))).where(F.size(vector) > 0)
    sizes = whole.groupBy(F.size(vector).alias("size")).count().orderBy(F.desc("count"), F.desc("size")).first()
    return whole.where(F.size(vector) == (sizes["size"] if sizes else 0))


def _matrix(column: pa.Array) -> np.ndarray:
    return column.flatten().to_numpy(zero_copy_only=False).reshape(len(column), -1)


def _total(vectors: DataFrame, part: Callable[[np.ndarray], np.ndarray]) -> np.ndarray:
    """Sum of ``part`` over blocks of rows.  Tasks add up their own blocks; then each line of the sum is added up on its own."""

    def of_task(batches):
        total = None
        for batch in batches:
            if batch.num_rows:
                own = part(_matrix(batch.column(0)))
                total = own if total is None else total + own
        if total is not None:
            columns = [np.arange(len(total)), np.full(len(total), TaskContext.get().partitionId())]
            yield pa.RecordBatch.from_arrays([*map(pa.array, columns), pa.array([line.tobytes() for line in total])], ["line", "task", "sums"])

    def add(rows: pa.Table) -> pa.Table:
        sums = rows.sort_by("task")["sums"].to_pylist()  # always in the same order, so that reruns agree
        return pa.table({"line": rows["line"][:1], "sums": [np.sum([np.frombuffer(s) for s in sums], axis=0).tobytes()]})

    lines = vectors.mapInArrow(of_task, "line long, task long, sums binary").groupBy("line").applyInArrow(add, "line long, sums binary")
    return np.array([np.frombuffer(r["sums"]) for r in sorted(lines.collect())])


@dataclass
class Whitening:
    """Directions of largest variance, and what brings each to variance 1 and mean 0."""

    rows: int
    #: The mean in two parts: the first is whole for whole numbers, so that taking it away loses no digits.
    centre: tuple[np.ndarray, np.ndarray]
    components: np.ndarray
    variances: np.ndarray
    total_variance: float
    #: Largest entry of the whitened vectors' covariance minus the identity, measured over all rows.
    identity_error: float = 0.0

    def centred(self, rows: np.ndarray) -> np.ndarray:
        return (rows - self.centre[0]).astype(np.float64) - self.centre[1]

    def project(self, rows: np.ndarray) -> np.ndarray:
        return self.centred(rows) @ (self.components / np.sqrt(self.variances))

    def transform(self, vector: str) -> Column:
        """The whitened vector of each row, one entry a component."""

        @F.arrow_udf("array<double>")
        def whitened(column: pa.Array) -> pa.Array:
            found = self.project(_matrix(column)) if len(column) else np.zeros((0, len(self.variances)))
            edges = np.arange(len(column) + 1, dtype=np.int32) * found.shape[1]
            return pa.ListArray.from_arrays(pa.array(edges, pa.int32()), pa.array(found.ravel()))

        return whitened(F.col(vector))


def _spectrum_floor(product: Callable[[np.ndarray], np.ndarray], size: int, steps: int = 10) -> float:
    """A value that hardly any eigenvalue lies below, from a few Lanczos steps."""
    basis = np.zeros((size, 0))
    following = np.random.default_rng(1).normal(size=size)
    diagonal, beside = [], []
    for _ in range(min(steps, size)):
        basis = np.column_stack([basis, following / np.linalg.norm(following)])
        following = product(basis[:, -1:])[:, 0]
        diagonal.append(basis[:, -1] @ following)
        for _ in range(2):
            following = following - basis @ (basis.T @ following)
        beside.append(np.linalg.norm(following))
        if beside[-1] <= 1e-12 * max(diagonal):
            break
    values = np.linalg.eigvalsh(np.diag(diagonal) + np.diag(beside[:-1], 1) + np.diag(beside[:-1], -1))
    return max(0.0, values[0] - beside[-1])


def _filtered(product: Callable[[np.ndarray], np.ndarray], block: np.ndarray, low: float, high: float, degree: int) -> np.ndarray:
    """The Chebyshev polynomial that stays within 1 on [low, high], applied to ``block``; columns have length 1."""
    middle, half = (low + high) / 2, (high - low) / 2
    before, now = block, (product(block) - middle * block) / half
    for _ in range(degree - 1):
        before, now = now, 2 / half * (product(now) - middle * now) - before
        size = np.linalg.norm(now, axis=0)
        before, now = before / size, now / size
    return now / np.linalg.norm(now, axis=0)


def fit(vectors: DataFrame, components: int = COMPONENTS, tolerance: float = TOLERANCE) -> Whitening | None:
    """The ``components`` directions of largest variance of a written table with one column of equally long vectors.

    Fewer where the vectors vary in fewer directions; None if there are no vectors.  Whole
    numbers may be as large as 2**53.
    """
    share(vectors.sparkSession)
    sums = _total(vectors, lambda x: np.vstack([x.sum(axis=0, dtype=np.float64), np.full(x.shape[1], float(len(x)))]))
    if not sums.size:
        return None
    n, size = int(sums[1, 0]), sums.shape[1]
    base = np.round(sums[0] / n)
    moments = _total(vectors, lambda x: np.vstack([(x - base).sum(axis=0), ((x - base) ** 2).sum(axis=0)])) / n
    found = Whitening(n, (base, moments[0]), np.eye(size), np.ones(size), float((moments[1] - moments[0] ** 2).sum()))
    centred = found.centred

    def product(block: np.ndarray) -> np.ndarray:
        return _total(vectors, lambda x: (c := centred(x)).T @ (c @ block)) / n

    width = min(size, components + max(8, components // 2))
    floor = _spectrum_floor(product, size)
    block = np.random.default_rng(0).normal(size=(size, width))
    for _ in range(FILTERS):
        basis = np.linalg.qr(block)[0]
        image = product(basis)
        values, turn = np.linalg.eigh(basis.T @ image)
        values, turn = values[::-1], turn[:, ::-1]
        block = basis @ turn
        residual = np.linalg.norm(image @ turn - block * values, axis=0)[:components].max()
        wanted = tolerance * values[0]
        if residual <= wanted or values[0] <= 0:
            break
        # the block's last value parts what is wanted from the rest; the degree is what the slowest component needs
        high = max(values[-1], 1e-10 * values[0])
        low = min(floor, 0.95 * high)
        place = max((2 * values[min(components, width) - 1] - high - low) / (high - low), 1 + 1e-6)
        degree = int(np.ceil(np.log(residual / wanted) / np.arccosh(place))) + 1
        block = _filtered(product, block, low, high, min(DEGREE, max(2, degree)))
    else:
        raise RuntimeError(f"no convergence after {FILTERS} filters: residual {residual}")
    kept = np.flatnonzero(values[:components] > LEAST_VARIANCE * values[0]) if values[0] > 0 else []
    sign = np.sign(block[np.abs(block).argmax(axis=0), np.arange(width)])
    found.components, found.variances = (block * sign)[:, kept], values[kept]
    if len(kept):
        covariance = _total(vectors, lambda x: (y := found.project(x)).T @ y) / n
        found.identity_error = float(np.abs(covariance - np.eye(len(kept))).max())
    return found


def vector_components(spark: SparkSession, base_dir: str) -> DataFrame:
    """Whitened components of all stored embeddings, with entries rounded down to 64ths as whole numbers.

    ``deviation`` is the exact sum of squares of n * x - S over the dimensions, where S has the
    sums of all vectors; null where it doesn't fit a long.
    """
    whole = lambda c: F.floor(64 * c.cast("double")) + 1_000_000
    table = finite_vectors(spark.read.parquet(table_path(base_dir, "embeddings")), "embedding")
    vectors = staged(table.select("vec_id", F.transform("embedding", whole).alias("x")), "whole-vectors")
    fitted = fit(vectors.select("x"))
    schema = "vec_id long, component int, n long, deviation long, whitened double, explained double, identity_error double"
    if fitted is None or not len(fitted.variances):
        return spark.createDataFrame([], schema)
    sums = vectors.select(F.posexplode("x")).groupBy("pos").agg(F.sum("col").alias("total")).orderBy("pos").collect()
    apart = F.zip_with("x", F.lit([r["total"] for r in sums]), lambda x, total: F.try_subtract(F.try_multiply(F.lit(fitted.rows), x), total))
    deviation = F.aggregate(apart, F.lit(0).cast("long"), lambda so_far, d: F.try_add(so_far, F.try_multiply(d, d)))
    explained = F.lit((fitted.variances / fitted.total_variance).tolist())
    rows = vectors.select("vec_id", deviation.alias("deviation"), F.posexplode(fitted.transform("x")).alias("position", "whitened"))
    return rows.select(
        "vec_id", (F.col("position") + 1).alias("component"), F.lit(fitted.rows).cast("long").alias("n"), "deviation",
        "whitened", explained[F.col("position")].alias("explained"), F.lit(fitted.identity_error).alias("identity_error"),
    )
