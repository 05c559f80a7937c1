"""Whitening vectors: their leading principal components at unit variance.

Vectors are counted in steps of 1/256 and each distinct vector once, so that copies don't tilt the
components. The covariance matrix is never built: the Jacobi-Davidson method only asks for its
products with a few columns, and each product is one pass over the centred vectors. Sums of
dimensions times columns are all that reaches the driver.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from vellum.llm.stored import stored
from vellum.llm.vectors import matrix

STEPS_PER_UNIT = 256
INNER_STEPS = 4  # most steps of one correction equation; each is a pass over the vectors
INNER_DROP = 0.1  # a correction equation is solved once its residual has fallen to this share
PRECISION = 64 * np.finfo(float).eps  # largest residual of a component, as a share of the largest variance


def counted(vector: Column) -> Column:
    """A vector in whole steps of 1/256, rounded down."""
    return F.transform(vector, lambda c: F.floor(c.cast("double") * STEPS_PER_UNIT))


def finite(vector: Column) -> Column:
    """Whether a vector is there and holds only finite numbers."""
    return F.coalesce(F.forall(vector, lambda c: c.isNotNull() & ~F.isnan(c) & (F.abs(c) < float("inf"))), F.lit(False))


def minres(operate: Callable[[np.ndarray], np.ndarray], wanted: np.ndarray) -> np.ndarray:
    """Solve symmetric systems by MINRES, one for each column, all columns in the same steps."""
    solution = np.zeros_like(wanted)
    first = beta = np.linalg.norm(wanted, axis=0)
    v_before, v = np.zeros_like(wanted), wanted / first
    w_before, w = np.zeros_like(wanted), np.zeros_like(wanted)
    c_before, c, s_before, s, left = 1.0, 1.0, 0.0, 0.0, first
    for _ in range(INNER_STEPS):
        image = operate(v)
        alpha = (v * image).sum(0)
        image = image - alpha * v - beta * v_before
        beta_next = np.linalg.norm(image, axis=0)
        diagonal = c * alpha - c_before * s * beta
        length = np.maximum(np.hypot(diagonal, beta_next), np.finfo(float).tiny)
        w_before, w = w, (v - s_before * beta * w_before - (s * alpha + c_before * c * beta) * w) / length
        c_before, c, s_before, s = c, diagonal / length, s, beta_next / length
        solution = solution + c * left * w
        left = -s * left
        v_before, v, beta = v, image / np.maximum(beta_next, np.finfo(float).tiny), beta_next
        if (np.abs(left) <= INNER_DROP * first).all():
            break
    return solution


def leading_pairs(product: Callable[[np.ndarray], np.ndarray], dims: int, k: int) -> tuple[np.ndarray, np.ndarray]:
    """The k largest eigenvalues of a symmetric matrix, falling, and their unit eigenvectors as columns.

    Jacobi-Davidson: Rayleigh-Ritz in a small subspace, which then grows by the corrections of all
    pairs that aren't exact yet. The correction equations are projected on what is orthogonal to
    the wanted pairs. A pair is locked once its residual is at double precision.
    """
    most = min(dims, 20 * k)
    basis = np.linalg.qr(np.random.default_rng(0).normal(size=(dims, min(dims, 4 * k))))[0]
    image = product(basis)
    locked = np.zeros(k, bool)
    while True:
        small = basis.T @ image
        values, turn = np.linalg.eigh((small + small.T) / 2)
        values, turn = values[::-1], turn[:, ::-1]
        value, vector = values[:k], basis @ turn[:, :k]
        residual = image @ turn[:, :k] - value * vector
        locked |= np.linalg.norm(residual, axis=0) <= PRECISION * max(value[0], 0)
        if locked.all() or basis.shape[1] == dims:
            return np.maximum(value, 0), vector / np.linalg.norm(vector, axis=0)
        if basis.shape[1] + (~locked).sum() > most:  # go on with the best half of the subspace
            basis, image = basis @ turn[:, : most // 2], image @ turn[:, : most // 2]

        def project(columns: np.ndarray, vector: np.ndarray = vector) -> np.ndarray:
            return columns - vector @ (vector.T @ columns)

        shift = value[~locked]
        new = minres(lambda v: project(product(p := project(v)) - shift * p), project(-residual[:, ~locked]))
        for _ in range(2):  # twice, for the rounding of the first time
            new = new - basis @ (basis.T @ new)
            new, lengths, _ = np.linalg.svd(new, full_matrices=False)
            new = new[:, lengths > 1e-12 * max(lengths[0], np.finfo(float).tiny)]
        basis, image = np.hstack([basis, new]), np.hstack([image, product(new)])


@dataclass(frozen=True)
class Whitening:
    """Fit of one vector length: number and sums of the distinct vectors, components, variances."""

    n: int
    sums: tuple[int, ...]
    components: np.ndarray  # one column per component
    variances: np.ndarray
    total_variance: float
    identity_error: float


def fit_whitening(distinct: DataFrame, dims: int, k: int = 4) -> Whitening:
    """Fit on a stored table of distinct vectors (``x``: whole numbers), each read once per product."""
    sums = [F.sum(F.get("x", i).cast("decimal(38,0)")).alias(f"s{i}") for i in range(dims)]
    n, *sums = map(int, distinct.agg(F.count(F.lit(1)), *sums).first())
    centre = np.array([s / n for s in sums])

    def passed(partial: Callable[[np.ndarray], np.ndarray]) -> np.ndarray:
        """Sum of a function of the centred vectors over all of them, divided by n."""

        def cells(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            total = sum(partial(matrix(b.column(0)) - centre) for b in batches if len(b))
            if np.ndim(total):
                yield pa.RecordBatch.from_arrays([pa.array(np.arange(total.size, dtype=np.int32)), pa.array(total.ravel())], names=["cell", "value"])

        found = distinct.select("x").mapInArrow(cells, "cell int, value double").groupBy("cell").agg(F.sum("value").alias("value"))
        return np.array([value for _, value in sorted(map(tuple, found.collect()))]) / n

    def product(columns: np.ndarray) -> np.ndarray:
        return passed(lambda rows: rows.T @ (rows @ columns)).reshape(columns.shape)

    k = min(k, dims)
    variances, components = leading_pairs(product, dims, k)
    total = float(passed(lambda rows: np.array([(rows**2).sum()]))[0])
    flat = variances <= PRECISION * variances[0]
    scaled = components[:, ~flat] / np.sqrt(variances[~flat])
    error = float(np.abs(scaled.T @ product(scaled) - np.eye(scaled.shape[1])).max()) if scaled.size else 0.0
    return Whitening(n, tuple(sums), components, np.where(flat, 0, variances), total, error)


def apply_whitening(x: Column, fit: Whitening) -> Column:
    """Struct of ``deviation`` (exact squared distance from the mean, times n squared; null beyond
    64 bits) and ``whitened`` (one number per component, null for one without variance)."""
    centre = np.array([s / fit.n for s in fit.sums])
    flat = fit.variances == 0
    scaled = fit.components / np.sqrt(np.where(flat, np.nan, fit.variances))

    @F.arrow_udf("deviation long, whitened array<double>")
    def apply(vectors: pa.Array) -> pa.Array:
        whole = vectors.flatten().to_numpy(zero_copy_only=False).reshape(len(vectors), -1)
        small = int(np.abs(whole).max(initial=0)) * max(1, *map(abs, fit.sums), int(np.abs(whole).max(initial=0))) * whole.shape[1] < 1 << 62
        exact, sums = (whole, np.array(fit.sums, np.int64)) if small else (whole.astype(object), np.array(fit.sums, object))
        squares, shared = (exact * exact).sum(1), (exact * sums).sum(1)
        ends = sum(s * s for s in fit.sums)
        far = [fit.n**2 * int(a) - 2 * fit.n * int(b) + ends for a, b in zip(squares, shared, strict=True)]
        white = (whole.astype(np.float64) - centre) @ scaled
        places = pa.array(np.arange(0, white.size + 1, white.shape[1], dtype=np.int32))
        lists = pa.ListArray.from_arrays(places, pa.array(white.ravel(), from_pandas=True))
        return pa.StructArray.from_arrays([pa.array([d if d < 1 << 63 else None for d in far], pa.int64()), lists], names=["deviation", "whitened"])

    return apply(x)


def whiten(vectors: DataFrame, k: int = 4, key: str = "vec_id", column: str = "embedding") -> DataFrame:
    """Whitened coordinates of every vector on the k leading components, one row per component.

    Returns the key, component (from 1, by falling variance), n (distinct vectors), deviation
    (sum over dimensions of (n * x - sum)^2, null if beyond 64 bits), whitened, explained (share of
    the variance) and identity_error (largest difference between the covariance of the whitened
    distinct vectors and the identity matrix).

    Vectors that are null or hold null or non-finite numbers are left out, empty ones too. Vectors
    of another length are whitened among themselves. A component without variance, as when all
    vectors are equal, has a null coordinate and explains nothing. Repeated rows and rows with a
    null key are kept as they are; other columns are ignored. An empty table gives no rows.
    """
    usable = finite(F.col(column)) & (F.size(column) > 0)
    rows = stored(vectors.where(usable).select(F.col(key).alias("key"), counted(F.col(column)).alias("x")), "whole-vectors")
    shape = f"{vectors.schema[key].dataType.simpleString()}"
    found = rows.sparkSession.createDataFrame(
        [], f"key {shape}, component int, n long, deviation long, whitened double, explained double, identity_error double"
    )
    for (dims,) in rows.select(F.size("x")).distinct().collect():  # one row per vector length
        same = rows.where(F.size("x") == dims)
        fit = fit_whitening(stored(same.select("x").distinct(), "distinct-vectors"), dims, k)
        shares = fit.variances / (fit.total_variance or 1)
        placed = same.select("key", apply_whitening(F.col("x"), fit).alias("w")).select("key", "w.deviation", F.posexplode("w.whitened"))
        found = found.union(
            placed.select(
                "key",
                (F.col("pos") + 1).alias("component"),
                F.lit(fit.n).cast("long"),
                "deviation",
                F.col("col"),
                F.get(F.array(*[F.lit(float(s)) for s in shares]), "pos"),
                F.lit(fit.identity_error),
            )
        )
    return found.withColumnRenamed("key", key)
