"""Whitening vectors along their leading components, found by the Jacobi-Davidson method.

The covariance matrix is never built.  All that is asked of the data is its
product with a few directions at a time, which Spark computes over blocks of
centred vectors.  From a growing subspace the method takes the best estimates
of the components, and widens it by corrections: each solves the equation for
the estimate's error, projected so that estimates already there stay out, by a
few steps of MINRES.  Components whose residual has reached double precision
are locked; the others go on until all have.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from orderlake.llm.stored import stored

EPSILON = np.finfo(float).eps
#: Estimates kept beside the wanted ones, so that close neighbours are told apart.
SPARE = 2
INNER_STEPS = 3
MAX_ROUNDS = 300
BLOCK_BYTES = 1 << 22

Product = Callable[[np.ndarray], np.ndarray]


def minres(apply: Product, right: np.ndarray, steps: int) -> np.ndarray:
    """Approximate solutions of symmetric systems, one for each column of ``right``, after a number of steps."""
    over = lambda top, bottom: top / np.where(bottom > 0, bottom, 1)
    width = right.shape[1]
    solution, last, direction, earlier = (np.zeros_like(right) for _ in range(4))
    size = np.linalg.norm(right, axis=0)
    vector, left_over, joined = over(right, size), size, np.zeros(width)
    cosine, last_cosine, sine, last_sine = np.ones(width), np.ones(width), np.zeros(width), np.zeros(width)
    for _ in range(steps):
        image = apply(vector)
        diagonal = (vector * image).sum(axis=0)
        onward = image - diagonal * vector - joined * last
        size = np.linalg.norm(onward, axis=0)
        # the next column of the tridiagonal matrix, turned by the last two rotations and a new one
        second = sine * diagonal + last_cosine * cosine * joined
        third = last_sine * joined
        rest = cosine * diagonal - last_cosine * sine * joined
        pivot = np.hypot(rest, size)
        last_cosine, last_sine, cosine, sine = cosine, sine, over(rest, pivot), over(size, pivot)
        earlier, direction = direction, over(vector - third * earlier - second * direction, pivot)
        solution = solution + cosine * left_over * direction
        left_over = -sine * left_over
        last, vector, joined = vector, over(onward, size), size
    return solution


def _new_directions(found: np.ndarray, basis: np.ndarray) -> np.ndarray:
    """Orthonormal directions of the columns of ``found`` that ``basis`` lacks."""
    found = found / np.maximum(np.linalg.norm(found, axis=0), np.finfo(float).tiny)
    for _ in range(2):
        found = found - basis @ (basis.T @ found)
    found, sizes, _ = np.linalg.svd(found, full_matrices=False)
    found = found[:, sizes > 1e-12][:, : basis.shape[0] - basis.shape[1]]
    return np.linalg.qr(found - basis @ (basis.T @ found))[0]


def leading_components(product: Product, dimensions: int, count: int, seed: int = 1) -> tuple[np.ndarray, np.ndarray]:
    """The ``count`` largest eigenvalues of a symmetric matrix without negative ones, falling, and unit eigenvectors as columns.

    ``product`` multiplies the matrix by the columns of its argument.
    """
    count = min(count, dimensions)
    width = min(dimensions, count + SPARE)
    basis = np.linalg.qr(np.random.default_rng(seed).normal(size=(dimensions, width)))[0]
    images = product(basis)
    for _ in range(MAX_ROUNDS):
        inner = basis.T @ images
        values, mix = np.linalg.eigh((inner + inner.T) / 2)
        values, mix = values[::-1], mix[:, ::-1]
        estimates = basis @ mix[:, :width]
        residuals = images @ mix[:, :count] - estimates[:, :count] * values[:count]
        precise = np.linalg.norm(residuals, axis=0) <= 8 * np.sqrt(dimensions) * EPSILON * values[0]
        active = np.flatnonzero(~precise)
        if not len(active) or basis.shape[1] == dimensions:
            return values[:count], estimates[:, :count]
        if basis.shape[1] + len(active) > 8 * width:
            basis, images = basis @ mix[:, : 2 * width], images @ mix[:, : 2 * width]
        outside = lambda x: x - estimates @ (estimates.T @ x)
        corrections = minres(lambda x: outside(product(x) - x * values[active]), -outside(residuals[:, active]), INNER_STEPS)
        new = _new_directions(corrections, basis)
        if not new.shape[1]:
            return values[:count], estimates[:, :count]
        basis, images = np.hstack([basis, new]), np.hstack([images, product(new)])
    raise ArithmeticError(f"components did not reach double precision in {MAX_ROUNDS} rounds")


class CentredVectors:
    """Whole-number vectors of one length, less their exact mean, for sums over all of them."""

    def __init__(self, vectors: DataFrame, dimensions: int):
        self._dimensions = dimensions
        self._blocks = stored(vectors.select("vector").mapInArrow(lambda batches: _blocks(batches, dimensions), "block binary"), "vector-blocks")
        self.count = vectors.count()
        self.sums = [int(x) for x in self._total(lambda x: x.sum(axis=0), "long", "decimal(38,0)")]
        self.shift = np.array([total // self.count for total in self.sums])
        self.fraction = np.array([total % self.count / self.count for total in self.sums])

    def _total(self, of: Callable[[np.ndarray], np.ndarray], kind: str = "double", summed_as: str = "double") -> list:
        dimensions = self._dimensions

        def partial(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            total = 0
            for batch in batches:
                for block in batch.column("block"):
                    total = total + of(np.frombuffer(block.as_buffer(), np.int64).reshape(-1, dimensions))
            values = np.ravel(total)
            yield pa.RecordBatch.from_arrays([pa.array(np.arange(len(values))), pa.array(values).cast(pa.int64() if kind == "long" else pa.float64())], ["at", "value"])

        parts = self._blocks.mapInArrow(partial, f"at long, value {kind}")
        return [r[1] for r in sorted(parts.groupBy("at").agg(F.sum(F.col("value").cast(summed_as))).collect())]

    def total(self, of: Callable[[np.ndarray], np.ndarray]) -> np.ndarray:
        """The sum of ``of`` over blocks of centred vectors, flattened; it may return an array of any one shape."""
        shift, fraction = self.shift, self.fraction
        return np.array(self._total(lambda x: np.asarray(of((x - shift) - fraction), float)))

    def covariance_product(self, directions: np.ndarray) -> np.ndarray:
        return self.total(lambda x: x.T @ (x @ directions)).reshape(directions.shape) / self.count


def _blocks(batches: Iterator[pa.RecordBatch], dimensions: int) -> Iterator[pa.RecordBatch]:
    rows = max(1, BLOCK_BYTES // (8 * dimensions))
    for batch in batches:
        for k in range(0, batch.num_rows, rows):
            values = batch.column("vector").slice(k, rows).flatten().to_numpy()
            yield pa.RecordBatch.from_arrays([pa.array([values.tobytes()], pa.binary())], ["block"])


def _whitened(batches: Iterator[pa.RecordBatch], centre: dict, axes: np.ndarray) -> Iterator[pa.RecordBatch]:
    """A row for each vector and component.  The deviation, which can exceed 64 bits, comes in two parts."""
    count, shift, fraction, rest = (centre[name] for name in ("count", "shift", "fraction", "rest"))
    dimensions, components = axes.shape
    for batch in batches:
        for k in range(0, batch.num_rows, 4096):
            part = batch.slice(k, 4096)
            moved = part.column("vector").flatten().to_numpy().reshape(-1, dimensions) - shift
            apart = moved * count - rest
            low = (apart * apart).sum(axis=1)  # exact but for multiples of 2 ** 64
            high = np.rint((np.square(moved * float(count) - rest).sum(axis=1) - low) / 2.0**64).astype(np.int64)
            row = np.repeat(np.arange(part.num_rows), components)
            columns = [
                part.column("id").take(pa.array(row)), pa.array(np.tile(np.arange(1, components + 1, dtype=np.int32), part.num_rows)),
                pa.array(high[row]), pa.array(low[row]), pa.array(((moved - fraction) @ axes).ravel()),
            ]
            yield pa.RecordBatch.from_arrays(columns, ["id", "component", "high", "low", "whitened"])


def _whiten_one_length(rows: DataFrame, dimensions: int, components: int) -> DataFrame:
    vectors = CentredVectors(rows, dimensions)
    spread = vectors.total(lambda x: np.square(x).sum())[0] / vectors.count
    values, axes = leading_components(vectors.covariance_product, dimensions, components)
    varying = values > dimensions * 8 * EPSILON * spread
    values, axes = values[varying], axes[:, varying] / np.sqrt(values[varying])
    error = 0.0
    if len(values):
        moments = vectors.total(lambda x: np.vstack([(x @ axes).T @ (x @ axes), (x @ axes).sum(axis=0)])) / vectors.count
        moments = moments.reshape(-1, len(values))
        error = float(np.abs(moments[:-1] - np.outer(moments[-1], moments[-1]) - np.eye(len(values))).max())
    centre = {"count": vectors.count, "shift": vectors.shift, "fraction": vectors.fraction}
    centre["rest"] = np.array([total % vectors.count for total in vectors.sums])
    id_type = rows.schema["id"].dataType.simpleString()
    told = rows.mapInArrow(
        lambda batches: _whitened(batches, centre, axes), f"id {id_type}, component int, high long, low long, whitened double"
    )
    shares = F.array(*[F.lit(float(value / spread)) for value in values]).cast("array<double>")
    deviation = F.col("high").cast("decimal(18,0)") * F.lit(str(2**64)).cast("decimal(20,0)") + F.col("low")
    return told.select(
        "id", "component", F.lit(vectors.count).cast("long").alias("n"), deviation.cast("decimal(38,0)").alias("deviation"),
        "whitened", F.try_element_at(shares, F.col("component")).alias("explained"), F.lit(error).alias("identity_error"),
    )


def fixed_point(vector: str | Column, steps: int) -> Column:
    """Vectors as whole numbers of ``1 / steps``, rounded down; entries that are no number become null."""
    number = lambda x: F.when(~F.isnan(x) & (F.abs(x) < float(1 << 40)), F.floor(x * steps))
    return F.transform(vector, lambda x: number(x.cast("double")))


def whiten(vectors: DataFrame, id_col: str = "vec_id", vector_col: str = "vector", components: int = 8) -> DataFrame:
    """Every vector along the leading components of all, scaled so that each has variance one.

    Entries are whole numbers, such as :func:`fixed_point` gives, so that means
    are exact.  Returns a row for each vector and component: ``id_col``,
    ``component`` (from 1, by falling variance), ``n`` (vectors in all),
    ``deviation`` (the exact sum of squares of ``n`` times an entry less the sum of
    all), ``whitened``, ``explained`` (the component's share of all variance) and
    ``identity_error`` (how far the covariances of ``whitened`` are from the
    identity at most).  Vectors that are null, empty or hold a null have no rows.
    Vectors of different lengths are whitened apart from each other.  There are no
    components in directions without variance, so none for a single vector.
    Repeated rows and ids count as often as they occur; other columns are ignored.
    """
    rows = vectors.select(F.col(id_col).alias("id"), F.col(vector_col).cast("array<long>").alias("vector"))
    rows = rows.where(F.forall("vector", lambda x: x.isNotNull()) & (F.size("vector") > 0))
    rows = stored(rows, "whole-number-vectors")
    out = None
    for (length,) in sorted(rows.select(F.size("vector")).distinct().collect()):
        part = _whiten_one_length(rows.where(F.size("vector") == length), length, components)
        out = part if out is None else out.union(part)
    if out is None:
        out = rows.select("id").selectExpr(
            "id", "1 component", "0L n", "cast(0 as decimal(38,0)) deviation", "0D whitened", "0D explained", "0D identity_error"
        )
    return out.withColumnRenamed("id", id_col)
