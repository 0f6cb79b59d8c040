"""Whitening of embeddings with the leading eigenvectors of their covariance.

The covariance is never formed. A block Jacobi-Davidson iteration finds its leading eigenvectors from
products with a few vectors at a time, each of which is one pass over the centred embeddings. Corrections of
all unfinished eigenvectors come from one inner MINRES run, so that a pass serves all of them.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillage.llm.tables import cut

COMPONENTS = 32
#: Further vectors that the iteration starts from; they speed up the last components.
SPARE = 8
#: Steps of MINRES for each correction. Every step is a pass over the data.
INNER_STEPS = 4
#: An eigenvector is locked once its residual is below this share of the largest eigenvalue.
PRECISION = 1e-14
#: An eigenvalue below this share of the largest one is zero but for rounding.
ZERO = 1e-12
#: The subspace is cut back to its best vectors when it grows beyond so many times the wanted number.
WIDEST = 4
MOST_ROUNDS = 100


def _orthonormal(block: np.ndarray, *against: np.ndarray) -> np.ndarray:
    """An orthonormal basis of what ``block`` adds to the orthonormal bases ``against``."""
    block = block / np.maximum(np.linalg.norm(block, axis=0), np.finfo(float).tiny)
    for _ in range(2):
        for basis in against:
            block = block - basis @ (basis.T @ block)
        left, sizes, _ = np.linalg.svd(block, full_matrices=False)
        block = left[:, sizes > 1e-10]
    return block


def _minres(apply: Callable[[np.ndarray], np.ndarray], right: np.ndarray, steps: int) -> np.ndarray:
    """For each column of ``right``, ``steps`` steps of MINRES with its own symmetric operator in ``apply``."""
    tiny = np.finfo(float).tiny
    size = np.linalg.norm(right, axis=0)
    solution, before, w_before, w = (np.zeros_like(right) for _ in range(4))
    now, left = right / np.maximum(size, tiny), size
    beta, cosine_before, cosine = np.zeros_like(size), np.ones_like(size), np.ones_like(size)
    sine_before, sine = np.zeros_like(size), np.zeros_like(size)
    for _ in range(steps):
        image = apply(now)
        alpha = (now * image).sum(axis=0)
        after = image - alpha * now - beta * before
        beta_after = np.linalg.norm(after, axis=0)
        delta = cosine * alpha - cosine_before * sine * beta
        first = np.maximum(np.hypot(delta, beta_after), tiny)
        second, third = sine * alpha + cosine_before * cosine * beta, sine_before * beta
        w_before, w = w, (now - third * w_before - second * w) / first
        cosine_before, cosine, sine_before, sine = cosine, delta / first, sine, beta_after / first
        solution += cosine * left * w
        left = -sine * left
        before, now, beta = now, after / np.maximum(beta_after, tiny), beta_after
    return solution


def leading_eigenpairs(product: Callable[[np.ndarray], np.ndarray], dimensions: int,
                       wanted: int) -> tuple[np.ndarray, np.ndarray]:
    """The ``wanted`` largest eigenvalues, falling, and unit eigenvectors (columns) of a symmetric matrix.

    The matrix has no negative eigenvalue and is known only by its ``product`` with a block of columns. Each round
    takes the best vectors of the subspace (Rayleigh-Ritz), locks those whose residual has reached double
    precision, and extends the subspace by corrections of the others.
    """
    wanted = min(wanted, dimensions)
    locked = np.zeros((dimensions, 0))
    basis = _orthonormal(np.random.default_rng(0).normal(size=(dimensions, min(dimensions, wanted + SPARE))))
    image, largest = product(basis), 0.0
    for _ in range(MOST_ROUNDS):
        inner = basis.T @ image
        values, turn = np.linalg.eigh((inner + inner.T) / 2)
        values, turn = values[::-1], turn[:, ::-1]
        basis, image = basis @ turn, image @ turn
        largest = max(largest, values[0])
        residual = image - basis * values
        residual -= locked @ (locked.T @ residual)
        exhausted = locked.shape[1] + basis.shape[1] == dimensions
        ready = (np.linalg.norm(residual, axis=0) <= PRECISION * largest) | exhausted
        done = min(int(np.argmin(np.append(ready, False))), wanted - locked.shape[1])
        locked = np.hstack([locked, basis[:, :done]])
        basis, image, values, residual = (a[..., done:] for a in (basis, image, values, residual))
        open_ones = wanted - locked.shape[1]
        if not open_ones:
            break
        target, shift = basis[:, :open_ones], values[:open_ones]

        def apart(block: np.ndarray) -> np.ndarray:
            block = block - locked @ (locked.T @ block)
            return block - target * (target * block).sum(axis=0)

        correction = _minres(lambda b: apart(product(b) - shift * b), -apart(residual[:, :open_ones]), INNER_STEPS)
        if basis.shape[1] + open_ones > WIDEST * (wanted + SPARE):
            basis, image = basis[:, :open_ones + SPARE], image[:, :open_ones + SPARE]
        fresh = _orthonormal(correction, locked, basis)
        if not fresh.shape[1]:
            # The corrections are lost in rounding; other directions may still be missing.
            fresh = _orthonormal(np.random.default_rng(locked.shape[1]).normal(size=(dimensions, open_ones)), locked, basis)
        basis, image = np.hstack([basis, fresh]), np.hstack([image, product(fresh)])
    else:
        raise ArithmeticError(f"only {locked.shape[1]} of {wanted} eigenvectors converged in {MOST_ROUNDS} rounds")
    locked = _orthonormal_columns(locked)
    inner = locked.T @ product(locked)
    values, turn = np.linalg.eigh((inner + inner.T) / 2)
    return values[::-1], locked @ turn[:, ::-1]


def _orthonormal_columns(block: np.ndarray) -> np.ndarray:
    return np.linalg.qr(block)[0]


def _matrices(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The vectors of each batch as the bytes of one matrix."""
    for batch in batches:
        values = batch.column(0).flatten().to_numpy(zero_copy_only=False)
        yield pa.record_batch({"matrix": pa.array([values.astype(np.float64).tobytes()], pa.binary())})


def _summed(matrices: DataFrame, dimensions: int, part: Callable[[np.ndarray], np.ndarray]) -> np.ndarray:
    """The sum over all ``matrices`` of the array that ``part`` makes of each; one pass over the data.

    Every task returns one array, and Spark adds them up entry by entry.
    """
    def partial(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = None
        for batch in batches:
            for cell in batch.column(0):
                made = part(np.frombuffer(cell.as_buffer(), np.float64).reshape(-1, dimensions)).ravel()
                total = made if total is None else total + made
        if total is not None:
            yield pa.record_batch({"place": pa.array(np.arange(len(total)), pa.int32()), "value": pa.array(total)})

    rows = matrices.mapInArrow(partial, "place int, value double").groupBy("place").agg(F.sum("value")).collect()
    return np.array([value for _, value in sorted(rows)])


@dataclass(frozen=True)
class Whitening:
    """A fitted whitening: what is taken from a vector, and the components it is projected on.

    ``center`` and the much smaller ``rest`` add up to the mean to more than double precision.
    ``error`` is the largest entry of the whitened vectors' covariance less the identity, measured on the data.
    """

    count: int
    center: np.ndarray
    rest: np.ndarray
    values: np.ndarray
    vectors: np.ndarray
    trace: float
    error: float

    @property
    def explained(self) -> np.ndarray:
        """Each component's share of the total variance."""
        return self.values / self.trace if len(self.values) else self.values

    def project(self, column: Column | str) -> Column:
        """The whitened form of the vectors in ``column``, one number per component."""
        center, rest, scaled = self.center, self.rest, self.vectors / np.sqrt(self.values)

        @F.arrow_udf("array<double>")
        def whitened(vectors: pa.Array) -> pa.Array:
            rows = vectors.flatten().to_numpy(zero_copy_only=False).reshape(len(vectors), -1)
            made = ((rows - center) - rest) @ scaled
            return pa.ListArray.from_arrays(
                pa.array(np.arange(len(made) + 1) * made.shape[1], pa.int32()), pa.array(made.ravel(), pa.float64()))

        return whitened((F.col(column) if isinstance(column, str) else column).cast("array<double>"))


def usable(vectors: DataFrame, column: str = "embedding") -> DataFrame:
    """The rows of ``vectors`` whose ``column`` is a whole vector.

    Left out are null and empty vectors, those with a null, NaN or infinite entry, and those
    of another length than most (the longer one, if two lengths are equally common).
    """
    finite = F.forall(F.col(column).cast("array<double>"), lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    whole = vectors.where((F.size(column) > 0) & finite)
    length = whole.groupBy(F.size(column).alias("length")).count().orderBy(F.desc("count"), F.desc("length")).first()
    return whole.where(F.size(column) == (length["length"] if length else 0))


def fit(vectors: DataFrame, column: str = "embedding", components: int = COMPONENTS) -> Whitening:
    """The whitening of ``vectors``, which are :func:`usable`, by at most ``components`` components.

    Repeated rows count as often as they occur. Directions without variance have no component, so fewer vectors
    than components, equal vectors or an empty table give fewer components or none.
    """
    matrices = cut(vectors.select(F.col(column).cast("array<double>")).mapInArrow(_matrices, "matrix binary"))
    first = vectors.select(F.size(column)).first()
    if not first:
        nothing = np.zeros(0)
        return Whitening(0, nothing, nothing, nothing, np.zeros((0, 0)), 0.0, 0.0)
    dimensions = first[0]
    count, *sums = _summed(matrices, dimensions, lambda x: np.append(len(x), x.sum(axis=0)))
    center = np.array(sums) / count
    rest = _summed(matrices, dimensions, lambda x: (x - center).sum(axis=0)) / count
    trace = float(_summed(matrices, dimensions, lambda x: np.square(x - center - rest).sum(keepdims=True))[0] / count)

    def product(block: np.ndarray) -> np.ndarray:
        """The covariance times ``block``."""
        def part(x: np.ndarray) -> np.ndarray:
            centred = x - center - rest
            return centred.T @ (centred @ block)

        return _summed(matrices, dimensions, part).reshape(dimensions, -1) / count

    values, found = leading_eigenpairs(product, dimensions, components) if trace else (np.zeros(0), np.zeros((dimensions, 0)))
    kept = values > ZERO * max(values, default=0.0)
    values, found = values[kept], found[:, kept]
    scaled = found / np.sqrt(values)
    error = np.abs(scaled.T @ product(scaled) - np.eye(len(values))).max() if len(values) else 0.0
    return Whitening(int(count), center, rest, values, found, trace, float(error))


def whiten(vectors: DataFrame, column: str = "embedding", components: int = COMPONENTS) -> tuple[DataFrame, Whitening]:
    """The usable rows of ``vectors`` with their ``whitened`` form, an array, and the fitted whitening.

    All columns are kept, but for one named ``whitened``. See :func:`usable` and :func:`fit` for odd input.
    """
    kept = usable(vectors, column)
    fitted = fit(kept, column, components)
    whitened = fitted.project(column) if len(fitted.values) else F.array().cast("array<double>")
    return kept.withColumn("whitened", whitened), fitted
