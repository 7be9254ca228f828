"""Embedding whitening from a spectrum that grows row by row.

Whitening turns vectors into coordinates along the principal components, each with variance 1.  The
components are the eigenvectors of the covariance, and they are found without ever forming it:

1. Each partition starts from nothing and adds its rows one by one.  A row changes the scatter about
   the mean by a matrix of rank one, so the new eigenvalues are the roots of a secular equation and
   the new eigenvectors a rotation of the old ones.  Directions that a row does not touch, and equal
   eigenvalues, are set aside first (deflation).
2. Two spectra are combined the same way: the eigenvectors of one are added to the other in turn, and
   then the difference of their means.  Groups of partitions are combined on the executors.
3. One more pass over all rows measures the scatter along the components found and removes what
   rounding has left between them (Rayleigh-Ritz).

A partition's spectrum takes the square of the vectors' length, however many rows it covers.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

GROUPS = 64
#: Rows to a task: each row costs about a millisecond for vectors of 64 entries.
ROWS = 8192
EPS = np.finfo(float).eps
SPECTRUM = "part int, n long, sums array<double>, values array<double>, vectors array<double>"


def secular_roots(poles: np.ndarray, z: np.ndarray, rho: float) -> tuple[np.ndarray, np.ndarray]:
    """The roots of 1 + rho * sum(z^2 / (poles - root)), and each pole's distance from each root.

    ``poles`` ascend without ties, no ``z`` is zero and ``rho`` is positive, so there is one root
    above each pole.  Distances are kept from the nearest pole, which saves their leading digits.
    """
    k, squares = len(poles), z * z
    upper = np.r_[poles[1:], poles[-1] + rho * squares.sum()]
    gap = upper - poles
    middle = 1 / rho + (squares / (poles - (poles + gap / 2)[:, None])).sum(1)
    near_lower = (middle >= 0) | (np.arange(k) == k - 1)
    origin = np.where(near_lower, poles, upper)
    low, high = np.where(near_lower, 0, -gap), np.where(near_lower, gap, 0)
    at = np.where(middle >= 0, low + gap / 4, high - gap / 4)
    from_origin = poles - origin[:, None]
    below = np.tri(k)
    for _ in range(80):
        inverse = 1 / (from_origin - at[:, None])
        value = 1 / rho + inverse @ squares
        settled = np.abs(value) <= k * EPS * (1 / rho + np.abs(inverse) @ squares)
        if settled.all():
            break
        low, high = np.where(value < 0, at, low), np.where(value < 0, high, at)
        inverse *= inverse
        slope = inverse @ squares
        inverse *= below
        left = inverse @ squares
        right = slope - left
        # The function near the root is close to one with poles only at both ends of the interval.
        a, b = poles - origin - at, upper - origin - at
        c = value - a * left - b * right
        half = (a + b) * value - a * b * slope
        root = np.sqrt(np.maximum(half * half - 4 * a * b * value * c, 0))
        with np.errstate(divide="ignore", invalid="ignore"):
            step = np.where(half <= 0, (half - root) / (2 * c), 2 * a * b * value / (half + root))
        moved = at + step
        at = np.where(settled, at, np.where((moved > low) & (moved < high), moved, (low + high) / 2))
    return origin + at, from_origin - at[:, None]


def add_direction(values: np.ndarray, vectors: np.ndarray, direction: np.ndarray, weight: float) -> tuple[np.ndarray, np.ndarray]:
    """The spectrum of a matrix after adding ``weight`` times the outer product of ``direction`` with itself."""
    z = direction @ vectors
    size = float(z @ z)
    rho = weight * size
    if not rho > 0:
        return values, vectors
    z /= np.sqrt(size)
    least = 8 * EPS * max(values[-1], rho)
    ties = np.flatnonzero(np.diff(values) <= least)
    if len(ties):
        vectors = vectors.copy()
        for i in ties:
            if z[i]:
                length = np.hypot(z[i], z[i + 1])
                c, s = z[i + 1] / length, z[i] / length
                vectors[:, i:i + 2] = vectors[:, i:i + 2] @ np.array([[c, s], [-s, c]])
                z[i], z[i + 1] = 0, length
    live = np.flatnonzero(np.abs(rho * z) > least)
    if not len(live):
        return values, vectors
    poles = values[live]
    roots, distance = secular_roots(poles, z[live], rho)
    # These weights fit the roots as computed exactly, which keeps the new vectors at right angles.
    apart = poles - poles[:, None]
    np.fill_diagonal(apart, 1)
    ratios = -distance / apart
    np.fill_diagonal(ratios, -np.diag(distance))
    fitted = np.sqrt(np.abs(ratios.prod(0))) * np.sign(z[live])
    turned = fitted / distance
    turned /= np.sqrt((turned * turned).sum(1, keepdims=True))
    values, vectors = values.copy(), vectors.copy()
    values[live], vectors[:, live] = roots, vectors[:, live] @ turned.T
    order = np.argsort(values, kind="stable")
    return values[order], vectors[:, order]


@dataclass(frozen=True)
class Spectrum:
    """``n`` rows with their ``sums``: the scatter about the mean as ``values`` (ascending) and ``vectors`` (columns)."""

    n: int
    sums: np.ndarray
    values: np.ndarray
    vectors: np.ndarray

    @classmethod
    def of_nothing(cls, length: int) -> Spectrum:
        return cls(0, np.zeros(length), np.zeros(length), np.eye(length))

    def with_rows(self, rows: np.ndarray) -> Spectrum:
        n, sums, values, vectors = self.n, self.sums, self.values, self.vectors
        for row in rows:
            if n:
                values, vectors = add_direction(values, vectors, row - sums / n, n / (n + 1))
            n, sums = n + 1, sums + row
        return Spectrum(n, sums, values, vectors)

    def with_spectrum(self, other: Spectrum) -> Spectrum:
        if not self.n or not other.n:
            return self if self.n else other
        values, vectors = self.values, self.vectors
        for value, vector in zip(other.values, other.vectors.T):
            values, vectors = add_direction(values, vectors, vector, value)
        n = self.n + other.n
        apart = self.sums / self.n - other.sums / other.n
        return Spectrum(n, self.sums + other.sums, *add_direction(values, vectors, apart, self.n * other.n / n))

    def row(self, part: int) -> dict:
        return {"part": part, "n": self.n, "sums": self.sums.tolist(), "values": self.values.tolist(), "vectors": self.vectors.ravel().tolist()}


def _combined(rows, length: int) -> Spectrum:
    total = Spectrum.of_nothing(length)
    for r in rows:
        total = total.with_spectrum(Spectrum(r["n"], np.array(r["sums"]), np.array(r["values"]), np.array(r["vectors"]).reshape(length, length)))
    return total


def _blocks(batches: Iterator[pa.RecordBatch], length: int) -> Iterator[np.ndarray]:
    for batch in batches:
        if batch.num_rows:
            yield batch.column(0).flatten().to_numpy(zero_copy_only=False).reshape(-1, length).astype(float)


@dataclass(frozen=True)
class Whitening:
    """What whitening needs of ``n`` fitted rows: their ``sums``, the ``components`` (columns) with the
    largest ``variances`` first, and the variance of all directions together."""

    n: int
    sums: np.ndarray
    components: np.ndarray
    variances: np.ndarray
    total_variance: float


def usable(vectors: DataFrame, column: str) -> DataFrame:
    """The rows whose vector is whole: not NULL or empty, and every entry a finite number.

    Of vectors with different lengths, the length that most rows have stays, the longer one on a tie.
    """
    finite = vectors.where(F.forall(column, lambda c: F.abs(c.cast("double")) < F.lit(float("inf"))) & (F.size(column) > 0))
    common = finite.groupBy(F.size(column).alias("length")).count().orderBy(F.desc("count"), F.desc("length")).first()
    return finite.where(F.size(column) == (common.length if common else 0))


def scatter(vectors: DataFrame, column: str, centre: np.ndarray, basis: np.ndarray) -> np.ndarray:
    """The sum over all rows of the outer products of (row - ``centre``) along the columns of ``basis``."""

    def measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = sum(((along := (rows - centre) @ basis).T @ along for rows in _blocks(batches, len(centre))), np.zeros((basis.shape[1],) * 2))
        yield pa.RecordBatch.from_pydict({"cell": np.arange(total.size, dtype=np.int32), "x": total.ravel()})

    cells = vectors.select(column).mapInArrow(measure, "cell int, x double").groupBy("cell").agg(F.sum("x").alias("x")).toPandas()
    out = np.zeros(basis.shape[1] ** 2)
    out[cells["cell"]] = cells["x"]
    return out.reshape((basis.shape[1],) * 2)


def fit_whitening(vectors: DataFrame, column: str, components: int) -> Whitening:
    """The ``components`` principal components of all rows, which ``usable`` has passed.

    Directions in which the rows do not vary can't be scaled to variance 1 and are left out, so fewer
    may come back: none for a table of equal rows, or without rows.
    """
    n, length = vectors.agg(F.count(F.lit(1)), F.max(F.size(column))).first()
    if not n:
        return Whitening(0, np.zeros(0), np.zeros((0, 0)), np.zeros(0), 0.0)

    def learn(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        own = Spectrum.of_nothing(length)
        for rows in _blocks(batches, length):
            own = own.with_rows(rows)
        if own.n:
            yield pa.RecordBatch.from_pylist([own.row(0)], schema=SPECTRUM_ARROW)

    def combine(rows: pd.DataFrame) -> pd.DataFrame:
        return pd.DataFrame([_combined(rows.to_dict("records"), length).row(int(rows["part"].iloc[0]))])

    parts = vectors.select(column).repartition(-(-n // ROWS)).mapInArrow(learn, SPECTRUM).withColumn("part", F.pmod(F.spark_partition_id(), F.lit(GROUPS)))
    found = _combined(parts.groupBy("part").applyInPandas(combine, SPECTRUM).toLocalIterator(), length)

    basis = np.linalg.qr(found.vectors)[0]
    variances, turn = np.linalg.eigh(scatter(vectors, column, found.sums / found.n, basis) / found.n)
    kept = [i for i in range(length - 1, -1, -1) if variances[i] > length * EPS * variances[-1]][:components]
    return Whitening(found.n, found.sums, basis @ turn[:, kept], variances[kept], float(variances.sum()))


SPECTRUM_ARROW = pa.schema([("part", pa.int32()), ("n", pa.int64())] + [(c, pa.list_(pa.float64())) for c in ("sums", "values", "vectors")])


def whitened(column: str, fit: Whitening) -> Column:
    """The coordinates of a vector along the fitted components, each with variance 1 over the fitted rows."""
    centre, scaled = fit.sums / max(fit.n, 1), fit.components / np.sqrt(fit.variances)

    @F.pandas_udf("array<double>")
    def turn(rows: pd.Series) -> pd.Series:
        return pd.Series(list((np.stack(rows.to_numpy()) - centre) @ scaled)) if len(rows) else pd.Series([], dtype=object)

    return turn(column)


def whitening_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Whiten the embeddings, in steps of 1/1024, to eight components: one row for each vector and component.

    ``deviation`` is the exact squared distance from the mean, times the squared number of rows; NULL
    beyond the range of a long.  ``identity_error`` is how far the covariance of all results is from
    the identity.  Rows with equal ids are whitened apart, and rows without an id like any other.
    """
    table = usable(spark.read.parquet(f"{data_dir}/embeddings.parquet"), "embedding")
    steps = table.select("vec_id", F.transform("embedding", lambda c: F.floor(c.cast("double") * 1024) + 100_000).alias("steps"))
    fit = fit_whitening(steps, "steps", 8)
    k = len(fit.variances)
    if not k:
        return steps.select("vec_id", *(F.lit(None).cast(t).alias(c) for c, t in RESULT)).limit(0)
    results = steps.withColumn("whitened", whitened("steps", fit))
    error = float(np.abs(scatter(results, "whitened", np.zeros(k), np.eye(k)) / fit.n - np.eye(k)).max())
    sums = F.array(*(F.lit(int(s)).cast("long") for s in fit.sums))
    apart = F.zip_with("steps", sums, lambda x, s: x * fit.n - s)
    deviation = F.aggregate(apart, F.lit(0).cast("long"), lambda total, a: F.try_add(total, F.try_multiply(a, a)))
    explained = F.array(*(F.lit(float(v / fit.total_variance)) for v in fit.variances))
    return results.select("vec_id", deviation.alias("deviation"), F.posexplode("whitened").alias("at", "whitened")).select(
        "vec_id", (F.col("at") + 1).alias("component"), F.lit(fit.n).cast("long").alias("n"), "deviation", "whitened",
        F.get(explained, F.col("at")).alias("explained"), F.lit(error).alias("identity_error"))


RESULT = [("component", "int"), ("n", "long"), ("deviation", "long"), ("whitened", "double"), ("explained", "double"), ("identity_error", "double")]
