"""Whitening of embeddings with a covariance found by polarisation.

Entries are taken as whole numbers, so every sum is exact.  One pass adds up
the entries of each dimension.  A second one adds up squares only, of each
centred dimension and of the sum of each pair of dimensions.  The variance of
a sum of two dimensions exceeds the sum of their variances by twice their
covariance, so differences of variances give the whole covariance matrix.
Its eigenvectors, scaled to variance one, are the components.

Only sums leave a task: one per dimension or pair of dimensions, whatever the
number of vectors.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass
from decimal import Decimal

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

COMPONENTS = 32
#: An entry ``c`` counts as the whole number ``floor(STEPS * c) + SHIFT``.
STEPS, SHIFT = 64, 1_000_000
#: Differences of such numbers pass 64 bits from this size of entries on; their vectors are left out.
ENTRY_LIMIT = 2.0**54
#: Components below this share of the largest variance are rounding noise.
LEAST_VARIANCE_SHARE = 1e-10
#: Pair sums held at once.
BLOCK_VALUES = 1 << 21

_SUM = "decimal(38,0)"
Batches = Iterator[pa.RecordBatch]


@dataclass(frozen=True)
class Basis:
    """What whitening needs of the corpus: the number of vectors, sums per dimension, components and variances."""

    count: int
    sums: tuple[int, ...]
    components: np.ndarray
    variances: np.ndarray
    total_variance: float

    @property
    def centre(self) -> np.ndarray:
        """The mean of each dimension as the nearest whole number."""
        return np.array([(2 * s + self.count) // (2 * self.count) for s in self.sums], np.int64)


def _whole_numbers(vectors: pa.Array, dimensions: int) -> tuple[np.ndarray, np.ndarray]:
    """Places of the usable vectors, and their entries as whole numbers with a row per vector."""
    fits = pc.fill_null(pc.equal(pc.list_value_length(vectors), dimensions), False)
    places = np.flatnonzero(fits.to_numpy(zero_copy_only=False))
    entries = vectors.take(pa.array(places)).flatten().cast(pa.float64()).to_numpy(zero_copy_only=False)
    entries = entries.reshape(len(places), dimensions)
    usable = (np.abs(entries) < ENTRY_LIMIT).all(axis=1)  # false for NULL, which reads as NaN
    return places[usable], np.floor(STEPS * entries[usable]).astype(np.int64) + SHIFT


def _exact(values: np.ndarray, terms: int) -> np.ndarray:
    """``values`` in a type in which the sum of ``terms`` of their squares is exact."""
    largest = int(np.abs(values).max(initial=0))
    return values if terms * largest**2 < 2**63 else values.astype(object)


def _as_sums(places: np.ndarray, totals: np.ndarray) -> pa.RecordBatch:
    amounts = pa.array([Decimal(int(t)) for t in totals], pa.decimal128(38, 0))
    return pa.RecordBatch.from_arrays([pa.array(places, pa.int32()), amounts], names=["place", "total"])


def _add_entries(dimensions: int) -> Callable[[Batches], Batches]:
    """Sum of each dimension, and the number of vectors at place ``dimensions``."""

    def run(batches: Batches) -> Batches:
        totals = np.zeros(dimensions + 1, object)
        for batch in batches:
            _, x = _whole_numbers(batch.column(0), dimensions)
            high, low = x >> 32, x & 0xFFFFFFFF  # sums of halves stay within 64 bits
            totals[:dimensions] += (high.sum(axis=0).astype(object) << 32) + low.sum(axis=0).astype(object)
            totals[dimensions] += len(x)
        yield _as_sums(np.arange(dimensions + 1), totals)

    return run


def _add_squares(centre: np.ndarray) -> Callable[[Batches], Batches]:
    """Sum of squares of each centred dimension (pair ``i, i``) and of the sum of each pair ``i < j``."""
    dimensions = len(centre)
    left, right = np.triu_indices(dimensions)
    single = left == right

    def run(batches: Batches) -> Batches:
        totals = np.zeros(len(left), object)
        for batch in batches:
            _, x = _whole_numbers(batch.column(0), dimensions)
            x -= centre
            for part in np.array_split(x, 1 + len(x) * len(left) // BLOCK_VALUES):
                part = _exact(part, 4 * len(part))
                added = part[:, left] + np.where(single, 0, part[:, right])
                totals += (added * added).sum(axis=0).astype(object)
        yield _as_sums(np.arange(len(left)), totals)

    return run


def _collect_sums(vectors: DataFrame, add: Callable[[Batches], Batches]) -> list[int]:
    """Totals by place: as many values as ``add`` yields for one task."""
    parts = vectors.mapInArrow(add, f"place int, total {_SUM}")
    rows = parts.groupBy("place").agg(F.sum("total").alias("total")).collect()
    return [int(r.total) for r in sorted(rows)]


def covariance(count: int, sums: list[int], squares: list[int]) -> np.ndarray:
    """The covariance matrix (divisor ``count``) from sums and sums of squares of centred values.

    ``sums`` has one sum per dimension, ``squares`` one sum per pair in the
    order of ``np.triu_indices``, as :func:`_add_squares` describes them.
    """
    dimensions = len(sums)
    pairs = list(zip(*np.triu_indices(dimensions)))
    scaled = {}  # variances times count squared, as whole numbers
    for (i, j), square in zip(pairs, squares):
        scaled[i, j] = count * square - (sums[i] + (sums[j] if i != j else 0)) ** 2
    out = np.empty((dimensions, dimensions))
    for i, j in pairs:
        twice = 2 * scaled[i, i] if i == j else scaled[i, j] - scaled[i, i] - scaled[j, j]
        out[i, j] = out[j, i] = twice / (2 * count**2)
    return out


def fit_basis(vectors: DataFrame, components: int = COMPONENTS) -> Basis | None:
    """Fit the basis on every usable row of ``vectors``, whose one column holds the vectors.

    Vectors have the most frequent length (the smaller one of two equally
    frequent).  None when no vector is usable.
    """
    size = F.size(vectors.columns[0])
    length = vectors.filter(size > 0).groupBy(size.alias("size")).count().orderBy(F.desc("count"), "size").first()
    if length is None:
        return None
    *sums, count = _collect_sums(vectors, _add_entries(length["size"]))
    if not count:
        return None
    centre = Basis(count, tuple(sums), np.empty(0), np.empty(0), 0.0).centre
    squares = _collect_sums(vectors, _add_squares(centre))
    centred_sums = [s - count * int(c) for s, c in zip(sums, centre)]
    found = covariance(count, centred_sums, squares)
    variances, axes = np.linalg.eigh(found)
    order = np.argsort(-variances)[:components]
    order = order[variances[order] > LEAST_VARIANCE_SHARE * max(variances.max(), 0.0)]
    return Basis(count, tuple(sums), axes[:, order], variances[order], float(np.trace(found)))


def _whiten(basis: Basis) -> Callable[[Batches], Batches]:
    """First column, exact deviation from the mean, and whitened values of each usable vector."""
    dimensions, count = len(basis.sums), basis.count
    centre = basis.centre
    rest = np.array([s - count * int(c) for s, c in zip(basis.sums, centre)], object)
    scaled = basis.components / np.sqrt(basis.variances)

    def run(batches: Batches) -> Batches:
        for batch in batches:
            places, x = _whole_numbers(batch.column(1), dimensions)
            x -= centre
            white = (x - (rest / count).astype(float)) @ scaled
            largest = count * (int(np.abs(x).max(initial=0)) + 1)
            whole = np.int64 if dimensions * largest**2 < 2**63 else object
            apart = x.astype(whole) * count - rest.astype(whole)
            deviation = [Decimal(int(d)) for d in (apart * apart).sum(axis=1)]
            offsets = np.arange(len(x) + 1, dtype=np.int32) * white.shape[1]
            yield pa.RecordBatch.from_arrays(
                [batch.column(0).take(pa.array(places)), pa.array(deviation, pa.decimal128(38, 0)),
                 pa.ListArray.from_arrays(pa.array(offsets), pa.array(white.ravel()))],
                names=[batch.schema.names[0], "deviation", "whitened"],
            )

    return run


def _add_products(size: int) -> Callable[[Batches], Batches]:
    """Sums of whitened values (from place 0) and of their products (from place ``size``)."""

    def run(batches: Batches) -> Batches:
        sums, products = np.zeros(size), np.zeros((size, size))
        for batch in batches:
            white = batch.column(0).flatten().to_numpy(zero_copy_only=False).reshape(-1, size)
            sums += white.sum(axis=0)
            products += white.T @ white
        totals = np.concatenate([sums, products.ravel()])
        yield pa.RecordBatch.from_arrays([pa.array(np.arange(len(totals), dtype=np.int32)), pa.array(totals)], names=["place", "total"])

    return run


def identity_error(white: DataFrame, basis: Basis) -> float:
    """The largest difference between the covariance of all whitened vectors and the identity matrix."""
    size = len(basis.variances)
    parts = white.select("whitened").mapInArrow(_add_products(size), "place int, total double")
    rows = sorted(parts.groupBy("place").agg(F.sum("total").alias("total")).collect())
    totals = np.array([r.total for r in rows]) / basis.count
    means, products = totals[:size], totals[size:].reshape(size, size)
    return float(np.abs(products - np.outer(means, means) - np.eye(size)).max(initial=0.0))


def whitened_components(
    rows: DataFrame, components: int = COMPONENTS, key: str = "vec_id", vector: str = "embedding"
) -> DataFrame:
    """One row per vector and component: the value of the vector on it, scaled to mean 0 and variance 1.

    ``component`` counts from 1 by falling variance, ``n`` is the number of
    vectors used, ``deviation`` the exact sum over dimensions of the squares
    of ``n`` times the entry minus the dimension's sum, ``explained`` the
    component's share of all variance and ``identity_error`` the largest
    error of the whitened covariance.

    Vectors that are NULL, hold NULL, infinite or NaN entries, or have
    another length than most have no rows.  A component without variance
    isn't returned, so vectors that are all equal have none.  Repeated rows
    count and return as often as they occur; other columns are ignored.
    """
    rows = rows.select(key, vector)
    key_type = rows.schema[key].dataType.simpleString()
    schema = f"`{key}` {key_type}, deviation {_SUM}, whitened array<double>"
    basis = fit_basis(rows.select(vector), components)
    if basis is None or not len(basis.variances):
        white = rows.sparkSession.createDataFrame([], schema)
        shares, count, error = [], 0, 0.0
    else:
        white = rows.mapInArrow(_whiten(basis), schema)
        shares, count, error = (basis.variances / basis.total_variance).tolist(), basis.count, identity_error(white, basis)
    explained = F.array(*map(F.lit, shares)).cast("array<double>")
    return white.select(key, "deviation", F.posexplode("whitened").alias("place", "whitened")).select(
        key,
        (F.col("place") + 1).alias("component"),
        F.lit(count).cast("long").alias("n"),
        "deviation",
        "whitened",
        F.get(explained, F.col("place")).alias("explained"),
        F.lit(error).alias("identity_error"),
    )


def whitening_report(spark: SparkSession, folder: str) -> DataFrame:
    """Whitened embeddings of ``folder``; ``deviation`` is NULL where it passes 64 bits."""
    found = whitened_components(spark.read.parquet(f"{folder}/embeddings.parquet"))
    return found.withColumn("deviation", F.expr("try_cast(deviation AS bigint)"))
