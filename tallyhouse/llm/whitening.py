"""Whiten vectors: turn them to their main directions and give each of those unit variance.

Vectors are scaled to integers. Their covariance comes from exact sums of products, counted
on bits: over the rows of a batch, bit b of a dimension's shifted values is packed into words,
one bit for each row. The number of ones that two such planes share, weighted by what
their bits are worth, adds up to the sum of the two dimensions' products. Sums are centred as
integers, so no digit is lost before the one division that makes them a covariance.

Each distinct vector counts once in the fit. Rows whose vector is null, empty or has a null
or non-finite component take no part, nor do those of another width than most. Other columns
of the input are not used. A component without variance has a null ``whitened``.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from decimal import Decimal

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyhouse.llm.batches import map_columns
from tallyhouse.llm.stored import stored

#: Rows whose bits are packed together.
PLANE_ROWS = 4096
#: Variance below this share of the total is rounding, not spread.
NO_SPREAD = 1e-13
LONG_MAX = (1 << 63) - 1
OUTPUT = "component int, n long, deviation long, whitened double, explained double"


def as_integers(vector: Column, scale: int) -> Column:
    """Components times ``scale``, rounded down; null if the vector can't be used."""
    number = vector.cast("array<double>")
    finite = F.forall(number, lambda v: v.isNotNull() & ~F.isnan(v) & (F.abs(v) < float("inf")))
    return F.when(finite & (F.size(number) > 0), F.transform(number, lambda v: F.floor(v * scale).cast("long")))


def plane_products(rows: np.ndarray, low: int, bits: int) -> np.ndarray:
    """Exact sums over the rows of (a - low) * (b - low) for each pair of columns, as Python integers.

    A last column of ones is added, so its sums are those of the columns, and the number of rows.
    """
    count, width = rows.shape
    shifted = np.ones((width + 1, -(-count // 64) * 64), dtype=np.uint64)
    shifted[:-1, :count] = rows.T.astype(np.uint64) - np.uint64(low % (1 << 64))
    shifted[:, count:] = 0
    planes = np.stack([np.packbits((shifted >> np.uint64(b) & np.uint64(1)).astype(np.uint8), axis=1).view(np.uint64)
                       for b in range(bits)], axis=1)
    worth = np.array([1 << b for b in range(bits)], dtype=object if 2 * bits + PLANE_ROWS.bit_length() > 62 else np.int64)
    products = np.zeros((width + 1, width + 1), dtype=object)
    for column in range(width + 1):
        for b in range(bits):
            if planes[column, b].any():
                shared = np.bitwise_count(planes[column, b] & planes).sum(axis=2, dtype=np.int64)
                products[column] += (shared.astype(worth.dtype) @ worth).astype(object) << b
    return products


@dataclass(frozen=True)
class Whitening:
    """What a fit has found: exact sums, and the directions as columns with their variances."""

    n: int
    sums: np.ndarray
    directions: np.ndarray
    variances: np.ndarray
    total: float

    def centred(self, rows: np.ndarray) -> np.ndarray:
        """n * x - S, exact."""
        small = self.n * int(np.abs(rows).max(initial=0)) * 2 <= LONG_MAX
        kind = np.int64 if small else object
        return rows.astype(kind) * self.n - self.sums.astype(kind)

    def project(self, centred: np.ndarray) -> np.ndarray:
        """Whitened rows; not a number where a direction has no variance."""
        spread = np.where(self.variances > NO_SPREAD * self.total, self.variances, np.nan)
        return centred.astype(np.float64) / self.n @ self.directions / np.sqrt(spread)


def _matrix(column: pa.Array) -> np.ndarray:
    return column.flatten().to_numpy(zero_copy_only=False).reshape(len(column), -1)


def fit(distinct: DataFrame, width: int, low: int, high: int, components: int) -> Whitening:
    """Fit a table of distinct integer vectors ``x`` of one width with components from ``low`` to ``high``."""
    bits = max(1, int(high - low).bit_length())

    def products(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros((width + 1, width + 1), dtype=object)
        for batch in batches:
            for at in range(0, batch.num_rows, PLANE_ROWS):
                total += plane_products(_matrix(batch.slice(at, PLANE_ROWS).column(0)), low, bits)
        i, j = np.triu_indices(width + 1)
        yield pa.RecordBatch.from_arrays(
            [pa.array(i, pa.int32()), pa.array(j, pa.int32()),
             pa.array([Decimal(v) for v in total[i, j]], pa.decimal128(38, 0))], ["i", "j", "product"])

    sums = distinct.select("x").mapInArrow(products, "i int, j int, product decimal(38,0)")
    gram = np.zeros((width + 1, width + 1), dtype=object)
    for row in sums.groupBy("i", "j").agg(F.sum("product").alias("v")).collect():  # as many as pairs of dimensions
        gram[row["i"], row["j"]] = gram[row["j"], row["i"]] = int(row["v"])
    n, shifted = gram[-1, -1], gram[:-1, -1]
    centred = gram[:-1, :-1] * n - np.outer(shifted, shifted)
    covariance = (centred / (n * n)).astype(np.float64)
    variances, directions = np.linalg.eigh(covariance)
    order = np.argsort(-variances, kind="stable")[:components]
    return Whitening(n, shifted + n * low, directions[:, order], variances[order], float(np.trace(covariance)))


def identity_error(distinct: DataFrame, fitted: Whitening) -> float:
    """How far the whitened fit's covariance is from the identity: its largest entry, less one on the diagonal."""
    count = len(fitted.variances)

    def products(columns: dict[str, pa.Array]) -> dict[str, list]:
        white = fitted.project(fitted.centred(_matrix(columns["x"])))
        return {"i": np.repeat(np.arange(count), count), "j": np.tile(np.arange(count), count),
                "v": (white.T @ white).ravel()}

    sums = map_columns(distinct.select("x"), products, "i int, j int, v double", rows=PLANE_ROWS, arrays=("x",))
    rows = sums.where(~F.isnan("v")).groupBy("i", "j").agg(F.sum("v").alias("v")).collect()
    return max((abs(r["v"] / fitted.n - (r["i"] == r["j"])) for r in rows), default=0.0)


def whiten(vectors: DataFrame, key: str = "vec_id", vector: str = "embedding", components: int = 4,
           scale: int = 256) -> DataFrame:
    """One row for each usable vector and component, the one with the largest variance first.

    Columns: ``key``, ``component`` (from 1), ``n`` (distinct vectors), ``deviation`` (exact squared
    distance of n * x from the sum of all x; null if it exceeds a long), ``whitened``, ``explained``
    (share of the variance) and ``identity_error`` (one value for the fit).
    """
    kind = vectors.schema[key].dataType.simpleString()
    usable = vectors.select(key, as_integers(F.col(vector), scale).alias("x")).where("x is not null")
    widths = usable.groupBy(F.size("x").alias("width")).agg(
        F.count(F.lit(1)).alias("n"), F.min(F.array_min("x")).alias("low"), F.max(F.array_max("x")).alias("high"))
    common = widths.orderBy(F.desc("n"), F.desc("width")).limit(1).collect()
    if not common:
        return vectors.sparkSession.createDataFrame([], f"`{key}` {kind}, {OUTPUT}, identity_error double")
    width, _, low, high = common[0]
    usable = usable.where(F.size("x") == width)
    distinct = stored(usable.select("x").distinct(), "distinct-vectors")
    fitted = fit(distinct, width, low, high, components)
    error = identity_error(distinct, fitted)
    count = len(fitted.variances)
    explained = [v / fitted.total if fitted.total else 0.0 for v in fitted.variances]

    def project(columns: dict[str, list]) -> dict[str, list]:
        centred = fitted.centred(_matrix(columns["x"]))
        largest = int(np.abs(centred).max(initial=0))
        exact = centred if largest * largest * width <= LONG_MAX else centred.astype(object)
        deviation = [d if d <= LONG_MAX else None for d in (exact * exact).sum(axis=1).tolist()]
        white = [None if np.isnan(w) else w for w in fitted.project(centred).ravel().tolist()]
        rows = len(centred)
        return {key: [k for k in columns[key] for _ in range(count)], "component": list(range(1, count + 1)) * rows,
                "n": [fitted.n] * rows * count, "deviation": [d for d in deviation for _ in range(count)],
                "whitened": white, "explained": explained * rows}

    return map_columns(usable, project, f"`{key}` {kind}, {OUTPUT}", rows=PLANE_ROWS, arrays=("x",)).withColumn(
        "identity_error", F.lit(error))
