"""Whitening of embeddings: uncorrelated components of equal variance.

Corpora hold many copies of a text and so of its vector.  Equal vectors are
grouped first, and all arithmetic works on distinct vectors weighted by their
number of copies.  Entries are put on an integer grid, which makes equality,
sums and distances exact.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shipwise.llm.frames import join_groups
from shipwise.session import state_dir

GRID, SHIFT = 64, 1_000_000


def on_grid(vector: Column) -> Column:
    """Entries as integers: ``floor(64 * entry) + 1,000,000``.  Entries beyond
    2**31 either way count as 2**31, so that sums stay within 64 bits."""
    limit = F.lit(float(2**31))
    inside = lambda c: F.greatest(-limit, F.least(limit, c.cast("double")))
    return F.transform(vector, lambda c: (F.floor(inside(c) * GRID) + SHIFT).cast("bigint"))


def _is_finite(entry: Column) -> Column:
    value = entry.cast("double")
    return value.isNotNull() & ~F.isnan(value) & (F.abs(value) != float("inf"))


def _matrix(column: pa.Array, dtype: type) -> np.ndarray:
    return column.flatten().to_numpy(zero_copy_only=False).astype(dtype, copy=False).reshape(len(column), -1)


@dataclass
class Fit:
    """The number of vectors and their sums, which fix the mean exactly."""

    n: int
    sums: np.ndarray

    def centred(self, x: np.ndarray) -> np.ndarray:
        """Distances from the mean; its whole part is taken off before rounding sets in."""
        return (x - self.sums // self.n) - self.sums % self.n / self.n

    def deviations(self, x: np.ndarray) -> list[int | None]:
        """The sum of ``(n * x - sums) ** 2`` of each vector, null beyond 64 bits."""
        spread = self.n * (x - self.sums // self.n) - self.sums % self.n
        if float(np.abs(spread).max(initial=0)) ** 2 * x.shape[1] < 2**62:
            return (spread * spread).sum(axis=1).tolist()
        exact = (spread.astype(object) ** 2).sum(axis=1)
        return [value if value < 2**63 else None for value in exact]


def _fit(distinct: DataFrame) -> Fit:
    """Add up all vectors; only one number per dimension reaches the driver."""
    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            x, copies = _matrix(batch.column("x"), np.int64), batch.column("copies").to_numpy()
            sums = copies @ x
            yield pa.RecordBatch.from_arrays(
                [pa.array(range(-1, len(sums)), pa.int32()), pa.array([int(copies.sum()), *sums.tolist()], pa.int64())],
                ["dimension", "total"],
            )

    totals = distinct.mapInArrow(add, "dimension int, total bigint").groupBy("dimension").agg(F.sum("total")).collect()
    by_dimension = [total for _, total in sorted(map(tuple, totals))]
    return Fit(by_dimension[0], np.array(by_dimension[1:], np.int64)) if by_dimension else Fit(0, np.zeros(0, np.int64))


def _covariance(distinct: DataFrame, column: str, fit: Fit) -> np.ndarray:
    """The weighted covariance of a column: one matrix product per task, added
    up row by row on the executors.  Grid vectors are centred first; whitened
    ones are centred already."""
    def multiply(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = 0
        for batch in batches:
            values = _matrix(batch.column(column), np.int64 if column == "x" else np.float64)
            values = fit.centred(values) if column == "x" else values
            total = total + (values * batch.column("copies").to_numpy()[:, None]).T @ values
        if np.ndim(total):
            yield pa.RecordBatch.from_arrays([pa.array(range(len(total)), pa.int32()), pa.array(list(total))],
                                             ["line", "products"])

    def add(lines: pa.Table) -> pa.Table:
        total = _matrix(lines.column("products").combine_chunks(), np.float64).sum(axis=0)
        return pa.table({"line": lines.column("line")[:1], "products": pa.array([total])})

    schema = "line int, products array<double>"
    lines = distinct.select(column, "copies").mapInArrow(multiply, schema).groupBy("line").applyInArrow(add, schema)
    return np.array([products for _, products in sorted(map(tuple, lines.collect()))]) / fit.n


def _whiten(distinct: DataFrame, fit: Fit, projection: np.ndarray) -> DataFrame:
    """Each distinct vector's deviation and whitened components."""
    def project(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            x = _matrix(batch.column("x"), np.int64)
            whitened = pa.array(list(fit.centred(x) @ projection), pa.list_(pa.float64()))
            yield pa.RecordBatch.from_arrays(
                [batch.column("x"), batch.column("copies"), pa.array(fit.deviations(x), pa.int64()), whitened],
                ["x", "copies", "deviation", "whitened"],
            )

    return distinct.mapInArrow(project, "x array<bigint>, copies bigint, deviation bigint, whitened array<double>")


def whiten_vectors(vectors: DataFrame, components: int = 32) -> DataFrame:
    """Project the ``embedding`` of every ``vec_id`` on the leading components.

    Returns a row per vector and component, numbered from 1 by falling variance:
    ``vec_id, component, n`` (vectors fitted), ``deviation`` (the exact squared
    distance from the mean on the grid, times ``n`` squared; null beyond 64 bits),
    ``whitened``, ``explained`` (the component's share of all variance) and
    ``identity_error`` (by how much an entry of the whitened vectors' covariance
    differs from the identity at most).

    Vectors that are null or hold null or infinite entries drop out.  So do
    those of another length than most vectors have (the longer length in a
    tie), and empty ones.  Repeated rows count as often as they occur.  A
    component without variance can't be whitened: it is null for all vectors
    and has no part in the error.
    """
    spark = vectors.sparkSession
    folder = state_dir(spark, "whitening", uuid.uuid4().hex)
    valid = vectors.where((F.size("embedding") > 0) & F.forall("embedding", _is_finite))
    valid = valid.select("vec_id", on_grid(F.col("embedding")).alias("x"))
    valid.groupBy("x").agg(F.count(F.lit(1)).alias("copies")).write.parquet(f"{folder}/distinct")
    distinct = spark.read.parquet(f"{folder}/distinct")
    lengths = distinct.groupBy(F.size("x").alias("length")).agg(F.sum("copies").alias("n"))
    usual = lengths.orderBy(F.desc("n"), F.desc("length")).first()
    distinct = distinct.where(F.size("x") == (usual["length"] if usual else 0))

    fit = _fit(distinct)
    # The covariance has one line per dimension, so its eigenvectors are a small task.
    values, directions = np.linalg.eigh(_covariance(distinct, "x", fit) if fit.n else np.zeros((0, 0)))
    values, directions = np.maximum(values[::-1], 0), directions[:, ::-1]
    varied = int((values[:components] > values[:1] * len(values) * np.finfo(float).eps).sum())
    projection = directions[:, :varied] / np.sqrt(values[:varied])
    explained = (values[:components] / (values.sum() or 1)).tolist()

    _whiten(distinct, fit, projection).write.parquet(f"{folder}/whitened")
    whitened = spark.read.parquet(f"{folder}/whitened")
    error = float(np.abs(_covariance(whitened, "whitened", fit) - np.eye(varied)).max()) if varied else None
    shares = F.array(*[F.struct(F.lit(i + 1).alias("component"), F.lit(share).alias("explained"))
                       for i, share in enumerate(explained or [0.0])])
    return join_groups(valid, whitened, "x", "copies").select(
        "vec_id", "deviation", "whitened", F.explode(shares).alias("share")
    ).select(
        "vec_id", "share.component", F.lit(fit.n).cast("bigint").alias("n"), "deviation",
        F.get("whitened", F.col("share.component") - 1).alias("whitened"), "share.explained",
        F.lit(error).cast("double").alias("identity_error"),
    )
