"""Whitening of embeddings: principal components of the distinct vectors, scaled to variance one.

Every partition keeps the eigenvalues and eigenvectors of its scatter matrix and updates them vector by vector: a vector's
distance from the mean so far is a rank-one update. Spectra are combined in the same way, some at a time, until one is
left: each axis of one is an update of the other, and so is the distance between their means. A last pass over all vectors
measures their covariance along the axes found and corrects them (Rayleigh-Ritz).
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vaultline.llm.running import settled
from vaultline.llm.secular import rank_one_update
from vaultline.llm.vectors import as_matrix, finite, usual_length

#: Spectra combined in one task.
_TOGETHER = 16
#: Vectors handled in one product.
_ROWS = 4096
_SPECTRUM = "part int, n long, sums array<long>, scatter array<double>, axes array<double>"


@dataclass
class Spectrum:
    """Number, exact sums and scatter matrix (as eigenvalues and axes) of the vectors seen."""

    n: int
    sums: np.ndarray
    scatter: np.ndarray
    axes: np.ndarray

    @classmethod
    def empty(cls, length: int) -> Spectrum:
        return cls(0, np.zeros(length, np.int64), np.zeros(length), np.eye(length))

    def update(self, direction: np.ndarray) -> None:
        self.scatter, self.axes = rank_one_update(self.scatter, self.axes, direction)

    def add(self, vector: np.ndarray) -> None:
        if self.n:
            self.update((vector - self.sums / self.n) * np.sqrt(self.n / (self.n + 1)))
        self.n, self.sums = self.n + 1, self.sums + vector

    def merge(self, other: Spectrum) -> None:
        if self.n and other.n:
            share = np.sqrt(self.n * (other.n / (self.n + other.n)))
            self.update((other.sums / other.n - self.sums / self.n) * share)
        for value, axis in zip(other.scatter, other.axes.T):
            if value > 0:
                self.update(axis * np.sqrt(value))
        self.n, self.sums = self.n + other.n, self.sums + other.sums

    def row(self, part: int) -> dict:
        return {"part": part, "n": self.n, "sums": self.sums.tolist(), "scatter": self.scatter.tolist(),
                "axes": self.axes.ravel().tolist()}

    @classmethod
    def of_row(cls, row: dict) -> Spectrum:
        return cls(row["n"], np.array(row["sums"], np.int64), np.array(row["scatter"]),
                   np.array(row["axes"]).reshape(len(row["sums"]), -1))


def _spectrum_schema() -> pa.Schema:
    return pa.schema([("part", pa.int32()), ("n", pa.int64()), ("sums", pa.list_(pa.int64())),
                      ("scatter", pa.list_(pa.float64())), ("axes", pa.list_(pa.float64()))])


def fit_spectrum(fit: DataFrame, length: int) -> Spectrum:
    """The spectrum of all rows (part, x), where part numbers the partitions."""
    def by_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        own, part = Spectrum.empty(length), 0
        for batch in batches:
            for vector in as_matrix(batch.column("x"), np.int64):
                own.add(vector)
            part = batch.column("part")[0].as_py() if len(batch) else part
        if own.n:
            yield pa.RecordBatch.from_pylist([own.row(part)], _spectrum_schema())

    def combined(group: pa.Table) -> pa.Table:
        own = Spectrum.empty(length)
        rows = sorted(group.to_pylist(), key=lambda r: r["part"])
        for row in rows:
            own.merge(Spectrum.of_row(row))
        return pa.Table.from_pylist([own.row(rows[0]["part"] // _TOGETHER)], _spectrum_schema())

    spectra, parts = fit.mapInArrow(by_partition, _SPECTRUM), fit.rdd.getNumPartitions()
    while parts > 1:
        spectra = spectra.groupBy(F.floor(F.col("part") / _TOGETHER)).applyInArrow(combined, _SPECTRUM)
        parts = -(-parts // _TOGETHER)
    rows = spectra.collect()  # one
    return Spectrum.of_row(rows[0].asDict()) if rows else Spectrum.empty(length)


def covariance_along(fit: DataFrame, mean: np.ndarray, axes: np.ndarray) -> np.ndarray:
    """The covariance matrix of the rows' projections on the axes; rows are centred first."""
    size = axes.shape[1]

    def products(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total, n = np.zeros((size, size)), 0
        for batch in batches:
            for low in range(0, len(batch), _ROWS):
                along = (as_matrix(batch.column("x").slice(low, _ROWS)) - mean) @ axes
                total, n = total + along.T @ along, n + len(along)
        if n:
            yield pa.RecordBatch.from_arrays([pa.array([n]), pa.array([total.ravel()], pa.list_(pa.float64()))],
                                             ["n", "products"])

    cells = (fit.mapInArrow(products, "n long, products array<double>")
             .select("n", F.posexplode("products").alias("cell", "value"))
             .groupBy("cell").agg(F.sum("value").alias("value"), F.sum("n").alias("n")).toPandas())
    out = np.zeros(size * size)
    out[cells["cell"]] = cells["value"] / cells["n"]
    return out.reshape(size, size)


def squared_deviation(vectors: np.ndarray, n: int, sums: np.ndarray) -> list[int] | np.ndarray:
    """The exact sum of ``(n * x - sums) ** 2`` of each row of whole numbers."""
    reach = n * int(np.abs(vectors).max(initial=0)) + int(np.abs(sums).max(initial=0))
    if reach * reach * len(sums) < 1 << 63:
        return ((vectors * n - sums) ** 2).sum(1)
    return [sum((n * x - s) ** 2 for x, s in zip(row, sums.tolist())) for row in vectors.tolist()]


def whiten(rows: DataFrame, key: str = "vec_id", vector: str = "embedding", components: int = 16,
           steps: int = 64) -> DataFrame:
    """Each vector's place along the leading components, one row for each vector and component.

    Components are put on a grid of 1 / ``steps`` (rounded down) and measured in its steps, so that equal vectors are
    recognised and sums are exact. The fit counts each distinct vector once. Columns: the key, component (from 1, by
    falling variance), n (distinct vectors), deviation (exact squared distance from the mean, times n squared), whitened,
    explained (share of all variance) and identity_error (how far the covariance of the result is from the identity).

    Rows take no part if their vector is null, has another length than most, or holds a null or non-finite component.
    Components without variance (or below 1e-12 of the largest) are left out, so fewer than two distinct vectors give no rows. Components beyond 2**30
    steps from zero count as that far. Rows that repeat a key, or have none, each get their own result.
    """
    wide = rows.select(F.col(key).alias("key"), F.col(vector).alias("vector")).where(finite(F.col("vector")))
    length = usual_length(wide, "vector")
    edge = F.lit(float(1 << 30))
    on_grid = F.transform("vector", lambda c: F.least(F.greatest(F.floor(c.cast("double") * steps).cast("double"), -edge), edge).cast("int"))
    placed = wide.where(F.size("vector") == length).select("key", on_grid.alias("x"))
    fit = settled(placed.select("x").distinct()).withColumn("part", F.spark_partition_id())
    found = fit_spectrum(fit, length)
    mean = found.sums / max(found.n, 1)
    covariance = covariance_along(fit, mean, found.axes)
    values, turn = np.linalg.eigh(covariance) if length else (np.zeros(0), np.zeros((0, 0)))
    order = [i for i in np.argsort(-values, kind="stable") if values[i] > 1e-12 * values.max()][:components]
    variance, axes = values[order], found.axes @ turn[:, order]
    if len(order):
        axes = axes / np.linalg.norm(axes, axis=0)
        axes = axes * np.sign(axes[np.abs(axes).argmax(0), np.arange(len(order))])
    scaled = axes / np.sqrt(variance)
    error = float(np.abs(covariance_along(fit, mean, scaled) - np.eye(len(order))).max(initial=0)) if len(order) else 0.0
    explained = variance / max(np.trace(covariance), 1e-300)
    n, sums, kind = found.n, found.sums, pa.decimal128(38, 0)

    def project(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for low in range(0, len(batch) if len(order) else 0, _ROWS):
                part = batch.slice(low, _ROWS)
                whole = as_matrix(part.column("x"), np.int64)
                row, component = np.divmod(np.arange(len(part) * len(order)), len(order))
                yield pa.RecordBatch.from_arrays([
                    part.column("key").take(pa.array(row)), pa.array((component + 1).astype(np.int32)),
                    pa.array(np.full(len(row), n)), pa.array(squared_deviation(whole, n, sums)).cast(kind).take(pa.array(row)),
                    pa.array(((whole - mean) @ scaled).ravel()), pa.array(explained[component]),
                    pa.array(np.full(len(row), error))],
                    ["key", "component", "n", "deviation", "whitened", "explained", "identity_error"])

    key_type = rows.schema[key].dataType.simpleString()
    return placed.mapInArrow(project, f"key {key_type}, component int, n long, deviation decimal(38,0), whitened double, "
                                      "explained double, identity_error double").withColumnRenamed("key", key)
