"""Document quality by nearest-neighbour voting among labelled texts in a latent-semantic space.

A text becomes the log counts of its hashed byte trigrams, weighted by rarity and projected on the leading
singular vectors of a labelled sample, beside the share of the text that repeats itself, which counts of
trigrams don't show. Every document is compared with every labelled vector, block by block,
and the nearest ones vote with their similarity as weight.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from vaultline.llm.running import settled, shared_if_few
from vaultline.llm.tables import sample_by_class
from vaultline.llm.text_bytes import CHUNK, byte_view

BINS = 2048


def trigram_counts(data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Counts of hashed byte trigrams, rows by ``BINS``; no trigram spans two rows."""
    rows = len(offsets) - 1
    counts = np.zeros(rows * BINS, np.float32)
    for at in range(0, max(0, len(data) - 2), CHUNK):
        part = data[at:at + CHUNK + 2].astype(np.uint32)
        grams = part[:-2] * np.uint32(0x9E3779B1) + part[1:-1] * np.uint32(0x85EBCA77) + part[2:] * np.uint32(0xC2B2AE3D)
        row = np.searchsorted(offsets, [at, at + len(grams) - 1], side="right") - 1
        owners = np.repeat(np.arange(row[0], row[1] + 1),
                           np.diff(np.clip(offsets[row[0]:row[1] + 2], at, at + len(grams))))
        whole = np.arange(at, at + len(grams)) + 2 < offsets[owners + 1]
        keys = ((grams >> np.uint32(21)).astype(np.int64) + (owners - row[0]) * BINS)[whole]
        own = np.bincount(keys, minlength=(row[1] - row[0] + 1) * BINS)
        counts[row[0] * BINS:(row[1] + 1) * BINS] += own
    return counts.reshape(rows, BINS)


def repeated_share(data: np.ndarray, offsets: np.ndarray, width: int = 24) -> np.ndarray:
    """The share of each row's ``width``-byte windows that occurred before in it.

    All windows count. Those of long rows are counted in eight parts by their hash, one after the other, for memory.
    """
    share = np.zeros(len(offsets) - 1)
    for i, (low, high) in enumerate(zip(offsets[:-1], offsets[1:])):
        windows, distinct = high - low - width + 1, 0
        if windows < 2:
            continue
        parts = 1 if windows <= CHUNK else 8
        for part in range(parts):
            kinds = []
            for at in range(low, high - width + 1, CHUNK):
                hashes = _window_hashes(data[at:min(high, at + CHUNK + width - 1)])
                kinds.append(np.unique(hashes if parts == 1 else hashes[hashes % np.uint64(parts) == part]))
            distinct += len(kinds[0] if parts == 1 else np.unique(np.concatenate(kinds)))
        share[i] = 1 - distinct / windows
    return share


def _window_hashes(data: np.ndarray) -> np.ndarray:
    """A hash of each run of 24 bytes.

    Doubling joins the hashes of neighbouring halves until a window of 24 = 16 + 8 bytes is covered.
    """
    data = data.astype(np.uint64)
    two = data[:-1] * np.uint64(0x9E3779B97F4A7C15) + data[1:]
    four = two[:-2] * np.uint64(0xC2B2AE3D27D4EB4F) + two[2:]
    eight = four[:-4] * np.uint64(0x165667B19E3779F9) + four[4:]
    whole = eight[:-16] * np.uint64(0x27D4EB2F165667C5) + eight[8:-8] * np.uint64(0x85EBCA77C2B2AE63) + eight[16:]
    return whole ^ (whole >> np.uint64(29))


def text_features(data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Trigram counts, and in a last column the repeated share in thousandths."""
    return np.column_stack([trigram_counts(data, offsets),
                            np.rint(1000 * repeated_share(data, offsets))]).astype(np.float32)


def _unit(rows: np.ndarray) -> np.ndarray:
    return rows / np.maximum(np.linalg.norm(rows, axis=1, keepdims=True), 1e-9)


def _leading_directions(rows: np.ndarray, dimensions: int, rounds: int = 6) -> np.ndarray:
    """The leading right singular vectors, by subspace iteration: no matrix of bins by bins is ever held."""
    start = np.random.default_rng(5).standard_normal((rows.shape[1], dimensions + 16)).astype(np.float32)
    for _ in range(rounds):
        start, _ = np.linalg.qr(rows.T @ (rows @ start))
    _, _, turn = np.linalg.svd(rows @ start, full_matrices=False)
    return np.ascontiguousarray((start @ turn.T)[:, :dimensions], np.float32)


@dataclass(frozen=True)
class QualityModel:
    """Weights of the bins, their projection, and the labelled vectors with the votes they cast."""

    weights: np.ndarray
    projection: np.ndarray
    vectors: np.ndarray
    votes: np.ndarray
    neighbours: int
    prior: float

    def embed(self, features: np.ndarray) -> np.ndarray:
        latent = _unit(_unit(np.log1p(features[:, :BINS]) * self.weights) @ self.projection)
        return _unit(np.column_stack([latent, features[:, BINS:] / 500]))

    def score(self, counts: np.ndarray) -> np.ndarray:
        """Similarity-weighted share of good neighbours; a text without trigrams gets the overall share."""
        if not len(self.votes):
            return np.full(len(counts), self.prior)
        near = self.embed(counts) @ self.vectors.T
        k = min(self.neighbours, near.shape[1])
        top = np.argpartition(near, near.shape[1] - k, axis=1)[:, near.shape[1] - k:]
        # A power of the cosine: close neighbours outweigh those that merely share a language.
        weight = np.maximum(np.take_along_axis(near, top, 1), 0).astype(np.float64) ** 8
        total = weight.sum(1)
        share = (weight * self.votes[top]).sum(1) / np.maximum(total, 1e-12)
        return np.where((counts.any(1)) & (total > 1e-9), np.clip(share, 0, 1), self.prior)


def fit_quality_model(docs: DataFrame, labels: DataFrame, text: str = "text", label: str = "quality",
                      key: str = "doc_id", per_class: int = 1500, dimensions: int = 64,
                      neighbours: int = 15) -> QualityModel:
    """Fit on about ``per_class`` labelled documents of each label value 0 and 1.

    ``labels`` may repeat a key: its labels are averaged and rounded, ties going to 1. Only the sample's trigram
    counts reach the driver, ``BINS`` numbers for each document whatever its length.
    """
    one = (labels.where(F.col(label).isNotNull()).groupBy(F.col(key).alias("key"))
           .agg((F.avg(label) >= 0.5).cast("int").alias("label")))
    # The few chosen keys travel to the texts, which stay where they are.
    sample = shared_if_few(settled(sample_by_class(one, "label", "key", per_class)))

    @F.arrow_udf("binary")
    def features(column: pa.Array) -> pa.Array:
        counts = text_features(*byte_view(column))
        return pa.array([row.tobytes() for row in counts.astype(np.uint32)], pa.binary())

    rows = (docs.select(F.col(key).alias("key"), F.col(text).cast("binary").alias("body"))
            .where(F.col("body").isNotNull()).join(sample, "key")
            .select("key", "label", features("body").alias("counts")).toArrow())
    if not rows.num_rows:
        return QualityModel(np.ones(BINS, np.float32), np.zeros((BINS, 1), np.float32),
                            np.zeros((0, 2), np.float32), np.zeros(0), neighbours, 0.5)
    packed = rows.column("counts").combine_chunks()
    counts = np.frombuffer(packed.buffers()[2], np.uint32, len(packed) * (BINS + 1)).reshape(-1, BINS + 1)
    order = np.lexsort([counts.sum(1), np.array(rows.column("key"))])
    votes, counts = np.array(rows.column("label"), np.float64)[order], counts[order]
    weights = np.log((1 + len(counts)) / (1 + (counts[:, :BINS] > 0).sum(0))).astype(np.float32) + 1
    weighted = np.log1p(counts[:, :BINS], dtype=np.float32)  # in place from here on, for the driver's memory
    weighted *= weights
    weighted /= np.maximum(np.linalg.norm(weighted, axis=1, keepdims=True), 1e-9)
    projection = _leading_directions(weighted, dimensions)
    del weighted
    model = QualityModel(weights, projection, np.zeros((0, dimensions + 1), np.float32), votes, neighbours,
                         float(votes.mean()))
    return replace(model, vectors=np.concatenate([
        model.embed(counts[i:i + 256].astype(np.float32)) for i in range(0, len(counts), 256)]))


def quality_score(text: Column, model: QualityModel) -> Column:
    """The probability that each text is good; null and empty texts get the training sample's share of good ones."""
    shared = SparkSession.active().sparkContext.broadcast(model)

    @F.arrow_udf("double")
    def score(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        own = shared.value
        for batch in batches:
            data, offsets = byte_view(batch)
            parts = [own.score(text_features(data[offsets[i]:offsets[min(i + 256, len(batch))]],
                                              offsets[i:min(i + 256, len(batch)) + 1] - offsets[i]))
                     for i in range(0, len(batch), 256)]
            yield pa.array(np.concatenate(parts) if parts else np.zeros(0), pa.float64())

    return score(text.cast("binary"))
