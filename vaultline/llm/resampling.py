"""Drawing documents that resemble a target collection, by importance weights.

Words and pairs of neighbouring words are counted in hashed buckets, once over all documents and once over the target. A
bucket's gain is the log of how much more frequent it is in the target. A document's weight is the mean gain of its words
and pairs, looked up in one array. Adding random noise (the same on every run) to the weights and taking the highest sums
draws without replacement, with chances in proportion to the exponential of the weight.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vaultline.llm.radix_ranks import radix_ranks
from vaultline.llm.running import settled
from vaultline.llm.text_bytes import byte_view
from vaultline.llm.word_checks import word_checks


def bucket_counts(texts: DataFrame, text: str, buckets: int) -> np.ndarray:
    """How many words and pairs of all texts fall into each bucket."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(buckets, np.int64)
        for batch in batches:
            for _, words, _, pairs in word_checks(*byte_view(batch.column("body"))):
                for sums in (words, pairs):
                    total += np.bincount(sums % np.uint32(buckets), minlength=buckets)
        used = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(used), pa.array(total[used])], ["bucket", "n"])

    counts = (texts.select(F.col(text).cast("binary").alias("body")).mapInArrow(count, "bucket long, n long")
              .groupBy("bucket").agg(F.sum("n").alias("n")).toPandas())
    out = np.zeros(buckets, np.int64)
    out[counts["bucket"]] = counts["n"]
    return out


def bucket_gains(source: np.ndarray, target: np.ndarray) -> np.ndarray:
    """Thousandths of the log of each bucket's share in the target over its share in the source, rounded down."""
    n, s, t = len(source), int(source.sum()), int(target.sum())
    return np.array([math.floor(1000 * math.log((b + 1) * (s + n) / ((a + 1) * (t + n))))
                     for a, b in zip(source.tolist(), target.tolist())], np.int64)


def document_weights(docs: DataFrame, gains: np.ndarray, key: str, text: str) -> DataFrame:
    """Key, n_words, n_features and weight (mean gain rounded down, 0 without words) of every document."""
    shared = docs.sparkSession.sparkContext.broadcast(gains)

    def weigh(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        own = shared.value
        for batch in batches:
            n_words, n_pairs, gain = (np.zeros(len(batch), np.int64) for _ in range(3))
            for word_rows, words, pair_rows, pairs in word_checks(*byte_view(batch.column("body"))):
                for rows, sums, counts in ((word_rows, words, n_words), (pair_rows, pairs, n_pairs)):
                    counts += np.bincount(rows, minlength=len(batch))
                    # Sums of whole numbers this small are exact in floats.
                    gain += np.bincount(rows, own[sums % np.uint32(len(own))], len(batch)).astype(np.int64)
            features = n_words + n_pairs
            yield pa.RecordBatch.from_arrays([batch.column("key"), pa.array(n_words), pa.array(features),
                                              pa.array(gain // np.maximum(features, 1))],
                                             ["key", "n_words", "n_features", "weight"])

    return docs.select(F.col(key).cast("long").alias("key"), F.col(text).cast("binary").alias("body")).mapInArrow(
        weigh, "key long, n_words long, n_features long, weight long")


def rank_by_target(docs: DataFrame, target: DataFrame, key: str = "doc_id", text: str = "text", target_text: str = "text",
                   percent: int = 25, least_words: int = 20, buckets: int = 10_000, seed: int = 7) -> DataFrame:
    """Every document's key, n_features, weight, score and rank in the draw; rank is null if it isn't drawn.

    ``percent`` of the documents with at least ``least_words`` words are drawn (rounded down), the highest scores first,
    ties by key. Null and empty texts have no words and weight 0. Rows that repeat a key share its noise and are drawn
    one by one; a missing key counts as empty text for the noise and comes last among ties. An empty target favours
    rare words.
    """
    gains = bucket_gains(bucket_counts(docs, text, buckets), bucket_counts(target, target_text, buckets))
    noise = (F.conv(F.substring(F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(F.col("key").cast("string"), F.lit(""))),
                                       256), 1, 8), 16, 10).cast("long") + 0.5) / 4294967296.0
    scored = settled(document_weights(docs, gains, key, text).select(
        "*", (F.col("weight") + F.floor(-1000 * F.log(-F.log(noise)))).alias("score"),
        F.monotonically_increasing_id().alias("row")))
    able = scored.where(F.col("n_words") >= least_words)
    drawn = percent * able.count() // 100
    ranks = radix_ranks(able.select("row", (-F.col("score")).alias("last"), "key"), "row", ["last", "key"])
    return (scored.join(ranks.where(F.col("rank") <= drawn), "row", "left")
            .select(F.col("key").alias(key), "n_features", "weight", "score", "rank"))
