"""Nearest neighbours, whitening and importance draws against plain versions on small odd rows."""

from __future__ import annotations

import hashlib
import math
import re
import zlib

import numpy as np
import pytest
from pyspark.sql import functions as F

from vaultline.llm import nearest, resampling, whitening
from vaultline.llm.radix_ranks import radix_ranks
from vaultline.llm.secular import rank_one_update
from vaultline.llm.text_bytes import CHUNK
from vaultline.llm.word_checks import word_checks

VECTORS = "vec_id long, embedding array<float>, score string"


def odd_vectors():
    """Made-up vectors: a tight group, ties, repeats, and rows that can't take part."""
    rng = np.random.default_rng(4)
    centre = rng.standard_normal(8)
    vectors = [rng.standard_normal(8) for _ in range(120)] + [centre + rng.standard_normal(8) * 1e-3 for _ in range(90)]
    vectors += [centre] * 30
    rows = [(i, [float(np.float32(x)) for x in v], "x") for i, v in enumerate(vectors)]
    wrong = [None, [], [0.0] * 8, [1.0] * 7 + [None], [1.0] * 7 + [float("nan")], [float("inf")] + [1.0] * 7, [1.0] * 9]
    return rows, [(1000 + 20 * i, v, None) for i, v in enumerate(wrong)] + [(None, [1.0] * 8, None)]


@pytest.mark.parametrize("queries,candidates", [(1 << 15, 1 << 20), (5, 40)])
def test_neighbours_equal_all_products(spark, queries, candidates):
    rows, wrong = odd_vectors()
    found = nearest.nearest_neighbours(spark.createDataFrame(rows + wrong, VECTORS), F.col("vec_id") % 20 == 0, 20,
                                       queries=queries, candidates=candidates).collect()
    ids, vectors = np.array([r[0] for r in rows]), np.array([r[1] for r in rows])
    expected = []
    for i in ids[ids % 20 == 0]:
        score = (vectors * vectors[i]).sum(1)
        best = [j for j in np.lexsort([ids, -score]) if j != i][:20]
        expected += [(i, rank + 1, j, score[j]) for rank, j in enumerate(best)]
    assert sorted(map(tuple, found)) == expected


def test_few_or_no_candidates(spark):
    one = spark.createDataFrame([(0, [1.0, 2.0], None), (0, [3.0, 2.0], None), (1, [0.5, 0.0], None), (1, [0.5, 0.0], None)], VECTORS)
    found = nearest.nearest_neighbours(one, F.col("vec_id") == 0).collect()
    assert sorted(map(tuple, found)) == [(0, 1, 1, 1.5), (0, 2, 1, 1.5)]
    assert nearest.nearest_neighbours(one.limit(0), F.col("vec_id") == 0).count() == 0
    assert nearest.nearest_neighbours(one, F.col("vec_id") == 7).count() == 0


def test_rounding_errors_stay_within_their_bounds():
    rng = np.random.default_rng(9)
    one, other = rng.standard_normal((50, 33)) * 10.0 ** rng.integers(-8, 8, (50, 1)), rng.standard_t(2, (70, 33))
    near, off = nearest.product_bounds(nearest.Rounded.of(one), nearest.Rounded.of(other))
    assert (np.abs(near - one @ other.T) <= off).all()


def test_rank_one_updates_keep_the_decomposition():
    rng = np.random.default_rng(2)
    for length in (1, 2, 7, 30):
        matrix, values, axes = np.zeros((length, length)), np.zeros(length), np.eye(length)
        for i in range(60):
            added = np.round(rng.standard_normal(length) * 3) if i % 3 else rng.standard_normal(length) * 10.0 ** (i % 5 - 2)
            matrix += np.outer(added, added)
            values, axes = rank_one_update(values, axes, added)
            size = max(np.abs(matrix).max(), 1e-300)
            assert np.abs(axes * values @ axes.T - matrix).max() < 1e-12 * size
            assert np.abs(axes.T @ axes - np.eye(length)).max() < 1e-12 and (np.diff(values) >= 0).all()


def test_whitened_vectors_equal_a_plain_decomposition(spark):
    rows, wrong = odd_vectors()
    docs = spark.createDataFrame(rows + wrong, VECTORS).repartition(40)  # more partitions than one merge takes
    found = {}
    for r in whitening.whiten(docs, components=5).collect():
        found.setdefault(r["vec_id"], []).append(r)
    kept = rows + [wrong[2], wrong[7]]
    x = np.floor(np.array([r[1] for r in kept]) * 64).astype(int)
    fit = np.unique(x, axis=0)
    n, mean = len(fit), fit.mean(0)
    covariance = (fit - mean).T @ (fit - mean) / n
    values, axes = np.linalg.eigh(covariance)
    whitened = (x - mean) @ axes[:, ::-1][:, :5] / np.sqrt(values[::-1][:5])
    assert found.keys() == {r[0] for r in kept}
    for i, row in enumerate(kept):
        own = sorted(found[row[0]], key=lambda r: r["component"])
        assert [r["component"] for r in own] == [1, 2, 3, 4, 5] and {r["n"] for r in own} == {n}
        assert np.allclose(np.abs([r["whitened"] for r in own]), np.abs(whitened[i]), atol=1e-8)
        assert np.allclose([r["explained"] for r in own], values[::-1][:5] / values.sum(), rtol=1e-9)
        assert {int(r["deviation"]) for r in own} == {int(((n * x[i] - fit.sum(0)) ** 2).sum())}
        assert own[0]["identity_error"] < 1e-9


def test_whitening_without_variance(spark):
    same = spark.createDataFrame([(1, [1.0, 2.0], None), (2, [1.0, 2.0], None)], VECTORS)
    assert whitening.whiten(same).count() == 0 and whitening.whiten(same.limit(0)).count() == 0
    line = spark.createDataFrame([(1, [1.0, 2.0], None), (2, [2.0, 4.0], None), (None, [1e30, 0.0], None)], VECTORS)
    assert whitening.whiten(line.where("vec_id > 0")).count() == 2  # one component
    assert whitening.whiten(line).count() == 3  # next to 1e30 the rest has no variance


def test_exact_deviation_of_many_vectors():
    x, sums = np.array([[5, -7]]), np.array([10**15, -3])
    assert list(whitening.squared_deviation(x, 10**12, sums)) == [(5 * 10**12 - 10**15) ** 2 + (3 - 7 * 10**12) ** 2]


WORD = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")


def plain_features(text):
    own = WORD.findall("".join(chr(ord(c) + 32) if "A" <= c <= "Z" else c for c in text or ""))
    return own, own + [f"{a} {b}" for a, b in zip(own, own[1:])]


def test_checksums_of_words_and_pairs():
    texts = ["Eins zwei-DREI", "", "é😀a 1b", "x" * 65 + " " + "y" * 200 + " z", "...", "zwei", "a b " * (CHUNK * 3 // 4),
             "w" * (3 * CHUNK) + " v", "ends here", "Ω"]
    data = [t.encode() for t in texts]
    found = [[] for _ in texts]
    for word_rows, words, pair_rows, pairs in word_checks(np.frombuffer(b"".join(data), np.uint8), np.cumsum([0, *map(len, data)])):
        for rows, sums in ((word_rows, words), (pair_rows, pairs)):
            for row in np.unique(rows):
                found[row].append(sums[rows == row])
    for text, own in zip(texts, found):
        expected = np.sort(np.array([zlib.crc32(f.encode()) for f in plain_features(text)[1]], np.uint32))
        assert (np.sort(np.concatenate([np.zeros(0, np.uint32), *own])) == expected).all()


def test_radix_ranks_equal_a_sort(spark):
    rng = np.random.default_rng(8)
    rows = [(i, int(rng.integers(-5, 5)), int(rng.integers(-2**40, 2**40)) if i % 7 else None) for i in range(3000)]
    rows += [(3000 + i, 4, 17) for i in range(500)]
    table = spark.createDataFrame(rows, "row long, a long, b long").coalesce(3)
    found = {r[0]: r[1] for r in radix_ranks(table, "row", ["a", "b"]).collect()}
    order = sorted(rows, key=lambda r: (r[1], r[2] is None, r[2] or 0))
    assert found == {r[0]: i + 1 for i, r in enumerate(order)}
    assert radix_ranks(table.limit(0), "row", ["a", "b"]).count() == 0


def test_draw_equals_a_plain_version(spark):
    rng = np.random.default_rng(1)
    words = ["Apple", "pear", "plum", "été", "x1", "the", "of", "and", "12"]
    texts = [" ".join(rng.choice(words, rng.integers(0, 60))) for _ in range(300)] + [None, "", "...", "a " * 30, "a " * 30]
    docs = [(i, t, "score") for i, t in enumerate(texts)]
    target = ["apple pear the plum", None, "", "the été of the"]
    found = resampling.rank_by_target(spark.createDataFrame(docs, "doc_id long, text string, score string"),
                                      spark.createDataFrame([(t,) for t in target], "text string")).collect()
    source_counts, target_counts = [0] * 10000, [0] * 10000
    for counts, given in ((source_counts, texts), (target_counts, target)):
        for text in given:
            for feature in plain_features(text)[1]:
                counts[zlib.crc32(feature.encode()) % 10000] += 1
    n, m = sum(source_counts), sum(target_counts)
    gains = [math.floor(1000 * math.log((t + 1) * (n + 10000) / ((s + 1) * (m + 10000)))) for s, t in zip(source_counts, target_counts)]
    expected, able = {}, []
    for i, text in enumerate(texts):
        own, features = plain_features(text)
        weight = sum(gains[zlib.crc32(f.encode()) % 10000] for f in features) // max(1, len(features))
        noise = (int(hashlib.sha256(f"7:{i}".encode()).hexdigest()[:8], 16) + 0.5) / 4294967296
        expected[i] = [i, len(features), weight, weight + math.floor(-1000 * math.log(-math.log(noise))), None]
        able += [i] * (len(own) >= 20)
    able.sort(key=lambda i: (-expected[i][3], i))
    for rank, i in enumerate(able[:25 * len(able) // 100]):
        expected[i][4] = rank + 1
    assert sorted(map(list, found)) == sorted(expected.values())


def test_draw_from_nothing(spark):
    docs = spark.createDataFrame([], "doc_id long, text string")
    assert resampling.rank_by_target(docs, docs).count() == 0
    odd = spark.createDataFrame([(None, "a " * 25), (None, "a " * 25), (4, None), (4, "b " * 25), (5, "b " * 25)], docs.schema)
    found = resampling.rank_by_target(odd, docs).collect()
    assert len(found) == 5 and [r["rank"] for r in found if r["rank"]] == [1]
