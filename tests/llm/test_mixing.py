"""Targets, shares and repeats of the mix."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from vaultline.llm import mixing


def plain_targets(sizes, weights, budget, passes):
    """Share the budget by weight again and again, until no target is above its source's most."""
    targets, open_ones = {}, set(sizes)
    while open_ones:
        left = budget - sum(targets.values())
        unit = left / sum(weights[s] for s in open_ones)
        full = {s for s in open_ones if weights[s] * unit > passes * sizes[s]}
        if not full:
            return targets | {s: weights[s] * unit for s in open_ones}
        targets |= {s: passes * sizes[s] for s in full}
        open_ones -= full
    return targets


@pytest.mark.parametrize("passes,share", [(2, 1.5), (1, 0.8)])
def test_targets_and_taken_words(spark, passes, share):
    sizes = {"a": 9000, "b": 300, "é": 40, "Z": 2500, None: 700, "": 0}
    rows, key = [], 0
    for source, words in sizes.items():
        while words:
            n = min(words, 1 + key * 7 % 23)
            rows.append((key, " \t".join(["w"] * n), source, "extra"))
            words, key = words - n, key + 1
    rows += [(key, None, "", "null text"), (key + 1, " \n", "", "blank")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string, size string")
    names = ["", "Z", "a", "b", "é", None]
    expected = plain_targets(sizes, dict(zip(names, (3, 1, 2, 3, 1, 2))), share * sum(sizes.values()), passes)
    mix = mixing.fair_queue(docs, share=share, passes=passes).join(docs.select("doc_id", "source"), "doc_id")
    found = {r["source"]: r for r in mix.groupBy("source").agg(
        F.first("target").alias("target"), F.sum(F.col("size") * F.col("times")).alias("taken"),
        F.max("times").alias("times"), F.count("*").alias("n")).collect()}
    assert set(found) == set(sizes)
    for source, row in found.items():
        assert row["target"] == pytest.approx(expected[source])
        assert abs(row["taken"] - expected[source]) <= 23
        assert row["times"] <= max(1, passes)
    assert sum(r["n"] for r in found.values()) == len(rows)


def test_mixed_documents_keep_their_columns_and_do_not_repeat(spark):
    docs = spark.createDataFrame([(i, "a b c", "x" if i % 3 else "y", i) for i in range(300)],
                                 "doc_id long, text string, source string, finish int")
    mixed = mixing.mix_documents(docs, share=0.8)
    rows = mixed.collect()
    assert mixed.columns == docs.columns
    assert len({r["doc_id"] for r in rows}) == len(rows) == 240
    assert rows == mixing.mix_documents(docs, share=0.8).collect()


def test_empty_table(spark):
    docs = spark.createDataFrame([], "doc_id long, text string, source string")
    assert mixing.fair_queue(docs).count() == 0
    assert mixing.mix_documents(docs).count() == 0
