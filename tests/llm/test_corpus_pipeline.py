"""Stages of the corpus pipeline on documents whose ids are missing or repeated."""

from __future__ import annotations

from collections import Counter

import corpus_pipeline


def test_rows_with_missing_or_repeated_ids(spark, scratch_dir):
    texts = [" ".join(f"t{i}w{j}" for j in range(30)) for i in range(5)]
    # Copies under one id, copies without an id, and an id that a copy shares with a text of its own.
    rows = [(1, texts[0]), (1, texts[0]), (None, texts[1]), (None, texts[1]), (None, texts[2]), (3, texts[3]),
            (4, texts[3]), (4, texts[4])]
    docs = spark.createDataFrame([(*r, "s") for r in rows], "doc_id long, text string, source string")
    spark.createDataFrame([], "doc_id long, quality int").write.parquet(f"{scratch_dir}/labels.parquet")
    corpus_pipeline.keep_good(spark, docs, scratch_dir).write.parquet(f"{scratch_dir}/good")
    good = spark.read.parquet(f"{scratch_dir}/good")
    kept = corpus_pipeline.drop_near_duplicates(spark, good, scratch_dir)
    assert Counter(r["text"] for r in kept.collect()) == Counter(texts)
    placed = corpus_pipeline.place_in_shards(spark, good, scratch_dir)
    assert placed.columns == [*docs.columns, "shard", "slot"]
    assert Counter((r["doc_id"], r["text"]) for r in placed.collect()) == Counter(rows)
