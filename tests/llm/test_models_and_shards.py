"""Language, quality, line rules and shards on small rows with nulls, repeats and no rows at all."""

from __future__ import annotations

import numpy as np
from pyspark.sql import functions as F

from vaultline.llm import language, quality, rules, shards
from vaultline.llm.running import settled

DOCS = "doc_id long, text string, lang string, score string"


def test_language_and_quality(spark):
    good, bad = "the words of a plain sentence number {}", "le$$$ mot### de%%% la&&& ligne*** {}"
    rows = [(i, (good if i % 2 else bad).format(i), "en" if i % 2 else "fr", None) for i in range(40)]
    docs = spark.createDataFrame(rows + [(90, None, "en", "x"), (91, "", None, "x"), (92, "123 !", None, "x")], DOCS)
    model = language.fit_language_model(docs)
    found = {r[0]: r[1]["lang_pred"] for r in docs.select("doc_id", language.predict_language(F.col("text"), model)).collect()}
    assert found == {i: "en" if i % 2 else "fr" for i in range(40)} | {90: "und", 91: "und", 92: "und"}
    labels = spark.createDataFrame([(i, i % 2) for i in range(40)] + [(3, 1), (5, None)], "doc_id long, quality int")
    model = quality.fit_quality_model(docs, labels)
    score = {r[0]: r[1] for r in docs.select("doc_id", quality.quality_score(F.col("text"), model)).collect()}
    assert all((score[i] >= 0.5) == bool(i % 2) for i in range(40)) and 0 <= score[90] == score[91] <= 1
    nothing = quality.fit_quality_model(docs, labels.limit(0))
    assert {r[0] for r in docs.select(quality.quality_score(F.col("text"), nothing)).collect()} == {0.5}


def test_repeated_share_counts_every_window():
    phrases = ["a", "spam ", "buy now ", "0123456789abcdef"]
    texts = [(p * 4000)[:4000] for p in phrases] + ["", "short", "".join(map(chr, range(32, 127))), "ab" * (quality.CHUNK // 2 + 50)]
    expected = [1 - len({t[i:i + 24] for i in range(len(t) - 23)}) / max(1, len(t) - 23) if len(t) > 23 else 0 for t in texts]
    share = quality.repeated_share(np.frombuffer("".join(texts).encode(), np.uint8), np.cumsum([0, *map(len, texts)]))
    assert share.tolist() == expected


def test_line_rules(spark):
    line = " ".join(f"word{i}" for i in range(60)) + "."
    docs = spark.createDataFrame([(1, line + "\nHome | News | Help\n" + "é end.", None, None), (2, None, None, None),
                                  (3, "a b c a b c", None, None), (4, "x y\nx y\n \n", None, None)], DOCS)
    found = {r["doc_id"]: r["q"] for r in docs.select("doc_id", rules.line_quality(F.col("text")).alias("q")).collect()}
    assert found[1]["kept"] and found[1]["clean_text"] == line + "\né end." and found[1]["n_symbols"] == 2
    assert (found[2]["n_words"], found[2]["kept"], found[2]["base_failed"]) == (0, False, True)
    assert found[3]["n_repeat_words"] == 6 and found[4]["n_dup_lines"] == 1
    assert rules.clean_documents(docs).columns == docs.columns


def test_shards(spark):
    assert shards.cheapest_flow([5, 9], [6, 8], [[0, 1], [1, 0]]) == [[5, 0], [1, 8]]
    docs = spark.createDataFrame([(i, "x" * (i % 50), "s" if i % 3 else None, None) for i in range(2000)], DOCS)
    placed = shards.reshard(docs, shards.shard_by_source(F.col("lang"), 3), 4)
    by_shard = placed.groupBy("shard").agg(F.sum("size").alias("bytes"), F.count("*").alias("n"), F.max("slot").alias("last"),
                                           F.countDistinct("slot").alias("slots")).collect()
    assert sum(r["n"] for r in by_shard) == 2000 and len(by_shard) == 4
    assert max(r["bytes"] for r in by_shard) - min(r["bytes"] for r in by_shard) <= 150
    assert all(r["slots"] == r["n"] == r["last"] + 1 for r in by_shard)
    assert shards.reshard(docs.limit(0), F.lit(0)).count() == 0


def test_rewritten_and_untouched_shards_hold_every_document_once(spark, scratch_dir):
    # Shard 1 only gives documents away, shard 2 stays as it is, and one document has no key.
    old = [0] * 10 + [1] * 30 + [2] * 20
    docs = spark.createDataFrame([(i or None, "x" * 9, str(shard), None) for i, shard in enumerate(old)], DOCS)
    placed = shards.reshard(docs, F.col("lang"), 3)
    changed = shards.write_changed_shards(docs, placed, f"{scratch_dir}/new", 3)
    written = spark.read.parquet(f"{scratch_dir}/new")
    untouched = docs.where(~F.col("lang").cast("int").isin(changed))
    assert changed == [0, 1] and {r["shard"]: r["count"] for r in written.groupBy("shard").count().collect()} == {0: 20, 1: 20}
    assert sorted(map(str, written.select(docs.columns).union(untouched).collect())) == sorted(map(str, docs.collect()))


def test_moved_documents_with_repeated_keys_are_read_from_their_new_shards(spark):
    rows = [(i // 2, "x" * (i % 7), str(i % 3), None) for i in range(60)] + [(None, None, "0", None)] * 2
    docs = spark.createDataFrame(rows, DOCS).withColumn("row", F.monotonically_increasing_id())
    placed = settled(shards.reshard(docs, F.col("lang"), 5, row="row"))
    moved = shards.move_documents(docs, placed, 5, "row")
    assert sorted(map(str, moved.select(docs.columns).collect())) == sorted(map(str, docs.collect()))
    assert {tuple(r) for r in moved.select("row", "shard", "slot").collect()} == {
        tuple(r) for r in placed.select("row", "shard", "slot").collect()}
    assert any("/shards-" in path for path in moved.inputFiles())


def test_moved_texts_are_shuffled_once(spark):
    docs = spark.createDataFrame([(i, "x" * 9, str(i % 2), None) for i in range(60)], DOCS).withColumn(
        "row", F.monotonically_increasing_id())
    old = F.col("lang").cast("int")
    placed = settled(shards.reshard(docs, old, 3, row="row"))
    moved = shards.move_documents(docs, placed, 3, "row", old)
    # Every shard changes, so all rows are read from the new files and nothing is left to join.
    assert "Join" not in moved._jdf.queryExecution().optimizedPlan().toString() and moved.count() == 60


def test_shards_that_stay_are_joined_apart_from_those_that_change(spark):
    sizes = [0] * 10 + [1] * 30 + [2] * 20
    docs = spark.createDataFrame([(i, "x" * 9, str(shard), None) for i, shard in enumerate(sizes)], DOCS)
    old = F.col("lang").cast("int")
    placed = settled(shards.reshard(docs, old, 3))
    moved = shards.move_documents(docs, placed, 3, "doc_id", old)
    assert {tuple(r) for r in moved.select("doc_id", "shard", "slot").collect()} == {
        tuple(r) for r in placed.select("doc_id", "shard", "slot").collect()}
    assert moved.count() == 60
