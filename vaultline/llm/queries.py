"""The operators applied to a folder of corpus tables, each over the whole table."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vaultline.llm import (decontamination, language, mixing, near_duplicates, nearest, page_text, personal_data, quality,
                           resampling, rules, shards, tokens, whitening)
from vaultline.llm.running import settled
from vaultline.llm.tables import held_out, read_table


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """The language of every document, learned from two thirds of those that name one."""
    docs = read_table(spark, folder, "documents")
    model = language.fit_language_model(docs.where(~held_out(F.col("doc_id"))))
    return docs.select("doc_id", held_out(F.col("doc_id")).alias("held_out"),
                       language.predict_language(F.col("text"), model).alias("found")).select(
        "doc_id", "held_out", "found.lang_pred", "found.score")


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """A quality score for every document, learned from two thirds of the labels."""
    docs, labels = read_table(spark, folder, "documents"), read_table(spark, folder, "labels")
    model = quality.fit_quality_model(docs, labels.where(~held_out(F.col("doc_id"))))
    return docs.select("doc_id", held_out(F.col("doc_id")).alias("held_out"),
                       quality.quality_score(F.col("text"), model).alias("score")).withColumn(
        "predicted", (F.col("score") >= 0.5).cast("int"))


def document_rules(spark: SparkSession, folder: str) -> DataFrame:
    """Measures of every document's words and lines, and whether line-first cleaning keeps it."""
    found = rules.line_quality(F.col("text"), with_text=False)
    return read_table(spark, folder, "documents").select("doc_id", found.alias("found")).select(
        "doc_id", *[f"found.{c}" for c in ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
                                           "base_failed", "lost_share", "kept")])


def source_mix(spark: SparkSession, folder: str) -> DataFrame:
    """How many words of each document a mix of 1.5 times the corpus takes, with at most two passes."""
    mix = mixing.fair_queue(read_table(spark, folder, "documents"))
    return mix.select("doc_id", "size", "source_size", "target", (F.col("size") * F.col("times")).alias("taken"),
                      "finish")


def document_tokens(spark: SparkSession, folder: str, tokenizer: str | None = None) -> DataFrame:
    """Token counts of every document; ``tokenizer`` defaults to a file in the folder TOKENIZER_DIR."""
    path = tokenizer or os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    return tokens.count_tokens(read_table(spark, folder, "documents").select("doc_id", "text"), path).drop("text")


def document_shards(spark: SparkSession, folder: str) -> DataFrame:
    """Documents that lie in 12 shards by source, moved to 16 shards of nearly equal bytes, as they lie there."""
    by_source = shards.shard_by_source(F.col("source"), 12)
    docs = read_table(spark, folder, "documents").withColumn("_row", F.monotonically_increasing_id())
    placed = settled(shards.reshard(docs, by_source, 16, row="_row"))
    return shards.move_documents(docs, placed, 16, "_row", by_source).select(
        "doc_id", shards.document_bytes("text").alias("size"), F.crc32(F.coalesce("text", F.lit(""))).alias("text_crc32"),
        F.lit("bytes").alias("law"), "shard", "slot", F.lit(None).cast("int").alias("grown_shard"), by_source.alias("old_shard"))


def benchmark_overlap(spark: SparkSession, folder: str) -> DataFrame:
    """Benchmark passages in every document: hit words and the items they come from."""
    found = decontamination.find_benchmark_words(read_table(spark, folder, "documents").select("doc_id", "text"),
                                                 read_table(spark, folder, "benchmark"))
    return found.select("doc_id", "overlap.n_words", F.size("overlap.hit").cast("long").alias("n_hit"),
                        F.size("overlap.items").cast("long").alias("n_items"),
                        F.sha2(F.array_join("overlap.items", ","), 256).alias("items_sha256"),
                        (F.size("overlap.hit") > 0).alias("contaminated"))


def document_near_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Every document with its class of near duplicates and its number of links."""
    return near_duplicates.near_duplicates(read_table(spark, folder, "documents"))


def page_texts(spark: SparkSession, folder: str) -> DataFrame:
    """The main text of every web page."""
    return read_table(spark, folder, "pages").select("page_id", "url", page_text.extract_text(F.col("html")).alias(
        "text")).withColumn("n_chars", F.length("text").cast("long"))


def document_personal_data(spark: SparkSession, folder: str) -> DataFrame:
    """Personal data in every document: numbers of each kind, and all spans."""
    found = personal_data.find_personal_data(read_table(spark, folder, "documents").select("doc_id", "text"))
    by_pattern = F.filter("spans", lambda s: s["kind"] < personal_data.KINDS.index("term"))
    return found.select("doc_id", by_pattern.alias("base"), "spans").select(
        "doc_id", *[F.size(F.filter("base", _of_kind(i))).cast("long").alias(f"n_{kind}")
                    for i, kind in enumerate(personal_data.KINDS[:4])],
        F.sha2(personal_data.span_list(F.col("base")), 256).alias("base_sha256"),
        personal_data.span_list(F.col("spans")).alias("spans"))


def _of_kind(kind: int):
    return lambda s: s["kind"] == kind


def embedding_neighbours(spark: SparkSession, folder: str) -> DataFrame:
    """The 20 nearest vectors of every twentieth one, by inner product."""
    return nearest.nearest_neighbours(read_table(spark, folder, "embeddings"), F.col("vec_id") % 20 == 0)


def whitened_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """Every vector along the 16 leading components, each scaled to variance one."""
    found = whitening.whiten(read_table(spark, folder, "embeddings"))
    return found.withColumn("deviation", F.col("deviation").try_cast("long"))


def benchmark_like_documents(spark: SparkSession, folder: str) -> DataFrame:
    """A draw of a quarter of the documents, favouring those that resemble the benchmark."""
    return resampling.rank_by_target(read_table(spark, folder, "documents"), read_table(spark, folder, "benchmark"))
