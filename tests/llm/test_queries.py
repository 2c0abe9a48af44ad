"""Every corpus query over a folder of tables with nulls and repeats: its columns, and one row for each input row."""

from __future__ import annotations

import pytest

from conftest import data_dir
from vaultline.llm import queries
from vaultline.llm.tables import read_table

COLUMNS = {
    "document_languages": "doc_id held_out lang_pred score", "document_quality": "doc_id held_out score predicted",
    "document_rules": "doc_id n_words word_chars n_symbols n_dup_lines n_repeat_words base_failed kept",
    "source_mix": "doc_id size source_size target taken", "document_tokens": "doc_id n_bytes n_tokens over_limit",
    "document_shards": "doc_id size text_crc32 law shard slot grown_shard",
    "benchmark_overlap": "doc_id n_words n_hit n_items items_sha256 contaminated", "page_texts": "page_id url text n_chars",
    "document_personal_data": "doc_id n_email n_ip n_card n_phone base_sha256 spans",
    "benchmark_like_documents": "doc_id n_features weight score rank", "document_near_duplicates": "doc_id class_id n_links"}


@pytest.mark.parametrize("name", COLUMNS)
def test_one_row_for_each_input_row(spark, name):
    table, key = ("pages", "page_id") if name == "page_texts" else ("documents", "doc_id")
    found = getattr(queries, name)(spark, data_dir("odd"))
    assert set(COLUMNS[name].split()) <= set(found.columns)
    keys = sorted(r[0] for r in found.select(key).collect())
    assert keys == sorted(r[0] for r in read_table(spark, data_dir("odd"), table).select(key).collect())


def test_vector_queries(spark):
    near = queries.embedding_neighbours(spark, data_dir("odd"))
    assert near.columns == ["query_id", "rank", "vec_id", "score"] and near.where("query_id % 20 != 0 or query_id = vec_id").isEmpty()
    flat = queries.whitened_embeddings(spark, data_dir("odd"))
    assert flat.columns == ["vec_id", "component", "n", "deviation", "whitened", "explained", "identity_error"]
    assert flat.where("deviation is null or identity_error > 0.0001").isEmpty()
