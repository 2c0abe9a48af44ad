"""Finding all pairs of texts that share at least 80 % of their five-word shingles.

A MinHash signature of each distinct shingle set is cut into the branches of a forest. Every branch of the forest
sorts the texts by their part of the signature, so that neighbours share the longest prefix. Prefixes are shortened
until the forest as a whole misses fewer pairs than the target recall allows. Neighbours with similar signatures form
families. Where texts of several families share a prefix, all signatures are compared across them, as dissimilar texts can
stand between similar ones; similar signatures unite families. Within each family all pairs are compared exactly, in blocks.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType

from vaultline.llm.components import components
from vaultline.llm.running import settled
from vaultline.llm.shingles import mix, shingle_rows
from vaultline.llm.text_bytes import byte_view

BRANCHES, DEPTH = 32, 8
#: Texts in a block of a family; two blocks meet in one task.
BLOCK = 256
#: How far the estimate may lie below the similarity sought. It covers the estimate's spread, so that a family holds
#: every similar pair of its texts.
SLACK = 0.2


def prefix_depth(similarity: float, recall: float, branches: int = BRANCHES, longest: int = DEPTH) -> int:
    """The longest prefix at which pairs of this similarity meet in some branch with probability ``recall``."""
    depth = longest
    while depth > 1 and 1 - (1 - similarity ** depth) ** branches < recall:
        depth -= 1
    return depth


def _signer():
    """A function from shingles to one byte for each MinHash."""
    factors = mix(np.arange(1, BRANCHES * DEPTH + 1, dtype=np.uint64)) | np.uint64(1)

    def sign(shingles: np.ndarray) -> bytes:
        least = np.full(len(factors), np.iinfo(np.uint64).max, np.uint64)
        for i in range(0, len(shingles), 512):
            np.minimum(least, (shingles[i:i + 512, None] * factors).min(0), out=least)
        return (mix(least) >> np.uint64(56)).astype(np.uint8).tobytes()

    return sign


def signatures(docs: DataFrame, key: str, text: str) -> DataFrame:
    """Key, digest of the shingle set and signature of every text; both are null for texts without words."""
    def sign_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sign = _signer()
        for batch in batches:
            digests, signed = [], []
            known: dict[bytes, bytes] = {}
            for row in shingle_rows(*byte_view(batch.column("body"))):
                if not len(row):
                    digests.append(None)
                    signed.append(None)
                    continue
                second = mix(row ^ np.uint64(0xA5A5A5A5A5A5A5A5))
                digest = np.array([row.sum(), second.sum()], np.uint64).tobytes()
                if digest not in known:
                    known[digest] = sign(row)
                digests.append(digest)
                signed.append(known[digest])
            yield pa.RecordBatch.from_arrays([batch.column("key"), pa.array(digests, pa.binary()),
                                              pa.array(signed, pa.binary())], ["key", "digest", "signature"])

    return docs.select(F.col(key).cast("long").alias("key"), F.col(text).cast("binary").alias("body")).mapInArrow(
        sign_batches, "key long, digest binary, signature binary")


@F.arrow_udf(DoubleType())
def _agreement(one: pa.Array, other: pa.Array) -> pa.Array:
    """Estimated similarity: the share of equal bytes, less those equal by chance."""
    if not len(one):
        return pa.array([], pa.float64())
    a, b = (byte_view(x)[0].reshape(len(one), -1) for x in (one, other))
    return pa.array(((a == b).mean(1) - 1 / 256) / (1 - 1 / 256))


def _paths(texts: DataFrame, depth: int, *columns: str) -> DataFrame:
    """A row for each text and branch, with the text's path and the prefix that it shares with similar texts."""
    branch = F.explode(F.transform(F.sequence(F.lit(0), F.lit(BRANCHES - 1)), lambda t: F.struct(
        t.alias("branch"), F.substring(F.col("signature"), t * DEPTH + 1, F.lit(DEPTH)).alias("path"))))
    return texts.select("node", *columns, branch.alias("p")).select(
        "node", *columns, "p.branch", "p.path", F.substring("p.path", 1, depth).alias("prefix"))


def forest_edges(texts: DataFrame, similarity: float, recall: float) -> DataFrame:
    """Neighbours in the sorted branches whose signatures look similar, from rows (node, signature)."""
    trie = Window.partitionBy("branch", "prefix").orderBy("path", "node")
    pairs = (_paths(texts, prefix_depth(similarity, recall)).select("node", F.lag("node").over(trie).alias("near"))
             .where("near is not null")
             .select(F.least("node", "near").alias("a"), F.greatest("node", "near").alias("b")).distinct())
    one, other = (texts.select(F.col("node").alias(n), F.col("signature").alias(f"_{n}")) for n in "ab")
    return pairs.join(one, "a").join(other, "b").where(_agreement("_a", "_b") >= similarity - SLACK).select("a", "b")


def similar_across(family: np.ndarray, block: np.ndarray, signed: np.ndarray, least: float) -> np.ndarray:
    """Pairs of different families with texts that have at least ``least`` of their signatures' bytes in common.

    Rows are sorted by block. With two blocks only pairs across them count.
    """
    found = []
    for i in range(len(family) - 1):
        at = i + 1 if block[0] == block[-1] else max(i + 1, np.searchsorted(block, block[i], side="right"))
        others = family[at:]
        near = others[((signed[at:] == signed[i]).mean(1) >= least) & (others != family[i])]
        found += [(family[i], other) for other in np.unique(near)]
    return np.array(found, np.int64).reshape(-1, 2)


def bucket_edges(texts: DataFrame, similarity: float, recall: float) -> DataFrame:
    """Pairs of families (a, b) with texts that share a prefix and look similar, from rows (node, family, signature).

    Prefixes that only one family holds need no look. The others' texts are put in blocks by family, and all
    pairs of blocks are compared, except those within one family.
    """
    bucket = Window.partitionBy("branch", "prefix")
    rows = settled(_paths(texts, prefix_depth(similarity, recall), "family").select(
        "node", "family", "branch", "prefix", F.min("family").over(bucket).alias("low"),
        F.max("family").over(bucket).alias("high"),
        F.floor((F.row_number().over(bucket.orderBy("family", "node")) - 1) / BLOCK).cast("int").alias("block"))
        .where("low < high").drop("low", "high"))
    blocks = rows.groupBy("branch", "prefix", "block").agg(F.min("family").alias("first"), F.max("family").alias("last"))
    one, other = blocks.alias("x"), blocks.alias("y")
    pairs = (one.join(other, ["branch", "prefix"]).where("x.block <= y.block and x.first < y.last")
             .select("branch", "prefix", F.col("x.block").alias("one"), F.col("y.block").alias("other")))
    placed = (pairs.withColumn("block", F.explode(F.array_distinct(F.array("one", "other"))))
              .join(rows, ["branch", "prefix", "block"]).join(texts.select("node", "signature"), "node"))
    tasks = placed.groupBy("branch", "prefix", "one", "other").agg(
        F.sort_array(F.collect_list(F.struct("block", "family", "node", "signature"))).alias("texts")).select(
        "texts.family", "texts.block", "texts.signature")
    # By chance one byte in 256 agrees.
    least = (similarity - SLACK) * (1 - 1 / 256) + 1 / 256

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            edges = [np.zeros((0, 2), np.int64)]
            for family, block, signed in zip(*batch.columns):
                edges.append(similar_across(family.values.to_numpy(), block.values.to_numpy(),
                                            byte_view(signed.values)[0].reshape(len(signed.values), -1), least))
            a, b = np.unique(np.concatenate(edges), axis=0).T
            yield pa.RecordBatch.from_arrays([pa.array(a), pa.array(b)], ["a", "b"])

    return tasks.mapInArrow(compare, "a long, b long").distinct()


def similar_families(texts: DataFrame, similarity: float, recall: float) -> DataFrame:
    """The family of each text, as columns node and family, from rows (node, signature).

    Texts that share a prefix in some branch and look similar are in one family. Texts alone in theirs are left out.
    """
    near = settled(components(forest_edges(texts, similarity, recall)))
    named = texts.join(near, "node", "left").select("node", F.coalesce("root", "node").alias("family"), "signature")
    across = settled(bucket_edges(named, similarity, recall))
    united = components(across).toDF("family", "root")
    return (named.select("node", "family").join(united, "family", "left")
            .select("node", F.coalesce("root", "family").alias("family"))
            .join(near.select("node").union(across.select("a")).union(across.select("b")).distinct(), "node", "left_semi"))


def _shared(sets: list[np.ndarray]) -> np.ndarray:
    """Sizes of all intersections, some thousand distinct shingles at a time."""
    row = np.repeat(np.arange(len(sets)), [len(s) for s in sets])
    kinds, column = np.unique(np.concatenate(sets), return_inverse=True)
    order = np.argsort(column, kind="stable")
    row, column = row[order], column[order]
    shared = np.zeros((len(sets), len(sets)), np.float32)
    for at in range(0, len(kinds), 4096):
        low, high = np.searchsorted(column, [at, at + 4096])
        part = np.zeros((len(sets), min(4096, len(kinds) - at)), np.float32)
        part[row[low:high], column[low:high] - at] = 1
        shared += part @ part.T
    return shared


def compare_block(nodes: np.ndarray, copies: np.ndarray, side: np.ndarray, sets: list[np.ndarray],
                  similarity: float) -> tuple[np.ndarray, np.ndarray]:
    """Links of each text and the smallest node it is connected with, from exact similarities.

    With two sides only pairs across them count, as each side is compared on its own elsewhere.
    """
    size = np.array([len(s) for s in sets], np.float64)
    shared = _shared(sets).astype(np.float64)
    linked = shared >= similarity * (size[:, None] + size - shared) - 1e-9
    np.fill_diagonal(linked, False)
    if len(np.unique(side)) > 1:
        linked &= side[:, None] != side
    root = nodes.copy()
    while True:
        lower = np.minimum(root, np.where(linked, root, np.iinfo(np.int64).max).min(1))
        if (lower == root).all():
            return linked @ copies, root
        root = lower


def exact_links(docs: DataFrame, members: DataFrame, key: str, text: str, similarity: float) -> DataFrame:
    """Compares the members (node, family, copies) of each family; rows (node, root, links), several for a node."""
    blocks = members.groupBy("family").agg(F.ceil(F.count("*") / BLOCK).cast("int").alias("blocks"))
    placed = members.join(blocks, "family").withColumn("block", F.pmod(F.xxhash64("node"), F.col("blocks")).cast("int"))

    @F.arrow_udf("binary")
    def shingled(column: pa.Array) -> pa.Array:
        return pa.array([s.tobytes() for s in shingle_rows(*byte_view(column))], pa.binary())

    def compare(group: pa.Table) -> pa.Table:
        nodes, copies, side = (group.column(c).to_numpy() for c in ("node", "copies", "block"))
        sets = [np.frombuffer(s.as_buffer(), np.uint64) for s in group.column("shingles").combine_chunks()]
        links, root = compare_block(nodes, copies, side, sets, similarity)
        return pa.table({"node": nodes, "root": root, "links": links.astype(np.int64)})

    texts = (docs.select(F.col(key).cast("long").alias("node"), F.col(text).cast("binary").alias("body"))
             .join(placed, "node").dropDuplicates(["node"])
             .select("node", "family", "copies", "block", "blocks", shingled("body").alias("shingles")))
    return (texts.withColumn("other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
            .select("family", F.least("block", "other").alias("low"), F.greatest("block", "other").alias("high"),
                    "node", "copies", "block", "shingles")
            .groupBy("family", "low", "high").applyInArrow(compare, "node long, root long, links long"))


def near_duplicates(docs: DataFrame, key: str = "doc_id", text: str = "text", similarity: float = 0.8,
                    recall: float = 0.9999) -> DataFrame:
    """For every document its class, its links, and its exact copies: columns key, class_id, n_links, n_copies.

    A link is another document with at least ``similarity`` of the shingles in common; a class is what links connect,
    named by its smallest key. ``key`` is an integer. Texts with equal shingles count as copies and are compared once.
    A text without words is alone in its class. Rows that repeat a key count as copies of one document; rows
    without a key come back with a null class unless they copy one that has a key.
    """
    signed = settled(signatures(docs, key, text))
    kinds = settled(signed.where("digest is not null").groupBy("digest").agg(
        F.min("key").alias("node"), F.count("*").alias("copies"), F.first("signature").alias("signature")))
    texts = kinds.where("node is not null")
    families = similar_families(texts, similarity, recall)
    members = settled(families.join(texts.select("node", "copies"), "node"))
    compared = settled(exact_links(docs, members, key, text, similarity))
    classes = components(compared.select(F.col("node").alias("a"), F.col("root").alias("b")))
    links = compared.groupBy("node").agg(F.sum("links").alias("links"))
    found = (kinds.select("digest", "node", "copies").join(links, "node", "left").join(classes, "node", "left"))
    return signed.select("key", "digest").join(found, "digest", "left").select(
        F.col("key").alias(key), F.coalesce("root", "node", "key").alias("class_id"),
        (F.coalesce("links", F.lit(0)) + F.coalesce(F.col("copies") - 1, F.lit(0))).alias("n_links"),
        F.coalesce("copies", F.lit(1)).cast("long").alias("n_copies"))


def first_of_each_class(docs: DataFrame, key: str = "doc_id", text: str = "text", similarity: float = 0.8) -> DataFrame:
    """The documents without near duplicates: the smallest key of each class stays."""
    extra = near_duplicates(docs, key, text, similarity).where(f"class_id != `{key}`").select(F.col(key).alias("_extra"))
    return docs.join(extra, docs[key] == F.col("_extra"), "left_anti")
