"""From raw documents to training shards: rate, de-duplicate, decontaminate, mix and shard.

Each stage works on everything that the one before it kept. ``run`` applies them all and writes each result as Parquet.
The first stage numbers the rows, as a ``doc_id`` may be missing or repeated; the last one drops these numbers.
Null and empty texts count as documents without words: the first stage judges them like the labelled sample as a whole,
and no other stage removes them. Columns beyond those of ``documents`` pass through, but ``shard`` and ``slot`` are
replaced.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vaultline.llm import decontamination, mixing, near_duplicates, quality, shards
from vaultline.llm.running import settled
from vaultline.llm.tables import held_out, read_table
from vaultline.session import shared_dir

#: Column that numbers the rows between the first and the last stage.
ROW = "_pipeline_row"
#: Shards that the documents end up in.
SHARDS = 16


def keep_good(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents whose nearest labelled neighbours are mostly bad, and number the rows."""
    labels = read_table(spark, sf_dir, "labels").where(~held_out(F.col("doc_id")))
    model = quality.fit_quality_model(docs, labels)
    numbered = docs.withColumn(ROW, F.monotonically_increasing_id())
    return numbered.where(quality.quality_score(F.col("text"), model) >= 0.5)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of each class of near duplicates."""
    return near_duplicates.first_of_each_class(docs, ROW)


def drop_benchmark_passages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that hold a passage of the benchmark."""
    return decontamination.decontaminate(docs, read_table(spark, sf_dir, "benchmark"))


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Bring the sources closer to their weights: four fifths of all words, no document twice."""
    return mixing.mix_documents(docs, ROW)


def place_in_shards(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Add shard and slot: the documents of 12 source shards in 16 shards of nearly equal bytes.

    Shards that change are written to a new folder in the cluster's checkpoint folder and read from there.
    """
    docs = docs.drop("shard", "slot")
    by_source = shards.shard_by_source(F.col("source"), 12)
    placed = settled(shards.reshard(docs, by_source, SHARDS, ROW))
    return shards.move_documents(docs, placed, SHARDS, ROW, by_source).drop(ROW)


STAGES = [("quality", keep_good), ("near_duplicates", drop_near_duplicates),
          ("decontamination", drop_benchmark_passages), ("mixing", mix_sources), ("sharding", place_in_shards)]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over the table ``documents`` of a folder; returns the documents with shard and slot.

    Results go to a new folder in the cluster's checkpoint folder. A stage's files are removed once the next
    stage is written; the last result stays.
    """
    folder, before = f"{shared_dir(spark)}/corpus-{uuid.uuid4().hex}", None
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        stage(spark, docs, sf_dir).write.parquet(f"{folder}/{name}")
        docs = spark.read.parquet(f"{folder}/{name}")
        if before:
            path = spark._jvm.org.apache.hadoop.fs.Path(before)
            path.getFileSystem(spark._jsc.hadoopConfiguration()).delete(path, True)
        before = f"{folder}/{name}"
    return docs
