"""Mixing sources to target weights by weighted fair queueing.

Every source is a queue of its documents in shuffled order, served as often as ``passes`` allows. An entry's
virtual finish time is the number of words that its source has sent by then, divided by the source's weight.
Reading all queues in the order of that time gives each source its weighted share; the mix ends where the
budget of words is used up.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from vaultline.llm.running import settled, totals_before

#: Weights of the sources in the order of their names, repeating.
WEIGHTS = (3, 1, 2)


def word_count(text: str) -> F.Column:
    """Number of runs of characters other than ASCII white space; null texts have none."""
    return F.coalesce(F.regexp_count(F.col(text), F.lit(r"[^\x20\x09-\x0D]+")), F.lit(0)).cast("long")


def source_targets(sizes: DataFrame, weights: tuple[int, ...] = WEIGHTS, share: float = 1.5,
                   passes: int = 2) -> DataFrame:
    """Target words of each source, from rows (source, source_size), one for each source.

    The targets divide ``share`` of all words by weight. None exceeds ``passes`` times its source; what a source
    can't fill goes to the others by their weights.
    """
    by_name = Window.orderBy(F.col("source").asc_nulls_last())
    named = sizes.withColumn("weight", F.array(*map(F.lit, weights))[
        F.pmod(F.row_number().over(by_name) - 1, F.lit(len(weights)))].cast("double"))
    named = named.withColumn("most", F.col("source_size") * float(passes))
    # Queues in the order in which they run dry. If all before a queue have, the rest of the budget is shared from that
    # queue on; the true level is the highest of these, as any other count of dry queues serves too many words.
    order = Window.orderBy(F.col("most") / F.col("weight"), F.col("source").asc_nulls_last())
    before, everything = order.rowsBetween(Window.unboundedPreceding, -1), Window.partitionBy()
    rest = F.sum("source_size").over(everything) * share - F.coalesce(F.sum("most").over(before), F.lit(0.0))
    open_weight = F.sum("weight").over(everything) - F.coalesce(F.sum("weight").over(before), F.lit(0.0))
    level = F.max("_level").over(everything)
    return named.withColumn("_level", rest / open_weight).select(
        "source", "source_size", "weight", F.least("most", F.col("weight") * level).alias("target"))


def fair_queue(docs: DataFrame, key: str = "doc_id", text: str = "text", source: str = "source",
               weights: tuple[int, ...] = WEIGHTS, share: float = 1.5, passes: int = 2) -> DataFrame:
    """One row for each document: its words, its source's target, and how many times the mix takes it.

    Columns: ``key``, size, source_size, target, times, finish (virtual time of the first pass). Null sources form
    one source, ordered last. An entry that the end of the budget cuts is taken if at least half of it fits.
    Documents without words are taken once, as they cost nothing. Rows that repeat a key are served one by one.
    """
    slim = settled(docs.select(F.col(key).alias("key"), F.col(source).cast("string").alias("source"),
                               word_count(text).alias("size"))
                   # A group key that tells a null source from an empty name.
                   .withColumn("queue", F.coalesce(F.concat(F.lit("="), "source"), F.lit(""))))
    sizes = slim.groupBy("queue", "source").agg(F.sum("size").alias("source_size"))
    targets = source_targets(sizes, weights, share, passes)
    targets = targets.withColumn("queue", F.coalesce(F.concat(F.lit("="), "source"), F.lit(""))).drop("source")
    served = totals_before(slim, "queue", "key", {"size": "sent"}).join(targets, "queue")
    middle = F.col("sent") + F.col("size") / 2
    times = sum(((middle + i * F.col("source_size")) <= F.col("target")).cast("int") for i in range(passes))
    return served.select(F.col("key").alias(key), "size", "source_size", "target",
                         F.when(F.col("size") == 0, 1).otherwise(times).alias("times"),
                         ((F.col("sent") + F.col("size")) / F.col("weight")).alias("finish"))


def mix_documents(docs: DataFrame, key: str = "doc_id", text: str = "text", source: str = "source",
                  weights: tuple[int, ...] = WEIGHTS, share: float = 0.8) -> DataFrame:
    """The documents of the mix, each at most once, sorted over all files by virtual finish time.

    ``key`` must identify a document: rows that repeat one come or go together.
    """
    queue = fair_queue(docs, key, text, source, weights, share, passes=1).where("times > 0")
    order = queue.select(F.col(key).alias("_mix_key"), F.col("finish").alias("_mix_finish")).dropDuplicates(["_mix_key"])
    return (docs.join(order, docs[key].eqNullSafe(F.col("_mix_key"))).orderBy("_mix_finish", "_mix_key")
            .select(*[docs[c] for c in docs.columns]))
