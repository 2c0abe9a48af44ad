"""Connected components of graphs of any size."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from vaultline.llm.running import settled


def components(edges: DataFrame) -> DataFrame:
    """Each node of the edges (a, b) with the smallest node of its component, as columns node and root.

    Every round links the neighbours of a node to the smallest of them, first the larger neighbours and then the
    smaller ones, until only stars around the smallest nodes are left. The number of rounds grows with the
    logarithm of the longest path. A node's neighbours stream past in ascending order, so no task holds all of them.
    Edges from a node to itself only name the node.
    """
    by_node = Window.partitionBy("a").orderBy("b")
    smallest = F.first("b").over(by_node.rowsBetween(Window.unboundedPreceding, Window.currentRow))
    edges = settled(edges)
    nodes = edges.select(F.col("a").alias("node")).union(edges.select("b")).distinct()
    links = edges.where("a != b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
    state = None
    while True:
        both = links.select(F.explode(F.array(F.struct("a", "b"), F.struct(F.col("b").alias("a"), F.col("a").alias("b"))))
                            .alias("link")).select("link.*")
        larger = (both.select("a", "b", F.least("a", smallest).alias("low")).where("b > a")
                  .select(F.col("b").alias("a"), F.col("low").alias("b")))
        # The first neighbour stands for the node itself; repeats of a neighbour go.
        links = settled(larger.select("a", "b", smallest.alias("low"), F.lag("b").over(by_node).alias("last"))
                        .where("last is null or last != b")
                        .select(F.when(F.col("last").isNull(), F.col("a")).otherwise(F.col("b")).alias("a"),
                                F.col("low").alias("b")))
        before, state = state, links.agg(F.count("*"), F.sum(F.hash("a", "b").cast("long"))).first()
        if state == before:
            break
    return nodes.join(links.toDF("node", "root"), "node", "left").select("node", F.coalesce("root", "node").alias("root"))
