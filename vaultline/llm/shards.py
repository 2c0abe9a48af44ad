"""Resharding documents with the fewest moved bytes.

The old shards' sizes are supplies and the new shards' capacities demands of a flow network in which a byte that
stays costs nothing and a byte that moves costs one. The cheapest flow tells how many bytes go from which old
shard to which new one; each old shard is then cut at document boundaries accordingly.
"""

from __future__ import annotations

import math
import uuid

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from vaultline.llm.running import settled, totals_before
from vaultline.session import COMPRESSION, shared_dir


def cheapest_flow(supply: list[int], capacity: list[int], cost: list[list[int]]) -> list[list[int]]:
    """Amounts from each supply to each capacity that place all supplies at the least total cost.

    Successive shortest paths with residual edges. The network has a node for each shard, never for a document.
    Capacities must hold all supplies.
    """
    if sum(supply) > sum(capacity):
        raise ValueError("the new shards can't hold the old ones")
    flow = [[0] * len(capacity) for _ in supply]
    left, room = list(supply), list(capacity)
    while any(left):
        near = [0 if x else math.inf for x in left]  # cost from an open supply to each supply, then to each capacity
        far, via, back = [math.inf] * len(capacity), [-1] * len(capacity), [-1] * len(supply)
        changed = True
        while changed:
            changed = False
            for i, start in enumerate(near):
                for j in range(len(capacity)):
                    if start + cost[i][j] < far[j]:
                        far[j], via[j], changed = start + cost[i][j], i, True
            for j, start in enumerate(far):
                for i in range(len(supply)):
                    if flow[i][j] and start - cost[i][j] < near[i]:
                        near[i], back[i], changed = start - cost[i][j], j, True
        end = min((j for j, x in enumerate(room) if x), key=lambda j: far[j])
        path, j = [], end
        while True:
            i = via[j]
            path.append((i, j, 1))
            if back[i] < 0:
                break
            j = back[i]
            path.append((i, j, -1))
        amount = min(left[i], room[end], *[flow[a][b] for a, b, sign in path if sign < 0])
        for a, b, sign in path:
            flow[a][b] += sign * amount
        left[i] -= amount
        room[end] -= amount
    return flow


def document_bytes(text: str) -> Column:
    """UTF-8 bytes of the text, none for null, and one for the record itself."""
    return (F.coalesce(F.octet_length(F.col(text)), F.lit(0)) + 1).cast("long")


def shard_by_source(source: Column, shards: int) -> Column:
    """The shard of a layout that keeps the documents of a source together; null counts as an empty name."""
    return (F.crc32(F.coalesce(source.cast("string"), F.lit(""))) % shards).cast("int")


def reshard(docs: DataFrame, old_shard: Column, shards: int = 16, key: str = "doc_id",
            text: str = "text", row: str | None = None) -> DataFrame:
    """Place every document in one of ``shards`` shards of nearly equal bytes, moving as few bytes as possible.

    ``old_shard`` gives a document's present shard, from 0; shards from ``shards`` on are dissolved. Only one size
    for each old shard reaches the driver. Returns ``key``, size, text_crc32, old_shard, shard and slot, the
    document's place in its shard. Null texts count one byte; an empty table gives an empty result. If ``key`` may repeat,
    ``row`` names a column that tells the rows apart; it is returned too.
    """
    also = [row] if row else []
    slim = settled(docs.select(F.col(key).alias("key"), document_bytes(text).alias("size"),
                               F.crc32(F.coalesce(F.col(text), F.lit(""))).alias("text_crc32"),
                               old_shard.cast("int").alias("old_shard"), *also))
    sizes = {r[0]: r[1] for r in slim.groupBy("old_shard").agg(F.sum("size")).collect()}
    olds, total = sorted(sizes), sum(sizes.values())
    capacity = [total * (j + 1) // shards - total * j // shards for j in range(shards)]
    flow = cheapest_flow([sizes[i] for i in olds], capacity, [[int(i != j) for j in range(shards)] for i in olds])
    cuts = []
    for i, amounts in zip(olds, flow):
        at = 0
        # What stays comes first, so that a shard's own documents keep their order.
        for j in sorted(range(shards), key=lambda j: (j != i, j)):
            if amounts[j]:
                cuts.append((i, at, at + amounts[j], j))
                at += amounts[j]
    plan = docs.sparkSession.createDataFrame(cuts, "old_shard int, first long, last long, shard int")
    middle = F.col("before") + F.shiftright("size", 1)
    placed = (totals_before(slim, "old_shard", "key", {"size": "before"})
              # One row for each flow between two shards, whatever the number of documents.
              .join(F.broadcast(plan), "old_shard").where((middle >= F.col("first")) & (middle < F.col("last")))
              .select("key", "size", "text_crc32", "old_shard", "shard", F.lit(1).alias("one"), *also))
    return totals_before(settled(placed), "shard", "key", {"one": "slot"}).select(
        F.col("key").alias(key), "size", "text_crc32", "old_shard", "shard", F.col("slot").cast("long").alias("slot"), *also)


def write_changed_shards(docs: DataFrame, placed: DataFrame, folder: str, shards: int,
                         key: str = "doc_id", old_shard: Column | None = None) -> list[int]:
    """Write the new shards that gain or lose a document to ``folder``, one subfolder each; returns their numbers.

    ``placed`` is the result of ``reshard`` into ``shards`` shards. The files of all other shards below that number stay
    valid as they are. A returned shard without a subfolder is empty now. ``key`` must identify a row; one may be null.
    Texts are shuffled once, to meet their places: each task writes a file, in the order of the slots, for every shard that it
    has documents of. With the ``old_shard`` that ``reshard`` was given, only documents of changing shards are shuffled.
    """
    moves = placed.where("shard != old_shard").select("shard", "old_shard").distinct().collect()
    changed = sorted({r["shard"] for r in moves} | {r["old_shard"] for r in moves if r["old_shard"] < shards})
    places = placed.where(F.col("shard").isin(changed)).select(F.col(key).alias("_key"), "shard", "slot")
    if old_shard is not None:
        docs = docs.where(old_shard.isin(changed) | (old_shard >= shards))
    (docs.join(places, docs[key].eqNullSafe(F.col("_key"))).select(*[docs[c] for c in docs.columns], "shard", "slot")
     .sortWithinPartitions("shard", "slot")
     .write.option("compression", COMPRESSION).partitionBy("shard").parquet(folder))
    return changed


def move_documents(docs: DataFrame, placed: DataFrame, shards: int, row: str, old_shard: Column | None = None) -> DataFrame:
    """The documents with shard and slot, after the move that ``reshard`` planned in ``placed``.

    Shards that change are written to a new folder in the shared folder and read from there; the others are read where
    they are. ``row`` must identify a row of both frames. ``old_shard``, as given to ``reshard``, keeps the documents of
    changed shards from being shuffled again with those of the others.
    """
    folder = f"{shared_dir(docs.sparkSession)}/shards-{uuid.uuid4().hex}"
    changed = write_changed_shards(docs, placed, folder, shards, row, old_shard)
    rest = docs if old_shard is None else docs.where(~old_shard.isin(changed) & (old_shard < shards))
    same = rest.join(placed.where(~F.col("shard").isin(changed)).select(row, "shard", "slot"), row)
    if not changed:
        return same
    moved = docs.sparkSession.read.schema(same.schema).parquet(folder).select(same.columns)
    return moved if len(changed) == shards else moved.union(same)
