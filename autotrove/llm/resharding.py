"""Moving a sharded corpus to new shard sizes with the least data moved.

Shards and their new capacities form a flow network: a byte that stays costs
nothing, a moved byte costs one.  The cheapest flow therefore keeps in every
shard as much as old size and new capacity both allow, and sends each surplus
to the shards with room.  Small blocks of documents carry that flow, and only
shards that gain or lose a block are written again.
"""

from __future__ import annotations

import heapq
from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from autotrove.llm.tables import numbered_within
from autotrove.session import scratch_path

SHARDS = 8

# Blocks that each old shard is cut into; the table of all blocks is what the plan is made from.
BLOCKS = 1024


def cheapest_flow(sizes: Sequence[int], capacities: Sequence[int]) -> dict[tuple[int, int], int]:
    """Bytes to move from one shard to another: {(old, new): bytes}, the least possible in total.

    Every byte that exceeds its shard's capacity has to move, and no other does,
    whichever way surpluses and free room are paired.
    """
    surplus = [[s - c, i] for i, (s, c) in enumerate(zip(sizes, capacities)) if s > c]
    room = [[c - s, i] for i, (s, c) in enumerate(zip(sizes, capacities)) if c > s]
    moves = {}
    while surplus and room:
        amount = min(surplus[-1][0], room[-1][0])
        moves[surplus[-1][1], room[-1][1]] = amount
        for side in (surplus, room):
            side[-1][0] -= amount
            if not side[-1][0]:
                side.pop()
    return moves


def plan_transfers(blocks: Mapping[tuple[int, int], int], capacities: Sequence[int]) -> dict[tuple[int, int], int]:
    """The new shard of every block that moves: {(old shard, block): new shard}.

    A flow is filled with the largest blocks that still fit, so what it misses
    is less than the smallest block left behind.  What all flows miss is made
    up by small blocks from the fullest to the emptiest shard while that helps.
    """
    sizes = [0] * len(capacities)
    held: list[list[tuple[int, int]]] = [[] for _ in capacities]
    for (old, block), size in sorted(blocks.items()):
        sizes[old] += size
        held[old].append((size, block))
    moved = {}
    for (old, new), amount in cheapest_flow(sizes, capacities).items():
        stay = []
        for size, block in sorted(held[old], reverse=True):
            if size <= amount:
                moved[old, block] = new
                amount -= size
                sizes[old] -= size
                sizes[new] += size
            else:
                stay.append((size, block))
        held[old] = stay
    for blocks_left in held:
        heapq.heapify(blocks_left)
    while True:
        over = [s - c for s, c in zip(sizes, capacities)]
        old, new = over.index(max(over)), over.index(min(over))
        if not held[old] or held[old][0][0] >= over[old] - over[new]:
            return moved
        size, block = heapq.heappop(held[old])
        moved[old, block] = new
        sizes[old] -= size
        sizes[new] += size


def reshard(docs: DataFrame, old_shard: Column, folder: str, shares: Sequence[float] = (1,) * SHARDS,
            id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """(id, size, text, old_shard, shard) of every row of ``docs``; changed shards are stored under ``folder``.

    ``old_shard`` numbers the present shards from 0, null counting as 0, and
    ``shares`` gives the new shards' capacities as shares of the whole.  A
    document's size is its text in UTF-8 and one byte; a null text has none.
    Rows that repeat an id, or have none, are placed together.
    """
    spark = docs.sparkSession
    block = F.pmod(F.xxhash64("id"), F.lit(BLOCKS)).cast("int")
    rows = docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).alias("text"),
                       F.coalesce(old_shard, F.lit(0)).cast("int").alias("old_shard"))
    rows = rows.select("id", (F.coalesce(F.octet_length("text"), F.lit(0)) + F.lit(1)).cast("long").alias("size"),
                       "text", "old_shard", block.alias("block"))
    blocks = {(r.old_shard, r.block): r.bytes
              for r in rows.groupBy("old_shard", "block").agg(F.sum("size").alias("bytes")).toLocalIterator()}
    total = sum(blocks.values())
    capacities = [int(total * share / sum(shares)) for share in shares]
    capacities[0] += total - sum(capacities)
    # Old shards beyond the new ones have no capacity and are emptied.
    capacities += [0] * (1 + max((old for old, _ in blocks), default=0) - len(capacities))
    moves = plan_transfers(blocks, capacities)
    # At most BLOCKS rows for each old shard.
    plan = spark.createDataFrame([(old, b, new) for (old, b), new in moves.items()], "old_shard int, block int, moved_to int")
    placed = rows.join(F.broadcast(plan), ["old_shard", "block"], "left").select(
        "id", "size", "text", "old_shard", F.coalesce("moved_to", "old_shard").alias("shard"))
    changed = sorted({s for (old, _), new in moves.items() for s in (old, new)})
    if not changed:
        return placed
    affected = F.col("shard").isin(changed)
    (placed.where(affected).repartitionByRange("shard", "id").sortWithinPartitions("shard", "id")
     .write.partitionBy("shard").parquet(folder))
    written = spark.read.schema(placed.schema).parquet(folder).select(placed.columns)
    return written if len(changed) == len(capacities) else written.unionByName(placed.where(~affected))


def resharded_documents(spark, data_dir: str) -> DataFrame:
    """Documents kept in shards by source, which differ widely in size, moved to eight shards of equal size."""
    by_source = F.pmod(F.xxhash64("source"), F.lit(SHARDS))
    placed = reshard(spark.read.parquet(f"{data_dir}/documents.parquet"), by_source, scratch_path(spark, "shards"))
    rows = placed.select(F.col("id").alias("doc_id"), "size", F.crc32(F.encode(F.coalesce("text", F.lit("")), "UTF-8")).alias("text_crc32"),
                         F.lit("bytes").alias("law"), "shard", "old_shard")
    return numbered_within(spark, rows, "shard", ["doc_id", "text_crc32"], "slot").select(
        "doc_id", "size", "text_crc32", "law", "shard", "slot", F.lit(None).cast("int").alias("grown_shard"), "old_shard")
