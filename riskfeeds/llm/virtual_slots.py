"""Shards of near equal size through a fixed number of virtual slots.

A record's hash decides its slot for good. A small table maps slots to shards; growing or
rebalancing edits that table and moves whole slots, so most records stay where they are.
"""

import os
from bisect import bisect_left, insort
from collections.abc import Mapping

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import Window
from pyspark.sql import functions as F

from riskfeeds.llm.tables import written

#: Far more slots than shards, and few enough for the map to stay a small table.
SLOTS = 4096


def rebalance(loads: Mapping[int, int], shard_of: Mapping[int, int], shards: int) -> dict[int, int]:
    """A new map of slots to shards: slots move from the fullest to the emptiest shard as
    long as a move brings the two closer. ``loads`` holds the bytes of each slot that has
    any; slots of shards that no longer exist move first."""
    moved = {slot: shard for slot, shard in shard_of.items() if shard < shards}
    held: list[list[tuple[int, int]]] = [[] for _ in range(shards)]
    for slot, shard in moved.items():
        insort(held[shard], (loads.get(slot, 0), slot))
    total = [sum(load for load, _ in own) for own in held]
    for slot in sorted(set(shard_of) - set(moved), key=lambda s: (-loads.get(s, 0), s)):
        shard = total.index(min(total))
        moved[slot] = shard
        insort(held[shard], (loads.get(slot, 0), slot))
        total[shard] += loads.get(slot, 0)
    while True:
        full, empty = total.index(max(total)), total.index(min(total))
        gap = total[full] - total[empty]
        at = bisect_left(held[full], (gap / 2, -1))
        near = [own for own in held[full][max(0, at - 1) : at + 1] if 0 < own[0] < gap]
        if not near:
            return moved
        load, slot = min(near, key=lambda own: (abs(own[0] - gap / 2), own))
        held[full].remove((load, slot))
        insort(held[empty], (load, slot))
        total[full] -= load
        total[empty] += load
        moved[slot] = empty


def save_map(spark: SparkSession, folder: str, version: int, shard_of: Mapping[int, int]) -> None:
    """Adds a version of the slot map; earlier versions stay readable."""
    rows = spark.createDataFrame(sorted(shard_of.items()), "slot int, shard int").coalesce(1)
    rows.write.parquet(os.path.join(folder, f"version={version}"))


def load_map(spark: SparkSession, folder: str, version: int) -> dict[int, int]:
    rows = spark.read.schema("slot int, shard int").parquet(os.path.join(folder, f"version={version}"))
    return {row.slot: row.shard for row in rows.collect()}


def latest_version(spark: SparkSession, folder: str) -> int:
    """The newest version of the slot map in ``folder``, or 0 where there is none yet."""
    try:
        saved = spark.read.schema("slot int, shard int, version int").parquet(folder)
    except AnalysisException as err:
        if err.getCondition() != "PATH_NOT_FOUND":
            raise
        return 0
    return saved.agg(F.max("version")).first()[0] or 0


def assign_shards(docs: DataFrame, shards: int, folder: str, slots: int = SLOTS, maps: str | None = None) -> DataFrame:
    """One row for each row of ``docs`` (doc_id, text): its size (bytes of the text plus one),
    the text's CRC-32, its virtual slot, its shard, and its place in the shard, from 0 without gaps.

    ``maps`` holds the versions of the slot map from run to run (default: ``folder``/slot_map). The latest
    is edited for the bytes that the slots hold now and for the number of shards, and saved as the
    next, so a run after more documents or with another shard moves few of them; the number of
    slots stays that of the first run. Without a map, slots are first dealt out in turn. Null texts
    count as empty. Rows without doc_id are spread by their text. Repeated rows share a slot
    and have places of their own.
    """
    spark = docs.sparkSession
    maps = maps or os.path.join(folder, "slot_map")
    version = latest_version(spark, maps)
    if not version:
        version = 1
        save_map(spark, maps, version, {slot: slot % shards for slot in range(slots)})
    before = load_map(spark, maps, version)
    slots = len(before)
    text = F.coalesce("text", F.lit(""))
    rows = written(
        docs.select("doc_id", (F.octet_length(text) + 1).cast("bigint").alias("size"), F.crc32(text).alias("text_crc32"))
        .withColumn("virtual_slot", F.pmod(F.xxhash64(F.coalesce("doc_id", "text_crc32")), F.lit(slots)).cast("int")),
        os.path.join(folder, "rows"),
    )
    measured = rows.groupBy("virtual_slot").agg(F.sum("size").alias("size"), F.count(F.lit(1)).alias("n")).collect()
    shard_of = rebalance({row.virtual_slot: row["size"] for row in measured}, before, shards)
    save_map(spark, maps, version + 1, shard_of)
    filled, bases = [0] * shards, []
    for row in sorted(measured, key=lambda row: row.virtual_slot):
        shard = shard_of[row.virtual_slot]
        bases.append((row.virtual_slot, shard, filled[shard]))
        filled[shard] += row.n
    places = F.broadcast(spark.createDataFrame(bases, "virtual_slot int, shard int, base bigint"))  # at most a row for each slot
    in_slot = F.row_number().over(Window.partitionBy("virtual_slot").orderBy("doc_id", "text_crc32"))
    return rows.withColumn("nth", in_slot).join(places, "virtual_slot").select(
        "doc_id", "size", "text_crc32", "virtual_slot", "shard", (F.col("base") + F.col("nth") - 1).alias("place")
    )
