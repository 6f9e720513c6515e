"""Dealing documents to shards through a fixed number of virtual slots.

Every record hashes into one of a few thousand slots.  Which shard a slot
belongs to stands in a small versioned map; rebalancing edits the map and
moves whole slots, and no record is hashed anew.
"""

from __future__ import annotations

import heapq

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from changefold.session import checkpointed
from changefold.sources.tables import is_complete, path_exists

SLOTS = 4096


def slotted(documents: DataFrame, slots: int = SLOTS) -> DataFrame:
    """``doc_id``, size (UTF-8 bytes and one for the record), checksum and slot of each document."""
    text = F.coalesce("text", F.lit("")).cast("binary")
    return documents.select(
        "doc_id",
        (F.octet_length(text) + 1).cast("long").alias("size"),
        F.crc32(text).alias("text_crc32"),
        F.pmod(F.xxhash64("doc_id", "text"), F.lit(slots)).cast("int").alias("virtual_slot"),
    )


def slot_sizes(records: DataFrame) -> dict[int, int]:
    """Bytes per slot that has rows: never more entries than slots."""
    return {r[0]: r[1] for r in records.groupBy("virtual_slot").agg(F.sum("size")).collect()}


def deal_slots(sizes: dict[int, int], shards: int, slots: int = SLOTS) -> list[int]:
    """The shard of every slot: the largest slots first, each to the shard with the fewest bytes."""
    shard_of, heap = [0] * slots, [(0, 0, s) for s in range(shards)]
    for slot in sorted(range(slots), key=lambda s: (-sizes.get(s, 0), s)):
        load, count, shard = heapq.heappop(heap)
        shard_of[slot] = shard
        heapq.heappush(heap, (load + sizes.get(slot, 0), count + 1, shard))
    return shard_of


def rebalance(shard_of: list[int], sizes: dict[int, int], shards: int) -> list[int]:
    """The next version of a map for other sizes or another number of shards.

    Slots of shards that are gone go to the emptiest ones.  Then slots move one
    at a time from the fullest to the emptiest shard, as long as that brings
    the two closer; all others stay where they are.
    """
    shard_of, loads = list(shard_of), [0] * shards
    own: list[list[int]] = [[] for _ in range(shards)]
    for slot in sorted(range(len(shard_of)), key=lambda s: (shard_of[s] >= shards, -sizes.get(s, 0), s)):
        if shard_of[slot] >= shards:
            shard_of[slot] = min(range(shards), key=lambda s: (loads[s], len(own[s])))
        loads[shard_of[slot]] += sizes.get(slot, 0)
        own[shard_of[slot]].append(slot)
    while True:
        full, empty = max(range(shards), key=loads.__getitem__), min(range(shards), key=loads.__getitem__)
        gap = loads[full] - loads[empty]
        fits = [s for s in own[full] if 0 < sizes.get(s, 0) < gap]
        if not fits:
            return shard_of
        slot = min(fits, key=lambda s: (abs(gap - 2 * sizes[s]), s))
        own[full].remove(slot)
        own[empty].append(slot)
        shard_of[slot] = empty
        loads[full] -= sizes[slot]
        loads[empty] += sizes[slot]


def save_map(spark: SparkSession, path: str, version: int, shard_of: list[int]) -> None:
    """Write one version of a slot map; an existing version is never changed."""
    rows = spark.createDataFrame(list(enumerate(shard_of)), "virtual_slot int, shard int")
    rows.coalesce(1).write.parquet(f"{path}/version={version}")


def load_map(spark: SparkSession, path: str, version: int) -> DataFrame:
    return spark.read.parquet(f"{path}/version={version}")


def newest_version(spark: SparkSession, path: str) -> int:
    """The last version of the slot map in ``path``; 0 if there is none."""
    version = 0
    while path_exists(spark, f"{path}/version={version + 1}"):
        version += 1
    return version


def shard_documents(documents: DataFrame, path: str, shards: int = 8) -> DataFrame:
    """Every document with its shard and its place in the shard (``slot``, from 0 without gaps).

    Shards come out near equal in bytes.  The slot map is kept in ``path``: a
    first call deals all slots, and each later one moves as few as it needs to
    and saves the map as the next version.  A null text has no bytes; repeated rows share a slot and have
    places of their own; an empty table gives no rows.
    """
    spark = documents.sparkSession
    records = checkpointed(slotted(documents))
    sizes, version = slot_sizes(records), newest_version(spark, path)
    # A version whose writing was cut off is passed over.
    whole = next((v for v in range(version, 0, -1) if is_complete(spark, f"{path}/version={v}")), 0)
    if whole:
        shard_of = rebalance([r.shard for r in load_map(spark, path, whole).orderBy("virtual_slot").collect()], sizes, shards)
    else:
        shard_of = deal_slots(sizes, shards)
    save_map(spark, path, version + 1, shard_of)
    counts = load_map(spark, path, version + 1).join(records.groupBy("virtual_slot").count(), "virtual_slot")
    before = Window.partitionBy("shard").orderBy("virtual_slot").rowsBetween(Window.unboundedPreceding, -1)
    starts = counts.withColumn("start", F.coalesce(F.sum("count").over(before), F.lit(0))).drop("count")
    within = Window.partitionBy("virtual_slot").orderBy("doc_id", "text_crc32", "size")
    # The map has one row per slot, so its size is bounded whatever the corpus.
    return records.withColumn("place", F.row_number().over(within) - 1).join(F.broadcast(starts), "virtual_slot").select(
        "doc_id", "size", "text_crc32", "shard", (F.col("start") + F.col("place")).cast("long").alias("slot"), "virtual_slot"
    )
