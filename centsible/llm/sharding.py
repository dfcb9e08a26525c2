"""Shards of near equal size through fixed virtual slots.

Records hash into thousands of slots, which never change. A small versioned map
says which shard holds each slot. To rebalance, or to go to another number of
shards, one edits the map: whole slots move and all other records stay where
they are. The map is built from bytes per slot, an aggregate of fixed size.
"""

from __future__ import annotations

import heapq

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from centsible.llm.staging import read_table, stage

SLOTS = 4096
SLOT_MAP = "version int, virtual_slot int, shard int, bytes long"


def edit_map(slot_bytes: dict[int, int], shards: int, current: dict[int, int] | None = None, slots: int = SLOTS) -> dict[int, int]:
    """A new slot-to-shard map with near equal bytes; slots keep their shard in ``current`` where they can.

    Shards above the mean give up their smallest slots that bring them down to
    it. What is free then goes to the lightest shard, largest slot first.
    """
    held: list[list[tuple[int, int]]] = [[] for _ in range(shards)]
    free = []
    for slot in range(slots):
        size, shard = slot_bytes.get(slot, 0), (current or {}).get(slot)
        (free if shard is None or shard >= shards else held[shard]).append((size, slot))
    mean = sum(slot_bytes.values()) / shards
    load = [sum(size for size, _ in own) for own in held]
    for shard, own in enumerate(held):
        own.sort(reverse=True)
        while own and load[shard] > mean:
            size, slot = own.pop()
            load[shard] -= size
            free.append((size, slot))
    out = {slot: shard for shard, own in enumerate(held) for _, slot in own}
    lightest = [(total, shard) for shard, total in enumerate(load)]
    heapq.heapify(lightest)
    for size, slot in sorted(free, key=lambda x: (-x[0], x[1])):
        total, shard = heapq.heappop(lightest)
        out[slot] = shard
        heapq.heappush(lightest, (total + size, shard))
    return out


def with_slots(docs: DataFrame, slots: int = SLOTS) -> DataFrame:
    """doc_id, size, text_crc32 and virtual_slot of every row.

    The slot hangs on doc_id and text only, so copies under other ids spread out.
    """
    text = F.coalesce(F.col("text").cast("string"), F.lit(""))
    return docs.select(
        F.col("doc_id").cast("long").alias("doc_id"),
        (F.octet_length(text) + 1).cast("long").alias("size"),
        F.crc32(text).alias("text_crc32"),
        F.pmod(F.xxhash64("doc_id", text), F.lit(slots)).cast("int").alias("virtual_slot"),
    )


def next_map(sized: DataFrame, shards: int, current: DataFrame | None = None, slots: int = SLOTS) -> DataFrame:
    """The next version of the slot map, for rows with virtual_slot and size.

    ``current`` is the table of all versions so far; only its latest is read.
    Append the result to that table. At most ``slots`` rows reach the driver.
    """
    latest, version = {}, 0
    if current is not None:
        version = current.agg(F.coalesce(F.max("version"), F.lit(0))).first()[0]
        latest = {r["virtual_slot"]: r["shard"] for r in current.where(F.col("version") == version).collect()}
    size = {r[0]: r[1] for r in sized.groupBy("virtual_slot").agg(F.sum("size")).collect()}
    edited = edit_map(size, shards, latest, slots)
    rows = [(version + 1, slot, shard, size.get(slot, 0)) for slot, shard in sorted(edited.items())]
    return sized.sparkSession.createDataFrame(rows, SLOT_MAP)


def place(sized: DataFrame, slot_map: DataFrame) -> DataFrame:
    """Give every row its shard and its place there (slot: 0, 1, 2, ... in each shard).

    Places are numbered within virtual slots, which spread over all tasks, and
    shifted by the row counts of the shard's earlier slots.
    """
    counts = sized.groupBy("virtual_slot").agg(F.count("*").alias("rows"))
    earlier = Window.partitionBy("shard").orderBy("virtual_slot").rowsBetween(Window.unboundedPreceding, -1)
    starts = slot_map.join(counts, "virtual_slot").select(
        "virtual_slot", "version", "shard", F.coalesce(F.sum("rows").over(earlier), F.lit(0)).alias("start")
    )
    own = F.row_number().over(Window.partitionBy("virtual_slot").orderBy("doc_id", "text_crc32", "size"))
    numbered = sized.withColumn("own", own)
    # One row per virtual slot, SLOTS at most.
    return numbered.join(F.broadcast(starts), "virtual_slot").withColumn("slot", F.col("start") + F.col("own") - 1).drop("own", "start")


def shard_documents(docs: DataFrame, shards: int = 8, slot_maps: DataFrame | None = None) -> DataFrame:
    """Deal all rows to ``shards`` shards of near equal bytes.

    Returns doc_id, size (UTF-8 bytes of the text and 1 more), text_crc32, law
    ("bytes"), shard, slot (the row's place in its shard), grown_shard (null:
    under this law a new shard takes slots chosen by size), virtual_slot and
    map_version. ``slot_maps`` holds the versions so far, if any.

    A null text has no bytes. Rows that repeat doc_id and text share a virtual slot,
    and so a shard. A null doc_id is hashed by its text. An empty table gives no rows.
    """
    sized = stage(with_slots(docs), "shard-slots")
    placed = place(sized, next_map(sized, shards, slot_maps))
    return placed.select(
        "doc_id",
        "size",
        "text_crc32",
        F.lit("bytes").alias("law"),
        "shard",
        "slot",
        F.lit(None).cast("int").alias("grown_shard"),
        "virtual_slot",
        F.col("version").alias("map_version"),
    )


def sharded_documents(spark: SparkSession, folder: str) -> DataFrame:
    """The whole corpus in eight shards."""
    return shard_documents(read_table(spark, folder, "documents"))
