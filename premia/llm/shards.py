"""Sharding by fixed virtual slots.

Every record belongs to one of a fixed number of slots by a hash of its id.  Only the
slots are placed on shards, by a small versioned map, so rebalancing or adding a shard
edits the map and moves whole slots while all other records stay where they are.

A record's size is the UTF-8 length of its text plus one byte, so null and empty texts
count one byte.  Rows with equal ids share a slot, and so do equal texts without ids.
"""

from __future__ import annotations

import heapq

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.utils import AnalysisException

SLOTS = 8192
MAP = "version int, virtual_slot int, shard int"


def slotted(docs: DataFrame, slots: int = SLOTS) -> DataFrame:
    """``doc_id``, ``size``, ``text_crc32`` and ``virtual_slot`` of every record."""
    data = F.coalesce(F.encode("text", "UTF-8"), F.lit(b""))
    return docs.select(
        "doc_id",
        (F.length(data) + 1).cast("long").alias("size"),
        F.crc32(data).alias("text_crc32"),
        # Records without an id are spread by their text.
        F.pmod(F.xxhash64("doc_id", F.when(F.col("doc_id").isNull(), data)), F.lit(slots)).cast("int").alias("virtual_slot"),
    )


def slot_sizes(records: DataFrame) -> dict[int, int]:
    """Bytes per slot: one number per slot, however many records there are."""
    rows = records.groupBy("virtual_slot").agg(F.sum("size").alias("bytes")).collect()
    return {r["virtual_slot"]: r["bytes"] for r in rows}


def first_map(sizes: dict[int, int], shards: int, slots: int = SLOTS) -> dict[int, int]:
    """Place every slot, largest first, on the shard with the fewest bytes so far."""
    load = [(0, shard) for shard in range(shards)]
    placed = {}
    for slot in sorted(range(slots), key=lambda s: (-sizes.get(s, 0), s)):
        held, shard = load[0]
        heapq.heapreplace(load, (held + sizes.get(slot, 0), shard))
        placed[slot] = shard
    return placed


def rebalanced(old: dict[int, int], sizes: dict[int, int], shards: int) -> dict[int, int]:
    """Edit a map for ``shards`` shards, moving slots only out of shards above the mean.

    Slots of removed shards move first; then every shard gives up its smallest slots until
    it is within the mean.  Where shards are added, only those take slots.
    """
    mean = sum(sizes.values()) / shards
    held = {shard: 0 for shard in range(shards)}
    kept, moving = {}, []
    for slot in sorted(old, key=lambda s: (-sizes.get(s, 0), s)):
        size, shard = sizes.get(slot, 0), old[slot]
        if shard < shards and held[shard] + size <= mean:
            held[shard] += size
            kept[slot] = shard
        else:
            moving.append(slot)
    added = held.keys() - set(old.values())
    load = [(size, shard) for shard, size in held.items() if shard in added or not added]
    heapq.heapify(load)
    for slot in moving:
        size, shard = load[0]
        heapq.heapreplace(load, (size + sizes.get(slot, 0), shard))
        kept[slot] = shard
    return kept


def map_table(spark: SparkSession, placed: dict[int, int], version: int) -> DataFrame:
    """A map as rows ``version``, ``virtual_slot``, ``shard``, to be appended to the stored maps."""
    return spark.createDataFrame([(version, s, p) for s, p in sorted(placed.items())], MAP)


def latest_map(maps: DataFrame) -> DataFrame:
    """The newest version in a table of stored maps."""
    newest = maps.agg(F.max("version").alias("version"))
    return maps.join(F.broadcast(newest), "version")


def edit_maps(spark: SparkSession, path: str, sizes: dict[int, int], shards: int) -> int:
    """Store the next version of the map at ``path`` and return its number.

    The first version places all slots anew; every later one edits the newest stored map
    for the present sizes and number of shards.
    """
    try:
        newest = latest_map(spark.read.schema(MAP).parquet(path)).collect()  # one row per slot
    except AnalysisException:
        newest = []
    if newest:
        version = newest[0]["version"] + 1
        placed = rebalanced({r["virtual_slot"]: r["shard"] for r in newest}, sizes, shards)
    else:
        version, placed = 1, first_map(sizes, shards)
    map_table(spark, placed, version).coalesce(1).write.mode("append").parquet(path)
    return version


def assign(records: DataFrame, placed: DataFrame) -> DataFrame:
    """Add each record's ``shard`` and its ``slot``: its place in the shard, gapless from 0.

    Records are ranked inside their virtual slot; the slots before it on the same shard
    give the offset.  The map has one row per virtual slot, a fixed size.
    """
    counts = placed.join(records.groupBy("virtual_slot").agg(F.count("*").alias("held")), "virtual_slot", "left")
    before = Window.partitionBy("shard").orderBy("virtual_slot").rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.select("virtual_slot", "shard", F.coalesce(F.sum("held").over(before), F.lit(0)).alias("offset"))
    inside = Window.partitionBy("virtual_slot").orderBy("doc_id", "size", "text_crc32")
    ranked = records.withColumn("rank", F.row_number().over(inside) - 1)
    return ranked.join(F.broadcast(offsets), "virtual_slot").select(
        "doc_id", "size", "text_crc32", "shard", (F.col("offset") + F.col("rank")).cast("long").alias("slot"), "virtual_slot"
    )
