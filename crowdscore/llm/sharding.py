"""Shards of near-equal size over fixed virtual slots.

Records are hashed into a few thousand slots that never change. A small map says which
shard each slot belongs to. Filling shards evenly, adding one or evening them out later
only edits the map, and every edit is stored as a new version beside the old ones.
"""

from __future__ import annotations

import heapq

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from crowdscore.llm.tables import keep, table
from crowdscore.session import list_folders, new_work_folder, path_exists

SLOTS = 4096
MAP_SCHEMA = "virtual_slot int, shard int"


def record_size(text: Column) -> Column:
    """UTF-8 bytes of the text plus one, as a long; a null text has no bytes."""
    return (F.coalesce(F.octet_length(text), F.lit(0)) + 1).cast("long")


def text_crc(text: Column) -> Column:
    """CRC-32 of the text's UTF-8 bytes; a null text reads as empty."""
    return F.crc32(F.coalesce(text, F.lit("")).cast("binary"))


def virtual_slot(doc_id: Column, crc: Column, slots: int = SLOTS) -> Column:
    """The slot a record always falls into. The text takes part, so rows without an id spread too."""
    return F.pmod(F.xxhash64(doc_id, crc), F.lit(slots)).cast("int")


def assign_slots(sizes: dict[int, int], shards: int, current: dict[int, int] | None = None) -> dict[int, int]:
    """Slot to shard. Slots stay in their current shard unless it is over the mean size.

    Slots without a shard, and those that full shards give up, go largest first to the
    least filled shard.
    """
    current = {s: k for s, k in (current or {}).items() if k < shards}
    filled = [0] * shards
    for slot, shard in current.items():
        filled[shard] += sizes.get(slot, 0)
    mean = sum(sizes.values()) / shards
    result = {}
    for slot, shard in sorted(current.items(), key=lambda x: (-sizes.get(x[0], 0), x[0])):
        if filled[shard] - sizes.get(slot, 0) >= mean:
            filled[shard] -= sizes.get(slot, 0)
        else:
            result[slot] = shard
    heap = [(size, shard) for shard, size in enumerate(filled)]
    heapq.heapify(heap)
    for slot in sorted(sizes.keys() - result.keys(), key=lambda s: (-sizes[s], s)):
        size, shard = heapq.heappop(heap)
        result[slot] = shard
        heapq.heappush(heap, (size + sizes[slot], shard))
    return result


def newest_version(spark: SparkSession, path: str) -> int:
    """The number of the newest complete version of the map under path; 0 if there is none."""
    done = [p for p in list_folders(spark, path) if path_exists(spark, f"{p}/_SUCCESS")]
    return max((int(p.rpartition("version=")[2]) for p in done), default=0)


def save_map(spark: SparkSession, path: str, assigned: dict[int, int]) -> int:
    """Store the map as the next version under path; returns its number."""
    version = newest_version(spark, path) + 1
    # A version that was never completed is written anew.
    spark.createDataFrame(sorted(assigned.items()), MAP_SCHEMA).coalesce(1).write.mode("overwrite").parquet(f"{path}/version={version}")
    return version


def load_map(spark: SparkSession, path: str, version: int) -> DataFrame:
    """One version of the map: virtual_slot, shard."""
    return spark.read.schema(MAP_SCHEMA).parquet(f"{path}/version={version}")


def _slot_totals(rows: DataFrame, slots: int) -> dict[int, tuple[int, int]]:
    """Bytes and rows of each slot; one row per slot reaches the driver."""
    found = {r[0]: (r[1], r[2]) for r in rows.groupBy("virtual_slot").agg(F.sum("size"), F.count("*")).collect()}
    return {s: found.get(s, (0, 0)) for s in range(slots)}


def _edited_map(spark: SparkSession, sizes: dict[int, int], shards: int, path: str | None) -> DataFrame:
    """The map under path edited for the slots' present sizes and stored as its next version."""
    path = path or new_work_folder(spark, "slot-map")
    newest = newest_version(spark, path)
    current = {r.virtual_slot: r.shard for r in load_map(spark, path, newest).collect()} if newest else None
    if current and current.keys() != sizes.keys():
        raise ValueError(f"the map under {path} has {len(current)} slots and not {len(sizes)}")
    return load_map(spark, path, save_map(spark, path, assign_slots(sizes, shards, current)))


def shard_documents(docs: DataFrame, shards: int = 16, slots: int = SLOTS, map_path: str | None = None) -> DataFrame:
    """Every row of docs with one more column, `shard`; a column of that name is replaced.

    map_path names the folder of the slot map. If a map is there, its newest version is
    edited, so that a grown corpus or another number of shards moves few slots; otherwise the
    first version is made. Without a path, a new map is made for this run.

    Shards get near-equal numbers of bytes. Equal rows share a slot, nulls in any column are fine.
    """
    spark = docs.sparkSession
    slot = virtual_slot(F.col("doc_id"), text_crc(F.col("text")), slots)
    totals = _slot_totals(docs.select(slot.alias("virtual_slot"), record_size(F.col("text")).alias("size")), slots)
    placement = _edited_map(spark, {s: t[0] for s, t in totals.items()}, shards, map_path)
    names = [F.col(f"`{c}`") for c in docs.columns if c != "shard"]
    row = F.struct(*names).alias("row")
    placed = docs.select(row, slot.alias("virtual_slot")).join(F.broadcast(placement), "virtual_slot")
    return placed.select("row.*", "shard")


def shard_addresses(docs: DataFrame, shards: int = 16, slots: int = SLOTS, map_path: str | None = None) -> DataFrame:
    """Where each record goes: its shard and its place in it. map_path is that of shard_documents.

    One row per input row: doc_id, size, text_crc32, law (`bytes`: shards of near-equal
    size), shard, slot (the record's place in its shard, from 0 without gaps), grown_shard
    (null, as growing edits the map by size) and virtual_slot.
    """
    spark = docs.sparkSession
    crc = text_crc(F.col("text"))
    rows = keep(
        docs.select(
            F.col("doc_id").cast("long"),
            record_size(F.col("text")).alias("size"),
            crc.alias("text_crc32"),
            virtual_slot(F.col("doc_id"), crc, slots).alias("virtual_slot"),
        ),
        "records",
    )
    totals = _slot_totals(rows, slots)
    placement = _edited_map(spark, {s: t[0] for s, t in totals.items()}, shards, map_path)
    counts = spark.createDataFrame([(s, t[1]) for s, t in totals.items()], "virtual_slot int, n long")
    before = Window.partitionBy("shard").orderBy("virtual_slot").rowsBetween(Window.unboundedPreceding, -1)
    firsts = placement.join(F.broadcast(counts), "virtual_slot").select(
        "virtual_slot", "shard", F.coalesce(F.sum("n").over(before), F.lit(0)).alias("first")
    )
    within = Window.partitionBy("virtual_slot").orderBy("doc_id", "text_crc32", "size")
    return (
        rows.withColumn("place", F.row_number().over(within) - 1)
        .join(F.broadcast(firsts), "virtual_slot")
        .select(
            "doc_id",
            "size",
            "text_crc32",
            F.lit("bytes").alias("law"),
            "shard",
            (F.col("first") + F.col("place")).cast("long").alias("slot"),
            F.lit(None).cast("int").alias("grown_shard"),
            "virtual_slot",
        )
    )


def shard_report(spark: SparkSession, folder: str) -> DataFrame:
    """Addresses of the folder's documents in 16 shards."""
    return shard_addresses(table(spark, folder, "documents"))
