"""Shards of near-equal size by way of a fixed number of virtual slots.

A record's slot is a hash of its doc_id and never changes. A map, kept as a
versioned table, says which shard holds each slot. Only the map is edited when
the data or the number of shards changes, so whole slots move and as few of them
as balance needs.
"""

from __future__ import annotations

import heapq

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from claimlens.session import run_folder

#: Slots in every map. The map is small enough to edit in one place whatever the data's size.
SLOTS = 8192
#: A record's length and checksum, stored beside its text.
RECORD_BYTES = 8


def record_size(text: Column) -> Column:
    """Bytes that a record takes: its UTF-8 text, if any, and a fixed header."""
    return (F.coalesce(F.octet_length(text), F.lit(0)) + RECORD_BYTES).cast("long")


def slot_of(doc_id: Column) -> Column:
    return F.pmod(F.xxhash64(doc_id), F.lit(SLOTS)).cast("int")


def balanced(sizes: dict[int, int], shards: int, before: dict[int, int] | None = None) -> dict[int, int]:
    """Assign every slot to a shard so that the shards' sizes are near equal.

    Without an earlier map, slots go to the emptiest shard, largest first. With
    one, slots stay where they are unless their shard is gone, and then move from
    the fullest shard to the emptiest while that brings the two closer together.
    """
    slots = sorted(range(SLOTS), key=lambda slot: (-sizes.get(slot, 0), slot))
    placed = {slot: shard for slot, shard in (before or {}).items() if shard < shards}
    load = [0] * shards
    for slot, shard in placed.items():
        load[shard] += sizes.get(slot, 0)
    heap = [(size, shard) for shard, size in enumerate(load)]
    heapq.heapify(heap)
    for slot in slots:
        if slot not in placed:
            size, shard = heapq.heappop(heap)
            placed[slot] = shard
            heapq.heappush(heap, (size + sizes.get(slot, 0), shard))
    return _evened(placed, sizes, shards)


def _evened(placed: dict[int, int], sizes: dict[int, int], shards: int) -> dict[int, int]:
    """Move slots from the fullest shard to the emptiest until no move narrows their gap."""
    held: list[set[int]] = [set() for _ in range(shards)]
    for slot, shard in placed.items():
        held[shard].add(slot)
    load = [sum(sizes.get(slot, 0) for slot in own) for own in held]
    while True:
        full, empty = max(range(shards), key=load.__getitem__), min(range(shards), key=load.__getitem__)
        gap = load[full] - load[empty]
        movable = [slot for slot in held[full] if 0 < sizes.get(slot, 0) < gap]
        if not movable:
            return {slot: shard for shard, own in enumerate(held) for slot in own}
        slot = min(movable, key=lambda s: (abs(2 * sizes[s] - gap), s))
        held[full].remove(slot)
        held[empty].add(slot)
        load[full] -= sizes[slot]
        load[empty] += sizes[slot]


def slot_sizes(docs: DataFrame) -> dict[int, int]:
    """Bytes in each slot that has any; at most one entry per slot."""
    sized = docs.select(slot_of(F.col("doc_id")).alias("virtual_slot"), record_size(F.col("text")).alias("size"))
    return {r[0]: r[1] for r in sized.groupBy("virtual_slot").agg(F.sum("size")).collect()}


def save_map(spark: SparkSession, folder: str, version: int, placed: dict[int, int]) -> DataFrame:
    """Add a version to the slot map kept in ``folder`` and read it back; a version is never overwritten."""
    path = f"{folder.rstrip('/')}/version={version}"
    rows = spark.createDataFrame(sorted(placed.items()), "virtual_slot int, shard int")
    rows.coalesce(1).write.mode("errorifexists").parquet(path)
    return spark.read.parquet(path)


def read_map(spark: SparkSession, folder: str, version: int) -> dict[int, int]:
    """A stored version of the slot map."""
    return {r["virtual_slot"]: r["shard"] for r in spark.read.parquet(f"{folder.rstrip('/')}/version={version}").collect()}


def shard_documents(docs: DataFrame, shards: int, folder: str, version: int = 1) -> DataFrame:
    """Add ``virtual_slot`` and ``shard`` (0 to shards - 1) to the rows of ``docs``.

    Stores version ``version`` of the slot map in ``folder``; from version 2 on it
    is an edit of the one before. Rows with NULL doc_id share one slot; NULL texts
    count as empty. Columns of those two names in ``docs`` are replaced.
    """
    spark = docs.sparkSession
    before = read_map(spark, folder, version - 1) if version > 1 else None
    stored = save_map(spark, folder, version, balanced(slot_sizes(docs), shards, before))
    rest = docs.drop("shard", "virtual_slot").withColumn("virtual_slot", slot_of(F.col("doc_id")))
    return rest.join(F.broadcast(stored), "virtual_slot").select(*rest.columns, "shard")


def document_shards(spark: SparkSession, tables: str) -> DataFrame:
    """The shard of every document among 24 of near-equal size, and its place there.

    slot numbers the documents of a shard from 0 without gaps: slot by slot, and
    by doc_id inside a virtual slot.
    """
    docs = spark.read.parquet(f"{tables}/documents.parquet").select("doc_id", "text")
    placed = shard_documents(docs, 24, run_folder(spark, "slot-map")).select(
        "doc_id",
        record_size(F.col("text")).alias("size"),
        F.crc32(F.coalesce("text", F.lit("")).cast("binary")).alias("text_crc32"),
        "shard",
        "virtual_slot",
    )
    counts = placed.groupBy("shard", "virtual_slot").agg(F.count("*").alias("held"))
    earlier = Window.partitionBy("shard").orderBy("virtual_slot").rowsBetween(Window.unboundedPreceding, -1)
    starts = counts.select("virtual_slot", F.coalesce(F.sum("held").over(earlier), F.lit(0)).alias("first"))
    own = Window.partitionBy("virtual_slot").orderBy("doc_id", "size", "text_crc32")
    return (
        placed.withColumn("place", F.row_number().over(own) - 1)
        .join(F.broadcast(starts), "virtual_slot")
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
