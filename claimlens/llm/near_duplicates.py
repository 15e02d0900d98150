"""Near-duplicate documents by SuperMinHash signatures.

1. Every text becomes its set of word shingles and a SuperMinHash signature.
   Documents with equal sets form one class; its smallest doc_id stands for it.
2. Each band of the signature puts the classes into buckets. In a bucket, every
   member is compared with the most central one, the member that meets most
   others over all bands, so a bucket of n members makes n pairs, not n * n.
3. Each pair is confirmed on the full shingle sets, and the confirmed links are
   grouped into components. Copies of one text are now together.
4. Where a bucket still holds several components, members outside its largest one
   are compared with all members of other components, in blocks of bounded size.
   Links found there join components.

So all members of a bucket that share no component in the end have been compared.
"""

from __future__ import annotations

import hashlib
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from claimlens.llm.batches import small
from claimlens.llm.components import connected_components
from claimlens.llm.shingles import shingle_sets
from claimlens.llm.storage import saved
from claimlens.llm.superminhash import band_keys, signature

#: Above so many numbers a set of doc_ids is joined by shuffling instead of broadcasting.
BROADCAST_IDS = 2_000_000
#: Shingles that a block holds on each of its two sides.
BLOCK_SHINGLES = 1_000_000


def _lists(arrays: list[np.ndarray]) -> pa.Array:
    offsets = np.cumsum([0, *map(len, arrays)], dtype=np.int32)
    values = np.concatenate(arrays) if arrays else np.empty(0, np.uint64)
    return pa.ListArray.from_arrays(pa.array(offsets), pa.array(values.view(np.int64)))


def _signed(docs: DataFrame, width: int, bands: int, rows: int) -> DataFrame:
    """(doc_id, n_shingles, set_key, bands); without shingles set_key is NULL and bands are empty."""

    def sign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        none = np.empty(0, np.uint64)
        for batch in small(batches):
            sizes, keys, banded = [], [], []
            for found in shingle_sets(batch.column(1).to_pylist(), width):
                sizes.append(len(found))
                keys.append(hashlib.blake2b(found.tobytes(), digest_size=16).digest() if len(found) else None)
                banded.append(band_keys(signature(found, bands * rows), bands) if len(found) else none)
            columns = [batch.column(0), pa.array(sizes, pa.int64()), pa.array(keys, pa.binary()), _lists(banded)]
            yield pa.RecordBatch.from_arrays(columns, ["doc_id", "n_shingles", "set_key", "bands"])

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(
        sign, "doc_id long, n_shingles long, set_key binary, bands array<long>"
    )


def _sets(docs: DataFrame, width: int) -> DataFrame:
    """(doc_id, shingles): the full sets of some documents."""

    def build(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in small(batches):
            sets = list(shingle_sets(batch.column(1).to_pylist(), width))
            yield pa.RecordBatch.from_arrays([batch.column(0), _lists(sets)], ["doc_id", "shingles"])

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(build, "doc_id long, shingles array<long>")


def _buckets(classes: DataFrame) -> DataFrame:
    """(bucket, doc_id, n_shingles, members): the classes in every bucket that holds more than one."""
    entries = classes.select("doc_id", "n_shingles", F.explode("bands").alias("bucket"))
    sizes = entries.groupBy("bucket").agg(F.count("*").alias("members")).where("members > 1")
    return saved(entries.join(sizes, "bucket"), "near-duplicate-buckets")


def _pairs_with_centres(buckets: DataFrame) -> DataFrame:
    """Pairs (u, v) of a class and the most central class of a bucket that both are in."""
    weights = buckets.groupBy("doc_id").agg(F.sum("members").alias("met"))
    weighted = buckets.join(weights, "doc_id")
    centre = weighted.groupBy("bucket").agg(F.max(F.struct("met", (-F.col("doc_id")).alias("minus"))).alias("top"))
    pairs = buckets.join(centre, "bucket").select(F.col("doc_id").alias("u"), (-F.col("top.minus")).alias("v"))
    return saved(pairs.where("u <> v").distinct(), "near-duplicate-pairs")


def _chosen(docs: DataFrame, ids: DataFrame, how: str = "left_semi", key: str = "doc_id") -> DataFrame:
    """The documents whose key is in ids; few ids go to the documents, many meet them in a shuffle."""
    few = ids.count() <= BROADCAST_IDS
    return docs.join(F.broadcast(ids) if few else ids, key, how)


def _confirmed(sets: DataFrame, pairs: DataFrame, percent: int) -> DataFrame:
    """The pairs whose full sets overlap enough."""
    left = sets.select(F.col("doc_id").alias("u"), F.col("shingles").alias("a"))
    right = sets.select(F.col("doc_id").alias("v"), F.col("shingles").alias("b"))
    both = F.size(F.array_intersect("a", "b"))
    return (
        pairs.join(left, "u")
        .join(right, "v")
        .where(100 * both >= percent * (F.size("a") + F.size("b") - both))
        .select("u", "v")
    )


def _blocks(buckets: DataFrame, linked: DataFrame) -> DataFrame:
    """(bucket, block, doc_id, component, outside) for buckets that hold several components.

    ``outside`` marks members outside the bucket's largest component. A block is a
    cell of a grid: a hash deals all members to rows and those outside to columns.
    A member is in all cells of its row and, if outside, in all of its column, so
    every member outside meets every other one in some cell.
    """
    known = buckets.join(linked, buckets["doc_id"] == linked["id"], "left").select(
        "bucket", "doc_id", "n_shingles", F.coalesce("component", "doc_id").alias("component")
    )
    parts = known.groupBy("bucket", "component").agg(F.sum("n_shingles").alias("held"))
    mixed = (
        parts.groupBy("bucket")
        .agg(F.count("*").alias("parts"), F.sum("held").alias("held"), F.max(F.struct("held", "component")).alias("main"))
        .where("parts > 1")
        .select(
            "bucket",
            F.col("main.component").alias("main"),
            F.ceil(F.col("held") / BLOCK_SHINGLES).alias("rows"),
            F.ceil((F.col("held") - F.col("main.held")) / BLOCK_SHINGLES).alias("columns"),
        )
    )
    row, column = (F.pmod(F.xxhash64("doc_id", F.lit(side)), F.col(side)) for side in ("rows", "columns"))
    width = F.col("columns")
    in_row = F.transform(F.sequence(F.lit(0).cast("long"), width - 1), lambda c: row * width + c)
    in_column = F.transform(F.sequence(F.lit(0).cast("long"), F.col("rows") - 1), lambda r: r * width + column)
    outside = F.col("component") != F.col("main")
    cells = F.when(outside, F.array_union(in_row, in_column)).otherwise(in_row)
    return known.join(mixed, "bucket").select(
        "bucket", F.explode(cells).alias("block"), "doc_id", "component", outside.alias("outside")
    )


def _links_in_block(percent: int) -> Callable[[pa.Table], pa.Table]:
    def compare(block: pa.Table) -> pa.Table:
        ids, component = block["doc_id"].to_numpy(), block["component"].to_numpy()
        shingles = block["shingles"].combine_chunks()
        sizes = shingles.value_lengths().to_numpy()
        starts = np.cumsum(sizes) - sizes
        known, codes = np.unique(shingles.flatten().to_numpy(), return_inverse=True)
        own = np.zeros(len(known), bool)
        pairs = []
        for at in np.flatnonzero(block["outside"].to_numpy()):
            mine = codes[starts[at] : starts[at] + sizes[at]]
            own[mine] = True
            both = np.add.reduceat(own[codes], starts, dtype=np.int64)
            own[mine] = False
            near = (100 * both >= percent * (sizes + sizes[at] - both)) & (component != component[at])
            pairs += [(ids[at], other) for other in ids[near]]
        return pa.table({"u": pa.array([p[0] for p in pairs], pa.int64()), "v": pa.array([p[1] for p in pairs], pa.int64())})

    return compare


def _links_between_components(buckets: DataFrame, linked: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """Links between members of one bucket that are in different components so far."""
    # Half of each hash finds all links and few others, which the full sets then rule out.
    halves = sets.select("doc_id", F.transform("shingles", lambda x: F.shiftright(x, 32).cast("int")).alias("shingles"))
    found = (
        _blocks(buckets, linked)
        .join(halves, "doc_id")
        .groupBy("bucket", "block")
        .applyInArrow(_links_in_block(percent), "u long, v long")
    )
    return _confirmed(sets, saved(found.distinct(), "near-duplicate-late-pairs"), percent)


def near_duplicates(
    docs: DataFrame, width: int = 5, percent: int = 80, bands: int = 30, rows: int = 5
) -> DataFrame:
    """Group documents whose shingle sets have a Jaccard similarity of ``percent`` % or more.

    ``docs`` has doc_id (unique, not NULL) and text. Returns one row per
    document: doc_id, n_shingles, component_id (the smallest doc_id it is
    linked with, over any number of steps, itself included) and kept, true for
    that smallest one. Empty and NULL texts have no shingles and stand alone.
    Rows without doc_id can't be linked: their component_id is NULL and they
    are kept. ``width`` is the number of words in a shingle; ``bands`` times
    ``rows`` is the length of a signature. With 30 bands of 5, two texts at
    80 % share no bucket in 7 of a million cases.
    """
    signed = saved(_signed(docs, width, bands, rows), "near-duplicate-signatures")
    named = signed.where("set_key IS NOT NULL AND doc_id IS NOT NULL")
    first = named.groupBy("set_key").agg(F.min("doc_id").alias("class_id"))
    members = saved(named.select("doc_id", "set_key").join(first, "set_key").drop("set_key"), "near-duplicate-classes")
    classes = signed.select("doc_id", "n_shingles", "bands").join(
        members.where("doc_id = class_id").select("doc_id"), "doc_id", "left_semi"
    )
    buckets = _buckets(classes)
    ids = saved(buckets.select("doc_id").distinct(), "near-duplicate-ids")
    sets = saved(_sets(_chosen(docs.select("doc_id", "text"), ids), width), "near-duplicate-sets")
    linked = connected_components(_confirmed(sets, _pairs_with_centres(buckets), percent))
    late = saved(_links_between_components(buckets, linked, sets, percent), "near-duplicate-late-links")
    if not late.isEmpty():
        linked = connected_components(linked.select(F.col("id").alias("u"), F.col("component").alias("v")).union(late))
    grouped = members.join(linked.withColumnRenamed("id", "class_id"), "class_id", "left").select(
        "doc_id", F.coalesce("component", "class_id").alias("component_id")
    )
    component = F.coalesce("component_id", "doc_id")
    return signed.select("doc_id", "n_shingles").join(grouped, "doc_id", "left").select(
        "doc_id",
        "n_shingles",
        component.alias("component_id"),
        F.coalesce(component == F.col("doc_id"), F.lit(True)).alias("kept"),
    )


def without_near_duplicates(docs: DataFrame, width: int = 5, percent: int = 80) -> DataFrame:
    """One document of each group of near-duplicates, with the columns of ``docs``.

    The one with the smallest doc_id stays. Rows are told apart by a number of their
    own, so doc_id may repeat or be NULL: repeated rows are reduced to one, different
    texts under one doc_id all stay, and rows without doc_id are compared like others.
    """
    own = [F.monotonically_increasing_id().alias("_row"), F.xxhash64("text").alias("_hash")]
    numbered = saved(docs.select(F.struct("*").alias("_doc"), *own), "near-duplicate-rows")
    found = near_duplicates(numbered.select(F.col("_row").alias("doc_id"), "_doc.text"), width, percent)
    rows = numbered.select("_row", "_hash", "_doc.doc_id").join(
        found.select(F.col("doc_id").alias("_row"), "n_shingles", "component_id"), "_row"
    )
    # Texts without words are in no group; of those, rows with the same doc_id are repeats.
    blank = (F.col("n_shingles") == 0) & F.col("doc_id").isNotNull()
    rows = saved(
        rows.select(
            F.when(blank, F.col("doc_id")).alias("blank_id"),
            F.when(~blank, F.col("component_id")).alias("component_id"),
            F.struct(F.isnull("doc_id").alias("unnamed"), "doc_id", "_hash", "_row").alias("rank"),
        ),
        "near-duplicate-groups",
    )
    stay = rows.groupBy("blank_id", "component_id").agg(F.min("rank").alias("rank")).select("rank._row")
    copies = saved(rows.select("rank._row").join(stay, "_row", "left_anti"), "near-duplicate-copies")
    return _chosen(numbered, copies, "left_anti", "_row").select("_doc.*")


def document_components(spark: SparkSession, tables: str) -> DataFrame:
    """Near-duplicate groups of all documents, on shingles of two words."""
    return near_duplicates(spark.read.parquet(f"{tables}/documents.parquet"), width=2)
