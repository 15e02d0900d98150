"""Mixing sources to target weights by Sainte-Lague apportionment.

Each source has a target number of words. Targets are paid out in blocks of
equal size: the next block always goes to the source with the highest quotient
target / (2 * blocks so far + 1). A source's blocks are shared out to its
shards by the same rule, by size. So every shard knows a whole number of blocks
to deliver, and shards select them without looking at one another: documents lie
end to end in a seeded order, all blocks are taken as often as the quota allows,
and the rest is a run of blocks from a seeded start. So nearly all documents are
taken whole; only those at the ends of a run are cut, or rounded to whole ones.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from claimlens.llm.columns import WORD, unused_name, words
from claimlens.llm.storage import saved

#: Weights by source in code point order, repeating.
WEIGHTS = (5, 2, 1)
#: Words in a block. Larger ones cost as much and leave sources of a few words far from their targets.
BLOCK_WORDS = 1


def source_targets(sizes: DataFrame, weights: tuple[int, ...], share: float, most: float) -> DataFrame:
    """(source, source_size, place, target) from one row per source with its size.

    Targets are proportional to the weights and add up to share times all sizes,
    but stop at most times a source's size; what those sources leave over goes to
    the others. With sources ordered by size per weight, the first few stop and the
    rest divide what remains; the right number to stop leaves the highest level.
    """
    by_name = Window.orderBy(F.col("source").asc_nulls_last())
    fill = Window.orderBy(F.col("source_size") / F.col("weight"), "place")
    everything = Window.partitionBy()
    limit = F.col("source_size") * F.lit(float(most))
    earlier = F.coalesce(F.sum("source_size").over(fill.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    level = (F.col("total") * share - earlier * F.lit(float(most))) / F.sum("weight").over(
        fill.rowsBetween(0, Window.unboundedFollowing)
    )
    return (
        sizes.withColumn("place", F.row_number().over(by_name))
        .withColumn("weight", F.element_at(F.array(*map(F.lit, weights)), (F.col("place") - 1) % len(weights) + 1))
        .withColumn("total", F.sum("source_size").over(everything))
        .withColumn("level", level)
        .withColumn("level", F.max("level").over(everything))
        .select("source", "source_size", "place", F.least(limit, F.col("level") * F.col("weight")).alias("target"))
    )


def apportion(claims: DataFrame, groups: list[str], key: str, votes: str, seats: str) -> DataFrame:
    """Share out each group's seats to its rows by highest quotients votes / (2 * seats so far + 1).

    ``claims`` has one row per group and key, with non-negative votes and the
    group's seats, the same number in all its rows. Returns groups, key and quota.
    Ties go to the smaller key; rows without votes get nothing. Seats that a row
    is sure of are counted at once, and only the last few per group are ranked.
    """
    within = Window.partitionBy(*groups)
    rows, chance = F.count("*").over(within), F.col(votes) / F.sum(votes).over(within)
    steps = (
        claims.where(F.col(votes) > 0)
        .withColumn("_sure", F.greatest(F.floor(chance * (F.col(seats) - rows / 2) + 0.499999), F.lit(0)))
        .withColumn("_possible", F.ceil(chance * (F.col(seats) + rows / 2) + 0.5))
        .withColumn("_left", F.col(seats) - F.sum("_sure").over(within))
        .withColumn("_seat", F.explode(F.sequence("_sure", "_possible")))
    )
    order = Window.partitionBy(*groups).orderBy((F.col(votes) / (2 * F.col("_seat") + 1)).desc(), key, "_seat")
    won = steps.withColumn("_won", (F.row_number().over(order) <= F.col("_left")).cast("long"))
    return won.groupBy(*groups, key).agg((F.max("_sure") + F.sum("_won")).alias("quota"))


def _div(a: Column, b: Column) -> Column:
    return F.call_function("div", a, b)


def _words_before(block: Column) -> Column:
    """Words in a shard's first blocks; the last block also holds an incomplete one after it."""
    return F.when(block == F.col("blocks"), F.col("votes")).otherwise(block * BLOCK_WORDS)


def _selected(start: Column, end: Column) -> Column:
    """How many of a shard's words from start to end are in its run, which may wrap around to the first words."""

    def shared(first: Column, last: Column) -> Column:
        return F.greatest(F.least(end, last) - F.greatest(start, first), F.lit(0))

    return shared(F.col("run_start"), F.col("run_end")) + shared(F.lit(0), F.col("run_wrapped"))


def mix_sources(
    docs: DataFrame,
    weights: tuple[int, ...] = WEIGHTS,
    share: float = 1.5,
    most: int = 2,
    seed: int = 7,
    key: str = "doc_id",
) -> DataFrame:
    """How many words of each document a mix takes.

    ``docs`` has doc_id, text, source and ``key``, the column that ``mixed_texts``
    finds the documents by. Documents without doc_id are dealt by their text. Returns one row per document: doc_id,
    source, size (its words), source_size, target (of its source, in words) and
    taken (its words in the mix, repeats counted, at most ``most`` times its
    size), then what ``mixed_texts`` needs to take them. NULL is a source like
    any other and comes last. Empty and NULL texts have no words and take no
    part. A source's taken words differ from its target by a few blocks. The same
    rows and seed always give the same mix.
    """
    sized = docs.select(
        "doc_id",
        F.col(key).alias("_key"),
        F.coalesce("doc_id", F.xxhash64("text")).alias("_dealt_by"),
        "source",
        F.size(words(F.col("text"))).cast("long").alias("size"),
    )
    sized = saved(sized, "mix-sizes")
    targets = source_targets(sized.groupBy("source").agg(F.sum("size").alias("source_size")), weights, share, most)
    targets = saved(targets, "mix-targets")
    # A source has as many shards as keep both their number and their size near its square root.
    shard = F.pmod(F.xxhash64("_dealt_by", F.lit(seed)), F.ceil(F.sqrt("source_size") / 20) + 1)
    placed = (
        sized.join(targets.withColumnRenamed("source", "_source"), F.col("source").eqNullSafe(F.col("_source")))
        .drop("_source")
        .withColumn("shard", shard)
    )
    total = F.round(F.sum("target").over(Window.partitionBy()) / BLOCK_WORDS).cast("long")
    quotas = apportion(targets.withColumn("seats", total), [], "place", "target", "seats")
    shards = placed.groupBy("place", "shard").agg(F.sum("size").alias("votes"))
    seats = shards.join(quotas.withColumnRenamed("quota", "seats"), "place")
    blocks = F.greatest(F.round(F.col("votes") / BLOCK_WORDS).cast("long"), F.lit(1))
    plan = (
        shards.join(apportion(seats, ["place"], "shard", "votes", "seats"), ["place", "shard"], "left")
        .withColumn("blocks", blocks)
        .withColumn("quota", F.least(F.coalesce("quota", F.lit(0)), most * F.col("blocks")))
        .withColumn("extra", F.col("quota") % F.col("blocks"))
        .withColumn("start", F.pmod(F.xxhash64("place", "shard", F.lit(seed)), F.col("blocks")))
        .select(
            "place",
            "shard",
            _div(F.col("quota"), F.col("blocks")).alias("passes"),
            (F.col("start") * BLOCK_WORDS).alias("run_start"),
            _words_before(F.least(F.col("start") + F.col("extra"), F.col("blocks"))).alias("run_end"),
            _words_before(F.greatest(F.col("start") + F.col("extra") - F.col("blocks"), F.lit(0))).alias("run_wrapped"),
        )
    )
    line = Window.partitionBy("place", "shard").orderBy(
        F.xxhash64("_dealt_by", F.lit(seed + 1)), "_dealt_by", "size", "_key"
    )
    end = F.sum("size").over(line.rowsBetween(Window.unboundedPreceding, 0))
    located = placed.withColumn("offset", end - F.col("size")).join(saved(plan, "mix-plan"), ["place", "shard"])
    extra = _selected(F.col("offset"), F.col("offset") + F.col("size"))
    return located.withColumn("taken", F.col("passes") * F.col("size") + extra).select(
        *("doc_id", "source", "size", "source_size", "target", "taken"),
        *([] if key == "doc_id" else [F.col("_key").alias(key)]),
        *("passes", "offset", "run_start", "run_end", "run_wrapped"),
    )


def mixed_texts(docs: DataFrame, mix: DataFrame, key: str = "doc_id", whole: bool = False) -> DataFrame:
    """The documents of a mix, with the columns of ``docs``.

    A document comes once for every time that it is taken whole, and once more with
    the words of a run that ends inside it, and the white space after them. With
    ``whole``, it comes once more in full if the run has its middle word, and else not;
    such differences cancel out over the shards of a source. ``key``
    is that of the mix and must be unique and not NULL; ``mixed_documents`` makes one.
    """
    plan = mix.where("taken > 0").select(F.col(key).alias("_id"), F.struct(*mix.columns).alias("_mix"))
    names = docs.columns
    packed = docs.select(F.col(key).alias("_key"), F.struct("*").alias("_doc"))
    joined = packed.join(plan, F.col("_key") == F.col("_id")).select("_doc", "_mix.*")
    if whole:
        middle = F.col("offset") + _div(F.col("size"), F.lit(2))
        times = (F.col("passes") + _selected(middle, middle + 1)).cast("int")
        return joined.select("_doc", F.explode(F.array_repeat(F.lit(0), times))).select("_doc.*")
    pieces = F.regexp_extract_all(F.col("_doc.text"), F.lit(WORD + r"[\x20\x09-\x0D]*"), F.lit(0))
    part = F.array_join(
        F.filter(pieces, lambda _, i: _selected(F.col("offset") + i, F.col("offset") + i + 1) > 0), ""
    )
    full = F.array_repeat(F.col("_doc.text"), _div(F.col("taken"), F.col("size")).cast("int"))
    texts = F.when(F.col("taken") % F.col("size") > 0, F.concat(full, F.array(part))).otherwise(full)
    return joined.select("_doc", F.explode(texts).alias("_text")).select(
        *(F.col("_text").alias(n) if n == "text" else F.col("_doc")[n].alias(n) for n in names)
    )


def mixed_documents(docs: DataFrame) -> DataFrame:
    """The whole documents of a mix with the default weights; doc_id may repeat or be NULL."""
    row = unused_name(docs, "_row")
    numbered = saved(docs.withColumn(row, F.monotonically_increasing_id()), "mix-rows")
    return mixed_texts(numbered, mix_sources(numbered, key=row), row, whole=True).select(docs.columns)


def document_mix(spark: SparkSession, tables: str) -> DataFrame:
    """The words that a mix with the default weights takes from every document."""
    mix = mix_sources(spark.read.parquet(f"{tables}/documents.parquet"))
    return mix.select("doc_id", "size", "source_size", "target", "taken")
