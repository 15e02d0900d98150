"""From raw documents to the shards of a training set.

Documents without a known language go, one of each group of near-duplicates
stays, benchmark passages are cut out, sources are mixed to their target weights,
and the result is dealt to shards. Every stage is written before the next one reads it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from claimlens.llm.decontamination import remove_passages
from claimlens.llm.language import fit_language_model, fit_usual_lengths, with_known_language
from claimlens.llm.mixing import mixed_documents
from claimlens.llm.near_duplicates import without_near_duplicates
from claimlens.llm.sharding import shard_documents
from claimlens.llm.storage import saved
from claimlens.session import run_folder

SHARDS = 24
#: Benchmark items of fewer words are too common to be cut out of running text.
PASSAGE_WORDS = 10


def _measured(docs: DataFrame) -> DataFrame:
    """The documents with n_chars, if they have it, brought up to date."""
    if "n_chars" not in docs.columns:
        return docs
    return docs.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType))


def identify_language(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """Keep documents in one of the languages that the labelled documents have."""
    apart = F.pmod(F.xxhash64("text"), F.lit(4)) == 0
    model = fit_language_model(docs.where(~apart))
    return with_known_language(docs, model, fit_usual_lengths(docs.where(apart), model))


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """Keep one document of each group that shares 80 % of its five-word shingles."""
    return without_near_duplicates(docs)


def decontaminate(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """Cut passages of the benchmark table out of the texts."""
    benchmark = spark.read.parquet(f"{tables}/benchmark.parquet")
    return _measured(remove_passages(docs, benchmark, least_words=PASSAGE_WORDS))


def mix(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """Take each source's documents as often as its target weight asks for."""
    return _measured(mixed_documents(docs))


def shard(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """Add the shard of every document."""
    return shard_documents(docs, SHARDS, run_folder(spark, "slot-map"))


STAGES = [
    ("identify language", identify_language),
    ("drop near-duplicates", drop_near_duplicates),
    ("decontaminate", decontaminate),
    ("mix sources", mix),
    ("shard", shard),
]


def run(spark: SparkSession, tables: str) -> DataFrame:
    """Apply all stages to the documents table in a folder of tables."""
    docs = spark.read.parquet(f"{tables}/documents.parquet")
    for name, stage in STAGES:
        docs = saved(stage(spark, docs, tables), name.replace(" ", "-"))
    return docs
