"""Language identification by prediction by partial matching (PPM).

Each language has a tree of byte contexts of up to three bytes with the counts
of the byte that followed. A text's code length under a language is the sum of
-log2 P(byte | context): the longest context seen in training predicts the
byte, or escapes to the next shorter one with the probability of a new byte
(distinct followers / (occurrences + distinct followers)), down to a uniform
guess. Counts are frozen before scoring, so these lengths are exact and can be
tabled per context. The language with the shortest code wins.

ASCII letters are compared in lower case, digits count as one symbol, and so
does white space.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from claimlens.llm.batches import small
from claimlens.sources.intermediate import written

UNDETERMINED = "und"
_FOLD = bytearray(range(256)).lower()
for _byte in b"123456789":
    _FOLD[_byte] = ord("0")
for _byte in b"\t\n\v\f\r":
    _FOLD[_byte] = ord(" ")
_FOLD = bytes(_FOLD)
#: Bytes scored at once; longer texts take several passes.
_SLICE = 1 << 20
#: Bytes that may each be in another language, as in texts that mix two.
_PIECE = 128


def has_letter(text: str) -> bool:
    """Whether a text has a letter of any script; digits, fractions and circled numbers are none."""
    return any(map(str.isalpha, text))


def _folded(text: str) -> np.ndarray:
    """Three leading spaces, then the text's bytes."""
    return np.frombuffer(b"   " + text.encode("utf-8", "surrogatepass").translate(_FOLD), np.uint8)


#: Labelled documents needed to learn what a language's texts take.
_LEAST_DOCUMENTS = 20


@dataclass
class LanguageModel:
    """Code lengths: bits[row_of[context], byte symbol, language]."""

    languages: list[str]
    symbol_of: np.ndarray
    row_of: np.ndarray
    bits: np.ndarray

    def code_lengths(self, text: str) -> np.ndarray:
        """Bits that the text takes under each language."""
        count = self.bits.shape[1]
        symbols = self.symbol_of[_folded(text)]
        total = np.zeros(len(self.languages))
        flat = self.bits.reshape(-1, len(self.languages))
        for start in range(3, len(symbols), _SLICE):
            part = symbols[start - 3 : start + _SLICE]
            context = (part[:-3] * count + part[1:-2]) * count + part[2:-1]
            total += flat[self.row_of[context] * count + part[3:]].sum(0, dtype=np.float64)
        return total

    def nearest(self, text: str) -> tuple[int, float, int]:
        """The likeliest language, the text's bits with each piece under its own nearest language, and its bytes."""
        count = self.bits.shape[1]
        symbols = self.symbol_of[_folded(text)]
        total, bits = np.zeros(len(self.languages)), 0.0
        flat = self.bits.reshape(-1, len(self.languages))
        for start in range(3, len(symbols), _SLICE):
            part = symbols[start - 3 : start + _SLICE]
            context = (part[:-3] * count + part[1:-2]) * count + part[2:-1]
            lengths = flat[self.row_of[context] * count + part[3:]]
            pieces = np.add.reduceat(lengths, np.arange(0, len(lengths), _PIECE), dtype=np.float64)
            total += pieces.sum(0)
            bits += float(pieces.min(1).sum())
        return int(total.argmin()), bits, len(symbols) - 3

    def predict(self, text: str | None) -> tuple[str, float]:
        """The likeliest language and its posterior probability, all languages being equally likely before."""
        if not text or not has_letter(text) or not self.languages:
            return UNDETERMINED, 0.0
        lengths = self.code_lengths(text)
        best = int(lengths.argmin())
        return self.languages[best], float(1 / np.exp2(np.maximum(lengths[best] - lengths, -1000)).sum())


def _sampled(labelled: DataFrame, sizes: dict[str, int], documents: int, by: str) -> DataFrame:
    """About so many documents of each language, picked by a hash of a column."""
    part = F.lit(0.0)
    for lang, size in sizes.items():
        part = F.when(F.col("lang") == lang, documents / size).otherwise(part)
    return labelled.where(F.pmod(F.xxhash64(by), F.lit(1_000_000)) < part * 1_000_000)


def _gram_counts(docs: DataFrame) -> DataFrame:
    """(lang, gram, n): how often each run of four bytes occurs in each language's texts."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            grams: dict[str, list[np.ndarray]] = {}
            for lang, text in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist(), strict=True):
                data = _folded(text).astype(np.uint32)
                grams.setdefault(lang, []).append(data[:-3] << 24 | data[1:-2] << 16 | data[2:-1] << 8 | data[3:])
            for lang, parts in grams.items():
                found, times = np.unique(np.concatenate(parts), return_counts=True)
                yield pa.RecordBatch.from_arrays(
                    [pa.array([lang] * len(found)), pa.array(found.astype(np.int64)), pa.array(times)],
                    ["lang", "gram", "n"],
                )

    counted = docs.select("lang", "text").mapInArrow(count, "lang string, gram long, n long")
    return counted.groupBy("lang", "gram").agg(F.sum("n").alias("n"))


def _escaped(counts: np.ndarray, shorter: np.ndarray) -> np.ndarray:
    """P(byte | context) for rows of follower counts, given the shorter context's probabilities."""
    total = counts.sum(-1, keepdims=True)
    distinct = (counts > 0).sum(-1, keepdims=True)
    seen = np.where(counts > 0, counts, distinct * shorter) / np.maximum(total + distinct, 1)
    return np.where(total > 0, seen, shorter)


def fit_language_model(labelled: DataFrame, documents_per_language: int = 5000, least: int = 16) -> LanguageModel:
    """Learn from rows with text and lang; rows where either is NULL are left out.

    Each language learns from about ``documents_per_language`` of its documents,
    picked by a hash of doc_id. Contexts of three bytes seen fewer than ``least``
    times over all languages are dropped from the trees.
    """
    labelled = labelled.where("text IS NOT NULL AND lang IS NOT NULL").select("doc_id", "lang", "text")
    sizes = {r["lang"]: r["count"] for r in labelled.groupBy("lang").count().collect()}
    table = _gram_counts(_sampled(labelled, sizes, documents_per_language, "doc_id")).toPandas()

    languages = sorted(sizes)
    grams = table["gram"].to_numpy(np.int64)
    times = table["n"].to_numpy(np.float64)
    lang = np.searchsorted(languages, table["lang"].to_numpy(str)) if len(table) else grams
    known = np.unique(grams & 255)
    symbol_of = np.zeros(256, np.int32)
    symbol_of[known] = np.arange(1, len(known) + 1)
    size = len(known) + 1  # symbol 0 stands for every byte never seen
    a, b, c, d = (symbol_of[grams >> shift & 255] for shift in (24, 16, 8, 0))
    context = (a.astype(np.int64) * size + b) * size + c
    kept = np.flatnonzero(np.bincount(context, times, size**3) >= least)
    row_of = np.tile(np.arange(size * size, dtype=np.int32), size)
    row_of[kept] = size * size + np.arange(len(kept))
    long = row_of[context] >= size * size
    bits = np.empty((size * size + len(kept), size, len(languages)), np.float32)
    for k in range(len(languages)):
        own = lang == k

        def followers(row: np.ndarray, rows: int, chosen: np.ndarray) -> np.ndarray:
            return np.bincount(row[chosen] * size + d[chosen], times[chosen], rows * size).reshape(rows, size)

        p0 = _escaped(followers(np.zeros_like(context), 1, own), np.full(size, 1 / 256))
        p1 = _escaped(followers(c.astype(np.int64), size, own), p0)
        p2 = _escaped(followers(b.astype(np.int64) * size + c, size * size, own), np.tile(p1, (size, 1)))
        p3 = _escaped(
            followers(row_of[context].astype(np.int64) - size * size, len(kept), own & long), p2[kept % size**2]
        )
        bits[: size * size, :, k] = -np.log2(p2)
        bits[size * size :, :, k] = -np.log2(p3)
    return LanguageModel(languages, symbol_of, row_of, bits)


def identify_languages(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """(doc_id, lang_pred, score) for every document, from its whole text alone.

    lang_pred is ``und`` with score 0 for texts that are NULL, empty or without
    letters. score is the winner's probability among the learned languages.
    """
    shared = docs.sparkSession.sparkContext.broadcast(vars(model))

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        learned = LanguageModel(**shared.value)
        for batch in batches:
            found = [learned.predict(text) for text in batch.column(1).to_pylist()]
            columns = [batch.column(0), pa.array([x[0] for x in found], pa.string())]
            columns.append(pa.array([x[1] for x in found], pa.float64()))
            yield pa.RecordBatch.from_arrays(columns, ["doc_id", "lang_pred", "score"])

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(
        score, "doc_id long, lang_pred string, score double"
    )


@dataclass
class UsualLengths:
    """Bits per byte that texts in each language take under the model: median, spread and the excess that still fits."""

    level: np.ndarray
    spread: np.ndarray
    most: np.ndarray

    def excess(self, best: np.ndarray | int, bits: np.ndarray | float, size: np.ndarray | int) -> np.ndarray:
        """How many spreads a text is above its language's median; short texts vary more."""
        level = self.level[best]
        return (bits / size - level) / np.sqrt(self.spread[best] ** 2 + level**2 / size)


def fit_usual_lengths(labelled: DataFrame, model: LanguageModel) -> UsualLengths:
    """Learn from all labelled documents given, which should be others than the model has learned from.

    A text fits up to one and a half times the excess that 95 % of its language's
    documents stay below, and up to six spreads in any case, so a few wrongly labelled
    documents don't matter. A spread is a tenth of the median at least: uniform documents
    don't rule out upper case or odd punctuation. Languages with too few documents take the values of all
    together; if those are too few as well, every text fits.
    """
    labelled = labelled.where("text <> '' AND lang IS NOT NULL").select("text")
    shared = labelled.sparkSession.sparkContext.broadcast(vars(model))

    def measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        learned = LanguageModel(**shared.value)
        for batch in small(batches):
            texts = [text for text in batch.column(0).to_pylist() if has_letter(text) and learned.languages]
            found = [learned.nearest(text) for text in texts]
            kinds = (pa.int64(), pa.float64(), pa.int64())
            columns = [pa.array([row[i] for row in found], kind) for i, kind in enumerate(kinds)]
            yield pa.RecordBatch.from_arrays(columns, ["best", "bits", "size"])

    measured = written(labelled.mapInArrow(measure, "best long, bits double, size long"), "code-lengths")

    def quantile(value: Column, share: float) -> Column:
        # Exact to a ten-thousandth, so that a task counts few different values however many texts there are.
        return F.percentile(F.round(value, 4), share)

    rate, level, spread = F.col("bits") / F.col("size"), F.col("level"), F.col("spread")
    # -1 stands for all languages together.
    texts = measured.withColumn("language", F.explode(F.array("best", F.lit(-1).cast("long"))))
    levels = texts.groupBy("language").agg(F.count("*").alias("texts"), quantile(rate, 0.5).alias("level"))
    apart = texts.join(F.broadcast(levels), "language").groupBy("language", "texts", "level")
    spreads = apart.agg(F.greatest(1.5 * quantile(F.abs(rate - level), 0.5), level / 10).alias("spread"))
    excess = (rate - level) / F.sqrt(spread * spread + level * level / F.col("size"))
    within = texts.join(F.broadcast(spreads), "language").groupBy("language", "texts", "level", "spread")
    usual_of = {r["language"]: r for r in within.agg(quantile(excess, 0.95).alias("most")).where(F.col("texts") >= _LEAST_DOCUMENTS).collect()}

    count = len(model.languages)
    usual = UsualLengths(np.zeros(count), np.zeros(count), np.full(count, np.inf))
    for k in range(count):
        if found := usual_of.get(k, usual_of.get(-1)):
            usual.level[k], usual.spread[k] = found["level"], found["spread"]
            usual.most[k] = max(6.0, 1.5 * found["most"])
    return usual


def with_known_language(docs: DataFrame, model: LanguageModel, usual: UsualLengths) -> DataFrame:
    """The documents in one of the model's languages.

    Those without letters go, and so do those that take many more bits per byte under
    the nearest language than its own texts do: other languages and encoded data. Texts
    that mix several of the languages stay.
    """
    shared = docs.sparkSession.sparkContext.broadcast((vars(model), vars(usual)))
    place = docs.columns.index("text")

    def keep(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        learned, lengths = LanguageModel(**shared.value[0]), UsualLengths(**shared.value[1])

        def fits(text: str | None) -> bool:
            if not text or not has_letter(text) or not learned.languages:
                return False
            best, bits, size = learned.nearest(text)
            return bool(np.isinf(lengths.most[best]) or lengths.excess(best, bits, size) <= lengths.most[best])

        for batch in small(batches):
            yield batch.filter(pa.array([fits(text) for text in batch.column(place).to_pylist()], pa.bool_()))

    return docs.mapInArrow(keep, docs.schema)


def held_out() -> Column:
    """True for the quarter of the documents that no language model learns from."""
    return F.crc32(F.col("doc_id").cast("string").cast("binary")) % 4 == 2


def document_languages(spark: SparkSession, tables: str) -> DataFrame:
    """The language of every document; those with held_out true took no part in the training."""
    docs = spark.read.parquet(f"{tables}/documents.parquet")
    model = fit_language_model(docs.where(~held_out()))
    return identify_languages(docs, model).select("doc_id", held_out().alias("held_out"), "lang_pred", "score")
