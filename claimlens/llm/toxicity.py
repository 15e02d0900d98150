"""Toxicity scores of documents by a recurrent network over words and characters.

Each word enters the network as a few numbers learned from labelled documents:
how much oftener the word itself, and the character runs in it, occur in toxic
documents than in others. The runs carry over to spellings and inflections never
seen in training. The network reads overlapping windows of words, so an insult is
judged with what surrounds it, and a document is as toxic as its worst window.

Labelled documents are dealt in two halves. To teach the network how far to trust
the evidence, each half is read with what the other half says about its words;
scoring then uses the evidence of both.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from claimlens.llm import recurrent

WINDOW = 32
STRIDE = 24
INPUTS = 5
_WORD = re.compile(r"\w+")
_RUN = 5
#: Windows scored at once.
_BLOCK = 4096
#: Distinct words whose vectors a task remembers.
_REMEMBERED = 300_000


def _tokens(text: str | None) -> list[str]:
    """Runs of letters and digits in lower case."""
    return _WORD.findall((text or "").lower())


def _runs(word: str) -> list[str]:
    """Runs of five characters, word ends included; a shorter word is one run."""
    marked = f"<{word}>"
    return [marked[i : i + _RUN] for i in range(max(len(marked) - _RUN, 0) + 1)]


def _log_odds(toxic: Counter[str], other: Counter[str], toxic_size: int, other_size: int, least: int) -> dict[str, float]:
    """Log ratio of the two rates, drawn towards 0 for rare entries; near-neutral entries are left out."""
    out = {}
    for key, times in toxic.items():
        if times + other[key] >= least:
            ratio = (times + 0.5) / (toxic_size + 1) / ((other[key] + 0.5) / (other_size + 1))
            value = float(np.log(ratio))
            if abs(value) > 0.7:
                out[key] = value
    return out


@dataclass
class ToxicityModel:
    """Evidence of words and character runs, the network, and the scale of its logits."""

    word_odds: dict[str, float]
    run_odds: dict[str, float]
    network: recurrent.Parameters | None = None
    scale: tuple[float, float] = (1.0, 0.0)
    places: dict[str, int] = field(default_factory=dict)
    table: np.ndarray = field(default_factory=lambda: np.zeros((1, INPUTS), np.float32))

    def _vector(self, word: str) -> tuple[float, ...]:
        get = self.run_odds.get
        runs = [get(run, 0.0) for run in _runs(word)]
        return self.word_odds.get(word, 0.0), max(runs), sum(runs) / len(runs), min(len(word), 12) / 12, 1.0

    def encode(self, texts: list[list[str]]) -> list[np.ndarray]:
        """Each text as rows of the table of word vectors, whose row 0 is padding."""
        if len(self.places) > _REMEMBERED:
            self.places.clear()
            self.table = self.table[:1]
        new = set().union(*texts).difference(self.places)
        if new:
            self.places.update(zip(sorted(new), range(len(self.table), len(self.table) + len(new)), strict=True))
            vectors = np.array([self._vector(word) for word in sorted(new)], np.float32)
            self.table = np.concatenate([self.table, vectors])
        return [np.fromiter(map(self.places.__getitem__, words), np.int32, len(words)) for words in texts]

    def worst(self, texts: list[list[str]]) -> np.ndarray:
        """The highest logit over all windows of each text; -inf without words."""
        rows = self.encode(texts)
        out = np.full(len(texts), -np.inf)
        owner = np.repeat(np.arange(len(texts)), [window_count(len(r)) for r in rows])
        cut = (window for r in rows for window in windows(r))
        for start in range(0, len(owner), _BLOCK):
            owners = owner[start : start + _BLOCK]
            block = np.stack([next(cut) for _ in owners]).T
            logits = recurrent.forward(self.network, recurrent.projected(self.network, self.table[block]), block > 0)
            np.maximum.at(out, owners, logits)
        return out

    def score(self, texts: list[str | None]) -> np.ndarray:
        """Probability that each text would be labelled toxic."""
        if self.network is None:
            return np.zeros(len(texts))
        slope, shift = self.scale
        worst = self.worst([_tokens(text) for text in texts])
        known = np.isfinite(worst)
        worst[known] = 1 / (1 + np.exp(-np.clip(slope * worst[known] + shift, -500, 500)))
        return np.where(known, worst, 0.0)


def window_count(words: int) -> int:
    return 0 if words == 0 else 1 + max(0, -(-(words - WINDOW) // STRIDE))


def windows(rows: np.ndarray) -> np.ndarray:
    """All overlapping windows of a text, the last one padded with 0."""
    count = window_count(len(rows))
    if not count:
        return np.empty((0, WINDOW), np.int32)
    padded = np.zeros((count - 1) * STRIDE + WINDOW, np.int32)
    padded[: len(rows)] = rows
    return np.lib.stride_tricks.sliding_window_view(padded, WINDOW)[::STRIDE]


def _calibrated(logits: np.ndarray, labels: np.ndarray) -> tuple[float, float]:
    """Slope and shift of the logistic curve that fits labels to logits."""
    middle, spread = logits.mean(), logits.std() + 1e-3
    x = (logits - middle) / spread
    slope, shift = 1.0, 0.0
    for _ in range(2000):
        error = (1 / (1 + np.exp(-(slope * x + shift))) - labels) / len(labels)
        slope -= 2 * (float(error @ x) + 1e-4 * slope)
        shift -= 2 * float(error.sum())
    return slope / spread, shift - slope * middle / spread


def _evidence(documents: list[tuple[list[str], float]]) -> ToxicityModel:
    """What words and character runs say, from tokenised documents with their labels; no network yet."""
    words = [Counter[str](), Counter[str]()]
    counts = [0, 0]
    for tokens, label in documents:
        words[int(label)].update(set(tokens))
        counts[int(label)] += 1
    runs = [Counter[str](), Counter[str]()]
    for counted, spread in zip(words, runs, strict=True):
        for word, times in counted.items():
            for run in _runs(word):
                spread[run] += times
    return ToxicityModel(
        _log_odds(words[1], words[0], counts[1], counts[0], 3),
        _log_odds(runs[1], runs[0], words[1].total(), words[0].total(), 5),
    )


def fit_toxicity_model(labelled: DataFrame, per_label: int = 2500, longest: int = 20_000, seed: int = 5) -> ToxicityModel:
    """Learn from rows with doc_id, text and toxic (0 or 1); rows with a NULL among them are left out.

    At most ``per_label`` documents of each label take part, picked by a hash of
    doc_id, from those of up to ``longest`` characters. Without documents of both
    labels the model scores everything 0.
    """
    usable = labelled.where("doc_id IS NOT NULL AND toxic IS NOT NULL AND length(text) BETWEEN 1 AND " + str(longest))
    rows = []
    for label in (0, 1):
        ids = usable.where(F.col("toxic") == label).select("doc_id").orderBy(F.xxhash64("doc_id"), "doc_id").limit(per_label)
        chosen = usable.join(F.broadcast(ids.distinct()), "doc_id", "left_semi").where(F.col("toxic") == label)
        rows += [(r["doc_id"], label, r["text"]) for r in chosen.select("doc_id", "text").collect()]
    rows.sort(key=lambda r: (r[1], r[0], r[2]))
    texts, labels = [_tokens(r[2]) for r in rows], np.array([r[1] for r in rows], np.float32)
    if len(set(labels.tolist())) < 2:
        return ToxicityModel({}, {})
    half = np.arange(len(rows)) % 2
    readers = [_evidence([(texts[i], labels[i]) for i in np.flatnonzero(half != side)]) for side in (0, 1)]
    model = _evidence(list(zip(texts, labels, strict=True)))
    rng = np.random.default_rng(seed)
    chosen, marks = [], []
    for words, label, side in zip(texts, labels, half, strict=True):
        reader = readers[side]
        cut = windows(reader.encode([words])[0])
        if not len(cut):
            continue
        vectors = reader.table[cut]
        # Most windows of a toxic document are harmless, so only its strongest teaches; others teach by some of each.
        strong = np.argsort(-vectors[:, :, :2].max((1, 2)), kind="stable")[: 1 if label else 3].tolist()
        picked = set(strong) | (set() if label else {int(rng.integers(len(cut)))})
        chosen += [vectors[j] for j in sorted(picked)]
        marks += [label] * len(picked)
    block = np.stack(chosen)
    model.network = recurrent.train(block, block[:, :, -1] > 0, np.array(marks, np.float32), 8, seed)
    found = np.empty(len(texts))
    for side, reader in enumerate(readers):
        reader.network = model.network
        found[half == side] = reader.worst([texts[i] for i in np.flatnonzero(half == side)])
    model.scale = _calibrated(found[np.isfinite(found)], labels[np.isfinite(found)])
    return ToxicityModel(model.word_odds, model.run_odds, model.network, model.scale)


def score_toxicity(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """(doc_id, score) for every document, from all windows of its whole text.

    Texts that are NULL or have no words score 0.
    """
    learned = {name: getattr(model, name) for name in ("word_odds", "run_odds", "network", "scale")}
    shared = docs.sparkSession.sparkContext.broadcast(learned)

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        own = ToxicityModel(**shared.value)
        for batch in batches:
            for start in range(0, len(batch), 256):
                part = batch.slice(start, 256)
                scores = own.score(part.column(1).to_pylist())
                yield pa.RecordBatch.from_arrays([part.column(0), pa.array(scores, pa.float64())], ["doc_id", "score"])

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(score, "doc_id long, score double")


def held_out() -> Column:
    """True for the fifth of the documents whose labels no model learns from."""
    return F.crc32(F.col("doc_id").cast("string").cast("binary")) % 5 == 0


def toxic_documents(spark: SparkSession, tables: str) -> DataFrame:
    """The toxicity of every document; those with held_out true took no part in the training."""
    docs = spark.read.parquet(f"{tables}/documents.parquet")
    labels = spark.read.parquet(f"{tables}/labels.parquet").select("doc_id", "toxic").where(~held_out())
    model = fit_toxicity_model(docs.select("doc_id", "text").join(labels, "doc_id"))
    return score_toxicity(docs, model).select(
        "doc_id", held_out().alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted")
    )
