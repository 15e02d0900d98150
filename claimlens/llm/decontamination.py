"""Benchmark passages in documents, found with a suffix automaton.

All benchmark items go into one generalised suffix automaton over words: its
states stand for the runs of words that occur in items. A document's words are
streamed through it once, which gives at every word the length of the longest
run ending there that some item contains. A word is hit where such a run is as
long as a window, or is a whole item shorter than a window.

Words are letters and digits; everything else in ASCII separates them, and A-Z
count as a-z.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from dataclasses import dataclass

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from claimlens.llm.batches import small

_WORD = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")
_LOWER = {upper: upper + 32 for upper in range(ord("A"), ord("Z") + 1)}
#: Characters of benchmark text in one automaton; larger benchmarks get several, which every task holds.
AUTOMATON_CHARACTERS = 20_000_000


def normalised(text: str | None) -> list[str]:
    """The words of a text; NULL has none."""
    return _WORD.findall((text or "").translate(_LOWER))


class PassageAutomaton:
    """Generalised suffix automaton of word sequences that knows where windows end."""

    def __init__(self, items: list[tuple[str, str]], window: int) -> None:
        """``items``: pairs of an id and a text."""
        self.window = window
        self.steps: list[dict[str, int]] = [{}]
        self.link = [-1]
        self.length = [0]
        words = [(name, normalised(text)) for name, text in items]
        words = [(name, sequence) for name, sequence in words if sequence]
        for _, sequence in words:
            last = 0
            for word in sequence:
                last = self._extend(last, word)
        self.shortest = min([window, *(len(sequence) for _, sequence in words)])
        #: By state: items with a window that ends in it; short whole items that are its suffixes.
        self.windows: dict[int, set[str]] = {}
        self.short: dict[int, list[tuple[int, str]]] = {}
        for name, sequence in words:
            self._mark(name, sequence)

    def _extend(self, last: int, word: str) -> int:
        known = self.steps[last].get(word)
        if known is not None:
            return known if self.length[known] == self.length[last] + 1 else self._split(last, known, word)
        state = self._state(self.length[last] + 1, {}, 0)
        while last >= 0 and word not in self.steps[last]:
            self.steps[last][word] = state
            last = self.link[last]
        if last >= 0:
            known = self.steps[last][word]
            if self.length[known] != self.length[last] + 1:
                known = self._split(last, known, word)
            self.link[state] = known
        return state

    def _state(self, length: int, steps: dict[str, int], link: int) -> int:
        self.length.append(length)
        self.steps.append(steps)
        self.link.append(link)
        return len(self.length) - 1

    def _split(self, last: int, known: int, word: str) -> int:
        """A state of its own for the shorter runs of ``known``."""
        shorter = self._state(self.length[last] + 1, dict(self.steps[known]), self.link[known])
        self.link[known] = shorter
        while last >= 0 and self.steps[last].get(word) == known:
            self.steps[last][word] = shorter
            last = self.link[last]
        return shorter

    def _mark(self, name: str, sequence: list[str]) -> None:
        state = 0
        for place, word in enumerate(sequence, 1):
            state = self.steps[state][word]
            if place >= self.window:
                self.windows.setdefault(self._suffix(state, self.window), set()).add(name)
        if len(sequence) < self.window:
            self.short.setdefault(self._suffix(state, len(sequence)), []).append((len(sequence), name))

    def _suffix(self, state: int, length: int) -> int:
        """The state of a run's last ``length`` words."""
        while self.length[self.link[state]] >= length:
            state = self.link[state]
        return state

    def search(self, words: list[str]) -> tuple[list[tuple[int, int]], set[str]]:
        """Spans [start, end) of hit words, in order and apart, and the items whose windows occur."""
        spans: list[tuple[int, int]] = []
        found: set[str] = set()
        known, steps, link, length = self.steps[0], self.steps, self.link, self.length
        start = 0
        for end in [*(i for i, word in enumerate(words) if word not in known), len(words)]:
            if end - start >= self.shortest:
                state = matched = 0
                for place in range(start, end):
                    word = words[place]
                    while word not in steps[state]:
                        state = link[state]
                        matched = length[state]
                    state = steps[state][word]
                    matched += 1
                    if matched >= self.shortest:
                        self._collect(state, matched, place + 1, spans, found)
            start = end + 1
        return spans, found

    def _collect(self, state: int, matched: int, end: int, spans: list[tuple[int, int]], found: set[str]) -> None:
        longest = 0
        if matched >= self.window:
            state = self._suffix(state, self.window)
            found |= self.windows.get(state, set())
            longest = self.window
        while state > 0:
            for size, name in self.short.get(state, ()):
                if size <= matched:
                    found.add(name)
                    longest = max(longest, size)
            state = self.link[state]
        if longest:
            begin = end - longest
            while spans and spans[-1][1] >= begin:
                begin = min(begin, spans.pop()[0])
            spans.append((begin, end))


def without_spans(text: str, spans: list[tuple[int, int]]) -> str:
    """A text without the words in some spans and what stands between them."""
    places = [match.span() for match in _WORD.finditer(text.translate(_LOWER))]
    kept, at = [], 0
    for start, end in spans:
        kept.append(text[at : places[start][0]])
        at = places[end - 1][1]
    return "".join([*kept, text[at:]])


#: A word of a text whose letters are not in lower case yet.
_ITEM_WORD = r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+"


def _benchmark_parts(benchmark: DataFrame) -> list[list[tuple[str, str]]]:
    """The distinct items in lists of bounded size, for one automaton each."""
    rows = benchmark.select(F.col("item_id").cast("string"), "text").where("item_id IS NOT NULL AND text IS NOT NULL")
    parts: list[list[tuple[str, str]]] = [[]]
    size = 0
    for name, text in rows.distinct().toLocalIterator():
        if size > AUTOMATON_CHARACTERS:
            parts.append([])
            size = 0
        parts[-1].append((name, text))
        size += len(text)
    return parts


@dataclass
class Inspection:
    """What a text has of benchmark items, and the text without it."""

    n_words: int
    n_hit: int
    items: list[str]
    clean_text: str | None


def inspected(text: str | None, automata: list[PassageAutomaton]) -> Inspection:
    """Search a text; passages are removed until what has moved together holds none either."""
    words = normalised(text)
    marked = bytearray(len(words))
    items: set[str] = set()
    for automaton in automata:
        spans, found = automaton.search(words)
        items |= found
        for start, end in spans:
            marked[start:end] = b"\1" * (end - start)
    clean, again = text, bool(items)
    while again:
        again = False
        for automaton in automata:
            spans, _ = automaton.search(normalised(clean))
            if spans:
                clean, again = without_spans(clean, spans), True
    return Inspection(len(words), sum(marked), sorted(items), clean)


def find_passages(docs: DataFrame, benchmark: DataFrame, window: int = 10) -> DataFrame:
    """Find passages of benchmark items in documents.

    ``docs`` has doc_id and text, ``benchmark`` item_id and text. Returns one row
    per document: doc_id, n_words, n_hit (words inside a passage), items (sorted
    ids of the items that occur) and clean_text (the text without passages).
    Texts without words, and NULL, hit nothing and stay as they are. Items with a
    NULL id or text are left out.
    """
    shared = docs.sparkSession.sparkContext.broadcast(_benchmark_parts(benchmark))

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        automata = [PassageAutomaton(part, window) for part in shared.value]
        for batch in batches:
            found = [inspected(text, automata) for text in batch.column(1).to_pylist()]
            columns = [
                batch.column(0),
                pa.array([x.n_words for x in found], pa.int64()),
                pa.array([x.n_hit for x in found], pa.int64()),
                pa.array([x.items for x in found], pa.list_(pa.string())),
                pa.array([x.clean_text for x in found], pa.string()),
            ]
            yield pa.RecordBatch.from_arrays(columns, ["doc_id", "n_words", "n_hit", "items", "clean_text"])

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(
        search, "doc_id long, n_words long, n_hit long, items array<string>, clean_text string"
    )


def remove_passages(
    docs: DataFrame, benchmark: DataFrame, window: int = 10, coverage: float = 0.5, least_words: int = 1
) -> DataFrame:
    """The documents without benchmark passages, with the columns of ``docs``.

    Passages are cut out of the text. Documents with more than ``coverage`` of
    their words in passages are dropped whole. Items of fewer than ``least_words``
    words are left out: a text that has the answer "Paris" doesn't quote it.
    """
    benchmark = benchmark.where(F.regexp_count("text", F.lit(_ITEM_WORD)) >= least_words)
    shared = docs.sparkSession.sparkContext.broadcast(_benchmark_parts(benchmark))
    place = docs.columns.index("text")

    def clean(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        automata = [PassageAutomaton(part, window) for part in shared.value]
        for batch in small(batches):
            found = [inspected(text, automata) for text in batch.column(place).to_pylist()]
            texts = pa.array([x.clean_text for x in found], pa.string())
            kept = pa.array([x.n_hit <= coverage * x.n_words for x in found], pa.bool_())
            yield batch.set_column(place, "text", texts).filter(kept)

    return docs.mapInArrow(clean, docs.schema)


def contaminated_documents(spark: SparkSession, tables: str) -> DataFrame:
    """For every document, how many of its words stand in benchmark passages, and of which items."""
    docs = spark.read.parquet(f"{tables}/documents.parquet")
    found = find_passages(docs, spark.read.parquet(f"{tables}/benchmark.parquet"))
    return found.select(
        "doc_id",
        "n_words",
        "n_hit",
        F.size("items").cast("long").alias("n_items"),
        F.sha2(F.array_join("items", ",").cast("binary"), 256).alias("items_sha256"),
        (F.col("n_hit") > 0).alias("contaminated"),
    )
