"""Runs of words that repeat periodically, found by splitting at rare words.

A run is a stretch of consecutive words in which words ``period`` apart are equal,
for the smallest such period, that holds at least two periods and MIN_WORDS words,
and that neither neighbouring word would continue. Crawled tables, stuck generators
and padded pages are full of them.

Every word of a run stands in a phrase of PHRASE words that the run holds twice. A
word without such a phrase in its segment is too rare there to belong to a run, so
it splits the segment. What a split leaves has fewer repeats, so the parts are split
again until nothing changes. Ordinary prose leaves nothing; the segments that are
left are scanned lag by lag.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Fewest words in a run.
MIN_WORDS = 12
#: A run of period q matches itself q words on over max(MIN_WORDS - q, q) words or more, which is never less than this.
PHRASE = MIN_WORDS // 2
#: Lags up to this one are compared at every word, longer ones at a few words per period.
_DENSE = 16
_BASE = np.uint64(0x9E3779B97F4A7C15)

Run = tuple[int, int, int]


def _phrase_codes(words: np.ndarray, width: int) -> np.ndarray:
    """A number for every phrase of ``width`` words; equal phrases have equal numbers."""
    codes = np.zeros(max(len(words) - width + 1, 0), np.uint64)
    for k in range(width):
        codes = codes * _BASE + words[k : k + len(codes)]
    return codes


def _stretches(true: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Starts and ends of the stretches of True."""
    edges = np.flatnonzero(np.diff(true.astype(np.int8), prepend=0, append=0))
    return edges[0::2], edges[1::2]


def repetitive_segments(words: np.ndarray) -> list[tuple[int, int]]:
    """Segments [start, end) in which every word stands in a phrase that the segment repeats."""
    codes = _phrase_codes(words, PHRASE)
    stable, todo = [], [(0, len(words))]
    while todo:
        start, end = todo.pop()
        if end - start < MIN_WORDS:
            continue
        here = codes[start : end - PHRASE + 1]
        order = np.argsort(here)
        equal = here[order[1:]] == here[order[:-1]]
        repeated = np.zeros(end - start + 1, np.int64)
        repeated[order[1:][equal]] = 1
        repeated[order[:-1][equal]] = 1
        # A word belongs if any of the phrases that begin at it or up to PHRASE - 1 words before is repeated.
        before = np.cumsum(repeated)
        before[PHRASE:] -= before[:-PHRASE].copy()
        starts, ends = _stretches(before[:-1] > 0)
        if len(starts) == 1 and ends[0] - starts[0] == end - start:
            stable.append((start, end))
        else:
            todo += zip((starts + start).tolist(), (ends + start).tolist(), strict=True)
    return stable


def _equal_words(a: np.ndarray, b: np.ndarray) -> int:
    """How many leading words two arrays share."""
    limit, at, step = min(len(a), len(b)), 0, 64
    while at < limit:
        differ = a[at : at + step][: limit - at] != b[at : at + step][: limit - at]
        if differ.any():
            return at + int(differ.argmax())
        at, step = at + step, step * 2
    return limit


class _LagScan:
    """The runs of one segment, for one lag after the other."""

    def __init__(self, words: np.ndarray) -> None:
        self.words = words
        self.runs: dict[tuple[int, int], int] = {}
        self._inside = np.zeros(len(words), np.int64)
        self._later: list[Run] = []

    def scan(self) -> list[Run]:
        size = len(self.words)
        for lag in range(1, min(_DENSE, size // 2) + 1):
            starts, ends = _stretches(self.words[lag:] == self.words[:-lag])
            long = ends - starts >= max(MIN_WORDS - lag, lag)
            for start, end in zip(starts[long].tolist(), ends[long].tolist(), strict=True):
                self._add(start, end, lag)
        width = _DENSE // 2
        codes = _phrase_codes(self.words, width)
        for lag in range(_DENSE + 1, size // 2 + 1):
            if lag >= 4 * width:
                codes = codes[:-width] * _power(width) + codes[width:]
                width *= 2
            self._scan_long(lag, codes, width)
        return [(start, length, period) for (start, length), period in self.runs.items()]

    def _scan_long(self, lag: int, codes: np.ndarray, width: int) -> None:
        """Compare phrases so far apart that every stretch of ``lag`` equal words holds one."""
        step = lag - width + 1
        near, far = codes[:-lag:step], codes[lag::step]
        hits = np.flatnonzero(near == far) * step
        if not len(hits):
            return
        while self._later and self._later[0][2] <= width:
            start, length, _ = self._later.pop(0)
            self._inside[start : start + length] = np.maximum(self._inside[start : start + length], start + length)
        # Within a run of a period up to the phrase's width, the lag can only be a multiple of that period.
        end = 0
        for at in hits[self._inside[hits] < hits + lag + width].tolist():
            if at >= end:
                end = at + _equal_words(self.words[at:], self.words[at + lag :])
                start = at - _equal_words(self.words[:at][::-1], self.words[: at + lag][::-1])
                if end - start >= lag:
                    self._add(start, end, lag)

    def _add(self, start: int, end: int, lag: int) -> None:
        """Note a run, unless it has been found with a smaller period."""
        length = end - start + lag
        if (start, length) not in self.runs:
            self.runs[start, length] = lag
            self._later.append((start, length, lag))


def _power(exponent: int) -> np.uint64:
    return np.uint64(pow(int(_BASE), exponent, 2**64))


def periodic_runs(words: list[bytes]) -> list[Run]:
    """All runs as (start, length, period), by start, then period."""
    if len(words) < MIN_WORDS:
        return []
    numbers: dict[bytes, int] = {}
    codes = np.array([numbers.setdefault(word, len(numbers)) for word in words], np.uint64)
    found = [
        (start + first, length, period)
        for first, last in repetitive_segments(codes)
        for start, length, period in _LagScan(codes[first:last]).scan()
    ]
    return sorted(found, key=lambda run: (run[0], run[2]))


def collapsed(words: list[bytes], runs: list[Run]) -> list[bytes]:
    """The words without what repeats the first period of a run."""
    keep = bytearray(b"\1") * len(words)
    for start, length, period in runs:
        keep[start + period : start + length] = bytes(length - period)
    return [word for word, kept in zip(words, keep, strict=True) if kept] if runs else words


_RUNS = pa.list_(pa.struct([("start", pa.int64()), ("length", pa.int64()), ("period", pa.int64())]))


def find_periodic_runs(docs: DataFrame) -> DataFrame:
    """The periodic runs in whole texts, and the texts without the repeats.

    ``docs`` has doc_id and text. Returns a row per row of ``docs``: doc_id, runs
    (structs of start, length and period in words, counted from 0; by start, then
    period) and collapsed_text, the words outside the repeats joined by one space.
    NULL and texts without words have no runs and an empty collapsed_text. Words are
    separated by space and the control characters 0x09 to 0x0D.
    """

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            all_runs, texts = [], []
            for text in batch.column(1):
                words = text.as_buffer().to_pybytes().split() if text.is_valid else []
                runs = periodic_runs(words)
                all_runs.append([{"start": s, "length": n, "period": p} for s, n, p in runs])
                texts.append(b" ".join(collapsed(words, runs)))
            columns = [batch.column(0), pa.array(all_runs, _RUNS), pa.array(texts, pa.binary()).cast(pa.string())]
            yield pa.RecordBatch.from_arrays(columns, ["doc_id", "runs", "collapsed_text"])

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(
        search, "doc_id long, runs array<struct<start: long, length: long, period: long>>, collapsed_text string"
    )


def run_report(docs: DataFrame) -> DataFrame:
    """One row per document: its number of runs, the longest one, and digests of all runs and of the collapsed text.

    Of equally long runs the first counts, then the one of the smallest period.
    ``exponent_milli`` says how often the longest run repeats its period, in thousandths.
    """
    longest = F.array_max(
        F.transform("runs", lambda r: F.struct(r["length"], -r["start"], -r["period"]))
    )
    listed = F.array_join(
        F.transform("runs", lambda r: F.concat_ws(",", r["start"], r["length"], r["period"])), "\n"
    )
    lines = F.when(F.size("runs") > 0, F.concat(listed, F.lit("\n"))).otherwise("")
    return (
        find_periodic_runs(docs)
        .withColumn("longest", longest)
        .select(
            "doc_id",
            F.size("runs").cast("long").alias("n_runs"),
            (-F.col("longest.col2")).alias("start"),
            F.col("longest.length").alias("length"),
            (-F.col("longest.col3")).alias("period"),
            F.expr("1000 * longest.length div -longest.col3").alias("exponent_milli"),
            F.sha2(lines.cast("binary"), 256).alias("runs_sha256"),
            F.sha2(F.col("collapsed_text").cast("binary"), 256).alias("collapsed_sha256"),
        )
    )
