"""Ranked lexical search over whole documents with a length-stratified index.

A document's score for a query is the sum, over the query's distinct terms that
it holds, of ``w * ((10**9 * tf) div (1000 * tf + 8 * m))``: w is the term's
weight, which falls with the number of documents that hold it, tf the term's
occurrences in the document, and m the document's length normaliser (10 plus 90
times its length relative to the mean). All but the logarithm in w is integer.

The index consists of segments, each over some millions of terms of consecutive
rows. In a segment, documents with equal m form a stratum, and a term's postings
are ordered by stratum and by tf within it. The part of a score that depends on tf
and m is thus computed once per tf of a stratum. A search visits strata by the
highest score that they allow, and leaves out those that can't reach a query's
current results. Segments are searched apart; their results are merged at the end.

Terms are runs of letters and digits in ASCII and of all characters beyond it;
only A-Z are lower-cased.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from claimlens.llm.storage import saved

_UPPER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
TERM = r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+"
#: Separators become spaces and A-Z lower case; bytes of longer characters stay.
_FOLD = bytes(b if b > 127 or chr(b).isalnum() else 32 for b in range(256)).lower()
#: A segment is closed when it holds so many terms, so that building and searching it fits in a task.
SEGMENT_TERMS = 1 << 21
#: Queries that one task searches for at a time.
QUERY_BLOCK = 1000
#: Documents scored at a time.
_SCORED = 512

POSTINGS = "segment long, term string, df long, m array<long>, tf array<int>, docs array<long>"


def corpus_totals(docs: DataFrame) -> tuple[int, int]:
    """How many documents have a term, and how many terms all have together."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sizes = [len(_terms(text)) for text in batch.column(0)]
            yield pa.RecordBatch.from_pydict({"documents": [sum(map(bool, sizes))], "terms": [sum(sizes)]})

    counted = docs.where("doc_id IS NOT NULL").select("text").mapInArrow(count, "documents long, terms long")
    row = counted.agg(F.sum("documents"), F.sum("terms")).first()
    return row[0] or 0, row[1] or 0


def _terms(text: pa.StringScalar) -> list[bytes]:
    return text.as_buffer().to_pybytes().translate(_FOLD).split() if text.is_valid else []


def _postings(segment: int, ids: list[int], terms: list[list[bytes]], totals: tuple[int, int]) -> pa.RecordBatch:
    """A segment's terms in order, each with its postings by stratum and tf."""
    count, length = totals
    sizes = np.array([len(t) for t in terms], np.int64)
    m = 10 + 90 * sizes * count // length
    encoded = pa.array([t for doc in terms for t in doc], pa.binary()).dictionary_encode()
    names = encoded.dictionary.to_pylist()
    order = sorted(range(len(names)), key=names.__getitem__)
    rank = np.empty(len(names), np.int64)
    rank[order] = np.arange(len(names))
    pairs, tf = np.unique(
        rank[encoded.indices.to_numpy()] * len(ids) + np.repeat(np.arange(len(ids)), sizes), return_counts=True
    )
    term, doc = pairs // len(ids), pairs % len(ids)
    by = np.lexsort((tf, m[doc], term))
    term, doc, tf = term[by], doc[by], tf[by]
    df = np.bincount(term, minlength=len(names))
    starts = pa.array(np.concatenate([[0], np.cumsum(df)]), pa.int32())
    columns = [
        pa.array(np.full(len(names), segment)),
        pa.array([names[i] for i in order], pa.binary()).cast(pa.string()),
        pa.array(df),
        pa.ListArray.from_arrays(starts, pa.array(m[doc])),
        pa.ListArray.from_arrays(starts, pa.array(tf, pa.int32())),
        pa.ListArray.from_arrays(starts, pa.array(np.array(ids, np.int64)[doc])),
    ]
    return pa.RecordBatch.from_arrays(columns, ["segment", "term", "df", "m", "tf", "docs"])


def build_index(docs: DataFrame) -> tuple[DataFrame, int]:
    """Index the whole texts of ``docs`` (doc_id, text) and write the index.

    Returns the table of postings, one row per segment and term, and the number of
    documents with a term. Rows without doc_id can't be returned by a search and
    are left out; texts without terms, and NULL, have no postings. Rows that share
    a doc_id count as documents of their own.
    """
    totals = corpus_totals(docs)

    def build(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        segment = TaskContext.get().partitionId() << 32
        ids: list[int] = []
        terms: list[list[bytes]] = []
        size = 0
        for batch in batches:
            for key, text in zip(batch.column(0).to_pylist(), batch.column(1), strict=True):
                found = _terms(text)
                if found:
                    ids.append(key)
                    terms.append(found)
                    size += len(found)
                if size >= SEGMENT_TERMS:
                    yield _postings(segment, ids, terms, totals)
                    segment, ids, terms, size = segment + 1, [], [], 0
        if ids:
            yield _postings(segment, ids, terms, totals)

    rows = docs.where("doc_id IS NOT NULL").select(F.col("doc_id").cast("long"), "text")
    return saved(rows.mapInArrow(build, POSTINGS), "search-index"), totals[0]


def _weight(df: Column, documents: int) -> Column:
    return F.floor(1000 * F.log((2.0 * documents + 2) / (2 * df + 1))).cast("long")


class _Best:
    """The highest-scoring documents of every query so far."""

    def __init__(self, queries: int, limit: int) -> None:
        self.scores = np.zeros((queries, limit))
        self.docs = np.full((queries, limit), np.iinfo(np.int64).max)

    def add(self, queries: np.ndarray, scores: np.ndarray, docs: np.ndarray) -> None:
        """``scores``: a row per query and a column per document, in ascending order of ``docs``."""
        # Only documents that reach a query's last place can change its results.
        reach = scores >= np.maximum(self.scores[queries, -1:], 1)
        for row in np.flatnonzero(reach.any(axis=1)):
            query, new = queries[row], reach[row]
            total = np.concatenate([self.scores[query], scores[row, new]])
            names = np.concatenate([self.docs[query], docs[new]])
            first = np.lexsort((names, -total))[: self.scores.shape[1]]
            self.scores[query], self.docs[query] = total[first], names[first]


def _search_segment(rows: pa.Table, limit: int) -> pa.Table:
    """The best documents of one segment for a block of queries."""
    rows = rows.combine_chunks()
    wanted = rows["queries"].combine_chunks()
    names, query = np.unique(wanted.flatten().to_numpy(zero_copy_only=False), return_inverse=True)
    weights = np.zeros((len(names), len(rows)))
    term_of = np.repeat(np.arange(len(rows)), wanted.value_lengths().to_numpy())
    weights[query, term_of] = rows["weight"].to_numpy()[term_of]

    df = rows["df"].to_numpy()
    term = np.repeat(np.arange(len(rows)), df)
    m, tf, doc = (rows[c].combine_chunks().flatten().to_numpy().astype(np.int64) for c in ("m", "tf", "docs"))
    by = np.lexsort((doc, tf, m))
    term, m, tf, doc = term[by], m[by], tf[by], doc[by]
    new = np.concatenate([[True], (m[1:] != m[:-1]) | (tf[1:] != tf[:-1])])
    impact = (10**9 * tf[new] // (1000 * tf[new] + 8 * m[new]))[np.cumsum(new) - 1]

    strata, starts = np.unique(m, return_index=True)
    ends = np.append(starts[1:], len(m))
    highest = np.zeros((len(rows), len(strata)))
    np.maximum.at(highest, (term, np.searchsorted(strata, m)), impact)
    bounds = weights @ highest
    best = _Best(len(names), limit)
    for stratum in np.argsort(-bounds.max(axis=0), kind="stable"):
        here = slice(starts[stratum], ends[stratum])
        members, place = np.unique(doc[here], return_inverse=True)
        order = np.argsort(place, kind="stable")
        place, terms, values = place[order], term[here][order], impact[here][order]
        for first in range(0, len(members), _SCORED):
            open_queries = np.flatnonzero(bounds[:, stratum] >= np.maximum(best.scores[:, -1], 1))
            if not len(open_queries):
                break
            lo, hi = np.searchsorted(place, (first, first + _SCORED))
            used, column = np.unique(terms[lo:hi], return_inverse=True)
            impacts = np.zeros((len(used), min(_SCORED, len(members) - first)))
            impacts[column, place[lo:hi] - first] = values[lo:hi]
            scores = weights[np.ix_(open_queries, used)] @ impacts
            best.add(open_queries, scores, members[first : first + _SCORED])
    found = best.scores > 0
    return pa.table(
        {
            "query_no": names[np.nonzero(found)[0]].astype(np.int64),
            "doc_id": best.docs[found],
            "score": best.scores[found].astype(np.int64),
        }
    )


def search(index: DataFrame, documents: int, queries: DataFrame, limit: int = 10) -> DataFrame:
    """The ``limit`` highest-scoring documents for every query.

    ``index`` and ``documents`` come from :func:`build_index`; ``queries`` has item_id
    and text. Returns item_id, rank (from 1), doc_id and score, for scores above 0;
    equal scores rank by ascending doc_id. Rows of one item_id are one query with the
    terms of all of them; NULL is an item_id like any other. Queries without known
    terms return no rows.
    """
    terms = F.array_distinct(
        F.regexp_extract_all(F.translate("text", _UPPER, _UPPER.lower()), F.lit(TERM), F.lit(0))
    )
    merged = queries.groupBy("item_id").agg(F.flatten(F.collect_list(terms)).alias("terms"))
    numbered = saved(merged.withColumn("query_no", F.monotonically_increasing_id()), "search-queries")
    blocks = max(-(-numbered.count() // QUERY_BLOCK), 1)
    wanted = saved(numbered.select("query_no", F.explode(F.array_distinct("terms")).alias("term")), "search-terms")
    weighted = (
        index.select("term", "df")
        .join(wanted.select("term").distinct(), "term", "left_semi")
        .groupBy("term")
        .agg(_weight(F.sum("df"), documents).alias("weight"))
    )
    # Written, so that Spark knows its size and needn't shuffle the index for a small one.
    asked = saved(
        wanted.groupBy(F.pmod(F.hash("query_no"), F.lit(blocks)).alias("block"), "term")
        .agg(F.collect_list("query_no").alias("queries"))
        .join(weighted, "term"),
        "search-terms",
    )

    def search_segment(rows: pa.Table) -> pa.Table:
        return _search_segment(rows, limit)

    found = (
        index.join(asked, "term")
        .select("segment", "block", "df", "m", "tf", "docs", "weight", "queries")
        .groupBy("segment", "block")
        .applyInArrow(search_segment, "query_no long, doc_id long, score long")
    )
    order = Window.partitionBy("query_no").orderBy(F.desc("score"), "doc_id")
    ranked = found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= limit)
    return ranked.join(numbered, "query_no").select("item_id", "rank", "doc_id", "score")


def documents_per_benchmark_item(spark: SparkSession, tables: str) -> DataFrame:
    """For every benchmark item, the ten documents that match its words best."""
    index, documents = build_index(spark.read.parquet(f"{tables}/documents.parquet"))
    return search(index, documents, spark.read.parquet(f"{tables}/benchmark.parquet"))
