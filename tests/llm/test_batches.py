"""Rows that pass through Python workers in small batches."""

from __future__ import annotations

import pyarrow as pa

from claimlens.llm.batches import ROWS, small
from claimlens.llm.near_duplicates import without_near_duplicates


def test_small_batches_keep_all_rows_in_order():
    sizes = [0, 1, ROWS, 2 * ROWS + 7]
    batches = [pa.RecordBatch.from_pydict({"n": [(size, i) for i in range(size)]}) for size in sizes if size]
    found = list(small(batches))
    assert max(map(len, found)) == ROWS
    assert [row for batch in found for row in batch.to_pylist()] == [row for batch in batches for row in batch.to_pylist()]


def test_shingles_are_built_for_few_texts_at_once(spark, monkeypatch):
    """Made-up texts; building fails in a worker that gets more than ROWS of them together."""
    from claimlens.llm import near_duplicates

    real = near_duplicates.shingle_sets

    def few(texts, width):
        assert len(texts) <= 500
        return real(texts, width)

    monkeypatch.setattr(near_duplicates, "shingle_sets", few)
    docs = spark.createDataFrame([(i, f"text {i} of its own {i * 7}") for i in range(1200)], "doc_id long, text string")
    assert without_near_duplicates(docs.coalesce(1)).count() == 1200
