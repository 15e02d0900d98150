"""Rows that are easy to get wrong; all are made up for the tests."""

from __future__ import annotations

import random

import numpy as np

from claimlens.llm.decontamination import remove_passages
from claimlens.llm.language import fit_language_model, fit_usual_lengths, identify_languages
from claimlens.llm.near_duplicates import without_near_duplicates


def test_numbers_of_any_kind_are_no_letters(spark):
    labelled = [(1, "the cat and the dog", "en"), (2, "der Hund und die Katze", "de")]
    known = spark.createDataFrame(labelled, "doc_id long, text string, lang string")
    texts = spark.createDataFrame(list(enumerate(["½", "² ①", "Ⅷ", "ª", "语"])), "doc_id long, text string")
    found = {r["doc_id"]: r["lang_pred"] for r in identify_languages(texts, fit_language_model(known)).collect()}
    assert [found[i] == "und" for i in range(5)] == [True, True, True, False, False]


def test_short_items_stay_in_running_text(spark):
    passage = "one two three four five six seven eight nine ten eleven"
    docs = spark.createDataFrame(
        [(1, "The capital of France is Paris."), (2, f"{'Before it. ' * 9}{passage}. After it.")], "doc_id long, text string"
    )
    items = spark.createDataFrame([("a", "Paris"), ("b", passage), ("c", None)], "item_id string, text string")
    left = {r["doc_id"]: r["text"] for r in remove_passages(docs, items, least_words=10).collect()}
    assert left == {1: "The capital of France is Paris.", 2: f"{'Before it. ' * 9}. After it."}


def test_deduplication_keeps_columns_of_any_name(spark):
    rows = [(1, "a b c d e f g", 5, "x"), (2, "a b c d e f g", 6, "y"), (3, "other words are in this text", 7, "z")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, _row long, _hash string")
    left = without_near_duplicates(docs)
    assert left.columns == docs.columns
    assert sorted(map(tuple, left.collect())) == [rows[0], rows[2]]


def test_usual_lengths_come_from_all_documents(spark):
    """Made-up words; the median over all 3,000 texts, not over some of them."""
    rng = random.Random(5)
    rows = [(i, "xx", " ".join("".join(rng.choices("aeioutnsr", k=5)) for _ in range(rng.randint(3, 30)))) for i in range(3000)]
    docs = spark.createDataFrame(rows, "doc_id long, lang string, text string")
    model = fit_language_model(docs.where("doc_id < 200"))
    found = [model.nearest(text) for _, _, text in rows]
    usual = fit_usual_lengths(docs, model)
    assert abs(usual.level[0] - np.median([bits / size for _, bits, size in found])) <= 1e-4
