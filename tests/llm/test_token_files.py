"""Token files: exact round trips, the same ids as the tokenizer gives, and damage that is noticed."""

from __future__ import annotations

import os
import random
import tracemalloc
from zlib import crc32

import numpy as np
import pytest
from tokenizers import Tokenizer

from claimlens.llm import token_files
from claimlens.llm.token_coder import BLOCK, MAX_IDS, Block, CorruptBlock, decode, encode
from claimlens.llm.token_files import WordwiseTokenizer, read_token_files, token_checksums, write_token_files
from claimlens.session import run_folder


@pytest.fixture(scope="module")
def tokenizer_file() -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


@pytest.mark.parametrize("size", [0, 1, BLOCK, 2 * BLOCK + 17])
@pytest.mark.parametrize("limit", [2, MAX_IDS])
def test_ids_survive_a_round_trip(size, limit):
    rng = np.random.default_rng(size + limit)
    ids = rng.integers(0, limit, size)
    ids[: size // 2] = np.resize(ids[:7], size // 2)
    blocks = encode(ids)
    assert np.array_equal(decode(blocks), ids)
    assert np.array_equal(decode(blocks[-1:]), ids[(len(blocks) - 1) * BLOCK :] if blocks else ids)


def test_repeats_take_little_space():
    ids = np.resize(np.random.default_rng(1).integers(0, 50_000, 40), 20_000)
    assert sum(len(b.code) for b in encode(ids)) < 0.1 * len(ids)


def test_damage_is_noticed():
    block = encode(np.random.default_rng(2).integers(0, 900, 1000))[0]
    for at in range(0, len(block.code), 401):
        code = bytearray(block.code)
        code[at] ^= 40
        with pytest.raises(CorruptBlock):
            decode([Block(block.size, block.limit, block.checksum, bytes(code))])


def test_ids_beyond_the_limit_are_refused():
    with pytest.raises(ValueError):
        encode(np.array([MAX_IDS]))


def made_up_texts() -> list[str | None]:
    """Odd spacing, marks and scripts, made up for the test."""
    rng = random.Random(9)
    parts = ["word", " ", "  ", "\n", "\t", "it's", " 12", "…", "é", "日本", "<|endoftext|>", ".", " ", "A", "\r\n", "\x1c", "#"]
    texts = ["".join(rng.choices(parts, k=rng.randint(0, 40))) for _ in range(600)]
    return [None, "", " ", "a  b ", "one two " * 40_000, *texts]


def test_wordwise_ids_equal_those_of_whole_texts(tokenizer_file):
    with open(tokenizer_file, encoding="utf-8") as file:
        definition = file.read()
    texts = [text or "" for text in made_up_texts()]
    whole = Tokenizer.from_str(definition).encode_batch(texts, add_special_tokens=False)
    wordwise = WordwiseTokenizer(definition)
    assert wordwise.wordwise
    for _ in range(2):
        assert [ids.tolist() for ids in wordwise.encode(texts)] == [e.ids for e in whole]


def test_new_words_reach_the_tokenizer_as_one_text(tokenizer_file):
    with open(tokenizer_file, encoding="utf-8") as file:
        wordwise = WordwiseTokenizer(file.read())
    tokenizer, passed = wordwise.tokenizer, []

    class Counting:
        def encode_batch_fast(self, texts, **options):
            passed.extend(texts)
            return tokenizer.encode_batch_fast(texts, **options)

    wordwise.tokenizer = Counting()
    text = " ".join(f"word{i}" for i in range(5000))
    assert wordwise.encode([text])[0].tolist() == tokenizer.encode(text, add_special_tokens=False).ids
    assert len(passed) <= 3


@pytest.mark.parametrize("row_ids", [20_000, 1 << 21])
def test_files_hold_whole_documents_in_order(spark, monkeypatch, tokenizer_file, row_ids):
    monkeypatch.setattr(token_files, "ROW_IDS", row_ids)
    texts = made_up_texts()
    rows = [(i * 7 % 1000 if i % 50 else None, text, "x") for i, text in enumerate(texts)] + [(3, "twice", "x")] * 2
    docs = spark.createDataFrame(rows, "doc_id long, text string, ids string").repartition(5)
    folder = run_folder(spark, "test-tokens")
    write_token_files(docs, tokenizer_file, 2, folder)
    found = sorted(read_token_files(spark, folder).collect(), key=lambda r: r["start"])
    assert [r["doc_id"] for r in found] == sorted((r[0] for r in rows), key=lambda i: -1 if i is None else i)
    tokenizer = Tokenizer.from_file(tokenizer_file)
    expected = sorted((repr(i), [*tokenizer.encode(t or "", add_special_tokens=False).ids, 2]) for i, t, _ in rows)
    assert sorted((repr(r["doc_id"]), r["ids"]) for r in found) == expected
    start = 0
    checks = {r["start"]: r for r in token_checksums(spark, folder).collect()}
    for r in found:
        assert r["start"] == start and r["n_tokens"] == len(r["ids"])
        assert checks[start]["ids_crc32"] == crc32(np.array(r["ids"], "<u4").tobytes())
        start += r["n_tokens"]


def test_empty_table(spark, tokenizer_file):
    folder = run_folder(spark, "test-tokens")
    write_token_files(spark.createDataFrame([], "doc_id long, text string"), tokenizer_file, 2, folder)
    assert read_token_files(spark, folder).count() == 0


def test_coding_takes_little_memory():
    ids = np.random.default_rng(3).integers(0, 50_000, BLOCK * 512, np.uint32)
    tracemalloc.start()
    try:
        encode(ids)
        assert tracemalloc.get_traced_memory()[1] < 40 * len(ids)
    finally:
        tracemalloc.stop()
