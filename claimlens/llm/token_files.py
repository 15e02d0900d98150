"""Token files: whole documents as compressed token ids, in a global order.

``write_token_files`` sorts documents by doc_id, tokenizes them with a public
tokenizer file, ends each with an end id and writes the ids in blocks of an adaptive
range coder (see token_coder). The files are a Parquet table, so Spark commits them,
splits them for reading and rewrites what a lost executor had begun. A row holds some
millions of ids of consecutive documents:

    part       number of the writing task; parts are in order of doc_id
    first      ids of the part before this row
    doc_ids    the documents of the row, in order
    sizes      how many ids each of them has, its end id included
    blocks     size, limit, checksum and code of every block
"""

from __future__ import annotations

import json
import os
from collections.abc import Callable, Iterator, Sequence
from functools import lru_cache
from itertools import chain, pairwise
from zlib import crc32

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from tokenizers import Tokenizer
from tokenizers.pre_tokenizers import ByteLevel

from claimlens.llm.token_coder import MAX_IDS, Block, decode, encode
from claimlens.session import run_folder

#: Ids in a row of a token file; a longer document makes a longer row.
ROW_IDS = 1 << 22
#: Different words that a Python worker remembers the ids of.
KNOWN_WORDS = 1_000_000

_BLOCK = pa.struct([("size", pa.int32()), ("limit", pa.int32()), ("checksum", pa.int64()), ("code", pa.binary())])
SCHEMA = (
    "part int, first long, doc_ids array<long>, sizes array<long>, "
    "blocks array<struct<size: int, limit: int, checksum: long, code: binary>>"
)
#: First bytes of the characters beyond ASCII that may be white space.
_MAYBE_WHITE = np.isin(np.arange(256), [0xC2, 0xE1, 0xE2, 0xE3])


def _words(texts: Sequence[str]) -> tuple[pa.Array, np.ndarray]:
    """The words of some texts in a row, each with the single space before it, and how many each text has.

    Words are cut only where plain characters stand on both sides of the space.
    """
    parts = [text.encode() for text in texts]
    text_ends = np.cumsum([0, *map(len, parts)])
    data = np.frombuffer(b"".join(parts), np.uint8)
    begins = np.zeros(len(data) + 1, bool)
    spaces = np.flatnonzero(data[3:-1] == 32) + 3
    before, after = data[spaces - 1], data[spaces + 1]
    plain = (before > 32) & (after > 32) & ~_MAYBE_WHITE[after]
    plain &= (data[spaces - 2] != 0xC2) & ~_MAYBE_WHITE[data[spaces - 3] * (before > 127)]
    begins[spaces[plain]] = True
    begins[text_ends] = True
    places = np.flatnonzero(begins)
    buffers = [None, pa.py_buffer(places.astype(np.int32)), pa.py_buffer(data)]
    return pa.Array.from_buffers(pa.string(), len(places) - 1, buffers), np.diff(np.searchsorted(places, text_ends))


class WordwiseTokenizer:
    """Gives the same ids as a tokenizer, but encodes every different word once.

    Byte-level tokenizers that split at words always split before a single space
    between two words, so the ids of a text are those of its words in a row. Others
    get whole texts.
    """

    def __init__(self, definition: str) -> None:
        self.tokenizer = Tokenizer.from_str(definition)
        parts = json.loads(definition)
        splitter, model = parts.get("pre_tokenizer") or {}, parts["model"]
        vocabulary = self.tokenizer.get_vocab()
        self.wordwise = (
            parts.get("normalizer") is None
            and splitter.get("type") == "ByteLevel"
            and splitter.get("use_regex", True)
            and not splitter.get("add_prefix_space")
            and not any(" " in t["content"] or t["lstrip"] or t["rstrip"] for t in parts.get("added_tokens", []))
            and not (model.get("continuing_subword_prefix") or model.get("end_of_word_suffix"))
            and vocabulary.keys() >= set(ByteLevel.alphabet())
        )
        #: How many bytes of text an id stands for: one for each character in the vocabulary.
        self._bytes = np.zeros(max(vocabulary.values(), default=0) + 1, np.int64)
        self._bytes[list(vocabulary.values())] = [*map(len, vocabulary)]
        for token in parts.get("added_tokens", []):
            self._bytes[token["id"]] = len(token["content"].encode())
        self._forget()

    def _forget(self) -> None:
        self._known = pa.array([], pa.string())
        #: The ids of all known words in a row, and where each word's begin; the last place is the end.
        self._ids = np.empty(0, np.uint32)
        self._starts = np.zeros(1, np.int64)

    def _learn(self, words: list[str]) -> None:
        """Encode new words, given in the order of their numbers."""
        found = [e.ids for e in self.tokenizer.encode_batch_fast(words, add_special_tokens=False)]
        self._remember(np.fromiter(chain.from_iterable(found), np.uint32), np.array([*map(len, found)], np.int64))

    def _learn_joined(self, words: pa.Array) -> None:
        """The same for words that the tokenizer keeps apart in a text; a whole text takes it less time."""
        for at in range(0, len(words), 10_000):
            some = words[at : at + 10_000]
            text = "".join(some.to_pylist())
            ids = np.array(self.tokenizer.encode_batch_fast([text], add_special_tokens=False)[0].ids, np.uint32)
            ends = np.cumsum(pc.binary_length(some).to_numpy(), dtype=np.int64)
            self._remember(ids, np.diff(np.searchsorted(np.cumsum(self._bytes[ids]), ends, "right"), prepend=0))

    def _remember(self, ids: np.ndarray, sizes: np.ndarray) -> None:
        self._ids = np.append(self._ids, ids)
        self._starts = np.append(self._starts, self._starts[-1] + np.cumsum(sizes))

    def encode(self, texts: Sequence[str]) -> list[np.ndarray]:
        if not self.wordwise:
            return [np.array(e.ids, np.uint32) for e in self.tokenizer.encode_batch(texts, add_special_tokens=False)]
        if len(self._known) > KNOWN_WORDS:
            self._forget()
        words, counts = _words(texts)
        ends = np.cumsum(counts)
        # The first and last words of texts may begin or end with white space, and not stay apart from others.
        edges = np.unique(np.concatenate([(ends - counts)[counts > 0], ends[counts > 0] - 1]))
        # Known words come first, so they keep their numbers and new ones get the next.
        numbered = pa.concat_arrays([self._known, words.take(pa.array(edges)), words]).dictionary_encode()
        numbers = numbered.indices.to_numpy()[len(self._known) :]
        new = numbered.dictionary[len(self._known) :]
        at_edges = max(int(numbers[: len(edges)].max(initial=-1)) + 1 - len(self._known), 0)
        self._learn(new[:at_edges].to_pylist())
        self._learn_joined(new[at_edges:])
        self._known = numbered.dictionary

        numbers = numbers[len(edges) :]
        begins, sizes = self._starts[numbers], self._starts[numbers + 1] - self._starts[numbers]
        places = np.append(0, np.cumsum(sizes))
        ids = self._ids[np.arange(places[-1]) + np.repeat(begins - places[:-1], sizes)]
        return np.split(ids, places[ends[:-1]])


@lru_cache(maxsize=1)
def _tokenizer(definition: str) -> WordwiseTokenizer:
    """One for all tasks of a Python worker, so later tasks know the words of earlier ones."""
    # Spark runs a task on every core; threads of the tokenizer would only hold more memory.
    os.environ["TOKENIZERS_PARALLELISM"] = "false"
    return WordwiseTokenizer(definition)


def write_token_files(docs: DataFrame, tokenizer_file: str, end_id: int, folder: str) -> None:
    """Write the ids of all ``docs`` (doc_id, text) to a new folder, in ascending order of doc_id.

    NULL and empty texts are just the end id. Rows without doc_id come first; rows
    that share a doc_id follow each other and stay apart.
    """
    if not 0 <= end_id < MAX_IDS:
        raise ValueError(f"end_id must be from 0 to {MAX_IDS - 1}")
    with open(tokenizer_file, encoding="utf-8") as file:
        definition = file.read()

    def row(part: int, first: int, keys: list[int | None], ids: list[np.ndarray]) -> pa.RecordBatch:
        blocks = [vars(block) for block in encode(np.concatenate(ids))]
        columns = [
            pa.array([part], pa.int32()),
            pa.array([first], pa.int64()),
            pa.array([keys], pa.list_(pa.int64())),
            pa.array([[len(i) for i in ids]], pa.list_(pa.int64())),
            pa.array([blocks], pa.list_(_BLOCK)),
        ]
        return pa.RecordBatch.from_arrays(columns, ["part", "first", "doc_ids", "sizes", "blocks"])

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokenizer = _tokenizer(definition)
        part, first = TaskContext.get().partitionId(), 0
        keys: list[int | None] = []
        ids: list[np.ndarray] = []
        size = 0
        for batch in batches:
            for at in range(0, len(batch), 2000):
                some = batch.slice(at, 2000)
                keys += some.column(0).to_pylist()
                for found in tokenizer.encode([text or "" for text in some.column(1).to_pylist()]):
                    ids.append(np.append(found, np.uint32(end_id)))
                    size += len(ids[-1])
                if size >= ROW_IDS:
                    yield row(part, first, keys, ids)
                    first, keys, ids, size = first + size, [], [], 0
        if ids:
            yield row(part, first, keys, ids)

    ordered = (
        docs.select(F.col("doc_id").cast("long"), "text", F.xxhash64("text").alias("code"))
        .repartitionByRange("doc_id", "code")
        .sortWithinPartitions("doc_id", "code")
    )
    ordered.select("doc_id", "text").mapInArrow(write, SCHEMA).write.parquet(folder)


def _read(
    spark: SparkSession, folder: str, content: Callable[[list[np.ndarray]], pa.Array], column: str
) -> DataFrame:
    """A row per document with doc_id, start, n_tokens and what ``content`` makes of the ids."""
    rows = spark.read.schema(SCHEMA).parquet(folder)
    sizes = F.aggregate("sizes", F.lit(0).cast("long"), lambda total, size: total + size)
    # One number for each file that was written.
    parts = sorted(rows.groupBy("part").agg(F.sum(sizes)).collect())
    starts = dict(zip((part for part, _ in parts), np.cumsum([0, *(n for _, n in parts)]).tolist()))

    def documents(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(len(batch)):
                stored = batch.slice(at, 1).to_pylist()[0]
                ids = decode([Block(**block) for block in stored["blocks"]])
                ends = np.cumsum([0, *stored["sizes"]])
                texts = [ids[a:b] for a, b in pairwise(ends.tolist())]
                columns = [
                    pa.array(stored["doc_ids"], pa.int64()),
                    pa.array(ends[:-1] + stored["first"] + starts[stored["part"]]),
                    pa.array(stored["sizes"], pa.int64()),
                    content(texts),
                ]
                yield pa.RecordBatch.from_arrays(columns, ["doc_id", "start", "n_tokens", column.split()[0]])

    return rows.mapInArrow(documents, f"doc_id long, start long, n_tokens long, {column}")


def read_token_files(spark: SparkSession, folder: str) -> DataFrame:
    """The documents of token files: doc_id, start (ids of all documents before it), n_tokens and ids.

    Reading stops with CorruptBlock if a block isn't what was written.
    """

    def arrays(texts: list[np.ndarray]) -> pa.Array:
        return pa.array([text.astype(np.int32) for text in texts], pa.list_(pa.int32()))

    return _read(spark, folder, arrays, "ids array<int>")


def token_checksums(spark: SparkSession, folder: str) -> DataFrame:
    """As read_token_files, with ids_crc32, the CRC-32 of the ids as little-endian 32-bit numbers, for ids."""

    def checksums(texts: list[np.ndarray]) -> pa.Array:
        return pa.array([crc32(text.astype("<u4").tobytes()) for text in texts], pa.int64())

    return _read(spark, folder, checksums, "ids_crc32 long")


def document_tokens(
    spark: SparkSession, tables: str, tokenizer_file: str | None = None, end_id: int = 2
) -> DataFrame:
    """Write the documents table as token files and describe every document as read back from them.

    The tokenizer is byte_bpe_50k.json in the folder that TOKENIZER_DIR names, if no other is given.
    """
    tokenizer_file = tokenizer_file or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    folder = run_folder(spark, "token-files")
    write_token_files(spark.read.parquet(f"{tables}/documents.parquet"), tokenizer_file, end_id, folder)
    return token_checksums(spark, folder)
