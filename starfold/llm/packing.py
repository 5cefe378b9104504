"""Harmonic packing of tokenized documents into sequences.

A class i holds pieces of at most capacity / i tokens, and i of them always
fill one sequence, so every worker fills its sequences without asking others.
Documents may be cut: whole sequences are cut off first, then pieces of exactly
a class's size, until what is left is short. This keeps padding small. The
few pieces in unfinished sequences at the end of a task are laid end to end and cut at the
capacity.
"""

from __future__ import annotations

import base64
import functools
import os
import re
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starfold.sources.tables import read_table

CAPACITY = 1024
END_OF_TEXT = 0
SMALLEST_CUT = 32  # shorter remainders are not cut again
RANK_FILE = "byte_bpe_50k.tiktoken"
# How byte-level BPE vocabularies of this family split a text before merging.
SPLIT_PATTERN = (r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+")
# The split pattern backtracks over white space and overflows on about a million characters of it.
LONG_SPACE = 100_000
_SPACE = r"[^\S\x1c-\x1f]"  # what the split pattern takes as white space
_LONG_SPACES = re.compile(f"(?<!{_SPACE}){_SPACE}{{{LONG_SPACE},}}")
_TASK_SHIFT = 33

SCHEMA = ("doc_id long, start long, length long, ids binary, doc_tokens long, "
          "sequence_id long, offset long")


def load_encoder(ranks: bytes) -> Callable[[str], list[int]]:
    """The tokenizer of a rank file; strings of special tokens are ordinary text to it."""
    merges = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, ranks.splitlines())}

    @functools.cache
    def encoding(pattern: str) -> tiktoken.Encoding:
        return tiktoken.Encoding("ranks", pat_str=pattern, mergeable_ranks=merges, special_tokens={})

    def encode(text: str) -> list[int]:
        split = encoding(SPLIT_PATTERN)
        if len(text) < LONG_SPACE:
            return split.encode_ordinary(text)
        ids, done = [], 0
        for run in _LONG_SPACES.finditer(text):
            end = run.end() - (run.end() < len(text))  # the last character goes with the next word
            ids += split.encode_ordinary(text[done:run.start()])
            ids += encoding(r"\s+").encode_ordinary(text[run.start():end])
            done = end
        return ids + split.encode_ordinary(text[done:])

    return encode


def cut_lengths(tokens: int, capacity: int = CAPACITY) -> list[tuple[int, int]]:
    """Pieces (length, class) that a document of ``tokens`` ids is cut into."""
    pieces = [(capacity, 1)] * (tokens // capacity)
    rest = tokens % capacity
    while rest:
        fit = capacity // rest  # the class whose sequences hold ``fit`` pieces of this length
        exact = capacity // (fit + 1)  # the largest class size below it
        if rest <= SMALLEST_CUT or rest == capacity // fit:
            pieces.append((rest, fit))
            break
        pieces.append((exact, fit + 1))
        rest -= exact
    return pieces


class _Packer:
    """Sequences that one task fills: one unfinished sequence per class."""

    def __init__(self, first_id: int, capacity: int):
        self.next_id, self.capacity, self.open = first_id, capacity, {}

    def add(self, piece: tuple, size_class: int) -> Iterator[tuple]:
        waiting = self.open.setdefault(size_class, [])
        waiting.append(piece)
        if len(waiting) == size_class:
            yield from self._close(self.open.pop(size_class))

    def _close(self, pieces: list[tuple]) -> Iterator[tuple]:
        offset = 0
        for doc_id, start, ids, total in pieces:
            yield doc_id, start, len(ids), ids.tobytes(), total, self.next_id, offset
            offset += len(ids)
        self.next_id += 1

    def finish(self) -> Iterator[tuple]:
        """Lay what is left end to end and cut it at the capacity."""
        row, room = [], self.capacity
        for doc_id, start, ids, total in (p for size in sorted(self.open) for p in self.open[size]):
            while len(ids):
                row.append((doc_id, start, ids[:room], total))
                start, room, ids = start + len(row[-1][2]), room - len(row[-1][2]), ids[room:]
                if not room:
                    yield from self._close(row)
                    row, room = [], self.capacity
        if row:
            yield from self._close(row)


def pack(documents: DataFrame, ranks: bytes, capacity: int = CAPACITY) -> DataFrame:
    """Tokenize ``documents`` (doc_id, text) and pack them into sequences of at most ``capacity`` ids.

    Returns one row per piece: its ids as little-endian 32-bit integers, where it
    starts in its document, and its sequence and offset there. Every document
    ends with id 0. Null texts count as empty; repeated rows are packed as
    often as they occur. Other columns are ignored. ``ranks`` is the content
    of a tokenizer's rank file.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode = load_encoder(ranks)
        packer = _Packer(TaskContext.get().partitionId() << _TASK_SHIFT, capacity)
        names = [field.split()[0] for field in SCHEMA.split(", ")]

        def batch(rows: list[tuple]) -> pa.RecordBatch:
            columns = zip(*rows)
            return pa.RecordBatch.from_arrays(
                [pa.array(c, pa.binary() if n == "ids" else pa.int64()) for n, c in zip(names, columns)],
                names)

        rows: list[tuple] = []
        for chunk in batches:
            for doc_id, text in zip(chunk.column(0).to_pylist(), chunk.column(1)):
                ids = np.array([*encode(text.as_py() or ""), END_OF_TEXT], "<u4")
                start = 0
                for length, size_class in cut_lengths(len(ids), capacity):
                    rows.extend(packer.add((doc_id, start, ids[start:start + length], len(ids)), size_class))
                    start += length
                if len(rows) >= 4096:
                    yield batch(rows)
                    rows = []
        rows.extend(packer.finish())
        if rows:
            yield batch(rows)

    return documents.select(F.col("doc_id").cast("long"), "text").mapInArrow(run, SCHEMA)


def rank_file(tokenizer_dir: str | None = None) -> bytes:
    """The tokenizer's rank file from a folder, by default the one TOKENIZER_DIR names."""
    with open(os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], RANK_FILE), "rb") as f:
        return f.read()


def pack_documents(spark: SparkSession, documents: DataFrame, tables_dir: str) -> DataFrame:
    """Sequences of 1024 ids from all documents, as pieces with their ids."""
    return pack(documents, rank_file())


def packed_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Where every piece of every document lies, with a checksum of its ids."""
    pieces = pack(read_table(spark, tables_dir, "documents"), rank_file())
    return pieces.select("doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"),
                         "doc_tokens", "sequence_id", "offset")
