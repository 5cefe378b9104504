"""Removing text that occurs more than once, by suffix sorting.

Every string of ``length`` bytes holds an anchor: of its substrings of a fixed
smaller size, the one with the least hash. Equal strings have equal anchors,
so neighbouring strings with one anchor form a passage, and only passages with equal
anchors have to meet. Their Burrows-Wheeler transform is then searched breadth
first: extending the intervals of equal prefixes backwards by one letter finds
the places where neighbouring suffixes part, by rising length of what they share.
The search stops at ``length``. Suffixes it has not parted by then share at least that much.

Passages with one anchor that are too many for one task are divided by anchors of a
larger size. Equal strings stay together under any anchor.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starfold.llm.marks import with_marks
from starfold.session import materialize
from starfold.sources.tables import read_table

LENGTH = 400
_POSITION_BITS = 21
SORTED_BYTES = (1 << _POSITION_BITS) - 2  # sorted at a time
GROUP_BYTES = 1 << 19  # of passages with one anchor; beyond that, they are divided
_PART = 1 << 20  # bytes of a text that anchors are sought in at a time
_BASE = 0x9E3779B97F4A7C15 | 5


def _mix(x: np.ndarray) -> np.ndarray:
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


class Anchors:
    """Divides texts into passages whose strings of ``length`` bytes have one anchor of ``size`` bytes each."""

    def __init__(self, length: int, size: int):
        self.length, self.size = length, size
        self.powers = self._powers(_BASE)
        self.inverses = self._powers(pow(_BASE, -1, 1 << 64))
        self.letters = _mix(np.arange(1, 257, dtype=np.uint64))

    def _powers(self, base: int) -> np.ndarray:
        factors = np.full(_PART + self.length + 1, base, np.uint64)
        factors[0] = 1
        return np.cumprod(factors)

    def passages(self, text: bytes) -> Iterator[tuple[int, int, int]]:
        """(anchor hash, first string's start, number of strings) for each passage."""
        for at in range(0, len(text) - self.length + 1, _PART):
            yield from self._part(text[at:at + _PART + self.length - 1], at)

    def _part(self, text: bytes, at: int) -> Iterator[tuple[int, int, int]]:
        data = np.frombuffer(text, np.uint8)
        sums = np.concatenate([np.zeros(1, np.uint64), np.cumsum(self.letters[data] * self.powers[:len(data)])])
        hashes = _mix((sums[self.size:] - sums[:-self.size]) * self.inverses[:len(sums) - self.size])
        least = (hashes & np.uint64(~((1 << 21) - 1) & (2 ** 64 - 1))) | np.arange(len(hashes), dtype=np.uint64)
        window, reach = self.length - self.size + 1, 1
        while 2 * reach <= window:  # least of 1, 2, 4, ... neighbours
            least = np.minimum(least[:-reach], least[reach:])
            reach *= 2
        if reach < window:
            least = np.minimum(least[:reach - window], least[window - reach:])
        place = (least & np.uint64((1 << 21) - 1)).astype(np.int64)
        starts = np.flatnonzero(np.diff(place, prepend=-1))
        counts = np.diff(starts, append=len(place))
        yield from zip(hashes[place[starts]].view(np.int64).tolist(), (starts + at).tolist(), counts.tolist())


def _suffix_order(letters: np.ndarray, left: np.ndarray) -> np.ndarray:
    """Suffixes in order, each ending at its text's end mark (letter 0); ties by position.

    ``left`` says how many letters each suffix has before its end mark. Ranks by the
    first h letters give ranks by the first 2h.
    """
    n, bits, position = len(letters), np.uint64(_POSITION_BITS), np.arange(len(letters), dtype=np.uint32)
    key = np.zeros(n, np.uint64)
    for i in range(4):
        key <<= np.uint64(9)
        key[:max(n - i, 0)] |= np.where(left[:max(n - i, 0)] >= i, letters[i:], np.uint16(0))
    key <<= bits
    key |= position
    reach = 4
    while True:
        key.sort()
        order = (key & np.uint64((1 << _POSITION_BITS) - 1)).astype(np.int32)
        key >>= bits
        new = np.concatenate([[True], key[1:] != key[:-1]])
        if reach > left.max() or new.all():
            return order
        rank = np.empty(n, np.uint32)
        rank[order] = np.maximum.accumulate(np.where(new, position, np.uint32(0)))
        key[:] = rank
        key <<= bits
        key[:-reach] |= np.where(left[:-reach] >= reach, rank[reach:] + np.uint32(1), np.uint32(0))
        key <<= bits
        key |= position
        reach *= 2


def _parted(letters: np.ndarray, order: np.ndarray, length: int) -> np.ndarray:
    """Which suffixes share less than ``length`` letters with the one before them in the order.

    Breadth-first backward extension: where an interval of suffixes with a
    common prefix begins, the first suffix after each letter begins an interval one letter longer.
    """
    n = len(letters)
    rank = np.empty(n, np.int32)
    rank[order] = np.arange(n, dtype=np.int32)
    before = letters[order - 1]  # the Burrows-Wheeler transform
    back = rank[order - 1]  # where a suffix goes when extended by the letter before it
    forth = rank  # no longer needed as such
    forth[back] = np.arange(n, dtype=np.int32)
    first = letters[order]
    same = first[back] == first[np.maximum(back - 1, 0)]
    last_same = np.where(same & (back > 0), forth[np.maximum(back - 1, 0)], np.int32(-1))
    del rank, forth, same

    parted = np.concatenate([[True], first[1:] != first[:-1]]) | (first == 0)
    new = np.flatnonzero(parted).astype(np.int32)
    known, recent = np.append(new, np.int32(n)), np.array([n], np.int32)  # where intervals begin, and the end
    for _ in range(length - 1):
        if not len(new):
            break
        ends = np.minimum(known[np.searchsorted(known, new, "right")],
                          recent[np.searchsorted(recent, new, "right")])
        sizes = ends - new
        begin = np.repeat(new, sizes)
        inside = np.repeat(new - (np.cumsum(sizes, dtype=np.int32) - sizes), sizes)
        inside += np.arange(len(begin), dtype=np.int32)
        longer = back[inside[(last_same[inside] < begin) & (before[inside] != 0)]]
        new = np.sort(longer[~parted[longer]])
        parted[new] = True
        recent = np.sort(np.concatenate([recent, new]))
        if len(recent) > n // 32:
            known, recent = np.append(np.flatnonzero(parted), n).astype(np.int32), np.array([n], np.int32)
    return parted


def repeated_starts(texts: list[bytes], weights: list[int], length: int) -> list[np.ndarray]:
    """For each text, where strings of ``length`` bytes start that occur more than once.

    A text with weight w counts as w copies.
    """
    sizes = np.array([len(t) for t in texts])
    ends = np.cumsum(sizes + 1) - 1
    letters = np.frombuffer(b"\0".join(texts) + b"\0", np.uint8).astype(np.uint16) + np.uint16(1)
    letters[ends] = 0
    owner = np.repeat(np.arange(len(texts), dtype=np.int32), sizes + 1)
    left = np.repeat(ends.astype(np.int32), sizes + 1) - np.arange(len(letters), dtype=np.int32)
    order = _suffix_order(letters, left)
    groups = np.cumsum(_parted(letters, order, length)) - 1
    often = np.bincount(groups, np.array(weights, float)[owner[order]]) > 1
    found = np.sort(order[often[groups] & (left[order] >= length)])
    cut = np.searchsorted(found, ends - sizes)
    return [part - start for part, start in zip(np.split(found, cut[1:]), ends - sizes)]


def _spans(starts: np.ndarray) -> list[dict]:
    """Runs of following starts as first and last."""
    edges = np.flatnonzero(np.diff(starts) != 1)
    return [{"first": int(a), "last": int(b)} for a, b in zip(
        starts[np.concatenate([[0], edges + 1])], starts[np.append(edges, len(starts) - 1)])]


def _sizes(length: int) -> list[int]:
    """Anchor sizes: at first for long passages, then for shorter ones, at last for single strings."""
    return [max(length // 3, 1), length - length // 16, length]


def _digest(passage: bytes) -> int:
    return xxhash.xxh3_64_intdigest(passage) - (1 << 63)


def _passages(texts: DataFrame, length: int) -> DataFrame:
    """All passages: anchor, digest of the passage, doc, start, number of strings."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        anchors = Anchors(length, _sizes(length)[0])
        types = [pa.int64(), pa.int64(), pa.int64(), pa.int64(), pa.int32(), pa.int32()]
        for batch in batches:
            for at in range(0, batch.num_rows, 500):
                part, rows = batch.slice(at, 500), []
                for doc_id, key, text in zip(part.column(0).to_pylist(), part.column(1).to_pylist(), part.column(2)):
                    text = text.as_py()
                    rows += [(anchor, _digest(text[start:start + n + length - 1]), doc_id, key, start, n)
                             for anchor, start, n in anchors.passages(text)]
                if rows:
                    yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows), types)],
                                                     ["anchor", "passage", "doc_id", "text_key", "start", "n"])

    return (texts.select("doc.doc_id", "doc.text_key", "text")
            .mapInArrow(run, "anchor long, passage long, doc_id long, text_key long, start int, n int")
            .select("anchor", "passage", F.struct("doc_id", "text_key").alias("doc"), "start", "n"))


def _passage_texts(texts: DataFrame, chosen: DataFrame, length: int) -> DataFrame:
    """The bytes of the chosen passages (anchor, passage, doc, start, n, weight)."""
    by_doc = chosen.groupBy("doc").agg(F.collect_list(
        F.struct("anchor", "passage", "start", "n", "weight")).alias("passages"))
    marked = with_marks(texts, "doc", chosen.select("doc")).filter("marked").select("doc", "text")
    return (marked.join(by_doc, "doc").select("text", F.explode("passages").alias("p"))
            .select("p.anchor", "p.passage", "p.weight",
                    F.substring("text", F.col("p.start") + 1, F.col("p.n") + (length - 1)).alias("bytes")))


def _repeats_by_sorting(passages: DataFrame, length: int) -> DataFrame:
    """Where repeated strings start in each passage (anchor, passage, weight, bytes), by suffix sorting."""
    spans = pa.list_(pa.struct([("first", pa.int32()), ("last", pa.int32())]))

    def search(group: list[tuple]) -> pa.RecordBatch:
        anchor, passage, weight, text = zip(*group)
        found = [_spans(s) if len(s) else [] for s in repeated_starts(list(text), list(weight), length)]
        return pa.RecordBatch.from_arrays([pa.array(anchor), pa.array(passage), pa.array(found, spans)],
                                          ["anchor", "passage", "spans"])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        ready, group, held, size = [], [], 0, 0  # whole groups, and the one being read
        for batch in batches:
            for row in zip(*(batch.column(i).to_pylist() for i in range(4))):
                if group and group[-1][0] != row[0]:
                    ready.extend(group)
                    held, group, size = held + size, [], 0
                group.append(row)
                size += len(row[3]) + 1
                if ready and held + size > SORTED_BYTES:
                    yield search(ready)
                    ready, held = [], 0
        if ready or group:
            yield search(ready + group)

    parts = int(passages.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return (passages.repartition(parts, "anchor").sortWithinPartitions("anchor")
            .mapInArrow(run, "anchor long, passage long, spans array<struct<first: int, last: int>>"))


def _pieces(passages: DataFrame, length: int, size: int) -> DataFrame:
    """Passages (anchor, passage, weight, bytes) divided by anchors of another size, and where each piece began."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        anchors = Anchors(length, size)
        types = [*[pa.int64()] * 5, pa.int32(), pa.int32(), pa.binary()]
        for batch in batches:
            for of_anchor, of_passage, weight, text in zip(*(batch.column(i).to_pylist() for i in range(4))):
                rows = []
                for anchor, start, n in anchors.passages(text):
                    piece = text[start:start + n + length - 1]
                    rows.append((anchor, _digest(piece), weight, of_anchor, of_passage, start, n, piece))
                yield pa.RecordBatch.from_arrays(
                    [pa.array(c, t) for c, t in zip(zip(*rows), types)],
                    ["anchor", "passage", "weight", "of_anchor", "of_passage", "start", "n", "bytes"])

    return passages.select("anchor", "passage", "weight", "bytes").mapInArrow(
        run, "anchor long, passage long, weight long, of_anchor long, of_passage long, start int, n int, bytes binary")


def _with_group_size(passages: DataFrame, length: int) -> DataFrame:
    """Add the number of distinct passages with the same anchor, and their bytes."""
    return passages.join(passages.groupBy("anchor").agg(
        F.count(F.lit(1)).alias("group_size"), F.sum(F.col("n") + length).alias("group_bytes")), "anchor")


def _alone(passages: DataFrame) -> DataFrame:
    """Repeats in passages whose anchor has no other passage: each string recurs if the passage does."""
    spans = F.array(F.struct(F.lit(0).alias("first"), (F.col("n") - 1).alias("last")))
    return passages.filter("group_size = 1 and weight > 1").select("anchor", "passage", spans.alias("spans"))


def _repeats(passages: DataFrame, large: DataFrame, length: int, group_bytes: int, sizes: list[int]) -> DataFrame:
    """Where repeated strings start in each passage (anchor, passage, weight, bytes); ``large`` groups are divided."""
    found = _repeats_by_sorting(passages, length)
    if large.isEmpty():
        return found
    pieces = materialize(_pieces(large, length, sizes[0]), "pieces")
    distinct = materialize(_with_group_size(pieces.groupBy("anchor", "passage").agg(
        F.sum("weight").alias("weight"), F.first("n").alias("n"), F.first("bytes").alias("bytes")), length),
        "distinct-pieces")
    several = distinct.filter("group_size > 1").select("anchor", "passage", "weight", "bytes", "group_bytes")
    fits = (F.col("group_bytes") <= group_bytes) | F.lit(len(sizes) == 1)  # at last each group is one string
    inner = _alone(distinct).unionByName(_repeats(
        several.filter(fits).drop("group_bytes"), several.filter(~fits), length, group_bytes, sizes[1:]))
    moved = F.transform("spans", lambda s: F.struct((s["first"] + F.col("start")).alias("first"),
                                                    (s["last"] + F.col("start")).alias("last")))
    return found.unionByName(pieces.join(inner, ["anchor", "passage"]).select(
        F.col("of_anchor").alias("anchor"), F.col("of_passage").alias("passage"), moved.alias("spans")))


def remove_repeats(documents: DataFrame, length: int = LENGTH, group_bytes: int = GROUP_BYTES) -> DataFrame:
    """Remove every byte that lies in a string of ``length`` bytes which also starts elsewhere.

    Texts are UTF-8 bytes; "elsewhere" is any other place in any document, overlaps
    included, and strings are judged on the input. Returns doc_id, n_bytes,
    n_removed, n_spans (runs of removed bytes) and ``kept``, the remaining bytes.

    Null texts count as empty. Rows may share a doc_id or have none: each is a document of its own. Other
    columns are ignored. ``group_bytes`` bounds the passages with one anchor that one task sorts.
    """
    text = F.coalesce("text", F.lit("")).cast("binary")
    texts = documents.select(F.struct(F.col("doc_id").cast("long").alias("doc_id"), F.xxhash64(text).alias("text_key"))
                             .alias("doc"), text.alias("text"))
    passages = materialize(_passages(texts, length), "passages")
    shared = materialize(passages.groupBy("anchor").agg(F.count(F.lit(1)).alias("n")).filter("n > 1")
                         .select("anchor"), "anchors")
    passages = materialize(passages.join(shared, "anchor"), "passages")
    copies = ["anchor", "passage"]
    distinct = materialize(_with_group_size(passages.groupBy(*copies).agg(
        F.min(F.struct("doc", "start", "n")).alias("one"), F.count(F.lit(1)).alias("weight"))
        .select(*copies, "one.*", "weight"), length), "distinct-passages")
    several, fits = distinct.filter("group_size > 1"), F.col("group_bytes") <= group_bytes
    found = _alone(distinct).unionByName(_repeats(
        _passage_texts(texts, several.filter(fits), length), _passage_texts(texts, several.filter(~fits), length),
        length, group_bytes, _sizes(length)[1:])).filter(F.size("spans") > 0)
    removed = materialize(
        passages.join(found, copies).select("doc", "start", F.explode("spans").alias("s"))
        .select("doc", (F.col("start") + F.col("s.first")).alias("begin"),
                (F.col("start") + F.col("s.last") + length).alias("end")), "removed")
    by_doc = removed.groupBy("doc").agg(F.sort_array(F.collect_list(F.struct("begin", "end"))).alias("spans"))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, batch.num_rows, 500):
                part, rows = batch.slice(at, 500), []
                for doc_id, text, spans in zip(part.column(0).to_pylist(), part.column(1), part.column(2)):
                    text, kept, done, runs = text.as_py(), [], 0, 0
                    for span in spans.as_py() or ():
                        if span["begin"] > done or not runs:
                            kept.append(text[done:span["begin"]])
                            runs += 1
                        done = max(done, span["end"])
                    kept = b"".join([*kept, text[done:]])
                    rows.append((doc_id, len(text), len(text) - len(kept), runs, kept))
                yield pa.RecordBatch.from_arrays(
                    [pa.array(c, pa.binary() if i == 4 else pa.int64()) for i, c in enumerate(zip(*rows))],
                    ["doc_id", "n_bytes", "n_removed", "n_spans", "kept"])

    marked = with_marks(texts, "doc", removed.select("doc"))
    zero = F.lit(0).cast("long")
    whole = marked.filter("not marked").select(
        "doc.doc_id", F.octet_length("text").cast("long").alias("n_bytes"), zero.alias("n_removed"),
        zero.alias("n_spans"), F.col("text").alias("kept"))
    return whole.unionByName(
        marked.filter("marked").join(by_doc, "doc", "left").select("doc.doc_id", "text", "spans")
        .mapInArrow(run, "doc_id long, n_bytes long, n_removed long, n_spans long, kept binary"))


def documents_without_repeats(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What is left of every document without strings of 400 bytes that occur more than once."""
    left = remove_repeats(read_table(spark, tables_dir, "documents"))
    return left.select("doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))
