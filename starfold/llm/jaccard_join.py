"""Near duplicates by an n-gram Jaccard join over parity sketches.

A document's set of word shingles is hashed into a bit sketch in which every
shingle flips one bit. Two sketches differ in at most as many bits as the sets
differ in shingles, and similar sets differ in few. So if sketches are cut into
more words than that number, similar sets have some words in common:
documents are joined on equal words, within bands of similar size, and no
similar pair is missed. Candidates are then verified on the sets themselves.

The sketch that is joined has a bit for every 64-bit hash; only digests of its
words exist. A short sketch of a few bits per shingle rules out most false
candidates before any set is read again.

Equal sets are handled as one. Groups that share a word are first compared with one
member only; what that leaves unconnected is compared pair by pair, in blocks.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starfold.llm.marks import with_marks
from starfold.llm.row_ids import ROW_ID, with_row_ids
from starfold.operators.components import connected_components
from starfold.session import materialize
from starfold.sources.tables import read_table

SHINGLE_WORDS = 3
THRESHOLD = 90  # per cent of the union that two sets must share
CORPUS_SHINGLE_WORDS = 5
CORPUS_THRESHOLD = 80
_BAND_RATIO = 1.5
_SPARE = 8  # one word in so many is spare, so that words with few shingles need not be joined
_BLOCK = 1024  # members of a group that are compared with as many others at a time

SIGNATURE = ("doc_id long, n_shingles long, set_a long, set_b long, words array<long>, "
             "sketch binary")


def shingle_hashes(text: str | None, size: int) -> np.ndarray:
    """Sorted 64-bit hashes of a text's distinct shingles of ``size`` words.

    A-Z count as lower case, and words are divided by ASCII white space. Fewer words than
    ``size`` form one shingle; no words give an empty set.
    """
    words = (text or "").encode("utf-8", "replace").lower().split()
    if not words:
        return np.empty(0, np.uint64)
    hashes = np.fromiter(map(xxhash.xxh3_64_intdigest, words), np.uint64, len(words))
    span = min(size, len(words))
    mixed = np.full(len(words) - span + 1, span, np.uint64)
    for i in range(span):
        mixed = _mix(mixed * np.uint64(0x9E3779B97F4A7C15) + hashes[i:len(words) - span + 1 + i])
    return np.unique(mixed)


def _mix(x: np.ndarray) -> np.ndarray:
    """Spread every input bit over all 64 bits (a bijection)."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def bands(largest: int) -> np.ndarray:
    """Least set size of each band, up to the second above ``largest``."""
    edges = [1]
    while len(edges) < 3 or edges[-2] <= largest:
        edges.append(int(edges[-1] * _BAND_RATIO) + 1)
    return np.array(edges)


def most_apart(total: int, threshold: int) -> int:
    """Most shingles that two similar sets of ``total`` shingles together have in one of them only."""
    return total * (100 - threshold) // (100 + threshold)


def _word_keys(hashes: np.ndarray, band: int, size_limit: int, threshold: int) -> np.ndarray:
    """Keys of the sketch's words, equal for equal words at the same place and band.

    Similar sets of less than ``size_limit`` shingles differ in at most D words. Of D + 1 + E
    words they share E + 1 or more, so each document may leave out its E words with
    the fewest shingles, those of equal number together: one shared word is left.
    """
    apart = most_apart(2 * (size_limit - 1), threshold)
    if not apart:
        return np.empty(0, np.int64)  # only equal sets are similar
    spare = apart // _SPARE + 1
    words = apart + 1 + spare
    edges = np.searchsorted(hashes >> np.uint64(32), (np.arange(words + 1, dtype=np.uint64) << np.uint64(32)) // np.uint64(words))
    filled = np.diff(edges)
    kept = np.flatnonzero(filled >= np.sort(filled)[spare])
    keys = np.zeros(words, np.uint64)
    present = np.flatnonzero(filled)
    keys[present] = np.bitwise_xor.reduceat(_mix(hashes), edges[present])
    places = _mix(np.arange(words, dtype=np.uint64) + np.uint64(band << 32))
    return _mix(keys + places)[kept].view(np.int64)


def _short_sketch(hashes: np.ndarray) -> bytes:
    """A parity sketch of 2 to 4 bits per shingle, a power of two in length."""
    bits = max(64, 1 << int(2 * len(hashes) - 1).bit_length())
    flips = np.bincount((hashes & np.uint64(bits - 1)).astype(np.int64), minlength=bits)
    return np.packbits((flips & 1).astype(np.uint8)).tobytes()


def _folded(sketch: bytes, length: int) -> np.ndarray:
    """A sketch folded to a shorter length, as if it had been made with that."""
    bits = np.frombuffer(sketch, np.uint8)
    while len(bits) > length:
        bits = bits[:len(bits) // 2] ^ bits[len(bits) // 2:]
    return bits


def signatures(documents: DataFrame, size: int, threshold: int) -> DataFrame:
    """Set size, set digest, keys of sketch words and a short sketch of every document."""

    def signature(doc_id: int, text: str | None) -> tuple:
        hashes = shingle_hashes(text, size)
        if not len(hashes):
            return doc_id, 0, 0, 0, None, None
        edges = bands(len(hashes) * 100 // threshold + 1)
        band = int(np.searchsorted(edges, len(hashes), "right")) - 1
        words = _word_keys(hashes, band, int(edges[band + 1]), threshold)
        if len(hashes) * 100 // threshold >= edges[band + 1]:  # a similar set can lie in the next band
            words = np.concatenate([words, _word_keys(hashes, band + 1, int(edges[band + 2]), threshold)])
        a, b = np.bitwise_xor.reduce(_mix(hashes)), np.sum(_mix(hashes ^ np.uint64(0x5851F42D4C957F2D)))
        return (doc_id, len(hashes), int(a.view(np.int64)), int(b.view(np.int64)),
                words, _short_sketch(hashes))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        types = [pa.int64()] * 4 + [pa.list_(pa.int64()), pa.binary()]
        names = [field.split()[0] for field in SIGNATURE.split(", ")]
        for batch in batches:
            for at in range(0, batch.num_rows, 1000):
                part = batch.slice(at, 1000)
                rows = [signature(i, t.as_py()) for i, t in zip(part.column(0).to_pylist(), part.column(1))]
                yield pa.RecordBatch.from_arrays(
                    [pa.array(c, t) for c, t in zip(zip(*rows), types)], names)

    return documents.select(F.col("doc_id").cast("long"), "text").mapInArrow(run, SIGNATURE)


def _shingle_sets(documents: DataFrame, wanted: DataFrame, size: int) -> DataFrame:
    """The shingle hashes of the documents in ``wanted`` (doc_id)."""
    marked = with_marks(documents.select(F.col("doc_id").cast("long"), "text"), "doc_id", wanted).filter("marked")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, batch.num_rows, 1000):
                part = batch.slice(at, 1000)
                sets = [shingle_hashes(t.as_py(), size).view(np.int64) for t in part.column(1)]
                yield pa.RecordBatch.from_arrays([part.column(0), pa.array(sets, pa.list_(pa.int64()))],
                                                 ["doc_id", "shingles"])

    return (marked.select("doc_id", "text").mapInArrow(run, "doc_id long, shingles array<long>")
            .join(wanted, "doc_id", "left_semi"))


def _verify(pairs: DataFrame, documents: DataFrame, size: int, threshold: int) -> DataFrame:
    """The pairs (a, b) whose sets share at least ``threshold`` per cent of their union."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            left, right = batch.column(2), batch.column(3)
            keep = []
            for i in range(batch.num_rows):
                x, y = left[i].values.to_numpy(), right[i].values.to_numpy()
                both = np.sort(np.concatenate([x, y]))
                common = int((both[1:] == both[:-1]).sum())
                keep.append(100 * common >= threshold * (len(both) - common))
            yield pa.RecordBatch.from_arrays([batch.column(0), batch.column(1)], ["a", "b"]).filter(
                pa.array(keep, pa.bool_()))

    wanted = pairs.select(F.explode(F.array("a", "b")).alias("doc_id")).distinct()
    sets = materialize(_shingle_sets(documents, wanted, size), "shingles")
    of = lambda name, column: sets.select(F.col("doc_id").alias(name), F.col("shingles").alias(column))
    return (pairs.join(of("a", "x"), "a").join(of("b", "y"), "b").select("a", "b", "x", "y")
            .mapInArrow(run, "a long, b long"))


def _possible(pairs: DataFrame, signed: DataFrame, threshold: int) -> DataFrame:
    """The pairs (a, b) whose short sketches allow them to be similar."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = zip(*(batch.column(i).to_pylist() for i in range(2, 6)))
            keep = [int(np.bitwise_count(_folded(x, min(len(x), len(y))) ^ _folded(y, min(len(x), len(y)))).sum())
                    <= most_apart(n + m, threshold) for n, m, x, y in rows]
            yield pa.RecordBatch.from_arrays([batch.column(0), batch.column(1)], ["a", "b"]).filter(
                pa.array(keep, pa.bool_()))

    of = lambda name, n, sketch: signed.select(F.col("doc_id").alias(name), F.col("n_shingles").alias(n),
                                               F.col("sketch").alias(sketch))
    return (pairs.join(of("a", "n", "x"), "a").join(of("b", "m", "y"), "b")
            .filter(f"100 * least(n, m) >= {threshold} * greatest(n, m)")
            .select("a", "b", "n", "m", "x", "y").mapInArrow(run, "a long, b long"))


def _close_pairs(members: DataFrame, threshold: int) -> DataFrame:
    """Pairs of a group's members from different components whose sketches allow them to be similar.

    ``members`` has (word, doc_id, component, n_shingles, sketch, size). Large groups are cut
    into blocks, and every two blocks meet in a task of their own.
    """
    blocks = F.ceil(F.col("size") / _BLOCK).cast("int")
    own = F.pmod(F.xxhash64("doc_id"), blocks).cast("int")
    spread = (members.withColumn("_own", own)
              .withColumn("_other", F.explode(F.sequence(F.lit(0), blocks - 1)))
              .withColumn("low", F.least("_own", "_other")).withColumn("high", F.greatest("_own", "_other")))
    keys = ["word", "low", "high"]
    parts = int(members.sparkSession.conf.get("spark.sql.shuffle.partitions"))

    def compare(group: pa.Table) -> tuple[np.ndarray, np.ndarray]:
        ids, component, n = (group.column(c).to_numpy() for c in ("doc_id", "component", "n_shingles"))
        sketches = group.column("sketch").to_pylist()
        length = min(map(len, sketches))
        bits = np.stack([_folded(s, length) for s in sketches])
        found = []
        for i in range(len(ids) - 1):
            apart = np.bitwise_count(bits[i + 1:] ^ bits[i]).sum(axis=1, dtype=np.int64)
            near = (apart <= most_apart(n[i] + n[i + 1:], threshold)) & (component[i + 1:] != component[i])
            rest = np.flatnonzero(near) + i + 1
            found.append(np.stack([np.full(len(rest), i), rest]))
        x, y = np.concatenate([np.empty((2, 0), np.int64), *found], axis=1).astype(np.int64)
        return np.maximum(ids[x], ids[y]), np.minimum(ids[x], ids[y])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rest = None
        for batch in _then_none(batches):
            table = rest if batch is None else pa.Table.from_batches([batch])
            if batch is not None and rest is not None:
                table = pa.concat_tables([rest, table])
            if table is None or not table.num_rows:
                continue
            word, low, high = (table.column(k).to_numpy() for k in keys)
            starts = np.flatnonzero(np.concatenate(
                [[True], (word[1:] != word[:-1]) | (low[1:] != low[:-1]) | (high[1:] != high[:-1])]))
            ends = [*starts[1:], table.num_rows]
            if batch is not None:  # the last group may go on
                rest = table.slice(starts[-1])
                starts, ends = starts[:-1], ends[:-1]
            for start, end in zip(starts, ends):
                a, b = compare(table.slice(start, end - start))
                if len(a):
                    yield pa.RecordBatch.from_arrays([pa.array(a), pa.array(b)], ["a", "b"])

    return (spread.select(*keys, "doc_id", "component", "n_shingles", "sketch")
            .repartition(parts, *keys).sortWithinPartitions(*keys)
            .mapInArrow(run, "a long, b long").distinct())


def _then_none(items: Iterator) -> Iterator:
    yield from items
    yield None


def near_duplicates(documents: DataFrame, size: int = SHINGLE_WORDS,
                    threshold: int = THRESHOLD) -> DataFrame:
    """Group documents that are linked by similar sets of word shingles, directly or through others.

    Two documents are linked if their sets share at least ``threshold`` per
    cent of the union. Returns doc_id, n_shingles and component_id, the smallest doc_id of the
    group. Null texts and texts without words have no shingles and stand alone.
    Rows repeated with one doc_id should not occur; their texts are then linked
    through the id. Other columns are ignored; an empty table gives an empty result.
    """
    signed = materialize(signatures(documents, size, threshold), "signatures")
    digest = ["n_shingles", "set_a", "set_b"]
    first = materialize(signed.filter("n_shingles > 0").groupBy(*digest)
                        .agg(F.min("doc_id").alias("first_id")), "sets")
    shown = signed.join(first, digest).filter("doc_id = first_id")
    words = materialize(shown.select("doc_id", F.explode("words").alias("word")), "sketch-words")
    shared = materialize(words.groupBy("word").agg(F.count(F.lit(1)).alias("size"))
                         .filter("size > 1"), "shared-words")
    members = materialize(words.join(shared, "word").distinct(), "members")

    # Groups with the same members give the same pairs: one of them is enough.
    groups = members.groupBy("word", "size").agg(
        F.min("doc_id").alias("center"), F.expr("bit_xor(xxhash64(doc_id))").alias("_x"),
        F.expr("bit_xor(xxhash64(7, doc_id))").alias("_y"))
    groups = materialize(groups.groupBy("size", "center", "_x", "_y").agg(F.min("word").alias("word"))
                         .select("word", "center"), "groups")
    members = materialize(members.join(groups, "word"), "members")
    pairs = members.filter("doc_id <> center").select(F.col("doc_id").alias("a"),
                                                      F.col("center").alias("b")).distinct()
    pairs = materialize(_possible(pairs, signed, threshold), "pairs")
    links = materialize(_verify(pairs, documents, size, threshold), "links")
    found = materialize(connected_components(links), "components")

    own = members.filter("size > 2").join(found, F.col("doc_id") == F.col("node"), "left").select(
        "word", "doc_id", "size", F.coalesce("component", "doc_id").alias("component"))
    own = materialize(own, "members")
    open_groups = own.groupBy("word").agg(F.min("component").alias("_low"), F.max("component").alias("_high")) \
        .filter("_low < _high").select("word")
    sketches = signed.select("doc_id", "n_shingles", "sketch")
    close = materialize(_close_pairs(own.join(materialize(open_groups, "open-groups"), "word")
                                     .join(sketches, "doc_id"), threshold)
                        .join(pairs, ["a", "b"], "left_anti"), "pairs")
    links = links.unionByName(_verify(close, documents, size, threshold))
    found = materialize(connected_components(links), "components")

    component = (signed.select("doc_id", *digest).join(first, digest, "left")
                 .join(found, F.col("first_id") == F.col("node"), "left"))
    return component.select("doc_id", "n_shingles",
                            F.coalesce("component", "first_id", "doc_id").alias("component_id"))


def drop_near_duplicates(spark: SparkSession, documents: DataFrame, tables_dir: str) -> DataFrame:
    """One document of every group of near duplicates: five-word shingles, four fifths in common.

    Rows may share a doc_id; each is a document of its own.
    """
    rows = with_row_ids(documents)
    groups = near_duplicates(rows.select(F.col(ROW_ID).alias("doc_id"), "text"), CORPUS_SHINGLE_WORDS, CORPUS_THRESHOLD)
    dropped = groups.filter("doc_id <> component_id").select(F.col("doc_id").alias(ROW_ID))
    return rows.join(dropped, ROW_ID, "left_anti").select(documents.columns)


def document_components(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Groups of near duplicates among all documents."""
    return near_duplicates(read_table(spark, tables_dir, "documents"))
