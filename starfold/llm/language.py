"""Language identification by rank-order profiles.

A profile lists the most frequent letter n-grams of a language by rank. A
document's own n-grams are ranked the same way, and the language whose profile
puts them least out of place wins.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from starfold.operators.topk import top_k_per_group
from starfold.sources.tables import read_table

PROFILE = 400  # n-grams in a profile
TRAINING_ROWS = 4000  # about as many rows are read for each language's profile
NO_LANGUAGE = "und"
_PART = 1 << 20  # code points counted at a time
_BITS = 21  # of one code point in an n-gram's key
_SPACE = 32


def letter_table() -> np.ndarray:
    """For every code point its lower-case letter, or a space."""
    table = np.full(0x110000, _SPACE, np.int64)
    for code in range(0x110000):
        letter = chr(code)
        if letter.isalpha():
            low = letter.lower()
            table[code] = ord(low) if len(low) == 1 else code
    return table


def _part_grams(codes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    space = codes == _SPACE
    codes = codes[np.append(True, ~(space[1:] & space[:-1]))]
    two = codes[:-1] << _BITS | codes[1:]
    three = two[:-1] << _BITS | codes[2:]
    return np.unique(np.concatenate([codes[codes != _SPACE], two, three]), return_counts=True)


def count_grams(text: str, letters: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Keys and counts of a text's 1- to 3-grams of letters; words are bounded by one space."""
    codes = letters[np.frombuffer(f" {text} ".encode("utf-32-le", "replace"), np.uint32)]
    parts = [_part_grams(codes[max(at - 2, 0):at + _PART]) for at in range(0, len(codes), _PART)]
    if len(parts) == 1:
        return parts[0]
    keys, where = np.unique(np.concatenate([k for k, _ in parts]), return_inverse=True)
    return keys, np.bincount(where, np.concatenate([n for _, n in parts])).astype(np.int64)


def learn_profiles(documents: DataFrame, profile: int = PROFILE,
                   training_rows: int = TRAINING_ROWS) -> dict[str, list[int]]:
    """Each language's n-grams by falling frequency, from about ``training_rows`` rows of each.

    ``documents`` has doc_id, text and lang; rows without a lang or text are not used.
    """
    known = documents.filter("lang is not null and text is not null")
    sizes = known.groupBy("lang").count().collect()  # one row per language, like the profiles
    if not sizes:
        return {}
    share = F.create_map(*[F.lit(x) for r in sizes for x in (r.lang, training_rows / r["count"])])
    drawn = F.pmod(F.xxhash64("doc_id"), F.lit(1 << 30)) < share[F.col("lang")] * (1 << 30)
    letters = letter_table()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            counts: dict[str, list] = {}
            for lang, text in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist()):
                counts.setdefault(lang, []).append(count_grams(text, letters))
            for lang, parts in counts.items():
                keys, where = np.unique(np.concatenate([k for k, _ in parts]), return_inverse=True)
                total = np.bincount(where, np.concatenate([n for _, n in parts])).astype(np.int64)
                yield pa.RecordBatch.from_arrays(
                    [pa.array([lang] * len(keys), pa.string()), pa.array(keys), pa.array(total)],
                    ["lang", "gram", "n"])

    grams = (known.filter(drawn).select("lang", "text")
             .mapInArrow(run, "lang string, gram long, n long")
             .groupBy("lang", "gram").agg(F.sum("n").alias("n")))
    top = top_k_per_group(grams, ["lang"], [F.col("n").desc(), F.col("gram")], profile, "gram",
                          position_col="rank")
    profiles: dict[str, list[int]] = {}
    for row in top.orderBy("lang", "rank").collect():  # languages x profile rows
        profiles.setdefault(row.lang, []).append(row.gram)
    return profiles


def identify(documents: DataFrame, profiles: dict[str, list[int]]) -> DataFrame:
    """Add ``lang_pred`` and ``score`` (0 to 1) to documents with a ``text``.

    Whole texts are read. The score compares the best language's distance with
    the second best's: 0.5 if both are alike, towards 1 if only one fits. A text
    that is null or has no letter gets ``und`` and score 0, as do all texts if
    there are no profiles. Ties go to the first language by name.
    """
    names = sorted(profiles)
    size = max([1, *map(len, profiles.values())])
    grams = np.unique(np.array([g for p in profiles.values() for g in p], np.int64))
    ranks = np.full((len(names), len(grams) + 1), size, np.int64)  # the last column: in no profile
    for i, name in enumerate(names):
        ranks[i, np.searchsorted(grams, profiles[name])] = np.arange(len(profiles[name]))
    letters = letter_table()

    def predict(text: str | None) -> tuple[str, float]:
        keys, counts = count_grams(text or "", letters)
        if not names or not len(keys) or keys[0] >= 1 << _BITS:  # single letters come first
            return NO_LANGUAGE, 0.0
        if len(keys) > size:  # the most frequent ones, all ties at the end included
            least = np.partition(counts, len(counts) - size)[len(counts) - size]
            keys, counts = keys[counts >= least], counts[counts >= least]
        order = np.lexsort((keys, -counts))[:size]
        at = np.searchsorted(grams, keys[order])
        at[grams[np.minimum(at, len(grams) - 1)] != keys[order]] = len(grams)
        known = ranks[:, at]
        apart = np.where(known == size, size, np.abs(known - np.arange(len(order))))
        far = apart.mean(axis=1) / size
        best = int(far.argmin())
        second = min([1.0, *np.delete(far, best)])
        return names[best], float(second / (far[best] + second)) if far[best] + second else 1.0

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [predict(text.as_py()) for text in batch.column("text")]
            rest = batch.drop_columns(["text"])
            yield pa.RecordBatch.from_arrays(
                [*rest.columns, pa.array([f[0] for f in found], pa.string()),
                 pa.array([f[1] for f in found], pa.float64())],
                [*rest.schema.names, "lang_pred", "score"])

    kept = documents.drop("lang_pred", "score")
    schema = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in kept.schema if f.name != "text")
    return kept.mapInArrow(run, f"{schema}, lang_pred string, score double")


def fold(row_id: str, folds: int) -> Column:
    """Which of ``folds`` parts a row belongs to, by a checksum of its id."""
    return F.crc32(F.col(row_id).cast("string").cast("binary")) % folds


def document_languages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Predict every document's language from profiles that a quarter of the documents took no part in."""
    documents = read_table(spark, tables_dir, "documents")
    held_out = F.coalesce(fold("doc_id", 4) == 2, F.lit(False))
    profiles = learn_profiles(documents.filter(~held_out).select("doc_id", "text", "lang"))
    return identify(documents.select("doc_id", held_out.alias("held_out"), "text"), profiles)
