"""How text filters interact: what each one removes, depending on those applied before it.

Every filter keeps sorted lists of the rows that fail it, one list for each part of the corpus
and range of row numbers. What a filter removes after others is the difference between its
list and the union of theirs. Sizes of unions and differences add up over the ranges.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator, Sequence
from itertools import permutations
from math import factorial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starfold.session import materialize
from starfold.sources.tables import read_table

RANGE_BITS = 16  # a list covers 65,536 row numbers
_ROWS = 500  # rows converted at a time
FEWEST_WORDS = 200
LEAST_DISTINCT_PERCENT = 50
MOST_CAPITALS_PERCENT = 3
CAPITALS = b"ABCDEFGHIJKLMNOPQRSTUVWXYZ"
SYMBOLS = b"#$%&*|"


def _text_fails(text: bytes) -> list[bool]:
    """Too few words, too repetitive, too many capitals, symbols."""
    words = text.split()  # at the white space of ASCII
    capitals = len(text) - len(text.translate(None, CAPITALS))
    return [len(words) < FEWEST_WORDS,
            100 * len(set(words)) < LEAST_DISTINCT_PERCENT * len(words),
            100 * capitals > MOST_CAPITALS_PERCENT * len(text.decode("utf-8", "replace")),
            len(text) > len(text.translate(None, SYMBOLS))]


def filter_failures(documents: DataFrame) -> DataFrame:
    """Which filters each document fails: row (a new number), doc_id, part, and booleans A to E.

    A: under 200 words. B: under half of the words are distinct. C: over 3 % capitals. D: holds one of
    ``#$%&*|``. E: a row with a smaller doc_id has the same text. Null texts count as empty, null
    languages as the part ''. Every row counts, also rows that share a doc_id; one without a
    doc_id never fails E.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, batch.num_rows, _ROWS):
                part = batch.slice(at, _ROWS)
                texts = [t.as_py() for t in part.column(2)]
                fails = zip(*map(_text_fails, texts))
                digests = pa.array([hashlib.sha256(t).digest() for t in texts], pa.binary())
                yield pa.RecordBatch.from_arrays(
                    [part.column(0), part.column(1), digests, *(pa.array(f, pa.bool_()) for f in fails)],
                    ["doc_id", "part", "digest", *"ABCD"])

    rows = documents.select(F.col("doc_id").cast("long"), F.coalesce("lang", F.lit("")).alias("part"),
                            F.coalesce("text", F.lit("")).cast("binary").alias("text"))
    rows = materialize(
        rows.mapInArrow(run, "doc_id long, part string, digest binary, A boolean, B boolean, C boolean, D boolean")
        .withColumn("row", F.monotonically_increasing_id()), "filter-failures")
    # One row for each text, found again by its own doc_id: a frequent text is no frequent join key.
    first = rows.groupBy("digest").agg(F.min("doc_id").alias("doc_id")).withColumn("first", F.lit(True))
    return (rows.join(first, ["doc_id", "digest"], "left")
            .select("row", "doc_id", "part", *"ABCD",
                    (F.col("first").isNull() & F.col("doc_id").isNotNull()).alias("E")))


def _without(ids: np.ndarray, others: np.ndarray) -> np.ndarray:
    """Sorted ``ids`` that aren't in sorted ``others``; the shorter list leaps through the longer one."""
    if not len(ids) or not len(others):
        return ids
    if len(others) < len(ids):
        place = np.searchsorted(ids, others)
        place = place[place < len(ids)]
        return np.delete(ids, place[ids[place] == others[:len(place)]])
    place = np.minimum(np.searchsorted(others, ids), len(others) - 1)
    return ids[others[place] != ids]


def _removals(lists: list[np.ndarray], marked: list[np.ndarray]) -> Iterator[tuple[int, ...]]:
    """For each set of filters applied earlier (as bits) and each filter after them: what it removes.

    Gives the set, the filter, the number of rows removed, and how many of them are in each marked list.
    """
    unions = {0: np.array([], np.int64)}
    for earlier in range(1 << len(lists)):
        union = unions.pop(earlier)
        for at, ids in enumerate(lists):
            if earlier >> at & 1:
                continue
            removed = _without(ids, union)
            if earlier | 1 << at not in unions:
                unions[earlier | 1 << at] = np.insert(union, np.searchsorted(union, removed), removed)
            yield earlier, at, len(removed), *(len(removed) - len(_without(removed, m)) for m in marked)


def filter_interactions(failures: DataFrame, filters: Sequence[str], marks: Sequence[str]) -> DataFrame:
    """What every filter removes at every place of every order of the filters, for each part.

    ``failures`` has ``row`` (a number of its own for each row), ``part``, a boolean column for each
    filter and each mark. Returns, for each part, order and step: kept, removed, redundant (fail the
    step's filter, but were removed before), unique_fails (fail no other filter), shapley (the
    filter's removals summed over all orders), and for each mark the removed rows that carry it.
    No row may have a null part. An empty table gives no rows.
    """
    n = len(filters)
    marks = list(marks)
    listed = [F.sort_array(F.collect_list(F.when(F.col(c), F.col("row")))).alias(f"_{i}")
              for i, c in enumerate([*filters, *marks])]
    lists = failures.groupBy("part", F.shiftright("row", RANGE_BITS).alias("range")).agg(*listed)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(batch.num_rows):
                ids = [batch.column(i)[at].values.to_numpy() for i in range(1, batch.num_columns)]
                counts = list(zip(*_removals(ids[:n], ids[n:])))
                yield pa.RecordBatch.from_arrays(
                    [pa.array([batch.column(0)[at].as_py()] * len(counts[0])),
                     *(pa.array(c, pa.int64()) for c in counts)], names)

    names = ["part", "earlier", "filter", "removed", *(f"_m{i}" for i in range(len(marks)))]
    found = lists.drop("range").mapInArrow(run, ", ".join(
        ["part string", *(f"{c} long" for c in names[1:])])).groupBy("part", "earlier", "filter").agg(
        *[F.sum(c).alias(c) for c in names[3:]])
    found = materialize(found, "filter-removals")

    others = (1 << n) - 1
    size = F.bit_count("earlier").cast("int")
    orders = F.element_at(F.array(*[F.lit(factorial(k) * factorial(n - 1 - k)) for k in range(n)]), size + 1)
    totals = found.groupBy("part", "filter").agg(
        F.sum(F.when(F.col("earlier") == 0, F.col("removed"))).alias("fails"),
        F.sum(F.when(F.col("earlier") == F.lit(others) - F.expr("shiftleft(1L, cast(filter as int))"),
                     F.col("removed"))).alias("unique_fails"),
        F.sum(F.col("removed") * orders).cast("long").alias("shapley"))
    parts = failures.groupBy("part").agg(F.count(F.lit(1)).alias("rows"))

    steps = failures.sparkSession.createDataFrame(
        [("".join(filters[i] for i in order), step + 1, sum(1 << i for i in order[:step]), order[step])
         for order in permutations(range(n)) for step in range(n)],
        "filter_order string, step int, earlier long, filter long")
    # Rows kept after a step: those of the part less what this and the earlier steps removed.
    before = (steps.alias("a").join(steps.alias("b"), F.expr("a.filter_order = b.filter_order and b.step <= a.step"))
              .selectExpr("a.filter_order", "a.step", "b.earlier", "b.filter"))
    gone = before.join(found, ["earlier", "filter"]).groupBy("part", "filter_order", "step").agg(
        F.sum("removed").alias("gone"))
    return (steps.join(found, ["earlier", "filter"]).join(totals, ["part", "filter"]).join(parts, "part")
            .join(gone, ["part", "filter_order", "step"])
            .select("part", "filter_order", "step", (F.col("rows") - F.col("gone")).alias("kept"), "removed",
                    (F.col("fails") - F.col("removed")).alias("redundant"), "unique_fails",
                    *[F.col(f"_m{i}").alias(m) for i, m in enumerate(marks)], "shapley"))


def audit_document_filters(documents: DataFrame, labels: DataFrame) -> DataFrame:
    """:func:`filter_interactions` of :func:`filter_failures`, with removed good and toxic rows by ``labels``.

    A document without a label counts as neither; of repeated labels, the highest counts.
    """
    marked = labels.groupBy("doc_id").agg((F.max("quality") == 1).alias("good_lost"),
                                          (F.max("toxic") == 1).alias("toxic_lost"))
    failures = materialize(filter_failures(documents).join(marked, "doc_id", "left"), "labelled-failures")
    return filter_interactions(failures, "ABCDE", ["good_lost", "toxic_lost"])


def document_filter_audit(spark: SparkSession, tables_dir: str) -> DataFrame:
    """For each language, what five text filters remove in each of their 120 orders."""
    return audit_document_filters(read_table(spark, tables_dir, "documents"), read_table(spark, tables_dir, "labels"))


DOCUMENT_FILTER_AUDIT_SQL = r"""
WITH texts AS (SELECT doc_id, coalesce(lang, '') AS part, coalesce(text, '') AS text FROM documents),
counted AS (
  SELECT doc_id, part, text, regexp_extract_all(text, '[^\x20\x09-\x0D]+') AS words FROM texts),
fails AS (
  SELECT doc_id, part, unnest([
    {'f': 'A', 'fails': len(words) < 200},
    {'f': 'B', 'fails': 100 * len(list_distinct(words)) < 50 * len(words)},
    {'f': 'C', 'fails': 100 * length(regexp_replace(text, '[^A-Z]', '', 'g')) > 3 * length(text)},
    {'f': 'D', 'fails': regexp_matches(text, '[#$%&*|]')},
    {'f': 'E', 'fails': doc_id > min(doc_id) OVER (PARTITION BY text)}], recursive := true) FROM counted),
failed AS (
  SELECT part, doc_id, coalesce(string_agg(f, '') FILTER (fails), '') AS failed FROM fails GROUP BY ALL),
kinds AS (
  SELECT part, failed, count(*) AS n, count(*) FILTER (quality = 1) AS good, count(*) FILTER (toxic = 1) AS bad
  FROM failed LEFT JOIN labels USING (doc_id) GROUP BY ALL),
letters AS (SELECT unnest(['A', 'B', 'C', 'D', 'E']) AS f),
orders AS (
  SELECT a.f || b.f || c.f || d.f || e.f AS filter_order
  FROM letters a JOIN letters b ON b.f <> a.f JOIN letters c ON c.f NOT IN (a.f, b.f)
  JOIN letters d ON d.f NOT IN (a.f, b.f, c.f) JOIN letters e ON e.f NOT IN (a.f, b.f, c.f, d.f)),
steps AS (
  SELECT filter_order, step::INT AS step, filter_order[step] AS f, filter_order[1:step - 1] AS earlier
  FROM orders, range(1, 6) r(step)),
sums AS (
  SELECT part, filter_order, step, f,
    coalesce(sum(n) FILTER (translate(failed, earlier || f, '') = failed), 0) AS kept,
    coalesce(sum(n) FILTER (contains(failed, f) AND translate(failed, earlier, '') = failed), 0) AS removed,
    coalesce(sum(n) FILTER (contains(failed, f) AND translate(failed, earlier, '') <> failed), 0) AS redundant,
    coalesce(sum(n) FILTER (failed = f), 0) AS unique_fails,
    coalesce(sum(good) FILTER (contains(failed, f) AND translate(failed, earlier, '') = failed), 0) AS good_lost,
    coalesce(sum(bad) FILTER (contains(failed, f) AND translate(failed, earlier, '') = failed), 0) AS toxic_lost
  FROM kinds, steps GROUP BY ALL)
SELECT part, filter_order, step, kept::BIGINT AS kept, removed::BIGINT AS removed, redundant::BIGINT AS redundant,
       unique_fails::BIGINT AS unique_fails, good_lost::BIGINT AS good_lost, toxic_lost::BIGINT AS toxic_lost,
       (sum(removed) OVER (PARTITION BY part, f))::BIGINT AS shapley
FROM sums"""
