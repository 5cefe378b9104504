"""Exact search for the highest inner products.

Vectors are processed from the longest to the shortest. They are rotated so
that the first coordinates hold most of their length (the right singular
vectors of a sample); the sum over these coordinates plus the product of the
remaining lengths bounds the whole inner product (Cauchy-Schwarz). The sums grow
piece by piece, and only pairs whose bound reaches a query's k-th best score so far
are computed in full.

Queries lie in groups and vectors in cells of similar length, both of bounded size. A task
compares one group with one cell. Neither goes where lengths alone rule out a result.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starfold.operators.topk import top_k_per_group
from starfold.session import materialize
from starfold.sources.tables import read_table

GROUP_VALUES = 1 << 21  # components of all queries in a group, about
CELL_VALUES = 1 << 22  # components of all vectors in a cell, at most
FIRST_VECTORS = 1_024  # longest vectors, which give every query a first k-th best score
SAMPLE = 10_000  # vectors whose singular vectors give the rotation
PIECES = 4  # of the rotated vectors, after each of which pairs are given up
_BLOCK = 1_024  # vectors compared at a time
_PAIRS = 65_536  # pairs computed in full at a time


def _matrix(rows: pa.Array | pa.ChunkedArray, width: int) -> np.ndarray:
    """Integer vectors as a matrix; shorter ones are filled up with zeros."""
    if isinstance(rows, pa.ChunkedArray):
        rows = rows.combine_chunks()
    sizes = rows.value_lengths().to_numpy(zero_copy_only=False)
    out = np.zeros((len(rows), width), np.int64)
    out[np.arange(width) < sizes[:, None]] = rows.flatten().to_numpy(zero_copy_only=False)
    return out


class _Queries:
    """Queries with their k best partners so far and the least score that still counts."""

    def __init__(self, ids: np.ndarray, vectors: np.ndarray, rotation: np.ndarray, k: int):
        self.ids, self.vectors, self.rotation, self.k = ids, vectors, rotation, k
        self.ends = [rotation.shape[1] * i // PIECES for i in range(1, PIECES + 1)]
        self.rotated, self.length, self.tails = self._rotate(vectors)
        self.least = np.full(len(ids), -np.inf)
        self.best = np.empty((0, 3), np.int64)  # query place, -score, vector id

    def _rotate(self, vectors: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Rotated vectors, their lengths, and what is left of the lengths after each piece."""
        turned = vectors @ self.rotation
        tails = [np.sqrt((turned[:, end:] ** 2).sum(axis=1)) for end in self.ends]
        return turned, np.sqrt((turned ** 2).sum(axis=1)), np.stack(tails, axis=1)

    def _open_pairs(self, rows: np.ndarray, rotated: np.ndarray, tails: np.ndarray,
                    slack: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Places of queries and vectors whose inner product may count, by partial sums that grow piece by piece."""
        columns, start = np.arange(len(rotated)), 0
        sums = np.zeros((len(rows), len(columns)))
        for piece, end in enumerate(self.ends):
            sums += self.rotated[rows, start:end] @ rotated[columns, start:end].T
            left = (self.least[rows] - slack[rows])[:, None] - np.outer(self.tails[rows, piece], tails[columns, piece])
            counts = sums >= left
            some, others = counts.any(axis=1), counts.any(axis=0)
            if not (some.all() and others.all()):  # go on without those that have no pair left
                rows, columns = rows[some], columns[others]
                sums, counts = sums[some][:, others], counts[some][:, others]
            start = end
        q, v = np.nonzero(counts)
        return rows[q], columns[v]

    def see(self, ids: np.ndarray, vectors: np.ndarray) -> None:
        """Compare vectors of about equal length with the queries that they can still matter to."""
        rotated, length, tails = self._rotate(vectors)
        slack = 1.0 + 1e-9 * length.max(initial=0.0) * self.length
        live = np.flatnonzero(self.length * length.max(initial=0.0) + slack >= self.least)
        found = [self.best]
        for part in np.array_split(live, len(live) // _BLOCK + 1):
            q, v = self._open_pairs(part, rotated, tails, slack)
            for at in range(0, len(q), _PAIRS):
                qs, vs = q[at:at + _PAIRS], v[at:at + _PAIRS]
                score = np.einsum("ij,ij->i", self.vectors[qs], vectors[vs])
                keep = (score >= self.least[qs]) & (self.ids[qs] != ids[vs])
                found.append(np.stack([qs[keep], -score[keep], ids[vs[keep]]], axis=1))
        rows = np.concatenate(found)
        rows = rows[np.lexsort((rows[:, 2], rows[:, 1], rows[:, 0]))]
        first = np.searchsorted(rows[:, 0], rows[:, 0])
        place = np.arange(len(rows)) - first
        self.best = rows[place < self.k]
        last = rows[place == self.k - 1]
        self.least[last[:, 0]] = np.maximum(self.least[last[:, 0]], -last[:, 1])


def top_inner_products(vectors: DataFrame, queries: DataFrame, k: int) -> DataFrame:
    """The ``k`` vectors with the highest inner product for every query, ties to the smaller id.

    Both tables have (vec_id, v), ``v`` an array of integers without nulls;
    shorter vectors count as filled up with zeros. A query is not its own
    partner. Returns query_id, rank, vec_id, score; fewer than ``k`` rows per query if there
    are fewer vectors. Rows without a vec_id take no part.

    Only the longest vectors and a sample, both of fixed number, pass through the driver.
    """
    length = F.sqrt(F.aggregate("v", F.lit(0.0), lambda s, x: s + x.cast("double") * x))
    vectors, queries = (t.filter("vec_id is not null").select(F.col("vec_id").cast("long"), F.col("v").cast("array<long>"),
                                                              length.alias("length")) for t in (vectors, queries))
    size = vectors.agg(F.max(F.size("v")).alias("width"), F.count(F.lit(1)).alias("n")).first()
    width = max(size.width or 1, 1)
    cell_bits = max(CELL_VALUES // width, 1).bit_length() - 1
    order = [F.desc("length"), F.col("vec_id")]
    # Row numbers start anew in each partition, so their upper bits name a run of at most 2^cell_bits vectors.
    ordered = materialize(vectors.repartitionByRange((size.n >> cell_bits) + 1, *order).sortWithinPartitions(*order)
                          .withColumn("cell", F.shiftright(F.monotonically_increasing_id(), cell_bits)), "vectors")
    sample = ordered.orderBy(F.xxhash64("vec_id")).limit(SAMPLE).select("v").toArrow()
    seen = _matrix(sample["v"], width).astype(float)
    rotation = np.linalg.svd(seen.T @ seen)[0]  # the sample's right singular vectors
    longest = ordered.orderBy(*order).limit(FIRST_VECTORS).select("vec_id", "v").toArrow()
    first_ids, first_vectors = longest["vec_id"].to_numpy(), _matrix(longest["v"], width)

    def start(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, batch.num_rows, _BLOCK):
                part = batch.slice(at, _BLOCK)
                state = _Queries(part.column(0).to_numpy(), _matrix(part.column(1), width), rotation, k)
                state.see(first_ids, first_vectors)
                yield pa.RecordBatch.from_arrays([*part.columns, pa.array(state.least)], [*part.schema.names, "least"])

    groups = queries.count() * width // GROUP_VALUES + 1
    started = materialize(
        queries.mapInArrow(start, "vec_id long, v array<long>, length double, least double")
        # The length from which on a vector can reach the k-th best score, a little lowered for rounding.
        .withColumn("reach", F.when(F.col("length") > 0, (F.col("least") - 1) / F.col("length") * (1 - F.signum("least") * 1e-8))
                    .otherwise(F.lit(float("-inf"))))
        .withColumn("group", F.pmod(F.xxhash64("vec_id", "v"), F.lit(groups))), "queries")

    # One entry for each group or cell.
    reaches = started.groupBy("group").agg(F.min("reach").alias("reach")).select(
        F.collect_list(F.struct("group", "reach"))).scalar()
    lengths = ordered.groupBy("cell").agg(F.max("length").alias("length")).select(
        F.collect_list(F.struct("cell", "length"))).scalar()
    asked = started.withColumn("_all", lengths).withColumn(
        "_cells", F.filter("_all", lambda c: c["length"] >= F.col("reach"))).select(
        "group", F.explode("_cells.cell").alias("cell"), "vec_id", "v", "least")
    met = ordered.withColumn("_all", reaches).withColumn(
        "_groups", F.filter("_all", lambda g: g["reach"] <= F.col("length"))).select(
        F.explode("_groups.group").alias("group"), "cell", "vec_id", "v", "length")

    def compare(some: pa.Table, cell: pa.Table) -> pa.Table:
        state = _Queries(some["vec_id"].to_numpy(), _matrix(some["v"], width), rotation, k)
        state.least = some["least"].to_numpy().copy()
        cell = cell.sort_by([("length", "descending"), ("vec_id", "ascending")]) if len(some) else cell.slice(0, 0)
        for at in range(0, len(cell), _BLOCK):
            block = cell.slice(at, _BLOCK)
            state.see(block["vec_id"].to_numpy(), _matrix(block["v"], width))
        q, score, vec = state.best.T
        return pa.table({"query_id": pa.array(state.ids[q], pa.int64()), "vec_id": pa.array(vec, pa.int64()),
                         "score": pa.array(-score, pa.int64())})

    found = asked.groupBy("group", "cell").cogroup(met.groupBy("group", "cell")).applyInArrow(
        compare, "query_id long, vec_id long, score long")
    return top_k_per_group(found, ["query_id"], [F.desc("score"), F.col("vec_id")], k, "vec_id",
                           position_col="rank").select("query_id", "rank", "vec_id", "score")


def as_integers(embeddings: DataFrame) -> DataFrame:
    """Vectors of floor(256 x) for every component x; those with a null or non-finite one are left out."""
    bad = F.exists("embedding", lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == F.lit(float("inf"))))
    return embeddings.filter(F.col("embedding").isNotNull() & ~bad).select(
        "vec_id", F.transform("embedding", lambda x: F.floor(x.cast("double") * 256)).alias("v"))


def nearest_vectors(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The 5 best partners of every 50th vector among all vectors."""
    vectors = as_integers(read_table(spark, tables_dir, "embeddings"))
    return top_inner_products(vectors, vectors.filter("vec_id % 50 = 0"), 5)


NEAREST_VECTORS_SQL = """
WITH v AS (
    SELECT vec_id, list_transform(embedding, lambda x: floor(256 * x::DOUBLE)) AS v FROM embeddings
    WHERE embedding IS NOT NULL
      AND len(list_filter(embedding, lambda x: x IS NULL OR NOT isfinite(x))) = 0),
scored AS (
    SELECT q.vec_id AS query_id, c.vec_id, list_inner_product(q.v, c.v)::BIGINT AS score
    FROM v q JOIN v c ON q.vec_id % 50 = 0 AND q.vec_id <> c.vec_id)
SELECT query_id,
       row_number() OVER (PARTITION BY query_id ORDER BY score DESC, vec_id)::INTEGER AS rank,
       vec_id, score
FROM scored
QUALIFY rank <= 5"""
