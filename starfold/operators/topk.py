"""Top-k per group without funnelling a large group through one task."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

# Buckets a group is split into before its final cut. A group then reaches
# one task with at most ``SPLIT_BUCKETS * k`` rows, however large it is.
SPLIT_BUCKETS = 32


def top_k_per_group(df: DataFrame, group_cols: Sequence[str], order: Sequence[Column],
                    k: int, spread_col: str, rank_col: str | None = None,
                    rank_order: Sequence[Column] | None = None,
                    position_col: str = "_pos") -> DataFrame:
    """Keep the first ``k`` rows of every group in ``order``.

    Rows are first cut to ``k`` within (group, hash bucket of ``spread_col``)
    and then within the group, so a group holding a large share of all rows
    is still spread over many tasks. ``order`` must be a total order, and any
    row in the global first ``k`` is in its bucket's first ``k``, so the result
    is exact. ``rank_col``, if given, gets the competition rank by
    ``rank_order`` among the kept rows.
    """
    bucket = F.pmod(F.xxhash64(F.col(spread_col)), F.lit(SPLIT_BUCKETS))
    first = Window.partitionBy(*group_cols, bucket).orderBy(*order)
    pre = (df.withColumn("_bucket_pos", F.row_number().over(first))
             .filter(F.col("_bucket_pos") <= k)
             .drop("_bucket_pos"))
    final = Window.partitionBy(*group_cols).orderBy(*order)
    out = pre.withColumn(position_col, F.row_number().over(final))
    if rank_col:
        ranked = Window.partitionBy(*group_cols).orderBy(*(rank_order or order))
        out = out.withColumn(rank_col, F.rank().over(ranked))
    out = out.filter(F.col(position_col) <= k)
    if position_col == "_pos":
        out = out.drop("_pos")
    return out
