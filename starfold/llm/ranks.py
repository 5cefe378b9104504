"""Ranks within groups of any size, without sorting a group in one task."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

# Slices a group is ranked in. Each task sorts single slices, and the table
# of slice sizes has at most this many rows per group.
SLICES = 4096


def shuffle_key(seed: int, *cols: str) -> Column:
    """A repeatable pseudo-random number in [0, 1) for each row."""
    return F.shiftrightunsigned(F.xxhash64(F.lit(seed), *cols), 11) / F.lit(float(2 ** 53))


def rank_in_group(df: DataFrame, group: Sequence[str], key: str, ties: Sequence[str],
                  rank_col: str, size_col: str, slices: int = SLICES) -> DataFrame:
    """Number each group's rows 0, 1, ... by ``key`` (in [0, 1), about even), then ``ties``.

    A row's rank is the number of rows in the group's lower slices of
    [0, 1), from a small table of sizes, plus its place in its own slice.
    ``size_col`` gets the number of rows in the group. Group columns must not
    be null.
    """
    sliced = df.withColumn("_slice", F.floor(F.col(key) * slices).cast("int"))
    whole = Window.partitionBy(*group)
    before = whole.orderBy("_slice").rowsBetween(Window.unboundedPreceding, -1)
    sizes = (sliced.groupBy(*group, "_slice").agg(F.count(F.lit(1)).alias("_n"))
             .select(*group, "_slice", F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_before"),
                     F.sum("_n").over(whole).alias(size_col)))
    place = F.row_number().over(Window.partitionBy(*group, "_slice").orderBy(key, *ties)) - 1
    return (sliced.withColumn("_place", place).join(sizes, [*group, "_slice"])
            .withColumn(rank_col, F.col("_before") + F.col("_place"))
            .drop("_slice", "_place", "_before"))
