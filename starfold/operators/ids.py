"""Dense consecutive ids for new dictionary entries."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from starfold.session import materialize

_PARTITION_SHIFT = 33


def assign_ids(new: DataFrame, order: Sequence[str], id_col: str, base: Column) -> DataFrame:
    """Number ``new`` rows base + 1, base + 2, ... in ``order`` (a total order).

    A global ``row_number`` would run in one task. Instead rows are range
    partitioned and sorted, each row gets its place within its partition,
    and a per-partition count table (one row per partition) gives each
    partition its offset. The partitioned rows are checkpointed first so
    the range boundaries and places cannot change between the two uses or
    after a lost executor.

    ``base`` is a scalar column such as the largest existing id.
    """
    spark = new.sparkSession
    partitions = int(spark.conf.get("spark.sql.shuffle.partitions", "200"))
    placed = materialize(new.repartitionByRange(partitions, *order)
                         .sortWithinPartitions(*order)
                         .withColumn("_mid", F.monotonically_increasing_id()), "ids")
    placed = placed.select(
        "*",
        F.shiftright("_mid", _PARTITION_SHIFT).alias("_part"),
        (F.col("_mid") - F.shiftleft(F.shiftright("_mid", _PARTITION_SHIFT),
                                     _PARTITION_SHIFT)).alias("_place"))
    sizes = placed.groupBy("_part").agg(F.count(F.lit(1)).alias("_size"))
    # One row per partition, so this window and the broadcast are small.
    offsets = sizes.select(
        "_part",
        F.coalesce(F.sum("_size").over(
            Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)),
            F.lit(0)).alias("_offset"))
    numbered = placed.join(F.broadcast(offsets), "_part")
    return numbered.withColumn(
        id_col, (base + F.col("_offset") + F.col("_place") + F.lit(1)).cast("long")
    ).drop("_mid", "_part", "_place", "_offset")


def number_rows(df: DataFrame, order: Sequence, col: str = "position", start: int = 1) -> DataFrame:
    """Number rows start, start + 1, ... in ``order`` (columns or sort expressions).

    The same distributed numbering as :func:`assign_ids`, for listings that
    may be as large as a third of a table: no single task holds them all.
    ``order`` must be a total order for the numbering to be repeatable.
    """
    return assign_ids(df, order, col, F.lit(start - 1).cast("long")).withColumn(
        col, F.col(col).cast("int"))


def next_id_base(dim: DataFrame, id_col: str) -> Column:
    """The largest existing id, or 0 for an empty table, as a scalar column."""
    return dim.select(F.coalesce(F.max(id_col), F.lit(0)).cast("long")).scalar()


def assign_ids_by_group(new: DataFrame, group: str, order: Sequence[str], id_col: str,
                        bases: DataFrame) -> DataFrame:
    """Like :func:`assign_ids`, numbering each ``group`` from its own base in one pass.

    ``bases`` holds one row per group: (group, base). Rows are range
    partitioned by (group, order), so a partition may hold the end of one
    group and the start of the next; the per-(partition, group) table of
    sizes and first places (a few rows per partition) gives every row its
    offset within its group.
    """
    spark = new.sparkSession
    partitions = int(spark.conf.get("spark.sql.shuffle.partitions", "200"))
    keys = [group, *order]
    placed = materialize(new.repartitionByRange(partitions, *keys)
                         .sortWithinPartitions(*keys)
                         .withColumn("_mid", F.monotonically_increasing_id()), "ids")
    placed = placed.select(
        "*",
        F.shiftright("_mid", _PARTITION_SHIFT).alias("_part"),
        (F.col("_mid") - F.shiftleft(F.shiftright("_mid", _PARTITION_SHIFT),
                                     _PARTITION_SHIFT)).alias("_place"))
    sizes = placed.groupBy("_part", group).agg(F.count(F.lit(1)).alias("_size"),
                                               F.min("_place").alias("_first"))
    # A few rows per partition, so this window and the broadcasts are small.
    before = Window.partitionBy(group).orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = sizes.select("_part", group, "_first",
                           F.coalesce(F.sum("_size").over(before), F.lit(0)).alias("_offset"))
    numbered = (placed.join(F.broadcast(offsets), ["_part", group])
                .join(F.broadcast(bases.select(group, F.col("base").alias("_base"))), group))
    value = F.col("_base") + F.col("_offset") + (F.col("_place") - F.col("_first")) + F.lit(1)
    return numbered.withColumn(id_col, value.cast("long")).drop(
        "_mid", "_part", "_place", "_offset", "_first", "_base")
