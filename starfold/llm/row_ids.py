"""Telling rows apart that share an id, or have none."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starfold.session import materialize

ROW_ID = "_row_id"


def with_row_ids(rows: DataFrame, key: str = "doc_id") -> DataFrame:
    """Add ``_row_id``, a different long for every row, in the order of ``key`` with nulls last.

    Where the key is unique, it is the id. Otherwise the rows are numbered and written once, so that a
    repeated task can't number them anew.
    """
    repeated = rows.groupBy(key).agg(F.count(F.lit(1)).alias("n")).filter((F.col("n") > 1) | F.col(key).isNull())
    if repeated.isEmpty():
        return rows.withColumn(ROW_ID, F.col(key).cast("long"))
    order = F.col(key).asc_nulls_last()
    return materialize(rows.repartitionByRange(order).sortWithinPartitions(order)
                       .withColumn(ROW_ID, F.monotonically_increasing_id()), "numbered-rows")
