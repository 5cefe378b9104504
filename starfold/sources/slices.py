"""Tables stored in slices, one folder each, so that replacing one slice leaves the others' files alone."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from starfold.sources.tables import read_if_present


def read_slices(spark: SparkSession, path: str, schema: T.StructType, row_key: str) -> DataFrame:
    """All rows of a sliced table; a table not written yet has none.

    Filters on the slice keys choose folders, without reading the other slices. ``row_key`` is a column
    that is null in no row; an emptied slice holds one row without it.
    """
    stored = read_if_present(spark, path, schema)
    if stored is None:
        return spark.createDataFrame([], schema)
    return stored.select(*schema.names).filter(F.col(row_key).isNotNull())


def replace_slices(fresh: DataFrame, path: str, keys: Sequence[str], row_key: str, where: Column) -> str:
    """Replace the stored slices that ``where`` selects by those of ``fresh``, and write no others.

    ``keys`` name a slice; ``where`` is a condition on them that all rows of ``fresh`` meet. A selected
    slice that has no fresh rows is empty afterwards. The fresh rows are computed before any slice changes.
    """
    spark = fresh.sparkSession
    stored = read_if_present(spark, path, fresh.schema)
    if stored is not None:
        gone = stored.filter(where).select(*keys).distinct().join(fresh.select(*keys).distinct(), list(keys), "left_anti")
        fresh = fresh.unionByName(gone, allowMissingColumns=True)
    (fresh.repartition(*keys).sortWithinPartitions(*keys)  # one file for each slice
     .write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy(*keys).parquet(path))
    return path
