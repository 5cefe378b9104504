"""Stored tables: one Parquet dataset per table under a folder."""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession

from starfold import schemas


def table_path(folder: str, name: str) -> str:
    return f"{folder.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read a stored table with its declared schema.

    Column selection and filters applied later reach the Parquet scan, so a
    job reads only the columns and row groups it needs.
    """
    schema = schemas.TABLES.get(name)
    reader = spark.read
    if schema is not None:
        reader = reader.schema(schema)
    return reader.parquet(table_path(folder, name))


def write_table(df: DataFrame, folder: str, name: str, mode: str = "overwrite") -> str:
    """Write a table as Parquet and return its path."""
    path = table_path(folder, name)
    df.write.mode(mode).parquet(path)
    return path


def read_if_present(spark: SparkSession, path: str, schema=None) -> DataFrame | None:
    """Read Parquet files, or return None if nothing was written there yet; other errors are raised."""
    reader = spark.read.schema(schema) if schema is not None else spark.read
    try:
        return reader.parquet(path)
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        return None
