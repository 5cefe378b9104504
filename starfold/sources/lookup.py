"""Key/value lookups such as shortcode images or language colours."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from starfold import schemas

def scan_lookup_csv(spark: SparkSession, path: str) -> DataFrame:
    """Read a headerless 'key,value' lookup file."""
    return spark.read.schema(schemas.LOOKUP_CSV).csv(path)

