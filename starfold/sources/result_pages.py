"""Stored warehouse result pages: positional text cells, and on every page the fields they belong to."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

PAGE_SCHEMA = T.StructType([
    T.StructField("rows", T.ArrayType(T.StructType([
        T.StructField("f", T.ArrayType(T.StructType([T.StructField("v", T.StringType())])))]))),
    T.StructField("schema", T.StructType([T.StructField("fields", T.ArrayType(T.StructType([
        T.StructField("name", T.StringType()), T.StructField("type", T.StringType())])))])),
])

# Warehouse column types and the Spark types their text cells become.
CELL_TYPES = {
    "INTEGER": T.LongType(), "INT64": T.LongType(), "FLOAT": T.DoubleType(),
    "FLOAT64": T.DoubleType(), "BOOLEAN": T.BooleanType(), "BOOL": T.BooleanType(),
    "STRING": T.StringType(), "TIMESTAMP": T.TimestampType(), "DATE": T.DateType(),
}


def page_fields(pages: DataFrame, body: str = "body") -> list[tuple[str, str]]:
    """(name, type) of every field that some page lists, by name; one with several types is text."""
    fields = pages.select(F.explode(F.from_json(body, PAGE_SCHEMA)["schema"]["fields"]).alias("field"))
    # One row for each column of the result.
    found = fields.groupBy("field.name").agg(F.collect_set("field.type").alias("types")).collect()
    return sorted((f["name"], f["types"][0] if len(f["types"]) == 1 else "STRING") for f in found)


def _typed(value: Column, wtype: str) -> Column:
    if wtype == "TIMESTAMP":
        # Timestamps are seconds since the epoch, written as a decimal number.
        return F.timestamp_micros(F.round(value.try_cast("double") * F.lit(1_000_000)).cast("long"))
    return value.try_cast(CELL_TYPES.get(wtype, T.StringType()))


def flatten_result_pages(pages: DataFrame, fields: Sequence[tuple[str, str]],
                         keys: Sequence[str] = ("job_id", "page_no"), body: str = "body") -> DataFrame:
    """One row per page row: the page's keys, ``row_no`` from 0, and the named fields with their types.

    Every cell is bound by its own page's field list, so jobs may differ in fields and their order.
    A field that a page doesn't list is null, as is a cell that isn't of its type.
    Pages without rows, or whose body isn't such JSON, give nothing.
    """
    parsed = pages.select(*keys, F.from_json(body, PAGE_SCHEMA).alias("page"))
    rows = parsed.select(*keys, F.transform("page.schema.fields", lambda f: f["name"]).alias("_names"),
                         F.posexplode("page.rows").alias("row_no", "_row"))

    def cell(name: str) -> Column:
        return F.get(F.col("_row.f"), F.array_position("_names", name).cast("int") - 1)["v"]

    return rows.select(*keys, "row_no", *[_typed(cell(name), wtype).alias(name) for name, wtype in fields])
