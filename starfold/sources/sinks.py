"""Writers: CSV exports, typed appends and replacement of stored slices."""

from __future__ import annotations

import uuid
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def export_csv(df: DataFrame, path: str, header: bool = False,
               compression: str | None = None, mode: str = "overwrite") -> str:
    """Write CSV shards, optionally with a header and gzip-compressed."""
    writer = df.write.mode(mode).option("header", str(bool(header)).lower())
    if compression:
        writer = writer.option("compression", compression)
    writer.csv(path)
    return path


def typed_append(df: DataFrame, target_schema, path: str, columns: Sequence[str] | None = None,
                 fmt: str = "parquet") -> str:
    """Cast a subset of columns to the target's types and append them.

    Columns are bound by name, so a header may list them in any order; a
    column the target lacks is an error. Target columns not given are null.
    """
    fields = {f.name: f for f in target_schema.fields}
    chosen = list(columns) if columns is not None else list(df.columns)
    unknown = [c for c in chosen if c not in fields]
    if unknown:
        raise ValueError(f"columns not in the target: {unknown}")
    if len(chosen) != len(df.columns):
        raise ValueError(f"expected {len(chosen)} columns, got {len(df.columns)}")
    renamed = df.toDF(*chosen)
    out = renamed.select([
        (F.col(f.name) if f.name in chosen else F.lit(None)).cast(f.dataType).alias(f.name)
        for f in target_schema.fields])
    out.write.mode("append").format(fmt).save(path)
    return path


def write_sorted(df: DataFrame, path: str, keys: Sequence[str], order: Sequence[Column | str] = (),
                 group_bytes: int = 1 << 20) -> str:
    """Write Parquet files sorted by ``keys`` over all files, then by ``order``.

    A filter on the keys then reads few row groups: the others' least and greatest keys rule them out. Row groups
    are small, about ``group_bytes``, for lookups of single keys.
    """
    (df.repartitionByRange(*keys).sortWithinPartitions(*keys, *order)
     .write.mode("overwrite").option("parquet.block.size", group_bytes).parquet(path))
    return path


def replace_slice(target: DataFrame, new: DataFrame, where: Column) -> DataFrame:
    """The target without the rows ``where`` selects, plus ``new``.

    ``where`` is null-safe: a row whose key is null is kept, not lost.
    """
    kept = target.filter(~F.coalesce(where, F.lit(False)))
    return kept.unionByName(new.select(*target.columns))


def slice_predicate(keys: dict) -> Column:
    """Equality on every key of one slice, such as language, period and end_date."""
    cond = F.lit(True)
    for k, v in keys.items():
        cond = cond & (F.col(k) == F.lit(v))
    return cond


def query_to_table(spark, sql: str, table: str) -> str:
    """Run a SQL query and replace ``table`` with its result; an absent table is not an error.

    The result is written under another name first, so a query that fails, or
    that reads the table it replaces, loses nothing.
    """
    fresh = f"{table}_{uuid.uuid4().hex[:12]}"
    spark.sql(sql).write.saveAsTable(fresh)
    spark.sql(f"DROP TABLE IF EXISTS {table}")
    spark.sql(f"ALTER TABLE {fresh} RENAME TO {table}")
    return table
