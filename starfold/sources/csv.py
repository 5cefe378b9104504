"""CSV inputs and exports: event batches, dictionaries, cohorts, model output."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from starfold import schemas
from starfold.functions.time import from_epoch_micros


def scan_events_csv(spark: SparkSession, path: str) -> DataFrame:
    """Headed event CSVs (type code, repo, login, epoch microseconds), bound by header name.

    Files may carry more columns in any order; only the four named ones are
    kept. Times become timestamps truncated to whole seconds.
    """
    raw = spark.read.option("header", "true").csv(path)
    missing = [c for c in ("type", "repo", "login", "created_at") if c not in raw.columns]
    if missing:
        raise ValueError(f"event files lack columns {missing}")
    return raw.select(F.col("type").cast("int").alias("type"), "repo", "login",
                      from_epoch_micros(F.col("created_at").cast("long")).alias("created_at"))


def scan_table_csv(spark: SparkSession, path: str, schema, defaults: dict[str, Column] | None = None) -> DataFrame:
    """Headed dictionary CSVs bound by header name; absent columns take defaults (else null)."""
    raw = spark.read.option("header", "true").csv(path)
    defaults = defaults or {}
    cols = []
    for field in schema.fields:
        if field.name in raw.columns:
            cols.append(F.col(field.name).cast(field.dataType).alias(field.name))
        else:
            cols.append(defaults.get(field.name, F.lit(None)).cast(field.dataType).alias(field.name))
    return raw.select(cols)


def scan_ratings_csv(spark: SparkSession, path: str) -> DataFrame:
    """Headerless cohort CSVs: login_id, repo_id, rating, epoch seconds."""
    return spark.read.schema(schemas.COHORT_CSV).csv(path)


def scan_recommendations_csv(spark: SparkSession, path: str) -> DataFrame:
    """Headerless model output: model_id, repo_id, recommended_repo_id, score.

    Gzip files are read by their suffix.
    """
    return spark.read.schema(schemas.RECOMMENDATIONS).csv(path)
