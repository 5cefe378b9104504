"""Streaming jobs run to completion over the archive table.

Each run gets a fresh folder under the session's shared folder for its
checkpoint and sinks, then returns the final result as a table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from starfold.session import new_work_dir
from starfold.sources.tables import table_path
from starfold.streaming import ingest as stream_ingest_mod
from starfold.streaming import pairs, windows


def stream_ingest_archive(spark: SparkSession, tables_dir: str, work_dir: str | None = None,
                          initial_dir: str | None = None) -> DataFrame:
    """Ingest the archive as a stream, one UTC day at a time, and return the final ratings.

    ``work_dir`` keeps the checkpoint and every applied state; running again
    with the same folder resumes where the last run stopped.
    """
    work = work_dir or new_work_dir(spark, "stream-ingest")
    initial = initial_dir or tables_dir
    query = stream_ingest_mod.stream_ingest(
        spark, table_path(tables_dir, "archive_events"), f"{work}/state", f"{work}/checkpoint")
    query.awaitTermination()
    # The input is fully read: the days still open are applied too.
    stream_ingest_mod.flush(spark, f"{work}/state", initial)
    return stream_ingest_mod.final_tables(spark, f"{work}/state", initial)["ratings"]


def stream_new_pairs(spark: SparkSession, tables_dir: str, work_dir: str | None = None) -> DataFrame:
    """Every user-project pair once, with the time of the event that first brought it."""
    work = work_dir or new_work_dir(spark, "stream-pairs")
    query = pairs.stream_new_pairs(spark, table_path(tables_dir, "archive_events"),
                                   f"{work}/pairs", f"{work}/checkpoint")
    query.awaitTermination()
    return spark.read.parquet(f"{work}/pairs")


def stream_window_counts(spark: SparkSession, tables_dir: str, days: int = 7,
                         work_dir: str | None = None) -> DataFrame:
    """Per-project event counts over windows of ``days`` days sliding by one day."""
    work = work_dir or new_work_dir(spark, "stream-windows")
    query = windows.stream_daily_counts(spark, table_path(tables_dir, "archive_events"),
                                        f"{work}/daily", f"{work}/checkpoint")
    query.awaitTermination()
    return windows.window_counts(windows.latest_daily(spark, f"{work}/daily"), days)


# ---------------------------------------------------------------- results stated in SQL

def window_counts_sql(days: int = 7) -> str:
    """Per-project counts over windows of ``days`` days sliding by one day, in plain SQL."""
    return f"""
WITH e AS (
  SELECT DISTINCT id, type, repo.name AS repo, created_at FROM archive_events
  WHERE type IN ('WatchEvent', 'ForkEvent') AND repo.name IS NOT NULL),
d AS (
  SELECT CAST(timezone('UTC', created_at) AS DATE) AS day, repo, count(*) AS n,
         count(*) FILTER (WHERE type = 'WatchEvent') AS s,
         count(*) FILTER (WHERE type = 'ForkEvent') AS f
  FROM e GROUP BY ALL),
w AS (SELECT day - CAST(k AS INTEGER) AS start, repo, n, s, f FROM d, range(0, {days}) t(k))
SELECT timezone('UTC', CAST(start AS TIMESTAMP)) AS window_start,
       timezone('UTC', CAST(start + {days} AS TIMESTAMP)) AS window_end, repo,
       CAST(sum(n) AS BIGINT) AS num_events, CAST(sum(s) AS BIGINT) AS stars,
       CAST(sum(f) AS BIGINT) AS forks
FROM w GROUP BY start, repo"""


STREAM_WINDOW_COUNTS_SQL = window_counts_sql(7)
