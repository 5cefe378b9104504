"""Ingest the archive as a stream: every UTC day is applied once, days ascending.

Each micro-batch writes its star and fork events to a staging table, under
its own batch id and partitioned by UTC day. Staged days wait, however late their
events come, until the caller closes them (:func:`close_days`) or the input ends
(:func:`flush`). Closed days are applied together, in ascending order, in one job,
which equals applying them one by one. An event for a day that is already applied
is an error, because the result would no longer be that of applying days in order.

State is kept as plain tables that grow by one partition per application
(``seq=N``), so each application writes only what changed: new ratings, users and
projects, and for every project it touches the rise of its event count. Stored
rating pairs never change; reading the catalog adds up the rises. An
application writes its partitions, then appends its row to ``_applied``,
last. Readers take partitions up to the newest applied ``seq``, so a
partly written application is invisible and is overwritten by the retry.
A replayed micro-batch rewrites its own staging folder with the same rows.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from starfold import schemas
from starfold.functions.time import utc_day
from starfold.operators import events as ev
from starfold.operators import ingest, merges
from starfold.session import temporary_tables
from starfold.sources.files import micro_batches, stream_location
from starfold.sources.tables import read_if_present, read_table

APPLIED_SCHEMA = T.StructType([
    T.StructField("seq", T.LongType()), T.StructField("through_day", T.DateType()),
    T.StructField("covered_batch", T.LongType())])
GROWING = {"ratings": schemas.RATINGS, "logins": schemas.LOGINS, "repos": schemas.REPOS}
EVENTS_SCHEMA = "repo_id long, added long, seq long"


def applied_batches(spark: SparkSession, state_root: str) -> DataFrame | None:
    return read_if_present(spark, f"{state_root}/_applied", APPLIED_SCHEMA)


def current_state(spark: SparkSession, state_root: str):
    """(applied sequence number, last applied day, last covered micro-batch)."""
    applied = applied_batches(spark, state_root)
    newest = applied.orderBy(F.desc("seq")).first() if applied is not None else None
    if newest is None:
        return 0, None, -1
    return newest.seq, newest.through_day, newest.covered_batch


def state_tables(spark: SparkSession, state_root: str, initial_dir: str,
                 seq: int | None = None) -> dict[str, DataFrame]:
    """The tables as of application ``seq`` (the newest by default)."""
    if seq is None:
        seq = current_state(spark, state_root)[0]
    out = {}
    for name, schema in GROWING.items():
        base = read_table(spark, initial_dir, name)
        grown = read_if_present(spark, f"{state_root}/{name}")
        if grown is not None and seq > 0:
            delta = grown.filter(F.col("seq") <= F.lit(seq)).select(
                *[F.col(f.name).cast(f.dataType) for f in schema.fields])
            base = base.unionByName(delta)
        out[name] = base
    events = read_if_present(spark, f"{state_root}/repo_events", EVENTS_SCHEMA)
    if events is not None and seq > 0:
        out["repos"] = merges.raise_event_counts(out["repos"], events.filter(F.col("seq") <= F.lit(seq)))
    out["repo_redirects"] = read_table(spark, initial_dir, "repo_redirects")
    return out


def stage_micro_batch(spark: SparkSession, raw: DataFrame, batch_id: int, state_root: str) -> None:
    """Write a micro-batch's usable star and fork events under its batch id, by UTC day.

    Raises ValueError for events of a day that was applied without them. They are
    staged by then, but stay out of every later application.
    """
    path = f"{state_root}/staged/batch_id={int(batch_id)}"
    (ev.usable(ev.normalize_archive(raw))
     .select("type", "repo", "login", "created_at", utc_day("created_at").alias("day"))
     .write.mode("overwrite").partitionBy("day").parquet(path))
    _, through, covered = current_state(spark, state_root)
    if through is None or batch_id <= covered:
        return
    late = _staged(spark, state_root).filter(
        (F.col("batch_id") == F.lit(int(batch_id))) & (F.col("day") <= F.lit(through)))
    if not late.isEmpty():
        raise ValueError(f"batch {batch_id} has events of days up to {through}, which are closed")


def _staged(spark: SparkSession, state_root: str) -> DataFrame:
    schema = "type int, repo string, login string, created_at timestamp, batch_id long, day date"
    staged = read_if_present(spark, f"{state_root}/staged", schema)
    return spark.createDataFrame([], schema) if staged is None else staged


def close_days(spark: SparkSession, state_root: str, initial_dir: str,
               through_day: dt.date | None = None) -> bool:
    """Apply all staged days up to ``through_day``, or all there are; True if there were any."""
    seq, through, _ = current_state(spark, state_root)
    staged = _staged(spark, state_root)
    newest_batch = staged.agg(F.max("batch_id")).first()[0]
    todo = staged if through is None else staged.filter(F.col("day") > F.lit(through))
    if through_day is not None:
        todo = todo.filter(F.col("day") <= F.lit(through_day))
    last_day = todo.agg(F.max("day")).first()[0]
    if last_day is None:
        return False
    tables = state_tables(spark, state_root, initial_dir, seq)
    events = todo.select(F.col("day").alias("batch"), "type", "repo", "login", "created_at")
    nxt = seq + 1
    with temporary_tables(spark):
        result = ingest.ingest_batches(events, tables["repos"], tables["logins"], tables["ratings"],
                                       tables["repo_redirects"], materialize_batch=True)
        changes = {"ratings": ingest.sort_ratings(result.inserted), "logins": result.new_logins,
                   "repos": result.new_repos, "repo_events": result.added_events}
        for name, rows in changes.items():
            rows.write.mode("overwrite").parquet(f"{state_root}/{name}/seq={nxt}")
    marker = spark.createDataFrame([(nxt, through_day or last_day, newest_batch)], APPLIED_SCHEMA)
    marker.coalesce(1).write.mode("append").parquet(f"{state_root}/_applied")
    return True


def flush(spark: SparkSession, state_root: str, initial_dir: str) -> bool:
    """Apply every staged day not applied yet, as at the end of the input."""
    return close_days(spark, state_root, initial_dir)


def stream_ingest(spark: SparkSession, source: str, state_root: str, checkpoint: str, max_files_per_trigger: int | None = None, fmt: str = "parquet",
                  schema=schemas.ARCHIVE_EVENTS, available_now: bool = True):
    """Start the stream: new archive files become micro-batches and are staged.

    ``state_root`` receives the staging table and every application. Returns the running
    query; call :func:`close_days` for days that are complete, and :func:`flush` at the
    end of the input.
    """
    folder, options = stream_location(source)
    stream = (spark.readStream.schema(schema).format(fmt)
              .options(**micro_batches(max_files_per_trigger))
              .options(**options).load(folder))
    writer = (stream.writeStream
              .foreachBatch(lambda df, batch_id: stage_micro_batch(spark, df, batch_id, state_root))
              .option("checkpointLocation", checkpoint))
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(
        processingTime="1 minute")
    return writer.start()


def final_tables(spark: SparkSession, state_root: str, initial_dir: str) -> dict[str, DataFrame]:
    return state_tables(spark, state_root, initial_dir)
