"""Streams equal their batch definitions, also across a stop and restart."""

import datetime as dt
import glob
import os

import pytest
from pyspark.sql import functions as F

from starfold import schemas
from starfold.operators import events as ev
from starfold.sources.tables import read_table
from starfold.streaming import ingest as stream_ingest
from starfold.streaming import pairs, windows
from tests.oracle import rows_of_spark


def split_by_day(spark, tables_dir, out, days):
    """Write the archive rows of the given days as one Parquet file per day."""
    raw = read_table(spark, tables_dir, "archive_events")
    for d in days:
        (raw.filter(F.to_date("created_at") == F.lit(d)).coalesce(1)
         .write.mode("overwrite").parquet(os.path.join(out, f"day={d}")))


def all_days(spark, tables_dir):
    raw = read_table(spark, tables_dir, "archive_events")
    return sorted(r[0] for r in raw.select(F.to_date("created_at")).distinct().collect())


def same_tables(spark, got, want):
    for name in ("ratings", "logins", "repos"):
        assert sorted(rows_of_spark(got[name]), key=repr) == \
            sorted(rows_of_spark(getattr(want, name)), key=repr)


def test_new_pairs_once_across_restart(spark, sf0001, scratch):
    days = all_days(spark, sf0001)
    source = os.path.join(scratch, "incoming")
    os.makedirs(source)
    sink, ckpt = os.path.join(scratch, "pairs"), os.path.join(scratch, "ckpt")
    half = len(days) // 2
    split_by_day(spark, sf0001, source, days[:half])
    pairs.stream_new_pairs(spark, source + "/*", sink, ckpt, 4).awaitTermination()
    split_by_day(spark, sf0001, source, days[half:])
    pairs.stream_new_pairs(spark, source + "/*", sink, ckpt, 4).awaitTermination()
    # The state is kept on disk: a checkpoint holds its changes, not a copy of a map in memory.
    assert glob.glob(f"{ckpt}/state/**/*.changelog", recursive=True) and not glob.glob(f"{ckpt}/state/**/*.delta", recursive=True)
    got = spark.read.parquet(sink)
    keys = [(r.login, r.repo) for r in got.collect()]
    assert len(keys) == len(set(keys))
    expected = ev.implicit_ratings(ev.normalize_archive(read_table(spark, sf0001, "archive_events")))
    assert set(keys) == {(r.login, r.repo) for r in expected.collect()}
    earliest = {(r.login, r.repo): r.created_at for r in expected.collect()}
    assert all(r.created_at.replace(microsecond=0) >= earliest[(r.login, r.repo)]
               for r in got.collect())


def test_window_counts_across_restart(spark, sf0001, scratch):
    days = all_days(spark, sf0001)
    source = os.path.join(scratch, "incoming")
    os.makedirs(source)
    sink, ckpt = os.path.join(scratch, "daily"), os.path.join(scratch, "ckpt")
    split_by_day(spark, sf0001, source, days[::2])
    windows.stream_daily_counts(spark, source + "/*", sink, ckpt, 3).awaitTermination()
    split_by_day(spark, sf0001, source, days[1::2])
    windows.stream_daily_counts(spark, source + "/*", sink, ckpt, 3).awaitTermination()
    streamed = windows.window_counts(windows.latest_daily(spark, sink), 7)
    batch = windows.window_counts(
        windows.daily_counts(read_table(spark, sf0001, "archive_events")), 7)
    assert sorted(rows_of_spark(streamed), key=repr) == sorted(rows_of_spark(batch), key=repr)


def test_small_files_share_a_micro_batch(spark, scratch):
    event = (1, "WatchEvent", (1, "someone"), (1, "a/b"), None, dt.datetime(2016, 3, 1, tzinfo=dt.timezone.utc))
    for _ in range(4):
        spark.createDataFrame([event], schemas.ARCHIVE_EVENTS).coalesce(1).write.mode("append").parquet(f"{scratch}/events")
    for name, start in (("pairs", pairs.stream_new_pairs), ("days", windows.stream_daily_counts)):
        query = start(spark, f"{scratch}/events", f"{scratch}/{name}", f"{scratch}/{name}-checkpoint")
        query.awaitTermination()
        assert [p.numInputRows for p in query.recentProgress if p.numInputRows] == [4]
