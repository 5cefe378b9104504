"""Sources and sinks round-trip through fresh folders."""

import datetime as dt
import glob
import json
import os
import struct
import zlib

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from starfold import schemas
from starfold.operators import events as ev
from starfold.plans import recommend
from starfold.sources import archive, csv, files, result_pages, sinks
from starfold.sources.tables import read_table

UTC = dt.timezone.utc


def test_event_csv_round_trip_by_header_name(spark, sf0001, scratch):
    coded = ev.export_rows(read_table(spark, sf0001, "archive_events"))
    out = os.path.join(scratch, "events")
    sinks.export_csv(coded.select("created_at", "login", "org_id",
                                  "repo", "type"), out, header=True, compression="gzip")
    back = csv.scan_events_csv(spark, out)
    want = coded.select("type", "repo", "login",
                        F.timestamp_seconds(F.floor(F.col("created_at") / 1_000_000)).alias("t"))
    assert sorted(map(tuple, back.collect()), key=repr) == sorted(map(tuple, want.collect()), key=repr)


def test_recommendation_files_replace_one_model(spark, scratch):
    stored = spark.createDataFrame([(1, 1, 2, 0.5), (2, 1, 3, 0.4), (1, 5, 6, 0.1)],
                                   schemas.RECOMMENDATIONS)
    fresh = spark.createDataFrame([(1, 7, 8, 0.9)], schemas.RECOMMENDATIONS)
    out = os.path.join(scratch, "model")
    recommend.export_model(fresh, out)
    assert any(name.endswith(".gz") for name in os.listdir(out))
    got = recommend.load_recommendations(spark, out, stored, 1).collect()
    assert sorted(tuple(r) for r in got) == [(1, 7, 8, 0.9), (2, 1, 3, 0.4)]


def test_replace_slice_keeps_rows_with_null_keys(spark):
    target = spark.createDataFrame([("Go", 1), (None, 1), ("Go", 2)], "language string, period int")
    new = spark.createDataFrame([("Go", 1)], "language string, period int")
    got = sinks.replace_slice(target, new, sinks.slice_predicate({"language": "Go", "period": 1}))
    assert sorted(map(tuple, got.collect()), key=repr) == sorted([("Go", 1), (None, 1), ("Go", 2)], key=repr)


def test_typed_append_binds_by_name(spark, scratch):
    path = os.path.join(scratch, "logins")
    df = spark.createDataFrame([("u", "7")], "login string, login_id string")
    sinks.typed_append(df, schemas.LOGINS, path)
    got = spark.read.parquet(path).collect()
    assert [(r.login_id, r.login, r.created_at) for r in got] == [(7, "u", None)]
    with pytest.raises(ValueError):
        sinks.typed_append(df, schemas.LOGINS, path, columns=["login", "nope"])


def test_cohort_csv_round_trip(spark, scratch):
    rows = spark.createDataFrame([(1, 2, 3, 1456790400)], schemas.COHORT_CSV)
    out = os.path.join(scratch, "cohort")
    sinks.export_csv(rows, out)
    assert [tuple(r) for r in csv.scan_ratings_csv(spark, out).collect()] == [(1, 2, 3, 1456790400)]


def test_archive_period_checks(spark, sf0001):
    with pytest.raises(ValueError):
        archive.check_period_closed(2016, 3, 31, dt.date(2016, 3, 31))
    with pytest.raises(ValueError):
        archive.check_period_closed(2016, None, None, dt.date(2016, 3, 31))
    archive.check_period_closed(2016, 3, None, dt.date(2016, 3, 2))
    day = archive.scan_archive(spark, f"{sf0001}/archive_events.parquet", 2016, 3, 15,
                               as_of=dt.date(2016, 3, 31))
    assert day.filter((F.col("created_at") < F.lit(dt.datetime(2016, 3, 15, tzinfo=UTC)))
                      | (F.col("created_at") >= F.lit(dt.datetime(2016, 3, 16, tzinfo=UTC)))).count() == 0


def test_result_pages_round_trip(spark):
    page = ('{"rows": [{"f": [{"v": "10"}, {"v": "WatchEvent"}, {"v": "1.4567904E9"}]},'
            ' {"f": [{"v": null}, {"v": "ForkEvent"}, {"v": "1456790401.5"}]}],'
            ' "schema": {"fields": [{"name": "repo_id", "type": "INTEGER", "mode": "NULLABLE"},'
            ' {"name": "event", "type": "STRING", "mode": "NULLABLE"},'
            ' {"name": "created_at", "type": "TIMESTAMP", "mode": "NULLABLE"}]},'
            ' "totalRows": "2"}')
    pages = spark.createDataFrame([(page,)], "body string")
    assert result_pages.page_fields(pages) == [("created_at", "TIMESTAMP"), ("event", "STRING"), ("repo_id", "INTEGER")]
    got = result_pages.flatten_result_pages(pages, result_pages.page_fields(pages), keys=()).collect()
    assert [tuple(r) for r in got] == [
        (0, dt.datetime(2016, 3, 1, 0, 0, 0), "WatchEvent", 10),
        (1, dt.datetime(2016, 3, 1, 0, 0, 1, 500000), "ForkEvent", None)]


def test_each_result_page_binds_its_own_fields(spark):
    def body(fields, *rows):  # made-up pages
        return json.dumps({"schema": {"fields": [{"name": n, "type": t} for n, t in fields]},
                           **({"rows": [{"f": [{"v": v} for v in row]} for row in rows]} if rows else {})})

    pages = spark.createDataFrame([
        (1, 1, body([("a", "INTEGER"), ("b", "STRING")], ["1", "x"], ["no number", None])),
        (2, 1, body([("b", "STRING"), ("c", "STRING"), ("a", "INTEGER")], ["y", "z", "2"])),
        (3, 1, body([("a", "STRING")])), (4, 1, "{broken"), (5, 1, None), (6, 1, "[]")], schemas.RESULT_PAGES)
    fields = result_pages.page_fields(pages)
    assert fields == [("a", "STRING"), ("b", "STRING"), ("c", "STRING")]  # a has two types
    got = result_pages.flatten_result_pages(pages, [("a", "INTEGER"), *fields[1:]]).collect()
    assert sorted(map(tuple, got)) == [(1, 1, 0, 1, "x", None), (1, 1, 1, None, None, None), (2, 1, 0, 2, "y", "z")]


def png_bytes(width, height, rgb):
    """A minimal 8-bit RGB PNG, made up for the test."""
    raw = b"".join(b"\x00" + bytes(rgb) * width for _ in range(height))

    def chunk(kind, data):
        return (struct.pack(">I", len(data)) + kind + data
                + struct.pack(">I", zlib.crc32(kind + data) & 0xFFFFFFFF))

    header = struct.pack(">IIBBBBB", width, height, 8, 2, 0, 0, 0)
    return (b"\x89PNG\r\n\x1a\n" + chunk(b"IHDR", header) + chunk(b"IDAT", zlib.compress(raw))
            + chunk(b"IEND", b""))


def test_image_folder_and_listing(spark, scratch):
    folder = os.path.join(scratch, "shots")
    os.makedirs(folder)
    for name, colour in (("aaaa.hp.png", (10, 20, 30)), ("bbbb.readme.png", (200, 0, 0))):
        with open(os.path.join(folder, name), "wb") as fh:
            fh.write(png_bytes(4, 3, colour))
    open(os.path.join(folder, "empty.hp.png"), "wb").close()
    listed = files.list_files(spark, folder, contains=".hp.").collect()
    assert [os.path.basename(r.path) for r in listed] == ["aaaa.hp.png"]
    imgs = files.scan_images(spark, folder).collect()
    by_name = {os.path.basename(r.path): r.image for r in imgs}
    hp = by_name["aaaa.hp.png"]
    assert (hp.width, hp.height, hp.nChannels) == (4, 3, 3)
    assert bytes(hp.data[:3]) == bytes((30, 20, 10))


def test_table_csv_defaults_and_header_order(spark, scratch):
    path = os.path.join(scratch, "repos.csv")
    with open(path, "w") as fh:
        fh.write("name,repo_id\no/p,5\nq/r,6\n")
    got = csv.scan_table_csv(spark, path, schemas.REPOS,
                             {"status": F.lit(1), "homepage": F.lit("")}).collect()
    assert [(r.repo_id, r.name, r.status, r.homepage, r.language) for r in got] == [
        (5, "o/p", 1, "", None), (6, "q/r", 1, "", None)]


def test_query_to_table_replaces(spark):
    sinks.query_to_table(spark, "SELECT 1 AS x", "starfold_probe")
    sinks.query_to_table(spark, "SELECT 2 AS x UNION ALL SELECT 3", "starfold_probe")
    sinks.query_to_table(spark, "SELECT x + 1 AS x FROM starfold_probe", "starfold_probe")
    assert sorted(r.x for r in spark.table("starfold_probe").collect()) == [3, 4]
    with pytest.raises(Exception):
        sinks.query_to_table(spark, "SELECT raise_error('no') AS x", "starfold_probe")
    assert spark.table("starfold_probe").count() == 2


def test_snapshot_slices_are_replaced(spark):
    from starfold import schemas as s
    from starfold.plans.rankings import store_snapshots
    day = dt.date(2016, 3, 1)
    stored = spark.createDataFrame([("All", 4, 1, day, day, 1, 5), ("Go", 4, 2, day, day, 1, 3),
                                    ("All", 3, 1, day, day, 1, 2)], s.RANKINGS)
    fresh = spark.createDataFrame([("All", 4, 9, day, day, 1, 7)], s.RANKINGS)
    got = sorted((r.language, r.period, r.repo_id) for r in store_snapshots(stored, fresh, [day]).collect())
    assert got == [("All", 4, 9)]  # slices without new rows are empty, not stale


def test_flat_and_nested_layouts_normalize_alike(spark, sf0001):
    nested = read_table(spark, sf0001, "archive_events")
    flat = nested.select("type", F.col("org.id").alias("org_id"), F.col("repo.id").alias("repo_id"),
                         F.col("repo.name").alias("repo_name"),
                         F.col("actor.login").alias("actor_login"),
                         F.col("actor.id").alias("actor_id"), "created_at")
    a = ev.normalize_archive(nested).collect()
    b = ev.normalize_archive(flat).collect()
    assert sorted(map(tuple, a), key=repr) == sorted(map(tuple, b), key=repr)


def test_archive_reads_json_slices(spark, sf0001, scratch):
    out = os.path.join(scratch, "archive-json")
    (read_table(spark, sf0001, "archive_events").write
     .option("timestampFormat", "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX").json(out))
    day = archive.scan_archive(spark, out, 2016, 3, 10, as_of=dt.date(2016, 3, 31), fmt="json")
    want = archive.slice_period(read_table(spark, sf0001, "archive_events"), 2016, 3, 10)
    assert sorted(map(tuple, day.collect()), key=repr) == sorted(map(tuple, want.collect()), key=repr)


def test_lookup_skips_row_groups_of_other_projects(spark, sf001, scratch):
    from starfold.plans import recommend
    stored = read_table(spark, sf001, "recommendations")
    copies = F.explode(F.transform(F.sequence(F.lit(1), F.lit(40)), lambda i: F.col("repo_id") + i * 10 ** 6))
    more = stored.unionByName(stored.withColumn("repo_id", copies))
    path = sinks.write_sorted(more, os.path.join(scratch, "recommendations.parquet"), ["model_id", "repo_id"],
                              [F.desc("score")], group_bytes=1 << 14)
    found = spark.read.parquet(path).filter("model_id = 3 and repo_id = 1")
    assert found.count() == stored.filter("model_id = 3 and repo_id = 1").count() > 0
    groups = hits = 0
    for file in glob.glob(path + "/*.parquet"):
        meta = pq.ParquetFile(file).metadata
        for i in range(meta.num_row_groups):
            model, repo = (meta.row_group(i).column(c).statistics for c in (0, 1))
            groups, hits = groups + 1, hits + (model.min <= 3 <= model.max and repo.min <= 1 <= repo.max)
    assert hits < groups / 4
    rows = recommend.stored_neighbours(spark, sf001).collect()
    assert [r.position for r in rows] == list(range(1, len(rows) + 1))


def test_daily_refresh_writes_state_and_rankings(spark, sf0001, scratch):
    from starfold.plans import ingest as jobs
    from starfold.plans import rankings
    out = os.path.join(scratch, "daily")
    jobs.run_daily_refresh(spark, sf0001, out, "march")
    written = read_table(spark, out, "ratings")
    assert sorted(map(tuple, written.collect()), key=repr) == sorted(
        map(tuple, jobs.ingest_archive_batch(spark, sf0001).collect()), key=repr)
    ranks = rankings.stored_rankings(spark, os.path.join(out, "rankings.parquet"))
    want = jobs.daily_refresh_rankings(spark, sf0001)
    assert sorted(map(tuple, ranks.collect())) == sorted(map(tuple, want.collect()))
