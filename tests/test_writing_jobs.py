"""Jobs that write tables: what they wrote is read back."""

import datetime as dt
import glob
import os
import shutil

import pytest
from pyspark.sql import functions as F

from starfold.plans import ingest, rankings, recommend
from starfold.sources.csv import scan_ratings_csv, scan_recommendations_csv
from starfold.sources.tables import read_table, write_table
from tests.oracle import rows_of_spark


def same(got, want):
    assert sorted(rows_of_spark(got), key=repr) == sorted(rows_of_spark(want), key=repr)


def data_files(folder):
    return {path: os.stat(path).st_mtime_ns for path in glob.glob(f"{folder}/**/*.parquet", recursive=True)}


def test_snapshot_replaces_its_own_files_only(spark, sf0001, scratch):
    day, path = dt.date(2016, 3, 1), os.path.join(scratch, "rankings")
    rankings.run_rankings(spark, sf0001, path, [day])
    stored = rankings.stored_rankings(spark, path)
    same(stored, rankings.rankings_all_slices(spark, sf0001, [day]))
    before, others = data_files(path), [tuple(r) for r in stored.collect() if (r.language, r.period) != ("All", 4)]
    snapshot = rankings.rankings_recent(spark, sf0001, "All", 3, day)
    for rows in (snapshot, snapshot.limit(0), snapshot):
        rankings.run_snapshot(rows, "All", 4, day, path)
        now = rankings.stored_rankings(spark, path)
        same(now.filter("language = 'All' and period = 4"), rows)
        assert sorted(tuple(r) for r in now.filter("language <> 'All' or period <> 4").collect()) == sorted(others)
        kept = {p: t for p, t in data_files(path).items() if "/period=4/language=All/" not in p}
        assert kept == {p: t for p, t in before.items() if p in kept} and len(before) == len(kept) + 1


def test_new_end_date_is_ranked_from_stored_daily_counts(spark, sf0001, scratch):
    counts, ranks = os.path.join(scratch, "counts"), os.path.join(scratch, "rankings")
    ratings, cut = read_table(spark, sf0001, "ratings"), F.lit("2016-01-15").cast("timestamp")
    for batch, rows in (("old", ratings.filter(F.col("created_at") < cut)), ("new", ratings.filter(F.col("created_at") >= cut)),
                        ("new", ratings.filter(F.col("created_at") >= cut))):  # a batch stored twice counts once
        rankings.run_add_daily_counts(rows, counts, batch)
    catalog_only = os.path.join(scratch, "tables")  # holds no ratings, so none can be read
    write_table(read_table(spark, sf0001, "repos"), catalog_only, "repos")
    day = dt.date(2016, 2, 20)
    rankings.run_rankings_from_counts(spark, counts, catalog_only, ranks, [day])
    same(rankings.stored_rankings(spark, ranks), rankings.rankings_all_slices(spark, sf0001, [day]))


def test_history_and_rebuilt_tables_are_written(spark, sf0001, scratch):
    path = rankings.run_ranking_history(spark, sf0001, os.path.join(scratch, "history"))
    want = rankings.ranking_history(spark, sf0001)
    same(spark.read.parquet(path).select(want.columns), want)
    out = ingest.run_rebuild_from_archives(spark, sf0001, os.path.join(scratch, "rebuilt"))
    ratings = read_table(spark, out, "ratings")
    same(ratings, ingest.rebuild_from_archives(spark, sf0001))
    for name, key in (("logins", "login_id"), ("repos", "repo_id")):
        ids = sorted(r[0] for r in read_table(spark, out, name).select(key).collect())
        assert ids == list(range(1, len(ids) + 1))
    assert read_table(spark, out, "repos").agg(F.sum("num_events")).first()[0] == ratings.count()


def test_closed_day_is_written_and_an_open_one_is_refused(spark, sf0001, scratch):
    out = os.path.join(scratch, "day")
    with pytest.raises(ValueError):
        ingest.run_ingest_day(spark, sf0001, dt.date(2016, 3, 31), dt.date(2016, 3, 31), out)
    assert not os.path.exists(out)
    ingest.run_ingest_day(spark, sf0001, dt.date(2016, 3, 15), dt.date(2016, 3, 31), out)
    same(read_table(spark, out, "ratings"), ingest.ingest_archive_day(spark, sf0001))


def test_models_and_cohorts_are_written(spark, sf001, scratch):
    out = os.path.join(scratch, "models")
    recommend.run_refresh_recommendations(spark, sf001, out)
    written = read_table(spark, out, "recommendations")
    same(written, recommend.refresh_recommendations(spark, sf001))
    for model in recommend.COHORT_MODELS:
        exported = scan_recommendations_csv(spark, f"{out}/model-{model}.csv")
        assert exported.count() == written.filter(F.col("model_id") == model).count()
    same(scan_ratings_csv(spark, f"{out}/cohort-2.csv"),
         recommend.cohort_year(spark, out, recommend.REFRESH_AS_OF))
