"""Column rules and small hand-built cases with known answers."""

import datetime as dt

import pytest
from pyspark.sql import functions as F
from pyspark.sql import types as T

from starfold.functions import text
from starfold.operators import images, ranking
from starfold.operators.events import implicit_ratings


def one_col(spark, values, dtype="string"):
    return spark.createDataFrame([(v,) for v in values], f"c {dtype}")


def test_normalize_homepage(spark):
    df = one_col(spark, ["example.org", "httpbin.org", "see example.org", "a" * 239 + ".org", ""])
    got = [r[0] for r in df.select(text.normalize_homepage("c")).collect()]
    assert got == ["http://example.org", "httpbin.org", "see example.org", "", ""]


def test_extract_url(spark):
    df = one_col(spark, ["Docs at https://a.io/x.", "(http://a.io/)", "plain text",
                         "wiki http://w.org/Foo_(bar) more", "www.site.com, then"])
    got = [r[0] for r in df.select(text.extract_url("c")).collect()]
    assert got == ["https://a.io/x", "http://a.io/", "", "http://w.org/Foo_(bar)", "www.site.com"]


def test_ordinal(spark):
    df = one_col(spark, [1, 2, 3, 4, 11, 12, 13, 21, 22, 111, 112, 113, 101], "int")
    got = [r[0] for r in df.select(text.ordinal("c")).collect()]
    assert got == ["1st", "2nd", "3rd", "4th", "11th", "12th", "13th", "21st", "22nd",
                   "111th", "112th", "113th", "101st"]


def test_thousands_and_labels(spark):
    df = spark.createDataFrame([(1234567, "someone/short", "", "v1.0"),
                                (None, "an-owner/a-rather-long-project-name", "Big release name here!!", "t")],
                               "n long, name string, rname string, tag string")
    got = df.select(text.thousands("n"), text.project_label("name"),
                    text.release_label("rname", "tag")).collect()
    assert [tuple(r) for r in got] == [("1,234,567", "someone/short", "v1.0"),
                                       ("0", "a-rather-long-project-name", "Big release name here!!")]


def test_project_keys_rules(spark):
    df = one_col(spark, ["pydata/pandas", "noslash", "a/b/c"])
    got = df.select(text.hashid("c"), text.owner_part("c"), text.short_name("c")).collect()
    assert got[0][0] == "37be0d5d4911"
    assert [tuple(r)[1:] for r in got] == [("pydata", "pandas"), ("", ""), ("a", "b")]


def test_readme_path(spark):
    html = ['<a href="/o/n/blob/master/README.md">',
            '<a href="/o/n/blob/master/docs/readme.rst">x</a><a href="/o/n/blob/master/README">',
            '<a href="/o/n/blob/master/a/b/README.md">',
            '<a href="/o/n/blob/master/README-old.md">',
            '<a href="https://x.org/o/n/blob/master/README.md">',
            '<a href="/o/n/blob/master/README.de.md">']
    got = [r[0] for r in one_col(spark, html).select(text.readme_path("c")).collect()]
    assert got == ["/o/n/blob/master/README.md", "/o/n/blob/master/docs/readme.rst", None, None,
                   None, "/o/n/blob/master/README.de.md"]


def test_expand_shortcodes(spark):
    images = F.array(F.struct(F.lit("smile").alias("name"), F.lit("e/smile.png").alias("path")))
    df = one_col(spark, ["a :smile:", ":nope: :smile: :smile:", ""])
    got = [r[0] for r in df.select(text.expand_shortcodes("c", images)).collect()]
    tag = '<img alt="smile" src="/e/smile.png">'
    assert got == [f"a {tag}", f":nope: {tag} {tag}", ""]


def test_addresses_end_before_unicode_space_and_punctuation(spark):
    df = one_col(spark, ["see https://a.io/x\u00a0more", "\u201chttps://a.io/x\u201d", "https://a.io/x\u2026",
                         "https://a.io/x\u3002", "(http://a.io/)", "www.a.io/b_(c)", "no address"])
    got = [r[0] for r in df.select(text.extract_url("c")).collect()]
    assert got == ["https://a.io/x"] * 4 + ["http://a.io/", "www.a.io/b_(c)", ""]


def test_readme_link_ignores_case_of_readme_only(spark):
    df = one_col(spark, ['HREF="/o/n/blob/m/README.md"', 'href="/o/n/BLOB/m/README.md"', 'href="/o/n/blob/m/ReadMe"'])
    assert [r[0] for r in df.select(text.readme_path("c")).collect()] == [None, None, "/o/n/blob/m/ReadMe"]


def test_implicit_rating_combines_codes(spark):
    t = lambda s: dt.datetime(2016, 3, 1, 0, 0, s, 500000, tzinfo=dt.timezone.utc)
    rows = [(1, "r", "u", t(10)), (1, "r", "u", t(20)), (2, "r", "u", t(5)), (1, "r", "u", t(5)),
            (1, "r", None, t(1)), (1, None, "u", t(1))]
    ev = spark.createDataFrame(rows, "type int, repo string, login string, created_at timestamp")
    got = implicit_ratings(ev).collect()
    assert len(got) == 1
    assert got[0].rating == 3
    assert got[0].created_at == dt.datetime(2016, 3, 1, 0, 0, 5)


def test_rank_ties_and_cut(spark):
    day = dt.datetime(2016, 5, 1, tzinfo=dt.timezone.utc)
    counts = {1: 9, 2: 7, 3: 7, 4: 3}
    rows = [(u, r, 1, day) for r, c in counts.items() for u in range(c)]
    ratings = spark.createDataFrame(rows, "login_id long, repo_id long, rating short, created_at timestamp")
    repos = spark.createDataFrame([(r, "Go") for r in counts], "repo_id long, language string")
    snap = ranking.rank_projects(ratings, repos, 3, "All", 1000, dt.date(2016, 4, 30),
                                 dt.date(2016, 5, 8)).orderBy("rank", "repo_id").collect()
    assert [(r.repo_id, r.rank) for r in snap] == [(1, 1), (2, 2), (3, 2), (4, 4)]
    two = ranking.rank_projects(ratings, repos, 3, "All", 2, dt.date(2016, 4, 30),
                                dt.date(2016, 5, 8)).orderBy("repo_id").collect()
    assert [(r.repo_id, r.rank) for r in two] == [(1, 1), (2, 2)]


def test_window_edges(spark):
    u = dt.timezone.utc
    rows = [(1, 1, 1, dt.datetime(2016, 5, 1, tzinfo=u)),
            (2, 1, 1, dt.datetime(2016, 5, 7, 23, 59, 59, tzinfo=u)),
            (3, 1, 1, dt.datetime(2016, 5, 8, tzinfo=u)),
            (4, 1, 1, dt.datetime(2016, 4, 30, 23, 59, 59, tzinfo=u))]
    ratings = spark.createDataFrame(rows, "login_id long, repo_id long, rating short, created_at timestamp")
    repos = spark.createDataFrame([(1, "Go")], "repo_id long, language string")
    snap = ranking.rank_projects(ratings, repos, 3, "Go", 10, dt.date(2016, 5, 1),
                                 dt.date(2016, 5, 8)).collect()
    assert [(r.repo_id, r.num_events) for r in snap] == [(1, 2)]


def test_slice_requests_are_checked(spark):
    with pytest.raises(ValueError):
        ranking.check_slice("", dt.date(2016, 1, 1), dt.date(2016, 2, 1))
    with pytest.raises(ValueError):
        ranking.check_slice("All", dt.date(2016, 3, 1), dt.date(2016, 2, 1))


def test_detailed_and_varied_filters(spark):
    hist = lambda ns: [{"n": n, "lo": float(i)} for i, n in enumerate(ns)]
    scores = spark.createDataFrame(
        [("a", 0.0, hist([50, 30, 14, 2, 2, 2])), ("b", 2.0, hist([50, 30, 12, 4, 2, 2])),
         ("c", 3.0, hist([1, 1, 1, 1, 1, 1])), ("d", 7.0, hist([6, 0, 0, 0, 0, 0]))],
        T.StructType([T.StructField("path", T.StringType()), T.StructField("edges", T.DoubleType()),
                      T.StructField("histogram", T.ArrayType(T.StructType([
                          T.StructField("n", T.LongType()), T.StructField("lo", T.DoubleType())])))]))
    assert [r.path for r in images.detailed(scores).collect()] == ["d"]
    kept = sorted(r.path for r in images.varied(scores).collect())
    assert kept == ["b", "c"]


def test_sample_grid_cells(spark):
    paths = spark.createDataFrame([(f"p{i}",) for i in range(10)], "path string")
    grid = images.sample_grid(paths, cols=3, rows=2).orderBy("cell").collect()
    assert [r.cell for r in grid] == list(range(6))
    assert [(r.grid_row, r.grid_col) for r in grid] == [(0, 0), (0, 1), (0, 2), (1, 0), (1, 1), (1, 2)]


def test_thumbnail_geometry():
    import numpy as np
    px = np.zeros((2048, 1024, 3), dtype=np.uint8).tobytes()
    assert images.scaled_height(400, 1024, 2048) == 800
    out = images.thumbnail(px, 2048, 1024, 3, 400, 600)
    assert len(out) == 400 * 600 * 3
    small = np.zeros((10, 40, 3), dtype=np.uint8).tobytes()
    padded = np.frombuffer(images.thumbnail(small, 10, 40, 3, 400, 600), dtype=np.uint8)
    padded = padded.reshape(600, 400, 3)
    assert padded[:100].max() == 0 and padded[100:].min() == 255


def test_results_do_not_depend_on_the_session_time_zone(spark, sf0001):
    from starfold.plans import ingest, rankings
    from starfold.streaming import windows
    from starfold.sources.tables import read_table

    def snapshot():
        return (sorted(map(tuple, rankings.rankings_all_slices(spark, sf0001).collect())),
                sorted(map(tuple, ingest.normalize_legacy_archive(spark, sf0001).collect()), key=repr),
                sorted(map(tuple, ingest.ingest_new_logins(spark, sf0001).collect())),
                sorted(map(tuple, windows.daily_counts(
                    read_table(spark, sf0001, "archive_events")).collect()), key=repr))

    zone = spark.conf.get("spark.sql.session.timeZone")
    utc = snapshot()
    try:
        spark.conf.set("spark.sql.session.timeZone", "America/Los_Angeles")
        assert snapshot() == utc
    finally:
        spark.conf.set("spark.sql.session.timeZone", zone)


def test_paths_urls_dates_and_descriptions(spark):
    df = spark.createDataFrame([("o/p", "37be0d5d4911", "hp", dt.date(2016, 3, 1), "word " * 40)],
                               "name string, h string, page string, d date, text string")
    r = df.select(text.project_url("name"), text.asset_path("md", "h", "page", "jpg"),
                  text.iso_date("d"), text.short_description("text")).first()
    assert r[0] == "https://github.com/o/p"
    assert r[1] == "static/github/md/37be0d5d4911.hp.jpg"
    assert r[2] == "2016-03-01"
    assert r[3].endswith("...") and len(r[3]) <= 173 and not r[3][:-3].endswith(" ")
