"""Ingestion semantics on small hand-built batches."""

import datetime as dt

from starfold import schemas
from starfold.operators import merges
from starfold.operators.ids import assign_ids, next_id_base

UTC = dt.timezone.utc


def ts(day, sec=0):
    return dt.datetime(2016, 3, day, 0, 0, sec, tzinfo=UTC)


def tables(spark, repos=(), logins=(), ratings=(), redirects=()):
    repo_rows = [(rid, name, name.split("/")[0], "", "", "", 0, 0, 0, 0, ts(1), ts(1), None, 1)
                 for rid, name in repos]
    return (spark.createDataFrame(repo_rows, schemas.REPOS),
            spark.createDataFrame([(i, n, dt.date(2016, 1, 1)) for i, n in logins], schemas.LOGINS),
            spark.createDataFrame(list(ratings), schemas.RATINGS),
            spark.createDataFrame(list(redirects), schemas.REPO_REDIRECTS))


def events(spark, rows):
    return spark.createDataFrame(rows, "type int, repo string, login string, created_at timestamp")


def test_new_ids_follow_first_seen_then_name(spark):
    dim = spark.createDataFrame([(7, "x")], "id long, name string")
    fresh = spark.createDataFrame([("b", ts(1, 5)), ("a", ts(1, 5)), ("c", ts(1, 1))],
                                  "name string, first_seen timestamp")
    got = assign_ids(fresh, ["first_seen", "name"], "id", next_id_base(dim, "id")).collect()
    assert sorted((r.name, r.id) for r in got) == [("a", 9), ("b", 10), ("c", 8)]


def test_ids_start_at_one_for_an_empty_dictionary(spark):
    dim = spark.createDataFrame([], "id long, name string")
    fresh = spark.createDataFrame([("z", ts(2)), ("y", ts(1))], "name string, first_seen timestamp")
    got = assign_ids(fresh, ["first_seen", "name"], "id", next_id_base(dim, "id")).collect()
    assert sorted((r.name, r.id) for r in got) == [("y", 1), ("z", 2)]


def test_redirect_guard(spark):
    batch = spark.createDataFrame([(1, 1, 1, ts(1)), (2, 1, 1, ts(1)), (2, 2, 1, ts(1))],
                                  "login_id long, repo_id long, rating short, created_at timestamp")
    id_map = spark.createDataFrame([(1, 2)], "old_repo_id long, new_repo_id long")
    got = sorted((r.login_id, r.repo_id) for r in merges.apply_redirects(batch, id_map).collect())
    assert got == [(1, 2), (2, 1), (2, 2)]


def test_redirects_go_one_hop(spark):
    batch = spark.createDataFrame([(1, 1, 1, ts(1))],
                                  "login_id long, repo_id long, rating short, created_at timestamp")
    id_map = spark.createDataFrame([(1, 2), (2, 3)], "old_repo_id long, new_repo_id long")
    got = [(r.login_id, r.repo_id) for r in merges.apply_redirects(batch, id_map).collect()]
    assert got == [(1, 2)]


def test_grouped_numbering_across_shared_partitions(spark):
    from starfold.operators.ids import assign_ids_by_group
    rows = [("login" if i % 3 else "repo", f"n{i:04d}", ts(1, i % 50)) for i in range(400)]
    new = spark.createDataFrame(rows, "kind string, name string, first_seen timestamp")
    bases = spark.createDataFrame([("login", 10), ("repo", 500)], "kind string, base long")
    got = assign_ids_by_group(new, "kind", ["first_seen", "name"], "id", bases).collect()
    for kind, base in (("login", 10), ("repo", 500)):
        mine = sorted((r.first_seen, r.name, r.id) for r in got if r.kind == kind)
        assert [r[2] for r in mine] == list(range(base + 1, base + 1 + len(mine)))
