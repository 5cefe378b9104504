"""Pages, lists and work lists of projects that have many rows, against SQL."""

import pytest

from starfold.plans import pages, rankings
from tests.oracle import assert_same, duck


@pytest.fixture(scope="module")
def con(sf001):
    return duck(sf001)


def test_second_page_of_the_release_feed(spark, sf001, con):
    sql = pages.RELEASE_FEED_SQL.replace("position <= 100", "position BETWEEN 101 AND 200")
    assert assert_same(pages.release_feed(spark, sf001, page=2), con, sql) > 0


def test_release_feed_of_one_language(spark, sf001, con):
    language = con.sql("SELECT p.language FROM releases JOIN repos p USING (repo_id) "
                       "WHERE p.language <> '' GROUP BY 1 ORDER BY count(*) DESC, 1 LIMIT 1").fetchall()[0][0]
    sql = pages.RELEASE_FEED_SQL.replace("USING (repo_id))", f"USING (repo_id) WHERE p.language = '{language}')")
    assert assert_same(pages.release_feed(spark, sf001, language), con, sql) > 0


def test_releases_of_a_busy_project(spark, sf001, con):
    repo_id, n = con.sql("SELECT repo_id, count(*) FROM releases GROUP BY 1 ORDER BY 2 DESC, 1 LIMIT 1").fetchall()[0]
    assert n > 3
    sql = pages.PROJECT_RELEASES_SQL.replace("repo_id = 1", f"repo_id = {repo_id}")
    assert assert_same(pages.project_releases(spark, sf001, repo_id), con, sql) == n
    part = f"SELECT * FROM ({sql}) WHERE position BETWEEN 2 AND 3"
    assert assert_same(pages.project_releases(spark, sf001, repo_id, limit=2, offset=1), con, part) == 2
    assert pages.project_releases(spark, sf001, repo_id, limit=0).count() == 0


def test_projects_of_a_busy_owner(spark, sf001, con):
    owner, n = con.sql("SELECT owner, count(*) FROM repos WHERE owner <> '' GROUP BY 1 "
                       "ORDER BY 2 DESC, 1 LIMIT 1").fetchall()[0]
    assert n > 1
    got = pages.owner_projects(spark, sf001, owner)
    sql = f"""SELECT CAST(row_number() OVER (ORDER BY num_events DESC, repo_id) AS INTEGER) AS position,
                     repo_id, name, num_events FROM repos WHERE owner = '{owner}'"""
    assert assert_same(got, con, sql) == n


def test_second_page_of_a_ranking(spark, sf001, con):
    sql = rankings.BROWSE_RANKINGS_PAGE_SQL.replace("BETWEEN 1 AND 100", "BETWEEN 101 AND 200")
    assert assert_same(rankings.browse_rankings_page(spark, sf001, page=2), con, sql) > 0
