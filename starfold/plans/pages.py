"""Lookup jobs behind the site's pages: projects, owners, releases, links."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from starfold.functions import text
from starfold.operators import lookups
from starfold.plans.rankings import DEFAULT_END, LATEST_PROJECT_RANKS_SQL, latest_project_ranks
from starfold.plans.recommend import RECOMMEND_TO_USERS_SQL, recommend_to_users
from starfold.sources.tables import read_table


def _name_of(repos: DataFrame, repo_id: int) -> Column:
    """The name of one project as a scalar subquery (null when absent)."""
    return repos.filter(F.col("repo_id") == F.lit(repo_id)).select(F.min("name")).scalar()


def release_feed(spark: SparkSession, tables_dir: str, language: str | None = None,
                 page: int = 1) -> DataFrame:
    """Newest releases, optionally of one language's projects, 100 per page."""
    return lookups.release_feed(read_table(spark, tables_dir, "releases"),
                                read_table(spark, tables_dir, "repos"), language, page)


def project_releases(spark: SparkSession, tables_dir: str, repo_id: int = 1,
                     limit: int | None = None, offset: int = 0) -> DataFrame:
    """One project's releases, oldest first."""
    return lookups.project_releases(read_table(spark, tables_dir, "releases"), repo_id, limit,
                                    offset)


def owner_projects(spark: SparkSession, tables_dir: str, owner: str | None = None) -> DataFrame:
    """An owner's projects by popularity; by default the owner of project 1."""
    repos = read_table(spark, tables_dir, "repos")
    if owner is None:
        return lookups.owner_projects(repos, text.owner_part(_name_of(repos, 1)))
    return lookups.owner_projects(repos, owner)


def owner_project_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Projects and events per owner."""
    return lookups.owner_project_counts(read_table(spark, tables_dir, "repos"))


def find_project(spark: SparkSession, tables_dir: str, name: str | None = None) -> DataFrame:
    """The catalog row with exactly this name; by default the name of project 1."""
    repos = read_table(spark, tables_dir, "repos")
    if name is None:
        return (repos.filter(F.col("name") == _name_of(repos, 1))
                .orderBy("repo_id").limit(1))
    return lookups.find_project(repos, name)


def project_pages(spark: SparkSession, tables_dir: str, end_date=DEFAULT_END, model_id: int = 3,
                  limit: int = 100) -> DataFrame:
    """The data of every project's page: thumbnail, ranks, releases and recommended projects."""
    recommendations = read_table(spark, tables_dir, "recommendations")
    return lookups.project_pages(
        read_table(spark, tables_dir, "repos"), latest_project_ranks(spark, tables_dir, end_date),
        read_table(spark, tables_dir, "releases"),
        recommendations.filter(F.col("model_id") == F.lit(model_id)), limit)


def developer_pages(spark: SparkSession, tables_dir: str, model_id: int = 3, limit: int = 20) -> DataFrame:
    """The data of every developer's page: activity, languages, releases and suggested projects."""
    return lookups.developer_pages(
        *(read_table(spark, tables_dir, name) for name in ("logins", "ratings", "repos", "releases")),
        recommend_to_users(spark, tables_dir, model_id, limit))


def readme_urls(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each stored project page's first README link, at most one folder deep."""
    pages = read_table(spark, tables_dir, "repo_pages")
    return pages.select("name", "fetched_at", text.readme_path("html").alias("readme_path"))


def expand_shortcodes(spark: SparkSession, tables_dir: str,
                      lookup: DataFrame | None = None) -> DataFrame:
    """Project descriptions with known ':name:' shortcodes replaced by images.

    ``lookup`` has (name, path), by default the stored shortcodes; a name listed
    twice keeps its first path. Only the shortcodes that descriptions use are joined to it.
    """
    if lookup is None:
        lookup = read_table(spark, tables_dir, "shortcodes")
    repos = read_table(spark, tables_dir, "repos").select("repo_id", "description")
    used = (repos.select("repo_id", F.explode(text.shortcode_names("description")).alias("name"))
            .join(lookup.groupBy("name").agg(F.min("path").alias("path")), "name")
            .groupBy("repo_id").agg(F.sort_array(F.collect_list(F.struct("name", "path"))).alias("images")))
    return repos.join(used, "repo_id", "left").select(
        "repo_id", "description",
        text.expand_shortcodes("description", F.col("images")).alias("description_html"))


# ---------------------------------------------------------------- results stated in SQL

RELEASE_FEED_SQL = """
SELECT position, release_id, repo_id, project, label, tag, created_at FROM (
  SELECT CAST(row_number() OVER (ORDER BY r.created_at DESC, r.release_id DESC) AS INTEGER)
           AS position,
         r.release_id, r.repo_id, p.name AS project,
         substr(CASE WHEN coalesce(r.name, '') <> '' THEN r.name ELSE r.tag END, 1, 24) AS label,
         r.tag, r.created_at
  FROM releases r LEFT JOIN repos p USING (repo_id))
WHERE position <= 100"""

PROJECT_RELEASES_SQL = """
SELECT CAST(row_number() OVER (ORDER BY created_at, release_id) AS INTEGER) AS position,
       release_id, name, tag, published_at, created_at
FROM releases WHERE repo_id = 1"""

OWNER_PROJECTS_SQL = """
SELECT CAST(row_number() OVER (ORDER BY num_events DESC, repo_id) AS INTEGER) AS position,
       repo_id, name, num_events
FROM repos WHERE owner = (
  SELECT CASE WHEN strpos(name, '/') > 0 THEN split_part(name, '/', 1) ELSE '' END
  FROM repos WHERE repo_id = 1)"""

OWNER_PROJECT_COUNTS_SQL = """
SELECT owner, count(*) AS num_projects, sum(num_events) AS num_events FROM repos GROUP BY owner"""

FIND_PROJECT_SQL = """
SELECT * FROM repos WHERE name = (SELECT name FROM repos WHERE repo_id = 1)
ORDER BY repo_id LIMIT 1"""

README_URLS_SQL = """
SELECT name, fetched_at,
  nullif(regexp_extract(html, 'href="(/[^/]+/[^/]+/blob/[^/]+/(?:[^/]+/)?(?i:readme)(?:\\.[^"]*)?)"', 1), '')
    AS readme_path
FROM repo_pages"""

def project_pages_sql(repos: str, ranks_sql: str, neighbours_sql: str) -> str:
    """Project pages in plain SQL; neighbours are (repo_id, ids)."""
    return f"""
WITH ranks AS ({ranks_sql}),
rel AS (SELECT repo_id, list(release_id ORDER BY created_at, release_id) AS ids
        FROM releases GROUP BY repo_id),
rec AS ({neighbours_sql})
SELECT p.repo_id, p.name,
       'md/' || substr(md5(name), 1, 12) || CASE WHEN homepage <> '' THEN '.hp' ELSE '.readme' END
         || '.jpg' AS thumb_path,
       ranks.rank_all, ranks.rank_language,
       coalesce(rel.ids, []) AS release_ids, coalesce(rec.ids, []) AS recommended_ids
FROM {repos} p LEFT JOIN ranks USING (repo_id) LEFT JOIN rel USING (repo_id)
LEFT JOIN rec USING (repo_id)"""


PROJECT_PAGES_SQL = project_pages_sql("repos", LATEST_PROJECT_RANKS_SQL, """
  SELECT repo_id, list(recommended_repo_id ORDER BY score DESC, recommended_repo_id)[1:100] AS ids
  FROM recommendations WHERE model_id = 3 GROUP BY repo_id""")


DEVELOPER_PAGES_SQL = f"""
WITH liked AS ({RECOMMEND_TO_USERS_SQL}),
act AS (SELECT login_id, count(*) FILTER (rating IN (1, 3)) AS stars, count(*) FILTER (rating IN (2, 3)) AS forks
        FROM ratings GROUP BY login_id),
lang AS (SELECT login_id, language, count(DISTINCT repo_id) AS n FROM ratings JOIN repos USING (repo_id)
         WHERE language <> '' GROUP BY ALL),
langs AS (SELECT login_id, list(language ORDER BY n DESC, CAST(language AS BLOB)) AS names FROM lang GROUP BY login_id),
rel AS (SELECT login_id, list(release_id ORDER BY created_at DESC, release_id DESC) AS ids
        FROM releases GROUP BY login_id),
rec AS (SELECT login_id, list(repo_id ORDER BY position) AS ids FROM liked GROUP BY login_id)
SELECT l.login_id, l.login, coalesce(stars, 0) AS num_stars, coalesce(forks, 0) AS num_forks,
       coalesce(names, []) AS languages, coalesce(rel.ids, []) AS release_ids,
       coalesce(rec.ids, []) AS recommended_ids
FROM logins l LEFT JOIN act USING (login_id) LEFT JOIN langs USING (login_id)
LEFT JOIN rel USING (login_id) LEFT JOIN rec USING (login_id)"""
