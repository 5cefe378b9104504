"""Ingestion jobs: archive events into users, projects and implicit ratings."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starfold.functions.time import as_date
from starfold.operators import events as ev
from starfold.operators import ingest, merges, ranking
from starfold import schemas
from starfold.plans.rankings import all_slices_sql, run_add_daily_counts, run_rankings_from_counts
from starfold.sources import archive, result_pages
from starfold.sources.sinks import export_csv
from starfold.session import materialize, temporary_tables
from starfold.sources.tables import read_table, table_path, write_table

DEFAULT_AS_OF = dt.date(2016, 3, 31)

# What event queries on the outside warehouse may return; each job picks some fields, in its own order.
EVENT_FIELDS = (("type", "INTEGER"), ("repo", "STRING"), ("login", "STRING"), ("created_at", "INTEGER"),
                ("org", "STRING"), ("repo_id", "INTEGER"), ("actor_id", "INTEGER"), ("org_id", "INTEGER"))


def _state(spark, tables_dir):
    return (read_table(spark, tables_dir, "repos"), read_table(spark, tables_dir, "logins"),
            read_table(spark, tables_dir, "ratings"), read_table(spark, tables_dir, "repo_redirects"))


def archive_events(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The nested archive, normalized to (type, repo, login, created_at) star and fork rows."""
    return ev.normalize_archive(read_table(spark, tables_dir, "archive_events"))


def encode_archive_events(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Nested archive rows as coded star/fork events with epoch-microsecond times."""
    return ev.export_rows(read_table(spark, tables_dir, "archive_events"))


def export_archive_events(spark: SparkSession, tables_dir: str, out_path: str) -> str:
    """Write the coded events as gzip CSV with a header, as the event export does."""
    export_csv(encode_archive_events(spark, tables_dir), out_path, header=True,
               compression="gzip")
    return out_path


def normalize_legacy_archive(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Pre-2015 flat rows as star/fork events with full names and parsed times."""
    return ev.normalize_legacy(read_table(spark, tables_dir, "legacy_archive"))


def archive_period_slice(spark: SparkSession, tables_dir: str, year: int = 2016,
                         month: int | None = 3, day: int | None = None,
                         as_of=DEFAULT_AS_OF) -> DataFrame:
    """One closed day, month or year of the archive, every column and type."""
    return archive.scan_archive(spark, table_path(tables_dir, "archive_events"), year, month,
                                day, as_of=as_of)


def implicit_ratings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One implicit rating per (login, project name) from the archive."""
    return ev.implicit_ratings(archive_events(spark, tables_dir))


def flatten_result_pages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The rows of all stored result pages, every value under its own field's name."""
    return result_pages.flatten_result_pages(read_table(spark, tables_dir, "result_pages"), EVENT_FIELDS)


def result_page_events(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Star and fork events from the stored result pages, as (type, repo, login, created_at)."""
    rows = flatten_result_pages(spark, tables_dir).filter(F.col("type").isin(ev.STAR, ev.FORK))
    return rows.select(F.col("type").cast("int").alias("type"), "repo", "login",
                       F.timestamp_micros("created_at").alias("created_at"))


def _rebuilt(spark: SparkSession, tables_dir: str, materialize_batch: bool = False) -> ingest.IngestResult:
    events = (archive_events(spark, tables_dir)
              .unionByName(normalize_legacy_archive(spark, tables_dir).select("type", "repo", "login", "created_at"))
              .unionByName(result_page_events(spark, tables_dir)))
    repos, logins, ratings = (spark.createDataFrame([], s) for s in (schemas.REPOS, schemas.LOGINS, schemas.RATINGS))
    return ingest.ingest_batch(events, repos, logins, ratings, read_table(spark, tables_dir, "repo_redirects"),
                               materialize_batch)


def rebuild_from_archives(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Ratings built from nothing but the stored archives and result pages, all as one batch.

    The order of the sources doesn't matter, and events that several of them hold count once.
    """
    return _rebuilt(spark, tables_dir).ratings


def run_rebuild_from_archives(spark: SparkSession, tables_dir: str, out_dir: str) -> str:
    """Write the users, projects and ratings that the archives and result pages give."""
    with temporary_tables(spark):
        result = _rebuilt(spark, tables_dir, materialize_batch=True)
        write_table(result.logins, out_dir, "logins")
        write_table(result.repos, out_dir, "repos")
        write_table(ingest.sort_ratings(result.ratings), out_dir, "ratings")
    return out_dir


def first_seen_names(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Archive names and logins missing from the catalog, with first-seen times."""
    events = archive_events(spark, tables_dir)
    repos = read_table(spark, tables_dir, "repos")
    logins = read_table(spark, tables_dir, "logins")
    repo_names = ev.new_names(events, "repo", repos, "name").select(
        F.lit("repo").alias("kind"), "name", "first_seen")
    login_names = ev.new_names(events, "login", logins, "login").select(
        F.lit("login").alias("kind"), "name", "first_seen")
    return repo_names.unionByName(login_names)


def ingest_new_logins(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The user table with the archive's new logins added."""
    return ingest.add_new_logins(ev.usable(archive_events(spark, tables_dir)),
                                 read_table(spark, tables_dir, "logins"))


def ingest_new_projects(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The catalog with new projects added and num_events raised by batch pairs."""
    repos, logins, ratings, redirects = _state(spark, tables_dir)
    return ingest.ingest_batch(archive_events(spark, tables_dir), repos, logins, ratings,
                               redirects).repos


def ingest_archive_batch(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The rating table after applying the whole archive as one batch."""
    repos, logins, ratings, redirects = _state(spark, tables_dir)
    return ingest.ingest_batch(archive_events(spark, tables_dir), repos, logins, ratings,
                               redirects).ratings


def new_archive_ratings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The ratings that applying the whole archive as one batch adds to the stored ones."""
    repos, logins, ratings, redirects = _state(spark, tables_dir)
    return ingest.ingest_batch(archive_events(spark, tables_dir), repos, logins, ratings,
                               redirects).inserted


def batch_ratings_after_renames(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The batch's implicit ratings on catalog ids, moved one rename hop."""
    repos, logins, ratings, redirects = _state(spark, tables_dir)
    return ingest.ingest_batch(archive_events(spark, tables_dir), repos, logins, ratings,
                               redirects).batch


def ingest_legacy_batch(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The rating table after applying the pre-2015 flat archive as one batch."""
    repos, logins, ratings, redirects = _state(spark, tables_dir)
    events = ev.normalize_archive(read_table(spark, tables_dir, "legacy_archive"))
    return ingest.ingest_batch(events, repos, logins, ratings, redirects).ratings


def ingest_archive_day(spark: SparkSession, tables_dir: str, day=dt.date(2016, 3, 15),
                       as_of=DEFAULT_AS_OF) -> DataFrame:
    """Ingest one closed archive day; refuses a day that is not over."""
    day = as_date(day)
    archive.check_period_closed(day.year, day.month, day.day, as_of)
    repos, logins, ratings, redirects = _state(spark, tables_dir)
    events = archive.slice_period(read_table(spark, tables_dir, "archive_events"),
                                  day.year, day.month, day.day)
    return ingest.ingest_batch(ev.normalize_archive(events), repos, logins, ratings,
                               redirects).ratings


def run_ingest_day(spark: SparkSession, tables_dir: str, day, as_of, out_dir: str) -> str:
    """Apply one closed archive day and write the new users, projects and ratings."""
    day = as_date(day)
    archive.check_period_closed(day.year, day.month, day.day, as_of)
    events = archive.slice_period(read_table(spark, tables_dir, "archive_events"),
                                  day.year, day.month, day.day)
    return run_ingest(spark, ev.normalize_archive(events), tables_dir, out_dir)


def merge_renamed_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The rating table with the history of renamed projects folded together, chains included."""
    repos, _, ratings, redirects = _state(spark, tables_dir)
    return merges.regroup_ratings(ratings, merges.rename_groups(redirects, repos))


def run_merge_renamed_history(spark: SparkSession, tables_dir: str, out_dir: str) -> str:
    """Write the rating table after folding renamed projects together."""
    with temporary_tables(spark):
        write_table(ingest.sort_ratings(merge_renamed_history(spark, tables_dir)), out_dir, "ratings")
    return out_dir


def rename_id_map(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Recorded renames as (old_repo_id, new_repo_id) catalog pairs."""
    return merges.rename_id_map(read_table(spark, tables_dir, "repo_redirects"),
                                read_table(spark, tables_dir, "repos"))


def daily_refresh_rankings(spark: SparkSession, tables_dir: str,
                           end_dates=(dt.date(2016, 3, 15), dt.date(2016, 3, 31)),
                           limit: int = 1000) -> DataFrame:
    """Ingest the archive, then recompute every ranking snapshot from the new state.

    The updated ratings are written once to the shared folder and ranked
    from there; rankings need only each project's id and language, which
    the catalog has before its event counts are raised.
    """
    repos, logins, ratings, redirects = _state(spark, tables_dir)
    result = ingest.ingest_batch(archive_events(spark, tables_dir), repos, logins, ratings,
                                 redirects)
    updated = materialize(result.ratings, "daily-ratings")
    return ranking.rank_all_slices(updated, result.catalog, end_dates, limit)


def run_ingest(spark: SparkSession, events: DataFrame, state_dir: str, out_dir: str) -> str:
    """Apply one batch of normalized events to the tables in ``state_dir``.

    The new logins, repos and ratings are written under ``out_dir`` (a new
    folder: stored tables are never rewritten in place); ratings are written
    ordered by time and project. ``new_ratings`` holds the ratings that the batch
    adds, for tables that are kept up to date from them.
    """
    repos, logins, ratings, redirects = _state(spark, state_dir)
    with temporary_tables(spark):
        result = ingest.ingest_batch(events, repos, logins, ratings, redirects,
                                     materialize_batch=True)
        write_table(result.logins, out_dir, "logins")
        write_table(result.repos, out_dir, "repos")
        write_table(result.inserted, out_dir, "new_ratings")
        added = spark.read.schema(schemas.RATINGS).parquet(table_path(out_dir, "new_ratings"))
        write_table(ingest.sort_ratings(ratings.unionByName(added)), out_dir, "ratings")
    write_table(redirects, out_dir, "repo_redirects")
    return out_dir


def run_daily_refresh(spark: SparkSession, tables_dir: str, out_dir: str, batch: str,
                      counts_path: str | None = None, rankings_path: str | None = None,
                      end_dates=(dt.date(2016, 3, 15), dt.date(2016, 3, 31)),
                      limit: int = 1000) -> str:
    """The daily cycle as a writing job: ingest the archive, then restore the rankings.

    Writes the new logins, repos and ratings under ``out_dir``. ``counts_path`` is the stored table of daily
    counts: it grows by those of the new ratings, under the name ``batch``, and the rankings of ``end_dates`` are
    computed from it and replaced in the table at ``rankings_path``, so old ratings aren't counted
    again. Without ``counts_path``, both tables are set up in ``out_dir`` first.
    """
    run_ingest(spark, archive_events(spark, tables_dir), tables_dir, out_dir)
    if counts_path is None:
        counts_path = table_path(out_dir, "daily_counts")
        run_add_daily_counts(read_table(spark, tables_dir, "ratings"), counts_path, "stored")
    run_add_daily_counts(spark.read.schema(schemas.RATINGS).parquet(table_path(out_dir, "new_ratings")),
                         counts_path, batch)
    run_rankings_from_counts(spark, counts_path, out_dir, rankings_path or table_path(out_dir, "rankings"),
                             end_dates, limit)
    return out_dir


# ---------------------------------------------------------------- results stated in SQL

NESTED_EVENTS_SQL = """
SELECT CASE type WHEN 'WatchEvent' THEN 1 ELSE 2 END AS type, repo.name AS repo,
       actor.login AS login, created_at
FROM archive_events WHERE type IN ('WatchEvent', 'ForkEvent')"""

LEGACY_EVENTS_SQL = """
SELECT CASE type WHEN 'WatchEvent' THEN 1 ELSE 2 END AS type,
       CASE WHEN repository_owner IS NULL THEN repository_name
            ELSE repository_owner || '/' || repository_name END AS repo,
       actor AS login,
       timezone('UTC', coalesce(try_strptime(created_at, '%Y-%m-%d %H:%M:%S'),
                                try_strptime(created_at, '%Y-%m-%dT%H:%M:%SZ'))) AS created_at
FROM legacy_archive
WHERE type IN ('WatchEvent', 'ForkEvent') AND repository_name IS NOT NULL"""


_PAGE_ROWS_SQL = """
SELECT job_id, page_no, names, generate_subscripts(page_rows, 1) - 1 AS row_no, unnest(page_rows).f AS cells
FROM (SELECT job_id, page_no, json_extract_string(body, '$.schema.fields[*].name') AS names,
             from_json(json_extract(body, '$.rows'), '[{"f": [{"v": "VARCHAR"}]}]') AS page_rows
      FROM (SELECT job_id, page_no, CASE WHEN json_valid(body) THEN body END AS body FROM result_pages))"""

FLATTEN_RESULT_PAGES_SQL = f"""
SELECT job_id, page_no, CAST(row_no AS INTEGER) AS row_no, {', '.join(
    f"TRY_CAST(cells[list_position(names, '{name}')].v AS {'VARCHAR' if kind == 'STRING' else 'BIGINT'}) AS {name}"
    for name, kind in EVENT_FIELDS)}
FROM ({_PAGE_ROWS_SQL})"""


def ingest_ctes(events_sql: str) -> str:
    """CTEs ev, all_logins, all_repos, batch, merged, counted for one batch."""
    return f"""
ev AS (SELECT * FROM ({events_sql}) WHERE login IS NOT NULL AND repo IS NOT NULL
       AND created_at IS NOT NULL),
new_logins AS (
  SELECT (SELECT coalesce(max(login_id), 0) FROM logins)
         + row_number() OVER (ORDER BY first_seen, name) AS login_id,
         name AS login, CAST(timezone('UTC', first_seen) AS DATE) AS created_at
  FROM (SELECT login AS name, date_trunc('second', min(created_at)) AS first_seen
        FROM ev GROUP BY login) f
  WHERE NOT EXISTS (SELECT 1 FROM logins l WHERE l.login = f.name)),
all_logins AS (SELECT login_id, login, created_at FROM logins UNION ALL SELECT * FROM new_logins),
new_repos AS (
  SELECT (SELECT coalesce(max(repo_id), 0) FROM repos)
         + row_number() OVER (ORDER BY first_seen, name) AS repo_id, name, first_seen
  FROM (SELECT repo AS name, date_trunc('second', min(created_at)) AS first_seen
        FROM ev GROUP BY repo) f
  WHERE NOT EXISTS (SELECT 1 FROM repos r WHERE r.name = f.name)),
all_repos AS (
  SELECT repo_id, name, owner, homepage, language, description, num_events, num_stars,
         num_forks, num_watchers, created_at, updated_at, last_release_at, status FROM repos
  UNION ALL
  SELECT repo_id, name, CASE WHEN strpos(name, '/') > 0 THEN split_part(name, '/', 1) ELSE '' END,
         '', '', '', 0, 0, 0, 0, first_seen, first_seen, NULL, 1 FROM new_repos),
pairs AS (SELECT login, repo, bit_or(type) AS rating,
                 date_trunc('second', min(created_at)) AS created_at
          FROM ev GROUP BY login, repo),
lid AS (SELECT login, min(login_id) AS login_id FROM all_logins GROUP BY login),
rid AS (SELECT name, min(repo_id) AS repo_id FROM all_repos GROUP BY name),
resolved AS (SELECT lid.login_id, rid.repo_id, p.rating, p.created_at
             FROM pairs p JOIN lid USING (login) JOIN rid ON rid.name = p.repo),
idmap AS (SELECT o.repo_id AS old_repo_id, min(n.repo_id) AS new_repo_id
          FROM repo_redirects d JOIN all_repos o ON o.name = d.name_previous
          JOIN all_repos n ON n.name = d.name_updated GROUP BY o.repo_id),
moved AS (
  SELECT r.login_id,
         CASE WHEN m.new_repo_id IS NOT NULL AND NOT EXISTS (
                SELECT 1 FROM resolved h WHERE h.login_id = r.login_id AND h.repo_id = m.new_repo_id)
              THEN m.new_repo_id ELSE r.repo_id END AS repo_id,
         r.rating, r.created_at
  FROM resolved r LEFT JOIN idmap m ON m.old_repo_id = r.repo_id),
batch AS (SELECT login_id, repo_id, CAST(bit_or(rating) AS SMALLINT) AS rating,
                 min(created_at) AS created_at FROM moved GROUP BY login_id, repo_id),
merged AS (
  SELECT login_id, repo_id, rating, created_at FROM ratings
  UNION ALL
  SELECT * FROM batch b WHERE NOT EXISTS (
    SELECT 1 FROM ratings s WHERE s.login_id = b.login_id AND s.repo_id = b.repo_id)),
added AS (SELECT repo_id, count(*) AS n FROM batch GROUP BY repo_id),
counted AS (
  SELECT a.repo_id, a.name, a.owner, a.homepage, a.language, a.description,
         a.num_events + coalesce(d.n, 0) AS num_events, a.num_stars, a.num_forks,
         a.num_watchers, a.created_at, a.updated_at, a.last_release_at, a.status
  FROM all_repos a LEFT JOIN added d USING (repo_id))"""


ENCODE_ARCHIVE_EVENTS_SQL = """
SELECT CASE type WHEN 'WatchEvent' THEN 1 ELSE 2 END AS type, repo.name AS repo,
       actor.login AS login, CAST(epoch_us(created_at) AS BIGINT) AS created_at,
       org.id AS org_id, repo.id AS repo_archive_id, actor.id AS actor_archive_id
FROM archive_events WHERE type IN ('WatchEvent', 'ForkEvent')"""

NORMALIZE_LEGACY_ARCHIVE_SQL = LEGACY_EVENTS_SQL

ARCHIVE_PERIOD_SLICE_SQL = """
SELECT * FROM archive_events
WHERE created_at >= TIMESTAMPTZ '2016-03-01 00:00:00+00'
  AND created_at < TIMESTAMPTZ '2016-04-01 00:00:00+00'"""

IMPLICIT_RATINGS_SQL = f"""
WITH ev AS ({NESTED_EVENTS_SQL})
SELECT login, repo, CAST(bit_or(type) AS SMALLINT) AS rating,
       date_trunc('second', min(created_at)) AS created_at
FROM ev WHERE login IS NOT NULL AND repo IS NOT NULL GROUP BY login, repo"""

FIRST_SEEN_NAMES_SQL = f"""
WITH ev AS (SELECT * FROM ({NESTED_EVENTS_SQL}) WHERE login IS NOT NULL AND repo IS NOT NULL)
SELECT 'repo' AS kind, repo AS name, date_trunc('second', min(created_at)) AS first_seen
FROM ev WHERE NOT EXISTS (SELECT 1 FROM repos r WHERE r.name = ev.repo) GROUP BY repo
UNION ALL
SELECT 'login', login, date_trunc('second', min(created_at))
FROM ev WHERE NOT EXISTS (SELECT 1 FROM logins l WHERE l.login = ev.login) GROUP BY login"""

INGEST_NEW_LOGINS_SQL = f"WITH {ingest_ctes(NESTED_EVENTS_SQL)} SELECT * FROM all_logins"
INGEST_NEW_PROJECTS_SQL = f"WITH {ingest_ctes(NESTED_EVENTS_SQL)} SELECT * FROM counted"
INGEST_ARCHIVE_BATCH_SQL = f"WITH {ingest_ctes(NESTED_EVENTS_SQL)} SELECT * FROM merged"
BATCH_RATINGS_AFTER_RENAMES_SQL = f"WITH {ingest_ctes(NESTED_EVENTS_SQL)} SELECT * FROM batch"
INGEST_LEGACY_BATCH_SQL = f"WITH {ingest_ctes(LEGACY_EVENTS_SQL)} SELECT * FROM merged"
INGEST_ARCHIVE_DAY_SQL = f"""WITH {ingest_ctes(NESTED_EVENTS_SQL + '''
  AND created_at >= TIMESTAMPTZ '2016-03-15 00:00:00+00'
  AND created_at < TIMESTAMPTZ '2016-03-16 00:00:00+00\'''')} SELECT * FROM merged"""

REBUILD_FROM_ARCHIVES_SQL = f"""
WITH repos AS (FROM repos LIMIT 0), logins AS (FROM logins LIMIT 0), ratings AS (FROM ratings LIMIT 0),
{ingest_ctes(f'''{NESTED_EVENTS_SQL} UNION ALL {LEGACY_EVENTS_SQL} UNION ALL
  SELECT type, repo, login, to_timestamp(0) + to_microseconds(created_at) AS created_at
  FROM ({FLATTEN_RESULT_PAGES_SQL}) WHERE type IN (1, 2)''')}
SELECT * FROM merged"""

RENAME_ID_MAP_SQL = """
SELECT DISTINCT o.repo_id AS old_repo_id, n.repo_id AS new_repo_id
FROM repo_redirects d JOIN repos o ON o.name = d.name_previous
JOIN repos n ON n.name = d.name_updated"""

MERGE_RENAMED_HISTORY_SQL = f"""
WITH RECURSIVE m AS ({RENAME_ID_MAP_SQL}),
link AS (SELECT old_repo_id AS a, new_repo_id AS b FROM m
         UNION SELECT new_repo_id, old_repo_id FROM m),
reach(a, b) AS (SELECT a, b FROM link UNION SELECT r.a, l.b FROM reach r JOIN link l ON l.a = r.b),
g AS (SELECT a AS repo_id, greatest(a, max(b)) AS group_id FROM reach GROUP BY a)
SELECT login_id, coalesce(group_id, r.repo_id) AS repo_id,
       CAST(bit_or(rating) AS SMALLINT) AS rating, min(created_at) AS created_at
FROM ratings r LEFT JOIN g ON g.repo_id = r.repo_id GROUP BY 1, 2"""

DAILY_REFRESH_RANKINGS_SQL = f"""WITH {ingest_ctes(NESTED_EVENTS_SQL)},
slices AS ({all_slices_sql(end_dates=(dt.date(2016, 3, 15), dt.date(2016, 3, 31)),
                           ratings="merged", repos="counted")})
SELECT * FROM slices"""
