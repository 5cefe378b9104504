"""Ranking jobs: snapshots per language and period, language ranks, browsing."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starfold import schemas
from starfold.functions import text
from starfold.functions.time import (
    DEFAULT_EPOCH, PERIOD_ALLTIME, PERIOD_MONTH, PERIOD_RECENT, PERIOD_WEEK, as_date,
    period_start)
from starfold.operators import ranking
from starfold.plans.catalog import REFRESH_AS_OF, REFRESH_METADATA_SQL, refresh_metadata
from starfold.sources.sinks import replace_slice, slice_predicate
from starfold.sources.slices import read_slices, replace_slices
from starfold.sources.tables import read_table, write_table

DEFAULT_END = dt.date(2016, 3, 1)
DEFAULT_END_DATES = (dt.date(2016, 2, 1), dt.date(2016, 3, 1))
SLICE_KEYS = ("end_date", "period", "language")


def _snapshot(spark, tables_dir, period, language, limit, end_date, epoch=DEFAULT_EPOCH):
    start = period_start(period, end_date, epoch)
    ranking.check_slice(language, start, end_date)
    ratings = read_table(spark, tables_dir, "ratings")
    repos = read_table(spark, tables_dir, "repos")
    return ranking.rank_projects(ratings, repos, period, language, limit, start, end_date)


def rankings_weekly(spark: SparkSession, tables_dir: str, language: str = "All",
                    limit: int = 1000, end_date=DEFAULT_END) -> DataFrame:
    """Projects ranked by rating rows in the 7 days before ``end_date`` (period 3)."""
    return _snapshot(spark, tables_dir, PERIOD_WEEK, language, limit, end_date)


def rankings_monthly(spark: SparkSession, tables_dir: str, language: str = "All",
                     limit: int = 1000, end_date=DEFAULT_END) -> DataFrame:
    """Projects ranked by rating rows in the 30 days before ``end_date`` (period 2)."""
    return _snapshot(spark, tables_dir, PERIOD_MONTH, language, limit, end_date)


def rankings_recent(spark: SparkSession, tables_dir: str, language: str = "All",
                    limit: int = 1000, end_date=DEFAULT_END) -> DataFrame:
    """Projects ranked by rating rows in the 90 days before ``end_date`` (period 4)."""
    return _snapshot(spark, tables_dir, PERIOD_RECENT, language, limit, end_date)


def rankings_alltime(spark: SparkSession, tables_dir: str, language: str = "All",
                     limit: int = 1000, end_date=DEFAULT_END, epoch=DEFAULT_EPOCH) -> DataFrame:
    """Projects ranked by rating rows from ``epoch`` up to ``end_date`` (period 1)."""
    return _snapshot(spark, tables_dir, PERIOD_ALLTIME, language, limit, end_date, epoch)


def rankings_all_slices(spark: SparkSession, tables_dir: str,
                        end_dates=DEFAULT_END_DATES, limit: int = 1000,
                        epoch=DEFAULT_EPOCH) -> DataFrame:
    """Every snapshot at once: 'All' and each language, four periods, each end date."""
    ratings = read_table(spark, tables_dir, "ratings")
    repos = read_table(spark, tables_dir, "repos")
    return ranking.rank_all_slices(ratings, repos, end_dates, limit, epoch)


def language_ranks(spark: SparkSession, tables_dir: str, as_of=DEFAULT_END) -> DataFrame:
    """Languages ranked by the rating rows of their projects in the past year."""
    return ranking.language_ranks(read_table(spark, tables_dir, "ratings"),
                                  read_table(spark, tables_dir, "repos"), as_of)


def featured_languages(spark: SparkSession, tables_dir: str, limit: int = 25,
                       as_of=DEFAULT_END) -> DataFrame:
    """Languages for the navigation: the top ``limit`` plus a pinned few."""
    return ranking.featured_languages(language_ranks(spark, tables_dir, as_of), limit)


def latest_project_ranks(spark: SparkSession, tables_dir: str,
                         end_date=DEFAULT_END, limit: int = 1000) -> DataFrame:
    """Every catalog project's 90-day rank overall and within its own language."""
    ratings = read_table(spark, tables_dir, "ratings")
    repos = read_table(spark, tables_dir, "repos")
    snaps = ranking.rank_all_slices(ratings, repos, [end_date], limit,
                                    periods=(PERIOD_RECENT,))
    return ranking.latest_ranks(snaps, repos)


def browse_rankings_page(spark: SparkSession, tables_dir: str, language: str = "All",
                         period_letter=None, for_date=DEFAULT_END, page: int = 1,
                         snapshots: DataFrame | None = None) -> DataFrame:
    """One page of 100 rows of a stored snapshot.

    ``snapshots`` is the stored ranking table; without it the snapshots for
    ``for_date`` are computed from the tables first.
    """
    if snapshots is None:
        snapshots = rankings_all_slices(spark, tables_dir, end_dates=[for_date])
    return ranking.browse_page(snapshots, language, period_letter, for_date, page)


def ranking_report(spark: SparkSession, tables_dir: str, end_date=DEFAULT_END,
                   limit: int = 1000) -> DataFrame:
    """The recent all-language ranking with project details and display labels."""
    snapshot = rankings_recent(spark, tables_dir, "All", limit, end_date)
    repos = read_table(spark, tables_dir, "repos").select("repo_id", "name", "language")
    joined = snapshot.select("repo_id", "rank", "num_events").join(repos, "repo_id")
    return joined.select(
        "repo_id", "rank", text.ordinal("rank").alias("rank_label"), "name",
        text.project_label("name").alias("label"), "language",
        text.thousands("num_events").alias("events_text"))


def current_project_rankings(spark: SparkSession, tables_dir: str, repo_id: int = 1,
                             as_of=dt.date(2016, 3, 2),
                             snapshots: DataFrame | None = None) -> DataFrame:
    """Every ranking a project holds in snapshots that ended the day before ``as_of``."""
    if snapshots is None:
        ended = as_date(as_of) - dt.timedelta(days=1)
        snapshots = rankings_all_slices(spark, tables_dir,
                                        end_dates=sorted({ended, dt.date(2016, 2, 29)}))
    return ranking.current_rankings(snapshots, repo_id, as_of)


def store_snapshots(stored: DataFrame, fresh: DataFrame, end_dates) -> DataFrame:
    """The stored ranking table with all snapshots of ``end_dates`` replaced by ``fresh``.

    A slice that has no rows any more is empty afterwards.
    """
    return replace_slice(stored, fresh, F.col("end_date").isin([as_date(d) for d in end_dates]))


def stored_rankings(spark: SparkSession, path: str) -> DataFrame:
    """The stored ranking table, which has a folder for each snapshot; empty if not written yet."""
    return read_slices(spark, path, schemas.RANKINGS, "repo_id")


def _store(fresh: DataFrame, path: str, where) -> str:
    return replace_slices(fresh, path, SLICE_KEYS, "repo_id", where)


def run_rankings(spark: SparkSession, tables_dir: str, stored_path: str,
                 end_dates=DEFAULT_END_DATES, limit: int = 1000) -> str:
    """Compute every snapshot of the end dates and replace these in the stored ranking table."""
    return _store(rankings_all_slices(spark, tables_dir, end_dates, limit), stored_path,
                  F.col("end_date").isin([as_date(d) for d in end_dates]))


def run_snapshot(snapshot: DataFrame, language: str, period: int, end_date, stored_path: str) -> str:
    """Store one snapshot in place of the one of the same language, period and end date."""
    return _store(snapshot, stored_path, slice_predicate(
        {"language": language, "period": period, "end_date": as_date(end_date)}))


def run_add_daily_counts(ratings: DataFrame, path: str, batch: str) -> str:
    """Add a batch of new ratings to the stored daily counts, as rows of its own.

    Storing a batch of the same name again replaces it, so a job that is run again counts nothing twice.
    """
    ranking.daily_counts(ratings).write.mode("overwrite").parquet(f"{path}/batch={batch}")
    return path


def run_rankings_from_counts(spark: SparkSession, counts_path: str, tables_dir: str, stored_path: str,
                             end_dates=DEFAULT_END_DATES, limit: int = 1000) -> str:
    """As :func:`run_rankings`, from the stored daily counts; no rating is read."""
    daily = spark.read.schema("repo_id long, day date, n long").parquet(counts_path)
    fresh = ranking.rank_daily_counts(daily, read_table(spark, tables_dir, "repos"), end_dates, limit)
    return _store(fresh, stored_path, F.col("end_date").isin([as_date(d) for d in end_dates]))


def republish_rankings(spark: SparkSession, tables_dir: str, end_date=DEFAULT_END,
                       as_of=REFRESH_AS_OF, limit: int = 1000,
                       stored: DataFrame | None = None) -> DataFrame:
    """The stored ranking table with one end date ranked anew on the refreshed catalog.

    Projects leave the languages that their metadata replies no longer name.
    Without ``stored``, the snapshots are first computed from the catalog as it stands.
    """
    if stored is None:
        stored = rankings_all_slices(spark, tables_dir, limit=limit)
    refreshed = refresh_metadata(spark, tables_dir, as_of)
    fresh = ranking.rank_all_slices(read_table(spark, tables_dir, "ratings"), refreshed,
                                    [end_date], limit)
    return store_snapshots(stored, fresh, [end_date])


def run_republish_rankings(spark: SparkSession, tables_dir: str, stored_path: str, out_dir: str,
                           end_date=DEFAULT_END, as_of=REFRESH_AS_OF, limit: int = 1000) -> str:
    """Write the refreshed catalog to ``out_dir`` and replace the end date's snapshots in the ranking table."""
    write_table(refresh_metadata(spark, tables_dir, as_of), out_dir, "repos")
    fresh = ranking.rank_all_slices(read_table(spark, tables_dir, "ratings"), read_table(spark, out_dir, "repos"),
                                    [end_date], limit)
    _store(fresh, stored_path, F.col("end_date") == F.lit(as_date(end_date)))
    return out_dir


def ranking_history(spark: SparkSession, tables_dir: str, epoch=DEFAULT_EPOCH, last=DEFAULT_END) -> DataFrame:
    """Every project's 90-day rank month by month, overall and in its language, with its rise or fall."""
    return ranking.ranking_history(read_table(spark, tables_dir, "ratings"), read_table(spark, tables_dir, "repos"),
                                   epoch, last)


def run_ranking_history(spark: SparkSession, tables_dir: str, out_path: str, epoch=DEFAULT_EPOCH,
                        last=DEFAULT_END) -> str:
    """Write the history table, one folder for each end date."""
    history = ranking_history(spark, tables_dir, epoch, last)
    history.repartition("end_date", "language").write.mode("overwrite").partitionBy("end_date").parquet(out_path)
    return out_path


def run_language_ranks(spark: SparkSession, tables_dir: str, out_path: str) -> str:
    """Write the table of ranked languages."""
    language_ranks(spark, tables_dir).write.mode("overwrite").parquet(out_path)
    return out_path


# ---------------------------------------------------------------- results stated in SQL

def _ts(day: dt.date) -> str:
    return f"TIMESTAMPTZ '{day.isoformat()} 00:00:00+00'"


def snapshot_sql(period: int, end_date=DEFAULT_END, language: str = "All",
                 limit: int = 1000, epoch=DEFAULT_EPOCH) -> str:
    """One ranking snapshot in plain SQL."""
    end_date = as_date(end_date)
    start = period_start(period, end_date, epoch)
    lang = "" if language == "All" else f"AND language = '{language}'"
    return f"""
WITH counts AS (
  SELECT repo_id, count(*) AS num_events FROM ratings
  WHERE created_at >= {_ts(start)} AND created_at < {_ts(end_date)}
    AND repo_id IN (SELECT repo_id FROM repos WHERE TRUE {lang})
  GROUP BY repo_id
), top AS (
  SELECT * FROM counts ORDER BY num_events DESC, repo_id LIMIT {limit}
)
SELECT '{language}' AS language, {period} AS period, repo_id,
       DATE '{start.isoformat()}' AS start_date, DATE '{end_date.isoformat()}' AS end_date,
       CAST(rank() OVER (ORDER BY num_events DESC) AS INTEGER) AS rank, num_events
FROM top"""


RANKINGS_WEEKLY_SQL = snapshot_sql(PERIOD_WEEK)
RANKINGS_MONTHLY_SQL = snapshot_sql(PERIOD_MONTH)
RANKINGS_RECENT_SQL = snapshot_sql(PERIOD_RECENT)
RANKINGS_ALLTIME_SQL = snapshot_sql(PERIOD_ALLTIME)


def all_slices_sql(end_dates=DEFAULT_END_DATES, limit: int = 1000, epoch=DEFAULT_EPOCH,
                   periods=(1, 2, 3, 4), ratings: str = "ratings", repos: str = "repos") -> str:
    """Every snapshot in plain SQL: a union of per-slice counts, cut and ranked per slice."""
    bounds = ", ".join(
        f"({p}, DATE '{period_start(p, e, epoch).isoformat()}', DATE '{as_date(e).isoformat()}')"
        for e in end_dates for p in periods)
    return f"""
WITH bounds(period, start_date, end_date) AS (VALUES {bounds}),
windowed AS (
  SELECT r.repo_id, b.period, b.start_date, b.end_date, count(*) AS num_events
  FROM {ratings} r JOIN bounds b
    ON r.created_at >= timezone('UTC', CAST(b.start_date AS TIMESTAMP))
   AND r.created_at < timezone('UTC', CAST(b.end_date AS TIMESTAMP))
  GROUP BY ALL
),
sliced AS (
  SELECT 'All' AS language, w.* FROM windowed w JOIN {repos} p USING (repo_id)
  UNION ALL
  SELECT p.language, w.* FROM windowed w JOIN {repos} p USING (repo_id) WHERE p.language <> ''
),
cut AS (
  SELECT *, row_number() OVER (PARTITION BY language, period, end_date
                               ORDER BY num_events DESC, repo_id) AS pos,
         rank() OVER (PARTITION BY language, period, end_date ORDER BY num_events DESC) AS rnk
  FROM sliced
)
SELECT language, period, repo_id, start_date, end_date, CAST(rnk AS INTEGER) AS rank, num_events
FROM cut WHERE pos <= {limit}"""


RANKINGS_ALL_SLICES_SQL = all_slices_sql()

LANGUAGE_RANKS_SQL = """
WITH counts AS (
  SELECT p.language, count(*) AS num_events FROM ratings r JOIN repos p USING (repo_id)
  WHERE r.created_at >= TIMESTAMPTZ '2015-03-01 00:00:00+00'
    AND r.created_at < TIMESTAMPTZ '2016-03-01 00:00:00+00' AND p.language <> ''
  GROUP BY p.language
)
SELECT language, num_events, CAST(rank() OVER (ORDER BY num_events DESC) AS INTEGER) AS rank
FROM counts"""

FEATURED_LANGUAGES_SQL = f"""
WITH ranks AS ({LANGUAGE_RANKS_SQL}),
kept AS (SELECT language, rank FROM ranks
         WHERE rank <= 25 OR language IN ('Julia', 'Rust', 'Kotlin', 'Erlang', 'Hack'))
SELECT language, rank,
       CAST(row_number() OVER (ORDER BY CAST(language AS BLOB)) AS INTEGER) AS position
FROM kept"""

def latest_ranks_sql(end_date=DEFAULT_END, ratings: str = "ratings", repos: str = "repos") -> str:
    """Every project's 90-day rank overall and within its language, in plain SQL."""
    return f"""
WITH snaps AS ({all_slices_sql(end_dates=(end_date,), periods=(4,), ratings=ratings, repos=repos)})
SELECT p.repo_id, a.rank AS rank_all, l.rank AS rank_language
FROM {repos} p
LEFT JOIN snaps a ON a.repo_id = p.repo_id AND a.language = 'All'
LEFT JOIN snaps l ON l.repo_id = p.repo_id AND l.language = p.language AND p.language <> ''"""


LATEST_PROJECT_RANKS_SQL = latest_ranks_sql()

BROWSE_RANKINGS_PAGE_SQL = f"""
WITH snaps AS ({all_slices_sql(end_dates=(DEFAULT_END,))}),
ordered AS (
  SELECT CAST(row_number() OVER (ORDER BY rank, repo_id) AS INTEGER) AS position,
         repo_id, rank, num_events
  FROM snaps WHERE language = 'All' AND period = 4 AND end_date = DATE '2016-03-01'
)
SELECT * FROM ordered WHERE position BETWEEN 1 AND 100"""

RANKING_REPORT_SQL = f"""
WITH snap AS ({RANKINGS_RECENT_SQL})
SELECT s.repo_id, s.rank,
       CAST(s.rank AS VARCHAR) || CASE
         WHEN s.rank % 100 BETWEEN 10 AND 20 THEN 'th'
         WHEN s.rank % 10 = 1 THEN 'st' WHEN s.rank % 10 = 2 THEN 'nd'
         WHEN s.rank % 10 = 3 THEN 'rd' ELSE 'th' END AS rank_label,
       p.name,
       CASE WHEN length(p.name) >= 25 THEN substr(p.name, strpos(p.name, '/') + 1) ELSE p.name END AS label,
       p.language,
       format('{{:,}}', s.num_events) AS events_text
FROM snap s JOIN repos p USING (repo_id)"""

CURRENT_PROJECT_RANKINGS_SQL = f"""
WITH snaps AS ({all_slices_sql(end_dates=(dt.date(2016, 2, 29), DEFAULT_END))})
SELECT language, period, rank, num_events, start_date, end_date
FROM snaps WHERE repo_id = 1 AND end_date = DATE '2016-03-01'"""

REPUBLISH_RANKINGS_SQL = f"""
WITH refreshed AS ({REFRESH_METADATA_SQL}),
old AS ({all_slices_sql()}),
new AS ({all_slices_sql(end_dates=(DEFAULT_END,), repos="refreshed")})
SELECT * FROM old WHERE end_date <> DATE '2016-03-01' UNION ALL SELECT * FROM new"""

RANKING_HISTORY_SQL = """
WITH ends AS (
  SELECT CAST(e AS DATE) AS end_date
  FROM range(TIMESTAMP '2012-02-01', TIMESTAMP '2016-03-02', INTERVAL 1 MONTH) t(e)),
counts AS (
  SELECT repo_id, end_date, count(*) AS num_events FROM ratings JOIN ends
    ON created_at >= timezone('UTC', CAST(end_date - 90 AS TIMESTAMP))
   AND created_at < timezone('UTC', CAST(end_date AS TIMESTAMP))
  GROUP BY ALL),
sliced AS (
  SELECT 'All' AS language, c.* FROM counts c JOIN repos USING (repo_id)
  UNION ALL SELECT p.language, c.* FROM counts c JOIN repos p USING (repo_id) WHERE p.language <> ''),
ranked AS (
  SELECT *, CAST(rank() OVER (PARTITION BY language, end_date ORDER BY num_events DESC) AS INTEGER) AS rank
  FROM sliced)
SELECT r.language, r.end_date, r.repo_id, r.num_events, r.rank, b.rank AS previous_rank,
       b.rank - r.rank AS rank_change
FROM ranked r LEFT JOIN ranked b ON b.language = r.language AND b.repo_id = r.repo_id
  AND b.end_date = CAST(r.end_date - INTERVAL 1 MONTH AS DATE)"""
