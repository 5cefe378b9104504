"""Project rankings: rating rows per project over rolling date windows."""

from __future__ import annotations

import datetime as dt
from collections.abc import Iterable, Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from starfold.functions.time import (
    DEFAULT_EPOCH, PERIOD_ALLTIME, PERIOD_MONTH, PERIOD_RECENT, PERIOD_WEEK,
    as_date, midnight, minus_years, period_start, utc_day)
from starfold.operators.topk import top_k_per_group

ALL_LANGUAGES = "All"
ALL_PERIODS = (PERIOD_ALLTIME, PERIOD_MONTH, PERIOD_WEEK, PERIOD_RECENT)

RANKING_COLUMNS = ["language", "period", "repo_id", "start_date", "end_date", "rank", "num_events"]


def check_slice(language: str, start_date, end_date) -> None:
    """Reject a ranking request before any data is read."""
    if not language:
        raise ValueError("language must be given; use 'All' for every language")
    if as_date(start_date) > as_date(end_date):
        raise ValueError(f"start_date {start_date} is after end_date {end_date}")


def filter_window(ratings: DataFrame, start=None, end=None, column: str = "created_at") -> DataFrame:
    """Rows with start 00:00 <= time < end 00:00; either bound may be open."""
    cond = F.lit(True)
    if start is not None:
        cond = cond & (F.col(column) >= midnight(start))
    if end is not None:
        cond = cond & (F.col(column) < midnight(end))
    return ratings.filter(cond)


def event_counts(ratings: DataFrame) -> DataFrame:
    """Rating rows per project; a rating of 3 (star and fork) counts once."""
    return ratings.groupBy("repo_id").agg(F.count(F.lit(1)).alias("num_events"))


def catalog_projects(repos: DataFrame, language: str) -> DataFrame:
    """Project ids of one language, or of every catalog project for 'All'."""
    projects = repos.select("repo_id", "language")
    if language != ALL_LANGUAGES:
        projects = projects.filter(F.col("language") == F.lit(language))
    return projects.select("repo_id")


def rank_projects(ratings: DataFrame, repos: DataFrame, period: int, language: str,
                  limit: int, start_date, end_date) -> DataFrame:
    """One ranking snapshot.

    Counting happens before the catalog join, so only one row per active
    project meets the catalog. The cut keeps the ``limit`` largest counts,
    ties by smaller repo_id, and ranks by count with shared lowest ranks.
    """
    check_slice(language, start_date, end_date)
    start_date, end_date = as_date(start_date), as_date(end_date)
    counts = event_counts(filter_window(ratings.select("repo_id", "created_at"),
                                        start_date, end_date))
    counts = counts.join(catalog_projects(repos, language), "repo_id", "left_semi")
    top = counts.orderBy(F.desc("num_events"), F.asc("repo_id")).limit(limit)
    # ``top`` holds at most ``limit`` rows, so one ordered window over it is small.
    ranked = top.withColumn("rank", F.rank().over(Window.orderBy(F.desc("num_events"))))
    return ranked.select(
        F.lit(language).alias("language"),
        F.lit(period).cast("int").alias("period"),
        "repo_id",
        F.lit(start_date).alias("start_date"),
        F.lit(end_date).alias("end_date"),
        F.col("rank").cast("int").alias("rank"),
        F.col("num_events").cast("long").alias("num_events"),
    )


def slice_bounds(spark: SparkSession, end_dates: Iterable, periods=ALL_PERIODS,
                 epoch=DEFAULT_EPOCH) -> DataFrame:
    """One row per (period, end date) with its window, a table of a few rows."""
    rows = []
    for end in end_dates:
        end = as_date(end)
        for period in periods:
            start = period_start(period, end, epoch)
            check_slice(ALL_LANGUAGES, start, end)
            rows.append((int(period), start, end))
    schema = T.StructType([
        T.StructField("period", T.IntegerType()),
        T.StructField("start_date", T.DateType()),
        T.StructField("end_date", T.DateType()),
    ])
    return spark.createDataFrame(rows, schema)


def daily_counts(ratings: DataFrame) -> DataFrame:
    """Rating rows per project and UTC day: (repo_id, day, n). Counts of disjoint ratings add up."""
    return (ratings.groupBy("repo_id", utc_day("created_at").alias("day"))
            .agg(F.count(F.lit(1)).alias("n")))


def counts_per_slice(daily: DataFrame, repos: DataFrame, end_dates: Iterable, epoch=DEFAULT_EPOCH,
                     periods=ALL_PERIODS) -> DataFrame:
    """Events of each project in every window, once for 'All' and once for the project's language.

    Days are matched to the few window bounds with a broadcast range join (the bounds table has
    one row per period and end date), then summed per window.
    """
    bounds = slice_bounds(daily.sparkSession, end_dates, periods, epoch)
    windowed = (daily.join(F.broadcast(bounds),
                           (daily.day >= bounds.start_date) & (daily.day < bounds.end_date))
                .groupBy("repo_id", "period", "start_date", "end_date")
                .agg(F.sum("n").alias("num_events")))
    languages = repos.select("repo_id", "language")
    return (windowed.join(languages, "repo_id")
            .withColumn("language", F.explode(F.array_compact(F.array(
                F.lit(ALL_LANGUAGES),
                F.when(F.col("language") != F.lit(""), F.col("language")))))))


def rank_all_slices(ratings: DataFrame, repos: DataFrame, end_dates: Iterable,
                    limit: int = 1000, epoch=DEFAULT_EPOCH,
                    periods=ALL_PERIODS) -> DataFrame:
    """Every ranking snapshot in one job: 'All' and each language, every period and end date."""
    end_dates = [as_date(e) for e in end_dates]
    lo = min(period_start(p, e, epoch) for p in periods for e in end_dates)
    daily = daily_counts(filter_window(ratings.select("repo_id", "created_at"), lo, max(end_dates)))
    return rank_daily_counts(daily, repos, end_dates, limit, epoch, periods)


def rank_daily_counts(daily: DataFrame, repos: DataFrame, end_dates: Iterable,
                      limit: int = 1000, epoch=DEFAULT_EPOCH, periods=ALL_PERIODS) -> DataFrame:
    """:func:`rank_all_slices` from (repo_id, day, n); a project's day may have several rows.

    The cut and rank run per slice in two stages so the 'All' slice is spread over many tasks.
    """
    per_slice = counts_per_slice(daily, repos, end_dates, epoch, periods)
    ranked = top_k_per_group(
        per_slice, ["language", "period", "end_date"],
        [F.desc("num_events"), F.asc("repo_id")], limit, spread_col="repo_id",
        rank_col="rank", rank_order=[F.desc("num_events")])
    return ranked.select(
        "language", F.col("period").cast("int").alias("period"), "repo_id",
        "start_date", "end_date", F.col("rank").cast("int").alias("rank"),
        F.col("num_events").cast("long").alias("num_events"))


def rank_everyone(counts: DataFrame, slice_cols: Sequence[str], count_col: str = "num_events") -> DataFrame:
    """Add ``rank`` within each slice, ties sharing the lowest, without sorting a slice in one task.

    A row's rank is one more than the number of rows with higher counts, taken from a table with
    one row for each count that occurs in the slice.
    """
    cols = list(slice_cols)
    higher = (Window.partitionBy(*cols).orderBy(F.desc(count_col))
              .rowsBetween(Window.unboundedPreceding, -1))
    levels = (counts.groupBy(*cols, count_col).agg(F.count(F.lit(1)).alias("_rows"))
              .select(*cols, count_col, (F.coalesce(F.sum("_rows").over(higher), F.lit(0)) + 1)
                      .cast("int").alias("rank")))
    return counts.join(levels, [*cols, count_col])


def month_starts(epoch, last) -> list[dt.date]:
    """The first days of all months after ``epoch``, up to ``last``."""
    epoch, last = as_date(epoch), as_date(last)
    months = range(epoch.year * 12 + epoch.month - 1, last.year * 12 + last.month)
    days = (dt.date(m // 12, m % 12 + 1, 1) for m in months)
    return [d for d in days if epoch < d <= last]


def ranking_history(ratings: DataFrame, repos: DataFrame, epoch, last) -> DataFrame:
    """Every project's 90-day rank at each month's start, in its language and in 'All', and its rise.

    All projects with a rating in the window are ranked. ``rank_change`` is positive for a rise; it and
    ``previous_rank`` are null where the project wasn't ranked a month before.
    """
    ends = month_starts(epoch, last)
    start = period_start(PERIOD_RECENT, ends[0], epoch) if ends else None
    daily = daily_counts(filter_window(ratings.select("repo_id", "created_at"), start, ends[-1] if ends else epoch))
    counts = counts_per_slice(daily, repos, ends, epoch, (PERIOD_RECENT,))
    ranked = rank_everyone(counts, ["language", "end_date"])
    # One project's months in one language: a short list.
    months = Window.partitionBy("language", "repo_id").orderBy("end_date")
    before = F.when(F.lag("end_date").over(months) == F.add_months("end_date", -1), F.lag("rank").over(months))
    return (ranked.withColumn("previous_rank", before)
            .select("language", "end_date", "repo_id", F.col("num_events").cast("long"), "rank", "previous_rank",
                    (F.col("previous_rank") - F.col("rank")).alias("rank_change")))


def language_ranks(ratings: DataFrame, repos: DataFrame, as_of) -> DataFrame:
    """Languages by rating rows in the calendar year before ``as_of``; '' is skipped."""
    as_of = as_date(as_of)
    counts = event_counts(filter_window(ratings.select("repo_id", "created_at"),
                                        minus_years(as_of), as_of))
    per_language = (counts.join(repos.select("repo_id", "language"), "repo_id")
                    .filter(F.col("language") != F.lit(""))
                    .groupBy("language").agg(F.sum("num_events").alias("num_events")))
    # One row per language: a small table, ranked in one ordered window.
    return per_language.select(
        "language", F.col("num_events").cast("long").alias("num_events"),
        F.rank().over(Window.orderBy(F.desc("num_events"))).cast("int").alias("rank"))


# Languages always shown in navigation when they have any activity.
PINNED_LANGUAGES = ("Julia", "Rust", "Kotlin", "Erlang", "Hack")


def featured_languages(ranks: DataFrame, limit: int = 25,
                       pinned=PINNED_LANGUAGES) -> DataFrame:
    """Top ``limit`` languages plus the pinned ones, numbered in name order."""
    kept = ranks.filter((F.col("rank") <= limit) | F.col("language").isin(list(pinned)))
    return kept.select(
        "language", "rank",
        F.row_number().over(Window.orderBy(F.col("language").cast("binary"))).cast("int")
        .alias("position"))


def latest_ranks(snapshots: DataFrame, repos: DataFrame) -> DataFrame:
    """Each project's newest 90-day rank overall and in its own language's snapshot.

    When the stored table holds several end dates, the snapshot with the
    latest start date counts.
    """
    recent = snapshots.filter(F.col("period") == F.lit(PERIOD_RECENT))
    overall = (recent.filter(F.col("language") == F.lit(ALL_LANGUAGES))
               .groupBy("repo_id").agg(F.max_by("rank", "start_date").alias("rank_all")))
    own = (recent.filter(F.col("language") != F.lit(ALL_LANGUAGES))
           .groupBy("repo_id", "language")
           .agg(F.max_by("rank", "start_date").alias("rank_language")))
    base = repos.select("repo_id", "language")
    return (base.join(overall, "repo_id", "left")
            .join(own, ["repo_id", "language"], "left")
            .select("repo_id", F.col("rank_all").cast("int"),
                    F.col("rank_language").cast("int")))


PERIOD_LETTERS = {"w": PERIOD_WEEK, "m": PERIOD_MONTH, "a": PERIOD_ALLTIME, None: PERIOD_RECENT}


def browse_page(snapshots: DataFrame, language: str = ALL_LANGUAGES, period_letter=None,
                for_date=None, page: int = 1, per_page: int = 100) -> DataFrame:
    """One page of a stored snapshot, ordered by rank then repo_id."""
    period = PERIOD_LETTERS.get(period_letter, PERIOD_RECENT)
    rows = snapshots.filter((F.col("language") == F.lit(language))
                            & (F.col("period") == F.lit(period))
                            & (F.col("end_date") == F.lit(as_date(for_date))))
    offset = (max(int(page), 1) - 1) * per_page
    ordered = rows.orderBy("rank", "repo_id").offset(offset).limit(per_page)
    # A page holds at most ``per_page`` rows.
    w = Window.orderBy("rank", "repo_id")
    return ordered.select(
        (F.row_number().over(w) + F.lit(offset)).cast("int").alias("position"),
        "repo_id", "rank", "num_events")


def current_rankings(snapshots: DataFrame, repo_id: int, as_of) -> DataFrame:
    """All of a project's rankings in snapshots that ended the day before ``as_of``."""
    ended = as_date(as_of) - dt.timedelta(days=1)
    return (snapshots.filter((F.col("repo_id") == F.lit(repo_id))
                             & (F.col("end_date") == F.lit(ended)))
            .select("language", "period", "rank", "num_events", "start_date", "end_date"))
