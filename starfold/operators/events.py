"""Archive events: layouts, star/fork coding, implicit ratings, first-seen names."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starfold.functions.time import parse_archive_time, to_epoch_micros, whole_second

# Event codes: a star is a WatchEvent, a fork a ForkEvent. The codes are
# distinct bits, so OR-ing a pair's codes sums its distinct event kinds.
STAR, FORK = 1, 2
EVENT_CODES = {"WatchEvent": STAR, "ForkEvent": FORK}


def event_code(type_col) -> Column:
    t = F.col(type_col) if isinstance(type_col, str) else type_col
    return (F.when(t == F.lit("WatchEvent"), F.lit(STAR))
            .when(t == F.lit("ForkEvent"), F.lit(FORK)))


def is_star_or_fork(type_col="type") -> Column:
    return F.col(type_col).isin(list(EVENT_CODES))


def normalize_nested(raw: DataFrame) -> DataFrame:
    """2015+ nested layout to (type code, repo, login, created_at, archive ids)."""
    return raw.filter(is_star_or_fork()).select(
        event_code("type").cast("int").alias("type"),
        F.col("repo.name").alias("repo"),
        F.col("actor.login").alias("login"),
        F.col("created_at"),
        F.col("org.id").alias("org_id"),
        F.col("repo.id").alias("repo_archive_id"),
        F.col("actor.id").alias("actor_archive_id"),
    )


def normalize_flat(raw: DataFrame) -> DataFrame:
    """2015+ flat layout to the same columns as :func:`normalize_nested`."""
    return raw.filter(is_star_or_fork()).select(
        event_code("type").cast("int").alias("type"),
        F.col("repo_name").alias("repo"),
        F.col("actor_login").alias("login"),
        F.col("created_at"),
        F.col("org_id"),
        F.col("repo_id").alias("repo_archive_id"),
        F.col("actor_id").alias("actor_archive_id"),
    )


def normalize_legacy(raw: DataFrame) -> DataFrame:
    """Pre-2015 flat text layout: builds 'owner/name' and parses text times.

    Rows without a project name are dropped; the organization is ignored.
    Times in neither accepted form become null.
    """
    name = F.when(F.col("repository_owner").isNull(), F.col("repository_name")).otherwise(
        F.concat(F.col("repository_owner"), F.lit("/"), F.col("repository_name")))
    return (raw.filter(is_star_or_fork() & F.col("repository_name").isNotNull())
            .select(event_code("type").cast("int").alias("type"),
                    name.alias("repo"),
                    F.col("actor").alias("login"),
                    parse_archive_time("created_at").alias("created_at")))


def normalize_archive(raw: DataFrame) -> DataFrame:
    """Pick the layout from the input's columns and normalize it.

    Returns (type, repo, login, created_at) star and fork rows.
    """
    cols = set(raw.columns)
    if "repository_name" in cols:
        out = normalize_legacy(raw)
    elif "repo_name" in cols:
        out = normalize_flat(raw)
    else:
        out = normalize_nested(raw)
    return out.select("type", "repo", "login", "created_at")


def export_rows(raw: DataFrame) -> DataFrame:
    """Nested archive rows as the event export carries them: times in epoch microseconds."""
    ev = normalize_nested(raw)
    return ev.select("type", "repo", "login",
                     to_epoch_micros("created_at").cast("long").alias("created_at"),
                     "org_id", "repo_archive_id", "actor_archive_id")


def usable(events: DataFrame) -> DataFrame:
    """Events that can become ratings: both names and a time present."""
    return events.filter(F.col("login").isNotNull() & F.col("repo").isNotNull()
                         & F.col("created_at").isNotNull())


def one_per_pair(events: DataFrame, *keys: str) -> DataFrame:
    """Usable events reduced to one per (keys, login, repo): codes OR-ed, earliest time.

    First-seen times, distinct names and ratings are the same for the reduced
    events, so a batch needs its archive only once. Partial aggregation
    collapses repeats before the shuffle.
    """
    return (usable(events).groupBy(*keys, "login", "repo")
            .agg(F.bit_or("type").alias("type"), F.min("created_at").alias("created_at")))


def as_ratings(pairs: DataFrame) -> DataFrame:
    """Reduced events as ratings: the codes are the rating, times are whole seconds."""
    return pairs.withColumns({"created_at": whole_second("created_at"),
                              "rating": F.col("type").cast("short")}).drop("type")


def implicit_ratings(events: DataFrame) -> DataFrame:
    """One rating per (login, repo): OR of the distinct codes, earliest time to the second."""
    return as_ratings(one_per_pair(events)).select("login", "repo", "rating", "created_at")


def first_seen(events: DataFrame, key: str) -> DataFrame:
    """Earliest time of every distinct value of ``key``, to the second."""
    return (usable(events).groupBy(F.col(key).alias("name"))
            .agg(whole_second(F.min("created_at")).alias("first_seen")))


def new_names(events: DataFrame, key: str, dim: DataFrame, dim_key: str) -> DataFrame:
    """Names in the events that the dimension lacks (exact match), with first-seen times."""
    known = dim.select(F.col(dim_key).alias("name"))
    return first_seen(events, key).join(known, "name", "left_anti")
