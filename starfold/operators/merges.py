"""Keyed merges expressed as table transforms: each returns the table's new state."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starfold.functions import text
from starfold.functions.time import utc_day
from starfold.operators.components import connected_components


def lowest_id_by_name(dim: DataFrame, name_col: str, id_col: str) -> DataFrame:
    """Name to id, taking the lowest id when a name occurs under several."""
    return dim.groupBy(F.col(name_col).alias("name")).agg(F.min(id_col).alias(id_col))


def rename_id_map(redirects: DataFrame, repos: DataFrame) -> DataFrame:
    """Every (old_repo_id, new_repo_id) whose names a recorded rename links; one hop."""
    old = repos.select(F.col("name").alias("name_previous"), F.col("repo_id").alias("old_repo_id"))
    new = repos.select(F.col("name").alias("name_updated"), F.col("repo_id").alias("new_repo_id"))
    return (redirects.select("name_previous", "name_updated")
            .join(old, "name_previous").join(new, "name_updated")
            .select("old_repo_id", "new_repo_id").distinct())


def redirect_targets(id_map: DataFrame) -> DataFrame:
    """One target per old id: the lowest new id."""
    return id_map.groupBy("old_repo_id").agg(F.min("new_repo_id").alias("new_repo_id"))


def apply_redirects(batch: DataFrame, id_map: DataFrame) -> DataFrame:
    """Move batch ratings from renamed projects to their new ids, one hop.

    A row moves unless the batch already holds the same login on the new id;
    rows that then share a pair merge (codes OR-ed, earliest time kept).
    """
    targets = redirect_targets(id_map)
    held = batch.select("login_id", F.col("repo_id").alias("new_repo_id"),
                        F.lit(True).alias("_held"))
    moved = (batch.join(targets, batch.repo_id == targets.old_repo_id, "left")
             .drop("old_repo_id")
             .join(held, ["login_id", "new_repo_id"], "left"))
    repo_id = F.when(F.col("new_repo_id").isNotNull() & F.col("_held").isNull(),
                     F.col("new_repo_id")).otherwise(F.col("repo_id"))
    return (moved.select("login_id", repo_id.alias("repo_id"), "rating", "created_at")
            .groupBy("login_id", "repo_id")
            .agg(F.bit_or("rating").cast("short").alias("rating"),
                 F.min("created_at").alias("created_at")))


def rename_groups(redirects: DataFrame, repos: DataFrame) -> DataFrame:
    """(repo_id, group_id) of every renamed project: its group is all it is linked to, over any steps.

    A group is named by its largest repo_id.
    """
    links = rename_id_map(redirects, repos)
    # Components are named by their least node, so ids are negated.
    found = connected_components(links.select((-F.col("old_repo_id")).alias("a"),
                                              (-F.col("new_repo_id")).alias("b")))
    return found.select((-F.col("node")).alias("repo_id"), (-F.col("component")).alias("group_id"))


def regroup_ratings(ratings: DataFrame, groups: DataFrame) -> DataFrame:
    """Ratings on the ids of their projects' groups; those that then share a pair merge."""
    return (ratings.join(groups, "repo_id", "left")
            .groupBy("login_id", F.coalesce("group_id", "repo_id").alias("repo_id"))
            .agg(F.bit_or("rating").cast("short").alias("rating"),
                 F.min("created_at").alias("created_at")))


def unseen_pairs(stored: DataFrame, batch: DataFrame) -> DataFrame:
    """Batch rating rows whose (login_id, repo_id) is not stored yet."""
    unseen = batch.join(stored.select("login_id", "repo_id"), ["login_id", "repo_id"], "left_anti")
    return unseen.select(*stored.columns)


def merge_ratings(stored: DataFrame, batch: DataFrame) -> DataFrame:
    """Stored ratings plus batch pairs not stored yet; stored pairs never change."""
    return stored.unionByName(unseen_pairs(stored, batch))


def added_events(batch: DataFrame) -> DataFrame:
    """By how much a batch of rating rows raises each project's num_events: (repo_id, added)."""
    return batch.groupBy("repo_id").agg(F.count(F.lit(1)).alias("added"))


def raise_event_counts(repos: DataFrame, added: DataFrame) -> DataFrame:
    """The catalog with num_events raised by the sum of each project's rows in ``added``."""
    total = added.groupBy("repo_id").agg(F.sum("added").alias("_added"))
    out = repos.join(total, "repo_id", "left").withColumn(
        "num_events", F.col("num_events") + F.coalesce(F.col("_added"), F.lit(0)))
    return out.select(*repos.columns)


def increment_event_counts(repos: DataFrame, batch: DataFrame) -> DataFrame:
    """Raise each project's num_events by its number of batch rating rows."""
    return raise_event_counts(repos, added_events(batch))


def new_login_rows(named: DataFrame) -> DataFrame:
    """Dictionary rows for new logins: created on the UTC date first seen."""
    return named.select("login_id", F.col("name").alias("login"),
                        utc_day("first_seen").alias("created_at"))


def new_repo_rows(named: DataFrame) -> DataFrame:
    """Catalog rows for new projects, with empty metadata and zero counters."""
    zero = F.lit(0).cast("long")
    return named.select(
        "repo_id", F.col("name"), text.owner_part("name").alias("owner"),
        F.lit("").alias("homepage"), F.lit("").alias("language"), F.lit("").alias("description"),
        zero.alias("num_events"), zero.alias("num_stars"), zero.alias("num_forks"),
        zero.alias("num_watchers"), F.col("first_seen").alias("created_at"),
        F.col("first_seen").alias("updated_at"),
        F.lit(None).cast("timestamp").alias("last_release_at"), F.lit(1).alias("status"))


def insert_new_by_key(table: DataFrame, staged: DataFrame, keys) -> DataFrame:
    """Table rows plus staged rows whose key the table lacks."""
    keys = [keys] if isinstance(keys, str) else list(keys)
    fresh = staged.join(table.select(*keys), keys, "left_anti")
    return table.unionByName(fresh.select(*table.columns))
