"""Repeatable samples ordered by a seeded hash."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starfold.operators.ids import assign_ids
from starfold.operators.topk import top_k_per_group


def seeded_digest(seed, key) -> Column:
    """Lowercase hex MD5 of '<seed>:<key>', the key in decimal or as text."""
    key = F.col(key) if isinstance(key, str) else key
    return F.md5(F.concat(F.lit(f"{seed}:"), key.cast("string")))


def smallest_by_digest(df: DataFrame, key: str, n: int, seed=0) -> DataFrame:
    """The ``n`` rows with the smallest seeded digest of ``key``, ties by key.

    Rows are numbered in digest order by the distributed numbering of
    :mod:`starfold.operators.ids`, so no task sorts more than its own range.
    """
    scored = df.withColumn("_digest", seeded_digest(seed, key))
    placed = assign_ids(scored, ["_digest", key], "_place", F.lit(0))
    return placed.filter(F.col("_place") <= F.lit(n)).select(*df.columns)


def sample_users(ratings: DataFrame, n: int = 100_000, seed=0) -> DataFrame:
    """A uniform sample of users without replacement, with their rating rows."""
    users = ratings.groupBy("login_id").agg(F.count(F.lit(1)).alias("num_ratings"))
    return smallest_by_digest(users, "login_id", n, seed).select("login_id", "num_ratings")


def top_items(ratings: DataFrame, users: DataFrame, num_repos: int = 10_000) -> DataFrame:
    """The ``num_repos`` projects most rated by ``users``, ties by smaller repo_id."""
    counts = (ratings.join(users.select("login_id"), "login_id", "left_semi")
              .groupBy("repo_id").agg(F.count(F.lit(1)).alias("num_users")))
    best = top_k_per_group(counts, [], [F.desc("num_users"), F.asc("repo_id")],
                           num_repos, spread_col="repo_id")
    return best.select("repo_id", F.col("num_users").cast("long"))
