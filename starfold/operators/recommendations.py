"""Using stored neighbour lists: how well they foretell ratings, and what they suggest to users."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starfold.functions.time import ts_lit
from starfold.operators.topk import top_k_per_group
from starfold.session import materialize


# Joined rows that one task adds up; its hash table and sort then take a few hundred MB.
ROWS_PER_TASK = 1_000_000


def joined_rows(left: DataFrame, right: DataFrame, key: str) -> int:
    """How many rows the join of two tables on ``key`` gives, from the tables' counts per key."""
    counts = lambda df, name: df.groupBy(key).agg(F.count(F.lit(1)).alias(name))
    return counts(left, "n").join(counts(right, "m"), key).agg(F.sum(F.col("n") * F.col("m"))).first()[0] or 0


def hit_rates(ratings: DataFrame, recommendations: DataFrame, split) -> DataFrame:
    """Per model, the share of ratings since ``split`` that users' earlier ratings lead to.

    Only ratings of users with an earlier one are to be foretold. One is a hit
    if a project the user rated before ``split`` has its project as neighbour.
    """
    before = ratings.filter(F.col("created_at") < ts_lit(split)).select("login_id", "repo_id")
    later = materialize(
        ratings.filter(F.col("created_at") >= ts_lit(split))
        .join(before, "login_id", "left_semi")
        .groupBy("login_id", F.col("repo_id").alias("recommended_repo_id"))
        .agg(F.count(F.lit(1)).alias("n")), "later-ratings")
    # Users without later ratings are dropped before their neighbours are listed.
    before = before.join(later, "login_id", "left_semi")
    lists = recommendations.select("model_id", "repo_id", "recommended_repo_id")
    # Both orders of the joins find the same hits. Most listed neighbours are no hits, so the order that lists fewer
    # of them moves less data.
    if joined_rows(before, lists, "repo_id") <= joined_rows(later, lists, "recommended_repo_id"):
        led_to = before.join(lists, "repo_id").join(later, ["login_id", "recommended_repo_id"])
    else:
        led_to = later.join(lists, "recommended_repo_id").join(before, ["login_id", "repo_id"], "left_semi")
    led_to = led_to.select("model_id", "login_id", "recommended_repo_id", "n").distinct()
    hits = led_to.groupBy("model_id").agg(F.sum("n").alias("hits"))
    total = later.select(F.coalesce(F.sum("n"), F.lit(0))).scalar()
    return (recommendations.select("model_id").distinct().join(hits, "model_id", "left")
            .select(F.col("model_id").cast("long"), total.alias("num_ratings"),
                    F.coalesce("hits", F.lit(0)).alias("num_hits"))
            .withColumn("hit_rate", F.try_divide("num_hits", "num_ratings")))


def for_users(ratings: DataFrame, recommendations: DataFrame, limit: int = 20) -> DataFrame:
    """The ``limit`` best projects for each user among the neighbours of those the user rated.

    ``recommendations`` holds one model. A project's score is the sum over the
    lists it is in; projects that the user has rated are left out.
    """
    rated = ratings.select("login_id", "repo_id").distinct()
    lists = recommendations.select("repo_id", "recommended_repo_id", "score")
    # The neighbours are many times the ratings they come from, so tasks are dealt by their number. Spark would set
    # the tasks by the size of the ratings. With fewer partitions than usual, it would deal them again.
    usual = int(ratings.sparkSession.conf.get("spark.sql.shuffle.partitions", "200"))
    tasks = max(usual, joined_rows(rated, lists, "repo_id") // ROWS_PER_TASK + 1)
    scored = (rated.join(lists, "repo_id").select("login_id", F.col("recommended_repo_id").alias("repo_id"), "score")
              .repartition(tasks, "login_id", "repo_id")
              .groupBy("login_id", "repo_id").agg(F.sum("score").alias("score"))
              .join(rated, ["login_id", "repo_id"], "left_anti"))
    best = top_k_per_group(scored, ["login_id"], [F.round("score", 6).desc(), F.asc("repo_id")],
                           limit, spread_col="repo_id", position_col="position")
    return best.select("login_id", "repo_id", F.col("position").cast("int"), "score")
