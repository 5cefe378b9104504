"""Recommendation jobs: cohorts, samples, co-occurrence and scored neighbours."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starfold.operators import cohorts, cooccurrence as co, recommendations, sampling
from starfold.operators.lookups import find_recommendations
from starfold.plans import ingest
from starfold.session import materialize, new_work_dir, temporary_tables
from starfold.sources.csv import scan_recommendations_csv
from starfold.sources.sinks import export_csv, replace_slice, write_sorted
from starfold.sources.tables import read_table, table_path

DEFAULT_AS_OF = dt.datetime(2016, 3, 1, tzinfo=dt.timezone.utc)
REFRESH_AS_OF = dt.datetime(2016, 3, 31, tzinfo=dt.timezone.utc)
EVALUATION_SPLIT = dt.datetime(2016, 2, 1, tzinfo=dt.timezone.utc)

# Stored model ids: 1 all time, 2 year, 3 120 days (cohort models); 4 LLR; 6 Jaccard.
MODEL_ALLTIME, MODEL_YEAR, MODEL_120D, MODEL_LLR, MODEL_JACCARD = 1, 2, 3, 4, 6


COHORT_MODELS = (MODEL_ALLTIME, MODEL_YEAR, MODEL_120D)


def cohort_rule(model_id: int, as_of=DEFAULT_AS_OF) -> cohorts.Rule:
    """Which ratings a cohort model is built from."""
    if model_id == MODEL_ALLTIME:
        return cohorts.ALLTIME_RULE
    return {MODEL_YEAR: cohorts.year_rule, MODEL_120D: cohorts.recent_rule}[model_id](as_of)


def cohort_year(spark: SparkSession, tables_dir: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Trailing-year cohort for the yearly model (model 2)."""
    return cohorts.cohort(read_table(spark, tables_dir, "ratings"), cohorts.year_rule(as_of))


def cohort_120d(spark: SparkSession, tables_dir: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Trailing-120-day cohort for the short-term model (model 3)."""
    return cohorts.cohort(read_table(spark, tables_dir, "ratings"), cohorts.recent_rule(as_of))


def cohort_alltime(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All-time cohort for the all-time model (model 1)."""
    return cohorts.cohort(read_table(spark, tables_dir, "ratings"), cohorts.ALLTIME_RULE)


def sample_users(spark: SparkSession, tables_dir: str, n: int = 100_000, seed=0) -> DataFrame:
    """Repeatable uniform sample of users for the co-occurrence recommender."""
    return sampling.sample_users(read_table(spark, tables_dir, "ratings"), n, seed)


def top_items_sampled(spark: SparkSession, tables_dir: str, num_repos: int = 10_000,
                      n: int = 100_000, seed=0) -> DataFrame:
    """Projects most rated by the sampled users: the recommender's item set."""
    ratings = read_table(spark, tables_dir, "ratings")
    users = sampling.sample_users(ratings, n, seed)
    return sampling.top_items(ratings, users, num_repos)


def cooccurrence_counts(spark: SparkSession, tables_dir: str, min_count: int = 5) -> DataFrame:
    """Users shared by each ordered pair of projects over all ratings."""
    edges = co.user_item_edges(read_table(spark, tables_dir, "ratings"))
    return co.cooccurrence(edges, min_count)


def run_add_pair_counts(spark: SparkSession, stored: DataFrame | None, fresh: DataFrame, path: str,
                        batch: str) -> str:
    """Keep the table of pair counts up to date: add the pairs that a batch of ratings brings.

    ``stored`` holds the ratings counted so far, or None for the first batch. A user's rating of a project that is
    stored already adds nothing. Storing a batch of the same name again replaces it.
    """
    edges = co.user_item_edges(fresh)
    if stored is None:
        edges = co.materialized(edges)
        added = co.pair_counts(edges, co.item_totals(edges), min_count=1)
    else:
        stored = co.user_item_edges(stored)
        added = co.added_pair_counts(stored, edges.join(stored, ["login_id", "repo_id"], "left_anti"))
    added.write.mode("overwrite").parquet(f"{path}/batch={batch}")
    return path


def stored_cooccurrence(spark: SparkSession, path: str, ratings: DataFrame, min_count: int = 5) -> DataFrame:
    """:func:`cooccurrence_counts` from the stored pair counts; ``ratings`` are those that they were built from."""
    pairs = (spark.read.schema("repo_a long, repo_b long, n_ab long").parquet(path)
             .groupBy("repo_a", "repo_b").agg(F.sum("n_ab").alias("n_ab")).filter(F.col("n_ab") >= min_count))
    return co.with_totals(co.mirrored(pairs), co.materialized(co.user_item_edges(ratings)))


def cooccurrence_after_ingest(spark: SparkSession, tables_dir: str, min_count: int = 5) -> DataFrame:
    """Users shared by each pair of projects after ingesting the archive.

    The stored ratings are counted once; the archive's new ratings only add the pairs that they bring.
    """
    path, ratings = new_work_dir(spark, "pair-counts"), read_table(spark, tables_dir, "ratings")
    added = materialize(ingest.new_archive_ratings(spark, tables_dir), "new-ratings")
    run_add_pair_counts(spark, None, ratings, path, "stored")
    run_add_pair_counts(spark, ratings, added, path, "archive")
    return stored_cooccurrence(spark, path, ratings.unionByName(added), min_count)


def sampled_edges(ratings: DataFrame, num_repos: int = 10_000, n: int = 100_000,
                  seed=0) -> DataFrame:
    """User-project edges of sampled users on the top projects.

    Spark broadcasts the users and the projects if they turn out to be small.
    """
    users = sampling.sample_users(ratings, n, seed).select("login_id")
    items = sampling.top_items(ratings, users, num_repos).select("repo_id")
    kept = (ratings.join(users, "login_id", "left_semi")
            .join(items, "repo_id", "left_semi"))
    return co.user_item_edges(kept)


def recommend_llr(spark: SparkSession, tables_dir: str, num_repos: int = 10_000,
                  k: int = 100, min_count: int = 5, n: int = 100_000, seed=0) -> DataFrame:
    """Up to ``k`` related projects per project by log-likelihood ratio (model 4)."""
    edges = sampled_edges(read_table(spark, tables_dir, "ratings"), num_repos, n, seed)
    return co.recommendations(edges, MODEL_LLR, co.llr_scorer, k, min_count)


def recommend_jaccard(spark: SparkSession, tables_dir: str, num_repos: int = 10_000,
                      k: int = 100, min_count: int = 5, n: int = 100_000, seed=0) -> DataFrame:
    """Up to ``k`` related projects per project by Jaccard overlap (model 6)."""
    edges = sampled_edges(read_table(spark, tables_dir, "ratings"), num_repos, n, seed)
    return co.recommendations(edges, MODEL_JACCARD, co.jaccard_scorer, k, min_count)


def cohort_edges(ratings: DataFrame, as_of=DEFAULT_AS_OF, models=COHORT_MODELS) -> DataFrame:
    """Edges of the cohorts, tagged with their model id."""
    rules = {m: cohort_rule(m, as_of) for m in models}
    return co.user_item_edges(cohorts.cohort_members(ratings, rules), ["model_id"])


def recommend_cohort(spark: SparkSession, tables_dir: str, as_of=DEFAULT_AS_OF,
                     k: int = 100, min_count: int = 5, models=COHORT_MODELS) -> DataFrame:
    """The cohort models by log-likelihood ratio, computed in one job.

    The model id is a grouping key throughout, so the cohorts share
    every shuffle instead of running a job each.
    """
    edges = cohort_edges(read_table(spark, tables_dir, "ratings"), as_of, models)
    return co.recommendations(edges, None, co.llr_scorer, k, min_count, ["model_id"])


def external_item_recommender(spark: SparkSession, tables_dir: str, as_of=DEFAULT_AS_OF,
                              k: int = 100) -> DataFrame:
    """Models 1-3 as an item-based recommender computes them from the cohort exports.

    Item-to-item log-likelihood similarity within each cohort, every item
    co-rated by at least one user being a candidate (no overlap floor), and
    the ``k`` most similar items kept per item.
    """
    edges = cohort_edges(read_table(spark, tables_dir, "ratings"), as_of)
    return co.as_recommendations(co.neighbours_of_any_overlap(edges, ["model_id"], k), F.col("model_id"))


def load_recommendations(spark: SparkSession, path: str, stored: DataFrame, *models: int) -> DataFrame:
    """Stored recommendations with the rows of ``models`` replaced by headerless output files.

    Rows of other models in the files are ignored; a pair listed twice keeps
    its best score.
    """
    loaded = (scan_recommendations_csv(spark, path)
              .filter(F.col("model_id").isin(*models))
              .groupBy("model_id", "repo_id", "recommended_repo_id")
              .agg(F.max("score").alias("score")))
    return replace_models(stored, loaded, models)


def replace_models(stored: DataFrame, fresh: DataFrame, models=COHORT_MODELS) -> DataFrame:
    """Stored recommendations with all rows of ``models`` replaced by fresh ones.

    A model without fresh rows has none afterwards.
    """
    fresh = fresh.withColumn("model_id", F.col("model_id").cast(stored.schema["model_id"].dataType))
    return replace_slice(stored, fresh, F.col("model_id").isin(list(models)))


def export_model(df: DataFrame, path: str) -> str:
    """Write recommendation rows as headerless gzip CSV."""
    return export_csv(df.select("model_id", "repo_id", "recommended_repo_id", "score"), path,
                      header=False, compression="gzip")


def run_cohorts(spark: SparkSession, tables_dir: str, out_dir: str, as_of=DEFAULT_AS_OF) -> str:
    """Export each cohort as headerless CSV to ``cohort-MODEL.csv``."""
    ratings = read_table(spark, tables_dir, "ratings")
    for model in COHORT_MODELS:
        export_csv(cohorts.cohort(ratings, cohort_rule(model, as_of)), f"{out_dir}/cohort-{model}.csv")
    return out_dir


def run_models(spark: SparkSession, fresh: DataFrame, models, stored_dir: str, out_dir: str) -> str:
    """Store and export recommender models.

    Each of ``models`` goes to ``model-MODEL.csv``, and the recommendation
    table's new version, with their stored rows replaced, to ``out_dir``.
    """
    with temporary_tables(spark):
        fresh = materialize(fresh, "models")
        for model in models:
            export_model(fresh.filter(F.col("model_id") == F.lit(model)), f"{out_dir}/model-{model}.csv")
        stored = read_table(spark, stored_dir, "recommendations")
        write_neighbours(replace_models(stored, fresh, models), table_path(out_dir, "recommendations"))
    return out_dir


def refresh_recommendations(spark: SparkSession, tables_dir: str, as_of=REFRESH_AS_OF) -> DataFrame:
    """Stored recommendations with the cohort models rebuilt after ingesting the archive."""
    updated = materialize(ingest.ingest_archive_batch(spark, tables_dir), "updated-ratings")
    fresh = co.recommendations(cohort_edges(updated, as_of), None, co.llr_scorer,
                               group_cols=["model_id"])
    return replace_models(read_table(spark, tables_dir, "recommendations"), fresh)


def run_refresh_recommendations(spark: SparkSession, tables_dir: str, out_dir: str,
                                as_of=REFRESH_AS_OF) -> str:
    """Write the ingested tables, the cohorts, the new models and the recommendation table."""
    ingest.run_ingest(spark, ingest.archive_events(spark, tables_dir), tables_dir, out_dir)
    run_cohorts(spark, out_dir, out_dir, as_of)
    with temporary_tables(spark):
        return run_models(spark, recommend_cohort(spark, out_dir, as_of), COHORT_MODELS, tables_dir,
                          out_dir)


def evaluate_recommenders(spark: SparkSession, tables_dir: str, split=EVALUATION_SPLIT) -> DataFrame:
    """How many of the users' ratings since ``split`` each stored model foretells."""
    return recommendations.hit_rates(read_table(spark, tables_dir, "ratings"),
                                     read_table(spark, tables_dir, "recommendations"), split)


def recommend_to_users(spark: SparkSession, tables_dir: str, model_id: int = MODEL_120D,
                       limit: int = 20) -> DataFrame:
    """Projects for every user, from the stored neighbours of those the user has rated."""
    stored = read_table(spark, tables_dir, "recommendations")
    return recommendations.for_users(read_table(spark, tables_dir, "ratings"),
                                     stored.filter(F.col("model_id") == F.lit(model_id)), limit)


def project_neighbours(spark: SparkSession, tables_dir: str, model_id: int = MODEL_120D,
                       repo_id: int = 1, limit: int | None = 100,
                       stored: DataFrame | None = None) -> DataFrame:
    """One project's recommended projects with details, best first."""
    if stored is None:
        sampled = {MODEL_LLR: recommend_llr, MODEL_JACCARD: recommend_jaccard}
        stored = (sampled[model_id](spark, tables_dir) if model_id in sampled
                           else recommend_cohort(spark, tables_dir, models=(model_id,)))
    repos = read_table(spark, tables_dir, "repos")
    return find_recommendations(stored, repos, model_id, repo_id, limit)


def write_neighbours(recommendations: DataFrame, path: str) -> str:
    """Store recommendations so that a project's neighbours lie together and a lookup skips all other rows."""
    return write_sorted(recommendations, path, ["model_id", "repo_id"], [F.desc("score"), "recommended_repo_id"])


def stored_neighbours(spark: SparkSession, tables_dir: str, model_id: int = MODEL_120D, repo_id: int = 1,
                      limit: int | None = 100) -> DataFrame:
    """One project's recommended projects with details, best first, from the stored recommendations."""
    return find_recommendations(read_table(spark, tables_dir, "recommendations"),
                                read_table(spark, tables_dir, "repos"), model_id, repo_id, limit)


# ---------------------------------------------------------------- results stated in SQL

def _cohort_sql(since: str | None, min_project: int, min_user: int, max_user: int | None,
                ratings: str = "ratings") -> str:
    where = f"WHERE created_at >= TIMESTAMPTZ '{since}'" if since else ""
    hi = f" AND count(*) <= {max_user}" if max_user else ""
    return f"""
WITH w AS (SELECT * FROM {ratings} {where}),
p AS (SELECT repo_id FROM w GROUP BY repo_id HAVING count(*) >= {min_project}),
u AS (SELECT login_id FROM w GROUP BY login_id HAVING count(*) >= {min_user}{hi})
SELECT login_id, repo_id, rating, CAST(epoch(created_at) AS BIGINT) AS created_at
FROM w WHERE repo_id IN (SELECT repo_id FROM p) AND login_id IN (SELECT login_id FROM u)"""


COHORT_YEAR_SQL = _cohort_sql("2015-03-01 00:00:00+00", 50, 15, None)
COHORT_120D_SQL = _cohort_sql("2015-11-02 00:00:00+00", 25, 11, None)
COHORT_ALLTIME_SQL = _cohort_sql(None, 100, 50, 1000)

SAMPLE_USERS_SQL = """
WITH u AS (SELECT login_id, count(*) AS num_ratings FROM ratings GROUP BY login_id)
SELECT login_id, num_ratings FROM u
ORDER BY md5('0:' || CAST(login_id AS VARCHAR)), login_id LIMIT 100000"""

TOP_ITEMS_SAMPLED_SQL = f"""
WITH s AS ({SAMPLE_USERS_SQL}),
c AS (SELECT repo_id, count(*) AS num_users FROM ratings
      WHERE login_id IN (SELECT login_id FROM s) GROUP BY repo_id)
SELECT repo_id, num_users FROM c ORDER BY num_users DESC, repo_id LIMIT 10000"""


def _pairs_sql(edges_sql: str, min_count: int = 5, group: str = "") -> str:
    g = f"{group}, " if group else ""
    on_g = f"a.{group} = b.{group} AND " if group else ""
    using_g = f"p.{group}, " if group else ""
    n_join = f"JOIN n ON n.{group} = p.{group}" if group else "CROSS JOIN n"
    return f"""
WITH e AS ({edges_sql}),
t AS (SELECT {g}repo_id, count(*) AS n FROM e GROUP BY ALL),
n AS (SELECT {g}count(DISTINCT login_id) AS n_users FROM e GROUP BY ALL),
p AS (
  SELECT {"a." + group + ", " if group else ""}a.repo_id AS repo_a, b.repo_id AS repo_b, count(*) AS n_ab
  FROM e a JOIN e b ON {on_g}a.login_id = b.login_id AND a.repo_id <> b.repo_id
  GROUP BY ALL HAVING count(*) >= {min_count}
)
SELECT {using_g}p.repo_a, p.repo_b, p.n_ab, ta.n AS n_a, tb.n AS n_b, n.n_users
FROM p JOIN t ta ON {"ta." + group + " = p." + group + " AND " if group else ""}ta.repo_id = p.repo_a
       JOIN t tb ON {"tb." + group + " = p." + group + " AND " if group else ""}tb.repo_id = p.repo_b
       {n_join}"""


COOCCURRENCE_COUNTS_SQL = _pairs_sql("SELECT DISTINCT login_id, repo_id FROM ratings")

COOCCURRENCE_AFTER_INGEST_SQL = f"""
WITH {ingest.ingest_ctes(ingest.NESTED_EVENTS_SQL)}
SELECT * FROM ({_pairs_sql("SELECT DISTINCT login_id, repo_id FROM merged")})"""

_LLR_G = """greatest(0.0, 2.0 * (
  (xl(n_users) - xl(n_a) - xl(n_users - n_a))
+ (xl(n_users) - xl(n_b) - xl(n_users - n_b))
- (xl(n_users) - xl(n_ab) - xl(n_a - n_ab) - xl(n_b - n_ab) - xl(n_users - n_a - n_b + n_ab))))"""

SCORE_MACRO = "CREATE OR REPLACE MACRO xl(x) AS CASE WHEN x = 0 THEN 0.0 ELSE x * ln(x) END;"


def _recommend_sql(edges_sql: str, score: str, key: str, model: str, group: str = "", min_count: int = 5) -> str:
    part = f"{group}, " if group else ""
    return f"""
WITH pairs AS ({_pairs_sql(edges_sql, min_count, group)}),
scored AS (SELECT *, {score} AS score, round({key}, 6) AS okey FROM (SELECT *, {_LLR_G} AS g FROM pairs)),
ranked AS (SELECT *, row_number() OVER (PARTITION BY {part}repo_a ORDER BY okey DESC, repo_b) AS pos
           FROM scored)
SELECT CAST({model} AS INTEGER) AS model_id, repo_a AS repo_id, repo_b AS recommended_repo_id,
       CAST(score AS DOUBLE) AS score
FROM ranked WHERE pos <= 100"""


SAMPLED_EDGES_SQL = f"""
SELECT DISTINCT login_id, repo_id FROM ratings
WHERE login_id IN (SELECT login_id FROM ({SAMPLE_USERS_SQL}))
  AND repo_id IN (SELECT repo_id FROM ({TOP_ITEMS_SAMPLED_SQL}))"""

RECOMMEND_LLR_SQL = SCORE_MACRO + _recommend_sql(
    SAMPLED_EDGES_SQL, "1.0 - 1.0 / (1.0 + g)", "g", "4")
RECOMMEND_JACCARD_SQL = SCORE_MACRO + _recommend_sql(
    SAMPLED_EDGES_SQL, "n_ab / (n_a + n_b - n_ab)", "n_ab / (n_a + n_b - n_ab)", "6")

def _cohort_edges_sql(alltime: str, year: str, recent: str) -> str:
    return f"""
SELECT DISTINCT model_id, login_id, repo_id FROM (
  SELECT 1 AS model_id, * FROM ({alltime})
  UNION ALL SELECT 2, * FROM ({year})
  UNION ALL SELECT 3, * FROM ({recent}))"""


COHORT_EDGES_SQL = _cohort_edges_sql(COHORT_ALLTIME_SQL, COHORT_YEAR_SQL, COHORT_120D_SQL)

RECOMMEND_COHORT_SQL = SCORE_MACRO + _recommend_sql(
    COHORT_EDGES_SQL, "1.0 - 1.0 / (1.0 + g)", "g", "model_id", "model_id")

PROJECT_NEIGHBOURS_SQL = SCORE_MACRO + f"""
WITH recs AS ({_recommend_sql(COHORT_EDGES_SQL, "1.0 - 1.0 / (1.0 + g)", "g", "model_id", "model_id")}),
mine AS (SELECT * FROM recs WHERE model_id = 3 AND repo_id = 1)
SELECT CAST(row_number() OVER (ORDER BY m.score DESC, m.recommended_repo_id) AS INTEGER) AS position,
       m.recommended_repo_id, m.score, p.name, p.language, p.description
FROM mine m LEFT JOIN repos p ON p.repo_id = m.recommended_repo_id
ORDER BY m.score DESC, m.recommended_repo_id LIMIT 100"""

STORED_NEIGHBOURS_SQL = """
SELECT CAST(row_number() OVER (ORDER BY score DESC, recommended_repo_id) AS INTEGER) AS position,
       recommended_repo_id, score, p.name, p.language, p.description
FROM recommendations m LEFT JOIN repos p ON p.repo_id = m.recommended_repo_id
WHERE m.model_id = 3 AND m.repo_id = 1"""

_REFRESHED_EDGES_SQL = _cohort_edges_sql(
    _cohort_sql(None, 100, 50, 1000, "merged"),
    _cohort_sql("2015-03-31 00:00:00+00", 50, 15, None, "merged"),
    _cohort_sql("2015-12-02 00:00:00+00", 25, 11, None, "merged"))

REFRESH_RECOMMENDATIONS_SQL = SCORE_MACRO + f"""
WITH {ingest.ingest_ctes(ingest.NESTED_EVENTS_SQL)},
fresh AS ({_recommend_sql(_REFRESHED_EDGES_SQL, "1.0 - 1.0 / (1.0 + g)", "g", "model_id", "model_id")})
SELECT model_id, repo_id, recommended_repo_id, score FROM recommendations WHERE model_id NOT IN (1, 2, 3)
UNION ALL SELECT * FROM fresh"""

EVALUATE_RECOMMENDERS_SQL = """
WITH known AS (SELECT * FROM ratings WHERE created_at < TIMESTAMPTZ '2016-02-01 00:00:00+00'),
later AS (SELECT * FROM ratings WHERE created_at >= TIMESTAMPTZ '2016-02-01 00:00:00+00'
            AND login_id IN (SELECT login_id FROM known)),
led AS (SELECT DISTINCT s.model_id, k.login_id, s.recommended_repo_id AS repo_id
        FROM known k JOIN recommendations s USING (repo_id)),
hits AS (SELECT model_id, count(*) AS n FROM later JOIN led USING (login_id, repo_id) GROUP BY model_id)
SELECT m.model_id, t.n AS num_ratings, coalesce(h.n, 0) AS num_hits,
       CASE WHEN t.n > 0 THEN coalesce(h.n, 0) / t.n END AS hit_rate
FROM (SELECT DISTINCT model_id FROM recommendations) m LEFT JOIN hits h USING (model_id),
     (SELECT count(*) AS n FROM later) t"""

RECOMMEND_TO_USERS_SQL = """
WITH scored AS (
  SELECT r.login_id, s.recommended_repo_id AS repo_id, sum(s.score) AS score
  FROM (SELECT DISTINCT login_id, repo_id FROM ratings) r JOIN recommendations s USING (repo_id)
  WHERE s.model_id = 3 GROUP BY ALL),
unrated AS (SELECT * FROM scored c WHERE NOT EXISTS (
  SELECT 1 FROM ratings r WHERE r.login_id = c.login_id AND r.repo_id = c.repo_id)),
placed AS (SELECT *, row_number() OVER (PARTITION BY login_id
                       ORDER BY round(score, 6) DESC, repo_id) AS position FROM unrated)
SELECT login_id, repo_id, CAST(position AS INTEGER) AS position, score FROM placed
WHERE position <= 20"""


EXTERNAL_ITEM_RECOMMENDER_SQL = SCORE_MACRO + _recommend_sql(
    COHORT_EDGES_SQL, "1.0 - 1.0 / (1.0 + g)", "g", "model_id", "model_id", 1)


def recent_neighbours_sql(ratings: str, since: str) -> str:
    """The 100 best neighbours (repo_a, repo_b, okey) in the 120-day cohort, one shared user being enough."""
    return f"""
SELECT repo_a, repo_b, okey FROM (
  SELECT *, row_number() OVER (PARTITION BY repo_a ORDER BY okey DESC, repo_b) AS pos FROM (
    SELECT repo_a, repo_b, round({_LLR_G}, 6) AS okey FROM ({_pairs_sql(
      f"SELECT DISTINCT login_id, repo_id FROM ({_cohort_sql(since, 25, 11, None, ratings)})", 1)})))
WHERE pos <= 100"""
