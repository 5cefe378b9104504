"""Suggestions to users and hit rates on small hand-built tables."""

import datetime as dt
import re
from collections import defaultdict

import pytest

from starfold.operators import recommendations

SPLIT = dt.datetime(2016, 2, 1, tzinfo=dt.timezone.utc)
BEFORE, AFTER = SPLIT - dt.timedelta(days=9), SPLIT + dt.timedelta(days=9)


def tables(spark, ratings, lists):
    return (spark.createDataFrame(ratings, "login_id long, repo_id long, created_at timestamp"),
            spark.createDataFrame(lists, "model_id int, repo_id long, recommended_repo_id long, score double"))


def test_tasks_follow_the_number_of_listed_neighbours(spark, monkeypatch):
    monkeypatch.setattr(recommendations, "ROWS_PER_TASK", 20, raising=False)
    ratings, lists = tables(spark, [(u, i, BEFORE) for u in range(20) for i in range(3)],
                            [(3, i, j, 1.0 / (i + j)) for i in range(3) for j in range(1, 11) if i != j])
    got = recommendations.for_users(ratings, lists, limit=4)
    # 20 users have the lists of three projects, 28 rows in all.
    assert re.search(r"hashpartitioning\(login_id#\d+L, repo_id#\d+L, 29\), REPARTITION_BY_NUM",
                     got._jdf.queryExecution().executedPlan().toString())
    score = defaultdict(float)
    for i in range(3):
        for j in range(3, 11):
            score[j] += 1.0 / (i + j)
    want = sorted(score, key=lambda j: (-round(score[j], 6), j))[:4]
    assert sorted((r.login_id, r.position, r.repo_id) for r in got.collect()) == [
        (u, k, j) for u in range(20) for k, j in enumerate(want, 1)]


@pytest.mark.parametrize("known,later", [(range(6), range(6, 8)), (range(2), range(2, 9))])
def test_hits_are_the_same_from_either_side(spark, known, later):
    ratings, lists = tables(spark, [(u, i, BEFORE) for u in range(5) for i in known]
                            + [(u, i, AFTER) for u in range(7) for i in later],
                            [(m, i, (i + k) % 9, 0.5) for m in (1, 2) for i in range(9) for k in range(1, 2 + m)])
    rows = recommendations.joined_rows(ratings, lists, "repo_id")
    assert rows == ratings.join(lists, "repo_id").count()
    got = {r.model_id: (r.num_ratings, r.num_hits) for r in recommendations.hit_rates(ratings, lists, SPLIT).collect()}
    hits = {m: 5 * len({(i + k) % 9 for i in known for k in range(1, 2 + m)} & set(later)) for m in (1, 2)}
    assert got == {m: (5 * len(later), hits[m]) for m in (1, 2)}
