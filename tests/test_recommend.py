"""Co-occurrence against brute force, including the chunked path for heavy users."""

import hashlib
import itertools
import math
import random
from collections import Counter

import pytest
from starfold.operators import sampling
from starfold.plans import recommend
from starfold.sources.tables import read_table


def edge_rows(seed=7, users=40, items=30, heavy=25):
    rng = random.Random(seed)
    rows = set()
    for u in range(users):
        for i in rng.sample(range(items), rng.randint(1, 8)):
            rows.add((u, i))
    # one heavy user rating most items, to force several chunks per user
    for i in range(heavy):
        rows.add((999, i))
    return sorted(rows)


def brute_pairs(rows, min_count):
    by_user = {}
    for u, i in rows:
        by_user.setdefault(u, set()).add(i)
    shared = Counter()
    for items in by_user.values():
        for a, b in itertools.permutations(sorted(items), 2):
            shared[(a, b)] += 1
    return {k: v for k, v in shared.items() if v >= min_count}


def test_smallest_digest_sample_matches_sorting(spark):
    users = spark.createDataFrame([(i, 1) for i in range(500)], "login_id long, num_ratings long")
    got = sampling.smallest_by_digest(users, "login_id", 37, seed=4).collect()
    want = sorted(range(500), key=lambda i: (hashlib.md5(f"4:{i}".encode()).hexdigest(), i))[:37]
    assert sorted(r.login_id for r in got) == sorted(want)
    everyone = sampling.smallest_by_digest(users, "login_id", 900, seed=4).count()
    assert everyone == 500


def test_sample_smaller_than_the_users_of_the_ratings(spark, sf0001):
    ratings = read_table(spark, sf0001, "ratings")
    counts = Counter(r.login_id for r in ratings.select("login_id").collect())
    assert len(counts) > 50
    want = sorted(counts, key=lambda i: (hashlib.md5(f"0:{i}".encode()).hexdigest(), i))[:50]
    got = {r.login_id: r.num_ratings for r in sampling.sample_users(ratings, 50).collect()}
    assert got == {i: counts[i] for i in want}


def brute_llr(rows, k, min_count):
    by_user = {}
    for u, i in rows:
        by_user.setdefault(u, set()).add(i)
    n_users = len(by_user)
    totals = Counter(i for _, i in rows)
    shared = Counter()
    for items in by_user.values():
        for a, b in itertools.permutations(sorted(items), 2):
            shared[(a, b)] += 1

    def xlogx(x):
        return 0.0 if x == 0 else x * math.log(x)

    def ent(*xs):
        return xlogx(sum(xs)) - sum(xlogx(x) for x in xs)

    best = {}
    for (a, b), n_ab in shared.items():
        if n_ab < min_count:
            continue
        k11, k12, k21 = n_ab, totals[a] - n_ab, totals[b] - n_ab
        k22 = n_users - totals[a] - totals[b] + n_ab
        g = max(0.0, 2 * (ent(k11 + k12, k21 + k22) + ent(k11 + k21, k12 + k22)
                          - ent(k11, k12, k21, k22)))
        best.setdefault(a, []).append((-round(g, 6), b, 1 - 1 / (1 + g)))
    return {(a, b): s for a, lst in best.items() for _, b, s in sorted(lst)[:k]}


def test_stored_counts_list_both_orders_of_a_pair(spark, scratch):
    rows = edge_rows(seed=13)
    stored, fresh = (spark.createDataFrame(r, "login_id long, repo_id long") for r in (rows[::2], rows[1::2]))
    recommend.run_add_pair_counts(spark, None, stored, f"{scratch}/pairs", "first")
    recommend.run_add_pair_counts(spark, stored, fresh, f"{scratch}/pairs", "second")
    got = recommend.stored_cooccurrence(spark, f"{scratch}/pairs", stored.unionByName(fresh), 2).collect()
    assert {(r.repo_a, r.repo_b): r.n_ab for r in got} == brute_pairs(rows, 2)


def llr(n_ab, n_a, n_b, n):
    cells = (n_ab, n_a - n_ab, n_b - n_ab, n - n_a - n_b + n_ab)
    xlogx = lambda x: x * math.log(x) if x else 0.0
    return 2 * (sum(map(xlogx, cells)) + xlogx(n) - sum(map(xlogx, (n_a, n - n_a, n_b, n - n_b))))
