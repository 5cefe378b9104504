import random
from itertools import permutations

import numpy as np

from starfold.llm.filter_audit import (
    DOCUMENT_FILTER_AUDIT_SQL, _without, audit_document_filters, document_filter_audit, filter_interactions)
from tests.oracle import assert_same, duck


def test_audit_agrees_with_sql(spark, sf0001, odd_dir):
    for tables in (sf0001, odd_dir):
        assert assert_same(document_filter_audit(spark, tables), duck(tables), DOCUMENT_FILTER_AUDIT_SQL)


def test_interactions_equal_filtering_in_every_order(spark):
    rng = random.Random(3)
    rows = [(i * 30000, "ab"[i % 5 == 0], *(rng.random() < p for p in (0.5, 0.3, 0.1)), rng.random() < 0.2)
            for i in range(60)]  # row numbers in many ranges
    failures = spark.createDataFrame(rows, "row long, part string, X boolean, Y boolean, Z boolean, seen boolean")
    got = {(r.part, r.filter_order, r.step): r for r in filter_interactions(failures, "XYZ", ["seen"]).collect()}
    orders = ["".join(p) for p in permutations("XYZ")]
    assert set(got) == {(p, o, s) for p in "ab" for o in orders for s in (1, 2, 3)}
    removed = {}
    for (part, order, step), r in got.items():
        mine = [dict(zip(("X", "Y", "Z", "seen"), row[2:])) for row in rows if row[1] == part]
        left = [m for m in mine if not any(m[f] for f in order[:step - 1])]
        name = order[step - 1]
        gone = [m for m in left if m[name]]
        assert (r.kept, r.removed, r.seen) == (len(left) - len(gone), len(gone), sum(m["seen"] for m in gone))
        assert r.redundant == sum(m[name] for m in mine) - len(gone)
        assert r.unique_fails == sum(m[name] and m["X"] + m["Y"] + m["Z"] == 1 for m in mine)
        removed[part, name] = removed.get((part, name), 0) + len(gone)
    assert all(r.shapley == removed[part, order[step - 1]] for (part, order, step), r in got.items())


def test_lists_are_subtracted():
    rng = np.random.default_rng(1)
    for n, m in ((0, 3), (3, 0), (5, 50), (50, 5), (40, 40)):
        a, b = (np.sort(rng.choice(60, k, replace=False)) for k in (n, m))
        assert _without(a, b).tolist() == sorted(set(a.tolist()) - set(b.tolist()))


def test_rows_with_one_id_all_count(spark, no_documents):
    documents = spark.createDataFrame(
        [(1, "x", None, 5), (1, "x", None, 5), (2, "x", None, 5), (None, "x", None, 5), (3, None, "en", 5), (4, "", "en", 5)],
        "doc_id long, text string, lang string, A int")
    labels = spark.createDataFrame([(1, 1, None), (2, None, 1), (2, 0, 0), (9, 1, 1)], "doc_id long, quality int, toxic int")
    got = {(r.part, r.step): r for r in audit_document_filters(documents, labels).filter("filter_order = 'EABCD'").collect()}
    first = got["", 1]  # of four equal texts, only document 2 has a smaller id before it
    assert (first.kept, first.removed, first.good_lost, first.toxic_lost) == (3, 1, 0, 1)
    assert (got["", 2].removed, got["", 2].good_lost, got["en", 1].removed) == (3, 2, 1)
    assert audit_document_filters(no_documents, labels).count() == 0
