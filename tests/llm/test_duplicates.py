"""Exact copies, near copies and repeated text against brute force."""

import hashlib
import itertools
import os
import re
import tracemalloc
from collections import Counter

import numpy as np
import pytest

from starfold.llm import exact_dedup, jaccard_join, repeated_text
from starfold.operators.components import connected_components
from tests.oracle import assert_same, duck


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_copies_agree_with_sql(spark, folder):
    tables = os.path.join(os.environ["TEST_DATA_DIR"], folder)
    assert_same(exact_dedup.document_copies(spark, tables), duck(tables), exact_dedup.DOCUMENT_COPIES_SQL)


def test_copies_over_many_blocks(odd_documents, odd_rows):
    got = {r.doc_id: r for r in exact_dedup.exact_duplicates(odd_documents, block_chars=7).collect()}
    norm = {i: re.sub(r"[\x20\x09-\x0D]", "", t or "") for i, t, *_ in odd_rows}
    texts = {i: t or "" for i, t, *_ in odd_rows}
    for i, text in norm.items():
        group = [j for j in norm if norm[j] == text]
        assert got[i].keep_id == min(group, key=lambda j: (-len(texts[j]), j))
        assert (got[i].group_size, got[i].kept) == (len(group), got[i].keep_id == i)
        assert got[i].text_sha256 == hashlib.sha256(text.encode()).hexdigest()


def shingles(text, size):
    words = re.sub("[A-Z]", lambda m: m[0].lower(), text or "").split()
    return {tuple(words[i:i + size]) for i in range(max(1, len(words) - size + 1))} if words else set()


@pytest.mark.parametrize("size, threshold", [(3, 90), (5, 80), (2, 50)])
def test_near_duplicates_lose_no_link(odd_documents, odd_rows, size, threshold):
    sets = {i: shingles(t, size) for i, t, *_ in odd_rows}
    group = {i: i for i in sets}
    for _ in sets:
        for a, b in itertools.combinations(sets, 2):
            if sets[a] and 100 * len(sets[a] & sets[b]) >= threshold * len(sets[a] | sets[b]):
                group[a] = group[b] = min(group[a], group[b])
    got = jaccard_join.near_duplicates(odd_documents, size, threshold).collect()
    assert {r.doc_id: (r.n_shingles, r.component_id) for r in got} == {
        i: (len(sets[i]), group[i]) for i in sets}


def test_components_of_chains_and_rings(spark):
    links = [(i, i + 1) for i in range(40)] + [(100, 101), (101, 102), (102, 100), (7, 7)]
    got = {r.node: r.component for r in connected_components(spark.createDataFrame(links, "a long, b long")).collect()}
    assert got == {**dict.fromkeys(range(41), 0), **dict.fromkeys((100, 101, 102), 100)}


def without_repeats(texts, length):
    """(text, bytes removed, runs, what is left) for each text, by counting every string."""
    seen = Counter(t[i:i + length] for t in texts for i in range(len(t) - length + 1))
    for text in texts:
        covered = np.zeros(len(text) + 1, bool)
        for i in range(len(text) - length + 1):
            if seen[text[i:i + length]] > 1:
                covered[i:i + length] = True
        kept = bytes(b for b, c in zip(text, covered) if not c)
        yield len(text), len(text) - len(kept), int((covered[1:] < covered[:-1]).sum()), kept


@pytest.mark.parametrize("group_bytes", [repeated_text.GROUP_BYTES, 50])
def test_repeats_are_removed_byte_by_byte(spark, odd_documents, odd_rows, group_bytes):
    # Made-up texts that share a doc_id, or have none.
    shared = "".join(f"{i}," for i in range(40))
    more = [(None, "a" + shared), (None, shared + "b"), (3, "c" + shared), (3, "ash" * 20), (3, "ash" * 20)]
    documents = odd_documents.select("doc_id", "text").unionByName(
        spark.createDataFrame(more, "doc_id long, text string"))
    rows = [(r[0], r[1]) for r in odd_rows] + more
    want = without_repeats([(t or "").encode() for _, t in rows], 30)
    got = repeated_text.remove_repeats(documents, 30, group_bytes).collect()
    assert sorted(map(repr, map(tuple, got))) == sorted(repr((i, *w)) for (i, _), w in zip(rows, want))


def test_planted_passages_of_400_bytes_go_and_shorter_ones_stay(spark, scratch):
    rng = np.random.default_rng(4)
    letters = lambda n: "".join(chr(97 + c) for c in rng.integers(0, 26, n))
    passage, shorter, long = letters(400), letters(399), letters(1500)  # made up, as are the texts around them
    texts = [letters(700) + "0" + passage + "1" + letters(300), passage, "2" + shorter + "3", letters(50) + "4" + shorter,
             "5" + long + letters(90), "6" + long + "7" + passage, letters(2000)]
    spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").write.parquet(scratch + "/documents.parquet")
    got = {r.doc_id: r for r in repeated_text.documents_without_repeats(spark, scratch).collect()}
    assert [got[i].n_removed for i in range(7)] == [400, 400, 0, 0, 1500, 1900, 0]
    assert [got[i].n_spans for i in range(7)] == [1, 1, 0, 0, 1, 2, 0]
    assert got[5].kept_sha256 == hashlib.sha256(b"67").hexdigest()


def test_sorting_takes_little_memory_for_each_byte():
    rng = np.random.default_rng(5)
    passages = [rng.integers(97, 123, 700).astype(np.uint8) for _ in range(60)]  # made up
    texts = [passages[i % 60][i % 7:].tobytes() for i in range(840)]
    tracemalloc.start()
    try:
        starts = repeated_text.repeated_starts(texts, [1] * len(texts), 400)
        peak = tracemalloc.get_traced_memory()[1]
    finally:
        tracemalloc.stop()
    assert [len(s) for s in starts] == [len(t) - 399 for t in texts]
    assert peak < 64 * sum(map(len, texts))


def test_empty_tables(no_documents):
    assert exact_dedup.exact_duplicates(no_documents).count() == 0
    assert jaccard_join.near_duplicates(no_documents).count() == 0
    assert repeated_text.remove_repeats(no_documents).count() == 0


def test_stages_lose_no_text_where_rows_share_an_id(spark, odd_documents):
    rows = [(1, "aaa", 7), (2, "aaa", 7), (2, "unique", 7), (None, "a text", 7), (None, "another text", 7), (5, "a  text", 7)]
    documents = spark.createDataFrame(rows, "doc_id long, text string, _x int")
    kept = exact_dedup.drop_exact_duplicates(spark, documents, "").collect()
    assert sorted(r.text for r in kept) == ["a  text", "aaa", "another text", "unique"]
    long = "ash birch cedar elm fir hazel larch maple oak pine rowan willow yew " * 3
    near = spark.createDataFrame([(1, long), (1, long + "end"), (2, long), (None, "one two three four five six")],
                                 "doc_id long, text string")
    assert sorted(r.text[:9] for r in jaccard_join.drop_near_duplicates(spark, near, "").collect()) == ["ash birch", "one two t"]
    worded = odd_documents.filter(r"text rlike '\\S'")  # texts without words are near to none
    for stage in (exact_dedup.drop_exact_duplicates, jaccard_join.drop_near_duplicates):
        once, twice = (stage(spark, d, "") for d in (worded, worded.unionByName(worded)))
        assert twice.count() == once.count() and set(twice.collect()) == set(once.collect())
