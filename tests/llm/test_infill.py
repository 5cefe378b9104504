import hashlib
import re

from starfold.llm.infill import (
    DOCUMENTS_FOR_INFILLING_SQL, documents_for_infilling, fill_in_middle, rearrange, restore, with_restored)
from tests.oracle import assert_same, duck


def expected(doc_id, text, seed):
    """The same rule over lists of units."""
    units = re.findall("[A-Za-z]+|[^A-Za-z]", text)
    digest = hashlib.sha256(f"{seed}:{'' if doc_id is None else doc_id}".encode()).hexdigest()
    one, two, chosen, order = (int(digest[i:i + 8], 16) for i in (0, 8, 16, 24))
    if not text or re.search("<[PSM]>", text) or chosen % 100 >= 90:
        return len(units), "plain", None, None, text
    a, b = sorted((one % (len(units) + 1), two % (len(units) + 1)))
    prefix, middle, suffix = ("".join(u) for u in (units[:a], units[a:b], units[b:]))
    if order % 100 < 20:
        return len(units), "spm", len(prefix), len(middle), f"<S>{suffix}<P>{prefix}<M>{middle}"
    return len(units), "psm", len(prefix), len(middle), f"<P>{prefix}<S>{suffix}<M>{middle}"


def test_texts_are_rearranged_and_come_back(spark, odd_documents, odd_rows):
    # Made-up texts that hold sentinels or their beginnings.
    more = spark.createDataFrame([(1000 + i, t) for i, t in enumerate(
        ["a <P> b", "<S>", "x <M", "<", "P>", "<P", "é<S é", "\x00\x01", "a"] * 20)], "doc_id long, text string")
    documents = odd_documents.select("doc_id", "text").unionByName(more).unionByName(
        spark.createDataFrame([(None, "a text without an id"), (3, "Ash")], "doc_id long, text string"))
    texts = sorted((r.doc_id or -1, r.text or "") for r in documents.collect())
    for seed in (1, 2):
        got = with_restored(fill_in_middle(documents, seed)).collect()
        assert sorted((r.doc_id or -1, r.restored) for r in got) == texts
        for r in got:
            assert (r.n, r.form, r.prefix_chars, r.middle_chars, r.output) == expected(r.doc_id, r.restored, seed)
        assert {r.form for r in got} == {"plain", "psm", "spm"}


def test_every_pair_of_cuts_is_undone():
    text = "aé b<S".encode()
    for first in range(len(text) + 1):
        for second in range(first, len(text) + 1):
            for form in ("psm", "spm"):
                assert restore(rearrange(text, first, second, form == "spm"), form) == text


def test_documents_agree_with_sql(spark, sf0001, odd_dir):
    for tables in (sf0001, odd_dir):
        assert assert_same(documents_for_infilling(spark, tables), duck(tables), DOCUMENTS_FOR_INFILLING_SQL)


def test_no_documents(spark, no_documents):
    assert with_restored(fill_in_middle(no_documents)).count() == 0
