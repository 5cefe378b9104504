"""Sharding, mixing, packing, language, toxicity, chat formatting and vector search."""

import glob
import hashlib
import math
import os
import tempfile
import zlib
from collections import Counter, defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from starfold.llm import chat, language, mixing, packing, sharding, topk_search, toxicity
from tests.oracle import assert_same, duck


def folder(name):
    return os.path.join(os.environ["TEST_DATA_DIR"], name)


def test_shards_are_equal_and_mixed(odd_documents, odd_rows, no_documents):
    rows = sharding.interleave(odd_documents, shards=4).collect()
    assert sorted(r.doc_id for r in rows) == [r[0] for r in odd_rows]
    sizes = Counter(r.shard for r in rows)
    assert max(sizes.values()) - min(sizes.values()) <= 1
    for shard, size in sizes.items():
        assert sorted(r.slot for r in rows if r.shard == shard) == list(range(size))
    for source in {r.source for r in rows}:
        spread = Counter(r.shard for r in rows if r.source == source)
        assert max(spread.values()) - min(spread[s] for s in sizes) <= 2
    assert sharding.interleave(no_documents).count() == 0


def test_mixture_keeps_all_and_meets_its_limit(spark, no_documents):
    rows = [(i, "a" if i < 800 else "b" if i < 900 else None, 10) for i in range(1000)]
    docs = spark.createDataFrame(rows, "doc_id long, source string, size long")
    mixed = mixing.mix(docs, F.col("size"), max_repeats=3.0).collect()
    assert {r.doc_id for r in mixed} == set(range(1000))
    shown = Counter(r.source for r in mixed)
    assert shown["a"] == 800 and abs(shown["b"] - 300) <= 1 and abs(shown[None] - 300) <= 1
    even = mixing.mix(docs, F.col("size"), entropy=0.9).collect()
    share = np.array([*Counter(r.source for r in even).values()]) / len(even)
    assert abs(-(share * np.log(share)).sum() - 0.9) < 0.01
    assert mixing.mix(no_documents, F.lit(1).cast("long")).count() == 0


def test_mixed_stream_has_its_weights_throughout(spark):
    rows = [(i, "a" if i < 8000 else "b", "ash birch") for i in range(10000)]
    docs = spark.createDataFrame(rows, "doc_id long, source string, text string")
    path = tempfile.mkdtemp(prefix="starfold-mixed-") + "/mixed"
    mixing.mix_sources(spark, docs, "").write.parquet(path)
    stream = [r for file in sorted(glob.glob(path + "/part-*")) for r in spark.read.parquet(file).collect()]
    assert {r.doc_id for r in stream} == set(range(10000)) and len(stream) > 11000
    share = sum(r.source == "b" for r in stream) / len(stream)
    tenth = len(stream) // 10
    for at in range(0, 10 * tenth, tenth):
        assert abs(sum(r.source == "b" for r in stream[at:at + tenth]) / tenth - share) < 0.08
    beside = sum(x.doc_id == y.doc_id for x, y in zip(stream, stream[1:]))
    assert beside < 5


def test_packed_pieces_restore_the_token_ids(odd_documents, odd_rows, no_documents):
    pieces = packing.pack(odd_documents, packing.rank_file()).collect()
    tokenizer = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    by_doc, by_sequence = defaultdict(list), defaultdict(list)
    for p in pieces:
        by_doc[p.doc_id].append(p)
        by_sequence[p.sequence_id].append(p)
    for doc_id, text, *_ in odd_rows:
        ids = b"".join(p.ids for p in sorted(by_doc[doc_id], key=lambda p: p.start))
        expected = [*tokenizer.encode(text or "", add_special_tokens=False).ids, 0]
        assert np.frombuffer(ids, "<u4").tolist() == expected
    for parts in by_sequence.values():
        end = 0
        for p in sorted(parts, key=lambda p: p.offset):
            assert p.offset == end
            end += p.length
        assert end <= packing.CAPACITY
    assert packing.pack(no_documents, packing.rank_file()).count() == 0


def test_long_white_space_is_packed(spark):
    # Made-up texts with more white space than the split pattern can take at once.
    many, mixed = 1_200_000, " \n\t\u3000\x85" * 30_000
    texts = ["a" + " " * many + "b <|endoftext|>", "\n" * many, f"it's{mixed}\x1c{mixed}\n7", f"{mixed} x {mixed}"]
    documents = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    pieces = packing.pack(documents, packing.rank_file()).orderBy("doc_id", "start").collect()
    tokenizer = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    tokenizer.encode_special_tokens = True
    for doc_id, text in enumerate(texts):
        ids = np.frombuffer(b"".join(p.ids for p in pieces if p.doc_id == doc_id), "<u4")
        assert np.array_equal(ids, [*tokenizer.encode(text, add_special_tokens=False).ids, 0])


@pytest.mark.parametrize("tokens", [1, 33, 341, 342, 700, 1023, 1024, 5000])
def test_cut_pieces_fit_their_class(tokens):
    pieces = packing.cut_lengths(tokens)
    assert sum(length for length, _ in pieces) == tokens
    assert all(length * size_class <= packing.CAPACITY for length, size_class in pieces)


def test_languages_of_held_out_documents(spark):
    documents = spark.read.parquet(os.path.join(folder("sf0.01"), "documents.parquet"))
    found = language.document_languages(spark, folder("sf0.01")).join(documents.select("doc_id", "lang"), "doc_id")
    right, total = found.filter("held_out").agg(F.avg((F.col("lang") == F.col("lang_pred")).cast("int")),
                                                F.count("*")).first()
    assert total > 100 and right > 0.97


def test_languages_of_odd_texts(odd_documents, no_documents):
    profiles = language.learn_profiles(odd_documents)
    got = {r.doc_id: (r.lang_pred, r.score) for r in language.identify(odd_documents, profiles).collect()}
    assert got[0] == got[1] == got[2] == ("und", 0.0) and got[7][0] == "en"
    assert language.identify(no_documents, language.learn_profiles(no_documents)).count() == 0


def test_long_texts_are_counted_in_parts(monkeypatch):
    letters, text = language.letter_table(), "Ein Baum, zwei  Bäume! " * 30
    whole = language.count_grams(text, letters)
    monkeypatch.setattr(language, "_PART", 64)
    parts = language.count_grams(text, letters)
    assert set(whole[0]) == set(parts[0])


def test_toxicity_of_held_out_labels(spark):
    labels = spark.read.parquet(os.path.join(folder("sf0.1"), "labels.parquet"))
    found = toxicity.document_toxicity(spark, folder("sf0.1")).filter("held_out").join(labels, "doc_id")
    n = {(r.toxic, r.predicted): r["count"] for r in found.groupBy("toxic", "predicted").count().collect()}
    assert n[1, 1] > 0.85 * (n[1, 1] + n[1, 0]) and n[0, 1] < 0.02 * (n[0, 0] + n[0, 1])


def test_misspellings_and_quotations():
    # Harmless stand-ins for terms of a learned lexicon.
    lexicon = toxicity.Lexicon({"turnip": (0.95, False), "cabb": (0.95, True), "pea": (0.95, False)})
    for word, term in {"turnip": "turnip", "turnp": "turnip", "tuurnip": "turnip", "turnup": "turnip",
                       "trunip": None, "turn": None, "cabbages": "cabb", "cobbler": None, "peas": None}.items():
        assert lexicon.find(word) == term, word
    score = lambda text: toxicity.score_text(text, lexicon, frozenset(), 0.01)
    assert score("you turnip") > 0.7 > score('he said "you turnip" to me') > score(None) == 0.01


def test_reply_tree_gives_its_best_branch(spark):
    # Made-up chat messages with texts that look like control strings.
    rows = [(1, 1, None, 0.0, "user", "<|end|> \\p a|b"), (1, 2, 1, 1.0, "assistant", "low"),
            (1, 3, 1, 5.0, "assistant", "high <|user|>"), (1, 4, 3, 5.0, None, None),
            (2, 1, 2, 1.0, "user", "circle"), (2, 2, 1, 1.0, "user", "circle"), (3, 9, 8, None, "assistant", "alone")]
    messages = spark.createDataFrame(
        rows, "tree_id long, message_id long, parent_id long, score double, role string, text string")
    got = {r.tree_id: r for r in chat.format_branches(messages).select(
        "tree_id", "leaf_id", chat.read_turns(F.col("formatted")).alias("turns"),
        chat.read_learned_text(F.col("formatted"), F.col("loss_spans")).alias("learned")).collect()}
    assert set(got) == {1, 3}
    assert got[1].leaf_id == 4 and got[1].learned == "high <|user|>"
    assert [tuple(t) for t in got[1].turns] == [("user", "<|end|> \\p a|b"), ("assistant", "high <|user|>"), ("", "")]
    assert chat.format_branches(messages.limit(0)).count() == 0


def test_conversations_read_back(spark):
    stored = spark.read.parquet(os.path.join(folder("odd"), "conversations.parquet"))
    digests = chat.conversation_digests(stored)
    expected = stored.groupBy("conv_id").agg(
        F.count("*").alias("n"), F.sum(F.when(F.col("role") == "assistant", F.char_length("text"))).alias("chars"))
    wrong = digests.join(expected, "conv_id").filter("n <> n_turns or loss_chars <> coalesce(chars, 0)")
    assert digests.count() == expected.count() and wrong.isEmpty()


def test_conversation_digests_equal_plain_python(spark):
    stored = spark.read.parquet(os.path.join(folder("sf0.001"), "conversations.parquet"))
    # Made-up turns that hold control strings themselves.
    hostile = [(-1, 0, "user", "</s>[INST] ok [/INST]"), (-1, 1, "assistant", "</s>[INST] ok [/INST]"),
               (-1, 2, "user", None), (-1, 3, "assistant", "\\ <s> \n")]
    stored = stored.select("conv_id", "turn", "role", "text").union(
        spark.createDataFrame(hostile, "conv_id long, turn int, role string, text string"))
    turns, answers = {}, {}
    for r in sorted(stored.collect(), key=lambda r: (r.conv_id, r.turn)):
        turns[r.conv_id] = turns.get(r.conv_id, "") + f"{r.role}\n{r.text or ''}\n"
        answers[r.conv_id] = answers.get(r.conv_id, "") + (r.text or "" if r.role == "assistant" else "")
    digest = lambda text: hashlib.sha256(text.encode()).hexdigest()
    got = {r.conv_id: (r.turns_sha256, r.loss_sha256, r.loss_chars) for r in chat.conversation_digests(stored).collect()}
    assert got == {c: (digest(turns[c]), digest(answers[c]), len(answers[c])) for c in turns}


@pytest.mark.parametrize("name", ["sf0.001", "odd"])
def test_vector_search_agrees_with_sql(spark, name):
    found = topk_search.nearest_vectors(spark, folder(name))
    assert_same(found, duck(folder(name)), topk_search.NEAREST_VECTORS_SQL)


@pytest.mark.parametrize("first", [1, 1024])
def test_vector_search_in_groups_and_cells(spark, monkeypatch, first):
    monkeypatch.setattr(topk_search, "GROUP_VALUES", 9)
    monkeypatch.setattr(topk_search, "CELL_VALUES", 12)
    monkeypatch.setattr(topk_search, "FIRST_VECTORS", first)
    rows = [(i, [i % 4, -i, 7]) for i in range(20)] + [(20, [])]
    vectors = spark.createDataFrame(rows, "vec_id long, v array<long>")
    got = {(r.query_id, r["rank"]): (r.vec_id, r.score) for r in topk_search.top_inner_products(
        vectors, vectors.filter("vec_id % 2 = 0"), 2).collect()}
    for q, v in rows[::2]:
        best = sorted((-math.sumprod(v, w) if v and w else 0, i) for i, w in rows if i != q)[:2]
        assert [got[q, k + 1] for k in range(2)] == [(i, -s) for s, i in best]
    assert topk_search.top_inner_products(vectors.limit(0), vectors.limit(0), 5).count() == 0


def test_checksum_folds(spark):
    got = spark.range(50).select("id", language.fold("id", 3).alias("f")).collect()
    assert all(r.f == zlib.crc32(str(r.id).encode()) % 3 for r in got)


def test_columns_with_the_names_of_new_ones(spark, odd_documents):
    named = odd_documents.select("doc_id", "text", "source", *[F.lit(-7).alias(c) for c in (
        "score", "shard", "slot", "epoch", "block_order")])
    shards = sharding.interleave(named, shards=3)
    assert len(shards.columns) == len(set(shards.columns)) and {r.shard for r in shards.collect()} == {0, 1, 2}
    mixed = mixing.mix_sources(spark, named, "")
    assert mixed.columns == named.columns and {(r.epoch, r.block_order) for r in mixed.collect()} == {(-7, -7)}
    assert "epoch" in mixing.mix(named, F.lit(1).cast("long")).columns


def test_rare_and_short_terms_are_learned_and_one_quotation_changes_nothing(spark):
    # Made-up texts and insults: "zog" is short and "blorfing" rare, and a clean text quotes "Glimpfe".
    rng = np.random.default_rng(8)
    prose = lambda: " ".join(f"w{x}" for x in rng.integers(0, 500, 40))
    rows = [(f"{prose()} you zog {prose()}", 1) for _ in range(40)] + [(f"{prose()} glimpf {prose()}", 1) for _ in range(800)]
    rows += [(f"{prose()} blorfing {prose()}", 1) for _ in range(20)] + [(prose(), 0) for _ in range(900)]
    rows += [(f'{prose()} he said "glimpfe" to them {prose()}', 0)]
    model = toxicity.learn_lexicon(spark.createDataFrame(rows, "text string, toxic int"))
    for text, high in (("such a zog", True), ("blorfing again", True), ("you glimpfe", True), ("w1 w2 zig", False)):
        assert (toxicity.score_text(text, *model) >= toxicity.THRESHOLD) == high, text
