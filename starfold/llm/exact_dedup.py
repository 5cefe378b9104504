"""Exact duplicate removal by deterministic block naming.

A text is cut into blocks of fixed size. Equal blocks get the same integer
name and different blocks different ones; then adjacent names are paired and
the pairs named in the same way, until one name per document is left. Two
documents of equally many blocks share their last name exactly when their
texts are equal: names stand for contents, not for hashes of them.
"""

from __future__ import annotations

import itertools
import math

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from starfold.llm.row_ids import ROW_ID, with_row_ids
from starfold.session import materialize
from starfold.sources.tables import read_table

BLOCK_CHARS = 4096
WHITE_SPACE = r"[\x20\x09-\x0D]+"

_DOC = ["doc_id", "n_chars", "text_sha256", "n_blocks"]


def without_space(text: Column) -> Column:
    """The text that counts for equality: no ASCII white space, null as empty."""
    return F.regexp_replace(F.coalesce(text, F.lit("")), WHITE_SPACE, "")


def _blocks(documents: DataFrame, block_chars: int) -> DataFrame:
    """One row per block of each document; an empty text has one empty block."""
    texts = documents.select(
        "doc_id", F.char_length(F.coalesce("text", F.lit(""))).cast("long").alias("n_chars"),
        without_space(F.col("text")).alias("_norm"))
    cut = F.regexp_extract_all("_norm", F.lit(f"(?s).{{1,{block_chars}}}"), F.lit(0))
    texts = texts.select("doc_id", "n_chars", F.sha2("_norm", 256).alias("text_sha256"),
                         F.when(F.col("_norm") == "", F.array(F.lit(""))).otherwise(cut)
                         .alias("_blocks"))
    return texts.select("doc_id", "n_chars", "text_sha256",
                        F.size("_blocks").alias("n_blocks"),
                        F.posexplode("_blocks").alias("place", "block"))


def _name_blocks(blocks: DataFrame) -> DataFrame:
    """Replace each block's text by an integer name that only equal blocks share.

    Blocks are sorted together by a 64-bit digest, so texts travel once and
    copies are merged before they do. Every digest is checked to stand for a
    single text; should two texts ever meet under one, the naming is done
    again with another seed.
    """
    for seed in itertools.count():
        digest = F.xxhash64(F.lit(seed), "block")
        names = materialize(
            blocks.groupBy(digest.alias("digest")).agg(
                F.min("block").alias("_first"), F.max("block").alias("_last"))
            .select("digest", (F.col("_first") != F.col("_last")).alias("clash"))
            .sortWithinPartitions("digest")
            .withColumn("name", F.monotonically_increasing_id()), "block-names")
        if names.filter("clash").isEmpty():
            placed = materialize(blocks.select(*_DOC, "place", digest.alias("digest")), "blocks")
            return placed.join(names.select("digest", "name"), "digest").drop("digest")


def _name_pairs(named: DataFrame) -> DataFrame:
    """Pair adjacent names of each document and name the pairs; an odd last one pairs with -1."""
    even = F.col("place") % 2 == 0
    pairs = materialize(
        named.groupBy(*_DOC, F.shiftright("place", 1).alias("_place")).agg(
            F.max(F.when(even, F.col("name"))).alias("_left"),
            F.coalesce(F.max(F.when(~even, F.col("name"))), F.lit(-1)).alias("_right"))
        .withColumnRenamed("_place", "place"), "pairs")
    names = materialize(pairs.select("_left", "_right").distinct()
                        .sortWithinPartitions("_left", "_right")
                        .withColumn("name", F.monotonically_increasing_id()), "pair-names")
    return pairs.join(names, ["_left", "_right"]).select(*_DOC, "place", "name")


def exact_duplicates(documents: DataFrame, block_chars: int = BLOCK_CHARS) -> DataFrame:
    """Group documents whose texts are equal but for ASCII white space.

    Returns one row per document (doc_id, keep_id, group_size, kept,
    text_sha256): ``keep_id`` is the group's row with the most code points in
    the original text, then the smallest doc_id.

    Null texts count as empty, and all empty texts are equal. Rows repeated
    with the same doc_id and text count as one; a null doc_id is kept as an
    id of its own that sorts last. Other columns are ignored. An empty table
    gives an empty result.
    """
    named = _name_blocks(_blocks(documents, block_chars))
    longest = named.agg(F.max("n_blocks")).first()[0] or 1
    done = [named.filter("n_blocks = 1")]
    for level in range(1, math.ceil(math.log2(longest)) + 1):
        named = materialize(_name_pairs(named.filter(f"n_blocks > {2 ** (level - 1)}")), "names")
        done.append(named.filter(f"n_blocks <= {2 ** level}"))
    whole = done[0]
    for part in done[1:]:
        whole = whole.unionByName(part)
    whole = materialize(whole.select(*_DOC, "name").distinct(), "identities")
    groups = materialize(
        whole.groupBy("n_blocks", "name").agg(
            F.min(F.struct((-F.col("n_chars")).alias("chars"), F.col("doc_id").isNull().alias("last"),
                           "doc_id")).alias("best"),
            F.count(F.lit(1)).alias("group_size"))
        .select("n_blocks", "name", F.col("best.doc_id").alias("keep_id"), "group_size"), "groups")
    return whole.join(groups, ["n_blocks", "name"]).select(
        "doc_id", "keep_id", "group_size",
        F.col("doc_id").eqNullSafe(F.col("keep_id")).alias("kept"), "text_sha256")


def drop_exact_duplicates(spark: SparkSession, documents: DataFrame, tables_dir: str) -> DataFrame:
    """Documents without those whose text another kept document repeats; rows may share a doc_id."""
    rows = with_row_ids(documents)
    dropped = (exact_duplicates(rows.select(F.col(ROW_ID).alias("doc_id"), "text")).filter("not kept")
               .select(F.col("doc_id").alias(ROW_ID)))
    return rows.join(dropped, ROW_ID, "left_anti").select(documents.columns)


def document_copies(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Which documents are exact copies, and which one of each group stays."""
    return exact_duplicates(read_table(spark, tables_dir, "documents"))


DOCUMENT_COPIES_SQL = r"""
WITH normal AS (
    SELECT doc_id, length(coalesce(text, '')) AS n_chars,
           regexp_replace(coalesce(text, ''), '[\x20\x09-\x0D]', '', 'g') AS norm
    FROM documents)
SELECT doc_id,
       first_value(doc_id) OVER (PARTITION BY norm ORDER BY n_chars DESC, doc_id) AS keep_id,
       count(*) OVER (PARTITION BY norm) AS group_size,
       doc_id = first_value(doc_id) OVER (PARTITION BY norm ORDER BY n_chars DESC, doc_id) AS kept,
       sha256(norm) AS text_sha256
FROM normal"""
