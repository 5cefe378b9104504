"""Sharding by proportional stratified interleaving.

The rows of each source are shuffled with a seed and ranked; a row's rank
over its source's size says how far into the source it lies. Sorting all rows
by that fraction interleaves the sources in proportion, so any cut of the
order has the mixture of the whole.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from starfold.llm.ranks import rank_in_group, shuffle_key
from starfold.sources.tables import read_table

SHARDS = 40
SEED = 17
ROW_OVERHEAD = 16  # bytes a row takes in a shard besides its text


def text_bytes(text: Column) -> Column:
    return F.coalesce(F.octet_length(text), F.lit(0)).cast("long")


def interleave(rows: DataFrame, source: str = "source", row_id: str = "doc_id",
               shards: int = SHARDS, seed: int = SEED) -> DataFrame:
    """Add ``shard`` (0 to shards - 1) and ``slot`` (0, 1, ... within the shard) to every row.

    Shards hold equally many rows, at most one apart, and each source's rows
    are spread evenly over them. Rows without a source form a source of their
    own. Rows that agree in ``row_id`` are told apart by their other columns;
    full copies are interchangeable. Columns that are named shard or slot already are replaced. An empty
    table stays empty.
    """
    rows = rows.drop("shard", "slot")
    columns = rows.columns
    ties = [F.col(row_id), F.xxhash64(*columns)]
    named = rows.select("*", F.struct(F.col(source).isNull().alias("none"),
                                      F.coalesce(F.col(source), F.lit("")).alias("name"))
                        .alias("_source"), F.lit(0).alias("_all"),
                        shuffle_key(seed, *columns).alias("_key"))
    ranked = rank_in_group(named, ["_source"], "_key", ties, "_rank", "_size")
    ranked = ranked.withColumn("_part", (F.col("_rank") + F.lit(0.5)) / F.col("_size"))
    placed = rank_in_group(ranked, ["_all"], "_part", [F.col("_source"), *ties], "_at", "_total")
    # Shard s holds the places from ceil(s * total / shards) on.
    shard = F.expr(f"_at * {shards} div _total")
    first = F.expr(f"(shard * _total + {shards - 1}) div {shards}")
    return (placed.withColumn("shard", shard.cast("int"))
            .withColumn("slot", (F.col("_at") - first).cast("long"))
            .select(*columns, "shard", "slot"))


def document_shards(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Put all documents into 40 shards of equally many rows and the same mixture of sources."""
    documents = read_table(spark, tables_dir, "documents").select(
        "doc_id", "source", (text_bytes(F.col("text")) + ROW_OVERHEAD).alias("size"),
        F.crc32(F.coalesce("text", F.lit("")).cast("binary")).alias("text_crc32"))
    return interleave(documents).select(
        "doc_id", "size", "text_crc32", F.lit("rows").alias("law"), "shard", "slot",
        F.lit(None).cast("int").alias("grown_shard"))
