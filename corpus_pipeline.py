"""The corpus pipeline: from raw documents to packed training sequences.

Each stage is a function of (spark, docs, tables_dir) that returns a DataFrame.
A stage's result is written as Parquet and read again as the next one's docs.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from starfold.llm.exact_dedup import drop_exact_duplicates
from starfold.llm.jaccard_join import drop_near_duplicates
from starfold.llm.mixing import mix_sources
from starfold.llm.packing import pack_documents
from starfold.llm.toxicity import drop_toxic
from starfold.session import new_work_dir, temporary_tables
from starfold.sources.tables import read_table

STAGES = [
    ("toxicity", drop_toxic),
    ("exact_dedup", drop_exact_duplicates),
    ("near_dedup", drop_near_duplicates),
    ("mixing", mix_sources),
    ("packing", pack_documents),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Apply all stages to the documents of a folder and return the packed pieces."""
    docs = read_table(spark, tables_dir, "documents")
    for name, stage in STAGES:
        path = new_work_dir(spark, name)
        with temporary_tables(spark):
            stage(spark, docs, tables_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
