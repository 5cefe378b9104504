"""Mixing sources to target weights by temperature.

A source's share of all tokens, raised to an exponent between 0 (every source
alike) and 1 (as the corpus is) and normalised, is its weight. The exponent is
bisected until the weights meet a target entropy or a limit on repetition.

The largest source is shown once and sets the token budget, so no document
is lost; smaller sources are shown several times. Every time through a source
deals its blocks of documents in a new order, and the last time stops where
the source's budget is used up. All sources are spread evenly over the stream.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from starfold.session import materialize
from starfold.sources.tables import read_table

SEED = 23
BLOCKS = 4096  # blocks a source is dealt in
MAX_REPEATS = 2.0
_HALVINGS = 5  # bisection steps that one pass over the source table decides
_PASSES = 9


def token_count(text: Column) -> Column:
    """Words of a text, as a measure of its tokens that needs no tokenizer."""
    return F.coalesce(F.regexp_count(text, F.lit(r"\S+")), F.lit(0)).cast("long")


def _entropy(exponent: Column) -> Column:
    """Entropy in nats of the weights that ``exponent`` gives."""
    power = F.pow("share", exponent)
    return F.log(F.sum(power)) - exponent * F.sum(power * F.log("share")) / F.sum(power)


def _most_repeats(exponent: Column) -> Column:
    """How often the smallest source is shown while the largest is shown once."""
    return F.pow(F.max("share") / F.min("share"), F.lit(1.0) - exponent)


def bisect_exponent(sources: DataFrame, entropy: float | None = None,
                    max_repeats: float = MAX_REPEATS) -> float:
    """The least exponent in [0, 1] whose weights have at most the given entropy or repetition.

    ``sources`` has one row per source with its ``share`` of all tokens.
    Entropy and repetition both fall as the exponent rises. The source table
    stays in Spark: one aggregation measures all exponents that the next few
    halvings could ask for. If even 1 misses the target, 1 is returned.
    """
    measure, target = (_most_repeats, max_repeats) if entropy is None else (_entropy, entropy)
    positive = sources.filter("share > 0")
    low, high = 0.0, 1.0
    if (positive.agg(measure(F.lit(0.0))).first()[0] or 0.0) <= target:
        return low
    for _ in range(_PASSES):
        steps = 2 ** _HALVINGS
        points = [low + (high - low) * i / steps for i in range(1, steps)]
        found = positive.agg(*[measure(F.lit(p)).alias(f"m{i}") for i, p in enumerate(points)]).first()
        below = [p for p, value in zip(points, found) if value > target]
        above = [p for p, value in zip(points, found) if value <= target]
        low, high = max(below, default=low), min(above, default=high)
    return high


def mix(documents: DataFrame, tokens: Column, entropy: float | None = None,
        max_repeats: float = MAX_REPEATS, seed: int = SEED) -> DataFrame:
    """Repeat documents so that the sources reach their temperature weights.

    Returns the rows of ``documents``, each at least once, with ``epoch`` (0
    for a row's first showing), ``block_order``, by which an epoch deals its
    blocks, and ``_position``, from 0 to about 1 within all showings of the
    source. Sorted by position, every stretch of the stream has the target
    weights. ``documents`` has doc_id and source.

    Rows without a source form a source of their own; a source without tokens
    is shown once. Rows equal in source and doc_id are repeated alike. Columns of ``documents`` that
    have one of the new names are replaced.
    """
    spark = documents.sparkSession
    source = F.coalesce(F.concat(F.lit("="), F.col("source")), F.lit("none"))
    key = F.xxhash64(F.lit(seed), "doc_id")
    block = F.pmod(key, F.lit(BLOCKS)).cast("int")

    def order(epoch: Column | str) -> Column:
        """Where an epoch puts a block: a new permutation for every source and epoch."""
        return F.xxhash64(F.lit(seed), "_source", epoch, "_block")

    keyed = documents.withColumns({"_source": source, "_key": key, "_block": block})
    rows = materialize(keyed.select("_source", "_key", "_block", tokens.alias("_tokens")), "mixing")
    totals = materialize(rows.groupBy("_source").agg(F.sum("_tokens").alias("total")), "sources")
    sums = totals.agg(F.sum("total"), F.max("total")).first()
    corpus, largest = sums[0] or 1, sums[1] or 1
    exponent = bisect_exponent(totals.select((F.col("total") / corpus).alias("share")),
                               entropy, max_repeats)
    repeats = F.when(F.col("total") > 0,
                     F.pow(F.lit(float(largest)) / F.col("total"), F.lit(1.0 - exponent))).otherwise(1.0)
    budgets = totals.withColumn("_repeats", repeats).select(
        "_source", "_repeats", F.floor("_repeats").cast("int").alias("_full"),
        ((F.col("_repeats") - F.floor("_repeats")) * F.col("total")).alias("_rest"))

    # Where the last, partial epoch of each source ends: first the block, then the row in it.
    blocks = (rows.groupBy("_source", "_block").agg(F.sum("_tokens").alias("_sum"))
              .join(budgets, "_source").withColumn("_order", order("_full")))
    by_block = Window.partitionBy("_source").orderBy("_order", "_block")
    last = (blocks.withColumn("_before", F.sum("_sum").over(by_block) - F.col("_sum"))
            .withColumn("_after", F.col("_before") + F.col("_sum"))
            .filter("_before <= _rest and _after > _rest")
            .select("_source", "_block", "_order", (F.col("_rest") - F.col("_before")).alias("_left")))
    by_row = Window.partitionBy("_source", "_block").orderBy("_key").rangeBetween(
        Window.unboundedPreceding, Window.currentRow)
    cuts = (rows.join(last, ["_source", "_block"])
            .withColumn("_used", F.sum("_tokens").over(by_row))
            .groupBy("_source").agg(F.first("_order").alias("_cut"),
                                    F.max(F.when(F.col("_used") <= F.col("_left"), F.col("_key")))
                                    .alias("_cut_key")))
    plan = materialize(budgets.join(cuts, "_source", "left").select(
        F.col("_source"), "_repeats", "_full", "_cut", "_cut_key"), "mixing-plan")

    again = (order("_full") < F.col("_cut")) | (
        (order("_full") == F.col("_cut")) & (F.col("_key") <= F.col("_cut_key")))
    shown = F.col("_full") + F.when(again, 1).otherwise(0)
    # A block's rows spread over a block's width, so that blocks of all sources interleave.
    within = F.pmod(F.xxhash64(F.lit(seed), "_key"), F.lit(2 ** 20)) / 2 ** 20
    place = F.col("block_order") / 2.0 ** 64 + 0.5 + within / BLOCKS
    return (keyed.join(plan, "_source")
            .withColumn("epoch", F.explode(F.sequence(F.lit(0), shown - 1)))
            .withColumn("block_order", order("epoch"))
            .withColumn("_position", (F.col("epoch") + place) / F.col("_repeats"))
            .select(*[c for c in documents.columns if c not in ("epoch", "block_order", "_position")],
                    "epoch", "block_order", "_position"))


def mix_sources(spark: SparkSession, documents: DataFrame, tables_dir: str) -> DataFrame:
    """The mixed stream in its order: small sources weigh more, each shown at most about twice."""
    given = documents.select("doc_id", "source", F.struct("*").alias("_given"))
    return mix(given, token_count(F.col("_given.text"))).orderBy("_position").select("_given.*")


def document_mixture(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The mixed stream of all documents: which document is shown when, and how many tokens it has."""
    documents = read_table(spark, tables_dir, "documents").select(
        "doc_id", "source", token_count(F.col("text")).alias("n_tokens"))
    return mix(documents, F.col("n_tokens")).drop("_position")
