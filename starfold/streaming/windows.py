"""Per-project star and fork counts over sliding day windows, from the event stream.

The stream keeps exact daily counts per project (after dropping repeated
event ids), written as an append-only log of updates. Windows of any length
are summed from the daily counts when read, so a 90-day window does not
copy every event 90 times, and a late event simply updates its day.
"""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from starfold import schemas
from starfold.functions.time import utc_day
from starfold.sources.files import micro_batches, stream_location
from starfold.streaming.pairs import state_on_disk
from starfold.operators import events as ev

DAILY_SCHEMA = T.StructType([
    T.StructField("batch_id", T.LongType()), T.StructField("day", T.DateType()),
    T.StructField("repo", T.StringType()), T.StructField("num_events", T.LongType()),
    T.StructField("stars", T.LongType()), T.StructField("forks", T.LongType())])


def daily_counts(stream: DataFrame) -> DataFrame:
    """Distinct events per (UTC day, project name), split into stars and forks."""
    rows = (stream.filter(ev.is_star_or_fork() & F.col("repo.name").isNotNull())
            .dropDuplicates(["id"])
            .select(utc_day("created_at").alias("day"), F.col("repo.name").alias("repo"),
                    ev.event_code("type").alias("code")))
    return rows.groupBy("day", "repo").agg(
        F.count(F.lit(1)).alias("num_events"),
        F.count(F.when(F.col("code") == ev.STAR, 1)).alias("stars"),
        F.count(F.when(F.col("code") == ev.FORK, 1)).alias("forks"))


def stream_daily_counts(spark: SparkSession, source: str, sink: str, checkpoint: str,
                        max_files_per_trigger: int | None = None, available_now: bool = True):
    """Start the stream; each micro-batch appends its updated daily counts with its id.

    Appends are idempotent per batch id: a replayed micro-batch writes rows
    the reader ignores, because only the newest batch's row per key counts
    and a replay carries the same values.
    """
    stream = (spark.readStream.schema(schemas.ARCHIVE_EVENTS)
              .options(**micro_batches(max_files_per_trigger))
              .options(**stream_location(source)[1]).parquet(stream_location(source)[0]))

    def write(df, batch_id):
        (df.select(F.lit(batch_id).cast("long").alias("batch_id"), "*")
         .write.mode("append").parquet(sink))

    writer = (daily_counts(stream).writeStream.outputMode("update").foreachBatch(write)
              .option("checkpointLocation", checkpoint))
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(
        processingTime="1 minute")
    with state_on_disk(spark):
        return writer.start()


def latest_daily(spark: SparkSession, sink: str) -> DataFrame:
    """The current count of every (day, project): its row from the newest batch."""
    try:
        log = spark.read.schema(DAILY_SCHEMA).parquet(sink)
    except AnalysisException:
        return spark.createDataFrame([], DAILY_SCHEMA).drop("batch_id")
    newest = log.groupBy("day", "repo").agg(
        F.max_by(F.struct("num_events", "stars", "forks"), "batch_id").alias("c"))
    return newest.select("day", "repo", "c.num_events", "c.stars", "c.forks")


def midnight_of(day) -> F.Column:
    """00:00 UTC of a date, whatever the session time zone."""
    day = F.col(day) if isinstance(day, str) else day
    return F.timestamp_seconds(F.unix_date(day).cast("long") * F.lit(86400))


def window_counts(daily: DataFrame, days: int = 7) -> DataFrame:
    """Sum daily counts into windows [start, start + days) starting at every UTC midnight."""
    starts = F.explode(F.sequence(F.date_sub("day", days - 1), F.col("day")))
    spread = daily.select(starts.alias("start"), "repo", "num_events", "stars", "forks")
    summed = spread.groupBy("start", "repo").agg(
        F.sum("num_events").alias("num_events"), F.sum("stars").alias("stars"),
        F.sum("forks").alias("forks"))
    return summed.select(
        midnight_of("start").alias("window_start"),
        midnight_of(F.date_add("start", days)).alias("window_end"),
        "repo", F.col("num_events").cast("long"), F.col("stars").cast("long"),
        F.col("forks").cast("long"))
