"""Emit each user-project pair once, the first time it arrives on the stream."""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

from starfold import schemas
from starfold.sources.files import micro_batches, stream_location
from starfold.operators import events as ev

# Settings a stream reads when it starts: state lies on disk, and a micro-batch stores only its changes.
STATE_ON_DISK = {
    "spark.sql.streaming.stateStore.providerClass":
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}


@contextmanager
def state_on_disk(spark: SparkSession) -> Iterator[None]:
    """Streams started within the block keep their state on the executors' disks, not in memory."""
    before = {key: spark.conf.get(key, None) for key in STATE_ON_DISK}
    for key, value in STATE_ON_DISK.items():
        spark.conf.set(key, value)
    try:
        yield
    finally:
        for key, value in before.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)


def new_pairs(stream: DataFrame) -> DataFrame:
    """(login, repo, created_at) for pairs not seen before; state keeps every seen pair.

    "Seen before" has no time limit, so no watermark can bound the state;
    the state store holds one entry per pair (on disk, see :func:`state_on_disk`).
    """
    rows = ev.usable(ev.normalize_nested(stream))
    return rows.select("login", "repo", "created_at").dropDuplicates(["login", "repo"])


def stream_new_pairs(spark: SparkSession, source: str, sink: str, checkpoint: str,
                     max_files_per_trigger: int | None = None, available_now: bool = True):
    """Start the stream, appending each new pair to a Parquet sink once."""
    stream = (spark.readStream.schema(schemas.ARCHIVE_EVENTS)
              .options(**micro_batches(max_files_per_trigger))
              .options(**stream_location(source)[1]).parquet(stream_location(source)[0]))
    writer = (new_pairs(stream).writeStream.format("parquet").outputMode("append")
              .option("path", sink).option("checkpointLocation", checkpoint))
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(
        processingTime="1 minute")
    with state_on_disk(spark):
        return writer.start()
