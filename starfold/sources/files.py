"""File listings and file-source options."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def stream_location(source: str) -> tuple[str, dict[str, str]]:
    """Folder and reader options for streaming a folder of files or one file.

    The file stream source watches folders; a single table file is streamed
    as its folder filtered to that file name.
    """
    local = source[len("file:"):] if source.startswith("file:") else source
    if source.endswith((".parquet", ".json", ".csv", ".gz")) and not os.path.isdir(local):
        folder, name = os.path.split(source.rstrip("/"))
        return folder or ".", {"pathGlobFilter": name}
    return source, {}


# What a micro-batch reads at most, unless a single file is larger.
MICRO_BATCH_BYTES = 256 << 20


def micro_batches(max_files: int | None = None) -> dict[str, str]:
    """Reader options that cut a stream of files into micro-batches: by size, or else by number of files.

    A micro-batch has fixed costs, such as storing the state of every partition. By size, an input of many small files
    doesn't pay them for each file.
    """
    return {"maxBytesPerTrigger": str(MICRO_BATCH_BYTES)} if max_files is None else {"maxFilesPerTrigger": str(max_files)}


def list_files(spark: SparkSession, path: str, contains: str | None = None,
               glob: str | None = None) -> DataFrame:
    """Non-empty files under a folder with their sizes, optionally filtered by name.

    Uses the binary-file source for the listing but selects only path and
    length, so file contents are never read.
    """
    reader = spark.read.format("binaryFile").option("recursiveFileLookup", "true")
    if glob:
        reader = reader.option("pathGlobFilter", glob)
    files = reader.load(path).select("path", F.col("length").alias("num_bytes"))
    files = files.filter(F.col("num_bytes") > 0)
    if contains:
        files = files.filter(F.col("path").contains(contains))
    return files


def scan_images(spark: SparkSession, path: str, contains: str | None = None) -> DataFrame:
    """A folder of images as (path, image) rows; pixels arrive in B, G, R(, A) order."""
    images = spark.read.format("image").option("dropInvalid", "true").load(path)
    images = images.select(F.col("image.origin").alias("path"), "image")
    if contains:
        images = images.filter(F.col("path").contains(contains))
    return images
