"""Results under the plans that Spark makes for tables too large to broadcast."""

import pytest

from starfold.plans import  streams
from tests.oracle import  rows_of_spark


@pytest.fixture()
def no_broadcasts(spark):
    key = "spark.sql.autoBroadcastJoinThreshold"
    before = spark.conf.get(key)
    spark.conf.set(key, "-1")
    yield
    spark.conf.set(key, before)


def test_stream_ingestion_is_the_same_under_sorted_joins(spark, sf0001, no_broadcasts):
    got = sorted(rows_of_spark(streams.stream_ingest_archive(spark, sf0001)))
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "10m")
    assert got == sorted(rows_of_spark(streams.stream_ingest_archive(spark, sf0001)))
