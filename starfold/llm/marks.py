"""Finding the rows of few ids in a large table without moving the rest."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

MARKS = 1 << 24  # bits of the table that is sent to every task, 4 MB as rows


def _mark(row_id: str) -> Column:
    return F.pmod(F.xxhash64(F.col(row_id)), F.lit(MARKS))


def with_marks(rows: DataFrame, row_id: str, wanted: DataFrame) -> DataFrame:
    """Add ``marked``, which is true for every id in ``wanted`` and for few others.

    Both id columns have the same name and type. A bit table of fixed size is
    broadcast; a bit may stand for several ids, so exact users join again, but
    only the marked rows have to travel for that.
    """
    table = wanted.select(_mark(row_id).alias("_m")).groupBy(F.shiftright("_m", 6).alias("_at")).agg(
        F.bit_or(F.expr("shiftleft(1L, cast(_m & 63 as int))")).alias("_bits"))
    bit = F.expr("shiftright(_bits, cast(_m & 63 as int)) & 1 = 1")
    return (rows.withColumn("_m", _mark(row_id)).withColumn("_at", F.shiftright("_m", 6))
            .join(F.broadcast(table), "_at", "left")
            .withColumn("marked", F.coalesce(bit, F.lit(False))).drop("_m", "_at", "_bits"))
