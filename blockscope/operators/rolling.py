"""Distinct active addresses over any range of days, from one small stored summary per day.

A summary is a HyperLogLog sketch of the day's addresses. Sketches of several days combine into the sketch of
their union, so a 90-day figure reads 90 summaries instead of 90 days of transactions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from blockscope.operators.cleaning import with_header_day
from blockscope.plans.tables import TableSpec, Warehouse

#: Sketches have 2 ** PRECISION registers: at most 16 kB a day, with a standard error below 1%.
PRECISION = 14

#: Lengths of the reported windows in days.
WINDOWS = (7, 30, 90)

SUMMARY_TABLE = TableSpec("ethereum.daily_address_summaries", T.StructType([
    T.StructField("day", T.TimestampNTZType()), T.StructField("addresses", T.BinaryType())]), ("day",),
    "day_year", lambda wh: F.trunc(F.col("day").cast("date"), "year"), ("day",), key_fixes_partition=True)


def summarise_addresses(transactions: DataFrame, blocks: DataFrame) -> DataFrame:
    """``day, addresses``: a sketch of each header day's distinct senders and receivers."""
    tx = with_header_day(transactions.select("block_number", "from_address", "to_address"), blocks)
    return (tx.select("day", F.explode(F.array("from_address", "to_address")).alias("address"))
            .where(F.col("address").isNotNull())
            .groupBy("day").agg(F.hll_sketch_agg("address", PRECISION).alias("addresses")))


def store_summaries(wh: Warehouse, transactions: DataFrame, blocks: DataFrame) -> DataFrame:
    """Add the summaries of the days in ``transactions``, or replace them; returns the stored table.

    ``transactions`` must hold all rows of these days. Other days keep their summaries.
    """
    wh.ensure(SUMMARY_TABLE)
    wh.upsert(SUMMARY_TABLE, summarise_addresses(transactions, blocks))
    return wh.snapshot(SUMMARY_TABLE)


def _estimate(sketch: Column) -> Column:
    # A sketch that was merged is estimated from its registers alone, so the order of its rows doesn't matter.
    return F.hll_sketch_estimate(F.hll_union(sketch, sketch)).cast("double")


def rolling_active_addresses(summaries: DataFrame, windows: tuple[int, ...] = WINDOWS) -> DataFrame:
    """``day, window_days, active_estimate``: distinct addresses active in the days up to and including ``day``.

    The window runs over one small row per calendar day, not over transactions.
    """
    number = F.datediff(F.col("day").cast("date"), F.lit("1970-01-01"))
    days = summaries.where(F.col("addresses").isNotNull()).withColumn("number", number)
    unions = [F.struct(F.lit(length).alias("window_days"), _estimate(F.hll_union_agg("addresses").over(
        Window.orderBy("number").rangeBetween(1 - length, 0))).alias("active_estimate")) for length in windows]
    return days.select("day", F.array(*unions).alias("w")).select("day", F.inline("w"))
