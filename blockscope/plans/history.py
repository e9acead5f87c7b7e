"""What was known when: every state of the day metrics, with the nights on which it was current.

The daily job runs at 02:00 UTC and sees the rows that arrived before. Back-tests that read the metrics as of a
night don't profit from rows that came later.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from blockscope.functions.time import utc_day
from blockscope.operators.metrics import block_metrics, roll_up_days
from blockscope.plans.maintenance import in_number_runs
from blockscope.plans.sql import table_function
from blockscope.plans.tables import TableSpec, Warehouse
from blockscope.schemas import DAILY_METRICS

HISTORY_TABLE = TableSpec("ethereum.day_metrics_history", T.StructType([
    DAILY_METRICS["day"], T.StructField("known_from", T.TimestampNTZType()),
    T.StructField("known_until", T.TimestampNTZType()), *DAILY_METRICS.fields[1:]]), ("day", "known_from"),
    "day_month", lambda wh: F.trunc(F.col("day").cast("date"), "month"), ("day", "known_from"), key_fixes_partition=True)

#: Table function over the stored history, for plain SQL.
AS_OF_FUNCTION = "day_metrics_as_of"


def first_night(arrival: str) -> Column:
    """The first run, at 02:00 UTC, after a row's arrival."""
    two_hours, a_day = F.expr("INTERVAL '2' HOUR"), F.expr("INTERVAL '1' DAY")
    return (F.date_trunc("day", F.col(arrival) - two_hours).cast("timestamp_ntz") + a_day + two_hours)


def day_states(transactions: DataFrame, blocks: DataFrame, after: Column | None = None) -> DataFrame:
    """``night`` and the day metrics for each day and night on which something new about the day was known.

    A block's metrics are computed once per night that brought transactions for it, not for every night; the
    day's headers then take each block's latest state. Rows without an arrival time are never known. With
    ``after``, only later nights are reported.
    """
    tx = transactions.withColumn("arrived", first_night("ingested_at")).where(F.col("arrived").isNotNull())
    headers = (blocks.withColumn("arrived", first_night("ingested_at")).where(F.col("arrived").isNotNull())
               .withColumn("_day", utc_day("timestamp")))
    block_nights = tx.select("block_number", F.col("arrived").alias("since")).distinct()
    known = block_metrics(tx.join(block_nights, "block_number").where(F.col("arrived") <= F.col("since")), ("since",))
    by_block = Window.partitionBy("block_number").orderBy("since")
    known = known.withColumn("until", F.lead("since").over(by_block))

    of_blocks = (headers.select("_day", F.col("number").alias("block_number")).distinct()
                 .join(block_nights, "block_number").select("_day", F.col("since").alias("night")))
    nights = headers.select("_day", F.col("arrived").alias("night")).unionByName(of_blocks).distinct()
    if after is not None:
        nights = nights.where(F.col("night") > after)
    seen = headers.join(nights, "_day").where(F.col("arrived") <= F.col("night"))
    current = (F.col("since") <= F.col("night")) & (F.col("until").isNull() | (F.col("night") < F.col("until")))
    return roll_up_days(seen.join(known, F.col("number") == F.col("block_number")).where(current), ("night",))


def merge_states(states: DataFrame) -> DataFrame:
    """States of each day with the nights on which they were current; equal neighbours become one."""
    values = F.struct(*DAILY_METRICS.names[1:])
    by_night = Window.partitionBy("day").orderBy("night")
    changed = (states.withColumn("_before", F.lag(values).over(by_night))
               .where(F.col("_before").isNull() | ~values.eqNullSafe(F.col("_before"))))
    return (changed.withColumn("known_until", F.lead("night").over(by_night))
            .select("day", F.col("night").alias("known_from"), "known_until", *DAILY_METRICS.names[1:]))


def extend_history(wh: Warehouse, transactions: DataFrame, blocks: DataFrame) -> DataFrame:
    """Add what the given rows tell about the nights after those in the stored history; returns the history.

    Only days about which something arrived since are computed, from all their rows; earlier states stay as
    they are, but for the end of the last one. ``transactions`` and ``blocks`` hold earlier rows too.
    """
    wh.ensure(HISTORY_TABLE)
    last = wh.read(HISTORY_TABLE).agg(F.max("known_from").cast("string")).first()[0]
    if last is None:
        wh.replace(HISTORY_TABLE, merge_states(day_states(transactions, blocks)))
    else:
        after = F.lit(last).cast("timestamp_ntz")
        new_numbers = (transactions.where(first_night("ingested_at") > after)
                       .select(F.col("block_number").alias("number")).distinct())
        late = blocks.where(in_number_runs("number", new_numbers)).join(new_numbers, "number", "left_semi")
        new = blocks.where(first_night("ingested_at") > after)
        days = [r[0] for r in late.unionByName(new).select(utc_day("timestamp")).distinct().collect()]
        touched = blocks.where(utc_day("timestamp").isin(days))
        numbers = touched.select("number").distinct()
        rows = transactions.where(in_number_runs("block_number", numbers)).join(
            numbers.withColumnRenamed("number", "block_number"), "block_number", "left_semi")
        open_states = wh.read(HISTORY_TABLE).where(F.col("known_until").isNull() & F.col("day").isin(days))
        wh.upsert(HISTORY_TABLE, merge_states(day_states(rows, touched, after).unionByName(
            open_states.withColumnRenamed("known_from", "night").drop("known_until"))))
    publish_function(wh)
    return wh.snapshot(HISTORY_TABLE)


def publish_function(wh: Warehouse) -> None:
    """Let the session's SQL read the day table of any night: ``SELECT * FROM day_metrics_as_of(night)``."""
    table_function(wh.spark, AS_OF_FUNCTION, "night TIMESTAMP_NTZ", DAILY_METRICS, f"""
        SELECT {", ".join(DAILY_METRICS.names)} FROM {HISTORY_TABLE.name}
        WHERE known_from <= night AND (known_until IS NULL OR known_until > night)""")
