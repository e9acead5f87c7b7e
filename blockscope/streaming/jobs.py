"""The streaming jobs."""

from __future__ import annotations

import uuid
from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from blockscope.functions.time import epoch_to_timestamp
from blockscope.operators.cleaning import pick_per_key
from blockscope.plans import maintenance
from blockscope.plans.tables import (BLOCKS_TABLE, DAY_TABLE, LOAD_ERRORS_TABLE, TRANSACTIONS_TABLE, TableSpec,
                                     Warehouse)
from blockscope.schemas import BLOCKS, EXPORT_LINES, TRANSACTIONS
from blockscope.sources import landing

HOUR_SECONDS = 3600

#: Keeps streaming state in RocksDB, on disk rather than on the heap, with its changes in the checkpoint.
STATE_STORE = ("spark.sql.streaming.stateStore.providerClass",
               "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider")

#: Blocks and header times that rows have left, until the tables are corrected there.
LEFT_PLACES_TABLE = TableSpec("ethereum.left_places", T.StructType([
    T.StructField("block_number", T.LongType()), T.StructField("timestamp", T.LongType())]), ())

HOURLY_TABLE = TableSpec("ethereum.hourly_block_stats", T.StructType([
    T.StructField("window_start", T.TimestampNTZType()), T.StructField("window_end", T.TimestampNTZType()),
    T.StructField("blocks", T.LongType()), T.StructField("header_transactions", T.LongType()),
    T.StructField("max_gas_used", T.LongType())]), ("window_start",), sort_by=("window_start",))


def _latest() -> Column:
    return F.coalesce(F.col("ingested_at"), F.lit("0001-01-01").cast("timestamp_ntz"))


def file_stream(spark: SparkSession, path: str, schema: T.StructType, files_per_batch: int | None = 1) -> DataFrame:
    """A stream over Parquet files landing in ``path``, oldest first.

    A micro-batch takes ``files_per_batch`` files, or with ``None`` all that have landed.
    """
    reader = spark.readStream.schema(schema).option("latestFirst", "false")
    if files_per_batch is not None:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    return reader.parquet(path)


def run_available(stream: DataFrame, batch_fn: Callable[[DataFrame, int], None], checkpoint: str) -> None:
    """Process everything available now, batch by batch, recording progress in ``checkpoint``."""
    query = (stream.writeStream.foreachBatch(batch_fn).option("checkpointLocation", checkpoint)
             .trigger(availableNow=True).start())
    query.awaitTermination()


# -- aggregate maintenance ----------------------------------------------------------------------
def absorb_batch(wh: Warehouse, new_transactions: DataFrame, new_blocks: DataFrame) -> list:
    """Upsert raw rows by hash (latest delivery wins), then recompute the days they touch.

    A row delivered again may have moved to another block or day, as after a chain reorganisation. The
    places it leaves are noted first and cleared last, so that they are corrected too, even if the job
    stops midway and takes in the batch again.
    """
    wh.create_tables(TRANSACTIONS_TABLE, BLOCKS_TABLE, LEFT_PLACES_TABLE)
    none = F.lit(None).cast("bigint")
    blocks_left = (wh.stored_rows(TRANSACTIONS_TABLE, new_transactions).select("block_number").distinct()
                   .join(new_transactions, "block_number", "left_anti").withColumn("timestamp", none))
    times_left = (wh.stored_rows(BLOCKS_TABLE, new_blocks).select("timestamp").distinct()
                  .join(new_blocks, "timestamp", "left_anti").select(none.alias("block_number"), "timestamp"))
    left = blocks_left.unionByName(times_left).checkpoint(eager=True)
    if not left.isEmpty():
        wh.append(LEFT_PLACES_TABLE, left)
    wh.upsert(TRANSACTIONS_TABLE, new_transactions, prefer=_latest())
    wh.upsert(BLOCKS_TABLE, new_blocks, prefer=_latest())
    left = wh.read(LEFT_PLACES_TABLE)
    days = maintenance.repair_rows(
        wh, wh.read(TRANSACTIONS_TABLE), wh.read(BLOCKS_TABLE),
        new_transactions.select("block_number").unionByName(left.select("block_number").where("block_number IS NOT NULL")),
        new_blocks.select("timestamp").unionByName(left.select("timestamp").where("timestamp IS NOT NULL")))
    if not left.isEmpty():
        wh.replace(LEFT_PLACES_TABLE, left.where(F.lit(False)))
    return days


def maintain_aggregates(spark: SparkSession, wh: Warehouse, landing_root: str, checkpoint: str,
                        files_per_batch: int | None = 1) -> DataFrame:
    """Keep both aggregate tables current as block and transaction files land.

    ``landing_root`` holds ``transactions/`` and ``blocks/`` folders of Parquet
    files. Both streams are read as one union, so a batch may carry either
    kind; a block and its transactions may arrive in either order, because
    every batch recomputes from the stored, de-duplicated raw rows. Returns
    the day table.
    """
    tx_fields = [f.name for f in TRANSACTIONS.fields]
    b_fields = [f.name for f in BLOCKS.fields]
    tx = file_stream(spark, f"{landing_root}/transactions", TRANSACTIONS, files_per_batch).select(
        F.struct(*tx_fields).alias("tx"), F.lit(None).cast(BLOCKS).alias("block"))
    bl = file_stream(spark, f"{landing_root}/blocks", BLOCKS, files_per_batch).select(
        F.lit(None).cast(TRANSACTIONS).alias("tx"), F.struct(*b_fields).alias("block"))

    def batch(df: DataFrame, batch_id: int) -> None:
        df = df.persist()
        absorb_batch(wh, df.where(F.col("tx").isNotNull()).select("tx.*"),
                     df.where(F.col("block").isNotNull()).select("block.*"))
        df.unpersist()

    wh.create_tables(TRANSACTIONS_TABLE, BLOCKS_TABLE)
    run_available(tx.unionByName(bl), batch, checkpoint)
    return wh.snapshot(DAY_TABLE)


# -- first-seen dedupe --------------------------------------------------------------------------
def dedupe_first_seen(spark: SparkSession, landing_path: str, checkpoint: str,
                      files_per_batch: int | None = 1) -> DataFrame:
    """Pass each transaction hash through once, as its earliest-ingested row, as files land.

    The hashes seen so far are the stream's keyed state, so no batch reads earlier output. A hash passes in the
    batch that brings it first. Each attempt at a batch writes a folder of its own below ``checkpoint`` and is
    listed once complete; of a batch that was run again after a stop, one listed attempt counts. No watermark is
    used: a hash delivered days late still passes if unseen.
    """
    output, log = f"{checkpoint}/first_seen", f"{checkpoint}/first_seen_log"
    listed = "batch long, folder string"
    order = F.struct(F.col("ingested_at").isNull(), "ingested_at")
    fresh = (file_stream(spark, landing_path, TRANSACTIONS, files_per_batch)
             .withColumn("batch_time", F.current_timestamp())  # one value throughout a batch
             .groupBy(F.col("hash").alias("key"))
             .agg(F.min_by(F.struct(*TRANSACTIONS.names), order).alias("row"), F.min("batch_time").alias("came_first"),
                  F.max("batch_time").alias("came_last")).where("came_first = came_last").select("row.*"))

    def batch(df: DataFrame, batch_id: int) -> None:
        folder = f"{output}/{uuid.uuid4().hex}"
        df.write.parquet(folder)
        spark.createDataFrame([(batch_id, folder)], listed).coalesce(1).write.mode("append").parquet(log)

    spark.createDataFrame([], listed).coalesce(1).write.mode("append").parquet(log)
    name, store = STATE_STORE
    before = spark.conf.get(name)
    spark.conf.set(name, store)
    try:
        query = (fresh.writeStream.outputMode("update").foreachBatch(batch).option("checkpointLocation", checkpoint)
                 .trigger(availableNow=True).start())
    finally:
        spark.conf.set(name, before)
    query.awaitTermination()
    folders = [r[0] for r in spark.read.schema(listed).parquet(log).groupBy("batch").agg(F.min("folder")).select(
        "min(folder)").collect()]
    return spark.read.schema(TRANSACTIONS).parquet(*folders) if folders else spark.createDataFrame([], TRANSACTIONS)


# -- landed CSV files ---------------------------------------------------------------------------
def load_landing_stream(spark: SparkSession, wh: Warehouse, landing_path: str, checkpoint: str,
                        files_per_batch: int | None = 1) -> DataFrame:
    """Load transaction CSV files as they land, each file once, upserting rows by hash.

    Files arrive as Parquet files of export lines (file name, line number,
    line, arrival time). Rejected lines go to the quarantine table, once also
    when a batch or file is processed again; accepted rows take their file's arrival time as ``ingested_at`` and replace a stored
    row of the same hash only when they arrived later.
    """
    wh.create_tables(TRANSACTIONS_TABLE, LOAD_ERRORS_TABLE)
    cols = [f.name for f in TRANSACTIONS.fields if f.name != "ingested_at"]

    def batch(df: DataFrame, batch_id: int) -> None:
        parsed = landing.parse_kind(df, "transactions").checkpoint(eager=True)
        known = wh.read(LOAD_ERRORS_TABLE).select("filename", "line_number")
        bad = landing.rejects(parsed).join(known, ["filename", "line_number"], "left_anti").checkpoint(eager=True)
        if not bad.isEmpty():
            wh.append(LOAD_ERRORS_TABLE, bad.withColumn("query", F.lit(batch_id).cast("bigint"))
                      .withColumnRenamed("pos", "position"))
        good = (parsed.where(~F.col("_skip") & ~F.col("_rejected"))
                .select(*cols, F.col("arrived_at").alias("ingested_at")))
        wh.upsert(TRANSACTIONS_TABLE, good, prefer=_latest())

    run_available(file_stream(spark, landing_path, EXPORT_LINES, files_per_batch), batch, checkpoint)
    return wh.snapshot(TRANSACTIONS_TABLE)


# -- hourly block stats -------------------------------------------------------------------------
def hourly_block_stats(blocks: DataFrame) -> DataFrame:
    """Per one-hour UTC window of block time: distinct headers, their transaction counts and max gas used."""
    latest = pick_per_key(blocks.select("hash", "timestamp", "transaction_count", "gas_used", "ingested_at"),
                          ["hash"], _latest(), latest=True)
    hour = F.col("timestamp") - F.pmod(F.col("timestamp"), F.lit(HOUR_SECONDS))
    agg = latest.groupBy(hour.alias("_h")).agg(
        F.count(F.lit(1)).cast("bigint").alias("blocks"),
        F.sum("transaction_count").cast("bigint").alias("header_transactions"),
        F.max("gas_used").cast("bigint").alias("max_gas_used"))
    return agg.select(epoch_to_timestamp(F.col("_h")).alias("window_start"),
                      epoch_to_timestamp(F.col("_h") + HOUR_SECONDS).alias("window_end"),
                      "blocks", "header_transactions", "max_gas_used")


def hourly_block_stats_stream(spark: SparkSession, wh: Warehouse, landing_path: str, checkpoint: str,
                              files_per_batch: int | None = 1) -> DataFrame:
    """Maintain hourly block stats from a stream of header files; late headers reopen their hour."""
    wh.create_tables(BLOCKS_TABLE, HOURLY_TABLE)

    def batch(df: DataFrame, batch_id: int) -> None:
        df = df.persist()
        wh.upsert(BLOCKS_TABLE, df, prefer=_latest())
        hours = [r[0] for r in df.select((F.col("timestamp") - F.pmod("timestamp", F.lit(HOUR_SECONDS))).alias("h"))
                 .distinct().collect()]
        if hours:
            lo, hi = min(hours), max(hours) + HOUR_SECONDS - 1
            stored = wh.read(BLOCKS_TABLE).where(F.col("timestamp").between(F.lit(lo), F.lit(hi)))
            touched = stored.where((F.col("timestamp") - F.pmod("timestamp", F.lit(HOUR_SECONDS))).isin(hours))
            wh.upsert(HOURLY_TABLE, hourly_block_stats(touched))
        df.unpersist()

    run_available(file_stream(spark, landing_path, BLOCKS, files_per_batch), batch, checkpoint)
    return wh.snapshot(HOURLY_TABLE)


# Reference SQL (DuckDB): the final state each stream must converge to over the whole input.
STREAM_DEDUPE_TRANSACTIONS_SQL = """
SELECT * EXCLUDE (rn) FROM (
    SELECT *, row_number() OVER (PARTITION BY hash ORDER BY ingested_at ASC NULLS LAST) AS rn FROM transactions)
WHERE rn = 1
"""

HOURLY_BLOCK_STATS_SQL = """
WITH h AS (SELECT * EXCLUDE (rn) FROM (
    SELECT *, row_number() OVER (PARTITION BY hash ORDER BY ingested_at DESC NULLS LAST) AS rn FROM blocks) WHERE rn = 1)
SELECT TIMESTAMP '1970-01-01' + TO_SECONDS(CAST(timestamp - timestamp % 3600 AS BIGINT)) AS window_start,
       TIMESTAMP '1970-01-01' + TO_SECONDS(CAST(timestamp - timestamp % 3600 + 3600 AS BIGINT)) AS window_end,
       COUNT(*)::BIGINT AS blocks, SUM(transaction_count)::BIGINT AS header_transactions,
       MAX(gas_used)::BIGINT AS max_gas_used
FROM h GROUP BY 1, 2
"""


def maintained_day_table_sql() -> str:
    """Day metrics over transactions and blocks de-duplicated by hash, latest delivery kept."""
    from blockscope.operators.metrics import daily_metrics_sql
    latest = ("(SELECT * EXCLUDE (rn) FROM (SELECT *, row_number() OVER (PARTITION BY hash "
              "ORDER BY ingested_at DESC NULLS LAST) AS rn FROM {t}) WHERE rn = 1)")
    return daily_metrics_sql(latest.format(t="blocks"), latest.format(t="transactions"))
