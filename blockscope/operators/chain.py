"""Chain analyses beyond the two aggregate tables: addresses, headers, intervals, fees and arrivals.

Conventions shared by these jobs:

* a transaction's *day* is the UTC day of the smallest header timestamp of its
  block number (:func:`with_header_day`); transactions without a header drop out;
* "each hash once" means the hash's earliest-ingested row (:func:`first_deliveries`);
* exact distinct counts are computed as a distinct step keyed by (group, value)
  followed by a count, so a hot address or day is spread over many tasks, and
  top-k lists use ``row_number() <= k``, which Spark pre-limits per partition
  before shuffling.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from blockscope.functions.time import epoch_to_timestamp, utc_day
from blockscope.functions.units import exact_mean, wei_to_eth
from blockscope.operators.cleaning import (CANONICAL_BLOCKS_SQL, canonical_blocks, first_deliveries, header_times,
                                           latest_headers, with_header_day)
from blockscope.schemas import WEI
from blockscope.sql_snippets import FIRST_DELIVERIES, HEADER_TIMES, LATEST_HEADERS, day_of, eth_of, ts_of

SESSION_GAP_SECONDS = 1800
RUN_HOUR_UTC = 2


# -- addresses ---------------------------------------------------------------------------------
#: What transfers between addresses need; leaves the long call data out of scans, sorts and shuffles.
_TRANSFER_COLUMNS = ("hash", "block_number", "from_address", "to_address", "value", "ingested_at")


def daily_active_addresses(transactions: DataFrame, blocks: DataFrame) -> DataFrame:
    """Truly distinct senders, receivers and active addresses per header day."""
    tx = with_header_day(transactions.select("block_number", "from_address", "to_address"), blocks)
    roles = (tx.select("day", F.col("from_address").alias("address"), F.lit(1).alias("s"), F.lit(0).alias("r"))
             .unionByName(tx.where(F.col("to_address").isNotNull())
                          .select("day", F.col("to_address").alias("address"), F.lit(0).alias("s"), F.lit(1).alias("r")))
             .where(F.col("address").isNotNull()))
    per_address = roles.groupBy("day", "address").agg(F.max("s").alias("s"), F.max("r").alias("r"))
    return per_address.groupBy("day").agg(
        F.sum("s").cast("bigint").alias("senders"),
        F.sum("r").cast("bigint").alias("receivers"),
        F.count(F.lit(1)).cast("bigint").alias("active"))


def address_first_seen(transactions: DataFrame, blocks: DataFrame) -> DataFrame:
    """Every address's first block as sender or receiver, its role there, and whether it ever sent with nonce 0."""
    tx = transactions.select("block_number", "from_address", "to_address", "nonce")
    roles = (tx.select(F.col("from_address").alias("address"), "block_number", F.lit(1).alias("s"),
                       F.lit(0).alias("r"), (F.col("nonce") == 0).cast("int").alias("z"))
             .unionByName(tx.where(F.col("to_address").isNotNull())
                          .select(F.col("to_address").alias("address"), "block_number", F.lit(0).alias("s"),
                                  F.lit(1).alias("r"), F.lit(0).alias("z")))
             .where(F.col("address").isNotNull()))
    per_block = roles.groupBy("address", "block_number").agg(
        F.max("s").alias("s"), F.max("r").alias("r"), F.max(F.coalesce("z", F.lit(0))).alias("z"))
    first = per_block.groupBy("address").agg(
        F.min("block_number").alias("first_block"),
        F.min_by(F.struct("s", "r"), F.col("block_number")).alias("_roles"),
        F.max("z").alias("z"))
    role = (F.when((F.col("_roles.s") == 1) & (F.col("_roles.r") == 1), "both")
            .when(F.col("_roles.s") == 1, "sender").otherwise("receiver"))
    h = header_times(blocks).select(F.col("number").alias("first_block"), "block_time")
    return (first.join(h, "first_block", "left")
            .select("address", "first_block", role.alias("role"),
                    epoch_to_timestamp(F.col("block_time")).alias("first_time"),
                    (F.col("z") == 1).alias("sent_nonce_zero")))


def daily_first_seen_addresses(transactions: DataFrame, blocks: DataFrame) -> DataFrame:
    """Addresses first seen per day against the nonce-zero senders the day table calls new addresses."""
    seen = (address_first_seen(transactions, blocks).where(F.col("first_time").isNotNull())
            .groupBy(F.col("first_time").cast("date").cast("timestamp_ntz").alias("day"))
            .agg(F.count(F.lit(1)).alias("first_seen"),
                 F.count(F.when(F.col("role") == "receiver", 1)).alias("first_seen_receivers_only")))
    zero = (with_header_day(transactions.where(F.col("nonce") == 0).select("block_number", "from_address"), blocks)
            .where(F.col("from_address").isNotNull())
            .select("day", "from_address").distinct()
            .groupBy("day").agg(F.count(F.lit(1)).alias("nonce_zero_senders")))
    out = seen.join(zero, "day", "full")
    return out.select("day", *[F.coalesce(F.col(c), F.lit(0)).cast("bigint").alias(c)
                               for c in ("first_seen", "first_seen_receivers_only", "nonce_zero_senders")])


def top_receivers_by_day(transactions: DataFrame, blocks: DataFrame, k: int = 10) -> DataFrame:
    """Each day's ``k`` most-called receivers (lower-cased) by distinct transactions, with their share."""
    tx = with_header_day(transactions.where(F.col("to_address").isNotNull())
                         .select("hash", "block_number", F.lower("to_address").alias("to_address")), blocks)
    counts = (tx.select("day", "to_address", "hash").distinct()
              .groupBy("day", "to_address").agg(F.count(F.lit(1)).alias("tx_count")))
    day_total = tx.select("day", "hash").distinct().groupBy("day").agg(F.count(F.lit(1)).alias("_day_tx"))
    first = with_header_day(first_deliveries(transactions.select(*_TRANSFER_COLUMNS))
                            .where(F.col("to_address").isNotNull()).select("block_number", F.lower("to_address").alias("to_address"), "value"), blocks)
    values = first.groupBy("day", "to_address").agg(F.sum("value").alias("value_wei"))
    w = Window.partitionBy("day").orderBy(F.col("tx_count").desc(), F.col("to_address").asc())
    ranked = counts.withColumn("rank", F.row_number().over(w)).where(F.col("rank") <= k)
    return (ranked.join(values, ["day", "to_address"], "left").join(day_total, "day")
            .select("day", F.col("rank").cast("int"), "to_address", F.col("tx_count").cast("bigint"),
                    F.coalesce(F.col("value_wei"), F.lit(0)).cast(WEI).alias("value_wei"),
                    (F.col("tx_count") / F.col("_day_tx")).cast("double").alias("share")))


def address_daily_flows(transactions: DataFrame, blocks: DataFrame) -> DataFrame:
    """Per (lower-cased address, day): transactions and wei sent and received, and the net."""
    tx = with_header_day(first_deliveries(transactions.select(*_TRANSFER_COLUMNS))
                         .select("block_number", F.lower("from_address").alias("f"),
                                 F.lower("to_address").alias("t"), "value"), blocks)
    zero = F.lit(0).cast(WEI)
    legs = (tx.where(F.col("f").isNotNull()).select(F.col("f").alias("address"), "day", F.lit(1).alias("st"),
                                                    F.lit(0).alias("rt"), F.col("value").alias("ws"),
                                                    zero.alias("wr"))
            .unionByName(tx.where(F.col("t").isNotNull()).select(F.col("t").alias("address"), "day",
                                                                 F.lit(0).alias("st"), F.lit(1).alias("rt"),
                                                                 zero.alias("ws"), F.col("value").alias("wr"))))
    agg = legs.groupBy("address", "day").agg(
        F.sum("st").cast("bigint").alias("sent_tx"), F.sum("rt").cast("bigint").alias("received_tx"),
        F.coalesce(F.sum("ws"), zero).cast(WEI).alias("wei_sent"),
        F.coalesce(F.sum("wr"), zero).cast(WEI).alias("wei_received"))
    return agg.withColumn("net_wei", (F.col("wei_received") - F.col("wei_sent")).cast(WEI))


def sender_activity_sessions(transactions: DataFrame, blocks: DataFrame,
                             gap_seconds: int = SESSION_GAP_SECONDS) -> DataFrame:
    """Each sender's transactions grouped into sessions split by gaps longer than ``gap_seconds``.

    Sessions are first cut within (sender, UTC day), so a very active sender is
    spread over one task per day; sessions that continue across midnight are
    then stitched over the much smaller list of per-day sessions.
    """
    tx = with_header_day(first_deliveries(transactions.select(*_TRANSFER_COLUMNS))
                         .select("hash", "block_number", "from_address", "to_address"), blocks).where(F.col("from_address").isNotNull())
    tx = tx.withColumn("t", F.col("block_time")).withColumn("d", F.col("day"))
    w_local = Window.partitionBy("from_address", "d").orderBy("t", "hash")
    tx = tx.withColumn("_gap", F.col("t") - F.lag("t").over(w_local))
    tx = tx.withColumn("_local", F.sum(F.when(F.col("_gap").isNull() | (F.col("_gap") > gap_seconds), 1)
                                       .otherwise(0)).over(w_local))
    local = tx.groupBy("from_address", "d", "_local").agg(F.min("t").alias("ls"), F.max("t").alias("le"))
    w_chain = Window.partitionBy("from_address").orderBy("ls", "d", "_local")
    local = local.withColumn("_prev_end", F.lag("le").over(w_chain))
    local = local.withColumn("_new", F.when(F.col("_prev_end").isNull() | (F.col("ls") - F.col("_prev_end") > gap_seconds), 1)
                             .otherwise(0))
    local = local.withColumn("_session", F.sum("_new").over(w_chain))
    rows = tx.join(local.select("from_address", "d", "_local", "_session"), ["from_address", "d", "_local"])
    out = rows.groupBy("from_address", "_session").agg(
        F.min("t").alias("s"), F.max("t").alias("e"), F.count(F.lit(1)).alias("tx_count"),
        F.count_distinct("to_address").alias("distinct_receivers"))
    return out.select("from_address", epoch_to_timestamp(F.col("s")).alias("session_start"),
                      epoch_to_timestamp(F.col("e")).alias("session_end"),
                      F.col("tx_count").cast("bigint"), F.col("distinct_receivers").cast("bigint"))


def late_arrival_report(transactions: DataFrame, blocks: DataFrame, run_hour: int = RUN_HOUR_UTC) -> DataFrame:
    """Per day, transactions first ingested after the next day's scheduled increment run."""
    first = transactions.groupBy("hash").agg(
        F.min("ingested_at").alias("first_ingest"),
        F.min_by(F.col("block_number"), F.col("ingested_at")).alias("block_number"))
    tx = with_header_day(first, blocks)
    run_at = F.col("day") + F.make_dt_interval(F.lit(1), F.lit(run_hour), F.lit(0), F.lit(0))
    agg = tx.groupBy("day").agg(
        F.count(F.lit(1)).alias("tx_total"),
        F.count(F.when(F.col("first_ingest") > run_at, 1)).alias("tx_late"),
        F.max("first_ingest").alias("last_arrival"))
    return agg.select("day", F.col("tx_total").cast("bigint"), F.col("tx_late").cast("bigint"),
                      (F.col("tx_late") / F.col("tx_total")).cast("double").alias("late_share"), "last_arrival")


def decode_call_methods(transactions: DataFrame) -> DataFrame:
    """Contract calls per (lower-cased receiver, four-byte selector) with distinct senders."""
    tx = first_deliveries(transactions.select("hash", "from_address", "to_address", "input", "ingested_at"))
    tx = tx.where(F.col("to_address").isNotNull())
    selector = F.when(F.length("input") >= 10, F.lower(F.substring("input", 3, 8))).otherwise(F.lit("none"))
    calls = tx.select(F.lower("to_address").alias("to_address"), selector.alias("selector"),
                      F.lower("from_address").alias("sender"))
    counts = calls.groupBy("to_address", "selector").agg(F.count(F.lit(1)).alias("tx_count"))
    senders = (calls.where(F.col("sender").isNotNull()).distinct()
               .groupBy("to_address", "selector").agg(F.count(F.lit(1)).alias("senders")))
    return (counts.join(senders, ["to_address", "selector"], "left")
            .select("to_address", "selector", F.col("tx_count").cast("bigint"),
                    F.coalesce("senders", F.lit(0)).cast("bigint").alias("senders")))


# -- headers -----------------------------------------------------------------------------------
def daily_difficulty_median(blocks: DataFrame) -> DataFrame:
    """True lower median and truncated mean of difficulty over each day's distinct headers.

    A day's headers are bounded by the chain's block rate, so ranking them in
    one window partition per day is safe.
    """
    pairs = (blocks.groupBy("number", "hash").agg(
        F.max_by(F.struct("difficulty", "timestamp"), F.coalesce("ingested_at", F.lit("0001-01-01").cast("timestamp_ntz"))).alias("_r"))
        .select(F.col("_r.difficulty").alias("difficulty"), utc_day(F.col("_r.timestamp")).alias("day")))
    w = Window.partitionBy("day").orderBy(F.col("difficulty").asc_nulls_last())
    ranked = (pairs.withColumn("_i", F.row_number().over(w))
              .withColumn("_n", F.count("difficulty").over(Window.partitionBy("day"))))
    agg = ranked.groupBy("day").agg(
        F.count(F.lit(1)).alias("headers"),
        F.max(F.when(F.col("_i") == F.floor((F.col("_n") + 1) / 2), F.col("difficulty"))).alias("median_difficulty_true"),
        F.sum("difficulty").alias("_s"), F.count("difficulty").alias("_c"))
    return agg.select("day", F.col("headers").cast("bigint"), F.col("median_difficulty_true").cast(WEI),
                      exact_mean(F.col("_s"), F.col("_c")).alias("mean_difficulty"))


def miner_share_by_day(blocks: DataFrame) -> DataFrame:
    """Each miner's share of the day's distinct headers (empty blocks included) and their gas used."""
    h = latest_headers(blocks).select("miner", "gas_used", utc_day(F.col("timestamp")).alias("day"))
    per_miner = h.groupBy("day", "miner").agg(F.count(F.lit(1)).alias("blocks"), F.sum("gas_used").alias("gas_used"))
    per_day = h.groupBy("day").agg(F.count(F.lit(1)).alias("_day_blocks"))
    return (per_miner.join(per_day, "day")
            .select("day", "miner", F.col("blocks").cast("bigint"),
                    (F.col("blocks") / F.col("_day_blocks")).cast("double").alias("share"),
                    F.col("gas_used").cast("bigint")))


def block_interval_stats(blocks: DataFrame, transactions: DataFrame, bucket: int = 10_000) -> DataFrame:
    """Per day: time between consecutive canonical headers, gaps in numbering and out-of-order times.

    The predecessor is the nearest smaller number present. It is found with a
    window per bucket of ``bucket`` numbers; each bucket's first header takes
    the last header of the nearest earlier non-empty bucket from a per-bucket
    summary, so no single task has to see the whole chain.
    """
    c = canonical_blocks(blocks, transactions).select("number", "timestamp")
    c = c.withColumn("_b", F.floor(F.col("number") / F.lit(bucket)))
    w = Window.partitionBy("_b").orderBy("number")
    c = c.withColumn("_pn", F.lag("number").over(w)).withColumn("_pt", F.lag("timestamp").over(w))
    last = c.groupBy("_b").agg(F.max_by(F.struct("number", "timestamp"), F.col("number")).alias("_last"))
    prev = (last.withColumn("_prev", F.lag("_last").over(Window.orderBy("_b")))
            .select("_b", F.col("_prev.number").alias("_bn"), F.col("_prev.timestamp").alias("_bt")))
    c = c.join(prev, "_b", "left")
    c = (c.withColumn("pn", F.coalesce("_pn", "_bn")).withColumn("pt", F.when(F.col("_pn").isNotNull(), F.col("_pt"))
                                                                   .otherwise(F.col("_bt")))
         .where(F.col("pn").isNotNull()))
    c = c.withColumn("gap", F.col("number") - F.col("pn")).withColumn("secs", F.col("timestamp") - F.col("pt"))
    agg = c.groupBy(utc_day(F.col("timestamp")).alias("day")).agg(
        F.count(F.lit(1)).alias("headers"),
        (F.sum("secs") / F.sum("gap")).alias("mean_block_seconds"),
        F.max("secs").alias("max_seconds"),
        F.count(F.when(F.col("gap") > 1, 1)).alias("number_gaps"),
        F.count(F.when(F.col("secs") <= 0, 1)).alias("out_of_order"))
    return agg.select("day", F.col("headers").cast("bigint"), F.col("mean_block_seconds").cast("double"),
                      F.col("max_seconds").cast("bigint"), F.col("number_gaps").cast("bigint"),
                      F.col("out_of_order").cast("bigint"))


def load_completeness_by_block(blocks: DataFrame, transactions: DataFrame) -> DataFrame:
    """Blocks whose header transaction count disagrees with the transactions loaded, or with repeated headers."""
    h = blocks.groupBy("number").agg(F.count(F.lit(1)).alias("header_rows"),
                                     F.max("transaction_count").alias("header_count"),
                                     F.min("timestamp").alias("_t"))
    loaded = (transactions.select("block_number", "hash").distinct()
              .groupBy("block_number").agg(F.count(F.lit(1)).alias("loaded_count")))
    j = h.join(loaded, h["number"] == loaded["block_number"], "full")
    j = j.select(F.coalesce("number", "block_number").alias("block_number"),
                 F.when(F.col("_t").isNotNull(), utc_day(F.col("_t"))).alias("day"),
                 F.coalesce("header_rows", F.lit(0)).cast("bigint").alias("header_rows"),
                 F.col("header_count").cast("bigint"),
                 F.coalesce("loaded_count", F.lit(0)).cast("bigint").alias("loaded_count"))
    status = (F.when(F.col("header_count").isNull(), "missing_header")
              .when(F.col("loaded_count") < F.col("header_count"), "partial")
              .when(F.col("loaded_count") > F.col("header_count"), "excess")
              .when(F.col("header_rows") > 1, "repeated_header"))
    return j.withColumn("status", status).where(F.col("status").isNotNull())


def rolling_7d_metrics(daily: DataFrame) -> DataFrame:
    """Trailing seven-calendar-day totals over the day table (one row per calendar day at most,
    so the single ordered window stays small however long the history)."""
    d = daily.withColumn("_u", F.unix_date(F.col("day").cast("date")))
    w = Window.orderBy("_u").rangeBetween(-6, 0)
    return d.select(
        "day",
        F.count(F.lit(1)).over(w).cast("bigint").alias("days_present"),
        F.sum("transactions_cnt").over(w).cast("bigint").alias("transactions_7d"),
        F.sum("value_transferred_wei").over(w).cast(WEI).alias("value_transferred_wei_7d"),
        F.sum("gas_used").over(w).cast("bigint").alias("gas_used_7d"),
        (F.sum("transactions_cnt").over(w) / F.lit(7.0)).cast("double").alias("avg_transactions_7d"))


# -- fees --------------------------------------------------------------------------------------
def _receipt_per_hash(receipts: DataFrame) -> DataFrame:
    return receipts.groupBy("transaction_hash").agg(
        F.first(F.struct("gas_used", "status", "block_number")).alias("_r")).select(
        F.col("transaction_hash").alias("hash"), F.col("_r.gas_used").alias("receipt_gas_used"),
        F.col("_r.status").alias("status"), F.col("_r.block_number").alias("receipt_block"))


def transaction_fees(transactions: DataFrame, receipts: DataFrame) -> DataFrame:
    """Per hash present in both tables: fee = receipt gas used × gas price, exact in wei."""
    tx = first_deliveries(transactions.select("hash", "block_number", "gas_price", "value", "ingested_at"))
    r = _receipt_per_hash(receipts)
    fee = (F.col("receipt_gas_used").cast("decimal(20,0)") * F.col("gas_price").cast("decimal(20,0)")).cast(WEI)
    return tx.join(r, "hash").withColumn("fee_wei", fee)


def gas_fees_by_day(transactions: DataFrame, receipts: DataFrame, blocks: DataFrame) -> DataFrame:
    """Fees paid per header day, exact in wei, with the part paid by failed transactions."""
    f = with_header_day(transaction_fees(transactions, receipts), blocks)
    agg = f.groupBy("day").agg(
        F.count(F.lit(1)).alias("tx_with_receipt"), F.sum("fee_wei").alias("fees_wei"),
        F.sum(F.when(F.col("status") == 0, F.col("fee_wei"))).alias("failed_fees_wei"))
    return agg.select("day", F.col("tx_with_receipt").cast("bigint"), F.col("fees_wei").cast(WEI),
                      wei_to_eth(F.col("fees_wei")).alias("fees_eth"),
                      F.coalesce("failed_fees_wei", F.lit(0)).cast(WEI).alias("failed_fees_wei"))


def failed_transactions_by_day(receipts: DataFrame, transactions: DataFrame, blocks: DataFrame) -> DataFrame:
    """Failed receipts per header day of the receipt's block, the gas they burned and the value they carried."""
    r = _receipt_per_hash(receipts)
    r = with_header_day(r, blocks, number_col="receipt_block")
    values = first_deliveries(transactions.select("hash", "value", "ingested_at")).select("hash", "value")
    r = r.join(values, "hash", "left")
    failed = F.col("status") == 0
    agg = r.groupBy("day").agg(
        F.count(F.lit(1)).alias("receipts"), F.count(F.when(failed, 1)).alias("failed"),
        F.count(F.when(F.col("status").isNull(), 1)).alias("unknown_status"),
        F.sum(F.when(failed, F.col("receipt_gas_used"))).alias("failed_gas"),
        F.sum(F.when(failed, F.col("value"))).alias("failed_value_wei"))
    return agg.select("day", F.col("receipts").cast("bigint"), F.col("failed").cast("bigint"),
                      F.col("unknown_status").cast("bigint"),
                      (F.col("failed") / F.col("receipts")).cast("double").alias("failed_share"),
                      F.coalesce("failed_gas", F.lit(0)).cast("bigint").alias("failed_gas"),
                      F.coalesce("failed_value_wei", F.lit(0)).cast(WEI).alias("failed_value_wei"))


def miner_fees_by_day(blocks: DataFrame, transactions: DataFrame, receipts: DataFrame) -> DataFrame:
    """Fee revenue per (day, miner) of the canonical header each transaction's block resolves to."""
    f = transaction_fees(transactions, receipts)
    c = canonical_blocks(blocks, transactions).select(F.col("number").alias("block_number"), "miner",
                                                      utc_day(F.col("timestamp")).alias("day"))
    agg = f.join(c, "block_number").groupBy("day", "miner").agg(
        F.count(F.lit(1)).alias("tx_count"), F.sum("fee_wei").alias("fees_wei"))
    return agg.select("day", "miner", F.col("tx_count").cast("bigint"), F.col("fees_wei").cast(WEI),
                      wei_to_eth(F.col("fees_wei")).alias("fees_eth"))


# Reference SQL (DuckDB) over the raw views.

_TX_DAY = f"""(SELECT x.*, {day_of('h.t')} AS day, h.t AS block_time
    FROM transactions x JOIN {HEADER_TIMES} h ON h.number = x.block_number)"""
_FIRST_DAY = f"""(SELECT x.*, {day_of('h.t')} AS day, h.t AS block_time
    FROM {FIRST_DELIVERIES} x JOIN {HEADER_TIMES} h ON h.number = x.block_number)"""

DAILY_ACTIVE_ADDRESSES_SQL = f"""
WITH tx AS {_TX_DAY},
a AS (SELECT day, from_address AS addr FROM tx WHERE from_address IS NOT NULL
      UNION SELECT day, to_address FROM tx WHERE to_address IS NOT NULL),
s AS (SELECT day, COUNT(DISTINCT from_address) AS senders, COUNT(DISTINCT to_address) AS receivers FROM tx GROUP BY day)
SELECT s.day, s.senders::BIGINT AS senders, s.receivers::BIGINT AS receivers, n.active::BIGINT AS active
FROM s JOIN (SELECT day, COUNT(*) AS active FROM a GROUP BY day) n USING (day)
"""

ADDRESS_FIRST_SEEN_SQL = f"""
WITH roles AS (
    SELECT from_address AS address, block_number, 1 AS s, 0 AS r, CASE WHEN nonce = 0 THEN 1 ELSE 0 END AS z
    FROM transactions WHERE from_address IS NOT NULL
    UNION ALL
    SELECT to_address, block_number, 0, 1, 0 FROM transactions WHERE to_address IS NOT NULL),
first AS (SELECT address, MIN(block_number) AS fb, MAX(z) AS z FROM roles GROUP BY address),
role_at AS (SELECT f.address, MAX(r.s) AS s, MAX(r.r) AS r FROM first f
            JOIN roles r ON r.address = f.address AND r.block_number = f.fb GROUP BY f.address)
SELECT f.address, f.fb AS first_block,
       CASE WHEN ra.s = 1 AND ra.r = 1 THEN 'both' WHEN ra.s = 1 THEN 'sender' ELSE 'receiver' END AS role,
       {ts_of('h.t')} AS first_time, f.z = 1 AS sent_nonce_zero
FROM first f JOIN role_at ra USING (address) LEFT JOIN {HEADER_TIMES} h ON h.number = f.fb
"""

DAILY_FIRST_SEEN_ADDRESSES_SQL = f"""
WITH afs AS ({ADDRESS_FIRST_SEEN_SQL}),
seen AS (SELECT CAST(CAST(first_time AS DATE) AS TIMESTAMP) AS day, COUNT(*) AS first_seen,
                COUNT(*) FILTER (WHERE role = 'receiver') AS fsr
         FROM afs WHERE first_time IS NOT NULL GROUP BY 1),
zero AS (SELECT day, COUNT(DISTINCT from_address) AS n FROM {_TX_DAY} WHERE nonce = 0 GROUP BY day)
SELECT COALESCE(s.day, z.day) AS day, COALESCE(s.first_seen, 0)::BIGINT AS first_seen,
       COALESCE(s.fsr, 0)::BIGINT AS first_seen_receivers_only, COALESCE(z.n, 0)::BIGINT AS nonce_zero_senders
FROM seen s FULL JOIN zero z ON s.day = z.day
"""

TOP_RECEIVERS_BY_DAY_SQL = f"""
WITH tx AS (SELECT day, hash, lower(to_address) AS a FROM {_TX_DAY} WHERE to_address IS NOT NULL),
counts AS (SELECT day, a, COUNT(DISTINCT hash) AS c FROM tx GROUP BY day, a),
tot AS (SELECT day, COUNT(DISTINCT hash) AS n FROM tx GROUP BY day),
vals AS (SELECT day, lower(to_address) AS a, SUM(value) AS v FROM {_FIRST_DAY}
         WHERE to_address IS NOT NULL GROUP BY 1, 2),
ranked AS (SELECT *, row_number() OVER (PARTITION BY day ORDER BY c DESC, a ASC) AS rk FROM counts)
SELECT r.day, r.rk::INTEGER AS rank, r.a AS to_address, r.c::BIGINT AS tx_count,
       COALESCE(v.v, 0)::DECIMAL(38,0) AS value_wei, r.c / t.n::DOUBLE AS share
FROM ranked r JOIN tot t USING (day) LEFT JOIN vals v USING (day, a)
WHERE r.rk <= 10
"""

ADDRESS_DAILY_FLOWS_SQL = f"""
WITH f AS (SELECT day, lower(from_address) AS fa, lower(to_address) AS ta, value FROM {_FIRST_DAY}),
legs AS (SELECT fa AS address, day, 1 AS st, 0 AS rt, value AS ws, 0::DECIMAL(38,0) AS wr FROM f WHERE fa IS NOT NULL
         UNION ALL SELECT ta, day, 0, 1, 0::DECIMAL(38,0), value FROM f WHERE ta IS NOT NULL)
SELECT address, day, SUM(st)::BIGINT AS sent_tx, SUM(rt)::BIGINT AS received_tx,
       SUM(ws)::DECIMAL(38,0) AS wei_sent, SUM(wr)::DECIMAL(38,0) AS wei_received,
       (SUM(wr) - SUM(ws))::DECIMAL(38,0) AS net_wei
FROM legs GROUP BY address, day
"""

SENDER_ACTIVITY_SESSIONS_SQL = f"""
WITH t AS (SELECT hash, from_address, to_address, block_time AS t FROM {_FIRST_DAY} WHERE from_address IS NOT NULL),
g AS (SELECT *, t - LAG(t) OVER (PARTITION BY from_address ORDER BY t, hash) AS gap FROM t),
s AS (SELECT *, SUM(CASE WHEN gap IS NULL OR gap > 1800 THEN 1 ELSE 0 END)
                OVER (PARTITION BY from_address ORDER BY t, hash ROWS UNBOUNDED PRECEDING) AS sid FROM g)
SELECT from_address, {ts_of('MIN(t)')} AS session_start, {ts_of('MAX(t)')} AS session_end,
       COUNT(*)::BIGINT AS tx_count, COUNT(DISTINCT to_address)::BIGINT AS distinct_receivers
FROM s GROUP BY from_address, sid
"""

LATE_ARRIVAL_REPORT_SQL = f"""
WITH first AS (SELECT hash, MIN(ingested_at) AS fi, arg_min(block_number, ingested_at) AS bn
               FROM transactions GROUP BY hash),
d AS (SELECT {day_of('h.t')} AS day, fi FROM first JOIN {HEADER_TIMES} h ON h.number = first.bn)
SELECT day, COUNT(*)::BIGINT AS tx_total,
       COUNT(*) FILTER (WHERE fi > day + INTERVAL 26 HOUR)::BIGINT AS tx_late,
       COUNT(*) FILTER (WHERE fi > day + INTERVAL 26 HOUR) / COUNT(*)::DOUBLE AS late_share,
       MAX(fi) AS last_arrival
FROM d GROUP BY day
"""

DECODE_CALL_METHODS_SQL = f"""
WITH c AS (SELECT lower(to_address) AS to_address,
                  CASE WHEN length(input) >= 10 THEN lower(substr(input, 3, 8)) ELSE 'none' END AS selector,
                  lower(from_address) AS sender
           FROM {FIRST_DELIVERIES} WHERE to_address IS NOT NULL)
SELECT to_address, selector, COUNT(*)::BIGINT AS tx_count, COUNT(DISTINCT sender)::BIGINT AS senders
FROM c GROUP BY to_address, selector
"""

DAILY_DIFFICULTY_MEDIAN_SQL = f"""
WITH p AS (SELECT * FROM (
    SELECT difficulty AS d, {day_of('timestamp')} AS day,
           row_number() OVER (PARTITION BY number, hash ORDER BY ingested_at DESC NULLS LAST) AS rn
    FROM blocks) WHERE rn = 1),
r AS (SELECT day, d, row_number() OVER (PARTITION BY day ORDER BY d) AS i, COUNT(d) OVER (PARTITION BY day) AS n
      FROM p WHERE d IS NOT NULL),
med AS (SELECT day, d AS median FROM r WHERE i = (n + 1) // 2)
SELECT p.day, COUNT(*)::BIGINT AS headers, ANY_VALUE(med.median)::DECIMAL(38,0) AS median_difficulty_true,
       (SUM(p.d)::HUGEINT // COUNT(p.d))::DECIMAL(38,0) AS mean_difficulty
FROM p LEFT JOIN med USING (day) GROUP BY p.day
"""

MINER_SHARE_BY_DAY_SQL = f"""
WITH h AS (SELECT miner, gas_used, {day_of('timestamp')} AS day FROM {LATEST_HEADERS})
SELECT day, miner, COUNT(*)::BIGINT AS blocks,
       COUNT(*) / SUM(COUNT(*)) OVER (PARTITION BY day)::DOUBLE AS share, SUM(gas_used)::BIGINT AS gas_used
FROM h GROUP BY day, miner
"""

BLOCK_INTERVAL_STATS_SQL = f"""
WITH c AS ({CANONICAL_BLOCKS_SQL}),
l AS (SELECT number, timestamp, LAG(number) OVER (ORDER BY number) AS pn,
             LAG(timestamp) OVER (ORDER BY number) AS pt FROM c)
SELECT {day_of('timestamp')} AS day, COUNT(*)::BIGINT AS headers,
       SUM(timestamp - pt) / SUM(number - pn)::DOUBLE AS mean_block_seconds, MAX(timestamp - pt)::BIGINT AS max_seconds,
       COUNT(*) FILTER (WHERE number - pn > 1)::BIGINT AS number_gaps,
       COUNT(*) FILTER (WHERE timestamp - pt <= 0)::BIGINT AS out_of_order
FROM l WHERE pn IS NOT NULL GROUP BY 1
"""

LOAD_COMPLETENESS_BY_BLOCK_SQL = f"""
WITH h AS (SELECT number, COUNT(*) AS header_rows, MAX(transaction_count) AS header_count, MIN(timestamp) AS t
           FROM blocks GROUP BY number),
l AS (SELECT block_number, COUNT(DISTINCT hash) AS loaded FROM transactions GROUP BY block_number),
j AS (SELECT COALESCE(h.number, l.block_number) AS block_number,
             CASE WHEN h.t IS NOT NULL THEN {day_of('h.t')} END AS day,
             COALESCE(h.header_rows, 0)::BIGINT AS header_rows, h.header_count::BIGINT AS header_count,
             COALESCE(l.loaded, 0)::BIGINT AS loaded_count
      FROM h FULL JOIN l ON h.number = l.block_number),
s AS (SELECT *, CASE WHEN header_count IS NULL THEN 'missing_header' WHEN loaded_count < header_count THEN 'partial'
                     WHEN loaded_count > header_count THEN 'excess' WHEN header_rows > 1 THEN 'repeated_header' END AS status
      FROM j)
SELECT * FROM s WHERE status IS NOT NULL
"""

_RECEIPT_PER_HASH = """(SELECT transaction_hash AS hash, gas_used AS g, status AS st, block_number AS rb FROM (
    SELECT *, row_number() OVER (PARTITION BY transaction_hash ORDER BY gas_used, status, block_number) AS rn
    FROM receipts) WHERE rn = 1)"""

_FEES = f"""(SELECT f.hash, f.block_number, f.value, r.st, (r.g::HUGEINT * f.gas_price::HUGEINT)::DECIMAL(38,0) AS fee
    FROM {FIRST_DELIVERIES} f JOIN {_RECEIPT_PER_HASH} r USING (hash))"""

GAS_FEES_BY_DAY_SQL = f"""
SELECT {day_of('h.t')} AS day, COUNT(*)::BIGINT AS tx_with_receipt, SUM(fee)::DECIMAL(38,0) AS fees_wei,
       {eth_of('SUM(fee)')} AS fees_eth, COALESCE(SUM(fee) FILTER (WHERE st = 0), 0)::DECIMAL(38,0) AS failed_fees_wei
FROM {_FEES} x JOIN {HEADER_TIMES} h ON h.number = x.block_number GROUP BY 1
"""

FAILED_TRANSACTIONS_BY_DAY_SQL = f"""
WITH r AS (SELECT r.*, f.value FROM {_RECEIPT_PER_HASH} r LEFT JOIN {FIRST_DELIVERIES} f USING (hash))
SELECT {day_of('h.t')} AS day, COUNT(*)::BIGINT AS receipts, COUNT(*) FILTER (WHERE st = 0)::BIGINT AS failed,
       COUNT(*) FILTER (WHERE st IS NULL)::BIGINT AS unknown_status,
       COUNT(*) FILTER (WHERE st = 0) / COUNT(*)::DOUBLE AS failed_share,
       COALESCE(SUM(g) FILTER (WHERE st = 0), 0)::BIGINT AS failed_gas,
       COALESCE(SUM(value) FILTER (WHERE st = 0), 0)::DECIMAL(38,0) AS failed_value_wei
FROM r JOIN {HEADER_TIMES} h ON h.number = r.rb GROUP BY 1
"""

MINER_FEES_BY_DAY_SQL = f"""
WITH c AS ({CANONICAL_BLOCKS_SQL})
SELECT {day_of('c.timestamp')} AS day, c.miner, COUNT(*)::BIGINT AS tx_count, SUM(fee)::DECIMAL(38,0) AS fees_wei,
       {eth_of('SUM(fee)')} AS fees_eth
FROM {_FEES} x JOIN c ON c.number = x.block_number GROUP BY 1, 2
"""


def rolling_7d_metrics_sql(daily_sql: str) -> str:
    return f"""
WITH d AS ({daily_sql})
SELECT day, COUNT(*) OVER w::BIGINT AS days_present, SUM(transactions_cnt) OVER w::BIGINT AS transactions_7d,
       SUM(value_transferred_wei) OVER w::DECIMAL(38,0) AS value_transferred_wei_7d,
       SUM(gas_used) OVER w::BIGINT AS gas_used_7d, (SUM(transactions_cnt) OVER w) / 7.0 AS avg_transactions_7d
FROM d WINDOW w AS (ORDER BY day RANGE BETWEEN INTERVAL 6 DAY PRECEDING AND CURRENT ROW)
"""


def miner_empty_block_share(blocks: DataFrame) -> DataFrame:
    """Per (day, miner): distinct headers mined, how many carry no transactions, and that share.

    A pool that mines many empty blocks collects rewards without including
    transactions; headers are distinct hashes with their latest-ingested row.
    """
    h = latest_headers(blocks).select("miner", "transaction_count", utc_day(F.col("timestamp")).alias("day"))
    agg = h.groupBy("day", "miner").agg(F.count(F.lit(1)).alias("headers"),
                                        F.count(F.when(F.col("transaction_count") == 0, 1)).alias("empty_headers"))
    return agg.select("day", "miner", F.col("headers").cast("bigint"), F.col("empty_headers").cast("bigint"),
                      (F.col("empty_headers") / F.col("headers")).cast("double").alias("empty_share"))


MINER_EMPTY_BLOCK_SHARE_SQL = f"""
SELECT {day_of('timestamp')} AS day, miner, COUNT(*)::BIGINT AS headers,
       COUNT(*) FILTER (WHERE transaction_count = 0)::BIGINT AS empty_headers,
       COUNT(*) FILTER (WHERE transaction_count = 0) / COUNT(*)::DOUBLE AS empty_share
FROM {LATEST_HEADERS} GROUP BY 1, 2
"""
