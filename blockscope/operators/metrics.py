"""The two aggregate tables: metrics per block and per UTC day, full and for a time window.

Both follow the published definitions exactly, including their quirks:
``median_difficulty`` is a truncated mean, daily sender and receiver counts are
sums of per-block distinct counts, the inner join drops blocks without loaded
transactions, and daily ether sums the rounded per-block ether.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from blockscope.functions.time import utc_day
from blockscope.functions.units import exact_mean, wei_to_eth
from blockscope.schemas import BLOCK_METRICS, DAILY_METRICS, WEI, column_names


def block_metrics(transactions: DataFrame, keys: tuple[str, ...] = ()) -> DataFrame:
    """Roll transactions up to one row of eight metrics per block number, and per value of further ``keys`` if given.

    Rows are used as given: a repeated transaction counts once in the distinct
    counts and every time in sums and the average gas price. Catalyst plans the
    four exact distinct counts with one expand step whose first shuffle is keyed
    by (block, value), so a very large block is spread over many tasks; sums are
    combined map-side before the shuffle.
    """
    tx = transactions.select(*keys, "block_number", "hash", "nonce", "from_address", "to_address",
                             "value", "gas", "gas_price")
    agg = tx.groupBy(*keys, "block_number").agg(
        F.count_distinct("hash").alias("transactions_cnt"),
        F.count_distinct(F.when(F.col("nonce") == 0, F.col("from_address"))).alias("new_addresses"),
        F.count_distinct("from_address").alias("unique_senders"),
        F.count_distinct("to_address").alias("unique_receivers"),
        F.sum("value").alias("value_transferred_wei"),
        F.sum("gas").alias("total_gas_provided"),
        F.sum(F.col("gas_price").cast(WEI)).alias("_gas_price_sum"),
        F.count("gas_price").alias("_gas_price_n"),
    )
    return agg.select(
        *keys, "block_number", "transactions_cnt", "new_addresses", "unique_senders", "unique_receivers",
        F.col("value_transferred_wei").cast(WEI).alias("value_transferred_wei"),
        wei_to_eth(F.col("value_transferred_wei")).alias("value_transferred_eth"),
        "total_gas_provided",
        exact_mean(F.col("_gas_price_sum"), F.col("_gas_price_n")).cast("bigint").alias("avg_gas_price"),
    )


def daily_metrics(blocks: DataFrame, metrics_by_block: DataFrame) -> DataFrame:
    """Join headers to per-block metrics and roll up to one row of fourteen metrics per UTC day.

    Every header row joins, repeats and rival rows included; headers without
    loaded transactions and transactions without a header drop out.
    """
    b = blocks.select("number", "hash", "miner", "difficulty", "total_difficulty", "size",
                      "gas_used", "timestamp", "transaction_count")
    m = metrics_by_block.select(*column_names(BLOCK_METRICS))
    return roll_up_days(b.join(m, b["number"] == m["block_number"], "inner"))


def roll_up_days(joined: DataFrame, keys: tuple[str, ...] = ()) -> DataFrame:
    """Fourteen metrics per UTC day, and per value of further ``keys``, of headers joined to their block's metrics."""
    agg = joined.groupBy(*keys, utc_day(F.col("timestamp")).alias("day")).agg(
        F.count_distinct("hash").alias("blocks_cnt"),
        F.count_distinct("miner").alias("unique_miners"),
        F.sum("difficulty").alias("_difficulty_sum"),
        F.count("difficulty").alias("_difficulty_n"),
        F.max("total_difficulty").alias("cumulative_difficulty"),
        F.sum("size").alias("total_blocksize_bytes"),
        F.sum("gas_used").alias("gas_used"),
        F.sum("transaction_count").alias("transactions_cnt_from_blocks"),
        F.sum("transactions_cnt").alias("transactions_cnt"),
        F.sum("new_addresses").alias("new_addresses"),
        F.sum("unique_senders").alias("unique_senders"),
        F.sum("unique_receivers").alias("unique_receivers"),
        F.sum("value_transferred_wei").alias("value_transferred_wei"),
        F.sum("value_transferred_eth").alias("value_transferred_eth"),
        F.sum("total_gas_provided").alias("total_gas_provided"),
    )
    out = agg.withColumn("median_difficulty", exact_mean(F.col("_difficulty_sum"), F.col("_difficulty_n")))
    return out.select(*keys, *[F.col(f.name).cast(f.dataType).alias(f.name) for f in DAILY_METRICS.fields])


@dataclass(frozen=True)
class BlockRange:
    """Block numbers a time window covers: ``lo`` first at/after start, ``hi`` last at/before end."""

    start: int
    end: int
    lo: int | None
    hi: int | None

    @property
    def empty(self) -> bool:
        return self.lo is None or self.hi is None or self.lo > self.hi


def block_range_frame(blocks: DataFrame, start: int, end: int) -> DataFrame:
    """One row ``(lo, hi)`` for the window [start, end] in epoch seconds, in a single pass.

    ``lo`` looks only forward from ``start`` and ``hi`` only back from ``end``,
    so a window before the data gives (first block, null) and one after it
    (null, last block).
    """
    ts, n = F.col("timestamp"), F.col("number")
    return blocks.select("number", "timestamp").agg(
        F.min(F.when(ts >= F.lit(start), n)).alias("lo"),
        F.max(F.when(ts <= F.lit(end), n)).alias("hi"),
    )


def block_range(blocks: DataFrame, start: int, end: int) -> BlockRange:
    """Evaluate :func:`block_range_frame` and bring its single row to the driver.

    The bounds are then bound into later queries as literals, so the range
    filter reaches the Parquet scan and skips files by their statistics.
    """
    row = block_range_frame(blocks, start, end).first()
    return BlockRange(start, end, row["lo"], row["hi"])


def transactions_in_range(transactions: DataFrame, rng: BlockRange) -> DataFrame:
    """Transactions whose block number lies in the range; nothing when it is null or inverted."""
    if rng.empty:
        return transactions.where(F.lit(False))
    return transactions.where(F.col("block_number").between(F.lit(rng.lo), F.lit(rng.hi)))


def block_metrics_between(transactions: DataFrame, rng: BlockRange) -> DataFrame:
    """Block metrics for the block range a time window covers, selected by number, not by join."""
    return block_metrics(transactions_in_range(transactions, rng))


def daily_metrics_between(blocks: DataFrame, metrics_by_block: DataFrame, rng: BlockRange) -> DataFrame:
    """Day metrics over headers with timestamp in [start, end] and the stored block metrics.

    Every header inside the window has a number in [lo, hi], so the block
    metrics side is narrowed to that range too before the join.
    """
    inside = blocks.where(F.col("timestamp").between(F.lit(rng.start), F.lit(rng.end)))
    m = metrics_by_block
    if not rng.empty:
        m = m.where(F.col("block_number").between(F.lit(rng.lo), F.lit(rng.hi)))
    else:
        m = m.where(F.lit(False))
    return daily_metrics(inside, m)


# Reference SQL (DuckDB) for the metric tables over raw views ``transactions`` and ``blocks``.
# Ether is rounded half up in integer arithmetic: (wei + 5*10^11) // 10^12 micro-ether.
BLOCK_METRICS_SQL = """
SELECT block_number,
       COUNT(DISTINCT hash)::BIGINT AS transactions_cnt,
       COUNT(DISTINCT CASE WHEN nonce = 0 THEN from_address END)::BIGINT AS new_addresses,
       COUNT(DISTINCT from_address)::BIGINT AS unique_senders,
       COUNT(DISTINCT to_address)::BIGINT AS unique_receivers,
       SUM(value)::DECIMAL(38,0) AS value_transferred_wei,
       (((SUM(value)::HUGEINT + 500000000000) // 1000000000000)::DECIMAL(30,0) * 0.000001)::DECIMAL(38,6)
           AS value_transferred_eth,
       SUM(gas)::BIGINT AS total_gas_provided,
       (SUM(gas_price::HUGEINT) // COUNT(gas_price))::BIGINT AS avg_gas_price
FROM {transactions}
GROUP BY block_number
"""

DAILY_METRICS_SQL = """
WITH bm AS ({block_metrics})
SELECT TIMESTAMP '1970-01-01' + TO_DAYS(CAST(FLOOR(b.timestamp / 86400) AS INTEGER)) AS day,
       COUNT(DISTINCT b.hash)::BIGINT AS blocks_cnt,
       COUNT(DISTINCT b.miner)::BIGINT AS unique_miners,
       (SUM(b.difficulty)::HUGEINT // COUNT(b.difficulty))::DECIMAL(38,0) AS median_difficulty,
       MAX(b.total_difficulty)::DECIMAL(38,0) AS cumulative_difficulty,
       SUM(b.size)::BIGINT AS total_blocksize_bytes,
       SUM(b.gas_used)::BIGINT AS gas_used,
       SUM(b.transaction_count)::BIGINT AS transactions_cnt_from_blocks,
       SUM(m.transactions_cnt)::BIGINT AS transactions_cnt,
       SUM(m.new_addresses)::BIGINT AS new_addresses,
       SUM(m.unique_senders)::BIGINT AS unique_senders,
       SUM(m.unique_receivers)::BIGINT AS unique_receivers,
       SUM(m.value_transferred_wei)::DECIMAL(38,0) AS value_transferred_wei,
       SUM(m.value_transferred_eth)::DECIMAL(38,6) AS value_transferred_eth,
       SUM(m.total_gas_provided)::BIGINT AS total_gas_provided
FROM {blocks} b JOIN bm m ON b.number = m.block_number
GROUP BY 1
"""


def block_metrics_sql(transactions: str = "transactions") -> str:
    """DuckDB SQL for :func:`block_metrics` over a relation (name or parenthesised subquery)."""
    return BLOCK_METRICS_SQL.format(transactions=transactions)


def daily_metrics_sql(blocks: str = "blocks", transactions: str = "transactions") -> str:
    """DuckDB SQL for :func:`daily_metrics` of all transactions."""
    return DAILY_METRICS_SQL.format(block_metrics=block_metrics_sql(transactions), blocks=blocks)
