"""Chain metrics beside market series: prices, network history, Shiller P/E, returns and valuation ratios.

Market series have one row per calendar day or month, so their size is bounded
by the calendar, not by chain activity; Spark picks the join by their size.
"""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from blockscope.functions.time import month_start
from blockscope.functions.units import round_half_up, wei_to_eth
from blockscope.operators.cleaning import first_deliveries, header_times
from blockscope.functions.time import epoch_to_timestamp

def daily_metrics_with_price(daily: DataFrame, prices: DataFrame) -> DataFrame:
    """Each day's metrics with that day's close and market cap, and the transferred ether in dollars."""
    p = prices.select("day", "close", "market_cap")
    j = daily.select("day", "transactions_cnt", "unique_senders", "value_transferred_eth").join(p, "day", "left")
    return j.withColumn("value_transferred_usd",
                        round_half_up(F.col("value_transferred_eth") * F.col("close"), 6))


def daily_metrics_with_network_history(daily: DataFrame, network: DataFrame) -> DataFrame:
    """The chain's own daily counts beside the downloaded network series for the same day."""
    n = network.select("day", "tx_count", "block_count", "active_addresses", "nvt")
    j = daily.select("day", "transactions_cnt", "blocks_cnt").join(n, "day", "left")
    return j.select("day", "transactions_cnt", "blocks_cnt", "tx_count", "block_count", "active_addresses", "nvt",
                    (F.col("transactions_cnt") - F.col("tx_count")).alias("tx_count_gap"),
                    (F.col("blocks_cnt") - F.col("block_count")).alias("block_count_gap"))


def daily_metrics_with_shiller_pe(daily: DataFrame, shiller: DataFrame) -> DataFrame:
    """Each day's metrics with the Shiller P/E of its month."""
    d = daily.select("day", month_start(F.col("day")).alias("month"), "transactions_cnt", "value_transferred_wei")
    s = shiller.select("month", F.col("value").alias("shiller_pe"))
    return d.join(s, "month", "left").select("day", "month", "transactions_cnt", "value_transferred_wei", "shiller_pe")


def monthly_metrics_with_pe(daily: DataFrame, prices: DataFrame, shiller: DataFrame) -> DataFrame:
    """Daily metrics rolled up to months, beside the month's mean close and Shiller P/E."""
    m = daily.groupBy(month_start(F.col("day")).alias("month")).agg(
        F.count(F.lit(1)).cast("bigint").alias("days_with_data"),
        F.sum("blocks_cnt").cast("bigint").alias("blocks_cnt"),
        F.sum("transactions_cnt").cast("bigint").alias("transactions_cnt"),
        F.sum("value_transferred_wei").cast("decimal(38,0)").alias("value_transferred_wei"),
        F.sum("value_transferred_eth").cast("decimal(38,6)").alias("value_transferred_eth"))
    closes = prices.groupBy(month_start(F.col("day")).alias("month")).agg(
        F.sum("close").alias("_s"), F.count("close").alias("_n"))
    closes = closes.select("month", round_half_up(F.col("_s") / F.col("_n"), 6).alias("avg_close"))
    s = shiller.select("month", F.col("value").alias("shiller_pe"))
    return m.join(closes, "month", "left").join(s, "month", "left")


def price_returns_volatility(prices: DataFrame, window_days: int = 30) -> DataFrame:
    """Daily log returns of the close against the previous calendar day, and their trailing sample volatility.

    The series has one row per calendar day, so one ordered window over it stays small.
    """
    p = prices.select("day", "close", F.unix_date(F.col("day").cast("date")).alias("_u"))
    prev = p.select((F.col("_u") + 1).alias("_u"), F.col("close").alias("_prev"))
    r = p.join(prev, "_u", "left").withColumn(
        "log_return", F.when((F.col("close") > 0) & (F.col("_prev") > 0),
                             F.ln(F.col("close").cast("double") / F.col("_prev").cast("double"))))
    w = Window.orderBy("_u").rangeBetween(-(window_days - 1), 0)
    vol = F.when(F.count("log_return").over(w) >= 2, F.stddev_samp("log_return").over(w))
    return r.select("day", "close", "log_return", vol.alias("volatility_30d"))


def network_value_to_transactions(daily: DataFrame, prices: DataFrame, network: DataFrame) -> DataFrame:
    """Market cap over the dollar value transferred on chain, beside the downloaded ratio."""
    j = daily.select("day", "value_transferred_eth").join(prices.select("day", "close", "market_cap"), "day")
    j = j.withColumn("transferred_usd", F.col("value_transferred_eth").cast("double") * F.col("close").cast("double"))
    j = j.join(network.select("day", F.col("nvt").cast("double").alias("nvt_reported")), "day", "left")
    return j.select("day", F.col("market_cap").cast("double").alias("market_cap"), "transferred_usd",
                    F.when(F.col("transferred_usd") != 0, F.col("market_cap").cast("double") / F.col("transferred_usd"))
                    .alias("nvt_chain"), "nvt_reported")


def metcalfe_regression(active: DataFrame, prices: DataFrame) -> DataFrame:
    """Least-squares fit of log market cap on log daily active addresses, in one aggregation."""
    j = (active.select("day", "active").join(prices.select("day", "market_cap"), "day")
         .where((F.col("active") > 0) & (F.col("market_cap") > 0))
         .select(F.ln(F.col("active").cast("double")).alias("x"), F.ln(F.col("market_cap").cast("double")).alias("y")))
    agg = j.agg(F.count(F.lit(1)).alias("n_days"), F.regr_slope("y", "x").alias("slope"),
                F.regr_intercept("y", "x").alias("intercept"), F.regr_r2("y", "x").alias("r_squared"),
                F.min("x").alias("_lo"), F.max("x").alias("_hi"))
    fit = (F.col("n_days") >= 2) & (F.col("_lo") < F.col("_hi"))
    return agg.select(F.col("n_days").cast("bigint"), *[F.when(fit, F.col(c)).cast("double").alias(c)
                                                         for c in ("slope", "intercept", "r_squared")])


def whale_transfers(transactions: DataFrame, blocks: DataFrame, prices: DataFrame,
                    min_wei: int = 10 ** 21) -> DataFrame:
    """Transactions moving at least ``min_wei``, with block time and dollar value at that day's close.

    Repeats are resolved only for hashes that reach the threshold in some delivery.
    """
    large = F.col("value") >= F.lit(Decimal(min_wei)).cast("decimal(38,0)")
    tx = transactions.select("hash", "block_number", "from_address", "to_address", "value", "ingested_at")
    tx = first_deliveries(tx.join(tx.where(large).select("hash").distinct(), "hash", "left_semi")).where(large)
    h = header_times(blocks).select(F.col("number").alias("block_number"), "block_time", "day")
    tx = tx.join(h, "block_number", "left")
    tx = tx.join(prices.select("day", "close"), "day", "left")
    eth = wei_to_eth(F.col("value"))
    return tx.select("hash", "block_number", epoch_to_timestamp(F.col("block_time")).alias("block_time"),
                     "from_address", "to_address", "value", eth.alias("value_eth"),
                     round_half_up(eth * F.col("close"), 6).alias("value_usd"))


# Reference SQL (DuckDB) over the raw views, given the day table and market loaders' SQL.
def _round6(x: str) -> str:
    return f"ROUND({x}, 6)::DECIMAL(38,6)"


def daily_metrics_with_price_sql(daily: str, prices: str) -> str:
    return f"""SELECT d.day, d.transactions_cnt, d.unique_senders, d.value_transferred_eth, p.close, p.market_cap,
       {_round6('d.value_transferred_eth * p.close')} AS value_transferred_usd
FROM ({daily}) d LEFT JOIN ({prices}) p ON p.day = d.day"""


def daily_metrics_with_network_history_sql(daily: str, network: str) -> str:
    return f"""SELECT d.day, d.transactions_cnt, d.blocks_cnt, n.tx_count, n.block_count, n.active_addresses, n.nvt,
       d.transactions_cnt - n.tx_count AS tx_count_gap, d.blocks_cnt - n.block_count AS block_count_gap
FROM ({daily}) d LEFT JOIN ({network}) n ON n.day = d.day"""


def daily_metrics_with_shiller_pe_sql(daily: str, shiller: str) -> str:
    return f"""SELECT d.day, CAST(date_trunc('month', d.day) AS TIMESTAMP) AS month, d.transactions_cnt,
       d.value_transferred_wei, s.value AS shiller_pe
FROM ({daily}) d LEFT JOIN ({shiller}) s ON s.month = CAST(date_trunc('month', d.day) AS TIMESTAMP)"""


def monthly_metrics_with_pe_sql(daily: str, prices: str, shiller: str) -> str:
    return f"""WITH m AS (SELECT CAST(date_trunc('month', day) AS TIMESTAMP) AS month, COUNT(*)::BIGINT AS days_with_data,
              SUM(blocks_cnt)::BIGINT AS blocks_cnt, SUM(transactions_cnt)::BIGINT AS transactions_cnt,
              SUM(value_transferred_wei)::DECIMAL(38,0) AS value_transferred_wei,
              SUM(value_transferred_eth)::DECIMAL(38,6) AS value_transferred_eth
       FROM ({daily}) GROUP BY 1),
c AS (SELECT CAST(date_trunc('month', day) AS TIMESTAMP) AS month, SUM((close * 1000000)::HUGEINT) AS s,
             COUNT(close) AS n FROM ({prices}) GROUP BY 1)
SELECT m.*, (((2 * c.s + c.n) // (2 * c.n))::DECIMAL(30,0) * 0.000001)::DECIMAL(38,6) AS avg_close,
       sp.value AS shiller_pe
FROM m LEFT JOIN c USING (month) LEFT JOIN ({shiller}) sp USING (month)"""


def price_returns_volatility_sql(prices: str) -> str:
    return f"""WITH p AS ({prices}),
r AS (SELECT p.day, p.close,
             CASE WHEN p.close > 0 AND q.close > 0 THEN ln(p.close::DOUBLE / q.close::DOUBLE) END AS log_return
      FROM p LEFT JOIN p q ON q.day = p.day - INTERVAL 1 DAY)
SELECT day, close, log_return,
       CASE WHEN COUNT(log_return) OVER w >= 2 THEN stddev_samp(log_return) OVER w END AS volatility_30d
FROM r WINDOW w AS (ORDER BY day RANGE BETWEEN INTERVAL 29 DAY PRECEDING AND CURRENT ROW)"""


def network_value_to_transactions_sql(daily: str, prices: str, network: str) -> str:
    return f"""WITH j AS (SELECT d.day, p.market_cap::DOUBLE AS market_cap,
                  d.value_transferred_eth::DOUBLE * p.close::DOUBLE AS transferred_usd
           FROM ({daily}) d JOIN ({prices}) p ON p.day = d.day)
SELECT j.day, j.market_cap, j.transferred_usd,
       CASE WHEN j.transferred_usd <> 0 THEN j.market_cap / j.transferred_usd END AS nvt_chain,
       n.nvt::DOUBLE AS nvt_reported
FROM j LEFT JOIN ({network}) n ON n.day = j.day"""


def metcalfe_regression_sql(active: str, prices: str) -> str:
    return f"""WITH j AS (SELECT ln(a.active::DOUBLE) AS x, ln(p.market_cap::DOUBLE) AS y
           FROM ({active}) a JOIN ({prices}) p ON p.day = a.day WHERE a.active > 0 AND p.market_cap > 0)
SELECT COUNT(*)::BIGINT AS n_days,
       CASE WHEN COUNT(*) >= 2 AND MIN(x) < MAX(x) THEN regr_slope(y, x) END AS slope,
       CASE WHEN COUNT(*) >= 2 AND MIN(x) < MAX(x) THEN regr_intercept(y, x) END AS intercept,
       CASE WHEN COUNT(*) >= 2 AND MIN(x) < MAX(x) THEN regr_r2(y, x) END AS r_squared
FROM j"""


def whale_transfers_sql(prices: str, min_wei: int = 10 ** 21) -> str:
    from blockscope.sql_snippets import FIRST_DELIVERIES, HEADER_TIMES, day_of, eth_of, ts_of
    return f"""SELECT f.hash, f.block_number, {ts_of('h.t')} AS block_time, f.from_address, f.to_address, f.value,
       {eth_of('f.value')} AS value_eth, {_round6(eth_of('f.value') + ' * p.close')} AS value_usd
FROM {FIRST_DELIVERIES} f LEFT JOIN {HEADER_TIMES} h ON h.number = f.block_number
LEFT JOIN ({prices}) p ON p.day = {day_of('h.t')}
WHERE f.value >= {min_wei}"""
