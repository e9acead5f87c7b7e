"""Longer-term analyses: address retention, gas price against block fullness, metrics against the price."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from blockscope.functions.time import utc_day
from blockscope.operators.chain import ADDRESS_DAILY_FLOWS_SQL
from blockscope.operators.cleaning import CANONICAL_BLOCKS_SQL, canonical_blocks, first_deliveries
from blockscope.sql_snippets import FIRST_DELIVERIES, day_of

#: Statistics nearer to zero than this are rounding residue and given as zero.
RESIDUE = 1e-9


def _settled(value: Column) -> Column:
    return F.when(F.abs(value) < RESIDUE, F.lit(0.0)).otherwise(value)


def address_cohort_retention(flows: DataFrame) -> DataFrame:
    """Per weekly cohort of new addresses and each week since: how many of them are active.

    ``flows`` has one row per address and active day. An address's weeks are
    gathered in one set, bounded by the calendar, so the addresses are shuffled
    once. Weeks start on Monday; weeks in which none of a cohort is active count
    with zero, up to the latest week with any active address.
    """
    week = F.date_trunc("week", F.col("day")).cast("date")
    weeks = flows.groupBy("address").agg(F.collect_set(week).alias("_weeks"))
    counts = (weeks.select(F.array_min("_weeks").alias("cohort_week"), F.explode("_weeks").alias("week"))
              .groupBy("cohort_week", "week").agg(F.count(F.lit(1)).alias("active")))
    sizes = counts.where(F.col("cohort_week") == F.col("week")).select("cohort_week", F.col("active").alias("cohort_size"))
    last = counts.agg(F.max("week").alias("_last"))
    grid = sizes.join(F.broadcast(last), F.col("cohort_week") <= F.col("_last")).select(
        "cohort_week", "cohort_size", F.explode(F.sequence("cohort_week", "_last", F.expr("INTERVAL 7 DAYS"))).alias("week"))
    active = F.coalesce(F.col("active"), F.lit(0))
    return grid.join(counts, ["cohort_week", "week"], "left").select(
        F.col("cohort_week").cast("timestamp_ntz"), F.col("week").cast("timestamp_ntz"),
        F.col("cohort_size").cast("bigint"), active.cast("bigint").alias("active"),
        (active / F.col("cohort_size")).cast("double").alias("share"))


def fee_price_elasticity(transactions: DataFrame, blocks: DataFrame) -> DataFrame:
    """Per day: median gas price, block fullness, and the elasticity of blocks' median price to their fullness.

    Transactions are first counted per block and price, so the exact medians
    work on distinct prices with their frequencies. The elasticity is the slope
    of a least-squares line in logarithms over blocks with positive values; it
    is null when all of them are equally full.
    """
    headers = canonical_blocks(blocks, transactions, extra=("gas_limit",)).select(
        "number", utc_day("timestamp").alias("day"), "gas_used", "gas_limit")
    first = first_deliveries(transactions.select("hash", "block_number", "gas_price", "ingested_at"))
    prices = (first.groupBy(F.col("block_number").alias("number"), "gas_price").agg(F.count(F.lit(1)).alias("n"))
              .join(headers, "number"))
    median = F.percentile("gas_price", 0.5, F.col("n"))
    by_day = prices.groupBy("day").agg(median.alias("median_gas_price"))
    by_block = prices.groupBy("number", "day").agg(median.alias("price"), F.first("gas_used").alias("gas_used"),
                                                   F.first("gas_limit").alias("gas_limit"))
    full = F.col("gas_used").cast("double") / F.col("gas_limit")
    fitted = (by_block.where((F.col("price") > 0) & (F.col("gas_used") > 0) & (F.col("gas_limit") > 0))
              .select("day", F.ln("price").alias("y"), F.ln(full).alias("x"), full.alias("full"))
              .groupBy("day").agg(F.count(F.lit(1)).alias("fitted_blocks"), F.regr_slope("y", "x").alias("slope"),
                                  (F.min("full") < F.max("full")).alias("differ")))
    fullness = headers.groupBy("day").agg(F.sum("gas_used").alias("used"), F.sum("gas_limit").alias("limit"))
    return by_day.join(fullness, "day").join(fitted, "day", "left").select(
        "day", F.col("median_gas_price").cast("double"),
        F.when(F.col("limit") != 0, F.col("used").cast("double") / F.col("limit")).alias("fullness"),
        F.coalesce("fitted_blocks", F.lit(0)).cast("bigint").alias("fitted_blocks"),
        F.when(F.col("differ"), _settled(F.col("slope"))).alias("elasticity"))


def metric_price_correlations(daily: DataFrame, returns: DataFrame, max_lag: int = 7) -> DataFrame:
    """Correlation of each metric's daily log change with the price's log return up to ``max_lag`` days later.

    All inputs have one row per calendar day. The running total
    ``cumulative_difficulty`` is left out. A correlation needs three pairs and
    differing values on both sides.
    """
    names = [c for c in daily.columns if c not in ("day", "cumulative_difficulty")]
    values = daily.select(F.col("day").cast("date").alias("day"), F.inline(F.array(*[
        F.struct(F.lit(c).alias("metric"), F.col(c).cast("double").alias("value")) for c in names])))
    before = values.select(F.date_add("day", 1).alias("day"), "metric", F.col("value").alias("before"))
    changes = (values.join(before, ["day", "metric"]).where((F.col("value") > 0) & (F.col("before") > 0))
               .select("day", "metric", F.ln(F.col("value") / F.col("before")).alias("x")))
    lags = F.explode(F.sequence(F.lit(0), F.lit(max_lag))).alias("lag_days")
    price = returns.where(F.col("log_return").isNotNull()).select(
        F.col("day").cast("date").alias("_later"), F.col("log_return").alias("y"))
    pairs = changes.select("*", lags).withColumn("_later", F.date_add("day", F.col("lag_days"))).join(price, "_later")
    fits = pairs.groupBy("metric", "lag_days").agg(
        F.count(F.lit(1)).alias("pairs"),
        F.try_divide(F.covar_pop("x", "y"), F.stddev_pop("x") * F.stddev_pop("y")).alias("r"),
        ((F.min("x") < F.max("x")) & (F.min("y") < F.max("y"))).alias("differ"))
    grid = daily.sparkSession.range(1).select(F.explode(F.array(*map(F.lit, names))).alias("metric")).select("metric", lags)
    return grid.join(fits, ["metric", "lag_days"], "left").select(
        "metric", F.col("lag_days").cast("int"), F.coalesce("pairs", F.lit(0)).cast("bigint").alias("pairs"),
        F.when((F.col("pairs") >= 3) & F.col("differ"), _settled(F.col("r"))).alias("correlation"))


# Reference SQL (DuckDB) over the raw views.
ADDRESS_COHORT_RETENTION_SQL = f"""
WITH a AS (SELECT DISTINCT address, date_trunc('week', day)::DATE AS week FROM ({ADDRESS_DAILY_FLOWS_SQL})),
c AS (SELECT address, MIN(week) AS cohort FROM a GROUP BY address),
s AS (SELECT cohort, COUNT(*) AS size FROM c GROUP BY cohort),
w AS (SELECT cohort, size, UNNEST(generate_series(cohort, (SELECT MAX(week) FROM a), INTERVAL 7 DAY))::DATE AS week FROM s),
n AS (SELECT c.cohort, a.week, COUNT(*) AS active FROM a JOIN c USING (address) GROUP BY ALL)
SELECT w.cohort::TIMESTAMP AS cohort_week, w.week::TIMESTAMP AS week, w.size::BIGINT AS cohort_size,
       COALESCE(n.active, 0)::BIGINT AS active, COALESCE(n.active, 0) / w.size AS share
FROM w LEFT JOIN n USING (cohort, week)
"""

FEE_PRICE_ELASTICITY_SQL = f"""
WITH h AS (SELECT c.number, {day_of('c.timestamp')} AS day, c.gas_used, b.gas_limit
           FROM ({CANONICAL_BLOCKS_SQL}) c JOIN (SELECT hash, number, arg_max(gas_limit, ingested_at) AS gas_limit
                                                FROM blocks GROUP BY ALL) b USING (number, hash)),
t AS (SELECT h.*, f.gas_price FROM {FIRST_DELIVERIES} f JOIN h ON h.number = f.block_number),
k AS (SELECT number, day, gas_used / gas_limit AS f, median(gas_price) AS p FROM t
      WHERE gas_used > 0 AND gas_limit > 0 GROUP BY ALL HAVING median(gas_price) > 0),
e AS (SELECT day, COUNT(*) AS n, CASE WHEN MIN(f) < MAX(f) THEN regr_slope(ln(p), ln(f)) END AS s FROM k GROUP BY day),
d AS (SELECT day, median(gas_price) AS m FROM t GROUP BY day),
u AS (SELECT day, SUM(gas_used) / NULLIF(SUM(gas_limit), 0) AS fullness FROM h GROUP BY day)
SELECT d.day, d.m::DOUBLE AS median_gas_price, u.fullness, COALESCE(e.n, 0)::BIGINT AS fitted_blocks,
       CASE WHEN abs(e.s) < {RESIDUE} THEN 0 ELSE e.s END AS elasticity
FROM d JOIN u USING (day) LEFT JOIN e USING (day)
"""


def metric_price_correlations_sql(daily: str, returns: str, max_lag: int = 7) -> str:
    return f"""
WITH v AS (SELECT day, metric, value::DOUBLE AS value FROM (
    UNPIVOT (SELECT day, COLUMNS(lambda c: c NOT IN ('day', 'cumulative_difficulty'))::DOUBLE FROM ({daily}))
    ON COLUMNS(* EXCLUDE (day)) INTO NAME metric VALUE value)),
x AS (SELECT v.day, v.metric, ln(v.value / b.value) AS x FROM v JOIN v b
      ON b.metric = v.metric AND b.day = v.day - INTERVAL 1 DAY WHERE v.value > 0 AND b.value > 0),
g AS (SELECT DISTINCT metric, lag FROM v, range({max_lag + 1}) r(lag)),
p AS (SELECT g.metric, g.lag, x.x, r.log_return AS y FROM g JOIN x USING (metric)
      JOIN ({returns}) r ON r.day = x.day + to_days(g.lag::INTEGER) WHERE r.log_return IS NOT NULL),
s AS (SELECT metric, lag, COUNT(*) AS n,
             CASE WHEN COUNT(*) >= 3 AND MIN(x) < MAX(x) AND MIN(y) < MAX(y) THEN corr(x, y) END AS c FROM p GROUP BY ALL)
SELECT g.metric, g.lag::INTEGER AS lag_days, COALESCE(s.n, 0)::BIGINT AS pairs,
       CASE WHEN abs(s.c) < {RESIDUE} THEN 0 ELSE s.c END AS correlation
FROM g LEFT JOIN s USING (metric, lag)
"""
