"""Bounded-memory estimates and samples for dashboards over long histories."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from blockscope.operators.cleaning import first_deliveries, with_header_day


def approx_daily_active_addresses(transactions: DataFrame, blocks: DataFrame, rsd: float = 0.01) -> DataFrame:
    """HyperLogLog++ estimate of each day's distinct senders and receivers (a fixed sketch per day)."""
    tx = with_header_day(transactions.select("block_number", "from_address", "to_address"), blocks)
    addrs = (tx.select("day", F.col("from_address").alias("a"))
             .unionByName(tx.select("day", F.col("to_address").alias("a"))))
    return addrs.groupBy("day").agg(F.approx_count_distinct("a", rsd).cast("double").alias("active_estimate"))


def approx_gas_price_percentiles(transactions: DataFrame, blocks: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Daily median, 90th and 99th percentile gas price from a mergeable quantile summary.

    Rank error is at most 1/``accuracy`` of the day's count; reported values are
    gas prices that occur that day.
    """
    tx = with_header_day(first_deliveries(transactions.select("hash", "block_number", "gas_price", "ingested_at")),
                         blocks)
    agg = tx.groupBy("day").agg(F.count(F.lit(1)).cast("bigint").alias("n"),
                                F.percentile_approx("gas_price", [0.5, 0.9, 0.99], accuracy).alias("_q"))
    return agg.select("day", "n", *[F.get(F.col("_q"), i).cast("bigint").alias(n)
                                    for i, n in enumerate(("p50", "p90", "p99"))])


def top_receivers(transactions: DataFrame, share: float = 0.01, tracked: int = 20_000) -> DataFrame:
    """Receivers (lower-cased) of more than ``share`` of all rows with a receiver, however many there are.

    One pass keeps a sketch of at most ``tracked`` frequent receivers per task. Its counts are off by less
    than 4 / ``tracked`` of all rows, so receivers are reported from three quarters of ``share``: none above
    ``share`` is missed, and none below half of it appears.
    """
    at_most = int(1 / (0.7 * share)) + 1
    to = transactions.where(F.col("to_address").isNotNull()).select(F.lower("to_address").alias("to_address"))
    found = to.agg(F.count(F.lit(1)).alias("total"),
                   F.expr(f"approx_top_k(to_address, {at_most}, {tracked})").alias("top"))
    return (found.select("total", F.inline("top").alias("to_address", "est_count"))
            .where(F.col("est_count") > F.col("total") * F.lit(0.75 * share))
            .select("to_address", F.col("est_count").cast("bigint")))


def sample_transactions(transactions: DataFrame, blocks: DataFrame, fraction: float = 0.1,
                        seed: int = 42) -> DataFrame:
    """A reproducible uniform sample of each day's transactions.

    A row is kept when a seeded hash of its transaction hash falls below
    ``fraction``; the choice does not depend on partitioning or row order, and
    every day is sampled at the same rate.
    """
    tx = with_header_day(first_deliveries(transactions), blocks)
    bucket = F.pmod(F.xxhash64(F.lit(seed), F.col("hash")), F.lit(1_000_000))
    return tx.where(bucket < F.lit(int(fraction * 1_000_000))).drop("block_time")
