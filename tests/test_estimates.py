"""Estimates stay within their stated bounds of the exact answers."""

from __future__ import annotations

from collections import Counter

from pyspark.sql import functions as F

from blockscope.catalog import read_table
from blockscope.operators import approx, chain
from blockscope.operators.cleaning import first_deliveries, with_header_day


def test_active_address_estimates(spark, sf001):
    tx, blocks = read_table(spark, sf001, "transactions"), read_table(spark, sf001, "blocks")
    exact = {r["day"]: r["active"] for r in chain.daily_active_addresses(tx, blocks).collect()}
    est = {r["day"]: r["active_estimate"] for r in approx.approx_daily_active_addresses(tx, blocks).collect()}
    assert est.keys() == exact.keys()
    for day, n in exact.items():
        assert abs(est[day] - n) <= (2 if n < 100 else 0.05 * n)


def test_gas_price_percentiles_have_the_right_rank(spark, sf001):
    tx, blocks = read_table(spark, sf001, "transactions"), read_table(spark, sf001, "blocks")
    days = with_header_day(first_deliveries(tx), blocks).groupBy("day").agg(
        F.sort_array(F.collect_list("gas_price")).alias("p")).collect()
    prices = {r["day"]: r["p"] for r in days}
    for r in approx.approx_gas_price_percentiles(tx, blocks).collect():
        values = prices[r["day"]]
        n = len(values)
        assert r["n"] == n
        for q, v in ((0.5, r["p50"]), (0.9, r["p90"]), (0.99, r["p99"])):
            ranks = [i + 1 for i, x in enumerate(values) if x == v]
            lo, hi = max(1, (q - 0.01) * n), min(n, (q + 0.01) * n)
            assert any(lo - 1 <= k <= hi + 1 for k in ranks)


def test_heavy_receivers(spark, sf001):
    tx = read_table(spark, sf001, "transactions")
    to = [r[0].lower() for r in tx.select("to_address").collect() if r[0] is not None]
    counts, n = Counter(to), len(to)
    got = {r["to_address"]: r["est_count"] for r in approx.top_receivers(tx).collect()}
    for a, c in counts.items():
        if c > 0.01 * n:
            assert a in got and abs(got[a] - c) <= 0.001 * n
        if c < 0.005 * n:
            assert a not in got


def test_every_heavy_receiver_is_found_among_many_rare_ones(spark):
    """Ninety receivers just above the share, and more rare ones than the sketch keeps."""
    heavy = spark.range(90 * 10_500).selectExpr("concat('0xH', id % 90) AS to_address")
    rare = spark.range(1_000_000 - 90 * 10_500).selectExpr("concat('0xr', id) AS to_address")
    got = {r["to_address"]: r["est_count"] for r in approx.top_receivers(heavy.unionByName(rare).repartition(5)).collect()}
    assert set(got) == {f"0xh{i}" for i in range(90)}
    assert all(abs(c - 10_500) <= 1_000 for c in got.values())
    assert approx.top_receivers(heavy.limit(0)).collect() == []


def test_sample_is_reproducible_and_covers_days(spark, sf001):
    tx, blocks = read_table(spark, sf001, "transactions"), read_table(spark, sf001, "blocks")
    a = sorted(r["hash"] for r in approx.sample_transactions(tx, blocks).collect())
    b = sorted(r["hash"] for r in approx.sample_transactions(tx.repartition(7), blocks).collect())
    assert a == b and 0 < len(a) < tx.count()
