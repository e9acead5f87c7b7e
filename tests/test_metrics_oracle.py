"""The metric tables against DuckDB reference SQL on the generated chain."""

from __future__ import annotations

from blockscope.catalog import read_table
from blockscope.operators.metrics import block_metrics, block_metrics_sql, daily_metrics, daily_metrics_sql
from tests.compare import assert_same, duck


def test_block_metrics_matches_sql(spark, sf001):
    got = block_metrics(read_table(spark, sf001, "transactions"))
    assert_same(got, duck(sf001), block_metrics_sql())


def test_daily_metrics_matches_sql(spark, sf001):
    tx = read_table(spark, sf001, "transactions")
    blocks = read_table(spark, sf001, "blocks")
    assert_same(daily_metrics(blocks, block_metrics(tx)), duck(sf001), daily_metrics_sql())
