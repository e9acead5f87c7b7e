"""Analysts' SQL over qualified table names, with parameters."""

from __future__ import annotations

import datetime as dt

from blockscope import jobs
from blockscope.catalog import read_table
from blockscope.operators.metrics import block_metrics, daily_metrics
from blockscope.plans.sql import DAILY_VALUE_USD_SQL, expose_raw_tables, run_sql
from blockscope.plans.tables import Warehouse
from tests.compare import rows_of_spark


def test_raw_tables_answer_parameterised_sql(spark, sf001):
    wh = Warehouse(spark)
    expose_raw_tables(wh, sf001)
    got = run_sql(spark, "SELECT block_number, COUNT(*) AS n FROM ethereum.transactions "
                         "WHERE block_number >= :lo GROUP BY block_number", lo=7200050)
    tx = read_table(spark, sf001, "transactions")
    want = tx.where("block_number >= 7200050").groupBy("block_number").count()
    assert rows_of_spark(got) == rows_of_spark(want)


def test_dashboard_query_sees_published_tables(spark, sf001):
    out = jobs.analyst_sql(spark, sf001, first_day="2019-03-01")
    days = {r["day"] for r in out.collect()}
    blocks, tx = read_table(spark, sf001, "blocks"), read_table(spark, sf001, "transactions")
    want = {r["day"] for r in daily_metrics(blocks, block_metrics(tx)).collect() if r["day"] >= dt.datetime(2019, 3, 1)}
    assert days == want
    assert "value_transferred_usd" in out.columns and DAILY_VALUE_USD_SQL.count(":first_day") == 1


def test_loaded_tables_are_not_hidden_by_raw_files(spark, sf001, tmp_path):
    location = str(tmp_path / "warehouse")
    once = jobs.load_transactions_csv(spark, sf001, location=location).count()
    jobs.load_transactions_csv(spark, sf001, location=location)
    got = jobs.analyst_sql(spark, sf001, "SELECT COUNT(*) AS n FROM ethereum.transactions", location=location)
    assert got.first()["n"] == 2 * once


def test_day_metrics_of_a_range_have_a_name_in_sql(spark, sf0001):
    found = jobs.analyst_sql(spark, sf0001, "SELECT * FROM day_metrics_between(DATE '2019-02-01', DATE '2019-02-10')")
    whole = jobs.daily_metrics(spark, sf0001).where("day >= '2019-02-01' AND day < '2019-02-11'")
    assert rows_of_spark(found) == rows_of_spark(whole) and found.schema.names == whole.schema.names
