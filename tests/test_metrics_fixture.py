"""Golden tests on a six-block hand fixture that pins the metric definitions."""

from __future__ import annotations

from decimal import Decimal

import pytest

from blockscope.functions.time import day_bounds
from blockscope.operators.metrics import (block_metrics, block_metrics_between, block_range,
                                          daily_metrics, daily_metrics_between)
from blockscope.schemas import BLOCKS, TRANSACTIONS

BLOCK_ROWS = [
    # number, hash, miner, difficulty, total_difficulty, size, gas_used, timestamp, transaction_count
    (100, "b100", "m1", 10, 1000, 700, 63000, 1548979200, 3),   # first second of 2019-02-01
    (101, "b101", "m2", 50, 1050, 500, 0, 1548979215, 0),       # empty block
    (102, "b102", "m1", 11, 1061, 600, 21000, 1548979230, 1),   # repeated miner
    (103, "b103", "m3", 20, 1081, 610, 21000, 1549065599, 1),   # last second of the day
    (104, "b104", "m2", 13, 1094, 620, 42000, 1549065600, 2),   # next day, one tx not loaded
    (105, "b105", "m2", 14, 1108, 500, 0, 1549152000, 0),       # a day with only an empty block
]

TX_ROWS = [
    # hash, nonce, block_number, from, to, value, gas, gas_price
    ("t1", 0, 100, "A", "B", 10000000000000000000, 21000, 10),
    ("t2", 1, 100, "A", "C", 1000000000000000000, 21000, 11),
    ("t3", 0, 100, "B", None, 400000000000, 90000, 11),
    ("t4", 2, 102, "A", "B", 400000000000, 21000, 20),
    ("t5", 0, 103, "C", "A", 2000000000000000000, 21000, 30),
    ("t5", 0, 103, "C", "A", 2000000000000000000, 21000, 30),   # duplicate delivery
    ("t6", 1, 104, "B", None, 500000000000, 50000, 7),
    ("t7", 0, 999, "D", "A", 1000000000000000000, 21000, 5),    # header missing
]


@pytest.fixture(scope="module")
def chain(spark):
    blocks = spark.createDataFrame(
        [(n, h, "p", "0x0", m, Decimal(d), Decimal(td), s, None, 8000000, g, ts, c, None)
         for n, h, m, d, td, s, g, ts, c in BLOCK_ROWS], BLOCKS)
    txs = spark.createDataFrame(
        [(h, nonce, "bh", bn, 0, f, t, Decimal(v), gas, gp, "0x", None)
         for h, nonce, bn, f, t, v, gas, gp in TX_ROWS], TRANSACTIONS)
    return blocks, txs


def _rows(df):
    return [tuple(str(x) for x in r) for r in df.collect()]


def test_block_metrics_golden(chain):
    _, txs = chain
    got = _rows(block_metrics(txs).orderBy("block_number"))
    assert got == [
        ("100", "3", "2", "2", "2", "11000000400000000000", "11.000000", "132000", "10"),
        ("102", "1", "0", "1", "1", "400000000000", "0.000000", "21000", "20"),
        ("103", "1", "1", "1", "1", "4000000000000000000", "4.000000", "42000", "30"),
        ("104", "1", "0", "1", "0", "500000000000", "0.000001", "50000", "7"),
        ("999", "1", "1", "1", "1", "1000000000000000000", "1.000000", "21000", "5"),
    ]


def test_daily_metrics_golden(chain):
    blocks, txs = chain
    got = _rows(daily_metrics(blocks, block_metrics(txs)).orderBy("day"))
    assert got == [
        ("2019-02-01 00:00:00", "3", "2", "13", "1081", "1910", "105000", "5", "5", "3", "4", "4",
         "15000000800000000000", "15.000000", "195000"),
        ("2019-02-02 00:00:00", "1", "1", "13", "1094", "620", "42000", "2", "1", "0", "1", "0",
         "500000000000", "0.000001", "50000"),
    ]


@pytest.mark.parametrize("ds,lo,hi,block_rows,day_rows", [
    ("2019-01-31", 100, None, [], []),
    ("2019-02-01", 100, 103, [100, 102, 103], ["2019-02-01 00:00:00"]),
    ("2019-02-02", 104, 104, [104], ["2019-02-02 00:00:00"]),
    ("2019-02-03", 105, 105, [], []),
    ("2019-02-04", None, 105, [], []),
])
def test_one_day_windows(chain, ds, lo, hi, block_rows, day_rows):
    blocks, txs = chain
    rng = block_range(blocks, *day_bounds(ds))
    assert (rng.lo, rng.hi) == (lo, hi)
    bm = block_metrics_between(txs, rng)
    assert sorted(r["block_number"] for r in bm.collect()) == block_rows
    days = daily_metrics_between(blocks, block_metrics(txs), rng)
    assert sorted(str(r["day"]) for r in days.collect()) == day_rows


def test_day_key_ignores_session_zone(spark, chain):
    blocks, txs = chain
    spark.conf.set("spark.sql.session.timeZone", "America/New_York")
    try:
        got = sorted(str(r["day"]) for r in daily_metrics(blocks, block_metrics(txs)).collect())
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")
    assert got == ["2019-02-01 00:00:00", "2019-02-02 00:00:00"]
