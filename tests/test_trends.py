"""Retention, elasticity and correlations on small made-up inputs with worked-out answers."""

from __future__ import annotations

import datetime as dt
import math

from blockscope.operators import trends


def _day(n: int) -> dt.datetime:
    return dt.datetime(2019, 1, 7) + dt.timedelta(days=n)  # a Monday


def test_retention_counts_silent_weeks_with_zero(spark):
    flows = spark.createDataFrame([("a", _day(0)), ("b", _day(6)), ("a", _day(15)), ("c", _day(14)), ("a", _day(16))],
                                  "address string, day timestamp_ntz")
    got = {(r["cohort_week"], r["week"]): (r["cohort_size"], r["active"], r["share"])
           for r in trends.address_cohort_retention(flows).collect()}
    assert got == {(_day(0), _day(0)): (2, 2, 1.0), (_day(0), _day(7)): (2, 0, 0.0), (_day(0), _day(14)): (2, 1, 0.5),
                   (_day(14), _day(14)): (1, 1, 1.0)}
    assert trends.address_cohort_retention(flows.where("false")).count() == 0


def test_correlation_finds_the_lag(spark):
    steps = [0.1, -0.2, 0.3, 0.05, -0.1, 0.2]
    level, rows = 1000.0, [(_day(0), 1000.0, 5.0)]
    for i, s in enumerate(steps):
        level *= math.exp(s)
        rows.append((_day(i + 1), level, 5.0))
    daily = spark.createDataFrame(rows, "day timestamp_ntz, moving double, still double")
    returns = spark.createDataFrame([(_day(i + 2), s) for i, s in enumerate(steps)], "day timestamp_ntz, log_return double")
    got = {(r["metric"], r["lag_days"]): (r["pairs"], r["correlation"])
           for r in trends.metric_price_correlations(daily, returns, max_lag=6).collect()}
    assert len(got) == 14
    assert got["moving", 1][0] == 6 and abs(got["moving", 1][1] - 1) < 1e-6
    assert got["moving", 0][0] == 5 and got["moving", 0][1] < 0.9
    assert got["still", 1] == (6, None) and got["moving", 6] == (1, None)
