"""The history of the day metrics against a day table computed anew for single nights."""

from __future__ import annotations

from pyspark.sql import functions as F

from blockscope.catalog import read_table
from blockscope.operators.metrics import block_metrics, daily_metrics
from blockscope.plans import history
from blockscope.plans.maintenance import arrived_before
from blockscope.plans.tables import Warehouse
from tests.compare import rows_of_spark


def test_any_night_reads_as_if_computed_then_also_when_extended(spark, sf001):
    tx, blocks = read_table(spark, sf001, "transactions"), read_table(spark, sf001, "blocks")
    wh = Warehouse(spark)
    for cutoff in ("2019-02-10 02:00:00", "2019-02-12 02:00:00"):
        history.extend_history(wh, arrived_before(tx, cutoff), arrived_before(blocks, cutoff))
    extended = history.extend_history(wh, tx, blocks)
    assert rows_of_spark(extended) == rows_of_spark(history.merge_states(history.day_states(tx, blocks)))
    for night in ("2019-01-05 02:00:00", "2019-02-11 02:00:00", "2019-03-20 02:00:00"):
        then = spark.sql(f"SELECT * FROM day_metrics_as_of(TIMESTAMP_NTZ '{night}')")
        assert rows_of_spark(then) == rows_of_spark(
            daily_metrics(arrived_before(blocks, night), block_metrics(arrived_before(tx, night))))
    assert rows_of_spark(extended.where(F.col("known_until").isNull()).drop("known_from", "known_until")) == rows_of_spark(
        daily_metrics(blocks, block_metrics(tx)))
