"""Rolling distinct addresses from stored daily summaries, against exact counts."""

from __future__ import annotations

from pyspark.sql import functions as F

from blockscope.catalog import read_table
from blockscope.operators import rolling
from blockscope.operators.cleaning import with_header_day
from blockscope.plans.tables import Warehouse


def _exact(tx, blocks):
    rows = with_header_day(tx, blocks).select("day", "from_address", "to_address").collect()
    by_day = {}
    for r in rows:
        by_day.setdefault(r["day"], set()).update({r["from_address"], r["to_address"]} - {None})
    return {(day, length): len(set().union(*[a for d, a in by_day.items() if 0 <= (day - d).days < length]))
            for day in by_day for length in rolling.WINDOWS}


def test_windows_are_close_to_exact_counts_and_later_days_change_nothing(spark, data_root):
    root = f"{data_root}/sf0.1"
    tx, blocks = read_table(spark, root, "transactions"), read_table(spark, root, "blocks")
    exact = _exact(tx, blocks)
    half = blocks.agg(F.percentile_approx("number", 0.5)).first()[0]
    wh = Warehouse(spark)
    early = {r[:2]: r[2] for r in map(tuple, rolling.rolling_active_addresses(rolling.store_summaries(
        wh, tx.where(F.col("block_number") <= half), blocks)).collect())}
    # The middle day is replaced when the rest arrives; repeated rows in another order change nothing.
    last_day = max(day for day, _ in early)
    whole = with_header_day(tx, blocks).where(F.col("day") >= F.lit(str(last_day)).cast("timestamp_ntz")).select(*tx.columns)
    stored = rolling.store_summaries(wh, whole.unionByName(whole).orderBy(F.rand(3)), blocks)
    found = {r[:2]: r[2] for r in map(tuple, rolling.rolling_active_addresses(stored).collect())}
    assert found.keys() == exact.keys()
    assert all(abs(found[k] / exact[k] - 1) < 0.05 for k in exact)
    assert all(found[k] == v for k, v in early.items() if k[0] < last_day)
    direct = rolling.rolling_active_addresses(rolling.summarise_addresses(tx.repartition(7), blocks))
    assert {r[:2]: r[2] for r in map(tuple, direct.collect())} == found
