"""Publishing and keeping tables current: upserts, whole replacement, and agreement between run kinds."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from blockscope.catalog import read_table
from blockscope.operators.metrics import block_metrics, daily_metrics
from blockscope.plans import maintenance
from blockscope.plans.tables import BLOCK_TABLE, BLOCKS_TABLE, DAY_TABLE, TRANSACTIONS_TABLE, Warehouse
from tests.compare import rows_of_spark


@pytest.fixture(scope="module")
def chain(spark, sf001):
    return read_table(spark, sf001, "transactions"), read_table(spark, sf001, "blocks")


def test_upsert_replaces_adds_and_keeps_neighbours(spark, chain):
    tx, _ = chain
    wh = Warehouse(spark, block_bucket=40)
    full = block_metrics(tx)
    wh.replace(BLOCK_TABLE, full)
    before = {r["block_number"]: r for r in wh.read(BLOCK_TABLE).collect()}
    some = sorted(before)[:3]
    changed = full.where(F.col("block_number").isin(some)).withColumn("transactions_cnt", F.lit(999).cast("bigint"))
    new_key = full.limit(1).withColumn("block_number", F.lit(10 ** 12).cast("bigint"))
    wh.upsert(BLOCK_TABLE, changed.unionByName(new_key))
    after = {r["block_number"]: r for r in wh.read(BLOCK_TABLE).collect()}
    assert len(after) == len(before) + 1
    assert all(after[k]["transactions_cnt"] == 999 for k in some)
    assert all(after[k] == before[k] for k in before if k not in some)
    snapshot = rows_of_spark(wh.read(BLOCK_TABLE))
    wh.upsert(BLOCK_TABLE, changed.unionByName(new_key))
    assert rows_of_spark(wh.read(BLOCK_TABLE)) == snapshot
    assert wh.upsert(BLOCK_TABLE, full.where(F.lit(False))) == 0
    assert rows_of_spark(wh.read(BLOCK_TABLE)) == snapshot


def test_failed_replacement_leaves_old_table_readable(spark, chain):
    tx, _ = chain
    wh = Warehouse(spark)
    wh.replace(BLOCK_TABLE, block_metrics(tx))
    n = spark.table(BLOCK_TABLE.name).count()
    bad = block_metrics(tx).withColumn("transactions_cnt", F.assert_true(F.lit(False)).cast("bigint"))
    with pytest.raises(Exception):
        wh.replace(BLOCK_TABLE, bad)
    assert spark.table(BLOCK_TABLE.name).count() == n


def test_refresh_twice_and_rerun_increment_change_nothing(spark, chain):
    tx, blocks = chain
    wh = Warehouse(spark)
    first = rows_of_spark(maintenance.refresh(wh, tx, blocks))
    assert rows_of_spark(maintenance.refresh(wh, tx, blocks)) == first
    maintenance.increment(wh, tx, blocks, "2019-02-10")
    once = rows_of_spark(wh.read(DAY_TABLE)), rows_of_spark(wh.read(BLOCK_TABLE))
    maintenance.increment(wh, tx, blocks, "2019-02-10")
    assert (rows_of_spark(wh.read(DAY_TABLE)), rows_of_spark(wh.read(BLOCK_TABLE))) == once


def test_backfill_from_nothing_equals_refresh(spark, chain):
    tx, blocks = chain
    wh = Warehouse(spark)
    maintenance.backfill(wh, tx, blocks, "2019-01-01", "2019-03-31")
    assert rows_of_spark(wh.read(DAY_TABLE)) == rows_of_spark(daily_metrics(blocks, block_metrics(tx)))


def test_replay_equals_backfill_and_repair_equals_refresh(spark, chain):
    tx, blocks = chain
    cutoff = "2019-02-20 00:00:00"
    results = []
    for run in ("backfill", "replay"):
        wh = Warehouse(spark)
        maintenance.refresh(wh, maintenance.arrived_before(tx, cutoff), maintenance.arrived_before(blocks, cutoff))
        getattr(maintenance, run)(wh, tx, blocks, "2019-02-20", "2019-02-24")
        results.append(rows_of_spark(wh.read(DAY_TABLE)))
    assert results[0] == results[1]
    wh = Warehouse(spark)
    maintenance.refresh(wh, maintenance.arrived_before(tx, cutoff), maintenance.arrived_before(blocks, cutoff))
    maintenance.repair(wh, tx, blocks, cutoff)
    assert rows_of_spark(wh.read(DAY_TABLE)) == rows_of_spark(daily_metrics(blocks, block_metrics(tx)))


def test_stale_key_survives_increment_until_refresh(spark, chain):
    tx, blocks = chain
    wh = Warehouse(spark)
    maintenance.refresh(wh, tx, blocks)
    some_block = tx.select("block_number").first()[0]
    without = tx.where(F.col("block_number") != some_block)
    day = blocks.where(F.col("number") == some_block).select("timestamp").first()[0]
    import datetime as dt
    ds = dt.datetime.fromtimestamp(day, dt.timezone.utc).date().isoformat()
    maintenance.increment(wh, without, blocks, ds)
    assert wh.read(BLOCK_TABLE).where(F.col("block_number") == some_block).count() == 1
    maintenance.refresh(wh, without, blocks)
    assert wh.read(BLOCK_TABLE).where(F.col("block_number") == some_block).count() == 0


def test_create_like_and_drop(spark, chain):
    tx, _ = chain
    wh = Warehouse(spark)
    staging = wh.create_like(BLOCK_TABLE, "ethereum.aggregate_transaction_metrics_by_block_tmp")
    assert spark.table(staging.name).count() == 0
    assert spark.table(staging.name).schema == spark.createDataFrame([], BLOCK_TABLE.schema).schema
    wh.upsert(staging, block_metrics(tx))
    assert wh.read(staging).count() == block_metrics(tx).count()
    wh.drop(staging)
    assert not spark.catalog.tableExists(staging.name)
    assert not wh.exists(staging)


def test_upsert_moves_a_key_between_partitions_without_the_dynamic_overwrite_setting(spark):
    """A hash re-delivered for a block in another partition is stored once; carried rows stay."""
    import decimal

    from blockscope.plans.tables import TRANSACTIONS_TABLE, Warehouse
    from blockscope.schemas import TRANSACTIONS
    import datetime as dt

    assert spark.conf.get("spark.sql.sources.partitionOverwriteMode").upper() == "STATIC"

    def row(tx_hash, block, hour):
        one = decimal.Decimal(1)
        return (tx_hash, 0, "0xb", block, 0, "0xa", "0xc", one, 1, 1, "0x", dt.datetime(2019, 1, 1, hour))

    wh = Warehouse(spark, block_bucket=10)
    wh.upsert(TRANSACTIONS_TABLE, spark.createDataFrame([row("h1", 1, 1), row("h2", 2, 1), row("h3", 55, 1)],
                                                        TRANSACTIONS))
    wh.upsert(TRANSACTIONS_TABLE, spark.createDataFrame([row("h1", 31, 2), row("h3", 56, 2)], TRANSACTIONS))
    stored = {(r["hash"], r["block_number"]) for r in wh.read(TRANSACTIONS_TABLE).collect()}
    assert stored == {("h1", 31), ("h2", 2), ("h3", 56)}
    wh.upsert(TRANSACTIONS_TABLE, spark.createDataFrame([row("h2", 33, 3)], TRANSACTIONS))
    stored = {(r["hash"], r["block_number"]) for r in wh.read(TRANSACTIONS_TABLE).collect()}
    assert stored == {("h1", 31), ("h2", 33), ("h3", 56)}


def test_a_failed_partition_write_loses_no_stored_row(spark):
    """An upsert whose write fails midway leaves every stored row readable, and a rerun completes it."""
    import pytest
    from pyspark.sql import functions as F

    from blockscope.plans.tables import BLOCK_TABLE, Warehouse

    wh = Warehouse(spark, block_bucket=10)
    columns = [f.name for f in BLOCK_TABLE.schema.fields]
    rows = spark.range(30).select(*[F.col("id").cast(f.dataType).alias(f.name) for f in BLOCK_TABLE.schema.fields])
    wh.upsert(BLOCK_TABLE, rows)
    broken = rows.withColumn(columns[1], F.raise_error(F.lit("lost executor")).cast("bigint"))
    with pytest.raises(Exception):
        wh.replace_partitions(BLOCK_TABLE, wh._with_partition(BLOCK_TABLE, broken), {0, 1})
    assert wh.read(BLOCK_TABLE).count() == 30
    wh.upsert(BLOCK_TABLE, rows.where("block_number < 3"))
    assert wh.read(BLOCK_TABLE).count() == 30


def test_a_warehouse_opens_by_its_location_when_the_catalog_has_forgotten_it(spark, chain, tmp_path):
    tx, blocks = chain
    location = str(tmp_path / "warehouse")
    wh = Warehouse(spark, location, block_bucket=40)
    maintenance.start_warehouse(wh, tx, blocks, "2019-03-25 02:00:00")
    maintenance.scheduled_run(wh, tx, blocks, "2019-03-25")
    specs = (BLOCK_TABLE, DAY_TABLE, TRANSACTIONS_TABLE, BLOCKS_TABLE)
    stored = [rows_of_spark(wh.read(s)) for s in specs]
    for spec in specs:
        backing = wh.backing(spec)
        spark.sql(f"DROP VIEW {spec.name}")
        spark.sql(f"DROP TABLE {backing}")
    again = Warehouse(spark, location, block_bucket=40)
    assert [rows_of_spark(again.read(s)) for s in specs] == stored
    maintenance.scheduled_run(again, tx, blocks, "2019-03-25")
    assert [rows_of_spark(again.read(s)) for s in specs] == stored
    assert not Warehouse(spark, str(tmp_path / "other")).exists(DAY_TABLE)


def test_an_emptied_partition_stays_empty_when_rows_are_added(spark):
    """Rows that left a partition do not return with the next append to it."""
    wh = Warehouse(spark, block_bucket=10)
    rows = spark.range(20).select(*[F.col("id").cast(f.dataType).alias(f.name) for f in BLOCK_TABLE.schema.fields])
    wh.replace(BLOCK_TABLE, rows)
    wh.replace_partitions(BLOCK_TABLE, wh._with_partition(BLOCK_TABLE, rows.where("false")), {0})
    assert wh.read(BLOCK_TABLE).count() == 10
    wh.append(BLOCK_TABLE, rows.where("block_number = 3"))
    assert wh.read(BLOCK_TABLE).count() == 11


def test_changed_metrics(spark, chain):
    tx, blocks = chain
    daily = daily_metrics(blocks, block_metrics(tx)).persist()
    assert maintenance.changed_metrics(daily, daily).count() == 0
    first = daily.agg(F.min("day")).first()[0]
    fewer = daily.where(F.col("day") != F.lit(str(first)).cast("timestamp_ntz"))
    rows = maintenance.changed_metrics(fewer, daily).collect()
    assert len(rows) == 14 and {r["published"] for r in rows} == {None}
    daily.unpersist()
