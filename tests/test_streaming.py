"""Streaming jobs converge on the batch result: repeats, late files, either arrival order, restarts."""

from __future__ import annotations

import datetime as dt
import os
import tempfile
from decimal import Decimal

import pytest

from blockscope.operators.metrics import block_metrics, daily_metrics
from blockscope.plans.tables import BLOCK_TABLE, DAY_TABLE, Warehouse
from blockscope.schemas import BLOCKS, EXPORT_LINES, TRANSACTIONS
from blockscope.streaming import jobs as stream_jobs
from tests.compare import rows_of_spark

DAY = 1548979200  # 2019-02-01 00:00:00 UTC


def _t(hours: float) -> dt.datetime:
    return dt.datetime(2019, 2, 1) + dt.timedelta(hours=hours)


def _block(n, h, ts, count, ingested):
    return (n, h, "0xp", "0x0", f"m{n % 2}", Decimal(10 + n), Decimal(1000 + n), 500, None, 8_000_000, 21000 * count,
            ts, count, ingested)


def _tx(h, n, sender, nonce, value, ingested):
    return (h, nonce, f"b{n}", n, 0, sender, "0xr", Decimal(value), 21000, 7, "0x", ingested)


def _drop(spark, rows, schema, folder, name):
    """Land one file of made-up rows in ``folder``."""
    path = os.path.join(folder, f"_stage_{name}")
    spark.createDataFrame(rows, schema).coalesce(1).write.parquet(path)
    part = [f for f in os.listdir(path) if f.endswith(".parquet")][0]
    os.link(os.path.join(path, part), os.path.join(folder, f"{name}.parquet"))


def test_maintained_tables_equal_batch_result(spark):
    root = tempfile.mkdtemp(prefix="landing-")
    os.makedirs(f"{root}/transactions")
    os.makedirs(f"{root}/blocks")
    # Transactions of block 2 land before its header; block 3's header lands days late; t1 is re-delivered.
    _drop(spark, [_tx("t1", 1, "A", 0, 10, _t(1)), _tx("t2", 2, "B", 0, 20, _t(1))], TRANSACTIONS,
          f"{root}/transactions", "a")
    _drop(spark, [_block(1, "h1", DAY + 10, 1, _t(1))], BLOCKS, f"{root}/blocks", "a")
    checkpoint = tempfile.mkdtemp(prefix="ckpt-")
    wh = Warehouse(spark)
    stream_jobs.maintain_aggregates(spark, wh, root, checkpoint)
    _drop(spark, [_tx("t1", 1, "A", 0, 10, _t(5)), _tx("t3", 3, "C", 1, 5, _t(50))], TRANSACTIONS,
          f"{root}/transactions", "b")
    _drop(spark, [_block(2, "h2", DAY + 20, 1, _t(2)), _block(3, "h3", DAY + 90000, 1, _t(80))], BLOCKS,
          f"{root}/blocks", "b")
    result = stream_jobs.maintain_aggregates(spark, wh, root, checkpoint)   # restart from the checkpoint

    all_tx = spark.createDataFrame([_tx("t1", 1, "A", 0, 10, _t(5)), _tx("t2", 2, "B", 0, 20, _t(1)),
                                    _tx("t3", 3, "C", 1, 5, _t(50))], TRANSACTIONS)
    all_blocks = spark.createDataFrame([_block(1, "h1", DAY + 10, 1, _t(1)), _block(2, "h2", DAY + 20, 1, _t(2)),
                                        _block(3, "h3", DAY + 90000, 1, _t(80))], BLOCKS)
    want = rows_of_spark(daily_metrics(all_blocks, block_metrics(all_tx)))
    assert rows_of_spark(result) == want
    # Processing everything again from a fresh checkpoint (a full replay) changes nothing.
    again = stream_jobs.maintain_aggregates(spark, wh, root, tempfile.mkdtemp(prefix="ckpt-"))
    assert rows_of_spark(again) == want


def test_rows_that_move_leave_no_trace_in_their_old_block_and_day(spark):
    """Made-up reorganisation: t1 moves to another block, t2 to another day, and header h3 to another day."""
    first = [[_tx("t1", 1, "A", 0, 10, _t(1)), _tx("t2", 2, "B", 0, 20, _t(1)), _tx("t3", 3, "C", 0, 30, _t(1))],
             [_block(1, "h1", DAY + 10, 1, _t(1)), _block(2, "h2", DAY + 20, 1, _t(1)), _block(3, "h3", DAY - 10, 1, _t(1)),
              _block(4, "h4", DAY + 90000, 1, _t(1))]]
    second = [[_tx("t1", 2, "A", 0, 10, _t(2)), _tx("t2", 4, "B", 0, 20, _t(2))], [_block(3, "h3", DAY + 180000, 1, _t(2))]]
    latest = [[*second[0], first[0][2]], [*first[1][:2], first[1][3], *second[1]]]
    schemas = TRANSACTIONS, BLOCKS
    want = rows_of_spark(daily_metrics(spark.createDataFrame(latest[1], BLOCKS),
                                       block_metrics(spark.createDataFrame(latest[0], TRANSACTIONS))))
    wh = Warehouse(spark, block_bucket=2)
    stream_jobs.absorb_batch(wh, *map(spark.createDataFrame, first, schemas))
    moved = [spark.createDataFrame(rows, schema) for rows, schema in zip(second, schemas)]
    with pytest.MonkeyPatch.context() as patch:  # the job stops after the raw rows are stored
        patch.setattr(stream_jobs.maintenance, "repair_rows", lambda *_: 1 / 0)
        with pytest.raises(ZeroDivisionError):
            stream_jobs.absorb_batch(wh, *moved)
    for _ in range(2):
        stream_jobs.absorb_batch(wh, *moved)
        assert rows_of_spark(wh.read(DAY_TABLE)) == want
    assert {r[0] for r in wh.read(BLOCK_TABLE).select("block_number").collect()} == {2, 3, 4}


def test_first_seen_dedupe_emits_each_hash_once(spark):
    folder = tempfile.mkdtemp(prefix="tx-landing-")
    _drop(spark, [_tx("t1", 1, "A", 0, 10, _t(1)), _tx("t1", 1, "A", 0, 11, _t(2)), _tx("t2", 1, "A", 1, 1, _t(1))],
          TRANSACTIONS, folder, "a")
    checkpoint = tempfile.mkdtemp(prefix="ckpt-")
    stream_jobs.dedupe_first_seen(spark, folder, checkpoint)
    late = _tx("t3", 1, "A", 2, 3, _t(300))
    _drop(spark, [_tx("t1", 1, "A", 0, 12, _t(30)), (*late[:1], 2 ** 62 + 1, *late[2:])], TRANSACTIONS, folder, "b")
    rows = stream_jobs.dedupe_first_seen(spark, folder, checkpoint).collect()  # a restart from the checkpoint
    out = {r["hash"]: r["value"] for r in rows}
    assert len(rows) == 3 and {r["nonce"] for r in rows} == {0, 1, 2 ** 62 + 1}
    assert out == {"t1": Decimal(10), "t2": Decimal(1), "t3": Decimal(3)}


def test_first_seen_dedupe_counts_a_batch_once_after_a_stop(spark):
    """The job stops after a batch's rows are written and listed, before the stream notes the batch as done."""
    folder, checkpoint = tempfile.mkdtemp(prefix="tx-landing-"), tempfile.mkdtemp(prefix="ckpt-")
    _drop(spark, [_tx(f"t{i}", 1, "A", i, 1, _t(i)) for i in range(50)], TRANSACTIONS, folder, "a")
    stream_jobs.dedupe_first_seen(spark, folder, checkpoint)
    for file in ("0", ".0.crc"):
        os.remove(f"{checkpoint}/commits/{file}")
    _drop(spark, [_tx(f"t{i}", 1, "A", i, 2, _t(100)) for i in range(40, 60)], TRANSACTIONS, folder, "b")
    rows = stream_jobs.dedupe_first_seen(spark, folder, checkpoint).collect()
    assert sorted((r["hash"], int(r["value"])) for r in rows) == sorted((f"t{i}", 1 + (i >= 50)) for i in range(60))


def test_first_seen_dedupe_makes_no_python_call_for_each_hash(spark):
    folder, checkpoint = tempfile.mkdtemp(prefix="tx-landing-"), tempfile.mkdtemp(prefix="ckpt-")
    _drop(spark, [_tx("t1", 1, "A", 0, 10, _t(1))], TRANSACTIONS, folder, "a")
    stream_jobs.dedupe_first_seen(spark, folder, checkpoint)
    state = spark.read.format("state-metadata").load(checkpoint).select("operatorName").distinct().collect()
    assert [r[0] for r in state] == ["stateStoreSave"]


def test_landed_files_upsert_by_hash(spark):
    folder = tempfile.mkdtemp(prefix="files-")
    header = "hash,nonce,block_hash,block_number,transaction_index,from_address,to_address,value,gas,gas_price,input"

    def file(name, arrived, lines):
        rows = [(name, i + 1, t, arrived) for i, t in enumerate([header] + lines)]
        _drop(spark, rows, EXPORT_LINES, folder, name.replace("/", "_"))

    # Made-up export files: the retry re-delivers h1 with a corrected value.
    file("transactions/d/a.csv", _t(1), ["h1,0,b,1,0,f,t,5,21000,1,0x", "h2,0,b,1,1,f,t,6,21000,1,0x", "bad"])
    checkpoint = tempfile.mkdtemp(prefix="ckpt-")
    wh = Warehouse(spark)
    stream_jobs.load_landing_stream(spark, wh, folder, checkpoint)
    file("transactions/d/a_retry.csv", _t(3), ["h1,0,b,1,0,f,t,7,21000,1,0x"])
    out = stream_jobs.load_landing_stream(spark, wh, folder, checkpoint)
    got = {r["hash"]: (r["value"], r["ingested_at"]) for r in out.collect()}
    assert got == {"h1": (Decimal(7), _t(3)), "h2": (Decimal(6), _t(1))}


def test_hourly_stats_reopen_late_hours(spark):
    folder = tempfile.mkdtemp(prefix="blocks-")
    _drop(spark, [_block(1, "h1", DAY + 10, 3, _t(1)), _block(1, "h1", DAY + 10, 3, _t(2))], BLOCKS, folder, "a")
    checkpoint = tempfile.mkdtemp(prefix="ckpt-")
    wh = Warehouse(spark)
    stream_jobs.hourly_block_stats_stream(spark, wh, folder, checkpoint)
    _drop(spark, [_block(2, "h2", DAY + 20, 4, _t(90)), _block(2, "r2", DAY + 3700, 1, _t(91))], BLOCKS, folder, "b")
    out = stream_jobs.hourly_block_stats_stream(spark, wh, folder, checkpoint).orderBy("window_start").collect()
    assert [(r["blocks"], r["header_transactions"]) for r in out] == [(2, 7), (1, 1)]
    assert out[0]["window_end"] - out[0]["window_start"] == dt.timedelta(hours=1)
