"""Tracing ether forward, compared with one pass over the transactions in chain order."""

from __future__ import annotations

import random

import pytest

from blockscope.catalog import read_table
from blockscope.operators.funds import trace_funds_forward
from blockscope.schemas import RECEIPTS, TRANSACTIONS


def _in_order(transactions, receipts, source=None):
    """The same trace by reading every transaction once, oldest first."""
    failed = {r["transaction_hash"] for r in receipts if r["status"] == 0}
    once = {}
    for t in sorted(transactions, key=lambda t: t["ingested_at"]):
        once.setdefault(t["hash"], t)
    moves = [t for t in once.values() if t["value"] > 0 and t["to_address"] and t["hash"] not in failed]
    if source is None:
        source = min(moves, key=lambda t: (-t["value"], t["hash"]))["from_address"].lower()
    hops, found = {source: 0}, {}
    for t in sorted(moves, key=lambda t: (t["block_number"], t["transaction_index"], t["hash"])):
        sender, receiver = t["from_address"].lower(), t["to_address"].lower()
        if sender in hops and receiver not in hops:
            hops[receiver] = hops[sender] + 1
            found[receiver] = (t["hash"], t["block_number"], sender, hops[receiver])
    return found


def _found(df):
    return {r["address"]: (r["hash"], r["block_number"], r["via_address"], r["hops"]) for r in df.collect()}


def test_loaded_chain(spark, sf001):
    txs, receipts = read_table(spark, sf001, "transactions"), read_table(spark, sf001, "receipts")
    want = _in_order(txs.collect(), receipts.collect())
    assert want and _found(trace_funds_forward(txs, receipts)) == want


@pytest.mark.parametrize("seed", [1, 2])
def test_dense_transfers(spark, seed):
    """Made-up transfers among few addresses, where first receipts are often found late."""
    import datetime as dt

    rng = random.Random(seed)
    rows, receipts = [], []
    for i in range(150):
        a, b = rng.choice("abcdefghijklmnopqrst"), rng.choice("ABCDEFGHIJKLMNOPQRST")
        row = dict.fromkeys(TRANSACTIONS.names)
        row.update(hash=f"0x{i:03d}", block_number=rng.randrange(40), transaction_index=rng.randrange(3),
                   from_address=a, to_address=rng.choice([b, b, b, None]), value=rng.choice([0, 1, 2]),
                   ingested_at=dt.datetime(2019, 1, 1))
        rows.append(row)
        receipt = dict.fromkeys(RECEIPTS.names)
        receipt.update(transaction_hash=row["hash"], status=rng.choice([0, 1, 1, None]))
        receipts.append(receipt)
    from decimal import Decimal
    frame = spark.createDataFrame([tuple(Decimal(r[c]) if c == "value" else r[c] for c in TRANSACTIONS.names)
                                   for r in rows], TRANSACTIONS)
    status = spark.createDataFrame([tuple(r[c] for c in RECEIPTS.names) for r in receipts], RECEIPTS)
    assert _found(trace_funds_forward(frame, status, "A")) == _in_order(rows, receipts, "a")


def test_no_transactions(spark):
    none = trace_funds_forward(spark.createDataFrame([], TRANSACTIONS), spark.createDataFrame([], RECEIPTS))
    assert none.collect() == []
