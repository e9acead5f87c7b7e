"""Exported text comes back exactly, and extraction copes with input that holds nothing usable."""

import datetime as dt
from decimal import Decimal

from blockscope import jobs
from blockscope.schemas import BLOCKS, TRANSACTIONS
from blockscope.session import fresh_dir


def test_exported_text_is_read_back_unchanged(spark):
    # Made-up texts that CSV files easily spoil.
    texts = [" ab ", "two\nlines", 'a "quoted", text', "", None, '""', "back\\slash", "\ttab"]
    when, one = dt.datetime(2019, 1, 1), Decimal(1)
    root = fresh_dir(spark, "exact-text")
    spark.createDataFrame([(f"h{i}", 0, "0xb", 7, i, "0xa", text, one, 1, 1, "0x", when)
                           for i, text in enumerate(texts)], TRANSACTIONS).write.parquet(f"{root}/transactions.parquet")
    header = {"number": 7, "hash": "0xb", "timestamp": 1546300800, "ingested_at": when}
    spark.createDataFrame([tuple(header.get(f.name) for f in BLOCKS.fields)], BLOCKS).write.parquet(f"{root}/blocks.parquet")
    found = {r["hash"]: r["to_address"] for r in jobs.export_transactions_by_day(spark, root).collect()}
    assert found == {f"h{i}": text for i, text in enumerate(texts)}


def test_extraction_without_usable_responses(spark):
    # Made-up node replies: a plain string result is no error, yet holds no block.
    bodies = ['{"result": "0x1"}', '{"result": null}', '{"error": {}}', "{"]
    root = fresh_dir(spark, "no-responses")
    spark.createDataFrame([(i, "eth_getBlockByNumber", "[]", dt.datetime(2019, 1, 1), b) for i, b in enumerate(bodies)],
                          "request_id long, method string, params string, fetched_at timestamp_ntz, body string"
                          ).write.parquet(f"{root}/rpc_responses.parquet")
    assert jobs.extract_blocks_from_rpc(spark, root).count() == 0
    assert jobs.extract_transactions_from_rpc(spark, root).count() == 0
    assert {r["request_id"] for r in jobs.rpc_response_errors(spark, root).collect()} == {1, 2, 3}
