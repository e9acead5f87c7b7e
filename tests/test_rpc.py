"""Flattening saved node responses: exact hex decoding and classification of unusable bodies."""

from __future__ import annotations

import datetime as dt
import json
from decimal import Decimal

from blockscope.schemas import RPC_RESPONSES
from blockscope.sources import rpc

T0 = dt.datetime(2019, 1, 3)


def _block(number: int, txs: list) -> str:
    return json.dumps({"jsonrpc": "2.0", "id": 1, "result": {
        "number": hex(number), "hash": f"0xb{number}", "parentHash": "0xp", "nonce": "0x01", "miner": "0xm",
        "difficulty": "0xFF", "totalDifficulty": hex(10 ** 30), "size": "0x10", "extraData": "0x",
        "gasLimit": "0x7a1200", "gasUsed": "0x5208", "timestamp": hex(1546300800), "transactions": txs}})


def _tx(h: str, value: str, to):
    return {"hash": h, "nonce": "0x0", "blockHash": "0xb7", "blockNumber": "0x7", "transactionIndex": "0x0",
            "from": "0xf", "to": to, "value": value, "gas": "0x5208", "gasPrice": "0x3b9aca00", "input": "0x"}


def test_blocks_transactions_and_errors(spark):
    rows = [  # made-up node responses
        (1, "eth_getBlockByNumber", "[]", T0, _block(7, [_tx("0xt1", hex(2 ** 70), "0xto"), _tx("0xt2", "0x0", None)])),
        (1, "eth_getBlockByNumber", "[]", T0, _block(7, [_tx("0xt1", hex(2 ** 70), "0xto"), _tx("0xt2", "0x0", None)])),
        (2, "eth_getBlockByNumber", "[]", T0, _block(8, [])),
        (3, "eth_getBlockByNumber", "[]", T0, '{"jsonrpc":"2.0","id":3,"error":{"code":-32000,"message":"header not found"}}'),
        (4, "eth_getBlockByNumber", "[]", T0, '{"jsonrpc":"2.0","id":4,"result":null}'),
        (5, "eth_getBlockByNumber", "[]", T0, _block(9, [])[:60]),
        (6, "eth_getTransactionReceipt", "[]", T0, json.dumps({"result": {
            "transactionHash": "0xt1", "transactionIndex": "0x0", "blockHash": "0xb7", "blockNumber": "0x7",
            "cumulativeGasUsed": "0x5208", "gasUsed": "0x5208", "contractAddress": None, "status": "0x1",
            "logs": [{"logIndex": "0x0", "transactionIndex": "0x0", "transactionHash": "0xt1", "blockHash": "0xb7",
                      "blockNumber": "0x7", "address": "0xa", "data": "0x", "topics": ["0x1", "0x2"]}]}})),
    ]
    df = spark.createDataFrame(rows, RPC_RESPONSES)
    blocks = {r["number"]: r for r in rpc.extract_blocks(df).collect()}
    assert sorted(blocks) == [7, 8]
    assert blocks[7]["transaction_count"] == 2 and blocks[8]["transaction_count"] == 0
    assert blocks[7]["difficulty"] == Decimal(255) and blocks[7]["total_difficulty"] == Decimal(10 ** 30)
    txs = {r["hash"]: r for r in rpc.extract_transactions(df).collect()}
    assert sorted(txs) == ["0xt1", "0xt2"]
    assert txs["0xt1"]["value"] == Decimal(2 ** 70) and txs["0xt1"]["value_hex"] == hex(2 ** 70)
    assert txs["0xt2"]["to_address"] is None and txs["0xt2"]["gas_price"] == 10 ** 9
    errors = {r["request_id"]: r for r in rpc.response_errors(df).collect()}
    assert {k: v["problem"] for k, v in errors.items()} == {3: "error", 4: "null_result", 5: "unparseable"}
    assert errors[3]["error_code"] == -32000 and errors[3]["error_message"] == "header not found"
    receipts = rpc.extract_receipts(df).collect()
    assert [(r["status"], r["log_count"], r["contract_address"]) for r in receipts] == [(1, 1, None)]
    logs = rpc.extract_logs(df).collect()
    assert [(r["log_index"], r["topics"]) for r in logs] == [(0, ["0x1", "0x2"])]
