"""Declared schemas of every table; data is read and written through these, never inferred."""

from __future__ import annotations

from pyspark.sql import types as T

WEI = T.DecimalType(38, 0)
ETH = T.DecimalType(38, 6)
MONEY = T.DecimalType(38, 6)

BLOCKS = T.StructType([
    T.StructField("number", T.LongType()),
    T.StructField("hash", T.StringType()),
    T.StructField("parent_hash", T.StringType()),
    T.StructField("nonce", T.StringType()),
    T.StructField("miner", T.StringType()),
    T.StructField("difficulty", WEI),
    T.StructField("total_difficulty", WEI),
    T.StructField("size", T.LongType()),
    T.StructField("extra_data", T.StringType()),
    T.StructField("gas_limit", T.LongType()),
    T.StructField("gas_used", T.LongType()),
    T.StructField("timestamp", T.LongType()),
    T.StructField("transaction_count", T.LongType()),
    T.StructField("ingested_at", T.TimestampNTZType()),
])

TRANSACTIONS = T.StructType([
    T.StructField("hash", T.StringType()),
    T.StructField("nonce", T.LongType()),
    T.StructField("block_hash", T.StringType()),
    T.StructField("block_number", T.LongType()),
    T.StructField("transaction_index", T.LongType()),
    T.StructField("from_address", T.StringType()),
    T.StructField("to_address", T.StringType()),
    T.StructField("value", WEI),
    T.StructField("gas", T.LongType()),
    T.StructField("gas_price", T.LongType()),
    T.StructField("input", T.StringType()),
    T.StructField("ingested_at", T.TimestampNTZType()),
])

RECEIPTS = T.StructType([
    T.StructField("transaction_hash", T.StringType()),
    T.StructField("transaction_index", T.LongType()),
    T.StructField("block_hash", T.StringType()),
    T.StructField("block_number", T.LongType()),
    T.StructField("cumulative_gas_used", T.LongType()),
    T.StructField("gas_used", T.LongType()),
    T.StructField("contract_address", T.StringType()),
    T.StructField("root", T.StringType()),
    T.StructField("status", T.IntegerType()),
])

LOGS = T.StructType([
    T.StructField("log_index", T.LongType()),
    T.StructField("transaction_hash", T.StringType()),
    T.StructField("transaction_index", T.LongType()),
    T.StructField("block_hash", T.StringType()),
    T.StructField("block_number", T.LongType()),
    T.StructField("address", T.StringType()),
    T.StructField("data", T.StringType()),
    T.StructField("topics", T.ArrayType(T.StringType())),
])

TOKEN_TRANSFERS = T.StructType([
    T.StructField("token_address", T.StringType()),
    T.StructField("from_address", T.StringType()),
    T.StructField("to_address", T.StringType()),
    T.StructField("value", WEI),
    T.StructField("value_hex", T.StringType()),
    T.StructField("transaction_hash", T.StringType()),
    T.StructField("log_index", T.LongType()),
    T.StructField("block_number", T.LongType()),
])

CONTRACTS = T.StructType([
    T.StructField("address", T.StringType()),
    T.StructField("block_number", T.LongType()),
    T.StructField("bytecode", T.StringType()),
    T.StructField("is_erc20", T.BooleanType()),
])

TOKENS = T.StructType([
    T.StructField("address", T.StringType()),
    T.StructField("first_block", T.LongType()),
    T.StructField("transfers", T.LongType()),
    T.StructField("name", T.StringType()),
    T.StructField("symbol", T.StringType()),
    T.StructField("decimals", T.IntegerType()),
    T.StructField("total_supply", T.StringType()),
])

CONTRACT_CODE = T.StructType([
    T.StructField("address", T.StringType()),
    T.StructField("bytecode", T.StringType()),
    T.StructField("block_number", T.LongType()),
    T.StructField("fetched_at", T.TimestampNTZType()),
])

TOKEN_METADATA = T.StructType([
    T.StructField("address", T.StringType()),
    T.StructField("name", T.StringType()),
    T.StructField("symbol", T.StringType()),
    T.StructField("decimals", T.IntegerType()),
    T.StructField("total_supply", T.StringType()),
    T.StructField("block_number", T.LongType()),
    T.StructField("fetched_at", T.TimestampNTZType()),
])

RPC_RESPONSES = T.StructType([
    T.StructField("request_id", T.LongType()),
    T.StructField("method", T.StringType()),
    T.StructField("params", T.StringType()),
    T.StructField("fetched_at", T.TimestampNTZType()),
    T.StructField("body", T.StringType()),
])

EXPORT_LINES = T.StructType([
    T.StructField("file_name", T.StringType()),
    T.StructField("line_number", T.LongType()),
    T.StructField("line", T.StringType()),
    T.StructField("arrived_at", T.TimestampNTZType()),
])

MARKET_LINES = T.StructType([
    T.StructField("source", T.StringType()),
    T.StructField("file_name", T.StringType()),
    T.StructField("line_number", T.LongType()),
    T.StructField("line", T.StringType()),
])

BLOCK_METRICS = T.StructType([
    T.StructField("block_number", T.LongType()),
    T.StructField("transactions_cnt", T.LongType()),
    T.StructField("new_addresses", T.LongType()),
    T.StructField("unique_senders", T.LongType()),
    T.StructField("unique_receivers", T.LongType()),
    T.StructField("value_transferred_wei", WEI),
    T.StructField("value_transferred_eth", ETH),
    T.StructField("total_gas_provided", T.LongType()),
    T.StructField("avg_gas_price", T.LongType()),
])

DAILY_METRICS = T.StructType([
    T.StructField("day", T.TimestampNTZType()),
    T.StructField("blocks_cnt", T.LongType()),
    T.StructField("unique_miners", T.LongType()),
    T.StructField("median_difficulty", WEI),
    T.StructField("cumulative_difficulty", WEI),
    T.StructField("total_blocksize_bytes", T.LongType()),
    T.StructField("gas_used", T.LongType()),
    T.StructField("transactions_cnt_from_blocks", T.LongType()),
    T.StructField("transactions_cnt", T.LongType()),
    T.StructField("new_addresses", T.LongType()),
    T.StructField("unique_senders", T.LongType()),
    T.StructField("unique_receivers", T.LongType()),
    T.StructField("value_transferred_wei", WEI),
    T.StructField("value_transferred_eth", ETH),
    T.StructField("total_gas_provided", T.LongType()),
])

PRICE_HISTORY = T.StructType([
    T.StructField("day", T.TimestampNTZType()),
    T.StructField("open", MONEY),
    T.StructField("high", MONEY),
    T.StructField("low", MONEY),
    T.StructField("close", MONEY),
    T.StructField("volume", MONEY),
    T.StructField("market_cap", MONEY),
])

NETWORK_HISTORY = T.StructType([
    T.StructField("day", T.TimestampNTZType()),
    T.StructField("tx_volume_usd", MONEY),
    T.StructField("adjusted_tx_volume_usd", MONEY),
    T.StructField("tx_count", T.LongType()),
    T.StructField("marketcap_usd", MONEY),
    T.StructField("price_usd", MONEY),
    T.StructField("exchange_volume_usd", MONEY),
    T.StructField("generated_coins", MONEY),
    T.StructField("fees", MONEY),
    T.StructField("active_addresses", T.LongType()),
    T.StructField("median_tx_value_usd", MONEY),
    T.StructField("median_fee", MONEY),
    T.StructField("average_difficulty", MONEY),
    T.StructField("payment_count", T.LongType()),
    T.StructField("block_size", T.LongType()),
    T.StructField("block_count", T.LongType()),
    T.StructField("nvt", MONEY),
])

SHILLER_PE = T.StructType([
    T.StructField("month", T.TimestampNTZType()),
    T.StructField("value", T.DecimalType(8, 2)),
])

LOAD_ERRORS = T.StructType([
    T.StructField("starttime", T.TimestampNTZType()),
    T.StructField("query", T.LongType()),
    T.StructField("filename", T.StringType()),
    T.StructField("line_number", T.LongType()),
    T.StructField("colname", T.StringType()),
    T.StructField("type", T.StringType()),
    T.StructField("position", T.IntegerType()),
    T.StructField("raw_line", T.StringType()),
    T.StructField("raw_field_value", T.StringType()),
    T.StructField("err_reason", T.StringType()),
])

#: Raw input tables by name, as stored one Parquet dataset each.
SOURCE_TABLES = {
    "blocks": BLOCKS,
    "transactions": TRANSACTIONS,
    "receipts": RECEIPTS,
    "logs": LOGS,
    "contract_code": CONTRACT_CODE,
    "token_metadata": TOKEN_METADATA,
    "rpc_responses": RPC_RESPONSES,
    "export_lines": EXPORT_LINES,
    "market_lines": MARKET_LINES,
}


def column_names(schema: T.StructType) -> list[str]:
    return [f.name for f in schema.fields]
