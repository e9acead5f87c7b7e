"""Flattening saved JSON-RPC node responses into typed chain rows.

Bodies are parsed with declared schemas (never inferred); every quantity is
kept as text by the parser and decoded exactly afterwards, so values wider
than 64 bits survive.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from blockscope.functions.hexcodec import hex_to_decimal, hex_to_long
from blockscope.functions.time import utc_date

BLOCK_METHOD = "eth_getBlockByNumber"
RECEIPT_METHOD = "eth_getTransactionReceipt"

_S = T.StringType()

RPC_TRANSACTION = T.StructType([T.StructField(n, _S) for n in (
    "hash", "nonce", "blockHash", "blockNumber", "transactionIndex", "from", "to", "value", "gas",
    "gasPrice", "input")])

RPC_BLOCK = T.StructType([T.StructField(n, _S) for n in (
    "number", "hash", "parentHash", "nonce", "miner", "difficulty", "totalDifficulty", "size",
    "extraData", "gasLimit", "gasUsed", "timestamp")] + [
    T.StructField("transactions", T.ArrayType(RPC_TRANSACTION))])

RPC_LOG = T.StructType([T.StructField(n, _S) for n in (
    "logIndex", "transactionIndex", "transactionHash", "blockHash", "blockNumber", "address", "data")] + [
    T.StructField("topics", T.ArrayType(_S))])

RPC_RECEIPT = T.StructType([T.StructField(n, _S) for n in (
    "transactionHash", "transactionIndex", "blockHash", "blockNumber", "cumulativeGasUsed", "gasUsed",
    "contractAddress", "status")] + [T.StructField("logs", T.ArrayType(RPC_LOG))])

RPC_ERROR = T.StructType([T.StructField("code", T.LongType()), T.StructField("message", _S)])


def _envelope(result_type: T.DataType) -> T.StructType:
    return T.StructType([T.StructField("error", RPC_ERROR), T.StructField("result", result_type)])


def classify_responses(responses: DataFrame) -> DataFrame:
    """Add ``problem``: null for a usable body, else 'unparseable', 'error' or 'null_result'."""
    keys = F.json_object_keys("body")
    problem = (F.when(keys.isNull(), "unparseable")
               .when(F.array_contains(keys, "error"), "error")
               .when(~F.array_contains(keys, "result") | F.get_json_object("body", "$.result").isNull(),
                     "null_result"))
    return responses.withColumn("problem", problem)


def usable(responses: DataFrame, method: str, result_schema: T.StructType) -> DataFrame:
    """Responses of ``method`` whose body is a JSON object with a non-null object ``result``, parsed."""
    result_is_object = F.json_object_keys(F.get_json_object("body", "$.result")).isNotNull()
    r = (classify_responses(responses.where(F.col("method") == method))
         .where(F.col("problem").isNull() & result_is_object))
    return r.withColumn("_p", F.from_json("body", _envelope(result_schema))).select(
        "request_id", "fetched_at", F.col("_p.result").alias("result"))


def extract_blocks(responses: DataFrame) -> DataFrame:
    """One typed header row per distinct block hash of the usable full-block responses."""
    b = usable(responses, BLOCK_METHOD, RPC_BLOCK).select("result.*")
    b = b.groupBy("hash").agg(F.first(F.struct(*[c for c in b.columns if c != "hash"])).alias("_b")).select(
        "hash", "_b.*")
    return b.select(
        hex_to_long("number").alias("number"), "hash", F.col("parentHash").alias("parent_hash"), "nonce", "miner",
        hex_to_decimal("difficulty").alias("difficulty"),
        hex_to_decimal("totalDifficulty").alias("total_difficulty"), hex_to_long("size").alias("size"),
        F.col("extraData").alias("extra_data"), hex_to_long("gasLimit").alias("gas_limit"),
        hex_to_long("gasUsed").alias("gas_used"), hex_to_long("timestamp").alias("timestamp"),
        F.when(F.col("transactions").isNull(), F.lit(0)).otherwise(F.size("transactions"))
        .cast("bigint").alias("transaction_count"))


def extract_transactions(responses: DataFrame) -> DataFrame:
    """One typed row per distinct transaction hash nested in the usable full-block responses."""
    t = (usable(responses, BLOCK_METHOD, RPC_BLOCK)
         .select(F.explode("result.transactions").alias("t")).select("t.*"))
    t = t.groupBy("hash").agg(F.first(F.struct(*[c for c in t.columns if c != "hash"])).alias("_t")).select(
        "hash", "_t.*")
    return t.select(
        "hash", hex_to_long("nonce").alias("nonce"), F.col("blockHash").alias("block_hash"),
        hex_to_long("blockNumber").alias("block_number"),
        hex_to_long("transactionIndex").alias("transaction_index"), F.col("from").alias("from_address"),
        F.col("to").alias("to_address"), hex_to_decimal("value").alias("value"), F.col("value").alias("value_hex"),
        hex_to_long("gas").alias("gas"), hex_to_long("gasPrice").alias("gas_price"), "input")


def _receipts_per_hash(responses: DataFrame) -> DataFrame:
    r = usable(responses, RECEIPT_METHOD, RPC_RECEIPT).select("result.*")
    return r.groupBy("transactionHash").agg(
        F.first(F.struct(*[c for c in r.columns if c != "transactionHash"])).alias("_r")).select(
        "transactionHash", "_r.*")


def extract_receipts(responses: DataFrame) -> DataFrame:
    """One typed receipt per distinct transaction hash of the usable receipt responses."""
    r = _receipts_per_hash(responses)
    return r.select(
        F.col("transactionHash").alias("transaction_hash"),
        hex_to_long("transactionIndex").alias("transaction_index"), F.col("blockHash").alias("block_hash"),
        hex_to_long("blockNumber").alias("block_number"),
        hex_to_long("cumulativeGasUsed").alias("cumulative_gas_used"), hex_to_long("gasUsed").alias("gas_used"),
        F.col("contractAddress").alias("contract_address"), hex_to_long("status").cast("int").alias("status"),
        F.when(F.col("logs").isNull(), F.lit(0)).otherwise(F.size("logs")).cast("bigint").alias("log_count"))


def extract_logs(responses: DataFrame) -> DataFrame:
    """One typed row per event log nested in the usable receipt responses (one response per hash)."""
    lg = _receipts_per_hash(responses).select(F.explode("logs").alias("l")).select("l.*")
    return lg.select(
        F.col("transactionHash").alias("transaction_hash"), hex_to_long("logIndex").alias("log_index"),
        hex_to_long("transactionIndex").alias("transaction_index"), F.col("blockHash").alias("block_hash"),
        hex_to_long("blockNumber").alias("block_number"), "address", "data",
        F.coalesce(F.col("topics"), F.array().cast("array<string>")).alias("topics"))


def response_errors(responses: DataFrame) -> DataFrame:
    """Unusable saved responses, one row per request id, with the node's error code and message."""
    r = classify_responses(responses).where(F.col("problem").isNotNull())
    err = F.from_json("body", _envelope(_S)).getField("error")
    r = r.withColumn("_e", F.when(F.col("problem") == "error", err))
    return r.groupBy("request_id").agg(
        F.min_by(F.struct("method", "fetched_at", "problem", "_e"), F.col("fetched_at")).alias("_r")).select(
        "request_id", F.col("_r.method").alias("method"), F.col("_r.fetched_at").alias("fetched_at"),
        F.col("_r.problem").alias("problem"), F.col("_r._e.code").alias("error_code"),
        F.col("_r._e.message").alias("error_message"))


def reconcile(rpc_blocks: DataFrame, rpc_transactions: DataFrame, blocks: DataFrame,
              transactions: DataFrame) -> DataFrame:
    """Check each decoded block against the loaded headers and transactions."""
    decoded = rpc_blocks.select("number", "hash", F.col("transaction_count").alias("rpc_tx_count"))
    headers = blocks.select(F.col("number").alias("_n"), F.col("hash").alias("_h"))
    by_number = (decoded.join(headers, decoded["number"] == headers["_n"], "left")
                 .groupBy("number", "hash", "rpc_tx_count").agg(
                     F.count("_n").alias("header_rows"),
                     F.max((F.col("_h") == F.col("hash")).cast("int")).alias("_match")))
    loaded = (transactions.select("block_hash", "hash").distinct()
              .join(decoded.select(F.col("hash").alias("block_hash")), "block_hash", "left_semi")
              .groupBy("block_hash").agg(F.count(F.lit(1)).alias("loaded_tx")))
    missing = (rpc_transactions.select("block_hash", "hash")
               .join(transactions.select("hash"), "hash", "left_anti")
               .groupBy("block_hash").agg(F.count(F.lit(1)).alias("missing_tx")))
    out = (by_number.join(loaded, by_number["hash"] == loaded["block_hash"], "left").drop("block_hash")
           .join(missing, by_number["hash"] == missing["block_hash"], "left").drop("block_hash"))
    return out.select("number", "hash", F.col("header_rows").cast("bigint"),
                      F.when(F.col("header_rows") > 0, F.col("_match") == 1).alias("hash_match"),
                      "rpc_tx_count", F.coalesce("loaded_tx", F.lit(0)).cast("bigint").alias("loaded_tx"),
                      F.coalesce("missing_tx", F.lit(0)).cast("bigint").alias("missing_tx"))


def with_block_date(df: DataFrame, seconds_col: str = "timestamp") -> DataFrame:
    """Add the UTC ``block_date`` used to lay extracted rows out in date folders."""
    return df.withColumn("block_date", utc_date(F.col(seconds_col)))


# Reference SQL (DuckDB) over the raw ``rpc_responses`` view.
def _sql_long(x: str) -> str:
    return f"CASE WHEN regexp_full_match({x}, '0[xX][0-9a-fA-F]+') THEN TRY_CAST('0x' || substr({x}, 3) AS BIGINT) END"


def _sql_wide(x: str) -> str:
    v = f"TRY_CAST('0x' || substr({x}, 3) AS UHUGEINT)"
    return (f"CASE WHEN regexp_full_match({x}, '0[xX][0-9a-fA-F]+') AND {v} <= "
            f"99999999999999999999999999999999999999::UHUGEINT THEN {v}::DECIMAL(38,0) END")


_CLASSIFIED = """(SELECT *, CASE
    WHEN NOT COALESCE(json_valid(body) AND json_type(CASE WHEN json_valid(body) THEN body ELSE '0' END) = 'OBJECT', false)
        THEN 'unparseable'
    WHEN list_contains(json_keys(body), 'error') THEN 'error'
    WHEN COALESCE(json_type(body, '$.result'), 'NULL') <> 'OBJECT' THEN 'null_result' END AS problem,
    CASE WHEN COALESCE(json_valid(body), false) THEN body ELSE '{}' END AS jb
  FROM rpc_responses)"""


def _usable(method: str) -> str:
    return f"(SELECT request_id, fetched_at, json_extract(jb, '$.result') AS r FROM {_CLASSIFIED} " \
           f"WHERE method = '{method}' AND problem IS NULL)"


def _s(path: str, src: str = "r") -> str:
    return f"json_extract_string({src}, '$.{path}')"


_BLOCK_ROWS = f"""(SELECT * EXCLUDE (rn) FROM (
    SELECT r, row_number() OVER (PARTITION BY {_s('hash')} ORDER BY request_id) AS rn FROM {_usable(BLOCK_METHOD)})
    WHERE rn = 1)"""

EXTRACT_BLOCKS_FROM_RPC_SQL = f"""
SELECT {_sql_long(_s('number'))} AS number, {_s('hash')} AS hash, {_s('parentHash')} AS parent_hash,
       {_s('nonce')} AS nonce, {_s('miner')} AS miner, {_sql_wide(_s('difficulty'))} AS difficulty,
       {_sql_wide(_s('totalDifficulty'))} AS total_difficulty, {_sql_long(_s('size'))} AS size,
       {_s('extraData')} AS extra_data, {_sql_long(_s('gasLimit'))} AS gas_limit,
       {_sql_long(_s('gasUsed'))} AS gas_used, {_sql_long(_s('timestamp'))} AS timestamp,
       COALESCE(json_array_length(r, '$.transactions'), 0)::BIGINT AS transaction_count
FROM {_BLOCK_ROWS}
"""

_RPC_TX = f"""(SELECT * EXCLUDE (rn) FROM (
    SELECT t, row_number() OVER (PARTITION BY {_s('hash', 't')}) AS rn
    FROM (SELECT UNNEST(json_extract(r, '$.transactions[*]')) AS t FROM {_usable(BLOCK_METHOD)}))
    WHERE rn = 1)"""

EXTRACT_TRANSACTIONS_FROM_RPC_SQL = f"""
SELECT {_s('hash', 't')} AS hash, {_sql_long(_s('nonce', 't'))} AS nonce, {_s('blockHash', 't')} AS block_hash,
       {_sql_long(_s('blockNumber', 't'))} AS block_number,
       {_sql_long(_s('transactionIndex', 't'))} AS transaction_index, {_s('from', 't')} AS from_address,
       {_s('to', 't')} AS to_address, {_sql_wide(_s('value', 't'))} AS value, {_s('value', 't')} AS value_hex,
       {_sql_long(_s('gas', 't'))} AS gas, {_sql_long(_s('gasPrice', 't'))} AS gas_price, {_s('input', 't')} AS input
FROM {_RPC_TX}
"""

_RECEIPT_ROWS = f"""(SELECT * EXCLUDE (rn) FROM (
    SELECT r, row_number() OVER (PARTITION BY {_s('transactionHash')} ORDER BY request_id) AS rn
    FROM {_usable(RECEIPT_METHOD)}) WHERE rn = 1)"""

EXTRACT_RECEIPTS_FROM_RPC_SQL = f"""
SELECT {_s('transactionHash')} AS transaction_hash, {_sql_long(_s('transactionIndex'))} AS transaction_index,
       {_s('blockHash')} AS block_hash, {_sql_long(_s('blockNumber'))} AS block_number,
       {_sql_long(_s('cumulativeGasUsed'))} AS cumulative_gas_used, {_sql_long(_s('gasUsed'))} AS gas_used,
       {_s('contractAddress')} AS contract_address, {_sql_long(_s('status'))}::INTEGER AS status,
       COALESCE(json_array_length(r, '$.logs'), 0)::BIGINT AS log_count
FROM {_RECEIPT_ROWS}
"""

EXTRACT_LOGS_FROM_RPC_SQL = f"""
SELECT {_s('transactionHash', 'l')} AS transaction_hash, {_sql_long(_s('logIndex', 'l'))} AS log_index,
       {_sql_long(_s('transactionIndex', 'l'))} AS transaction_index, {_s('blockHash', 'l')} AS block_hash,
       {_sql_long(_s('blockNumber', 'l'))} AS block_number, {_s('address', 'l')} AS address, {_s('data', 'l')} AS data,
       COALESCE(CAST(json_extract(l, '$.topics') AS VARCHAR[]), []::VARCHAR[]) AS topics
FROM (SELECT UNNEST(json_extract(r, '$.logs[*]')) AS l FROM {_RECEIPT_ROWS})
"""

RPC_RESPONSE_ERRORS_SQL = f"""
SELECT request_id, arg_min(method, fetched_at) AS method, MIN(fetched_at) AS fetched_at,
       arg_min(problem, fetched_at) AS problem,
       arg_min(CASE WHEN problem = 'error' THEN TRY_CAST(json_extract_string(jb, '$.error.code') AS BIGINT) END,
               fetched_at) AS error_code,
       arg_min(CASE WHEN problem = 'error' THEN json_extract_string(jb, '$.error.message') END, fetched_at)
           AS error_message
FROM {_CLASSIFIED} WHERE problem IS NOT NULL GROUP BY request_id
"""

RPC_EXPORT_RECONCILIATION_SQL = f"""
WITH d AS ({EXTRACT_BLOCKS_FROM_RPC_SQL}),
t AS ({EXTRACT_TRANSACTIONS_FROM_RPC_SQL}),
h AS (SELECT d.number, d.hash, COUNT(b.number) AS header_rows,
             MAX(CASE WHEN b.hash = d.hash THEN 1 ELSE 0 END) AS m
      FROM d LEFT JOIN blocks b ON b.number = d.number GROUP BY d.number, d.hash),
l AS (SELECT block_hash, COUNT(DISTINCT hash) AS loaded FROM transactions GROUP BY block_hash),
x AS (SELECT block_hash, COUNT(*) AS missing FROM t WHERE hash NOT IN (SELECT hash FROM transactions)
      GROUP BY block_hash)
SELECT d.number, d.hash, h.header_rows::BIGINT AS header_rows,
       CASE WHEN h.header_rows > 0 THEN h.m = 1 END AS hash_match, d.transaction_count AS rpc_tx_count,
       COALESCE(l.loaded, 0)::BIGINT AS loaded_tx, COALESCE(x.missing, 0)::BIGINT AS missing_tx
FROM d JOIN h ON h.hash = d.hash LEFT JOIN l ON l.block_hash = d.hash LEFT JOIN x ON x.block_hash = d.hash
"""
