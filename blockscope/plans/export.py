"""Exporting saved node responses to the lake: all chain tables, as files per table and block date."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from blockscope.functions.time import utc_date
from blockscope.operators import tokens
from blockscope.plans.lake import CSV_READ_OPTIONS, CSV_WRITE_OPTIONS, read_by_date, write_by_date
from blockscope.sources import rpc

#: The column of each exported table that holds its rows' block number.
BLOCK_COLUMNS = {"blocks": "number", "transactions": "block_number", "receipts": "block_number",
                 "logs": "block_number", "token_transfers": "block_number", "contracts": "block_number",
                 "tokens": "first_block"}

#: Tables with list columns, which CSV cannot hold.
JSON_TABLES = ("logs",)


def export_chain(spark: SparkSession, responses: DataFrame, contract_code: DataFrame, token_metadata: DataFrame,
                 path: str) -> dict[str, DataFrame]:
    """Write the seven chain tables below ``path`` and return them as read back from their files.

    A table lies in ``path/<table>/block_date=<date>``, where the date is that of the earliest extracted
    header with the row's block number; rows without one share the null folder. Running again replaces the
    files of the dates it writes and leaves other dates alone. Token and contract tables are derived from
    the exported logs and receipts, so that they agree with them.
    """
    blocks = rpc.extract_blocks(responses).checkpoint(eager=True)
    dates = blocks.groupBy(F.col("number").alias("_number")).agg(utc_date(F.min("timestamp")).alias("block_date"))

    def export(name: str, rows: DataFrame) -> DataFrame:
        dated = rows.join(dates, rows[BLOCK_COLUMNS[name]] == dates["_number"], "left").drop("_number")
        is_json = name in JSON_TABLES
        fmt, folder = "json" if is_json else "csv", f"{path}/{name}"
        # The remaining columns split a block that holds a large share of all rows.
        order = (BLOCK_COLUMNS[name], *[f.name for f in rows.schema.fields if isinstance(f.dataType, T.StringType)][:1])
        write_by_date(dated, folder, fmt, order_cols=order, **({} if is_json else CSV_WRITE_OPTIONS))
        return read_by_date(spark, folder, dated.schema, fmt, **({} if is_json else CSV_READ_OPTIONS))

    out = {"blocks": export("blocks", blocks),
           "transactions": export("transactions", rpc.extract_transactions(responses)),
           "receipts": export("receipts", rpc.extract_receipts(responses)),
           "logs": export("logs", rpc.extract_logs(responses))}
    out["token_transfers"] = export("token_transfers", tokens.extract_token_transfers(out["logs"].drop("block_date")))
    out["contracts"] = export("contracts", tokens.extract_contracts(out["receipts"], contract_code))
    out["tokens"] = export("tokens", tokens.extract_tokens(out["token_transfers"], token_metadata))
    return out


def exported_rows(tables: dict[str, DataFrame]) -> DataFrame:
    """Rows and block range of each exported table and date."""
    counts = [rows.groupBy("block_date").agg(
        F.count(F.lit(1)).alias("rows"), F.min(BLOCK_COLUMNS[name]).alias("first_block"),
        F.max(BLOCK_COLUMNS[name]).alias("last_block")).select(F.lit(name).alias("table_name"), "*")
        for name, rows in tables.items()]
    return reduce(DataFrame.unionByName, counts)
