"""Analysts' and dashboards' SQL over the loaded and aggregate tables by qualified names."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from blockscope.plans.tables import BLOCKS_TABLE, DAY_TABLE, LOGS_TABLE, RECEIPTS_TABLE, TRANSACTIONS_TABLE, Warehouse

#: Raw tables exposed to SQL as ``ethereum.<name>`` views over their files.
RAW_CHAIN_TABLES = ("blocks", "transactions", "receipts", "logs", "contract_code", "token_metadata")

#: An example dashboard query: daily activity valued at the day's close, from a given day on.
DAILY_VALUE_USD_SQL = """
SELECT d.day, d.blocks_cnt, d.transactions_cnt, d.value_transferred_eth, p.close,
       CAST(d.value_transferred_eth * p.close AS DECIMAL(38,6)) AS value_transferred_usd,
       s.value AS shiller_pe
FROM ethereum.aggregate_metrics_by_day d
LEFT JOIN coinmarketcap.ethereum_usd_price_history p ON p.day = d.day
LEFT JOIN multpl.shiller_pe s ON s.month = CAST(trunc(CAST(d.day AS DATE), 'MM') AS TIMESTAMP_NTZ)
WHERE d.day >= :first_day
"""


def expose_raw_tables(wh: Warehouse, root: str) -> None:
    """Register the raw chain files of ``root`` as ``ethereum.*`` views, except tables loaded into ``wh``."""
    wh.create_namespaces()
    loaded = {spec.name for spec in (BLOCKS_TABLE, TRANSACTIONS_TABLE, RECEIPTS_TABLE, LOGS_TABLE) if wh.exists(spec)}
    for name in RAW_CHAIN_TABLES:
        if f"ethereum.{name}" not in loaded:
            wh.spark.sql(f"CREATE OR REPLACE VIEW ethereum.{name} AS "
                         f"SELECT * FROM parquet.`{root.rstrip('/')}/{name}.parquet`")


def table_function(spark: SparkSession, name: str, parameters: str, schema: T.StructType, query: str) -> None:
    """Give a query with parameters a name that the session's SQL can select from."""
    columns = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in schema)
    spark.sql(f"CREATE OR REPLACE TEMPORARY FUNCTION {name}({parameters}) RETURNS TABLE ({columns}) RETURN {query}")


def publish_functions(wh: Warehouse) -> None:
    """Offer the day metrics of a range of dates, both included: ``SELECT * FROM day_metrics_between(first, last)``."""
    table_function(wh.spark, "day_metrics_between", "first_date DATE, last_date DATE", DAY_TABLE.schema, f"""
        SELECT {", ".join(DAY_TABLE.columns)} FROM {DAY_TABLE.name}
        WHERE day >= CAST(first_date AS TIMESTAMP_NTZ) AND day < CAST(date_add(last_date, 1) AS TIMESTAMP_NTZ)""")


def run_sql(spark: SparkSession, text: str, **params) -> DataFrame:
    """Run parameterised SQL (``:name`` markers bound from keyword arguments)."""
    return spark.sql(text, args=params or None)
