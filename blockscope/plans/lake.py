"""Writing to the lake: date-partitioned exports and layouts clustered for range scans."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from blockscope.operators.cleaning import header_times
from blockscope.schemas import TRANSACTIONS


#: Cap on rows per written file, so a very busy date is split into several files.
MAX_RECORDS_PER_FILE = 5_000_000


def write_by_date(df: DataFrame, path: str, fmt: str = "parquet", date_col: str = "block_date",
                  order_cols: tuple[str, ...] = (), **options: str) -> None:
    """Write ``df`` as one folder per ``date_col`` value, replacing only the dates present in ``df``.

    Rows are range-partitioned on the date and then ``order_cols``, so each
    date folder gets few, large files with sorted, nearly disjoint ranges, and
    a date holding a large share of all rows is split over several tasks
    instead of landing in one.
    """
    laid = df.repartitionByRange(date_col, *order_cols).sortWithinPartitions(date_col, *order_cols)
    writer = (laid.write.mode("overwrite").format(fmt).option("maxRecordsPerFile", MAX_RECORDS_PER_FILE)
              .option("partitionOverwriteMode", "dynamic").partitionBy(date_col))
    for key, value in options.items():
        writer = writer.option(key, value)
    writer.save(path)


def read_by_date(spark: SparkSession, path: str, schema: T.StructType, fmt: str = "parquet",
                 **options: str) -> DataFrame:
    """Read date folders back with a declared schema (the partition column included)."""
    reader = spark.read.format(fmt).schema(schema)
    for key, value in options.items():
        reader = reader.option(key, value)
    return reader.load(path)


#: CSV settings for exported files: a header line per file, empty field = null, "" = empty text, text kept exactly.
_EXACT_TEXT = {"header": "true", "escape": '"', "ignoreLeadingWhiteSpace": "false",
               "ignoreTrailingWhiteSpace": "false"}
CSV_WRITE_OPTIONS = {**_EXACT_TEXT, "nullValue": "", "emptyValue": '""'}

#: Readers replace an empty field by the null marker first, so the marker must be a text that no field holds.
CSV_READ_OPTIONS = {**_EXACT_TEXT, "nullValue": "\x00null\x00", "emptyValue": "", "multiLine": "true"}

EXPORTED_TRANSACTION_COLUMNS = [f.name for f in TRANSACTIONS.fields if f.name != "ingested_at"]
EXPORTED_TRANSACTIONS = T.StructType(
    [f for f in TRANSACTIONS.fields if f.name != "ingested_at"] + [T.StructField("block_date", T.DateType())])


def export_transactions_by_day(spark: SparkSession, transactions: DataFrame, blocks: DataFrame,
                               path: str) -> DataFrame:
    """Export every transactions row as CSV under ``block_date=D`` folders and read the files back.

    ``block_date`` is the UTC date of the block's earliest header; rows without
    a header go to the store's null-partition folder. Exact text and digits
    survive the round trip, and null stays distinct from empty text.
    """
    h = header_times(blocks).select(F.col("number").alias("block_number"),
                                    F.col("day").cast("date").alias("block_date"))
    out = transactions.select(*EXPORTED_TRANSACTION_COLUMNS).join(h, "block_number", "left").select(
        *EXPORTED_TRANSACTION_COLUMNS, "block_date")
    write_by_date(out, path, "csv", order_cols=("block_number", "hash"), **CSV_WRITE_OPTIONS)
    return read_by_date(spark, path, EXPORTED_TRANSACTIONS, "csv", **CSV_READ_OPTIONS)


def write_clustered(df: DataFrame, path: str, key: str, files: int | None = None,
                    tiebreak: str | None = None) -> None:
    """Lay rows out so each file holds a sorted, nearly disjoint range of ``key``.

    Parquet keeps per-file and per-row-group min/max statistics, so a range
    filter on ``key`` skips every file outside the range. ``tiebreak`` (a
    column with many values) lets the range partitioner split a single hot
    ``key`` value over several files instead of one task.
    """
    parts = [files] if files else []
    cols = [key] + ([tiebreak] if tiebreak else [])
    (df.repartitionByRange(*parts, *[F.col(c) for c in cols]).sortWithinPartitions(*cols)
     .write.mode("errorifexists").option("maxRecordsPerFile", MAX_RECORDS_PER_FILE).parquet(path))


def clustered_layout_rewrite(spark: SparkSession, transactions: DataFrame, blocks: DataFrame,
                             root: str) -> DataFrame:
    """Rewrite transactions clustered by block number and blocks by timestamp; return transactions read back."""
    write_clustered(transactions, f"{root}/transactions", "block_number", tiebreak="hash")
    write_clustered(blocks, f"{root}/blocks", "timestamp", tiebreak="hash")
    return spark.read.schema(TRANSACTIONS).parquet(f"{root}/transactions")


# Reference SQL (DuckDB): what the exported and re-read files must hold.
EXPORT_TRANSACTIONS_BY_DAY_SQL = """
SELECT x.hash, x.nonce, x.block_hash, x.block_number, x.transaction_index, x.from_address, x.to_address, x.value,
       x.gas, x.gas_price, x.input,
       CAST(TIMESTAMP '1970-01-01' + TO_DAYS(CAST(FLOOR(h.t / 86400) AS INTEGER)) AS DATE) AS block_date
FROM transactions x LEFT JOIN (SELECT number, MIN(timestamp) AS t FROM blocks GROUP BY number) h
  ON h.number = x.block_number
"""

CLUSTERED_LAYOUT_REWRITE_SQL = "SELECT * FROM transactions"
