"""Loading a whole chain export, all seven tables, into a warehouse that may already hold data."""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from blockscope.plans.export import JSON_TABLES
from blockscope.plans.lake import CSV_READ_OPTIONS
from blockscope.plans.loading import new_run_id
from blockscope.plans.tables import (BLOCKS_TABLE, CONTRACTS_TABLE, LOAD_ERRORS_TABLE, LOGS_TABLE, RECEIPTS_TABLE,
                                     TOKEN_TRANSFERS_TABLE, TOKENS_TABLE, TRANSACTIONS_TABLE, TableSpec, Warehouse)

#: The exported folders and the tables that they are loaded into.
TABLES = {"blocks": BLOCKS_TABLE, "transactions": TRANSACTIONS_TABLE, "receipts": RECEIPTS_TABLE, "logs": LOGS_TABLE,
          "token_transfers": TOKEN_TRANSFERS_TABLE, "contracts": CONTRACTS_TABLE, "tokens": TOKENS_TABLE}

#: Columns that are read from a CSV file at most.
MOST_COLUMNS = 100

#: Stamped when a row is loaded, not exported.
LOAD_TIME = "ingested_at"

REPORT = "table_name string, exported bigint, rejected bigint, added bigint, replaced bigint, stored bigint"


def _csv_by_name(wh: Warehouse, folder: str, columns: list[T.StructField]) -> DataFrame:
    """Every row as text under the names in its own file's header line, whatever their order or number.

    Columns that a file lacks are null. Each file is read by one task, so its header is its first row.
    """
    names = [f"c{i}" for i in range(MOST_COLUMNS)]
    rows = (wh.spark.read.schema(", ".join(f"{n} string" for n in names))
            .options(**{**CSV_READ_OPTIONS, "header": "false", "recursiveFileLookup": "true"}).csv(folder)
            .select(F.col("_metadata.file_path").alias("_file"), F.monotonically_increasing_id().alias("_id"),
                    F.array(*names).alias("_fields")))
    headers = rows.groupBy("_file").agg(F.min("_id").alias("_first"), F.min_by("_fields", "_id").alias("_names"))
    return rows.join(headers, "_file").where(F.col("_id") > F.col("_first")).select("_file", *[
        F.get("_fields", (F.array_position("_names", f.name) - 1).cast("int")).alias(f.name) for f in columns])


def read_exported(wh: Warehouse, folder: str, name: str) -> DataFrame:
    """One exported table's typed rows, with ``_file``, ``_row`` as text and, for rows that can't be loaded, ``_problem``.

    A row is rejected if a key column is null or a value does not fit its column's type. A table without any
    file has no rows.
    """
    spec = TABLES[name]
    columns = [f for f in spec.schema.fields if f.name != LOAD_TIME]
    try:
        if name in JSON_TABLES:
            raw = (wh.spark.read.schema(T.StructType(columns)).option("recursiveFileLookup", "true")
                   .json(f"{folder}/{name}").select(F.col("_metadata.file_path").alias("_file"), "*"))
        else:
            raw = _csv_by_name(wh, f"{folder}/{name}", columns)
    except AnalysisException as missing:
        if missing.getCondition() != "PATH_NOT_FOUND":
            raise
        text = [T.StructField(f.name, f.dataType if name in JSON_TABLES else T.StringType()) for f in columns]
        raw = wh.spark.createDataFrame([], T.StructType([T.StructField("_file", T.StringType()), *text]))

    def typed(field: T.StructField) -> Column:
        return F.col(field.name).try_cast(field.dataType)

    def problem(column: str, why: str) -> Column:
        return F.struct(F.lit(column).alias("column"), F.col(column).cast("string").alias("value"), F.lit(why).alias("why"))

    problems = [F.when(F.col(f.name).isNotNull() & typed(f).isNull(), problem(f.name, "bad_value")) for f in columns]
    problems += [F.when(F.col(k).isNull(), problem(k, "null_key")) for k in spec.key]
    return raw.select("_file", F.coalesce(*problems).alias("_problem"), F.to_json(F.struct(
        *[F.col(f.name) for f in columns])).alias("_row"), *[typed(f).alias(f.name) for f in columns])


def _quarantine(wh: Warehouse, rejected: DataFrame, spec: TableSpec, run_id: int) -> None:
    """Keep rejected rows as text with their file, column and reason."""
    types = F.create_map(*[F.lit(x) for f in spec.schema.fields for x in (f.name, f.dataType.simpleString())])
    places = F.create_map(*[F.lit(x) for i, f in enumerate(spec.schema.fields) for x in (f.name, i + 1)])
    column = F.col("_problem.column")
    wh.append(LOAD_ERRORS_TABLE, rejected.select(
        F.current_timestamp().cast("timestamp_ntz").alias("starttime"), F.lit(run_id).cast("bigint").alias("query"),
        F.col("_file").alias("filename"), F.lit(None).cast("bigint").alias("line_number"), column.alias("colname"),
        types[column].alias("type"), places[column].alias("position"), F.col("_row").alias("raw_line"),
        F.col("_problem.value").alias("raw_field_value"),
        F.col("_problem.why").alias("err_reason")))


def load_chain_export(wh: Warehouse, folder: str) -> DataFrame:
    """Load everything that a chain export wrote below ``folder``; returns one row of counts per table.

    An exported row takes the place of all stored rows with its key, or is added if there are none; all other
    stored rows stay. Readers see each table before or after the load, never in between, and loading the same
    export again changes nothing but the load time. Rejected rows go to the quarantine table.
    """
    run_id, report = new_run_id(), []
    for name, spec in TABLES.items():
        wh.ensure(spec)
        rows = read_exported(wh, folder, name).checkpoint(eager=True)
        good, bad = rows.where(F.col("_problem").isNull()), rows.where(F.col("_problem").isNotNull())
        exported, rejected = rows.count(), bad.count()
        if rejected:
            _quarantine(wh, bad, spec, run_id)
        if LOAD_TIME in spec.columns:
            good = good.withColumn(LOAD_TIME, F.current_timestamp().cast("timestamp_ntz"))
        before = wh.stored_rows(spec, good).select(*spec.key).checkpoint(eager=True)
        added = good.join(before, list(spec.key), "left_anti").count()
        wh.upsert(spec, good.select(*spec.columns))
        report.append((name, exported, rejected, added, before.count(), wh.read(spec).count()))
    return wh.spark.createDataFrame(report, REPORT)
