"""Declared constraints that plain Parquet does not enforce: not-null columns and unique keys."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Columns declared NOT NULL per raw chain table.
NOT_NULL = {
    "blocks": ("number", "hash", "miner", "timestamp"),
    "transactions": ("hash", "nonce", "block_number", "from_address", "value", "gas", "gas_price"),
    "receipts": ("transaction_hash", "block_number", "status"),
    "logs": ("transaction_hash", "block_number", "log_index", "address"),
}

#: Declared unique key per raw chain table.
UNIQUE_KEY = {
    "blocks": ("number",),
    "transactions": ("hash",),
    "receipts": ("transaction_hash",),
    "logs": ("block_number", "log_index"),
}


def constraint_violations(tables: dict[str, DataFrame]) -> DataFrame:
    """One row per declared check with its violation count (and extra rows for key checks).

    Each table is scanned once for all its null checks; each key check is one
    grouped count with map-side combining, so a hot key costs one row per partition.
    """
    out = None
    for name, df in tables.items():
        cols = NOT_NULL[name]
        nulls = df.agg(*[F.count_if(F.col(c).isNull()).alias(c) for c in cols])
        stacked = nulls.select(F.explode(F.array(*[
            F.struct(F.lit(c).alias("column_name"), F.col(c).cast("bigint").alias("violations")) for c in cols
        ])).alias("s")).select(
            F.lit(name).alias("table_name"), "s.column_name", F.lit("not_null").alias("check_name"),
            "s.violations", F.lit(None).cast("bigint").alias("extra_rows"))
        key = UNIQUE_KEY[name]
        present = F.lit(True)
        for c in key:
            present = present & F.col(c).isNotNull()
        dup = (df.where(present).groupBy(*key).agg(F.count(F.lit(1)).alias("n")).where(F.col("n") > 1)
               .agg(F.count(F.lit(1)).cast("bigint").alias("violations"),
                    F.coalesce(F.sum(F.col("n") - 1), F.lit(0)).cast("bigint").alias("extra_rows")))
        keyed = dup.select(F.lit(name).alias("table_name"), F.lit(",".join(key)).alias("column_name"),
                           F.lit("unique_key").alias("check_name"), "violations", "extra_rows")
        part = stacked.unionByName(keyed)
        out = part if out is None else out.unionByName(part)
    return out


def _constraint_violations_sql() -> str:
    parts = []
    for table, cols in NOT_NULL.items():
        for c in cols:
            parts.append(f"SELECT '{table}' AS table_name, '{c}' AS column_name, 'not_null' AS check_name, "
                         f"COUNT(*) FILTER (WHERE {c} IS NULL)::BIGINT AS violations, NULL::BIGINT AS extra_rows "
                         f"FROM {table}")
        key = UNIQUE_KEY[table]
        present = " AND ".join(f"{c} IS NOT NULL" for c in key)
        parts.append(f"SELECT '{table}', '{','.join(key)}', 'unique_key', COUNT(*)::BIGINT, "
                     f"COALESCE(SUM(n - 1), 0)::BIGINT FROM (SELECT {', '.join(key)}, COUNT(*) AS n FROM {table} "
                     f"WHERE {present} GROUP BY {', '.join(key)} HAVING COUNT(*) > 1)")
    return "\nUNION ALL\n".join(parts)


#: Reference SQL (DuckDB) for :func:`constraint_violations` over the four raw chain tables.
CHAIN_CONSTRAINT_VIOLATIONS_SQL = _constraint_violations_sql()
