"""Resolving repeated deliveries: one row per transaction hash, one header per block number.

All choices are made with grouped ``min_by``/``max_by`` aggregates, which Spark
combines map-side before the shuffle, so a hash delivered millions of times
does not land whole in one task.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from blockscope.functions.time import utc_day

_EARLIEST = _dt.datetime(1, 1, 1)


def pick_per_key(df: DataFrame, keys: list[str], order: Column, latest: bool = True,
                 extra: dict[str, Column] | None = None) -> DataFrame:
    """One row per key: the row with the largest (``latest``) or smallest ``order``; ties any."""
    rest = [c for c in df.columns if c not in keys]
    pick = F.max_by if latest else F.min_by
    aggs = [pick(F.struct(*rest), order).alias("_row")]
    for name, expr in (extra or {}).items():
        aggs.append(expr.alias(name))
    out = df.groupBy(*keys).agg(*aggs)
    return out.select(*keys, *[F.col(f"_row.{c}").alias(c) for c in rest], *(extra or {}).keys())


def _ingest_order() -> Column:
    return F.coalesce(F.col("ingested_at"), F.lit(_EARLIEST).cast("timestamp_ntz"))


def dedupe_transactions(transactions: DataFrame) -> DataFrame:
    """One row per hash, the latest delivery (null ``ingested_at`` counts as earliest), with ``copies``."""
    return pick_per_key(transactions, ["hash"], _ingest_order(), latest=True,
                        extra={"copies": F.count(F.lit(1))})


def first_deliveries(transactions: DataFrame) -> DataFrame:
    """One row per hash: its earliest-ingested row (ties any)."""
    return pick_per_key(transactions, ["hash"], _ingest_order(), latest=False)


def header_times(blocks: DataFrame) -> DataFrame:
    """``number → block_time`` (smallest header timestamp of the number, epoch seconds) and its UTC ``day``.

    One row per block number, so joins on it never multiply transactions.
    """
    return (blocks.groupBy("number").agg(F.min("timestamp").alias("block_time"))
            .withColumn("day", utc_day(F.col("block_time"))))


def with_header_day(df: DataFrame, blocks: DataFrame, number_col: str = "block_number",
                    how: str = "inner") -> DataFrame:
    """Attach ``block_time`` and ``day`` of each row's block; ``inner`` drops rows without a header."""
    h = header_times(blocks).withColumnRenamed("number", "_number")
    return (df.join(h, df[number_col] == h["_number"], how).drop("_number"))


def canonical_blocks(blocks: DataFrame, transactions: DataFrame, extra: tuple[str, ...] = ()) -> DataFrame:
    """One canonical header per block number, dropping orphaned siblings.

    Preference for the hash: one that the next block's ``parent_hash`` names;
    else one that loaded transactions of that number carry as ``block_hash``;
    else the hash of the latest-ingested row. Remaining ties go to the
    smallest hash. The values are those of the latest-ingested row with that hash;
    ``extra`` names further header columns to return. Children and transactions are
    only consulted for numbers with rival hashes.
    """
    cols = ["number", "hash", "parent_hash", "miner", "difficulty", "total_difficulty", "size",
            "gas_used", "timestamp", "transaction_count", "ingested_at", *extra]
    b = blocks.select(*cols)
    per_hash = pick_per_key(b, ["number", "hash"], _ingest_order(), latest=True,
                            extra={"_rows": F.count(F.lit(1))})
    contested = (blocks.groupBy("number").agg(F.min("hash").alias("_a"), F.max("hash").alias("_b"))
                 .where(F.col("_a") != F.col("_b")).select("number"))
    children = (blocks.select((F.col("number") - 1).alias("number"), F.col("parent_hash").alias("hash"))
                .join(contested, "number", "left_semi").distinct().withColumn("_named_by_child", F.lit(1)))
    carried = (transactions.select(F.col("block_number").alias("number"), F.col("block_hash").alias("hash"))
               .join(contested, "number", "left_semi").distinct().withColumn("_carried_by_tx", F.lit(1)))
    scored = (per_hash.join(children, ["number", "hash"], "left")
              .join(carried, ["number", "hash"], "left")
              .fillna(0, ["_named_by_child", "_carried_by_tx"]))
    by_evidence = (F.col("_named_by_child") + F.col("_carried_by_tx")) > 0
    w = Window.partitionBy("number").orderBy(
        F.col("_named_by_child").desc(), F.col("_carried_by_tx").desc(),
        F.when(~by_evidence, _ingest_order()).desc_nulls_last(), F.col("hash").asc())
    ranked = scored.withColumn("_pick", F.row_number().over(w)).withColumn(
        "header_rows", F.sum("_rows").over(Window.partitionBy("number"))).withColumn(
        "rival_hashes", F.count(F.lit(1)).over(Window.partitionBy("number")) - 1)
    return ranked.where(F.col("_pick") == 1).select(*cols, F.col("header_rows").cast("bigint"),
                                                     F.col("rival_hashes").cast("bigint"))


def latest_headers(blocks: DataFrame) -> DataFrame:
    """One row per distinct block hash: its latest-ingested row."""
    return pick_per_key(blocks, ["hash"], _ingest_order(), latest=True)


# Reference SQL (DuckDB) over the raw views.
DEDUPE_TRANSACTIONS_SQL = """
SELECT hash, nonce, block_hash, block_number, transaction_index, from_address, to_address, value, gas,
       gas_price, input, ingested_at, copies
FROM (SELECT *, COUNT(*) OVER (PARTITION BY hash)::BIGINT AS copies,
             row_number() OVER (PARTITION BY hash ORDER BY ingested_at DESC NULLS LAST) AS rn
      FROM transactions)
WHERE rn = 1
"""

CANONICAL_BLOCKS_SQL = """
WITH b AS (SELECT *, coalesce(ingested_at, TIMESTAMP '0001-01-01') AS o FROM blocks),
latest AS (SELECT * EXCLUDE (rn) FROM (
    SELECT *, row_number() OVER (PARTITION BY number, hash ORDER BY o DESC) AS rn FROM b) WHERE rn = 1),
counts AS (SELECT number, hash, COUNT(*) AS c FROM b GROUP BY number, hash),
child AS (SELECT DISTINCT number - 1 AS number, parent_hash AS hash FROM blocks),
carried AS (SELECT DISTINCT block_number AS number, block_hash AS hash FROM transactions),
scored AS (
    SELECT l.*, k.c, CASE WHEN ch.hash IS NULL THEN 0 ELSE 1 END AS pc, CASE WHEN ca.hash IS NULL THEN 0 ELSE 1 END AS tc
    FROM latest l JOIN counts k USING (number, hash)
    LEFT JOIN child ch ON ch.number = l.number AND ch.hash = l.hash
    LEFT JOIN carried ca ON ca.number = l.number AND ca.hash = l.hash),
ranked AS (
    SELECT *, row_number() OVER (PARTITION BY number ORDER BY pc DESC, tc DESC,
                                 CASE WHEN pc + tc = 0 THEN o END DESC NULLS LAST, hash ASC) AS r,
           SUM(c) OVER (PARTITION BY number) AS header_rows, COUNT(*) OVER (PARTITION BY number) - 1 AS rival_hashes
    FROM scored)
SELECT number, hash, parent_hash, miner, difficulty, total_difficulty, size, gas_used, timestamp, transaction_count,
       ingested_at, header_rows::BIGINT AS header_rows, rival_hashes::BIGINT AS rival_hashes
FROM ranked WHERE r = 1
"""
