"""Keeping the block and day tables current: full refresh, daily increment, backfill, replay, repair.

The block table is always written first and the day table is built from the
*stored* block table, so the two steps can be retried independently.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from blockscope.functions.time import day_bounds, parse_cutoff, range_bounds, utc_day
from blockscope.operators.metrics import (BlockRange, block_metrics, block_metrics_between, block_range,
                                          daily_metrics, daily_metrics_between)
from blockscope.plans.tables import BLOCK_TABLE, BLOCKS_TABLE, DAY_TABLE, TRANSACTIONS_TABLE, TableSpec, Warehouse

#: Block numbers are looked up in runs of this many when late rows are absorbed.
NUMBER_RUN = 1_000

#: UTC time of day at which the run for the previous date takes place.
RUN_TIME = "02:00:00"


def refresh(wh: Warehouse, transactions: DataFrame, blocks: DataFrame) -> DataFrame:
    """Rebuild both tables from all history and swap each in whole; returns the published day table.

    Transactions are scanned once: the day table joins the stored block table.
    Publishing creates either table when it does not exist yet.
    """
    wh.replace(BLOCK_TABLE, block_metrics(transactions))
    wh.replace(DAY_TABLE, daily_metrics(blocks, wh.read(BLOCK_TABLE)))
    return wh.snapshot(DAY_TABLE)


def _apply_window(wh: Warehouse, transactions: DataFrame, blocks: DataFrame, rng: BlockRange) -> None:
    wh.upsert(BLOCK_TABLE, block_metrics_between(transactions, rng))
    wh.upsert(DAY_TABLE, daily_metrics_between(blocks, wh.read(BLOCK_TABLE), rng))


def increment(wh: Warehouse, transactions: DataFrame, blocks: DataFrame, ds: str) -> BlockRange:
    """Recompute one UTC date and upsert its block rows, then its day row.

    Only the date's block-number range of transactions is read: the bounds are
    computed first and bound as literals, so the filter reaches the scan.
    Rerunning the same date changes nothing.
    """
    wh.create_tables(BLOCK_TABLE, DAY_TABLE)
    rng = block_range(blocks, *day_bounds(ds))
    _apply_window(wh, transactions, blocks, rng)
    return rng


def backfill(wh: Warehouse, transactions: DataFrame, blocks: DataFrame,
             first_ds: str, last_ds: str) -> BlockRange:
    """Bring a whole date range up to date in one pass: one upsert per table, no loop over days."""
    wh.create_tables(BLOCK_TABLE, DAY_TABLE)
    rng = block_range(blocks, *range_bounds(first_ds, last_ds))
    _apply_window(wh, transactions, blocks, rng)
    return rng


def dates_between(first_ds: str, last_ds: str) -> list[str]:
    first, last = _dt.date.fromisoformat(first_ds), _dt.date.fromisoformat(last_ds)
    return [(first + _dt.timedelta(days=i)).isoformat() for i in range((last - first).days + 1)]


def replay(wh: Warehouse, transactions: DataFrame, blocks: DataFrame,
           first_ds: str, last_ds: str) -> list[BlockRange]:
    """Replay the daily increment once per date, oldest first, as a scheduler's catch-up does."""
    return [increment(wh, transactions, blocks, ds) for ds in dates_between(first_ds, last_ds)]


def arrived_before(df: DataFrame, cutoff) -> DataFrame:
    """Rows ingested strictly before the cutoff: the state an earlier run saw."""
    return df.where(F.col("ingested_at") < F.lit(parse_cutoff(cutoff)))


def arrived_since(df: DataFrame, cutoff) -> DataFrame:
    return df.where(F.col("ingested_at") >= F.lit(parse_cutoff(cutoff)))


def run_time(ds: str) -> str:
    """When the run for date ``ds`` takes place: early on the next day."""
    return f"{_dt.date.fromisoformat(ds) + _dt.timedelta(days=1)} {RUN_TIME}"


def append_arrivals(wh: Warehouse, spec: TableSpec, rows: DataFrame, cutoff) -> None:
    """Append the rows that arrived before ``cutoff`` and after everything stored so far.

    A run takes all rows before its cutoff, so the newest stored arrival marks
    where it ended: a repeated run appends nothing, and a run after a missed
    one catches up.
    """
    wh.ensure(spec)
    newest = wh.read(spec).agg(F.max("ingested_at").cast("string")).first()[0]
    new = arrived_before(rows, cutoff)
    if newest is not None:
        new = new.where(F.col("ingested_at") > F.lit(newest).cast("timestamp_ntz"))
    wh.append(spec, new)


def start_warehouse(wh: Warehouse, transactions: DataFrame, blocks: DataFrame, cutoff) -> None:
    """Store the rows that arrived before ``cutoff`` and build both aggregate tables over them."""
    append_arrivals(wh, TRANSACTIONS_TABLE, transactions, cutoff)
    append_arrivals(wh, BLOCKS_TABLE, blocks, cutoff)
    refresh(wh, wh.read(TRANSACTIONS_TABLE), wh.read(BLOCKS_TABLE))


def scheduled_run(wh: Warehouse, transactions: DataFrame, blocks: DataFrame, ds: str) -> BlockRange:
    """The daily run for ``ds`` on a warehouse that persists: store new arrivals, then increment the date."""
    append_arrivals(wh, TRANSACTIONS_TABLE, transactions, run_time(ds))
    append_arrivals(wh, BLOCKS_TABLE, blocks, run_time(ds))
    return increment(wh, wh.read(TRANSACTIONS_TABLE), wh.read(BLOCKS_TABLE), ds)


def changed_metrics(published: DataFrame, rebuilt: DataFrame) -> DataFrame:
    """Days and metrics whose values differ between two day tables, as exact text; null where a day is missing."""
    def as_text(df: DataFrame, side: str) -> DataFrame:
        return df.select("day", F.struct(*[F.col(c).cast("string").alias(c) for c in names]).alias(side))

    names = [c for c in rebuilt.columns if c != "day"]
    both = as_text(published, "p").join(as_text(rebuilt, "r"), "day", "full_outer")
    each = F.array(*[F.struct(F.lit(c).alias("metric"), F.col(f"p.{c}").alias("published"),
                              F.col(f"r.{c}").alias("rebuilt")) for c in names])
    return (both.select("day", F.inline(each)).where(~F.col("published").eqNullSafe(F.col("rebuilt"))))


def touched_days(blocks: DataFrame, new_blocks: DataFrame, new_transactions: DataFrame) -> DataFrame:
    """UTC days (as dates) that late rows touch: a new header's day, or the day of any header
    (old or new) of a block that received a new transaction."""
    by_header = new_blocks.select(utc_day("timestamp").alias("day"))
    new_numbers = new_transactions.select(F.col("block_number").alias("number")).distinct()
    near = blocks.where(in_number_runs("number", new_numbers)).select("number", "timestamp")
    by_tx = near.join(new_numbers, "number", "left_semi").select(utc_day("timestamp").alias("day"))
    return by_header.unionByName(by_tx).distinct()


def day_spans(days: list[_dt.date]) -> list[tuple[int, int]]:
    """Merge sorted UTC dates into inclusive epoch-second spans of consecutive days."""
    spans: list[tuple[int, int]] = []
    for d in sorted(set(days)):
        start, end = day_bounds(d.isoformat())
        if spans and spans[-1][1] + 1 == start:
            spans[-1] = (spans[-1][0], end)
        else:
            spans.append((start, end))
    return spans


def in_number_runs(column: str, numbers: DataFrame, run: int = NUMBER_RUN) -> Column:
    """A filter on ``column`` that covers ``numbers`` by a few ranges, so scans skip the history between them."""
    known = numbers.where(F.col("number").isNotNull())
    runs = sorted(r[0] for r in known.select(F.floor(F.col("number") / F.lit(run)).alias("r")).distinct().collect())
    spans: list[list[int]] = []
    for r in runs:
        if spans and spans[-1][1] + 1 == r:
            spans[-1][1] = r
        else:
            spans.append([r, r])
    inside = F.lit(False)
    for first, last in spans:
        inside = inside | F.col(column).between(F.lit(first * run), F.lit(last * run + run - 1))
    return inside


def repair_rows(wh: Warehouse, transactions: DataFrame, blocks: DataFrame, new_transactions: DataFrame,
                new_blocks: DataFrame) -> list:
    """Recompute exactly the days that new rows touch, from all stored rows.

    Block rows are recomputed for every block of a touched day and every block
    that received a new transaction; then each touched day is recomputed from
    its headers and the updated block table. A block or day that has no rows
    left is removed. Only the touched days' headers and the affected runs of
    block numbers are read, so one old late row does not bring in all history
    since. Returns the touched days (as UTC midnights).

    Of ``new_transactions`` only ``block_number`` is used, of ``new_blocks`` only ``timestamp``.
    """
    wh.create_tables(BLOCK_TABLE, DAY_TABLE)
    days = sorted(r["day"] for r in touched_days(blocks, new_blocks, new_transactions).collect())
    new_numbers = new_transactions.select(F.col("block_number").alias("number")).where(F.col("number").isNotNull())
    in_days = F.lit(False)
    for start, end in day_spans([d.date() for d in days]):
        in_days = in_days | F.col("timestamp").between(F.lit(start), F.lit(end))
    day_blocks = blocks.where(in_days)
    numbers = day_blocks.select("number").unionByName(new_numbers).distinct().checkpoint(eager=True)
    in_range = in_number_runs("block_number", numbers)
    keys = numbers.withColumnRenamed("number", "block_number")
    tx = transactions.where(in_range).join(keys, "block_number", "left_semi")
    wh.upsert(BLOCK_TABLE, block_metrics(tx), gone=keys)
    if days:
        stored = wh.read(BLOCK_TABLE).where(in_range)
        touched = wh.spark.createDataFrame([(d,) for d in days], T.StructType([DAY_TABLE.schema["day"]]))
        wh.upsert(DAY_TABLE, daily_metrics(day_blocks, stored), gone=touched)
    return days


def repair(wh: Warehouse, transactions: DataFrame, blocks: DataFrame, cutoff) -> list:
    """Absorb rows that arrived at or after ``cutoff`` by recomputing exactly the days they touch."""
    return repair_rows(wh, transactions, blocks, arrived_since(transactions, cutoff), arrived_since(blocks, cutoff))


# Reference SQL (DuckDB) for the published day table after each kind of run.
def _before(table: str, cutoff: str) -> str:
    return f"(SELECT * FROM {table} WHERE ingested_at < TIMESTAMP '{cutoff}')"


def block_range_sql(start: int, end: int) -> str:
    return (f"(SELECT MIN(number) FROM blocks WHERE timestamp >= {start})",
            f"(SELECT MAX(number) FROM blocks WHERE timestamp <= {end})")


def block_range_for_day_sql(ds: str) -> str:
    start, end = day_bounds(ds)
    lo, hi = block_range_sql(start, end)
    return (f"SELECT DATE '{ds}' AS ds, {start}::BIGINT AS start_ts, {end}::BIGINT AS end_ts, "
            f"{lo}::BIGINT AS lo, {hi}::BIGINT AS hi")


def block_metrics_window_sql(start: int, end: int) -> str:
    from blockscope.operators.metrics import block_metrics_sql
    lo, hi = block_range_sql(start, end)
    return block_metrics_sql(f"(SELECT * FROM transactions WHERE block_number BETWEEN {lo} AND {hi})")


def daily_metrics_window_sql(start: int, end: int, blocks: str = "blocks", transactions: str = "transactions") -> str:
    from blockscope.operators.metrics import daily_metrics_sql
    return daily_metrics_sql(f"(SELECT * FROM {blocks} WHERE timestamp BETWEEN {start} AND {end})", transactions)


def upserted_days_sql(cutoff: str, start: int, end: int) -> str:
    """Day table of a refresh over rows before ``cutoff``, with the window's days recomputed over all rows."""
    from blockscope.operators.metrics import daily_metrics_sql
    prior = daily_metrics_sql(_before("blocks", cutoff), _before("transactions", cutoff))
    fresh = daily_metrics_window_sql(start, end)
    return (f"WITH prior AS ({prior}), fresh AS ({fresh}) "
            f"SELECT * FROM prior WHERE day NOT IN (SELECT day FROM fresh) UNION ALL SELECT * FROM fresh")


def increment_sql(ds: str, cutoff: str) -> str:
    return upserted_days_sql(cutoff, *day_bounds(ds))


def backfill_sql(first_ds: str, last_ds: str, cutoff: str) -> str:
    return upserted_days_sql(cutoff, *range_bounds(first_ds, last_ds))


def scheduled_runs_sql(first_ds: str, last_ds: str) -> str:
    """Day table after one scheduled run per date, each knowing only the rows that had arrived by then."""
    from blockscope.operators.metrics import daily_metrics_sql
    start = f"{first_ds} {RUN_TIME}"
    runs = [daily_metrics_window_sql(*day_bounds(ds), _before("blocks", run_time(ds)), _before("transactions", run_time(ds)))
            for ds in dates_between(first_ds, last_ds)]
    fresh = " UNION ALL ".join(f"({r})" for r in runs)
    return (f"WITH prior AS ({daily_metrics_sql(_before('blocks', start), _before('transactions', start))}), "
            f"fresh AS ({fresh}) "
            f"SELECT * FROM prior WHERE day NOT IN (SELECT day FROM fresh) UNION ALL SELECT * FROM fresh")
