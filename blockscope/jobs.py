"""Ready-to-run jobs: each reads the raw tables of a data folder and returns its result.

Every job takes ``(spark, root)``, where ``root`` is a folder holding one
Parquet dataset per raw table (``blocks.parquet``, ``transactions.parquet``, ...).
Jobs that publish tables write them to a new warehouse folder under the
session's shared ``spark.checkpoint.dir`` and return what was published; those
with a ``location`` add to the warehouse that lies there instead.
Jobs with parameters take them as keyword arguments; the defaults are example
values inside the chain's covered period (2019-01-01 to 2019-03-31 UTC).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from blockscope.catalog import ChainSource
from blockscope.functions.time import day_bounds, utc_date
from blockscope.operators import approx, chain, cleaning, funds, market, metrics, rolling, tokens, trends
from blockscope.plans import export, history, lake, loading, maintenance, sql
from blockscope.session import fresh_dir
from blockscope.sources import landing, quality, rpc
from blockscope.sources import market as market_files
from blockscope.plans.tables import BLOCK_TABLE, DAY_TABLE, Warehouse

#: Example parameters for the parameterised jobs.
EXAMPLE_DAY = "2019-02-28"
EXAMPLE_CUTOFF = "2019-03-01 02:00:00"
EXAMPLE_FIRST_DAY = "2019-02-20"
EXAMPLE_LAST_DAY = "2019-02-28"
EXAMPLE_BACKFILL_CUTOFF = "2019-02-20 00:00:00"
EXAMPLE_REPAIR_CUTOFF = "2019-03-15 00:00:00"
EXAMPLE_LOAD_RUN = 1
EXAMPLE_RUNS = ("2019-03-25", "2019-03-31")


# -- the two aggregate tables ---------------------------------------------------------------
def block_metrics(spark: SparkSession, root: str) -> DataFrame:
    """The block table: eight metrics per block number over all loaded transactions, repeats included."""
    return metrics.block_metrics(ChainSource(spark, root).transactions)


def daily_metrics(spark: SparkSession, root: str) -> DataFrame:
    """The day table: fourteen network metrics per UTC day from headers joined to block metrics."""
    src = ChainSource(spark, root)
    return metrics.daily_metrics(src.blocks, metrics.block_metrics(src.transactions))


def block_range_for_day(spark: SparkSession, root: str, ds: str = EXAMPLE_DAY) -> DataFrame:
    """The block-number range ``[lo, hi]`` a one-day increment of ``ds`` recomputes, with the day's bounds."""
    start, end = day_bounds(ds)
    rng = metrics.block_range_frame(ChainSource(spark, root).blocks, start, end)
    return rng.select(F.lit(ds).cast("date").alias("ds"), F.lit(start).cast("bigint").alias("start_ts"),
                      F.lit(end).cast("bigint").alias("end_ts"), F.col("lo").cast("bigint"),
                      F.col("hi").cast("bigint"))


def block_metrics_for_day(spark: SparkSession, root: str, ds: str = EXAMPLE_DAY) -> DataFrame:
    """Block metrics for the block range covered by ``ds`` (the increment's first step)."""
    src = ChainSource(spark, root)
    rng = metrics.block_range(src.blocks, *day_bounds(ds))
    return metrics.block_metrics_between(src.transactions, rng)


def daily_metrics_for_day(spark: SparkSession, root: str, ds: str = EXAMPLE_DAY) -> DataFrame:
    """The day row of ``ds`` from its headers and block metrics (the increment's second step)."""
    src = ChainSource(spark, root)
    rng = metrics.block_range(src.blocks, *day_bounds(ds))
    return metrics.daily_metrics_between(src.blocks, metrics.block_metrics_between(src.transactions, rng), rng)


def refresh_aggregates(spark: SparkSession, root: str) -> DataFrame:
    """Rebuild both aggregate tables from all history, swap each in whole; returns the day table."""
    src = ChainSource(spark, root)
    return maintenance.refresh(Warehouse(spark), src.transactions, src.blocks)


def _prior_state(spark: SparkSession, src: ChainSource, cutoff: str) -> Warehouse:
    wh = Warehouse(spark)
    maintenance.refresh(wh, maintenance.arrived_before(src.transactions, cutoff),
                        maintenance.arrived_before(src.blocks, cutoff))
    return wh


def increment_aggregates(spark: SparkSession, root: str, ds: str = EXAMPLE_DAY,
                         cutoff: str = EXAMPLE_CUTOFF) -> DataFrame:
    """Refresh over rows ingested before ``cutoff``, then apply the one-day increment of ``ds``; returns the day table."""
    src = ChainSource(spark, root)
    wh = _prior_state(spark, src, cutoff)
    maintenance.increment(wh, src.transactions, src.blocks, ds)
    return wh.snapshot(DAY_TABLE)


def backfill_aggregates(spark: SparkSession, root: str, first_ds: str = EXAMPLE_FIRST_DAY,
                        last_ds: str = EXAMPLE_LAST_DAY, cutoff: str = EXAMPLE_BACKFILL_CUTOFF) -> DataFrame:
    """Refresh over rows before ``cutoff``, then bring ``first_ds``..``last_ds`` up to date in one pass; returns the day table."""
    src = ChainSource(spark, root)
    wh = _prior_state(spark, src, cutoff)
    maintenance.backfill(wh, src.transactions, src.blocks, first_ds, last_ds)
    return wh.snapshot(DAY_TABLE)


def replay_daily_increments(spark: SparkSession, root: str, first_ds: str = EXAMPLE_FIRST_DAY,
                            last_ds: str = EXAMPLE_LAST_DAY, cutoff: str = EXAMPLE_BACKFILL_CUTOFF) -> DataFrame:
    """Refresh over rows before ``cutoff``, then one increment per date, oldest first; returns the day table."""
    src = ChainSource(spark, root)
    wh = _prior_state(spark, src, cutoff)
    maintenance.replay(wh, src.transactions, src.blocks, first_ds, last_ds)
    return wh.snapshot(DAY_TABLE)


def repair_late_days(spark: SparkSession, root: str, cutoff: str = EXAMPLE_REPAIR_CUTOFF) -> DataFrame:
    """Refresh over rows before ``cutoff``, then recompute exactly the days later rows touch; returns the day table."""
    src = ChainSource(spark, root)
    wh = _prior_state(spark, src, cutoff)
    maintenance.repair(wh, src.transactions, src.blocks, cutoff)
    return wh.snapshot(DAY_TABLE)


def scheduled_daily_runs(spark: SparkSession, root: str, first_ds: str = EXAMPLE_RUNS[0],
                         last_ds: str = EXAMPLE_RUNS[1], location: str | None = None) -> DataFrame:
    """Run the daily job once per date on a warehouse that persists; returns the day table after the last run.

    Each run opens the warehouse by its ``location`` alone, stores the rows that
    arrived since the run before, and increments its date over the stored rows.
    """
    src = ChainSource(spark, root)
    location = location or fresh_dir(spark, "warehouse")
    maintenance.start_warehouse(Warehouse(spark, location), src.transactions, src.blocks,
                                f"{first_ds} {maintenance.RUN_TIME}")
    for ds in maintenance.dates_between(first_ds, last_ds):
        maintenance.scheduled_run(Warehouse(spark, location), src.transactions, src.blocks, ds)
    return Warehouse(spark, location).snapshot(DAY_TABLE)


def point_in_time_metrics(spark: SparkSession, root: str) -> DataFrame:
    """Every state of the day metrics with the nights on which it was current, for back-tests without hindsight."""
    src = ChainSource(spark, root)
    return history.extend_history(Warehouse(spark), src.transactions, src.blocks)


def stale_published_metrics(spark: SparkSession, root: str) -> DataFrame:
    """Days and metrics that scheduled runs published and that later arrivals have made out of date."""
    return maintenance.changed_metrics(scheduled_daily_runs(spark, root), daily_metrics(spark, root))


# -- cleaning and chain analyses ------------------------------------------------------------
def dedupe_transactions(spark: SparkSession, root: str) -> DataFrame:
    """One row per transaction hash, its latest delivery, with the number of copies seen."""
    return cleaning.dedupe_transactions(ChainSource(spark, root).transactions)


def canonical_blocks(spark: SparkSession, root: str) -> DataFrame:
    """One canonical header per block number, resolving repeats and orphaned rival headers."""
    src = ChainSource(spark, root)
    return cleaning.canonical_blocks(src.blocks, src.transactions)


def _tx_blocks(fn):
    def job(spark: SparkSession, root: str) -> DataFrame:
        src = ChainSource(spark, root)
        return fn(src.transactions, src.blocks)
    job.__name__ = fn.__name__
    job.__doc__ = fn.__doc__
    return job


daily_active_addresses = _tx_blocks(chain.daily_active_addresses)
address_first_seen = _tx_blocks(chain.address_first_seen)
daily_first_seen_addresses = _tx_blocks(chain.daily_first_seen_addresses)
top_receivers_by_day = _tx_blocks(chain.top_receivers_by_day)
address_daily_flows = _tx_blocks(chain.address_daily_flows)
sender_activity_sessions = _tx_blocks(chain.sender_activity_sessions)
late_arrival_report = _tx_blocks(chain.late_arrival_report)


fee_price_elasticity = _tx_blocks(trends.fee_price_elasticity)


def address_cohort_retention(spark: SparkSession, root: str) -> DataFrame:
    """How many of the addresses first active in a week are active again in each later week."""
    return trends.address_cohort_retention(address_daily_flows(spark, root))


def decode_call_methods(spark: SparkSession, root: str) -> DataFrame:
    """Contract calls per called address and four-byte method selector, with distinct senders."""
    return chain.decode_call_methods(ChainSource(spark, root).transactions)


def daily_difficulty_median(spark: SparkSession, root: str) -> DataFrame:
    """True lower median and truncated mean of difficulty over each day's distinct headers."""
    return chain.daily_difficulty_median(ChainSource(spark, root).blocks)


def miner_empty_block_share(spark: SparkSession, root: str) -> DataFrame:
    """Per day and miner: headers mined, how many are empty, and that share."""
    return chain.miner_empty_block_share(ChainSource(spark, root).blocks)


def miner_share_by_day(spark: SparkSession, root: str) -> DataFrame:
    """Each miner's share of the day's distinct headers, to track pool concentration."""
    return chain.miner_share_by_day(ChainSource(spark, root).blocks)


def block_interval_stats(spark: SparkSession, root: str) -> DataFrame:
    """Per day: seconds between consecutive canonical headers, numbering gaps, out-of-order times."""
    src = ChainSource(spark, root)
    return chain.block_interval_stats(src.blocks, src.transactions)


def load_completeness_by_block(spark: SparkSession, root: str) -> DataFrame:
    """Blocks whose header transaction count disagrees with the transactions loaded, or repeated headers."""
    src = ChainSource(spark, root)
    return chain.load_completeness_by_block(src.blocks, src.transactions)


def rolling_7d_metrics(spark: SparkSession, root: str) -> DataFrame:
    """Trailing seven-calendar-day totals over the day table, for dashboards."""
    return chain.rolling_7d_metrics(daily_metrics(spark, root))


def gas_fees_by_day(spark: SparkSession, root: str) -> DataFrame:
    """Fees paid per day (receipt gas used times gas price), exact in wei, with the failed part."""
    src = ChainSource(spark, root)
    return chain.gas_fees_by_day(src.transactions, src.receipts, src.blocks)


def failed_transactions_by_day(spark: SparkSession, root: str) -> DataFrame:
    """Failed receipts per day, the gas they burned and the value they carried."""
    src = ChainSource(spark, root)
    return chain.failed_transactions_by_day(src.receipts, src.transactions, src.blocks)


def miner_fees_by_day(spark: SparkSession, root: str) -> DataFrame:
    """Fee revenue per day and miner of the canonical header each transaction's block resolves to."""
    src = ChainSource(spark, root)
    return chain.miner_fees_by_day(src.blocks, src.transactions, src.receipts)


def trace_funds_forward(spark: SparkSession, root: str, source: str | None = None) -> DataFrame:
    """Every address that ether from ``source`` may have reached through later transfers, and how it first got there."""
    src = ChainSource(spark, root)
    return funds.trace_funds_forward(src.transactions, src.receipts, source)


# -- tokens and contracts -------------------------------------------------------------------
def extract_token_transfers(spark: SparkSession, root: str) -> DataFrame:
    """Standard fungible-token Transfer events decoded from logs, with exact amounts."""
    return tokens.extract_token_transfers(ChainSource(spark, root).logs)


def extract_item_transfers(spark: SparkSession, root: str) -> DataFrame:
    """Transfers of numbered items and multi-token batches, one row per item moved."""
    return tokens.extract_item_transfers(ChainSource(spark, root).logs)


def token_balances(spark: SparkSession, root: str) -> DataFrame:
    """Net balance of every (token, holder) from all transfers, exact for 256-bit amounts, as text."""
    return tokens.token_balances(extract_token_transfers(spark, root))


def token_holder_register(spark: SparkSession, root: str) -> DataFrame:
    """Dated register of every token's holders: who held how much over which blocks."""
    return tokens.token_holder_register(extract_token_transfers(spark, root))


def top_token_holders(spark: SparkSession, root: str) -> DataFrame:
    """The ten largest positive holders of each token, with its holder count and their shares."""
    return tokens.top_token_holders(token_balances(spark, root))


def token_holder_concentration(spark: SparkSession, root: str) -> DataFrame:
    """Per token: positive holders, the Herfindahl index of balances and the top-10 share."""
    return tokens.token_holder_concentration(token_balances(spark, root))


def token_transfer_volume_by_day(spark: SparkSession, root: str) -> DataFrame:
    """Per token and day: transfers, distinct parties and the exact raw amount moved."""
    return tokens.token_transfer_volume_by_day(extract_token_transfers(spark, root), ChainSource(spark, root).blocks)


def extract_contracts(spark: SparkSession, root: str) -> DataFrame:
    """Contracts created on chain with their latest saved bytecode, flagged when token-like."""
    src = ChainSource(spark, root)
    return tokens.extract_contracts(src.receipts, src.contract_code)


def extract_tokens(spark: SparkSession, root: str) -> DataFrame:
    """One row per token seen in transfers with its latest saved name, symbol, decimals and supply."""
    return tokens.extract_tokens(extract_token_transfers(spark, root), ChainSource(spark, root).token_metadata)


def contract_creations_by_day(spark: SparkSession, root: str) -> DataFrame:
    """Contracts created per day, with token-like, missing-code and empty-code counts."""
    return tokens.contract_creations_by_day(extract_contracts(spark, root), ChainSource(spark, root).blocks)


# -- saved node responses -------------------------------------------------------------------
def extract_blocks_from_rpc(spark: SparkSession, root: str) -> DataFrame:
    """Decode block headers and write them as date-partitioned Parquet; return the files read back."""
    decoded = rpc.with_block_date(rpc.extract_blocks(ChainSource(spark, root).rpc_responses))
    path = fresh_dir(spark, "rpc-blocks")
    lake.write_by_date(decoded, path, order_cols=("number",))
    cols = [c for c in decoded.columns if c != "block_date"]
    return spark.read.schema(decoded.schema).parquet(path).select(*cols)


def extract_transactions_from_rpc(spark: SparkSession, root: str) -> DataFrame:
    """Decode nested transactions and write them under the UTC date of their block's header."""
    src = ChainSource(spark, root)
    txs = rpc.extract_transactions(src.rpc_responses)
    dates = rpc.extract_blocks(src.rpc_responses).select(
        F.col("hash").alias("block_hash"), utc_date(F.col("timestamp")).alias("block_date"))
    path = fresh_dir(spark, "rpc-transactions")
    dated = txs.join(dates, "block_hash", "left")
    lake.write_by_date(dated, path, order_cols=("block_number", "hash"))
    return spark.read.schema(dated.schema).parquet(path).select(*txs.columns)


def extract_receipts_from_rpc(spark: SparkSession, root: str) -> DataFrame:
    """Typed receipts flattened from saved receipt responses."""
    return rpc.extract_receipts(ChainSource(spark, root).rpc_responses)


def extract_logs_from_rpc(spark: SparkSession, root: str) -> DataFrame:
    """Typed event logs flattened from the saved receipt responses."""
    return rpc.extract_logs(ChainSource(spark, root).rpc_responses)


def rpc_response_errors(spark: SparkSession, root: str) -> DataFrame:
    """Saved node responses that cannot be used: unparseable, error replies, empty results."""
    return rpc.response_errors(ChainSource(spark, root).rpc_responses)


def rpc_export_reconciliation(spark: SparkSession, root: str) -> DataFrame:
    """Each block decoded from saved responses checked against the loaded headers and transactions."""
    src = ChainSource(spark, root)
    return rpc.reconcile(rpc.extract_blocks(src.rpc_responses), rpc.extract_transactions(src.rpc_responses),
                         src.blocks, src.transactions)


# -- lake layouts ---------------------------------------------------------------------------
def export_transactions_by_day(spark: SparkSession, root: str) -> DataFrame:
    """Export transactions as CSV folders by UTC block date and return the files read back."""
    src = ChainSource(spark, root)
    return lake.export_transactions_by_day(spark, src.transactions, src.blocks, fresh_dir(spark, "export"))


def export_chain_by_day(spark: SparkSession, root: str, path: str | None = None) -> DataFrame:
    """Export saved node responses as all seven chain tables; returns the rows read back per table and date."""
    src = ChainSource(spark, root)
    return export.exported_rows(export.export_chain(spark, src.rpc_responses, src.contract_code, src.token_metadata,
                                                    path or fresh_dir(spark, "chain-export")))


def clustered_layout_rewrite(spark: SparkSession, root: str) -> DataFrame:
    """Rewrite transactions clustered by block number (and blocks by timestamp); return them read back."""
    src = ChainSource(spark, root)
    return lake.clustered_layout_rewrite(spark, src.transactions, src.blocks, fresh_dir(spark, "clustered"))


# -- landing-area loads -----------------------------------------------------------------------
def load_transactions_csv(spark: SparkSession, root: str, max_errors: int | None = None,
                          location: str | None = None) -> DataFrame:
    """Load landed transaction files into ``ethereum.transactions``; rejects go to the quarantine table."""
    return loading.load_landing(Warehouse(spark, location), ChainSource(spark, root).export_lines, "transactions", max_errors)


def load_blocks_csv(spark: SparkSession, root: str, max_errors: int | None = None,
                    location: str | None = None) -> DataFrame:
    """Load landed block CSV files into ``ethereum.blocks``; rejects go to the quarantine table."""
    return loading.load_landing(Warehouse(spark, location), ChainSource(spark, root).export_lines, "blocks", max_errors)


def load_logs_json(spark: SparkSession, root: str, max_errors: int | None = None,
                   location: str | None = None) -> DataFrame:
    """Load landed JSON-lines log files into ``ethereum.logs``; rejects go to the quarantine table."""
    return loading.load_landing(Warehouse(spark, location), ChainSource(spark, root).export_lines, "logs", max_errors)


def load_export_folder(spark: SparkSession, folder: str, location: str | None = None) -> DataFrame:
    """Load all exported files below ``folder`` into the chain tables; returns an account of every file's lines."""
    return loading.load_folder(Warehouse(spark, location), folder)


def quarantine_export_rejects(spark: SparkSession, root: str, location: str | None = None) -> DataFrame:
    """Quarantine every rejected landing line; returns them (the quarantine table also keeps the type)."""
    bad = loading.quarantine_all(Warehouse(spark, location), ChainSource(spark, root).export_lines)
    return bad.select("starttime", "filename", "line_number", "colname", "pos", "raw_line", "raw_field_value",
                      "err_reason")


def recent_load_errors(spark: SparkSession, root: str, n: int = 200,
                       run_id: int = EXAMPLE_LOAD_RUN) -> DataFrame:
    """The 200 newest load errors of a quarantine run under the report's column names."""
    bad = loading.quarantine_all(Warehouse(spark), ChainSource(spark, root).export_lines, run_id)
    return landing.recent_load_errors(bad, n, run_id)


def merge_landing_transactions(spark: SparkSession, root: str) -> DataFrame:
    """Upsert landed transaction files into the transactions table by hash and publish it whole."""
    src = ChainSource(spark, root)
    return loading.merge_landing_transactions(Warehouse(spark), src.transactions, src.export_lines)


def chain_constraint_violations(spark: SparkSession, root: str) -> DataFrame:
    """Violations of the declared not-null and unique-key constraints of the raw chain tables."""
    src = ChainSource(spark, root)
    return quality.constraint_violations({n: getattr(src, n) for n in ("blocks", "transactions", "receipts", "logs")})


# -- market downloads -------------------------------------------------------------------------
def load_price_history(spark: SparkSession, root: str, location: str | None = None) -> DataFrame:
    """Load the daily ETH/USD price download into its keyed table, quarantining rejected lines."""
    return loading.load_market(Warehouse(spark, location), ChainSource(spark, root).market_lines, "coinmarketcap")


def load_network_history(spark: SparkSession, root: str, location: str | None = None) -> DataFrame:
    """Load the daily network and valuation download into its keyed table."""
    return loading.load_market(Warehouse(spark, location), ChainSource(spark, root).market_lines, "coinmetrics")


def load_shiller_pe(spark: SparkSession, root: str, location: str | None = None) -> DataFrame:
    """Load the monthly Shiller P/E download into its keyed table."""
    return loading.load_market(Warehouse(spark, location), ChainSource(spark, root).market_lines, "multpl")


def market_load_summary(spark: SparkSession, root: str) -> DataFrame:
    """Lines per market source and outcome, accounting for every downloaded line."""
    return market_files.load_summary(ChainSource(spark, root).market_lines)


def market_series_gaps(spark: SparkSession, root: str) -> DataFrame:
    """Calendar days or months missing inside each loaded market series."""
    lines = ChainSource(spark, root).market_lines
    return (market_files.series_gaps(market_files.load(lines, "coinmarketcap"), "day", "price_history")
            .unionByName(market_files.series_gaps(market_files.load(lines, "coinmetrics"), "day", "network_history"))
            .unionByName(market_files.series_gaps(market_files.load(lines, "multpl"), "month", "shiller_pe",
                                                  monthly=True)))


def _prices(spark: SparkSession, root: str) -> DataFrame:
    return market_files.load(ChainSource(spark, root).market_lines, "coinmarketcap")


def _network(spark: SparkSession, root: str) -> DataFrame:
    return market_files.load(ChainSource(spark, root).market_lines, "coinmetrics")


def _shiller(spark: SparkSession, root: str) -> DataFrame:
    return market_files.load(ChainSource(spark, root).market_lines, "multpl")


def daily_metrics_with_price(spark: SparkSession, root: str) -> DataFrame:
    """Each day's metrics with that day's close and market cap, and the ether moved in dollars."""
    return market.daily_metrics_with_price(daily_metrics(spark, root), _prices(spark, root))


def daily_metrics_with_network_history(spark: SparkSession, root: str) -> DataFrame:
    """The chain's daily counts beside the downloaded network series."""
    return market.daily_metrics_with_network_history(daily_metrics(spark, root), _network(spark, root))


def daily_metrics_with_shiller_pe(spark: SparkSession, root: str) -> DataFrame:
    """Each day's metrics with the Shiller P/E of its month."""
    return market.daily_metrics_with_shiller_pe(daily_metrics(spark, root), _shiller(spark, root))


def monthly_metrics_with_pe(spark: SparkSession, root: str) -> DataFrame:
    """Daily metrics rolled up to months beside the month's mean close and Shiller P/E."""
    return market.monthly_metrics_with_pe(daily_metrics(spark, root), _prices(spark, root), _shiller(spark, root))


def price_returns_volatility(spark: SparkSession, root: str) -> DataFrame:
    """Daily log returns of the close and their trailing 30-day sample volatility."""
    return market.price_returns_volatility(_prices(spark, root))


def network_value_to_transactions(spark: SparkSession, root: str) -> DataFrame:
    """Market cap over the dollar value moved on chain, beside the downloaded ratio."""
    return market.network_value_to_transactions(daily_metrics(spark, root), _prices(spark, root),
                                                _network(spark, root))


def metcalfe_regression(spark: SparkSession, root: str) -> DataFrame:
    """Least-squares fit of log market cap on log daily active addresses."""
    return market.metcalfe_regression(daily_active_addresses(spark, root), _prices(spark, root))


def metric_price_correlations(spark: SparkSession, root: str, max_lag: int = 7) -> DataFrame:
    """Which network metrics move with the ETH price, or up to ``max_lag`` days ahead of it."""
    return trends.metric_price_correlations(daily_metrics(spark, root), price_returns_volatility(spark, root), max_lag)


def whale_transfers(spark: SparkSession, root: str, min_wei: int = 10 ** 21) -> DataFrame:
    """Transactions moving at least ``min_wei``, with block time and dollar value."""
    src = ChainSource(spark, root)
    return market.whale_transfers(src.transactions, src.blocks, _prices(spark, root), min_wei)


# -- estimates and samples --------------------------------------------------------------------
approx_daily_active_addresses = _tx_blocks(approx.approx_daily_active_addresses)
approx_gas_price_percentiles = _tx_blocks(approx.approx_gas_price_percentiles)
sample_transactions = _tx_blocks(approx.sample_transactions)


def rolling_active_addresses(spark: SparkSession, root: str) -> DataFrame:
    """Distinct addresses active in the last 7, 30 and 90 days, from one stored summary per day."""
    src = ChainSource(spark, root)
    return rolling.rolling_active_addresses(rolling.store_summaries(Warehouse(spark), src.transactions, src.blocks))


def approx_top_receivers(spark: SparkSession, root: str) -> DataFrame:
    """Receivers with more than 1% of all rows that have a receiver, most frequent first."""
    return approx.top_receivers(ChainSource(spark, root).transactions)


# -- ad hoc SQL -------------------------------------------------------------------------------
def analyst_sql(spark: SparkSession, root: str, text: str = sql.DAILY_VALUE_USD_SQL,
                first_day: str = EXAMPLE_FIRST_DAY, location: str | None = None, **params) -> DataFrame:
    """Publish the aggregate and market tables, then run ``text`` with parameters.

    Chain tables that were loaded into the warehouse at ``location`` are read as
    loaded; the others are read from the raw files.
    """
    import datetime as _dt

    src = ChainSource(spark, root)
    wh = Warehouse(spark, location)
    maintenance.refresh(wh, src.transactions, src.blocks)
    for source in ("coinmarketcap", "coinmetrics", "multpl"):
        loading.load_market(wh, src.market_lines, source)
    sql.expose_raw_tables(wh, root)
    sql.publish_functions(wh)
    day = _dt.datetime.fromisoformat(first_day)
    return sql.run_sql(spark, text, first_day=day, **params)
