"""Index of the reference SQL (DuckDB, over the raw tables registered as views under their names).

Each statement is defined beside the code of the job it checks; this module
only maps job names to them, with the same example parameters the jobs use.
"""

from __future__ import annotations

from blockscope import jobs
from blockscope.functions.time import day_bounds
from blockscope.operators import chain, cleaning, metrics, tokens, trends
from blockscope.plans import lake, maintenance
from blockscope.sources import quality, rpc
from blockscope.streaming import jobs as stream_jobs

_DAILY = metrics.daily_metrics_sql()

REFERENCE_SQL: dict[str, str] = {
    "block_metrics": metrics.block_metrics_sql(),
    "daily_metrics": _DAILY,
    "block_range_for_day": maintenance.block_range_for_day_sql(jobs.EXAMPLE_DAY),
    "block_metrics_for_day": maintenance.block_metrics_window_sql(*day_bounds(jobs.EXAMPLE_DAY)),
    "daily_metrics_for_day": maintenance.daily_metrics_window_sql(*day_bounds(jobs.EXAMPLE_DAY)),
    "refresh_aggregates": _DAILY,
    "increment_aggregates": maintenance.increment_sql(jobs.EXAMPLE_DAY, jobs.EXAMPLE_CUTOFF),
    "backfill_aggregates": maintenance.backfill_sql(jobs.EXAMPLE_FIRST_DAY, jobs.EXAMPLE_LAST_DAY,
                                                    jobs.EXAMPLE_BACKFILL_CUTOFF),
    # On data whose timestamps rise with block number, one increment per date ends in the same day table.
    "replay_daily_increments": maintenance.backfill_sql(jobs.EXAMPLE_FIRST_DAY, jobs.EXAMPLE_LAST_DAY,
                                                        jobs.EXAMPLE_BACKFILL_CUTOFF),
    "repair_late_days": _DAILY,
    "scheduled_daily_runs": maintenance.scheduled_runs_sql(*jobs.EXAMPLE_RUNS),
    "address_cohort_retention": trends.ADDRESS_COHORT_RETENTION_SQL,
    "fee_price_elasticity": trends.FEE_PRICE_ELASTICITY_SQL,
    "dedupe_transactions": cleaning.DEDUPE_TRANSACTIONS_SQL,
    "canonical_blocks": cleaning.CANONICAL_BLOCKS_SQL,
    "daily_active_addresses": chain.DAILY_ACTIVE_ADDRESSES_SQL,
    "address_first_seen": chain.ADDRESS_FIRST_SEEN_SQL,
    "daily_first_seen_addresses": chain.DAILY_FIRST_SEEN_ADDRESSES_SQL,
    "top_receivers_by_day": chain.TOP_RECEIVERS_BY_DAY_SQL,
    "address_daily_flows": chain.ADDRESS_DAILY_FLOWS_SQL,
    "sender_activity_sessions": chain.SENDER_ACTIVITY_SESSIONS_SQL,
    "late_arrival_report": chain.LATE_ARRIVAL_REPORT_SQL,
    "decode_call_methods": chain.DECODE_CALL_METHODS_SQL,
    "daily_difficulty_median": chain.DAILY_DIFFICULTY_MEDIAN_SQL,
    "miner_share_by_day": chain.MINER_SHARE_BY_DAY_SQL,
    "miner_empty_block_share": chain.MINER_EMPTY_BLOCK_SHARE_SQL,
    "block_interval_stats": chain.BLOCK_INTERVAL_STATS_SQL,
    "load_completeness_by_block": chain.LOAD_COMPLETENESS_BY_BLOCK_SQL,
    "rolling_7d_metrics": chain.rolling_7d_metrics_sql(_DAILY),
    "gas_fees_by_day": chain.GAS_FEES_BY_DAY_SQL,
    "failed_transactions_by_day": chain.FAILED_TRANSACTIONS_BY_DAY_SQL,
    "miner_fees_by_day": chain.MINER_FEES_BY_DAY_SQL,
    "extract_token_transfers": tokens.EXTRACT_TOKEN_TRANSFERS_SQL,
    "token_transfer_volume_by_day": tokens.TOKEN_TRANSFER_VOLUME_BY_DAY_SQL,
    "extract_contracts": tokens.EXTRACT_CONTRACTS_SQL,
    "extract_tokens": tokens.EXTRACT_TOKENS_SQL,
    "contract_creations_by_day": tokens.CONTRACT_CREATIONS_BY_DAY_SQL,
    "export_transactions_by_day": lake.EXPORT_TRANSACTIONS_BY_DAY_SQL,
    "clustered_layout_rewrite": lake.CLUSTERED_LAYOUT_REWRITE_SQL,
    "chain_constraint_violations": quality.CHAIN_CONSTRAINT_VIOLATIONS_SQL,
    "extract_blocks_from_rpc": rpc.EXTRACT_BLOCKS_FROM_RPC_SQL,
    "extract_transactions_from_rpc": rpc.EXTRACT_TRANSACTIONS_FROM_RPC_SQL,
    "extract_receipts_from_rpc": rpc.EXTRACT_RECEIPTS_FROM_RPC_SQL,
    "extract_logs_from_rpc": rpc.EXTRACT_LOGS_FROM_RPC_SQL,
    "rpc_response_errors": rpc.RPC_RESPONSE_ERRORS_SQL,
    "rpc_export_reconciliation": rpc.RPC_EXPORT_RECONCILIATION_SQL,
    "maintain_aggregates_stream": stream_jobs.maintained_day_table_sql(),
    "stream_dedupe_transactions": stream_jobs.STREAM_DEDUPE_TRANSACTIONS_SQL,
    "hourly_block_stats_stream": stream_jobs.HOURLY_BLOCK_STATS_SQL,
}
