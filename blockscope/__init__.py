"""blockscope: public-chain analytics on Apache Spark.

Turns exported blocks, transactions, receipts and logs into typed tables,
quarantines malformed input, computes per-block and per-day network metrics
with exact wei totals, keeps those metrics current through full refreshes,
daily increments, backfills and file streams, and lines them up with daily and
monthly market series.
"""

__version__ = "0.1.0"
