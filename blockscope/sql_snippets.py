"""DuckDB expression snippets shared by the reference SQL that checks the jobs.

Each job's reference SQL lives beside the job's code; these helpers spell the
common pieces (UTC day keys, epoch conversion, exact ether rounding, first
deliveries, header days) the same way everywhere.
"""


def day_of(seconds: str) -> str:
    """UTC midnight of epoch seconds, as TIMESTAMP."""
    return f"(TIMESTAMP '1970-01-01' + TO_DAYS(CAST(FLOOR(({seconds}) / 86400) AS INTEGER)))"


def ts_of(seconds: str) -> str:
    """Epoch seconds as TIMESTAMP."""
    return f"(TIMESTAMP '1970-01-01' + TO_SECONDS(CAST({seconds} AS BIGINT)))"


def eth_of(wei: str) -> str:
    """Wei → ether rounded half up at six decimals, DECIMAL(38,6)."""
    return (f"(((({wei})::HUGEINT + 500000000000) // 1000000000000)::DECIMAL(30,0) * 0.000001)"
            f"::DECIMAL(38,6)")


#: Smallest header timestamp per block number.
HEADER_TIMES = "(SELECT number, MIN(timestamp) AS t FROM blocks GROUP BY number)"

#: Each transaction hash's earliest-ingested row.
FIRST_DELIVERIES = """(SELECT * EXCLUDE (rn) FROM (
    SELECT *, row_number() OVER (PARTITION BY hash ORDER BY ingested_at ASC NULLS FIRST) AS rn
    FROM transactions) WHERE rn = 1)"""

#: Each block hash's latest-ingested row.
LATEST_HEADERS = """(SELECT * EXCLUDE (rn) FROM (
    SELECT *, row_number() OVER (PARTITION BY hash ORDER BY ingested_at DESC NULLS LAST) AS rn
    FROM blocks) WHERE rn = 1)"""
