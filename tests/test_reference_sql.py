"""Every batch job with reference SQL, run over the generated tables and compared with DuckDB."""

from __future__ import annotations

import pytest

from blockscope import jobs
from blockscope.reference_sql import REFERENCE_SQL
from tests.compare import assert_same, duck

STREAMING = {"maintain_aggregates_stream", "stream_dedupe_transactions", "hourly_block_stats_stream",
             "stream_load_landing_files"}
BATCH = sorted(n for n in REFERENCE_SQL if n not in STREAMING)


@pytest.fixture(scope="module")
def con(sf001):
    return duck(sf001)


@pytest.mark.parametrize("name", BATCH)
def test_job_matches_reference_sql(spark, sf001, con, name):
    assert_same(getattr(jobs, name)(spark, sf001), con, REFERENCE_SQL[name])
