"""Physical plans: range filters reach the scan, the hot path stays on the JVM."""

from __future__ import annotations

from blockscope.catalog import read_table
from blockscope.functions.time import day_bounds
from blockscope.operators.metrics import block_metrics, block_metrics_between, block_range, daily_metrics


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_increment_range_is_pushed_into_the_scan(spark, sf001):
    tx = read_table(spark, sf001, "transactions")
    rng = block_range(read_table(spark, sf001, "blocks"), *day_bounds("2019-02-10"))
    plan = _plan(block_metrics_between(tx, rng))
    assert "PushedFilters: [IsNotNull(block_number), GreaterThanOrEqual(block_number" in plan


def test_metric_tables_use_no_python(spark, sf001):
    tx = read_table(spark, sf001, "transactions")
    blocks = read_table(spark, sf001, "blocks")
    plan = _plan(daily_metrics(blocks, block_metrics(tx)))
    assert "Python" not in plan and "ArrowEval" not in plan
    assert "ReadSchema: struct<hash:string,nonce:bigint,block_number:bigint,from_address:string" in plan


def test_a_hot_key_is_split_across_files(spark, tmp_path):
    from pyspark.sql import functions as F

    from blockscope.plans.lake import write_clustered
    rows = spark.range(4000).select(F.when(F.col("id") < 3000, F.lit(7)).otherwise(F.col("id")).alias("block_number"),
                                    F.sha2(F.col("id").cast("string"), 256).alias("hash"))
    path = str(tmp_path / "clustered")
    write_clustered(rows, path, "block_number", files=4, tiebreak="hash")
    back = spark.read.parquet(path)
    per_file = back.groupBy(F.input_file_name().alias("f")).agg(
        F.count(F.when(F.col("block_number") == 7, 1)).alias("hot"))
    assert per_file.where(F.col("hot") > 0).count() >= 2
    assert back.count() == 4000
