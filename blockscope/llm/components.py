"""Connected components of a distributed graph."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from blockscope.session import fresh_dir


def _stored(spark: SparkSession, edges: DataFrame) -> DataFrame:
    """Write the edges to the shared folder and read them back, which cuts the lineage of the rounds."""
    folder = fresh_dir(spark, "edges")
    edges.write.parquet(folder)
    return spark.read.schema("a long, b long").parquet(folder)


def connected_components(spark: SparkSession, edges: DataFrame) -> DataFrame:
    """``node, root`` for every node but the roots; a root is the smallest node of its component.

    ``edges`` has columns ``a, b``; loops and repeated edges do no harm. Each round ties every node's larger
    neighbours, then its smaller ones, to the smallest of them, until the edges form stars. A node with very
    many neighbours is one side of a join that Spark can split.
    """
    edges = _stored(spark, edges.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
                    .where("a > b").distinct())
    before = None
    while True:
        both = edges.unionByName(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
        lowest = both.groupBy("a").agg(F.min("b").alias("low")).select("a", F.least("a", "low").alias("low"))
        large = both.where("b > a").join(lowest, "a").select(F.col("b").alias("a"), F.col("low").alias("b")).distinct()
        lowest = large.groupBy("a").agg(F.min("b").alias("low"))
        small = large.join(lowest, "a").select(F.explode(F.array(
            F.struct(F.col("b").alias("a"), F.col("low").alias("b")),
            F.struct(F.col("a"), F.col("low").alias("b")))).alias("edge")).select("edge.*").where("a > b").distinct()
        edges = _stored(spark, small)
        now = edges.agg(F.count(F.lit(1)), F.sum(F.xxhash64("a", "b").cast("decimal(20,0)"))).first()
        if now == before:
            return edges.select(F.col("a").alias("node"), F.col("b").alias("root"))
        before = now
