"""Reading the raw chain and market tables from a data folder with their declared schemas."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from blockscope.schemas import SOURCE_TABLES


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Read raw table ``name`` (one Parquet dataset under ``root``) with its declared schema.

    Declaring the schema skips footer-based inference and keeps column types
    stable; Catalyst still prunes columns and pushes filters into the scan.
    """
    schema = SOURCE_TABLES[name]
    path = f"{root.rstrip('/')}/{name}.parquet"
    return spark.read.schema(schema).parquet(path)


class ChainSource:
    """The raw tables of one data folder, read lazily by attribute name."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root

    def __getattr__(self, name: str) -> DataFrame:
        if name in SOURCE_TABLES:
            return read_table(self.spark, self.root, name)
        raise AttributeError(name)
