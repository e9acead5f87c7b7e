"""Reading a folder of exported text files as numbered lines."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from blockscope.sources.landing import KINDS


def read_lines(spark: SparkSession, folder: str, kind: str) -> DataFrame:
    """Lines of the folder's files of one kind: ``file_name`` (relative), ``line_number``, ``line``, ``arrived_at``.

    Large files are read in pieces by many tasks. Spark numbers the rows of a task in reading order, so a
    line's number is its place in its piece plus the lines of the file's earlier pieces; only one count per
    piece is shuffled. ``arrived_at`` is the file's modification time in UTC. A file without any line gives no row.
    """
    prefix, suffix = KINDS[kind]
    text = spark.read.option("recursiveFileLookup", "true").option("lineSep", "\n").text(folder)
    # Paths are percent-encoded, in which a plus sign stands for itself.
    path = F.url_decode(F.replace(F.col("_metadata.file_path"), F.lit("+"), F.lit("%2B")))
    root = folder.split(":", 1)[-1].rstrip("/").lstrip("/") + "/"
    name = F.substr(path, F.locate(root, path) + F.lit(len(root)))
    modified = F.to_utc_timestamp("_metadata.file_modification_time", F.current_timezone()).cast("timestamp_ntz")
    lines = text.where(name.startswith(prefix) & name.endswith(suffix)).select(
        name.alias("file_name"), F.col("_metadata.file_block_start").alias("_piece"),
        F.monotonically_increasing_id().alias("_id"), F.col("value").alias("line"), modified.alias("arrived_at"))
    earlier = Window.partitionBy("file_name").orderBy("_piece").rowsBetween(Window.unboundedPreceding, -1)
    pieces = (lines.groupBy("file_name", "_piece").agg(F.min("_id").alias("_first"), F.count(F.lit(1)).alias("_lines"))
              .withColumn("_before", F.coalesce(F.sum("_lines").over(earlier), F.lit(0))))
    return lines.join(pieces, ["file_name", "_piece"]).select(
        "file_name", (F.col("_id") - F.col("_first") + F.col("_before") + 1).alias("line_number"), "line", "arrived_at")
