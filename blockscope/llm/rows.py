"""Telling documents apart and dropping some of them without touching their columns.

Two rows are the same document if they agree in ``doc_id`` and text, nulls included. Operators that must find
their rows again use this pair, so that repeated or missing ids neither merge different texts nor lose rows.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Names of the key columns beside which an operator keeps its own.
KEY = ("doc_id", "text_hash")


def key_columns() -> list[Column]:
    """The columns that identify a document: its id and a hash of its text."""
    return [F.col("doc_id").cast("long").alias("doc_id"), F.xxhash64("text").alias("text_hash")]


def without(documents: DataFrame, rejected: DataFrame) -> DataFrame:
    """The rows of ``documents`` whose key is not in ``rejected``, with their columns unchanged."""
    kept = documents.select(F.struct(*[F.col(f"`{c}`") for c in documents.columns]).alias("row"), *key_columns())
    gone = rejected.select(*[F.col(c).alias(f"gone_{c}") for c in KEY]).distinct()
    same = [F.col(c).eqNullSafe(F.col(f"gone_{c}")) for c in KEY]
    return kept.join(gone, same[0] & same[1], "left_anti").select("row.*")
