"""Bounded, reproducible samples of labelled documents, on which the classifiers are fitted."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Of this many folds by document id, fold 0 is held out from every fit.
FOLDS = 5


def held_out(doc_id: Column) -> Column:
    """True for documents whose id falls into the fold that no classifier may learn from; null ids do not."""
    return F.coalesce(F.crc32(doc_id.cast("string").cast("binary")) % FOLDS == 0, F.lit(False))


def labelled_texts(documents: DataFrame, labels: DataFrame, label: str, rows: int) -> DataFrame:
    """Columns ``doc_id, text, label`` of at most ``rows`` labelled documents outside the held-out fold.

    The ids with the smallest hashes are taken, so that the choice does not depend on partitioning. Only these
    ids, ``rows`` at most, are broadcast. Rows without an id or label are left out.
    """
    chosen = (labels.where(F.col("doc_id").isNotNull() & F.col(label).isNotNull() & ~held_out(F.col("doc_id")))
              .groupBy("doc_id").agg(F.min(label).alias("label"))
              .orderBy(F.xxhash64("doc_id"), "doc_id").limit(rows))
    return documents.select("doc_id", "text").join(F.broadcast(chosen), "doc_id")
