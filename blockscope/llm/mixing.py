"""Mixing sources to target weights by repeating each document a Poisson-distributed number of times.

A source's mean repetition rate is its target share of the corpus over its present share. A document's number
of copies is the inverse of the Poisson distribution with that mean at a value between 0 and 1 hashed from the
document and a seed: the same input gives the same mix, however it is partitioned. All copies are then spread
over the partitions, and ordered within them, by another hash. Only DataFrame functions are used.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: The table of rates is broadcast up to this many sources and joined by a shuffle beyond.
BROADCAST_SOURCES = 20_000

#: Larger mean rates are split into equal parts, each with a distribution and a hash of its own.
LARGEST_MEAN = 200


def tempered_weights(documents: DataFrame, power: float = 0.5) -> DataFrame:
    """``source, weight`` with weights that grow as a power of the source's rows: 1 keeps the mix, 0 evens it."""
    return documents.groupBy("source").agg(F.pow(F.count(F.lit(1)), F.lit(power)).alias("weight"))


def _unit(*parts: Column) -> Column:
    """A value from 0 up to but not 1, hashed from the given columns."""
    return F.shiftrightunsigned(F.xxhash64(*parts), 11) * F.lit(2.0 ** -53)


def poisson_distribution(mean: Column) -> Column:
    """Cumulative probabilities of 0, 1, 2, ... events, up to where doubles reach 1."""
    most = F.ceil(mean + 10 * F.sqrt(mean) + 20).cast("int")
    first = F.exp(-mean)
    steps = F.aggregate(
        F.sequence(F.lit(1), most), F.struct(first.alias("p"), F.array(first).alias("sums")),
        lambda state, k: F.struct(
            (state["p"] * mean / k).alias("p"),
            F.concat(state["sums"], F.array(F.element_at(state["sums"], -1) + state["p"] * mean / k)).alias("sums")))
    return steps["sums"]


def repetition_rates(documents: DataFrame, weights: DataFrame) -> tuple[DataFrame, int]:
    """``source, rate, parts, sums`` per source, and the number of sources.

    Sources that have no positive weight get no row. The mean number of copies over the corpus is 1.
    """
    sizes = documents.groupBy("source").agg(F.count(F.lit(1)).alias("size"))
    target = weights.select(F.col("source").alias("target"), "weight").where("weight > 0")
    both = sizes.join(target, F.col("source").eqNullSafe(F.col("target"))).select("source", "size", "weight")
    total = both.agg(F.count(F.lit(1)), F.sum("weight")).first()
    rows = documents.count()
    rate = F.col("weight") / F.lit(float(total[1] or 1)) * F.lit(float(rows)) / F.col("size")
    return (both.select("source", rate.alias("rate"))
            .withColumn("parts", F.greatest(F.lit(1), F.ceil(F.col("rate") / LARGEST_MEAN)).cast("int"))
            .withColumn("sums", poisson_distribution(F.col("rate") / F.col("parts")))), total[0]


def mix_sources(documents: DataFrame, weights: DataFrame, seed: int = 17) -> DataFrame:
    """``documents`` with each row repeated for its source's target weight, in random order, columns unchanged.

    ``weights`` holds ``source, weight`` with one row per source; a null source is a source like any other, and
    one without positive weight is left out. Rows that agree in id and text get the same number of copies.
    """
    rates, sources = repetition_rates(documents, weights)
    rates = rates.select(F.col("source").alias("of_source"), "parts", "sums")
    rows = documents.select(F.struct(*[F.col(f"`{c}`") for c in documents.columns]).alias("row"),
                            F.col("source").alias("source"), F.xxhash64("doc_id", "text").alias("identity"))
    joined = rows.join(F.broadcast(rates) if sources <= BROADCAST_SOURCES else rates,
                       F.col("source").eqNullSafe(F.col("of_source")))
    draws = F.transform(F.sequence(F.lit(1), F.col("parts")), lambda part: F.size(F.filter(
        "sums", lambda s: s <= _unit(F.lit(seed), F.col("identity"), part))))
    copies = F.aggregate(draws, F.lit(0), lambda a, b: a + b)
    return (joined.select("row", "identity", copies.alias("copies")).where("copies > 0")
            .select("row", "identity", F.explode(F.sequence(F.lit(1), F.col("copies"))).alias("copy"))
            .select("row", F.xxhash64(F.lit(seed + 1), "identity", "copy").alias("place"))
            .repartition("place").sortWithinPartitions("place").select("row.*"))
