"""Following ether forward in time from one address."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from blockscope.operators.cleaning import first_deliveries
from blockscope.session import shared_dir

#: A transaction's place in the chain's order.
_PLACE = ("block_number", "transaction_index", "hash")


def ether_moves(transactions: DataFrame, receipts: DataFrame) -> DataFrame:
    """Transactions that moved ether, once per hash: ``sender``, ``receiver``, ``value`` and ``place``.

    Failed transactions, zero values and contract creations move nothing to an address.
    """
    failed = receipts.where(F.col("status") == 0).select(F.col("transaction_hash").alias("hash"))
    once = first_deliveries(transactions.select(*_PLACE, "from_address", "to_address", "value", "ingested_at"))
    return (once.where((F.col("value") > 0) & F.col("to_address").isNotNull()).join(failed, "hash", "left_anti")
            .select(F.lower("from_address").alias("sender"), F.lower("to_address").alias("receiver"), "value",
                    F.struct(*_PLACE).alias("place")))


def trace_funds_forward(transactions: DataFrame, receipts: DataFrame, source: str | None = None) -> DataFrame:
    """Every address that ether held by ``source`` may have reached, and the transaction that first took it there.

    An address holds such ether from the first transaction it receives from an address that held some
    before. Each round follows the transactions of the addresses whose first receipt was found or moved
    earlier in the round before, until none is left, so there is no limit on the number of steps. Without
    a ``source``, the sender of the largest transaction is traced.
    """
    spark = transactions.sparkSession
    shared_dir(spark)
    moves = ether_moves(transactions, receipts).checkpoint(eager=True)
    if source is None:
        largest = moves.orderBy(F.col("value").desc(), F.col("place.hash").asc()).select("sender").first()
        source = largest["sender"] if largest else ""
    source = source.lower()
    moves = moves.where((F.col("receiver") != source) & (F.col("sender") != F.col("receiver"))).drop("value")

    reached = (moves.where(F.col("sender") == source).groupBy(F.col("receiver").alias("address"))
               .agg(F.min("place").alias("place"))
               .select("address", "place", F.lit(source).alias("via"), F.lit(1).alias("hops"), F.lit(True).alias("news"))
               .checkpoint(eager=True))
    while not reached.where("news").isEmpty():
        holders = reached.where("news").select(F.col("address").alias("sender"), F.col("place").alias("since"), "hops")
        found = (moves.join(holders, "sender").where(F.col("place") > F.col("since")).groupBy("receiver")
                 .agg(F.min(F.struct("place", F.col("sender").alias("via"), (F.col("hops") + 1).alias("hops")))
                      .alias("new"))
                 .withColumnRenamed("receiver", "address"))
        # The same transaction counts as news when its sender turned out to be nearer or farther.
        better = F.col("new").isNotNull() & (
            F.col("place").isNull() | (F.col("new.place") < F.col("place"))
            | ((F.col("new.place") == F.col("place")) & (F.col("new.hops") != F.col("hops"))))
        reached = (reached.drop("news").join(found, "address", "full").withColumn("news", better)
                   .select("address", *[F.when(F.col("news"), F.col(f"new.{c}")).otherwise(F.col(c)).alias(c)
                                        for c in ("place", "via", "hops")], "news")
                   .checkpoint(eager=True))
    return reached.select("address", F.col("place.hash").alias("hash"), F.col("place.block_number").alias("block_number"),
                          F.col("via").alias("via_address"), F.col("hops").cast("int").alias("hops"))
