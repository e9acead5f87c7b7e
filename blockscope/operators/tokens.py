"""Token and item transfers, balances and holders, created contracts and token metadata.

Token amounts are 256-bit. Sums that must stay exact beyond ``decimal(38,0)``
are computed as eight ordinary sums over 32-bit limbs of the hex amount; only
the per-holder results are folded into base-10 text, by a small vectorised
helper, after all the heavy work has been aggregated on the JVM.
"""

from __future__ import annotations

import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import types as T
from pyspark.sql import functions as F
from pyspark.sql.functions import pandas_udf

from blockscope.functions.hexcodec import hex_limbs, hex_to_decimal, hex_to_long
from blockscope.operators.cleaning import with_header_day
from blockscope.schemas import WEI

#: Topic 0 of the standard Transfer(address,address,uint256) event (keccak-256 of its signature).
TRANSFER_TOPIC = "0xddf252ad1be2c89b69c2b068fc378daa952ba7f163c4a11628f55a4df523b3ef"

#: Topics 0 of the multi-token events TransferSingle(address,address,address,uint256,uint256) and
#: TransferBatch(address,address,address,uint256[],uint256[]).
SINGLE_TOPIC = "0xc3d58168c5ae7397731d063d5bbf3d657854427343f4c083240f7aacaa2d0f62"
BATCH_TOPIC = "0x4a39dc06d4c0dbc64b70af90fd698a233a518aa5d07e595d983b8c0526c8f7fb"

#: The six function selectors of the standard fungible-token interface:
#: totalSupply, balanceOf, transfer, transferFrom, approve, allowance.
ERC20_SELECTORS = ("18160ddd", "70a08231", "a9059cbb", "23b872dd", "095ea7b3", "dd62ed3e")

LIMBS = 8
LIMB_BITS = 32


def extract_token_transfers(logs: DataFrame) -> DataFrame:
    """Decode standard Transfer events: exactly three topics, the Transfer signature, a 32-byte amount."""
    is_transfer = ((F.size("topics") == 3)
                   & (F.lower(F.get(F.col("topics"), 0)) == F.lit(TRANSFER_TOPIC))
                   & F.col("data").rlike("^0x[0-9a-fA-F]{64}$"))
    t = logs.where(is_transfer)
    one = t.groupBy("transaction_hash", "log_index").agg(
        F.first(F.struct("address", "topics", "data", "block_number")).alias("_l"))

    def party(i: int):
        return F.concat(F.lit("0x"), F.lower(F.substring(F.get(F.col("_l.topics"), i), -40, 40)))

    return one.select(
        F.col("_l.address").alias("token_address"), party(1).alias("from_address"), party(2).alias("to_address"),
        hex_to_decimal(F.col("_l.data")).alias("value"), F.lower(F.col("_l.data")).alias("value_hex"),
        "transaction_hash", F.col("log_index").cast("bigint"), F.col("_l.block_number").alias("block_number"))


@pandas_udf(T.StringType())
def limbs_to_text(*limb_sums: pd.Series) -> pd.Series:
    """Fold per-limb sums (least significant first, each a signed exact integer) into base-10 text."""
    out = []
    for values in zip(*limb_sums):
        total = 0
        for i, v in enumerate(values):
            total += int(v) << (LIMB_BITS * i)
        out.append(str(total))
    return pd.Series(out, dtype=object)


def _word(digits: Column, byte: Column | int) -> Column:
    """The 32-byte word at a byte position of hex digits, as a ``0x`` quantity."""
    at = F.lit(byte).cast("int") * 2 + 1
    return F.concat(F.lit("0x"), F.substring(digits, at, F.lit(64)))


def _listed_words(digits: Column, head: int) -> Column:
    """The words of a list in event data; null if it does not lie within the data.

    The word at byte ``head`` says where the list starts: with its length, which its words follow.
    """
    last = (F.length(digits) / 2 - 32).cast("bigint")  # where the data's last word starts
    start = hex_to_long(_word(digits, head))
    length = F.when(start <= last, hex_to_long(_word(digits, F.when(start <= last, start))))
    fits = length <= F.floor((last - start) / 32)
    words = F.transform(F.sequence(F.lit(1), F.when(fits & (length > 0), length)),
                        lambda i: _word(digits, start + 32 * i))
    return F.when(fits & (length == 0), F.array().cast("array<string>")).when(fits, words)


def extract_item_transfers(logs: DataFrame) -> DataFrame:
    """Decode transfers of numbered items and of multi-token contracts: one row per item moved.

    Item transfers carry the item in a fourth topic, single multi-token transfers an item and an amount in
    their data, batches two lists of the same length. Events with other data are left out, repeated logs
    count once. Item numbers and amounts are exact base-10 text of up to 256 bits.
    """
    kind = F.lower(F.get("topics", 0))
    once = (logs.where((F.size("topics") == 4) & F.forall("topics", lambda t: t.rlike("^0x[0-9a-fA-F]{64}$"))
                       & kind.isin(TRANSFER_TOPIC, SINGLE_TOPIC, BATCH_TOPIC))
            .groupBy("transaction_hash", "log_index")
            .agg(F.first(F.struct("address", "topics", "data", "block_number")).alias("log"))
            .select("transaction_hash", "log_index", "log.*").withColumn("kind", kind)
            .withColumn("digits", F.when(F.col("data").rlike("^0x([0-9a-fA-F]{64})*$"), F.substring("data", 3, 1 << 30))))
    item, digits = F.col("kind") == TRANSFER_TOPIC, F.col("digits")
    single = (F.col("kind") == SINGLE_TOPIC) & (F.length(digits) == 128)
    batch = (F.col("kind") == BATCH_TOPIC) & (F.length(digits) >= 128)

    def moved(of_item: Column, byte: int) -> Column:
        return (F.when(item, F.array(of_item)).when(single, F.array(_word(digits, byte)))
                .when(batch, _listed_words(digits, byte)))

    def party(of_item: int) -> Column:
        topic = F.get("topics", F.when(item, of_item).otherwise(of_item + 1))
        return F.concat(F.lit("0x"), F.lower(F.substring(topic, -40, 40)))

    lists = once.select(
        "transaction_hash", F.col("log_index").cast("bigint"), "block_number", F.col("address").alias("token_address"),
        party(1).alias("from_address"), party(2).alias("to_address"),
        moved(F.get("topics", 3), 0).alias("items"), moved(F.lit("0x1"), 32).alias("amounts"))
    rows = lists.where(F.size("items") == F.size("amounts")).select(
        *[c for c in lists.columns if c not in ("items", "amounts")],
        F.posexplode(F.arrays_zip("items", "amounts")).alias("position", "moved"))

    def text(quantity: str) -> Column:
        limbs = hex_limbs(F.col(quantity), LIMBS)
        return limbs_to_text(*[F.get(limbs, i) for i in range(LIMBS)])

    return rows.select("transaction_hash", "log_index", "position", "block_number", "token_address", "from_address",
                       "to_address", text("moved.items").alias("item_id"), text("moved.amounts").alias("amount"))


def token_balances(transfers: DataFrame) -> DataFrame:
    """Net balance of every (token, holder) from all transfers, exact for 256-bit amounts.

    Each transfer is split into a credit leg for the receiver and a debit leg
    for the sender; limb sums are combined map-side, so a token or holder with
    a huge share of transfers is reduced before the shuffle.
    """
    t = transfers.select("token_address", "from_address", "to_address",
                         hex_limbs(F.col("value_hex"), LIMBS).alias("limbs"))
    self_transfer = F.col("from_address") == F.col("to_address")
    credit = t.select("token_address", F.col("to_address").alias("holder"), F.lit(1).alias("sign"),
                      F.lit(1).alias("touch"), "limbs")
    debit = t.select("token_address", F.col("from_address").alias("holder"), F.lit(-1).alias("sign"),
                     F.when(self_transfer, 0).otherwise(1).alias("touch"), "limbs")
    legs = credit.unionByName(debit)
    sums = [F.sum(F.col("sign") * F.get(F.col("limbs"), i).cast("decimal(20,0)")).cast(WEI).alias(f"l{i}")
            for i in range(LIMBS)]
    agg = legs.groupBy("token_address", "holder").agg(F.sum("touch").alias("transfers"), *sums)
    return agg.select("token_address", "holder",
                      limbs_to_text(*[F.col(f"l{i}") for i in range(LIMBS)]).alias("balance"),
                      F.col("transfers").cast("bigint"))


def token_holder_register(transfers: DataFrame) -> DataFrame:
    """Who held what when: one row per token, holder and block range with an unchanged, non-zero balance.

    ``to_block`` is null while the balance still stands. Transfers are first summed per holder and block,
    combined map-side, so the running sums see at most one row per block however busy a holder is.
    Transfers without a block number cannot be dated and are left out.
    """
    t = transfers.where(F.col("block_number").isNotNull()).select(
        "token_address", "from_address", "to_address", "block_number",
        hex_limbs(F.col("value_hex"), LIMBS).alias("limbs"))
    t = t.where(F.col("from_address") != F.col("to_address"))
    legs = t.select("token_address", F.col("to_address").alias("holder"), "block_number", F.lit(1).alias("sign"),
                    "limbs").unionByName(
        t.select("token_address", F.col("from_address").alias("holder"), "block_number", F.lit(-1).alias("sign"),
                 "limbs"))
    moved = legs.groupBy("token_address", "holder", "block_number").agg(*[
        F.sum(F.col("sign") * F.get(F.col("limbs"), i).cast("decimal(20,0)")).cast(WEI).alias(f"l{i}")
        for i in range(LIMBS)]).where(" OR ".join(f"l{i} <> 0" for i in range(LIMBS)))
    by_block = Window.partitionBy("token_address", "holder").orderBy("block_number")
    so_far = by_block.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    running = moved.select("token_address", "holder", "block_number",
                           *[F.sum(f"l{i}").over(so_far).cast(WEI).alias(f"l{i}") for i in range(LIMBS)])
    held = running.select("token_address", "holder", "block_number",
                          limbs_to_text(*[F.col(f"l{i}") for i in range(LIMBS)]).alias("balance"))
    changes = (held.withColumn("_before", F.lag("balance", 1, "0").over(by_block))
               .where(F.col("balance") != F.col("_before")))
    return (changes.withColumn("to_block", F.lead("block_number").over(by_block) - 1)
            .where(F.col("balance") != "0")
            .select("token_address", "holder", F.col("block_number").alias("from_block"), "to_block", "balance"))


def top_token_holders(balances: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` largest positive holders per token, with the token's positive-holder count and share."""
    pos = balances.where(~F.col("balance").startswith("-") & (F.col("balance") != "0"))
    totals = pos.groupBy("token_address").agg(F.count(F.lit(1)).alias("holders_total"),
                                               F.sum(F.col("balance").cast("double")).alias("_sum"))
    w = Window.partitionBy("token_address").orderBy(F.length("balance").desc(), F.col("balance").desc(),
                                                    F.col("holder").asc())
    ranked = pos.withColumn("rank", F.row_number().over(w)).where(F.col("rank") <= k)
    return (ranked.join(totals, "token_address")
            .select("token_address", F.col("rank").cast("int"), "holder", "balance",
                    F.col("holders_total").cast("bigint"),
                    (F.col("balance").cast("double") / F.col("_sum")).alias("share")))


def extract_contracts(receipts: DataFrame, contract_code: DataFrame) -> DataFrame:
    """Contracts created on chain, their latest saved bytecode and whether they expose the token interface."""
    created = (receipts.where(F.col("contract_address").isNotNull())
               .groupBy(F.col("contract_address").alias("address"))
               .agg(F.min("block_number").alias("block_number")))
    code = contract_code.groupBy("address").agg(F.max_by("bytecode", "fetched_at").alias("bytecode"))
    out = created.join(code, "address", "left")
    lowered = F.lower(F.col("bytecode"))
    erc20 = F.lit(True)
    for sel in ERC20_SELECTORS:
        erc20 = erc20 & lowered.contains(sel)
    return out.select("address", "block_number", "bytecode",
                      F.coalesce(erc20, F.lit(False)).alias("is_erc20"))


def extract_tokens(transfers: DataFrame, token_metadata: DataFrame) -> DataFrame:
    """One row per token seen in transfers with its latest saved name, symbol, decimals and supply."""
    seen = transfers.groupBy(F.col("token_address").alias("address")).agg(
        F.min("block_number").alias("first_block"), F.count(F.lit(1)).cast("bigint").alias("transfers"))
    meta = token_metadata.groupBy("address").agg(
        F.max_by(F.struct("name", "symbol", "decimals", "total_supply"), F.col("fetched_at")).alias("_m"))
    return (seen.join(meta, "address", "left")
            .select("address", "first_block", "transfers", F.col("_m.name").alias("name"),
                    F.col("_m.symbol").alias("symbol"), F.col("_m.decimals").alias("decimals"),
                    F.col("_m.total_supply").alias("total_supply")))


def token_transfer_volume_by_day(transfers: DataFrame, blocks: DataFrame) -> DataFrame:
    """Per (token, header day): transfers, distinct parties and the exact raw amount moved.

    ``amount_raw`` is null if the day's total no longer fits ``decimal(38,0)``.
    """
    t = with_header_day(transfers, blocks)
    agg = t.groupBy("token_address", "day").agg(
        F.count(F.lit(1)).alias("transfers"), F.count_distinct("from_address").alias("senders"),
        F.count_distinct("to_address").alias("receivers"), F.try_sum("value").alias("amount_raw"),
        F.count(F.when(F.col("value").isNull(), 1)).alias("oversized"))
    return agg.select("token_address", "day", F.col("transfers").cast("bigint"), F.col("senders").cast("bigint"),
                      F.col("receivers").cast("bigint"), F.col("amount_raw").cast(WEI),
                      F.col("oversized").cast("bigint"))


def contract_creations_by_day(contracts: DataFrame, blocks: DataFrame) -> DataFrame:
    """Contracts created per header day, with token-like, missing-code and empty-code counts."""
    c = with_header_day(contracts, blocks)
    agg = c.groupBy("day").agg(
        F.count(F.lit(1)).alias("created"), F.count(F.when(F.col("is_erc20"), 1)).alias("erc20_like"),
        F.count(F.when(F.col("bytecode").isNull(), 1)).alias("no_code"),
        F.count(F.when(F.col("bytecode") == "0x", 1)).alias("empty_code"))
    return agg.select("day", *[F.col(c).cast("bigint") for c in ("created", "erc20_like", "no_code", "empty_code")])


# Reference SQL (DuckDB) over the raw views. Balances need exact 256-bit sums, which DuckDB cannot
# express, so they are checked against integer arithmetic in the tests instead.
EXTRACT_TOKEN_TRANSFERS_SQL = f"""
WITH t AS (SELECT * FROM logs
           WHERE len(topics) = 3 AND lower(topics[1]) = '{TRANSFER_TOPIC}'
             AND regexp_full_match(data, '0x[0-9a-fA-F]{{64}}')),
one AS (SELECT * EXCLUDE (rn) FROM (
    SELECT *, row_number() OVER (PARTITION BY transaction_hash, log_index ORDER BY block_number) AS rn FROM t)
    WHERE rn = 1)
SELECT address AS token_address, '0x' || lower(right(topics[2], 40)) AS from_address,
       '0x' || lower(right(topics[3], 40)) AS to_address,
       CASE WHEN ('0x' || substr(data, 3, 32))::UHUGEINT = 0
             AND ('0x' || substr(data, 35, 32))::UHUGEINT <= 99999999999999999999999999999999999999::UHUGEINT
            THEN ('0x' || substr(data, 35, 32))::UHUGEINT::DECIMAL(38,0) END AS value,
       lower(data) AS value_hex, transaction_hash, log_index, block_number
FROM one
"""

EXTRACT_CONTRACTS_SQL = """
WITH c AS (SELECT contract_address AS address, MIN(block_number) AS block_number FROM receipts
           WHERE contract_address IS NOT NULL GROUP BY 1),
code AS (SELECT address, arg_max(bytecode, fetched_at) AS bytecode FROM contract_code GROUP BY 1)
SELECT c.address, c.block_number, code.bytecode,
       COALESCE(contains(lower(code.bytecode), '18160ddd') AND contains(lower(code.bytecode), '70a08231')
                AND contains(lower(code.bytecode), 'a9059cbb') AND contains(lower(code.bytecode), '23b872dd')
                AND contains(lower(code.bytecode), '095ea7b3') AND contains(lower(code.bytecode), 'dd62ed3e'),
                false) AS is_erc20
FROM c LEFT JOIN code USING (address)
"""

EXTRACT_TOKENS_SQL = f"""
WITH t AS ({EXTRACT_TOKEN_TRANSFERS_SQL}),
s AS (SELECT token_address AS address, MIN(block_number) AS first_block, COUNT(*) AS transfers FROM t GROUP BY 1),
m AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY address ORDER BY fetched_at DESC) AS rn
                     FROM token_metadata) WHERE rn = 1)
SELECT s.address, s.first_block, s.transfers::BIGINT AS transfers, m.name, m.symbol, m.decimals, m.total_supply
FROM s LEFT JOIN m USING (address)
"""

TOKEN_TRANSFER_VOLUME_BY_DAY_SQL = f"""
WITH t AS ({EXTRACT_TOKEN_TRANSFERS_SQL}),
h AS (SELECT number, MIN(timestamp) AS ts FROM blocks GROUP BY number)
SELECT token_address, (TIMESTAMP '1970-01-01' + TO_DAYS(CAST(FLOOR(h.ts / 86400) AS INTEGER))) AS day,
       COUNT(*)::BIGINT AS transfers, COUNT(DISTINCT from_address)::BIGINT AS senders,
       COUNT(DISTINCT to_address)::BIGINT AS receivers, SUM(value)::DECIMAL(38,0) AS amount_raw,
       COUNT(*) FILTER (WHERE value IS NULL)::BIGINT AS oversized
FROM t JOIN h ON h.number = t.block_number GROUP BY 1, 2
"""

CONTRACT_CREATIONS_BY_DAY_SQL = f"""
WITH c AS ({EXTRACT_CONTRACTS_SQL}),
h AS (SELECT number, MIN(timestamp) AS ts FROM blocks GROUP BY number)
SELECT (TIMESTAMP '1970-01-01' + TO_DAYS(CAST(FLOOR(h.ts / 86400) AS INTEGER))) AS day, COUNT(*)::BIGINT AS created,
       COUNT(*) FILTER (WHERE is_erc20)::BIGINT AS erc20_like, COUNT(*) FILTER (WHERE bytecode IS NULL)::BIGINT AS no_code,
       COUNT(*) FILTER (WHERE bytecode = '0x')::BIGINT AS empty_code
FROM c JOIN h ON h.number = c.block_number GROUP BY 1
"""


def token_holder_concentration(balances: DataFrame, k: int = 10) -> DataFrame:
    """How concentrated each token's supply is among its positive holders.

    ``hhi`` is the Herfindahl index (sum of squared shares, 1 for a single
    holder, near 0 for a wide spread) and ``top_share`` the share held by the
    ``k`` largest holders. Shares are taken over positive balances as doubles.
    """
    pos = (balances.where(~F.col("balance").startswith("-") & (F.col("balance") != "0"))
           .select("token_address", "holder", "balance", F.col("balance").cast("double").alias("_b")))
    totals = pos.groupBy("token_address").agg(F.count(F.lit(1)).alias("holders"), F.sum("_b").alias("_total"))
    shares = pos.join(totals, "token_address").withColumn("_s", F.col("_b") / F.col("_total"))
    hhi = shares.groupBy("token_address").agg(F.sum(F.col("_s") * F.col("_s")).alias("hhi"))
    w = Window.partitionBy("token_address").orderBy(F.length("balance").desc(), F.col("balance").desc(),
                                                    F.col("holder").asc())
    top = (shares.withColumn("_r", F.row_number().over(w)).where(F.col("_r") <= k)
           .groupBy("token_address").agg(F.sum("_s").alias("top_share")))
    return (totals.join(hhi, "token_address").join(top, "token_address")
            .select("token_address", F.col("holders").cast("bigint"), "hhi", "top_share"))
