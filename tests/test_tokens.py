"""Token transfers and balances: exact 256-bit arithmetic checked against Python integers."""

from __future__ import annotations

from collections import defaultdict

from blockscope.catalog import read_table
from blockscope.operators.tokens import (BATCH_TOPIC, SINGLE_TOPIC, TRANSFER_TOPIC, extract_item_transfers, extract_token_transfers, token_balances,
                                         token_holder_register, top_token_holders)
from blockscope.schemas import LOGS

ZERO = "0x" + "0" * 40


def _topic(addr: str) -> str:
    return "0x" + "0" * 24 + addr[2:]


def _brute_balances(rows):
    bal, touch = defaultdict(int), defaultdict(int)
    for r in rows:
        amount = int(r["value_hex"], 16)
        bal[(r["token_address"], r["to_address"])] += amount
        bal[(r["token_address"], r["from_address"])] -= amount
        touch[(r["token_address"], r["to_address"])] += 1
        if r["from_address"] != r["to_address"]:
            touch[(r["token_address"], r["from_address"])] += 1
    return {k: (str(v), touch[k]) for k, v in bal.items()}


def test_balances_match_integer_arithmetic_on_generated_logs(spark, sf001):
    transfers = extract_token_transfers(read_table(spark, sf001, "logs"))
    want = _brute_balances(transfers.collect())
    got = {(r["token_address"], r["holder"]): (r["balance"], r["transfers"])
           for r in token_balances(transfers).collect()}
    assert got == want


def test_wide_amounts_self_transfers_and_mints(spark):
    a, b = "0x" + "a" * 40, "0x" + "b" * 40
    token = "0x" + "c" * 40
    top = "0x" + "f" * 64
    rows = [  # made-up logs for the test
        (0, "t1", 0, "bh", 1, token, top, [TRANSFER_TOPIC, _topic(ZERO), _topic(a)]),            # mint 2^256-1
        (1, "t1", 0, "bh", 1, token, "0x" + "0" * 63 + "5", [TRANSFER_TOPIC, _topic(a), _topic(b)]),
        (2, "t2", 1, "bh", 1, token, "0x" + "0" * 63 + "9", [TRANSFER_TOPIC, _topic(b), _topic(b)]),  # self
        (2, "t2", 1, "bh", 1, token, "0x" + "0" * 63 + "9", [TRANSFER_TOPIC, _topic(b), _topic(b)]),  # repeat
        (3, "t3", 2, "bh", 1, token, "0x" + "0" * 63 + "1", [TRANSFER_TOPIC.upper().replace("0X", "0x"),
                                                             _topic(a), _topic(b)]),           # upper-case topic
        (4, "t4", 3, "bh", 1, token, "0x01", [TRANSFER_TOPIC, _topic(a), _topic(b)]),          # short data
        (5, "t5", 4, "bh", 1, token, "0x" + "0" * 64, [TRANSFER_TOPIC, _topic(a)]),            # two topics
        (6, "t6", 5, "bh", 1, token, "0x" + "0" * 64, []),                                      # anonymous
    ]
    logs = spark.createDataFrame(rows, LOGS)
    transfers = extract_token_transfers(logs)
    assert transfers.count() == 4
    got = {r["holder"]: (r["balance"], r["transfers"]) for r in token_balances(transfers).collect()}
    assert got[ZERO] == (str(-(2 ** 256 - 1)), 1)
    assert got[a] == (str(2 ** 256 - 1 - 5 - 1), 3)
    assert got[b] == ("6", 3)
    mint = [r for r in transfers.collect() if r["from_address"] == ZERO][0]
    assert mint["value"] is None and mint["value_hex"] == top
    holders = top_token_holders(token_balances(transfers)).orderBy("rank").collect()
    assert [h["holder"] for h in holders] == [a, b]
    assert holders[0]["holders_total"] == 2


def test_holder_concentration_matches_brute_force(spark, sf001):
    transfers = extract_token_transfers(read_table(spark, sf001, "logs"))
    balances = _brute_balances(transfers.collect())
    by_token = defaultdict(list)
    for (token, _), (bal, _) in balances.items():
        if int(bal) > 0:
            by_token[token].append(int(bal))
    from blockscope.operators.tokens import token_holder_concentration
    got = {r["token_address"]: r for r in token_holder_concentration(token_balances(transfers)).collect()}
    assert got.keys() == by_token.keys()
    for token, values in by_token.items():
        total = float(sum(values))
        shares = sorted((v / total for v in values), reverse=True)
        assert got[token]["holders"] == len(values)
        assert abs(got[token]["hhi"] - sum(s * s for s in shares)) < 1e-9
        assert abs(got[token]["top_share"] - sum(shares[:10])) < 1e-9


def test_register_gives_the_balances_at_every_block(spark, sf001):
    transfers = extract_token_transfers(read_table(spark, sf001, "logs"))
    rows = transfers.collect()
    register = token_holder_register(transfers).collect()
    numbers = sorted({r["block_number"] for r in rows})
    for block in [numbers[0] - 1, numbers[0], numbers[len(numbers) // 2], numbers[len(numbers) // 2] + 1, numbers[-1]]:
        want = {k: v[0] for k, v in _brute_balances([r for r in rows if r["block_number"] <= block]).items()
                if v[0] != "0"}
        got = {(r["token_address"], r["holder"]): r["balance"] for r in register
               if r["from_block"] <= block and (r["to_block"] is None or r["to_block"] >= block)}
        assert got == want


def test_register_rows_begin_only_where_a_balance_changes(spark):
    a, b, token = "0xa", "0xb", "0xt"
    wide = 2 ** 32
    moves = [(token, ZERO, a, 5, wide), (token, a, b, 7, 1), (token, b, a, 7, 1),    # cancels out within block 7
             (token, a, a, 8, 3), (token, a, b, 9, wide), (token, b, a, 12, 2)]
    transfers = spark.createDataFrame([(*m[:4], f"0x{m[4]:064x}") for m in moves],
                                      "token_address string, from_address string, to_address string, "
                                      "block_number long, value_hex string")
    got = {tuple(r)[1:] for r in token_holder_register(transfers).collect()}
    assert got == {(ZERO, 5, None, str(-wide)), (a, 5, 8, str(wide)), (b, 9, 11, str(wide)),
                   (a, 12, None, "2"), (b, 12, None, str(wide - 2))}


def _items_of(topics, data):
    """The (item, amount) pairs of one event, read byte by byte."""
    if len(topics) != 4 or any(len(t) != 66 for t in topics):
        return []
    kind = topics[0].lower()
    if kind == TRANSFER_TOPIC:
        return [(int(topics[3], 16), 1)]
    try:
        raw = bytes.fromhex(data[2:])
    except ValueError:
        return []
    if len(raw) % 32 or len(raw) < 64 or not data.startswith("0x"):
        return []
    words = [int.from_bytes(raw[i:i + 32]) for i in range(0, len(raw), 32)]
    if kind == SINGLE_TOPIC:
        return [tuple(words)] if len(words) == 2 else []
    lists = []
    for start in words[:2] if kind == BATCH_TOPIC else []:
        length = int.from_bytes(raw[start:start + 32]) if start + 32 <= len(raw) else len(raw)
        if start + 32 * (length + 1) > len(raw):
            return []
        lists.append([int.from_bytes(raw[start + 32 * i:start + 32 * (i + 1)]) for i in range(1, length + 1)])
    return list(zip(*lists)) if lists and len(lists[0]) == len(lists[1]) else []


def test_item_transfers_equal_a_reading_byte_by_byte(spark):
    a, b, token = "0x" + "A" * 40, "0x" + "b" * 40, "0x" + "C" * 40
    top = 2 ** 256 - 1

    def words(*values):
        return "0x" + "".join(f"{v:064x}" for v in values)

    batches = [  # made-up event data
        words(64, 160, 2, 7, 7, 2, top, 0), words(64, 96, 0, 0), words(64, 64, 1, 5), words(64, 160, 2, 7, 8, 1, 1, 1),
        words(64, 160, 2, 7, 8, 3, 1, 1), words(top, 64, 1, 5), words(64, 2 ** 62, 1, 5), words(64, 64, top), words(64, 64),
        words(64, 224, 4, 1, 2, 3, 4, 4, 5, 6, 7, 8), words(0, 0), words(65, 65, 1 << 8, 5 << 8, 0), words(64), "0x", "0x12", "", words(64, 64, 1, 5) + "0"]
    events = [([BATCH_TOPIC, _topic(a), _topic(a), _topic(b)], data) for data in batches]
    events += [([SINGLE_TOPIC.upper().replace("0X", "0x"), _topic(a), _topic(b), _topic(a)], d)
               for d in (words(top, 3), words(1), words(1, 2, 3), "0x")]
    events += [([TRANSFER_TOPIC, _topic(a), _topic(b), words(top)], "anything"), ([TRANSFER_TOPIC, _topic(a), _topic(b)], words(1)),
               ([BATCH_TOPIC], words(64, 64, 1, 5)), ([], words(1, 2)), ([TRANSFER_TOPIC, _topic(a), _topic(b), "0x1"], "0x")]
    rows = [(i, "t", 0, "bh", 9, token, data, topics) for i, (topics, data) in enumerate(events)]
    got = extract_item_transfers(spark.createDataFrame(rows + rows, LOGS)).collect()
    want = []
    for i, (topics, data) in enumerate(events):
        first = 1 if topics and topics[0] == TRANSFER_TOPIC else 2
        want += [("t", i, position, 9, token, *["0x" + t[-40:].lower() for t in topics[first:first + 2]], str(item), str(n))
                 for position, (item, n) in enumerate(_items_of(topics, data))]
    assert sorted(map(tuple, got)) == sorted(want) and len(want) > 8
