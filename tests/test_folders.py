"""Loading folders of exported files and exporting node responses as folders."""

from __future__ import annotations

import datetime as dt

from blockscope import jobs
from blockscope.catalog import read_table
from blockscope.operators import tokens
from blockscope.plans.export import export_chain, exported_rows
from blockscope.plans.tables import LOAD_ERRORS_TABLE, TRANSACTIONS_TABLE, Warehouse
from blockscope.sources import rpc
from blockscope.sources.folders import read_lines

HEADER = "hash,nonce,block_hash,block_number,transaction_index,from_address,to_address,value,gas,gas_price,input"


def test_lines_keep_their_numbers_in_files_read_in_pieces(spark, tmp_path):
    files = {f"transactions/day {i}+x/part.csv": [f"{i}-{n}" if n % 7 else "" for n in range(1, 400 * i)]
             for i in (1, 2, 5)}
    for name, texts in files.items():
        (tmp_path / name).parent.mkdir(parents=True)
        (tmp_path / name).write_text("".join(t + "\n" for t in texts))
    before = spark.conf.get("spark.sql.files.maxPartitionBytes")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "1000")
    try:
        lines = read_lines(spark, str(tmp_path), "transactions")
        got = {(r["file_name"], r["line_number"]): r["line"] for r in lines.collect()}
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", before)
    assert got == {(name, n + 1): t for name, texts in files.items() for n, t in enumerate(texts)}


def test_each_file_is_accounted_for(spark, tmp_path):
    good = "0xh{},5,0xb1,{},0,0xf1,0xt1,1,21000,10,0x"
    day = tmp_path / "transactions" / "block_date=2019-03-01"
    day.mkdir(parents=True)
    (day / "a.csv").write_text("\n".join([HEADER, good.format(1, 9), good.format(2, 7), "broken", "", ""]))  # made up
    (tmp_path / "transactions" / "b.csv").write_text(HEADER + "\n")
    (tmp_path / "transactions" / "notes.txt").write_text("not an export\n")
    location = str(tmp_path / "warehouse")
    source = tmp_path.as_uri()
    for runs in (1, 2):
        rows = {r["file_name"]: tuple(r)[1:] for r in jobs.load_export_folder(spark, source, location).collect()}
        assert rows == {
            "transactions/block_date=2019-03-01/a.csv": ("transactions", dt.date(2019, 3, 1), 5, 2, 1, 7, 9),
            "transactions/b.csv": ("transactions", None, 1, 0, 0, None, None)}
        wh = Warehouse(spark, location)
        assert wh.read(TRANSACTIONS_TABLE).count() == 2 * runs
        errors = wh.read(LOAD_ERRORS_TABLE).collect()
        assert [(e["line_number"], e["raw_line"]) for e in errors] == [(4, "broken")] * runs


def test_exported_tables_read_back_as_extracted(spark, data_root, tmp_path):
    root = f"{data_root}/sf0.1"
    responses, code, meta = (read_table(spark, root, t) for t in ("rpc_responses", "contract_code", "token_metadata"))
    logs, receipts = rpc.extract_logs(responses), rpc.extract_receipts(responses)
    transfers = tokens.extract_token_transfers(logs)
    want = {"blocks": rpc.extract_blocks(responses), "transactions": rpc.extract_transactions(responses),
            "receipts": receipts, "logs": logs, "token_transfers": transfers,
            "contracts": tokens.extract_contracts(receipts, code), "tokens": tokens.extract_tokens(transfers, meta)}
    for _ in range(2):
        got = export_chain(spark, responses, code, meta, str(tmp_path / "lake"))
        for name, rows in want.items():
            assert sorted(map(repr, got[name].select(*rows.columns).collect())) == sorted(map(repr, rows.collect()))
    days = {r["table_name"]: 0 for r in exported_rows(got).collect()}
    for r in exported_rows(got).collect():
        days[r["table_name"]] += r["rows"]
    assert days == {name: rows.count() for name, rows in want.items() if rows.count()}
