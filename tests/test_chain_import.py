"""Loading a whole export into tables that already hold rows."""

from __future__ import annotations

from pyspark.sql import functions as F

from blockscope.catalog import read_table
from blockscope.plans.chain_import import TABLES, load_chain_export
from blockscope.plans.export import export_chain
from blockscope.plans.tables import LOAD_ERRORS_TABLE, RECEIPTS_TABLE, TOKENS_TABLE, Warehouse


def test_an_export_loads_back_unchanged_and_twice_changes_nothing(spark, data_root, tmp_path):
    root, folder = f"{data_root}/sf0.1", str(tmp_path / "export")
    exported = export_chain(spark, *[read_table(spark, root, t) for t in ("rpc_responses", "contract_code", "token_metadata")],
                            folder)
    wh = Warehouse(spark)
    receipts = read_table(spark, root, "receipts")
    wh.replace(RECEIPTS_TABLE, receipts.unionByName(receipts.limit(1)))
    before = wh.read(RECEIPTS_TABLE)
    report = {r["table_name"]: tuple(r)[1:] for r in load_chain_export(wh, folder).collect()}
    assert list(report) == list(TABLES)
    for name, spec in TABLES.items():
        columns = [c for c in spec.columns if c in exported[name].columns]
        rows = exported[name].select(*columns).collect()
        n, rejected, added, replaced, stored = report[name]
        assert (n, rejected) == (len(rows), 0)
        loaded = wh.read(spec).join(exported[name].select(*spec.key).distinct(), list(spec.key), "left_semi").select(*columns)
        assert sorted(map(repr, loaded.collect())) == sorted(map(repr, rows))
        if spec is RECEIPTS_TABLE:
            keys = exported[name].select("transaction_hash")
            assert replaced == before.join(keys, "transaction_hash", "left_semi").count() > 0
            assert stored == before.count() - replaced + n
        else:
            assert (added, replaced, stored) == (n, 0, n)
    again = {r["table_name"]: tuple(r)[1:] for r in load_chain_export(wh, folder).collect()}
    assert again == {name: (n, 0, 0, n, stored) for name, (n, _, _, _, stored) in report.items()}


def test_columns_are_matched_by_name_and_bad_rows_are_kept_aside(spark, tmp_path):
    day = tmp_path / "tokens" / "block_date=2019-03-01"  # made-up files in two column orders
    day.mkdir(parents=True)
    (day / "a.csv").write_text('name,address,extra,first_block\n"a, ""b""\nc",0x1,?,5\n"",0x2,?,\nx,,?,7\nx,0x3,?,many\n')
    (tmp_path / "tokens" / "b.csv").write_text("address,decimals\n0x4,18\n")
    wh = Warehouse(spark)
    report = {r["table_name"]: tuple(r)[1:] for r in load_chain_export(wh, str(tmp_path)).collect()}
    assert report.pop("tokens") == (5, 2, 3, 0, 3) and set(report.values()) == {(0, 0, 0, 0, 0)}
    rows = {r["address"]: (r["name"], r["first_block"], r["decimals"]) for r in wh.read(TOKENS_TABLE).collect()}
    assert rows == {"0x1": ('a, "b"\nc', 5, None), "0x2": ("", None, None), "0x4": (None, None, 18)}
    errors = wh.read(LOAD_ERRORS_TABLE).orderBy("colname").collect()
    assert [(e["colname"], e["err_reason"], e["raw_field_value"]) for e in errors] == [
        ("address", "null_key", None), ("first_block", "bad_value", "many")]
    assert wh.read(LOAD_ERRORS_TABLE).where(F.col("filename").endswith("a.csv")).count() == 2
