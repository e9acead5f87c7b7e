import os
import random

import duckdb
import pytest

from blockscope.llm import divergence
from tests.compare import assert_same

COLUMNS = "doc_id long, text string, lang string, source string, term string, n long, rows int"


@pytest.mark.parametrize("data", ["sf0.001", "odd"])
def test_report_equals_sql_on_generated_tables(spark, data_root, data):
    path = os.path.join(data_root, data, "documents.parquet")
    con = duckdb.connect()
    con.execute(f"CREATE VIEW documents AS SELECT * FROM read_parquet('{path}')")
    assert_same(divergence.source_divergence(spark, spark.read.parquet(path)), con, divergence.SOURCE_DIVERGENCE_SQL)


def test_report_equals_sql_on_made_up_rows(spark):
    draw = random.Random(4)
    terms = ("the", "The", "É", "é", "中文", "x1y", "a-b", "<", "z\x00z", "\U0001f600", "rare")
    rows = [(i, " ".join(draw.choices(terms, weights=range(len(terms), 0, -1), k=draw.randint(0, 9))),
             draw.choice(("en", "fr", None)), draw.choice(("a", "b", "c", None))) for i in range(300)]
    rows += [(7, "the copied text " * 3, "en", source) for source in "aaaab"] * 4  # one text, many copies
    rows += [(8, None, "en", "silent"), (None, "", "xx", "alone"), (9, "w" * 200_000, "xx", "long")]
    documents = spark.createDataFrame([(*r, "clash", 1, 2) for r in rows], COLUMNS)
    con = duckdb.connect()
    con.register("documents", documents.toPandas())
    report = divergence.source_divergence(spark, documents)
    assert_same(report, con, divergence.SOURCE_DIVERGENCE_SQL)
    pairs = {(r["source"], r["item"]) for r in report.where("lang = 'xx'").collect()}
    assert pairs == {("alone", "long"), ("long", "alone")}


def test_empty_table(spark):
    assert divergence.source_divergence(spark, spark.createDataFrame([], COLUMNS)).collect() == []
