import hashlib
import random
import re

from pyspark.sql import functions as F

from blockscope.llm import infill


def expected(doc_id, text):
    """The transformation written with plain string operations."""
    text = text or ""
    units = re.findall(r"[A-Za-z]+|[^A-Za-z]", text)
    digest = hashlib.sha256(f"1:{'' if doc_id is None else doc_id}".encode()).hexdigest()
    h = [int(digest[8 * i:8 * i + 8], 16) for i in range(4)]
    if not text or re.search("<[PSM]>", text) or h[2] % 100 >= 90:
        return doc_id, len(units), "plain", None, None, text
    first, second = sorted((h[0] % (len(units) + 1), h[1] % (len(units) + 1)))
    prefix, middle, suffix = "".join(units[:first]), "".join(units[first:second]), "".join(units[second:])
    if h[3] % 100 < 20:
        return doc_id, len(units), "spm", len(prefix), len(middle), f"<S>{suffix}<P>{prefix}<M>{middle}"
    return doc_id, len(units), "psm", len(prefix), len(middle), f"<P>{prefix}<S>{suffix}<M>{middle}"


def test_outputs_equal_string_operations_and_can_be_undone(spark, make_documents, odd_rows):
    draw = random.Random(11)
    parts = ("ab", "Z", " ", "\n", "<", "P", "S>", "<M", ">", "é", "中", "\U0001f600", "1", "\x00")
    rows = odd_rows + [(100 + i, "".join(draw.choices(parts, k=draw.randint(0, 12)))) for i in range(600)]
    rows += [(901, "a<P>b"), (902, "<<S>>"), (903, "<M>")]
    out = infill.fill_in_middle(make_documents(rows)).withColumn("restored", infill.restored_text("form", "output"))
    found = out.collect()
    assert sorted((tuple(r)[:-1] for r in found), key=repr) == sorted((expected(*r[:2]) for r in rows), key=repr)
    assert {r["form"] for r in found} == {"plain", "psm", "spm"}
    assert sorted(r["restored"] for r in found) == sorted(r[1] or "" for r in rows)
    assert out.schema["doc_id"].dataType.simpleString() == "bigint"


def test_empty_table(make_documents):
    out = infill.fill_in_middle(make_documents([]))
    assert out.select(infill.restored_text("form", "output"), F.col("n")).collect() == []
