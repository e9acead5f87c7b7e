import os
import random
import re
import zlib
from collections import Counter
from math import exp, factorial

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from blockscope.llm import mixing, queries, templates, token_files, url_rules
from blockscope.session import fresh_dir
from tests.llm.conftest import sentence

TOKENIZER = os.path.join(os.environ.get("TOKENIZER_DIR", ""), "byte_bpe_50k.json")
needs_tokenizer = pytest.mark.skipif(not os.path.exists(TOKENIZER), reason="TOKENIZER_DIR has no byte_bpe_50k.json")


@needs_tokenizer
def test_pieces_have_the_ids_of_the_whole_text():
    from tokenizers import Tokenizer

    draw = random.Random(6)
    parts = ("a", "Z", "\u00e9", "\u00df", "\u00d7", "\u00f7", " ", "  ", "\n", "\t", "\u00a0", "\u2003", "\u3000", "\x85", "\x1c", "'s", "1",
             ".", "*", "!", "\u4e2d", "\U0001f600", "<|endoftext|>", "\r\n", "\x00")
    texts = ["".join(draw.choices(parts, k=draw.randint(0, 14))) for _ in range(5000)] + [None]
    ids, ends = token_files.PieceEncoder(TOKENIZER).encode(pa.array(texts), 2)
    whole = Tokenizer.from_file(TOKENIZER).encode_batch([t or "" for t in texts], add_special_tokens=False)
    assert all(ids[a:b].tolist() == w.ids + [2] for a, b, w in zip(ends[:-1], ends[1:], whole))


@needs_tokenizer
def test_token_files_round_trip(spark, make_documents, odd_rows):
    from tokenizers import Tokenizer

    folder = fresh_dir(spark, "token-test")
    token_files.write_token_files(make_documents(odd_rows), folder, TOKENIZER, 2)
    found = token_files.digest_ids(token_files.read_token_files(spark, folder)).orderBy("start").collect()
    tokenizer, before = Tokenizer.from_file(TOKENIZER), 0
    expected = Counter()
    for doc_id, text, *_ in odd_rows:
        ids = np.array(tokenizer.encode(text or "", add_special_tokens=False).ids + [2], "<u4")
        expected[doc_id, len(ids), zlib.crc32(ids.tobytes())] += 1
    assert Counter((r["doc_id"], r["n_tokens"], r["ids_crc32"]) for r in found) == expected
    assert [r["doc_id"] or 0 for r in found] == sorted(r[0] or 0 for r in odd_rows)
    for row in found:
        assert row["start"] == before
        before += row["n_tokens"]


def test_globs_equal_regular_expressions():
    draw = random.Random(7)
    globs = ["".join(draw.choices(("a", "b", "/", ".", "*", "**"), k=draw.randint(1, 12))) for _ in range(60)]
    texts = ["".join(draw.choices("ab/.", k=draw.randint(0, 12))) for _ in range(800)] + ["a" * 500, ""]
    found = url_rules.GlobAutomaton(globs).matches(pa.array(texts))
    for column, glob in enumerate(globs):
        pattern = re.compile("".join({"*": "[^/]*"}.get(p, ".*" if p.startswith("**") else re.escape(p))
                                     for p in re.findall(r"\*+|[^*]", glob)), re.S)
        assert [bool(pattern.fullmatch(t)) for t in texts] == found[:, column].tolist(), glob


def test_urls_are_judged_by_the_longest_site_rule(spark):
    rules = [url_rules.site_rule("org/", "allow"), url_rules.site_rule("example.org/es/", "block"),
             url_rules.site_rule("com/de/", "block"), url_rules.UrlRule("*spam**", "block")]
    cases = {
        "http://WWW.Example.ORG/es/1?x=/": ("www.example.org", "/es/1", "example.org/es/", "block"),
        "http://badexample.org/es/1": ("badexample.org", "/es/1", "org/", "allow"),
        "http://a.com/de": ("a.com", "/de", None, "allow"), "http://a.com/x.com/de/1": ("a.com", "/x.com/de/1", None, "allow"),
        "https://spam.org/": ("spam.org", "/", "org/", "allow"), "https://spam.net": ("spam.net", "", None, "block"),
        "http://a.org?q": ("a.org", "", None, "allow"), "http://a.org#/": ("a.org", "", None, "allow"),
        "a.org/": ("", "", None, "allow"), None: ("", "", None, "allow"), "x://y://z/": ("y:", "//z/", None, "allow"),
        "": ("", "", None, "allow"),
    }
    pages = spark.createDataFrame([(i, url, "r") for i, url in enumerate(cases)] * 2, "page_id long, url string, rule string")
    found = url_rules.judge_urls(pages, rules).collect()
    assert len(found) == 2 * len(cases)
    for row in found:
        assert tuple(row[c] for c in ("host", "path", "rule", "verdict")) == list(cases.values())[row["page_id"]]
    assert url_rules.judge_urls(pages.limit(0), rules).count() == 0


def test_benchmark_items_are_found_with_other_names_and_numbers(spark, make_documents, odd_rows):
    draw = random.Random(8)
    question = "a train leaves when Anna has 12 apples and gives 3 km of rope to Ben before Anna goes home with 12 more"
    benchmark = spark.createDataFrame([(1, question), (2, sentence(draw, 30)), (3, None), (4, "too short"), (None, question)],
                                      "item_id long, text string")
    def around(text):
        return f"{sentence(draw, 40)}\n{text} {sentence(draw, 40)}"
    other = question.replace("Anna", "Carla").replace("12", "450").replace("Ben", "Dora")
    mixed = question.replace("Anna", "Carla", 1).replace("12", "450", 1)  # one value becomes two
    rows = [(20, around(question)), (21, around(other)), (22, around(mixed)), (23, question.upper().lower()),
            (24, around(sentence(draw, 30))), (21, None)]
    found = templates.find_benchmark_items(make_documents(rows + odd_rows), benchmark)
    assert {(r["doc_id"], r["item_id"]) for r in found.collect()} == {
        (doc_id, item_id) for doc_id in (20, 21, 23) for item_id in (1, None)}
    kept = templates.remove_contaminated(make_documents(rows + odd_rows), benchmark)
    assert kept.columns == make_documents(rows).columns
    assert kept.where("doc_id in (20, 21)").count() == 1 and kept.where("doc_id < 20 or doc_id is null").count() == len(odd_rows)
    assert templates.remove_contaminated(make_documents(rows), benchmark.limit(0)).count() == len(rows)


def test_short_items_are_found_at_every_position(spark, make_documents):
    draw = random.Random(16)
    item = sentence(draw, 6)
    benchmark = spark.createDataFrame([(1, item)], "item_id long, text string")
    rows = [(i, f"{sentence(draw, 20 + i)} {item} {sentence(draw, 9)}") for i in range(6)]
    found = templates.find_benchmark_items(make_documents(rows), benchmark).collect()
    assert {(r["doc_id"], r["start"]) for r in found} == {(i, 20 + i) for i in range(6)}


@pytest.mark.parametrize("size", [16, 40])
def test_an_inserted_or_missing_word_hides_no_item(spark, make_documents, size):
    draw = random.Random(size)
    items = [sentence(draw, size).split() for _ in range(40)]
    benchmark = spark.createDataFrame([(i, " ".join(words)) for i, words in enumerate(items)], "item_id long, text string")
    half = size // 2
    rows = []
    for i, words in enumerate(items):
        changed = {0: words[:half] + ["zuzuzu"] + words[half:], 1: words[:half] + words[half + 1:],
                   2: words[:half] + ["zuzuzu", "zazaza"] + words[half:], 3: words[:half] + words[:half]}
        rows += [(4 * i + k, f"{sentence(draw, 9)} {' '.join(text)} {sentence(draw, 9)}") for k, text in changed.items()]
    found = templates.find_benchmark_items(make_documents(rows), benchmark).collect()
    assert {(r["doc_id"], r["item_id"], r["start"]) for r in found} == {
        (4 * i + k, i, 9) for i in range(len(items)) for k in range(3)}


def test_items_of_a_few_words_are_found_verbatim(spark, make_documents):
    benchmark = spark.createDataFrame([(1, "Who wrote 3 plays?"), (2, "Paris")], "item_id long, text string")
    rows = [(1, "so: who wrote 3 plays in Paris"), (2, "who wrote 4 plays"), (3, "Who wrote 3 plays"), (4, "wrote 3 plays")]
    found = templates.find_benchmark_items(make_documents(rows), benchmark).collect()
    assert {(r["doc_id"], r["item_id"], r["start"]) for r in found} == {(1, 1, 1), (3, 1, 0)}


def test_values_of_several_parts_count_as_one_word(spark, make_documents):
    draw = random.Random(17)
    asked = "every week the baker sells bread for 4.50 to Anna and then pays 900 for flour at the mill"
    benchmark = spark.createDataFrame([(1, asked)], "item_id long, text string")
    changes = [("4.50", "5"), ("900", "1,200"), ("Anna", "Carla Maria Jones")]
    rows = [(i, f"{sentence(draw, 20)} {asked.replace(*change)} {sentence(draw, 20)}") for i, change in enumerate(changes)]
    found = templates.find_benchmark_items(make_documents(rows), benchmark).collect()
    assert {r["doc_id"]: r["share"] for r in found} == {0: 1.0, 1: 1.0, 2: 1.0}


def test_names_that_open_sentences_can_change(spark, make_documents):
    asked = "Tom has 3 apples. Tom buys 4 pears. Tom sells 5 figs."
    benchmark = spark.createDataFrame([(1, asked)], "item_id long, text string")
    rows = [(1, asked.replace("Tom", "Anna")), (2, asked.lower()), (3, asked.replace("Tom", "Anna", 1))]
    found = templates.find_benchmark_items(make_documents(rows), benchmark).collect()
    assert {r["doc_id"] for r in found} == {1, 2}


def test_poisson_distribution_and_source_shares(spark, make_documents, odd_rows):
    sums = spark.range(1).select(mixing.poisson_distribution(F.lit(2.5)).alias("s")).first()["s"]
    assert sums[:6] == pytest.approx(np.cumsum([exp(-2.5) * 2.5 ** k / factorial(k) for k in range(6)]).tolist())
    assert sums[-1] == pytest.approx(1)
    rows = [(i, f"text {i}", "en", "big" if i % 10 else None) for i in range(6000)]
    documents = make_documents(rows)
    weights = spark.createDataFrame([("big", 1.0), (None, 1.0), ("absent", 5.0)], "source string, weight double")
    mixed = mixing.mix_sources(documents, weights)
    assert mixed.columns == documents.columns
    count = {r["source"]: r["count"] for r in mixed.groupBy("source").count().collect()}
    assert count["big"] == pytest.approx(3000, rel=0.1) and count[None] == pytest.approx(3000, rel=0.1)
    copies = Counter(r["doc_id"] for r in mixed.where("source is null").select("doc_id").collect())
    assert sum(1 for i in range(0, 6000, 10) if copies[i] == 5) == pytest.approx(600 * exp(-5) * 5 ** 5 / 120, abs=40)
    again = mixing.mix_sources(documents.repartition(7), weights)
    assert again.exceptAll(mixed).count() == 0
    odd = make_documents(odd_rows)
    mixing.mix_sources(odd, mixing.tempered_weights(odd)).count()
    assert mixing.mix_sources(odd.limit(0), weights).count() == 0
    many = mixing.mix_sources(make_documents([(1, "x", "en", "small")] + [(i, "x", "en", "big") for i in range(2, 1500)]),
                              spark.createDataFrame([("small", 1.0), ("big", 1.0)], "source string, weight double"))
    assert many.where("source = 'small'").count() == pytest.approx(750, abs=150)


def test_well_rated_documents_are_joined_by_shuffling_both_sides(spark, make_documents, capsys):
    documents = make_documents([(1, "a"), (1, "a"), (2, "b"), (3, "c"), (None, "d")])
    labels = spark.createDataFrame([(1, 1), (1, 1), (2, 0), (4, 1), (None, 1)], "doc_id long, quality int")
    rated = queries.well_rated(documents, labels)
    assert [r["doc_id"] for r in rated.collect()] == [1, 1]
    rated.explain()
    plan = capsys.readouterr().out
    assert "SortMergeJoin" in plan and "Broadcast" not in plan
