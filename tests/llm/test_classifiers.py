import random

import numpy as np
import pyarrow as pa
import pytest

from blockscope.llm import language_model, quality_model, text_rules
from tests.llm.conftest import sentence


def test_quality_model_separates_held_out_texts_and_uses_pairs():
    draw = random.Random(1)
    good = [sentence(draw, draw.randint(5, 200)) for _ in range(300)]
    bad = [" ".join(w + "$$" for w in t.split()) if i % 2 else t.upper() for i, t in enumerate(good)]
    texts, y = good + bad, np.array([1.0] * 300 + [0.0] * 300)
    x = quality_model.text_features(pa.array(texts))
    train = np.arange(600) % 3 > 0
    model = quality_model.AdditiveModel().fit(x[train], y[train])
    assert ((model.score(x[~train]) >= 0.3) == y[~train]).mean() > 0.98
    # An exclusive-or of two features has no single-feature signal; only the pair table can learn it.
    both = np.random.default_rng(5).random((4000, 3))
    label = ((both[:, 0] > 0.5) ^ (both[:, 1] > 0.5)).astype(float)
    pairs = quality_model.AdditiveModel().fit(both[:3000], label[:3000])
    assert ((pairs.score(both[3000:]) > 0.5) == label[3000:]).mean() > 0.85


def test_quality_scores_every_odd_row(spark, make_documents, odd_rows):
    documents = make_documents(odd_rows)
    labels = spark.createDataFrame([(1, 1), (2, 0), (2, 0), (6, None), (None, 1), (9, 1)], "doc_id long, quality int")
    model = quality_model.fit_quality_model(documents, labels)
    scored = quality_model.score_quality(documents, model).collect()
    assert len(scored) == len(odd_rows) and all(0 <= r["score"] <= 1 for r in scored)
    kept = quality_model.keep_good_documents(documents, model)
    assert kept.columns == documents.columns
    assert kept.count() == sum(r["predicted"] for r in scored)
    empty = documents.limit(0)
    assert quality_model.score_quality(empty, quality_model.fit_quality_model(empty, labels)).count() == 0


def test_network_gradients_match_finite_differences():
    network = language_model.ByteNetwork(["a", "b"], hidden=3)
    network.weights = {k: v.astype(float) for k, v in network.weights.items()}
    data, mask = language_model.padded([b"abc", b"c", b"xyxyx"])
    label = np.array([0, 1, 1])
    found = network.gradients(data, mask, label)[1]
    for name, at in (("fh", (1, 2)), ("bh", (0, 7)), ("fx", (ord("x"), 1)), ("bx", (ord("c"), 5)), ("o", (2, 1)), ("c", (0,))):
        weight, step = network.weights[name], 1e-3
        before = weight[at]
        weight[at] = before + step
        above = network.gradients(data, mask, label)[0]
        weight[at] = before - step
        below = network.gradients(data, mask, label)[0]
        weight[at] = before
        assert found[name][at] == pytest.approx((above - below) / (2 * step), rel=0.02, abs=1e-5)


def test_languages_of_held_out_and_odd_rows(make_documents, odd_rows):
    draw = random.Random(2)
    rows = []
    for i in range(400):
        text = sentence(draw, 12)
        rows.append((i, text, "en") if i % 2 else (i, text.replace("a", "\u00e4").replace("o", "\u00f6"), "de"))
    network = language_model.fit_language_model(make_documents(rows))
    found = {r["doc_id"]: r["lang_pred"] for r in language_model.predict_language(make_documents(rows), network).collect()}
    assert sum(found[i] == lang for i, _, lang in rows) > 390
    odd = language_model.predict_language(make_documents(odd_rows), network).collect()
    assert len(odd) == len(odd_rows)
    undetermined = sorted(r["doc_id"] or 0 for r in odd if r["lang_pred"] == "und")
    assert undetermined == [0, 3, 3, 4, 5, 10, 11]
    nobody = make_documents([(1, "text", None)])
    assert language_model.fit_language_model(nobody) is None
    assert language_model.predict_language(nobody, None).first()["lang_pred"] == "und"


def _rules(text):
    """The base counts by plain Python."""
    import re
    words = re.findall(r"[^\x20\x09-\x0D]+", text or "")
    places, seen, repeated_lines = {}, set(), 0
    for i in range(len(words) - 2):
        places.setdefault(tuple(words[i:i + 3]), []).append(i)
    covered = {i + k for at in places.values() if len(at) > 1 for i in at for k in range(3)}
    for line in (text or "").split("\n"):
        if re.search(r"[^\x20\x09-\x0D]", line):
            repeated_lines += line in seen
            seen.add(line)
    return (len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text or "")), repeated_lines, len(covered))


def test_text_rules_equal_plain_python_and_prefer_trusted_text(make_documents, odd_rows):
    draw = random.Random(4)
    clean = [(100 + i, sentence(draw, 80)) for i in range(60)]
    noisy = [(200 + i, " ".join(w + "##%" for w in sentence(draw, 80).split())) for i in range(20)]
    repeated = [(300, "a b c d " * 30 + "\nx\nx\n x\nx"), (301, "a b c\na b c\n\n\n" * 2), (302, "p q p q p q")]
    rows = odd_rows + clean + noisy + repeated
    ratios = text_rules.likelihood_ratios(make_documents(clean), make_documents(clean + noisy))
    found = text_rules.apply_text_rules(make_documents(rows), ratios).collect()
    names = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")
    assert (sorted((r["doc_id"] or 0, *(r[n] for n in names)) for r in found)
            == sorted((r[0] or 0, *_rules(r[1])) for r in rows))
    kept = {r["doc_id"] for r in found if r["kept"]}
    assert {i for i, _ in clean} <= kept and not kept & {i for i, _ in noisy} and 300 not in kept
