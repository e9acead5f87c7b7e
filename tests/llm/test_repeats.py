import random
from collections import Counter, defaultdict

import numpy as np
import pyarrow as pa

from blockscope.llm import line_windows, passages, similar_texts, text_arrays
from tests.llm.conftest import sentence


def edited(draw, text, changes):
    words = text.split(" ")
    for _ in range(changes):
        words[draw.randrange(len(words))] = sentence(draw, 1) + "x"
    return " ".join(words)


def _runs(text):
    words = (text or "").encode().split()
    return frozenset(tuple(words[i:i + 5]) for i in range(max(1, len(words) - 4))) if words else frozenset()


def _classes(rows):
    """Links and smallest id per row by comparing all pairs."""
    sets, links, root = [_runs(r[1]) for r in rows], [0] * len(rows), list(range(len(rows)))
    for a in range(len(rows)):
        for b in range(a):
            if sets[a] and len(sets[a] & sets[b]) >= 0.8 * len(sets[a] | sets[b]):
                links[a] += 1
                links[b] += 1
                old, new = root[a], root[b]
                root = [new if r == old else r for r in root]
    lowest = defaultdict(list)
    for i, r in enumerate(root):
        lowest[r] += [rows[i][0]] if rows[i][0] is not None else []
    return Counter((row[0], min(lowest[r], default=None), n) for row, r, n in zip(rows, root, links)), len(set(root))


def test_near_duplicate_classes_equal_brute_force(spark, make_documents, odd_rows, monkeypatch):
    # Small limits make the test's large group split at both levels and compare in several blocks.
    monkeypatch.setattr(similar_texts, "SMALL_BUCKET", 10)
    monkeypatch.setattr(similar_texts, "BLOCK_SETS", 25)
    draw = random.Random(9)
    rows = list(odd_rows)
    hot = sentence(draw, 120)
    rows += [(1000 + i, edited(draw, hot, i % 4)) for i in range(90)]
    for group in range(25):
        text = sentence(draw, draw.randint(6, 200))
        rows += [(2000 + 10 * group + i, edited(draw, text, i)) for i in range(4)]
    boilerplate = sentence(draw, 12)
    rows += [(3000 + i, f"{boilerplate}\n{sentence(draw, 40)}") for i in range(60)]
    documents = make_documents(rows)
    found = similar_texts.near_duplicates(spark, documents).collect()
    expected, _ = _classes(rows)
    assert Counter((r["doc_id"], r["class_id"], r["links"]) for r in found) == expected
    kept = similar_texts.keep_one_per_class(spark, documents)
    assert kept.columns == documents.columns
    distinct = list(dict.fromkeys((r[0], r[1]) for r in rows))
    assert kept.count() == _classes(distinct)[1]
    assert similar_texts.near_duplicates(spark, documents.limit(0)).count() == 0


def test_repeated_lines_equal_a_plain_scan(make_documents, odd_rows):
    draw = random.Random(10)
    lines = [sentence(draw, 6) for _ in range(30)]
    rows = [(100 + i, "\n".join(draw.choice(lines[:6]) if draw.random() < 0.4 else lines[(i * 3 + k) % 30] for k in range(12))
             + "\n" * (i % 3)) for i in range(40)] + [(200, "a\nb\nc\na\nb\nc"), (201, "a\n\nb\n\n\nc\nd"), (202, "q\n" * 9)]
    rows += [r for i, r in enumerate(odd_rows) if r[0] is not None and r not in odd_rows[:i]]
    found = {r["doc_id"]: (r["text"], r["removed_lines"])
             for r in line_windows.remove_repeated_lines(make_documents(rows)).collect()}
    assert len(found) == len({r[0] for r in rows})
    seen = set()
    for doc_id, text, *_ in sorted(rows, key=lambda r: r[0]):
        all_lines = (text or "").split("\n")
        full = [i for i, line in enumerate(all_lines) if line]
        marked = set()
        for k in range(len(full) - 2):
            window = tuple(all_lines[i] for i in full[k:k + 3])
            marked |= set(full[k:k + 3]) if window in seen else set()
            seen.add(window)
        left = "".join(line + "\n" * (i < len(all_lines) - 1) for i, line in enumerate(all_lines) if i not in marked)
        assert found[doc_id] == (left, len(marked))
    assert line_windows.remove_repeated_lines(make_documents(odd_rows)).count() == len(odd_rows)
    assert line_windows.remove_repeated_lines(make_documents([])).count() == 0


def test_passages_are_found_with_their_ends(spark, make_documents, odd_rows):
    draw = random.Random(11)
    shared = sentence(draw, 70)
    rows = [(100 + i, f"{sentence(draw, 30 + i)} {edited(draw, shared, i % 4)}\n{sentence(draw, 40)}") for i in range(30)]
    clean = [(200 + i, f"{sentence(draw, 100)} {' '.join(shared.split()[:30])} {sentence(draw, 100)}") for i in range(20)]
    found = passages.repeated_passages(spark, make_documents(rows + clean)).collect()
    assert {r["doc_id"] for r in found} == set(range(101, 130))
    for row in found:
        if row["first_doc_id"] == 100:
            start = 30 + row["doc_id"] - 100
            assert abs(row["start"] - start) <= 4 and abs(row["end"] - start - 70) <= 4
            assert abs(row["first_start"] - 30) <= 4
    odd = {r["doc_id"] for r in passages.repeated_passages(spark, make_documents(odd_rows)).collect()}
    assert {1, 2} <= odd | {None, 1} and not odd & {3, 4, 5, 6, 7, 8, 9, 10, 11}
    assert passages.repeated_passages(spark, make_documents([])).count() == 0


def test_passages_with_many_changed_words_are_found(spark, make_documents):
    draw, rows = random.Random(15), []
    vocabulary = [f"{sentence(draw, 1)}{i}" for i in range(5000)]
    for i in range(0, 400, 2):
        shared = draw.choices(vocabulary, k=60)
        changed = list(shared)
        for at in draw.sample(range(60), 9):
            changed[at] = "other"
        rows += [(i + k, " ".join(draw.choices(vocabulary, k=80) + part + draw.choices(vocabulary, k=80)))
                 for k, part in enumerate((shared, changed))]
    found = passages.repeated_passages(spark, make_documents(rows)).collect()
    assert len({r["doc_id"] for r in found if r["first_doc_id"] == r["doc_id"] - 1}) >= 180


def test_whole_copies_are_found_behind_partial_ones(spark, make_documents):
    draw, rows = random.Random(13), []
    for i in range(0, 400, 4):
        shared = sentence(draw, 55).split()
        parts = shared[:40], shared[15:], shared, shared
        rows += [(i + k, f"{sentence(draw, 50)} {' '.join(part)} {sentence(draw, 50)}") for k, part in enumerate(parts)]
    found = passages.repeated_passages(spark, make_documents(rows)).collect()
    assert {(r["doc_id"], r["first_doc_id"]) for r in found} == {(i + 3, i + 2) for i in range(0, 400, 4)}


def test_changed_copies_are_found_behind_partial_ones(spark, make_documents):
    draw, rows = random.Random(16), []
    vocabulary = [f"{sentence(draw, 1)}{i}" for i in range(5000)]
    for i in range(0, 500, 5):
        shared = draw.choices(vocabulary, k=60)
        changed = list(shared)
        for at in draw.sample(range(60), 6):
            changed[at] = "other"
        parts = shared[:38], shared[22:], shared[10:48], shared, changed
        rows += [(i + k, " ".join(draw.choices(vocabulary, k=50) + part + draw.choices(vocabulary, k=50)))
                 for k, part in enumerate(parts)]
    found = {(r["doc_id"], r["first_doc_id"]) for r in passages.repeated_passages(spark, make_documents(rows)).collect()}
    assert found <= {(i + 4, i + 3) for i in range(0, 500, 5)} and len(found) >= 90


def test_covering_stretches_leave_out_no_word():
    draw = random.Random(14)
    for _ in range(200):
        stretches = sorted((a, a + draw.randint(1, 9)) for a in draw.choices(range(40), k=draw.randint(1, 12)))
        kept = passages.covering(*np.array(stretches).T)
        words = [{w for a, b in some for w in range(a, b)} for some in (stretches, [stretches[i] for i in kept])]
        assert words[0] == words[1] and len(kept) == len(set(kept))
    assert len(passages.covering(np.arange(1000), np.arange(1000) + 50)) <= 21


def test_best_chain_equals_a_quadratic_search():
    draw = random.Random(12)
    for _ in range(200):
        tree, entries = passages.BestBefore(20), []
        for i in range(15):
            place, score = draw.randrange(20), draw.random()
            tree.add(place, (score, i))
            entries.append((place, score, i))
            at = draw.randrange(20)
            expected = max(((s, i) for p, s, i in entries if p <= at), default=(-np.inf, -1))
            assert tree.up_to(at) == expected


def test_thinned_seeds_leave_no_gap():
    hashes = np.random.default_rng(1).integers(0, 2 ** 63, 500).astype(np.uint64)
    bounds = np.array([0, 3, 3, 200, 500])
    at = passages.thinned(hashes, bounds)
    for a, b in zip(bounds[:-1], bounds[1:]):
        inside = at[(at >= a) & (at < b)]
        assert b == a or (len(inside) and np.diff(np.concatenate([[a - 1], inside, [b]])).max() <= passages.SPREAD)
    assert pa.array(at).null_count == 0


def test_texts_with_many_chains_are_split_once(monkeypatch):
    split = []
    monkeypatch.setattr(passages, "piece_spans", lambda data, *rest: split.append(len(data)) or text_arrays.piece_spans(
        data, *rest))
    texts = [" ".join(f"{letter}{i}" for i in range(300)) for letter in "ab"]
    sides = [{"chain": i, "later": True, "doc_id": i // 50, "doc": i // 50, "start": 70 + i % 50, "end": 130 + i % 50,
              "runs": [i], "text": texts[i // 50]} for i in range(100)]
    out = pa.Table.from_batches(passages._passages(iter(pa.Table.from_pylist(sides).to_batches()))).to_pylist()
    assert sum(split) == sum(map(len, texts))
    assert [r["chain"] for r in out] == list(range(100))
    for side, row in zip(sides, out):
        end = side["end"] + passages.SEED_WORDS + passages.MARGIN
        assert row["first"] == side["start"] - passages.MARGIN
        assert row["words"].split() == side["text"].split()[row["first"]:end]


def test_hashes_of_words_and_windows_equal_their_plain_definition():
    texts = pa.array(["", None, " a b\n\nc  d a b", "é ü\tx ", "b", " \n", "a b c d e f g"])
    words = text_arrays.split_pieces(texts)
    hashes, bounds = text_arrays.word_hashes(texts)
    assert (hashes == text_arrays.hash_pieces(words.vocabulary)[words.codes]).all() and (bounds == words.bounds).all()
    rows = [(t or "").split() for t in texts.to_pylist()]
    for size in range(1, 8):
        windows, ends = text_arrays.window_hashes(hashes, bounds, size)
        plain = [tuple(row[i:i + size]) for row in rows for i in range(len(row) - size + 1)]
        assert len(plain) == len(windows) == ends[-1]
        assert len(set(zip(plain, windows.tolist()))) == len(set(plain)) == len(set(windows.tolist()))
        lowest = text_arrays.window_extremes(hashes, size, np.minimum)
        assert lowest.tolist() == [min(hashes[i:i + size]) for i in range(len(hashes) - size + 1)]
