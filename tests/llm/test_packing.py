import os
import random
import zlib
from collections import defaultdict

import numpy as np
import pytest

from blockscope.llm import packing

TOKENIZER = os.path.join(os.environ.get("TOKENIZER_DIR", ""), "byte_bpe_50k.json")
needs_tokenizer = pytest.mark.skipif(not os.path.exists(TOKENIZER), reason="TOKENIZER_DIR has no byte_bpe_50k.json")


def squares(gaps, size):
    """Sum over the gap sizes of open sequences of their squared number."""
    return sum(gaps.count(g) ** 2 for g in range(1, size))


def test_each_piece_goes_where_the_squares_become_smallest():
    draw = random.Random(2)
    size = 12
    lengths = np.array([draw.randint(1, size) for _ in range(120)])
    sequence, offset = packing.pack_lengths(lengths, size)
    gaps = []
    for at in np.argsort(-lengths, kind="stable"):
        length, chosen = int(lengths[at]), int(sequence[at])
        options = {i: squares(gaps[:i] + [g - length] + gaps[i + 1:], size) for i, g in enumerate(gaps) if g >= length}
        if chosen == len(gaps):
            assert not options
            gaps.append(size)
        else:
            assert options[chosen] == min(options.values())
        assert offset[at] == size - gaps[chosen]
        gaps[chosen] -= length


def test_sequences_are_nearly_full():
    lengths = np.random.default_rng(5).gamma(1.5, 250, 20_000).astype(int) % 1024 + 1
    sequence, _ = packing.pack_lengths(lengths, 1024)
    assert sequence.max() + 1 <= 1.001 * lengths.sum() / 1024 + 1


@needs_tokenizer
@pytest.mark.parametrize("group_pieces", [4, packing.GROUP_PIECES])
def test_packed_documents_can_be_rebuilt(spark, make_documents, odd_rows, group_pieces):
    from tokenizers import Tokenizer

    tokenizer = Tokenizer.from_file(TOKENIZER)
    rows = odd_rows + [(20 + i, "word " * n) for i, n in enumerate((63, 62, 64, 127, 191, 5, 5, 5))]
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", 3)  # sequences reach over several batches
    try:
        packed = packing.pack_documents(spark, make_documents(rows), TOKENIZER, 2, 64, group_pieces)
        sequences = packed.collect()
        digests = packing.digest_pieces(packed).collect()
    finally:
        spark.conf.unset("spark.sql.execution.arrow.maxRecordsPerBatch")
    assert len({s["sequence_id"] for s in sequences}) == len(sequences)
    found, crc = defaultdict(list), []
    for s in sequences:
        assert sum(p["length"] for p in s["pieces"]) == len(s["ids"]) <= 64
        at = 0
        for p in s["pieces"]:
            assert p["offset"] == at
            at += p["length"]
            ids = s["ids"][p["offset"]:at]
            found[p["doc_id"]].append((p["piece"], p["start"], ids))
            crc.append((p["doc_id"], p["piece"], p["start"], p["length"], zlib.crc32(np.array(ids, "<u4").tobytes()),
                        s["sequence_id"], p["offset"]))
    assert sorted(crc, key=repr) == sorted(map(tuple, digests), key=repr)
    expected = defaultdict(list)
    for doc_id, text, *_ in rows:
        ids = tokenizer.encode(text or "", add_special_tokens=False).ids + [2]
        cuts = [0, *range(len(ids) % 64 or 64, len(ids) + 1, 64)]
        expected[doc_id] += [(i, a, ids[a:b]) for i, (a, b) in enumerate(zip(cuts, cuts[1:]))]
    assert {k: sorted(v) for k, v in found.items()} == {k: sorted(v) for k, v in expected.items()}


@needs_tokenizer
def test_empty_table(spark, make_documents):
    assert packing.digest_pieces(packing.pack_documents(spark, make_documents([]), TOKENIZER, 2)).collect() == []
