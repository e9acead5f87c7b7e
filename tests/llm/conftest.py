import random

import pytest

#: Made-up documents with names that clash with columns the operators add.
COLUMNS = ("doc_id long, text string, lang string, source string, n_chars long, score double, doc long, row string, "
           "label string, copies int, window long, text_hash long")


def sentence(draw: random.Random, words: int) -> str:
    """Made-up words, each from one to four syllables."""
    syllables = ("ba", "ce", "di", "fo", "gu", "ka", "le", "mi", "no", "pu", "ra", "se", "ti", "vo", "zu")
    return " ".join("".join(draw.choices(syllables, k=draw.randint(1, 4))) for _ in range(words))


@pytest.fixture(scope="session")
def make_documents(spark):
    """Build a documents table from (doc_id, text[, lang[, source]]) rows."""
    def make(rows):
        full = [(r[0], r[1], r[2] if len(r) > 2 else "en", r[3] if len(r) > 3 else "a", 0, 0.5, 1, "x", "y", 3, 4, 5)
                for r in rows]
        return spark.createDataFrame(full, COLUMNS)
    return make


@pytest.fixture(scope="session")
def odd_rows():
    """Null and empty texts, null ids, repeated rows, ties, white space, a very long text and unusual characters."""
    draw = random.Random(3)
    plain = "\n".join(sentence(draw, 20) for _ in range(5))
    return [(1, plain), (1, plain), (2, plain), (3, None), (3, None), (4, ""), (5, " \n\t "), (None, plain),
            (None, None), (6, "short one"), (7, "\u00e9\u4e2d\U0001f600 \x00 \u00a0x\r\n"), (8, "z" * 300_000),
            (9, sentence(draw, 30_000), None, None), (10, "12345 678"), (11, "\n\n\n")]
