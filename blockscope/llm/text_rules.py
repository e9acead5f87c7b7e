"""Quality rules: repetition and length limits, and a likelihood ratio between trusted and raw text.

Runs of four bytes are hashed into a fixed number of buckets. Their counts over trusted texts and over the whole
raw corpus give two multinomials. A document's mean log-likelihood ratio per run says how much more its text
resembles the trusted side; every document above the threshold is kept, so the outcome has no random part.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from blockscope.llm.text_arrays import Pieces, byte_table, row_sums, split_pieces, text_slices, utf8

BUCKETS = 1 << 15
GRAM = 4

#: Mean log-likelihood ratio from which a document is kept.
THRESHOLD = -0.25

#: A document fails the base rules with fewer words, or with a larger percentage of repeated words.
FEWEST_WORDS = 50
MOST_REPEATED = 50

_SYMBOLS = byte_table(b"#*$%&|<>")


def gram_buckets(data: np.ndarray) -> np.ndarray:
    """The bucket of the run of ``GRAM`` bytes that starts at each position but the last ones."""
    runs = np.zeros(max(0, len(data) - GRAM + 1), np.uint32)
    for i in range(GRAM):
        runs = (runs << np.uint32(8)) | data[i:i + len(runs)]
    return (runs * np.uint32(0x9E3779B1)) >> np.uint32(32 - BUCKETS.bit_length() + 1)


def gram_counts(texts: DataFrame) -> np.ndarray:
    """Runs per bucket over all whole texts; tasks send one number per bucket."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(BUCKETS, np.int64)
        for part in text_slices(batches):
            data, bounds = utf8(part.column("text"))
            runs = gram_buckets(data)
            inside = np.ones(len(data), bool)
            for i in range(1, GRAM):  # runs that reach into the next text don't count
                inside[np.maximum(bounds[1:] - i, bounds[:-1])[np.diff(bounds) > 0]] = False
            total += np.bincount(runs[inside[:len(runs)]], minlength=BUCKETS)
        used = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(used.astype(np.int32)), pa.array(total[used])], ["bucket", "n"])

    rows = texts.select("text").mapInArrow(count, "bucket int, n long").groupBy("bucket").agg(F.sum("n").alias("n"))
    found = rows.toPandas()  # BUCKETS rows at most
    out = np.zeros(BUCKETS, np.int64)
    out[found["bucket"].to_numpy(np.int64)] = found["n"].to_numpy(np.int64)
    return out


def likelihood_ratios(trusted: DataFrame, raw: DataFrame) -> np.ndarray:
    """Log-likelihood ratio per bucket; 0 everywhere if either side has no text."""
    t, r = gram_counts(trusted).astype(float), gram_counts(raw).astype(float)
    if not t.sum() or not r.sum():
        return np.zeros(BUCKETS)
    return np.log((t + 0.5) / (t.sum() + 0.5 * BUCKETS)) - np.log((r + 0.5) / (r.sum() + 0.5 * BUCKETS))


def repeated_words(words: Pieces) -> np.ndarray:
    """Words per row that lie in a run of three words found more than once in that row."""
    rows, key = words.rows, words.codes
    if len(key) < 3:
        return np.zeros(len(words.bounds) - 1, np.int64)
    spread = len(words.vocabulary) + 1
    if spread < 1 << 21:
        key = (key[:-2] * spread + key[1:-1]) * spread + key[2:]
    else:  # too many for one number: replace pairs by their rank
        key = np.unique(key[:-1] * spread + key[1:], return_inverse=True)[1][:-1] * spread + key[2:]
    at = np.flatnonzero(rows[:-2] == rows[2:])
    at = at[np.argsort(key[at], kind="stable")]  # equal runs of one row are then neighbours
    same = (key[at][1:] == key[at][:-1]) & (rows[at][1:] == rows[at][:-1])
    found = np.union1d(at[1:][same], at[:-1][same])
    covered = np.zeros(len(rows), bool)
    for i in range(3):
        covered[found + i] = True
    return np.bincount(rows[covered], minlength=len(words.bounds) - 1)


def repeated_lines(column: pa.Array) -> np.ndarray:
    """Lines per row that hold a word and equal an earlier line of that row."""
    lines = split_pieces(column, b"\n")
    if not len(lines.codes):
        return np.zeros(len(column), np.int64)
    worded = np.diff(split_pieces(lines.vocabulary.cast(pa.string())).bounds) > 0
    at = worded[lines.codes]
    rows = lines.rows[at]
    distinct = np.unique(rows * len(lines.vocabulary) + lines.codes[at]) // len(lines.vocabulary)
    return np.bincount(rows, minlength=len(column)) - np.bincount(distinct, minlength=len(column))


def apply_text_rules(documents: DataFrame, ratios: np.ndarray, threshold: float = THRESHOLD) -> DataFrame:
    """Word counts, rule outcomes and the verdict ``kept`` for every row of ``documents``.

    Words are separated by ASCII white space. A null or empty text has no words and fails the base rules.
    ``ratio`` is 0 for texts of fewer than ``GRAM`` bytes. Repeated rows stay.
    """
    def judge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in text_slices(batches):
            text = part.column("text")
            data, bounds = utf8(text)
            words = split_pieces(text)
            n_words = np.diff(words.bounds)
            letters = pc.utf8_length(words.vocabulary.cast(pa.string())).to_numpy(zero_copy_only=False)
            word_chars = row_sums(letters[words.codes].astype(np.int64), words.bounds)
            repeated = repeated_words(words)
            runs = np.concatenate([[0.0], np.cumsum(ratios[gram_buckets(data)])])
            size = np.maximum(np.diff(bounds) - GRAM + 1, 0)
            start = np.minimum(bounds[:-1], len(runs) - 1)
            ratio = np.where(size > 0, (runs[np.minimum(start + size, len(runs) - 1)] - runs[start])
                             / np.maximum(size, 1), 0.0)
            failed = (n_words < FEWEST_WORDS) | (100 * repeated > MOST_REPEATED * n_words)
            columns = {"doc_id": part.column("doc_id"), "n_words": n_words, "word_chars": word_chars,
                       "n_symbols": row_sums(_SYMBOLS[data], bounds), "n_dup_lines": repeated_lines(text),
                       "n_repeat_words": repeated, "base_failed": failed, "ratio": ratio,
                       "kept": ~failed & (ratio >= threshold)}
            yield pa.RecordBatch.from_arrays([v if isinstance(v, pa.Array) else pa.array(v) for v in columns.values()],
                                             list(columns))

    return documents.select("doc_id", "text").mapInArrow(judge, (
        "doc_id long, n_words long, word_chars long, n_symbols long, n_dup_lines long, n_repeat_words long, "
        "base_failed boolean, ratio double, kept boolean"))
