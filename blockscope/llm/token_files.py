"""Token-id files: Parquet list columns with dictionary-coded ids, bounded row groups and page indexes.

Documents are ordered by id, encoded in tasks and written by Spark's own Parquet writer, so files appear in
shared storage only when a task commits. Each row holds one document: its ids, their number, and the number of
ids before it in its part. Readers can fetch the small metadata columns alone, or, through the page index, the
ids of a few documents without reading a whole row group.
"""

from __future__ import annotations

import os
import zlib
from collections.abc import Iterator
from functools import lru_cache
from itertools import chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from blockscope.llm.text_arrays import WORD_BREAKS, byte_table, text_slices, utf8

SCHEMA = "doc_id long, part int, before long, n_tokens long, ids array<int>"

#: Row groups of about 32 MB, pages of at most 200 documents; ids are dictionary-coded, counts delta-coded.
FILE_OPTIONS = {
    "compression": "zstd", "parquet.block.size": str(32 << 20), "parquet.page.size": str(256 << 10),
    "parquet.page.row.count.limit": "200", "parquet.writer.version": "v2", "parquet.enable.dictionary": "true",
    "parquet.enable.dictionary#doc_id": "false", "parquet.enable.dictionary#before": "false",
    "parquet.enable.dictionary#n_tokens": "false",
}

_SPACES = byte_table(WORD_BREAKS)
_LETTERS = byte_table(b"ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz")
_MARKS = byte_table(b".,;:!?#*$%&|<>()[]{}\"-_=+/@~^")

#: Encoded pieces that a worker process remembers, also from one task to the next.
REMEMBERED = 300_000


def safe_cuts(data: np.ndarray) -> np.ndarray:
    """Where a text can be cut without changing how a byte-level tokenizer splits it.

    That is before white space that follows anything else, after a single line feed found this way, and
    between a letter and a mark other than the apostrophe of contractions. Only characters whose kind shows
    in one or two bytes are considered; any other place is left uncut.
    """
    before, lead = np.zeros(len(data), np.uint8), np.zeros(len(data), np.uint8)
    before[1:], lead[2:] = data[:-1], data[:-2]
    two_bytes = (before >= 128) & (lead >= 0xC3) & (lead < 0xC9)  # U+00C0 to U+023F: letters but for two signs
    letter = _LETTERS[before] | (two_bytes & ~((lead == 0xC3) & ((before == 0x97) | (before == 0xB7))))
    cut = _SPACES[data] & (two_bytes | ((before > 32) & (before < 128)))
    cut[1:] |= cut[:-1] & (data[:-1] == 10) & ~_SPACES[data[1:]] & (data[1:] < 128)
    return cut | (letter & _MARKS[data])


class PieceEncoder:
    """Encodes texts piece by piece, each distinct piece once, with the ids of the whole text as the result.

    It relies on the tokenizer's own splitting into words, numbers, marks and white space, as byte-level
    pair encodings have it; see ``safe_cuts``.
    """

    def __init__(self, tokenizer_file: str):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"  # Spark gives each task its core
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_file(tokenizer_file)
        self.special = [t.content for t in self.tokenizer.get_added_tokens_decoder().values()]
        self.known: dict[bytes, int] = {}
        self.ids, self.ends = np.zeros(0, np.int32), np.zeros(1, np.int64)

    def _encoded(self, pieces: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
        """The ids of the given pieces and the pieces' lengths, in blocks that keep little in memory."""
        ids, lengths = [np.zeros(0, np.int32)], [np.zeros(0, np.int64)]
        for start in range(0, len(pieces), 8192):
            found = [e.ids for e in self.tokenizer.encode_batch_fast(
                [p.decode() for p in pieces[start:start + 8192]], add_special_tokens=False)]
            lengths.append(np.fromiter(map(len, found), np.int64, len(found)))
            ids.append(np.fromiter(chain.from_iterable(found), np.int32, lengths[-1].sum()))
        return np.concatenate(ids), np.concatenate(lengths)

    def _table(self, distinct: list[bytes]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Ids and bounds of known and new pieces, and the place of each given piece among them.

        The first ``REMEMBERED`` pieces are kept for later slices; they are mostly the frequent ones.
        """
        get, count = self.known.get, len(self.known)
        at = np.fromiter((get(p, -1) for p in distinct), np.int64, len(distinct))
        fresh = np.flatnonzero(at < 0)
        at[fresh] = count + np.arange(len(fresh))
        new = [distinct[i] for i in fresh.tolist()]
        ids, lengths = self._encoded(new)
        table = np.concatenate([self.ids, ids]), np.concatenate([self.ends, self.ends[-1] + np.cumsum(lengths)])
        room = min(max(0, REMEMBERED - count), len(new))
        if room:
            self.known.update(zip(new[:room], range(count, count + room)))
            self.ends = table[1][:count + room + 1].copy()
            self.ids = table[0][:self.ends[-1]].copy()
        return *table, at

    def encode(self, column: pa.Array, end_id: int | None) -> tuple[np.ndarray, np.ndarray]:
        """All ids of a slice and the n + 1 bounds of its rows; every row closes with ``end_id`` if given."""
        data, bounds = utf8(column)
        cut = safe_cuts(data)
        for token in self.special:  # such a text is encoded in one piece
            for row in np.flatnonzero(pc.fill_null(pc.match_substring(column, token), False)):
                cut[bounds[row]:bounds[row + 1]] = False
        cut[bounds[:-1][bounds[:-1] < len(data)]] = True
        starts = np.flatnonzero(cut)
        pieces = pa.Array.from_buffers(pa.large_binary(), len(starts), [
            None, pa.py_buffer(np.append(starts, len(data))), pa.py_buffer(data)]).dictionary_encode()
        known, ends, at = self._table(pieces.dictionary.to_pylist())
        codes = at[pieces.indices.to_numpy()]
        count = (ends[1:] - ends[:-1])[codes]
        total = np.concatenate([[0], np.cumsum(count)])
        flat = known[np.repeat(ends[codes] - total[:-1], count) + np.arange(total[-1])]
        rows = total[np.searchsorted(starts, bounds)]
        if end_id is None:
            return flat, rows
        return np.insert(flat, rows[1:], np.int32(end_id)), rows + np.arange(len(rows))


@lru_cache(maxsize=1)
def piece_encoder(tokenizer_file: str) -> PieceEncoder:
    """This process's encoder, which later tasks find with its pieces."""
    return PieceEncoder(tokenizer_file)


def write_token_files(documents: DataFrame, folder: str, tokenizer_file: str, end_id: int | None) -> None:
    """Encode every whole text and write ``SCHEMA`` to ``folder`` in ascending order of ``doc_id``.

    A null text is encoded as an empty one. Rows without an id come first; rows that share an id follow each
    other, ordered by a hash of their text. The tokenizer file must lie at the same path on every worker.
    """
    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder, part, before = piece_encoder(tokenizer_file), TaskContext.get().partitionId(), 0
        for rows in text_slices(batches):
            ids, ends = encoder.encode(rows.column("text"), end_id)
            yield pa.RecordBatch.from_arrays(
                [rows.column("doc_id"), pa.array(np.full(rows.num_rows, part, np.int32)), pa.array(before + ends[:-1]),
                 pa.array(np.diff(ends)), pa.ListArray.from_arrays(pa.array(ends.astype(np.int32)), pa.array(ids))],
                ["doc_id", "part", "before", "n_tokens", "ids"])
            before += int(ends[-1])

    order = [F.col("doc_id"), F.xxhash64("text")]
    (documents.select("doc_id", "text").repartitionByRange(*order).sortWithinPartitions(*order)
     .mapInArrow(encode, SCHEMA).write.options(**FILE_OPTIONS).parquet(folder))


def read_token_files(spark: SparkSession, folder: str) -> DataFrame:
    """``doc_id, start, n_tokens, ids`` per document; ``start`` counts the ids of all documents before it.

    One number per written part is broadcast.
    """
    files = spark.read.schema(SCHEMA).parquet(folder)
    sizes = files.groupBy("part").agg(F.sum("n_tokens").alias("size"))
    base = sizes.select("part", (F.sum("size").over(Window.orderBy("part")) - F.col("size")).alias("base"))
    return (files.join(F.broadcast(base), "part")
            .select("doc_id", (F.col("base") + F.col("before")).alias("start"), "n_tokens", "ids"))


def digest_ids(tokens: DataFrame) -> DataFrame:
    """``doc_id, start, n_tokens`` and the CRC-32 of each document's ids as little-endian 32-bit integers."""
    def digest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows in batches:
            ids = rows.column("ids")
            ends = ids.offsets.to_numpy()
            flat = memoryview(np.ascontiguousarray(ids.values.to_numpy(zero_copy_only=False), "<u4")).cast("B")
            crc = [zlib.crc32(flat[4 * a:4 * b]) for a, b in zip(ends[:-1], ends[1:])]
            yield pa.RecordBatch.from_arrays([rows.column("doc_id"), rows.column("start"), rows.column("n_tokens"),
                                              pa.array(crc, pa.int64())], ["doc_id", "start", "n_tokens", "ids_crc32"])

    return tokens.mapInArrow(digest, "doc_id long, start long, n_tokens long, ids_crc32 long")
