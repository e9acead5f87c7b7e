"""Packing documents into training sequences of a fixed size with little padding.

Documents longer than a sequence are cut into pieces: a shorter first one, if the length is no multiple of the
size, and full ones, which are sequences already. The shorter pieces are packed from the longest to the shortest.
Each goes to the open sequence for which the sum, over all gap sizes, of the squared number of sequences with that
gap becomes smallest; a new sequence is opened only where none has room. Keeping the gaps diverse this way leaves
a fitting gap for nearly every later piece.

Only lengths are packed, in groups of bounded size that run side by side. The ids stay in files meanwhile and are
then shuffled once to their sequences.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from blockscope.llm.text_arrays import text_slices
from blockscope.llm.token_files import piece_encoder
from blockscope.session import fresh_dir

SEQUENCE_TOKENS = 1024

#: Pieces packed together by one task. Each group ends with a few sequences that have unused room.
GROUP_PIECES = 250_000

#: Per document: its number, the ids of its shorter first piece, and those of its full pieces with the number of
#: the first of these.
ENCODED = "number long, doc_id long, head_tokens int, head array<int>, full_number long, full array<int>"

SEQUENCES = ("sequence_id long, ids array<int>, "
             "pieces array<struct<doc_id: long, piece: int, start: long, length: long, offset: long>>")


def pack_lengths(lengths: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray]:
    """The sequence and the place in it of each piece, for lengths between 1 and ``size``."""
    sequence, offset = np.zeros(len(lengths), np.int64), np.zeros(len(lengths), np.int64)
    waiting: list[list[int]] = [[] for _ in range(size + 1)]  # open sequences by gap
    count = np.zeros(size + 1, np.int64)  # their number
    opened = 0
    for at in np.argsort(-lengths, kind="stable").tolist():
        length = int(lengths[at])
        roomy = count[length:]
        # Half the change in the sum of squares if a gap of ``length`` or more becomes one of 0 or more.
        change = np.where(roomy > 0, count[:size + 1 - length] - roomy, np.iinfo(np.int64).max)
        gap = length + int(change.argmin())
        if count[gap]:
            sequence[at] = waiting[gap].pop()
            count[gap] -= 1
        else:
            sequence[at], gap = opened, size
            opened += 1
        offset[at] = size - gap
        if gap > length:
            waiting[gap - length].append(int(sequence[at]))
            count[gap - length] += 1
    return sequence, offset


def _encode_documents(documents: DataFrame, folder: str, tokenizer_file: str, end_id: int | None, size: int) -> None:
    """Write ``ENCODED`` rows; their numbers are fixed from then on, also if a later task is repeated."""
    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = piece_encoder(tokenizer_file)
        number = full_number = TaskContext.get().partitionId() << 36
        for part in text_slices(batches):
            ids, ends = encoder.encode(part.column("text"), end_id)
            n = np.diff(ends)
            head = n % size
            in_head = np.arange(len(ids)) - np.repeat(ends[:-1], n) < np.repeat(head, n)
            heads, fulls = (np.concatenate([[0], np.cumsum(x)]) for x in (head, n - head))
            yield pa.RecordBatch.from_arrays(
                [pa.array(number + np.arange(len(n))), part.column("doc_id"), pa.array(head.astype(np.int32)),
                 pa.ListArray.from_arrays(pa.array(heads.astype(np.int32)), pa.array(ids[in_head])),
                 pa.array(full_number + fulls[:-1] // size),
                 pa.ListArray.from_arrays(pa.array(fulls.astype(np.int32)), pa.array(ids[~in_head]))],
                ["number", "doc_id", "head_tokens", "head", "full_number", "full"])
            number += len(n)
            full_number += int(fulls[-1]) // size

    (documents.select(F.col("doc_id").cast("long").alias("doc_id"), "text").mapInArrow(encode, ENCODED)
     .write.option("compression", "zstd").parquet(folder))


def _sequences(numbers: np.ndarray, ids: pa.Array, ends: np.ndarray, spans: dict[str, np.ndarray | pa.Array],
               span_ends: np.ndarray) -> pa.RecordBatch:
    """``SEQUENCES`` rows from flat ids and flat spans with the n + 1 bounds of both."""
    columns = [v if isinstance(v, pa.Array) else pa.array(v) for v in spans.values()]
    return pa.RecordBatch.from_arrays(
        [pa.array(numbers), pa.ListArray.from_arrays(pa.array(ends.astype(np.int32)), ids),
         pa.ListArray.from_arrays(pa.array(span_ends.astype(np.int32)), pa.StructArray.from_arrays(columns, list(spans)))],
        ["sequence_id", "ids", "pieces"])


def _full_pieces(encoded: DataFrame, size: int) -> DataFrame:
    """Every full piece as a sequence of its own, with an even id."""
    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows in batches:
            full = rows.column("full")
            head = rows.column("head_tokens").to_numpy().astype(np.int64)
            pieces = np.diff(full.offsets.to_numpy()) // size
            place = np.arange(pieces.sum()) - np.repeat(np.cumsum(pieces) - pieces, pieces)
            row = np.repeat(np.arange(len(pieces)), pieces)
            spans = {"doc_id": rows.column("doc_id").take(pa.array(row)),
                     "piece": (place + (head[row] > 0)).astype(np.int32), "start": head[row] + place * size,
                     "length": np.full(len(row), size, np.int64), "offset": np.zeros(len(row), np.int64)}
            yield _sequences(2 * (rows.column("full_number").to_numpy()[row] + place), full.flatten(),
                             np.arange(len(row) + 1) * size, spans, np.arange(len(row) + 1))

    return (encoded.where(F.size("full") > 0).select("doc_id", "head_tokens", "full_number", "full")
            .mapInArrow(cut, SEQUENCES))


def _placed_heads(encoded: DataFrame, size: int, group_pieces: int) -> DataFrame:
    """``number, sequence_id, offset`` of every shorter piece; these sequences have odd ids."""
    def place(group: pa.Table) -> pa.Table:
        group = group.sort_by("number")  # a repeated task must decide alike
        sequence, offset = pack_lengths(group.column("head_tokens").to_numpy().astype(np.int64), size)
        first = group.column("group")[0].as_py() << 36
        return pa.table({"number": group.column("number"), "sequence_id": 2 * (first + sequence) + 1, "offset": offset})

    heads = encoded.where("head_tokens > 0").select("number", "head_tokens")
    groups = max(1, -(-heads.count() // group_pieces))
    return (heads.withColumn("group", F.pmod(F.xxhash64("number"), F.lit(groups))).repartition(groups, "group")
            .groupBy("group").applyInArrow(place, "number long, sequence_id long, offset long"))


def _joined_heads(encoded: DataFrame, placed: DataFrame) -> DataFrame:
    """The sequences of shorter pieces, put together from their sorted rows."""
    def build(parts: list[pa.RecordBatch]) -> pa.RecordBatch:
        rows = pa.Table.from_batches(parts).combine_chunks()
        column = {name: rows.column(name).chunk(0) for name in rows.column_names}
        numbers = column["sequence_id"].to_numpy()
        first = np.flatnonzero(np.append(True, numbers[1:] != numbers[:-1]))
        span_ends = np.append(first, len(numbers))
        length = np.diff(column["head"].offsets.to_numpy()).astype(np.int64)
        zero = np.zeros(len(numbers), np.int64)
        spans = {"doc_id": column["doc_id"], "piece": zero.astype(np.int32), "start": zero, "length": length,
                 "offset": column["offset"]}
        return _sequences(numbers[first], column["head"].flatten(),
                          np.concatenate([[0], np.cumsum(length)])[span_ends], spans, span_ends)

    def assemble(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: list[pa.RecordBatch] = []  # the last sequence may go on in the next batch
        for rows in batches:
            if not rows.num_rows:
                continue
            numbers = rows.column("sequence_id").to_numpy()
            last = int(np.searchsorted(numbers, numbers[-1]))
            if held and (last or held[-1].column("sequence_id")[0].as_py() != numbers[0]):
                yield build([*held, rows.slice(0, last)])
                held = []
            elif last:
                yield build([rows.slice(0, last)])
            held.append(rows.slice(last))
        if held:
            yield build(held)

    return (encoded.where("head_tokens > 0").select("number", "doc_id", "head").join(placed, "number")
            .select("sequence_id", "offset", "doc_id", "head").repartition("sequence_id")
            .sortWithinPartitions("sequence_id", "offset").mapInArrow(assemble, SEQUENCES))


def pack_documents(spark: SparkSession, documents: DataFrame, tokenizer_file: str, end_id: int | None,
                   size: int = SEQUENCE_TOKENS, group_pieces: int = GROUP_PIECES) -> DataFrame:
    """Sequences of at most ``size`` tokens that hold every document whole: ``SEQUENCES`` rows.

    ``pieces`` says for each run of ids from which document it comes, as which of its pieces (from 0), how many of
    the document's ids lie before it, and where it stands in the sequence. Every document closes with ``end_id`` if
    given. A null text counts as empty; an empty text without ``end_id`` has no piece. Repeated rows and rows
    without an id are packed as often as they occur. The tokenizer file must lie at the same path on every worker.
    """
    folder = fresh_dir(spark, "encoded")
    _encode_documents(documents, folder, tokenizer_file, end_id, size)
    encoded = spark.read.schema(ENCODED).parquet(folder)
    return _full_pieces(encoded, size).unionByName(_joined_heads(encoded, _placed_heads(encoded, size, group_pieces)))


def digest_pieces(sequences: DataFrame) -> DataFrame:
    """One row per piece with the CRC-32 of its ids as little-endian 32-bit integers, read from its sequence."""
    def digest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows in batches:
            ids, pieces = rows.column("ids"), rows.column("pieces")
            spans = {field.name: column for field, column in zip(pieces.type.value_type, pieces.flatten().flatten())}
            row = np.repeat(np.arange(rows.num_rows), np.diff(pieces.offsets.to_numpy()))
            base = ids.offsets.to_numpy().astype(np.int64) - ids.offsets[0].as_py()
            start = 4 * (base[row] + spans["offset"].to_numpy())
            end = start + 4 * spans["length"].to_numpy()
            flat = memoryview(np.ascontiguousarray(ids.flatten().to_numpy(zero_copy_only=False), "<u4")).cast("B")
            crc = [zlib.crc32(flat[a:b]) for a, b in zip(start.tolist(), end.tolist())]
            yield pa.RecordBatch.from_arrays(
                [spans["doc_id"], spans["piece"], spans["start"], spans["length"], pa.array(crc, pa.int64()),
                 rows.column("sequence_id").take(pa.array(row)), spans["offset"]],
                ["doc_id", "piece", "start", "length", "ids_crc32", "sequence_id", "offset"])

    return sequences.mapInArrow(digest, ("doc_id long, piece int, start long, length long, ids_crc32 long, "
                                         "sequence_id long, offset long"))
