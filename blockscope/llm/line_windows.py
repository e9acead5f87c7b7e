"""Removal of repeated lines by overlapping windows of three lines.

Every three consecutive lines are hashed together. A window that was seen before, in an earlier document or
further up in the same one, marks its lines; the marks of overlapping windows merge, and marked lines are cut out.
Single lines that many documents share, such as a licence line, therefore stay unless their surroundings repeat.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from blockscope.llm.text_arrays import (hash_pieces, piece_bytes, row_sums, split_pieces, text_slices, utf8,
                                        window_hashes)

LINES = 3


def _windows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for part in text_slices(batches):
        lines = split_pieces(part.column("text"), b"\n")
        hashes, bounds = window_hashes(hash_pieces(lines.vocabulary)[lines.codes], lines.bounds, LINES)
        rows = np.repeat(np.arange(part.num_rows), np.diff(bounds))
        at = pa.array(rows)
        yield pa.RecordBatch.from_arrays(
            [pa.array(hashes.view(np.int64)), part.column("doc_id").take(at), part.column("doc").take(at),
             pa.array((np.arange(len(rows)) - bounds[rows]).astype(np.int32))], ["window", "doc_id", "doc", "line"])


def _cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for part in text_slices(batches):
        data, bounds = utf8(part.column("text"))
        lines = split_pieces(part.column("text"), b"\n")
        marks = part.column("marks")
        rows = np.repeat(np.arange(part.num_rows), np.diff(marks.offsets.to_numpy()))
        first = lines.bounds[rows] + marks.flatten().to_numpy()
        marked = np.zeros(len(lines.codes), bool)
        for i in range(LINES):
            marked[first + i] = True
        edge = np.zeros(len(data) + 2, np.int64)
        if marked.any():
            start = lines.starts[marked]
            np.add.at(edge, start, 1)
            np.add.at(edge, start + np.diff(piece_bytes(lines.vocabulary)[1])[lines.codes[marked]] + 1, -1)
            row_end = bounds[1:][lines.rows[marked]]
            over = start + np.diff(piece_bytes(lines.vocabulary)[1])[lines.codes[marked]] + 1 > row_end
            np.add.at(edge, row_end[over] + 1, 1)  # the last line of a text has no line break to cut
            np.add.at(edge, row_end[over], -1)
        keep = np.cumsum(edge)[:len(data)] <= 0
        offsets = np.concatenate([[0], np.cumsum(row_sums(keep, bounds))])
        text = pa.Array.from_buffers(pa.large_string(), part.num_rows,
                                     [None, pa.py_buffer(offsets), pa.py_buffer(np.ascontiguousarray(data[keep]))])
        count = np.diff(lines.bounds)
        yield pa.RecordBatch.from_arrays(
            [part.column("doc_id"), text.cast(pa.string()), pa.array(count), pa.array(row_sums(marked, lines.bounds))],
            ["doc_id", "text", "n_lines", "removed_lines"])


def remove_repeated_lines(documents: DataFrame) -> DataFrame:
    """``doc_id, text, n_lines, removed_lines`` for every row of ``documents``, with repeated passages cut out.

    Documents count as ordered by id, then by a hash of id and text; the first occurrence of a window stays.
    Lines are separated by line feeds and empty ones are skipped over. Texts of fewer than ``LINES`` lines, null
    texts among them, stay whole (null becomes empty). Rows that agree in id and text are one document and get
    the same result.
    """
    rows = documents.select(F.col("doc_id").cast("long").alias("doc_id"), F.xxhash64("doc_id", "text").alias("doc"),
                            "text")
    windows = rows.mapInArrow(_windows, "window long, doc_id long, doc long, line int")
    place = F.struct("doc_id", "doc", "line")
    firsts = windows.groupBy("window").agg(F.min(place).alias("first"), F.count(F.lit(1)).alias("n")).where("n > 1")
    later = windows.join(firsts.select("window", "first"), "window").where(place > F.col("first"))
    marks = later.groupBy("doc").agg(F.collect_set("line").alias("marks"))
    return (rows.join(marks, "doc", "left")
            .select("doc_id", "text", F.coalesce("marks", F.array().cast("array<int>")).alias("marks"))
            .mapInArrow(_cut, "doc_id long, text string, n_lines long, removed_lines long"))
