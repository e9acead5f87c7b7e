"""Fill-in-middle texts: a passage is moved behind the rest of its document, so that a model learns to fill gaps.

Texts are cut between units, which are runs of ASCII letters or single other characters. Markers are inserted at
the cuts of a bytearray, and two neighbouring blocks change places by three reversals. The same rotation with the
blocks' lengths exchanged undoes it, so every text can be rebuilt exactly from its output and form.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from blockscope.llm.text_arrays import byte_table, text_slices, utf8

#: Markers before the part that preceded the gap, the part that followed it, and the part that fills it.
PREFIX, SUFFIX, MIDDLE = b"<P>", b"<S>", b"<M>"

#: Percentage of documents that are transformed, and of these the percentage that begin with their suffix.
TRANSFORMED, SUFFIX_FIRST = 90, 20

_LETTERS = byte_table(b"ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz")


def rotate(data: bytearray, start: int, middle: int, end: int) -> None:
    """Exchange ``data[start:middle]`` and ``data[middle:end]`` in place: reverse each, then both together."""
    for a, b in ((start, middle), (middle, end), (start, end)):
        data[a:b] = data[a:b][::-1]


def move_middle(text: bytes, first: int, second: int, suffix_first: bool) -> bytes:
    """Put ``text[first:second]`` last, with a marker before each of the three parts."""
    data = bytearray(text)
    for cut, mark in ((second, SUFFIX), (first, MIDDLE), (0, PREFIX)):
        data[cut:cut] = mark
    rotate(data, 0 if suffix_first else first + len(PREFIX), second + len(PREFIX) + len(MIDDLE), len(data))
    return bytes(data)


def put_back(output: bytes, suffix_first: bool) -> bytes:
    """The text from which ``move_middle`` made ``output``."""
    data = bytearray(output)
    start, behind = (0, PREFIX) if suffix_first else (data.index(SUFFIX), MIDDLE)
    rotate(data, start, data.index(behind), len(data))
    for mark in (SUFFIX, MIDDLE, PREFIX):  # from the last to the first
        at = data.index(mark)
        del data[at:at + len(mark)]
    return bytes(data)


def unit_starts(data: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """Byte positions at which the units of a slice of texts start."""
    letter = _LETTERS[data]
    first = (data & 0xC0) != 0x80
    first[1:] &= ~(letter[1:] & letter[:-1])
    first[bounds[:-1][bounds[:-1] < len(data)]] = True
    return np.flatnonzero(first)


def _draws(doc_id: Column, seed: int) -> list[Column]:
    """Four reproducible numbers below 2 ** 32 per document, from a hash of the seed and the id."""
    digest = F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(doc_id.cast("string"), F.lit(""))).cast("binary"), 256)
    return [F.conv(F.substring(digest, 8 * i + 1, 8), 16, 10).cast("long").alias(f"draw{i}") for i in range(4)]


def fill_in_middle(documents: DataFrame, seed: int = 1) -> DataFrame:
    """``doc_id, n, form, prefix_chars, middle_chars, output`` for every row of ``documents``.

    ``n`` counts the text's units. ``form`` is ``psm`` (prefix, suffix, middle), ``spm`` (suffix first) or
    ``plain``, for which ``output`` is the text itself and both lengths are null. Empty and null texts, and texts
    that already hold a marker, are always plain. The cuts depend on ``seed`` and ``doc_id`` alone: repeated rows
    give equal results, and all rows without an id draw the same numbers.
    """
    def transform(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in text_slices(batches):
            text = part.column("text")
            data, bounds = utf8(text)
            h = [part.column(f"draw{i}").to_numpy() for i in range(4)]
            starts = unit_starts(data, bounds)
            head = np.searchsorted(starts, bounds)
            n = np.diff(head)
            cuts = np.sort(np.stack([h[0] % (n + 1), h[1] % (n + 1)]), axis=0)
            # The last possible cut is the text's end, where no unit starts.
            at = np.where(cuts < n, np.append(starts, len(data))[head[:-1] + np.minimum(cuts, n)], bounds[1:])
            marked = np.zeros(len(n), bool)
            for mark in (PREFIX, SUFFIX, MIDDLE):
                marked |= pc.fill_null(pc.match_substring(text, mark.decode()), False).to_numpy(zero_copy_only=False)
            plain = (n == 0) | marked | (h[2] % 100 >= TRANSFORMED)
            suffix_first = h[3] % 100 < SUFFIX_FIRST
            chars = np.concatenate([[0], np.cumsum((data & 0xC0) != 0x80)])
            whole, outputs = data.tobytes(), []
            for row in range(len(n)):
                start, end = int(bounds[row]), int(bounds[row + 1])
                outputs.append(whole[start:end] if plain[row] else move_middle(
                    whole[start:end], int(at[0, row]) - start, int(at[1, row]) - start, bool(suffix_first[row])))
            yield pa.RecordBatch.from_arrays(
                [part.column("doc_id"), pa.array(n), pa.array(np.where(plain, "plain", np.where(suffix_first, "spm", "psm"))),
                 pa.array(chars[at[0]] - chars[bounds[:-1]], mask=plain), pa.array(chars[at[1]] - chars[at[0]], mask=plain),
                 pa.array(outputs, pa.string())],
                ["doc_id", "n", "form", "prefix_chars", "middle_chars", "output"])

    return (documents.select(F.col("doc_id").cast("long").alias("doc_id"), "text", *_draws(F.col("doc_id"), seed))
            .mapInArrow(transform, "doc_id long, n long, form string, prefix_chars long, middle_chars long, output string"))


@F.arrow_udf(T.StringType())
def restored_text(form: pa.Array, output: pa.Array) -> pa.Array:
    """The original text, from the ``form`` and ``output`` of ``fill_in_middle``."""
    rows = zip(form.to_pylist(), output.cast(pa.large_binary()).to_pylist())
    return pa.array([out if kind == "plain" else put_back(out, kind == "spm") for kind, out in rows], pa.string())
