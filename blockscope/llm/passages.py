"""Repeated passages, also with changed words: shared seeds, collinear chains and alignment.

Seeds are runs of ``SEED_WORDS`` words, thinned out so that any ``SPREAD`` neighbouring runs keep their smallest.
Each seed's later occurrences are matched with its first one, which gives as many matches as there are seeds even
where a passage occurs in very many documents. For two documents, matches in the same order in both are chained:
a Fenwick tree finds each match's best predecessor, less a cost for the words skipped. The words of a chain's two
sides are then aligned along its diagonals, which sets the passage's exact ends and its share of equal words.

A seed's first occurrence may lie in a document that holds only part of a passage. Where seeds that occurred before
are left outside all passages found, whole windows of ``SHORTEST`` words are therefore matched with their own first
occurrence, which always holds the full window.
"""

from __future__ import annotations

from bisect import bisect_left
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from blockscope.llm.text_arrays import (piece_spans, split_pieces, text_slices, utf8, window_extremes, window_hashes,
                                        word_hashes)
from blockscope.session import fresh_dir

SEED_WORDS = 4
SPREAD = 8

#: Passages are reported from this many words and share of equal words.
SHORTEST = 50
SHARE = 0.8

#: Cost of each word that a chain skips on either side, as a part of a word matched.
GAP_COST = 0.2

#: Seeds with one shift and at most this many words between their starts form one run.
RUN_GAP = 48

#: Two seeds looked up as one key start at least this many words apart, so that documents with a short part of a
#: passage don't hold both, and at most ``RUN_GAP``.
WIDE = 30

#: Words beyond a chain's outermost seeds that alignment may still add.
MARGIN = 60


def thinned(hashes: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """Places of the hashes that are the smallest of some ``SPREAD`` neighbours, or of a shorter row."""
    starts, ends = bounds[:-1], bounds[1:]
    lowest = np.zeros(len(hashes) + SPREAD - 1, np.uint64)  # of the SPREAD hashes up to each place
    lowest[SPREAD - 1:len(hashes)] = window_extremes(hashes, SPREAD, np.minimum)
    for i in range(SPREAD - 1):  # neighbours from two rows don't count
        across = starts + i
        lowest[across[across < ends]] = 0
    # A hash is the smallest of some neighbours if it equals the largest of their smallest ones.
    chosen = hashes == window_extremes(lowest, SPREAD, np.maximum)
    for start, end in zip(*(side[(starts < ends) & (ends - starts < SPREAD)].tolist() for side in (starts, ends))):
        chosen[start:end] = hashes[start:end] == hashes[start:end].min()
    return np.flatnonzero(chosen)


def _seeds(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for part in text_slices(batches):
        hashes, bounds = window_hashes(*word_hashes(part.column("text")), SEED_WORDS)
        at = thinned(hashes, bounds)
        rows = np.searchsorted(bounds, at, "right") - 1
        taken = pa.array(rows)
        yield pa.RecordBatch.from_arrays(
            [pa.array(hashes[at].view(np.int64)), part.column("doc_id").take(taken), part.column("doc").take(taken),
             pa.array((at - bounds[rows]).astype(np.int32))], ["seed", "doc_id", "doc", "word"])


def _uncovered(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Where seeds that occurred before lie outside all passages: the words around them, and the seeds there."""
    for batch in batches:
        out = []
        for doc, seeds, passages in zip(batch.column("doc").to_pylist(), batch.column("seeds"),
                                        batch.column("passages").to_pylist()):
            if not len(seeds):
                continue
            at, codes = (seeds.values.field(c).to_numpy() for c in ("word", "seed"))
            left = np.ones(len(at), bool)
            for passage in passages:
                left[np.searchsorted(at, passage["start"]):
                     np.searchsorted(at, passage["end"] - SEED_WORDS, "right")] = False
            # Within a repeated window, no two chosen seeds are further apart than SPREAD.
            cuts = np.flatnonzero(np.diff(at) > SPREAD) + 1
            for a, b in zip([0, *cuts], [*cuts, len(at)]):
                start, end = max(0, at[a] - SPREAD + 1), at[b - 1] + SEED_WORDS + SPREAD - 1
                if left[a:b].any() and end - start >= SHORTEST:
                    missed = at[a:b][left[a:b]]
                    start = max(start, missed[0] + SEED_WORDS - SHORTEST)
                    end = min(end, missed[-1] + SHORTEST)
                    near = (at >= start) & (at <= end - SEED_WORDS)
                    out.append((doc, int(start), int(end), codes[near].tolist()))
        columns = list(zip(*out)) or [[]] * 4
        yield pa.RecordBatch.from_arrays(
            [pa.array(c, t) for c, t in zip(columns, [pa.int64(), pa.int32(), pa.int32(), pa.list_(pa.int64())])],
            ["doc", "start", "end", "seeds"])


def _whole_windows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Windows of ``SHORTEST`` words whose smallest seed is wanted; ``missed`` tells those in an uncovered stretch."""
    for part in text_slices(batches):
        words = word_hashes(part.column("text"))
        windows, bounds = window_hashes(*words, SHORTEST)
        seeds, seed_bounds = window_hashes(*words, SEED_WORDS)
        rows = np.repeat(np.arange(part.num_rows), np.diff(bounds))
        word = np.arange(len(windows)) - bounds[rows]
        first = seed_bounds[rows] + word
        lowest = window_extremes(seeds, SHORTEST - SEED_WORDS + 1, np.minimum)[first]
        wanted = part.column("seeds").flatten().to_numpy(zero_copy_only=False).astype(np.int64)
        at = np.flatnonzero(np.isin(lowest.view(np.int64), wanted))
        missed = np.zeros(len(windows) + 1, np.int64)
        for row, stretches in enumerate(part.column("stretches").to_pylist()):
            for stretch in stretches:
                start = bounds[row] + stretch["start"]
                end = min(bounds[row] + stretch["end"] - SHORTEST + 1, bounds[row + 1])
                if start < end:
                    missed[start] += 1
                    missed[end] -= 1
        taken = pa.array(rows[at])
        yield pa.RecordBatch.from_arrays(
            [pa.array(windows[at].view(np.int64)), part.column("doc_id").take(taken), part.column("doc").take(taken),
             pa.array(word[at].astype(np.int32)), pa.array(np.cumsum(missed)[at] > 0)],
            ["window", "doc_id", "doc", "word", "missed"])


def covering(starts: np.ndarray, ends: np.ndarray) -> list[int]:
    """The fewest of the given stretches that cover every word of all of them; ``starts`` ascends."""
    kept, reached, best = [], -1, -1
    for i, (start, end) in enumerate(zip(starts.tolist(), ends.tolist())):
        if start > reached and best >= 0:
            kept.append(best)
            reached, best = int(ends[best]), -1
        if end > reached and (best < 0 or end > ends[best]):
            best = i
    return kept + [best] * (best >= 0)


def _window_seeds(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Join neighbouring windows with one shift to stretches, and stand seeds for them along each stretch.

    In a text that repeats itself every few words, nearly each window has its own shift. Stretches that add no
    word to the others are left out.
    """
    for batch in batches:
        out = []
        for windows in batch.column("seeds"):
            x, y = (windows.values.field(c).to_numpy().astype(np.int64) for c in ("word", "at"))
            order = np.lexsort((x, x - y))
            x, shift = x[order], (x - y)[order]
            cuts = np.flatnonzero((np.diff(shift) != 0) | (np.diff(x) > SHORTEST)) + 1
            starts, ends = x[np.append(0, cuts)], x[np.append(cuts, len(x)) - 1] + SHORTEST
            shifts, order = shift[np.append(0, cuts)], np.argsort(starts, kind="stable")
            seeds = []
            for i in order[covering(starts[order], ends[order])]:
                last = int(ends[i]) - SEED_WORDS
                seeds += [{"word": w, "at": w - int(shifts[i])} for w in (*range(int(starts[i]), last, SEED_WORDS), last)]
            out.append(sorted(seeds, key=lambda seed: (seed["word"], seed["at"])))
        yield pa.RecordBatch.from_arrays(
            [batch.column("doc"), batch.column("base"),
             pa.array(out, pa.list_(pa.struct([("word", pa.int32()), ("at", pa.int32())])))], ["doc", "base", "seeds"])


def _list_slices(batches: Iterator[pa.RecordBatch], column: str, size: int = 1 << 17) -> Iterator[pa.RecordBatch]:
    """Cut batches into slices with about ``size`` list items, every row in exactly one slice."""
    for batch in batches:
        ends = np.cumsum(batch.column(column).value_lengths().to_numpy())
        start = 0
        while start < batch.num_rows:
            before = ends[start - 1] if start else 0
            end = max(start + 1, int(np.searchsorted(ends, before + size, "right")))
            yield batch.slice(start, end - start)
            start = end


def _wide_pairs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Each two seeds of a text that start ``WIDE`` to ``RUN_GAP`` words apart; ``missed`` if both lie outside passages.

    Where a text repeats itself within ``SHORTEST`` words, the first of equal pairs stands for those that follow.
    """
    for part in _list_slices(batches, "seeds"):
        seeds = part.column("seeds")
        word, seed, missed = (seeds.flatten().field(c).to_numpy(zero_copy_only=False) for c in ("word", "seed", "missed"))
        row = np.repeat(np.arange(part.num_rows), seeds.value_lengths().to_numpy())
        place = (row << 32) + word  # ascends, and keeps the texts apart
        # A missed seed is listed twice, as missed the second time.
        last = np.append(place[1:] != place[:-1], True)[:len(place)]
        row, place, word, seed, missed = row[last], place[last], word[last], seed[last].view(np.uint64), missed[last]
        start, end = np.searchsorted(place, place + WIDE), np.searchsorted(place, place + RUN_GAP, "right")
        n = end - start
        a = np.repeat(np.arange(len(place)), n)
        b = np.arange(len(a)) + np.repeat(start - np.cumsum(n) + n, n)
        gap = word[b] - word[a]
        keys = ((seed[a] * np.uint64(0x9E3779B97F4A7C15)) ^ seed[b]) + gap.astype(np.uint64)
        order = np.lexsort((keys, row[a]))
        new = (np.diff(keys[order]) != 0) | (np.diff(place[a][order]) > SHORTEST)
        kept = order[np.append(True, new)[:len(order)]]
        a, b, gap = a[kept], b[kept], gap[kept]
        taken = pa.array(row[a])
        yield pa.RecordBatch.from_arrays(
            [pa.array(keys[kept].view(np.int64)), part.column("doc_id").take(taken), part.column("doc").take(taken),
             pa.array(word[a].astype(np.int32)), pa.array(gap.astype(np.int32)), pa.array(missed[a] & missed[b])],
            ["pair", "doc_id", "doc", "word", "gap", "missed"])


class BestBefore:
    """A Fenwick tree that keeps the best (score, item) over all places up to a given one."""

    def __init__(self, places: int):
        self.best = [(0.0, -1)] * (places + 1)

    def add(self, place: int, entry: tuple[float, int]) -> None:
        place += 1
        while place < len(self.best):
            self.best[place] = max(self.best[place], entry)
            place += place & -place

    def up_to(self, place: int) -> tuple[float, int]:
        place, found = place + 1, (-np.inf, -1)
        while place:
            if self.best[place][1] >= 0:
                found = max(found, self.best[place])
            place -= place & -place
        return found


def seed_runs(x: np.ndarray, y: np.ndarray, bounds: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Runs (first word, last word, shift) of the seeds at words ``x`` of one text and ``y`` of the other.

    Row i holds the seeds of one pair of texts, from ``bounds[i]`` to ``bounds[i + 1]``. Its seeds with one shift
    ``x - y`` and small gaps form a run. Returns the runs, sorted within each row, and their own bounds.
    """
    if not len(x):
        return np.zeros((0, 3), np.int64), np.zeros(len(bounds), np.int64)
    row, shift = np.repeat(np.arange(len(bounds) - 1), np.diff(bounds)), x - y
    order = np.lexsort((x, shift, row))
    row, x, shift = row[order], x[order], shift[order]
    new = np.flatnonzero(np.concatenate([[True], (np.diff(row) != 0) | (np.diff(shift) != 0) | (np.diff(x) > RUN_GAP)]))
    row, runs = row[new], np.column_stack([x[new], x[np.append(new[1:], len(x)) - 1], shift[new]])
    return runs[np.lexsort((*runs.T[::-1], row))], np.searchsorted(row, np.arange(len(bounds)))


def chains(runs: list[tuple[int, int, int]]) -> list[list[tuple[int, int, int]]]:
    """Chains of the sorted runs (first word, last word, shift) of two texts, in the same order in both."""
    if len(runs) == 1:
        return [runs] if runs[0][1] > runs[0][0] else []
    by_end = sorted(range(len(runs)), key=lambda i: runs[i][1])
    ends = sorted({end - shift for _, end, shift in runs})
    tree, waiting = BestBefore(len(ends)), 0
    scores, previous = [], []
    for start, end, shift in runs:
        while waiting < len(by_end) and runs[by_end[waiting]][1] < start:
            i = by_end[waiting]
            tree.add(bisect_left(ends, runs[i][1] - runs[i][2]),
                     (scores[i] + GAP_COST * (2 * runs[i][1] - runs[i][2]), i))
            waiting += 1
        best, before = tree.up_to(bisect_left(ends, start - shift) - 1)
        gain = best - GAP_COST * (2 * start - shift)
        scores.append(end - start + SEED_WORDS + max(0.0, gain))
        previous.append(before if gain > 0 else -1)
    found, used = [], set()
    for i in sorted(range(len(runs)), key=lambda i: -scores[i]):
        chain = []
        while i >= 0 and i not in used:
            used.add(i)
            chain.append(runs[i])
            i = previous[i]
        # Changed words can leave a long passage only two seeds; its length shows once its words are aligned.
        if chain and chain[0][1] > chain[-1][0]:
            found.append(chain[::-1])
    return found


def _chained(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        out, seeds = [], batch.column("seeds")
        bounds = np.append(0, np.cumsum(seeds.value_lengths().to_numpy()))
        runs, bounds = seed_runs(*(seeds.flatten().field(c).to_numpy().astype(np.int64) for c in ("word", "at")), bounds)
        runs, bounds = list(map(tuple, runs.tolist())), bounds.tolist()
        for doc, base, a, b in zip(*(batch.column(c).to_pylist() for c in ("doc", "base")), bounds, bounds[1:]):
            for chain in chains(runs[a:b]):
                out.append((doc, base, chain[0][0], chain[-1][1], chain[0][0] - chain[0][2], chain[-1][1] - chain[-1][2],
                            [v for run in chain for v in run]))
        columns = list(zip(*out)) or [[]] * 7
        yield pa.RecordBatch.from_arrays(
            [pa.array(c, t) for c, t in zip(columns, [pa.int64()] * 2 + [pa.int32()] * 4 + [pa.list_(pa.int32())])],
            ["doc", "base", "start", "end", "base_start", "base_end", "runs"])


def _passages(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Replace each text by the words that its chain asks for."""
    for batch in batches:
        # The chains of one text follow each other, so that it is split once for all of them.
        doc = batch.column("doc").to_numpy()
        new = np.flatnonzero(np.append(True, doc[1:] != doc[:-1])[:len(doc)])
        texts = pa.RecordBatch.from_arrays([batch.column("text").take(pa.array(new)), pa.array(new),
                                            pa.array(np.append(new, len(doc))[1:])], ["text", "from", "to"])
        for part in text_slices(iter([texts])):
            begin, stop = (part.column(c).to_numpy() for c in ("from", "to"))
            sides = batch.slice(begin[0], stop[-1] - begin[0])
            data, bounds = utf8(part.column("text"))
            starts = piece_spans(data, bounds)[0]
            cuts, row = np.append(starts, len(data)), np.repeat(np.arange(part.num_rows), stop - begin)
            head, tail = (np.searchsorted(starts, edge)[row] for edge in (bounds[:-1], bounds[1:]))
            first = np.maximum(sides.column("start").to_numpy() - MARGIN, 0)
            last = np.minimum(head + sides.column("end").to_numpy() + SEED_WORDS + MARGIN, tail)
            raw = data.tobytes()
            words = [raw[a:b] for a, b in zip(cuts[head + first].tolist(), cuts[last].tolist())]
            yield pa.RecordBatch.from_arrays(
                [*(sides.column(c) for c in ("chain", "later", "doc_id", "doc")), pa.array(first.astype(np.int32)),
                 pa.array(words, pa.string()), sides.column("runs")],
                ["chain", "later", "doc_id", "doc", "first", "words", "runs"])


def align(a: np.ndarray, b: np.ndarray, runs: list[tuple[int, int, int]]) -> tuple[int, int, int, int, int]:
    """First and last word (exclusive) in ``a`` and in ``b``, and the equal words between them.

    The alignment follows each run's diagonal, changes over to the next one where most words agree, and goes on
    beyond the outermost runs as long as two of three words are equal.
    """
    def equal(start: int, end: int, shift: int) -> np.ndarray:
        out = np.zeros(max(0, end - start), np.int64)
        x, stop = max(start, shift, 0), min(end, len(a), len(b) + shift)
        if x < stop:
            out[x - start:stop - start] = a[x:stop] == b[x - shift:stop - shift]
        return out

    def reach(hits: np.ndarray) -> int:
        gain = np.cumsum(3 * hits - 2)
        best = int(gain.argmax()) if len(gain) else 0
        return best + 1 if len(gain) and gain[best] > 0 else 0

    (start, _, first), (_, end, last) = runs[0], runs[-1]
    end += SEED_WORDS
    matched, at = 0, start
    for (_, stop, shift), (onward, _, following) in zip(runs, runs[1:]):
        onward = max(onward, stop)
        here, there = equal(stop, onward, shift), equal(stop, onward, following)
        turn = stop + int((np.concatenate([[0], np.cumsum(here)])
                           + there.sum() - np.concatenate([[0], np.cumsum(there)])).argmax())
        matched += int(equal(at, turn, shift).sum())
        at = turn
    matched += int(equal(at, end, last).sum())
    back = min(start, start - first)
    before, after = equal(start - back, start, first)[::-1], equal(end, min(len(a), len(b) + last), last)
    left, right = reach(before), reach(after)
    matched += int(before[:left].sum() + after[:right].sum())
    return start - left, end + right, start - left - first, end + right - last, matched


def _aligned(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    names = ["doc", "doc_id", "start", "end", "first_doc_id", "first_start", "first_end", "equal_words"]
    for part in text_slices(batches, "words"):
        out, n = [], part.num_rows
        words = split_pieces(pa.concat_arrays([part.column("words"), part.column("first_words")]))
        at, ends = words.bounds.tolist(), np.cumsum(part.column("runs").value_lengths().to_numpy()).tolist()
        flat = part.column("runs").flatten().to_pylist()
        for i, (doc, doc_id, x, first_doc_id, y) in enumerate(zip(*(
                part.column(c).to_pylist() for c in ("doc", "doc_id", "from", "first_doc_id", "first_from")))):
            a, b = words.codes[at[i]:at[i + 1]], words.codes[at[n + i]:at[n + i + 1]]
            runs = [(flat[j] - x, flat[j + 1] - x, flat[j + 2] - x + y) for j in range(ends[i - 1] if i else 0, ends[i], 3)]
            start, end, base_start, base_end, same = align(a, b, runs)
            if end - start >= SHORTEST and same >= SHARE * max(end - start, base_end - base_start):
                out.append((doc, doc_id, start + x, end + x, first_doc_id, base_start + y, base_end + y, same))
        yield pa.RecordBatch.from_arrays([pa.array(c, pa.int64()) for c in (list(zip(*out)) or [[]] * 8)], names)


def _place() -> Column:
    """Orders all places of the corpus."""
    return F.struct("doc_id", "doc", "word")


def _with_first(spark: SparkSession, places: DataFrame, key: str) -> DataFrame:
    """The places whose ``key`` occurs more than once, each with the ``first`` place of its key."""
    firsts = places.groupBy(key).agg(F.min(_place()).alias("first"), F.count(F.lit(1)).alias("n")).where("n > 1")
    # Read from files, first occurrences are no longer partitioned by key. Spark then shuffles both sides for
    # the join itself and can split a key that very many documents share.
    # Each key has one first occurrence, so that their hash table is small and the places needn't be sorted.
    return places.join(_stored(spark, firsts.select(key, "first"), "firsts").hint("shuffle_hash"), key)


def _stored(spark: SparkSession, rows: DataFrame, label: str) -> DataFrame:
    folder = fresh_dir(spark, label)
    rows.write.parquet(folder)
    return spark.read.parquet(folder)


def _pairs(places: DataFrame) -> DataFrame:
    """Each two documents with the later places of one, beside their first places in the other."""
    return (places.where(_place() > F.col("first")).groupBy("doc", F.col("first.doc").alias("base"))
            .agg(F.sort_array(F.collect_set(F.struct("word", F.col("first.word").alias("at")))).alias("seeds")))


def _aligned_pairs(rows: DataFrame, pairs: DataFrame) -> DataFrame:
    """Chain the seeds of each two documents and align the words of all chains."""
    found = pairs.mapInArrow(_chained, ("doc long, base long, start int, end int, base_start int, base_end int, "
                                        "runs array<int>"))
    # Both sides of all chains fetch their words in one join with the texts.
    sides = found.select(F.xxhash64("doc", "base", "start", "base_start").alias("chain"), F.explode(F.array(
        F.struct(F.col("doc"), F.lit(True).alias("later"), F.col("start"), F.col("end"), F.col("runs")),
        F.struct(F.col("base").alias("doc"), F.lit(False).alias("later"), F.col("base_start").alias("start"),
                 F.col("base_end").alias("end"), F.lit(None).cast("array<int>").alias("runs")))).alias("side"))
    words = (rows.join(sides.select("chain", "side.*"), "doc")
             .select("chain", "later", "doc_id", "doc", "start", "end", "runs", "text")
             .mapInArrow(_passages, ("chain long, later boolean, doc_id long, doc long, first int, words string, "
                                     "runs array<int>")))
    side = F.struct("doc_id", "doc", "first", "words", "runs")
    return (words.groupBy("chain").agg(F.max(F.when(F.col("later"), side)).alias("later"),
                                       F.max(F.when(~F.col("later"), side)).alias("earlier"))
            .select("later.doc", "later.doc_id", F.col("later.first").alias("from"), "later.words", "later.runs",
                    F.col("earlier.doc_id").alias("first_doc_id"), F.col("earlier.first").alias("first_from"),
                    F.col("earlier.words").alias("first_words")).mapInArrow(_aligned, (
                "doc long, doc_id long, start long, end long, first_doc_id long, first_start long, first_end long, "
                "equal_words long")))


def _window_pairs(spark: SparkSession, rows: DataFrame, seeds: DataFrame, found: DataFrame) -> DataFrame:
    """Pairs by whole windows and their first occurrence, where repeated ``seeds`` lie outside ``found``."""
    later = seeds.where(_place() > F.col("first")).select("doc", F.struct("word", "seed").alias("at"),
                                                       F.lit(None).cast("struct<start:long,end:long>").alias("passage"))
    passages = found.select("doc", F.lit(None).cast("struct<word:int,seed:long>").alias("at"),
                            F.struct("start", "end").alias("passage"))
    stretches = _stored(spark, later.unionByName(passages).groupBy("doc").agg(
        F.sort_array(F.collect_set("at")).alias("seeds"), F.collect_set("passage").alias("passages"))
        .mapInArrow(_uncovered, "doc long, start int, end int, seeds array<long>"), "stretches")
    wanted = _stored(spark, stretches.select(F.explode("seeds").alias("seed")).distinct(), "wanted")
    holders = seeds.join(wanted, "seed").select(
        "doc", "seed", F.lit(None).cast("struct<start:int,end:int>").alias("stretch"))
    holders = _stored(spark, holders.unionByName(
        stretches.select("doc", F.lit(None).cast("long").alias("seed"), F.struct("start", "end").alias("stretch")))
        .groupBy("doc").agg(F.collect_set("seed").alias("seeds"), F.collect_set("stretch").alias("stretches")), "holders")
    windows = _stored(spark, rows.join(holders, "doc").select(
        "doc_id", "doc", "text", "seeds", "stretches").mapInArrow(
        _whole_windows, "window long, doc_id long, doc long, word int, missed boolean"), "windows")
    return _pairs(_with_first(spark, windows, "window").where("missed")).mapInArrow(
        _window_seeds, "doc long, base long, seeds array<struct<word:int,at:int>>")


def _changed_pairs(spark: SparkSession, seeds: DataFrame, found: DataFrame) -> DataFrame:
    """Pairs by two seeds far apart and their first common occurrence, where repeated ``seeds`` lie outside ``found``."""
    inside = ((F.col("s.doc") == F.col("p.doc")) & (F.col("s.word") >= F.col("p.start"))
              & (F.col("s.word") + SEED_WORDS <= F.col("p.end")))
    missed = _stored(spark, seeds.where(_place() > F.col("first")).select("doc_id", "doc", "word", "seed").alias("s")
                     .join(found.select("doc", "start", "end").alias("p"), inside, "left_anti"), "missed")
    wanted = _stored(spark, missed.select("seed").distinct(), "missed-seeds")
    places = (seeds.join(wanted, "seed", "left_semi").select("doc_id", "doc", "word", "seed", F.lit(False).alias("missed"))
              .unionByName(missed.withColumn("missed", F.lit(True))))
    pairs = _stored(spark, places.groupBy("doc_id", "doc").agg(
        F.sort_array(F.collect_set(F.struct("word", "seed", "missed"))).alias("seeds")).mapInArrow(
        _wide_pairs, "pair long, doc_id long, doc long, word int, gap int, missed boolean"), "pairs")
    at = F.col("first.word")
    both = F.array(F.struct("word", at.alias("at")), F.struct((F.col("word") + F.col("gap")).alias("word"),
                                                             (at + F.col("gap")).alias("at")))
    return (_with_first(spark, pairs, "pair").where(F.col("missed") & (_place() > F.col("first")))
            .groupBy("doc", F.col("first.doc").alias("base"))
            .agg(F.sort_array(F.array_distinct(F.flatten(F.collect_set(both)))).alias("seeds")))


def repeated_passages(spark: SparkSession, documents: DataFrame) -> DataFrame:
    """Passages that occurred before: ``doc_id, start, end, first_doc_id, first_start, first_end, equal_words``.

    Positions count words separated by ASCII white space, from 0, with exclusive ends. Documents are ordered by
    id, then by a hash of id and text; a passage may also repeat within one document. Null texts and texts of
    fewer than ``SHORTEST`` words have no passages. Rows that agree in id and text are one document.
    """
    rows = documents.select(F.col("doc_id").cast("long").alias("doc_id"), F.xxhash64("doc_id", "text").alias("doc"),
                            "text")
    seeds = _stored(spark, _with_first(spark, rows.mapInArrow(_seeds, "seed long, doc_id long, doc long, word int"),
                                       "seed"), "seeds")
    found = _stored(spark, _aligned_pairs(rows, _pairs(seeds).where(F.size("seeds") > 1)), "passages")
    more = _aligned_pairs(rows, _window_pairs(spark, rows, seeds, found).unionByName(_changed_pairs(spark, seeds, found)))
    return found.unionByName(more).drop("doc").distinct()
