"""Quality classifier: an additive model of lookup tables with pairwise interactions.

Each text becomes about a dozen surface features (shares of upper case, symbols and bars, repeated lines and
words, lengths). Boosting visits the features in turn and adds a shallow tree over one feature's bins to that
feature's lookup table; the most useful feature pairs then get small two-way tables in the same manner. A
text's score is the logistic of the sum of its table entries, so scoring is a few vectorised additions.

Fitting uses a bounded sample of labelled rows on the driver; scoring runs over every whole text in tasks.
Null and empty texts have all-zero features and are scored like any other text.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass, field
from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from blockscope.llm.samples import labelled_texts
from blockscope.llm.text_arrays import split_pieces, text_slices, utf8

#: At most this many labelled documents are used for fitting.
TRAINING_ROWS = 20_000

#: Score from which a document counts as good.
THRESHOLD = 0.3

_CLASSES = {
    "upper": bytes(range(65, 91)), "lower": bytes(range(97, 123)), "digit": b"0123456789", "bar": b"|<>{}[]\\",
    "symbol": b"#*$%&@^~_=+/", "exclaim": b"!?", "stop": b".,;:", "accented": bytes(range(0xC2, 0xF5)),
}
_CLASS_OF = np.full(256, 15)
for _number, _members in enumerate(_CLASSES.values()):
    _CLASS_OF[list(_members)] = _number

FEATURES = (*_CLASSES, "log_chars", "word_length", "line_length", "distinct_words", "repeated_lines")


def text_features(column: pa.Array) -> np.ndarray:
    """One row of ``FEATURES`` per text."""
    data, bounds = utf8(column)
    size = np.diff(bounds)
    counts = np.bincount(np.repeat(np.arange(len(size)) * 16, size) + _CLASS_OF[data], minlength=16 * len(size))
    words, lines = split_pieces(column), split_pieces(column, b"\n")
    n_words, n_lines = np.diff(words.bounds), np.diff(lines.bounds)

    def distinct(pieces) -> np.ndarray:
        seen = np.unique(pieces.rows * max(1, len(pieces.vocabulary)) + pieces.codes)
        return np.bincount(seen // max(1, len(pieces.vocabulary)), minlength=len(size))

    shares = counts.reshape(-1, 16)[:, :len(_CLASSES)] / np.maximum(size, 1)[:, None]
    return np.column_stack([
        shares, np.log1p(size), size / np.maximum(n_words, 1), np.log1p(size / np.maximum(n_lines, 1)),
        distinct(words) / np.maximum(n_words, 1), 1 - distinct(lines) / np.maximum(n_lines, 1)])


@dataclass
class AdditiveModel:
    """Lookup tables per feature and per feature pair; ``fit`` learns them by cyclic boosting."""

    bins: int = 48
    coarse_bins: int = 8
    rounds: int = 120
    pair_rounds: int = 40
    pairs: int = 6
    rate: float = 0.15
    intercept: float = 0.0
    cuts: list[np.ndarray] = field(default_factory=list)
    coarse_cuts: list[np.ndarray] = field(default_factory=list)
    tables: list[np.ndarray] = field(default_factory=list)
    pair_tables: dict[tuple[int, int], np.ndarray] = field(default_factory=dict)

    def fit(self, x: np.ndarray, y: np.ndarray) -> AdditiveModel:
        """Learn from features ``x`` and labels ``y`` (0 or 1). Without rows every score is 0.5."""
        if not len(y):
            return self
        columns = range(x.shape[1])
        self.cuts, self.coarse_cuts = ([np.unique(np.quantile(x[:, f], np.linspace(0, 1, n + 1)[1:-1]))
                                        for f in columns] for n in (self.bins, self.coarse_bins))
        share = np.clip(y.mean(), 1e-3, 1 - 1e-3)
        self.intercept = float(np.log(share / (1 - share)))
        self.tables = [np.zeros(len(c) + 1) for c in self.cuts]
        at = [np.searchsorted(c, x[:, f], "right") for f, c in enumerate(self.cuts)]
        coarse = [np.searchsorted(c, x[:, f], "right") for f, c in enumerate(self.coarse_cuts)]
        logit = np.full(len(y), self.intercept)
        for _ in range(self.rounds):
            for f in columns:
                step = self.rate * _tree(*_sums(at[f], len(self.tables[f]), y, logit), depth=2)
                self.tables[f] += step
                logit += step[at[f]]
        wide = self.coarse_bins + 1
        cells = {p: coarse[p[0]] * wide + coarse[p[1]] for p in combinations(columns, 2)}
        gains = {p: _quadrants(*_sums(c, wide * wide, y, logit), wide)[1] for p, c in cells.items()}
        chosen = sorted(gains, key=lambda p: (-gains[p], p))[:self.pairs]
        self.pair_tables = {p: np.zeros(wide * wide) for p in chosen}
        for _ in range(self.pair_rounds):
            for p in chosen:
                step = self.rate * _quadrants(*_sums(cells[p], wide * wide, y, logit), wide)[0]
                self.pair_tables[p] += step
                logit += step[cells[p]]
        return self

    def score(self, x: np.ndarray) -> np.ndarray:
        """Probability of label 1 per row of features."""
        logit = np.full(len(x), self.intercept)
        for f, (cuts, table) in enumerate(zip(self.cuts, self.tables)):
            logit += table[np.searchsorted(cuts, x[:, f], "right")]
        for (a, b), table in self.pair_tables.items():
            logit += table[np.searchsorted(self.coarse_cuts[a], x[:, a], "right") * (self.coarse_bins + 1)
                           + np.searchsorted(self.coarse_cuts[b], x[:, b], "right")]
        return 1 / (1 + np.exp(-logit))


def _sums(cell: np.ndarray, cells: int, y: np.ndarray, logit: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Gradient and curvature of the log-likelihood, summed per bin."""
    p = 1 / (1 + np.exp(-logit))
    return np.bincount(cell, y - p, cells), np.bincount(cell, p * (1 - p), cells)


_RIDGE = 5.0


def _tree(gradient: np.ndarray, curvature: np.ndarray, depth: int) -> np.ndarray:
    """Values per bin of the best tree of the given depth over consecutive bins."""
    g, h = gradient.cumsum(), curvature.cumsum()
    if depth and len(g) > 1:
        gain = g[:-1] ** 2 / (h[:-1] + _RIDGE) + (g[-1] - g[:-1]) ** 2 / (h[-1] - h[:-1] + _RIDGE)
        cut = int(gain.argmax())
        if gain[cut] > g[-1] ** 2 / (h[-1] + _RIDGE) + 1e-9:
            return np.concatenate([_tree(gradient[:cut + 1], curvature[:cut + 1], depth - 1),
                                   _tree(gradient[cut + 1:], curvature[cut + 1:], depth - 1)])
    return np.full(len(g), g[-1] / (h[-1] + _RIDGE))


def _quadrants(gradient: np.ndarray, curvature: np.ndarray, wide: int) -> tuple[np.ndarray, float]:
    """The best split of a two-way table into four quadrants: value per cell, and the gain."""
    def parts(sums: np.ndarray) -> np.ndarray:
        s = np.pad(sums.reshape(wide, wide).cumsum(0).cumsum(1), ((1, 0), (1, 0)))[1:-1, 1:-1]
        rows, cols = sums.reshape(wide, wide).sum(1).cumsum()[:-1, None], sums.reshape(wide, wide).sum(0).cumsum()[:-1]
        return np.stack([s, rows - s, cols - s, sums.sum() - rows - cols + s])

    g, h = parts(gradient), parts(curvature) + _RIDGE
    gain = (g ** 2 / h).sum(0)
    i, j = np.unravel_index(int(gain.argmax()), gain.shape)
    leaf = (g / h)[:, i, j]
    upper, left = np.arange(wide)[:, None] <= i, np.arange(wide) <= j
    return np.where(upper, np.where(left, leaf[0], leaf[1]), np.where(left, leaf[2], leaf[3])).ravel(), float(gain[i, j])


def fit_quality_model(documents: DataFrame, labels: DataFrame, rows: int = TRAINING_ROWS) -> AdditiveModel:
    """Fit on at most ``rows`` labelled documents outside the held-out fold; a repeated id counts once."""
    def features(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in text_slices(batches):
            found = text_features(part.column("text"))
            yield pa.RecordBatch.from_arrays([part.column("doc_id"), part.column("label").cast(pa.int32()),
                                              pa.array(list(found), pa.list_(pa.float64()))], ["doc_id", "label", "x"])

    sample = (labelled_texts(documents, labels, "quality", rows)
              .mapInArrow(features, "doc_id long, label int, x array<double>")
              .groupBy("doc_id").agg(F.min(F.struct("label", "x")).alias("row"))
              .select("doc_id", "row.*").toPandas().sort_values("doc_id"))
    x = np.array(sample["x"].tolist(), float).reshape(-1, len(FEATURES))
    return AdditiveModel().fit(x, sample["label"].to_numpy(float))


def score_quality(documents: DataFrame, model: AdditiveModel, threshold: float = THRESHOLD) -> DataFrame:
    """``doc_id, score, predicted`` for every row of ``documents``, repeated rows included."""
    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in text_slices(batches):
            found = model.score(text_features(part.column("text")))
            yield pa.RecordBatch.from_arrays(
                [part.column("doc_id"), pa.array(found), pa.array((found >= threshold).astype(np.int32))],
                ["doc_id", "score", "predicted"])

    return documents.select("doc_id", "text").mapInArrow(score, "doc_id long, score double, predicted int")


def keep_good_documents(documents: DataFrame, model: AdditiveModel, threshold: float = THRESHOLD) -> DataFrame:
    """The rows of ``documents`` whose text scores at least ``threshold``, with all their columns."""
    def keep(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in text_slices(batches):
            yield part.filter(pa.array(model.score(text_features(part.column("text"))) >= threshold))

    return documents.mapInArrow(keep, documents.schema)
