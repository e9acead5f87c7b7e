"""Language identification with a bidirectional gated recurrent network over bytes.

The network reads the bytes of a text in windows of one word (longer words in windows of ``WINDOW`` bytes),
forwards and backwards, and gives every byte position a probability per language. A document's probabilities
are the mean over all its positions. Since a window's result depends on its bytes alone, each distinct window
of a slice runs through the network once and counts as often as it occurs, which leaves the result unchanged.

The network is trained in numpy by backpropagation through time on words of a bounded sample of documents.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from blockscope.llm.samples import labelled_texts
from blockscope.llm.text_arrays import piece_bytes, split_pieces, text_slices

#: Bytes that the network reads in one go.
WINDOW = 24

#: Training documents, and words taken from each (evenly spaced over the whole text).
TRAINING_ROWS = 6_000
WORDS_PER_ROW = 48

#: Predicted for texts that are null or have no letter.
UNDETERMINED = "und"


class ByteNetwork:
    """Gated recurrent units in both directions and a softmax at every position."""

    def __init__(self, languages: list[str], hidden: int = 8, seed: int = 7):
        draw = np.random.default_rng(seed)
        self.languages, self.hidden = languages, hidden
        self.weights = {}
        for side in "fb":  # forwards and backwards: input and recurrent weights of update, reset and candidate
            self.weights[f"{side}x"] = draw.normal(0, 0.3, (256, 3 * hidden))
            self.weights[f"{side}h"] = draw.normal(0, hidden ** -0.5, (hidden, 3 * hidden))
        self.weights["o"] = draw.normal(0, 0.1, (2 * hidden, len(languages)))
        self.weights["c"] = np.zeros(len(languages))
        self.weights = {k: v.astype(np.float32) for k, v in self.weights.items()}

    def _run(self, side: str, data: np.ndarray, mask: np.ndarray) -> tuple[np.ndarray, list]:
        """States per time step (time, window, unit) and what the backward pass needs."""
        n, w, u = self.hidden, self.weights[f"{side}x"], self.weights[f"{side}h"]
        state = np.zeros((data.shape[1], n), np.float32)
        states, saved = np.zeros((*data.shape, n), np.float32), []
        steps = range(len(data)) if side == "f" else range(len(data) - 1, -1, -1)
        for t in steps:
            x = w[data[t]]
            gates = 0.5 * np.tanh(0.5 * (x[:, :2 * n] + state @ u[:, :2 * n])) + 0.5
            update, reset = gates[:, :n] * mask[t, :, None], gates[:, n:]
            candidate = np.tanh(x[:, 2 * n:] + (reset * state) @ u[:, 2 * n:])
            saved.append((t, state, gates, candidate))
            state = state + update * (candidate - state)
            states[t] = state
        return states, saved

    def positions(self, data: np.ndarray, mask: np.ndarray) -> tuple[np.ndarray, np.ndarray, dict]:
        """Language probabilities per position (time, window, language), the states and saved steps."""
        (f, sf), (b, sb) = self._run("f", data, mask), self._run("b", data, mask)
        both = np.concatenate([f, b], 2)
        logit = both @ self.weights["o"] + self.weights["c"]
        p = np.exp(logit - logit.max(2, keepdims=True))
        return p / p.sum(2, keepdims=True), both, {"f": sf, "b": sb}

    def gradients(self, data: np.ndarray, mask: np.ndarray, label: np.ndarray) -> tuple[float, dict]:
        """Mean cross-entropy over all positions and its gradient, by backpropagation through time."""
        n, total = self.hidden, max(1.0, float(mask.sum()))
        p, both, saved = self.positions(data, mask)
        hit = np.eye(len(self.languages), dtype=np.float32)[label]
        loss = -float((np.log(np.maximum((p * hit).sum(2), 1e-12)) * mask).sum()) / total
        error = (p - hit) * mask[:, :, None] / total
        out = {k: np.zeros_like(v) for k, v in self.weights.items()}
        out["o"] = np.einsum("tni,tnl->il", both, error, optimize=True)
        out["c"] = error.sum((0, 1))
        into = error @ self.weights["o"].T
        for i, side in enumerate("fb"):
            u, carry = self.weights[f"{side}h"], np.zeros((data.shape[1], n), np.float32)
            for t, before, gates, candidate in reversed(saved[side]):
                carry = carry + into[t, :, i * n:(i + 1) * n]
                update, reset, on = gates[:, :n], gates[:, n:], mask[t, :, None]
                d_candidate = carry * update * on * (1 - candidate ** 2)
                d_update = carry * (candidate - before) * on * update * (1 - update)
                d_mixed = d_candidate @ u[:, 2 * n:].T
                d_reset = d_mixed * before * reset * (1 - reset)
                d_gates = np.concatenate([d_update, d_reset], 1)
                np.add.at(out[f"{side}x"], data[t], np.concatenate([d_gates, d_candidate], 1))
                out[f"{side}h"][:, :2 * n] += before.T @ d_gates
                out[f"{side}h"][:, 2 * n:] += (reset * before).T @ d_candidate
                carry = carry * (1 - update * on) + d_gates @ u[:, :2 * n].T + d_mixed * reset
        return loss, out

    def fit(self, words: list[bytes], labels: np.ndarray, steps: int = 600, batch: int = 384, rate: float = 0.01,
            seed: int = 11) -> ByteNetwork:
        """Adam on random batches of words; the same input gives the same network."""
        draw = np.random.default_rng(seed)
        first = {k: np.zeros_like(v) for k, v in self.weights.items()}
        second = {k: np.zeros_like(v) for k, v in self.weights.items()}
        data, mask = padded(words)
        for step in range(1, steps + 1 if words else 1):
            pick = draw.integers(0, len(words), batch)
            until = max(1, int(mask[:, pick].any(1).sum()))
            grads = self.gradients(data[:until, pick], mask[:until, pick], labels[pick])[1]
            for k, g in grads.items():
                first[k] += 0.1 * (g - first[k])
                second[k] += 0.001 * (g * g - second[k])
                scaled = first[k] / (1 - 0.9 ** step) / (np.sqrt(second[k] / (1 - 0.999 ** step)) + 1e-8)
                self.weights[k] -= np.float32(rate * (1 - 0.9 * step / steps)) * scaled
        return self

    def window_sums(self, windows: pa.Array, block: int = 4096) -> np.ndarray:
        """Probabilities summed over the positions of each distinct window (window, language)."""
        out = np.zeros((len(windows), len(self.languages)))
        if not len(windows):
            return out
        data, bounds = piece_bytes(windows)
        lengths = np.diff(bounds)
        order = np.argsort(lengths, kind="stable")  # windows of one block then have nearly the same length
        for start in range(0, len(order), block):
            at = order[start:start + block]
            step = np.arange(lengths[at[-1]])[:, None]
            taken = data[np.minimum(bounds[at] + step, len(data) - 1)]
            mask = (step < lengths[at]).astype(np.float32)
            out[at] = np.einsum("tnl,tn->nl", self.positions(taken, mask)[0], mask)
        return out


def padded(words: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """Bytes and mask of the words as (time, word) arrays."""
    lengths = np.fromiter(map(len, words), np.int64, len(words))
    mask = np.arange(lengths.max(initial=1)) < lengths[:, None]
    data = np.zeros(mask.shape, np.uint8)
    data[mask] = np.frombuffer(b"".join(words), np.uint8)
    return np.ascontiguousarray(data.T), np.ascontiguousarray(mask.T).astype(np.float32)


def fit_language_model(documents: DataFrame, rows: int = TRAINING_ROWS) -> ByteNetwork | None:
    """Train on words of at most ``rows`` documents with a language, outside the held-out fold.

    Returns None when no document has both a language and a word; every text is then undetermined.
    """
    def words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in text_slices(batches):
            pieces = split_pieces(part.column("text"), longest=WINDOW)
            spread = [np.unique(np.linspace(a, b - 1, WORDS_PER_ROW).astype(np.int64)) if b > a else np.zeros(0, np.int64)
                      for a, b in zip(pieces.bounds[:-1], pieces.bounds[1:])]
            found = [pieces.vocabulary.take(pa.array(pieces.codes[s])).to_pylist() for s in spread]
            yield pa.RecordBatch.from_arrays([part.column("doc_id"), part.column("label"),
                                              pa.array(found, pa.list_(pa.binary()))], ["doc_id", "label", "words"])

    sample = (labelled_texts(documents, documents, "lang", rows)
              .mapInArrow(words, "doc_id long, label string, words array<binary>")
              .groupBy("doc_id").agg(F.min(F.struct("label", "words")).alias("row"))
              .select("doc_id", "row.*").toPandas().sort_values("doc_id"))
    pairs = [(bytes(w), label) for label, found in zip(sample["label"], sample["words"]) for w in found]
    if not pairs:
        return None
    languages = sorted({label for _, label in pairs})
    return ByteNetwork(languages).fit([w for w, _ in pairs],
                                      np.array([languages.index(label) for _, label in pairs]))


def predict_language(documents: DataFrame, network: ByteNetwork | None) -> DataFrame:
    """``doc_id, lang_pred, score`` for every row; ``und`` with score 0 for null texts and texts without a letter.

    ``score`` is the pooled probability of the predicted language; ties go to the first language in
    alphabetical order.
    """
    def predict(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in text_slices(batches, size=16 << 20):  # larger slices repeat more of their words
            text = part.column("text")
            readable = pc.fill_null(pc.match_substring_regex(text, r"\p{L}"), False).to_numpy(zero_copy_only=False)
            if network is None:
                readable[:] = False
                names, best, score = np.array([UNDETERMINED], object), np.zeros(len(text), int), np.zeros(len(text))
            else:
                pieces = split_pieces(text, longest=WINDOW)
                sums, rows = network.window_sums(pieces.vocabulary), pieces.rows
                pooled = np.column_stack([np.bincount(rows, sums[pieces.codes, k], len(text))
                                          for k in range(len(network.languages))])
                pooled = pooled / np.maximum(pooled.sum(1, keepdims=True), 1e-12)
                names, best, score = np.array(network.languages, object), pooled.argmax(1), pooled.max(1)
            yield pa.RecordBatch.from_arrays(
                [part.column("doc_id"), pa.array(np.where(readable, names[best], UNDETERMINED), pa.string()),
                 pa.array(np.where(readable, np.clip(score, 0, 1), 0.0))], ["doc_id", "lang_pred", "score"])

    return documents.select("doc_id", "text").mapInArrow(predict, "doc_id long, lang_pred string, score double")
