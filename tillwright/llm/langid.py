"""Language of documents by a small bidirectional gated recurrent network over bytes.

The network reads windows of UTF-8 bytes from both ends, labels every position,
and a document's probabilities are the mean over all its positions.  It is
trained with backpropagation through time on documents of known language.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillwright.llm.samples import training_sample

WINDOW = 64
BLOCK = 2048
UNKNOWN = "und"


def _sigmoid(x: np.ndarray) -> np.ndarray:
    return np.tanh(x * np.float32(0.5)) * np.float32(0.5) + np.float32(0.5)


class ByteGru:
    """Two gated recurrent layers of ``hidden`` cells, one per direction, and a softmax at each position.

    A byte's input weights are a table row, so reading a byte is a lookup.  Zero bytes pad windows.
    """

    def __init__(self, languages: list[str], hidden: int = 8, seed: int = 7):
        rng = np.random.default_rng(seed)
        self.languages, self.hidden = languages, hidden
        shapes = {"in_f": (3 * hidden, 256), "in_b": (3 * hidden, 256), "re_f": (3 * hidden, hidden),
                  "re_b": (3 * hidden, hidden), "out": (len(languages), 2 * hidden), "bias": (len(languages), 1)}
        self.weights = {k: (rng.normal(0, 0.3, s)).astype(np.float32) for k, s in shapes.items()}

    def _read(self, codes: np.ndarray, way: str, keep: list | None = None) -> np.ndarray:
        """States after each byte; ``codes`` is (steps, windows), the result (steps, hidden, windows)."""
        n, table, again = self.hidden, self.weights[f"in_{way}"], self.weights[f"re_{way}"]
        states = np.empty((len(codes), n, codes.shape[1]), np.float32)
        state = np.zeros((n, codes.shape[1]), np.float32)
        for t in (range(len(codes)) if way == "f" else reversed(range(len(codes)))):
            given, held = table.take(codes[t], axis=1), again @ state
            gates = _sigmoid(given[:2 * n] + held[:2 * n])
            fresh = np.tanh(given[2 * n:] + gates[n:] * held[2 * n:])
            if keep is not None:
                keep.append((t, state, gates, fresh, held[2 * n:]))
            state = fresh + gates[:n] * (state - fresh)
            states[t] = state
        return states

    def positions(self, codes: np.ndarray) -> np.ndarray:
        """Probabilities (steps, languages, windows) at every position."""
        both = np.concatenate([self._read(codes, "f"), self._read(codes, "b")], axis=1)
        return self._softmax(both)

    def _softmax(self, both: np.ndarray) -> np.ndarray:
        score = self.weights["out"] @ both + self.weights["bias"]
        np.exp(score - score.max(1, keepdims=True), out=score)
        score /= score.sum(1, keepdims=True)
        return score

    def gradients(self, codes: np.ndarray, target: np.ndarray) -> dict[str, np.ndarray]:
        """Gradients of the mean cross-entropy over positions; ``target`` has one language per window."""
        n, kept = self.hidden, {"f": [], "b": []}
        both = np.concatenate([self._read(codes, way, kept[way]) for way in "fb"], axis=1)
        error = self._softmax(both)
        error[:, target, np.arange(len(target))] -= 1
        error *= (codes > 0)[:, None, :] / np.float32(max(1, np.count_nonzero(codes)))
        out = {"out": np.einsum("tcw,thw->ch", error, both), "bias": error.sum((0, 2))[:, None]}
        down = self.weights["out"].T @ error
        for way, part in (("f", slice(0, n)), ("b", slice(n, None))):
            again, carried = self.weights[f"re_{way}"], 0.0
            table, recurrent = np.zeros((256, 3 * n), np.float32), np.zeros_like(again)
            for t, state, gates, fresh, held in reversed(kept[way]):
                above = down[t, part] + carried
                update, reset = gates[:n], gates[n:]
                inner = above * (1 - update) * (1 - fresh * fresh)
                into = np.concatenate([above * (state - fresh) * update * (1 - update),
                                       inner * held * reset * (1 - reset), inner])
                np.add.at(table, codes[t], into.T)
                into[2 * n:] *= reset
                recurrent += into @ state.T
                carried = above * update + again.T @ into
            out |= {f"in_{way}": table.T, f"re_{way}": recurrent}
        return out

    def document(self, texts: list[bytes]) -> np.ndarray:
        """Mean probabilities (texts, languages) over all positions of each whole text."""
        total = np.zeros((len(texts), len(self.languages)))
        lengths = np.array([len(t) for t in texts])
        windows = -(-lengths // WINDOW)
        owner = np.repeat(np.arange(len(texts)), windows)
        codes = np.frombuffer(b"".join(t.ljust(w * WINDOW, b"\0") for t, w in zip(texts, windows.tolist())), np.uint8)
        codes = codes.reshape(-1, WINDOW)
        for at in range(0, len(codes), BLOCK):
            block = np.ascontiguousarray(codes[at:at + BLOCK].T)
            found = np.einsum("tcw,tw->wc", self.positions(block), (block > 0).astype(np.float32))
            np.add.at(total, owner[at:at + BLOCK], found)
        return total / np.maximum(1e-9, total.sum(1, keepdims=True))


def train(rows: list[tuple[bytes, str]], hidden: int = 8, steps: int = 500, batch: int = 192,
          length: int = 32, rate: float = 0.02, seed: int = 7) -> ByteGru | None:
    """Fit on (text, language) rows, with windows drawn evenly over languages; None without rows."""
    rng = np.random.default_rng(seed)
    languages = sorted({language for text, language in rows if text.strip()})
    if not languages:
        return None
    by_language = [b"\n".join(t for t, x in rows if x == language).ljust(length + 1) for language in languages]
    model = ByteGru(languages, hidden, seed)
    first = {k: np.zeros_like(w) for k, w in model.weights.items()}
    second = {k: np.zeros_like(w) for k, w in model.weights.items()}
    for k in range(1, steps + 1):
        target = rng.integers(0, len(languages), batch)
        starts = [int(rng.integers(0, len(by_language[c]) - length)) for c in target]
        codes = np.frombuffer(b"".join(by_language[c][s:s + length] for c, s in zip(target, starts)), np.uint8)
        for name, slope in model.gradients(codes.reshape(batch, length).T, target).items():
            first[name] = 0.9 * first[name] + 0.1 * slope
            second[name] = 0.99 * second[name] + 0.01 * slope * slope
            now = rate * min(1.0, 2 * (1 - k / (steps + 1)))
            model.weights[name] -= (now * (first[name] / (1 - 0.9**k)) /
                                    (np.sqrt(second[name] / (1 - 0.99**k)) + 1e-6)).astype(np.float32)
    return model


def fit_on_known(docs: DataFrame, max_rows: int = 2000) -> ByteGru | None:
    """Train on at most ``max_rows`` documents of known language (columns doc_id, text, lang)."""
    return train(training_sample(docs, docs, "lang", max_rows))


def identify(docs: DataFrame, model: ByteGru | None) -> DataFrame:
    """Return (doc_id, lang_pred, score) for each row of ``docs``, from the text alone.

    ``lang_pred`` is a language the model learned and ``score`` its probability.  A text that is
    null or has no letter is ``und`` with score 0, as is every text when there was nothing to learn from.
    """

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, batch.num_rows, 256):
                part = batch.slice(at, 256)
                texts = part.column(1).to_pylist()
                readable = [i for i, t in enumerate(texts) if model and t and any(map(str.isalpha, t))]
                names, scores = [UNKNOWN] * len(texts), [0.0] * len(texts)
                if readable:
                    found = model.document([texts[i].encode() for i in readable])
                    for i, p in zip(readable, found):
                        names[i], scores[i] = model.languages[int(p.argmax())], min(1.0, float(p.max()))
                yield pa.RecordBatch.from_arrays([part.column(0), pa.array(names), pa.array(scores)],
                                                 names=["doc_id", "lang_pred", "score"])

    return docs.select(F.col("doc_id").cast("long"), "text") \
        .mapInArrow(run, "doc_id long, lang_pred string, score double")
