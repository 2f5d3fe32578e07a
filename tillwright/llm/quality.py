"""Quality verdicts for documents: plain text measures, then a calibrated n-gram classifier.

The classifier is a logistic regression on hashed word and character n-grams,
trained on rows labelled for quality.  Its raw scores are turned into
probabilities by a sigmoid fitted on rows it was not trained on.  Documents are
scored in Arrow batches against a fixed threshold.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from zlib import crc32

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from tillwright.llm.samples import training_sample

BUCKET_BITS = 16
SPACES = b" \t\n\v\f\r"
SYMBOLS = b"#*$%&|<>"
CONTINUATION = bytes(range(0x80, 0xC0))
MEASURES = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]


def measures(text: bytes, words: list[bytes]) -> list[int]:
    """The counts named in ``MEASURES`` for one UTF-8 text and its words."""
    bare = text.translate(None, SPACES)
    lines = [line for line in text.split(b"\n") if line.strip(SPACES)]
    windows = list(zip(words, words[1:], words[2:]))
    repeated = 0
    if len(set(windows)) < len(windows):
        seen, twice = set(), set()
        for w in windows:
            (twice if w in seen else seen).add(w)
        covered_to = 0
        for i, w in enumerate(windows):
            if w in twice:
                repeated += i + 3 - max(i, covered_to)
                covered_to = i + 3
    return [len(words), len(bare.translate(None, CONTINUATION)), len(bare) - len(bare.translate(None, SYMBOLS)),
            len(lines) - len(set(lines)), repeated]


def features(text: bytes, words: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """Hashed buckets of a text's character 3-grams, and of its words and word pairs."""
    b = np.frombuffer(text, np.uint8).astype(np.uint32)
    chars = (b[:-2] * np.uint32(65599) + b[1:-1]) * np.uint32(65599) + b[2:]
    single = np.fromiter(map(crc32, words), np.uint32, len(words))
    mixed = np.concatenate([single, single[:-1] * np.uint32(31) + single[1:]])
    return tuple(((x * np.uint32(2654435761)) >> np.uint32(32 - BUCKET_BITS)).astype(np.int32) for x in (chars, mixed))


@dataclass
class QualityModel:
    """Weights per bucket of both families, and the calibrating sigmoid's slope and shift."""

    chars: np.ndarray
    words: np.ndarray
    slope: float = 1.0
    shift: float = 0.0

    def raw(self, text: bytes, words: list[bytes]) -> float:
        by_char, by_word = features(text, words)
        return float(sum(w[i].mean() if i.size else 0.0 for w, i in ((self.chars, by_char), (self.words, by_word))))

    def probability(self, text: bytes, words: list[bytes]) -> float:
        return float(1 / (1 + np.exp(-np.clip(self.slope * self.raw(text, words) + self.shift, -30, 30))))


def _fit_sigmoid(score: np.ndarray, good: np.ndarray) -> tuple[float, float]:
    """Slope and shift that map scores to probabilities, by Newton steps with a little damping."""
    target = np.where(good, (good.sum() + 1) / (good.sum() + 2), 1 / ((~good).sum() + 2))
    x, beta = np.c_[score, np.ones_like(score)], np.zeros(2)
    for _ in range(50):
        p = 1 / (1 + np.exp(-np.clip(x @ beta, -30, 30)))
        step = np.linalg.solve((x * (p * (1 - p))[:, None]).T @ x + 1e-3 * np.eye(2), x.T @ (target - p) - 1e-3 * beta)
        beta += np.clip(step, -5, 5)
    return float(beta[0]), float(beta[1])


def train(rows: list[tuple[bytes, int]], rounds: int = 150, rate: float = 1.0, decay: float = 1e-6) -> QualityModel:
    """Fit on (text, 1 for good or 0 for poor); every fourth row is kept for the calibration.

    Both classes weigh the same in the fit.  Without rows of both classes the model is neutral
    and finds every text good.
    """
    size = 1 << BUCKET_BITS
    good = np.array([bool(label) for _, label in rows], bool)
    model = QualityModel(np.zeros(size, np.float32), np.zeros(size, np.float32))
    held = np.arange(len(rows)) % 4 == 3
    if len({*good[held]}) < 2 or len({*good[~held]}) < 2:
        model.shift = 5.0
        return model
    row, bucket, value = [], [], []
    for i in np.flatnonzero(~held):
        text = rows[i][0]
        for family, found in enumerate(features(text, text.split())):
            at, n = np.unique(found, return_counts=True)
            row.append(np.full(at.size, i))
            bucket.append(at + family * size)
            value.append(n / max(1, found.size))
    row, bucket, value = map(np.concatenate, (row, bucket, value))
    weight = np.where(good, 0.5 / good[~held].sum(), 0.5 / (~good[~held]).sum())
    w, first, second, bias = np.zeros(2 * size), np.zeros(2 * size), np.zeros(2 * size), 0.0
    for k in range(1, rounds + 1):
        score = np.bincount(row, value * w[bucket], len(rows)) + bias
        error = weight * (1 / (1 + np.exp(-np.clip(score, -30, 30))) - good)
        slope = np.bincount(bucket, value * error[row], 2 * size) + decay * w
        first, second = 0.9 * first + 0.1 * slope, 0.99 * second + 0.01 * slope**2
        w -= rate * first / (1 - 0.9**k) / (np.sqrt(second / (1 - 0.99**k)) + 1e-5)
        bias -= error[~held].sum()
    model.chars, model.words = w[:size].astype(np.float32), w[size:].astype(np.float32)
    scores = np.array([model.raw(rows[i][0], rows[i][0].split()) for i in np.flatnonzero(held)])
    model.slope, model.shift = _fit_sigmoid(scores, good[held])
    return model


def fit_on_labels(docs: DataFrame, labels: DataFrame, max_rows: int = 4000) -> QualityModel:
    """Train on at most ``max_rows`` labelled documents (``labels``: doc_id, quality 0 or 1)."""
    return train(training_sample(docs, labels, "quality", max_rows))


def judge(docs: DataFrame, model: QualityModel, threshold: float = 0.5, min_words: int = 50,
          max_repeated_percent: int = 50) -> DataFrame:
    """Add to ``docs`` the measures, ``base_failed``, ``quality`` (probability) and ``kept``.

    Words are runs of anything but ASCII white space.  A text fails the base rules with fewer than
    ``min_words`` words or with more than ``max_repeated_percent`` of them inside repeated three-word
    windows; otherwise it is kept when its probability reaches ``threshold``.  A null text has no
    words.  Columns of ``docs`` named like a result are replaced.
    """
    kinds = {**{m: "long" for m in MEASURES}, "base_failed": "boolean", "quality": "double", "kept": "boolean"}
    own = [c for c in docs.columns if c not in kinds]
    at = own.index("text")

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = []
            for text in batch.column(at).cast(pa.binary()):
                text = text.as_py() or b""
                words = text.split()
                counts = measures(text, words)
                failed = counts[0] < min_words or 100 * counts[4] > max_repeated_percent * counts[0]
                quality = model.probability(text, words)
                found.append([*counts, failed, quality, not failed and quality >= threshold])
            types = [pa.int64()] * 5 + [pa.bool_(), pa.float64(), pa.bool_()]
            added = [pa.array(c, t) for c, t in zip(zip(*found) if found else [()] * 8, types)]
            yield pa.RecordBatch.from_arrays([*batch.columns, *added], names=[*own, *kinds])

    fields = [f"`{f.name}` {f.dataType.simpleString()}" for f in docs.select(*own).schema]
    return docs.select(*own).mapInArrow(run, ", ".join(fields + [f"{k} {v}" for k, v in kinds.items()]))


def keep_good(docs: DataFrame, model: QualityModel, **limits) -> DataFrame:
    """The rows of ``docs`` that ``judge`` keeps, with all their own columns, whatever those are called."""
    aside = {c: f"__own_{c}" for c in docs.columns if c in (*MEASURES, "base_failed", "quality", "kept")}
    judged = judge(docs.withColumnsRenamed(aside), model, **limits).where("kept")
    return judged.drop(*MEASURES, "base_failed", "quality", "kept") \
        .withColumnsRenamed({v: k for k, v in aside.items()}).select(*docs.columns)
