"""Personal data in texts: exact patterns, widened by a skip-chain conditional random field.

Patterns find e-mail addresses, IP addresses, payment cards and phone numbers.
The field then labels the other tokens with digits or an at sign.  Neighbouring
tokens share potentials, and so do distant tokens of a document that repeat or
resemble each other, so a number that is personal data in one place is found
where it is written differently.  Loopy message passing spreads the evidence.
All other tokens can only carry the label "none", which cuts the chain there
without changing the result.  Weights are trained on the pattern matches.
"""

from __future__ import annotations

import re
from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillwright.llm.samples import training_sample

KINDS = ["email", "ip", "card", "phone"]
# Each run is taken once from its start, so long runs without a match stay linear.
EMAIL = re.compile(r"[A-Za-z0-9._%+-]++(@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+)?")
IP = re.compile(r"[0-9]++(\.[0-9]++\.[0-9]++\.[0-9]++)?")
CARD = re.compile(r"[0-9](?:[ -]?[0-9])+")
PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")
TOKEN = re.compile(r"\S+")
TELLING = re.compile(r"[0-9@]")
EDGES = ".,;:!?\"'#*$%&|<>[]{}="
SETTLED = 1e-3  # change of a message below which it counts as settled


def luhn(digits: str) -> bool:
    """Whether the check digit of a card number is right."""
    doubled = sum(sum(divmod(2 * int(d), 10)) for d in digits[-2::-2])
    return (doubled + sum(map(int, digits[-1::-2]))) % 10 == 0


def patterns(text: str) -> list[tuple[str, int, int]]:
    """Spans (kind, start, end) found by the patterns, kind by kind, in code points."""
    found = []
    if "@" in text:
        found += [("email", *m.span()) for m in EMAIL.finditer(text) if m[1]]
    if TELLING.search(text):
        found += [("ip", *m.span()) for m in IP.finditer(text)
                  if m[1] and all(len(p) < 4 and int(p or 0) <= 255 for p in (part.lstrip("0") for part in m[0].split(".")))]
        for m in CARD.finditer(text):
            if 16 <= m.end() - m.start() <= 37 and 16 <= len(digits := re.sub("[ -]", "", m[0])) <= 19 and luhn(digits):
                found.append(("card", *m.span()))
        if "+" in text:
            found += [("phone", *m.span()) for m in PHONE.finditer(text) if 8 <= len(re.sub(r"\D", "", m[0])) <= 15]
    return found


@dataclass
class Graph:
    """Tokens of some texts: features, known labels (0: none), and chain and skip links."""

    features: np.ndarray
    known: np.ndarray
    links: np.ndarray  # rows (earlier token, later token, 0 for chain or 1 for skip)
    spans: list[tuple[int, int, int]]  # text, start, end


def _shape(token: str, digits: str) -> list[float]:
    parts = token.split(".")
    return [1.0, "@" in token, "@" in token and "." in token.rpartition("@")[2], token[0] == "+", len(digits) < 4,
            4 <= len(digits) < 8, 8 <= len(digits) < 16, 16 <= len(digits) < 20, len(digits) >= 20,
            len(digits) >= 16 and luhn(digits[:64]), token.isdigit(), len(parts) == 4,
            len(parts) == 4 and all(p.isdigit() and len(p) < 4 for p in parts), "-" in token, token[0] == "(",
            any(map(str.isalpha, token))]


def build_graph(texts: list[str], found: list[list[tuple[str, int, int]]]) -> Graph:
    """Tokens with a digit or at sign; each is linked to its neighbour and to one token that stands for all it resembles.

    That is the first of them with a known label, or else the first, so evidence reaches every repeat at once.
    """
    features, known, links, spans = [], [], [], []
    for number, (text, matches) in enumerate(zip(texts, found)):
        if not TELLING.search(text):
            continue
        marks = sorted((a, b, KINDS.index(kind) + 1) for kind, a, b in matches)
        alike: dict[str, list[int]] = {}
        chained = set()
        before, at = -1, 0
        for m in TOKEN.finditer(text):
            token = m[0].strip(EDGES)
            if not TELLING.search(token):
                before = -1
                continue
            start = m.start() + m[0].index(token)
            end, digits, node = start + len(token), "".join(re.findall("[0-9]", token)), len(spans)
            while at < len(marks) and marks[at][1] <= start:
                at += 1
            label = next((k for a, b, k in marks[at:at + 4] if a < end and b > start), 0)
            features.append(_shape(token, digits))
            known.append(label)
            spans.append((number, start, end))
            if before >= 0:
                links.append((before, node, 0))
                chained.add((before, node))
            key = digits[-7:] if len(digits) >= 7 and "@" not in token else token.lower()
            alike.setdefault(key, []).append(node)
            before = node
        for nodes in alike.values():
            hub = next((n for n in nodes if known[n]), nodes[0])
            pairs = ((min(hub, n), max(hub, n)) for n in nodes if n != hub)
            links += [(*pair, 1) for pair in pairs if pair not in chained]
    return Graph(np.array(features, float).reshape(len(spans), len(_shape("0", "0"))), np.array(known, int),
                 np.array(links, int).reshape(-1, 3), spans)


@dataclass
class SkipChain:
    """Weights: feature by label, and label by label for chain links and for skip links."""

    unary: np.ndarray
    pair: np.ndarray

    def marginals(self, graph: Graph, clamp: bool = True) -> np.ndarray:
        """Label probabilities of every token by loopy belief propagation; pattern matches stay fixed.

        Each text's messages go on until all of them have settled, whatever the other texts do.  Steps
        shrink after fifty rounds, so messages that swing to and fro settle too.
        """
        own = graph.features @ self.unary
        if clamp:
            fixed = graph.known > 0
            own[fixed] = -30.0
            own[fixed, graph.known[fixed]] = 30.0
        first, second, kind = graph.links.T
        potential = np.exp(np.concatenate([self.pair[kind], self.pair[kind].transpose(0, 2, 1)]))
        source, target = np.concatenate([first, second]), np.concatenate([second, first])
        back = np.r_[np.arange(len(first)) + len(first), np.arange(len(first))]
        messages = np.zeros((len(source), own.shape[1]))
        text = np.array([number for number, _, _ in graph.spans], int)[source]
        moving, done = np.ones(len(source), bool), 0
        while moving.any():
            belief = own.copy()
            np.add.at(belief, target, messages)
            out = belief[source] - messages[back]
            out = np.exp(out - out.max(1, keepdims=True))
            new = np.log(np.einsum("ea,eab->eb", out, potential) + 1e-30)
            step = 0.5 * 0.97 ** max(0, done - 50) * (new - new.max(1, keepdims=True) - messages)
            messages[moving] += step[moving]
            moving &= np.bincount(text, np.abs(step).max(1) > SETTLED)[text] > 0
            done += 1
        np.add.at(own, target, messages)
        own = np.exp(own - own.max(1, keepdims=True))
        return own / own.sum(1, keepdims=True)


def train(texts: list[str], rounds: int = 200, rate: float = 0.5) -> SkipChain | None:
    """Fit by pseudo-likelihood: each token's label given its features and its linked tokens' labels.

    The labels are the pattern matches in ``texts``.  None when the texts have no match.
    """
    graph = build_graph(texts, [patterns(t) for t in texts])
    if not graph.known.any():
        return None
    size, count = len(KINDS) + 1, len(graph.known)
    model = SkipChain(np.zeros((graph.features.shape[1], size)), np.zeros((2, size, size)))
    first, second, kind = graph.links.T
    truth = np.eye(size)[graph.known]
    for _ in range(rounds):
        score = graph.features @ model.unary
        np.add.at(score, second, model.pair[kind, graph.known[first]])
        np.add.at(score, first, model.pair[kind, :, graph.known[second]])
        score = np.exp(score - score.max(1, keepdims=True))
        error = truth - score / score.sum(1, keepdims=True)
        model.unary += rate * (graph.features.T @ error / count - 1e-4 * model.unary)
        change = np.zeros_like(model.pair)
        np.add.at(change, (kind, graph.known[first]), error[second])
        np.add.at(change.transpose(0, 2, 1), (kind, graph.known[second]), error[first])
        model.pair += rate * (change / count - 1e-4 * model.pair)
    return model


def fit_on_patterns(docs: DataFrame, max_rows: int = 2000) -> SkipChain | None:
    """Train on at most ``max_rows`` documents (doc_id, text) that hold a digit or an at sign."""
    telling = docs.where(F.col("text").rlike(TELLING.pattern)).select("doc_id", F.lit(1).alias("telling"))
    return train([t.decode() for t, _ in training_sample(docs, telling, "telling", max_rows)])


def find(texts: list[str], model: SkipChain | None, least: float = 0.9) -> list[list[tuple[str, int, int]]]:
    """Spans of each text in order of kind and start: the pattern matches, and tokens the field is sure of."""
    found = [patterns(t) for t in texts]
    if model:
        graph = build_graph(texts, found)
        chance = model.marginals(graph)
        for i in np.flatnonzero((graph.known == 0) & (chance[:, 1:].max(1) >= least)):
            number, start, end = graph.spans[i]
            found[number].append((KINDS[int(chance[i, 1:].argmax())], start, end))
    return [sorted(spans, key=lambda s: (KINDS.index(s[0]), s[1])) for spans in found]


def redact(text: str, spans: list[tuple[str, int, int]]) -> str:
    """``text`` with each span replaced by its kind in brackets; overlapping spans become one."""
    out, done = [], 0
    for kind, start, end in sorted(spans, key=lambda s: (s[1], -s[2])):
        if start >= done:
            out += [text[done:start], f"[{kind.upper()}]"]
        done = max(done, end)
    return "".join(out) + text[done:]


def _found(model: SkipChain | None):
    """Column function: a text's spans and the text without them."""
    span = pa.struct([("kind", pa.string()), ("start", pa.int64()), ("end", pa.int64()), ("matched", pa.bool_())])

    @F.arrow_udf("spans array<struct<kind:string,start:long,end:long,matched:boolean>>, redacted string")
    def found(column: pa.Array) -> pa.Array:
        spans, clean = [], []
        for at in range(0, len(column), 256):
            texts = column.slice(at, 256).to_pylist()
            for text, own in zip(texts, find([t or "" for t in texts], model)):
                matched = set(patterns(text)) if own else ()
                spans.append([(*s, s in matched) for s in own])
                clean.append(None if text is None else redact(text, own))
        return pa.StructArray.from_arrays([pa.array(spans, pa.list_(span)), pa.array(clean, pa.string())],
                                          ["spans", "redacted"])

    return found


def tag(docs: DataFrame, model: SkipChain | None) -> DataFrame:
    """Add to ``docs`` the column ``spans``: an array of (kind, start, end, matched).

    ``matched`` tells the patterns' spans from those the field added.  Offsets are code points, ends
    exclusive.  A null text has no spans.  A column of ``docs`` with this name is replaced.
    """
    return docs.withColumn("spans", _found(model)("text")["spans"])


def redact_texts(docs: DataFrame, model: SkipChain | None) -> DataFrame:
    """``docs`` with each span of its ``text`` replaced by the span's kind; a null text stays null."""
    return docs.withColumn("text", _found(model)("text")["redacted"])
