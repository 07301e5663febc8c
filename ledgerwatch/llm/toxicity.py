"""Score text for toxicity with a small recurrent network over windows of words.

Each word is described by its own association with toxic text and by that of its character
n-grams, which also covers words never seen before. A bidirectional gated recurrent network
reads a window of words, attention pools its states, and the most toxic of all overlapping
windows decides a text's score. The network is trained in numpy, by one task, from a bounded
labelled sample.
"""

from __future__ import annotations

import itertools
import math
import re
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass, field

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerwatch.llm.common import read_table
from ledgerwatch.llm.labelled import Fold, fit_logistic, fit_on_sample

TOXICITY_FOLD = Fold(parts=5, held_out=0)

_WORD = re.compile(r"[^\W\d_]+")
_WINDOW, _STRIDE = 32, 16
_HIDDEN = 8
_GRAM = 5
#: Longer runs of letters are read as overlapping pieces of this length, each half new.
_LONGEST = 60
#: Word inputs: is it a word, its own weight, the highest and the lowest weight of its n-grams.
_INPUTS = 4
#: Windows scored at once, and words remembered by a task before it starts afresh.
_BATCH, _REMEMBERED = 4096, 200_000


def words(text: str | None) -> list[str]:
    """Runs of letters in lower case. A long run, as in scripts without spaces, gives several pieces."""
    found = _WORD.findall((text or "").lower())
    if max(map(len, found), default=0) <= _LONGEST:
        return found
    half = _LONGEST // 2
    return [run[i : i + _LONGEST] for run in found for i in range(0, max(1, len(run) - half), half)]


def grams(word: str) -> list[str]:
    """Character n-grams of a word with marked ends; a short word is one n-gram."""
    marked = f"<{word}>"
    return [marked[i : i + _GRAM] for i in range(max(1, len(marked) - _GRAM + 1))]


class TermCounts:
    """In how many toxic and other texts each word and each n-gram occurs."""

    def __init__(self) -> None:
        self.texts = [0, 0]
        self.words, self.grams = (Counter(), Counter()), (Counter(), Counter())

    def add(self, text: str, label: int) -> None:
        distinct = set(words(text))
        self.texts[label] += 1
        self.words[label].update(distinct)
        self.grams[label].update({g for w in distinct for g in grams(w)})

    def inputs(self, without: TermCounts | None = None) -> WordInputs:
        """Word inputs weighted by these counts, less those of the part ``without``."""
        return WordInputs(self._weights("words", without), self._weights("grams", without))

    def _weights(self, kind: str, without: TermCounts | None) -> dict[str, float]:
        """For each term, the log ratio of its rates in toxic and other texts, shrunk when rare."""
        other, toxic = getattr(self, kind)
        less_other, less_toxic = getattr(without, kind) if without else ({}, {})
        n0, n1 = (n - (without.texts[i] if without else 0) for i, n in enumerate(self.texts))
        out = {}
        for term in toxic.keys() | other.keys():
            a, b = toxic[term] - less_toxic.get(term, 0), other[term] - less_other.get(term, 0)
            weight = math.log((a + 0.5) / (n1 + 1)) - math.log((b + 0.5) / (n0 + 1))
            weight *= (a + b) / (a + b + 4)
            if abs(weight) >= 1:
                out[term] = weight / 4
        return out


@dataclass
class WordInputs:
    """Input vectors of words, made once per distinct word."""

    word_weights: dict[str, float]
    gram_weights: dict[str, float]
    rows: dict[str, int] = field(default_factory=dict)
    table: list[tuple] = field(default_factory=lambda: [(0.0,) * _INPUTS])

    def row(self, word: str) -> int:
        weights = [self.gram_weights.get(g, 0.0) for g in grams(word)]
        self.table.append((1.0, self.word_weights.get(word, 0.0), max(weights), min(weights)))
        self.rows[word] = len(self.table) - 1
        return self.rows[word]

    def forget(self) -> None:
        self.rows, self.table = {}, [(0.0,) * _INPUTS]

    def windows(self, text: str | None) -> np.ndarray:
        """Word rows of all overlapping windows; row 0 fills the last one up."""
        known = self.rows
        ids = [known[w] if w in known else self.row(w) for w in words(text)]
        count = max(1, -(-(len(ids) - _WINDOW) // _STRIDE) + 1)
        padded = np.zeros((count - 1) * _STRIDE + _WINDOW, np.int32)
        padded[: len(ids)] = ids
        return np.lib.stride_tricks.sliding_window_view(padded, _WINDOW)[::_STRIDE]


def _sigmoid(x: np.ndarray) -> np.ndarray:
    return 0.5 * (1 + np.tanh(0.5 * x))


class Network:
    """Bidirectional gated recurrent network with attention pooling; one logit per window."""

    def __init__(self, seed: int = 7, hidden: int = _HIDDEN):
        draw = np.random.default_rng(seed)
        self.hidden = hidden
        shapes = {"attend": (2 * hidden,), "out": (2 * hidden,), "bias": (1,)}
        for d in ("forward", "backward"):
            shapes |= {f"{d}_in": (_INPUTS, 3 * hidden), f"{d}_gates": (hidden, 2 * hidden), f"{d}_state": (hidden, hidden), f"{d}_bias": (3 * hidden,)}
        self.weights = {k: (draw.normal(0, 1, s) / math.sqrt(s[0]) * (0 if "bias" in k else 1)).astype(np.float32) for k, s in shapes.items()}

    def _direction(self, name: str, x: np.ndarray, keep: list | None) -> np.ndarray:
        """States of one direction for x of shape (time, windows, inputs), in order of ``x``."""
        w, n = self.weights, self.hidden
        drive = x @ w[f"{name}_in"] + w[f"{name}_bias"]
        h, states = np.zeros((x.shape[1], n), x.dtype), np.empty((*x.shape[:2], n), x.dtype)
        for t in range(len(x)):
            gates = _sigmoid(drive[t, :, : 2 * n] + h @ w[f"{name}_gates"])
            update, reset = gates[:, :n], gates[:, n:]
            new = np.tanh(drive[t, :, 2 * n :] + (reset * h) @ w[f"{name}_state"])
            if keep is not None:
                keep.append((h, update, reset, new))
            h = h + update * (new - h)
            states[t] = h
        return states

    def logits(self, x: np.ndarray, memory: dict | None = None) -> np.ndarray:
        """Logits of windows ``x`` (time, windows, inputs); ``memory`` keeps what training needs."""
        kept = {"forward": [], "backward": []} if memory is not None else {"forward": None, "backward": None}
        states = np.concatenate([self._direction("forward", x, kept["forward"]), self._direction("backward", x[::-1], kept["backward"])[::-1]], axis=2)
        score = states @ self.weights["attend"]
        share = np.exp(score - score.max(axis=0))
        share /= share.sum(axis=0)
        pooled = (share[:, :, None] * states).sum(axis=0)
        if memory is not None:
            memory.update(kept, x=x, states=states, share=share, pooled=pooled)
        return pooled @ self.weights["out"] + self.weights["bias"][0]

    def gradients(self, memory: dict, d_logit: np.ndarray) -> dict[str, np.ndarray]:
        """Gradients of all weights, given those of the logits of the last forward pass."""
        w, n, states, share = self.weights, self.hidden, memory["states"], memory["share"]
        grads = {"out": memory["pooled"].T @ d_logit, "bias": np.array([d_logit.sum()])}
        d_pooled = d_logit[:, None] * w["out"]
        d_share = (states * d_pooled).sum(axis=2)
        d_score = share * (d_share - (share * d_share).sum(axis=0))
        grads["attend"] = np.einsum("tb,tbh->h", d_score, states)
        d_states = share[:, :, None] * d_pooled + d_score[:, :, None] * w["attend"]
        for name, x, d in (("forward", memory["x"], d_states[:, :, :n]), ("backward", memory["x"][::-1], d_states[::-1, :, n:])):
            d_drive = np.empty((*x.shape[:2], 3 * n), x.dtype)
            g_gates, g_state, d_h = np.zeros_like(w[f"{name}_gates"]), np.zeros_like(w[f"{name}_state"]), 0
            for t in reversed(range(len(x))):
                h, update, reset, new = memory[name][t]
                d_h = d_h + d[t]
                d_new = d_h * update * (1 - new**2)
                d_reset_h = d_new @ w[f"{name}_state"].T
                g_state += (reset * h).T @ d_new
                d_gates = np.concatenate([d_h * (new - h) * update * (1 - update), d_reset_h * h * reset * (1 - reset)], axis=1)
                g_gates += h.T @ d_gates
                d_drive[t, :, : 2 * n], d_drive[t, :, 2 * n :] = d_gates, d_new
                d_h = d_h * (1 - update) + d_reset_h * reset + d_gates @ w[f"{name}_gates"].T
            grads |= {f"{name}_gates": g_gates, f"{name}_state": g_state, f"{name}_in": np.einsum("tbi,tbk->ik", x, d_drive), f"{name}_bias": d_drive.sum(axis=(0, 1))}
        return grads


class _Adam:
    def __init__(self, weights: dict[str, np.ndarray], rate: float):
        self.weights, self.rate, self.step = weights, rate, 0
        self.mean = {k: np.zeros_like(v) for k, v in weights.items()}
        self.square = {k: np.zeros_like(v) for k, v in weights.items()}

    def apply(self, grads: dict[str, np.ndarray]) -> None:
        self.step += 1
        for k, g in grads.items():
            self.mean[k] = 0.9 * self.mean[k] + 0.1 * g
            self.square[k] = 0.99 * self.square[k] + 0.01 * g**2
            step = self.mean[k] / (1 - 0.9**self.step) / (np.sqrt(self.square[k] / (1 - 0.99**self.step)) + 1e-7)
            self.weights[k] -= (self.rate * step).astype(np.float32)


@dataclass
class ToxicityModel:
    inputs: WordInputs
    network: Network | None
    slope: float
    intercept: float

    def peaks(self, texts: list[str | None]) -> np.ndarray:
        """The highest window logit of each text."""
        out = np.full(len(texts), -np.inf, np.float32)
        waiting, owners, held = [], [], 0

        def flush() -> None:
            rows, owner = np.concatenate(waiting), np.repeat([o for o, _ in owners], [n for _, n in owners])
            table = np.array(self.inputs.table, np.float32)
            for i in range(0, len(rows), _BATCH):
                logits = self.network.logits(table[rows[i : i + _BATCH].T])
                np.maximum.at(out, owner[i : i + _BATCH], logits)

        for i, text in enumerate(texts):
            rows = self.inputs.windows(text)
            waiting.append(rows)
            owners.append((i, len(rows)))
            held += len(rows)
            if held >= 4 * _BATCH or len(self.inputs.table) > _REMEMBERED:
                flush()
                waiting, owners, held = [], [], 0
                if len(self.inputs.table) > _REMEMBERED:
                    self.inputs.forget()
        if waiting:
            flush()
        return out

    def score(self, texts: list[str | None]) -> np.ndarray:
        peaks = self.peaks(texts) if self.network else np.zeros(len(texts))
        return 1 / (1 + np.exp(-np.clip(self.slope * peaks + self.intercept, -30, 30)))


def _training_windows(sample: list[tuple[str, int]], parts: int = 4) -> tuple[list[np.ndarray], WordInputs]:
    """Input vectors of each text's windows, with weights learned from the other texts only.

    Also returns the word inputs learned from all texts, for scoring new ones.
    """
    counts, total = [TermCounts() for _ in range(parts)], TermCounts()
    for i, (text, label) in enumerate(sample):
        counts[i % parts].add(text, label)
        total.add(text, label)
    out: list = [None] * len(sample)
    for part in range(parts):
        inputs = total.inputs(without=counts[part])
        own = [(i, inputs.windows(sample[i][0])) for i in range(part, len(sample), parts)]
        table = np.array(inputs.table, np.float32)
        for i, rows in own:
            out[i] = table[rows]
    return out, total.inputs()


def fit_toxicity(sample: list[tuple[str, int]], updates: int = 600, batch: int = 128, seed: int = 7) -> ToxicityModel:
    """Fit on (text, 1 if toxic else 0) pairs.

    Only whole texts are labelled, so in every pass the network learns from the window of
    each text that it finds most toxic, and from a random one of the other texts. A sample
    in which one label is missing gives every text the share of toxic texts; without any
    labels nothing counts as toxic.
    """
    labels = np.array([label for _, label in sample], int)
    share = (labels.sum() + 0.5) / (len(labels) + 2)
    if len(set(labels)) < 2:
        return ToxicityModel(WordInputs({}, {}), None, 0.0, math.log(share / (1 - share)))
    windows, inputs = _training_windows(sample)
    owner = np.repeat(np.arange(len(sample)), [len(w) for w in windows])
    stacked, starts = np.concatenate(windows), np.cumsum([0, *(len(w) for w in windows)])
    network, draw = Network(seed), np.random.default_rng(seed)
    adam = _Adam(network.weights, 0.01)
    peak_at = starts[:-1] + [int(w[:, :, 1:3].sum(axis=2).max(axis=1).argmax()) for w in windows]

    def all_logits() -> np.ndarray:
        return np.concatenate([network.logits(stacked[i : i + _BATCH].transpose(1, 0, 2)) for i in range(0, len(stacked), _BATCH)])

    other = np.flatnonzero(labels == 0)
    epochs = -(-updates * batch // (len(labels) + len(other)))
    looks = {epochs * k // 4 for k in (1, 2, 3)}
    for epoch in range(epochs):
        if epoch in looks:
            order = np.lexsort((all_logits(), owner))
            peak_at = order[starts[1:] - 1]
        extra = starts[other] + (draw.random(len(other)) * np.diff(starts)[other]).astype(int)
        chosen = draw.permutation(np.concatenate([peak_at, extra]))
        for i in range(0, len(chosen), batch):
            some, memory = chosen[i : i + batch], {}
            p = _sigmoid(network.logits(stacked[some].transpose(1, 0, 2), memory))
            adam.apply(network.gradients(memory, ((p - labels[owner[some]]) / len(some)).astype(np.float32)))
    peaks = np.maximum.reduceat(all_logits(), starts[:-1])
    slope, intercept = fit_logistic(peaks, labels)
    return ToxicityModel(inputs, network, slope, intercept)


def score_toxicity(documents: DataFrame, model: ToxicityModel, column: str = "score") -> DataFrame:
    """``documents`` with a toxicity score of each whole text; a NULL text counts as empty."""

    @F.pandas_udf("double")
    def score(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for texts in batches:
            yield pd.Series(model.score(list(texts)), dtype=float)

    return documents.withColumn(column, score("text"))


def document_toxicity_job(spark: SparkSession, folder: str) -> DataFrame:
    """Toxicity of every document, learned from the labels outside the held-out fold."""
    documents, labels = read_table(spark, folder, "documents"), read_table(spark, folder, "labels")
    model = fit_on_sample(fit_toxicity, documents, labels, "toxic", TOXICITY_FOLD, rows=3000, chars=12_000_000)
    scored = score_toxicity(documents.select("doc_id", "text"), model)
    return scored.select("doc_id", TOXICITY_FOLD.test().alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted"))


def without_toxic(documents: DataFrame, labelled: DataFrame, labels: DataFrame) -> DataFrame:
    """``documents`` without those scored as toxic by a model fitted on ``labelled`` texts.

    All columns stay. NULL and empty texts are scored like any other, as a text without words.
    Repeated rows are kept or dropped together, and an empty table stays empty.
    """
    model = fit_on_sample(fit_toxicity, labelled, labels, "toxic", TOXICITY_FOLD, rows=3000, chars=12_000_000)
    score = next(name for name in map("_toxicity{}".format, itertools.count()) if name not in documents.columns)
    return score_toxicity(documents, model, score).filter(F.col(score) < 0.5).drop(score)
