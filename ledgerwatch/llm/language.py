"""Tell the language of a text in two steps: first its family, then the language within it.

A text is described by how often each group of three bytes occurs in it. Languages whose
average descriptions are more alike than usual form a family. One linear support vector machine
per family tells it from all others; within a family, one machine for each two languages votes,
so that closely related languages are told apart by just what separates them.
"""

from __future__ import annotations

import itertools
import re
from collections.abc import Iterator
from dataclasses import dataclass, field

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerwatch.llm.common import read_table
from ledgerwatch.llm.labelled import Fold, fit_on_sample

LANGUAGE_FOLD = Fold(parts=4, held_out=2)
UNKNOWN = "und"

_FEATURE_BITS = 12
_LETTER = re.compile(r"[^\W\d_]")
#: ASCII characters that are not letters count as spaces.
_SPACED = bytes(c if c >= 128 or chr(c).isalpha() else 32 for c in range(256))
_SLICE = 1 << 20


def describe(text: str) -> np.ndarray:
    """Relative frequencies of the text's three-byte groups, hashed to a fixed number of places."""
    data = np.frombuffer(b" " + b" ".join(text.lower().encode().translate(_SPACED).split()) + b"  ", np.uint8)
    counts = np.zeros(1 << _FEATURE_BITS)
    for i in range(0, len(data) - 2, _SLICE):
        b = data[i : i + _SLICE + 2].astype(np.uint32)
        grams = (b[:-2] << np.uint32(16)) | (b[1:-1] << np.uint32(8)) | b[2:]
        counts += np.bincount((grams * np.uint32(2654435761)) >> np.uint32(32 - _FEATURE_BITS), minlength=len(counts))
    roots = np.sqrt(counts)  # keeps a few very common groups from deciding alone
    return (roots / np.linalg.norm(roots)).astype(np.float32)


def fit_machine(texts: np.ndarray, positive: np.ndarray, penalty: float = 0.1, rounds: int = 30) -> np.ndarray:
    """Weights, the last one constant, of a linear support vector machine with squared hinge loss.

    Each round solves for the texts inside the margin exactly, until these stay the same.
    """
    y = np.where(positive, 1.0, -1.0)
    products = (texts @ texts.T).astype(float) + 1
    inside, factors = np.ones(len(y), bool), np.zeros(len(y))
    for _ in range(rounds):
        factors[:] = 0
        factors[inside] = np.linalg.solve(products[np.ix_(inside, inside)] + penalty * np.eye(inside.sum()), y[inside])
        now = y * (products @ factors) < 1
        if (now == inside).all() or not now.any():
            break
        inside = now
    return np.append(factors @ texts, factors.sum()).astype(np.float32)


def find_families(centres: np.ndarray) -> list[list[int]]:
    """Groups of centres that are linked by more than average likeness."""
    alike = centres @ centres.T
    pairs = list(itertools.combinations(range(len(centres)), 2))
    usual = np.mean([alike[p] for p in pairs]) if pairs else 0
    family = list(range(len(centres)))
    for a, b in pairs:
        if alike[a, b] > usual + 1e-6:
            family = [family[a] if f == family[b] else f for f in family]
    return [[i for i, f in enumerate(family) if f == kind] for kind in sorted(set(family))]


@dataclass
class LanguageModel:
    """Families of languages with the machines that choose between and within them."""

    families: list[list[str]]
    between: list[np.ndarray] = field(default_factory=list)
    within: dict[tuple[str, str], np.ndarray] = field(default_factory=dict)

    def predict(self, text: str | None) -> tuple[str, float]:
        """The language of a text and how sure that is, from 0 to 1.

        A text without letters is of unknown language, as is every text if there was nothing
        to learn from.
        """
        if not self.families or not _LETTER.search(text or ""):
            return UNKNOWN, 0.0
        x = np.append(describe(text), np.float32(1))
        chance = lambda weights: float(1 / (1 + np.exp(-4 * np.clip(x @ weights, -5, 5))))
        sure = [chance(w) for w in self.between] or [1.0]
        best = int(np.argmax(sure))
        votes = {language: [0, 0.0] for language in self.families[best]}
        for (a, b), weights in self.within.items():
            if a in votes:
                p = chance(weights)
                for language, q in ((a, p), (b, 1 - p)):
                    votes[language][0] += q > 0.5
                    votes[language][1] += q
        language = max(votes, key=votes.get)
        return language, sure[best] * (votes[language][1] / (len(votes) - 1) if len(votes) > 1 else 1.0)


def fit_languages(sample: list[tuple[str, str]]) -> LanguageModel:
    """Fit on (text, language) pairs; texts without letters teach nothing."""
    sample = [(t, language) for t, language in sample if _LETTER.search(t)]
    languages = sorted({language for _, language in sample})
    if len(languages) < 2:
        return LanguageModel([[language] for language in languages])
    texts = np.stack([describe(t) for t, _ in sample])
    spoken = np.array([languages.index(language) for _, language in sample])
    centres = np.stack([texts[spoken == i].mean(axis=0) for i in range(len(languages))])
    families = find_families(centres / np.linalg.norm(centres, axis=1, keepdims=True))
    model = LanguageModel([[languages[i] for i in family] for family in families])
    if len(families) > 1:
        model.between = [fit_machine(texts, np.isin(spoken, family)) for family in families]
    for family in families:
        for a, b in itertools.combinations(family, 2):
            either = (spoken == a) | (spoken == b)
            model.within[languages[a], languages[b]] = fit_machine(texts[either], spoken[either] == a)
    return model


def predict_languages(documents: DataFrame, model: LanguageModel) -> DataFrame:
    """``documents`` (doc_id, text) with ``lang_pred`` and its ``score``, from each whole text."""

    @F.pandas_udf("lang_pred string, score double")
    def predict(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        for texts in batches:
            yield pd.DataFrame([model.predict(t) for t in texts], columns=["lang_pred", "score"])

    return documents.withColumn("_found", predict("text")).select(*documents.columns, "_found.*")


def document_languages_job(spark: SparkSession, folder: str) -> DataFrame:
    """Language of every document, learned from the known languages outside the held-out fold."""
    documents = read_table(spark, folder, "documents")
    known = documents.select("doc_id", "lang")
    model = fit_on_sample(fit_languages, documents, known, "lang", LANGUAGE_FOLD, rows=2000, chars=12_000_000)
    return predict_languages(documents.select("doc_id", "text"), model).select("doc_id", LANGUAGE_FOLD.test().alias("held_out"), "lang_pred", "score")
