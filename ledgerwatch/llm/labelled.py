"""Bounded labelled samples to fit text classifiers on, and the held-out fold."""

from __future__ import annotations

import pickle
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from typing import TypeVar

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

T = TypeVar("T")


@dataclass(frozen=True)
class Fold:
    """Rows whose checksum of the id, modulo ``parts``, is ``held_out`` are never learned from."""

    parts: int
    held_out: int

    def test(self, doc_id: str = "doc_id") -> Column:
        checksum = F.crc32(F.coalesce(F.col(doc_id).cast("string"), F.lit("")).cast("binary"))
        return checksum % self.parts == self.held_out


def fit_on_sample(fit: Callable[[list[tuple]], T], documents: DataFrame, labels: DataFrame, label: str, fold: Fold, rows: int, chars: int) -> T:
    """The model that ``fit`` makes of a bounded sample of (text, label) pairs outside the held-out fold.

    The sample has at most ``rows`` whole texts with at most ``chars`` characters in all, chosen by a
    hash of their id. A text that would take more than a tenth of these characters is passed over, so
    that no single one displaces the others. Rows without id, text or label are left out. Fitting is
    one task of its own, repeated if its executor is lost; the driver receives only the model.
    """
    learn = ~fold.test() & F.col("doc_id").isNotNull() & F.col(label).isNotNull()
    turn = F.xxhash64("doc_id").alias("_turn")
    chosen = labels.filter(learn).select("doc_id", turn, F.col(label).alias("_label")).orderBy("_turn", "_label").limit(rows)
    size = F.char_length("text")
    sample = documents.select("doc_id", "text").join(F.broadcast(chosen), "doc_id").filter(size <= chars // 10)
    so_far = F.sum(size).over(Window.orderBy("_turn", "_label", "text"))  # over the chosen rows only
    bounded = sample.withColumn("_chars", so_far).filter(F.col("_chars") <= chars).limit(rows).select("text", "_label")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pairs = [pair for batch in batches for pair in zip(*(c.to_pylist() for c in batch.columns))]
        yield pa.record_batch([pa.array([pickle.dumps(fit(pairs))], pa.binary())], ["model"])

    models = bounded.repartition(1).sortWithinPartitions("text", "_label").mapInArrow(run, "model binary").collect()
    return pickle.loads(models[0][0]) if models else fit([])  # no task runs for an empty sample


def fit_logistic(x: list[float], y: list[int], steps: int = 50) -> tuple[float, float]:
    """Slope and intercept of a one-variable logistic regression, slightly regularised."""
    import numpy as np

    x, y = np.asarray(x, float), np.asarray(y, float)
    centre, scale = x.mean(), x.std() or 1.0
    design = np.column_stack([(x - centre) / scale, np.ones(len(x))])
    weights = np.zeros(2)
    for _ in range(steps):
        p = 1 / (1 + np.exp(-np.clip(design @ weights, -30, 30)))
        hessian = design.T @ (design * (p * (1 - p))[:, None]) + 0.05 * np.eye(2)
        weights -= np.linalg.solve(hessian, design.T @ (p - y) + 0.05 * weights)
    return float(weights[0] / scale), float(weights[1] - weights[0] * centre / scale)
