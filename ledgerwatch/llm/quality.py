"""Score text quality by how well it compresses with good and with bad example text.

Two zstandard dictionaries are built, one from good and one from bad labelled text. A text
is compressed with both; the difference in size, relative to the text's length, tells which
kind it resembles, and a logistic curve turns it into a score from 0 to 1.
"""

from __future__ import annotations

import functools
import math
import zlib
from collections.abc import Iterator
from dataclasses import dataclass

import pandas as pd
import zstandard
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerwatch.llm.common import read_table
from ledgerwatch.llm.labelled import Fold, fit_logistic, fit_on_sample

#: Texts are compressed in blocks of this many bytes, so that the dictionary, and not the
#: text's own earlier parts, decides the size throughout a long text.
_BLOCK = 1024
_DICTIONARY_BYTES = 1 << 18

QUALITY_FOLD = Fold(parts=3, held_out=1)


def _blocks(text: str) -> list[bytes]:
    data = text.encode()
    return [data[i : i + _BLOCK] for i in range(0, len(data), _BLOCK)] or [b""]


def build_dictionary(texts: list[str]) -> bytes:
    """A dictionary of the texts; very small samples serve as they are."""
    samples = [block for text in texts for block in _blocks(text)]
    try:
        return zstandard.train_dictionary(_DICTIONARY_BYTES, samples).as_bytes()
    except zstandard.ZstdError:
        return b"".join(samples)[-_DICTIONARY_BYTES:]


@functools.lru_cache(maxsize=4)
def _compressor(dictionary: bytes) -> zstandard.ZstdCompressor:
    data = zstandard.ZstdCompressionDict(dictionary)
    data.precompute_compress(level=3)
    return zstandard.ZstdCompressor(dict_data=data, write_content_size=False, write_checksum=False, write_dict_id=False)


@dataclass(frozen=True)
class QualityModel:
    good: bytes
    bad: bytes
    slope: float
    intercept: float

    def difference(self, text: str | None) -> float:
        """Compressed size with the bad dictionary less that with the good one, per byte."""
        blocks = _blocks(text or "")
        good, bad = (sum(len(_compressor(d).compress(b)) for b in blocks) for d in (self.good, self.bad))
        return (bad - good) / max(sum(map(len, blocks)), 1)

    def score(self, text: str | None) -> float:
        return 1 / (1 + math.exp(-min(max(self.slope * self.difference(text) + self.intercept, -30), 30)))


def fit_quality(sample: list[tuple[str, int]]) -> QualityModel:
    """Fit on (text, 1 if good else 0) pairs: dictionaries on two thirds, the curve on the rest.

    A sample in which one kind is missing gives every text the share of good texts.
    """
    third = [zlib.crc32(text.encode()) % 3 for text, _ in sample]
    learn, check = ([s for s, part in zip(sample, third) if (part == 0) == kept] for kept in (False, True))
    kinds = {q: [t for t, label in learn if label == q] for q in (0, 1)}
    share = (sum(q for _, q in sample) + 0.5) / (len(sample) + 1)
    if not kinds[0] or not kinds[1] or len({q for _, q in check}) < 2:
        return QualityModel(b"", b"", 0.0, math.log(share / (1 - share)))
    raw = QualityModel(build_dictionary(kinds[1]), build_dictionary(kinds[0]), 1.0, 0.0)
    slope, intercept = fit_logistic([raw.difference(t) for t, _ in check], [q for _, q in check])
    return QualityModel(raw.good, raw.bad, slope, intercept)


def score_quality(documents: DataFrame, model: QualityModel, column: str = "score") -> DataFrame:
    """``documents`` with a quality score of each whole text; a NULL text counts as empty."""

    @F.pandas_udf("double")
    def score(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for texts in batches:
            yield pd.Series([model.score(t) for t in texts], dtype=float)

    return documents.withColumn(column, score("text"))


def document_quality_job(spark: SparkSession, folder: str) -> DataFrame:
    """Quality of every document, learned from the labels outside the held-out fold."""
    documents, labels = read_table(spark, folder, "documents"), read_table(spark, folder, "labels")
    model = fit_on_sample(fit_quality, documents, labels, "quality", QUALITY_FOLD, rows=4000, chars=16_000_000)
    scored = score_quality(documents.select("doc_id", "text"), model)
    return scored.select("doc_id", QUALITY_FOLD.test().alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted"))
