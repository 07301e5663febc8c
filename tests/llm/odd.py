"""Small tables for the corpus tests, with NULLs, empty and repeated rows. All text is made up."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

DOCUMENTS = "doc_id long, text string, lang string, source string, n_chars long"


def documents(spark: SparkSession, texts: list[str | None], first: int = 0) -> DataFrame:
    """One document per text; the last text is delivered twice and one row has no id."""
    rows = [(first + i, t, "en", "made-up", None if t is None else len(t)) for i, t in enumerate(texts)]
    if rows:
        rows += [rows[-1], (None, "a row without an id", None, None, None)]
    return spark.createDataFrame(rows, DOCUMENTS)


def sample_texts(spark: SparkSession) -> list[str]:
    """All texts of the smallest delivery."""
    path = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001", "documents.parquet")
    return [r["text"] for r in spark.read.parquet(path).select("text").collect()]


def sample(spark: SparkSession, table: str) -> DataFrame:
    return spark.read.parquet(os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001", f"{table}.parquet"))
