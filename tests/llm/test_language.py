"""Made-up sentences and held-out documents for the language model."""

import os

import numpy as np

from ledgerwatch.llm.language import UNKNOWN, document_languages_job, find_families, fit_languages, predict_languages
from tests.llm import odd

SAMPLE = [
    ("the weather was fine and they went to the river with their children", "en"),
    ("there is nothing in the house that would have made her think of this", "en"),
    ("das Wetter war schön und sie gingen mit ihren Kindern an den Fluss", "de"),
    ("es gibt nichts in dem Haus, was sie daran hätte denken lassen", "de"),
    ("il faisait beau et ils sont allés à la rivière avec leurs enfants", "fr"),
    ("il n'y a rien dans la maison qui aurait pu lui faire penser à cela", "fr"),
    ("hacía buen tiempo y fueron al río con sus hijos por la mañana", "es"),
    ("no hay nada en la casa que le hubiera hecho pensar en esto", "es"),
]


def test_held_out_documents(spark, folder_sf001):
    found = document_languages_job(spark, folder_sf001)
    assert found.columns == ["doc_id", "held_out", "lang_pred", "score"]
    lang = {r["doc_id"]: r["lang"] for r in spark.read.parquet(os.path.join(folder_sf001, "documents.parquet")).collect()}
    rows = found.collect()
    assert len(rows) == len(lang) and all(0 <= r["score"] <= 1 for r in rows)
    held = [r["lang_pred"] == lang[r["doc_id"]] for r in rows if r["held_out"] and lang[r["doc_id"]] and r["lang_pred"] != UNKNOWN]
    assert len(held) > 150 and np.mean(held) > 0.97


def test_families_join_what_is_alike():
    a, b = np.eye(2)
    centres = np.array([a, a * 0.9 + b * 0.1, b, b * 0.9 + a * 0.1])
    assert find_families(centres / np.linalg.norm(centres, axis=1, keepdims=True)) == [[0, 1], [2, 3]]
    assert find_families(np.eye(3)) == [[0], [1], [2]]


def test_odd_texts_and_samples(spark):
    model = fit_languages(SAMPLE)
    texts = [None, "", "12 345 !?", "the river", "x" * 2_000_000, "über den Fluss mit den Kindern " * 3, "漢字"]
    docs = odd.documents(spark, texts).withColumnRenamed("n_chars", "_found2")
    rows = predict_languages(docs, model).collect()
    assert len(rows) == docs.count()
    found = {r["doc_id"]: r["lang_pred"] for r in rows}
    assert [found[i] for i in (0, 1, 2, 3, 5)] == [UNKNOWN] * 3 + ["en", "de"]
    assert fit_languages([]).predict("text") == (UNKNOWN, 0.0)
    assert fit_languages(SAMPLE[:2]).predict("text") == ("en", 1.0)
    assert predict_languages(docs.limit(0), model).count() == 0
