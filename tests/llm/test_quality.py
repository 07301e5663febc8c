import os
import random

from ledgerwatch.llm.quality import document_quality_job, fit_quality, score_quality
from tests.llm import odd


def made_up_texts(seed, count=200):
    """Made-up texts; the bad ones are made of shouting and symbols."""
    draw = random.Random(seed)
    word = lambda: "".join(draw.choice(["la", "te", "ri", "no", "su"]) for _ in range(draw.randrange(1, 5)))
    texts = [" ".join(word() for _ in range(draw.randrange(20, 400))) for _ in range(count)]
    return [(t.upper().replace(" ", "!! $$$ ") if i % 3 == 0 else t, int(i % 3 != 0)) for i, t in enumerate(texts)]


def test_tells_good_from_bad_text(spark):
    model = fit_quality(made_up_texts(1))
    held_out = made_up_texts(2)
    assert sum((model.score(t) >= 0.5) == (y == 1) for t, y in held_out) > 0.97 * len(held_out)
    docs = odd.documents(spark, [None, "", "x" * 300_000, "lateri nosu " * 100])
    scored = score_quality(docs, model)
    assert scored.count() == docs.count()
    assert scored.filter("score between 0 and 1").count() == docs.count()


def test_one_kind_only_gives_its_share():
    assert fit_quality([]).score("a") == 0.5
    assert fit_quality([("a", 1)] * 9).score(None) > 0.9


def test_held_out_accuracy(spark):
    folder = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")
    labels = spark.read.parquet(f"{folder}/labels.parquet")
    rows = document_quality_job(spark, folder).filter("held_out").join(labels, "doc_id").collect()
    assert sum(r["predicted"] == r["quality"] for r in rows) > 0.95 * len(rows)
