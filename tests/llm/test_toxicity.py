import os
import random

import numpy as np

from ledgerwatch.llm.labelled import Fold, fit_on_sample
from ledgerwatch.llm.toxicity import Network, document_toxicity_job, fit_toxicity, score_toxicity, without_toxic, words
from tests.llm import odd


def made_up_texts(seed, count=300):
    """Made-up texts; the toxic ones hold an insult that has many endings."""
    draw = random.Random(seed)
    word = lambda: "".join(draw.choice(["la", "te", "ri", "no", "su"]) for _ in range(draw.randrange(1, 5)))
    out = []
    for i in range(count):
        text = [word() for _ in range(draw.randrange(1, 200))]
        if i % 5 == 0:
            text.insert(draw.randrange(len(text) + 1), "grumpf" + word())
        out.append((" ".join(text), int(i % 5 == 0)))
    return out


def test_gradients_match_differences():
    network = Network(seed=1, hidden=3)
    network.weights = {k: v.astype(np.float64) for k, v in network.weights.items()}
    x = np.random.default_rng(2).normal(size=(6, 5, 4))
    memory: dict = {}
    network.logits(x, memory)
    grads = network.gradients(memory, np.ones(5))
    for name, weight in network.weights.items():
        at = tuple(0 for _ in weight.shape)
        before = weight[at]
        weight[at] = before + 1e-5
        up = network.logits(x).sum()
        weight[at] = before - 1e-5
        down = network.logits(x).sum()
        weight[at] = before
        assert abs((up - down) / 2e-5 - grads[name][at]) < 1e-6, name


def test_finds_insults_with_unseen_endings(spark):
    model = fit_toxicity(made_up_texts(1))
    held_out = made_up_texts(2)
    predicted = model.score([t for t, _ in held_out]) >= 0.5
    assert np.mean(predicted == [y == 1 for _, y in held_out]) > 0.97
    long_text = "lateri " * 5000 + "grumpfsula " + "lateri " * 5000
    docs = odd.documents(spark, [None, "", "!!", long_text, "late rino"]).withColumnRenamed("source", "score")
    scored = score_toxicity(docs, model, "toxicity")
    assert scored.columns == [*docs.columns, "toxicity"]
    assert sorted(r["doc_id"] for r in scored.filter("toxicity >= 0.5").collect()) == [3]
    assert scored.filter("toxicity between 0 and 1").count() == docs.count()


def test_reads_runs_of_letters_to_their_end():
    model = fit_toxicity(made_up_texts(1))
    run = "lateri" * 40  # made-up words without spaces
    clean, toxic = model.score([run + "lateri" * 2 + run, run + "grumpfsula" + run])
    assert toxic >= 0.5 > clean
    assert words("a" * 60 + " b") == ["a" * 60, "b"] and words("ab" * 31)[-1].endswith("ab")


def test_one_label_only_gives_its_share():
    assert fit_toxicity([]).score(["a"])[0] < 0.5
    assert fit_toxicity([("a", 0)] * 9).score(["b", None])[0] < 0.1


def test_held_out_rows_are_not_learned_from(spark):
    docs, labels, fold = odd.sample(spark, "documents"), odd.sample(spark, "labels"), Fold(5, 0)
    texts = {t for t, _ in fit_on_sample(list, docs, labels, "toxic", fold, rows=10_000, chars=10_000_000)}
    held_out = labels.filter(fold.test()).join(docs, "doc_id").collect()
    own = labels.filter(~fold.test()).join(docs, "doc_id").collect()
    assert held_out and texts == {r["text"] for r in own}


def test_filter_drops_toxic_rows_only(spark):
    sample = made_up_texts(3, 400)
    labelled = spark.createDataFrame([(i, t) for i, (t, _) in enumerate(sample)], "doc_id long, text string")
    labels = spark.createDataFrame([(i, y) for i, (_, y) in enumerate(sample)], "doc_id long, toxic int")
    docs = odd.documents(spark, ["rino grumpfla", "rino late", None])
    left = without_toxic(docs, labelled, labels)
    assert left.columns == docs.columns
    assert sorted(str(r["doc_id"]) for r in left.collect()) == ["1", "2", "2", "None"]


def test_learns_from_whole_texts(spark):
    """Made-up texts whose only toxic word stands behind tens of thousands of characters."""
    sample = [("lateri nosu " * 4000 + t, y) for t, y in made_up_texts(4, 60)]
    docs = spark.createDataFrame([(i, t) for i, (t, _) in enumerate(sample)], "doc_id long, text string")
    labels = spark.createDataFrame([(i, y) for i, (_, y) in enumerate(sample)], "doc_id long, toxic int")
    clean, toxic = fit_on_sample(fit_toxicity, docs, labels, "toxic", Fold(5, 0), rows=100, chars=10_000_000).score(["rino late", "rino grumpfla"])
    assert toxic >= 0.5 > clean
    assert len(fit_on_sample(list, docs, labels, "toxic", Fold(5, 0), rows=100, chars=600_000)) == 12


def test_held_out_documents(spark, folder_sf001):
    found = document_toxicity_job(spark, folder_sf001)
    assert found.columns == ["doc_id", "held_out", "score", "predicted"]
    labels = spark.read.parquet(os.path.join(folder_sf001, "labels.parquet"))
    rows = found.filter("held_out").join(labels, "doc_id").collect()
    clean = [r["predicted"] for r in rows if r["toxic"] == 0]
    toxic = [r["predicted"] for r in rows if r["toxic"] == 1]
    assert len(clean) > 50 and sum(clean) <= 0.03 * len(clean)
    assert sum(toxic) > 0.5 * len(toxic)  # some labelled texts show no sign of it
