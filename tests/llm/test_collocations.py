"""Made-up texts: collocations against a count of every phrase in plain Python."""

import random
import re
from collections import Counter

from ledgerwatch.llm import collocations
from ledgerwatch.llm.collocations import collocations as strongest
from tests.llm import odd


def expected(rows: list[tuple[str | None, str | None]], least: int, top: int) -> set[tuple]:
    counts, totals = Counter(), Counter()
    for lang, text in rows:
        lang = lang or "und"
        text = "".join(c.lower() if c.isascii() else c for c in text or "")
        for piece in re.split("[.,;:!?\n-\r]", text):
            words = re.findall("[^ \t]+", piece)
            totals[lang] += len(words)
            counts.update((lang, tuple(words[i : i + k])) for k in range(1, 6) for i in range(len(words) - k + 1))
    phrases = {p: a for p, a in counts.items() if a >= least and len(p[1]) > 1}
    inside = {(lang, w[i : i + k]) for (lang, w), f in phrases.items() for k in range(2, len(w)) for i in range(len(w) - k + 1) if f >= phrases[lang, w[i : i + k]]}
    found = {}
    for (lang, w), a in phrases.items():
        if (lang, w) not in inside:
            cuts = [(1000 * a * totals[lang] // (counts[lang, w[:k]] * counts[lang, w[k:]]), k) for k in range(1, len(w))]
            score, k = min(cuts)
            found.setdefault(lang, []).append((-score, -a, " ".join(w).encode(), counts[lang, w[:k]], counts[lang, w[k:]]))
    return {(lang, i + 1, p.decode(), -a, l, r, totals[lang], -s) for lang, rows in found.items() for i, (s, a, p, l, r) in enumerate(sorted(rows)[:top])}


def made_up_texts() -> list[tuple[str | None, str | None]]:
    draw = random.Random(2)
    words = [f"w{i}" for i in range(30)] + ["É", "zu", "\x01x"]
    texts = []
    for i in range(400):
        text = "".join(draw.choice(words[: draw.choice([3, 12, 33])]) + draw.choice([" ", " ", "  ", "\t", " ", ", ", "\n"]) for _ in range(40))
        texts.append((draw.choice(["en", "en", "de", None]), text + " Once upon a time there was. aa aa aa aa"))
    return texts + [(None, None), ("en", ""), ("fr", "once only"), ("en", "of course " * 5000)]


def found(spark, texts, least, top):
    docs = spark.createDataFrame([(i, t, lang, 0) for i, (lang, t) in enumerate(texts)], "doc_id long, text string, lang string, rank int")
    rows = [tuple(r) for r in strongest(docs.repartition(5), least=least, top=top).collect()]
    assert len(rows) == len(set(rows))
    return set(rows)


def test_phrases_match_plain_counts(spark):
    texts = made_up_texts()
    for least, top in ((20, 10_000), (5, 7)):
        assert found(spark, texts, least, top) == expected(texts, least, top)


def test_small_memory_changes_nothing(spark, monkeypatch):
    """Common words spread over tasks, suffixes read and sorted in small parts."""
    texts = made_up_texts()
    monkeypatch.setattr(collocations, "_READ", 500)
    monkeypatch.setattr(collocations, "_SORTED", 60)
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", "25")
    try:
        assert found(spark, texts, 20, 10_000) == expected(texts, 20, 10_000)
    finally:
        spark.conf.unset("spark.sql.execution.arrow.maxRecordsPerBatch")


def test_odd_tables(spark):
    docs = odd.documents(spark, [None, "", "one", " . , "])
    assert strongest(docs).count() == 0 and strongest(docs.limit(0)).count() == 0


def test_documents_of_the_smallest_delivery(spark):
    docs = odd.sample(spark, "documents")
    rows = [(r["lang"], r["text"]) for r in docs.collect()]
    assert {tuple(r) for r in strongest(docs, least=20).collect()} == expected(rows, 20, 2000)


def test_rare_pairs_are_counted_by_short_hashes(spark, monkeypatch):
    """Texts of rare pairs move no words: only suffixes of frequent pairs are routed."""
    routed, counts = [], collocations._phrase_counts
    monkeypatch.setattr(collocations, "_phrase_counts", lambda suffixes, *a: routed.append(suffixes.count()) or counts(suffixes, *a))
    draw = random.Random(3)
    texts = [("en", "very often . " + " ".join(f"w{draw.randrange(200)}" for _ in range(50))) for _ in range(400)]
    assert found(spark, texts, 50, 10) == expected(texts, 50, 10)
    assert 0 < sum(routed) < 100
