"""Made-up words and texts: spelling variants against a comparison of every pair."""

import itertools
import random
import re
import zlib
from collections import Counter

from ledgerwatch.llm import spelling
from tests.llm import odd


def one_edit(a: str, b: str) -> bool:
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b)) == 1
    short, long = sorted((a, b), key=len)
    return len(long) == len(short) + 1 and any(long[:i] + long[i + 1 :] == short for i in range(len(long)))


def expected(words: dict[str, int], times: int = 10) -> set[tuple]:
    near = {w: [] for w in words}
    for a, b in itertools.combinations(words, 2):
        if one_edit(a, b):
            near[a].append(b)
            near[b].append(a)
    form = {}
    for w, others in near.items():
        best = min(others, key=lambda o: (-words[o], o), default=None)
        form[w] = best if best is not None and words[best] >= times * words[w] else None
    rows = set()
    for w, n in words.items():
        root = w
        while form[root] is not None:
            root = form[root]
        rows.add((w, form[w], root, n, len(near[w]), words.get(form[w])))
    return rows


def variants(spark, words: dict[str, int]) -> set[tuple]:
    table = spark.createDataFrame(list(words.items()), "word string, n long")
    found = [tuple(r) for r in spelling.spelling_variants(table).collect()]
    assert len(found) == len(set(found))
    return set(found)


def made_up_words() -> dict[str, int]:
    draw = random.Random(5)
    words = {"".join(draw.choice("abcé") for _ in range(draw.choice([7, 7, 8, 8, 9]))): draw.choice([2, 3, 30, 300, 3000]) for _ in range(900)}
    chain = "aaaaaaa", "aaaaaaab", "aaaaaaabb", "aaaaaaabbb"
    return words | {w: 2 * 10**i for i, w in enumerate(chain)} | {"ÿ" * 3000: 5, "ÿ" * 3001: 50, "ÿ" * 2999 + "a": 5}


def test_variants_match_a_comparison_of_all_pairs(spark):
    words = made_up_words()
    assert variants(spark, words) == expected(words)


def test_blocks_dealt_into_parts_lose_no_pair(spark, monkeypatch):
    monkeypatch.setattr(spelling, "_BLOCK_LETTERS", 100)
    monkeypatch.setattr(spelling, "_CELLS", 50)
    words = dict(list(made_up_words().items())[:300])
    assert variants(spark, words) == expected(words)


def test_words_of_odd_texts(spark):
    texts = [None, "", "12345", "Received received RECEIVED, recieved", "ÉCOLIERS écoliers Écoliers", "received-received", "received " * 20_000, "x" * 50_000]
    docs = odd.documents(spark, texts)
    counts = Counter()
    for row in docs.collect():
        for run in re.findall("[A-Za-zÀ-ÿ]+", row["text"] or ""):
            word = "".join(c.lower() if c.isascii() else c for c in run)
            h = zlib.crc32(f"{row['doc_id'] if row['doc_id'] is not None else ''}:{word}".encode())
            counts[word if h % 31 else word[: h % len(word)] + word[h % len(word) + 1 :]] += 1
    want = {w: n for w, n in counts.items() if len(w) >= 7 and n >= 2}
    assert {tuple(r) for r in spelling.count_words(docs).collect()} == set(want.items())
    assert spelling.spelling_variants(spelling.count_words(docs.limit(0))).count() == 0


def test_documents_of_the_smallest_delivery(spark, folder_small):
    rows = {tuple(r) for r in spelling.spelling_variants_job(spark, folder_small).collect()}
    assert rows == expected({r[0]: r[3] for r in rows})
