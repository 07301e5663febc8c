import random
from collections import Counter

from pyspark.sql import functions as F

from ledgerwatch.llm.fingerprints import COMPONENTS, as_text, likeness, order_minhash
from tests.llm import odd


def prints(spark, texts):
    rows = spark.createDataFrame([(i, t) for i, t in enumerate(texts)], "id long, text string")
    return {r["id"]: r["text"] for r in order_minhash(rows, ["id"], ["text"]).collect()}


def alike(a, b):
    pairs = [(x, y) for x, y in zip(a, b) if x is not None or y is not None]
    return sum(x == y for x, y in pairs) / len(pairs)


def test_likeness_follows_edits_and_order(spark):
    base = [f"w{i * 7 % 1000}" for i in range(600)]
    few, many = list(base), list(base)
    few[100] = few[400] = "edited"
    many[::5] = ["edited"] * len(many[::5])
    swapped = base[300:] + base[:300]  # the same pairs but one, in another order
    p = prints(spark, [" ".join(t) for t in (base, base, few, many, swapped, [f"other{i}" for i in range(600)])])
    assert p[0] == p[1] and len(p[0]) == COMPONENTS
    assert alike(p[0], p[2]) > 0.85 > 0.6 > alike(p[0], p[3]) > alike(p[0], p[5]) == 0
    assert 0.25 < alike(p[0], p[4]) < 0.8


def test_odd_texts_and_repeated_rows(spark):
    docs = odd.documents(spark, [None, "", "one", "one", "one one", "one one one", "x " * 30_000, "x " * 30_001])
    keyed = docs.withColumn("also", F.lit(1))
    rows = order_minhash(keyed, ["doc_id", "also"], ["text", "source"]).withColumn("string", as_text("text"))
    found = {r["doc_id"]: r["string"] for r in rows.collect()}
    assert len(found) == 9 and rows.count() == 9
    assert found[0] == found[1] and found[2] == found[3]
    assert len({found[i] for i in (0, 2, 4, 5, 6)}) == 5
    assert all(len(s) == 8 * COMPONENTS for s in found.values())
    assert rows.filter(likeness("text", "text") == 1).count() == 9
    assert order_minhash(docs.limit(0), ["doc_id"], ["text"]).count() == 0


def test_short_and_unspaced_texts_stay_alike_when_edited(spark):
    draw = random.Random(3)
    unspaced, other = ("".join(chr(draw.randrange(0x4E00, 0x9000)) for _ in range(900)) for _ in range(2))
    encoded = "".join(draw.choice("0123456789abcdef") for _ in range(900))
    texts = [unspaced, unspaced[:450] + "x" + unspaced[451:], other, encoded, encoded[:450] + "xyz" + encoded[450:], "extraordinary weather", "extraordinary feather", "something else"]
    p = prints(spark, texts)
    assert alike(p[0], p[1]) > 0.85 and alike(p[3], p[4]) > 0.85
    assert alike(p[5], p[6]) > 0.3
    assert alike(p[0], p[2]) == 0 and alike(p[0], p[3]) == 0 and alike(p[5], p[7]) < 0.15


def test_likeness_estimates_the_shared_pieces(spark):
    """Compares with the pieces that plain Python finds; both first pieces must be shared for a component to agree."""
    draw = random.Random(8)
    syllables = ["ta", "re", "mo", "lle", "ndo", "sta", "7", "é", "br", "chto", " ", "\U00020000"]
    base = [draw.choice(syllables) for _ in range(3_000)]
    edited = [draw.choice(syllables) if draw.random() < 0.04 else s for s in base]
    mark = lambda c: c in "aeAE0123456789" or c >= "\u0250"

    def numbered(text):
        seen, found = Counter(), set()
        for i in range(len(text)):
            if i == 0 or mark(text[i - 1]):
                end = i + 4
                while end < len(text) and not mark(text[end]):
                    end += 1
                piece = text[i : end + 1]
                found.add((piece, seen[piece]))
                seen[piece] += 1
        return found

    a, b = numbered("".join(base)), numbered("".join(edited))
    shared = len(a & b) / len(a | b)
    row = order_minhash(spark.createDataFrame([(0, "".join(base), "".join(edited))], "pair long, place string, text string"), ["pair"], ["place", "text"]).first()
    assert row["pair"] == 0
    assert abs(alike(row["place"], row["text"]) - shared**2) < 0.2
