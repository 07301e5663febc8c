import os
from collections import defaultdict

import numpy as np
from tokenizers import Tokenizer

from ledgerwatch.llm.packing import cuts, default_ranks, pack_documents
from tests.llm import odd


def unpack(rows, capacity):
    """Documents put together from their pieces; checks each sequence on the way."""
    docs, sequences = defaultdict(list), defaultdict(list)
    for r in rows:
        ids = np.frombuffer(r["ids"], "<u4").tolist()
        assert len(ids) == r["length"]
        docs[r["doc_id"], r["doc_tokens"]].append((r["start"], ids))
        sequences[r["sequence_id"]].append((r["offset"], r["length"], r["padded_length"]))
    padding = 0
    for places in sequences.values():
        at = 0
        for offset, length, _ in sorted(places):
            assert offset == at
            at += length
        assert at <= capacity
        padding += places[0][2] - at
    return docs, padding


def expected_ids(texts):
    tokenizer = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    return [[*e.ids, 0] for e in tokenizer.encode_batch([t or "" for t in texts], add_special_tokens=False)]


def test_pieces_rebuild_every_document(spark):
    texts = [*odd.sample_texts(spark), None, "", " ", "\r\n\t  x", "naïve 漢字 🙂🙂 é", "it's 12345 'll <|endoftext|> end", "x" * 50_000, " " * 50_000, "word " * 30_000]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").repartition(3)
    rows = pack_documents(docs, default_ranks()).collect()
    found, padding = unpack(rows, 1024)
    assert len(found) == len(texts)
    for (doc, n), pieces in found.items():
        ids, at = [], 0
        for start, piece in sorted(pieces):
            assert start == at
            ids += piece
            at += len(piece)
        assert len(ids) == n
        assert ids == expected_ids([texts[doc]])[0], repr(texts[doc][:40])
    assert padding < 0.01 * sum(r["length"] for r in rows) + 3 * 1024


def test_null_and_repeated_ids_lose_no_token(spark):
    docs = odd.documents(spark, ["same text", "same text", None])
    rows = pack_documents(docs, default_ranks(), capacity=8).collect()
    assert sum(r["length"] for r in rows) == sum(len(i) for i in expected_ids(["same text", "same text", None, None, "a row without an id"]))
    assert pack_documents(docs.limit(0), default_ranks()).count() == 0


def test_cuts_add_up():
    for capacity in (1, 7, 1024):
        assert all(sum(c) == n for n, c in enumerate(cuts(capacity)))
