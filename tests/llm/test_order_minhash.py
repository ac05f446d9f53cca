import random

import pytest

from textloom.llm import order_minhash


@pytest.mark.parametrize("first", [0x4E00, 0x0E01, 0x61])
def test_texts_without_blanks_feel_edits(spark, first):
    # Made-up letters in random order.
    pick = random.Random(first)
    text = "".join(chr(first + pick.randrange(25)) for _ in range(900))
    changed = text[:450] + "#" + text[451:]
    other = "".join(chr(first + pick.randrange(25)) for _ in range(900))
    rows = spark.createDataFrame([(text, changed, other)], "a string, b string, c string")
    marks = rows.select(*[order_minhash.order_minhash(rows[c]).alias(c) for c in "abc"])
    near, far = marks.select(order_minhash.likeness(marks.a, marks.b), order_minhash.likeness(marks.a, marks.c)).first()
    assert 0.8 < near and far < 0.1
    edited = order_minhash.fingerprint_documents(spark.createDataFrame([(2, text), (1, other)], "doc_id long, text string"))
    assert all(0.2 < r.near_edited < 1 for r in edited.collect())


def test_next_document_of_large_keys(spark):
    """Keys that are equal as doubles still follow each other in order."""
    keys = [2**60 + i for i in range(8)]
    docs = spark.createDataFrame([(k, str(k)) for k in keys[::-3] + keys[1::3] + keys[::3][:1]], "doc_id long, text string").distinct()
    held = sorted(r.doc_id for r in docs.collect())
    got = {r.doc_id: r.next.text for r in order_minhash.with_next(docs, "doc_id", ["text"]).collect()}
    assert got == {k: str(held[i - 1]) for i, k in enumerate(held)}
