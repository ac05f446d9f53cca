import hashlib
import random
from collections import Counter

import pytest

from textloom.llm import byte_repeats, word_hashing
from textloom.llm.byte_repeats import documents_without_long_repeats, remove_repeats


def _brute(texts, length):
    """(kept, removed) of each text, by counting all strings."""
    raw = [(t or "").encode() for t in texts]
    seen = Counter(hash(r[i:i + length]) for r in raw for i in range(len(r) - length + 1))
    out = []
    for r in raw:
        gone = bytearray(len(r))
        for i in range(len(r) - length + 1):
            if seen[hash(r[i:i + length])] > 1:
                gone[i:i + length] = b"\1" * length
        edges = [i for i in range(len(r) + 1) if (i and gone[i - 1]) != (i < len(r) and gone[i])]
        out.append((bytes(b for b, g in zip(r, gone) if not g), list(zip(edges[::2], edges[1::2]))))
    return out


def _check(spark, texts, length, most=20_000):
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").repartition(4)
    got = {r.doc_id: (bytes(r.kept), [tuple(x) for x in r.removed]) for r in remove_repeats(docs, length=length, most=most).collect()}
    assert got == dict(enumerate(_brute(texts, length)))


@pytest.mark.parametrize("length, most", [(8, 20_000), (8, 1), (40, 20_000)])
def test_matches_counting_all_strings(spark, monkeypatch, length, most):
    monkeypatch.setattr(word_hashing, "SLICE_BYTES", 600)
    monkeypatch.setattr(byte_repeats, "_PIECE", 700)
    monkeypatch.setattr(byte_repeats, "_SHARE", 500)
    draw = random.Random(length)
    word = lambda n: "".join(draw.choice("abé ") for _ in range(n))
    passages = [word(draw.randint(length // 2, length * 4)) for _ in range(12)]
    texts = [None, "", "a", "a" * 90, "ab" * 60, passages[0], passages[0]]
    texts += ["".join(draw.choice(passages) if draw.random() < 0.3 else word(length) for _ in range(draw.randint(1, 9))) for _ in range(40)]
    texts.append("".join(passages) + word(3000) + passages[3])
    _check(spark, texts, length, most)


def test_extra_columns_and_keys(spark):
    rows = [(1, "x" * 9, 1, {"a": 1}), (1, "x" * 9, 2, None), (None, "x" * 9, 3, None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, Size int, meta map<string,int>")
    got = remove_repeats(docs, length=8)
    assert got.columns == ["doc_id", "meta", "kept", "removed", "size"]
    assert sorted((r.doc_id or 0, bytes(r.kept)) for r in got.collect()) == [(0, b"x" * 9), (1, b""), (1, b"")]
    assert remove_repeats(docs.limit(0), length=8).count() == 0


def test_query(spark, odd_dir):
    texts = {r.doc_id: r.text for r in spark.read.parquet(f"{odd_dir}/documents.parquet").select("doc_id", "text").collect()}
    want = {d: ((len((t or "").encode())), len(r), hashlib.sha256(k).hexdigest()) for (d, t), (k, r) in zip(texts.items(), _brute(texts.values(), 200))}
    got = {r.doc_id: (r.n_bytes, r.n_spans, r.kept_sha256) for r in documents_without_long_repeats(spark, odd_dir).collect()}
    assert got == want
