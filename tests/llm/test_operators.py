"""Corpus operators on small tables that the tests build.  All texts, addresses
and numbers are made up for the tests."""

import hashlib
import random
import re
from collections import Counter

import numpy as np
import pytest

from textloom.llm import (
    decontamination, language_id, line_dedup, mixing, near_dedup, order_minhash, personal_data, sharding, url_filter,
)

SCHEMA = "doc_id long, text string, lang string, source string, size string"


def words(seed: int, n: int, stem: str = "w") -> str:
    return " ".join(f"{stem}{k}" for k in np.random.default_rng(seed).integers(0, 5000, n))


@pytest.fixture(scope="module")
def docs(spark):
    """Plain, copied, edited, empty, null and very long texts; a column whose
    name clashes with an added one."""
    base = words(1, 200)
    rows = [(1, base), (2, base), (3, base.replace(" ", "  ", 3)), (4, base + " " + words(2, 10)), (5, words(3, 200)),
            (6, None), (7, ""), (8, "  \n"), (9, "one two"), (10, "One TWO"), (11, words(4, 30000)), (12, words(5, 50)), (12, words(5, 50))]
    return spark.createDataFrame([(i, t, "en", f"s{i % 2}" if i % 5 else None, "x") for i, t in rows], SCHEMA).cache()


def test_near_duplicates(docs):
    rows = near_dedup.near_duplicates(docs).collect()
    assert len(rows) == docs.count()
    groups = {r.doc_id: r.component_id for r in rows}
    assert [groups[i] for i in (1, 2, 3, 4)] == [1, 1, 1, 1] and groups[10] == 9
    assert all(groups[i] == i for i in (5, 6, 7, 8, 11, 12))
    assert near_dedup.near_duplicates(docs.limit(0)).count() == 0


def test_chain_of_edits_is_one_group(spark):
    tokens = words(9, 120).split()
    rows = []
    for i in range(12):
        tokens[i * 10] = f"new{i}"
        rows.append((i, " ".join(tokens)))
    found = near_dedup.near_duplicates(spark.createDataFrame(rows, "doc_id long, text string"), words=3, percent=85).collect()
    assert {r.component_id for r in found} == {0} and sum(r.kept for r in found) == 1


def test_mix_reaches_targets_and_repeats(docs):
    rows = mixing.mix_sources(docs).collect()
    assert len(rows) == docs.count()
    taken, target = Counter(), {}
    for r in rows:
        assert 0 <= r.taken <= 3 * r["size"] and r.positions == sorted(r.positions) and all(0 <= p < 1 for p in r.positions)
        taken[r.source] += r.taken
        target[r.source] = r.target
    assert all(abs(taken[s] - t) <= 3 for s, t in target.items())
    assert sum(target.values()) == pytest.approx(sum(r["size"] for r in rows))
    assert sorted(map(str, rows)) == sorted(map(str, mixing.mix_sources(docs).collect()))
    assert mixing.mix_sources(docs.limit(0)).count() == 0


def test_shards_are_dense_and_even(docs):
    rows = sharding.shuffle_into_shards(docs, shards=4, bucket_rows=3).collect()
    slots = {}
    for r in rows:
        slots.setdefault(r.shard, []).append(r.slot)
    assert all(sorted(v) == list(range(len(v))) for v in slots.values())
    assert max(map(len, slots.values())) - min(map(len, slots.values())) <= 1
    assert sorted(str(r[:2]) for r in rows) == sorted(str(r[:2]) for r in docs.collect())
    assert sharding.shuffle_into_shards(docs.limit(0)).count() == 0


def test_aliases_follow_their_group(spark):
    canonical = '<link rel="canonical" href="{}">'.format
    pages = [
        (1, "http://shop.example/a", canonical("https://bad.net/x")), (2, "http://mirror.example/a", canonical("http://shop.example/a")),
        (3, "http://one.example/b", '<meta http-equiv="refresh" content="0; url=http://bad.net/y">'),
        (4, "http://two.example/b", canonical("http://one.example/b")), (5, "http://three.example/b", canonical("http://a.example.net/en/b") + canonical("http://one.example/b")),
        (6, "http://free.example/", None), (7, None, "<p>"), (8, "HTTP://Sub.Example.COM/de/1?q#f", ""), (9, "no scheme", ""),
    ]
    rows = {r.page_id: r for r in url_filter.judge_urls(spark.createDataFrame(pages, "page_id long, url string, html string")).collect()}
    assert [rows[i].verdict for i in range(1, 10)] == ["block", "block", "allow", "allow", "allow", "allow", "allow", "block", "allow"]
    assert (rows[8].host, rows[8].path, rows[8].rule) == ("sub.example.com", "/de/1", "example.com/de/")
    assert (rows[7].host, rows[7].path, rows[7].rule) == ("", "", None)


def test_languages_are_told_apart(spark):
    make = lambda seed, letters: " ".join("".join(np.random.default_rng([seed, k]).choice(list(letters), 5)) for k in range(40))
    rows = [(i, make(i, "abcdé" if i % 2 else "vwxyz"), "aa" if i % 2 else "zz") for i in range(20)]
    table = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    learned = language_id.learn_prototypes(table.where("doc_id < 10"))
    odd = spark.createDataFrame([(90, None, "aa"), (91, "12 !?", "aa"), (92, "", None)], table.schema)
    found = {r.doc_id: r.f for r in table.union(odd).select("doc_id", language_id.identify_language(table.text, learned).alias("f")).collect()}
    assert all(found[i].lang == lang and 0 < found[i].score <= 1 for i, _, lang in rows)
    assert all((found[i].lang, found[i].score) == ("und", 0) for i in (90, 91, 92))
    assert language_id.learn_prototypes(table.limit(0)) == {}


def test_edited_test_items_are_found(spark):
    item = words(20, 40)
    edited = item.split()
    edited[5:6], edited[20:21] = ["other"], ["two", "more"]
    del edited[30]
    rows = [(1, f"{words(21, 300)} {item} {words(22, 50)}"), (2, words(23, 80) + " " + " ".join(edited).upper()), (3, words(24, 400)), (4, None), (5, "")]
    table = spark.createDataFrame(rows, "doc_id long, text string")
    benchmark = spark.createDataFrame([(7, item), (8, None), (9, "too short")], "item_id long, text string")
    found = {(r.doc_id, r.item_id): r for r in decontamination.find_contamination(table, benchmark).collect()}
    assert set(found) == {(1, 7), (2, 7)} and found[1, 7].score == 1 and found[1, 7].at == 300
    assert {r.doc_id for r in decontamination.drop_contaminated(table, benchmark).collect()} == {3, 4, 5}
    assert decontamination.find_contamination(table, benchmark.limit(0)).count() == 0


def test_repeated_passages_keep_their_first_copy(spark):
    passage = "Alpha beta gamma delta epsilon. Zeta eta theta iota kappa.\nLambda mu nu xi omicron."
    rows = [(1, f"Start here. {passage} More."), (2, f"Another start. {passage}"), (3, "Alpha beta."), (4, None), (5, ""), (6, f"{passage}\n{passage}")]
    found = {r.doc_id: r.text for r in line_dedup.delete_repeated_lines(spark.createDataFrame(rows, "doc_id long, text string")).collect()}
    assert found[1] == rows[0][1] and found[2] == "Another start. " and found[6] == ""
    assert (found[3], found[4], found[5]) == ("Alpha beta.", None, "")


def test_repeated_passages_match_all_runs_compared(spark):
    # Made-up lines of one to four words; a line is named by its words.
    pick = random.Random(5)
    lines = {i: [pick.choice(["a.", "b c.", "d e f.", "g h i j.", "k.", "l m."]) for _ in range(pick.randrange(25))] for i in range(40)}
    runs = {}
    for doc, own in lines.items():
        for start in range(len(own)):
            for end in range(start + 1, len(own) + 1):
                words = [len(x.split()) for x in own[start:end]]
                if sum(words) >= 10 and min(sum(words[1:]), sum(words[:-1])) < 10:
                    runs.setdefault(tuple(own[start:end]), []).append((doc, start, end))
    gone = {doc: set() for doc in lines}
    for (first, _, kept), *later in runs.values():
        for doc, start, end in later:
            gone[doc].update(range(max(start, kept) if doc == first else start, end))
    rows = [(i, "".join(f"{x} " for x in own)) for i, own in lines.items()]
    found = line_dedup.delete_repeated_lines(spark.createDataFrame(rows, "doc_id long, text string").repartition(3)).collect()
    assert any(gone.values()) and len(found) == len(rows)
    for r in found:
        assert r.text == "".join(f"{x} " for k, x in enumerate(lines[r.doc_id]) if k not in gone[r.doc_id])


def test_repeated_passages_of_odd_rows(spark):
    text = "One two three four five six seven eight nine ten eleven."
    rows = [(1, text, 0), (1, text, 1), (1, f"{text} More.", 2), (None, text, 3), (2, None, 4), (3, "long " * 300000, 5), (4, "x.\n" * 30, 6)]
    odd = spark.createDataFrame(rows, "doc_id int, text string, Removed int")
    found = line_dedup.delete_repeated_lines(odd)
    assert found.columns == ["doc_id", "text", "removed"] and line_dedup.delete_repeated_lines(odd.limit(0)).count() == 0
    texts = Counter((r.doc_id, r.text) for r in found.collect())
    assert texts == Counter([(1, text), (1, text), (1, f"{text} More."), (None, ""), (2, None), (3, "long " * 300000), (4, "x.\n" * 10)])


def test_personal_data_places(spark):
    text = "é mail a.b@c-d.example.org, card 4111 1111 1111 1111, 4111 1111 1111 1112, ip 10.0.0.255 or 10.0.0.256, call +1 (202) 555-0147."
    rows = [(1, text), (2, None), (3, ""), (4, "a." * 50000 + " " + "1 " * 50000), (5, 'api_key = "9f8e7d6c5b4a39281706abcd"')]
    found = {r.doc_id: r for r in personal_data.find_personal_data(spark.createDataFrame(rows, "doc_id long, text string")).collect()}
    assert [(s.kind, text[s.start:s.end]) for s in found[1].exact] == [
        ("email", "a.b@c-d.example.org"), ("ip", "10.0.0.255"), ("card", "4111 1111 1111 1111"), ("phone", "+1 (202) 555-0147")]
    assert found[2].exact == found[3].exact == found[4].exact == []
    assert [s.kind for s in found[5].likely] == ["secret"]


def test_fingerprints_follow_edits(docs):
    rows = order_minhash.fingerprint_documents(docs.where("doc_id != 12")).collect()
    texts = {r.doc_id: r.text or "" for r in docs.collect()}
    by_id = {r.doc_id: r for r in rows}
    order = sorted(by_id, reverse=True)
    for k, i in enumerate(order):
        text, following = texts[i], texts[order[(k + 1) % len(order)]]
        third = len(text) // 3
        assert by_id[i].edited_sha256 == hashlib.sha256((text[:len(text) - third] + following[:third]).encode()).hexdigest()
    assert by_id[1].fingerprint == by_id[2].fingerprint == by_id[3].fingerprint and by_id[2].near_next == 1
    assert 0.1 < by_id[11].near_edited < 1 and by_id[11].near_next == 0


def test_numbering_of_equal_shingles(spark):
    rows = spark.createDataFrame([("a b " * 20,)], "text string").select(order_minhash._numbered(
        order_minhash.F.transform(order_minhash.F.split(order_minhash.F.trim("text"), " "), lambda x: order_minhash.F.xxhash64(x))).alias("n")).first().n
    assert len({r.hash for r in rows}) == 40
