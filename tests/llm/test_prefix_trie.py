import hashlib
import zlib
from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from textloom.llm import prefix_trie as trie


def _brute(rows):
    """All nodes, from the rebuilt texts themselves."""
    own = defaultdict(list)
    for conv, turn, role, text in rows:
        ref = (role or "", text or "")
        digest = hashlib.sha256(f"{len(ref[0])}:{ref[0]}:{ref[1]}".encode()).digest()
        own[conv].append(((turn is not None, turn or 0, digest), ref))
    own = {c: [ref for _, ref in sorted(turns)] for c, turns in own.items()}
    members, ends = defaultdict(list), defaultdict(list)
    for c in sorted(own):
        base, h = c - c % 100, zlib.crc32(str(c).encode()) % 6
        whole = tuple((own.get(base, [])[:h] if base != c else own[c][:h]) + own[c][h:])
        ends[whole].append(c)
        for d in range(len(whole) + 1):
            members[whole[:d]].append(c)
    out = {}
    for node, convs in members.items():
        under = [n for n in members if n[:len(node)] == node]
        children = [n for n in under if len(n) == len(node) + 1]
        leaves = [n for n in under if not any(m[:-1] == n for m in members if m)]
        saved = sum((len(members[n]) - 1) * len(n[-1][1]) for n in under if n)
        sha = hashlib.sha256(",".join(map(str, ends.get(node, []))).encode()).hexdigest()
        out[convs[0], len(node)] = (members[node[:-1]][0] if node else None, len(convs), len(children), len(leaves), saved, sha)
    return out


def _got(df):
    columns = ["parent_conv_id", "n_convs", "n_children", "n_leaves", "saved_tokens", "ends_sha256"]
    rows = df.collect()
    out = {(r.conv_id, r.depth): tuple(r[c] for c in columns) for r in rows}
    assert len(out) == len(rows)
    return out


# Made-up turns: shared openings, nulls, repeated rows, an absent base, short bases.
TURNS = [
    (0, None, "user", "hi"), (0, 0, "user", "hi"), (0, 1, None, "héllo 😀"), (0, 2, "user", None), (0, 2, "user", None),
    *[(c, t, "user", f"turn {t}") for c in (1, 2, 3, 4, 5, 6, 7) for t in range(c)],
    *[(100, 0, "user", "only one")], *[(c, t, "bot", "x" * t) for c in range(101, 109) for t in range(7)],
    *[(c, t, "bot", "same") for c in range(201, 212) for t in range(3)],
]


def test_matches_rebuilt_texts(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(trie, "_BLOCK", 2)
    spark.createDataFrame(TURNS, "conv_id long, turn long, role string, text string").repartition(3).write.parquet(str(tmp_path / "conversations.parquet"))
    assert _got(trie.conversation_tree(spark, str(tmp_path))) == _brute(TURNS)


def test_odd_table(spark, odd_dir):
    rows = [tuple(r) for r in spark.read.parquet(f"{odd_dir}/conversations.parquet").select("conv_id", "turn", "role", "text").collect()]
    assert _got(trie.conversation_tree(spark, odd_dir)) == _brute(rows)


def test_no_conversations(spark):
    empty = spark.createDataFrame([], "conv_id long, turn long, role string, text string")
    found = trie.prefix_trie(empty, F.col("conv_id"), F.lit(0))
    assert found.nodes.count() == found.ends.count() == 0


def test_equal_fingerprints_are_told_apart(spark, monkeypatch):
    """With a first hash that is the same for every turn, another is taken."""
    hashes = trie._hashes
    monkeypatch.setattr(trie, "_hashes", lambda seed: hashes(seed) if seed else [F.lit(1).cast("long")] * 4)
    turns = spark.createDataFrame([(1, 0, "user", "a"), (2, 0, "user", "b")], "conv_id long, turn long, role string, text string")
    nodes = trie.prefix_trie(turns, F.col("conv_id"), F.lit(0)).nodes.collect()
    assert sorted((r.conv_id, r.depth) for r in nodes) == [(1, 0), (1, 1), (2, 1)]


@pytest.mark.parametrize("block", [1, 3, 1024])
def test_running_sums(spark, monkeypatch, block):
    monkeypatch.setattr(trie, "_BLOCK", block)
    df = spark.range(20).selectExpr("id % 2 as k", "id div 2 as at", "id as v")
    got = {(r.k, r.at): r.v for r in trie.running_sums(df, "k", "at", ["v"]).collect()}
    assert got == {(k, at): sum(2 * i + k for i in range(at + 1)) for k in (0, 1) for at in range(10)}
