"""Prefix trie of conversations that are rebuilt from parts of others.

A conversation can begin with the first turns of another one, its base, and go
on with turns of its own.  Such texts are never put together.  The fingerprint
of a run of turns is the sum of one hash for each turn and its place, so runs
compose by addition: a rebuilt conversation's fingerprint up to some depth is
that of the head of its base plus that of its own turns so far.  The sums have
four parts of 32 bits, which a long holds for two billion turns.

Conversations with equal fingerprints at a depth share a node.  Each turn is
also stored as a reference, the SHA-256 of its role and text.  Nodes are grouped
by the last reference and the parent's fingerprint as well, so two nodes with
one fingerprint would show; the trie is then built with other hashes.

Totals over subtrees need no walk from leaf to root.  Every node belongs to its
smallest member, and what a member owns lies at the end of its path.  A node's
subtree thus holds all that its members own, but for what its own owner has
further up.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from textloom.llm.tables import read_corpus, stored
from textloom.operators.ranking import with_group_row_number

_PARTS = ["f0", "f1", "f2", "f3"]
_PARENT = ["p0", "p1", "p2", "p3"]
_BLOCK = 1024


class Trie(NamedTuple):
    """``nodes``: conv_id (smallest member), depth, parent_conv_id, n_convs,
    n_children, n_leaves, saved_tokens.  ``ends``: the node (conv_id, depth)
    where each conversation, ``member``, ends."""

    nodes: DataFrame
    ends: DataFrame


def running_sums(df: DataFrame, key: str, place: str, sums: list[str]) -> DataFrame:
    """``df`` with each of ``sums`` added up within ``key`` in the order of
    ``place``, a number from 0 without gaps or repeats.

    Long groups are summed in blocks, which many tasks share."""
    df = df.withColumn("_block", F.floor(F.col(place) / _BLOCK))
    before = Window.partitionBy(key).orderBy("_block").rowsBetween(Window.unboundedPreceding, -1)
    blocks = df.groupBy(key, "_block").agg(*[F.sum(c).alias(c) for c in sums])
    blocks = blocks.select(key, "_block", *[F.coalesce(F.sum(c).over(before), F.lit(0)).alias(f"_{c}") for c in sums])
    inside = Window.partitionBy(key, "_block").orderBy(place).rowsBetween(Window.unboundedPreceding, 0)
    out = df.join(blocks, [key, "_block"]).withColumns({c: F.sum(c).over(inside) + F.col(f"_{c}") for c in sums})
    return out.drop("_block", *[f"_{c}" for c in sums])


def _hashes(seed: int) -> list[Column]:
    """The four parts that a turn adds to a fingerprint."""
    a, b = (F.xxhash64(F.lit(2 * seed + k), F.col("depth"), F.col("ref")) for k in (0, 1))
    return [part for h in (a, b) for part in (h.bitwiseAND(F.lit(0xFFFFFFFF)), F.shiftrightunsigned(h, 32))]


def _prefixes(turns: DataFrame, convs: DataFrame, seed: int) -> DataFrame:
    """(conv_id, depth, fingerprint, parent's fingerprint, ref, chars, last)
    of every rebuilt conversation at every depth from 0 on."""
    own = turns.join(convs, "conv_id").where("position > skipped").withColumn("depth", F.expr("kept + position - skipped"))
    own = own.withColumn("_at", F.expr("position - skipped - 1")).withColumns(dict(zip(_PARTS, _hashes(seed))))
    own = running_sums(own.select("conv_id", "depth", "_at", "ref", "chars", *_PARTS), "conv_id", "_at", _PARTS).drop("_at")
    own = stored(own)
    # Bases skip none of their turns, so these sums are whole fingerprints.
    heads = own.select(F.col("conv_id").alias("base"), "depth", "ref", "chars", *_PARTS)
    taken = convs.where("kept > 0").select("conv_id", "base", "kept").join(heads, "base").where("depth <= kept")
    head = taken.where("depth = kept").select("conv_id", *[F.col(c).alias(f"_{c}") for c in _PARTS])
    own = own.join(head, "conv_id", "left").withColumns({c: F.col(c) + F.coalesce(f"_{c}", F.lit(0)) for c in _PARTS})
    top = convs.select("conv_id", F.lit(0).cast("long").alias("depth"), F.lit(b"").alias("ref"), F.lit(0).cast("long").alias("chars"),
                       *[F.lit(0).cast("long").alias(c) for c in _PARTS])
    rows = own.select(top.columns).unionByName(taken.select(top.columns))
    rows = rows.withColumns({p: F.col(c) - h for p, c, h in zip(_PARENT, _PARTS, _hashes(seed))})
    rows = rows.unionByName(top.withColumns({p: F.lit(None).cast("long") for p in _PARENT}))
    return rows.join(convs.select("conv_id", "length"), "conv_id").withColumn("last", F.expr("depth = length")).drop("length")


def prefix_trie(turns: DataFrame, base: Column, head: Column) -> Trie:
    """The trie of all conversations of ``turns`` (conv_id, turn, role, text).

    ``base`` and ``head`` are computed from conv_id: a conversation is rebuilt
    from the first ``head`` turns of ``base``, all if there are fewer, and its
    own turns after its first ``head``.  One that is its own base stays as it
    is; every base has to be its own.  Turns follow each other by turn, null
    first; those with equal numbers in a fixed order that depends on role and
    text.  Repeated rows are turns of their own.  A null role or text counts as
    empty, and rows without conv_id are left out.  The root stands for no turns,
    at depth 0 and without a parent.  A table without conversations has no nodes.
    """
    role, text = F.coalesce("role", F.lit("")), F.coalesce("text", F.lit(""))
    named = turns.where("conv_id is not null").select(
        "conv_id", "turn", F.unhex(F.sha2(F.concat_ws(":", F.length(role), role, text), 256)).alias("ref"), F.length(text).cast("long").alias("chars"))
    numbered = stored(with_group_row_number(named, "conv_id", ["turn", "ref"], "position", start=1).drop("turn"))
    convs = numbered.groupBy("conv_id").agg(F.count(F.lit(1)).alias("turns")).withColumn("base", base)
    convs = convs.withColumn("skipped", F.when(F.col("base") == F.col("conv_id"), 0).otherwise(head).cast("long"))
    there = convs.select(F.col("conv_id").alias("base"), F.col("turns").alias("base_turns"))
    convs = convs.join(there, "base", "left").withColumn("kept", F.least("skipped", F.coalesce("base_turns", F.lit(0))))
    convs = stored(convs.select("conv_id", "base", "skipped", "kept", F.expr("kept + greatest(turns - skipped, 0)").alias("length")))

    seed, clash = 0, True
    while clash:
        prefixes = stored(_prefixes(numbered, convs, seed))
        nodes = stored(prefixes.groupBy("depth", *_PARTS, *_PARENT, "ref").agg(
            F.min("conv_id").alias("conv_id"), F.count(F.lit(1)).alias("n_convs"), F.max("chars").alias("chars")))
        clash = bool(nodes.groupBy("depth", *_PARTS).count().where("count > 1").take(1))
        seed += 1

    key = ["depth", *_PARTS]
    children = nodes.where("depth > 0").groupBy((F.col("depth") - 1).alias("depth"), *[F.col(p).alias(c) for p, c in zip(_PARENT, _PARTS)]).agg(
        F.count(F.lit(1)).alias("n_children"))
    nodes = nodes.join(children, key, "left").withColumn("n_children", F.coalesce("n_children", F.lit(0)))
    nodes = nodes.withColumn("saved", (F.col("n_convs") - 1) * F.col("chars"))
    # What a member owns lies at the end of its path, from some depth on.
    first = nodes.groupBy("conv_id").agg(F.min("depth").alias("first"), F.sum("saved").alias("all_saved"), F.sum((F.col("n_children") == 0).cast("long")).alias("leaves"))
    first = stored(first)
    nodes = nodes.join(first.select("conv_id", "first"), "conv_id").withColumn("_at", F.col("depth") - F.col("first")).withColumn("above", F.col("saved"))
    nodes = running_sums(nodes.drop("first"), "conv_id", "_at", ["above"]).withColumn("above", F.col("above") - F.col("saved"))
    below = prefixes.join(first, "conv_id").groupBy(*key).agg(F.sum("all_saved").alias("total"), F.sum("leaves").alias("n_leaves"))
    parents = nodes.select((F.col("depth") + 1).alias("depth"), F.col("conv_id").alias("parent_conv_id"), *[F.col(c).alias(p) for c, p in zip(_PARTS, _PARENT)])
    whole = nodes.join(below, key).join(parents, ["depth", *_PARENT], "left").select(
        "conv_id", "depth", "parent_conv_id", "n_convs", "n_children", "n_leaves", (F.col("total") - F.col("above")).alias("saved_tokens"))
    ends = prefixes.where("last").select(*key, F.col("conv_id").alias("member")).join(nodes.select(*key, "conv_id"), key)
    return Trie(whole, ends.select("conv_id", "depth", "member"))


def member_digests(ends: DataFrame) -> DataFrame:
    """(conv_id, depth, ends_sha256) of ``ends``: a SHA-256 of each node's
    members in decimal, by size, joined by commas.

    A digest takes its members one by one, so each node is read by one task,
    which holds a few at a time."""
    def digest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        node, state, done = None, None, []
        for batch in batches:
            convs, depths, members = (batch.column(c).to_numpy() for c in ("conv_id", "depth", "member"))
            edges = np.flatnonzero((np.diff(convs) != 0) | (np.diff(depths) != 0)) + 1
            for a, b in zip([0, *edges], [*edges, len(convs)]):
                text = ",".join(map(str, members[a:b].tolist())).encode()
                if (convs[a], depths[a]) == node:
                    state.update(b"," + text)
                    continue
                if node:
                    done.append((*node, state.hexdigest()))
                node, state = (convs[a], depths[a]), hashlib.sha256(text)
            yield pa.RecordBatch.from_arrays([pa.array([d[k] for d in done], t) for k, t in enumerate((pa.int64(), pa.int64(), pa.string()))], names=names)
            done = []
        if node:
            yield pa.RecordBatch.from_arrays([pa.array([x]) for x in (*node, state.hexdigest())], names=names)

    names = ["conv_id", "depth", "ends_sha256"]
    return ends.repartition("conv_id", "depth").sortWithinPartitions("conv_id", "depth", "member").mapInArrow(
        digest, "conv_id long, depth long, ends_sha256 string")


def conversation_tree(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every shared beginning of the rebuilt conversations: who shares it, how
    it goes on, and how many characters storing it once saves.

    A conversation begins with up to five turns of the one that opens its
    hundred."""
    turns = read_corpus(spark, data_dir, "conversations")
    trie = prefix_trie(turns, base=F.expr("conv_id - conv_id % 100"), head=F.crc32(F.col("conv_id").cast("string")) % 6)
    none = F.lit(hashlib.sha256(b"").hexdigest())
    return trie.nodes.join(member_digests(trie.ends), ["conv_id", "depth"], "left").withColumn(
        "ends_sha256", F.coalesce("ends_sha256", none))
