"""Near-duplicate documents by MinHash with tensored bands, then verified.

A document is the set of its distinct word shingles.  Two small collections of
``tables`` sketches each (``rows`` minima per sketch) are combined: every pair
of a sketch from the first and one from the second forms the key of a hash
table.  So ``tables`` squared tables cost ``2 * tables * rows`` minima instead
of ``2 * tables**2 * rows``, and two documents share a table if any sketch of
either collection agrees.  With the defaults, 10 and 3, a pair of similarity
0.85 misses all 100 tables with a probability of 0.00015.

Documents with equal sets count as one from the start.  In each table entry
every document is first compared with one only, the one that meets most others
in all tables, and confirmed links form components.  What still shares an entry without sharing a component
goes through an exact join: of the documents' shingles, rarest first, two that
reach the threshold share one among the first few, so common passages and
large groups of copies produce no pairs.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from textloom.llm.tables import read_corpus, stored
from textloom.llm.word_hashing import hashed_words, mix64, shingle_hashes
from textloom.operators.components import connected_components


def _sets(texts: pa.Array, n: int) -> Iterator[np.ndarray]:
    """Sorted distinct shingle hashes of each text."""
    for _, _, words, offsets in hashed_words(texts):
        runs = shingle_hashes(words, n)
        for a, b in zip(offsets[:-1], offsets[1:]):
            if b - a >= n:
                yield np.unique(runs[a:b - n + 1])
            elif b > a:
                yield shingle_hashes(np.concatenate([words[a:b], np.full(1, b - a, np.uint64)]), b - a + 1)[:1]
            else:
                yield words[:0]


def _long_lists(parts: list[np.ndarray]) -> pa.Array:
    values = np.concatenate(parts) if parts else np.zeros(0, np.uint64)
    return pa.ListArray.from_arrays(pa.array(np.cumsum([0, *map(len, parts)]), pa.int32()), pa.array(values.view(np.int64)))


def shingle_set(n: int) -> Callable[[Column], Column]:
    """A function of a text column: its sorted distinct shingle hashes."""
    @F.arrow_udf("array<bigint>")
    def shingles(texts: pa.Array) -> pa.Array:
        return _long_lists(list(_sets(texts, n)))

    return shingles


def sketches(n: int, tables: int, rows: int, seed: int) -> Callable[[Column], Column]:
    """A function of a text column: the size of its shingle set, a 128-bit
    name of the set, and ``2 * tables`` sketches of it."""
    @F.arrow_udf("n bigint, name array<bigint>, sketch array<bigint>")
    def sketch(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        draw = np.random.default_rng(seed)
        keys = draw.integers(0, 2**63, (2, 2 * tables * rows)).astype(np.uint64)

        def minima(sets: list[np.ndarray]) -> np.ndarray:
            filled = [s for s in sets if len(s)]
            out = np.zeros((len(sets), 2 * tables), np.uint64)
            if filled:
                flat, starts = np.concatenate(filled), np.cumsum([0, *map(len, filled)])[:-1]
                least = np.stack([np.minimum.reduceat((flat ^ x) * (y | np.uint64(1)), starts) for x, y in keys.T])
                out[[bool(len(s)) for s in sets]] = mix64(sum(
                    mix64(least[k::rows] + np.uint64(k)) for k in range(rows))).T
            return out

        for texts in batches:
            sizes, names, found, group, held = [], [], [], [], 0
            for s in _sets(texts, n):
                sizes.append(len(s))
                names.append(np.array([np.bitwise_xor.reduce(s), np.add.reduce(mix64(s))], np.uint64))
                group.append(s)
                held += len(s)
                if held > 1 << 16:
                    found.append(minima(group))
                    group, held = [], 0
            found.append(minima(group))
            flat = np.concatenate(found).reshape(-1)
            lists = pa.ListArray.from_arrays(pa.array(np.arange(len(sizes) + 1) * 2 * tables, pa.int32()), pa.array(flat.view(np.int64)))
            yield pa.StructArray.from_arrays([pa.array(sizes, pa.int64()), _long_lists(names), lists], names=["n", "name", "sketch"])

    return sketch


def _within(a: Column, b: Column, percent: int) -> Column:
    """Whether sets of these sizes can reach the threshold at all."""
    return F.least(a, b) * 100 >= F.greatest(a, b) * percent


def _confirmed(pairs: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """The (a, b) whose full sets reach the threshold."""
    left, right = sets.select(F.col("id").alias("a"), F.col("shingles").alias("sa")), sets.select(F.col("id").alias("b"), F.col("shingles").alias("sb"))
    shared = F.size(F.array_intersect("sa", "sb"))
    return (pairs.join(left, "a").join(right, "b").withColumn("both", shared)
            .where(F.col("both") * 100 >= (F.size("sa") + F.size("sb") - F.col("both")) * percent).select("a", "b"))


def _prefix_pairs(sets: DataFrame, groups: DataFrame, percent: int) -> DataFrame:
    """All (a, b) from different groups that may reach the threshold."""
    each = sets.join(groups, "id").select("id", "group", F.size("shingles").alias("n"), F.explode("shingles").alias("shingle"))
    counted = each.groupBy("shingle").agg(F.count(F.lit(1)).alias("df"), F.min("group").alias("g0"), F.max("group").alias("g1"))
    ranked = F.row_number().over(Window.partitionBy("id").orderBy("df", "shingle"))
    prefix = each.join(counted, "shingle").withColumn("rank", ranked).where(
        (F.col("rank") <= F.col("n") - F.ceil(F.col("n") * percent / 100) + 1) & (F.col("g0") != F.col("g1")))
    prefix = stored(prefix.select("shingle", "id", "group", "n", (F.col("n") - F.col("rank")).alias("after")))
    a, b = prefix.alias("a"), prefix.alias("b")
    # The first shingle that two sets share leaves at most as many more as the
    # shorter rest has.
    reach = (F.least("a.after", "b.after") + 1) * (100 + percent) >= (F.col("a.n") + F.col("b.n")) * percent
    return a.join(b, "shingle").where(
        (F.col("a.id") < F.col("b.id")) & (F.col("a.group") != F.col("b.group")) & reach
    ).select(F.col("a.id").alias("a"), F.col("b.id").alias("b")).distinct()


def near_duplicates(
    docs: DataFrame, key: str = "doc_id", text: str = "text", words: int = 5, percent: int = 80,
    tables: int = 10, rows: int = 3, seed: int = 41,
) -> DataFrame:
    """(key, n_shingles, component_id, kept) for every row of ``docs``.

    Documents are linked if the intersection of their sets of ``words``-word
    shingles makes up at least ``percent`` percent of the union.
    ``component_id`` is the smallest key that links lead to.  A text with fewer
    words is one shingle; one without words, or null, is linked with nothing
    and keeps its own key.  Rows that repeat a key share its component, and all
    of them are kept if it is the smallest.  Rows without a key are compared
    with nothing and kept, with a null component.
    """
    found = docs.select(F.col(key).alias("id"), sketches(words, tables, rows, seed)(F.col(text)).alias("s"))
    found = stored(found.select("id", "s.*"))
    alike = found.where("n > 0 and id is not null").groupBy("name", "n").agg(F.min("id").alias("id"), F.min("sketch").alias("sketch"))
    alike = stored(alike)

    half = F.slice("sketch", 1, tables), F.slice("sketch", tables + 1, tables)
    entries = alike.select("id", "n", half[1].alias("other"), F.posexplode(half[0]).alias("i", "x")).select(
        "id", "n", "i", "x", F.posexplode("other").alias("j", "y")).select("id", "n", F.xxhash64("i", "x", "j", "y").alias("entry"))
    shared = stored(entries.withColumn("members", F.count(F.lit(1)).over(Window.partitionBy("entry"))).where("members > 1"))

    # The document that meets most others is the likeliest original of its
    # copies: those links join a group that has few links among the copies.
    met = shared.groupBy("id").agg(F.sum("members").alias("met"))
    heads = shared.join(met, "id").groupBy("entry").agg(F.max(F.struct("met", "id", "n")).alias("head"))
    pairs = shared.join(heads, "entry").where((F.col("id") != F.col("head.id")) & _within(F.col("n"), F.col("head.n"), percent))
    pairs = stored(pairs.select(F.col("head.id").alias("a"), F.col("id").alias("b")).distinct())
    close = shared.select("id").distinct()
    sets = stored(docs.select(F.col(key).alias("id"), F.col(text).alias("text")).join(close, "id", "left_semi")
                  .select("id", shingle_set(words)(F.col("text")).alias("shingles")))
    # A repeated key may come with several texts; its set is that of its class.
    sets = sets.join(alike.select("id", "n"), "id").where(F.size("shingles") == F.col("n")).drop("n").dropDuplicates(["id"])
    links = stored(_confirmed(pairs, sets, percent))

    groups = stored(connected_components(links, "a", "b"))
    placed = shared.join(groups, F.col("id") == F.col("node"), "left").select("entry", "id", F.coalesce("component", "id").alias("group"))
    mixed = placed.groupBy("entry").agg(F.min("group").alias("g0"), F.max("group").alias("g1")).where("g0 != g1").select("entry")
    apart = stored(placed.join(mixed, "entry", "left_semi").select("id", "group").distinct())
    rest = _confirmed(_prefix_pairs(sets, apart, percent), sets, percent)
    home = apart.select("id", "group")
    bridges = rest.join(home.select(F.col("id").alias("a"), F.col("group").alias("src")), "a").join(
        home.select(F.col("id").alias("b"), F.col("group").alias("dst")), "b").select("src", "dst").distinct()
    merged = connected_components(stored(bridges)).select(F.col("node").alias("group"), F.col("component").alias("whole"))

    final = alike.select("name", "n", "id").join(groups, F.col("id") == F.col("node"), "left").select(
        "name", "n", F.coalesce("component", "id").alias("group")).join(merged, "group", "left").select(
        "name", "n", F.coalesce("whole", "group").alias("component"))
    everyone = found.drop("sketch").join(final, ["name", "n"], "left")
    component = F.when(F.col("id").isNotNull(), F.coalesce("component", "id"))
    return everyone.select(F.col("id").alias(key), F.col("n").alias("n_shingles"), component.alias("component_id"),
                           F.coalesce(component == F.col("id"), F.lit(True)).alias("kept"))


def document_near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Groups of documents that share 85% of their three-word shingles."""
    return near_duplicates(read_corpus(spark, data_dir, "documents"), words=3, percent=85)
