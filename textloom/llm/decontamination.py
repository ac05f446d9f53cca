"""Find benchmark items in training texts, also paraphrased or edited ones.

Rare runs of three words of the test items are looked up in every text.  How
rare a run is follows from the frequency of its words in the whole corpus: the
seeds of an item are the runs that would hardly turn up in a text by chance,
and always its rarest few.  Where a text holds a seed, the passage around it
is aligned with the item word by word (Smith-Waterman), which bears replaced,
added and missing words.

Test items are worked on in blocks of bounded size, each against all texts, so
they may be of any number.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from textloom.llm.tables import count_words, read_corpus
from textloom.llm.word_hashing import hashed_words, shingle_hashes

FOUND_WORDS = 8
SEED_WORDS = 3
_FILTER = 1 << 20


def align(item: np.ndarray, passage: np.ndarray, gap: int = 1) -> int:
    """Smith-Waterman score: +1 for an equal word, -1 for another one, and
    ``gap`` for each word missing on either side."""
    best, slope = 0, np.arange(len(passage) + 1) * gap
    above = np.zeros(len(passage) + 1, np.int64)
    for word in item:
        row = np.maximum(above - gap, 0)
        row[1:] = np.maximum(row[1:], above[:-1] + np.where(passage == word, 1, -1))
        above = np.maximum.accumulate(row + slope) - slope
        best = max(best, int(above.max()))
    return best


class _Seeds:
    """Items of one block with their seeds, sorted for lookup."""

    def __init__(self, ids: list, items: list[np.ndarray], share: dict[int, float], chance: float, least: int) -> None:
        self.ids, self.items = ids, items
        found = []
        for k, words in enumerate(items):
            runs = shingle_hashes(words, SEED_WORDS)[:max(len(words) - SEED_WORDS + 1, 0)]
            rates = np.array([np.prod([share.get(int(w), 0.0) for w in words[i:i + SEED_WORDS]]) for i in range(len(runs))])
            rarest = np.argsort(rates, kind="stable")
            used = rarest[(rates[rarest] <= chance) | (np.arange(len(runs)) < least)]
            found += [(int(runs[i]), k, int(i)) for i in used]
        found.sort()
        self.hashes = np.array([f[0] for f in found], np.uint64)
        self.item, self.place = (np.array([f[i] for f in found], np.int64) for i in (1, 2))
        self.filter = np.zeros(_FILTER, bool)
        self.filter[self.hashes % np.uint64(_FILTER)] = True

    def hits(self, words: np.ndarray, offsets: np.ndarray) -> Iterator[tuple[int, int, np.ndarray]]:
        """(row, item, where the item would start) for each text and item that share seeds."""
        runs = shingle_hashes(words, SEED_WORDS)
        at = np.flatnonzero(self.filter[runs % np.uint64(_FILTER)])
        low, high = np.searchsorted(self.hashes, runs[at], "left"), np.searchsorted(self.hashes, runs[at], "right")
        at, low, times = at[high > low], low[high > low], (high - low)[high > low]
        seed = np.repeat(low - np.cumsum(times) + times, times) + np.arange(times.sum())
        at = np.repeat(at, times)
        row = np.searchsorted(offsets, at, "right") - 1
        inside = at + SEED_WORDS <= offsets[row + 1]
        row, item, start = row[inside], self.item[seed[inside]], (at - self.place[seed])[inside]
        order = np.lexsort((start, item, row))
        row, item, start = row[order], item[order], start[order]
        for part in np.split(np.arange(len(row)), np.flatnonzero((np.diff(row) != 0) | (np.diff(item) != 0)) + 1):
            if len(part):
                yield int(row[part[0]]), int(item[part[0]]), start[part]


def _blocks(benchmark: DataFrame, key: str, text: str, block_words: int) -> Iterator[tuple[list, list[np.ndarray]]]:
    """Item ids and hashed words, in blocks of about ``block_words`` words."""
    ids, items, held = [], [], 0
    rows = benchmark.where(count_words(F.col(text)) >= SEED_WORDS).select(key, text).toLocalIterator()
    for item_id, words in rows:
        for _, _, hashes, _ in hashed_words(pa.array([words])):
            ids.append(item_id)
            items.append(hashes)
            held += len(hashes)
        if held >= block_words:
            yield ids, items
            ids, items, held = [], [], 0
    if ids:
        yield ids, items


def word_shares(docs: DataFrame, text: str, wanted: np.ndarray) -> dict[int, float]:
    """Share of each ``wanted`` word hash in all words of ``docs``.  The driver
    receives one row per wanted word."""
    wanted = np.unique(wanted)

    def tally(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found, everything = np.zeros(len(wanted) + 1, np.int64), np.zeros(_FILTER, bool)
        everything[wanted % np.uint64(_FILTER)] = True
        for batch in batches:
            for _, _, words, _ in hashed_words(batch.column(0)):
                found[-1] += len(words)
                words = words[everything[words % np.uint64(_FILTER)]]
                at = np.searchsorted(wanted, words)
                at = at[wanted[np.minimum(at, len(wanted) - 1)] == words]
                found[:len(wanted)] += np.bincount(at, minlength=len(wanted))
        yield pa.RecordBatch.from_arrays([pa.array(np.arange(len(found))), pa.array(found)], names=["k", "n"])

    rows = docs.select(text).mapInArrow(tally, "k bigint, n bigint").groupBy("k").agg(F.sum("n").alias("n")).collect()
    n = {r["k"]: r["n"] for r in rows}
    total = max(n.get(len(wanted), 0), 1)
    return {int(w): n.get(k, 0) / total for k, w in enumerate(wanted)}


def _searcher(block: Broadcast, id_type: str, threshold: float) -> Callable[[Column], Column]:
    @F.arrow_udf(f"array<struct<item: {id_type}, score: double, at: bigint>>")
    def search(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        # The broadcast holds plain arrays, which executors can read without this package.
        seeds = object.__new__(_Seeds)
        vars(seeds).update(block.value)
        kind = pa.list_(pa.struct([("item", pa.array(seeds.ids).type), ("score", pa.float64()), ("at", pa.int64())]))
        for texts in batches:
            out: list[list | None] = [None] * len(texts)
            for first, _, words, offsets in hashed_words(texts):
                for row, k, starts in seeds.hits(words, offsets):
                    score, at = _best_passage(seeds.items[k], words[offsets[row]:offsets[row + 1]], starts - offsets[row])
                    size = len(seeds.items[k])
                    if score >= threshold and round(score * size) >= min(size, FOUND_WORDS):
                        out[first + row] = [*(out[first + row] or []), {"item": seeds.ids[k], "score": score, "at": at}]
            yield pa.array(out, kind)

    return search


def _searches(
    docs: DataFrame, text: str, benchmark: DataFrame, item: str, item_text: str,
    threshold: float, chance: float, least: int, block_words: int,
) -> Iterator[Column]:
    """For each block of test items, a column of ``docs`` that lists the items
    found in a text (item, score, at), or is null if there are none."""
    spark, words = docs.sparkSession, F.lower(F.col(text))
    id_type = benchmark.schema[item].dataType.simpleString()
    lowered = benchmark.select(F.col(item), F.lower(F.col(item_text)).alias("words"))
    for ids, items in _blocks(lowered, item, "words", block_words):
        share = word_shares(docs.select(words.alias("words")), "words", np.concatenate(items))
        block = spark.sparkContext.broadcast(vars(_Seeds(ids, items, share, chance, least)))

        yield _searcher(block, id_type, threshold)(words)


def _best_passage(item: np.ndarray, text: np.ndarray, starts: np.ndarray) -> tuple[float, int]:
    """Share of ``item`` that the best of the passages which begin near
    ``starts`` (ascending) holds, and where that passage begins."""
    slack = len(item) // 2 + 1
    best, at = 0, 0
    # Seeds of one copy agree on its start but for added and missing words.
    for near in np.split(starts, np.flatnonzero(np.diff(starts) > slack) + 1):
        score = align(item, text[max(near[0] - slack, 0):near[-1] + len(item) + slack])
        if score > best:
            best, at = score, max(int(near[0]), 0)
    return best / len(item), at


def find_contamination(
    docs: DataFrame, benchmark: DataFrame, key: str = "doc_id", text: str = "text", item: str = "item_id", item_text: str = "text",
    threshold: float = 0.5, chance: float = 1e-5, least: int = 4, block_words: int = 2_000_000,
) -> DataFrame:
    """(key, item, score, at) for every text and test item whose alignment
    reaches ``threshold`` of the item's words; ``at`` is the place of the first
    word of the passage.  Upper and lower case are the same.

    A run of words is a seed if a word of a text begins it by chance with a
    probability below ``chance``, or if it is one of the ``least`` rarest of
    its item.  At least eight words have to match, or all words of a shorter item.  Items with fewer than three words cannot be told from chance
    and match nothing, nor do null texts.  Repeated rows of either table give
    repeated results.
    """
    result = docs.select(F.col(key).alias("key")).limit(0).select(
        "key", F.lit(None).cast(benchmark.schema[item].dataType).alias("item"), F.lit(0.0).alias("score"), F.lit(0).cast("bigint").alias("at"))
    for hits in _searches(docs, text, benchmark, item, item_text, threshold, chance, least, block_words):
        result = result.unionByName(docs.select(F.col(key).alias("key"), F.explode(hits).alias("hit")).select("key", "hit.*"))
    return result.withColumnsRenamed({"key": key, "item": item})


def drop_contaminated(
    docs: DataFrame, benchmark: DataFrame, text: str = "text", item: str = "item_id", item_text: str = "text",
    threshold: float = 0.5, chance: float = 1e-5, least: int = 4, block_words: int = 2_000_000,
) -> DataFrame:
    """The rows of ``docs`` in which no test item is found."""
    clean = docs
    for hits in _searches(docs, text, benchmark, item, item_text, threshold, chance, least, block_words):
        clean = clean.where(hits.isNull())
    return clean


def benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every copy of a benchmark item in the documents, also edited ones."""
    return find_contamination(read_corpus(spark, data_dir, "documents"), read_corpus(spark, data_dir, "benchmark"))
