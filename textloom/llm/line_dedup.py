"""Delete passages that repeat across or within documents, but for their first copy.

A document is a sequence of lines, which end at line breaks and at the ends of
sentences, so that a passage is found wherever it stands.  Each line is known
by a hash of its words.  Prefix doubling names all runs of 1, 2, 4, ... lines
from the names of their halves; two overlapping runs of such a length name a
run of any length between.

Starts with equal names form an interval of the suffix array in which the
longest common prefix reaches that length.  Only intervals at the depth of
``min_words`` words are looked up: a longer repeat is the union of those inside
it.  Since every line has a word, doubling ends after a few steps, and all of
them take place where the document is read.  One aggregation then finds the
first document of each interval.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import ArrayType, StructType

from textloom.llm.tables import keep_columns, read_corpus, stored
from textloom.llm.word_hashing import hashed_words, mix64, text_slices, word_bounds

_PAIR = np.uint64(0xC2B2AE3D27D4EB4F)
_PLACES = ["start", "length", "again"]
_FREED = StructType().add("text", "string").add("removed", ArrayType(StructType().add("start", "integer").add("end", "integer")))


def _lines(raw: np.ndarray, starts: np.ndarray, ends: np.ndarray, firsts: np.ndarray) -> np.ndarray:
    """Numbers of the words that begin a line; ``firsts`` begin a text."""
    breaks = np.concatenate([[0], np.cumsum(raw == 10)])
    last, after = raw[ends[:-1] - 1], raw[np.minimum(ends[:-1], len(raw) - 1)]
    sentence = ((last == ord(".")) | (last == ord("!")) | (last == ord("?"))) & (after == 32)
    begins = np.ones(len(starts), bool)
    begins[1:] = sentence | (breaks[starts[1:]] > breaks[ends[:-1]])
    begins[firsts[firsts < len(starts)]] = True
    return np.flatnonzero(begins)


def _line_names(words: np.ndarray, begins: np.ndarray) -> np.ndarray:
    """One hash for the words of each line, in their order."""
    place = np.arange(len(words)) - np.repeat(begins, np.diff(np.append(begins, len(words))))
    return mix64(np.add.reduceat(mix64(words + place.astype(np.uint64) * _PAIR), begins))


def _run_names(lines: np.ndarray, first: np.ndarray, stop: np.ndarray) -> np.ndarray:
    """Names of the runs of lines from ``first`` to ``stop``, by prefix doubling."""
    names, length, size = np.zeros(len(first), np.uint64), stop - first, 1
    while (length >= size).any():
        at = np.flatnonzero((length >= size) & (length < 2 * size))
        names[at] = mix64(lines[first[at]] * _PAIR + lines[stop[at] - size] + length[at].astype(np.uint64))
        lines = mix64(lines * _PAIR + np.roll(lines, -size))
        size *= 2
    return names


def _passages(raw: np.ndarray, offsets: np.ndarray, words: np.ndarray, of: np.ndarray, min_words: int) -> tuple[np.ndarray, ...]:
    """(row, name, start, length, again) of the shortest runs of lines with
    ``min_words`` words from each line on, and up to each line.

    ``start`` and ``length`` are in bytes of the row's text.  ``again`` is how
    many of the last bytes repeat an earlier run of the same text: 0 if none do."""
    starts, ends = word_bounds(raw, offsets)
    begins = _lines(raw, starts, ends, of[:-1])
    edges = np.append(begins, len(words))
    row = np.searchsorted(of, begins, "right") - 1
    low, high = np.searchsorted(begins, of[row]), np.searchsorted(begins, of[row + 1])
    line = np.arange(len(begins))
    stop = np.searchsorted(edges, begins + min_words)
    start = np.searchsorted(edges, edges[1:] - min_words, "right") - 1
    onward, back = stop <= high, start >= low
    back[back] = stop[start[back]] != line[back] + 1  # those are known from their start
    first, stop = np.concatenate([line[onward], start[back]]), np.concatenate([stop[onward], line[back] + 1])
    names, row = _run_names(_line_names(words, begins), first, stop), row[first]
    # A line reaches up to the next one, with the white space between them.
    text_end = offsets[row + 1]
    at = np.where(first == low[first], offsets[row], starts[begins[first]])
    to = np.where(stop == high[first], text_end, starts[np.append(begins, 0)[stop]])
    order = np.lexsort((first, names, row))
    same = np.append(False, (names[order][1:] == names[order][:-1]) & (row[order][1:] == row[order][:-1]))
    earliest = order[np.maximum.accumulate(np.where(same, 0, np.arange(len(order))))]
    again = np.zeros(len(order), np.int64)
    again[order[same]] = (to[order] - np.maximum(at[order], to[earliest]))[same]
    return row, names, at - offsets[row], to - at, again


def passages(docs: DataFrame, min_words: int) -> DataFrame:
    """(key, version, name, start, length, again) of all passages of ``docs`` (key,
    version, text) that are long enough to be deleted."""
    schema = StructType([docs.schema["key"], docs.schema["version"]]).add("name", "long")
    for place in _PLACES:
        schema = schema.add(place, "integer")

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = batch.column("text")
            for (first, _, raw, offsets), (_, _, words, of) in zip(text_slices(texts), hashed_words(texts)):
                if len(words) < min_words:
                    continue
                row, names, *places = _passages(raw, offsets, words, of, min_words)
                rows = pa.array(row + first)
                yield pa.RecordBatch.from_arrays(
                    [batch.column("key").take(rows), batch.column("version").take(rows), pa.array(names.view(np.int64)),
                     *[pa.array(p.astype(np.int32)) for p in places]], names=schema.names)

    return docs.select("key", "version", "text").mapInArrow(find, schema)


@F.arrow_udf(_FREED)
def _cut(texts: pa.Array, runs: pa.Array) -> pa.Array:
    """Each text without its runs, and these joined where they touch."""
    out = []
    for text, found in zip(texts, runs):
        if not found.is_valid:
            out.append({"text": text.as_py(), "removed": []})
            continue
        data, left, joined = text.as_py().encode(), [], []
        for start, end in sorted((r["start"], r["end"]) for r in found.as_py()):
            if joined and start <= joined[-1]["end"]:
                joined[-1]["end"] = max(end, joined[-1]["end"])
            else:
                joined.append({"start": start, "end": end})
        done = 0
        for run in joined:
            left.append(data[done:run["start"]])
            done = run["end"]
        out.append({"text": b"".join([*left, data[done:]]).decode(), "removed": joined})
    return pa.array(out, to_arrow_type(_FREED))


def delete_repeated_lines(docs: DataFrame, key: str = "doc_id", text: str = "text", min_words: int = 10) -> DataFrame:
    """``docs`` with ``text`` freed of later copies, and ``removed``: the
    passages (start, end) that were deleted, in bytes of the UTF-8 text.

    The copy in the document with the smallest key stays, and in that document
    the first.  Lines are equal if their words are, but for the case of A-Z.
    Repeats of fewer than ``min_words`` words stay.  A null text stays null.
    Rows that share a key do not count as copies of each other; null keys come
    last.  A column called removed is replaced.
    """
    columns = keep_columns(docs, ["removed"])
    version = F.hash(F.col(text))
    # Finding passages costs less than keeping them: they take as much room as the texts.
    found = passages(docs.select(F.col(key).alias("key"), version.alias("version"), F.col(text).alias("text")), min_words)
    intervals = found.groupBy("name").agg(F.min("key").alias("first"), F.count(F.lit(1)).alias("times")).where("times > 1")
    # Written first, so that Spark can split the passages of a frequent name in the join.
    intervals = stored(intervals.drop("times"))
    gone = F.when(F.col("key").eqNullSafe(F.col("first")), F.col("again")).otherwise(F.col("length"))
    end = F.col("start") + F.col("length")
    later = found.join(intervals, "name").where(gone > 0).select("key", "version", (end - gone).alias("start"), end.alias("end"))
    runs = later.groupBy("key", "version").agg(F.collect_set(F.struct("start", "end")).alias("_runs"))
    marked = docs.select(*columns).join(runs, F.col(key).eqNullSafe(runs["key"]) & (version == runs["version"]), "left")
    cut = marked.select(*[docs[c] for c in columns], _cut(docs[text], "_runs").alias("_cut"))
    return cut.select(*[F.col("_cut.text").alias(c) if c == text else F.col(c) for c in columns], "_cut.removed")


def documents_without_repeats(spark: SparkSession, data_dir: str) -> DataFrame:
    """All documents without passages that an earlier one holds."""
    return delete_repeated_lines(read_corpus(spark, data_dir, "documents").select("doc_id", "text"))
