"""Remove every byte that lies in a long string which starts anywhere else too.

A table of all suffixes would be many times as large as the texts, so places are
compared by anchors.  Of the short runs of bytes inside a window of ``length``
bytes the one with the smallest hash is its anchor: equal windows have equal
anchors at equal distances, wherever they stand.  One row stands for all windows
around an anchor.

1. An anchor that occurs once rules out its windows.
2. Where the whole surroundings of an anchor occur again, all its windows do.
   The inner part of every long repeat ends here.
3. What is left are the edges of repeats.  Different surroundings of one anchor
   meet in a task, once each, and their windows are compared one by one.  Those
   of an anchor with very many surroundings are counted across tasks instead.

All names are made of 128 bits, but for single windows within one task's share,
which have 64.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import ArrayType, BinaryType, StructType

from textloom.llm.tables import keep_columns, read_corpus, stored
from textloom.llm.word_hashing import mix64, text_slices

_PIECE = 1 << 20  # not less than a slice of several texts
_SHARE = 1 << 20
_BITS = 10  # of a place, for the length of what starts there
_BASES = (0x9E3779B97F4A7C15, 0xC2B2AE3D27D4EB4F)


@lru_cache(maxsize=2)
def _powers(which: int, size: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Powers of a base, of its inverse, and a number for every byte."""
    base = _BASES[which]
    power, inverse = (np.cumprod(np.full(size, x, np.uint64)) for x in (base, pow(base, -1, 1 << 64)))
    return power, inverse, mix64(np.arange(1, 257, dtype=np.uint64) * np.uint64(base))


class _Hashes:
    """Hashes of any run of ``raw``."""

    def __init__(self, raw: np.ndarray, which: int = 0):
        power, self.inverse, number = _powers(which, 1 << max(21, len(raw).bit_length()))
        self.sums = np.zeros(len(raw) + 1, np.uint64)
        np.cumsum(number[raw] * power[:len(raw)], out=self.sums[1:])

    def __call__(self, start: np.ndarray, end: np.ndarray) -> np.ndarray:
        return mix64((self.sums[end] - self.sums[start]) * self.inverse[start] + (end - start).astype(np.uint64))

    def all(self, length: int) -> np.ndarray:
        """Of every run of ``length`` bytes."""
        n = max(len(self.sums) - length, 0)
        return mix64((self.sums[length:] - self.sums[:n]) * self.inverse[:n])


def _extreme(of: np.ufunc, x: np.ndarray, width: int) -> np.ndarray:
    """``of`` all ``width`` neighbours, for each start."""
    done = 1
    while done < width:
        step = min(done, width - done)
        x, done = of(x[:-step], x[step:]), done + step
    return x


def _pieces(texts: pa.Array, length: int) -> Iterator[tuple[int, int, np.ndarray, np.ndarray]]:
    """(first row, first byte in its text, bytes, row offsets in them).  Very
    long texts come in pieces, and every window lies in one of them."""
    for row, _, raw, offsets in text_slices(texts):
        if len(raw) <= _PIECE:
            yield row, 0, raw, offsets
            continue
        for at in range(0, len(raw), _PIECE):
            part = raw[at:at + _PIECE + length - 1]
            yield row, at, part, np.array([0, len(part)])


def _anchors(raw: np.ndarray, offsets: np.ndarray, length: int) -> tuple[np.ndarray, ...]:
    """(row, start, end, core, whole): of each anchor the reach of its windows
    and the hashes of the anchor and of this reach."""
    core = max(1, length * 3 // 8)
    width = length - core + 1
    if len(raw) < length:
        return tuple(np.zeros(0, np.int64) for _ in range(5))
    hashes = _Hashes(raw)
    name = hashes.all(core)
    least = _extreme(np.minimum, name, width)
    ends = np.repeat(offsets[1:], np.diff(offsets))[:len(least)]
    least[np.arange(len(least)) + length > ends] = 0  # no window starts here
    padded = np.concatenate([np.zeros(width - 1, np.uint64), least, np.zeros(width - 1, np.uint64)])
    at = np.flatnonzero((_extreme(np.maximum, padded, width) == name) & (name > 0))
    row = np.searchsorted(offsets, at, "right") - 1
    start, end = np.maximum(at - width + 1, offsets[row]), np.minimum(at + length, offsets[row + 1])
    # In a short text, equal anchors can have one reach: its windows count once.
    short = np.flatnonzero((start == offsets[row]) & (end == offsets[row + 1]))
    once = np.unique(np.stack([row[short].astype(np.uint64), name[at[short]]]), axis=1, return_index=True)[1]
    held = np.ones(len(at), bool)
    held[np.delete(short, once)] = False
    row, start, end, at = row[held], start[held], end[held], at[held]
    return row, start, end, name[at], _Hashes(raw, 1)(start, end)


def _places(docs: DataFrame, length: int) -> DataFrame:
    """(key, place, core, whole) of all anchors of ``docs`` (key, text)."""
    schema = f"key {docs.schema['key'].dataType.simpleString()}, place long, core long, whole long"

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first, base, raw, offsets in _pieces(batch.column("text"), length):
                row, start, end, core, whole = _anchors(raw, offsets, length)
                place = (start - offsets[row] + base << _BITS) + end - start
                yield pa.RecordBatch.from_arrays([batch.column("key").take(pa.array(row + first)), pa.array(place),
                                                  pa.array(core.view(np.int64)), pa.array(whole.view(np.int64))], names=["key", "place", "core", "whole"])

    return docs.select("key", "text").mapInArrow(find, schema)


@F.arrow_udf(BinaryType())
def _squeezed(texts: pa.Array) -> pa.Array:
    """(length, compressed bytes) of each text: shuffled texts take less room."""
    packed = (None if not t.is_valid else t.as_py().encode() for t in texts)
    return pa.array([p if p is None else len(p).to_bytes(8, "little") + pa.compress(p, "zstd", asbytes=True) for p in packed], pa.binary())


def _loose(data: bytes) -> bytes:
    size = int.from_bytes(data[:8], "little")
    return pa.decompress(data[8:], size, "zstd", asbytes=True) if size else b""


def _surroundings(docs: DataFrame, wanted: DataFrame) -> DataFrame:
    """(key, place, core, times, bytes) of the ``wanted`` places of ``docs``."""
    per_text = wanted.groupBy("key").agg(F.collect_list(F.struct("place", "core", "times")).alias("wanted"))
    found = docs.select("key", _squeezed("text").alias("data")).join(per_text, "key")

    @F.arrow_udf(ArrayType(BinaryType()))
    def cut(data: pa.Array, places: pa.Array) -> pa.Array:
        out = []
        for packed, wanted in zip(data, places):
            text = _loose(packed.as_py())
            out.append([text[p >> _BITS:(p >> _BITS) + p % (1 << _BITS)] for p in wanted.values.field("place").to_pylist()])
        return pa.array(out, pa.list_(pa.binary()))

    pairs = found.select("key", F.explode(F.arrays_zip("wanted", cut("data", "wanted").alias("bytes"))).alias("w"))
    return pairs.select("key", "w.wanted.*", "w.bytes")


def _joined(batch: pa.Table) -> tuple[np.ndarray, np.ndarray]:
    """All surroundings in a row, and where each begins."""
    texts = batch.column("bytes").to_pylist()
    return np.frombuffer(b"".join(texts), np.uint8), np.cumsum([0, *map(len, texts)])


def _spans(table: pa.Table, offsets: np.ndarray, at: np.ndarray, length: int) -> pa.RecordBatch:
    """(key, start, end) of the windows at ``at``; runs of windows are one."""
    row = np.searchsorted(offsets, at, "right") - 1
    new = np.ones(len(at), bool)
    new[1:] = (np.diff(at) > length) | (np.diff(row) > 0)
    first = np.flatnonzero(new)
    last = np.append(first[1:], len(at))[:len(first)] - 1
    base = (table.column("place").to_numpy() >> _BITS)[row[first]] - offsets[row[first]]
    return pa.RecordBatch.from_arrays([table.column("key").combine_chunks().take(pa.array(row[first])), pa.array(at[first] + base), pa.array(at[last] + base + length)],
                                      names=["key", "start", "end"])


def _compared(places: DataFrame, length: int) -> DataFrame:
    """(key, start, end) of windows that others with the same anchor repeat."""
    schema = f"key {places.schema['key'].dataType.simpleString()}, start long, end long"

    def repeats(table: pa.Table) -> pa.RecordBatch:
        raw, offsets = _joined(table)
        sizes, core, start = np.diff(offsets), table.column("core").to_numpy().view(np.uint64), table.column("place").to_numpy() >> _BITS
        # Where surroundings in one text overlap, each window counts once.
        key = table.column("key").combine_chunks()
        same = (core[1:] == core[:-1]) & pa.compute.equal(key[1:], key[:-1]).to_numpy(zero_copy_only=False)
        known = np.append(0, np.where(same, np.maximum(start[:-1] + sizes[:-1] - length + 1 - start[1:], 0), 0))
        fits = np.zeros(len(raw) + 1, np.int8)
        starts = offsets[:-1] + known
        np.add.at(fits, starts, 1)
        np.add.at(fits, np.maximum(offsets[1:] - length + 1, starts), -1)
        at = np.flatnonzero(np.cumsum(fits[:-1], dtype=np.int8))
        names = _Hashes(raw).all(length)[at]
        if core[0] != core[-1]:
            names = mix64(names ^ core[np.searchsorted(offsets, at, "right") - 1])
        again = np.sort(names)
        again = np.unique(again[1:][again[1:] == again[:-1]])
        if not len(again):
            return _spans(table, offsets, at[:0], length)
        found = [p[again[np.minimum(np.searchsorted(again, n), len(again) - 1)] == n]
                 for p, n in ((at[k:k + _SHARE], names[k:k + _SHARE]) for k in range(0, len(at), _SHARE))]
        return _spans(table, offsets, np.concatenate(found), length)

    def shares(table: pa.Table, last: bool) -> Iterator[pa.Table]:
        """``table`` in parts of about _SHARE bytes that keep anchors whole; the
        last anchor may go on in the next batch."""
        core = table.column("core").to_numpy()
        edges = np.flatnonzero(np.append(np.append(True, core[1:] != core[:-1]), last))
        filled = np.append(0, np.cumsum(pa.compute.binary_length(table.column("bytes")).to_numpy()))[edges]
        at = 0
        while at < len(edges) - 1:
            stop = max(at + 1, int(np.searchsorted(filled, filled[at] + _SHARE, "right")) - 1)
            yield table.slice(edges[at], edges[stop] - edges[at])
            at = stop
        yield table.slice(edges[-1])

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rest = None
        for batch in batches:
            table = pa.Table.from_batches([batch])
            *whole, rest = shares(table if rest is None else pa.concat_tables([rest, table]), False)
            yield from map(repeats, whole)
        if rest is not None:
            yield from map(repeats, [*shares(rest, True)][:-1])

    return places.repartition("core").sortWithinPartitions("core", "key", "place").mapInArrow(compare, schema)


def _counted(places: DataFrame, length: int) -> DataFrame:
    """The same for anchors with too many surroundings for one task."""
    schema = f"key {places.schema['key'].dataType.simpleString()}, start long, a long, b long"

    def windows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            raw, offsets = _joined(pa.Table.from_batches([batch]))
            at = np.flatnonzero(np.arange(len(raw)) + length <= np.repeat(offsets[1:], np.diff(offsets)))
            row = np.searchsorted(offsets, at, "right") - 1
            start = (batch.column("place").to_numpy() >> _BITS)[row] + at - offsets[row]
            names = [pa.array(_Hashes(raw, k).all(length)[at].view(np.int64)) for k in (0, 1)]
            yield pa.RecordBatch.from_arrays([batch.column("key").take(pa.array(row)), pa.array(start), *names], names=["key", "start", "a", "b"])

    # Anchors share windows, which count once for each place.
    each = places.mapInArrow(windows, schema)
    again = each.groupBy("a", "b").agg(F.min(F.struct("key", "start")).alias("x"), F.max(F.struct("key", "start")).alias("y"))
    return each.join(again.where("x != y").select("a", "b"), ["a", "b"]).select("key", "start", (F.col("start") + length).alias("end"))


def repeated_spans(docs: DataFrame, key: str = "doc_id", text: str = "text", length: int = 200, most: int = 20_000) -> DataFrame:
    """(key, start, end): spans in bytes of the UTF-8 texts, which overlap and
    together cover all that a repeated string of ``length`` bytes covers.

    Up to ``most`` different surroundings of an anchor are compared in one
    task; more are counted across tasks, with the same result."""
    if not 2 <= length <= 512:
        raise ValueError("length must be from 2 to 512 bytes")
    docs = docs.select(F.col(key).alias("key"), F.col(text).alias("text")).where("key is not null")
    places = _places(docs, length)
    cores = places.groupBy("core").agg(F.count(F.lit(1)).alias("n")).where("n > 1").select("core")
    shared = stored(places.join(cores, "core"))
    kinds = stored(shared.groupBy("core", "whole").agg(
        F.count(F.lit(1)).alias("times"), F.max_by("key", "place").alias("key"), F.max("place").alias("place")))
    start, end = F.shiftright("place", _BITS), F.shiftright("place", _BITS) + F.col("place") % (1 << _BITS)
    sure = shared.join(kinds.where("times > 1").select("core", "whole"), ["core", "whole"]).select("key", start.alias("start"), end.alias("end"))
    mixed = kinds.groupBy("core").agg(F.count(F.lit(1)).alias("kinds")).where("kinds > 1")
    edges = kinds.join(mixed, "core")
    near = _surroundings(docs, edges.select("key", "place", "core", F.least("kinds", F.lit(most + 1)).alias("times")))
    near = stored(near)
    return sure.unionByName(_compared(near.where(F.col("times") <= most), length)).unionByName(_counted(near.where(F.col("times") > most), length))


_CUT = StructType().add("kept", "binary").add("removed", ArrayType(StructType().add("start", "long").add("end", "long"))).add("size", "long")


@F.arrow_udf(_CUT)
def _freed(data: pa.Array, spans: pa.Array) -> pa.Array:
    """Each text without its spans, these joined where they touch, and its size."""
    out = []
    for packed, found in zip(data, spans):
        text = _loose(packed.as_py()) if packed.is_valid else b""
        runs, left, done = [], [], 0
        if found.is_valid:
            start, end = (found.values.field(k).to_numpy() for k in ("start", "end"))
            order = np.argsort(start, kind="stable")
            start, reach = start[order], np.maximum.accumulate(end[order])
            first = np.flatnonzero(np.append(True, start[1:] > reach[:-1]))
            runs = list(zip(start[first].tolist(), np.minimum(reach[np.append(first[1:], len(start)) - 1], len(text)).tolist()))
        for a, b in runs:
            left.append(text[done:a])
            done = b
        out.append({"kept": b"".join([*left, text[done:]]), "removed": [{"start": a, "end": b} for a, b in runs], "size": len(text)})
    return pa.array(out, to_arrow_type(_CUT))


def remove_repeats(docs: DataFrame, key: str = "doc_id", text: str = "text", length: int = 200, most: int = 20_000) -> DataFrame:
    """``docs`` without ``text``, and with ``kept`` (the UTF-8 bytes that stay),
    ``removed`` (start, end of each run of bytes that went) and ``size``.

    A byte goes if a string of ``length`` bytes covers it that also starts
    somewhere else, in the same text or another.  All copies go, the first too.
    Matches never cross texts.  A null text counts as empty.  ``key`` should be
    unique: rows that share one share their removed places, and rows without
    one stay whole.  Columns with the names of the new ones are replaced.
    """
    columns = [c for c in keep_columns(docs, ["kept", "removed", "size"]) if c != text]
    spans = repeated_spans(docs, key, text, length, most).groupBy("key").agg(F.collect_set(F.struct("start", "end")).alias("_spans"))
    packed = docs.select(*columns, _squeezed(text).alias("_data")).join(spans.withColumnRenamed("key", "_key"), F.col(key) == F.col("_key"), "left")
    return packed.select(*columns, _freed("_data", "_spans").alias("_out")).select(*columns, "_out.*")


def documents_without_long_repeats(spark: SparkSession, data_dir: str) -> DataFrame:
    """All documents without the strings of 200 bytes that occur twice."""
    found = remove_repeats(read_corpus(spark, data_dir, "documents").select("doc_id", "text"))
    return found.select("doc_id", F.col("size").alias("n_bytes"), (F.col("size") - F.length("kept")).alias("n_removed"),
                        F.size("removed").cast("long").alias("n_spans"), F.sha2("kept", 256).alias("kept_sha256"))
