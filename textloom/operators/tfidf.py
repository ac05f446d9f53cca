"""TF-IDF over a long (document, term, weight) table.

Terms stay text (no hashing, so no collisions), and IDF is fitted for any
number of groups in one aggregation:  idf = ln((m + 1) / (d + 1)) with m the
group's documents and d those containing the term.

``tfidf_vectors`` makes the same weights as one row per document, for searches
over large tables, where a row for each term of each document takes much disk.
There, terms are 64-bit hashes.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DoubleType, LongType, StructType

from textloom.functions.text import explode_counts
from textloom.session import output_root
from textloom.sources.store import write_version

# Documents of a block are weighted together: 2 to the power of this many.
BLOCK_BITS = 14


def term_frequencies(docs: DataFrame, ids, terms: str, keep=()) -> DataFrame:
    """(ids..., keep..., term, tf): occurrences of each term in each document.
    ``docs`` has one row per document."""
    ids = [ids] if isinstance(ids, str) else list(ids)
    return explode_counts(docs, terms, "term", "tf", keep=[*ids, *keep])


def fit_idf(docs: DataFrame, tf: DataFrame, by=()) -> DataFrame:
    """(by..., term, d, m, idf) from the documents that count (``docs``, one
    row per document with its ``by`` columns) and their term table ``tf``."""
    by = [by] if isinstance(by, str) else list(by)
    d = tf.groupBy(*by, "term").agg(F.count(F.lit(1)).alias("d"))
    if by:
        m = docs.groupBy(*by).agg(F.count(F.lit(1)).alias("m"))
        joined = d.join(m, by, "inner")
    else:
        # One corpus: m is a single number, computed once.
        joined = d.withColumn("m", F.lit(docs.count()).cast("long"))
    return joined.withColumn("idf", F.log((F.col("m") + 1) / (F.col("d") + 1)))


def apply_idf(tf: DataFrame, idf: DataFrame, by=()) -> DataFrame:
    """Add ``weight = tf * idf`` (not normalised) to the term table."""
    by = [by] if isinstance(by, str) else list(by)
    return tf.join(idf.select(*by, "term", "idf"), [*by, "term"], "inner").withColumn("weight", F.col("tf") * F.col("idf"))


def tfidf_vectors(docs: DataFrame, id: str, terms: str, by: str | None = None) -> DataFrame:
    """(columns of ``docs`` but ``terms``, terms, weights): the hashed terms of
    each document in rising order, and weights that make it one unit long.
    Documents without a length disappear.

    Documents are sorted by group into blocks.  Only the distinct terms of each
    block are counted across blocks and sent back to it."""
    spark = docs.sparkSession
    told = [c for c in docs.columns if c != terms]
    owner = F.xxhash64(by) if by else F.lit(0).cast("long")
    hashed = (docs.where(F.col(by).isNotNull()) if by else docs).select(
        *told, owner.alias("_owner"), F.transform(terms, lambda t: F.xxhash64(t)).alias("terms"))
    placed = hashed.repartitionByRange("_owner", id).sortWithinPartitions("_owner", id).withColumn(
        "_block", F.shiftright(F.monotonically_increasing_id(), BLOCK_BITS))
    placed = spark.read.parquet(write_version(placed, output_root(spark), "placed_terms"))

    # A null stands for the document itself, so that its count is m.
    seen = placed.select("_block", "_owner", F.explode(F.array_append(F.array_distinct("terms"), F.lit(None).cast("long"))).alias("term"))
    seen = seen.groupBy("_block", "_owner", "term").agg(F.count(F.lit(1)).alias("d"))
    total = seen.groupBy("_owner", "term").agg(F.sum("d").alias("d"), F.collect_list("_block").alias("_blocks"))
    counts = total.select(F.explode("_blocks").alias("_block"), "_owner", "term", "d")

    schema = StructType([hashed.schema[c] for c in told]).add("terms", ArrayType(LongType())).add("weights", ArrayType(DoubleType()))

    def weigh(block: pa.Table, counts: pa.Table) -> pa.Table:
        block, counts = block.combine_chunks(), counts.combine_chunks()
        lists = block["terms"].combine_chunks()
        owner = block["_owner"].to_numpy().view(np.uint64)
        row = np.repeat(np.arange(len(block)), pa.compute.list_value_length(lists).to_numpy())
        term = lists.flatten().to_numpy().view(np.int64)
        order = np.lexsort((term, row))
        row, term = row[order], term[order]
        first = np.flatnonzero(np.append(True, (row[1:] != row[:-1]) | (term[1:] != term[:-1]))[:len(row)])
        tf = np.diff(np.append(first, len(row)))
        row, term = row[first], term[first]

        whole = counts["term"].is_null().to_numpy()
        of, d = counts["_owner"].to_numpy().view(np.uint64), counts["d"].to_numpy()
        m = _looked_up(of[whole], d[whole], owner)[row]
        mix = np.uint64(0x9E3779B97F4A7C15)
        names = counts["term"].filter(pa.array(~whole)).to_numpy().view(np.uint64)
        weight = tf * np.log((m + 1) / (_looked_up(of[~whole] * mix ^ names, d[~whole], owner[row] * mix ^ term.view(np.uint64)) + 1))

        row, term, weight = (x[weight != 0] for x in (row, term, weight))
        sizes = np.bincount(row, minlength=len(block))
        kept = np.flatnonzero(sizes)
        starts = np.append(0, np.cumsum(sizes[kept]))
        if len(kept):
            weight = weight / np.repeat(np.sqrt(np.add.reduceat(weight * weight, starts[:-1])), sizes[kept])
        starts = pa.array(starts, pa.int32())
        return pa.table([*(block[c].take(pa.array(kept)) for c in told), pa.ListArray.from_arrays(starts, pa.array(term)),
                         pa.ListArray.from_arrays(starts, pa.array(weight))], names=[*told, "terms", "weights"])

    return placed.groupBy("_block").cogroup(counts.groupBy("_block")).applyInArrow(weigh, schema)


def _looked_up(keys: np.ndarray, values: np.ndarray, wanted: np.ndarray) -> np.ndarray:
    order = np.argsort(keys)
    return values[order[np.searchsorted(keys[order], wanted)]]
