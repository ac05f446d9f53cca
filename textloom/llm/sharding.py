"""Two-pass external shuffle of a table into shards.

Pass one scatters rows over buckets by a seeded hash; a bucket is small enough
to be held in memory.  Pass two puts each bucket into random order with
Spark's ``shuffle`` function, a seeded Fisher-Yates shuffle.  Buckets laid end
to end number all rows in random order, and row ``i`` goes to shard ``i mod n``
at slot ``i div n``: row counts of shards differ by one at most.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from textloom.llm.tables import keep_columns, maps_as_entries, read_corpus


def shuffle_into_shards(
    rows: DataFrame, shards: int = 16, size: Column | None = None, seed: int = 29,
    bucket_bytes: int = 16 << 20, bucket_rows: int = 8192,
) -> DataFrame:
    """``rows`` with ``shard`` (0 to ``shards`` - 1) and ``slot`` (from 0
    without gaps in each shard), in random order that depends on the rows and
    ``seed`` alone.

    ``size`` estimates a row's bytes.  Buckets follow from the sizes and count
    of all rows.  Nulls and repeated rows are rows like others; exact repeats
    fall into one bucket.  Columns called shard or slot are replaced.
    """
    rows, restore = maps_as_entries(rows)
    columns = keep_columns(rows, ["shard", "slot"])
    size = F.lit(100) if size is None else size
    packed = rows.select(F.struct(*columns).alias("row"), size.cast("long").alias("bytes"))
    whole = packed.agg(F.count(F.lit(1)).alias("n"), F.coalesce(F.sum("bytes"), F.lit(0)).alias("b")).first()
    buckets = max(1, math.ceil(whole["b"] / bucket_bytes), math.ceil(whole["n"] / bucket_rows))
    scattered = packed.select("row", F.pmod(F.xxhash64(F.lit(seed), "row"), F.lit(buckets)).alias("bucket"))
    first = F.sum("n").over(Window.orderBy("bucket").rowsBetween(Window.unboundedPreceding, -1))
    offsets = scattered.groupBy("bucket").agg(F.count(F.lit(1)).alias("n")).select("bucket", F.coalesce(first, F.lit(0)).alias("first"))
    # A fixed partition count and sorted buckets and rows make the seeded
    # shuffle come out the same when a lost task runs again.
    gathered = (
        scattered.repartition(buckets, "bucket").groupBy("bucket").agg(F.array_sort(F.collect_list("row")).alias("rows"))
        .sortWithinPartitions("bucket")
    )
    shuffled = gathered.select("bucket", F.posexplode(F.shuffle("rows", F.lit(seed))).alias("at", "row"))
    numbered = shuffled.join(offsets, "bucket").select("row", (F.col("first") + F.col("at")).alias("i"))
    return restore(numbered.select("row.*", F.pmod("i", F.lit(shards)).cast("int").alias("shard"), F.floor(F.col("i") / shards).cast("long").alias("slot")))


def write_shards(sharded: DataFrame, path: str) -> None:
    """Write one folder per shard, with rows in slot order over its files."""
    sharded.repartitionByRange("shard", "slot").sortWithinPartitions("shard", "slot").write.partitionBy("shard").parquet(path)


def document_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """The shard and slot of every document, for 16 shards of equal row counts."""
    text = F.coalesce("text", F.lit(""))
    sharded = shuffle_into_shards(read_corpus(spark, data_dir, "documents"), size=F.octet_length(text) + 64)
    return sharded.select(
        "doc_id", (F.octet_length(text) + 1).cast("long").alias("size"), F.crc32(text).alias("text_crc32"),
        F.lit("rows").alias("law"), "shard", "slot", F.lit(None).cast("int").alias("grown_shard"))
