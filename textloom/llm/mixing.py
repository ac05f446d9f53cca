"""Mix sources to target weights along a curriculum that changes over time.

Every source has a schedule: its weight in equal slices of the training run.
The integral of the schedule is the source's share of all training words; no
source is read more than ``max_passes`` times, and what it cannot deliver is
shared among the others by weight.

Within a source, documents queue up in seeded random order.  A document that
starts after ``d`` words of its source's queue is due when the source's
cumulative demand reaches ``d``; inverting that demand gives its position in
the run, between 0 and 1.  Sorting by position by range gives the training
order.

Queue offsets come from two levels of prefix sums, over random buckets of a
source and within a bucket, so a source that holds most documents is spread
over as many tasks as its size needs.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from textloom.llm.tables import count_words, keep_columns, maps_as_entries, read_corpus, stored

BUCKET_DOCS = 1000


def repeating_curriculum(weights: Sequence[float] = (5, 2, 1), slices: int = 8, tilt: float = 0.5) -> Callable[[DataFrame], DataFrame]:
    """Schedules for sources in code-point order (null last), whose mean
    weights are ``weights``, repeating.  The first of them fades by ``tilt``
    from start to end, the last one grows by as much, the rest lie between."""
    last = max(len(weights) - 1, 1)

    def schedule(k: int) -> Column:
        lean = tilt * (1 - 2 * k / last)
        steps = [weights[k] * (1 + lean * (1 - 2 * (i + 0.5) / slices)) for i in range(slices)]
        return F.array(*[F.lit(float(x)) for x in steps])

    def add(sources: DataFrame) -> DataFrame:
        rank = F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last())) - 1
        kinds = F.array(*[schedule(k) for k in range(len(weights))])
        return sources.withColumn("schedule", F.get(kinds, F.pmod(rank, F.lit(len(weights)))))

    return add


def source_targets(sources: DataFrame, max_passes: int = 3) -> DataFrame:
    """Add ``target`` to (source, source_size, schedule): words to take.

    All targets add up to all sizes.  Sources are filled in order of how soon
    they reach their limit, so that the common level per unit of weight is the
    highest one found along that order.  The table has one row per source.
    """
    w = F.aggregate("schedule", F.lit(0.0), lambda s, x: s + x) / F.size("schedule")
    limit = F.col("source_size").cast("double") * max_passes
    order = Window.orderBy(F.col("_limit") / F.col("_w"), F.col("source").asc_nulls_last())
    before = order.rowsBetween(Window.unboundedPreceding, -1)
    after = order.rowsBetween(0, Window.unboundedFollowing)
    everything = Window.partitionBy()
    level = (F.sum("source_size").over(everything) - F.coalesce(F.sum("_limit").over(before), F.lit(0.0))) / F.sum("_w").over(after)
    return (
        sources.withColumn("_w", w).withColumn("_limit", limit).withColumn("_level", level)
        .withColumn("target", F.least("_limit", F.max("_level").over(everything) * F.col("_w")))
        .drop("_w", "_limit", "_level")
    )


def _position(part: Column, schedule: Column) -> Column:
    """When a source with ``schedule`` has delivered ``part`` of its words."""
    total = F.aggregate(schedule, F.lit(0.0), lambda s, x: s + x)
    walked = F.aggregate(
        schedule,
        F.struct((part * total).alias("left"), F.lit(0.0).alias("at")),
        lambda s, x: F.when(s["left"] <= 0, s).otherwise(
            F.struct((s["left"] - x).alias("left"), (s["at"] + F.when(x > 0, F.least(s["left"] / x, F.lit(1.0))).otherwise(1.0)).alias("at"))),
    )
    return walked["at"] / F.size(schedule)


def mix_sources(
    docs: DataFrame,
    curriculum: Callable[[DataFrame], DataFrame] | None = None,
    size: Column | None = None,
    source: str = "source",
    key: str = "doc_id",
    max_passes: int = 3,
    seed: int = 17,
) -> DataFrame:
    """All rows of ``docs`` with ``size`` (words), ``source_size``, ``target``
    (both of the row's source), ``taken`` (words the mix takes, repeats
    counted) and ``positions``: for each time that the row is read, ascending,
    its place between 0 and 1 in the run.

    Rows not taken stay with ``taken`` 0 and no positions.  A null source is a
    source like any other; a null text has size 0 and is never taken.  The row
    where a source reaches its target counts only up to it.  Rows of equal key
    queue up by their content, so that reruns agree.  Columns of ``docs`` that
    clash with an added name are replaced.
    """
    docs, restore = maps_as_entries(docs)
    added = ["size", "source_size", "target", "taken", "positions"]
    size = count_words(F.col("text")) if size is None else size
    buckets = max(1, math.ceil(docs.count() / BUCKET_DOCS))
    queued = docs.select(
        F.struct(*keep_columns(docs, added)).alias("_row"), F.col(source).alias("source"), size.alias("size"),
        # Never null, so that the window and the join below share one shuffle.
        F.coalesce(F.concat(F.lit("="), F.col(source).cast("string")), F.lit("")).alias("_of"),
        F.xxhash64(F.lit(seed), F.col(key)).alias("_draw"),
    ).withColumn("_bucket", F.pmod(F.col("_draw"), F.lit(buckets)))
    sums = stored(queued.groupBy("source", "_of", "_bucket").agg(F.sum("size").alias("_words")))
    sources = sums.groupBy("source").agg(F.sum("_words").alias("source_size"))
    sources = source_targets((curriculum or repeating_curriculum())(sources), max_passes)
    earlier = Window.partitionBy("source").orderBy("_bucket").rowsBetween(Window.unboundedPreceding, -1)
    starts = sums.withColumn("_start", F.coalesce(F.sum("_words").over(earlier), F.lit(0))).drop("_words").alias("b").join(
        sources.alias("s"), F.col("b.source").eqNullSafe(F.col("s.source"))).select("b.*", "source_size", "target", "schedule")
    ahead = Window.partitionBy("_of", "_bucket").orderBy("_draw", F.xxhash64("_row")).rowsBetween(Window.unboundedPreceding, -1)
    queued = queued.withColumn("_ahead", F.coalesce(F.sum("size").over(ahead), F.lit(0)))
    placed = queued.join(starts.drop("source"), ["_of", "_bucket"])
    first = F.col("_start") + F.col("_ahead")
    offsets = F.transform(F.sequence(F.lit(0), F.lit(max_passes - 1)), lambda k: first + k * F.col("source_size"))
    due = F.filter(offsets, lambda d: (F.col("size") > 0) & (d + 1 <= F.col("target")))
    taken = F.aggregate("_due", F.lit(0).cast("long"), lambda s, d: s + F.least(F.col("size"), F.floor(F.col("target") - d)))
    return restore(
        placed.select("_row", "size", "source_size", "target", "schedule", due.alias("_due"))
        .withColumn("taken", taken)
        .select("_row.*", "size", "source_size", "target", "taken",
                F.transform("_due", lambda d: _position(d / F.col("target"), F.col("schedule"))).alias("positions"))
    )


def training_order(mixed: DataFrame) -> DataFrame:
    """One row for each time that a document is read, sorted by ``position``
    over range partitions."""
    return mixed.select("*", F.explode("positions").alias("position")).drop("positions").orderBy("position")


def document_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many words the training mix takes of every document, and when."""
    mixed = mix_sources(read_corpus(spark, data_dir, "documents")).orderBy(F.get("positions", F.lit(0)), "doc_id")
    return mixed.select("doc_id", count_words(F.col("text")).alias("size"), "source_size", "target", "taken", "positions")
