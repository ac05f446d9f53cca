"""Top-k per group and dense, gap-free numbering of whole tables.

``top_k`` uses a ranking window with a row limit, which Spark turns into a
map-side group limit: a hot group sends at most k rows per input partition
through the shuffle.

``with_row_number`` numbers a whole table 0..n-1 (or from any start) in a
given order without funnelling it through one task: the table is
range-partitioned on the order (a hot group spans several ranges), sorted
within partitions, numbered locally, checkpointed once so the numbering is
stable, and shifted by the row counts of the earlier partitions.  The offset
table has one row per partition, so broadcasting it is bounded by the
partition count, not the data.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from textloom.session import ensure_checkpoint_dir

# monotonically_increasing_id() holds the partition index in the upper 31 bits
# and the row number within the partition in the lower 33 bits.
_ROW_BITS = 33
_ROW_MASK = (1 << _ROW_BITS) - 1


def _cols(order) -> list[Column]:
    return [F.col(c) if isinstance(c, str) else c for c in order]


def top_k(df: DataFrame, k: int, order, by=(), rank: str = "rank") -> DataFrame:
    """The first ``k`` rows of every ``by`` group in ``order`` (a total order
    should be given; add a tie-break), numbered 1..k in ``rank``."""
    by = [by] if isinstance(by, str) else list(by)
    w = Window.partitionBy(*by).orderBy(*_cols(order)) if by else Window.orderBy(*_cols(order))
    return df.withColumn(rank, F.row_number().over(w)).where(F.col(rank) <= k)


def with_row_number(df: DataFrame, order, out: str = "row_number", start: int = 1, partitions: int | None = None) -> DataFrame:
    """Number all rows ``start, start+1, ...`` in ``order``, densely.

    Rows tied on ``order`` get distinct numbers in an arbitrary order.
    """
    spark = df.sparkSession
    ensure_checkpoint_dir(spark)
    order_cols = _cols(order)
    ranged = df.repartitionByRange(partitions, *order_cols) if partitions else df.repartitionByRange(*order_cols)
    numbered = (
        ranged.sortWithinPartitions(*order_cols)
        .withColumn("_mid", F.monotonically_increasing_id())
        .checkpoint(eager=True)
    )
    part = F.shiftrightunsigned(F.col("_mid"), _ROW_BITS)
    counts = numbered.groupBy(part.alias("_part")).agg(F.count(F.lit(1)).alias("_n"))
    offsets = counts.select(
        "_part",
        F.coalesce(
            F.sum("_n").over(Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)),
            F.lit(0),
        ).alias("_offset"),
    )
    return (
        numbered.join(F.broadcast(offsets), part == F.col("_part"))
        .withColumn(out, F.col("_offset") + F.col("_mid").bitwiseAND(F.lit(_ROW_MASK)) + F.lit(start))
        .drop("_mid", "_part", "_offset")
    )


def with_group_row_number(df: DataFrame, by, order, out: str, global_out: str | None = None, start: int = 0) -> DataFrame:
    """Number rows densely within each ``by`` group (and, if asked, over the
    whole table ordered by ``by`` then ``order``).

    The per-group number is the global number minus the group's first global
    number; that minimum comes from a partially aggregated ``groupBy``, so a
    hot group is never gathered into one task.
    """
    by = [by] if isinstance(by, str) else list(by)
    g = "_global_seq" if global_out is None else global_out
    numbered = with_row_number(df, [*by, *order], out=g, start=start)
    firsts = numbered.groupBy(*by).agg(F.min(g).alias("_first"))
    out_df = numbered.join(firsts, by, "inner").withColumn(out, F.col(g) - F.col("_first") + F.lit(start)).drop("_first")
    if global_out is None:
        out_df = out_df.drop(g)
    return out_df
