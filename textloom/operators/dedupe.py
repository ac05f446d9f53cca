"""Keep one row per key from a feed with copies and redeliveries."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def first_per_key(df: DataFrame, keys, order: str, latest: bool = False) -> DataFrame:
    """One row per ``keys``: the row with the smallest ``order`` value, or the
    largest if ``latest``.  Rows tied on keys and order must be identical.

    This is a windowed ``row_number() = 1``: one hash shuffle on the key (no
    key is hot in a feed's id column), and Spark adds a map-side group limit.
    Columns that later steps do not use are pruned before the shuffle, and the
    output stays hash-partitioned by the key, so a later ``groupBy`` that
    includes the key needs no further exchange.
    """
    keys = [keys] if isinstance(keys, str) else list(keys)
    o = F.col(order).desc() if latest else F.col(order).asc()
    w = Window.partitionBy(*keys).orderBy(o)
    return df.withColumn("_row", F.row_number().over(w)).where(F.col("_row") == 1).drop("_row")


def earliest_reviews(reviews: DataFrame) -> DataFrame:
    """One row per ``review_id``: its earliest-ingested row."""
    return first_per_key(reviews, "review_id", "ingested_at")


def latest_posts(posts: DataFrame) -> DataFrame:
    """One row per ``post_id``: its most recently collected row."""
    return first_per_key(posts, "post_id", "collected_at", latest=True)
