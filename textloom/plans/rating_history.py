"""How the average rating of every product developed, month by month."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from textloom.operators.dedupe import earliest_reviews
from textloom.plans.edited_reviews import normalized_edits
from textloom.sources.tables import read_table

_DAY = 86_400_000_000  # microseconds


def utc_month(time: Column) -> Column:
    """First day of a timestamp's month in UTC, whatever the session's zone."""
    return F.trunc(F.date_from_unix_date(F.floor(F.unix_micros(time) / _DAY).cast("int")), "month")


def rating_history(reviews: DataFrame, edits: DataFrame) -> DataFrame:
    """(product_id, month, n_reviews, n_rated, mean_rating) at the end of every
    month in which a product got a review, an edit or a deletion.

    ``reviews`` has one row per review_id.  A review adds to a month only what
    changed in it, so a product's history is a running sum over its months and
    no review is repeated for the months that it lasts.  Edits of unknown
    reviews, and those that neither update nor delete, are ignored.  Only
    ratings from 1 to 5 stars enter the mean.
    """
    delivered = reviews.select("review_id", "product_id", utc_month(F.col("review_time")).alias("month"), F.col("rating").alias("first_rating"), F.lit(True).alias("posted"))
    changes = normalized_edits(edits).where(F.col("op").isin("update", "delete")).select(
        "review_id", utc_month(F.col("changed_at")).alias("month"), (F.col("op") == "delete").alias("deleted"),
        F.when((F.col("op") == "update") & F.col("rating").isNotNull(), F.struct("changed_at", "edit_id", "rating")).alias("update"))
    known = changes.join(delivered.select("review_id", "product_id", "first_rating"), "review_id")
    months = delivered.unionByName(known, allowMissingColumns=True).groupBy("review_id", "product_id", "month").agg(
        F.first("first_rating").alias("first_rating"), F.max("posted").alias("posted"), F.max("deleted").alias("deleted"), F.max("update").alias("update"))

    of_review = Window.partitionBy("review_id").orderBy("month")
    so_far = of_review.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    rating = F.coalesce(F.max("update").over(so_far)["rating"], F.col("first_rating"))
    counts = F.coalesce(F.max("posted").over(so_far), F.lit(False)) & ~F.coalesce(F.max("deleted").over(so_far), F.lit(False))
    states = months.select("review_id", "product_id", "month", counts.alias("counts"), rating.alias("rating"))
    rated = F.col("counts") & F.coalesce(F.col("rating").isin(1.0, 2.0, 3.0, 4.0, 5.0), F.lit(False))
    states = states.select("review_id", "product_id", "month", F.col("counts").cast("long").alias("n_reviews"), rated.cast("long").alias("n_rated"),
                           F.when(rated, F.col("rating").cast("long")).otherwise(0).alias("stars"))
    totals = ["n_reviews", "n_rated", "stars"]
    steps = states.select("product_id", "month", *[(F.col(c) - F.lag(c, 1, 0).over(of_review)).alias(c) for c in totals])
    of_product = Window.partitionBy("product_id").orderBy("month").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    summed = steps.groupBy("product_id", "month").agg(*[F.sum(c).alias(c) for c in totals])
    return summed.select("product_id", "month", *[F.sum(c).over(of_product).alias(c) for c in totals]).select(
        "product_id", "month", "n_reviews", "n_rated", F.when(F.col("n_rated") > 0, F.col("stars") / F.col("n_rated")).alias("mean_rating"))


def product_rating_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Number and mean of each product's ratings at the end of every month in
    which they changed, so that a drop in quality shows when it happened."""
    return rating_history(earliest_reviews(read_table(spark, data_dir, "product_reviews")), read_table(spark, data_dir, "review_edits"))


# ---------------------------------------------------------------- reference SQL (DuckDB)

PRODUCT_RATING_HISTORY_SQL = """
WITH b AS (SELECT * FROM product_reviews QUALIFY row_number() OVER (PARTITION BY review_id ORDER BY ingested_at) = 1),
e AS (SELECT DISTINCT edit_id, review_id, lower(trim(op)) AS op, rating, changed_at FROM review_edits
      WHERE lower(trim(op)) IN ('update', 'delete')),
m AS (SELECT product_id, date_trunc('month', review_time)::DATE AS month FROM b
      UNION SELECT product_id, date_trunc('month', changed_at)::DATE FROM e JOIN b USING (review_id)),
s AS (SELECT m.product_id, m.month, b.review_id, b.rating AS own,
             bool_or(coalesce(e.op = 'delete', false)) AS deleted,
             arg_max(e.rating, (e.changed_at, e.edit_id)) FILTER (e.op = 'update' AND e.rating IS NOT NULL) AS changed
      FROM m JOIN b ON b.product_id = m.product_id AND b.review_time < m.month + INTERVAL 1 MONTH
      LEFT JOIN e ON e.review_id = b.review_id AND e.changed_at < m.month + INTERVAL 1 MONTH
      GROUP BY ALL),
r AS (SELECT product_id, month, coalesce(changed, own) AS rating FROM s WHERE NOT deleted)
SELECT m.product_id, m.month, count(r.product_id) AS n_reviews, count(*) FILTER (r.rating IN (1, 2, 3, 4, 5)) AS n_rated,
       avg(r.rating) FILTER (r.rating IN (1, 2, 3, 4, 5)) AS mean_rating
FROM m LEFT JOIN r ON r.product_id = m.product_id AND r.month = m.month GROUP BY m.product_id, m.month
"""
