"""Product and reviewer analyses over the review feed and the catalogue.

One product can hold a large share of all reviews, so every join to the
catalogue happens after the reviews are aggregated per product: the hot key
is reduced to one row before it meets a shuffle.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from textloom.functions.labels import is_blank, is_valid_rating
from textloom.functions.sqltext import EARLIEST_REVIEWS
from textloom.operators.ranking import top_k
from textloom.plans.reviews import load_reviews
from textloom.sources.tables import read_table


def _valid(col: str = "rating"):
    return is_valid_rating(col)


def product_rating_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per reviewed product: catalogue title and category, review counts,
    mean and sample stddev of valid ratings and the share of 4 and 5 stars."""
    reviews = load_reviews(spark, data_dir)
    r = F.when(_valid(), F.col("rating"))
    per_product = reviews.groupBy("product_id").agg(
        F.count(F.lit(1)).alias("n_reviews"),
        F.count(r).alias("n_rated"),
        F.avg(r).alias("mean"),
        F.stddev_samp(r).alias("stddev"),
        F.avg(F.when(_valid(), (F.col("rating") >= 4).cast("double"))).alias("positive_share"),
    )
    catalogue = read_table(spark, data_dir, "products").select("product_id", "title", "category")
    out = per_product.join(catalogue, "product_id", "left")
    return out.select("product_id", "title", "category", "n_reviews", "n_rated", "mean", "stddev", "positive_share")


def _rated_per_product(spark: SparkSession, data_dir: str) -> DataFrame:
    reviews = load_reviews(spark, data_dir).where(_valid())
    return reviews.groupBy("product_id", "rating").agg(F.count(F.lit(1)).alias("count"))


def category_rating_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reviews per category and valid star rating (unknown products: null)."""
    catalogue = read_table(spark, data_dir, "products").select("product_id", "category")
    per_product = _rated_per_product(spark, data_dir).join(catalogue, "product_id", "left")
    return per_product.groupBy("category", "rating").agg(F.sum("count").cast("long").alias("count"))


def top_products_per_category(spark: SparkSession, data_dir: str, k: int = 5) -> DataFrame:
    """The ``k`` most reviewed products of every category."""
    counts = load_reviews(spark, data_dir).groupBy("product_id").agg(F.count(F.lit(1)).alias("n_reviews"))
    catalogue = read_table(spark, data_dir, "products").select("product_id", "category")
    ranked = top_k(counts.join(catalogue, "product_id"), k,
                   [F.col("n_reviews").desc(), F.col("product_id").asc()], by="category")
    return ranked.select("category", F.col("rank").cast("int").alias("rank"), "product_id", "n_reviews")


def reviewer_activity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per named reviewer: reviews, distinct products, mean valid rating,
    first and last review time.  Distinct products are counted exactly by
    grouping on (reviewer, product) first, which also pre-aggregates."""
    reviews = load_reviews(spark, data_dir).where(F.col("reviewer_id").isNotNull())
    r = F.when(_valid(), F.col("rating"))
    pairs = reviews.groupBy("reviewer_id", "product_id").agg(
        F.count(F.lit(1)).alias("n"), F.sum(r).alias("rating_sum"), F.count(r).alias("n_rated"),
        F.min("review_time").alias("first_review"), F.max("review_time").alias("last_review"),
    )
    return pairs.groupBy("reviewer_id").agg(
        F.sum("n").cast("long").alias("n_reviews"),
        F.count(F.lit(1)).alias("n_products"),
        (F.sum("rating_sum") / F.sum("n_rated")).alias("mean_rating"),
        F.min("first_review").alias("first_review"),
        F.max("last_review").alias("last_review"),
    )


def most_helpful_reviews_per_product(spark: SparkSession, data_dir: str, k: int = 3) -> DataFrame:
    """The ``k`` reviews with most helpful votes for every product."""
    reviews = load_reviews(spark, data_dir).select("product_id", "review_id", "helpful_votes", "total_votes", "rating")
    ranked = top_k(reviews, k, [F.col("helpful_votes").desc_nulls_last(), F.col("review_id").asc()], by="product_id")
    return ranked.select("product_id", F.col("rank").cast("int").alias("rank"), "review_id", "helpful_votes", "total_votes", "rating")


def duplicate_texts(reviews: DataFrame, min_reviews: int = 2) -> DataFrame:
    """Texts used word for word by at least ``min_reviews`` reviews.

    A 64-bit hash of each text is counted first (narrow rows, partial
    aggregation), and only reviews whose hash repeats are grouped by their
    full text, so unique texts never cross a shuffle keyed on the text.
    """
    texts = reviews.where(~is_blank("review")).select(
        "review", "reviewer_id", "product_id", "review_time", F.xxhash64("review").alias("_h"))
    repeated = texts.groupBy("_h").agg(F.count(F.lit(1)).alias("_n")).where(F.col("_n") >= min_reviews).select("_h")
    candidates = texts.join(repeated, "_h", "left_semi")
    grouped = candidates.groupBy("review").agg(
        F.count(F.lit(1)).alias("n_reviews"),
        F.countDistinct("reviewer_id").alias("n_reviewers"),
        F.countDistinct("product_id").alias("n_products"),
        F.min("review_time").alias("first_review"),
    )
    return grouped.where(F.col("n_reviews") >= min_reviews)


def duplicate_review_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Review texts posted under two or more review ids."""
    return duplicate_texts(load_reviews(spark, data_dir))


def approx_distinct_reviewers_per_product(spark: SparkSession, data_dir: str, rsd: float = 0.02) -> DataFrame:
    """Estimated distinct named reviewers per product (HyperLogLog++)."""
    reviews = load_reviews(spark, data_dir)
    return reviews.groupBy("product_id").agg(F.approx_count_distinct("reviewer_id", rsd).cast("long").alias("reviewers"))


def approx_rating_quantiles_per_category(spark: SparkSession, data_dir: str) -> DataFrame:
    """Median and 90th percentile of valid ratings per category.

    Both are read from the category's five rating counts, so they are exact and
    no single review meets the catalogue.
    """
    counts = category_rating_histogram(spark, data_dir)
    upward = Window.partitionBy("category").orderBy("rating")
    ranked = counts.withColumn("upto", F.sum("count").over(upward)).withColumn("n", F.sum("count").over(Window.partitionBy("category")))

    def quantile(percent: int) -> Column:
        return F.min(F.when(F.col("upto") * 100 >= F.col("n") * percent, F.col("rating")))

    return ranked.groupBy("category").agg(F.max("n").alias("n"), quantile(50).alias("median"), quantile(90).alias("p90"))


# ---------------------------------------------------------------- reference SQL (DuckDB)

_VALID = "rating IN (1, 2, 3, 4, 5)"

PRODUCT_RATING_PROFILE_SQL = (
    f"WITH r AS ({EARLIEST_REVIEWS}), a AS (SELECT product_id, count(*) AS n_reviews, "
    f"count(CASE WHEN {_VALID} THEN rating END) AS n_rated, avg(CASE WHEN {_VALID} THEN rating END) AS mean, "
    f"stddev_samp(CASE WHEN {_VALID} THEN rating END) AS stddev, "
    f"avg(CASE WHEN {_VALID} THEN CAST(rating >= 4 AS DOUBLE) END) AS positive_share FROM r GROUP BY product_id) "
    "SELECT a.product_id, p.title, p.category, n_reviews, n_rated, mean, stddev, positive_share "
    "FROM a LEFT JOIN products p USING (product_id)"
)

CATEGORY_RATING_HISTOGRAM_SQL = (
    f"WITH r AS ({EARLIEST_REVIEWS}) SELECT p.category, r.rating, count(*) AS count FROM r "
    f"LEFT JOIN products p USING (product_id) WHERE r.{_VALID} GROUP BY ALL"
)

TOP_PRODUCTS_PER_CATEGORY_SQL = (
    f"WITH r AS ({EARLIEST_REVIEWS}), c AS (SELECT product_id, count(*) AS n_reviews FROM r GROUP BY product_id), "
    "k AS (SELECT p.category, c.product_id, n_reviews, row_number() OVER (PARTITION BY p.category "
    "ORDER BY n_reviews DESC, c.product_id) AS rank FROM c JOIN products p USING (product_id)) "
    "SELECT category, CAST(rank AS INTEGER) AS rank, product_id, n_reviews FROM k WHERE rank <= 5"
)

REVIEWER_ACTIVITY_SQL = (
    f"WITH r AS ({EARLIEST_REVIEWS}) SELECT reviewer_id, count(*) AS n_reviews, count(DISTINCT product_id) AS n_products, "
    f"avg(CASE WHEN {_VALID} THEN rating END) AS mean_rating, min(review_time) AS first_review, "
    "max(review_time) AS last_review FROM r WHERE reviewer_id IS NOT NULL GROUP BY reviewer_id"
)

MOST_HELPFUL_REVIEWS_PER_PRODUCT_SQL = (
    f"WITH r AS ({EARLIEST_REVIEWS}), k AS (SELECT *, row_number() OVER (PARTITION BY product_id "
    "ORDER BY helpful_votes DESC NULLS LAST, review_id) AS rank FROM r) "
    "SELECT product_id, CAST(rank AS INTEGER) AS rank, review_id, helpful_votes, total_votes, rating FROM k WHERE rank <= 3"
)

DUPLICATE_REVIEW_TEXTS_SQL = (
    f"WITH r AS ({EARLIEST_REVIEWS}) SELECT review, count(*) AS n_reviews, count(DISTINCT reviewer_id) AS n_reviewers, "
    "count(DISTINCT product_id) AS n_products, min(review_time) AS first_review FROM r "
    "WHERE review IS NOT NULL AND NOT regexp_full_match(review, '[\\x00-\\x20]*') GROUP BY review HAVING count(*) >= 2"
)
