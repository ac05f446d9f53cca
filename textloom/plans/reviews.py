"""Review analyses: rating profile, sentiment labels and phrase mining.

Every analysis starts from one row per ``review_id`` (its earliest-ingested
row) and runs as one grouped plan, whatever the number of labels, ratings or
products involved.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from textloom.functions.labels import is_positive, is_valid_rating
from textloom.functions.sqltext import EARLIEST_REVIEWS, clean_sql, is_positive_sql, ngrams_sql, terms_sql, tokens_sql
from textloom.functions.text import REVIEW_PUNCTUATION, explode_array, explode_counts, with_phrase_features
from textloom.operators.dedupe import earliest_reviews
from textloom.operators.ranking import top_k, with_row_number
from textloom.session import output_root
from textloom.sources.store import write_version
from textloom.sources.tables import read_table


def load_reviews(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per review, read with the declared schema."""
    return earliest_reviews(read_table(spark, data_dir, "product_reviews"))


def review_features(reviews: DataFrame, n: int | None = 3) -> DataFrame:
    """Add ``clean_review``, ``tokens``, ``significant_tokens`` and ``ngrams``."""
    return with_phrase_features(
        reviews, "review", REVIEW_PUNCTUATION, n,
        clean_col="clean_review", tokens_col="tokens", terms_col="significant_tokens", ngrams_col="ngrams",
    )


def labelled(reviews: DataFrame) -> DataFrame:
    return reviews.withColumn("is_positive", is_positive("rating"))


def phrase_occurrences(reviews: DataFrame, n: int = 3, keep=("is_positive",), position: str | None = None) -> DataFrame:
    """One row per n-gram occurrence, with the ``keep`` columns."""
    feats = review_features(reviews.select("review_id", "review", *[c for c in keep if c != "review_id"]), n)
    return explode_array(feats, "ngrams", "ngram", keep=["review_id", *[c for c in keep if c != "review_id"]], position=position)


def count_phrases(occurrences: DataFrame, by=()) -> DataFrame:
    """Occurrences of each n-gram within each ``by`` group."""
    return occurrences.groupBy(*by, "ngram").agg(F.count(F.lit(1)).alias("count"))


def ranked_phrases(counts: DataFrame) -> DataFrame:
    """All phrases with ``rank`` 1.. by count descending, then phrase."""
    out = with_row_number(counts, [F.col("count").desc(), F.col("ngram").asc()], out="rank")
    return out.select("ngram", "count", F.col("rank").cast("int").alias("rank"))


# ---------------------------------------------------------------- profiles

def rating_histogram(reviews: DataFrame) -> DataFrame:
    """Reviews per rating value (NaN, 0.0 and null are values of their own;
    the null row counts 0 because the column is counted), ranked by count."""
    hist = reviews.groupBy("rating").agg(F.count("rating").alias("count"))
    out = with_row_number(hist, [F.col("count").desc(), F.col("rating").asc_nulls_last()], out="rank")
    return out.select("rating", "count", F.col("rank").cast("int").alias("rank"))


def rating_stats(reviews: DataFrame) -> DataFrame:
    """n, mean, sample stddev, min and max over non-null, non-NaN ratings."""
    r = F.col("rating")
    rated = reviews.where(r.isNotNull() & ~F.isnan(r))
    return rated.agg(
        F.count(r).alias("n"),
        F.avg(r).alias("mean"),
        F.stddev_samp(r).alias("stddev"),
        F.min(r).alias("min"),
        F.max(r).alias("max"),
    )


def rating_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Histogram of review ratings, most frequent first."""
    return rating_histogram(load_reviews(spark, data_dir).select("rating"))


def rating_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count, mean, sample standard deviation, minimum and maximum of ratings."""
    return rating_stats(load_reviews(spark, data_dir).select("rating"))


def labelled_reviews(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reviews with ``is_positive``: rating >= 4; NaN is negative; null stays null."""
    reviews = load_reviews(spark, data_dir)
    return labelled(reviews).select("review_id", "product_id", "reviewer_id", "rating", "review", "is_positive")


# ---------------------------------------------------------------- text stages

def clean_review_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reviews with the sentence punctuation ``! , ? .`` deleted."""
    feats = review_features(load_reviews(spark, data_dir).select("review_id", "review"), None)
    return feats.select("review_id", "clean_review")


def review_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cleaned reviews split into lower-case tokens at whitespace."""
    feats = review_features(load_reviews(spark, data_dir).select("review_id", "review"), None)
    return feats.select("review_id", "tokens")


def build_review_phrase_features(reviews: DataFrame) -> DataFrame:
    feats = review_features(reviews.select("review_id", "review"), 3)
    return feats.select("review_id", "clean_review", "tokens", "significant_tokens", "ngrams")


def review_phrase_features(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Per review: cleaned text, tokens, significant tokens and trigrams.

    The table is written as a new version under the output root so that
    later jobs can reuse it; the written version is returned.
    """
    feats = build_review_phrase_features(load_reviews(spark, data_dir))
    path = write_version(feats, output_root(spark, out_dir), "review_phrase_features")
    return spark.read.parquet(path)


def labelled_phrases(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per trigram occurrence with its 1-based position and the
    review's label."""
    reviews = labelled(load_reviews(spark, data_dir))
    occ = phrase_occurrences(reviews, 3, keep=("is_positive",), position="position")
    return occ.select("review_id", "position", "is_positive", "ngram")


# ---------------------------------------------------------------- phrase counts

def label_phrase_counts(reviews: DataFrame, n: int = 3) -> DataFrame:
    """(is_positive, ngram, count) for both labels; null labels give no rows."""
    occ = phrase_occurrences(labelled(reviews).where(F.col("is_positive").isNotNull()), n)
    return count_phrases(occ, ["is_positive"])


def positive_review_phrases(spark: SparkSession, data_dir: str) -> DataFrame:
    """All trigrams of positive reviews, most frequent first, with ``rank``."""
    reviews = labelled(load_reviews(spark, data_dir)).where(F.col("is_positive"))
    return ranked_phrases(count_phrases(phrase_occurrences(reviews, 3, keep=())))


def negative_review_phrases(spark: SparkSession, data_dir: str) -> DataFrame:
    """All trigrams of negative reviews, most frequent first, with ``rank``."""
    reviews = labelled(load_reviews(spark, data_dir)).where(~F.col("is_positive"))
    return ranked_phrases(count_phrases(phrase_occurrences(reviews, 3, keep=())))


def phrases_by_rating(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trigram occurrences for each valid star rating."""
    reviews = load_reviews(spark, data_dir).where(is_valid_rating("rating"))
    return count_phrases(phrase_occurrences(reviews, 3, keep=("rating",)), ["rating"])


def bigram_phrases_by_label(spark: SparkSession, data_dir: str) -> DataFrame:
    """Two-word phrase counts in positive and negative reviews."""
    return label_phrase_counts(load_reviews(spark, data_dir), 2)


def phrase_review_frequency_by_label(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per label and trigram: reviews containing it and total occurrences.

    Counting inside each review first turns the distinct count into a plain
    count.
    """
    reviews = labelled(load_reviews(spark, data_dir)).where(F.col("is_positive").isNotNull())
    feats = review_features(reviews.select("review", "is_positive"), 3)
    per_review = explode_counts(feats, "ngrams", "ngram", "times", keep=["is_positive"])
    return per_review.groupBy("is_positive", "ngram").agg(
        F.count(F.lit(1)).alias("n_reviews"), F.sum("times").cast("long").alias("count")
    )


def top_phrases_per_product_label(spark: SparkSession, data_dir: str, k: int = 10) -> DataFrame:
    """The ``k`` most frequent trigrams of every product's positive and
    negative reviews."""
    reviews = labelled(load_reviews(spark, data_dir)).where(F.col("is_positive").isNotNull())
    counts = count_phrases(phrase_occurrences(reviews, 3, keep=("product_id", "is_positive")), ["product_id", "is_positive"])
    ranked = top_k(counts, k, [F.col("count").desc(), F.col("ngram").asc()], by=["product_id", "is_positive"])
    return ranked.select("product_id", "is_positive", F.col("rank").cast("int").alias("rank"), "ngram", "count")


# ---------------------------------------------------------------- approximate top phrases

def approx_label_top_phrases(occurrences: DataFrame, k: int = 100, tracked: int = 50_000) -> DataFrame:
    """Approximate ``k`` most frequent phrases per label.

    A frequent-items sketch of bounded memory per label is built in every task
    and merged.  A count is off by at most about 3.5 / ``tracked`` of the
    label's occurrences.
    """
    sketched = occurrences.groupBy("is_positive").agg(F.expr(f"approx_top_k(ngram, {k}, {tracked})").alias("best"))
    return sketched.select("is_positive", F.inline("best").alias("ngram", "count"))


def approx_top_phrases_by_label(spark: SparkSession, data_dir: str, k: int = 100) -> DataFrame:
    """Approximate 100 most frequent trigrams of each sentiment label."""
    reviews = labelled(load_reviews(spark, data_dir)).where(F.col("is_positive").isNotNull())
    return approx_label_top_phrases(phrase_occurrences(reviews, 3), k)


# ---------------------------------------------------------------- reference SQL (DuckDB)

_REVIEW_TERMS = terms_sql(tokens_sql(clean_sql("review", REVIEW_PUNCTUATION)))


def _review_ngrams_cte(n: int) -> str:
    return (
        f"WITH r AS ({EARLIEST_REVIEWS}), "
        f"g AS (SELECT review_id, product_id, rating, {is_positive_sql()} AS is_positive, "
        f"{ngrams_sql(_REVIEW_TERMS, n)} AS ngrams FROM r WHERE review IS NOT NULL), "
        f"o AS (SELECT review_id, product_id, rating, is_positive, unnest(ngrams) AS ngram FROM g) "
    )


RATING_DISTRIBUTION_SQL = (
    f"WITH r AS ({EARLIEST_REVIEWS}), h AS (SELECT rating, count(rating) AS count FROM r GROUP BY rating) "
    "SELECT rating, count, CAST(row_number() OVER (ORDER BY count DESC, rating ASC NULLS LAST) AS INTEGER) AS rank FROM h"
)

RATING_SUMMARY_SQL = (
    f"WITH r AS ({EARLIEST_REVIEWS}) SELECT count(rating) AS n, avg(rating) AS mean, stddev_samp(rating) AS stddev, "
    "min(rating) AS min, max(rating) AS max FROM r WHERE rating IS NOT NULL AND NOT isnan(rating)"
)

LABELLED_REVIEWS_SQL = (
    f"WITH r AS ({EARLIEST_REVIEWS}) SELECT review_id, product_id, reviewer_id, rating, review, "
    f"{is_positive_sql()} AS is_positive FROM r"
)

CLEAN_REVIEW_TEXT_SQL = (
    f"WITH r AS ({EARLIEST_REVIEWS}) SELECT review_id, {clean_sql('review', REVIEW_PUNCTUATION)} AS clean_review FROM r"
)

REVIEW_TOKENS_SQL = (
    f"WITH r AS ({EARLIEST_REVIEWS}) SELECT review_id, "
    f"{tokens_sql(clean_sql('review', REVIEW_PUNCTUATION))} AS tokens FROM r"
)

POSITIVE_REVIEW_PHRASES_SQL = (
    _review_ngrams_cte(3)
    + ", c AS (SELECT ngram, count(*) AS count FROM o WHERE is_positive GROUP BY ngram) "
    "SELECT ngram, count, CAST(row_number() OVER (ORDER BY count DESC, ngram) AS INTEGER) AS rank FROM c"
)

NEGATIVE_REVIEW_PHRASES_SQL = (
    _review_ngrams_cte(3)
    + ", c AS (SELECT ngram, count(*) AS count FROM o WHERE NOT is_positive GROUP BY ngram) "
    "SELECT ngram, count, CAST(row_number() OVER (ORDER BY count DESC, ngram) AS INTEGER) AS rank FROM c"
)

LABEL_PHRASE_COUNTS_SQL = (
    _review_ngrams_cte(3)
    + "SELECT is_positive, ngram, count(*) AS count FROM o WHERE is_positive IS NOT NULL GROUP BY ALL"
)

BIGRAM_PHRASES_BY_LABEL_SQL = (
    _review_ngrams_cte(2)
    + "SELECT is_positive, ngram, count(*) AS count FROM o WHERE is_positive IS NOT NULL GROUP BY ALL"
)

PHRASES_BY_RATING_SQL = (
    _review_ngrams_cte(3)
    + "SELECT rating, ngram, count(*) AS count FROM o WHERE rating IN (1, 2, 3, 4, 5) GROUP BY ALL"
)

PHRASE_REVIEW_FREQUENCY_BY_LABEL_SQL = (
    _review_ngrams_cte(3)
    + "SELECT is_positive, ngram, count(DISTINCT review_id) AS n_reviews, count(*) AS count "
    "FROM o WHERE is_positive IS NOT NULL GROUP BY ALL"
)

LABELLED_PHRASES_SQL = (
    f"WITH r AS ({EARLIEST_REVIEWS}), "
    f"g AS (SELECT review_id, {is_positive_sql()} AS is_positive, {ngrams_sql(_REVIEW_TERMS, 3)} AS ngrams "
    "FROM r WHERE review IS NOT NULL) "
    "SELECT review_id, CAST(generate_subscripts(ngrams, 1) AS INTEGER) AS position, is_positive, unnest(ngrams) AS ngram FROM g"
)

TOP_PHRASES_PER_PRODUCT_LABEL_SQL = (
    _review_ngrams_cte(3)
    + ", c AS (SELECT product_id, is_positive, ngram, count(*) AS count FROM o WHERE is_positive IS NOT NULL GROUP BY ALL), "
    "k AS (SELECT *, row_number() OVER (PARTITION BY product_id, is_positive ORDER BY count DESC, ngram) AS rank FROM c) "
    "SELECT product_id, is_positive, CAST(rank AS INTEGER) AS rank, ngram, count FROM k WHERE rank <= 10"
)
