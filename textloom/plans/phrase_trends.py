"""Phrases that set texts apart: positive from negative reviews, and one week
of an author's posts from the week before."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from textloom.functions.sqltext import LATEST_POSTS, clean_sql, ngrams_sql, terms_sql, tokens_sql
from textloom.functions.text import POST_PUNCTUATION
from textloom.operators.ranking import top_k
from textloom.plans.posts import load_posts, post_phrases
from textloom.plans.reviews import LABEL_PHRASE_COUNTS_SQL, labelled, load_reviews, phrase_occurrences


def log_likelihood(a: Column, b: Column, all_a: Column, all_b: Column) -> Column:
    """How surprising it is to see something ``a`` times among ``all_a`` and
    ``b`` times among ``all_b`` if both sides use it alike; 0 if they do."""
    expected = (a + b) / (all_a + all_b)
    part = lambda n, whole: F.when(n > 0, n * F.log(n / (whole * expected))).otherwise(0.0)
    return 2 * (part(a, all_a) + part(b, all_b))


def distinctive_phrases(occurrences: DataFrame) -> DataFrame:
    """Score each n-gram of (is_positive, ngram) by how much it belongs to one
    label; ``is_positive`` names the label, null where both use it alike."""
    counts = occurrences.groupBy("ngram").agg(
        F.count_if("is_positive").alias("n_positive"), F.count_if(~F.col("is_positive")).alias("n_negative"))
    total = lambda c: counts.agg(F.coalesce(F.sum(c), F.lit(0))).scalar()
    scored = counts.withColumns({"_a": total("n_positive"), "_b": total("n_negative")})
    # Products of counts can exceed a long.
    times = lambda x, y: F.col(x).cast("decimal(19,0)") * F.col(y).cast("decimal(19,0)")
    left, right = times("n_positive", "_b"), times("n_negative", "_a")
    score = log_likelihood(*map(F.col, ("n_positive", "n_negative", "_a", "_b")))
    return scored.select("ngram", "n_positive", "n_negative", (F.round(score, 3) + 0.0).alias("score"),
                         F.when(left > right, True).when(left < right, False).alias("is_positive"))


def distinctive_review_phrases(spark: SparkSession, data_dir: str) -> DataFrame:
    """What makes a review positive or negative, trigram by trigram."""
    return distinctive_phrases(phrase_occurrences(labelled(load_reviews(spark, data_dir)).where("is_positive IS NOT NULL"), 3))


def week_of(time: Column) -> Column:
    """The Monday on or before the date that a text begins with, or null."""
    day = F.when(time.rlike(r"^\d{4}-\d{2}-\d{2}"), F.substring(time, 1, 10).try_cast("date"))
    return F.trunc(day, "week")


def rising_phrases(posts: DataFrame, k: int = 10, n: int = 3) -> DataFrame:
    """Per author and week, the ``k`` n-grams whose count rose most since the
    calendar week before; one without posts counts as 0."""
    dated = posts.withColumn("week", week_of(F.col("time"))).where("week IS NOT NULL")
    counts = post_phrases(dated, n, keep=("handle", "week")).groupBy("handle", "week", "phrase").agg(F.count(F.lit(1)).alias("times"))
    before = Window.partitionBy("handle", "phrase").orderBy("week")
    last = F.when(F.lag("week").over(before) == F.date_sub("week", 7), F.lag("times").over(before))
    risen = counts.withColumn("rise", F.col("times") - F.coalesce(last, F.lit(0))).where("rise > 0")
    best = top_k(risen, k, [F.col("rise").desc(), F.col("phrase").asc()], by=["handle", "week"])
    return best.select("handle", "week", F.col("rank").cast("int").alias("rank"), "phrase", "times", "rise")


def rising_phrases_by_week(spark: SparkSession, data_dir: str) -> DataFrame:
    """How every author's message shifts from week to week."""
    return rising_phrases(load_posts(spark, data_dir))


# ---------------------------------------------------------------- reference SQL (DuckDB)

DISTINCTIVE_REVIEW_PHRASES_SQL = (
    f"WITH c AS ({LABEL_PHRASE_COUNTS_SQL}), t AS (SELECT ngram, coalesce(sum(count) FILTER (is_positive), 0) AS a, "
    "coalesce(sum(count) FILTER (NOT is_positive), 0) AS b FROM c GROUP BY ngram), "
    "s AS (SELECT *, sum(a) OVER () AS ta, sum(b) OVER () AS tb FROM t) "
    "SELECT ngram, CAST(a AS BIGINT) AS n_positive, CAST(b AS BIGINT) AS n_negative, "
    "round(2 * (CASE WHEN a > 0 THEN a * ln(a / (ta * ((a + b) / (ta + tb)))) ELSE 0 END "
    "+ CASE WHEN b > 0 THEN b * ln(b / (tb * ((a + b) / (ta + tb)))) ELSE 0 END), 3) AS score, "
    "CASE WHEN a * tb > b * ta THEN true WHEN a * tb < b * ta THEN false END AS is_positive FROM s"
)

RISING_PHRASES_BY_WEEK_SQL = (
    f"WITH p AS ({LATEST_POSTS}), d AS (SELECT handle, text, CAST(date_trunc('week', try_cast(time[1:10] AS DATE)) AS DATE) AS week FROM p), "
    f"o AS (SELECT handle, week, unnest({ngrams_sql(terms_sql(tokens_sql(clean_sql('text', POST_PUNCTUATION))), 3)}) AS phrase "
    "FROM d WHERE week IS NOT NULL AND text IS NOT NULL), "
    "c AS (SELECT handle, week, phrase, count(*) AS times FROM o GROUP BY ALL), "
    "r AS (SELECT c.*, c.times - coalesce(b.times, 0) AS rise FROM c LEFT JOIN c b ON b.handle = c.handle AND b.phrase = c.phrase AND b.week = c.week - 7), "
    "k AS (SELECT *, row_number() OVER (PARTITION BY handle, week ORDER BY rise DESC, phrase) AS rank FROM r WHERE rise > 0) "
    "SELECT handle, week, CAST(rank AS INTEGER) AS rank, phrase, times, rise FROM k WHERE rank <= 10"
)
