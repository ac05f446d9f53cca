"""Analyses written in SQL, which a caller can replace by their own."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from textloom.functions.sqlfunctions import offer_tables, register_text_functions
from textloom.functions.sqltext import LATEST_POSTS, clean_sql, ngrams_sql, terms_sql, tokens_sql
from textloom.functions.text import POST_PUNCTUATION
from textloom.plans.posts import load_posts

# The ten most frequent trigrams in posts with each hashtag.
HASHTAG_PHRASES = """
WITH tokens AS (
    SELECT post_id, text_tokens(clean_text(text, '!,?."')) AS tokens FROM posts
), phrases AS (
    SELECT marked_tokens(tokens, '#') AS tags, token_phrases(significant_tokens(tokens), 3) AS phrases FROM tokens
), counted AS (
    SELECT tag, phrase, count(*) AS times FROM phrases LATERAL VIEW explode(tags) AS tag LATERAL VIEW explode(phrases) AS phrase
    GROUP BY tag, phrase
), ranked AS (
    SELECT tag, CAST(row_number() OVER (PARTITION BY tag ORDER BY times DESC, phrase) AS INT) AS rank, phrase, times FROM counted
)
SELECT * FROM ranked WHERE rank <= 10
"""


def mine_posts(spark: SparkSession, data_dir: str, statement: str) -> DataFrame:
    """The result of a SQL statement over ``posts``, one row per post, that may
    call the text functions."""
    register_text_functions(spark)
    offer_tables(posts=load_posts(spark, data_dir))
    return spark.sql(statement)


def hashtag_phrases(spark: SparkSession, data_dir: str, statement: str = HASHTAG_PHRASES) -> DataFrame:
    """What posts with each hashtag say: their ten most frequent trigrams."""
    return mine_posts(spark, data_dir, statement)


# ---------------------------------------------------------------- reference SQL (DuckDB)

_TOKENS = tokens_sql(clean_sql("text", POST_PUNCTUATION))

HASHTAG_PHRASES_SQL = (
    f"WITH p AS ({LATEST_POSTS}), t AS (SELECT post_id, {_TOKENS} AS tok, {terms_sql(_TOKENS)} AS terms FROM p WHERE text IS NOT NULL), "
    f"o AS (SELECT post_id, unnest({ngrams_sql('terms', 3)}) AS phrase FROM t), "
    "h AS (SELECT DISTINCT post_id, tag FROM (SELECT post_id, unnest(tok) AS tag FROM t) WHERE starts_with(tag, '#') AND length(tag) > 1), "
    "c AS (SELECT tag, phrase, count(*) AS times FROM h JOIN o USING (post_id) GROUP BY ALL), "
    "k AS (SELECT *, row_number() OVER (PARTITION BY tag ORDER BY times DESC, phrase) AS rank FROM c) "
    "SELECT tag, CAST(rank AS INTEGER) AS rank, phrase, times FROM k WHERE rank <= 10"
)
