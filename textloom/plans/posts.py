"""Post analyses: engagement per author, top posts, phrases, hashtags,
mentions and reposts.

Posts arrive re-collected with grown counts, so every analysis starts from
one row per ``post_id``: its most recently collected row.  Per-author results
are one grouped plan for all authors; top-k lists use a ranking window with a
group limit, so a campaign account with a large share of all posts sends only
k rows per input partition through the shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from textloom.functions.labels import popularity
from textloom.functions.sqltext import LATEST_POSTS, clean_sql, ngrams_sql, terms_sql, tokens_sql
from textloom.functions.text import POST_PUNCTUATION, explode_array, prefixed_tokens, with_phrase_features
from textloom.operators.dedupe import latest_posts
from textloom.operators.ranking import top_k, with_group_row_number, with_row_number
from textloom.session import output_root
from textloom.sources.store import write_version
from textloom.sources.tables import read_table


def load_posts(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per post, read with the declared schema."""
    return latest_posts(read_table(spark, data_dir, "social_posts"))


def post_features(posts: DataFrame, n: int | None = 3) -> DataFrame:
    """Add ``clean_post``, ``tokens``, ``significant_tokens`` and ``ngrams``."""
    return with_phrase_features(
        posts, "text", POST_PUNCTUATION, n,
        clean_col="clean_post", tokens_col="tokens", terms_col="significant_tokens", ngrams_col="ngrams",
    )


def post_phrases(posts: DataFrame, n: int = 3, keep=("handle",)) -> DataFrame:
    feats = post_features(posts.select("post_id", "text", *keep), n)
    return explode_array(feats, "ngrams", "phrase", keep=["post_id", *keep])


def campaign_handles(accounts: DataFrame) -> DataFrame:
    return accounts.where(F.col("account_group") == "campaign").select("handle")


# ---------------------------------------------------------------- snapshot and engagement

def posts_latest_snapshot(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """One current row per post, written as a new version of ``posts_snapshot``."""
    path = write_version(load_posts(spark, data_dir), output_root(spark, out_dir), "posts_snapshot")
    return spark.read.parquet(path)


def engagement(posts: DataFrame) -> DataFrame:
    """Mean reposts, mean likes and post count per author over original posts."""
    originals = posts.where(F.col("is_retweet") == "False")
    return originals.groupBy("handle").agg(
        F.avg("retweet_count").alias("avg_retweets"),
        F.avg("favorite_count").alias("avg_favorites"),
        F.count(F.lit(1)).alias("n_posts"),
    )


def author_engagement(spark: SparkSession, data_dir: str) -> DataFrame:
    return engagement(load_posts(spark, data_dir))


def post_popularity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Likes plus reposts of every post, as a 64-bit sum."""
    posts = load_posts(spark, data_dir)
    return posts.select("post_id", "handle", popularity("favorite_count", "retweet_count").alias("popularity"))


def top_posts(posts: DataFrame, k: int = 5) -> DataFrame:
    scored = posts.select("handle", "post_id", F.col("text").alias("tweet"),
                          popularity("favorite_count", "retweet_count").alias("popularity"))
    best = top_k(scored, k, [F.col("popularity").desc_nulls_last(), F.col("post_id").asc()], by="handle")
    return best.select("handle", F.col("rank").cast("int").alias("rank"), "post_id", "tweet", "popularity")


def top_posts_per_author(spark: SparkSession, data_dir: str, k: int = 5) -> DataFrame:
    """The ``k`` most popular posts of every author (reposts included)."""
    return top_posts(load_posts(spark, data_dir), k)


def post_engagement_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """n, mean, sample stddev, min and max of repost and like counts, one
    row per metric, from a single pass."""
    posts = load_posts(spark, data_dir)
    stats = []
    for m in ("retweet_count", "favorite_count"):
        c = F.col(m).cast("double")
        stats += [F.count(c).alias(f"{m}_n"), F.avg(c).alias(f"{m}_mean"), F.stddev_samp(c).alias(f"{m}_stddev"),
                  F.min(c).alias(f"{m}_min"), F.max(c).alias(f"{m}_max")]
    wide = posts.agg(*stats)
    return wide.select(F.inline(F.array(*[
        F.struct(F.lit(m).alias("metric"), F.col(f"{m}_n").alias("n"), F.col(f"{m}_mean").alias("mean"),
                 F.col(f"{m}_stddev").alias("stddev"), F.col(f"{m}_min").alias("min"), F.col(f"{m}_max").alias("max"))
        for m in ("retweet_count", "favorite_count")
    ])))


# ---------------------------------------------------------------- text

def clean_post_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """Posts with ``! , ? .`` and the ASCII double quote deleted."""
    feats = post_features(load_posts(spark, data_dir).select("post_id", "text"), None)
    return feats.select("post_id", "clean_post")


def author_top_phrases(posts: DataFrame, k: int = 10, n: int = 3) -> DataFrame:
    counts = post_phrases(posts, n).groupBy("handle", "phrase").agg(F.count(F.lit(1)).alias("times"))
    best = top_k(counts, k, [F.col("times").desc(), F.col("phrase").asc()], by="handle")
    return best.select("handle", F.col("rank").cast("int").alias("rank"), "phrase", "times")


def top_phrases_per_author(spark: SparkSession, data_dir: str, k: int = 10) -> DataFrame:
    """The ``k`` most frequent trigrams of every author."""
    return author_top_phrases(load_posts(spark, data_dir), k)


def _top_tokens(posts: DataFrame, prefix: str, out: str, k: int) -> DataFrame:
    feats = post_features(posts.select("post_id", "handle", "text"), None)
    tagged = feats.select("handle", F.explode_outer(prefixed_tokens("tokens", prefix)).alias(out)).where(F.col(out).isNotNull())
    counts = tagged.groupBy("handle", out).agg(F.count(F.lit(1)).alias("times"))
    best = top_k(counts, k, [F.col("times").desc(), F.col(out).asc()], by="handle")
    return best.select("handle", F.col("rank").cast("int").alias("rank"), out, "times")


def top_hashtags_per_author(spark: SparkSession, data_dir: str, k: int = 10) -> DataFrame:
    """The ``k`` most used hashtags of every author; case is folded."""
    return _top_tokens(load_posts(spark, data_dir), "#", "tag", k)


def top_mentions_per_author(spark: SparkSession, data_dir: str, k: int = 10) -> DataFrame:
    """The ``k`` accounts each author mentions most (lower-cased, with '@')."""
    return _top_tokens(load_posts(spark, data_dir), "@", "mention", k)


def top_reposted_authors(spark: SparkSession, data_dir: str, k: int = 5) -> DataFrame:
    """The ``k`` authors each account reposts most often."""
    posts = load_posts(spark, data_dir)
    reposts = posts.where((F.col("is_retweet") == "True") & F.col("original_author").isNotNull())
    counts = reposts.groupBy("handle", "original_author").agg(F.count(F.lit(1)).alias("reposts"))
    best = top_k(counts, k, [F.col("reposts").desc(), F.col("original_author").asc()], by="handle")
    return best.select("handle", F.col("rank").cast("int").alias("rank"), "original_author", "reposts")


def author_vocabulary_size(spark: SparkSession, data_dir: str) -> DataFrame:
    """Posts, term occurrences, distinct terms and distinct trigrams per author.

    Distinct counts are exact: distinct (author, term) pairs are formed by a
    shuffle on the pair, then counted per author with partial aggregation.
    """
    posts = load_posts(spark, data_dir).select("post_id", "handle", "text")
    feats = post_features(posts, 3)
    totals = feats.groupBy("handle").agg(
        F.count(F.lit(1)).alias("n_posts"),
        F.coalesce(F.sum(F.when(F.col("significant_tokens").isNotNull(), F.size("significant_tokens"))), F.lit(0)).cast("long").alias("n_terms"),
    )
    terms = explode_array(feats, "significant_tokens", "term", keep=["handle"]).distinct()
    n_terms = terms.groupBy("handle").agg(F.count(F.lit(1)).alias("distinct_terms"))
    grams = explode_array(feats, "ngrams", "phrase", keep=["handle"]).distinct()
    n_grams = grams.groupBy("handle").agg(F.count(F.lit(1)).alias("distinct_trigrams"))
    out = totals.join(n_terms, "handle", "left").join(n_grams, "handle", "left")
    return out.select(
        "handle", "n_posts", "n_terms",
        F.coalesce("distinct_terms", F.lit(0)).alias("distinct_terms"),
        F.coalesce("distinct_trigrams", F.lit(0)).alias("distinct_trigrams"),
    )


def shared_phrases_across_authors(spark: SparkSession, data_dir: str, min_authors: int = 2) -> DataFrame:
    """Trigrams used by at least two campaign accounts, with how many of
    them use it and how often."""
    posts = load_posts(spark, data_dir)
    campaign = posts.join(campaign_handles(read_table(spark, data_dir, "accounts")), "handle", "left_semi")
    per_author = post_phrases(campaign).groupBy("phrase", "handle").agg(F.count(F.lit(1)).alias("times"))
    shared = per_author.groupBy("phrase").agg(F.count(F.lit(1)).alias("n_authors"), F.sum("times").cast("long").alias("times"))
    return shared.where(F.col("n_authors") >= min_authors)


def approx_distinct_phrases_per_author(spark: SparkSession, data_dir: str, rsd: float = 0.02) -> DataFrame:
    """Estimated distinct trigrams per author (HyperLogLog++ sketches, merged
    map-side, so no author's phrases are gathered in one place)."""
    feats = post_features(load_posts(spark, data_dir).select("post_id", "handle", "text"), 3)
    occ = feats.select("handle", F.explode_outer("ngrams").alias("phrase"))
    return occ.groupBy("handle").agg(F.approx_count_distinct("phrase", rsd).cast("long").alias("phrases"))


# ---------------------------------------------------------------- ids and unions

def dense_post_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Dense 0-based numbers within each author (by post_id) and over all
    posts (by handle, then post_id)."""
    posts = load_posts(spark, data_dir).select("post_id", "handle")
    out = with_group_row_number(posts, "handle", ["post_id"], out="author_seq", global_out="global_seq", start=0)
    return out.select("post_id", "handle", "author_seq", "global_seq")


def tag_union(tables: dict[str, DataFrame], out: str) -> DataFrame:
    """Union all of several tables, each tagged with a constant column."""
    tagged = [df.withColumn(out, F.lit(tag)) for tag, df in tables.items()]
    result = tagged[0]
    for df in tagged[1:]:
        result = result.unionByName(df)
    return result


def tagged_campaign_posts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every row of the campaign accounts' posts (repeats kept), tagged with
    its author, with one running id ordered by author, post and collection time."""
    posts = read_table(spark, data_dir, "social_posts")
    campaign = posts.join(campaign_handles(read_table(spark, data_dir, "accounts")), "handle", "left_semi")
    rows = campaign.select(F.col("handle").alias("candidate"), "post_id", F.col("text").alias("tweet"), "time", "collected_at")
    numbered = with_row_number(rows, ["candidate", "post_id", "collected_at"], out="id", start=0)
    return numbered.select("id", "candidate", "post_id", "tweet", "time")


# ---------------------------------------------------------------- reference SQL (DuckDB)

_POST_TOKENS = tokens_sql(clean_sql("text", POST_PUNCTUATION))
_POST_TERMS = terms_sql(_POST_TOKENS)


def _post_phrases_cte(n: int = 3, where: str = "") -> str:
    return (
        f"WITH p AS ({LATEST_POSTS}), "
        f"g AS (SELECT post_id, handle, {ngrams_sql(_POST_TERMS, n)} AS ngrams FROM p WHERE text IS NOT NULL {where}), "
        "o AS (SELECT post_id, handle, unnest(ngrams) AS phrase FROM g) "
    )


AUTHOR_ENGAGEMENT_SQL = (
    f"WITH p AS ({LATEST_POSTS}) SELECT handle, avg(retweet_count) AS avg_retweets, avg(favorite_count) AS avg_favorites, "
    "count(*) AS n_posts FROM p WHERE is_retweet = 'False' GROUP BY handle"
)

POST_POPULARITY_SQL = (
    f"WITH p AS ({LATEST_POSTS}) SELECT post_id, handle, "
    "CAST(favorite_count AS BIGINT) + CAST(retweet_count AS BIGINT) AS popularity FROM p"
)

TOP_POSTS_PER_AUTHOR_SQL = (
    f"WITH p AS ({LATEST_POSTS}), s AS (SELECT handle, post_id, text AS tweet, "
    "CAST(favorite_count AS BIGINT) + CAST(retweet_count AS BIGINT) AS popularity FROM p), "
    "k AS (SELECT *, row_number() OVER (PARTITION BY handle ORDER BY popularity DESC NULLS LAST, post_id) AS rank FROM s) "
    "SELECT handle, CAST(rank AS INTEGER) AS rank, post_id, tweet, popularity FROM k WHERE rank <= 5"
)

POST_ENGAGEMENT_SUMMARY_SQL = (
    f"WITH p AS ({LATEST_POSTS}) "
    "SELECT 'retweet_count' AS metric, count(retweet_count) AS n, avg(retweet_count) AS mean, stddev_samp(retweet_count) AS stddev, "
    "CAST(min(retweet_count) AS DOUBLE) AS min, CAST(max(retweet_count) AS DOUBLE) AS max FROM p "
    "UNION ALL SELECT 'favorite_count', count(favorite_count), avg(favorite_count), stddev_samp(favorite_count), "
    "CAST(min(favorite_count) AS DOUBLE), CAST(max(favorite_count) AS DOUBLE) FROM p"
)

CLEAN_POST_TEXT_SQL = f"WITH p AS ({LATEST_POSTS}) SELECT post_id, {clean_sql('text', POST_PUNCTUATION)} AS clean_post FROM p"

TOP_PHRASES_PER_AUTHOR_SQL = (
    _post_phrases_cte()
    + ", c AS (SELECT handle, phrase, count(*) AS times FROM o GROUP BY ALL), "
    "k AS (SELECT *, row_number() OVER (PARTITION BY handle ORDER BY times DESC, phrase) AS rank FROM c) "
    "SELECT handle, CAST(rank AS INTEGER) AS rank, phrase, times FROM k WHERE rank <= 10"
)


def _top_prefixed_sql(prefix: str, out: str) -> str:
    return (
        f"WITH p AS ({LATEST_POSTS}), t AS (SELECT handle, unnest({_POST_TOKENS}) AS tok FROM p WHERE text IS NOT NULL), "
        f"c AS (SELECT handle, tok AS {out}, count(*) AS times FROM t WHERE starts_with(tok, '{prefix}') AND length(tok) > 1 GROUP BY ALL), "
        f"k AS (SELECT *, row_number() OVER (PARTITION BY handle ORDER BY times DESC, {out}) AS rank FROM c) "
        f"SELECT handle, CAST(rank AS INTEGER) AS rank, {out}, times FROM k WHERE rank <= 10"
    )


TOP_HASHTAGS_PER_AUTHOR_SQL = _top_prefixed_sql("#", "tag")
TOP_MENTIONS_PER_AUTHOR_SQL = _top_prefixed_sql("@", "mention")

TOP_REPOSTED_AUTHORS_SQL = (
    f"WITH p AS ({LATEST_POSTS}), c AS (SELECT handle, original_author, count(*) AS reposts FROM p "
    "WHERE is_retweet = 'True' AND original_author IS NOT NULL GROUP BY ALL), "
    "k AS (SELECT *, row_number() OVER (PARTITION BY handle ORDER BY reposts DESC, original_author) AS rank FROM c) "
    "SELECT handle, CAST(rank AS INTEGER) AS rank, original_author, reposts FROM k WHERE rank <= 5"
)

AUTHOR_VOCABULARY_SIZE_SQL = (
    f"WITH p AS ({LATEST_POSTS}), f AS (SELECT post_id, handle, CASE WHEN text IS NULL THEN NULL ELSE {_POST_TERMS} END AS terms FROM p), "
    f"g AS (SELECT post_id, handle, terms, {ngrams_sql('terms', 3)} AS grams FROM f), "
    "a AS (SELECT handle, count(*) AS n_posts, CAST(coalesce(sum(len(terms)), 0) AS BIGINT) AS n_terms FROM g GROUP BY handle), "
    "t AS (SELECT handle, count(DISTINCT term) AS distinct_terms FROM (SELECT handle, unnest(terms) AS term FROM g) GROUP BY handle), "
    "n AS (SELECT handle, count(DISTINCT gram) AS distinct_trigrams FROM (SELECT handle, unnest(grams) AS gram FROM g) GROUP BY handle) "
    "SELECT a.handle, n_posts, n_terms, coalesce(distinct_terms, 0) AS distinct_terms, coalesce(distinct_trigrams, 0) AS distinct_trigrams "
    "FROM a LEFT JOIN t USING (handle) LEFT JOIN n USING (handle)"
)

SHARED_PHRASES_ACROSS_AUTHORS_SQL = (
    _post_phrases_cte(3, "AND handle IN (SELECT handle FROM accounts WHERE account_group = 'campaign')")
    + "SELECT phrase, count(DISTINCT handle) AS n_authors, count(*) AS times FROM o GROUP BY phrase HAVING count(DISTINCT handle) >= 2"
)

DENSE_POST_IDS_SQL = (
    f"WITH p AS ({LATEST_POSTS}) SELECT post_id, handle, "
    "row_number() OVER (PARTITION BY handle ORDER BY post_id) - 1 AS author_seq, "
    "row_number() OVER (ORDER BY handle COLLATE \"binary\", post_id) - 1 AS global_seq FROM p"
)

TAGGED_CAMPAIGN_POSTS_SQL = (
    "WITH c AS (SELECT s.* FROM social_posts s WHERE handle IN (SELECT handle FROM accounts WHERE account_group = 'campaign')) "
    "SELECT row_number() OVER (ORDER BY handle, post_id, collected_at) - 1 AS id, handle AS candidate, post_id, text AS tweet, time FROM c"
)


# ---------------------------------------------------------------- end-to-end job

def run_post_insights(spark: SparkSession, csv_path: str, out_dir: str) -> dict[str, str]:
    """Post analysis from a CSV export: engagement per author, top posts, top
    phrases, and similar posts within and across authors.

    Reads the export with the declared schema (multi-line records, failing on
    a bad record), keeps each post's latest row, persists it once, and writes
    five tables under ``out_dir``.  Returns the written folders by name.
    """
    from pyspark import StorageLevel

    from textloom.plans.ingest import read_csv_export
    from textloom.plans.similar import post_pairs_table
    from textloom.sources.tables import SOCIAL_POSTS

    posts = latest_posts(read_csv_export(spark, csv_path, SOCIAL_POSTS)).persist(StorageLevel.MEMORY_AND_DISK)
    try:
        return {
            "author_engagement": write_version(engagement(posts), out_dir, "author_engagement"),
            "top_posts_per_author": write_version(top_posts(posts, 5), out_dir, "top_posts_per_author"),
            "top_phrases_per_author": write_version(author_top_phrases(posts, 10), out_dir, "top_phrases_per_author"),
            "similar_within_author": write_version(post_pairs_table(posts, "within"), out_dir, "similar_within_author"),
            "similar_across_authors": write_version(post_pairs_table(posts, "across"), out_dir, "similar_across_authors"),
        }
    finally:
        posts.unpersist()


# Each post counted once by its first collected row, as the streaming job does.
FIRST_ROW_TOP_PHRASES_PER_AUTHOR_SQL = TOP_PHRASES_PER_AUTHOR_SQL.replace(
    "ORDER BY collected_at DESC) = 1", "ORDER BY collected_at) = 1", 1)
