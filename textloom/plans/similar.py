"""TF-IDF features and similar-text searches over posts and reviews.

Terms are the significant tokens of the cleaned text.  IDF is fitted per
author (posts) or per product (reviews) unless stated otherwise, in one
aggregation for all groups.  Pairs come from ``similarity_join``: ``exact``
queries use prefix filtering, approximate ones random-hyperplane bands; both
verify every pair with the exact cosine.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from textloom.functions.sqltext import EARLIEST_REVIEWS, LATEST_POSTS, clean_sql, terms_sql, tokens_sql
from textloom.functions.text import POST_PUNCTUATION, REVIEW_PUNCTUATION, with_phrase_features
from textloom.operators.components import connected_components
from textloom.operators.ranking import top_k
from textloom.operators.similarity import similarity_join, similarity_links
from textloom.operators.tfidf import apply_idf, fit_idf, term_frequencies, tfidf_vectors
from textloom.plans.posts import load_posts
from textloom.plans.reviews import load_reviews
from textloom.session import output_root
from textloom.sources.store import write_version

THRESHOLD = 0.75


# ---------------------------------------------------------------- features

def text_terms(docs: DataFrame, id: str, text: str, chars: str, keep=()) -> DataFrame:
    """Documents with non-null text and their ``terms`` (significant tokens)."""
    feats = with_phrase_features(docs.select(id, text, *keep).where(F.col(text).isNotNull()), text, chars, None,
                                 clean_col="_clean", tokens_col="_tokens", terms_col="terms")
    return feats.select(id, *keep, "terms")


def tfidf_table(docs: DataFrame, id: str, text: str, chars: str, by=(), keep=()) -> DataFrame:
    """(id, by..., keep..., term, tf, idf, weight) with IDF fitted per ``by``
    group (one corpus when ``by`` is empty)."""
    by = [by] if isinstance(by, str) else list(by)
    carried = [*by, *[c for c in keep if c not in by]]
    terms = text_terms(docs, id, text, chars, keep=carried)
    tf = term_frequencies(terms, id, "terms", keep=carried)
    idf = fit_idf(terms.select(id, *by), tf, by)
    return apply_idf(tf, idf, by)


def text_vectors(docs: DataFrame, id: str, text: str, chars: str, by: str | None = None, keep=()) -> DataFrame:
    """The weights of ``tfidf_table`` as packed vectors of unit length, one row
    per document, with its ``by`` and ``keep`` columns."""
    feats = with_phrase_features(docs.where(F.col(text).isNotNull()), text, chars, None, clean_col="_clean", tokens_col="_tokens", terms_col="_terms")
    return tfidf_vectors(feats.select(*dict.fromkeys([id, *([by] if by else []), *keep]), "_terms"), id, "_terms", by)


def post_vectors(posts: DataFrame, per_author: bool = True, keep=("handle",)) -> DataFrame:
    return text_vectors(posts, "post_id", "text", POST_PUNCTUATION, "handle" if per_author else None, keep)


def review_vectors(reviews: DataFrame) -> DataFrame:
    return text_vectors(reviews, "review_id", "review", REVIEW_PUNCTUATION, "product_id")


def post_tfidf(posts: DataFrame, per_author: bool = True) -> DataFrame:
    return tfidf_table(posts, "post_id", "text", POST_PUNCTUATION, by=["handle"] if per_author else [], keep=["handle"])


def post_term_frequencies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Term counts of every post: the sparse input of TF-IDF."""
    terms = text_terms(load_posts(spark, data_dir), "post_id", "text", POST_PUNCTUATION, keep=["handle"])
    return term_frequencies(terms, "post_id", "terms", keep=["handle"]).select("post_id", "handle", "term", "tf")


def author_idf(spark: SparkSession, data_dir: str) -> DataFrame:
    """Inverse document frequency of every term, fitted per author."""
    terms = text_terms(load_posts(spark, data_dir), "post_id", "text", POST_PUNCTUATION, keep=["handle"])
    tf = term_frequencies(terms, "post_id", "terms", keep=["handle"])
    return fit_idf(terms.select("post_id", "handle"), tf, ["handle"]).select("handle", "term", "d", "m", "idf")


def post_tfidf_weights(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """TF-IDF weight of every term in every post (per-author IDF), written as
    a new version of ``post_tfidf_weights`` for the similarity jobs."""
    weights = post_tfidf(load_posts(spark, data_dir)).select("post_id", "handle", "term", "tf", "weight")
    path = write_version(weights, output_root(spark, out_dir), "post_tfidf_weights")
    return spark.read.parquet(path)


def top_terms_per_post(spark: SparkSession, data_dir: str, k: int = 3) -> DataFrame:
    """The ``k`` highest-weighted terms of every post."""
    w = post_tfidf(load_posts(spark, data_dir)).where(F.col("weight") > 0)
    best = top_k(w, k, [F.round("weight", 9).desc(), F.col("term").asc()], by="post_id")
    return best.select("post_id", F.col("rank").cast("int").alias("rank"), "term", "weight")


# ---------------------------------------------------------------- post pairs

def _post_pairs(posts: DataFrame, mode: str, method: str, details: list[str], per_author: bool = True) -> DataFrame:
    return similarity_join(post_vectors(posts, per_author, ["handle", *details]), id="post_id", group="handle", mode=mode, threshold=THRESHOLD, method=method)


def post_pairs_table(posts: DataFrame, mode: str, method: str = "lsh") -> DataFrame:
    """Similar pairs of one-row-per-post ``posts`` with their texts:
    ``within`` one author (with times) or ``across`` authors."""
    return _within_table(posts, method) if mode == "within" else _across_table(posts, method)


def _within_author(spark: SparkSession, data_dir: str, method: str) -> DataFrame:
    return _within_table(load_posts(spark, data_dir), method)


def _across_authors(spark: SparkSession, data_dir: str, method: str) -> DataFrame:
    return _across_table(load_posts(spark, data_dir), method)


def _within_table(posts: DataFrame, method: str) -> DataFrame:
    pairs = _post_pairs(posts, "within", method, ["time", "text"])
    return pairs.select(F.col("handle_a").alias("handle"), "post_id_a", "post_id_b", F.col("time_a").alias("time1"), F.col("text_a").alias("tweet1"),
                        F.col("time_b").alias("time2"), F.col("text_b").alias("tweet2"), "score")


def _across_table(posts: DataFrame, method: str) -> DataFrame:
    pairs = _post_pairs(posts, "across", method, ["text"])
    return pairs.select("post_id_a", "post_id_b", "handle_a", F.col("text_a").alias("tweet1"), "handle_b", F.col("text_b").alias("tweet2"), "score")


def similar_posts_within_author_exact(spark: SparkSession, data_dir: str) -> DataFrame:
    """All same-author post pairs with TF-IDF cosine >= 0.75, exactly."""
    return _within_author(spark, data_dir, "exact")


def similar_posts_within_author(spark: SparkSession, data_dir: str) -> DataFrame:
    """Same-author post pairs at cosine >= 0.75, found with LSH bands."""
    return _within_author(spark, data_dir, "lsh")


def similar_posts_across_authors_exact(spark: SparkSession, data_dir: str) -> DataFrame:
    """All post pairs of different authors with per-author TF-IDF cosine >= 0.75."""
    return _across_authors(spark, data_dir, "exact")


def similar_posts_across_authors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Post pairs of different authors at cosine >= 0.75, found with LSH bands."""
    return _across_authors(spark, data_dir, "lsh")


def similar_posts_global_idf(spark: SparkSession, data_dir: str) -> DataFrame:
    """All post pairs, within and across authors, at cosine >= 0.75 with one
    IDF fitted over all posts."""
    pairs = _post_pairs(load_posts(spark, data_dir), "all", "exact", [], per_author=False)
    return pairs.select("post_id_a", "post_id_b", "handle_a", "handle_b",
                        (F.col("handle_a") == F.col("handle_b")).alias("same_author"), "score")


# ---------------------------------------------------------------- review pairs

def _review_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    return review_vectors(load_reviews(spark, data_dir).select("review_id", "product_id", "review"))


def _within_product(spark: SparkSession, data_dir: str, method: str) -> DataFrame:
    pairs = similarity_join(_review_vectors(spark, data_dir), id="review_id", group="product_id",
                            mode="within", threshold=THRESHOLD, method=method)
    return pairs.select(F.col("product_id_a").alias("product_id"), "review_id_a", "review_id_b", "score")


def similar_reviews_within_product(spark: SparkSession, data_dir: str) -> DataFrame:
    """All pairs of one product's reviews at per-product TF-IDF cosine >= 0.75."""
    return _within_product(spark, data_dir, "exact")


def similar_reviews_within_product_lsh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pairs of one product's reviews at cosine >= 0.75, found with LSH bands."""
    return _within_product(spark, data_dir, "lsh")


def similar_reviews_across_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pairs of reviews on different products at cosine >= 0.75, found with
    random-hyperplane bands.  Review vocabularies are small and shared, so
    prefix filtering would admit a large share of all cross-product pairs;
    bands admit only pairs that agree on 16 signature bits at once."""
    pairs = similarity_join(_review_vectors(spark, data_dir), id="review_id", group="product_id",
                            mode="across", threshold=THRESHOLD, method="lsh")
    return pairs.select("review_id_a", "review_id_b", F.col("product_id_a").alias("product_a"), F.col("product_id_b").alias("product_b"), "score")


# ---------------------------------------------------------------- clusters

def similarity_clusters(entries: DataFrame, id: str, group: str | None = None) -> DataFrame:
    """(id, group, cluster_id, cluster_size) over the within-group pairs, or
    over all pairs and without the group column if there is none.

    Components run on links that connect the same nodes as all the pairs, but
    without the quadratic set of them.
    """
    links, vectors = similarity_links(entries, id=id, group=group, mode="within" if group else "all", threshold=THRESHOLD, method="exact")
    comps = connected_components(links.distinct().checkpoint(eager=True))
    sizes = comps.groupBy("component").agg(F.count(F.lit(1)).alias("cluster_size"))
    groups = [group] if group else []
    out = comps.join(sizes, "component").join(vectors.select(F.col(id).alias("node"), *groups), "node")
    return out.select(F.col("node").alias(id), *groups, F.col("component").alias("cluster_id"), "cluster_size")


def review_similarity_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clusters of near-identical reviews of a product, linked through chains
    of similar pairs; cluster_id is the smallest review_id."""
    return similarity_clusters(_review_vectors(spark, data_dir), "review_id", "product_id")


def post_similarity_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clusters of an author's repeated messages; cluster_id is the smallest post_id."""
    return similarity_clusters(post_vectors(load_posts(spark, data_dir)), "post_id", "handle")


# ---------------------------------------------------------------- reference SQL (DuckDB)

def _tfidf_cte(source: str, id: str, text: str, chars: str, by: str | None) -> str:
    terms = terms_sql(tokens_sql(clean_sql(text, chars)))
    part = f"PARTITION BY {by}" if by else ""
    byc = f"{by}, " if by else ""
    return (
        f"WITH s AS ({source}), t AS (SELECT {id}, {byc}unnest({terms}) AS term FROM s WHERE {text} IS NOT NULL), "
        f"m AS (SELECT {byc}count(*) AS m FROM s WHERE {text} IS NOT NULL {'GROUP BY ' + by if by else ''}), "
        f"tf AS (SELECT {id}, {byc}term, count(*) AS tf FROM t GROUP BY ALL), "
        f"d AS (SELECT {byc}term, count(*) AS d FROM tf GROUP BY ALL), "
        f"w AS (SELECT tf.{id}, {'tf.' + by + ', ' if by else ''}tf.term, tf.tf, d.d, m.m, ln((m.m + 1.0) / (d.d + 1.0)) AS idf, "
        f"tf.tf * ln((m.m + 1.0) / (d.d + 1.0)) AS weight FROM tf JOIN d USING ({byc}term) "
        f"{'JOIN m USING (' + by + ')' if by else 'CROSS JOIN m'}) "
    )


_POST_TFIDF = _tfidf_cte(LATEST_POSTS, "post_id", "text", POST_PUNCTUATION, "handle")

POST_TERM_FREQUENCIES_SQL = _POST_TFIDF + "SELECT post_id, handle, term, tf FROM tf"
AUTHOR_IDF_SQL = _POST_TFIDF + "SELECT DISTINCT handle, term, d, m, idf FROM w"
POST_TFIDF_WEIGHTS_SQL = _POST_TFIDF + "SELECT post_id, handle, term, tf, weight FROM w"
TOP_TERMS_PER_POST_SQL = (
    _POST_TFIDF
    + ", k AS (SELECT post_id, term, weight, row_number() OVER (PARTITION BY post_id ORDER BY round(weight, 9) DESC, term) AS rank "
    "FROM w WHERE weight > 0) SELECT post_id, CAST(rank AS INTEGER) AS rank, term, weight FROM k WHERE rank <= 3"
)


def _pairs_sql(tfidf_cte: str, id: str, by: str | None, cond: str) -> str:
    """Exact cosine pairs by brute force over shared terms (for tests)."""
    byc = f", {by}" if by else ""
    return (
        tfidf_cte
        + f", v AS (SELECT {id}{byc}, term, weight FROM w WHERE weight <> 0), "
        f"n AS (SELECT {id}{byc}, sum(weight * weight) AS n2 FROM v GROUP BY ALL), "
        f"dp AS (SELECT a.{id} AS id_a, b.{id} AS id_b, sum(a.weight * b.weight) AS dot FROM v a JOIN v b "
        f"ON a.term = b.term AND a.{id} < b.{id} GROUP BY ALL), "
        f"sc AS (SELECT id_a, id_b, {'na.' + by + ' AS g_a, nb.' + by + ' AS g_b, ' if by else ''}"
        f"round(dot / (sqrt(na.n2) * sqrt(nb.n2)), 6) AS score FROM dp JOIN n na ON na.{id} = dp.id_a "
        f"JOIN n nb ON nb.{id} = dp.id_b) "
        f"SELECT * FROM sc WHERE score >= 0.75 {cond}"
    )


SIMILAR_POSTS_WITHIN_AUTHOR_EXACT_SQL = (
    f"WITH pairs AS ({_pairs_sql(_POST_TFIDF, 'post_id', 'handle', 'AND g_a = g_b')}), p AS ({LATEST_POSTS}) "
    "SELECT pairs.g_a AS handle, id_a AS post_id_a, id_b AS post_id_b, a.time AS time1, a.text AS tweet1, "
    "b.time AS time2, b.text AS tweet2, score FROM pairs JOIN p a ON a.post_id = id_a JOIN p b ON b.post_id = id_b"
)

SIMILAR_POSTS_ACROSS_AUTHORS_EXACT_SQL = (
    f"WITH pairs AS ({_pairs_sql(_POST_TFIDF, 'post_id', 'handle', 'AND g_a <> g_b')}), p AS ({LATEST_POSTS}) "
    "SELECT id_a AS post_id_a, id_b AS post_id_b, g_a AS handle_a, a.text AS tweet1, g_b AS handle_b, b.text AS tweet2, score "
    "FROM pairs JOIN p a ON a.post_id = id_a JOIN p b ON b.post_id = id_b"
)

SIMILAR_POSTS_GLOBAL_IDF_SQL = (
    f"WITH pairs AS ({_pairs_sql(_tfidf_cte(LATEST_POSTS, 'post_id', 'text', POST_PUNCTUATION, None), 'post_id', None, '')}), "
    f"p AS ({LATEST_POSTS}) SELECT id_a AS post_id_a, id_b AS post_id_b, a.handle AS handle_a, b.handle AS handle_b, "
    "a.handle = b.handle AS same_author, score FROM pairs JOIN p a ON a.post_id = id_a JOIN p b ON b.post_id = id_b"
)

_REVIEW_TFIDF = _tfidf_cte(EARLIEST_REVIEWS, "review_id", "review", REVIEW_PUNCTUATION, "product_id")

SIMILAR_REVIEWS_WITHIN_PRODUCT_SQL = (
    f"WITH pairs AS ({_pairs_sql(_REVIEW_TFIDF, 'review_id', 'product_id', 'AND g_a = g_b')}) "
    "SELECT g_a AS product_id, id_a AS review_id_a, id_b AS review_id_b, score FROM pairs"
)

SIMILAR_REVIEWS_ACROSS_PRODUCTS_SQL = (
    f"WITH pairs AS ({_pairs_sql(_REVIEW_TFIDF, 'review_id', 'product_id', 'AND g_a <> g_b')}) "
    "SELECT id_a AS review_id_a, id_b AS review_id_b, g_a AS product_a, g_b AS product_b, score FROM pairs"
)
