import pytest

from textloom.plans import posts as P
from tests.oracle import assert_same

CASES = [
    (P.author_engagement, P.AUTHOR_ENGAGEMENT_SQL),
    (P.post_popularity, P.POST_POPULARITY_SQL),
    (P.top_posts_per_author, P.TOP_POSTS_PER_AUTHOR_SQL),
    (P.post_engagement_summary, P.POST_ENGAGEMENT_SUMMARY_SQL),
    (P.clean_post_text, P.CLEAN_POST_TEXT_SQL),
    (P.top_phrases_per_author, P.TOP_PHRASES_PER_AUTHOR_SQL),
    (P.top_hashtags_per_author, P.TOP_HASHTAGS_PER_AUTHOR_SQL),
    (P.top_mentions_per_author, P.TOP_MENTIONS_PER_AUTHOR_SQL),
    (P.top_reposted_authors, P.TOP_REPOSTED_AUTHORS_SQL),
    (P.author_vocabulary_size, P.AUTHOR_VOCABULARY_SIZE_SQL),
    (P.shared_phrases_across_authors, P.SHARED_PHRASES_ACROSS_AUTHORS_SQL),
    (P.dense_post_ids, P.DENSE_POST_IDS_SQL),
    (P.tagged_campaign_posts, P.TAGGED_CAMPAIGN_POSTS_SQL),
]


@pytest.mark.parametrize("query,sql", CASES, ids=[q.__name__ for q, _ in CASES])
def test_matches_duckdb(spark, odd_dir, query, sql):
    assert_same(query(spark, odd_dir), odd_dir, sql)
