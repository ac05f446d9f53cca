import pytest

from textloom.plans import reviews as R
from tests.oracle import assert_same, duck_rows

CASES = [
    (R.rating_distribution, R.RATING_DISTRIBUTION_SQL),
    (R.rating_summary, R.RATING_SUMMARY_SQL),
    (R.labelled_reviews, R.LABELLED_REVIEWS_SQL),
    (R.clean_review_text, R.CLEAN_REVIEW_TEXT_SQL),
    (R.review_tokens, R.REVIEW_TOKENS_SQL),
    (R.positive_review_phrases, R.POSITIVE_REVIEW_PHRASES_SQL),
    (R.negative_review_phrases, R.NEGATIVE_REVIEW_PHRASES_SQL),
    (R.bigram_phrases_by_label, R.BIGRAM_PHRASES_BY_LABEL_SQL),
    (R.phrases_by_rating, R.PHRASES_BY_RATING_SQL),
    (R.phrase_review_frequency_by_label, R.PHRASE_REVIEW_FREQUENCY_BY_LABEL_SQL),
    (R.labelled_phrases, R.LABELLED_PHRASES_SQL),
    (R.top_phrases_per_product_label, R.TOP_PHRASES_PER_PRODUCT_LABEL_SQL),
]


@pytest.mark.parametrize("query,sql", CASES, ids=[q.__name__ for q, _ in CASES])
def test_matches_duckdb(spark, odd_dir, query, sql):
    assert_same(query(spark, odd_dir), odd_dir, sql)


def test_approximate_top_phrases_within_tolerance(spark, odd_dir):
    _, rows = duck_rows(odd_dir, R.LABEL_PHRASE_COUNTS_SQL)
    got = R.approx_top_phrases_by_label(spark, odd_dir).collect()
    for label in (True, False):
        exact = {phrase: n for positive, phrase, n in rows if positive == label}
        found = {r.ngram: r["count"] for r in got if r.is_positive == label}
        total = sum(exact.values())
        assert len(found) == min(100, len(exact))
        assert all(abs(n - exact[phrase]) <= 0.001 * total for phrase, n in found.items())
        last = sorted(exact.values(), reverse=True)[len(found) - 1]
        assert {phrase for phrase, n in exact.items() if n > last + 0.002 * total} <= set(found)
