import pytest

from textloom.plans import products as P
from tests.oracle import assert_same, duck_rows

CASES = [
    (P.product_rating_profile, P.PRODUCT_RATING_PROFILE_SQL),
    (P.category_rating_histogram, P.CATEGORY_RATING_HISTOGRAM_SQL),
    (P.top_products_per_category, P.TOP_PRODUCTS_PER_CATEGORY_SQL),
    (P.reviewer_activity, P.REVIEWER_ACTIVITY_SQL),
    (P.most_helpful_reviews_per_product, P.MOST_HELPFUL_REVIEWS_PER_PRODUCT_SQL),
    (P.duplicate_review_texts, P.DUPLICATE_REVIEW_TEXTS_SQL),
]


@pytest.mark.parametrize("query,sql", CASES, ids=[q.__name__ for q, _ in CASES])
def test_matches_duckdb(spark, odd_dir, query, sql):
    assert_same(query(spark, odd_dir), odd_dir, sql)


def test_approx_distinct_reviewers_within_tolerance(spark, odd_dir):
    sql = (f"WITH r AS ({P.EARLIEST_REVIEWS}) SELECT product_id, count(DISTINCT reviewer_id) AS c, count(*) AS n "
           "FROM r GROUP BY product_id")
    _, exact = duck_rows(odd_dir, sql)
    est = {r.product_id: r.reviewers for r in P.approx_distinct_reviewers_per_product(spark, odd_dir).collect()}
    assert set(est) == {p for p, _, _ in exact}
    ok = [abs(est[p] - c) <= 0.1 * c + 2 and (est[p] == 0) == (c == 0) for p, c, _ in exact]
    assert sum(ok) >= 0.95 * len(ok)
    hottest = max(exact, key=lambda t: t[2])
    assert abs(est[hottest[0]] - hottest[1]) <= 0.1 * hottest[1] + 2


def test_rating_quantiles_within_tolerance(spark, odd_dir):
    sql = (f"WITH r AS ({P.EARLIEST_REVIEWS}) SELECT p.category, r.rating FROM r LEFT JOIN products p USING (product_id) "
           "WHERE r.rating IN (1, 2, 3, 4, 5)")
    _, rows = duck_rows(odd_dir, sql)
    by_cat = {}
    for c, r in rows:
        by_cat.setdefault(c, []).append(r)
    got = P.approx_rating_quantiles_per_category(spark, odd_dir).collect()
    assert {g.category for g in got} == set(by_cat)
    for g in got:
        vals = by_cat[g.category]
        n = len(vals)
        assert g.n == n
        for q, v in ((0.5, g.median), (0.9, g.p90)):
            assert v in vals
            assert sum(x < v for x in vals) <= q * n + 0.01 * n
            assert sum(x > v for x in vals) <= (1 - q) * n + 0.01 * n
