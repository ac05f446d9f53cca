import pytest

from tests.oracle import assert_same
from textloom.functions.sqltext import EARLIEST_REVIEWS
from textloom.plans import phrase_trends
from textloom.plans.similar import SIMILAR_POSTS_GLOBAL_IDF_SQL, SIMILAR_REVIEWS_WITHIN_PRODUCT_SQL


@pytest.mark.parametrize("part", ["tiny_dir", "odd_dir"])
@pytest.mark.parametrize("query, sql", [
    (phrase_trends.distinctive_review_phrases, phrase_trends.DISTINCTIVE_REVIEW_PHRASES_SQL),
    (phrase_trends.rising_phrases_by_week, phrase_trends.RISING_PHRASES_BY_WEEK_SQL),
])
def test_matches_duckdb(spark, request, part, query, sql):
    folder = request.getfixturevalue(part)
    assert_same(query(spark, folder), folder, sql)


def test_phrases_of_one_label(spark):
    rows = spark.createDataFrame([(True, "a b c"), (True, "a b c"), (True, "d")], "is_positive boolean, ngram string")
    got = {r.ngram: tuple(r)[1:] for r in phrase_trends.distinctive_phrases(rows).collect()}
    assert got == {"a b c": (2, 0, 0.0, None), "d": (1, 0, 0.0, None)}
    assert phrase_trends.distinctive_phrases(rows.limit(0)).count() == 0


def test_a_skipped_week_counts_as_zero(spark):
    # Made-up posts: three in one week, none in the next, two in the one after.
    days = ["2024-01-01", "2024-01-07", "2024-01-02", "2024-01-15", "2024-01-21", "no date", None]
    posts = spark.createDataFrame([(i, "a", "vote blue today", d and d + "T10:00:00") for i, d in enumerate(days)], "post_id long, handle string, text string, time string")
    got = [(str(r.week), r.times, r.rise) for r in phrase_trends.rising_phrases(posts).orderBy("week").collect()]
    assert got == [("2024-01-01", 3, 3), ("2024-01-15", 2, 2)]


def _components(pairs):
    label = {}

    def find(x):
        while label.setdefault(x, x) != x:
            x = label[x]
        return x

    for a, b in pairs:
        a, b = sorted((find(a), find(b)))
        label[b] = a
    return {x: find(x) for x in label}
