import pytest

from tests.oracle import assert_same
from textloom.plans import rating_history


@pytest.mark.parametrize("part", ["tiny_dir", "odd_dir"])
def test_history_matches_duckdb(spark, request, part):
    folder = request.getfixturevalue(part)
    assert_same(rating_history.product_rating_history(spark, folder), folder, rating_history.PRODUCT_RATING_HISTORY_SQL)
