from collections import Counter

import pytest
from pyspark.sql import functions as F

from textloom.plans import edited_reviews
from textloom.sources.tables import SchemaMismatch, read_parquet, read_table
from textloom.sources.tables import PRODUCT_REVIEWS
from tests.oracle import assert_same, norm


def _rows(df):
    return Counter(tuple(norm(v) for v in r) for r in df.collect())


def test_apply_edits_matches_duckdb(spark, odd_dir):
    assert_same(edited_reviews.reviews_apply_edits(spark, odd_dir), odd_dir, edited_reviews.REVIEWS_APPLY_EDITS_SQL)


def test_apply_edits_twice_gives_same_table(spark, odd_dir):
    assert _rows(edited_reviews.reviews_apply_edits(spark, odd_dir)) == _rows(edited_reviews.reviews_apply_edits(spark, odd_dir))


def test_declared_schema_mismatch_fails(spark, tmp_path):
    bad = spark.createDataFrame([(1, "x")], "review_id string, product_id string")
    bad.write.parquet(str(tmp_path / "bad"))
    with pytest.raises(SchemaMismatch):
        read_parquet(spark, str(tmp_path / "bad"), PRODUCT_REVIEWS)
