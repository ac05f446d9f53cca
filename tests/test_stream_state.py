import random

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from tests.oracle import duck_rows, norm, spark_rows
from textloom.plans.edited_reviews import REVIEWS_APPLY_EDITS_SQL, edited_reviews_table
from textloom.plans.posts import AUTHOR_ENGAGEMENT_SQL, author_engagement
from textloom.sources.merge_table import MergeTable
from textloom.streaming import edits


def _parts(source, folder, parts, seed=None):
    """``source`` in files, in random order if a seed is given."""
    folder.mkdir()
    table = pq.read_table(source)
    order = list(range(table.num_rows))
    if seed is not None:
        random.Random(seed).shuffle(order)
    size = -(-len(order) // parts)
    files = [folder / f"{i:03d}.parquet" for i in range(parts)]
    for i, path in enumerate(files):
        pq.write_table(table.take(pa.array(order[i * size:(i + 1) * size])), path)
    return files


def _rows(df):
    return sorted(spark_rows(df)[1], key=repr)


@pytest.mark.parametrize("seed", [1, 2])
def test_edits_in_any_order(spark, odd_dir, tmp_path, seed):
    files = _parts(f"{odd_dir}/review_edits.parquet", tmp_path / "staged", 3, seed)
    feed = tmp_path / "feed"
    feed.mkdir()
    edits.streaming_edit_merge(spark, odd_dir, str(tmp_path / "whole"))  # creates and fills a table
    table = edited_reviews_table(spark, odd_dir, str(tmp_path / "parts"), buckets=4)
    for k, f in enumerate(files):
        (feed / f.name).write_bytes(f.read_bytes())
        (feed / f"again{k}.parquet").write_bytes(files[0].read_bytes())
        edits.merge_edit_stream(table, str(feed), str(tmp_path / "checkpoint"), max_files=1)
    rows = edits.current_reviews(table).select("review_id", "rating", "review", "last_edit_at")
    want = sorted((tuple(map(norm, r)) for r in duck_rows(odd_dir, f"SELECT review_id, rating, review, last_edit_at FROM ({REVIEWS_APPLY_EDITS_SQL})")[1]), key=repr)
    assert _rows(rows) == want
    assert _rows(edits.streaming_edit_merge(spark, odd_dir, str(tmp_path / "whole"))) == want


def test_merge_rewrites_touched_buckets_only(spark, tmp_path):
    table = MergeTable(spark, str(tmp_path), "k", spark.range(1).selectExpr("id AS k", "id AS v").schema)
    table.create(spark.range(100).selectExpr("id AS k", "0L AS v"), 8)
    before = table._version()[2]
    bump = lambda rows, changes: rows.join(changes, "k", "left").select("k", (F.col("v") + F.coalesce("n", F.lit(0))).alias("v"))
    for _ in range(2):  # the second time is a repeat
        table.merge(spark.createDataFrame([(7, 5)], "k long, n long"), bump, 1)
    after = table._version()[2]
    assert len(before) == len(after) == 8 and sum(before[b] != after[b] for b in before) == 1
    assert sorted(map(tuple, table.read().collect())) == [(k, 5 if k == 7 else 0) for k in range(100)]


def test_table_without_rows(spark, tmp_path):
    table = MergeTable(spark, str(tmp_path), "k", spark.range(1).selectExpr("id AS k").schema)
    assert not table.exists()
    table.create(spark.range(0).selectExpr("id AS k"), 4)
    table.merge(spark.range(0).selectExpr("id AS k"), lambda rows, changes: rows, 1)
    assert table.exists() and table.read().count() == 0
