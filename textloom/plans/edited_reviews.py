"""The stored review table, into which edits are merged.

Each review keeps its text and rating as delivered, next to the last change of
either.  That makes merges independent of the order in which edits arrive.
"""

from __future__ import annotations

import hashlib

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from textloom.operators.dedupe import earliest_reviews
from textloom.session import output_root
from textloom.sources.merge_table import MergeTable
from textloom.sources.tables import read_table

# What a review has from the start, in the order of the table.
DELIVERED = ["review_id", "product_id", "reviewer_id", "review_time", "rating", "review"]


def normalized_edits(edits: DataFrame) -> DataFrame:
    """Distinct edits with ``op`` trimmed and lower-cased."""
    return edits.distinct().withColumn("op", F.lower(F.trim("op")))


def _change(kind: str) -> StructType:
    return StructType().add("changed_at", "timestamp").add("edit_id", "long").add("value", kind)


# A review as delivered, the last change of each field, and whether any edit deleted it.
EDITED_REVIEWS = (StructType().add("review_id", "long").add("product_id", "string").add("reviewer_id", "string")
                  .add("review_time", "timestamp").add("rating", "double").add("review", "string")
                  .add("rating_change", _change("double")).add("review_change", _change("string"))
                  .add("last_edit_at", "timestamp").add("deleted", "boolean"))


def last_changes(edits: DataFrame) -> DataFrame:
    """What all ``edits`` of a review come to, in the table's columns."""
    def last(field: str):
        return F.max(F.when((F.col("op") == "update") & F.col(field).isNotNull(), F.struct("changed_at", "edit_id", F.col(field).alias("value"))))

    return normalized_edits(edits).groupBy("review_id").agg(
        last("rating").alias("rating_change"), last("review").alias("review_change"),
        F.max(F.when(F.col("op") == "update", F.col("changed_at"))).alias("last_edit_at"), F.max(F.col("op") == "delete").alias("deleted"))


def apply_changes(reviews: DataFrame, changes: DataFrame) -> DataFrame:
    """The later change of each field stays, so neither the order of merges
    nor repeats matter.  Changes of unknown reviews are ignored.  A deleted
    review keeps its row, as a later edit must not revive it."""
    later = {c: F.greatest(reviews[c], changes[c]) for c in ("rating_change", "review_change", "last_edit_at", "deleted")}
    both = reviews.join(changes, reviews["review_id"] == changes["review_id"], "left")
    return both.select(*[reviews[c] for c in DELIVERED], *[value.alias(c) for c, value in later.items()])


def edited_reviews_table(spark: SparkSession, data_dir: str, root: str, buckets: int = 16) -> MergeTable:
    """The stored review table in folder ``root``, filled on first use with one
    row for each review of ``data_dir``."""
    table = MergeTable(spark, root, "review_id", EDITED_REVIEWS)
    if not table.exists():
        unedited = {f.name: F.lit(None).cast(f.dataType) for f in EDITED_REVIEWS.fields[len(DELIVERED):]}
        reviews = earliest_reviews(read_table(spark, data_dir, "product_reviews"))
        table.create(reviews.select(*DELIVERED).withColumns(unedited | {"deleted": F.lit(False)}), buckets)
    return table


def current_reviews(table: MergeTable) -> DataFrame:
    """Reviews with their edits, without deleted ones."""
    return table.read().where("NOT deleted").select(
        "review_id", "product_id", "reviewer_id", F.coalesce("rating_change.value", "rating").alias("rating"),
        F.coalesce("review_change.value", "review").alias("review"), "review_time", "last_edit_at")


def reviews_apply_edits(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Merge all review edits into the stored review table; merging them again
    changes nothing."""
    source = hashlib.sha1(data_dir.rstrip("/").encode()).hexdigest()[:12]
    table = edited_reviews_table(spark, data_dir, f"{output_root(spark, out_dir)}/reviews_edited-{source}")
    table.merge(last_changes(read_table(spark, data_dir, "review_edits")), apply_changes)
    return current_reviews(table)


# ---------------------------------------------------------------- reference SQL (DuckDB)

REVIEWS_APPLY_EDITS_SQL = (
    "WITH b AS (SELECT * FROM product_reviews QUALIFY row_number() OVER (PARTITION BY review_id ORDER BY ingested_at) = 1), "
    "e AS (SELECT DISTINCT edit_id, review_id, lower(trim(op)) AS op, rating, review, changed_at FROM review_edits "
    "WHERE review_id IN (SELECT review_id FROM b)), "
    "d AS (SELECT DISTINCT review_id FROM e WHERE op = 'delete'), "
    "r AS (SELECT review_id, arg_max(rating, (changed_at, edit_id)) AS rating FROM e WHERE op = 'update' AND rating IS NOT NULL GROUP BY review_id), "
    "t AS (SELECT review_id, arg_max(review, (changed_at, edit_id)) AS review FROM e WHERE op = 'update' AND review IS NOT NULL GROUP BY review_id), "
    "l AS (SELECT review_id, max(changed_at) AS last_edit_at FROM e WHERE op = 'update' GROUP BY review_id) "
    "SELECT b.review_id, b.product_id, b.reviewer_id, coalesce(r.rating, b.rating) AS rating, coalesce(t.review, b.review) AS review, "
    "b.review_time, l.last_edit_at FROM b LEFT JOIN r USING (review_id) LEFT JOIN t USING (review_id) LEFT JOIN l USING (review_id) "
    "WHERE b.review_id NOT IN (SELECT review_id FROM d)"
)
