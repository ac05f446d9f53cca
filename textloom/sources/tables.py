"""Declared schemas of the input tables and readers that enforce them."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

PRODUCT_REVIEWS = T.StructType([
    T.StructField("review_id", T.LongType()),
    T.StructField("product_id", T.StringType()),
    T.StructField("reviewer_id", T.StringType()),
    T.StructField("rating", T.DoubleType()),
    T.StructField("summary", T.StringType()),
    T.StructField("review", T.StringType()),
    T.StructField("helpful_votes", T.IntegerType()),
    T.StructField("total_votes", T.IntegerType()),
    T.StructField("verified_purchase", T.BooleanType()),
    T.StructField("review_time", T.TimestampType()),
    T.StructField("ingested_at", T.TimestampType()),
])

PRODUCTS = T.StructType([
    T.StructField("product_id", T.StringType()),
    T.StructField("title", T.StringType()),
    T.StructField("category", T.StringType()),
    T.StructField("brand", T.StringType()),
    T.StructField("price", T.DoubleType()),
    T.StructField("listed_at", T.TimestampType()),
])

REVIEW_EDITS = T.StructType([
    T.StructField("edit_id", T.LongType()),
    T.StructField("review_id", T.LongType()),
    T.StructField("op", T.StringType()),
    T.StructField("rating", T.DoubleType()),
    T.StructField("review", T.StringType()),
    T.StructField("changed_at", T.TimestampType()),
])

SOCIAL_POSTS = T.StructType([
    T.StructField("post_id", T.LongType()),
    T.StructField("handle", T.StringType()),
    T.StructField("text", T.StringType()),
    T.StructField("is_retweet", T.StringType()),
    T.StructField("original_author", T.StringType()),
    T.StructField("time", T.StringType()),
    T.StructField("in_reply_to_screen_name", T.StringType()),
    T.StructField("retweet_count", T.IntegerType()),
    T.StructField("favorite_count", T.IntegerType()),
    T.StructField("lang", T.StringType()),
    T.StructField("source_client", T.StringType()),
    T.StructField("collected_at", T.TimestampType()),
])

ACCOUNTS = T.StructType([
    T.StructField("handle", T.StringType()),
    T.StructField("display_name", T.StringType()),
    T.StructField("account_group", T.StringType()),
    T.StructField("followers_count", T.LongType()),
    T.StructField("created_at", T.TimestampType()),
    T.StructField("verified", T.BooleanType()),
])

EMBEDDINGS = T.StructType([
    T.StructField("vec_id", T.LongType()),
    T.StructField("embedding", T.ArrayType(T.FloatType())),
    T.StructField("label", T.IntegerType()),
])

PARTNER_REVIEWS = T.StructType([PRODUCT_REVIEWS[c] for c in (
    "review_id", "product_id", "reviewer_id", "rating", "review", "review_time", "ingested_at")])

SCHEMAS = {
    "product_reviews": PRODUCT_REVIEWS,
    "products": PRODUCTS,
    "partner_reviews": PARTNER_REVIEWS,
    "review_edits": REVIEW_EDITS,
    "social_posts": SOCIAL_POSTS,
    "accounts": ACCOUNTS,
    "embeddings": EMBEDDINGS,
}


class SchemaMismatch(ValueError):
    """The stored table does not have the declared columns and types."""


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def check_schema(actual: T.StructType, declared: T.StructType, where: str = "") -> None:
    """Raise ``SchemaMismatch`` unless every declared column exists with its type."""
    have = {f.name: f.dataType for f in actual.fields}
    problems = []
    for f in declared.fields:
        if f.name not in have:
            problems.append(f"missing {f.name}")
        elif have[f.name] != f.dataType:
            problems.append(f"{f.name}: {have[f.name].simpleString()} != {f.dataType.simpleString()}")
    if problems:
        raise SchemaMismatch(f"{where}: " + "; ".join(problems))


def read_parquet(spark: SparkSession, path: str, schema: T.StructType | None = None) -> DataFrame:
    """Read Parquet; with ``schema``, fail unless the files match it, then read
    exactly the declared columns (so a file with extra columns still loads)."""
    if schema is None:
        return spark.read.parquet(path)
    check_schema(spark.read.parquet(path).schema, schema, path)
    return spark.read.schema(schema).parquet(path)


def read_table(spark: SparkSession, data_dir: str, name: str, declared: bool = True) -> DataFrame:
    """Read input table ``name`` from ``data_dir`` with its declared schema."""
    return read_parquet(spark, table_path(data_dir, name), SCHEMAS.get(name) if declared else None)
