"""Slogans that an account repeats, in all the wordings that it uses."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from textloom.plans.posts import campaign_handles, load_posts
from textloom.plans.similar import post_vectors, similarity_clusters
from textloom.sources.tables import read_table


def slogan_variants(posts: DataFrame) -> DataFrame:
    """One row for each distinct text of each slogan: similar posts of one
    handle, also if linked through others only.  ``posts`` has one row per
    post_id.  Times compare as text; a slogan's own span covers all variants.
    """
    slogans = similarity_clusters(post_vectors(posts), "post_id", "handle")
    variants = posts.select("post_id", "text", "time").join(slogans.select("post_id", "handle", "cluster_id"), "post_id").groupBy(
        "handle", "cluster_id", F.col("text").alias("variant")).agg(
        F.count(F.lit(1)).alias("n_posts"), F.min("time").alias("first_time"), F.max("time").alias("last_time"))
    slogan = Window.partitionBy("cluster_id")
    return variants.select("*", F.min("first_time").over(slogan).alias("slogan_first_time"), F.max("last_time").over(slogan).alias("slogan_last_time"))


def campaign_slogan_variants(spark: SparkSession, data_dir: str) -> DataFrame:
    """The slogans of the campaign accounts, reposts included, with each wording
    and when it was in use.  Term weights depend on one handle's posts alone, so
    other accounts are left out before the search."""
    campaign = campaign_handles(read_table(spark, data_dir, "accounts"))
    return slogan_variants(load_posts(spark, data_dir).join(campaign, "handle", "left_semi"))
