from pyspark.sql import functions as F

from textloom.llm.mixing import mix_sources
from textloom.llm.sharding import shuffle_into_shards


def test_rows_keep_their_map_columns(spark):
    docs = spark.range(30).select(
        F.col("id").alias("doc_id"), F.lit("a b c").alias("text"), F.lit("web").alias("source"),
        F.when(F.col("id") > 3, F.create_map(F.lit("page"), "id")).alias("metadata"))
    expected = {r.doc_id: r.metadata for r in docs.collect()}
    assert {r.doc_id: r.metadata for r in mix_sources(docs).collect()} == expected
    assert {r.doc_id: r.metadata for r in shuffle_into_shards(docs).collect()} == expected
