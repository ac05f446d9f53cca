"""From a crawled corpus to shuffled training shards, in five stages.

Every stage takes (spark, docs, data_dir), works on all documents that the
stage before it kept, and returns the documents that stay.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from textloom.llm.decontamination import drop_contaminated
from textloom.llm.language_id import UNKNOWN, identify_language, learn_prototypes
from textloom.llm.mixing import mix_sources, training_order
from textloom.llm.near_dedup import near_duplicates
from textloom.llm.sharding import shuffle_into_shards
from textloom.llm.tables import read_corpus
from textloom.session import shared_dir


def keep_known_languages(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents without text in any language: null, or without letters.

    Where no document names its language there is none to learn, and letters
    alone decide."""
    languages = learn_prototypes(docs.where(F.col("lang") != UNKNOWN))
    if not languages:
        return docs.where(F.col("text").rlike(r"\p{L}"))
    return docs.where(identify_language(F.col("text"), languages)["lang"] != UNKNOWN)


def keep_one_of_near_duplicates(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep the document with the smallest id of each group of documents that
    share 80% of their runs of five words."""
    copies = near_duplicates(docs).where(~F.col("kept")).select("doc_id").distinct()
    return docs.join(copies, "doc_id", "left_anti").select(docs.columns)


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents that hold a test item of the benchmark table."""
    return drop_contaminated(docs, read_corpus(spark, data_dir, "benchmark"))


def mix_to_target_weights(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Put documents in training order, once for each time that the mix reads
    them."""
    return training_order(mix_sources(docs)).select(docs.columns)


def deal_into_shards(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Shuffle all documents into 16 shards; adds shard and slot."""
    return shuffle_into_shards(docs, size=F.octet_length(F.coalesce("text", F.lit(""))) + 64)


STAGES = [
    ("language", keep_known_languages),
    ("near_duplicates", keep_one_of_near_duplicates),
    ("decontamination", drop_benchmark_leaks),
    ("mixing", mix_to_target_weights),
    ("sharding", deal_into_shards),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply all stages to the documents table.  Each stage's result is a
    Parquet table in the shared folder, which the next stage reads."""
    docs = read_corpus(spark, data_dir, "documents")
    root = f"{shared_dir(spark)}/corpus/{uuid.uuid4().hex}"
    for name, stage in STAGES:
        stage(spark, docs, data_dir).write.parquet(f"{root}/{name}")
        docs = spark.read.parquet(f"{root}/{name}")
    return docs
