"""Themes that posts are about, and how much each account talks about each.

Single posts are too short to show which words go together, so all posts of an
author in a week are read as one text.  Words are weighted by TF-IDF, which keeps
what everybody says all the time out of the themes, and a topic model is fitted
to the weighted texts.
"""

from __future__ import annotations

from pyspark.ml.clustering import LDA
from pyspark.ml.feature import IDF, CountVectorizer
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from textloom.functions.text import POST_PUNCTUATION
from textloom.plans.phrase_trends import week_of
from textloom.plans.posts import campaign_handles, load_posts
from textloom.plans.similar import text_terms
from textloom.session import ensure_checkpoint_dir
from textloom.sources.tables import read_table

# A word of a theme has letters and is no link, tag or name of an account.
_WORD = r"^\p{L}[\p{L}'’-]{2,}$"


def weekly_texts(posts: DataFrame) -> DataFrame:
    """(handle, words): the words of all posts of an author in a week; posts
    without a date form a week of their own.

    What fills more than one partition becomes several texts."""
    dated = posts.select("post_id", "handle", "text", week_of(F.col("time")).alias("week"))
    terms = text_terms(dated, "post_id", "text", POST_PUNCTUATION, keep=["handle", "week"])
    placed = terms.repartitionByRange("handle", "week", "post_id").withColumn("_part", F.spark_partition_id())
    words = F.filter("terms", lambda t: t.rlike(_WORD))
    texts = placed.groupBy("handle", "week", "_part").agg(F.flatten(F.collect_list(words)).alias("words"))
    return texts.where(F.size("words") > 0).select("handle", "words")


def find_themes(texts: DataFrame, themes: int = 8, top: int = 10, vocabulary: int = 50_000, passes: int = 60, seed: int = 5) -> DataFrame:
    """(theme, terms, handle, share) from ``texts`` (handle, words).

    ``terms`` are a theme's ``top`` words, the most typical first; themes are
    numbered from 1, the most talked about first.  ``share`` is the part of an
    author's words that goes to the theme; an author's shares add up to 1.  The
    ``vocabulary`` most frequent words take part.  Authors who use no word that
    others don't use as well have no rows."""
    spark = texts.sparkSession
    ensure_checkpoint_dir(spark)
    texts = texts.checkpoint()
    if not texts.take(1):
        return spark.createDataFrame([], "theme int, terms array<string>, handle string, share double")
    counts = CountVectorizer(inputCol="words", outputCol="tf", vocabSize=vocabulary).fit(texts)
    counted = counts.transform(texts)
    weighted = IDF(inputCol="tf", outputCol="features").fit(counted).transform(counted)
    weighted = weighted.select("handle", F.size("words").alias("n_words"), "features").checkpoint()
    model = LDA(k=themes, maxIter=passes, seed=seed, subsamplingRate=0.5).fit(weighted)
    typical = [(r.topic, [counts.vocabulary[i] for i in r.termIndices]) for r in model.describeTopics(top).collect()]

    parts = model.transform(weighted).select("handle", "n_words", F.posexplode(vector_to_array("topicDistribution")).alias("topic", "part"))
    talk = parts.groupBy("handle", "topic").agg(F.sum(F.col("part") * F.col("n_words")).alias("talk"))
    talk = talk.withColumn("share", F.try_divide("talk", F.sum("talk").over(Window.partitionBy("handle")))).where("share IS NOT NULL")
    size = {r.topic: r.size for r in talk.groupBy("topic").agg(F.sum("talk").alias("size")).collect()}
    order = sorted(typical, key=lambda t: (-size.get(t[0], 0.0), t[0]))
    named = spark.createDataFrame([(k + 1, topic, terms) for k, (topic, terms) in enumerate(order)], "theme int, topic int, terms array<string>")
    return talk.join(F.broadcast(named), "topic").select("theme", "terms", "handle", "share")


def common_themes(spark: SparkSession, data_dir: str, themes: int = 8) -> DataFrame:
    """The themes of all posts, and how much each campaign account talks about
    each: where their shares are alike, the accounts agree."""
    found = find_themes(weekly_texts(load_posts(spark, data_dir)), themes)
    return found.join(campaign_handles(read_table(spark, data_dir, "accounts")), "handle", "left_semi")
