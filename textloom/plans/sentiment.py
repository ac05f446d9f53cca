"""Review sentiment model: learn positive vs negative from review text.

A Spark ML pipeline (cleaning, tokens, bigrams, hashed term counts, IDF,
logistic regression) trained on reviews with a valid rating, using the text
alone.  Word pairs let the model see phrases such as "not great", which
single words and the stop-word-free phrases lose.  Training and scoring are
distributed; the fitted pipeline is saved so scoring jobs load it instead of
training again.
"""

from __future__ import annotations

import hashlib

from pyspark import StorageLevel
from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import IDF, HashingTF, NGram, RegexTokenizer, SQLTransformer, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from textloom.functions.labels import is_blank, is_valid_rating
from textloom.plans.reviews import load_reviews
from textloom.session import output_root
from textloom.sources.store import commit_version, latest_version, new_version_path
from textloom.sources.tables import read_table

MODEL_NAME = "sentiment_model"


def sentiment_pipeline(text: str = "text", num_features: int = 1 << 16) -> Pipeline:
    stages = [
        SQLTransformer(statement=f"SELECT *, regexp_replace({text}, '[!,?.\"]', '') AS _clean FROM __THIS__"),
        RegexTokenizer(inputCol="_clean", outputCol="_tokens", pattern="\\s+", toLowercase=True),
        NGram(n=2, inputCol="_tokens", outputCol="_pairs"),
        HashingTF(inputCol="_tokens", outputCol="_tf1", numFeatures=num_features),
        HashingTF(inputCol="_pairs", outputCol="_tf2", numFeatures=num_features),
        VectorAssembler(inputCols=["_tf1", "_tf2"], outputCol="_tf"),
        IDF(inputCol="_tf", outputCol="_features"),
        LogisticRegression(featuresCol="_features", labelCol="label", maxIter=25, regParam=0.02, standardization=False),
    ]
    return Pipeline(stages=stages)


def training_examples(reviews: DataFrame) -> DataFrame:
    """(review_id, text, label): valid rating and text with a visible character."""
    ok = reviews.where(is_valid_rating("rating") & ~is_blank("review"))
    return ok.select("review_id", F.col("review").alias("text"), (F.col("rating") >= 4).cast("double").alias("label"))


def score(model: PipelineModel, docs: DataFrame) -> DataFrame:
    """Add ``score`` (probability of positive) and ``predicted``."""
    out = model.transform(docs).withColumn("score", vector_to_array("probability")[1])
    return out.withColumn("predicted", F.col("score") >= 0.5)


def fit_and_save(examples: DataFrame, root: str, name: str = MODEL_NAME) -> PipelineModel:
    # The optimizer passes over the examples many times: keep them once.
    cached = examples.persist(StorageLevel.MEMORY_AND_DISK)
    try:
        model = sentiment_pipeline().fit(cached)
    finally:
        cached.unpersist()
    path = new_version_path(root, name)
    model.write().save(path)
    commit_version(examples.sparkSession, path)
    return model


def load_or_fit(spark: SparkSession, examples: DataFrame, root: str, name: str = MODEL_NAME) -> PipelineModel:
    """The newest saved model under ``root``, or a new one fitted and saved."""
    path = latest_version(spark, root, name)
    if path is not None:
        return PipelineModel.load(path)
    return fit_and_save(examples, root, name)


def review_sentiment_classifier(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Train on reviews whose id is not a multiple of 5, score the others.

    Returns (review_id, label, score, predicted) for the held-out reviews and
    saves the fitted model for scoring jobs.
    """
    examples = training_examples(load_reviews(spark, data_dir))
    held_out = F.pmod(F.col("review_id"), F.lit(5)) == 0
    model = fit_and_save(examples.where(~held_out), output_root(spark, out_dir), MODEL_NAME + "_holdout")
    scored = score(model, examples.where(held_out))
    return scored.select("review_id", (F.col("label") == 1.0).alias("label"), "score", "predicted")


def feedback_sentiment_scoring(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Score the edited review texts with the model learned from the review
    table (loaded if saved, else fitted once and saved); writes the scores."""
    from textloom.sources.store import write_version

    root = output_root(spark, out_dir)
    # One model per review table: another table's model is never loaded.
    source = hashlib.sha1(data_dir.rstrip("/").encode()).hexdigest()[:12]
    model = load_or_fit(spark, training_examples(load_reviews(spark, data_dir)), root, f"{MODEL_NAME}-{source}")
    edits = read_table(spark, data_dir, "review_edits").distinct()
    updates = edits.where((F.lower(F.trim("op")) == "update") & F.col("review").isNotNull())
    scored = score(model, updates.select("edit_id", F.col("review").alias("text"))).select("edit_id", "score", "predicted")
    path = write_version(scored, root, "feedback_scores")
    return spark.read.parquet(path)
