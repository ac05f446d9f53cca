from pyspark.ml import Pipeline
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import HashingTF, Tokenizer

from textloom.plans import sentiment


def test_a_saved_model_is_loaded_again(spark, tmp_path, monkeypatch):
    stages = [Tokenizer(inputCol="text", outputCol="words"), HashingTF(inputCol="words", outputCol="features", numFeatures=64), LogisticRegression(maxIter=3)]
    fits = []
    monkeypatch.setattr(sentiment, "sentiment_pipeline", lambda: fits.append(1) or Pipeline(stages=stages))
    examples = spark.createDataFrame([("good", 1.0), ("bad", 0.0)] * 5, "text string, label double")
    scores = [[r.score for r in sentiment.score(sentiment.load_or_fit(spark, examples, str(tmp_path)), examples).collect()] for _ in range(2)]
    assert len(fits) == 1 and scores[0] == scores[1]
