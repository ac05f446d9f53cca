from pyspark.ml.feature import NGram, StopWordsRemover, Tokenizer
from pyspark.sql import functions as F

from textloom.functions.labels import is_positive, popularity
from textloom.functions.stopwords import ENGLISH_STOP_WORDS
from textloom.functions.text import POST_PUNCTUATION, clean_text, explode_counts, ngrams, remove_stop_words, tokenize
from textloom.operators.ranking import with_group_row_number, with_row_number

TEXTS = ["A  b", " a", "a b  ", "", " ", "a\tb\nc", "a\r\nb", "a\xa0b", "Great battery life, great battery life!",
         "Broke.Fast", "The battery life is great.", "Not great battery life", "It is the", "bright  screen"]


def test_stop_words_equal_spark_default(spark):
    assert list(ENGLISH_STOP_WORDS) == StopWordsRemover.loadDefaultStopWords("english")


def test_tokens_stop_words_and_ngrams_match_spark_ml(spark):
    df = spark.createDataFrame([(t,) for t in TEXTS], "text string").withColumn("clean", clean_text("text"))
    ml = Tokenizer(inputCol="clean", outputCol="ml_tokens").transform(df)
    ml = StopWordsRemover(inputCol="ml_tokens", outputCol="ml_terms").transform(ml)
    ml = NGram(n=3, inputCol="ml_terms", outputCol="ml_grams").transform(ml)
    ours = (ml.withColumn("tokens", tokenize("clean")).withColumn("terms", remove_stop_words("tokens"))
            .withColumn("grams", ngrams("terms", 3)))
    for r in ours.collect():
        assert r.tokens == r.ml_tokens, r.text
        assert r.terms == r.ml_terms, r.text
        assert r.grams == r.ml_grams, r.text


def test_cleaning_deletes_without_inserting(spark):
    row = spark.createDataFrame([('Broke.Fast "quoted" #tag @me, ok?!',)], "t string").select(
        clean_text("t").alias("r"), clean_text("t", POST_PUNCTUATION).alias("p")).first()
    assert row.r == 'BrokeFast "quoted" #tag @me ok'
    assert row.p == "BrokeFast quoted #tag @me ok"


def test_null_text_gives_null(spark):
    r = spark.createDataFrame([(None,)], "t string").select(tokenize("t").alias("x"), ngrams(tokenize("t"), 3).alias("g")).first()
    assert r.x is None and r.g is None


def test_labels_and_popularity(spark):
    df = spark.createDataFrame([(5.0, 2147483647, 2147483647), (4.0, None, 1), (3.9, 1, 1), (float("nan"), 0, 0), (None, 0, 0), (0.0, 1, 2)],
                               "rating double, a int, b int")
    got = [(r.p, r.s) for r in df.select(is_positive("rating").alias("p"), popularity("a", "b").alias("s")).collect()]
    assert got == [(True, 4294967294), (True, None), (False, 2), (False, 0), (None, 0), (False, 3)]


def test_row_numbers_are_dense_whatever_the_partitioning(spark):
    df = spark.range(0, 5000).select((F.col("id") % 7).alias("g"), (F.col("id") * 7919 % 5000).alias("k")).repartition(13)
    out = with_group_row_number(df, "g", ["k"], out="seq", global_out="gseq", start=0).collect()
    assert sorted(r.gseq for r in out) == list(range(5000))
    by_group = {}
    for r in out:
        by_group.setdefault(r.g, []).append((r.k, r.seq))
    for rows in by_group.values():
        rows.sort()
        assert [s for _, s in rows] == list(range(len(rows)))
    ranked = with_row_number(df, [F.col("k").desc()], out="rank").collect()
    assert sorted(r.rank for r in ranked) == list(range(1, 5001))


def test_phrase_plan_has_no_python_and_no_cartesian(spark, odd_dir):
    from textloom.plans.reviews import positive_review_phrases

    plan = positive_review_phrases(spark, odd_dir)._jdf.queryExecution().executedPlan().toString()
    assert "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan
    assert "CartesianProduct" not in plan and "BroadcastNestedLoopJoin" not in plan


def test_elements_are_counted_inside_their_row(spark):
    rows = [(1, ["b", "a", "b", "", "", "b"]), (1, ["b"]), (2, []), (3, None), (4, [None, "c", None])]
    counted = explode_counts(spark.createDataFrame(rows, "id long, items array<string>"), "items", "item", "n", keep=["id"])
    assert sorted(counted.collect()) == [(1, "", 2), (1, "a", 1), (1, "b", 1), (1, "b", 3), (4, "c", 1)]
    # No table of the elements of many rows is built.
    assert "Aggregate" not in counted._jdf.queryExecution().executedPlan().toString()
