import pytest
from pyspark.sql import functions as F

from tests.oracle import assert_same
from textloom.functions import text
from textloom.functions.sqlfunctions import offer_tables, register_text_functions
from textloom.plans.sql import HASHTAG_PHRASES_SQL, hashtag_phrases
from textloom.sources.untyped_csv import load_posts_csv, read_untyped_csv

TEXTS = [None, "", " ", "\n\t", "a", " Hi, THERE you.  #Tag #tag # @me ", 'say "no"! to\r\nit ', "I'm é😀 the #x\t"]


def test_functions_agree_with_columns(spark):
    register_text_functions(spark)
    rows = spark.createDataFrame([(t,) for t in TEXTS], "text string")
    offer_tables(odd_texts=rows)
    got = spark.sql("""
        WITH a AS (SELECT text, clean_text(text, '!,?."') AS clean FROM odd_texts), b AS (SELECT *, text_tokens(clean) AS tokens FROM a)
        SELECT text, clean, tokens, significant_tokens(tokens) AS terms, token_phrases(tokens, 2) AS pairs, marked_tokens(tokens, '#') AS tags FROM b""")
    clean = text.clean_text("text", text.POST_PUNCTUATION)
    tokens = text.tokenize(clean)
    want = rows.select("text", clean, tokens, text.remove_stop_words(tokens), text.ngrams(tokens, 2), F.array_distinct(text.prefixed_tokens(tokens, "#")))
    assert list(map(tuple, got.collect())) == list(map(tuple, want.collect()))


def test_functions_stay_in_the_jvm(spark, tiny_dir):
    assert "Python" not in hashtag_phrases(spark, tiny_dir)._jdf.queryExecution().toString()


@pytest.mark.parametrize("part", ["data_dir", "odd_dir"])
def test_hashtag_phrases(spark, request, part):
    folder = request.getfixturevalue(part)
    assert_same(hashtag_phrases(spark, folder), folder, HASHTAG_PHRASES_SQL)


def test_own_statement(spark, tiny_dir):
    got = hashtag_phrases(spark, tiny_dir, "SELECT count(DISTINCT post_id) AS n FROM posts")
    assert got.first().n == spark.read.parquet(f"{tiny_dir}/social_posts.parquet").select("post_id").distinct().count()


def test_types_come_from_all_values(spark, tmp_path):
    # Made-up values; the last row alone decides some types.
    (tmp_path / "a.csv").write_bytes(
        b'id,big,zero,flag,"odd ,name.",none,text\n1,9223372036854775807,1,True,x,,"a\r\n""b"" "\n-2,9223372036854775808,01,False,,"",  c\\\n')
    got = read_untyped_csv(spark, str(tmp_path / "a.csv"))
    assert got.dtypes == [("id", "bigint"), ("big", "string"), ("zero", "string"), ("flag", "boolean"), ("odd ,name.", "string"), ("none", "string"), ("text", "string")]
    assert [tuple(r) for r in got.collect()] == [
        (1, "9223372036854775807", "1", True, "x", None, 'a\r\n"b" '), (-2, "9223372036854775808", "01", False, None, None, "  c\\")]


def test_other_flags_are_null(spark, tmp_path):
    (tmp_path / "a.csv").write_text("time,is_retweet,text,handle,favorite_count,retweet_count,post_id\n2020-01-01T00:00:00,yes,1,2,3,,4\n,True,,,,,5\n")
    got = load_posts_csv(spark, str(tmp_path / "a.csv"), "one_export").collect()
    assert [tuple(r) for r in got] == [(4, "2", "1", None, "2020-01-01T00:00:00", None, 3), (5, None, None, True, None, None, None)]
    assert spark.table("one_export").count() == 2
