import pytest

import corpus_pipeline


@pytest.mark.parametrize("lang", [None, "und"])
def test_texts_stay_when_no_language_is_named(spark, lang):
    rows = [(1, "some words", lang), (2, "слова", lang), (3, "12 !?", lang), (4, "", lang), (5, None, lang)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    assert {r.doc_id for r in corpus_pipeline.keep_known_languages(spark, docs, "").collect()} == {1, 2}
