import pytest

from textloom.llm.decontamination import drop_contaminated
from textloom.llm.mixing import mix_sources


@pytest.mark.parametrize("text, stays", [
    ("what is the point of all this", True),
    ("he asked: what is the capital of france? nobody knew", False),
    ("what is the capital of spain", True),
])
def test_short_test_items_have_to_match_whole(spark, text, stays):
    benchmark = spark.createDataFrame([(1, "What is the capital of France?")], "item_id long, text string")
    docs = spark.createDataFrame([(1, text)], "doc_id long, text string")
    assert drop_contaminated(docs, benchmark).count() == stays


def test_null_and_empty_sources_stay_apart(spark):
    rows = [(i, "a b c d", s) for i, s in enumerate([None, "", "=", "x"] * 5)]
    mixed = mix_sources(spark.createDataFrame(rows, "doc_id long, text string, source string")).collect()
    assert len(mixed) == 20 and {r.source_size for r in mixed} == {20} and {r.source for r in mixed} == {None, "", "=", "x"}


def test_documents_are_shuffled_once(spark):
    docs = spark.createDataFrame([(1, "a b", "x")], "doc_id long, text string, source string")
    plan = mix_sources(docs)._jdf.queryExecution().executedPlan().toString()
    # One for the documents, and one for the table of buckets that meets them.
    assert plan.count("Exchange hashpartitioning(_of") <= 2
