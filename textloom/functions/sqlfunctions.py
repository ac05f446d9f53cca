"""The text pipeline as SQL functions, and tables under names SQL can use.

After ``register_text_functions(spark)`` any SQL statement of the session can
clean, tokenize and cut texts into phrases.  The functions are SQL expressions
themselves, so a statement that calls them stays in the JVM.  Spark takes no such
call inside ``explode``: name the array in a subquery and explode that name.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from textloom.functions.stopwords import sql_string_list

# Signature and body of each function.
TEXT_FUNCTIONS = {
    # Deletes each of the characters in ``marks``.
    "clean_text(text STRING, marks STRING) RETURNS STRING": "translate(text, marks, '')",
    # Lower-case pieces between white space; trailing empty ones are dropped.
    "text_tokens(text STRING) RETURNS ARRAY<STRING>": r"""
        CASE WHEN text = '' THEN array('')
             WHEN text RLIKE r'^\s+\z' THEN CAST(array() AS ARRAY<STRING>)
             ELSE split(regexp_replace(lower(text), r'\s+\z', ''), r'\s', -1) END""",
    "significant_tokens(tokens ARRAY<STRING>) RETURNS ARRAY<STRING>": f"filter(tokens, t -> t NOT IN ({sql_string_list()}))",
    # Each run of n tokens, joined by blanks.
    "token_phrases(tokens ARRAY<STRING>, n INT) RETURNS ARRAY<STRING>": """
        CASE WHEN size(tokens) >= n THEN transform(sequence(1, size(tokens) - n + 1), i -> array_join(slice(tokens, i, n), ' '))
             WHEN tokens IS NOT NULL THEN CAST(array() AS ARRAY<STRING>) END""",
    # Distinct tokens that start with ``mark`` ('#' or '@') and go on.
    "marked_tokens(tokens ARRAY<STRING>, mark STRING) RETURNS ARRAY<STRING>":
        "array_distinct(filter(tokens, t -> startswith(t, mark) AND length(t) > length(mark)))",
}


def register_text_functions(spark: SparkSession) -> list[str]:
    """Make the functions callable in this session's SQL; returns their names."""
    for signature, body in TEXT_FUNCTIONS.items():
        spark.sql(f"CREATE OR REPLACE TEMPORARY FUNCTION {signature} RETURN {body}")
    return [signature.split("(")[0] for signature in TEXT_FUNCTIONS]


def offer_tables(**tables: DataFrame) -> None:
    """Let SQL of the session read each DataFrame under its keyword."""
    for name, df in tables.items():
        df.createOrReplaceTempView(name)
