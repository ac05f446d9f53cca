"""DuckDB SQL fragments that restate the text pipeline.

Queries keep reference SQL beside their code; the tests run it in DuckDB over
the same Parquet tables and compare.  These fragments spell out cleaning,
tokenizing, stop-word removal and n-grams in DuckDB's dialect, independently
of the Spark expressions.
"""

from __future__ import annotations

from textloom.functions.stopwords import sql_string_list

# Java's \s as an RE2 class (no-break space excluded).
WS = r"[ \t\n\v\f\r]"


def clean_sql(expr: str, chars: str) -> str:
    cls = "[" + "".join("\\" + c if c in "\\^]-[" else c for c in chars) + "]"
    return f"regexp_replace({expr}, '{cls}', '', 'g')"


def tokens_sql(expr: str) -> str:
    low = f"lower({expr})"
    trimmed = f"regexp_replace({low}, '{WS}+$', '')"
    return (
        f"(CASE WHEN {low} = '' THEN [''] WHEN {trimmed} = '' THEN []::VARCHAR[] "
        f"ELSE regexp_split_to_array({trimmed}, '{WS}') END)"
    )


def terms_sql(tokens: str) -> str:
    return f"list_filter({tokens}, lambda x: NOT list_contains([{sql_string_list()}], x))"


def ngrams_sql(terms: str, n: int) -> str:
    return (
        f"(CASE WHEN len({terms}) >= {n} THEN list_transform(range(1, len({terms}) - {n - 2}), "
        f"lambda i: array_to_string({terms}[i:i + {n - 1}], ' ')) ELSE []::VARCHAR[] END)"
    )


def is_positive_sql(rating: str = "rating") -> str:
    return f"(CASE WHEN {rating} IS NULL THEN NULL WHEN isnan({rating}) THEN false ELSE {rating} >= 4 END)"


EARLIEST_REVIEWS = (
    "SELECT * FROM product_reviews "
    "QUALIFY row_number() OVER (PARTITION BY review_id ORDER BY ingested_at) = 1"
)

LATEST_POSTS = (
    "SELECT * FROM social_posts "
    "QUALIFY row_number() OVER (PARTITION BY post_id ORDER BY collected_at DESC) = 1"
)
