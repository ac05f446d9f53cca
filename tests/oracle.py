"""Compare a Spark result with DuckDB running reference SQL on the same files."""

from __future__ import annotations

import datetime as dt
import math
from collections import Counter

import duckdb

TABLES = ("product_reviews", "products", "review_edits", "social_posts", "accounts", "embeddings", "partner_reviews")


def duck_rows(data_dir: str, sql: str):
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{data_dir}/{t}.parquet')")
    cur = con.execute(sql)
    cols = [d[0] for d in cur.description]
    return cols, cur.fetchall()


def norm(v):
    if v is None:
        return None
    if isinstance(v, float):
        return "nan" if math.isnan(v) else round(v, 6) + 0.0
    if isinstance(v, dt.datetime):
        if v.tzinfo is None:
            v = v.replace(tzinfo=dt.timezone.utc)
        return v.astimezone(dt.timezone.utc).isoformat()
    if isinstance(v, (list, tuple)):
        return tuple(norm(x) for x in v)
    if hasattr(v, "asDict"):
        return tuple(norm(x) for x in v)
    return v


def spark_rows(df):
    return df.columns, [tuple(norm(x) for x in r) for r in df.collect()]


def assert_same(df, data_dir: str, sql: str, max_diff: int = 0):
    s_cols, s_rows = spark_rows(df)
    d_cols, d_raw = duck_rows(data_dir, sql)
    assert s_cols == d_cols, (s_cols, d_cols)
    d_rows = [tuple(norm(x) for x in r) for r in d_raw]
    a, b = Counter(s_rows), Counter(d_rows)
    only_spark = a - b
    only_duck = b - a
    assert len(only_spark) + len(only_duck) <= max_diff, (
        f"{len(s_rows)} vs {len(d_rows)} rows; spark-only {list(only_spark.items())[:3]}; "
        f"duckdb-only {list(only_duck.items())[:3]}"
    )
