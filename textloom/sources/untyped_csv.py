"""CSV files from other tools: names from the header, types from the values."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from textloom.functions.sqlfunctions import offer_tables

_OPTIONS = {"header": "true", "quote": '"', "escape": '"', "multiLine": "true", "lineSep": "\n", "encoding": "UTF-8",
            "ignoreLeadingWhiteSpace": "false", "ignoreTrailingWhiteSpace": "false", "mode": "FAILFAST", "maxCharsPerColumn": "-1"}


def _quoted(name: str) -> Column:
    return F.col("`" + name.replace("`", "``") + "`")


def read_untyped_csv(spark: SparkSession, path: str) -> DataFrame:
    """Read CSV of unknown columns; an empty field is null, quoted or not.

    Files have a header and end records with a line feed.  Fields may hold line
    breaks, doubled quotes and outer blanks, which all stay.  A column is bigint
    if every value is a whole number written the usual way (no leading zeros or
    plus sign), boolean if every value is True or False, else a string; one
    without values is a string.  All values are looked at, in one pass.
    Files with the same columns in different orders need a call each.
    """
    raw = spark.read.options(**_OPTIONS).option("inferSchema", "false").csv(path)
    raw = raw.select(*[F.nullif(_quoted(c), F.lit("")).alias(c) for c in raw.columns])
    checks = []
    for k, c in enumerate(raw.columns):
        value = _quoted(c)
        whole = F.coalesce(value.try_cast("long").cast("string") == value, F.lit(False))
        checks += [F.bool_and(F.when(value.isNotNull(), whole)).alias(f"whole{k}"),
                   F.bool_and(F.when(value.isNotNull(), value.isin("True", "False"))).alias(f"truth{k}")]
    found = raw.agg(*checks).first()
    kinds = ["long" if found[f"whole{k}"] else "boolean" if found[f"truth{k}"] else "string" for k in range(len(raw.columns))]
    return raw.select(*[_quoted(c).cast(kind).alias(c) for c, kind in zip(raw.columns, kinds)])


def load_posts_csv(spark: SparkSession, path: str, view: str = "foreign_posts") -> DataFrame:
    """Posts from another tool's CSV export, also offered to SQL as ``view``.

    Columns may come in any order.  ``is_retweet`` is true for True and false
    for False, and null for anything else."""
    found = read_untyped_csv(spark, path)
    types = dict(found.dtypes)
    flag = F.col("is_retweet")
    if types["is_retweet"] != "boolean":
        flag = F.when(flag.cast("string") == "True", True).when(flag.cast("string") == "False", False)
    texts, counts = ["handle", "text"], ["retweet_count", "favorite_count"]
    posts = found.select(F.col("post_id").cast("long").alias("post_id"), *[F.col(c).cast("string").alias(c) for c in texts], flag.alias("is_retweet"),
                         F.col("time").cast("string").alias("time"), *[F.col(c).cast("long").alias(c) for c in counts])
    offer_tables(**{view: posts})
    return posts
