"""Reading corpus tables and keeping intermediate ones in the shared folder."""

from __future__ import annotations

import uuid
from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, MapType

from textloom.session import shared_dir
from textloom.sources.tables import table_path

# Words are runs of anything but the six ASCII white-space characters.
WORD = r"[^\x20\x09-\x0D]+"


def read_corpus(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """The stored table ``name`` with whatever columns it has."""
    return spark.read.parquet(table_path(data_dir, name))


def stored(df: DataFrame) -> DataFrame:
    """Write ``df`` to a new Parquet folder in the shared folder and read it
    back: what follows is computed from the files, which outlive executors."""
    spark = df.sparkSession
    path = f"{shared_dir(spark)}/llm/{uuid.uuid4().hex}"
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)


def maps_as_entries(df: DataFrame) -> tuple[DataFrame, Callable[[DataFrame], DataFrame]]:
    """``df`` with map columns as arrays of entries, which can be hashed and
    sorted, and a function that turns them back in a result."""
    maps = [f.name for f in df.schema if isinstance(f.dataType, MapType)]

    def restore(result: DataFrame) -> DataFrame:
        entries = [c for c in maps if c in result.columns and isinstance(result.schema[c].dataType, ArrayType)]
        return result.withColumns({c: F.map_from_entries(c) for c in entries}) if entries else result

    return (df.withColumns({c: F.map_entries(c) for c in maps}) if maps else df), restore


def count_words(text: Column) -> Column:
    """Number of words as a long; a null text has none."""
    return F.coalesce(F.regexp_count(text, F.lit(WORD)), F.lit(0)).cast("long")


def keep_columns(df: DataFrame, added: list[str]) -> list[str]:
    """Columns of ``df`` that an operator adding ``added`` passes on: those
    with a clashing name (in any case) give way to the operator's own."""
    taken = {c.lower() for c in added}
    return [c for c in df.columns if c.lower() not in taken]
