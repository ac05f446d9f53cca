"""A Parquet table that takes merges, each of which rewrites only what it touches.

Rows lie in buckets by a hash of their key.  A merge reads and writes the
buckets that its changes fall into; a small list of all buckets' folders then
becomes the table's next version.  Readers see the version before or the one
after, and a merge that fails leaves nothing but unread files.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable

from pyspark import StorageLevel
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from textloom.sources.store import committed_batches, path_exists

_BUCKET = "_bucket"


class MergeTable:
    """The table in folder ``root``, with one row per ``key`` (columns).

    The number of buckets is set when the table is created: choose it so that
    one bucket fits a task."""

    def __init__(self, spark: SparkSession, root: str, key: str | list[str], schema: StructType):
        self.spark, self.root, self.schema = spark, root, schema
        self.key = [key] if isinstance(key, str) else key

    def _version(self) -> tuple[int, int, dict[int, str]] | None:
        """Id, number of buckets, and folder of each that has rows."""
        versions = committed_batches(self.spark, f"{self.root}/versions")
        if not versions:
            return None
        rows = self.spark.read.parquet(versions[max(versions)]).collect()
        return max(versions), rows[0]["buckets"], {r["bucket"]: r["path"] for r in rows if r["path"]}

    def exists(self) -> bool:
        return self._version() is not None

    def _bucket(self, buckets: int) -> Column:
        return F.pmod(F.xxhash64(*self.key), F.lit(buckets)).cast("int")

    def _read(self, folders: list[str]) -> DataFrame:
        if not folders:
            return self.spark.createDataFrame([], self.schema)
        return self.spark.read.schema(self.schema).parquet(*folders)

    def _write(self, rows: DataFrame, buckets: int, touched: list[int], kept: dict[int, str], version: int) -> None:
        data = f"{self.root}/data/{uuid.uuid4().hex}"
        rows = rows.select(*self.schema.fieldNames()).withColumn(_BUCKET, self._bucket(buckets))
        rows.repartition(_BUCKET).write.partitionBy(_BUCKET).parquet(data)
        fresh = {b: f"{data}/{_BUCKET}={b}" for b in touched}
        folders = kept | {b: path for b, path in fresh.items() if path_exists(self.spark, path)}
        listed = [(buckets, b, folders[b]) for b in sorted(folders)] or [(buckets, -1, None)]
        versions = self.spark.createDataFrame(listed, "buckets int, bucket int, path string").coalesce(1)
        versions.write.parquet(f"{self.root}/versions/batch={version:012d}-{uuid.uuid4().hex[:8]}")

    def create(self, rows: DataFrame, buckets: int) -> None:
        self._write(rows, buckets, list(range(buckets)), {}, 0)

    def read(self) -> DataFrame:
        found = self._version()
        if found is None:
            raise FileNotFoundError(f"no table in {self.root}")
        return self._read(list(found[2].values()))

    def merge(self, changes: DataFrame, combine: Callable[[DataFrame, DataFrame], DataFrame], version: int | None = None) -> None:
        """Replace the rows in all buckets that ``changes`` touch by
        ``combine(rows, changes)``.  Versions count from 1; one that the table
        already has is skipped, so a merge can be repeated.  By default the next
        one is taken."""
        last, buckets, folders = self._version()
        version = last + 1 if version is None else version
        if version <= last:
            return
        changes = changes.persist(StorageLevel.MEMORY_AND_DISK)
        try:
            touched = [r[0] for r in changes.select(self._bucket(buckets)).distinct().collect()]
            rows = self._read([folders[b] for b in touched if b in folders])
            self._write(combine(rows, changes), buckets, touched, {b: p for b, p in folders.items() if b not in touched}, version)
        finally:
            changes.unpersist()
