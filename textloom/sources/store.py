"""Versioned Parquet tables.

A job "replaces" a table by writing a complete new version folder
(``<root>/<name>/v=<millis>-<nonce>``) and readers take the newest version
that Spark committed (it holds ``_SUCCESS``).  Nothing is ever deleted, so a
failed or repeated run can never lose the previous good version, and a retry
of the same input yields the same content.
"""

from __future__ import annotations

import time
import uuid

from pyspark.sql import DataFrame, SparkSession


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    jpath = jvm.org.apache.hadoop.fs.Path(path)
    return jpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), jpath


def new_version_path(root: str, name: str) -> str:
    return f"{root}/{name}/v={int(time.time() * 1000):013d}-{uuid.uuid4().hex[:8]}"


def write_version(df: DataFrame, root: str, name: str, partition_by=None, fmt: str = "parquet", **options) -> str:
    """Write ``df`` as a new version of table ``name``; returns its folder."""
    path = new_version_path(root, name)
    writer = df.write.mode("errorifexists").format(fmt).options(**options)
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.save(path)
    return path


def commit_version(spark: SparkSession, path: str) -> None:
    """Mark a version complete whose writer leaves no ``_SUCCESS``, such as a
    model's."""
    fs, marker = _fs(spark, f"{path}/_SUCCESS")
    fs.create(marker).close()


def committed_versions(spark: SparkSession, root: str, name: str) -> list[str]:
    """Committed version folders of ``name``, oldest first."""
    fs, table = _fs(spark, f"{root}/{name}")
    if not fs.exists(table):
        return []
    jvm = spark.sparkContext._jvm
    found = []
    for status in fs.listStatus(table):
        p = status.getPath()
        if status.isDirectory() and p.getName().startswith("v=") and fs.exists(jvm.org.apache.hadoop.fs.Path(p, "_SUCCESS")):
            found.append(p.toString())
    return sorted(found, key=lambda s: s.rsplit("/", 1)[-1])


def latest_version(spark: SparkSession, root: str, name: str) -> str | None:
    versions = committed_versions(spark, root, name)
    return versions[-1] if versions else None


def read_latest(spark: SparkSession, root: str, name: str, schema=None, fmt: str = "parquet", **options) -> DataFrame:
    """The newest committed version of table ``name``."""
    path = latest_version(spark, root, name)
    if path is None:
        raise FileNotFoundError(f"no committed version of {name} under {root}")
    reader = spark.read.format(fmt).options(**options)
    if schema is not None:
        reader = reader.schema(schema)
    return reader.load(path)


def committed_batches(spark: SparkSession, folder: str) -> dict[int, str]:
    """batch id -> committed folder ``batch=<id>-<nonce>`` under ``folder``."""
    fs, root = _fs(spark, folder)
    if not fs.exists(root):
        return {}
    jvm = spark.sparkContext._jvm
    done = {}
    for status in fs.listStatus(root):
        name = status.getPath().getName()
        if status.isDirectory() and name.startswith("batch=") and fs.exists(jvm.org.apache.hadoop.fs.Path(status.getPath(), "_SUCCESS")):
            done.setdefault(int(name.split("=")[1].split("-")[0]), status.getPath().toString())
    return done


def path_exists(spark: SparkSession, path: str) -> bool:
    fs, p = _fs(spark, path)
    return bool(fs.exists(p))
