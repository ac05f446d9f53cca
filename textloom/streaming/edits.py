"""Review edits merged into the stored review table as they arrive."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from textloom.plans.edited_reviews import apply_changes, current_reviews, edited_reviews_table, last_changes
from textloom.sources.merge_table import MergeTable
from textloom.sources.tables import REVIEW_EDITS
from textloom.streaming.feeds import stream_root, table_glob


def merge_edit_stream(table: MergeTable, source: str, checkpoint: str, max_files: int | None = None) -> None:
    """Merge all edits that ``source`` holds and the checkpoint hasn't seen."""
    def merge(batch: DataFrame, batch_id: int) -> None:
        table.merge(last_changes(batch), apply_changes, batch_id + 1)

    reader = table.spark.readStream.schema(REVIEW_EDITS)
    reader = reader.option("maxFilesPerTrigger", max_files) if max_files else reader
    query = reader.parquet(source).writeStream.foreachBatch(merge).option("checkpointLocation", checkpoint).trigger(availableNow=True)
    query.start().awaitTermination()


def streaming_edit_merge(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """The review table with all edits so far, whatever order they come in."""
    root = stream_root(spark, out_dir, "edit_merge", data_dir)
    table = edited_reviews_table(spark, data_dir, f"{root}/reviews")
    merge_edit_stream(table, table_glob(data_dir, "review_edits"), f"{root}/_checkpoint")
    return current_reviews(table).select("review_id", "rating", "review", "last_edit_at")
