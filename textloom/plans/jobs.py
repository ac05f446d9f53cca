"""End-to-end jobs that read an input, write several tables and return the
headline result.  Run one from the command line:

    PYTHONPATH=. spark-submit textloom/plans/jobs.py reviews <product_reviews.parquet> <out_dir>
    PYTHONPATH=. spark-submit textloom/plans/jobs.py posts <posts_csv_folder> <out_dir>

Checkpoints go to ``spark.checkpoint.dir``, or into the output folder if the
session names none.
"""

from __future__ import annotations

import argparse

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession

from textloom.operators.dedupe import earliest_reviews
from textloom.plans import reviews as R
from textloom.session import output_root
from textloom.sources.store import write_version
from textloom.sources.tables import PRODUCT_REVIEWS, read_parquet, table_path


def run_review_insights(spark: SparkSession, reviews_path: str, out_dir: str) -> dict[str, str]:
    """Profile ratings, label sentiment and count trigrams per label.

    Reads the review Parquet with its declared schema and writes four tables
    under ``out_dir``: ``rating_distribution``, ``rating_summary``,
    ``labelled_reviews`` and ``label_phrase_counts``.  The de-duplicated
    reviews are persisted once and shared by all four.  Returns the written
    folders by table name.
    """
    raw = read_parquet(spark, reviews_path, PRODUCT_REVIEWS)
    unique = earliest_reviews(raw).persist(StorageLevel.MEMORY_AND_DISK)
    try:
        written = {
            "rating_distribution": write_version(R.rating_histogram(unique.select("rating")), out_dir, "rating_distribution"),
            "rating_summary": write_version(R.rating_stats(unique.select("rating")), out_dir, "rating_summary"),
            "labelled_reviews": write_version(
                R.labelled(unique).select("review_id", "product_id", "reviewer_id", "rating", "review", "is_positive"),
                out_dir, "labelled_reviews",
            ),
            "label_phrase_counts": write_version(R.label_phrase_counts(unique, 3), out_dir, "label_phrase_counts"),
        }
    finally:
        unique.unpersist()
    return written


def review_insights_job(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Run the review job on ``data_dir``'s review table; returns the phrase
    counts per label (is_positive, ngram, count) as written."""
    written = run_review_insights(spark, table_path(data_dir, "product_reviews"), output_root(spark, out_dir) + "/review_insights")
    return spark.read.parquet(written["label_phrase_counts"])


def main(argv=None) -> None:
    parser = argparse.ArgumentParser(description="textloom batch jobs")
    parser.add_argument("job", choices=["reviews", "posts"])
    parser.add_argument("input")
    parser.add_argument("out_dir")
    args = parser.parse_args(argv)
    spark = SparkSession.builder.appName(f"textloom-{args.job}").getOrCreate()
    if not spark.conf.get("spark.checkpoint.dir", None):
        spark.sparkContext.setCheckpointDir(args.out_dir.rstrip("/") + "/checkpoints")
    if args.job == "reviews":
        written = run_review_insights(spark, args.input, args.out_dir)
    else:
        from textloom.plans.posts import run_post_insights

        written = run_post_insights(spark, args.input, args.out_dir)
    for name, path in written.items():
        print(f"{name}\t{path}")


if __name__ == "__main__":
    main()
