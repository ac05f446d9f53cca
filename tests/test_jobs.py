"""The command-line job runs as its own process with input and output alone."""

import os
import subprocess
import sys
from pathlib import Path

import textloom
from textloom.plans import reviews


def test_review_job_as_a_process(spark, tiny_dir, tmp_path):
    root = str(Path(textloom.__file__).parent.parent)
    env = {k: v for k, v in os.environ.items() if k != "PYSPARK_GATEWAY_PORT" and k != "PYSPARK_GATEWAY_SECRET"}
    env |= {"PYTHONPATH": root, "PYSPARK_SUBMIT_ARGS": "--master local[2] --conf spark.ui.enabled=false pyspark-shell"}
    done = subprocess.run([sys.executable, f"{root}/textloom/plans/jobs.py", "reviews", f"{tiny_dir}/product_reviews.parquet", str(tmp_path)],
                          env=env, capture_output=True, text=True, timeout=300)
    assert done.returncode == 0, done.stderr[-2000:]
    written = dict(line.split("\t") for line in done.stdout.splitlines() if "\t" in line)
    got = spark.read.parquet(written["rating_distribution"]).collect()
    assert sorted(map(str, got)) == sorted(map(str, reviews.rating_distribution(spark, tiny_dir).collect()))
    assert len(written) == 4
