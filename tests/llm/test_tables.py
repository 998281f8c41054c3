"""Intermediate results of a text corpus leave no shuffle files behind."""

from __future__ import annotations

import time

from pyspark.sql import functions as F

from rarewatch.llm.tables import release_shuffles, stored


def test_shuffle_files_go_once_their_result_is_stored(spark):
    def shuffle_files() -> set[str]:
        disk = spark.sparkContext._jvm.org.apache.spark.SparkEnv.get().blockManager().diskBlockManager()
        files = disk.getAllFiles()
        return {files.apply(i).getName() for i in range(files.size()) if files.apply(i).getName().startswith("shuffle_")}

    before = shuffle_files()
    counts = stored(spark.range(10_000).groupBy((F.col("id") % 997).alias("rest")).count(), "counts")
    made = shuffle_files() - before
    assert made
    end = time.monotonic() + 30
    while made & shuffle_files() and time.monotonic() < end:
        release_shuffles(spark)
        time.sleep(0.5)
    assert not made & shuffle_files() and counts.count() == 997
