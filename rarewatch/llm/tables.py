"""Tables of a text corpus and the shared folder for intermediate results."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from rarewatch.sources.tables import read_table
from rarewatch.sources.workspace import fresh_path


def documents(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "documents")


def stored(frame: DataFrame, name: str) -> DataFrame:
    """``frame`` written to the shared folder and read back, so that later steps
    neither repeat its work nor depend on the executors that did it."""
    path = fresh_path(frame.sparkSession, "corpus", name)
    frame.write.parquet(path)
    return frame.sparkSession.read.schema(frame.schema).parquet(path)


def release_shuffles(spark: SparkSession) -> None:
    """Let Spark delete the shuffle files of finished steps.

    It does so once the driver's memory no longer holds their plans, which a driver
    with memory to spare may not find out before the disks of the executors are full.
    """
    spark.sparkContext._jvm.System.gc()


def free_name(frame: DataFrame, name: str) -> str:
    """``name``, with underscores in front until no column of ``frame`` has it."""
    taken = {c.lower() for c in frame.columns}
    while name.lower() in taken:
        name = "_" + name
    return name
