"""Scoring the transaction feed as an unbounded stream.

The feed folder is read with the Parquet file source, oldest files first; a
micro-batch takes all that is there, or as much as ``bytes_per_batch`` allows.  Scoring is stateless and narrow
(clean, walk the forest, decide), so each micro-batch scales with its own
size only.  Progress lives in the query's checkpoint: after a stop, a
restart resumes at the first unprocessed file.

* :func:`score_stream` appends scored rows to a Parquet table through the
  file sink, whose commit log makes every batch land exactly once.
* :func:`hourly_alert_stream` pre-aggregates each micro-batch to one row per
  (arrival hour, transaction) and writes it to a partition named by the
  batch id, replacing that partition, so a replayed batch overwrites itself
  instead of adding twice.  :func:`hourly_alerts` merges the partitions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from rarewatch.operators import forest as forests
from rarewatch.operators.prepare import prepare_scoring_rows


def _is_directory(spark: SparkSession, path: str) -> bool:
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return bool(p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).getFileStatus(p).isDirectory())


def feed_stream(spark: SparkSession, path: str, schema: StructType, bytes_per_batch: str | None = None) -> DataFrame:
    """The feed as a stream, oldest files first.

    ``path`` is a folder of Parquet files (new files are picked up as they
    arrive) or a single file, which is watched through its folder with a
    name filter.
    """
    reader = spark.readStream.schema(schema).option("latestFirst", "false")
    if bytes_per_batch is not None:
        reader = reader.option("maxBytesPerTrigger", bytes_per_batch)
    if _is_directory(spark, path):
        return reader.parquet(path)
    folder, _, name = path.rstrip("/").rpartition("/")
    return reader.option("pathGlobFilter", name).parquet(folder)


def scored_stream(feed: DataFrame, forest: forests.Forest) -> DataFrame:
    """Clean and score a (streaming) feed: ``p0``, ``p1`` and ``predict``."""
    missing = [f for f in forest.features if f not in feed.columns]
    if missing:
        raise ValueError(f"model {forest.model_name} needs columns missing from the feed: {missing}")
    prepared = prepare_scoring_rows(feed, features=forest.features, with_row_id=False)
    return forests.score_with_forest(prepared, forest).drop("q")


def score_stream(spark: SparkSession, feed_path: str, schema: StructType, forest: forests.Forest,
                 output: str, checkpoint: str, bytes_per_batch: str | None = None, available_now: bool = True):
    """Start the scoring stream; scored rows are appended to ``output``.

    With ``available_now`` the query processes what is there in
    micro-batches and stops; otherwise it keeps polling for new files.
    Returns the running query.
    """
    scored = scored_stream(feed_stream(spark, feed_path, schema, bytes_per_batch), forest)
    writer = (
        scored.writeStream.format("parquet")
        .option("checkpointLocation", checkpoint)
        .outputMode("append")
    )
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="10 seconds")
    return writer.start(output)


def hour_of(name: str) -> Column:
    """The hour that a wall-clock time falls in, whatever the session's time zone and
    its summer time (``date_trunc`` would convert to that zone first)."""
    return F.col(name) - F.make_dt_interval(mins=F.minute(name), secs=F.extract(F.lit("SECOND"), F.col(name)))


def hourly_alert_stream(spark: SparkSession, feed_path: str, schema: StructType, forest: forests.Forest,
                        partials: str, checkpoint: str, bytes_per_batch: str | None = None, available_now: bool = True):
    """Start the alert-count stream writing per-batch partial counts."""
    scored = scored_stream(feed_stream(spark, feed_path, schema, bytes_per_batch), forest)
    keyed = scored.select(hour_of("received_at").alias("hour"), "txn_id", "predict")

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        part = batch.groupBy("hour", "txn_id").agg(
            F.count(F.lit(1)).alias("rows"), F.sum("predict").cast("bigint").alias("flagged")
        )
        part.write.mode("overwrite").parquet(f"{partials}/batch_id={batch_id}")

    writer = keyed.writeStream.foreachBatch(write_batch).option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="10 seconds")
    return writer.start()


def hourly_alerts(spark: SparkSession, partials: str) -> DataFrame:
    """Merge the partial counts: per arrival hour, all rows, flagged rows
    and distinct transactions.  Two aggregations; the first spreads a busy
    hour over its transactions, the second combines partial sums before its
    shuffle."""
    parts = spark.read.parquet(partials)
    per_txn = parts.groupBy("hour", "txn_id").agg(F.sum("rows").alias("rows"), F.sum("flagged").alias("flagged"))
    return per_txn.groupBy("hour").agg(
        F.sum("rows").cast("bigint").alias("rows"),
        F.sum("flagged").cast("bigint").alias("flagged"),
        F.count(F.lit(1)).alias("distinct_txn"),
    )
