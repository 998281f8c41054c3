"""Streaming plans over a data folder: each call starts a fresh stream in
its own run folder, unless it is given one, and returns the final result once the feed is consumed."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from rarewatch.plans import common
from rarewatch.plans.forests import FLAGSHIP_MODEL, load_model
from rarewatch.sources.tables import SCORE_FEED, table_path
from rarewatch.sources.workspace import fresh_path
from rarewatch.streaming import scoring as streams
from rarewatch.streaming.alerts import ALERT_SCHEMA, alert_stream


def score_stream_job(spark: SparkSession, data_dir: str, model_name: str = FLAGSHIP_MODEL,
                     run: str | None = None) -> DataFrame:
    """Score the feed as a stream with a saved forest; return the appended
    output table.  A ``run`` folder used before resumes from its checkpoint."""
    forest = load_model(spark, data_dir, model_name)
    run = run or fresh_path(spark, "streams", "score_stream")
    schema = common.score_feed(spark, data_dir).schema
    query = streams.score_stream(spark, table_path(data_dir, SCORE_FEED), schema, forest,
                                 f"{run}/output", f"{run}/checkpoint")
    query.awaitTermination()
    return spark.read.parquet(f"{run}/output")


def alert_stream_hourly(spark: SparkSession, data_dir: str, model_name: str = FLAGSHIP_MODEL) -> DataFrame:
    """Per arrival hour: feed rows, flagged rows and distinct transactions,
    counted over the feed read as a stream."""
    forest = load_model(spark, data_dir, model_name)
    run = fresh_path(spark, "streams", "alert_hourly")
    schema = common.score_feed(spark, data_dir).schema
    query = streams.hourly_alert_stream(spark, table_path(data_dir, SCORE_FEED), schema, forest,
                                        f"{run}/partials", f"{run}/checkpoint")
    query.awaitTermination()
    return streams.hourly_alerts(spark, f"{run}/partials")


def alert_once_stream(spark: SparkSession, data_dir: str, model_name: str = FLAGSHIP_MODEL,
                      run: str | None = None) -> DataFrame:
    """The first alert of every suspicious transaction in the feed read as a stream;
    the table of alerts.  A ``run`` folder used before resumes from its checkpoint."""
    forest = load_model(spark, data_dir, model_name)
    run = run or fresh_path(spark, "streams", "alert_once")
    schema = common.score_feed(spark, data_dir).schema
    query = alert_stream(spark, table_path(data_dir, SCORE_FEED), schema, forest, f"{run}/alerts", f"{run}/checkpoint")
    query.awaitTermination()
    return spark.read.schema(ALERT_SCHEMA).parquet(f"{run}/alerts")
