"""Streams resume from their checkpoint without losing or repeating rows."""

from __future__ import annotations

import datetime
import glob
import shutil

import pytest
from pyspark.sql import functions as F

from rarewatch.plans import common
from rarewatch.plans.forests import load_model
from rarewatch.plans.scoring import score_rows
from rarewatch.streaming import scoring as streams
from rarewatch.streaming.alerts import alert_stream


@pytest.fixture()
def staged_feed(spark, sf001, tmp_path):
    """The feed cut into three files by arrival time, as a landing folder
    would receive it."""
    staged = tmp_path / "staged"
    feed = common.score_feed(spark, sf001)
    feed.repartitionByRange(3, "received_at").write.parquet(str(staged))
    files = sorted(glob.glob(str(staged / "part-*.parquet")))
    assert len(files) == 3
    return feed, files


def _land(files, folder):
    folder.mkdir(exist_ok=True)
    for f in files:
        shutil.copy(f, folder)


def test_score_stream_resumes(spark, sf001, tmp_path, staged_feed):
    feed, files = staged_feed
    forest = load_model(spark, sf001)
    landing = tmp_path / "landing"
    out, ckpt = str(tmp_path / "out"), str(tmp_path / "ckpt")
    _land(files[:1], landing)
    streams.score_stream(spark, str(landing), feed.schema, forest, out, ckpt).awaitTermination()
    first = spark.read.parquet(out).count()
    _land(files[1:], landing)
    streams.score_stream(spark, str(landing), feed.schema, forest, out, ckpt).awaitTermination()
    streams.score_stream(spark, str(landing), feed.schema, forest, out, ckpt).awaitTermination()
    got = spark.read.parquet(out)
    want = score_rows(feed, forest).drop("row_id")
    assert 0 < first < got.count() == feed.count()
    assert got.exceptAll(want.select(*got.columns)).count() == 0


def test_hourly_alerts_resume(spark, sf001, tmp_path, staged_feed):
    feed, files = staged_feed
    forest = load_model(spark, sf001)
    landing = tmp_path / "landing"
    parts, ckpt = str(tmp_path / "parts"), str(tmp_path / "ckpt")
    _land(files[:2], landing)
    streams.hourly_alert_stream(spark, str(landing), feed.schema, forest, parts, ckpt).awaitTermination()
    _land(files[2:], landing)
    streams.hourly_alert_stream(spark, str(landing), feed.schema, forest, parts, ckpt).awaitTermination()
    got = streams.hourly_alerts(spark, parts)
    scored = score_rows(feed, forest)
    want = scored.groupBy(F.date_trunc("hour", "received_at").alias("hour")).agg(
        F.count(F.lit(1)).alias("rows"), F.sum("predict").cast("bigint").alias("flagged"),
        F.countDistinct("txn_id").alias("distinct_txn"),
    )
    assert got.exceptAll(want).count() == 0 and want.exceptAll(got).count() == 0


def test_alerts_are_given_once_across_restarts(spark, sf001, tmp_path, staged_feed):
    feed, files = staged_feed
    forest = load_model(spark, sf001)
    flagged = score_rows(feed, forest).where("predict = 1").select("txn_id", "received_at", "p1")
    # Every alerted transaction is sent once more, a month after the others.
    late = feed.join(flagged.select("txn_id").distinct(), "txn_id", "left_semi")
    late = late.select(*feed.columns).withColumn("received_at", F.col("received_at") + F.expr("interval 30 days"))
    late.coalesce(1).write.parquet(str(tmp_path / "late"))
    landing, out, checkpoint = tmp_path / "landing", str(tmp_path / "alerts"), str(tmp_path / "checkpoint")
    counts = []
    for arrived in (files[:1], files[1:], glob.glob(str(tmp_path / "late" / "part-*.parquet"))):
        _land(arrived, landing)
        alert_stream(spark, str(landing), feed.schema, forest, out, checkpoint).awaitTermination()
        counts.append(spark.read.parquet(out).count())
    assert 0 < counts[0] < counts[1] == counts[2]
    first = flagged.groupBy("txn_id").agg(F.min("received_at").alias("alerted_at"))
    got = spark.read.parquet(out).select("txn_id", "alerted_at")
    assert got.exceptAll(first).isEmpty() and first.exceptAll(got).isEmpty()


def test_hours_ignore_summer_time(spark):
    before = spark.conf.get("spark.sql.session.timeZone")
    # This hour does not exist in New York.
    moment = datetime.datetime(2026, 3, 8, 2, 30, 15, 250)
    try:
        spark.conf.set("spark.sql.session.timeZone", "America/New_York")
        hours = spark.createDataFrame([(moment,)], "at timestamp_ntz").select(streams.hour_of("at").alias("hour"))
        assert hours.dtypes == [("hour", "timestamp_ntz")]
        assert hours.first()["hour"] == datetime.datetime(2026, 3, 8, 2)
    finally:
        spark.conf.set("spark.sql.session.timeZone", before)
