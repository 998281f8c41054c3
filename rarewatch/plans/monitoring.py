"""Watching the data: what cleaning discards, how far the feed has drifted, and where
card data may have been stolen."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rarewatch.operators import cleaning
from rarewatch.operators.drift import distribution_distance
from rarewatch.operators.exposure import merchant_exposure
from rarewatch.operators.prepare import LABEL_COL, cast_numeric, feature_columns, fill_features, prepare_scoring_rows
from rarewatch.plans import common
from rarewatch.sources.workspace import stored


def cleaning_report(spark: SparkSession, data_dir: str, quarantine: str | None = None) -> DataFrame:
    """Per column of the labelled export, how many values preparation replaces by 0.0
    or drops, by kind.  Rows without a usable label are written as they came to the
    ``quarantine`` table, replacing an earlier one."""
    raw = common.card_txn(spark, data_dir)
    path = quarantine or common.output_path(spark, data_dir, "quarantine", "card_txn")
    common.write_table(spark, cleaning.rejected_rows(raw), path)
    return cleaning.unusable_values(raw, [*feature_columns(raw.columns), LABEL_COL])


def feature_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per feature, the distance between its distribution in the training rows and in
    the incoming feed."""
    features = feature_columns(common.card_txn(spark, data_dir).columns)
    train = common.prepared_split(spark, data_dir, with_row_id=False, splits=("train",))
    trained_on = stored(train.select(*features), "trained_on")
    feed = stored(prepare_scoring_rows(common.score_feed(spark, data_dir), with_row_id=False).select(*features), "feed")
    return distribution_distance(trained_on, feed, features).select(
        "feature", F.col("reference_rows").alias("train_rows"), F.col("current_rows").alias("feed_rows"), "distance"
    )


def compromised_merchants(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merchants where cards shopped before their first fraud, and how much more often
    than elsewhere.  Reads four columns; repeated rows need no removal for this."""
    raw = common.card_txn(spark, data_dir).select("card_id", "merchant_id", "Time", LABEL_COL)
    return merchant_exposure(fill_features(cast_numeric(raw), ["Time"]))
