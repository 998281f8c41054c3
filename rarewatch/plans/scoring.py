"""Batch scoring with a saved forest: the feed job, evaluation of the test
split with a tuned threshold, and quality on feed rows already labelled."""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rarewatch.functions import rates
from rarewatch.operators import curve as curves
from rarewatch.operators import forest as forests
from rarewatch.operators.prepare import LABEL_COL, prepare_scoring_rows
from rarewatch.plans import common
from rarewatch.plans.forests import FLAGSHIP_MODEL, load_model, prepared_rows
from rarewatch.sources.csv import write_csv
from rarewatch.sources.workspace import fresh_path

SCORED_COLUMNS = ("p0", "p1", "predict")


def score_rows(feed: DataFrame, forest: forests.Forest, threshold: float | None = None) -> DataFrame:
    """Clean every feed row and append ``p0``, ``p1`` and ``predict``.

    Fails before any job runs when the input lacks a model feature; extra
    columns pass through.  No row is dropped or merged, and the plan is a
    single narrow projection: no shuffle.  ``threshold`` overrides the
    model's stored decision threshold.
    """
    missing = [f for f in forest.features if f not in feed.columns]
    if missing:
        raise ValueError(f"model {forest.model_name} needs columns missing from the input: {missing}")
    prepared = prepare_scoring_rows(feed, features=forest.features)
    return forests.score_with_forest(prepared, forest, threshold=threshold).drop("q")


def write_scored(scored: DataFrame, path: str) -> DataFrame:
    """Write ``scored`` as CSV at ``path`` and return its rows, running the forest
    once: the rows are stored first, and both come from there."""
    spark = scored.sparkSession
    rows = common.write_table(spark, scored, fresh_path(spark, "out", "scored"))
    write_csv(rows, path)
    return rows


def score_job(spark: SparkSession, data_dir: str, model_name: str = FLAGSHIP_MODEL,
              output: str | None = None, threshold: float | None = None) -> DataFrame:
    """Score the whole feed with a saved forest and write the scored rows as
    CSV with a header (replacing earlier output).  ``threshold`` replaces the
    stored one, e.g. to compare with a plain 0.5 rule."""
    forest = load_model(spark, data_dir, model_name)
    scored = score_rows(common.score_feed(spark, data_dir), forest, threshold)
    return write_scored(scored, output or common.output_path(spark, data_dir, "scored_feed", model_name))


def tuned_threshold(valid_scores: DataFrame, fallback: float = 0.5) -> float:
    """F1-best validation threshold (ties to the higher), ``fallback`` when
    validation lacks a class.  The answer is one number, brought to the
    driver to become a literal of the scoring plan."""
    scores = valid_scores.select("p1", LABEL_COL).persist(StorageLevel.MEMORY_AND_DISK)
    try:
        curve = curves.curve_rates(curves.threshold_curve(scores, [], "p1", LABEL_COL))
        row = curves.tune_threshold(curve, [], fallback).first()
    finally:
        scores.unpersist()
    return fallback if row is None else float(row["f1_threshold"])


def evaluate_saved_model(spark: SparkSession, data_dir: str, model_name: str = FLAGSHIP_MODEL,
                         output: str | None = None) -> DataFrame:
    """Score the test split with a saved forest and add the decision at the
    validation-tuned threshold; write the result as CSV."""
    forest = load_model(spark, data_dir, model_name)
    valid = forests.score_with_forest(prepared_rows(spark, data_dir, "valid"), forest)
    t = tuned_threshold(valid)
    test = forests.score_with_forest(prepared_rows(spark, data_dir, "test"), forest)
    out = test.select(
        "txn_id", LABEL_COL, "p0", "p1", "predict",
        F.when(F.col("p1") >= F.lit(t), F.lit(1)).otherwise(F.lit(0)).alias("predict_tuned"),
    )
    return write_scored(out, output or common.output_path(spark, data_dir, "test_predictions", model_name))


def feed_label_metrics(spark: SparkSession, data_dir: str, model_name: str = FLAGSHIP_MODEL) -> DataFrame:
    """Counts, rates and ROC AUC of a saved forest on feed transactions whose
    label is already known, each transaction once."""
    forest = load_model(spark, data_dir, model_name)
    known = prepare_scoring_rows(common.score_feed(spark, data_dir), features=forest.features)
    scored = forests.score_with_forest(known.where(F.col(LABEL_COL).isin(0, 1)), forest)
    labelled = scored.groupBy("txn_id").agg(
        F.min(LABEL_COL).alias("lo"), F.max(LABEL_COL).alias("hi"),
        F.max("p1").alias("p1"), F.max("predict").alias("predict"),
    ).where(F.col("lo") == F.col("hi")).select("txn_id", F.col("lo").alias(LABEL_COL), "p1", "predict")
    labelled = common.write_table(spark, labelled, fresh_path(spark, "out", "labelled_feed"))
    y, d = F.col(LABEL_COL), F.col("predict")
    counts = labelled.agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_if((y == 1) & (d == 1)).alias("tp"),
        F.count_if((y == 0) & (d == 0)).alias("tn"),
        F.count_if((y == 0) & (d == 1)).alias("fp"),
        F.count_if((y == 1) & (d == 0)).alias("fn"),
    )
    area = curves.curve_areas(curves.threshold_curve(labelled, [], "p1", LABEL_COL), []).select(
        F.lit(0).alias("_one"), "roc_auc"
    )
    return (
        counts.select(F.lit(0).alias("_one"), "*", *rates.rate_columns())
        .join(area, on="_one", how="left")
        .drop("_one")
    )
