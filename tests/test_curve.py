"""Threshold curves, areas and optima."""

from __future__ import annotations

import pytest
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.sql import functions as F

from rarewatch.operators import curve as curves
from rarewatch.plans import evaluation

# Ten made-up scores with labels; the optima and areas are worked by hand.
SCORES = [(0.9, 1), (0.8, 1), (0.8, 0), (0.6, 1), (0.4, 0), (0.3, 0), (0.3, 1), (0.1, 0), (0.0, 0), (0.0, 0)]


@pytest.fixture()
def scored(spark):
    return spark.createDataFrame(SCORES, "p1 double, Class int")


def test_curve_points(scored):
    curve = curves.curve_rates(curves.threshold_curve(scored))
    got = {r["threshold"]: (r["tp"], r["fp"], round(r["accuracy"], 6), round(r["precision"], 6),
                            round(r["recall"], 6), round(r["f1"], 6)) for r in curve.collect()}
    assert got == {
        0.9: (1, 0, 0.7, 1.0, 0.25, 0.4), 0.8: (2, 1, 0.7, 0.666667, 0.5, 0.571429),
        0.6: (3, 1, 0.8, 0.75, 0.75, 0.75), 0.4: (3, 2, 0.7, 0.6, 0.75, 0.666667),
        0.3: (4, 3, 0.7, 0.571429, 1.0, 0.727273), 0.1: (4, 4, 0.6, 0.5, 1.0, 0.666667),
        0.0: (4, 6, 0.4, 0.4, 1.0, 0.571429),
    }


def test_best_thresholds(scored):
    best = curves.best_thresholds(curves.curve_rates(curves.threshold_curve(scored)))
    got = {r["metric"]: (r["threshold"], round(r["value"], 6)) for r in best.collect()}
    assert got == {"accuracy": (0.6, 0.8), "f1": (0.6, 0.75), "precision": (0.9, 1.0), "recall": (0.3, 1.0)}


def test_areas_match_spark_evaluator(scored):
    area = curves.curve_areas(curves.threshold_curve(scored)).first()
    assert area["roc_auc"] == pytest.approx(0.833333, abs=1e-6)
    assert area["pr_auc"] == pytest.approx(0.781845, abs=1e-6)
    data = scored.select(F.col("p1").alias("rawPrediction"), F.col("Class").cast("double").alias("label"))
    for metric, key in (("areaUnderROC", "roc_auc"), ("areaUnderPR", "pr_auc")):
        ev = BinaryClassificationEvaluator(metricName=metric, numBins=0)
        assert ev.evaluate(data) == pytest.approx(area[key], abs=1e-12)


def test_missing_class_gives_null_areas_and_fallback(spark):
    df = spark.createDataFrame([(0.2, 0), (0.4, 0)], "p1 double, Class int")
    curve = curves.curve_rates(curves.threshold_curve(df))
    area = curves.curve_areas(curve).first()
    assert area["roc_auc"] is None and area["pr_auc"] is None
    tuned = curves.tune_threshold(curve).first()
    assert tuned["f1_threshold"] == 0.5 and tuned["f1_value"] is None


@pytest.mark.parametrize("ranges", [1, 2, 7, 64])
def test_curve_independent_of_ranges(spark, sf001, ranges):
    rows = evaluation.common.scored_labels(spark, sf001)
    base = curves.threshold_curve(rows, ["model_id", "split"], ranges=1)
    other = curves.threshold_curve(rows, ["model_id", "split"], ranges=ranges)
    assert base.exceptAll(other).count() == 0 and other.exceptAll(base).count() == 0


def test_recall_never_falls_as_threshold_falls(spark, sf001):
    curve = evaluation.threshold_curve(spark, sf001).orderBy("model_id", "split", F.desc("threshold")).collect()
    last = {}
    for r in curve:
        key = (r["model_id"], r["split"])
        assert r["recall"] >= last.get(key, 0.0)
        assert r["tp"] + r["fn"] == curve[0]["tp"] + curve[0]["fn"] or key != (curve[0]["model_id"], curve[0]["split"])
        last[key] = r["recall"]


def test_approx_auc_within_stated_error(spark, sf001):
    exact = {r["model_id"]: r["roc_auc"] for r in evaluation.roc_auc(spark, sf001).where("split = 'test'").collect()}
    approx = evaluation.approx_roc_auc(spark, sf001).collect()
    for r in approx:
        if exact[r["model_id"]] is None:
            assert r["roc_auc"] is None
        else:
            assert abs(r["roc_auc"] - exact[r["model_id"]]) <= 0.005


def test_score_deciles_are_ordered_actual_scores(spark, sf001):
    dec = evaluation.score_deciles(spark, sf001).collect()
    scores = {(r["model_id"], r["p1"]) for r in evaluation.common.model_score(spark, sf001).collect()}
    by_model = {}
    for r in sorted(dec, key=lambda r: (r["model_id"], r["q"])):
        assert (r["model_id"], r["value"]) in scores
        assert r["value"] >= by_model.get(r["model_id"], -1.0)
        by_model[r["model_id"]] = r["value"]
