"""The training job: quality floors, saved model, export and reports."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F

from rarewatch.operators import curve as curves
from rarewatch.operators import forest as forests
from rarewatch.operators import training as trainer
from rarewatch.plans import training
from tests.oracle import duck


@pytest.fixture(scope="module")
def predictions(spark, sf001):
    return training.train_fraud_job(spark, sf001)


def test_job_output_and_quality(spark, sf001, predictions):
    cols = predictions.columns
    assert cols[-6:] == ["Class", "row_id", "p0", "p1", "predict", "predict_tuned"]
    area = curves.curve_areas(curves.threshold_curve(predictions, [], "p1", "Class")).first()
    assert area["roc_auc"] >= 0.90 and area["pr_auc"] >= 0.50
    assert predictions.select("row_id").distinct().count() == predictions.count()
    assert predictions.where(F.abs(F.col("p0") + F.col("p1") - 1) > 1e-12).count() == 0


def test_metadata_row(spark, sf001, predictions):
    meta = training.fit_balanced_forest(spark, sf001).first()
    assert meta["features"][0] == "Time" and meta["features"][-1] == "Amount" and len(meta["features"]) == 30
    assert meta["label_col"] == "Class" and 1 <= meta["n_trees"] <= 300 and meta["max_depth"] <= 25
    assert meta["weight_fraud"] > meta["weight_normal"] == 1.0


def test_reports(spark, sf001, predictions):
    rules = {r["rule"]: r for r in training.trained_decision_report(spark, sf001).collect()}
    assert set(rules) == {"predict", "predict_tuned"}
    assert rules["predict_tuned"]["rows"] == predictions.count()
    assert rules["predict_tuned"]["tp"] + rules["predict_tuned"]["fn"] == predictions.where("Class = 1").count()
    rank = training.trained_ranking_report(spark, sf001).first()
    assert rank["best_recall_value"] == 1.0 and rank["roc_auc"] >= 0.90
    imp = training.trained_feature_importance(spark, sf001).orderBy("rank").collect()
    assert sum(r["importance"] for r in imp) == pytest.approx(1.0)
    top = {r["feature"] for r in imp[:5]}
    assert len(top & {"V14", "V12", "V17", "V10", "V4", "V11", "V3"}) >= 2
    s = training.trained_forest_summary(spark, sf001).first()
    assert 1 <= s["trees"] <= 300 and s["max_depth"] <= 25 and s["min_leaves"] >= 1
    assert s["min_depth"] <= s["mean_depth"] <= s["max_depth"]


def test_plain_sql_walks_exported_nodes(spark, sf001, tmp_path):
    nodes = training.export_trained_forest(spark, sf001).where(F.col("tree_id") < 5)
    rows = training.prepared_table(spark, sf001).where(F.col("split") == "test").limit(40)
    nodes.toPandas().to_parquet(tmp_path / "nodes.parquet")
    rows.toPandas().to_parquet(tmp_path / "rows.parquet")
    con = duck(str(tmp_path))
    features = ", ".join(c for c in rows.columns if c not in ("txn_id", "card_id", "merchant_id", "Class", "row_id",
                                                              "split"))
    sql = f"""
    WITH RECURSIVE r AS (SELECT * FROM read_parquet('{tmp_path}/rows.parquet')),
    n AS (SELECT * FROM read_parquet('{tmp_path}/nodes.parquet')),
    v AS (UNPIVOT (SELECT row_id, {features} FROM r) ON {features} INTO NAME feature VALUE value),
    walk(row_id, tree_id, node_id) AS (
      SELECT r.row_id, t.tree_id, 0 FROM r, (SELECT DISTINCT tree_id FROM n) t
      UNION ALL
      SELECT w.row_id, w.tree_id, CASE WHEN v.value <= n.split_value THEN n.left_child ELSE n.right_child END
      FROM walk w JOIN n ON n.tree_id = w.tree_id AND n.node_id = w.node_id AND n.left_child >= 0
      LEFT JOIN v ON v.row_id = w.row_id AND v.feature = n.feature)
    SELECT w.row_id, avg(n.prob_fraud) AS q FROM walk w
    JOIN n ON n.tree_id = w.tree_id AND n.node_id = w.node_id WHERE n.left_child < 0 GROUP BY w.row_id"""
    expected = dict(con.execute(sql).fetchall())
    forest = forests.Forest(0, [c.strip() for c in features.split(",")], 1.0, None)
    forests.add_nodes(forest, nodes)
    got = {r["row_id"]: r["q"] for r in forests.score_with_forest(rows, forest).collect()}
    assert got.keys() == expected.keys()
    for k, q in got.items():
        assert q == pytest.approx(expected[k], abs=1e-12)


def test_roundtrip(spark, sf001):
    rt = training.model_roundtrip(spark, sf001)
    assert rt.count() > 0
    assert rt.where(~F.col("p1_saved").eqNullSafe(F.col("p1_loaded"))).count() == 0


def test_one_class_is_rejected(spark):
    # Made-up rows with a single class.
    df = spark.createDataFrame([(0.1 * i, 0, 1.0) for i in range(20)], "x double, Class int, weight double")
    with pytest.raises(trainer.OneClassError):
        trainer.fit_forest(df, ["x"], trainer.ForestParams(n_trees=2, max_depth=2))


def test_feed_scored_with_trained_model(spark, sf001, predictions):
    scored = training.score_feed_trained_model(spark, sf001)
    feed = training.common.score_feed(spark, sf001)
    assert scored.count() == feed.count()
    labelled = scored.join(
        training.prepare.prepare_scoring_rows(feed).select("txn_id", "received_at", "Class").distinct(),
        ["txn_id", "received_at"],
    ).where(F.col("Class").isin(0, 1))
    area = curves.curve_areas(curves.threshold_curve(labelled, [], "p1", "Class")).first()
    assert area["roc_auc"] >= 0.85


def test_tuned_recall_at_larger_scale(spark):
    # With six test frauds at sf0.01 one row moves recall by 17 points; the
    # floor is checked where the test split holds about a hundred frauds.
    sf01 = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.1")
    rules = {r["rule"]: r for r in training.trained_decision_report(spark, sf01).collect()}
    assert rules["predict_tuned"]["recall"] >= 0.6


def test_early_stopping_report_prepares_validation_rows_only(spark, sf001, monkeypatch):
    params = trainer.ForestParams(n_trees=3, max_depth=4, early_stopping=True)
    monkeypatch.setattr(training, "prepared_table", lambda *_: pytest.fail("all rows were prepared again"))
    report = training.train_with_early_stopping(spark, sf001, params).collect()
    rows = training.common.prepared_split(spark, sf001).where("split = 'valid' and Class in (0, 1)").count()
    assert sorted((r["k"], r["rows"]) for r in report) == [(k, rows) for k in (1, 2, 3)]
