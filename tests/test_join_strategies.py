"""Joins to per-model tables give the same rows whether or not the planner may
broadcast them."""

from __future__ import annotations

import pytest

from rarewatch.plans import evaluation
from rarewatch.plans import reference_sql as ref
from tests.oracle import assert_same_rows

MODEL_JOINS = {
    "apply_threshold": (evaluation.apply_threshold, ref.APPLY_THRESHOLD_SQL),
    "confusion_counts": (evaluation.confusion_counts, ref.CONFUSION_COUNTS_SQL),
    "decision_report": (evaluation.decision_rows, ref.DECISION_REPORT_SQL),
    "metrics_by_merchant": (evaluation.metrics_by_merchant, ref.METRICS_BY_MERCHANT_SQL),
    "threshold_curve": (evaluation.threshold_curve, ref.THRESHOLD_CURVE_SQL),
    "ranking_report": (evaluation.ranking_rows, ref.RANKING_REPORT_SQL),
}


@pytest.fixture
def no_broadcast(spark):
    keys = ("spark.sql.autoBroadcastJoinThreshold", "spark.sql.adaptive.autoBroadcastJoinThreshold")
    before = {k: spark.conf.get(k, None) for k in keys}
    for k in keys:
        spark.conf.set(k, "-1")
    yield
    for k, v in before.items():
        if v is None:
            spark.conf.unset(k)
        else:
            spark.conf.set(k, v)


@pytest.mark.parametrize("name", sorted(MODEL_JOINS))
def test_shuffle_joins_give_the_same_rows(spark, odd_dir, no_broadcast, capsys, name):
    query, sql = MODEL_JOINS[name]
    df = query(spark, odd_dir)
    capsys.readouterr()
    df.explain()
    assert "BroadcastHashJoin" not in capsys.readouterr().out
    assert_same_rows(df, odd_dir, sql)
