"""Calibrated scores and exposed merchants on small rows worked by hand."""

from __future__ import annotations

import random

import pytest

from rarewatch.operators.calibration import calibrate, calibration_steps
from rarewatch.operators.exposure import merchant_exposure

SCORED = "model_id bigint, txn_id bigint, p1 double, Class int"


def test_falling_rates_are_pooled(spark):
    labels = [(0.1, 0), (0.2, 1), (0.3, 0), (0.3, 0), (0.5, 1), (0.6, 0), (0.8, 1), (0.9, None)]
    labelled = spark.createDataFrame([(1, k, p, y) for k, (p, y) in enumerate(labels)], SCORED)
    asked = spark.createDataFrame([(m, k, p) for m in (1, 2) for k, p in enumerate((0.05, 0.1, 0.25, 0.3, 0.55, 0.79, 0.8, 1.0))],
                                  "model_id bigint, txn_id bigint, p1 double")
    found = {(r["model_id"], r["txn_id"]): r["probability"] for r in calibrate(asked, calibration_steps(labelled)).collect()}
    assert [found[1, k] for k in range(8)] == pytest.approx([0, 0, 1 / 3, 1 / 3, 1 / 2, 1 / 2, 1, 1])
    assert [found[2, k] for k in range(8)] == [None] * 8


def test_many_scores_keep_order_and_mean(spark):
    draw = random.Random(3)
    rows = [(m, k, p, int(draw.random() < p * p)) for m in (1, 2) for k, p in enumerate(draw.random() for _ in range(3000))]
    labelled = spark.createDataFrame(rows, SCORED).repartition(5)
    found = calibrate(labelled, calibration_steps(labelled)).orderBy("model_id", "p1").collect()
    for model in (1, 2):
        chances = [r["probability"] for r in found if r["model_id"] == model]
        assert chances == sorted(chances)
        assert sum(chances) == pytest.approx(sum(r["Class"] for r in found if r["model_id"] == model))


def test_merchants_before_the_first_fraud(spark):
    rows = [
        (1, 10, 1.0, 0), (1, 10, 2.0, 0), (1, 20, 5.0, 1), (1, 20, 9.0, 0),  # 20 only after the fraud
        (2, 10, 3.0, 0), (2, 30, 4.0, 0), (3, 30, 4.0, 1), (3, 30, 4.0, 0),  # at the same time is not before
        (4, 30, 1.0, 2), (4, 20, 1.0, None),
    ]
    table = spark.createDataFrame(rows, "card_id bigint, merchant_id bigint, Time double, Class int")
    found = {r["merchant_id"]: tuple(r)[1:] for r in merchant_exposure(table).collect()}
    assert found == {10: (2, 1, 0.5, 1.0), 30: (1, 0, 0.0, 0.0)}
    no_fraud = merchant_exposure(table.where("Class = 0")).collect()
    assert {r["lift"] for r in no_fraud} == {None}
    assert merchant_exposure(table.limit(0)).isEmpty()
