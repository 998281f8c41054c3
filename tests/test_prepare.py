"""Cleaning, splitting, weighting and layout of prepared rows."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from rarewatch.operators import prepare, sampling
from rarewatch.plans import preparation

# Hand-made rows covering the cleaning rules: a label conflict, a null that
# merges with 0.0, junk text, infinity, unusable labels and a third label.
CLEANING_ROWS = [
    (1, "1.5", "10", "0"), (2, "1.5", "10", "1"), (3, "0", "5", "0"), (3, None, "5", "0"),
    (4, "abc", "NaN", "1.0"), (5, "Infinity", "7", "0"), (6, "2", "8", None), (7, "2", "8", "NaN"),
    (8, "3", "9", "2"),
]


@pytest.fixture()
def raw(spark):
    return spark.createDataFrame(CLEANING_ROWS, "txn_id long, V1 string, Amount string, Class string")


def test_training_preparation(raw):
    out = prepare.prepare_training_rows(raw, id_cols=("txn_id",), with_row_id=False)
    got = sorted(tuple(r) for r in out.collect())
    assert got == [(1, 1.5, 10.0, 0), (2, 1.5, 10.0, 1), (3, 0.0, 5.0, 0), (4, 0.0, 0.0, 1), (5, 0.0, 7.0, 0),
                   (8, 3.0, 9.0, 2)]


def test_scoring_preparation_keeps_every_row(raw):
    out = prepare.prepare_scoring_rows(raw, id_cols=("txn_id",), passthrough=())
    assert out.count() == len(CLEANING_ROWS)
    assert out.select("row_id").distinct().count() == len(CLEANING_ROWS)


def test_missing_label_fails_before_work(spark):
    df = spark.createDataFrame([(1, "1.0")], "txn_id long, class string")
    with pytest.raises(prepare.MissingLabelError, match="Class"):
        prepare.prepare_training_rows(df, id_cols=("txn_id",))


def test_cleaning_is_idempotent(spark, sf001):
    once = preparation.dedup_rows(spark, sf001)
    features = prepare.feature_columns(once.columns)
    twice = prepare.dedup_rows(prepare.fill_features(prepare.drop_unlabelled(once), features))
    assert once.exceptAll(twice).count() == 0 and twice.exceptAll(once).count() == 0


def test_row_ids_unique(spark, sf001):
    rows = preparation.prepare_training_rows(spark, sf001)
    assert rows.count() == rows.select("row_id").distinct().count()
    assert rows.where(F.col("row_id").isNull()).count() == 0


def test_split_does_not_depend_on_layout(spark, sf001):
    a = preparation.stratified_split(spark, sf001)
    b = preparation.stratified_split(spark, sf001).repartition(5, "Amount").sortWithinPartitions("V3")
    b = sampling.stratified_split(b.drop("split"))
    assert a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0
    per_txn = a.where(F.col("split").isNotNull()).groupBy("txn_id").agg(F.countDistinct("split").alias("n"))
    assert per_txn.where(F.col("n") > 1).count() == 0


def test_splits_disjoint_and_about_70_15_15(spark, sf001):
    s = {r["scope"]: r for r in preparation.class_summary(spark, sf001).collect()}
    parts = s["train"]["total"] + s["valid"]["total"] + s["test"]["total"]
    labelled = s["all"]["fraud"] + s["all"]["normal"]
    assert parts == labelled
    assert 0.6 < s["train"]["total"] / parts < 0.8


def test_union_classes_equals_split_rows(spark, sf001):
    split = preparation.stratified_split(spark, sf001).where(F.col("split").isNotNull())
    union = preparation.union_classes(spark, sf001)
    assert split.exceptAll(union).count() == 0 and union.exceptAll(split).count() == 0


def test_class_weights_balance(spark, sf001):
    rows = preparation.weighted_train_rows(spark, sf001)
    sums = {r["Class"]: r["w"] for r in rows.groupBy("Class").agg(F.sum("weight").alias("w")).collect()}
    assert sums[0] == pytest.approx(sums[1])


def test_class_weights_cap(spark):
    # Made-up train rows: an absent class gives a null weight, not an error.
    df = spark.createDataFrame([(0, "train")] * 3, "Class int, split string")
    w = {r["Class"]: (r["rows"], r["weight"]) for r in sampling.class_weights(df).collect()}
    assert w == {0: (3, 1.0), 1: (0, None)}


def test_rebalance_zero_leaves_layout(spark, sf001):
    rows = preparation.prepare_training_rows(spark, sf001)
    assert prepare.rebalance(rows, 0) is rows and prepare.rebalance(rows, -1) is rows
