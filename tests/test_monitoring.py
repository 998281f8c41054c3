"""Drift, unusable values and the comparison of two models on made-up tables."""

from __future__ import annotations

import random

import pytest
from pyspark.sql import functions as F

from rarewatch.functions.parsing import parse_label
from rarewatch.operators.curve import range_of
from rarewatch.operators.drift import distribution_distance
from rarewatch.operators.paired import compare_areas
from rarewatch.plans import common, monitoring


def table(spark, columns: dict[str, list[float]]):
    return spark.createDataFrame(list(zip(*columns.values(), strict=True)), ", ".join(f"{c} double" for c in columns))


def largest_gap(one: list[float], other: list[float]) -> float:
    shares = [[sum(v <= x for v in side) / len(side) for side in (one, other)] for x in one + other]
    return max(abs(a - b) for a, b in shares)


@pytest.mark.parametrize("ranges", [2, 5, 200])
def test_distance_equals_a_plain_two_sample_version(spark, ranges):
    draw = random.Random(ranges)
    old = {"ties": [float(draw.randrange(4)) for _ in range(90)], "same": [draw.gauss(0, 1) for _ in range(90)], "apart": [draw.random() for _ in range(90)]}
    new = {"ties": [float(draw.randrange(1, 6)) for _ in range(70)], "same": old["same"][:70], "apart": [2 + draw.random() for _ in range(70)]}
    found = {r["feature"]: r for r in distribution_distance(table(spark, old), table(spark, new), list(old), ranges).collect()}
    for feature in old:
        r = found[feature]
        assert (r["reference_rows"], r["current_rows"]) == (90, 70)
        assert r["distance"] == pytest.approx(largest_gap(old[feature], new[feature]), abs=1e-12)
    assert found["apart"]["distance"] == 1.0


def test_distance_of_equal_and_of_empty_tables(spark):
    some = table(spark, {"x": [1.0, 2.0, 2.0], "y": [0.0, 0.0, 0.0]})
    assert [r["distance"] for r in distribution_distance(some, some, ["x", "y"]).collect()] == [0.0, 0.0]
    for one, other, rows in ((some, some.limit(0), [3, 0]), (some.limit(0), some, [0, 3]), (some.limit(0), some.limit(0), [0, 0])):
        for r in distribution_distance(one, other, ["x", "y"]).collect():
            assert [r["reference_rows"], r["current_rows"], r["distance"]] == [*rows, None]


def test_ranges_are_found_by_halving(spark):
    edges = [1.0, 2.0, 2.5, 4.0, 8.0]
    values = [0.0, 1.0, 1.5, 2.5, 3.0, 8.0, 9.0]
    df = spark.createDataFrame([(v, edges) for v in values], "value double, edges array<double>")
    found = [r["at"] for r in df.select(range_of(F.col("edges"), F.col("value"), 6).alias("at")).collect()]
    assert found == [sum(e < v for e in edges) for v in values]


def test_equal_scores_differ_by_nothing_and_models_without_common_rows_appear(spark):
    labels = [(k, int(k % 3 == 0), k / 10) for k in range(12)]
    rows = [(k, m, p, y) for k, y, p in labels for m in (1, 2)] + [(50, 3, 0.5, 1)]
    scores = spark.createDataFrame(rows, "txn_id bigint, model_id bigint, p1 double, Class int")
    models = spark.createDataFrame([(1,), (2,), (3,)], "model_id bigint")
    found = {(r["model_a"], r["model_b"]): r for r in compare_areas(scores, models).collect()}
    assert found.keys() == {(1, 2), (1, 3), (2, 3)}
    same = found[1, 2]
    assert (same["frauds"], same["normals"], same["std_error"]) == (4, 8, 0.0) and same["auc_a"] == same["auc_b"]
    assert tuple(found[1, 3])[2:] == (0, 0, None, None, None)


def test_rows_without_a_label_are_set_aside_as_they_came(spark, sf0001, tmp_path):
    raw = common.card_txn(spark, sf0001)
    report = {r["column_name"]: r for r in monitoring.cleaning_report(spark, sf0001, f"{tmp_path}/quarantine").collect()}
    set_aside = spark.read.parquet(f"{tmp_path}/quarantine")
    dropped = raw.where(parse_label(F.col("Class")).isNull())
    assert set_aside.exceptAll(dropped).isEmpty() and dropped.exceptAll(set_aside).isEmpty()
    assert set_aside.count() == sum(report["Class"][kind] for kind in ("missing", "not_a_number", "infinite", "unreadable")) > 0
