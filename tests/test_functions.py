"""Parsing, rates and formatting expressions."""

from __future__ import annotations

import math

import pytest
from pyspark.sql import functions as F

from rarewatch.functions import rates
from rarewatch.functions.parsing import finite_or_zero, parse_label, parse_number


def test_parse_number_forms(spark):
    rows = [(" 12.34 ",), ("1e3",), ("-5.",), (".5",), ("NaN",), ("Infinity",), ("-Infinity",),
            ("1,000.00",), ("12.00 USD",), ("n/a",), ("",), ("-",), ("NULL",), (None,), ("1.5d",), ("0x1p3",)]
    got = [r[0] for r in spark.createDataFrame(rows, "t string").select(parse_number(F.col("t"))).collect()]
    assert got[:4] == [12.34, 1000.0, -5.0, 0.5]
    assert math.isnan(got[4]) and got[5] == math.inf and got[6] == -math.inf
    assert got[7:] == [None] * 9


def test_parse_label_truncates_toward_zero(spark):
    rows = [("1",), ("1.0",), ("1.9",), (" 0",), ("0.0",), ("2",), ("-0.5",), ("NaN",), ("fraud",), (None,),
            ("Infinity",), ("1e20",)]
    got = [r[0] for r in spark.createDataFrame(rows, "t string").select(parse_label(F.col("t"))).collect()]
    assert got == [1, 1, 1, 0, 0, 2, 0, None, None, None, None, None]


def test_finite_or_zero(spark):
    rows = [(1.5,), (None,), (float("nan"),), (float("inf"),), (float("-inf"),), (-2.0,)]
    got = [r[0] for r in spark.createDataFrame(rows, "x double").select(finite_or_zero(F.col("x"))).collect()]
    assert got == [1.5, 0.0, 0.0, 0.0, 0.0, -2.0]


# Counts and rates: the first row is a published run's result; the others
# exercise the zero-denominator rule.
GOLDEN = [
    ((53, 42206, 4, 13), (0.999598, 0.929825, 0.803030, 0.999905, 0.861789, 0.901468)),
    ((0, 9, 0, 1), (0.9, 0.0, 0.0, 1.0, 0.0, 0.5)),
    ((5, 0, 0, 0), (1.0, 1.0, 1.0, 0.0, 1.0, 0.5)),
    ((0, 0, 0, 0), (0.0, 0.0, 0.0, 0.0, 0.0, 0.0)),
]


@pytest.mark.parametrize("counts,expected", GOLDEN)
def test_rates_from_counts(spark, counts, expected):
    df = spark.createDataFrame([counts], "tp long, tn long, fp long, fn long")
    got = df.select(*rates.rate_columns()).first()
    for name, want in zip(rates.RATE_NAMES, expected):
        assert round(got[name], 6) == pytest.approx(want, abs=1e-9), name


def test_format_metric(spark):
    df = spark.createDataFrame([(0.0078125,), (0.8617886,), (None,), (-1.5,), (1.0,)], "x double")
    got = [r[0] for r in df.select(rates.format_metric(F.col("x"))).collect()]
    assert got == ["0.007812", "0.861789", "NA", "-1.500000", "1.000000"]


def test_values_are_looked_at_once(spark):
    """Spark repeats the work of an expression wherever a filter or projection mentions it again."""
    assert str(parse_label(F.col("v"))).lower().count("as int") == 1
    assert str(parse_label(F.col("v"))).lower().count("as double") == 1
    assert str(finite_or_zero(F.col("some_value"))).count("some_value") == 2
