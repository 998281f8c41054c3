"""Rates derived from confusion counts, and report formatting.

A zero denominator gives 0.0 for every rate, so the expressions never raise
under ANSI mode and never return null for a defined count.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

RATE_NAMES = ("accuracy", "precision", "recall", "specificity", "f1", "balanced_accuracy")


def safe_ratio(num: Column, den: Column) -> Column:
    """``num / den`` as double, 0.0 when the denominator is zero."""
    return F.coalesce(F.try_divide(num.cast("double"), den.cast("double")), F.lit(0.0))


def accuracy(tp: Column, tn: Column, fp: Column, fn: Column) -> Column:
    return safe_ratio(tp + tn, tp + tn + fp + fn)


def precision(tp: Column, fp: Column) -> Column:
    return safe_ratio(tp, tp + fp)


def recall(tp: Column, fn: Column) -> Column:
    return safe_ratio(tp, tp + fn)


def specificity(tn: Column, fp: Column) -> Column:
    return safe_ratio(tn, tn + fp)


def f1(tp: Column, fp: Column, fn: Column) -> Column:
    """F1 as ``2tp / (2tp + fp + fn)``, equal to the harmonic mean of
    precision and recall but exact, so ties between thresholds stay ties."""
    return safe_ratio(tp * 2, tp * 2 + fp + fn)


def balanced_accuracy(tp: Column, tn: Column, fp: Column, fn: Column) -> Column:
    return (recall(tp, fn) + specificity(tn, fp)) / F.lit(2.0)


def rate_columns(tp: str = "tp", tn: str = "tn", fp: str = "fp", fn: str = "fn") -> list[Column]:
    """The six rates, named as in :data:`RATE_NAMES`, from four count columns."""
    a, b, c, d = F.col(tp), F.col(tn), F.col(fp), F.col(fn)
    return [
        accuracy(a, b, c, d).alias("accuracy"),
        precision(a, c).alias("precision"),
        recall(a, d).alias("recall"),
        specificity(b, c).alias("specificity"),
        f1(a, c, d).alias("f1"),
        balanced_accuracy(a, b, c, d).alias("balanced_accuracy"),
    ]


def format_metric(c: Column, decimals: int = 6) -> Column:
    """Fixed-point text with ``decimals`` digits, rounded half-even; ``NA`` for null."""
    return F.when(c.isNull(), F.lit("NA")).otherwise(
        F.format_string(f"%.{decimals}f", F.bround(c.cast("double"), decimals))
    )
