"""Whether two models rank the same rows better by more than chance.

The ROC area is the mean, over positives, of the share of negatives scored lower.
Each row has such a share, so the difference of two areas is a mean of paired
differences, and their variances give its standard error.  Shares come from the
threshold curve of each side; rows that agree in both scores and label are counted
first, so ties cost one row and no pair of a positive and a negative is ever formed.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rarewatch.operators.curve import threshold_curve

PAIR = ("model_a", "model_b")


def _two_of(items: Column, build) -> Column:
    """``build(a, b)`` for every two items, the one with the smaller ``model_id`` first."""
    def with_later(a: Column) -> Column:
        return F.transform(F.filter(items, lambda b: b["model_id"] > a["model_id"]), lambda b: build(a, b))

    return F.explode(F.flatten(F.transform(items, with_later)))


def scored_by_two(scores: DataFrame, key: str = "txn_id", label: str = "Class") -> DataFrame:
    """``(model_a, model_b, label, score_a, score_b, n)``: how many rows both models
    scored so.  ``scores`` has one ``p1`` per ``key`` and ``model_id``."""
    of_row = scores.groupBy(key, label).agg(F.collect_list(F.struct("model_id", "p1")).alias("scores"))
    both = _two_of(F.col("scores"), lambda a, b: F.struct(
        a["model_id"].alias("model_a"), b["model_id"].alias("model_b"), a["p1"].alias("score_a"), b["p1"].alias("score_b"),
    ))
    return of_row.select(label, both.alias("both")).groupBy(
        "both.model_a", "both.model_b", label, "both.score_a", "both.score_b"
    ).agg(F.count(F.lit(1)).alias("n"))


def _ranks(pairs: DataFrame, side: str, label: str) -> DataFrame:
    """Of every score of one side: ``below``, the share of negatives scored lower, and
    ``above``, that of positives scored higher.  Ties count half."""
    curve = threshold_curve(pairs, PAIR, score=f"score_{side}", label=label, count="n")
    return curve.select(
        *PAIR, F.col("threshold").alias(f"score_{side}"),
        F.try_divide(F.col("N") - F.col("fp") + F.col("b") / 2, F.col("N")).alias(f"below_{side}"),
        F.try_divide(F.col("tp") - F.col("a") / 2, F.col("P")).alias(f"above_{side}"),
    )


def _squared_error(difference: Column, n: Column) -> Column:
    """Variance of the mean of ``n`` copies of each difference; null below two rows."""
    rows, total = F.sum(n), F.sum(n * difference)
    spread = F.greatest(F.sum(n * difference * difference) - total * total / rows, F.lit(0.0))
    return F.when(rows > 1, F.try_divide(spread, (rows - 1) * rows))


def compare_areas(scores: DataFrame, models: DataFrame, key: str = "txn_id", label: str = "Class") -> DataFrame:
    """One row for every two of ``models``: ``frauds`` and ``normals`` that both scored,
    the ROC area of each and the standard error of their difference.

    Areas are null when a class is absent, the error with fewer than two rows of
    one.  Models without common rows appear with zeros.
    """
    pairs = scored_by_two(scores, key, label)
    placed = pairs.join(_ranks(pairs, "a", label), [*PAIR, "score_a"]).join(_ranks(pairs, "b", label), [*PAIR, "score_b"])
    fraud = F.col(label) == 1
    n_fraud, n_normal = F.when(fraud, F.col("n")), F.when(~fraud, F.col("n"))
    found = placed.groupBy(*PAIR).agg(
        F.sum(n_fraud).alias("frauds"),
        F.sum(n_normal).alias("normals"),
        *[F.try_divide(F.sum(n_fraud * F.col(f"below_{s}")), F.sum(n_fraud)).alias(f"auc_{s}") for s in ("a", "b")],
        F.sqrt(
            _squared_error(F.col("below_a") - F.col("below_b"), n_fraud)
            + _squared_error(F.col("above_a") - F.col("above_b"), n_normal)
        ).alias("std_error"),
    )
    registered = models.agg(F.collect_set(F.struct("model_id")).alias("models"))
    all_pairs = registered.select(
        _two_of(F.col("models"), lambda a, b: F.struct(a["model_id"].alias("model_a"), b["model_id"].alias("model_b"))).alias("p")
    ).select("p.*")
    return all_pairs.join(found, list(PAIR), "left").select(
        *PAIR, F.coalesce("frauds", F.lit(0)).alias("frauds"), F.coalesce("normals", F.lit(0)).alias("normals"),
        "auc_a", "auc_b", "std_error",
    )
