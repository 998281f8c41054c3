"""Threshold curves, areas and optimal thresholds, exact and at scale.

Every distinct score is a candidate threshold; a row is flagged when its
score is at least the threshold.  The curve is a running sum of class counts
in descending score order.  A plain window ordered over a whole group would
send every distinct score of the group to one task, so the sum is done in
score ranges instead:

1. aggregate rows to one row per (group, score) with positive and negative
   counts (partial aggregation before the shuffle);
2. cut each group's distinct scores into ranges at approximate quantiles of
   the distinct scores, so ranges hold about equal numbers of scores even
   when scores crowd near zero;
3. run the sum inside each range in parallel, and add the totals of all
   higher ranges, taken from a small per-range table.

The quantiles only balance the work; the result is exact whatever they are.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from rarewatch.functions import rates

CURVE_METRICS = ("accuracy", "f1", "precision", "recall")
_ONE_GROUP = "_one_group"


def _groups(df: DataFrame, group_cols: Sequence[str]) -> tuple[DataFrame, list[str]]:
    if group_cols:
        return df, list(group_cols)
    return df.withColumn(_ONE_GROUP, F.lit(0)), [_ONE_GROUP]


def _drop_helper(df: DataFrame, group_cols: Sequence[str]) -> DataFrame:
    return df if group_cols else df.drop(_ONE_GROUP)


def range_of(edges: Column, value: Column, most: int) -> Column:
    """How many of the sorted ``edges``, ``most`` at the most, lie below ``value``.

    Found by halving, so the work per value is the logarithm of their number.
    """
    steps = F.array(*[F.lit(1 << k) for k in reversed(range(max(1, most.bit_length())))])
    return F.aggregate(
        steps, F.lit(0),
        lambda at, step: F.when(F.try_element_at(edges, at + step) < value, at + step).otherwise(at),
    )


def score_counts(df: DataFrame, group_cols: Sequence[str], score: str = "p1",
                 label: str = "Class", count: str | None = None) -> DataFrame:
    """One row per group and distinct score: ``a`` positives, ``b`` negatives.
    A ``count`` column says how many rows each row stands for.

    Rows with a null score or a label other than 0/1 do not count.  Null
    scores are dropped after the aggregation (a group with no counted row),
    so the score expression is never copied into a pushed-down filter and
    an expensive score (a forest) is evaluated once per row.
    """
    s, y = F.col(score), F.col(label)
    rows = df.where(y.isin(0, 1))
    def number(chosen: Column) -> Column:
        return F.count_if(chosen) if count is None else F.sum(F.when(chosen, F.col(count)).otherwise(F.lit(0)))

    counts = rows.groupBy(*group_cols, s.alias("threshold")).agg(
        number(s.isNotNull() & (y == 1)).alias("a"),
        number(s.isNotNull() & (y == 0)).alias("b"),
    )
    return counts.where((F.col("a") + F.col("b")) > 0)


def threshold_curve(df: DataFrame, group_cols: Sequence[str] = (), score: str = "p1",
                    label: str = "Class", ranges: int | None = None, accuracy: int = 10000,
                    count: str | None = None) -> DataFrame:
    """The exact curve: per group and distinct score ``threshold``, the counts
    ``a``/``b`` at that score and ``tp``, ``fp``, ``tn``, ``fn``, ``P``, ``N``
    when flagging scores at or above it.

    ``ranges`` sets how many parallel pieces each group's running sum is cut
    into, by default the session's number of shuffle partitions; the planner
    picks the joins to the per-range tables by their size.  Both branches of the plan read the same distinct-score
    aggregate and the same range edges, so Spark reuses one shuffle of the
    input for both.
    """
    ranges = ranges or int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    df, g = _groups(df, group_cols)
    counts = score_counts(df, g, score, label, count)
    fractions = [i / ranges for i in range(1, ranges)]
    cut = (
        F.percentile_approx("threshold", fractions, accuracy)
        if fractions else F.array().cast("array<double>")
    )
    edges = counts.groupBy(*g).agg(cut.alias("edges"))
    bucketed = counts.join(edges, on=g, how="inner").select(
        *g, range_of(F.col("edges"), F.col("threshold"), ranges).alias("range_id"), "threshold", "a", "b",
    )
    range_totals = bucketed.groupBy(*g, "range_id").agg(F.sum("a").alias("ra"), F.sum("b").alias("rb"))
    whole = Window.partitionBy(*g)
    above = whole.orderBy(F.col("range_id").desc()).rowsBetween(Window.unboundedPreceding, -1)
    offsets = range_totals.select(
        *g, "range_id",
        F.coalesce(F.sum("ra").over(above), F.lit(0)).alias("tp0"),
        F.coalesce(F.sum("rb").over(above), F.lit(0)).alias("fp0"),
        F.sum("ra").over(whole).alias("P"),
        F.sum("rb").over(whole).alias("N"),
    )
    inside = Window.partitionBy(*g, "range_id").orderBy(F.col("threshold").desc()).rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    running = bucketed.select(
        *g, "range_id", "threshold", "a", "b",
        F.sum("a").over(inside).alias("cum_a"),
        F.sum("b").over(inside).alias("cum_b"),
    )
    curve = running.join(offsets, on=[*g, "range_id"], how="inner").select(
        *g, "threshold", "a", "b",
        (F.col("tp0") + F.col("cum_a")).alias("tp"),
        (F.col("fp0") + F.col("cum_b")).alias("fp"),
        "P", "N",
    )
    curve = curve.withColumn("fn", F.col("P") - F.col("tp")).withColumn("tn", F.col("N") - F.col("fp"))
    return _drop_helper(curve, group_cols)


def curve_rates(curve: DataFrame) -> DataFrame:
    """Append accuracy, precision, recall and F1 (zero denominators give 0.0)."""
    tp, tn, fp, fn = F.col("tp"), F.col("tn"), F.col("fp"), F.col("fn")
    return curve.select(
        "*",
        rates.accuracy(tp, tn, fp, fn).alias("accuracy"),
        rates.precision(tp, fp).alias("precision"),
        rates.recall(tp, fn).alias("recall"),
        rates.f1(tp, fp, fn).alias("f1"),
    )


def curve_areas(curve: DataFrame, group_cols: Sequence[str] = ()) -> DataFrame:
    """ROC AUC and PR AUC per group from an exact curve.

    ROC AUC is ``sum(b (2 tp - a)) / (2 P N)``: each negative counts the
    positives above it and half of those tied with it.  PR AUC is the
    trapezoid sum over recall steps ``a / P`` of the mean of this point's
    precision and the previous point's, the first point being its own
    predecessor.  Both are null when a class is absent.  Sums run in double
    so large counts cannot overflow.
    """
    a = F.col("a").cast("double")
    b = F.col("b").cast("double")
    tp = F.col("tp").cast("double")
    fp = F.col("fp").cast("double")
    prec = F.try_divide(tp, tp + fp)
    prev_den = tp + fp - a - b
    prev_prec = F.when(prev_den > 0, (tp - a) / prev_den).otherwise(prec)
    both = (F.col("P") > 0) & (F.col("N") > 0)
    return curve.groupBy(*group_cols).agg(
        F.first("P").alias("P"),
        F.first("N").alias("N"),
        F.sum(b * (tp * 2 - a)).alias("_roc_num"),
        F.sum(a * (prec + prev_prec) / F.lit(2.0)).alias("_pr_num"),
    ).select(
        *group_cols,
        (F.col("P") + F.col("N")).alias("rows"),
        F.col("P").alias("positives"),
        F.when(both, F.col("_roc_num") / (F.col("P").cast("double") * F.col("N") * 2)).alias("roc_auc"),
        F.when(both, F.col("_pr_num") / F.col("P").cast("double")).alias("pr_auc"),
    )


def best_thresholds(curve: DataFrame, group_cols: Sequence[str] = (),
                    metrics: Sequence[str] = CURVE_METRICS) -> DataFrame:
    """Per group and metric, the curve point with the highest value; ties go
    to the highest threshold.  Needs :func:`curve_rates` columns."""
    stacked = curve.select(
        *group_cols,
        F.inline(F.array(*[
            F.struct(F.lit(m).alias("metric"), F.col(m).alias("value"),
                     F.col("threshold").alias("threshold"))
            for m in metrics
        ])),
    )
    best = stacked.groupBy(*group_cols, "metric").agg(
        F.max(F.struct("value", "threshold")).alias("best")
    )
    return best.select(*group_cols, "metric",
                       F.col("best.threshold").alias("threshold"),
                       F.col("best.value").alias("value"))


def tune_threshold(curve: DataFrame, group_cols: Sequence[str] = (),
                   fallback: float = 0.5) -> DataFrame:
    """F1-best and accuracy-best thresholds of each group's curve.

    When the group lacks a class both thresholds fall back to ``fallback``
    and both values are null.  Groups with no curve rows at all must be added
    by the caller with the same fallback.
    """
    both = (F.col("P") > 0) & (F.col("N") > 0)
    agg = curve.groupBy(*group_cols).agg(
        F.max(F.when(both, F.struct(F.col("f1").alias("v"), F.col("threshold").alias("t")))).alias("bf"),
        F.max(F.when(both, F.struct(F.col("accuracy").alias("v"), F.col("threshold").alias("t")))).alias("ba"),
    )
    return agg.select(
        *group_cols,
        F.coalesce(F.col("bf.t"), F.lit(fallback)).alias("f1_threshold"),
        F.col("bf.v").alias("f1_value"),
        F.coalesce(F.col("ba.t"), F.lit(fallback)).alias("accuracy_threshold"),
        F.col("ba.v").alias("accuracy_value"),
    )


def capacity_thresholds(curve: DataFrame, group_cols: Sequence[str], per_mille: Sequence[int]) -> DataFrame:
    """The lowest threshold that flags at most each share of a group's rows, and the
    rows flagged and positives caught there.

    Rows with one score are flagged together or not at all.  Where even the
    highest score flags too many, ``threshold`` is null and nothing is flagged.
    One aggregate over the curve answers all shares.
    """
    flagged, rows = F.col("tp") + F.col("fp"), F.col("P") + F.col("N")
    point = F.struct("threshold", flagged.alias("reviewed"), F.col("tp").alias("caught"))
    found = curve.groupBy(*group_cols).agg(
        F.max("P").alias("positives"),
        *[F.min(F.when(flagged * 1000 <= rows * share, point)).alias(f"at_{share}") for share in per_mille],
    )
    return found.select(*group_cols, F.inline(F.array(*[
        F.struct(
            F.lit(share).alias("per_mille"), F.col(f"at_{share}.threshold").alias("threshold"),
            F.coalesce(f"at_{share}.reviewed", F.lit(0)).cast("bigint").alias("reviewed"),
            F.coalesce(f"at_{share}.caught", F.lit(0)).cast("bigint").alias("caught"),
            F.col("positives").cast("bigint").alias("positives"),
        )
        for share in per_mille
    ])))


def score_quantiles(df: DataFrame, group_cols: Sequence[str], score: str = "p1",
                    probabilities: Sequence[float] = tuple(i / 10 for i in range(1, 10)),
                    accuracy: int = 10000) -> DataFrame:
    """Approximate quantiles of a score per group: one row per group and
    ``q``, with an actual score whose rank is within ``n / accuracy`` of
    ``q n``.  A mergeable sketch per partition; no sort of the data."""
    qs = list(probabilities)
    agg = df.where(F.col(score).isNotNull()).groupBy(*group_cols).agg(
        F.percentile_approx(score, qs, accuracy).alias("_values")
    )
    return agg.select(
        *group_cols,
        F.inline(F.arrays_zip(F.array(*[F.lit(q) for q in qs]).alias("q"), F.col("_values").alias("value"))),
    )


def approx_roc_auc(df: DataFrame, group_cols: Sequence[str] = (), score: str = "p1",
                   label: str = "Class", bins: int = 1000, accuracy: int = 100000) -> DataFrame:
    """ROC AUC from score bins, for score sets too big to curve exactly.

    Scores are binned at approximate quantiles, so each bin holds about
    ``1 / bins`` of the rows.  Pairs in different bins are ordered exactly;
    pairs inside one bin count as ties.  The error is therefore at most
    ``error_bound = sum(a_i b_i) / (2 P N)``, returned beside the estimate.
    Work: one sketch pass and one aggregation to (groups x bins) rows.
    """
    df, g = _groups(df, group_cols)
    rows = df.where(F.col(score).isNotNull() & F.col(label).isin(0, 1))
    fractions = [i / bins for i in range(1, bins)]
    cut = F.percentile_approx(score, fractions, accuracy) if fractions else F.array().cast("array<double>")
    edges = rows.groupBy(*g).agg(cut.alias("edges"))
    binned = rows.join(edges, on=g, how="inner").select(
        *g, range_of(F.col("edges"), F.col(score), bins).alias("bin"), label
    )
    per_bin = binned.groupBy(*g, "bin").agg(
        F.count_if(F.col(label) == 1).cast("double").alias("a"),
        F.count_if(F.col(label) == 0).cast("double").alias("b"),
    )
    above = Window.partitionBy(*g).orderBy(F.col("bin").desc()).rowsBetween(Window.unboundedPreceding, -1)
    with_above = per_bin.withColumn("a_above", F.coalesce(F.sum("a").over(above), F.lit(0.0)))
    out = with_above.groupBy(*g).agg(
        F.sum("a").alias("P"), F.sum("b").alias("N"),
        F.sum(F.col("b") * (F.col("a_above") + F.col("a") / 2)).alias("num"),
        F.sum(F.col("a") * F.col("b")).alias("tied"),
    )
    both = (F.col("P") > 0) & (F.col("N") > 0)
    res = out.select(
        *g,
        F.when(both, F.col("num") / (F.col("P") * F.col("N"))).alias("roc_auc"),
        F.when(both, F.col("tied") / (F.col("P") * F.col("N") * 2)).alias("error_bound"),
    )
    return _drop_helper(res, group_cols)
