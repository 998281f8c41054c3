"""How far each feature has moved between two tables.

The distance of a feature is the largest gap between its two cumulative
distributions (the two-sample Kolmogorov-Smirnov statistic).  Sorting every value
of every feature would find it, at the cost of shuffling them all.  Instead:

1. values are counted in ranges cut at approximate quantiles; the counts give the
   gap at every range's end exactly, and a bound on the gap within it;
2. only ranges whose bound exceeds the largest gap so far are looked at value by
   value, each on its own.

The result is exact whatever the ranges are; they only decide how few values are
shuffled.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.ml.feature import Bucketizer
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from rarewatch.sources.workspace import stored


def _range_edges(df: DataFrame, features: Sequence[str], ranges: int) -> list[list[float]]:
    """Range edges of every feature at its approximate quantiles, from one pass over
    ``df``.  Their number depends on the settings only, never on the rows."""
    fractions = [k / ranges for k in range(1, ranges)]
    cut = df.approxQuantile(list(features), fractions, 0.5 / ranges)
    infinity = float("inf")
    # An empty table has no quantiles; any edge will do.
    return [[-infinity, *sorted(set(edges or [0.0])), infinity] for edges in cut]


def _values(df: DataFrame, features: Sequence[str], edges: list[list[float]]) -> DataFrame:
    """One row per value: ``side``, ``feature``, ``value`` and its ``range``."""
    ranges = [f"_range_{i}" for i in range(len(features))]
    placed = Bucketizer(splitsArray=edges, inputCols=list(features), outputCols=ranges).transform(df)
    return placed.select(
        "side",
        F.inline(F.array(*[
            F.struct(F.lit(f).alias("feature"), F.col(f).alias("value"), F.col(r).cast("int").alias("range"))
            for f, r in zip(features, ranges, strict=True)
        ])),
    )


def _counts() -> list[Column]:
    return [F.count_if(F.col("side") == side).alias(side) for side in ("r", "c")]


def _gap(reference: Column, current: Column) -> Column:
    """Difference of the shares of both tables that two running counts make up."""
    return F.try_divide(reference, F.col("r_rows")) - F.try_divide(current, F.col("c_rows"))


def _range_gaps(values: DataFrame) -> DataFrame:
    """Per feature and range: running counts before it, the largest gap at any range's
    end (``found``) and a bound on the gap within this one."""
    whole = Window.partitionBy("feature")
    upto = whole.orderBy("range").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    running = values.groupBy("feature", "range").agg(*_counts()).select(
        "feature", "range",
        *[F.sum(s).over(upto).alias(f"{s}_end") for s in ("r", "c")],
        *[(F.sum(s).over(upto) - F.col(s)).alias(f"{s}_start") for s in ("r", "c")],
        *[F.sum(s).over(whole).alias(f"{s}_rows") for s in ("r", "c")],
    )
    return running.select(
        "feature", "range", "r_start", "c_start", "r_rows", "c_rows",
        F.max(F.abs(_gap(F.col("r_end"), F.col("c_end")))).over(whole).alias("found"),
        F.greatest(_gap(F.col("r_end"), F.col("c_start")), -_gap(F.col("r_start"), F.col("c_end"))).alias("bound"),
    )


def distribution_distance(reference: DataFrame, current: DataFrame, features: Sequence[str], ranges: int = 200) -> DataFrame:
    """``(feature, reference_rows, current_rows, distance)`` for every feature.

    ``distance`` is the largest absolute difference, over all values, between the
    shares of both tables at or below it; null when a table is empty.  Features are
    cleaned doubles (no null, no NaN), and repeated rows count each.  Both tables are
    read more than once.
    """
    columns = [F.col(f).cast("double").alias(f) for f in features]
    both = reference.select(F.lit("r").alias("side"), *columns).unionByName(current.select(F.lit("c").alias("side"), *columns))
    values = _values(both, features, _range_edges(current.select(*columns), features, ranges))
    gaps = stored(_range_gaps(values), "range_gaps")

    still_open = gaps.where("bound > found").select("feature", "range", "r_start", "c_start", "r_rows", "c_rows")
    of_value = values.join(still_open.select("feature", "range"), ["feature", "range"], "left_semi")
    of_value = of_value.groupBy("feature", "range", "value").agg(*_counts())
    within = Window.partitionBy("feature", "range").orderBy("value").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    running = of_value.select("feature", "range", *[F.sum(s).over(within).alias(s) for s in ("r", "c")])
    inside = running.join(still_open, ["feature", "range"]).groupBy("feature").agg(
        F.max(F.abs(_gap(F.col("r_start") + F.col("r"), F.col("c_start") + F.col("c")))).alias("inside")
    )
    totals = gaps.groupBy("feature").agg(*[F.max(c).alias(c) for c in ("r_rows", "c_rows", "found")])
    named = current.sparkSession.createDataFrame([(f,) for f in features], "feature string")
    return named.join(totals, "feature", "left").join(inside, "feature", "left").select(
        "feature",
        F.coalesce("r_rows", F.lit(0)).alias("reference_rows"),
        F.coalesce("c_rows", F.lit(0)).alias("current_rows"),
        F.greatest("found", "inside").alias("distance"),
    )
