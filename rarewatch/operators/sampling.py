"""Splitting, class selection and class weights.

The split draws a value in [0, 1) from a hash of the row key, so it depends
neither on partitioning nor on row order, every copy of a key lands in the
same split, and the three splits are disjoint by construction.  Because the
draw ignores the label, each class is split about 70/15/15 on its own.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rarewatch.functions.hashing import unit_hash
from rarewatch.operators.prepare import LABEL_COL

SPLITS = ("train", "valid", "test")
SPLIT_COL = "split"
WEIGHT_COL = "weight"


# Hash ranges of the three splits: [low, high) of the key's unit hash.
SPLIT_RANGES = {"train": (0.0, 0.70), "valid": (0.70, 0.85), "test": (0.85, 1.0)}


def in_splits(key: Column, splits, seed: int = 42) -> Column:
    """True when the key's hash falls in one of ``splits``.

    The split depends on the key alone, so this filter can run on any table
    keyed by it before a shuffle, cutting the shuffled rows to the splits a
    query reads.
    """
    u = unit_hash(key, seed)
    cond = F.lit(False)
    for s in splits:
        lo, hi = SPLIT_RANGES[s]
        cond = cond | ((u >= F.lit(lo)) & (u < F.lit(hi)))
    return cond


def split_of(key: Column, label: Column, seed: int = 42) -> Column:
    """``train`` / ``valid`` / ``test`` from a hash of the key; null for labels
    other than 0 and 1."""
    u = unit_hash(key, seed)
    return (
        F.when(~label.isin(0, 1) | label.isNull(), F.lit(None).cast("string"))
        .when(u < F.lit(SPLIT_RANGES["train"][1]), F.lit("train"))
        .when(u < F.lit(SPLIT_RANGES["valid"][1]), F.lit("valid"))
        .otherwise(F.lit("test"))
    )


def stratified_split(df: DataFrame, key: str = "txn_id", label_col: str = LABEL_COL,
                     seed: int = 42) -> DataFrame:
    """Append the ``split`` column (a narrow projection, no shuffle)."""
    return df.withColumn(SPLIT_COL, split_of(F.col(key), F.col(label_col), seed))


def class_filter(df: DataFrame, cls: int, label_col: str = LABEL_COL) -> DataFrame:
    """Rows whose label equals ``cls``."""
    return df.where(F.col(label_col) == F.lit(cls))


def union_classes(df: DataFrame, label_col: str = LABEL_COL) -> DataFrame:
    """The fraud and normal rows of all splits together.

    These are the rows of ``df`` with a split and label 0 or 1, repeats kept, so
    one filter selects them in a single pass.
    """
    return df.where(F.col(SPLIT_COL).isin(*SPLITS) & F.col(label_col).isin(0, 1))


def class_weights(df: DataFrame, label_col: str = LABEL_COL, split: str | None = "train",
                  max_growth: float = 10.0) -> DataFrame:
    """One row per class 0 and 1: ``rows`` and ``weight``.

    ``weight`` is the larger class's row count over this class's, so both
    classes carry equal total weight; null for an empty class.  If the total
    weight would pass ``max_growth`` times the row count, all weights scale
    down by one factor.  One global aggregate; the result has two rows.
    """
    rows = df if split is None else df.where(F.col(SPLIT_COL) == F.lit(split))
    counts = rows.agg(
        F.count_if(F.col(label_col) == 0).alias("n0"),
        F.count_if(F.col(label_col) == 1).alias("n1"),
    )
    big = F.greatest("n0", "n1").cast("double")
    w0 = F.try_divide(big, F.col("n0").cast("double"))
    w1 = F.try_divide(big, F.col("n1").cast("double"))
    total = F.coalesce(w0 * F.col("n0"), F.lit(0.0)) + F.coalesce(w1 * F.col("n1"), F.lit(0.0))
    cap = F.lit(max_growth) * (F.col("n0") + F.col("n1"))
    scale = F.when(total > cap, cap / total).otherwise(F.lit(1.0))
    return counts.select(
        F.inline(F.array(
            F.struct(F.lit(0).alias(label_col), F.col("n0").alias("rows"),
                     F.when(F.col("n0") > 0, w0 * scale).alias(WEIGHT_COL)),
            F.struct(F.lit(1).alias(label_col), F.col("n1").alias("rows"),
                     F.when(F.col("n1") > 0, w1 * scale).alias(WEIGHT_COL)),
        ))
    )


def weighted_rows(df: DataFrame, weights: DataFrame, label_col: str = LABEL_COL,
                  split: str | None = "train") -> DataFrame:
    """Rows of ``split`` with label 0 or 1, each with its class weight.

    The weight table has one row per class, so the join broadcasts it.
    """
    rows = df if split is None else df.where(F.col(SPLIT_COL) == F.lit(split))
    rows = rows.where(F.col(label_col).isin(0, 1))
    w = F.broadcast(weights.select(label_col, WEIGHT_COL))
    return rows.join(w, on=label_col, how="inner").select(*rows.columns, WEIGHT_COL)


def label_index(df: DataFrame, label_col: str = LABEL_COL) -> DataFrame:
    """The fixed label-to-class-index map: 0 to 0 and 1 to 1, with row counts.

    Fraud is always class 1, whatever the class frequencies (a fitted string
    indexer orders by frequency and could flip them).  Both rows appear even
    when a class is absent.
    """
    counts = df.agg(
        F.count_if(F.col(label_col) == 0).alias("n0"),
        F.count_if(F.col(label_col) == 1).alias("n1"),
    )
    return counts.select(
        F.inline(F.array(
            F.struct(F.lit(0).alias(label_col), F.lit(0).alias("label_index"), F.col("n0").alias("rows")),
            F.struct(F.lit(1).alias(label_col), F.lit(1).alias("label_index"), F.col("n1").alias("rows")),
        ))
    )
