"""Fitting the class-balanced random forest.

The forest trains on the training split with a per-row class weight (the
larger class's size over the row's class size), so both classes carry equal
total weight.  :mod:`rarewatch.operators.growth` grows the trees on Spark.

A fitted forest is a node table in the same layout as the model registry's
``forest_node``, so every node-table plan (scoring prefixes, importance, shape)
works on trained forests too.
"""

from __future__ import annotations

import math
from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rarewatch.operators import forest as forests
from rarewatch.operators import growth
from rarewatch.operators.prepare import LABEL_COL

@dataclass(frozen=True)
class ForestParams:
    """Forest settings; defaults are those of the batch training job."""

    n_trees: int = 300
    max_depth: int = 25
    min_rows: float = 1.0
    sample_rate: float = 0.9
    mtries: int = -1
    seed: int = 42
    max_bins: int = 32
    # Class weights may let the total weight grow to this many times the row count.
    balance_cap: float = 10.0
    # With early stopping, ``block_trees`` trees are fitted at a time, until the
    # validation AUC of the forest so far has stalled.
    early_stopping: bool = False
    block_trees: int = 20
    stopping_rounds: int = 5
    stopping_tolerance: float = 0.001

    def features_per_split(self, n_features: int) -> int:
        """``mtries``, or ``floor(sqrt(n_features))`` when -1 (auto)."""
        if self.mtries and self.mtries > 0:
            return min(self.mtries, n_features)
        return max(1, int(math.floor(math.sqrt(n_features))))


class OneClassError(ValueError):
    """The training rows hold only one class."""


@dataclass(frozen=True)
class FittedForest:
    """A forest ready to score: its node table, without a model id while it is not
    saved, and the features it was fitted on."""

    nodes: DataFrame
    features: list[str]


def fit_forest(weighted: DataFrame, features: Sequence[str], params: ForestParams,
               label_col: str = LABEL_COL, weight_col: str = "weight") -> FittedForest:
    """Fit on weighted rows (label 0/1), each tree on ``sample_rate`` of them drawn without
    replacement.  All rows of a class have the same weight.  Raises :class:`OneClassError`
    when a class is missing: the forest would otherwise fit a one-class model."""
    weighted = weighted.where(F.col(label_col).isin(0, 1))
    found = {r[label_col]: r for r in weighted.groupBy(label_col).agg(
        F.count(F.lit(1)).alias("n"), F.min(weight_col).alias("least"), F.max(weight_col).alias("most")
    ).collect()}
    if len(found) < 2:
        n = {label: found[label]["n"] if label in found else 0 for label in (0, 1)}
        raise OneClassError(f"training rows need both classes; found {n[0]} normal, {n[1]} fraud")
    if any(r["least"] != r["most"] for r in found.values()):
        raise ValueError("all rows of a class need the same weight")
    plan = growth.Growth(
        features=list(features), cuts=growth.feature_cuts(weighted, features, params.max_bins),
        class_weights=np.array([found[0]["most"], found[1]["most"]], dtype=np.float64),
        tried=params.features_per_split(len(features)), max_depth=params.max_depth,
        min_rows=max(1, int(math.ceil(params.min_rows))), sample_rate=params.sample_rate, seed=params.seed,
    )
    nodes = growth.grow_forest(weighted, plan, params.n_trees, label_col, found[0]["n"] + found[1]["n"])
    return FittedForest(nodes, list(features))


def fraud_probability(model: FittedForest, df: DataFrame, name: str = "q") -> DataFrame:
    """Append the forest's balanced-scale fraud probability."""
    return df.withColumn(name, forests.node_table_score(df, model.nodes, model.features))
