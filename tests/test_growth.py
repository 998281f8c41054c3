"""Growing forests: every node counts the rows that reach it."""

from __future__ import annotations

import numpy as np
import pytest
from pyspark.sql import functions as F

from rarewatch.operators import forest as forests
from rarewatch.operators import growth
from rarewatch.operators.training import ForestParams, fit_forest, fraud_probability


@pytest.fixture(scope="module")
def weighted(spark):
    # Made-up rows: y decides the label, with some labels turned.
    rows = spark.range(0, 6000, 1, 4).select("id", F.rand(1).alias("x"), F.rand(2).alias("y"), F.rand(3).alias("z"))
    fraud = ((F.col("y") > 0.9) != (F.rand(4) > 0.98)).cast("int")
    return rows.withColumn("Class", fraud).withColumn("weight", F.when(fraud == 1, 8.0).otherwise(1.0)).localCheckpoint()


@pytest.mark.parametrize("group_rows", [500, 10**6])
def test_nodes_count_the_rows_that_reach_them(spark, weighted, monkeypatch, group_rows):
    sent = []
    grow = growth.grow_branches

    def watched(blocks, plan, top, branches):
        sent.extend(int(top.counts[p].sum()) for p in branches if top.counts[p] is not None)
        return grow(blocks, plan, top, branches)

    monkeypatch.setattr(growth, "GROUP_ROWS", group_rows)
    monkeypatch.setattr(growth, "SMALL_ROWS", 100)
    monkeypatch.setattr(growth, "grow_branches", watched)
    features = ["x", "y", "z"]
    model = fit_forest(weighted, features, ForestParams(n_trees=4, max_depth=12, sample_rate=1.0, mtries=2))
    # No task is sent a node of more rows than that, and smaller ones are not split by passes.
    assert bool(sent) == (group_rows == 500) and all(n <= group_rows for n in sent)

    nodes = model.nodes.withColumn("model_id", F.lit(0)).cache()
    assert nodes.count() == nodes.select("tree_id", "node_id").distinct().count()
    forest = forests.add_nodes(forests.Forest(0, features, 1.0, None), nodes)
    reached = forests.leaf_index(weighted, forest, ["Class"]).groupBy("tree_id", "node_id").agg(
        F.sum(1 - F.col("Class")).cast("double").alias("n_normal"), (8.0 * F.sum("Class")).alias("n_fraud")
    )
    leaves = nodes.where("left_child < 0").select("tree_id", "node_id", "n_normal", "n_fraud")
    assert leaves.exceptAll(reached).isEmpty() and reached.exceptAll(leaves).isEmpty()
    scored = np.array(fraud_probability(model, weighted).select("Class", "q").collect())
    assert scored[scored[:, 0] == 1, 1].mean() > 0.7 > 0.3 > scored[scored[:, 0] == 0, 1].mean()


def test_rows_are_looked_at_only_above_their_end():
    """Upper nodes often cut off a few rows at a time; those must not cost time further down."""
    looked = []

    class Column(np.ndarray):
        def take(self, rows):
            looked.append(rows.size)
            return np.asarray(self).take(rows)

    top, depth, at = growth.Top(1), 10, 0
    top.counts[0] = np.array([1000, 24])
    for level in range(depth):
        at = top.split(at, 0, level, 1.0, np.array([1, 0]))[1]
    bins = np.repeat(np.arange(depth + 1), [100] * depth + [24])
    cells = [(2 * bins).view(Column)]
    ends = dict(growth.reached(top.steps(), 0, cells, np.arange(1024)))
    assert sorted(rows.size for rows in ends.values()) == [24] + [100] * depth
    assert all(np.unique(bins[rows]).size == 1 for rows in ends.values())
    assert sum(looked) == sum(1024 - 100 * level for level in range(depth))


def test_finished_nodes_take_their_rows_no_further(monkeypatch):
    """Most rows of a branch soon stand in nodes of one class, which need no more work."""
    followed = []
    grow = growth.grow_small

    def watched(plan, rng, roots, parts, labels):
        followed.extend(label.size for label in labels)
        return grow(plan, rng, roots, parts, labels)

    monkeypatch.setattr(growth, "SMALL_ROWS", 100)
    monkeypatch.setattr(growth, "grow_small", watched)
    value = np.repeat(np.arange(3, dtype=np.uint8), [5000, 5000, 50])
    label = ((value == 2) & (np.arange(value.size) % 2 == 0)).astype(np.uint8)
    plan = growth.Growth(["x"], [np.array([0.5, 1.5])], np.ones(2), 1, 5, 1, 1.0, 42)
    nodes = growth.grow_branch(plan, 0, 0, value[:, None], label).to_pylist()
    assert followed == [50]
    leaves = sorted((n["n_normal"], n["n_fraud"]) for n in nodes if n["left_child"] < 0)
    assert leaves == [(25, 25), (10000, 0)]
