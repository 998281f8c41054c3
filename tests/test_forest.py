"""The vectorised forest walk against a plain Python walk."""

from __future__ import annotations

import random

import pytest
from pyspark.sql import functions as F

from rarewatch.operators import forest as forests

# A made-up two-tree forest over features a and b.  Tree 1 has a split with
# no value, which compares as not true (rows go right).
NODES = [
    # model, tree, node, feature, split, left, right, prob, n_normal, n_fraud, gain
    (7, 0, 0, "a", 0.5, 1, 2, 0.4, 10.0, 5.0, 1.0),
    (7, 0, 1, None, None, -1, -1, 0.1, 6.0, 1.0, None),
    (7, 0, 2, "b", -1.0, 3, 4, 0.7, 4.0, 4.0, 0.5),
    (7, 0, 3, None, None, -1, -1, 0.9, 1.0, 3.0, None),
    (7, 0, 4, None, None, -1, -1, 0.3, 3.0, 1.0, None),
    (7, 1, 0, "b", None, 1, 2, 0.5, 8.0, 8.0, 0.2),
    (7, 1, 1, None, None, -1, -1, 0.0, 1.0, 0.0, None),
    (7, 1, 2, "a", 2.0, 3, 4, 0.6, 7.0, 8.0, 0.7),
    (7, 1, 3, None, None, -1, -1, 0.2, 5.0, 1.0, None),
    (7, 1, 4, None, None, -1, -1, 0.95, 2.0, 7.0, None),
]
NODE_SCHEMA = ("model_id long, tree_id int, node_id int, feature string, split_value double, left_child int, "
               "right_child int, prob_fraud double, n_normal double, n_fraud double, gain double")
MODEL_SCHEMA = ("model_id long, model_name string, features array<string>, threshold double, "
                "positive_weight double")


def python_leaf(nodes, tree, row):
    by_id = {n[2]: n for n in nodes if n[1] == tree}
    node = by_id[0]
    while node[5] >= 0:
        value, split = row[node[3]] if node[3] else None, node[4]
        go_left = value is not None and split is not None and value <= split
        node = by_id[node[5] if go_left else node[6]]
    return node[2], node[7]


@pytest.fixture()
def forest(spark):
    nodes = spark.createDataFrame(NODES, NODE_SCHEMA)
    reg = spark.createDataFrame([(7, "tiny", ["a", "b"], 0.3, 4.0)], MODEL_SCHEMA)
    return forests.load_forest(reg, nodes, model_name="tiny")


@pytest.fixture()
def rows(spark):
    rng = random.Random(5)
    data = [(i, rng.choice([-3.0, -1.0, 0.0, 0.5, 1.0, 2.0, 3.0]), rng.uniform(-3, 3)) for i in range(200)]
    return spark.createDataFrame(data, "id long, a double, b double")


def test_scores_match_python_walk(forest, rows):
    got = {r["id"]: r for r in forests.score_with_forest(rows, forest).collect()}
    for r in rows.collect():
        probs = [python_leaf(NODES, t, r.asDict())[1] for t in (0, 1)]
        q = (0.0 + probs[0] + probs[1]) / 2
        p1 = 0.0 if q <= 0 else q / (q + 4.0 * (1 - q))
        assert got[r["id"]]["q"] == q
        assert got[r["id"]]["p1"] == pytest.approx(p1, abs=1e-15)
        assert got[r["id"]]["predict"] == int(p1 >= 0.3)
        assert got[r["id"]]["p0"] + got[r["id"]]["p1"] == pytest.approx(1.0)


def test_leaf_index_matches_python_walk(forest, rows):
    got = {(r["id"], r["tree_id"]): (r["node_id"], r["prob_fraud"])
           for r in forests.leaf_index(rows, forest, ["id", "a", "b"]).collect()}
    for r in rows.collect():
        for t in (0, 1):
            assert got[(r["id"], t)] == python_leaf(NODES, t, r.asDict())


def test_full_prefix_equals_forest_score(forest, rows):
    prefix = forests.prefix_scores(rows, forest, ["id"]).where(F.col("k") == 2)
    full = forests.score_with_forest(rows, forest).select("id", "q")
    joined = prefix.join(full, "id")
    assert joined.where(F.col("score") != F.col("q")).count() == 0


def test_missing_feature_fails_before_work(forest, spark):
    with pytest.raises(ValueError, match="missing"):
        forests.score_with_forest(spark.createDataFrame([(1, 0.0)], "id long, a double"), forest)


def test_summary_and_importance(spark):
    nodes = spark.createDataFrame(NODES, NODE_SCHEMA)
    s = forests.forest_summary(spark, nodes).first()
    assert (s["trees"], s["min_depth"], s["max_depth"], s["min_leaves"], s["max_leaves"]) == (2, 2, 2, 3, 3)
    reg = spark.createDataFrame([(7, "tiny", ["a", "b", "c"], 0.3, 4.0)], MODEL_SCHEMA)
    imp = {r["feature"]: r for r in forests.forest_feature_importance(reg, nodes).collect()}
    # Tree 0: a 1.0*15, b 0.5*8; tree 1: b 0.2*16, a 0.7*15; shares averaged.
    a = (15 / 19 + 10.5 / 13.7) / 2
    b = (4 / 19 + 3.2 / 13.7) / 2
    assert imp["a"]["importance"] == pytest.approx(a / (a + b))
    assert imp["c"]["importance"] == 0.0 and imp["c"]["rank"] == 3
    assert imp["a"]["rank"] == 1 and imp["a"]["scaled"] == 1.0
