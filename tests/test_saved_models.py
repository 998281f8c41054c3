"""Saved models, job outputs and the jobs on a caller's own tables."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from rarewatch.operators import forest as forests
from rarewatch.operators.training import ForestParams
from rarewatch.plans import training
from rarewatch.plans.forests import stopping_point
from rarewatch.sources.tables import read_table

SMALL = ForestParams(n_trees=5, max_depth=4)


def test_missing_model_is_an_error(spark, tmp_path):
    with pytest.raises(FileNotFoundError):
        training.load_trained(spark, str(tmp_path))


@pytest.mark.parametrize(
    ("history", "kept"),
    [
        ([0.5 + 0.04 * k for k in range(12)], 12),  # still improving: all trees stay
        ([0.9] * 14, 10),  # flat from the start: the least number of trees
        # Flat from the ninth tree on: the mean of trees 9 to 13 is not beaten by tree 18.
        ([0.5 + 0.05 * min(k, 8) for k in range(20)], 18),
    ],
)
def test_stopping_point(spark, history, kept):
    table = spark.createDataFrame([(k + 1, float(a)) for k, a in enumerate(history)], "k int, roc_auc double")
    assert stopping_point(table, len(history)).first()["trees_kept"] == kept


def test_summary_of_a_forest_of_over_a_million_nodes(spark):
    inner = 2**19 - 1
    node = F.col("id")
    nodes = spark.range(2 * inner + 1).select(
        F.lit(1).alias("model_id"),
        F.lit(0).alias("tree_id"),
        node.cast("int").alias("node_id"),
        F.when(node < inner, 2 * node + 1).otherwise(-1).cast("int").alias("left_child"),
        F.when(node < inner, 2 * node + 2).otherwise(-1).cast("int").alias("right_child"),
    )
    single = {"tree_id": F.lit(1), "left_child": F.lit(-1), "right_child": F.lit(-1)}
    both = nodes.unionByName(nodes.where("node_id = 0").withColumns(single))
    row = forests.forest_summary(spark, both).first()
    assert (row["trees"], row["min_depth"], row["max_depth"]) == (2, 0, 19)
    assert (row["min_leaves"], row["max_leaves"]) == (1, 2**19)
