"""Random forests stored as node tables, scored and described with Spark.

A node table has one row per tree node: ``model_id``, ``tree_id``,
``node_id``, ``feature`` and ``split_value`` (go left when the value is at
most the split), ``left_child`` / ``right_child`` (-1 at a leaf),
``prob_fraud`` (the node's fraud probability on the balanced training scale),
``n_normal`` / ``n_fraud`` (weighted training counts) and ``gain``.

A forest is model-sized: it does not grow with the data.  Scoring is a
narrow step: the node arrays are broadcast once per executor and every Arrow
batch walks all trees with vectorised NumPy steps, so rows never shuffle or
join against the node table.  (Compiling trees into nested
``CASE WHEN`` expressions was rejected: a forest of a few thousand nodes
already passes the 64 KB limit of a generated Java method and slows the
optimizer, and trained forests are far larger.)

The forest score ``q`` is always the sum of leaf probabilities in tree order
divided by the tree count, so a prefix of ``k`` trees and the full forest are
computed the same way.
"""

from __future__ import annotations

import sys
from collections.abc import Sequence
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DoubleType, IntegerType, StructType

from rarewatch.sources.workspace import checkpoint_root

NODE_COLUMNS = (
    "model_id", "tree_id", "node_id", "feature", "split_value", "left_child",
    "right_child", "prob_fraud", "n_normal", "n_fraud", "gain",
)
TREE_PROBS = "tree_probs"


@dataclass
class Node:
    node_id: int
    feature: str | None
    split_value: float | None
    left: int
    right: int
    prob: float


@dataclass
class Forest:
    """A forest's nodes, grouped by tree, and its registry facts."""

    model_id: int
    features: list[str]
    positive_weight: float
    threshold: float | None
    trees: dict[int, dict[int, Node]] = field(default_factory=dict)
    model_name: str | None = None

    @property
    def tree_ids(self) -> list[int]:
        return sorted(self.trees)

    @property
    def n_trees(self) -> int:
        return len(self.trees)

    @property
    def n_nodes(self) -> int:
        return sum(len(t) for t in self.trees.values())

    def decision_threshold(self, default: float = 0.5) -> float:
        t = self.threshold
        if t is None or t != t:
            return default
        return float(t)


def load_forest(fraud_model: DataFrame, forest_node: DataFrame, *, model_name: str | None = None,
                model_id: int | None = None) -> Forest:
    """Bring one model's registry row and nodes to the driver.

    The node table of one model is bounded by the forest size (trees x nodes
    per tree), not by the data; copies of a node (equal keys) are kept once.
    """
    reg = fraud_model
    if model_name is not None:
        reg = reg.where(F.col("model_name") == F.lit(model_name))
    if model_id is not None:
        reg = reg.where(F.col("model_id") == F.lit(model_id))
    rows = reg.limit(2).collect()
    if len(rows) != 1:
        raise ValueError(f"expected one registered model for name={model_name} id={model_id}, found {len(rows)}")
    r = rows[0]
    nodes = forest_node.where(F.col("model_id") == F.lit(r["model_id"])).select(*NODE_COLUMNS[1:8])
    forest = Forest(
        model_id=r["model_id"], features=list(r["features"]), positive_weight=float(r["positive_weight"]),
        threshold=r["threshold"], model_name=r["model_name"],
    )
    return add_nodes(forest, nodes)


def add_nodes(forest: Forest, nodes: DataFrame, max_trees: int | None = None) -> Forest:
    """Fill ``forest`` with the rows of a one-model node table (copies of a
    node are kept once); ``max_trees`` keeps only trees below that id."""
    if max_trees is not None:
        nodes = nodes.where(F.col("tree_id") < max_trees)
    cols = nodes.select(*NODE_COLUMNS[1:8]).dropDuplicates(["tree_id", "node_id"])
    for t in cols.toArrow().to_pylist():
        forest.trees.setdefault(t["tree_id"], {})[t["node_id"]] = Node(
            t["node_id"], t["feature"], t["split_value"], t["left_child"], t["right_child"], t["prob_fraud"]
        )
    return forest


def registered_models(fraud_model: DataFrame) -> list[tuple[int, str]]:
    """(model_id, model_name) of every registered model; the registry is a
    small dimension table."""
    return [(r["model_id"], r["model_name"]) for r in fraud_model.select("model_id", "model_name").collect()]


def correct_prior(q: Column, positive_weight: Column | float) -> Column:
    """Map a balanced-scale probability back to the real class ratio:
    ``q / (q + w (1 - q))``, 0 when ``q`` is 0.  Monotone in ``q``, so
    rankings and areas under curves do not change."""
    w = positive_weight if isinstance(positive_weight, Column) else F.lit(float(positive_weight))
    return F.when(q <= F.lit(0.0), F.lit(0.0)).otherwise(q / (q + w * (F.lit(1.0) - q)))


def walk_features(forest: Forest) -> list[str]:
    """Columns the walk reads: the model's features, then any other feature
    its nodes test."""
    extra = sorted({n.feature for t in forest.trees.values() for n in t.values()
                    if n.left >= 0 and n.feature is not None} - set(forest.features))
    return [*forest.features, *extra]


def _forest_arrays(forest: Forest) -> dict:
    """Flatten the forest into NumPy arrays indexed by a global node position.

    A split whose feature or value is missing compares as not true, so the
    row goes right, as a SQL ``CASE WHEN value <= split`` would.
    """
    feature_pos = {f: i for i, f in enumerate(walk_features(forest))}
    leaf, feat, thr, left, right, prob, node_id, roots = [], [], [], [], [], [], [], []
    for t in forest.tree_ids:
        tree = forest.trees[t]
        base = len(feat)
        pos = {nid: base + i for i, nid in enumerate(sorted(tree))}
        roots.append(pos[0])
        for nid in sorted(tree):
            n = tree[nid]
            is_leaf = n.left < 0
            unknown = is_leaf or n.feature is None or n.split_value is None
            leaf.append(is_leaf)
            feat.append(0 if unknown else feature_pos[n.feature])
            thr.append(float("nan") if unknown else float(n.split_value))
            left.append(pos[nid] if is_leaf else pos[n.left])
            right.append(pos[nid] if is_leaf else pos[n.right])
            prob.append(float(n.prob))
            node_id.append(nid)
    return {
        "leaf": np.asarray(leaf, dtype=bool),
        "feat": np.asarray(feat, dtype=np.int64), "thr": np.asarray(thr, dtype=np.float64),
        "left": np.asarray(left, dtype=np.int64), "right": np.asarray(right, dtype=np.int64),
        "prob": np.asarray(prob, dtype=np.float64), "node_id": np.asarray(node_id, dtype=np.int32),
        "roots": np.asarray(roots, dtype=np.int64),
    }


def walk_forest(arrays: dict, x):
    """Global position of the leaf each row of ``x`` reaches in every tree.

    All rows of a batch descend one level per step together; rows that hit a
    leaf drop out of the active set.  Cost: trees x depth vector steps per
    batch.
    """
    leaf, feat, thr = arrays["leaf"], arrays["feat"], arrays["thr"]
    left, right = arrays["left"], arrays["right"]
    n = x.shape[0]
    out = np.empty((n, len(arrays["roots"])), dtype=np.int64)
    all_rows = np.arange(n)
    for j, root in enumerate(arrays["roots"]):
        idx = np.full(n, root, dtype=np.int64)
        active = all_rows
        while active.size:
            active = active[~leaf[idx[active]]]
            if not active.size:
                break
            cur = idx[active]
            go_left = x[active, feat[cur]] <= thr[cur]
            idx[active] = np.where(go_left, left[cur], right[cur])
        out[:, j] = idx
    return out


# Ship this module's code to Python workers by value, so scoring works on
# executors where the package is not installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])


def _present_features(df: DataFrame, forest: Forest) -> list[str]:
    features = walk_features(forest)
    missing = [f for f in features if f not in df.columns]
    if missing:
        raise ValueError(f"model {forest.model_id} needs features missing from the input: {missing}")
    return features


def _feature_matrix(columns: Sequence[pa.Array]) -> np.ndarray:
    return np.column_stack([c.to_numpy(zero_copy_only=False) for c in columns]).astype(np.float64, copy=False)


def _prefix_means(probs: np.ndarray) -> np.ndarray:
    """Mean of the first 1, 2, ... trees of each row, summed in tree order."""
    return np.cumsum(probs, axis=1) / np.arange(1, probs.shape[1] + 1)


def _walked_score(df: DataFrame, arrays: dict, features: Sequence[str]) -> Column:
    """Mean leaf fraud probability over the trees in ``arrays``.

    Only the features go to Python and one number a row comes back.  Marked as
    not deterministic, so that the planner never evaluates it twice for a row.
    """
    shared = df.sparkSession.sparkContext.broadcast(arrays)

    def score(*columns: pa.Array) -> pa.Array:
        arrays = shared.value
        leaves = walk_forest(arrays, _feature_matrix(columns))
        return pa.array(_prefix_means(arrays["prob"][leaves])[:, -1])

    return F.arrow_udf(score, "double").asNondeterministic()(*[F.col(f) for f in features])


def forest_score(df: DataFrame, forest: Forest, trees_kept: int) -> Column:
    """Mean leaf fraud probability of the first ``trees_kept`` trees."""
    features = _present_features(df, forest)
    arrays = _forest_arrays(forest)
    arrays["roots"] = arrays["roots"][:trees_kept]
    return _walked_score(df, arrays, features)


def node_table_score(df: DataFrame, nodes: DataFrame, features: Sequence[str]) -> Column:
    """Mean leaf fraud probability over all trees of a one-model node table.

    The table becomes arrays column by column, without an object for each node, so
    that forests of many millions of nodes can score.
    """
    table = nodes.select(*NODE_COLUMNS[1:8]).toArrow().combine_chunks()
    column = {name: table[name].to_numpy() for name in ("tree_id", "node_id", "left_child", "right_child", "prob_fraud")}
    base = column["tree_id"].astype(np.int64) << 32
    key, first = np.unique(base + column["node_id"], return_index=True)
    names = table["feature"].unique().drop_null().to_pylist()
    used = [*features, *sorted(set(names) - set(features))]
    missing = [f for f in used if f not in df.columns]
    if missing:
        raise ValueError(f"the forest needs features missing from the input: {missing}")
    leaf = column["left_child"][first] < 0
    here = np.arange(key.size)
    sides = {
        side: np.where(leaf, here, np.searchsorted(key, (base + column[f"{side}_child"])[first])).astype(np.int32)
        for side in ("left", "right")
    }
    # A split whose feature or value is missing compares as not true: the row goes right.
    place = pc.index_in(table["feature"], pa.array(used, pa.string()))
    value = pc.if_else(pc.is_valid(place), table["split_value"], None)
    arrays = {
        "leaf": leaf, "feat": pc.fill_null(place, 0).to_numpy()[first].astype(np.int16),
        "thr": pc.fill_null(value, float("nan")).to_numpy()[first], **sides,
        "prob": column["prob_fraud"][first], "roots": np.flatnonzero(key & 0xFFFFFFFF == 0),
    }
    return _walked_score(df, arrays, used)


def with_tree_probabilities(df: DataFrame, forest: Forest, name: str = TREE_PROBS,
                            leaves: str | None = None, prefix_means: bool = False) -> DataFrame:
    """Append ``name``: each row's leaf fraud probability in every tree, in
    tree order, or with ``prefix_means`` the mean of all trees up to each one;
    with ``leaves``, also that column of leaf node ids.

    The node arrays are broadcast once per executor; each Arrow batch walks
    all trees with vectorised NumPy steps.  Rows pass through unchanged and
    nothing is shuffled.  Feature columns must be clean doubles.
    """
    features = _present_features(df, forest)
    spark = df.sparkSession
    shared = spark.sparkContext.broadcast(_forest_arrays(forest))
    out_schema = StructType(list(df.schema.fields)).add(name, ArrayType(DoubleType(), False))
    if leaves:
        out_schema = out_schema.add(leaves, ArrayType(IntegerType(), False))
    n_trees = forest.n_trees

    def score(batches):
        arrays = shared.value
        for b in batches:
            n = b.num_rows
            pos = walk_forest(arrays, _feature_matrix([b.column(f) for f in features]))
            probs = arrays["prob"][pos]
            values = _prefix_means(probs) if prefix_means else probs
            offsets = pa.array(np.arange(0, (n + 1) * n_trees, n_trees, dtype=np.int32))
            cols = list(b.columns) + [pa.ListArray.from_arrays(offsets, pa.array(values.ravel()))]
            names = list(b.schema.names) + [name]
            if leaves:
                cols.append(pa.ListArray.from_arrays(offsets, pa.array(arrays["node_id"][pos].ravel())))
                names.append(leaves)
            yield pa.RecordBatch.from_arrays(cols, names=names)

    return df.mapInArrow(score, out_schema)


def score_with_forest(df: DataFrame, forest: Forest, trees_kept: int | None = None,
                      threshold: float | None = None) -> DataFrame:
    """Append ``q``, ``p1`` (prior-corrected), ``p0`` and ``predict``.

    ``trees_kept`` scores with the first ``k`` trees only; ``threshold``
    overrides the model's stored one (0.5 when none was stored).
    """
    k = forest.n_trees if trees_kept is None else int(trees_kept)
    t = forest.decision_threshold() if threshold is None else threshold
    keep = df.columns
    with_q = df.withColumn("q", forest_score(df, forest, k))
    with_p1 = with_q.withColumn("p1", correct_prior(F.col("q"), forest.positive_weight))
    return with_p1.select(
        *keep, "q",
        (F.lit(1.0) - F.col("p1")).alias("p0"),
        "p1",
        F.when(F.col("p1") >= F.lit(float(t)), F.lit(1)).otherwise(F.lit(0)).alias("predict"),
    )


def leaf_index(df: DataFrame, forest: Forest, keep: Sequence[str]) -> DataFrame:
    """One row per input row and tree: ``keep`` columns, ``tree_id``, the
    leaf's ``node_id`` and its ``prob_fraud``."""
    needed = [*keep, *[f for f in walk_features(forest) if f not in keep]]
    walked = with_tree_probabilities(df.select(*needed), forest, TREE_PROBS, "_leaves")
    tree_ids = F.array(*[F.lit(t) for t in forest.tree_ids])
    return walked.select(
        *keep,
        F.inline(F.arrays_zip(tree_ids.alias("tree_id"), F.col("_leaves").alias("node_id"),
                              F.col(TREE_PROBS).alias("prob_fraud"))),
    )


def prefix_scores(df: DataFrame, forest: Forest, keep: Sequence[str]) -> DataFrame:
    """One row per input row and prefix length ``k`` (1..trees): ``keep``
    columns, ``k`` and ``score`` = mean leaf probability of trees 0..k-1."""
    needed = [*keep, *[f for f in walk_features(forest) if f not in keep]]
    means = with_tree_probabilities(df.select(*needed), forest, TREE_PROBS, prefix_means=True)
    return means.select(*keep, F.posexplode(TREE_PROBS).alias("pos", "score")).select(
        *keep, (F.col("pos") + 1).cast("int").alias("k"), "score"
    )


def node_depths(spark: SparkSession, forest_node: DataFrame) -> DataFrame:
    """Depth (edges from node 0) of every node reachable from a tree's root.

    Each node knows an ancestor and how far up it is.  Looking up that ancestor's
    own ancestor doubles the distance, so the number of joins is the logarithm of
    the deepest level, whatever the number of nodes.
    """
    tree = ["model_id", "tree_id"]
    nodes = forest_node.select(*tree, "node_id", "left_child", "right_child").dropDuplicates([*tree, "node_id"])
    parents = nodes.where("left_child >= 0").select(
        *tree, F.explode(F.array("left_child", "right_child")).alias("node_id"), F.col("node_id").alias("up")
    )
    checkpoint_root(spark)
    steps = nodes.join(parents, [*tree, "node_id"], "left").select(
        *tree, "node_id", (F.col("left_child") < 0).alias("is_leaf"), "up",
        F.when(F.col("up").isNull(), 0).otherwise(1).alias("depth"),
        F.coalesce("up", "node_id").alias("top"),
    ).checkpoint()
    while not steps.where("up is not null").isEmpty():
        above = steps.select(
            *tree, F.col("node_id").alias("up"), F.col("up").alias("next_up"),
            F.col("depth").alias("more"), F.col("top").alias("next_top"),
        )
        steps = steps.join(above, [*tree, "up"], "left").select(
            *tree, "node_id", "is_leaf", F.col("next_up").alias("up"),
            (F.col("depth") + F.coalesce("more", F.lit(0))).alias("depth"),
            F.coalesce("next_top", "top").alias("top"),
        ).checkpoint()
    return steps.where("top = 0").select(*tree, "node_id", "depth", "is_leaf")


def forest_summary(spark: SparkSession, forest_node: DataFrame) -> DataFrame:
    """Per model: tree count and the least, mean and greatest tree depth and
    leaf count.  A tree's depth is that of its deepest leaf."""
    per_tree = node_depths(spark, forest_node).groupBy("model_id", "tree_id").agg(
        F.max(F.when(F.col("is_leaf"), F.col("depth"))).alias("depth"),
        F.count_if(F.col("is_leaf")).alias("leaves"),
    )
    return per_tree.groupBy("model_id").agg(
        F.count("tree_id").alias("trees"),
        F.min("depth").cast("int").alias("min_depth"),
        F.avg("depth").alias("mean_depth"),
        F.max("depth").cast("int").alias("max_depth"),
        F.min("leaves").alias("min_leaves"),
        F.avg("leaves").alias("mean_leaves"),
        F.max("leaves").alias("max_leaves"),
    )


def forest_feature_importance(fraud_model: DataFrame, forest_node: DataFrame) -> DataFrame:
    """Impurity-decrease importance of each model's features.

    Per tree, a feature's share is the sum of ``gain x (n_normal + n_fraud)``
    over its splits divided by that sum over all splits of the tree; trees
    without splits add nothing.  Importance is the mean share over trees,
    renormalised to sum 1.  Every listed feature gets a row (0 when unused),
    with ``scaled`` = importance over the model's maximum and ``rank`` from 1
    (ties by name).
    """
    from pyspark.sql import Window

    nodes = forest_node.dropDuplicates(["model_id", "tree_id", "node_id"]).where(F.col("left_child") >= 0)
    contrib = nodes.select(
        "model_id", "tree_id", "feature",
        (F.col("gain") * (F.col("n_normal") + F.col("n_fraud"))).alias("w"),
    )
    per_feature = contrib.groupBy("model_id", "tree_id", "feature").agg(F.sum("w").alias("w"))
    tree_total = Window.partitionBy("model_id", "tree_id")
    shares = per_feature.withColumn("share", F.try_divide(F.col("w"), F.sum("w").over(tree_total))).where(
        F.col("share").isNotNull()
    )
    summed = shares.groupBy("model_id", "feature").agg(F.sum("share").alias("s"))
    listed = fraud_model.select("model_id", F.explode("features").alias("feature")).distinct()
    joined = listed.join(summed, on=["model_id", "feature"], how="left").fillna(0.0, subset=["s"])
    per_model = Window.partitionBy("model_id")
    imp = joined.withColumn(
        "importance", F.coalesce(F.try_divide(F.col("s"), F.sum("s").over(per_model)), F.lit(0.0))
    )
    imp = imp.withColumn(
        "scaled", F.coalesce(F.try_divide(F.col("importance"), F.max("importance").over(per_model)), F.lit(0.0))
    )
    ranked = imp.withColumn(
        "rank",
        F.row_number().over(per_model.orderBy(F.col("importance").desc(), F.col("feature").asc())).cast("int"),
    )
    return ranked.select("model_id", "feature", "importance", "scaled", "rank")
