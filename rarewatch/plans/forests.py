"""Plans over saved forests given as node tables: scoring, leaves, prefix
quality, early stopping, importance and shape."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from rarewatch.operators import curve as curves
from rarewatch.operators import forest as forests
from rarewatch.operators.prepare import LABEL_COL
from rarewatch.plans import common

FLAGSHIP_MODEL = "drf_full"


def load_model(spark: SparkSession, data_dir: str, model_name: str = FLAGSHIP_MODEL) -> forests.Forest:
    return forests.load_forest(
        common.fraud_model(spark, data_dir), common.forest_node(spark, data_dir), model_name=model_name
    )


def prepared_rows(spark: SparkSession, data_dir: str, split: str | None = None) -> DataFrame:
    """Prepared rows with their split; one split is filtered before the
    deduplication shuffle."""
    return common.prepared_split(spark, data_dir, with_row_id=False, splits=None if split is None else (split,))


def correct_prior(spark: SparkSession, data_dir: str, model_name: str = FLAGSHIP_MODEL) -> DataFrame:
    """Balanced-scale ``q`` and prior-corrected ``p1`` of every feed row."""
    from rarewatch.operators.prepare import prepare_scoring_rows

    forest = load_model(spark, data_dir, model_name)
    feed = prepare_scoring_rows(common.score_feed(spark, data_dir))
    return forests.score_with_forest(feed, forest).select("txn_id", "q", "p1")


def leaf_index(spark: SparkSession, data_dir: str, model_name: str = FLAGSHIP_MODEL) -> DataFrame:
    """The leaf every validation row reaches in every tree."""
    forest = load_model(spark, data_dir, model_name)
    valid = prepared_rows(spark, data_dir, "valid")
    return forests.leaf_index(valid, forest, ["txn_id", LABEL_COL])


def prefix_auc(rows: DataFrame, forest: forests.Forest) -> DataFrame:
    """Validation ROC AUC of the first ``k`` trees for every ``k``: rows x
    trees prefix scores, aggregated to distinct scores per ``k`` before the
    curve.  Without validation rows every ``k`` has a null area."""
    scored = forests.prefix_scores(rows.where(F.col(LABEL_COL).isin(0, 1)), forest, [LABEL_COL])
    curve = curves.threshold_curve(scored, ["k"], score="score", label=LABEL_COL)
    every_k = rows.sparkSession.range(1, forest.n_trees + 1).select(F.col("id").cast("int").alias("k"))
    return every_k.join(curves.curve_areas(curve, ["k"]), "k", "left").select(
        "k", F.coalesce("rows", F.lit(0)).cast("bigint").alias("rows"), "roc_auc"
    )


def tree_prefix_auc(spark: SparkSession, data_dir: str, model_name: str = FLAGSHIP_MODEL) -> DataFrame:
    forest = load_model(spark, data_dir, model_name)
    return prefix_auc(prepared_rows(spark, data_dir, "valid"), forest)


def stopping_point(prefix: DataFrame, n_trees: int, rounds: int = 5, tolerance: float = 0.001,
                   min_trees: int = 10) -> DataFrame:
    """Apply the stalled-AUC rule to a per-``k`` AUC table.

    ``m(k)`` is the mean AUC of the ``rounds`` prefixes ending at ``k``.
    Stop at the first ``k >= min_trees`` where none of ``m(k-rounds+1)`` ..
    ``m(k)`` beats ``m(k-rounds)`` by more than ``tolerance`` (relative).
    Without such a ``k`` (or with undefined AUCs) every tree is kept.  The
    table has one row per tree, so its single ordered window is tiny.
    """
    by_k = Window.orderBy("k")
    last = by_k.rowsBetween(-(rounds - 1), 0)
    m = prefix.select(
        "k", "roc_auc",
        F.when(F.col("k") >= rounds, F.avg("roc_auc").over(last)).alias("m"),
    )
    m = m.withColumn("m_base", F.lag("m", rounds).over(by_k)).withColumn(
        "m_recent", F.max("m").over(by_k.rowsBetween(-(rounds - 1), 0))
    )
    stalled = (F.col("k") >= min_trees) & F.col("m_base").isNotNull() & (
        F.col("m_recent") - F.col("m_base") <= F.lit(tolerance) * F.col("m_base")
    )
    first_stop = m.agg(F.min(F.when(stalled, F.col("k"))).alias("k_stop"))
    kept = first_stop.select(F.coalesce("k_stop", F.lit(n_trees)).cast("int").alias("trees_kept"))
    return kept.join(prefix.select(F.col("k").alias("trees_kept"), F.col("roc_auc").alias("auc_kept")),
                     on="trees_kept", how="left")


def early_stop_trees(spark: SparkSession, data_dir: str, model_name: str = FLAGSHIP_MODEL) -> DataFrame:
    """How many leading trees to keep before validation AUC stalls."""
    forest = load_model(spark, data_dir, model_name)
    prefix = prefix_auc(prepared_rows(spark, data_dir, "valid"), forest)
    return stopping_point(prefix, forest.n_trees).select(
        F.lit(forest.model_id).cast("bigint").alias("model_id"), "trees_kept", "auc_kept"
    )


def prefix_forest_scores(spark: SparkSession, data_dir: str, model_name: str = FLAGSHIP_MODEL) -> DataFrame:
    """Test rows scored with the trees kept by early stopping."""
    forest = load_model(spark, data_dir, model_name)
    prefix = prefix_auc(prepared_rows(spark, data_dir, "valid"), forest)
    kept = stopping_point(prefix, forest.n_trees).first()["trees_kept"]
    test = prepared_rows(spark, data_dir, "test")
    return forests.score_with_forest(test, forest, trees_kept=kept).select("txn_id", LABEL_COL, "q", "p1")


def forest_feature_importance(spark: SparkSession, data_dir: str) -> DataFrame:
    return forests.forest_feature_importance(common.fraud_model(spark, data_dir), common.forest_node(spark, data_dir))


def forest_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    return forests.forest_summary(spark, common.forest_node(spark, data_dir))


def score_all_models(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every prepared labelled row scored by every registered forest."""
    rows = prepared_rows(spark, data_dir)
    out = None
    for model_id, _name in forests.registered_models(common.fraud_model(spark, data_dir)):
        forest = forests.load_forest(common.fraud_model(spark, data_dir), common.forest_node(spark, data_dir),
                                     model_id=model_id)
        scored = forests.score_with_forest(rows, forest).select(
            "txn_id", LABEL_COL, "split", F.lit(model_id).cast("bigint").alias("model_id"), "p1", "predict"
        )
        out = scored if out is None else out.unionByName(scored)
    return out


def score_feed_model_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per model, features the feed lacks and feed columns the model does
    not read (sorted), from the feed's schema."""
    feed_cols = F.array(*[F.lit(c) for c in common.score_feed(spark, data_dir).columns])
    return common.fraud_model(spark, data_dir).select(
        "model_id",
        F.array_sort(F.array_except("features", feed_cols)).alias("missing"),
        F.array_sort(F.array_except(feed_cols, F.array_union("features", F.array(F.lit(LABEL_COL))))).alias("extra"),
    )
