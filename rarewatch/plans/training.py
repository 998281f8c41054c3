"""The training job and the reports on the forest it trains.

:func:`train_fraud_job` runs the whole batch pipeline: prepare and split the
labelled export (written once as a table, which fixes row ids and cuts the
lineage), weight the classes, fit the forest, keep trees while validation
ROC AUC still improves, choose the F1-best validation threshold, save the
model with its metadata and node table, score the test split, and write the
predictions (CSV) and the decision, ranking and comparison reports.

The ``trained_*`` plans report on the forest the job saved for a data
folder, training it first if no complete model is saved there yet.

Early stopping (fit trees in blocks while validation ROC AUC improves by more
than 0.1% over five rounds) is available but off by default: with a
few dozen frauds in the validation split the AUC saturates within a dozen
trees and the rule stops long before the forest reaches its test quality.
"""

from __future__ import annotations

import time
from collections.abc import Sequence
from dataclasses import asdict, dataclass, replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rarewatch.functions import rates
from rarewatch.operators import curve as curves
from rarewatch.operators import forest as forests
from rarewatch.operators import prepare, profile, sampling, training
from rarewatch.operators.prepare import LABEL_COL
from rarewatch.operators.training import ForestParams
from rarewatch.plans import common
from rarewatch.plans.evaluation import comparison_rows
from rarewatch.plans.forests import prefix_auc, stopping_point
from rarewatch.plans.scoring import tuned_threshold, write_scored
from rarewatch.sources import model_store, tables
from rarewatch.sources.csv import read_csv, write_csv
from rarewatch.sources.workspace import data_key, fresh_path, stored

TRAINED_MODEL_NAME = "drf_trained"
RULES = ("predict", "predict_tuned")


@dataclass
class TrainedForest:
    """A saved forest together with what the job learnt about it."""

    saved: model_store.SavedForest
    tuned_threshold: float
    _forest: forests.Forest | None = None

    @property
    def path(self) -> str:
        return self.saved.path

    def node_forest(self, spark: SparkSession) -> forests.Forest:
        """The kept trees as a node-table forest, loaded on first use (only
        prefix scoring needs it)."""
        if self._forest is None:
            meta = self.saved.metadata
            forest = forests.Forest(meta["model_id"], self.saved.features, self.saved.positive_weight,
                                    meta["threshold"], model_name=meta["model_name"])
            self._forest = forests.add_nodes(forest, model_store.load_nodes(spark, self.path), self.saved.trees_kept)
        return self._forest


def model_path(spark: SparkSession, data_dir: str, params: ForestParams, name: str = TRAINED_MODEL_NAME) -> str:
    """Saved-model folder for these tables, as they are now, and the settings."""
    return common.output_path(spark, data_dir, "models", f"{name}_{run_key(spark, data_dir, params)}")


def run_key(spark: SparkSession, data_dir: str, params: ForestParams) -> str:
    """Names what a forest depends on: the files of the labelled table and the settings."""
    labelled = tables.table_path(data_dir, tables.CARD_TXN)
    return data_key(model_store.input_version(spark, labelled), *asdict(params).values())


def prepared_table(spark: SparkSession, data_dir: str, repartition: int = 0) -> DataFrame:
    """Prepared, split rows written once to the working folder and read back.

    Writing fixes the row ids (which depend on layout) and cuts the lineage,
    so a lost executor recomputes from the written table, not from the
    deduplication.  Each call writes a new folder, so tables handed out
    earlier stay readable.
    """
    rows = common.prepared_split(spark, data_dir, with_row_id=True)
    rows = prepare.rebalance(rows, repartition)
    return common.write_table(spark, rows, fresh_path(spark, "out", data_key(data_dir), "prepared_split"))


def score_saved(df: DataFrame, trained: TrainedForest, threshold: float | None = None) -> DataFrame:
    """Append ``q``, ``p1``, ``p0`` and ``predict`` from the kept trees of a saved forest."""
    saved = trained.saved
    t = saved.threshold if threshold is None else threshold
    out = training.fraud_probability(saved.pipeline, df, "q")
    keep = [c for c in out.columns if c != "q"]
    with_p1 = out.withColumn("p1", forests.correct_prior(F.col("q"), saved.positive_weight))
    return with_p1.select(
        *keep, "q",
        (F.lit(1.0) - F.col("p1")).alias("p0"),
        "p1",
        F.when(F.col("p1") >= F.lit(float(t)), F.lit(1)).otherwise(F.lit(0)).alias("predict"),
    )


def fit_balanced(rows: DataFrame, features: list[str], params: ForestParams,
                 split: str | None = "train") -> tuple[training.FittedForest, dict[int, float]]:
    """Fit on the rows of ``split`` (all of them for None), with the weights that
    balance the classes.  Returns the fitted forest and both weights."""
    weights = sampling.class_weights(rows, split=split, max_growth=params.balance_cap)
    fitted = training.fit_forest(sampling.weighted_rows(rows, weights, split=split), features, params)
    return fitted, {r[LABEL_COL]: float(r["weight"]) for r in weights.collect()}


def _named_nodes(grown: training.FittedForest, model_id: int) -> DataFrame:
    return grown.nodes.select(F.lit(model_id).cast("bigint").alias("model_id"), "*")


def grow_until_stalled(rows: DataFrame, features: list[str], params: ForestParams, path: str,
                       forest: forests.Forest) -> tuple[int, int, dict[int, float]]:
    """Fit blocks of trees until the validation AUC of the forest so far stalls.

    Each block's trees follow those before it in the node table at ``path`` and in
    ``forest``, which ends with the kept trees.  Returns how many were kept and fitted, and the class weights.
    """
    fitted = 0
    valid = rows.where(F.col("split") == "valid")
    while True:
        block = replace(params, n_trees=min(params.block_trees, params.n_trees - fitted), seed=params.seed + fitted)
        grown, weights = fit_balanced(rows, features, block)
        nodes = _named_nodes(grown, forest.model_id).withColumn("tree_id", F.col("tree_id") + F.lit(fitted))
        model_store.save_nodes(nodes, path, add=True)
        forests.add_nodes(forest, nodes)
        fitted += block.n_trees
        stop = stopping_point(prefix_auc(valid, forest), fitted, params.stopping_rounds, params.stopping_tolerance)
        kept = int(stop.first()["trees_kept"])
        if kept < fitted or fitted >= params.n_trees:
            forest.trees = {t: forest.trees[t] for t in forest.tree_ids[:kept]}
            return kept, fitted, weights


def fit_and_save(spark: SparkSession, rows: DataFrame, features: list[str], params: ForestParams,
                 path: str, name: str = TRAINED_MODEL_NAME) -> TrainedForest:
    """Fit on the train split, choose trees and threshold on valid, and save as the
    newest version of the model at ``path``."""
    path = model_store.new_version(path)
    model_id = model_store.model_id_for(path)
    if params.early_stopping:
        forest = forests.Forest(model_id, features, 1.0, None, model_name=name)
        kept, fitted, w = grow_until_stalled(rows, features, params, path, forest)
        forest.positive_weight = w[1] / w[0]
    else:
        forest, kept, fitted = None, params.n_trees, params.n_trees
        grown, w = fit_balanced(rows, features, params)
        model_store.save_nodes(_named_nodes(grown, model_id), path)
    meta = {
        "model_id": model_id, "model_name": name, "features": features, "label_col": LABEL_COL,
        "weight_normal": w[0], "weight_fraud": w[1], "positive_weight": w[1] / w[0],
        "n_trees": kept, "trees_fitted": fitted, "max_depth": params.max_depth, "threshold": None,
        "random_state": params.seed, "trained_at": None,
    }
    probe = TrainedForest(model_store.saved_forest(spark, path, meta), 0.5, forest)
    threshold = tuned_threshold(score_saved(rows.where(F.col("split") == "valid"), probe))
    meta["threshold"] = threshold
    meta["trained_at"] = _now()
    model_store.save_metadata(spark, path, meta)
    saved = model_store.saved_forest(spark, path, dict(meta))
    if forest is not None:
        forest.threshold = threshold
    return TrainedForest(saved, threshold, forest)


def _now():
    import datetime

    return datetime.datetime.now().replace(microsecond=0)


def load_trained(spark: SparkSession, path: str) -> TrainedForest:
    """The newest complete version of the model saved at ``path``."""
    version = model_store.latest_version(spark, path)
    if version is None:
        raise FileNotFoundError(f"no complete model at {path}")
    saved = model_store.load_forest(spark, version)
    return TrainedForest(saved, saved.threshold)


def rule_rows(test_scored: DataFrame, thresholds: dict[str, float]) -> DataFrame:
    """Per decision rule: rows, threshold, the four counts and six rates over
    test rows with label 0 or 1.  One pass of conditional counts."""
    rows = test_scored.where(F.col(LABEL_COL).isin(0, 1))
    y, p = F.col(LABEL_COL), F.col("p1")
    aggs = [F.count(F.lit(1)).alias("rows")]
    for r, t in thresholds.items():
        flag = p >= F.lit(float(t))
        aggs += [
            F.count_if((y == 1) & flag).alias(f"{r}_tp"), F.count_if((y == 0) & ~flag).alias(f"{r}_tn"),
            F.count_if((y == 0) & flag).alias(f"{r}_fp"), F.count_if((y == 1) & ~flag).alias(f"{r}_fn"),
        ]
    wide = rows.agg(*aggs)
    stacked = wide.select(F.inline(F.array(*[
        F.struct(F.lit(r).alias("rule"), F.col("rows").alias("rows"), F.lit(float(t)).alias("threshold"),
                 *[F.col(f"{r}_{c}").alias(c) for c in ("tp", "tn", "fp", "fn")])
        for r, t in thresholds.items()
    ])))
    return stacked.select("*", *rates.rate_columns())


def ranking_row(test_scored: DataFrame, valid_threshold: float) -> DataFrame:
    """Test areas, four test optima and the validation F1 threshold, one row."""
    curve = curves.curve_rates(curves.threshold_curve(test_scored.withColumn("_one", F.lit(0)), ["_one"]))
    areas = curves.curve_areas(curve, ["_one"]).select("_one", "roc_auc", "pr_auc")
    best = curves.best_thresholds(curve, ["_one"])
    optima = best.groupBy("_one").pivot("metric", list(curves.CURVE_METRICS)).agg(
        F.first("threshold").alias("threshold"), F.first("value").alias("value")
    )
    # One row, also for an empty test split.
    one = test_scored.sparkSession.range(1).select(F.lit(0).alias("_one"))
    out = one.join(areas, "_one", "left").join(optima, "_one", "left")
    return out.select(
        "roc_auc", "pr_auc",
        *[F.col(f"{m}_{k}").alias(f"best_{m}_{k}") for m in curves.CURVE_METRICS for k in ("threshold", "value")],
        F.lit(float(valid_threshold)).alias("valid_f1_threshold"),
    )


def train_job(raw: DataFrame, model: str, predictions: str, reports: str, params: ForestParams = ForestParams(),
              repartition: int = 0, name: str = TRAINED_MODEL_NAME,
              id_cols: Sequence[str] = prepare.ID_COLS) -> DataFrame:
    """Train on any labelled table: tune, save at ``model``, score the test split,
    write it as CSV at ``predictions`` and the reports below ``reports``.  Returns
    the test predictions as written.  Old output at these paths is replaced.

    ``raw`` needs the columns of a labelled export: ``id_cols``, the first of which
    decides the split, ``Class`` and features.  Without ``Class`` it fails before any job runs.
    ``repartition`` spreads the prepared rows round-robin over that many
    partitions before training; zero or less (the default) leaves the layout
    to the deduplication shuffle and adaptive execution, which sizes
    partitions by bytes rather than by a fixed count.
    """
    spark = raw.sparkSession
    prepare.require_label(raw)
    rows = sampling.stratified_split(prepare.prepare_training_rows(raw, id_cols=id_cols), key=id_cols[0])
    rows = common.write_table(spark, prepare.rebalance(rows, repartition), fresh_path(spark, "out", "prepared"))
    features = prepare.feature_columns(rows.columns, id_cols=id_cols, passthrough=["split"])

    common.write_table(spark, profile.class_summary(rows), f"{reports}/class_summary")
    common.write_table(spark, profile.partition_profile(rows, "prepared"), f"{reports}/partition_profile")
    trained = fit_and_save(spark, rows, features, params, model, name)
    test = score_saved(rows.where(F.col("split") == "test"), trained)
    scored = test.withColumn(
        "predict_tuned", F.when(F.col("p1") >= F.lit(trained.tuned_threshold), F.lit(1)).otherwise(F.lit(0))
    ).select(*rows.columns, "p0", "p1", "predict", "predict_tuned").drop("split")
    write_csv(scored, predictions)
    written = read_csv(spark, predictions, scored.schema)
    decisions = common.write_table(
        spark, rule_rows(written, {"predict": trained.saved.threshold, "predict_tuned": trained.tuned_threshold}),
        f"{reports}/decision_report",
    )
    common.write_table(spark, ranking_row(written, trained.tuned_threshold), f"{reports}/ranking_report")
    common.write_table(spark, comparison_rows(decisions.withColumn("model_id", F.lit(trained.saved.metadata["model_id"]))),
                       f"{reports}/comparison_report")
    return written


def score_table(feed: DataFrame, model: str, output: str) -> DataFrame:
    """Score any table that has the features of the forest saved at ``model``;
    write the rows with ``p0``, ``p1`` and ``predict`` as CSV at ``output``.

    Features are found by name and cleaned; a missing one is an error.  Other
    columns pass through as they are, and no row is dropped or merged.
    """
    trained = load_trained(feed.sparkSession, model)
    features = trained.saved.features
    others = [c for c in feed.columns if c not in features and c != LABEL_COL]
    prepared = prepare.prepare_scoring_rows(feed, id_cols=(), passthrough=others, features=features)
    missing = [f for f in features if f not in feed.columns]
    if missing:
        raise ValueError(f"model {trained.saved.metadata['model_name']} needs columns missing from the input: {missing}")
    return write_scored(score_saved(prepared, trained).drop("q"), output)


def train_fraud_job(spark: SparkSession, data_dir: str, params: ForestParams = ForestParams(),
                    repartition: int = 0, name: str = TRAINED_MODEL_NAME, output: str | None = None) -> DataFrame:
    """:func:`train_job` on the labelled transactions of a data folder.  Each run
    has an output folder of its own, so earlier results stay readable; a caller's
    ``output`` folder is used again and again, and holds the last run only."""
    run = output or fresh_path(spark, "out", data_key(data_dir), "train_job", run_key(spark, data_dir, params))
    return train_job(common.card_txn(spark, data_dir), model_path(spark, data_dir, params, name),
                     f"{run}/test_predictions", run, params, repartition, name)


def trained_model(spark: SparkSession, data_dir: str, params: ForestParams = ForestParams()) -> TrainedForest:
    """The forest the job saved for this data folder and these settings,
    trained now when none is saved yet."""
    path = model_path(spark, data_dir, params)
    if model_store.latest_version(spark, path) is None:
        train_fraud_job(spark, data_dir, params)
    return load_trained(spark, path)


def fit_balanced_forest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit the forest anew, save it as the newest version, and return its metadata row."""
    rows = prepared_table(spark, data_dir)
    features = prepare.feature_columns(rows.columns, passthrough=["split"])
    trained = fit_and_save(spark, rows, features, ForestParams(), model_path(spark, data_dir, ForestParams()))
    return model_store.load_metadata(spark, trained.path).select(
        "features", "label_col", "weight_normal", "weight_fraud", "n_trees", "max_depth", "threshold"
    )


def _kept_nodes(spark: SparkSession, trained: TrainedForest) -> DataFrame:
    return model_store.load_nodes(spark, trained.path).where(F.col("tree_id") < trained.saved.trees_kept)


def trained_feature_importance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Impurity-decrease importance of the trained forest's features."""
    trained = trained_model(spark, data_dir)
    imp = forests.forest_feature_importance(model_store.registry_row(spark, trained.path), _kept_nodes(spark, trained))
    return imp.select("feature", "importance", "scaled", "rank")


def trained_forest_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tree count and depth and leaf ranges of the trained forest."""
    trained = trained_model(spark, data_dir)
    s = forests.forest_summary(spark, _kept_nodes(spark, trained))
    return s.select(
        F.col("trees").cast("int").alias("trees"), "min_depth", "mean_depth", "max_depth",
        F.col("min_leaves").cast("int").alias("min_leaves"), "mean_leaves",
        F.col("max_leaves").cast("int").alias("max_leaves"),
    )


def _scored_split(spark: SparkSession, data_dir: str, split: str, trained: TrainedForest) -> DataFrame:
    return score_saved(common.prepared_split(spark, data_dir, with_row_id=False, splits=(split,)), trained)


def trained_decision_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Test counts and rates of the trained forest's stored and tuned rules."""
    trained = trained_model(spark, data_dir)
    test = _scored_split(spark, data_dir, "test", trained)
    return rule_rows(test, {"predict": trained.saved.threshold, "predict_tuned": trained.tuned_threshold})


def trained_ranking_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Test areas and optima of the trained forest, one row."""
    trained = trained_model(spark, data_dir)
    return ranking_row(_scored_split(spark, data_dir, "test", trained), trained.tuned_threshold)


def score_feed_trained_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score the whole feed with the saved trained forest; write CSV."""
    trained = trained_model(spark, data_dir)
    feed = prepare.prepare_scoring_rows(common.score_feed(spark, data_dir), features=trained.saved.features)
    scored = score_saved(feed, trained).select("txn_id", "received_at", "p0", "p1", "predict")
    return write_scored(scored, common.output_path(spark, data_dir, "scored_feed", TRAINED_MODEL_NAME))


def export_trained_forest(spark: SparkSession, data_dir: str) -> DataFrame:
    """The trained forest's kept trees as a node table in the registry's
    ``forest_node`` layout: plain SQL can walk it from node 0, going left
    when the feature value is at most ``split_value``, to score rows."""
    trained = trained_model(spark, data_dir)
    return _kept_nodes(spark, trained)


EARLY_STOPPING = ForestParams(early_stopping=True)


def train_with_early_stopping(spark: SparkSession, data_dir: str,
                              params: ForestParams = EARLY_STOPPING) -> DataFrame:
    """Train with early stopping; report the validation AUC of every tree
    prefix and whether the stalled-AUC rule kept it."""
    trained = trained_model(spark, data_dir, params)
    valid = stored(common.prepared_split(spark, data_dir, with_row_id=False, splits=("valid",)), "valid")
    full = forests.load_forest(model_store.registry_row(spark, trained.path), model_store.load_nodes(spark, trained.path),
                               model_id=trained.saved.metadata["model_id"])
    prefix = prefix_auc(valid, full)
    return prefix.select("k", "rows", "roc_auc", (F.col("k") <= F.lit(trained.saved.trees_kept)).alias("kept"))


def model_roundtrip(spark: SparkSession, data_dir: str,
                    params: ForestParams = ForestParams(n_trees=20, max_depth=8, early_stopping=False)) -> DataFrame:
    """Train a small forest, save it, load it back and score the test split
    with both copies."""
    rows = prepared_table(spark, data_dir)
    features = prepare.feature_columns(rows.columns, passthrough=["split"])
    path = model_path(spark, data_dir, params, "roundtrip")
    trained = fit_and_save(spark, rows, features, params, path, "roundtrip")
    loaded = load_trained(spark, path)
    if loaded.saved.threshold != trained.saved.threshold:
        raise AssertionError("reloaded threshold differs from the saved one")
    test = rows.where(F.col("split") == "test").select("row_id", "txn_id", LABEL_COL, *features)
    a = score_saved(test, trained).select("row_id", "txn_id", LABEL_COL, F.col("p1").alias("p1_saved"))
    b = score_saved(test, loaded).select("row_id", F.col("p1").alias("p1_loaded"))
    return a.join(b, on="row_id", how="inner").select("txn_id", LABEL_COL, "p1_saved", "p1_loaded")


SIZE_GRID = ((20, 8), (20, 25), (300, 8), (300, 25))


def forest_size_tradeoff(spark: SparkSession, data_dir: str, grid=SIZE_GRID) -> DataFrame:
    """Test ROC and PR AUC and fit seconds of forests across sizes.

    Each forest is a distributed fit; only the timing and two areas per size
    return to the driver.
    """
    rows = prepared_table(spark, data_dir)
    features = prepare.feature_columns(rows.columns, passthrough=["split"])
    results = []
    for n_trees, depth in grid:
        params = replace(ForestParams(), n_trees=n_trees, max_depth=depth, early_stopping=False)
        start = time.perf_counter()
        pipeline, w = fit_balanced(rows, features, params)
        seconds = time.perf_counter() - start
        test = training.fraud_probability(pipeline, rows.where(F.col("split") == "test"), "q")
        test = test.withColumn("p1", forests.correct_prior(F.col("q"), w[1] / w[0]))
        area = curves.curve_areas(curves.threshold_curve(test, [], "p1", LABEL_COL), []).first()
        results.append((n_trees, depth, float(seconds), area["roc_auc"], area["pr_auc"]))
    return spark.createDataFrame(results, "n_trees int, max_depth int, fit_seconds double, roc_auc double, pr_auc double")
