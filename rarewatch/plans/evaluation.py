"""Evaluation of recorded model scores: decisions, counts, curves, areas,
threshold choice and the three reports.

Every plan starts from the latest score per (model, transaction) joined to
the transaction's label and split (:func:`rarewatch.operators.scores.labelled_scores`).
The planner picks the joins to per-model tables by their size.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from rarewatch.functions import rates
from rarewatch.functions.rates import format_metric
from rarewatch.operators import curve as curves
from rarewatch.operators.calibration import calibrate, calibration_steps
from rarewatch.operators.paired import compare_areas
from rarewatch.operators.scores import decide, latest_scores, model_thresholds
from rarewatch.plans import common
from rarewatch.sources.workspace import stored

EVAL_SPLITS = ("valid", "test")
RULES = ("predict", "predict_tuned")
DEFAULT_THRESHOLD = 0.5


def _thresholds(spark: SparkSession, data_dir: str) -> DataFrame:
    return model_thresholds(common.fraud_model(spark, data_dir), DEFAULT_THRESHOLD)


def apply_threshold(spark: SparkSession, data_dir: str) -> DataFrame:
    """0/1 decision of every latest score at its model's stored threshold
    (0.5 when none); labelled or not."""
    scores = latest_scores(common.model_score(spark, data_dir))
    t = _thresholds(spark, data_dir).select("model_id", "threshold")
    return scores.join(t, on="model_id", how="left").select(
        "model_id", "txn_id", "p1",
        decide("p1", F.coalesce(F.col("threshold"), F.lit(DEFAULT_THRESHOLD))).alias("decision"),
    )


def _counts_at(rows: DataFrame, threshold_col: str, prefix: str = "") -> list:
    y = F.col("Class")
    flag = F.col("p1") >= F.col(threshold_col)
    return [
        F.count_if((y == 1) & flag).alias(f"{prefix}tp"),
        F.count_if((y == 0) & ~flag).alias(f"{prefix}tn"),
        F.count_if((y == 0) & flag).alias(f"{prefix}fp"),
        F.count_if((y == 1) & ~flag).alias(f"{prefix}fn"),
    ]


def confusion_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Test-split TP, TN, FP and FN at each registered model's stored
    threshold; zeros for a model without test rows."""
    models = _thresholds(spark, data_dir)
    test = common.scored_labels(spark, data_dir, splits=("test",))
    counts = test.join(models.select("model_id", "threshold"), on="model_id").groupBy("model_id").agg(
        *_counts_at(test, "threshold")
    )
    return models.select("model_id").join(counts, on="model_id", how="left").select(
        "model_id", *[F.coalesce(F.col(c), F.lit(0)).cast("bigint").alias(c) for c in ("tp", "tn", "fp", "fn")]
    )


def binary_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """The test confusion counts of each model with the six rates."""
    return confusion_counts(spark, data_dir).select("*", *rates.rate_columns())


def split_curves(spark: SparkSession, data_dir: str, splits=EVAL_SPLITS) -> DataFrame:
    """The exact threshold curve per model and split, with rates."""
    rows = common.scored_labels(spark, data_dir, splits=tuple(splits))
    return curves.curve_rates(curves.threshold_curve(rows, ["model_id", "split"]))


def threshold_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Counts and rates at every distinct score, per model and split."""
    return split_curves(spark, data_dir).select(
        "model_id", "split", "threshold", "tp", "tn", "fp", "fn", "accuracy", "precision", "recall", "f1"
    )


def split_areas(spark: SparkSession, data_dir: str) -> DataFrame:
    return curves.curve_areas(split_curves(spark, data_dir), ["model_id", "split"])


def roc_auc(spark: SparkSession, data_dir: str) -> DataFrame:
    """ROC AUC per model and split (valid, test)."""
    return split_areas(spark, data_dir).select("model_id", "split", "roc_auc")


def pr_auc(spark: SparkSession, data_dir: str) -> DataFrame:
    """PR AUC per model and split (valid, test)."""
    return split_areas(spark, data_dir).select("model_id", "split", "pr_auc")


def best_thresholds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per model, the test threshold maximising accuracy, F1, precision and
    recall; ties go to the highest threshold."""
    return curves.best_thresholds(split_curves(spark, data_dir, ("test",)), ["model_id"])


def _tuned(spark: SparkSession, data_dir: str) -> DataFrame:
    """F1/accuracy-best validation thresholds for every model that has
    scores, with the 0.5 fallback where validation cannot decide."""
    valid = curves.tune_threshold(split_curves(spark, data_dir, ("valid",)), ["model_id"], DEFAULT_THRESHOLD)
    models = common.model_score(spark, data_dir).select("model_id").distinct()
    return models.join(valid, on="model_id", how="left").select(
        "model_id",
        F.coalesce("f1_threshold", F.lit(DEFAULT_THRESHOLD)).alias("f1_threshold"),
        "f1_value",
        F.coalesce("accuracy_threshold", F.lit(DEFAULT_THRESHOLD)).alias("accuracy_threshold"),
        "accuracy_value",
    )


def tune_threshold(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each model's F1-best (and accuracy-best) validation threshold."""
    return _tuned(spark, data_dir)


def decision_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Test counts and rates of the stored and tuned rules, per model.

    Scores and labels meet once: the joined rows of both splits are stored, and
    the validation threshold and the test counts come from there.
    """
    models = _thresholds(spark, data_dir).select("model_id", F.col("threshold").alias("t_predict"))
    joined = common.scored_labels(spark, data_dir, splits=EVAL_SPLITS, models=models)
    scored = stored(joined.select("model_id", "split", "Class", "p1"), "scored_labels")
    valid = curves.curve_rates(curves.threshold_curve(scored.where(F.col("split") == "valid"), ["model_id"]))
    tuned = curves.tune_threshold(valid, ["model_id"], DEFAULT_THRESHOLD).select(
        "model_id", F.col("f1_threshold").alias("t_predict_tuned")
    )
    rules = models.join(tuned, on="model_id", how="left").select(
        "model_id", "t_predict",
        F.coalesce("t_predict_tuned", F.lit(DEFAULT_THRESHOLD)).alias("t_predict_tuned"),
    )
    test = scored.where(F.col("split") == "test")
    counts = test.join(rules, on="model_id").groupBy("model_id").agg(
        F.count(F.lit(1)).alias("rows"),
        *_counts_at(test, "t_predict", "predict_"),
        *_counts_at(test, "t_predict_tuned", "predict_tuned_"),
    )
    wide = rules.join(counts, on="model_id", how="left")
    per_rule = wide.select(
        "model_id",
        F.inline(F.array(*[
            F.struct(
                F.lit(r).alias("rule"),
                F.coalesce(F.col("rows"), F.lit(0)).cast("bigint").alias("rows"),
                F.col(f"t_{r}").alias("threshold"),
                *[F.coalesce(F.col(f"{r}_{c}"), F.lit(0)).cast("bigint").alias(c) for c in ("tp", "tn", "fp", "fn")],
            )
            for r in RULES
        ])),
    )
    return per_rule.select("*", *rates.rate_columns())


def decision_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write and return the decision report (replacing an earlier one)."""
    path = common.output_path(spark, data_dir, "reports", "decision_report")
    return common.write_table(spark, decision_rows(spark, data_dir), path)


def ranking_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per registered model: test areas, four test optima and the
    validation-chosen F1 threshold."""
    curve = split_curves(spark, data_dir)
    test = curve.where(F.col("split") == "test")
    areas = curves.curve_areas(test, ["model_id"]).select("model_id", "roc_auc", "pr_auc")
    best = curves.best_thresholds(test, ["model_id"])
    optima = best.groupBy("model_id").pivot("metric", list(curves.CURVE_METRICS)).agg(
        F.first("threshold").alias("threshold"), F.first("value").alias("value")
    )
    valid = curves.tune_threshold(curve.where(F.col("split") == "valid"), ["model_id"], DEFAULT_THRESHOLD)
    models = common.fraud_model(spark, data_dir).select("model_id", "model_name")
    out = models.join(areas, "model_id", "left").join(optima, "model_id", "left").join(
        valid.select("model_id", F.col("f1_threshold").alias("valid_f1")), "model_id", "left"
    )
    return out.select(
        "model_id", "model_name", "roc_auc", "pr_auc",
        *[F.col(f"{m}_{k}").alias(f"best_{m}_{k}") for m in curves.CURVE_METRICS for k in ("threshold", "value")],
        F.coalesce("valid_f1", F.lit(DEFAULT_THRESHOLD)).alias("valid_f1_threshold"),
    )


def ranking_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write and return the ranking report (replacing an earlier one)."""
    path = common.output_path(spark, data_dir, "reports", "ranking_report")
    return common.write_table(spark, ranking_rows(spark, data_dir), path)


COMPARED = ("accuracy", "precision", "recall", "f1", "balanced_accuracy")
WINNER_METRICS = ("f1", "recall", "balanced_accuracy")


def comparison_rows(decisions: DataFrame) -> DataFrame:
    """Per model and rate: the stored rule's value, the tuned rule's, the
    tuned threshold and, for F1, recall and balanced accuracy, the better
    rule (ties go to ``predict_tuned``)."""
    d = decisions.where(F.col("rule") == "predict").select(
        "model_id", *[F.col(m).alias(f"d_{m}") for m in COMPARED]
    )
    t = decisions.where(F.col("rule") == "predict_tuned").select(
        "model_id", F.col("threshold").alias("tuned_threshold"), *[F.col(m).alias(f"t_{m}") for m in COMPARED]
    )
    wide = d.join(t, on="model_id", how="full")
    stacked = wide.select(
        "model_id",
        F.inline(F.array(*[
            F.struct(
                F.lit(m).alias("metric"),
                F.col(f"d_{m}").alias("default_value"),
                F.col(f"t_{m}").alias("tuned_value"),
                F.col("tuned_threshold").alias("tuned_threshold"),
                (
                    F.when(F.col(f"t_{m}") >= F.col(f"d_{m}"), F.lit("predict_tuned")).otherwise(F.lit("predict"))
                    if m in WINNER_METRICS else F.lit(None).cast("string")
                ).alias("better"),
            )
            for m in COMPARED
        ])),
    )
    return stacked


def comparison_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write and return the rule comparison report (replacing an earlier one)."""
    path = common.output_path(spark, data_dir, "reports", "comparison_report")
    return common.write_table(spark, comparison_rows(decision_rows(spark, data_dir)), path)


def compare_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """The better rule per model on F1, recall and balanced accuracy."""
    rows = comparison_rows(decision_rows(spark, data_dir)).where(F.col("metric").isin(*WINNER_METRICS))
    return rows.select("model_id", "metric", F.col("better").alias("winner"))


FORMATTED = ("threshold", "accuracy", "precision", "recall", "specificity", "f1", "balanced_accuracy")


def format_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """The decision report's numbers as six-decimal text (``NA`` for null)."""
    d = decision_rows(spark, data_dir)
    return d.select(
        "model_id", "rule",
        F.inline(F.array(*[
            F.struct(F.lit(m).alias("metric"), format_metric(F.col(m)).alias("text")) for m in FORMATTED
        ])),
    )


def model_leaderboard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Registered models ranked by test ROC AUC (nulls last, ties by id)."""
    test = split_curves(spark, data_dir, ("test",))
    areas = curves.curve_areas(test, ["model_id"])
    best_f1 = test.groupBy("model_id").agg(
        F.max(F.struct(F.col("f1").alias("v"), F.col("threshold").alias("t"))).alias("b")
    )
    models = common.fraud_model(spark, data_dir).select("model_id", "model_name")
    out = models.join(areas, "model_id", "left").join(best_f1, "model_id", "left").select(
        "model_id", "model_name",
        F.coalesce("rows", F.lit(0)).cast("bigint").alias("test_rows"),
        F.coalesce("positives", F.lit(0)).cast("bigint").alias("test_frauds"),
        "roc_auc", "pr_auc",
        F.col("b.v").alias("best_f1"), F.col("b.t").alias("best_f1_threshold"),
    )
    # The registry is a handful of rows, so one ordered window over it is cheap.
    order = Window.orderBy(F.col("roc_auc").desc_nulls_last(), F.col("model_id").asc())
    return out.withColumn("rank", F.row_number().over(order).cast("int"))


def metrics_by_merchant(spark: SparkSession, data_dir: str, model_name: str = "drf_full") -> DataFrame:
    """Per merchant: counts, precision and recall of one model's stored-threshold
    decisions over all labelled scored transactions.

    The aggregate combines partial counts on every executor before the
    shuffle, so a merchant holding a large share of rows costs one small
    record per partition, not a hot task.
    """
    model = _thresholds(spark, data_dir).where(F.col("model_name") == model_name).select("model_id", "threshold")
    rows = common.scored_labels(spark, data_dir, models=model).where(F.col("merchant_id").isNotNull())
    rows = rows.join(model, on="model_id")
    counts = rows.groupBy("merchant_id").agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_if((F.col("Class") == 1) & (F.col("p1") >= F.col("threshold"))).alias("tp"),
        F.count_if((F.col("Class") == 0) & (F.col("p1") >= F.col("threshold"))).alias("fp"),
        F.count_if((F.col("Class") == 1) & (F.col("p1") < F.col("threshold"))).alias("fn"),
        F.count_if((F.col("Class") == 0) & (F.col("p1") < F.col("threshold"))).alias("tn"),
    )
    return counts.select(
        "merchant_id", "rows", "tp", "fp", "fn", "tn",
        rates.precision(F.col("tp"), F.col("fp")).alias("precision"),
        rates.recall(F.col("tp"), F.col("fn")).alias("recall"),
    )


def score_deciles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate deciles of each model's latest scores (labels not needed)."""
    scores = latest_scores(common.model_score(spark, data_dir))
    return curves.score_quantiles(scores, ["model_id"], "p1")


def approx_roc_auc(spark: SparkSession, data_dir: str) -> DataFrame:
    """Test ROC AUC per model from quantile bins of the scores."""
    test = common.scored_labels(spark, data_dir, splits=("test",))
    return curves.approx_roc_auc(test, ["model_id"]).select("model_id", "roc_auc")


def compare_model_auc(spark: SparkSession, data_dir: str) -> DataFrame:
    """For every two registered models, both test ROC areas on the transactions that
    both scored, and the standard error of their difference.

    A difference of more than about two standard errors is unlikely to be chance.
    """
    models = common.fraud_model(spark, data_dir).select("model_id")
    return compare_areas(common.scored_labels(spark, data_dir, splits=("test",), models=models), models)


REVIEW_SHARES = (1, 5, 10, 50, 100)


def review_capacity(spark: SparkSession, data_dir: str, per_mille=REVIEW_SHARES) -> DataFrame:
    """What each model catches on the test split when reviewers can look at only so
    many of a thousand transactions."""
    models = common.fraud_model(spark, data_dir).select("model_id")
    test = common.scored_labels(spark, data_dir, splits=("test",), models=models)
    found = curves.capacity_thresholds(curves.threshold_curve(test, ["model_id"]), ["model_id"], per_mille)
    asked = models.select("model_id", F.explode(F.array(*[F.lit(s) for s in per_mille])).alias("per_mille"))
    caught, reviewed = F.coalesce("caught", F.lit(0)), F.coalesce("reviewed", F.lit(0))
    return asked.join(found, ["model_id", "per_mille"], "left").select(
        "model_id", "per_mille", "threshold",
        reviewed.cast("bigint").alias("reviewed"), caught.cast("bigint").alias("caught"),
        rates.safe_ratio(caught, reviewed).alias("precision"),
        rates.safe_ratio(caught, F.coalesce("positives", F.lit(0))).alias("recall"),
    )


def calibrate_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every model's latest scores with the fraud probability that they stood for on the
    validation split, so that scores of different models can be compared."""
    steps = calibration_steps(common.scored_labels(spark, data_dir, splits=("valid",)))
    return calibrate(latest_scores(common.model_score(spark, data_dir)), steps)
