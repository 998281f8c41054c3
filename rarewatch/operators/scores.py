"""Recorded model scores joined to transaction labels and splits.

Both sides are reduced to one row per key before they meet: scores to one per
(model, transaction), labels to one per transaction.  The score table is
hash-partitioned on ``txn_id`` once; the per-key aggregate and the join then
reuse that partitioning, so each big table crosses the network once.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rarewatch.functions.parsing import parse_label
from rarewatch.operators.prepare import LABEL_COL
from rarewatch.operators.sampling import SPLIT_COL, in_splits, split_of


def latest_scores(model_score: DataFrame, key: str = "txn_id") -> DataFrame:
    """One score per model and transaction: the non-null ``p1`` with the
    latest ``scored_at``, ties going to the higher score."""
    return (
        model_score.where(F.col("p1").isNotNull())
        .select("model_id", key, "scored_at", "p1")
        .repartition(key)
        .groupBy("model_id", key)
        .agg(F.max(F.struct("scored_at", "p1")).getField("p1").alias("p1"))
    )


def transaction_labels(card_txn: DataFrame, key: str = "txn_id", label_col: str = LABEL_COL,
                       seed: int = 42) -> DataFrame:
    """One row per transaction that has a usable label.

    A transaction's label is its parsed labels when all of them agree and are
    0 or 1 (copies without a parsable label do not vote).  Its merchant is
    kept only when all copies agree.  The split is the hash split of the key.
    """
    lab = parse_label(F.col(label_col))
    per_txn = card_txn.select(key, "merchant_id", lab.alias("lab")).groupBy(key).agg(
        F.min("lab").alias("lo"), F.max("lab").alias("hi"),
        F.min("merchant_id").alias("m_lo"), F.max("merchant_id").alias("m_hi"),
    )
    labelled = per_txn.where((F.col("lo") == F.col("hi")) & F.col("lo").isin(0, 1))
    return labelled.select(
        key,
        F.col("lo").alias(label_col),
        F.when(F.col("m_lo") == F.col("m_hi"), F.col("m_lo")).alias("merchant_id"),
        split_of(F.col(key), F.col("lo"), seed).alias(SPLIT_COL),
    )


def labelled_scores(model_score: DataFrame, card_txn: DataFrame, key: str = "txn_id",
                    label_col: str = LABEL_COL, seed: int = 42, splits=None,
                    models: DataFrame | None = None) -> DataFrame:
    """Latest scores of labelled transactions with label, merchant and split.

    ``splits`` keeps only those splits and ``models`` (a table of
    ``model_id``) only those models; both filters run on the inputs before
    any shuffle.
    """
    if splits is not None:
        model_score = model_score.where(in_splits(F.col(key), splits, seed))
        card_txn = card_txn.where(in_splits(F.col(key), splits, seed))
    if models is not None:
        ids = models.select("model_id")
        model_score = model_score.join(ids, "model_id", "left_semi")
    scores = latest_scores(model_score, key)
    labels = transaction_labels(card_txn, key, label_col, seed)
    return scores.join(labels, on=key, how="inner")


def model_thresholds(fraud_model: DataFrame, default: float = 0.5) -> DataFrame:
    """Each model's stored decision threshold, ``default`` where none was
    chosen (null or NaN)."""
    t = F.col("threshold")
    return fraud_model.select(
        "model_id", "model_name",
        F.when(t.isNull() | F.isnan(t), F.lit(default)).otherwise(t).alias("threshold"),
        "positive_weight",
    )


def decide(score: str | F.Column, threshold: str | F.Column) -> F.Column:
    """1 when the score is at least the threshold (inclusive), else 0; a null
    score gives 0."""
    s = F.col(score) if isinstance(score, str) else score
    t = F.col(threshold) if isinstance(threshold, str) else threshold
    return F.when(s >= t, F.lit(1)).otherwise(F.lit(0))
