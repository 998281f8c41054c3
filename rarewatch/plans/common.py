"""Shared inputs of the plans: tables of a data folder and report output."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rarewatch.operators.prepare import prepare_training_rows
from rarewatch.operators.sampling import in_splits, stratified_split
from rarewatch.operators.scores import labelled_scores
from rarewatch.sources import tables
from rarewatch.sources.workspace import data_key, workspace_path


def card_txn(spark: SparkSession, data_dir: str) -> DataFrame:
    return tables.read_table(spark, data_dir, tables.CARD_TXN)


def score_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    return tables.read_table(spark, data_dir, tables.SCORE_FEED)


def model_score(spark: SparkSession, data_dir: str) -> DataFrame:
    return tables.read_table(spark, data_dir, tables.MODEL_SCORE)


def fraud_model(spark: SparkSession, data_dir: str) -> DataFrame:
    return tables.read_table(spark, data_dir, tables.FRAUD_MODEL)


def forest_node(spark: SparkSession, data_dir: str) -> DataFrame:
    return tables.read_table(spark, data_dir, tables.FOREST_NODE)


def prepared_split(spark: SparkSession, data_dir: str, with_row_id: bool = True, splits=None) -> DataFrame:
    """Prepared labelled transactions with their split; ``splits`` keeps
    only those, filtering raw rows by key hash before the deduplication
    shuffle (the split is a function of the key alone)."""
    raw = card_txn(spark, data_dir)
    if splits is not None:
        raw = raw.where(in_splits(F.col("txn_id"), splits))
    rows = stratified_split(prepare_training_rows(raw, with_row_id=with_row_id))
    return rows if splits is None else rows.where(F.col("split").isin(*splits))


def scored_labels(spark: SparkSession, data_dir: str, splits=None, models: DataFrame | None = None) -> DataFrame:
    """Latest recorded scores of labelled transactions, with label, merchant
    and split; optionally only some splits or models (filtered before the
    shuffle)."""
    return labelled_scores(model_score(spark, data_dir), card_txn(spark, data_dir), splits=splits, models=models)


def output_path(spark: SparkSession, data_dir: str, *parts: str) -> str:
    """Where a job writes its output for the data in ``data_dir``."""
    return workspace_path(spark, "out", data_key(data_dir), *parts)


def write_table(spark: SparkSession, df: DataFrame, path: str) -> DataFrame:
    """Write ``df`` as Parquet, replacing earlier output, and return the
    written table."""
    df.write.mode("overwrite").parquet(path)
    return spark.read.parquet(path)
