"""Preparation plans over the labelled export and the scoring feed."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from rarewatch.operators import prepare, profile, sampling
from rarewatch.plans import common
from rarewatch.sources.csv import read_csv, write_csv


def require_label(spark: SparkSession, data_dir: str) -> DataFrame:
    """Whether each input table has the label column, from schemas alone
    (no rows are read)."""
    rows = []
    for name, df in (("card_txn", common.card_txn(spark, data_dir)), ("score_feed", common.score_feed(spark, data_dir))):
        rows.append((name, prepare.has_label(df), len(df.columns)))
    return spark.createDataFrame(rows, "table_name string, has_label boolean, n_columns int")


def cast_numeric(spark: SparkSession, data_dir: str) -> DataFrame:
    """card_txn with ids kept, features as double and the label as int."""
    return prepare.cast_numeric(common.card_txn(spark, data_dir))


def drop_unlabelled(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cast card_txn rows that have a usable label."""
    return prepare.drop_unlabelled(cast_numeric(spark, data_dir))


def fill_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cast card_txn rows with missing and non-finite features set to 0.0."""
    cast = cast_numeric(spark, data_dir)
    return prepare.fill_features(cast, prepare.feature_columns(cast.columns))


def dedup_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cleaned labelled rows, one copy of each."""
    cast = cast_numeric(spark, data_dir)
    filled = prepare.fill_features(prepare.drop_unlabelled(cast), prepare.feature_columns(cast.columns))
    return prepare.dedup_rows(filled)


def prepare_training_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """The clean, deduplicated training table with row ids."""
    return prepare.prepare_training_rows(common.card_txn(spark, data_dir))


def prepare_scoring_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """The cleaned scoring feed: every row kept, ids and arrival facts unchanged."""
    return prepare.prepare_scoring_rows(common.score_feed(spark, data_dir))


def assign_row_id(spark: SparkSession, data_dir: str) -> DataFrame:
    """txn_id and the unique row id of every prepared row."""
    return prepare_training_rows(spark, data_dir).select("txn_id", "row_id")


def select_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """The training predictors in input order, from the schema alone."""
    names = prepare.feature_columns(common.card_txn(spark, data_dir).columns)
    return spark.createDataFrame(list(zip(range(1, len(names) + 1), names)), "position int, feature string")


def label_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """The fixed label-to-index map with prepared row counts."""
    return sampling.label_index(prepare.prepare_training_rows(common.card_txn(spark, data_dir), with_row_id=False))


def stratified_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Prepared rows with their split (row ids left out)."""
    return common.prepared_split(spark, data_dir, with_row_id=False)


def class_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Class counts and fraud ratio for all prepared rows and each split."""
    return profile.class_summary(common.prepared_split(spark, data_dir, with_row_id=False))


def class_filter(spark: SparkSession, data_dir: str, cls: int = 1) -> DataFrame:
    """Prepared rows of one class (fraud by default), with their split."""
    return sampling.class_filter(common.prepared_split(spark, data_dir, with_row_id=False), cls)


def union_classes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each split rebuilt from its fraud and normal pieces."""
    return sampling.union_classes(common.prepared_split(spark, data_dir, with_row_id=False))


def class_weights(spark: SparkSession, data_dir: str) -> DataFrame:
    """Balanced class weights of the training split."""
    return sampling.class_weights(common.prepared_split(spark, data_dir, with_row_id=False))


def weighted_train_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Training rows with their class weight."""
    rows = common.prepared_split(spark, data_dir, with_row_id=False)
    out = sampling.weighted_rows(rows, sampling.class_weights(rows))
    return out.drop("split")


def rebalance(spark: SparkSession, data_dir: str, n: int = 8) -> DataFrame:
    """Rows per partition after spreading prepared rows over ``n`` partitions."""
    rows = prepare.prepare_training_rows(common.card_txn(spark, data_dir))
    return profile.partition_rows(prepare.rebalance(rows, n))


def partition_profile(spark: SparkSession, data_dir: str, n: int = 8) -> DataFrame:
    """Per-partition host, rows and seconds of the prepared table after
    rebalancing, the first stage of training."""
    rows = prepare.rebalance(prepare.prepare_training_rows(common.card_txn(spark, data_dir)), n)
    return profile.partition_profile(rows, "after-read-and-repartition")


def scored_csv_roundtrip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write prepared rows as CSV parts with a header, then read them back
    with the prepared schema."""
    rows = prepare.prepare_training_rows(common.card_txn(spark, data_dir), with_row_id=False)
    path = common.output_path(spark, data_dir, "csv", "prepared_rows")
    write_csv(rows, path)
    return read_csv(spark, path, rows.schema)


def read_labelled_csv(spark: SparkSession, path: str) -> DataFrame:
    """A labelled transaction export read with a header and inferred types."""
    return read_csv(spark, path)


def labelled_csv_to_prepared(spark: SparkSession, path: str) -> DataFrame:
    """A labelled CSV export through the full training preparation."""
    return prepare.prepare_training_rows(read_csv(spark, path))
