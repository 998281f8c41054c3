"""Named Parquet tables of the card-payment data set.

A data folder holds one Parquet file (or folder) per table, named
``<table>.parquet``.  Reads are lazy: Catalyst prunes columns and pushes
filters into the scan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

CARD_TXN = "card_txn"
SCORE_FEED = "score_feed"
MODEL_SCORE = "model_score"
FRAUD_MODEL = "fraud_model"
FOREST_NODE = "forest_node"


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(data_dir, name))
