"""From raw documents to token ids for language-model training.

Each stage takes the session, the documents left by the stage before and the
folder of tables, and returns the documents it keeps; the last returns token ids.
Other columns of the documents pass through, whatever their names, and any may hold
nulls.  An empty table gives an empty one.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from rarewatch.llm.byte_pairs import encode_texts, read_ranks
from rarewatch.llm.line_dedup import drop_repeated_lines
from rarewatch.llm.near_duplicates import near_duplicates
from rarewatch.llm.quality_rules import good_documents
from rarewatch.llm.queries import RANK_FILE
from rarewatch.llm.source_mix import mixed_documents, word_count
from rarewatch.llm.tables import documents, free_name, release_shuffles, stored
from rarewatch.sources.tables import read_table


def _row_key() -> Column:
    """Tells rows apart that share an id or have none; null ids come last."""
    return F.struct(F.col("doc_id").isNull().alias("no_id"), "doc_id", F.xxhash64("text").alias("text"))


def keep_good_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that pass the quality rules; null and empty texts go, repeated rows
    are judged alike."""
    return good_documents(docs, read_table(spark, sf_dir, "labels"))


def drop_copied_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents without lines that repeat an earlier one; those that lose their last
    word go.  Null and empty texts stay, and repeated rows are cut alike."""
    cut = drop_repeated_lines(docs).where((F.col("n_removed") == 0) | (word_count(F.col("text")) > 0))
    return cut.withColumn("n_chars", F.length("text").cast("bigint")).select(*docs.columns)


def keep_one_of_each_group(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each group of near copies, and one of repeated rows.  Null and
    empty texts are like no other and stay."""
    key = free_name(docs, "row_key")
    keyed = docs.withColumn(key, _row_key())
    kept = near_duplicates(keyed, id_col=key).where("kept").select(key)
    return keyed.join(kept, key, "left_semi").dropDuplicates([key]).select(*docs.columns)


def mix_to_targets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents repeated or left out so that sources meet their shares.  A null
    source is one of its own."""
    key = free_name(docs, "row_key")
    return mixed_documents(docs.withColumn(key, _row_key()), id_col=key).select(*docs.columns)


def to_token_ids(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Packed token ids of every document and their number; null texts have none."""
    tokens = read_ranks(os.path.join(os.environ["TOKENIZER_DIR"], RANK_FILE))
    return encode_texts(docs, tokens).withColumn("n_tokens", (F.octet_length("token_ids") / 4).cast("bigint"))


STAGES = [
    ("quality rules", keep_good_quality),
    ("line dedup", drop_copied_lines),
    ("near-duplicate removal", keep_one_of_each_group),
    ("source mix", mix_to_targets),
    ("token ids", to_token_ids),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over the ``documents`` table, each stored for the next one."""
    docs = documents(spark, sf_dir)
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, sf_dir), name.replace(" ", "-"))
        release_shuffles(spark)
    return docs
