"""Each corpus operator applied to its whole table.

Every function takes the session and the folder that holds the tables, and
returns one row per document, page or match, with digests where the operator's
own output would be bulky.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from rarewatch.llm import personal_data, secret_scan
from rarewatch.llm.byte_pairs import decode_texts, encode_texts, read_ranks
from rarewatch.llm.hard_negatives import hard_negatives
from rarewatch.llm.line_dedup import drop_repeated_lines
from rarewatch.llm.main_text import extract_main_text
from rarewatch.llm.max_entropy_lm import score_texts
from rarewatch.llm.near_duplicates import near_duplicates
from rarewatch.llm.periodic_runs import collapse_runs
from rarewatch.llm.prefix_forest import nearest_vectors
from rarewatch.llm.quality_rules import judge_quality
from rarewatch.llm.repeated_passages import drop_repeated_passages
from rarewatch.llm.source_mix import mix_sources
from rarewatch.llm.spans import count_kind, listed
from rarewatch.llm.tables import documents
from rarewatch.sources.tables import read_table

RANK_FILE = "byte_bpe_50k.tiktoken"


def nearest_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten nearest rows to every hundredth embedding."""
    return nearest_vectors(read_table(spark, data_dir, "embeddings"), "id % 100 = 0")


def document_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Log probability of every document, learnt from about six in seven."""
    held_out = "crc32(coalesce(cast(id as string), '')) % 7 = 2"
    return score_texts(documents(spark, data_dir), held_out)


def page_main_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """The article of every page, and its length in characters."""
    pages = extract_main_text(read_table(spark, data_dir, "pages"))
    return pages.withColumn("n_chars", F.length("text").cast("bigint"))


def document_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """The group of near copies of every document: at least 85% of all runs of
    three words in common, directly or through others."""
    return near_duplicates(documents(spark, data_dir), length=3, percent=85)


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Text statistics and the verdict on every document."""
    return judge_quality(documents(spark, data_dir), read_table(spark, data_dir, "labels"))


def unrepeated_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document without the lines that nearly repeat an earlier line."""
    return drop_repeated_lines(documents(spark, data_dir)).select("doc_id", "n_lines", "n_removed", "n_links", "text")


def source_mixture(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many words of every document the mix takes."""
    mixed = mix_sources(documents(spark, data_dir))
    taken = (F.col("copies") * F.col("size")).alias("taken")
    return mixed.select("doc_id", "size", "source_size", "target", taken, "source", "copies")


def _span_digest(found: DataFrame, base: tuple[str, ...], kinds: tuple[str, ...]) -> DataFrame:
    return found.select(
        "doc_id",
        *(count_kind(F.col("spans"), kind).alias(f"n_{kind}") for kind in base),
        F.sha2(listed(F.col("spans"), base), 256).alias("base_sha256"),
        listed(F.col("spans"), kinds).alias("spans"),
    )


def document_personal_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """Personal data in every document, and words that would give it away."""
    found = personal_data.find_personal_data(documents(spark, data_dir))
    return _span_digest(found, tuple(personal_data.PATTERNS), personal_data.KINDS)


def document_secrets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Credentials in every document."""
    found = secret_scan.find_secrets(documents(spark, data_dir))
    return _span_digest(found, ("assign", "access", "hex"), tuple(rule.kind for rule in secret_scan.RULES))


def document_tokens(spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Token count of every document, with digests of its ids and of the text
    that they decode to.  The vocabulary folder defaults to ``$TOKENIZER_DIR``."""
    tokens = read_ranks(os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], RANK_FILE))
    return decode_texts(encode_texts(documents(spark, data_dir), tokens), tokens).select(
        "doc_id",
        (F.octet_length("token_ids") / 4).cast("bigint").alias("n_tokens"),
        F.sha2("token_ids", 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )


def _words_digest(text: str) -> Column:
    """SHA-256 of the words of a text joined by one space; a null text has none."""
    single = F.trim(F.regexp_replace(text, r"[\x20\x09-\x0D]+", " "))
    return F.sha2(F.coalesce(single, F.lit("")), 256)


def passage_digests(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many words of every document belong to passages of fifty words or more
    that an earlier document holds, and a digest of the others."""
    return drop_repeated_passages(documents(spark, data_dir)).select(
        "doc_id", "n_words", "n_removed", _words_digest("text").alias("kept_sha256")
    )


def run_digests(docs: DataFrame) -> DataFrame:
    """The run that repeats its period most often in each document, with digests of
    all its runs and of what is left when they are collapsed."""
    # Whole products compare the exponents of two runs exactly.  The first stays on a tie.
    strongest = F.aggregate(
        "runs",
        F.try_element_at("runs", F.lit(1)),
        lambda best, run: F.when(run["length"] * best["period"] > best["length"] * run["period"], run).otherwise(best),
    )
    lines = F.transform("runs", lambda run: F.concat_ws(",", run["start"], run["length"], run["period"]))
    listed = F.aggregate(lines, F.lit(""), lambda text, line: F.concat(text, line, F.lit("\n")))
    found = collapse_runs(docs).withColumn("best", F.when(F.size("runs") > 0, strongest))
    return found.select(
        "doc_id",
        F.size("runs").cast("bigint").alias("n_runs"),
        "best.start",
        "best.length",
        "best.period",
        F.expr("best.length * 1000 div best.period").alias("exponent_milli"),
        F.sha2(listed, 256).alias("runs_sha256"),
        _words_digest("text").alias("collapsed_sha256"),
    )


def label_negatives(vectors: DataFrame) -> DataFrame:
    """Rows of other labels that score close to the nearest rows of the same label,
    for every fiftieth embedding."""
    return hard_negatives(vectors, "id % 50 = 0")
