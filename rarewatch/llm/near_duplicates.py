"""Group documents whose word runs nearly agree.

Many universal hash functions each keep their minimum over a document's shingles.
Bands of minima put similar documents into common buckets, a bit sketch of the
minima drops those that only met by chance, and full shingle sets confirm links.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rarewatch.llm.set_links import linked_components
from rarewatch.llm.tables import stored
from rarewatch.llm.words import mix, shingle_set, split_words

#: Minima to a band, and the chance at which a pair at the threshold may share no band.
BAND_ROWS, MISS = 5, 1e-6
_SLICE = 4096


class MinHasher:
    """Universal hash minima with as many bands as ``percent`` similarity needs."""

    def __init__(self, percent: int) -> None:
        share = percent / 100
        bands = math.ceil(math.log(MISS) / math.log1p(-min(share, 0.999) ** BAND_ROWS))
        self.bits = 64 * math.ceil(bands * BAND_ROWS / 64)
        self.bands = self.bits // BAND_ROWS
        seeds = np.random.default_rng(7)
        self.factor = seeds.integers(0, 2**63, (self.bits, 1), dtype=np.uint64) * np.uint64(2) + np.uint64(1)
        self.shift = seeds.integers(0, 2**63, (self.bits, 1), dtype=np.uint64)
        # A bit agrees for sure where the minima do, else by even chance.
        agree = (1 + share) / 2
        self.most_different = math.ceil(self.bits * (1 - agree) + 5.5 * math.sqrt(self.bits * agree * (1 - agree)))

    def minima(self, shingles: np.ndarray) -> np.ndarray:
        least = np.full(self.bits, 2**64 - 1, dtype=np.uint64)
        for first in range(0, len(shingles), _SLICE):
            hashed = self.factor * shingles[first : first + _SLICE] + self.shift
            np.minimum(least, hashed.min(axis=1), out=least)
        return least >> np.uint64(16)

    def buckets(self, minima: np.ndarray) -> np.ndarray:
        keys = np.arange(self.bands, dtype=np.uint64)
        for column in minima[: self.bands * BAND_ROWS].reshape(self.bands, BAND_ROWS).T:
            keys = mix(keys * np.uint64(0x9E3779B97F4A7C15) + column)
        return keys

    def sketch(self, minima: np.ndarray) -> np.ndarray:
        return np.packbits((mix(minima) & np.uint64(1)).astype(bool)).view(np.uint64)


def set_value(shingles: np.ndarray) -> int:
    """One signed 64-bit value for a whole set."""
    total = mix(shingles ^ np.uint64(0xA0761D6478BD642F)).sum(dtype=np.uint64) + np.uint64(len(shingles))
    return int(mix(np.array([total]))[0].astype(np.int64))


def _signatures(docs: DataFrame, length: int, percent: int) -> DataFrame:
    def sign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        hasher = MinHasher(percent)
        for batch in batches:
            sizes, nodes, buckets, sketches = [], [], [], []
            for words in split_words(batch.column(1), lower=True):
                values = words.values()
                for a, b in zip(words.bounds[:-1], words.bounds[1:], strict=True):
                    shingles = shingle_set(values[a:b], length)
                    sizes.append(len(shingles))
                    nodes.append(set_value(shingles) if len(shingles) else None)
                    minima = hasher.minima(shingles)
                    buckets.append(hasher.buckets(minima).view(np.int64) if len(shingles) else None)
                    sketches.append(hasher.sketch(minima).view(np.int64) if len(shingles) else None)
            yield pa.RecordBatch.from_arrays(
                [
                    batch.column(0),
                    pa.array(sizes, pa.int64()),
                    pa.array(nodes, pa.int64()),
                    pa.array(buckets, pa.list_(pa.int64())),
                    pa.array(sketches, pa.list_(pa.int64())),
                ],
                names=["id", "n_shingles", "node", "buckets", "sketch"],
            )

    id_type = docs.schema["id"].dataType.simpleString()
    return docs.mapInArrow(
        sign, f"id {id_type}, n_shingles bigint, node bigint, buckets array<bigint>, sketch array<bigint>"
    )


def _shingle_sets(texts: DataFrame, length: int) -> DataFrame:
    def sets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for words in split_words(batch.column(0), lower=True):
                values = words.values()
                found = [shingle_set(values[a:b], length) for a, b in zip(words.bounds[:-1], words.bounds[1:], strict=True)]
                found = [s for s in found if len(s)]
                yield pa.RecordBatch.from_arrays(
                    [pa.array(map(set_value, found), pa.int64()), pa.array([s.tobytes() for s in found], pa.binary())],
                    names=["node", "members"],
                )

    return texts.mapInArrow(sets, "node bigint, members binary")


def near_duplicates(
    docs: DataFrame, length: int = 5, percent: int = 80, id_col: str = "doc_id", text_col: str = "text"
) -> DataFrame:
    """``(id_col, n_shingles, component_id, kept)`` for every row.

    Words are lower-cased in A to Z.  A document's set holds its distinct runs of
    ``length`` words, or the whole text if it has fewer.  Two documents are linked
    if their intersection is at least ``percent`` hundredths of their union;
    ``component_id`` is the smallest id that links lead to, and ``kept`` marks the
    rows that have it.  A text without words, or null, is linked with nothing, not
    even its like.  Repeated rows share a component and are all marked.  Where all
    ids of a component are null, so is ``component_id``, and nothing is kept.

    Texts with equal sets count as one from the start, so any number of copies
    costs no more than a few.  A link at the threshold is missed with a chance of
    about one in a million.
    """
    source = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    hasher = MinHasher(percent)
    signed = stored(_signatures(source, length, percent), "signatures")
    classes = signed.where("node is not null").groupBy("node").agg(
        F.min("id").alias("id"), F.first("buckets").alias("buckets"), F.first("sketch").alias("sketch"),
        F.first("n_shingles").alias("size"),
    )
    met = stored(classes.select("node", "size", "sketch", F.explode("buckets").alias("bucket")), "bands")
    other = met.withColumnsRenamed({"node": "node2", "size": "size2", "sketch": "sketch2", "bucket": "bucket2"})
    words = hasher.bits // 64
    different = sum(F.bit_count(F.get("sketch", i).bitwiseXOR(F.get("sketch2", i))) for i in range(words))
    likely = (
        (F.col("bucket") == F.col("bucket2"))
        & (F.col("node") != F.col("node2"))
        & (100 * F.least("size", "size2") >= percent * F.greatest("size", "size2"))
        & (different <= hasher.most_different)
    )
    buckets = stored(met.join(other, likely, "left_semi").select("bucket", "node"), "candidates")
    wanted = buckets.select("node").distinct().join(classes.select("node", "id"), "node").select(F.col("id").alias("wanted"))
    texts = source.join(wanted, F.col("id").eqNullSafe(F.col("wanted")), "left_semi").select("text")
    sets = stored(_shingle_sets(texts, length).dropDuplicates(["node"]), "shingle-sets")

    roots = linked_components(buckets, sets, percent)
    placed = signed.select("id", "n_shingles", "node").join(roots, "node", "left")
    placed = placed.withColumn("root", F.coalesce("root", "node"))
    least = placed.where("root is not null").groupBy("root").agg(F.min("id").alias("least"))
    component = F.when(F.col("root").isNull(), F.col("id")).otherwise(F.col("least"))
    return placed.join(least, "root", "left").select(
        F.col("id").alias(id_col),
        "n_shingles",
        component.alias("component_id"),
        F.coalesce(F.col("id") == component, F.lit(False)).alias("kept"),
    )
