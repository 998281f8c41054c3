"""Mine hard negatives: rows of another label that score close to an anchor's positives.

The work is a secondary sort.  Scores of an anchor with other rows are shuffled by
anchor and sorted by (anchor, falling score, id), and one pass over each sorted
partition opens a window of scores at every positive and gives out the first
negatives that fall into it.  It holds a few numbers, never an anchor's rows.

Pairs that cannot matter stay out of the shuffle: each task keeps its own best
positives, and, once an anchor's positives are known, its own first negatives of
each window.  Anchors are taken in blocks of bounded size.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from rarewatch.llm.tables import stored

#: Scores computed at once, and rows gathered before a task throws out the worse ones.
_CELLS, _GATHERED = 1 << 21, 1 << 20
_PAIRS = "anchor_id bigint, vec_id bigint, score bigint, negative boolean"
_FOUND = "anchor_id bigint, positive_id bigint, rank int, negative_id bigint, positive_score bigint, negative_score bigint"


@dataclass(frozen=True)
class MiningSettings:
    """A negative fits a positive if its score is ``least`` to ``most`` hundredths of
    the positive's.  ``scale`` turns components into whole numbers, and at most
    ``anchor_block`` anchors are sent to all tasks at once."""

    positives: int = 5
    negatives: int = 3
    least: int = 50
    most: int = 95
    scale: int = 256
    anchor_block: int = 20_000


def scorable_vectors(
    vectors: DataFrame, scale: int, id_col: str = "vec_id", vector_col: str = "embedding", label_col: str = "label"
) -> DataFrame:
    """``(id, label, vector)``, one row for each id, with components ``floor(scale * x)``.

    Left out are rows with a null id, label, vector or component, with a non-finite
    component, or so long that scores could pass 64 bits.  Of rows with one id, that
    with the least label, and then the least vector, stays.
    """
    whole = F.transform("vector", lambda x: F.floor(x * scale))
    usable = (
        vectors.select(
            F.col(id_col).cast("bigint").alias("id"),
            F.col(label_col).alias("label"),
            F.col(vector_col).cast("array<double>").alias("vector"),
        )
        .where("id is not null and label is not null and vector is not null")
        .where(F.forall("vector", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf"))))
        .where(F.aggregate("vector", F.lit(0.0), lambda total, x: total + (F.abs(x * scale) + 1) * (F.abs(x * scale) + 1)) < 2.0**54)
    )
    kept = usable.groupBy("id").agg(F.min(F.struct("label", whole.alias("vector"))).alias("row"))
    return kept.select("id", "row.label", "row.vector")


def _matrix(lists: pa.Array, width: int) -> np.ndarray:
    """The vectors as rows; a shorter one is filled up with zeros."""
    sizes = np.diff(lists.offsets.to_numpy())
    matrix = np.zeros((len(lists), width))
    matrix[np.arange(width) < sizes[:, None]] = lists.flatten().to_numpy()
    return matrix


def _scores(one: np.ndarray, other: np.ndarray) -> np.ndarray:
    """Exact products of all rows: in floating point while they fit its 53 bits."""
    longest = max(1.0, (one**2).sum(axis=1).max(initial=0), (other**2).sum(axis=1).max(initial=0))
    if longest < 2**52:
        return (one @ other.T).astype(np.int64)
    return one.astype(np.int64) @ other.astype(np.int64).T


class _First:
    """Keeps the ``count`` best rows of each group: highest score, then smallest id."""

    def __init__(self, count: int) -> None:
        self.count, self.rows, self.size = count, [], 0

    def add(self, groups: np.ndarray, ids: np.ndarray, scores: np.ndarray, fits: np.ndarray) -> None:
        """One row of ``scores`` for each group and one column for each id; only pairs
        that ``fits`` marks count."""
        if scores.shape[1] > self.count:
            # All pairs tied with the last one that may count go on to the exact order.
            ranked = np.where(fits, scores, np.iinfo(np.int64).min)
            fits = fits & (scores >= np.partition(ranked, -self.count, axis=1)[:, -self.count, None])
        group, row = np.nonzero(fits)
        self.rows.append(np.stack([groups[group], -scores[group, row], ids[row]]))
        self.size += len(group)
        if self.size > _GATHERED:
            self.rows, self.size = [self.best()], 0

    def best(self) -> np.ndarray:
        """``(group, negated score, id)`` columns in order."""
        rows = np.concatenate(self.rows, axis=1) if self.rows else np.empty((3, 0), dtype=np.int64)
        rows = rows[:, np.lexsort(rows[::-1])]
        start = np.searchsorted(rows[0], rows[0])
        return rows[:, np.arange(rows.shape[1]) - start < self.count]


def _best_of_task(asked, opened, count: int, settings: MiningSettings) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """Each task's best pairs with the anchors ``asked``: positives, or with ``opened``
    the negatives of every window."""

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        anchor_ids, anchor_labels, anchors = asked.value
        first, slots = _First(count), 1 if opened is None else settings.positives
        for batch in batches:
            step = max(1, _CELLS // max(1, min(len(anchors), 1024)))
            for begin in range(0, batch.num_rows, step):
                part = batch.slice(begin, step)
                ids, labels = part.column(0).to_numpy(), part.column(1).to_numpy(zero_copy_only=False)
                points = _matrix(part.column(2), anchors.shape[1])
                for at in range(0, len(anchors), 1024):
                    block = np.arange(at, min(at + 1024, len(anchors)))
                    scores = _scores(anchors[block], points)
                    same = anchor_labels[block, None] == labels[None]
                    if opened is None:
                        first.add(block, ids, scores, same & (anchor_ids[block, None] != ids[None]))
                        continue
                    for slot in range(slots):
                        known, positive = opened.value[0][block, slot], opened.value[1][block, slot, None]
                        inside = (100 * scores >= settings.least * positive) & (100 * scores <= settings.most * positive)
                        first.add(block * slots + slot, ids, scores, inside & ~same & known[:, None])
        group, negated, ids = first.best()
        columns = [anchor_ids[group // slots], ids, -negated, np.full(len(ids), opened is not None)]
        yield pa.RecordBatch.from_arrays([pa.array(c) for c in columns], names=["anchor_id", "vec_id", "score", "negative"])

    return search


def _mine(settings: MiningSettings) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """One pass over pairs sorted by anchor, falling score, positives first, and id."""

    def mine(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        anchor, windows, last = None, [], None
        for batch in batches:
            found = []
            for pair in zip(*(c.to_pylist() for c in batch.columns), strict=True):
                this, other, score, negative = pair
                if this != anchor:
                    anchor, windows = this, []
                elif pair == last:
                    continue  # a negative that several windows of a task let through
                last = pair
                if not negative:
                    windows.append([other, score, 0])
                    continue
                for window in windows:
                    if window[2] < settings.negatives and settings.least * window[1] <= 100 * score <= settings.most * window[1]:
                        window[2] += 1
                        found.append((this, window[0], window[2], other, window[1], score))
            columns = list(zip(*found, strict=True)) or [()] * 6
            types = [pa.int32() if i == 2 else pa.int64() for i in range(6)]
            names = [c.split()[0] for c in _FOUND.split(", ")]
            yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, types, strict=True)], names=names)

    return mine


def hard_negatives(
    vectors: DataFrame,
    is_anchor: str,
    settings: MiningSettings = MiningSettings(),
    id_col: str = "vec_id",
    vector_col: str = "embedding",
    label_col: str = "label",
) -> DataFrame:
    """``(anchor_id, positive_id, rank, negative_id, positive_score, negative_score)``.

    Anchors are the rows whose ``id`` satisfies the SQL condition ``is_anchor``.  The
    score of two rows is the inner product of their components, each taken as
    ``floor(scale * x)``.  An anchor's positives are the rows of its label with the
    highest scores, its own aside, and each gets the highest negatives that fit it,
    ranked from 1.  Equal scores go to the smaller id.  Fewer are given where there are fewer.

    :func:`scorable_vectors` says which rows take part.  A vector shorter than others counts as
    filled up with zeros.  An empty table gives an empty result; other columns are ignored.
    """
    rows = stored(scorable_vectors(vectors, settings.scale, id_col, vector_col, label_col), "scorable-vectors")
    spark, anchors = rows.sparkSession, rows.where(is_anchor)
    width = rows.agg(F.max(F.size("vector"))).first()[0] or 0
    blocks = math.ceil(anchors.count() / settings.anchor_block)
    found = spark.createDataFrame([], _FOUND)
    for block in range(blocks):
        chosen = anchors.where(F.pmod(F.xxhash64("id"), F.lit(blocks)) == block).orderBy("id").toArrow().combine_chunks()
        if not chosen.num_rows:
            continue
        ids = chosen.column("id").to_numpy()
        asked = spark.sparkContext.broadcast(
            (ids, chosen.column("label").to_numpy(), _matrix(chosen.column("vector").combine_chunks(), width))
        )
        order = Window.partitionBy("anchor_id").orderBy(F.desc("score"), "vec_id")
        positives = rows.mapInArrow(_best_of_task(asked, None, settings.positives, settings), _PAIRS)
        positives = positives.withColumn("slot", F.row_number().over(order) - 1).where(F.col("slot") < settings.positives)
        positives = stored(positives, "positives")
        opened = spark.sparkContext.broadcast(_windows(positives, ids, settings.positives))
        negatives = rows.mapInArrow(_best_of_task(asked, opened, settings.negatives, settings), _PAIRS)
        pairs = positives.drop("slot").unionByName(negatives).repartition("anchor_id")
        pairs = pairs.sortWithinPartitions("anchor_id", F.desc("score"), "negative", "vec_id")
        part = stored(pairs.mapInArrow(_mine(settings), _FOUND), "hard-negatives")
        found = part if not block else found.unionByName(part)
        asked.unpersist()
        opened.unpersist()
    return found


def _windows(positives: DataFrame, ids: np.ndarray, slots: int) -> tuple[np.ndarray, np.ndarray]:
    """Which positives each anchor of the block has, and their scores."""
    given = positives.select("anchor_id", "slot", "score").toArrow()
    at = np.searchsorted(ids, given.column("anchor_id").to_numpy()), given.column("slot").to_numpy()
    known, scores = np.zeros((len(ids), slots), dtype=bool), np.zeros((len(ids), slots), dtype=np.int64)
    known[at], scores[at] = True, given.column("score").to_numpy()
    return known, scores
