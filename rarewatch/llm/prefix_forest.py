"""Nearest neighbours through a forest of hash-prefix trees.

Each tree gives a vector a long string of bits, one for each side of a plane, and
keeps the strings of its rows sorted.  A query's longest prefix match is a range
of that array; dropping the last bit widens the range.  All trees drop bits
together until they have gathered enough rows, whose distances are then exact.
The rows are cut into segments with a forest each, so any number of them works.
A forest holds each distinct vector once, so copies don't crowd out other rows.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from rarewatch.llm.tables import stored


@dataclass(frozen=True)
class ForestSettings:
    """As many distinct vectors as ``share`` of a segment's rows are gathered for each
    query, and at least ``least_rows``; more of them find more true neighbours.
    ``sample_rows`` vectors place the planes, and at most ``query_block`` queries are
    on the driver and in the tasks at once."""

    trees: int = 64
    bits: int = 24
    share: float = 0.4
    least_rows: int = 4_096
    segment_rows: int = 16_384
    sample_rows: int = 4_096
    query_block: int = 50_000


def forest_planes(sample: np.ndarray, settings: ForestSettings) -> tuple[np.ndarray, np.ndarray]:
    """Normals and offsets of all planes: random directions, each cut at the median
    of the sample so that a bit halves the rows."""
    seeds = np.random.default_rng(11)
    normals = seeds.standard_normal((sample.shape[1], settings.trees * settings.bits))
    return normals, np.median(sample @ normals, axis=0)


class PrefixForest:
    def __init__(self, vectors: np.ndarray, planes: tuple[np.ndarray, np.ndarray], settings: ForestSettings) -> None:
        self.settings, self.planes, self.vectors = settings, planes, vectors
        codes = self.codes(vectors)
        self.order = np.argsort(codes, axis=1, kind="stable")
        self.sorted = np.take_along_axis(codes, self.order, axis=1)

    def codes(self, vectors: np.ndarray) -> np.ndarray:
        """One bit string for each tree and vector, as a number."""
        trees, bits = self.settings.trees, self.settings.bits
        codes = np.zeros((trees, len(vectors)), dtype=np.int64)
        weight = 1 << np.arange(bits - 1, -1, -1, dtype=np.int64)
        for first in range(0, len(vectors), 2048):
            sides = vectors[first : first + 2048] @ self.planes[0] > self.planes[1]
            codes[:, first : first + 2048] = (sides.reshape(-1, trees, bits) @ weight).T
        return codes

    def candidates(self, queries: np.ndarray, least: int) -> Iterator[np.ndarray]:
        """The rows gathered for each query, at least ``least`` or all there are."""
        codes = self.codes(queries)
        waiting = np.arange(len(queries))
        found: dict[int, np.ndarray] = {}
        for dropped in range(self.settings.bits + 1):
            low = codes[:, waiting] >> dropped << dropped
            start = np.stack([np.searchsorted(s, q) for s, q in zip(self.sorted, low, strict=True)])
            stop = np.stack([np.searchsorted(s, q) for s, q in zip(self.sorted, low + (1 << dropped), strict=True)])
            enough = np.zeros(len(waiting), dtype=bool)
            for i in np.flatnonzero((stop - start).sum(axis=0) >= least):
                seen = np.zeros(len(self.vectors), dtype=bool)
                for order, a, b in zip(self.order, start[:, i], stop[:, i], strict=True):
                    seen[order[a:b]] = True
                rows = np.flatnonzero(seen)
                if len(rows) >= least:
                    found[int(waiting[i])], enough[i] = rows, True
            waiting = waiting[~enough]
            if not len(waiting):
                break
        for i in range(len(queries)):
            yield found[i]


def _matrix(column: pa.ChunkedArray | pa.Array) -> np.ndarray:
    lists = column.combine_chunks() if isinstance(column, pa.ChunkedArray) else column
    values = lists.flatten().to_numpy(zero_copy_only=False).astype(np.float64)
    return values.reshape(len(lists), -1)


def usable_vectors(vectors: DataFrame, id_col: str, vector_col: str) -> DataFrame:
    """Distinct ``(id, vector)`` whose vector is finite and not zero."""
    finite = F.forall("vector", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return (
        vectors.select(F.col(id_col).cast("bigint").alias("id"), F.col(vector_col).cast("array<double>").alias("vector"))
        .where(F.col("id").isNotNull() & F.col("vector").isNotNull())
        .where(finite & F.exists("vector", lambda x: x != 0))
        .distinct()
    )


def _distinct(ids: np.ndarray, points: np.ndarray, most: int) -> tuple[np.ndarray, list[np.ndarray]]:
    """The distinct vectors, and the smallest ids of each, ``most`` of them: equal
    distances go to the smaller id, so no others can be among the nearest."""
    distinct, group = np.unique(points, axis=0, return_inverse=True)
    order = np.lexsort((ids, group.ravel()))
    starts = np.searchsorted(group.ravel()[order], np.arange(1, len(distinct)))
    return distinct, [held[:most] for held in np.split(ids[order], starts)]


def _search(asked: Broadcast, planes: Broadcast, k: int, settings: ForestSettings) -> Callable[[pa.Table], pa.Table]:
    """The ``k`` nearest rows of a segment for each of the queries ``asked``."""

    def search(segment: pa.Table) -> pa.Table:
        ids, points = segment.column("id").to_numpy(), _matrix(segment.column("vector"))
        points, held = _distinct(ids, points, k + 1)
        least_id = np.array([h[0] for h in held])
        forest = PrefixForest(points, planes.value, settings)
        query_ids, query_points = asked.value
        least = min(len(points), max(2 * k, settings.least_rows, math.ceil(settings.share * len(ids))))
        answers: list[tuple[np.ndarray, np.ndarray, np.ndarray]] = []
        for query, point, near in zip(query_ids, query_points, forest.candidates(query_points, least), strict=True):
            score = np.sqrt(((points[near] - point) ** 2).sum(axis=1))
            # One vector more than asked for, as the first may be the query's own.
            best = np.lexsort((least_id[near], score))[: k + 1]
            found = [held[i] for i in near[best]]
            score, found = np.repeat(score[best], [len(f) for f in found]), np.concatenate(found)
            score, found = score[found != query], found[found != query]
            best = np.lexsort((found, score))[:k]
            answers.append((np.full(len(best), query), found[best], score[best]))
        columns = [np.concatenate(c) for c in zip(*answers, strict=True)]
        return pa.table(dict(zip(("query_id", "vec_id", "score"), columns, strict=True)))

    return search


def nearest_vectors(
    vectors: DataFrame,
    is_query: str,
    k: int = 10,
    settings: ForestSettings = ForestSettings(),
    id_col: str = "vec_id",
    vector_col: str = "embedding",
) -> DataFrame:
    """``(query_id, rank, vec_id, score)``: the ``k`` nearest rows found for each row
    whose ``id`` satisfies the SQL condition ``is_query``.

    ``score`` is the Euclidean distance in double precision; equal distances go to
    the smaller id.  A row is no neighbour of its own id.  Rows take no part if the
    id or vector is null, or the vector is empty, zero, or holds a null or
    non-finite component; repeated rows count once.  All vectors must be of one
    length.  With few rows, each query gets all others.
    """
    usable = stored(usable_vectors(vectors, id_col, vector_col), "vectors")
    spark, rows = usable.sparkSession, usable.count()
    sample = usable.orderBy(F.xxhash64("id"), "id").limit(settings.sample_rows).toArrow()
    schema = "query_id bigint, vec_id bigint, score double"
    if not rows:
        return spark.createDataFrame([], "query_id bigint, rank int, vec_id bigint, score double")
    planes = spark.sparkContext.broadcast(forest_planes(np.unique(_matrix(sample.column("vector")), axis=0), settings))
    segments = math.ceil(rows / settings.segment_rows)
    segmented = usable.withColumn("segment", F.pmod(F.xxhash64("id"), F.lit(segments)))
    queries = usable.where(is_query)
    blocks = math.ceil(queries.count() / settings.query_block)
    found = None
    for block in range(blocks):
        chosen = queries.where(F.pmod(F.hash("id"), F.lit(blocks)) == block).toArrow()
        if not len(chosen):
            continue
        asked = spark.sparkContext.broadcast((chosen.column("id").to_numpy(), _matrix(chosen.column("vector"))))
        part = segmented.groupBy("segment").applyInArrow(_search(asked, planes, k, settings), schema)
        if blocks > 1:
            part = stored(part, "neighbours")
            asked.destroy()
        found = part if found is None else found.unionByName(part)
    if found is None:
        return spark.createDataFrame([], "query_id bigint, rank int, vec_id bigint, score double")
    rank = F.row_number().over(Window.partitionBy("query_id").orderBy("score", "vec_id"))
    return found.withColumn("rank", rank).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")
