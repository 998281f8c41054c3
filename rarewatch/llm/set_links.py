"""Confirm which of many candidate sets are similar, without listing all pairs.

Candidates share a bucket.  What matters is which sets hang together, so a set is
compared with others only until its component is known:

1. Each set joins the group of one bucket.  Groups are cut into blocks, and each
   block also gets a few of the group's members that all blocks share.  Sets of a
   block are compared exactly, and links tie them into components.
2. Buckets that still hold several components are compared across components,
   again block by block, each pair of blocks in a task of its own.

Every two sets of a bucket thus end in one component or were compared.
"""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rarewatch.llm.components import component_roots
from rarewatch.llm.tables import stored

#: Sets to a block, and members that the blocks of a group share.
BLOCK, SHARED = 256, 24
_COLUMNS = 1 << 14


def similar_pairs(sets: list[np.ndarray], percent: int) -> np.ndarray:
    """Matrix of the pairs whose intersection is ``percent`` of their union or more."""
    sizes = np.array([len(s) for s in sets], dtype=np.int64)
    if len(sets) == 2:
        common = np.array([[sizes[0], 0], [0, sizes[1]]])
        common[0, 1] = common[1, 0] = len(np.intersect1d(*sets, assume_unique=True))
    else:
        _, member, count = np.unique(np.concatenate(sets), return_inverse=True, return_counts=True)
        shared = count > 1
        column = np.cumsum(shared) - 1
        row = np.repeat(np.arange(len(sets)), sizes)[shared[member]]
        at = column[member[shared[member]]]
        order = np.argsort(at, kind="stable")
        row, at = row[order], at[order]
        common = np.zeros((len(sets), len(sets)), dtype=np.int64)
        columns = int(shared.sum())
        for first in range(0, columns, _COLUMNS):
            a, b = np.searchsorted(at, [first, first + _COLUMNS])
            has = np.zeros((len(sets), min(_COLUMNS, columns - first)), dtype=np.float32)
            has[row[a:b], at[a:b] - first] = 1
            common += (has @ has.T).astype(np.int64)
    union = sizes[:, None] + sizes[None] - common
    return 100 * common >= percent * union


def _compare(percent: int) -> Callable[[pa.Table], pa.Table]:
    def links(block: pa.Table) -> pa.Table:
        nodes = block.column("node").to_numpy()
        nodes, first = np.unique(nodes, return_index=True)
        known = block.column("label").to_numpy()[first]
        found: tuple[np.ndarray, np.ndarray] = (nodes[:0], nodes[:0])
        if len(np.unique(known)) > 1:
            packed = block.column("members").take(pa.array(first)).to_pylist()
            linked = similar_pairs([np.frombuffer(m, dtype=np.uint64) for m in packed], percent)
            linked |= known[:, None] == known[None]
            root = np.arange(len(nodes))
            while True:
                least = np.where(linked, root[None], len(nodes)).min(axis=1)
                least = least[least]
                if (least == root).all():
                    break
                root = least
            joined = (root != np.arange(len(nodes))) & (known != known[root])
            found = (nodes[joined], nodes[root[joined]])
        return pa.table({"a": pa.array(found[0], pa.int64()), "b": pa.array(found[1], pa.int64())})

    return links


def _cell(of: str, rows: Column, size: int = BLOCK) -> Column:
    return F.pmod(F.xxhash64(of), F.ceil(rows / size))


def _confirmed(blocks: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """Ties ``(a, b)`` between the nodes of each block of ``(key, cell, node, label)``."""
    full = blocks.join(sets, "node").groupBy("key", "cell")
    return full.applyInArrow(_compare(percent), "a bigint, b bigint")


def linked_components(buckets: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """``(node, root)`` for every node that is linked to another one.

    ``buckets`` has ``(bucket, node)``; sets of different buckets are never
    compared.  ``sets`` has ``(node, members)``: distinct 64-bit values, packed.
    Two sets are linked if ``100 * intersection >= percent * union``.
    """
    shared = buckets.groupBy("bucket").agg(F.min("node").alias("hub"), F.count(F.lit(1)).alias("rows"))
    buckets = stored(buckets.join(shared.where("rows > 1").select("bucket", "hub"), "bucket"), "buckets")

    groups = buckets.groupBy("node").agg(F.min("hub").alias("key"))
    sizes = groups.groupBy("key").agg(F.count(F.lit(1)).alias("rows"))
    groups = groups.join(sizes.where("rows > 1"), "key")
    many = F.ceil(F.col("rows") / BLOCK)
    is_shared = (many > 1) & (F.pmod(F.hash("node"), F.ceil(F.col("rows") / SHARED)) == 0)
    cells = F.when(is_shared, F.sequence(F.lit(0).cast("bigint"), many - 1)).otherwise(
        F.array(_cell("node", F.col("rows")))
    )
    first = stored(
        _confirmed(groups.select("key", F.explode(cells).alias("cell"), "node", F.col("node").alias("label")), sets, percent),
        "first-links",
    )
    roots = component_roots(first)

    labelled = stored(
        buckets.drop("hub").join(roots, "node", "left").select("bucket", "node", F.coalesce("root", "node").alias("label")),
        "labelled",
    )
    open_buckets = (
        labelled.groupBy("bucket")
        .agg(F.min("label").alias("key"), F.max("label").alias("last"))
        .where("key < last")
        .drop("last")
    )
    members = stored(
        labelled.join(open_buckets, "bucket").select("key", "node", "label").distinct(), "open-members"
    )
    in_main = F.col("label") == F.col("key")
    sizes = members.groupBy("key").agg(
        F.ceil(F.count_if(in_main) / BLOCK).alias("main"), F.ceil(F.count_if(~in_main) / BLOCK).alias("other")
    )
    own = F.pmod(F.xxhash64("node"), F.when(in_main, F.col("main")).otherwise(F.col("other")))
    # Blocks of the main component meet the other blocks, which also meet each other.
    others = F.sequence(F.lit(0).cast("bigint"), F.col("other") - 1)
    mains = F.sequence(F.lit(0).cast("bigint"), F.col("main") - 1)
    with_others = F.transform(others, lambda j: F.concat_ws("-", F.lit("main"), "own", j))
    across = F.transform(mains, lambda j: F.concat_ws("-", F.lit("main"), j, "own"))
    within = F.transform(others, lambda j: F.concat_ws("-", F.least("own", j), F.greatest("own", j)))
    pairs = F.when(in_main, with_others).otherwise(F.when(F.col("other") > 1, F.concat(across, within)).otherwise(across))
    second = members.join(sizes, "key").withColumn("own", own)
    second = second.select("key", F.explode(pairs).alias("cell"), "node", "label")
    known = roots.select(F.col("node").alias("a"), F.col("root").alias("b"))
    return component_roots(known.unionByName(_confirmed(second, sets, percent)))
