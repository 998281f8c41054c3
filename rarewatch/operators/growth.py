"""Growing a random forest over rows that are spread over a cluster.

Features are cut into bins once.  The upper nodes of a tree, which hold many rows,
are split level by level: every task counts its own rows per bin, and the counts are
summed per node.  Once a node holds at most ``GROUP_ROWS`` rows, these meet in one task,
which grows the rest of the branch.  A small node so costs only the rows it holds,
however many small nodes a deep forest has.

Splits lower the weighted Gini impurity the most, among a fresh random choice of
features for each node.  Nodes are numbered as in a heap: the children of node ``i``
are ``2 i + 1`` and ``2 i + 2``, so branches grown apart never share a number.
"""

from __future__ import annotations

import sys
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import cached_property

import numpy as np
import pyarrow as pa
from pyspark import TaskContext, cloudpickle
from pyspark.sql import DataFrame

from rarewatch.sources.workspace import stored

#: Nodes of at most this many rows are finished within one task.
GROUP_ROWS = 1_048_576
#: Stored blocks that are taken through a tree together.
BLOCKS_AT_ONCE = 8
#: Below this many rows, nodes are split faster together than one by one.
SMALL_ROWS = 2_048
#: Rows times trees that are sent to their branches at a time, to bound the disk used.
SENT_ROWS = 200_000_000
MAX_DEPTH = 30
LEAST_GAIN = 1e-12

NODE_SCHEMA = (
    "tree_id int, node_id int, feature string, split_value double, left_child int, right_child int, "
    "prob_fraud double, n_normal double, n_fraud double, gain double"
)


@dataclass(frozen=True)
class Growth:
    """What every task needs to know to grow its part of a forest."""

    features: list[str]
    cuts: list[np.ndarray]
    class_weights: np.ndarray
    tried: int
    max_depth: int
    min_rows: int
    sample_rate: float
    seed: int

    @cached_property
    def bins(self) -> int:
        return max(len(c) for c in self.cuts) + 1

    @cached_property
    def cut_table(self) -> np.ndarray:
        """The cuts of each feature, filled up to the same number."""
        return np.stack([np.pad(c, (0, self.bins - len(c)), constant_values=np.inf) for c in self.cuts])

    def choose_features(self, rng: np.random.Generator, nodes: int) -> np.ndarray:
        """Different random features for each node."""
        return rng.random((nodes, len(self.features))).argsort(axis=1)[:, : self.tried]

    def sampled(self, tree: int, block: int, n: int) -> np.ndarray:
        """The rows of a block that a tree learns from, drawn without replacement."""
        draw = np.random.default_rng((self.seed, tree, block)).random(n, dtype=np.float32)
        last = int(np.ceil(self.sample_rate * n)) - 1
        return np.flatnonzero(draw <= np.partition(draw, last)[last])

    def is_open(self, counts: np.ndarray, depth: int) -> np.ndarray:
        """Whether nodes with these class counts can be split further."""
        return (counts.min(axis=1) > 0) & (counts.sum(axis=1) >= 2 * self.min_rows) & (depth < self.max_depth)


def count_bins(bins: np.ndarray, label: np.ndarray, rows: np.ndarray, node: np.ndarray, tried: np.ndarray,
               n_bins: int) -> np.ndarray:
    """Rows per node, tried feature, bin and class."""
    nodes, width = tried.shape
    out = np.empty((width, nodes * n_bins * 2), dtype=np.int64)
    first, flat = rows * bins.shape[1], bins.ravel()
    cell = node * (2 * n_bins) + label.take(rows)
    for j in range(width):
        value = flat.take(first + tried[:, j].take(node))
        out[j] = np.bincount(cell + np.multiply(value, 2, dtype=np.int64), minlength=out.shape[1])
    return out.reshape(width, nodes, n_bins, 2).transpose(1, 0, 2, 3)


def best_splits(counts: np.ndarray, growth: Growth) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Per node: which tried feature and cut lower the impurity most, by how much, and the
    class counts of the left side."""
    left = counts.cumsum(axis=2)
    total = left[:, :, -1:]
    left = left[:, :, :-1]
    right = total - left

    def impurity(n):
        normal, fraud = n[..., 0] * growth.class_weights[0], n[..., 1] * growth.class_weights[1]
        return 2 * normal * fraud / np.maximum(normal + fraud, 1e-300)

    gain = (impurity(total) - impurity(left) - impurity(right)) / (total @ growth.class_weights)
    gain[np.minimum(left.sum(axis=3), right.sum(axis=3)) < growth.min_rows] = -1.0
    best = gain.reshape(len(gain), -1).argmax(axis=1)
    which, cut = np.divmod(best, gain.shape[2])
    at = np.arange(len(gain))
    return which, cut, gain[at, which, cut], left[at, which, cut]


def node_rows(growth: Growth, tree, node, feature, cut, counts, gain) -> pa.RecordBatch:
    """Nodes as rows of a node table; ``feature`` is -1 at a leaf."""
    leaf = feature < 0
    values = growth.cut_table[feature, cut]
    weighted = counts * growth.class_weights
    return pa.RecordBatch.from_arrays([
        pa.array(np.broadcast_to(tree, node.shape).astype(np.int32)), pa.array(node.astype(np.int32)),
        pa.array(growth.features, pa.string()).take(pa.array(feature, mask=leaf)), pa.array(values, mask=leaf),
        pa.array(np.where(leaf, -1, 2 * node + 1).astype(np.int32)),
        pa.array(np.where(leaf, -1, 2 * node + 2).astype(np.int32)),
        pa.array(weighted[:, 1] / weighted.sum(axis=1)), pa.array(weighted[:, 0]), pa.array(weighted[:, 1]),
        pa.array(gain.astype(np.float64), mask=leaf),
    ], names=[c.split()[0] for c in NODE_SCHEMA.split(", ")])


def grow_branch(growth: Growth, tree: int, root: int, bins: np.ndarray, label: np.ndarray) -> pa.RecordBatch:
    """The nodes of a branch from its root down.

    Nodes of many rows are split one by one, and those of few together, level by level.
    Rows are only looked up by number, so those that reach a leaf early cost nothing more.
    """
    rng = np.random.default_rng((growth.seed, tree, root, 1))
    columns = np.ascontiguousarray(bins.T)
    waiting, small, done = [(root, np.flatnonzero(label == 0), np.flatnonzero(label))], [], []
    while waiting:
        heap, *rows = waiting.pop()
        counts = np.array([r.size for r in rows])
        if not growth.is_open(counts[None, :], depth_of(heap))[0]:
            done.append((heap, -1, 0, counts, 0.0))
            continue
        if counts.sum() <= SMALL_ROWS:
            small.append((heap, np.concatenate(rows)))
            continue
        tried = growth.choose_features(rng, 1)[0]
        values = [[columns[f].take(r) for r in rows] for f in tried]
        found = np.array([[np.bincount(v, minlength=growth.bins) for v in by_class] for by_class in values])
        (which,), (cut,), (gain,), _ = best_splits(found.transpose(0, 2, 1)[None], growth)
        if gain <= LEAST_GAIN:
            done.append((heap, -1, 0, counts, 0.0))
            continue
        done.append((heap, tried[which], cut, counts, gain))
        right = [v > cut for v in values[which]]
        waiting.append((2 * heap + 1, *(r.compress(~side) for r, side in zip(rows, right, strict=True))))
        waiting.append((2 * heap + 2, *(r.compress(side) for r, side in zip(rows, right, strict=True))))
    levels = [tuple(np.array(c) for c in zip(*done, strict=True))] if done else []
    if small:
        roots, parts = zip(*small, strict=True)
        levels += grow_small(growth, rng, roots, [bins.take(r, axis=0) for r in parts], [label.take(r) for r in parts])
    return node_rows(growth, tree, *(np.concatenate(c) for c in zip(*levels, strict=True)))


def depth_of(heap: int) -> int:
    """How many edges a node is below its root."""
    return (heap + 1).bit_length() - 1


def grow_small(growth: Growth, rng: np.random.Generator, roots: Sequence[int], parts: Sequence[np.ndarray],
               labels: Sequence[np.ndarray]) -> Iterator[tuple[np.ndarray, ...]]:
    """Number, feature, cut, counts and gain of the nodes of many small branches, level by level."""
    bins, label = np.concatenate(parts), np.concatenate(labels)
    rows, node = np.arange(label.size), np.repeat(np.arange(len(roots)), [part.size for part in labels])
    heap, depth = np.array(roots, dtype=np.int64), np.array([depth_of(r) for r in roots])
    counts = np.bincount(2 * node + label, minlength=2 * heap.size).reshape(-1, 2)
    while heap.size:
        feature, cut, gain = np.full(heap.size, -1), np.zeros(heap.size, dtype=np.int64), np.zeros(heap.size)
        left = np.zeros_like(counts)
        can = np.flatnonzero(growth.is_open(counts, depth))
        if can.size:
            place = np.full(heap.size, -1)
            place[can] = np.arange(can.size)
            if can.size < heap.size:
                stay = np.flatnonzero(place.take(node) >= 0)
                rows, node = rows.take(stay), node.take(stay)
            tried = growth.choose_features(rng, can.size)
            which, cut[can], gain[can], left[can] = best_splits(
                count_bins(bins, label, rows, place.take(node), tried, growth.bins), growth)
            feature[can] = np.where(gain[can] > LEAST_GAIN, tried[np.arange(can.size), which], -1)
        yield heap, feature, cut, counts, gain
        split = np.flatnonzero(feature >= 0)
        place = np.full(heap.size, -1)
        place[split] = np.arange(split.size)
        stay = np.flatnonzero(place.take(node) >= 0)
        rows, node = rows.take(stay), node.take(stay)
        goes_right = bins.ravel().take(rows * bins.shape[1] + feature.take(node)) > cut.take(node)
        node = 2 * place.take(node) + goes_right
        heap = np.stack([2 * heap[split] + 1, 2 * heap[split] + 2], axis=1).ravel()
        depth = np.repeat(depth[split] + 1, 2)
        counts = np.stack([left[split], counts[split] - left[split]], axis=1).reshape(-1, 2)


class Top:
    """The upper nodes of all trees, by position; the root of tree ``t`` is at ``t``."""

    def __init__(self, trees: int):
        self.tree, self.heap = list(range(trees)), [0] * trees
        self.feature, self.cut, self.left, self.gain = [-1] * trees, [0] * trees, [0] * trees, [0.0] * trees
        self.counts: list = [None] * trees

    def split(self, at: int, feature: int, cut: int, gain: float, left: np.ndarray) -> range:
        """Split the node at a position; returns the positions of its children."""
        self.feature[at], self.cut[at], self.gain[at], self.left[at] = feature, cut, gain, len(self.tree)
        for side, counts in enumerate((left, self.counts[at] - left)):
            self.tree.append(self.tree[at])
            self.heap.append(2 * self.heap[at] + 1 + side)
            self.counts.append(counts)
            for column, value in ((self.feature, -1), (self.cut, 0), (self.left, 0), (self.gain, 0.0)):
                column.append(value)
        return range(len(self.tree) - 2, len(self.tree))

    def steps(self) -> tuple[list[int], list[int], list[int]]:
        """Feature, cut and left child of each node; the feature is -1 at an end."""
        return list(map(int, self.feature)), list(map(int, self.cut)), self.left


def reached(steps: tuple[list[int], list[int], list[int]], tree: int, cells: np.ndarray,
            rows: np.ndarray) -> Iterator[tuple[int, np.ndarray]]:
    """The positions at which rows leave the upper nodes of a tree, each with its rows."""
    feature, cut, left = steps
    waiting = [(tree, rows)]
    while waiting:
        at, rows = waiting.pop()
        if feature[at] < 0:
            yield at, rows
        elif rows.size:
            right = cells[feature[at]].take(rows) > 2 * cut[at] + 1
            waiting += [(left[at], rows.compress(~right)), (left[at] + 1, rows.compress(right))]


@dataclass(frozen=True)
class Blocks:
    """Some stored blocks of rows, laid together."""

    numbers: list[int]
    bins: np.ndarray
    label: np.ndarray
    ends: np.ndarray

    @cached_property
    def cells(self) -> np.ndarray:
        """By feature and row: twice the bin, plus the label."""
        return np.ascontiguousarray(self.bins.T) * np.uint16(2) + self.label

    def sampled(self, growth: Growth, tree: int) -> np.ndarray:
        """The rows that a tree learns from."""
        starts = np.append(0, self.ends[:-1])
        return np.concatenate([
            growth.sampled(tree, number, end - start) + start
            for number, start, end in zip(self.numbers, starts, self.ends, strict=True)
        ])


def _blocks(batches: Iterator[pa.RecordBatch], n_features: int) -> Iterator[Blocks]:
    for batch in batches:
        for first in range(0, batch.num_rows, BLOCKS_AT_ONCE):
            part = batch.slice(first, BLOCKS_AT_ONCE).to_pydict()
            label = np.frombuffer(b"".join(part["label"]), dtype=np.uint8)
            bins = np.frombuffer(b"".join(part["bins"]), dtype=np.uint8).reshape(label.size, n_features)
            yield Blocks(part["block"], bins, label, np.cumsum([len(b) for b in part["label"]]))


def binned_blocks(rows: DataFrame, growth: Growth, label_col: str, partitions: int) -> DataFrame:
    """The rows as blocks of bin numbers, stored for the passes over them."""

    def pack(batches):
        first = TaskContext.get().partitionId() << 32
        for i, batch in enumerate(b for b in batches if b.num_rows):
            values = [batch.column(f).to_numpy(zero_copy_only=False) for f in growth.features]
            bins = np.stack([np.searchsorted(c, v).astype(np.uint8) for c, v in zip(growth.cuts, values, strict=True)], axis=1)
            label = batch.column(label_col).to_numpy(zero_copy_only=False).astype(np.uint8)
            yield pa.RecordBatch.from_pydict({"block": [first + i], "bins": [bins.tobytes()], "label": [label.tobytes()]})

    packed = rows.select(*growth.features, label_col).mapInArrow(pack, "block bigint, bins binary, label binary")
    return stored(packed.repartition(partitions), "bins")


def split_nodes(blocks: DataFrame, growth: Growth, top: Top, nodes: Sequence[int], tried: np.ndarray) -> list:
    """The best split of each of the upper ``nodes``, from one pass over the rows."""
    trees = sorted({top.tree[p] for p in nodes})
    slots = {position: slot for slot, position in enumerate(nodes)}
    shared = blocks.sparkSession.sparkContext.broadcast((top.steps(), slots, tried))

    def count(batches):
        steps, slots, tried = shared.value
        total = np.zeros((len(tried), growth.tried, 2 * growth.bins), dtype=np.int64)
        for block in _blocks(batches, len(growth.features)):
            for tree in trees:
                for at, rows in reached(steps, tree, block.cells, block.sampled(growth, tree)):
                    if at in slots:
                        for found, feature in zip(total[slots[at]], tried[slots[at]], strict=True):
                            found += np.bincount(block.cells[feature].take(rows), minlength=found.size)
        for i in range(0, len(total), 1024):
            part = total[i : i + 1024]
            yield pa.RecordBatch.from_pydict({"slot": np.arange(i, i + len(part)), "counts": [c.tobytes() for c in part]})

    def choose(table: pa.Table) -> pa.Table:
        counts = sum(np.frombuffer(c, dtype=np.int64) for c in table["counts"].to_pylist())
        counts = counts.reshape(1, growth.tried, growth.bins, 2)
        which, cut, gain, left = best_splits(counts, growth)
        return pa.table({"slot": table["slot"][:1], "which": which, "cut": cut, "gain": gain,
                         "left": left.tolist(), "total": counts[0, :1].sum(axis=1).tolist()})

    counted = blocks.mapInArrow(count, "slot bigint, counts binary")
    chosen = counted.groupBy("slot").applyInArrow(
        choose, "slot bigint, which bigint, cut bigint, gain double, left array<bigint>, total array<bigint>")
    return chosen.collect()


def grow_top(blocks: DataFrame, growth: Growth, trees: int, n_rows: int) -> tuple[Top, list[int]]:
    """Split nodes until each holds at most ``GROUP_ROWS`` rows.  Returns the upper nodes
    and the positions from which branches are still to be grown."""
    top, branches, depth = Top(trees), [], 0
    large = list(range(trees)) if n_rows * growth.sample_rate > GROUP_ROWS else []
    if not large:
        return top, list(range(trees))
    rng = np.random.default_rng((growth.seed, trees))
    while large:
        tried, following = growth.choose_features(rng, len(large)), []
        for r in sorted(split_nodes(blocks, growth, top, large, tried), key=lambda r: r["slot"]):
            at = large[r["slot"]]
            top.counts[at] = np.array(r["total"])
            if r["gain"] <= LEAST_GAIN or not growth.is_open(top.counts[at][None, :], depth)[0]:
                continue
            for child in top.split(at, int(tried[r["slot"], r["which"]]), r["cut"], r["gain"], np.array(r["left"])):
                if growth.is_open(top.counts[child][None, :], depth + 1)[0]:
                    (following if top.counts[child].sum() > GROUP_ROWS else branches).append(child)
        large, depth = following, depth + 1
    return top, branches


def grow_branches(blocks: DataFrame, growth: Growth, top: Top, branches: Sequence[int]) -> DataFrame:
    """Send the rows of each branch to one task, and grow it there."""
    roots = {position: top.heap[position] for position in branches}
    trees = sorted({top.tree[p] for p in branches})
    shared = blocks.sparkSession.sparkContext.broadcast((top.steps(), roots))

    def send(batches):
        steps, roots = shared.value
        for block in _blocks(batches, len(growth.features)):
            for tree in trees:
                ends = reached(steps, tree, block.cells, block.sampled(growth, tree))
                parts = {roots[at]: rows for at, rows in ends if at in roots and rows.size}
                yield pa.RecordBatch.from_pydict({
                    "tree": np.full(len(parts), tree), "root": pa.array(list(parts), pa.int64()),
                    "bins": pa.array([block.bins.take(p, axis=0).tobytes() for p in parts.values()], pa.binary()),
                    "label": pa.array([block.label.take(p).tobytes() for p in parts.values()], pa.binary()),
                })

    def grow(table: pa.Table) -> pa.Table:
        parts = [np.frombuffer(b, dtype=np.uint8).reshape(-1, len(growth.features)) for b in table["bins"].to_pylist()]
        label = np.frombuffer(b"".join(table["label"].to_pylist()), dtype=np.uint8)
        tree, root = table["tree"][0].as_py(), table["root"][0].as_py()
        return pa.Table.from_batches([grow_branch(growth, tree, root, np.concatenate(parts), label)])

    sent = blocks.mapInArrow(send, "tree bigint, root bigint, bins binary, label binary")
    return sent.groupBy("tree", "root").applyInArrow(grow, NODE_SCHEMA)


def grow_forest(rows: DataFrame, growth: Growth, trees: int, label_col: str, n_rows: int) -> DataFrame:
    """Grow ``trees`` trees on ``rows`` (clean features, label 0 or 1); returns their node table."""
    if growth.max_depth > MAX_DEPTH:
        raise ValueError(f"trees can be at most {MAX_DEPTH} levels deep")
    spark = rows.sparkSession
    blocks = binned_blocks(rows, growth, label_col, max(spark.sparkContext.defaultParallelism, n_rows // 100_000))
    top, branches = grow_top(blocks, growth, trees, n_rows)
    at_once = max(1, SENT_ROWS // n_rows)
    parts = [
        stored(grow_branches(blocks, growth, top, chosen), "branches")
        for first in range(0, trees, at_once)
        if (chosen := [p for p in branches if first <= top.tree[p] < first + at_once])
    ]
    pending = set(branches)
    done = np.array([p for p in range(len(top.tree)) if p not in pending], dtype=np.int64)
    if done.size:
        columns = [np.array(c)[done] for c in (top.tree, top.heap, top.feature, top.cut)]
        upper = node_rows(growth, *columns, np.stack([top.counts[p] for p in done]), np.array(top.gain)[done])
        parts.append(spark.createDataFrame(pa.Table.from_batches([upper]), NODE_SCHEMA))
    nodes = parts[0]
    for part in parts[1:]:
        nodes = nodes.unionByName(part)
    return nodes


def feature_cuts(rows: DataFrame, features: Sequence[str], max_bins: int) -> list[np.ndarray]:
    """Values that cut each feature into at most ``max_bins`` bins of about equal size."""
    shares = [i / max_bins for i in range(1, max_bins)]
    return [np.unique(c) for c in rows.approxQuantile(list(features), shares, 0.1 / max_bins)]


# Ship this module's code to Python workers by value, so that training works on
# executors where the package is not installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
