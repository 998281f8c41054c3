"""Remove lines that nearly repeat an earlier line of the corpus.

The exact set-similarity join behind it orders the words of each line by how rare
they are in the corpus.  Two lines can only be similar enough if the rarest words
of one, its prefix, meet those of the other; length, position and a parity bitmap
then rule out most of those that meet, and full word sets confirm the rest.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rarewatch.llm.set_links import linked_components, similar_pairs
from rarewatch.llm.tables import release_shuffles, stored
from rarewatch.llm.words import Words, byte_chunks, mix, split_words

#: Words are counted in 2**COUNT_BITS cells, so the counts' size is fixed; words
#: that share a cell only get a less fitting place in the order.
COUNT_BITS = 20
#: A sort key holds the line, the word's frequency class and the word.
_LINE_BITS, _CLASS_BITS, _WORD_BITS = 16, 8, 40
_WORD_MASK = np.uint64((1 << _WORD_BITS) - 1)
_FILTER_BITS = 26
#: Long arrays travel in this many parts.
_PARTS, _PARTS_SCHEMA = 64, "part int, cells binary"
#: Linked lines to a block; each pair of blocks is compared in a task of its own.
_BLOCK = 512
#: Up to this many words, one half of the parity bitmap tells lines apart well enough.
_SHORT = 64
#: What puts lines in order, null ids last.
_ORDER = ("no_id", "id", "text_key", "line")


def word_classes(docs: DataFrame, text: str) -> np.ndarray:
    """How frequent the words of each cell are in all texts, as one byte a cell."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(1 << COUNT_BITS, dtype=np.int64)
        for batch in batches:
            for words in split_words(batch.column(0), lower=True):
                cells = (words.values() >> np.uint64(64 - COUNT_BITS)).astype(np.int64)
                np.add.at(total, cells, 1)
        yield _in_parts(np.minimum(total, 2**32 - 1).astype("<u4"))

    counted = docs.select(text).mapInArrow(count, _PARTS_SCHEMA)
    return _combined(counted, "<u4", _add_counts, frequency_classes, np.zeros(1 << COUNT_BITS, dtype=np.uint8))


def _in_parts(values: np.ndarray) -> pa.RecordBatch:
    """A long array as rows ``(part, cells)``."""
    parts = [part.tobytes() for part in np.split(values, _PARTS)]
    return pa.RecordBatch.from_arrays([pa.array(range(_PARTS), pa.int32()), pa.array(parts)], names=["part", "cells"])


def _combined(
    parts: DataFrame,
    kind: str,
    combine: Callable[[np.ndarray, np.ndarray], np.ndarray],
    finish: Callable[[np.ndarray], np.ndarray],
    result: np.ndarray,
) -> np.ndarray:
    """The arrays of all tasks combined part by part on the executors, so that the
    driver gets the finished ``result`` once, whatever the number of tasks."""
    rows = parts.rdd.map(lambda row: (row.part, np.frombuffer(row.cells, dtype=kind)))
    size = len(result) // _PARTS
    for part, cells in rows.reduceByKey(combine).mapValues(lambda cells: finish(cells).tobytes()).toLocalIterator():
        result[part * size : (part + 1) * size] = np.frombuffer(cells, dtype=result.dtype)
    return result


def _add_counts(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Sum that stays at its largest value instead of starting anew."""
    return np.minimum(a.astype(np.uint64) + b, 2**32 - 1).astype(np.uint32)


def frequency_classes(frequencies: np.ndarray) -> np.ndarray:
    """A frequency's place on a logarithmic scale of 0 to 255."""
    return np.minimum(255, np.log2(frequencies.astype(np.float64) + 1) * 8).astype(np.uint8)


class LineSets:
    """Lines with a word, each as its distinct words from rare to frequent."""

    def __init__(self, words: Words, classes: np.ndarray) -> None:
        breaks = np.flatnonzero(words.codes == 10)
        starts = np.union1d(words.offsets[:-1], breaks + 1)
        line = np.searchsorted(starts, words.start, side="right") - 1
        used, line = np.unique(line, return_inverse=True)
        self.row = np.searchsorted(words.offsets, starts[used], side="right") - 1
        # The number of a line in its text, from 0: line breaks before it.
        before = np.searchsorted(breaks, starts[used])
        self.number = before - np.searchsorted(breaks, words.offsets[self.row])
        values = words.values()
        place = classes[(values >> np.uint64(64 - COUNT_BITS)).astype(np.int64)].astype(np.uint64)
        low = place << np.uint64(_WORD_BITS) | values & _WORD_MASK
        ordered, lines = [], []
        for first in range(0, len(used), 1 << _LINE_BITS):
            a, b = np.searchsorted(line, [first, first + (1 << _LINE_BITS)])
            keys = (line[a:b] - first).astype(np.uint64) << np.uint64(_WORD_BITS + _CLASS_BITS) | low[a:b]
            keys.sort()
            keys = keys[np.append(True, keys[1:] != keys[:-1])] if len(keys) else keys
            ordered.append(keys & _WORD_MASK)
            lines.append((keys >> np.uint64(_WORD_BITS + _CLASS_BITS)).astype(np.int64) + first)
        self.words = np.concatenate(ordered) if ordered else np.empty(0, np.uint64)
        self.bounds = np.searchsorted(np.concatenate(lines) if lines else [], np.arange(len(used) + 1))
        self.size = np.diff(self.bounds)
        self.node = mix(self._sum(mix(mix(self.words))) + self.size.astype(np.uint64)).view(np.int64)

    def parity(self) -> list[np.ndarray]:
        """Bits of the words, each word turning one of 128; in short lines, one of 64."""
        if not len(self.size):
            return [np.empty(0, np.uint64)] * 2
        spread = mix(self.words)
        bit = np.uint64(1) << (spread & np.uint64(63))
        upper = (spread >> np.uint64(63) == 1) & np.repeat(self.size > _SHORT, self.size)
        return [np.bitwise_xor.reduceat(np.where(upper == half, bit, 0), self.bounds[:-1]) for half in (False, True)]

    def _sum(self, values: np.ndarray) -> np.ndarray:
        total = np.zeros(len(values) + 1, dtype=np.uint64)
        np.cumsum(values, out=total[1:])
        return total[self.bounds[1:]] - total[self.bounds[:-1]]

    def prefixes(self, percent: int) -> tuple[np.ndarray, np.ndarray]:
        """The rarest words of each line of which similar lines share one, and
        their bounds.  Lines too short to be similar without being equal have none."""
        need = -(-percent * self.size // 100)
        length = np.where(self.size * (100 - percent) >= percent, self.size - need + 1, 0)
        bounds = np.append(0, np.cumsum(length))
        place = np.arange(bounds[-1]) - np.repeat(bounds[:-1] - self.bounds[:-1], length)
        return self.words[place], bounds


def _lines(docs: DataFrame, classes: np.ndarray, percent: int) -> DataFrame:
    """Every line with a word: its text's key, number, set and prefix."""
    shared = docs.sparkSession.sparkContext.broadcast(classes)

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for words in split_words(batch.column(2), lower=True):
                lines = LineSets(words, shared.value)
                prefix, bounds = lines.prefixes(percent)
                parity = lines.parity()
                rows = pa.array(lines.row + words.first_row)
                yield pa.RecordBatch.from_arrays(
                    [
                        batch.column(0).take(rows),
                        batch.column(1).take(rows),
                        pa.array(lines.number, pa.int32()),
                        pa.array(lines.node, pa.int64()),
                        pa.array(lines.size, pa.int32()),
                        pa.array(parity[0].view(np.int64)),
                        pa.array(parity[1].view(np.int64)),
                        pa.ListArray.from_arrays(pa.array(bounds, pa.int32()), pa.array((prefix >> np.uint64(8)).astype(np.uint32).view(np.int32))),
                    ],
                    names=["id", "text_key", "line", "node", "size", "parity0", "parity1", "prefix"],
                )

    id_type = docs.schema["id"].dataType.simpleString()
    return docs.select("id", "text_key", "text").mapInArrow(
        cut,
        f"id {id_type}, text_key bigint, line int, node bigint, size int, parity0 bigint, parity1 bigint, prefix array<int>",
    )


def _may_match(percent: int) -> Column:
    """What any two similar lines that share a word of their prefixes satisfy.

    Words of one line only number at most ``(100 - p) / (100 + p)`` of all words of
    both; each of them turns one parity bit.  A shared word leaves as many words in
    common as stand behind it, and those before it in the longer prefix differ.
    """
    both = F.col("one.size") + F.col("other.size")
    most_different = both * (100 - percent) / (100 + percent)
    lower, upper = (F.col(f"one.{half}").bitwiseXOR(F.col(f"other.{half}")) for half in ("parity0", "parity1"))
    # A short line has both halves in one, so those of the other line are laid together too.
    folded = F.least("one.size", "other.size") <= _SHORT
    parity = F.when(folded, F.bit_count(lower.bitwiseXOR(upper))).otherwise(F.bit_count(lower) + F.bit_count(upper))
    return (
        (F.col("one.word") == F.col("other.word"))
        & (F.col("one.node") != F.col("other.node"))
        & (100 * F.least("one.size", "other.size") >= percent * F.greatest("one.size", "other.size"))
        & (F.abs(F.col("one.place") - F.col("other.place")) <= most_different)
        & (parity <= most_different)
    )


def _full_sets(docs: DataFrame, classes: np.ndarray, nodes: DataFrame) -> DataFrame:
    """``(node, members)`` for ``nodes``, cut from the texts once more.

    A bitmap of fixed size, shared with all tasks, keeps most other lines out; what
    slips through does no harm."""

    def mark(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen = np.zeros(1 << _FILTER_BITS, dtype=bool)
        for batch in batches:
            seen[_filter_cell(batch.column(0).to_numpy())] = True
        yield _in_parts(np.packbits(seen))

    bitmap = np.zeros(1 << (_FILTER_BITS - 3), dtype=np.uint8)
    bitmap = _combined(nodes.coalesce(8).mapInArrow(mark, _PARTS_SCHEMA), "u1", np.bitwise_or, np.asarray, bitmap)
    shared = docs.sparkSession.sparkContext.broadcast((classes, bitmap))

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        classes, bitmap = shared.value
        for batch in batches:
            for words in split_words(batch.column(0), lower=True):
                lines = LineSets(words, classes)
                cell = _filter_cell(lines.node)
                chosen = np.flatnonzero(bitmap[cell >> 3] >> (7 - (cell & 7)) & 1)
                chosen = chosen[np.unique(lines.node[chosen], return_index=True)[1]]
                sets = [lines.words[lines.bounds[i] : lines.bounds[i + 1]].tobytes() for i in chosen]
                yield pa.RecordBatch.from_arrays(
                    [pa.array(lines.node[chosen], pa.int64()), pa.array(sets, pa.binary())], names=["node", "members"]
                )

    return docs.select("text").mapInArrow(cut, "node bigint, members binary").dropDuplicates(["node"])


def _filter_cell(nodes: np.ndarray) -> np.ndarray:
    return nodes & ((1 << _FILTER_BITS) - 1)


def _compare(percent: int) -> Callable[[pa.Table], pa.Table]:
    """The similar lines of each line in a pair of blocks: their number and the first."""

    def compare(lines: pa.Table) -> pa.Table:
        lines = lines.sort_by([(c, "ascending") for c in _ORDER])
        linked = similar_pairs([np.frombuffer(m, dtype=np.uint64) for m in lines.column("members").to_pylist()], percent)
        np.fill_diagonal(linked, False)
        if not lines.column("within")[0].as_py():
            own = lines.column("own").to_numpy()
            linked &= own[:, None] != own[None]
        links = linked.sum(axis=1)
        found = np.flatnonzero(links)
        earliest = lines.select(_ORDER).take(pa.array(linked[found].argmax(axis=1)))
        return pa.table(
            {"node": lines.column("node").take(pa.array(found)), "links": pa.array(links[found], pa.int64())}
            | {c: earliest.column(c) for c in _ORDER}
        )

    return compare


def _line_links(roots: DataFrame, first: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """``(node, links, earliest)``: how many distinct lines are similar to a line, and
    where the first of them stands.

    Similar lines share a root, but lines that share one need not be similar, so all
    of them are compared.  Two lines alone under a root are known to be.
    """
    sizes = roots.groupBy("root").agg(F.count(F.lit(1)).alias("rows"))
    linked = stored(roots.join(sizes, "root").join(first.select("node", "first"), "node"), "linked-lines")
    two = linked.where("rows = 2")
    ends = two.groupBy("root").agg(F.min("first").alias("earliest"))
    alone = two.join(ends, "root").select("node", F.lit(1).cast("bigint").alias("links"), "earliest")
    blocks = F.ceil(F.col("rows") / _BLOCK)
    more = linked.where("rows > 2").withColumn("own", F.pmod(F.xxhash64("node"), blocks))
    more = more.select("root", "node", "own", "first.*", F.explode(F.sequence(F.lit(0).cast("bigint"), blocks - 1)).alias("other"))
    more = more.withColumns(
        {"low": F.least("own", "other"), "high": F.greatest("own", "other"), "within": F.col("own") == F.col("other")}
    )
    id_type = first.schema["first"].dataType["id"].dataType.simpleString()
    compared = (
        more.join(sets, "node")
        .groupBy("root", "low", "high")
        .applyInArrow(_compare(percent), f"node bigint, links bigint, no_id boolean, id {id_type}, text_key bigint, line int")
        .select("node", "links", F.struct(*_ORDER).alias("earliest"))
    )
    return alone.unionByName(compared).groupBy("node").agg(F.sum("links").alias("links"), F.min("earliest").alias("earliest"))


def repeated_lines(docs: DataFrame, percent: int = 80) -> DataFrame:
    """``(id, text_key, lines, links)``: numbers of the lines to remove from each text,
    and how many distinct lines its own are similar to.

    ``docs`` has ``id``, ``text_key`` and ``text``.
    """
    classes = word_classes(docs, "text")
    lines = stored(_lines(docs, classes, percent), "lines")
    order = F.struct(F.col("id").isNull().alias("no_id"), "id", "text_key", "line")
    # Copies of a line would only meet each other, so one of them stands for all.
    same = (F.any_value(c).alias(c) for c in ("size", "parity0", "parity1", "prefix"))
    different = lines.groupBy("node").agg(F.min(order).alias("first"), F.count(F.lit(1)).alias("rows"), *same)
    different = stored(different, "distinct-lines")
    release_shuffles(docs.sparkSession)
    held = different.select("node", "size", "parity0", "parity1", F.posexplode("prefix").alias("place", "word"))
    # With the same columns on both sides, they read one shuffle, and a hot word can still be split.
    words, other = held.alias("one"), held.alias("other")
    candidates = stored(
        words.join(other, _may_match(percent), "left_semi").select(F.col("one.word").alias("bucket"), "one.node").distinct(),
        "similar-lines",
    )
    release_shuffles(docs.sparkSession)
    placed = lines.select("id", "text_key", "line", "node")
    first = different.select("node", "first", "rows", F.lit(0).cast("bigint").alias("links"))
    if not candidates.isEmpty():
        sets = stored(_full_sets(docs, classes, candidates.select("node").distinct()), "line-sets")
        release_shuffles(docs.sparkSession)
        links = _line_links(linked_components(candidates, sets, percent), first, sets, percent)
        first = first.drop("links").join(links, "node", "left")
        first = first.select("node", "rows", F.coalesce("links", F.lit(0)).alias("links"), F.least("first", "earliest").alias("first"))
    found = placed.join(first.where("rows > 1 or links > 0").drop("rows"), "node")
    found = found.select("id", "text_key", F.struct("line", "links", (order > F.col("first")).alias("later")).alias("found"))
    # Repeated rows give the same lines again.
    found = found.groupBy("id", "text_key").agg(F.collect_set("found").alias("found"))
    return found.select(
        "id",
        "text_key",
        F.transform(F.filter("found", lambda f: f["later"]), lambda f: f["line"]).alias("lines"),
        F.aggregate("found", F.lit(0).cast("bigint"), lambda total, f: total + f["links"]).alias("links"),
    )


def drop_repeated_lines(
    docs: DataFrame, percent: int = 80, id_col: str = "doc_id", text_col: str = "text"
) -> DataFrame:
    """``docs`` without the lines that repeat an earlier one, and with the counts
    ``n_lines``, ``n_removed`` and ``n_links``.

    Lines end at ``\\n``.  Two lines are linked if the distinct words of both, in
    lower case, number at least ``percent`` hundredths of those of either.  A line
    goes if it is linked to an earlier one itself; a chain of links is not enough.
    Lines are in order of id, null ids last, and there of line number.  ``n_links``
    adds up how many other distinct lines each line is linked to.  Lines without words stay.  Rows
    that agree in id and text are treated alike, so repeated rows keep their lines
    together.  A null text stays null.  Columns of ``docs`` named like the counts
    are replaced.
    """
    source = docs.select(F.col(id_col).alias("id"), F.xxhash64(text_col).alias("text_key"), F.col(text_col).alias("text"))
    free = "_"
    while any(c.startswith(free) for c in docs.columns):
        free += "_"
    found = ("id", "text_key", "lines", "links")
    removed = repeated_lines(source, percent).withColumnsRenamed({c: free + c for c in found})
    same_id, same_text, lines, links = (F.col(free + c) for c in found)
    same = F.col(id_col).eqNullSafe(same_id) & (F.xxhash64(text_col) == same_text)
    parts = F.split(text_col, "\n", -1)
    kept = F.filter(parts, lambda _, i: ~F.array_contains(lines, i))
    return docs.join(removed, same, "left").select(
        *(
            F.when(lines.isNull(), F.col(c)).otherwise(F.array_join(kept, "\n")).alias(c) if c == text_col else c
            for c in docs.columns
            if c not in ("n_lines", "n_removed", "n_links")
        ),
        F.coalesce(F.size(parts), F.lit(0)).alias("n_lines"),
        F.coalesce(F.size(lines), F.lit(0)).alias("n_removed"),
        F.coalesce(links, F.lit(0)).alias("n_links"),
    )
