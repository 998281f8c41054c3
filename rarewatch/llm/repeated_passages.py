"""Remove passages that an earlier document holds word for word.

Every window of fifty words has a Rabin-Karp hash, and windows with equal hashes
are counted across documents.  Most windows stand in one document only.  To keep
those out of the shuffle, each window is first counted by its mark, the least hash
of its parts of half the length: equal windows have equal marks, and neighbouring windows
mostly share one, so there are few of them.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rarewatch.llm.tables import stored
from rarewatch.llm.words import Words, mix, rolling_values, split_words, texts_without


def _least_of(values: np.ndarray, span: int) -> np.ndarray:
    """The least of every ``span`` neighbouring values."""
    width = 1
    while 2 * width <= span:
        values = np.minimum(values[:-width], values[width:])
        width *= 2
    return np.minimum(values[: len(values) - span + width], values[span - width :])


def _windows(words: Words, length: int) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """First word, text, hash and mark of every window."""
    count = len(words.start) - length + 1
    if count < 1:
        return tuple(np.empty(0, dtype=t) for t in (np.int64, np.int64, np.uint64, np.uint64))
    values = words.values()
    text = np.repeat(np.arange(len(words)), np.diff(words.bounds))
    first = np.flatnonzero(text[:count] == text[length - 1 :])
    part = length // 2
    marks = _least_of(rolling_values(values, part), length - part + 1)
    return first, text[first], rolling_values(values, length)[first], marks[first]


def _listed(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Row and value of all entries of a column of lists."""
    return pc.list_parent_indices(column).to_numpy(), pc.list_flatten(column).to_numpy().view(np.uint64)


def _in_several_documents(marks: DataFrame) -> DataFrame:
    """The marks that rows of different ids have."""
    ids = F.min("id").alias("first"), F.max("id").alias("last"), F.count_if(F.col("id").isNull()).alias("unnamed")
    return marks.groupBy("mark").agg(*ids).where("first < last or (first is not null and unnamed > 0)").select("mark")


def _marks(docs: DataFrame, length: int) -> DataFrame:
    """``(id, mark)`` of all windows; neighbours with the same mark count once."""

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for words in split_words(batch.column(1)):
                _, text, _, mark = _windows(words, length)
                new = np.flatnonzero(np.append(True, (text[1:] != text[:-1]) | (mark[1:] != mark[:-1]))[: len(text)])
                ids = batch.column(0).take(pa.array(text[new] + words.first_row))
                yield pa.RecordBatch.from_arrays([ids, pa.array(mark[new].view(np.int64))], names=["id", "mark"])

    return docs.mapInArrow(cut, f"id {docs.schema['id'].dataType.simpleString()}, mark bigint")


def _shared_windows(docs: DataFrame, marks: DataFrame, length: int) -> DataFrame:
    """``(id, window)``: hashes of the windows that have one of the ``marks`` of their document."""

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for words in split_words(batch.column(1)):
                # A mark that one text shares with others counts for all texts.
                wanted = np.unique(_listed(batch.column(2).slice(words.first_row, len(words)))[1])
                _, text, window, mark = _windows(words, length)
                chosen = np.isin(mark, wanted)
                text, window = text[chosen], window[chosen]
                order = np.lexsort((window, text))
                new = np.append(True, (np.diff(text[order]) > 0) | (window[order][1:] != window[order][:-1]))[: len(text)]
                ids = batch.column(0).take(pa.array(text[order][new] + words.first_row))
                yield pa.RecordBatch.from_arrays([ids, pa.array(window[order][new].view(np.int64))], names=["id", "window"])

    held = marks.groupBy("id").agg(F.collect_list("mark").alias("marks")).withColumnRenamed("id", "held_by")
    both = docs.join(held, F.col("id").eqNullSafe(F.col("held_by"))).select("id", "text", "marks")
    return both.mapInArrow(cut, f"id {docs.schema['id'].dataType.simpleString()}, window bigint")


def _cut_out(length: int, names: list[str]) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """Removes from each text the words of the windows listed beside it."""

    def remove(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for words in split_words(batch.column(1)):
                given = batch.slice(words.first_row, len(words))
                # A window counts only for the text that lists it.
                owner, repeated = _listed(given.column(2))
                first, text, window, _ = _windows(words, length)
                found = first[np.isin(mix(window) + text.astype(np.uint64), mix(repeated) + owner.astype(np.uint64))]
                change = np.zeros(len(words.start) + length + 1, dtype=np.int64)
                change[found] += 1
                change[found + length] -= 1
                removed = np.cumsum(change)[: len(words.start)] > 0
                total = np.append(0, np.cumsum(removed))[words.bounds]
                texts = pc.if_else(given.column(1).is_valid(), texts_without(words, removed), pa.scalar(None, pa.string()))
                counts = [pa.array(np.diff(words.bounds)), pa.array(np.diff(total))]
                yield pa.RecordBatch.from_arrays([given.column(0), texts, *counts], names=names)

    return remove


def drop_repeated_passages(
    docs: DataFrame, length: int = 50, id_col: str = "doc_id", text_col: str = "text"
) -> DataFrame:
    """``(id_col, text, n_words, n_removed)`` for every row: the text without the words
    of any ``length`` neighbouring ones that a document with a smaller id holds too.

    Words are what stands between spaces and the control characters 9 to 13, compared
    as they are.  Texts are compared as given, not as left by earlier removals, so
    overlapping windows join into the longest repeated passages.  Removed words go with
    the white space after them.  Null ids come last, and no row removes words
    from another row of its own id.  A null text stays null and has no words.  Each input row
    gives one row, repeated rows included; other columns are ignored.  Two different
    windows are taken for equal with a chance of about 2^-64.
    """
    source = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    marks = stored(_marks(source, length), "window-marks")
    shared = marks.join(_in_several_documents(marks), "mark").select("id", "mark")
    # Not stored: in one plan, both joins with the texts share a single shuffle of them.
    windows = _shared_windows(source, shared, length)
    first = windows.groupBy("window").agg(F.min("id").alias("first"))
    later = windows.join(first, "window").where("id > first or (id is null and first is not null)")
    repeated = later.groupBy(F.col("id").alias("held_by")).agg(F.collect_list("window").alias("windows"))
    both = source.join(repeated, F.col("id").eqNullSafe(F.col("held_by")), "left").select("id", "text", "windows")
    names = [id_col, "text", "n_words", "n_removed"]
    id_type = source.schema["id"].dataType.simpleString()
    return both.mapInArrow(_cut_out(length, names), f"`{id_col}` {id_type}, text string, n_words bigint, n_removed bigint")
