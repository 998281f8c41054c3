"""Judge documents by statistics of their text.

Plain limits reject texts that are very short or repeat themselves.  For the
rest, gradient-boosted trees fitted to labelled documents decide; more symbols,
repeats or copied lines can only lower a document's chance.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rarewatch.llm.boosted_trees import BoostedTrees, fit_boosted_trees
from rarewatch.llm.tables import stored
from rarewatch.llm.words import Words, mix, sequence_values, span_values, split_words

COUNTS = (
    "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
    "n_upper", "n_marks", "n_digits", "n_lines", "n_unique",
)
#: Features of the trees, and how each may move the chance that a text is good.
MONOTONE = {
    "symbol_rate": -1, "repeat_rate": -1, "dup_line_rate": -1, "upper_rate": 0, "mark_rate": 0,
    "digit_rate": 0, "word_length": 0, "line_words": 0, "unique_rate": 0, "log_words": 0,
}
REPEAT_WINDOW = 8
_ODD = np.uint64(0xC2B2AE3D27D4EB4F)


def _mask(characters: str) -> np.ndarray:
    table = np.zeros(256, dtype=bool)
    table[list(characters.encode())] = True
    return table


_SYMBOL, _DIGIT = _mask("#*$%&|<>"), _mask("0123456789")
_UPPER, _MARK = _mask("ABCDEFGHIJKLMNOPQRSTUVWXYZ"), _mask("!?.,;:-_()[]{}\"'/\\=+@^~`")


def _later_copies(keys: np.ndarray) -> np.ndarray:
    """Marks keys that equal an earlier one."""
    later = np.ones(len(keys), dtype=bool)
    later[np.unique(keys, return_index=True)[1]] = False
    return later


def _repeated_words(words: Words, values: np.ndarray, row: np.ndarray) -> np.ndarray:
    """Marks words inside a window that stands twice or more in its text."""
    marked = np.zeros(len(values) + 1, dtype=np.int64)
    count = len(values) - REPEAT_WINDOW + 1
    if count > 0:
        start = np.flatnonzero(row[:count] == row[REPEAT_WINDOW - 1 :])
        keys = mix(sequence_values(values, REPEAT_WINDOW)[start] + row[start].astype(np.uint64) * _ODD)
        ordered = np.sort(keys)
        twice = np.unique(ordered[1:][ordered[1:] == ordered[:-1]])
        if len(twice):
            start = start[twice[np.minimum(np.searchsorted(twice, keys), len(twice) - 1)] == keys]
            np.add.at(marked, start, 1)
            np.add.at(marked, start + REPEAT_WINDOW, -1)
    return np.cumsum(marked[:-1]) > 0


def count_text(words: Words) -> np.ndarray:
    """One row of ``COUNTS`` for each text."""
    codes, offsets, texts = words.codes, words.offsets, len(words)
    row = np.repeat(np.arange(texts), np.diff(words.bounds))

    def in_text(mask: np.ndarray) -> np.ndarray:
        total = np.zeros(len(mask) + 1, dtype=np.int64)
        np.cumsum(mask, out=total[1:])
        return total[offsets[1:]] - total[offsets[:-1]]

    def by_row(mask: np.ndarray, of: np.ndarray) -> np.ndarray:
        return np.bincount(of[mask], minlength=texts)

    values = words.values()
    in_word = np.zeros(len(codes) + 1, dtype=np.int8)
    in_word[words.start] += 1
    in_word[words.end] -= 1
    in_word = np.cumsum(in_word[:-1], dtype=np.int8) > 0

    breaks = np.flatnonzero(codes == 10)
    filled = offsets[:-1][np.diff(offsets) > 0]
    line_start = np.unique(np.concatenate([filled, breaks + 1]))
    line_start = line_start[line_start < len(codes)]
    line_end = np.minimum(np.append(line_start[1:], len(codes)), len(codes))
    line_end = line_end - (codes[line_end - 1] == 10)
    line_row = np.searchsorted(offsets, line_start, side="right") - 1
    worded = np.searchsorted(words.start, line_end) > np.searchsorted(words.start, line_start)
    line_start, line_end, line_row = line_start[worded], line_end[worded], line_row[worded]
    lines = mix(span_values(codes, line_start, line_end) + line_row.astype(np.uint64) * _ODD)

    every = np.ones(len(row), dtype=bool)
    distinct = ~_later_copies(mix(values + row.astype(np.uint64) * _ODD))
    return np.stack(
        [
            by_row(every, row),
            in_text(in_word & ((codes & 0xC0) != 0x80)),
            in_text(_SYMBOL[codes]),
            by_row(_later_copies(lines), line_row),
            by_row(_repeated_words(words, values, row), row),
            in_text(_UPPER[codes]),
            in_text(_MARK[codes]),
            in_text(_DIGIT[codes]),
            np.bincount(line_row, minlength=texts),
            by_row(distinct, row),
        ],
        axis=1,
    )


def text_counts(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``(id_col, *COUNTS)`` for every row; a null text counts as empty.

    ``n_repeat_words`` are words within runs of eight that stand twice or more in
    the text, ``n_dup_lines`` lines with a word that equal an earlier line.
    """
    id_type = docs.schema[id_col].dataType.simpleString()

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = [count_text(words) for words in split_words(batch.column(1))]
            table = np.concatenate(rows) if rows else np.zeros((0, len(COUNTS)), dtype=np.int64)
            columns = [pa.array(np.ascontiguousarray(c), type=pa.int64()) for c in table.T]
            yield pa.RecordBatch.from_arrays([batch.column(0), *columns], names=[id_col, *COUNTS])

    schema = ", ".join([f"`{id_col}` {id_type}", *(f"{c} bigint" for c in COUNTS)])
    return docs.select(id_col, text_col).mapInArrow(count, schema)


def features(counts: np.ndarray) -> np.ndarray:
    """The trees' features, in the order of ``MONOTONE``, from rows of ``COUNTS``."""
    words, chars, symbols, dup_lines, repeats, upper, marks, digits, lines, unique = counts.T.astype(float)
    some_words, some_chars, some_lines = (np.maximum(x, 1) for x in (words, chars, lines))
    return np.stack(
        [
            symbols / some_chars, repeats / some_words, dup_lines / some_lines, upper / some_chars,
            marks / some_chars, digits / some_chars, chars / some_words, words / some_lines,
            unique / some_words, np.log1p(words),
        ],
        axis=1,
    )


def passes_limits(counts: np.ndarray) -> np.ndarray:
    """At least 20 words, and at most 30% of them in repeated runs."""
    return (counts[:, 0] >= 20) & (100 * counts[:, 4] <= 30 * counts[:, 0])


def fit_quality(counts: DataFrame, labels: DataFrame, id_col: str = "doc_id", fit_rows: int = 20_000) -> BoostedTrees:
    """Fit the trees to labelled documents, ``quality`` 1 being good.

    At most ``fit_rows`` of them reach the driver, chosen by a hash of the id, so
    the choice is the same in every run.  Labels other than 0 and 1 and null ids
    are left out.
    """
    labelled = labels.where(F.col("quality").isin(0, 1)).select(F.col(id_col), F.col("quality").alias("is_good"))
    known = counts.join(labelled, id_col)
    # Every partition sends its first rows to be sorted, so leave few to choose from.
    share = min(1.0, 2 * fit_rows / max(known.count(), 1))
    sample = (
        known.where(F.xxhash64(id_col) <= F.lit(int(share * (2**64 - 1)) - 2**63 if share < 1 else 2**63 - 1))
        .orderBy(F.xxhash64(id_col), id_col, "is_good", *COUNTS)
        .select("is_good", *COUNTS)
        .limit(fit_rows)
        .toPandas()
        .to_numpy(dtype=np.int64)
    )
    return fit_boosted_trees(features(sample[:, 1:]), sample[:, 0], list(MONOTONE.values()))


def judge_quality(
    docs: DataFrame, labels: DataFrame, id_col: str = "doc_id", text_col: str = "text", least: float = 0.5
) -> DataFrame:
    """``(id_col, *COUNTS, base_failed, quality, kept)`` for every row.

    ``base_failed`` marks fewer than 20 words, or more than 30% of the words in
    repeated runs.  ``quality`` is the trees' probability that the text is good;
    ``kept`` needs at least ``least`` and no failed limit.  Null and empty texts
    fail.  Without labels of both classes all texts share one probability.
    """
    counts = stored(text_counts(docs, id_col, text_col), "text-counts")
    model = fit_quality(counts, labels, id_col)

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = np.stack([batch.column(c).to_numpy() for c in COUNTS], axis=1)
            fine, chance = passes_limits(rows), model.probability(features(rows))
            yield pa.RecordBatch.from_arrays(
                [*batch.columns, pa.array(~fine), pa.array(chance), pa.array(fine & (chance >= least))],
                names=[id_col, *COUNTS, "base_failed", "quality", "kept"],
            )

    fields = [f"{f.name} {f.dataType.simpleString()}" for f in counts.schema.fields[1:]]
    id_type = counts.schema[id_col].dataType.simpleString()
    schema = ", ".join([f"`{id_col}` {id_type}", *fields, "base_failed boolean", "quality double", "kept boolean"])
    return counts.mapInArrow(score, schema)


def good_documents(
    docs: DataFrame, labels: DataFrame, id_col: str = "doc_id", text_col: str = "text", least: float = 0.5
) -> DataFrame:
    """The rows of ``docs`` that ``judge_quality`` keeps, with all their columns.

    Texts are counted again as they pass, so they need not be shuffled.
    """
    model = fit_quality(stored(text_counts(docs, id_col, text_col), "text-counts"), labels, id_col)
    text_at = docs.columns.index(text_col)

    def choose(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for words in split_words(batch.column(text_at)):
                rows = count_text(words)
                good = passes_limits(rows) & (model.probability(features(rows)) >= least)
                yield batch.slice(words.first_row, len(words)).filter(pa.array(good))

    return docs.mapInArrow(choose, docs.schema)
