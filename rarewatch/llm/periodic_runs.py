"""Find stretches of a text that repeat the same few words, and collapse them.

A run of period ``q`` agrees with itself ``q`` words further on.  For each period
a grid of places, spaced so that no long enough run slips between them, is tested
by comparing two short hashes.  Where they agree, the run's ends follow from how
far the text agrees with its shifted self to the right and to the left.  All grids
of a text hold about ``n log n`` places.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from rarewatch.llm.common_extension import CommonExtension
from rarewatch.llm.words import Words, mix, rolling_values, split_words, texts_without

#: Grid places looked at together.
_PLACES = 1 << 20


def _grids(bounds: np.ndarray, shortest: int, repeats: int, block: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """``(place, period)``: where to look for runs of each text and period."""
    sizes = np.diff(bounds)
    periods = np.where(sizes >= shortest, sizes // repeats, 0)
    text = np.repeat(np.arange(len(sizes)), periods)
    period = np.arange(len(text)) - np.repeat(np.cumsum(periods) - periods, periods) + 1
    spacing = np.maximum(shortest, repeats * period) - period - block + 1
    places = (sizes[text] - period - block) // spacing + 1
    ends = np.cumsum(places)
    first = 0
    while first < len(text):
        last = max(first + 1, int(np.searchsorted(ends, (ends[first - 1] if first else 0) + _PLACES, side="right")))
        count = places[first:last]
        step = np.arange(count.sum()) - np.repeat(np.cumsum(count) - count, count)
        place = np.repeat(bounds[text[first:last]], count) + step * np.repeat(spacing[first:last], count)
        yield place, np.repeat(period[first:last], count)
        first = last


def find_runs(values: np.ndarray, bounds: np.ndarray, shortest: int = 24, repeats: int = 3) -> np.ndarray:
    """Rows ``(start, length, period)`` of all runs, in this order.

    Text ``i`` has the word values ``bounds[i]:bounds[i + 1]``, and places count over
    all texts.  A run is at least ``shortest`` words and ``repeats`` periods long,
    cannot be made longer, and ``period`` is the smallest that it has.
    """
    # A run agrees with its shifted self over ``least`` words or more.
    period = np.arange(1, shortest + 1)
    least = int((np.maximum(shortest, repeats * period) - period).min())
    block = max(1, least // 2)
    marks = rolling_values(values, block)
    hits = [(p[same], q[same]) for p, q in _grids(bounds, shortest, repeats, block) if (same := marks[p] == marks[p + q]).any()]
    if not hits:
        return np.empty((0, 3), dtype=np.int64)
    # A value of its own behind each text keeps agreement within the text.
    text = np.repeat(np.arange(len(bounds) - 1), np.diff(bounds))
    apart = mix(np.arange(len(values) + len(bounds), dtype=np.uint64) + np.uint64(1 << 62))
    apart[np.arange(len(values)) + text + 1] = values
    after, before = CommonExtension(apart), CommonExtension(apart[::-1])
    runs = []
    for place, period in hits:
        shift = text[place] + 1
        right = after.lengths(place + shift, place + period + shift)
        last = len(apart) - place - shift
        left = before.lengths(last, last - period)
        length = left + right + period
        long = length >= np.maximum(shortest, repeats * period)
        runs.append(np.stack([place - left, length, period], axis=1)[long])
    found = np.unique(np.concatenate(runs), axis=0)
    # The multiples of a run's smallest period give the same stretch again.
    new = np.append(True, (found[1:, :2] != found[:-1, :2]).any(axis=1)) if len(found) else np.empty(0, bool)
    found = found[new]
    return found[np.lexsort((found[:, 2], found[:, 0]))]


def _collapsed(words: Words, shortest: int, repeats: int) -> tuple[pa.Array, pa.Array]:
    """The texts without the repeats, and the runs of each."""
    runs = find_runs(words.values(), words.bounds, shortest, repeats)
    start, length, period = runs.T
    change = np.zeros(len(words.start) + 1, dtype=np.int64)
    np.add.at(change, start + period, 1)
    np.add.at(change, start + length, -1)
    text = np.searchsorted(words.bounds, start, side="right") - 1
    fields = pa.StructArray.from_arrays(
        [pa.array(start - words.bounds[text]), pa.array(length), pa.array(period)], names=["start", "length", "period"]
    )
    offsets = np.searchsorted(text, np.arange(len(words) + 1)).astype(np.int32)
    return texts_without(words, np.cumsum(change[:-1]) > 0), pa.ListArray.from_arrays(pa.array(offsets), fields)


def collapse_runs(
    docs: DataFrame, shortest: int = 24, repeats: int = 3, id_col: str = "doc_id", text_col: str = "text"
) -> DataFrame:
    """``(id_col, text, runs)`` for every row: the text with one period left of each
    run, and the runs as ``start``, ``length`` and ``period`` in words, by start.

    Words are what stands between spaces and the control characters 9 to 13, and
    count from 0.  A run is a longest stretch in which words a period apart are
    equal, of at least ``shortest`` words and ``repeats`` (2 or more) periods.  Words behind the
    first period of any run go, with the white space after them.  A null or empty
    text has no runs and stays as it is.  Each input row gives one row, repeated
    rows and null ids included; other columns are ignored.
    """
    id_type = docs.schema[id_col].dataType.simpleString()

    def collapse(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for words in split_words(batch.column(1)):
                given = batch.slice(words.first_row, len(words))
                texts, runs = _collapsed(words, shortest, repeats)
                texts = pc.if_else(given.column(1).is_valid(), texts, pa.scalar(None, pa.string()))
                yield pa.RecordBatch.from_arrays([given.column(0), texts, runs], names=[id_col, "text", "runs"])

    return docs.select(id_col, text_col).mapInArrow(
        collapse, f"`{id_col}` {id_type}, text string, runs array<struct<start: bigint, length: bigint, period: bigint>>"
    )
