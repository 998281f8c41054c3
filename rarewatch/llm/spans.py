"""Columns that summarise the marked spans of a text.

A span is ``struct<kind: string, start: bigint, end: bigint>``; offsets count
code points and the end is exclusive.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

SPAN_TYPE = "array<struct<kind: string, start: bigint, end: bigint>>"


def count_kind(spans: Column, kind: str) -> Column:
    return F.size(F.filter(spans, lambda s: s["kind"] == kind)).cast("bigint")


def listed(spans: Column, kinds: Sequence[str]) -> Column:
    """``kind:start:end`` of the spans of ``kinds``, by start and then in the
    order of ``kinds``, joined by commas."""
    order = F.array(*map(F.lit, kinds))
    keyed = F.transform(
        F.filter(spans, lambda s: F.array_contains(order, s["kind"])),
        lambda s: F.struct(s["start"], F.array_position(order, s["kind"]).alias("place"), s["end"], s["kind"]),
    )
    return F.array_join(
        F.transform(F.array_sort(keyed), lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ","
    )
