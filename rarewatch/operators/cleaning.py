"""What cleaning replaces or drops: values that are no usable number, by kind."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rarewatch.functions.parsing import INFINITY, parse_label, to_double
from rarewatch.operators.prepare import LABEL_COL

KINDS = ("missing", "not_a_number", "infinite", "unreadable")


def value_kinds(c: Column, data_type: str) -> dict[str, Column]:
    """Conditions that sort a value without a finite number into one of four kinds."""
    number = to_double(c, data_type)
    return {
        "missing": c.isNull(),
        "not_a_number": F.isnan(number),
        "infinite": F.abs(number) == F.lit(INFINITY),
        "unreadable": c.isNotNull() & number.isNull(),
    }


def unusable_values(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """One row per column: ``rows`` and how many of its values are of each kind.

    One pass over the table, whatever the number of columns.
    """
    types = dict(df.dtypes)
    counts = df.agg(
        F.count(F.lit(1)).alias("rows"),
        *[
            F.count_if(condition).alias(f"{kind}_{i}")
            for i, c in enumerate(columns)
            for kind, condition in value_kinds(F.col(f"`{c}`"), types[c]).items()
        ],
    )
    return counts.select(F.inline(F.array(*[
        F.struct(F.lit(c).alias("column_name"), F.col("rows"), *[F.col(f"{kind}_{i}").alias(kind) for kind in KINDS])
        for i, c in enumerate(columns)
    ])))


def rejected_rows(raw: DataFrame, label_col: str = LABEL_COL) -> DataFrame:
    """The rows that training leaves out for want of a usable label, as they came."""
    return raw.where(parse_label(F.col(label_col)).isNull())
