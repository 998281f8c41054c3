"""Cleaning labelled and unlabelled transactions.

Training preparation runs, in this order: check the label column, cast every
column to its numeric type, drop rows without a usable label, fill missing and
non-finite features with 0.0, keep one copy of rows equal in every column, and
append a row id.  Scoring preparation casts and fills but drops and merges
nothing.

All steps are projections and filters except deduplication, which is one
hash aggregation keyed on every column (partially aggregated before the
shuffle, so repeats within a partition cost nothing to move).
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rarewatch.functions.parsing import finite_or_zero, parse_label, to_double

LABEL_COL = "Class"
ROW_ID_COL = "row_id"
ID_COLS = ("txn_id", "card_id", "merchant_id")


class MissingLabelError(ValueError):
    """Training input lacks the label column."""


def has_label(df: DataFrame, label_col: str = LABEL_COL) -> bool:
    """True when a column is named exactly ``label_col`` (case-sensitive)."""
    return label_col in df.columns


def require_label(df: DataFrame, label_col: str = LABEL_COL) -> None:
    """Raise before any job runs unless a column is named exactly ``label_col``."""
    if not has_label(df, label_col):
        raise MissingLabelError(
            f"training input must contain the label column '{label_col}'; "
            f"found columns {df.columns}"
        )


def feature_columns(
    columns: Sequence[str],
    label_col: str = LABEL_COL,
    id_cols: Sequence[str] = ID_COLS,
    passthrough: Sequence[str] = (),
) -> list[str]:
    """Predictors: every column but the label, ids, passthrough columns and the
    row id, in input order."""
    skip = {label_col, ROW_ID_COL, *id_cols, *passthrough}
    return [c for c in columns if c not in skip]


def cast_numeric(
    df: DataFrame,
    label_col: str = LABEL_COL,
    id_cols: Sequence[str] = ID_COLS,
    passthrough: Sequence[str] = (),
) -> DataFrame:
    """Give every column its numeric type, keeping names and order.

    Ids and passthrough columns are unchanged; the label becomes int through
    :func:`parse_label`; every other column becomes double (text parsed,
    booleans 0/1, timestamps epoch seconds).  Values are not filled: null, NaN
    and infinities survive.
    """
    keep = set(id_cols) | set(passthrough)
    cols = []
    for field in df.schema.fields:
        name = field.name
        c = F.col(f"`{name}`")
        if name in keep:
            cols.append(c)
        elif name == label_col:
            cols.append(parse_label(c).alias(name))
        else:
            cols.append(to_double(c, field.dataType.simpleString()).alias(name))
    return df.select(*cols)


def drop_unlabelled(df: DataFrame, label_col: str = LABEL_COL) -> DataFrame:
    """Drop rows whose parsed label is null; every other label stays."""
    return df.where(F.col(label_col).isNotNull())


def fill_features(df: DataFrame, features: Sequence[str]) -> DataFrame:
    """Replace null, NaN and +/-infinity in the features by 0.0.

    Spark's ``na.fill`` leaves infinities alone and the forest refuses them,
    so one projection handles all three.  Applying it twice changes nothing.
    """
    fset = set(features)
    return df.select(
        *[finite_or_zero(F.col(c)).alias(c) if c in fset else F.col(c) for c in df.columns]
    )


def dedup_rows(df: DataFrame) -> DataFrame:
    """Keep one copy of rows equal in every column (ids and label included)."""
    return df.dropDuplicates()


def add_row_id(df: DataFrame, name: str = ROW_ID_COL) -> DataFrame:
    """Append a unique 64-bit id.

    The id encodes partition and position, so it is unique without a shuffle
    but depends on the layout; it is carried along, never used as a key.
    """
    return df.withColumn(name, F.monotonically_increasing_id())


def prepare_training_rows(
    raw: DataFrame,
    label_col: str = LABEL_COL,
    id_cols: Sequence[str] = ID_COLS,
    with_row_id: bool = True,
) -> DataFrame:
    """Raw labelled transactions to the clean, deduplicated training table."""
    require_label(raw, label_col)
    cast = cast_numeric(raw, label_col, id_cols)
    features = feature_columns(cast.columns, label_col, id_cols)
    clean = dedup_rows(fill_features(drop_unlabelled(cast, label_col), features))
    return add_row_id(clean) if with_row_id else clean


def prepare_scoring_rows(
    raw: DataFrame,
    label_col: str = LABEL_COL,
    id_cols: Sequence[str] = ID_COLS,
    passthrough: Sequence[str] = ("received_at", "device_info"),
    features: Sequence[str] | None = None,
    with_row_id: bool = True,
) -> DataFrame:
    """Clean rows for scoring: cast and fill, never drop or merge a row.

    The label, when present, is parsed but may stay null.  ``features`` limits
    filling to the model's predictors; by default every non-id,
    non-passthrough column is one.  Streams take ``with_row_id=False``:
    a position-based id is not defined on an unbounded input.
    """
    passthrough = [c for c in passthrough if c in raw.columns]
    cast = cast_numeric(raw, label_col, id_cols, passthrough)
    if features is None:
        features = feature_columns(cast.columns, label_col, id_cols, passthrough)
    filled = fill_features(cast, features)
    return add_row_id(filled) if with_row_id else filled


def rebalance(df: DataFrame, n: int) -> DataFrame:
    """Spread rows round-robin over ``n`` partitions; zero or less leaves the
    layout alone."""
    return df.repartition(n) if n and n > 0 else df
