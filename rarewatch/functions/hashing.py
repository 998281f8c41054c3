"""Reproducible pseudo-random draws from row keys."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

TWO_TO_32 = 4294967296.0


def unit_hash(key: Column, salt: str | int) -> Column:
    """A uniform value in [0, 1) derived from ``md5('<salt>:' || key)``.

    The first eight hex digits of the digest, read as an unsigned integer,
    divided by 2^32.  The value depends only on the key and the salt, never on
    partitioning or row order, so the same row always draws the same number.
    """
    digest = F.md5(F.concat(F.lit(f"{salt}:"), key.cast("string")))
    return F.conv(F.substring(digest, 1, 8), 16, 10).cast("bigint") / F.lit(TWO_TO_32)
