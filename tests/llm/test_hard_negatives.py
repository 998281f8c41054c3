"""Hard negatives against a plain sort of every anchor's scores."""

from __future__ import annotations

import math
import random

import pytest
from pyspark.sql import SparkSession

from rarewatch.llm.hard_negatives import MiningSettings, hard_negatives

SCHEMA = "vec_id bigint, label int, embedding array<double>, id string, score int"


def vectors(spark: SparkSession, rows: list[tuple]):
    return spark.createDataFrame([(*r, "x", 1) for r in rows], SCHEMA)


def plain(rows: list[tuple], settings: MiningSettings) -> list[tuple]:
    whole = {i: (label, [math.floor(settings.scale * x) for x in v]) for i, label, v in rows}
    out = []
    for anchor, (label, vector) in whole.items():
        if anchor % 5:
            continue
        scored = sorted((-sum(a * b for a, b in zip(vector, v, strict=False)), i, own) for i, (own, v) in whole.items() if i != anchor)
        for positive, i, _ in [s for s in scored if s[2] == label][: settings.positives]:
            fit = [s for s in scored if s[2] != label and settings.least * -positive <= 100 * -s[0] <= settings.most * -positive]
            out += [(anchor, i, k + 1, j, -positive, -n) for k, (n, j, _) in enumerate(fit[: settings.negatives])]
    return sorted(out)


@pytest.mark.parametrize("anchor_block", [20_000, 7])
def test_negatives_equal_a_plain_sort(spark, anchor_block):
    draw = random.Random(anchor_block)
    # Whole components give many ties, and zero scores too; a third are copies.
    rows = [(i, draw.randrange(3), [draw.randrange(-2, 4) / 256 for _ in range(6)]) for i in range(300)]
    rows += [(i, i % 3, rows[0][2]) for i in range(300, 450)] + [(450, 1, [3 / 256]), (455, 9, [1.0] * 6)]
    settings = MiningSettings(anchor_block=anchor_block)
    found = hard_negatives(vectors(spark, rows).repartition(5), "id % 5 = 0", settings).collect()
    assert sorted(tuple(r) for r in found) == plain(rows, settings)


def test_rows_that_take_no_part(spark):
    near = [(0, 1, [1.0, 0.0]), (1, 1, [1.0, 0.1]), (2, 2, [0.8, 0.0])]
    nan, inf = float("nan"), float("inf")
    odd = [(3, None, [0.8, 0.0]), (4, 2, None), (None, 2, [0.8, 0.0]), (6, 2, [nan, 1.0]), (7, 2, [0.8, inf]), (8, 2, [0.8, None]), (9, 2, [1e300, 0.0])]
    found = hard_negatives(vectors(spark, near + near + odd), "id = 0").collect()
    assert [tuple(r) for r in found] == [(0, 1, 1, 2, 65536, 256 * 204)]
    assert hard_negatives(vectors(spark, []), "id = 0").isEmpty()
    assert hard_negatives(vectors(spark, near), "id = 5").isEmpty()
