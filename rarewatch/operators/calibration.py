"""Turn scores into probabilities that hold in practice (isotonic regression).

The fit is the rising step function closest to the labels.  Neighbouring scores whose
fraud rates fall are pooled until the rates rise.  Pooling a stretch of scores on its
own never pools too much, so ranges of scores are pooled in parallel and only what is
left of them is pooled again for the whole model.  That is little: steps with different
rates over ``n`` rows number about ``n`` to the power of 2/3 at the most.
"""

from __future__ import annotations

from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rarewatch.operators.curve import range_of, score_counts

_STEP = ["model_id", "start", "n", "frauds"]


def _pool(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Steps of rising fraud rate from rows in order of model and score."""
    steps: list[tuple[int, float, int, int]] = []
    for frame in frames:
        for model, start, n, frauds in frame.itertuples(index=False):
            if steps and steps[-1][0] != model:
                yield pd.DataFrame(steps, columns=_STEP)
                steps = []
            # Whole products compare two rates exactly.
            while steps and int(steps[-1][3]) * int(n) >= int(frauds) * int(steps[-1][2]):
                _, start, more, more_frauds = steps.pop()
                n, frauds = n + more, frauds + more_frauds
            steps.append((model, start, n, frauds))
    if steps:
        yield pd.DataFrame(steps, columns=_STEP)


def calibration_steps(labelled: DataFrame, label: str = "Class") -> DataFrame:
    """``(model_id, start, n, frauds)``: from the score ``start`` on, ``frauds`` of ``n``
    rows are fraud.  ``labelled`` has ``model_id``, ``p1`` and a label of 0 or 1."""
    points = score_counts(labelled, ["model_id"], label=label).select(
        "model_id", F.col("threshold").alias("start"), (F.col("a") + F.col("b")).alias("n"), F.col("a").alias("frauds")
    )
    schema = points.schema
    in_ranges = points.repartitionByRange("model_id", "start").sortWithinPartitions("model_id", "start")
    pooled = in_ranges.mapInPandas(_pool, schema)
    return pooled.repartition("model_id").sortWithinPartitions("model_id", "start").mapInPandas(_pool, schema)


def calibrate(scores: DataFrame, steps: DataFrame) -> DataFrame:
    """``scores`` with ``probability``, the fraud rate of the last step that starts at or
    below ``p1``, or of the first one for lower scores; null for models without steps."""
    # From the highest start down, so that the starts above a score come first.
    step = F.struct((-F.col("start")).alias("start"), (F.col("frauds") / F.col("n")).alias("rate"))
    of_model = steps.groupBy("model_id").agg(F.sort_array(F.collect_list(step)).alias("steps")).select(
        "model_id", F.col("steps.start").alias("starts"), F.col("steps.rate").alias("rates")
    )
    above = range_of(F.col("starts"), -F.col("p1"), 2**30)
    rate = F.get("rates", F.least(above, F.size("rates") - 1))
    return scores.join(of_model, "model_id", "left").select(*scores.columns, rate.alias("probability"))
