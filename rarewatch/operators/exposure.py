"""Where cards shopped before they were misused.

Stolen card data comes from somewhere: a merchant where many cards bought something
before their first fraud is a likely source.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def merchant_exposure(rows: DataFrame, label: str = "Class", time_col: str = "Time") -> DataFrame:
    """``(merchant_id, cards, defrauded, share, lift)`` for every merchant where a card
    shopped normally before its first fraud, or shopped normally and has none.

    ``cards`` counts such cards, ``defrauded`` those that had a fraud later, at any
    merchant.  ``share`` is their ratio and ``lift`` compares it with the share of all
    cards counted anywhere, null if none of these had a fraud.  Repeated rows and
    further visits change nothing; labels other than 0 and 1 do not count.

    Visits are reduced to one row per card and merchant before any card's rows meet,
    so neither a busy merchant nor a busy card makes a large group.
    """
    fraud, at = F.col(label) == 1, F.col(time_col)
    visits = rows.where(F.col(label).isin(0, 1)).groupBy("card_id", "merchant_id").agg(
        F.min(F.when(~fraud, at)).alias("normal"), F.min(F.when(fraud, at)).alias("fraud")
    )
    visits = visits.withColumn("fraud", F.min("fraud").over(Window.partitionBy("card_id")))
    counted = visits.where(F.col("normal").isNotNull() & (F.col("fraud").isNull() | (F.col("normal") < F.col("fraud"))))
    of_card = counted.groupBy("card_id").agg(F.max(F.col("fraud").isNotNull().cast("int")).alias("defrauded"))
    overall = of_card.agg(F.avg("defrauded")).scalar()
    return (
        counted.groupBy("merchant_id")
        .agg(F.count(F.lit(1)).alias("cards"), F.count("fraud").alias("defrauded"))
        .withColumn("share", F.col("defrauded") / F.col("cards"))
        .withColumn("lift", F.try_divide(F.col("share"), overall))
    )
