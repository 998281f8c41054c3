"""One alert per suspicious transaction, however often it is sent again.

The stream keeps one flag per alerted transaction in its state store, without a
time limit, so a transaction that comes back after weeks stays quiet.  The state is
part of the checkpoint: a restarted stream knows every alert it gave, and the file
sink's log makes each batch of alerts land exactly once.  Only flagged rows reach
the state, so it grows with the alerts, not with the feed.  For very many alerts
set ``spark.sql.streaming.stateStore.providerClass`` to the RocksDB provider, which
keeps them on disk.
"""

from __future__ import annotations

from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout
from pyspark.sql.types import StructType

from rarewatch.operators import forest as forests
from rarewatch.streaming.scoring import feed_stream, scored_stream

ALERT_SCHEMA = "txn_id bigint, alerted_at timestamp_ntz, p1 double"


def first_alerts(flagged: DataFrame) -> DataFrame:
    """``(txn_id, alerted_at, p1)``: the earliest flagged row of every transaction that
    had no alert before.

    ``flagged`` is a stream with ``txn_id``, ``received_at`` and ``p1``.  All its rows of
    one transaction in a batch are seen together, so their order does not matter.
    """

    def alert(key: tuple, rows: Iterator[pd.DataFrame], state: GroupState) -> Iterator[pd.DataFrame]:
        first = min((part.loc[part["received_at"].idxmin()] for part in rows), key=lambda row: row["received_at"])
        if not state.exists:
            state.update((True,))
            yield pd.DataFrame({"txn_id": [key[0]], "alerted_at": [first["received_at"]], "p1": [first["p1"]]})

    return flagged.groupBy("txn_id").applyInPandasWithState(
        alert, ALERT_SCHEMA, "alerted boolean", "append", GroupStateTimeout.NoTimeout
    )


def alert_stream(spark: SparkSession, feed_path: str, schema: StructType, forest: forests.Forest,
                 output: str, checkpoint: str, bytes_per_batch: str | None = None, available_now: bool = True):
    """Start the alert stream, which appends to the Parquet table ``output``, and return
    the running query.  A ``checkpoint`` used before resumes where it stopped."""
    scored = scored_stream(feed_stream(spark, feed_path, schema, bytes_per_batch), forest)
    flagged = scored.where("predict = 1").select("txn_id", "received_at", "p1")
    writer = (
        first_alerts(flagged).writeStream.format("parquet")
        .option("checkpointLocation", checkpoint)
        .outputMode("append")
    )
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="10 seconds")
    return writer.start(output)
