"""The shared working folder for model files, reports and stream state.

Jobs write only below the folder named by ``spark.checkpoint.dir`` (the
cluster's shared checkpoint location), so executors on any host can read what
another wrote.  Where a local session names none, a fresh folder is made and
registered as the checkpoint directory; a cluster has to name one.
"""

from __future__ import annotations

import hashlib
import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession

_SUBFOLDER = "rarewatch"


def checkpoint_root(spark: SparkSession) -> str:
    """The session's checkpoint folder, registering a fresh one if unset."""
    root = spark.sparkContext.getConf().get("spark.checkpoint.dir", None)
    if not root:
        root = spark.sparkContext.getCheckpointDir()
    if not root:
        if not spark.sparkContext.master.startswith("local"):
            raise ValueError("set spark.checkpoint.dir to a folder that all executors share")
        root = tempfile.mkdtemp(prefix="rarewatch-checkpoint-")
        spark.sparkContext.setCheckpointDir(root)
    return root.rstrip("/")


def workspace_path(spark: SparkSession, *parts: str) -> str:
    """A path below the shared working folder."""
    return "/".join([checkpoint_root(spark), _SUBFOLDER, *parts])


def fresh_path(spark: SparkSession, *parts: str) -> str:
    """A new, unused path below the working folder, for one run's output."""
    return workspace_path(spark, *parts, uuid.uuid4().hex[:12])


def data_key(*values: object) -> str:
    """A short stable key for a data folder and parameters, used to name
    outputs that belong to that input."""
    text = "\x1f".join(str(v) for v in values)
    return hashlib.sha1(text.encode("utf-8")).hexdigest()[:12]


def stored(df: DataFrame, *parts: str) -> DataFrame:
    """``df`` written to a fresh path below the working folder and read back, for results
    that several later steps read."""
    path = fresh_path(df.sparkSession, "out", *parts)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
