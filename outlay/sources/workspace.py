"""Where jobs keep the tables they write.

Tables and checkpoints live below the shared folder that the cluster names
in ``spark.checkpoint.dir``. Only a local session without that setting gets
a private folder of its own, so laptops and tests work without setup.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession


def shared_root(spark: SparkSession) -> str:
    """The cluster's shared checkpoint folder, set up for local sessions if unset."""
    sc = spark.sparkContext
    configured = sc.getConf().get("spark.checkpoint.dir", None)
    if configured:
        return configured.rstrip("/")
    current = sc.getCheckpointDir()
    if current:
        return current.rstrip("/")
    if not sc.master.startswith("local"):
        raise RuntimeError(
            "spark.checkpoint.dir is not set; jobs need a folder that every "
            "executor can reach"
        )
    local = tempfile.mkdtemp(prefix="outlay-")
    sc.setCheckpointDir(local)
    return local


def new_workspace(spark: SparkSession, label: str) -> str:
    """A fresh folder below the shared root for one run of a job."""
    return f"{shared_root(spark)}/outlay/{label}-{uuid.uuid4().hex[:12]}"


def stored_lookup(df: DataFrame, label: str) -> DataFrame:
    """``df`` as a stored table, for the small side of a join with many rows.

    Spark knows the size of a stored table when it plans, and broadcasts it if
    it is small. The size of an aggregate is only guessed from its input, so
    the many rows would be shuffled first.
    """
    path = f"{new_workspace(df.sparkSession, label)}/{label}"
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
