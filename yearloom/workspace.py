"""Where jobs put what they write: the session's shared checkpoint folder.

On a cluster ``spark.checkpoint.dir`` names a folder every executor can reach;
jobs that need scratch space (lineage cuts, zone folders of a trial load) make
a fresh sub-folder there for each run and never delete anything. A session
without such a folder gets one in its warehouse, which all executors share too.
"""

from __future__ import annotations

import uuid

from pyspark.sql import SparkSession


def checkpoint_root(spark: SparkSession) -> str:
    """The session's checkpoint folder, set to one in the warehouse only when unset."""
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if configured:
        return configured
    current = spark.sparkContext.getCheckpointDir()
    if current:
        return current
    spark.sparkContext.setCheckpointDir(f"{spark.conf.get('spark.sql.warehouse.dir').rstrip('/')}/_checkpoints")
    return spark.sparkContext.getCheckpointDir()


def fresh_folder(spark: SparkSession, label: str) -> str:
    """A new, empty folder name under the checkpoint root for one run."""
    return f"{checkpoint_root(spark).rstrip('/')}/{label}-{uuid.uuid4().hex[:12]}"


def fresh_database(spark: SparkSession, label: str) -> str:
    """A new catalog database whose tables live in a fresh folder."""
    name = f"{label}_{uuid.uuid4().hex[:12]}"
    spark.sql(f"CREATE DATABASE {name} LOCATION '{fresh_folder(spark, label)}/warehouse'")
    return name
