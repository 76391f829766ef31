"""Where jobs put the tables and folders they write when no path is given.

Jobs that need a working folder use the shared folder the cluster names in
``spark.checkpoint.dir`` (every executor can reach it), read from the running
session. Each run takes a fresh sub-folder, so runs never collide and nothing
has to be deleted first.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession


def shared_dir(spark: SparkSession) -> str:
    """The session's checkpoint folder; raises when the cluster names none."""
    sc = spark.sparkContext
    found = sc.getCheckpointDir() or sc.getConf().get("spark.checkpoint.dir", None)
    if not found:
        raise RuntimeError(
            "spark.checkpoint.dir is not set: name a folder that every executor can reach"
        )
    return found.rstrip("/")


def job_dir(spark: SparkSession, name: str) -> str:
    """A fresh folder for one run of job ``name`` under the shared folder."""
    return f"{shared_dir(spark)}/basketlens/{name}-{uuid.uuid4().hex}"


def stored(df: DataFrame, name: str, compression: str | None = None) -> DataFrame:
    """Write ``df`` to the cluster's shared folder and read it back.

    Later steps then start from files that any executor can read, so a lost
    executor costs no recomputation of what came before. Whole texts take less
    disk with ``zstd``; by default the session's codec is used.
    """
    path = job_dir(df.sparkSession, name)
    df.write.parquet(path, compression=compression)
    return df.sparkSession.read.schema(df.schema).parquet(path)
