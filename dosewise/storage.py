"""Tables that jobs keep in the shared folder: published ones without a path, and steps of long plans."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession

from dosewise.session import checkpoint_dir


def new_table_path(spark: SparkSession, name: str) -> str:
    """A fresh folder for table ``name`` under the cluster's shared checkpoint folder,
    or under the session's warehouse folder when no checkpoint folder is set.

    Each call names a new folder, so a rerun never overwrites an earlier result.
    """
    base = checkpoint_dir(spark) or spark.conf.get("spark.sql.warehouse.dir")
    return f"{base.rstrip('/')}/tables/{name}-{uuid.uuid4().hex}"


def stored(df: DataFrame, name: str) -> DataFrame:
    """Writes ``df`` as a new Parquet table and reads it back.

    Later steps then start from files that every executor can read, so a lost
    executor costs its own tasks and nothing that was computed before.
    """
    path = new_table_path(df.sparkSession, name)
    df.write.parquet(path, compression="zstd")
    return df.sparkSession.read.schema(df.schema).parquet(path)
