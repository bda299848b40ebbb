"""Snapshots of tables: each write goes to a new location and is read back.

Parquet has no multi-table transaction and no in-place merge, so a job never
writes over a path that its own plan (or another reader) may be reading: it
writes a new snapshot folder and returns a DataFrame over what was written.
Reading back also cuts the lineage of long jobs.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame


def write_snapshot(df: DataFrame, path: str) -> DataFrame:
    """Write ``df`` as Parquet to a new ``path`` and return the written rows."""
    df.write.mode("errorifexists").parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def append_rows(df: DataFrame, path: str) -> None:
    """Append new rows to a table folder (adds files; never rewrites old ones)."""
    df.write.mode("append").parquet(path)


def materialize(df: DataFrame) -> DataFrame:
    """Compute ``df`` once into a new folder under the checkpoint folder and
    read it back.

    This cuts lineage like ``checkpoint()`` but computes the input a single
    time (an RDD checkpoint recomputes it to write it) and keeps it on shared
    storage, so losing an executor loses nothing.
    """
    from retail_analytics.session import checkpoint_dir

    spark = df.sparkSession
    path = f"{checkpoint_dir(spark).rstrip('/')}/materialized/{uuid.uuid4().hex}"
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)
