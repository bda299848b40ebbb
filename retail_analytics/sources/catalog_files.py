"""Catalog uploads as text files: one file per upload, one line per product."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def read_catalog_lines(spark: SparkSession, path: str) -> DataFrame:
    """Read a folder of upload files into ``upload_id, line_no, line``.

    Each file is read whole (``wholetext``), so line numbers are exact and the
    read scales with the number of files; one upload must fit in one task.
    ``upload_id`` is the file name without its extension; lines are split at
    ``\\n`` only, and trailing empty lines are kept.  An empty file yields no
    line.
    """
    files = spark.read.text(path, wholetext=True).select(
        F.regexp_replace(F.col("_metadata.file_name"), r"\.[^.]*$", "").alias("upload_id"),
        "value",
    )
    return files.select(
        "upload_id", F.posexplode(F.split(F.col("value"), "\n", -1)).alias("line_no", "line")
    ).select("upload_id", F.col("line_no").cast("bigint").alias("line_no"), "line")
