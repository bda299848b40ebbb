"""JSON output: one document per row, or one document for a whole report."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

OPTIONS = {"ignoreNullFields": "false", "timestampNTZFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSS"}


def export_json(df: DataFrame, path: str) -> None:
    """Write one JSON object per row (JSON lines), in parallel part files."""
    df.write.mode("errorifexists").options(**OPTIONS).json(path)


def _export_list(df: DataFrame, item: Column, path: str, key: str, order: list | None) -> None:
    """Write ``{key: [items...]}`` as one file with a line per item.

    One file needs one writing task, but rows pass through it one by one: the
    sort spills to disk, and no row holds the list.
    """
    listed = F.to_json(F.array(item), OPTIONS)
    items = df.select(
        F.lit(1).alias("part"), F.struct(*(order or [F.lit(0)])).alias("place"),
        F.substring(listed, F.lit(2), F.length(listed) - 2).alias("line"),
    )
    frame = df.sparkSession.createDataFrame([(0, f'{{"{key}":['), (2, "]}")], "part int, line string")
    lines = items.unionByName(frame, allowMissingColumns=True).repartition(1).sortWithinPartitions("part", "place")
    # In a single partition these ids count rows; the first item has id 1.
    comma = F.when((F.monotonically_increasing_id() > 1) & (F.col("part") == 1), ",").otherwise("")
    lines.select(F.concat(comma, "line").alias("value")).write.mode("errorifexists").text(path)


def export_document(df: DataFrame, path: str, key: str, order: list | None = None) -> None:
    """Write the rows as one JSON object ``{key: [rows...]}``, sorted by ``order``."""
    _export_list(df, F.struct(*df.columns), path, key, order)


def export_value_list(df: DataFrame, column: str, path: str, key: str, order: list) -> None:
    """Write one JSON object ``{key: [values...]}`` of one column in ``order``."""
    _export_list(df, F.col(column), path, key, order)
