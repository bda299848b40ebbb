"""Dense, stable numbering of rows without funnelling them through one task.

New products, orders, lines, links and users get ids "largest stored id plus
rank in input order".  A window with no partition would move every row into a
single task, so numbering here uses a distributed sort instead: rows are range
partitioned and sorted, each row takes a within-partition position from
``monotonically_increasing_id`` (partition index in the high bits), the sorted
result is checkpointed so the positions can never change on recomputation, and
per-partition row counts (one row per partition, a proven small table) give
each partition its starting offset.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from retail_analytics.sources.snapshots import materialize

_LOW_BITS = (1 << 33) - 1


def with_ordinal(df: DataFrame, order: list[Column | str], name: str = "ordinal") -> DataFrame:
    """Add ``name``: the 1-based position of each row in ``order``.

    ``order`` must be unique per row, so the numbering is deterministic.
    """
    cols = df.columns
    frozen = materialize(df.orderBy(*order).withColumn("_seq_mid", F.monotonically_increasing_id()))
    part = F.shiftright(F.col("_seq_mid"), 33)
    offsets = (
        frozen.groupBy(part.alias("_seq_part"))
        .agg(F.count(F.lit(1)).alias("_seq_n"))
        .withColumn(
            "_seq_offset",
            F.coalesce(
                F.sum("_seq_n").over(
                    Window.orderBy("_seq_part").rowsBetween(Window.unboundedPreceding, -1)
                ),
                F.lit(0),
            ),
        )
        .select("_seq_part", "_seq_offset")
    )
    # One row per shuffle partition: its size is bounded by the partition count.
    return (
        frozen.join(F.broadcast(offsets), part == F.col("_seq_part"))
        .select(
            *cols,
            (F.col("_seq_offset") + (F.col("_seq_mid").bitwiseAND(F.lit(_LOW_BITS))) + 1)
            .cast("bigint")
            .alias(name),
        )
    )


def with_new_ids(
    df: DataFrame, order: list[Column | str], base: Column | int, name: str = "id"
) -> DataFrame:
    """Number rows ``base + 1, base + 2, ...`` in ``order``."""
    base_col = base if isinstance(base, Column) else F.lit(base)
    return with_ordinal(df, order, "_new_ordinal").withColumn(
        name, (base_col + F.col("_new_ordinal")).cast("bigint")
    ).drop("_new_ordinal")


def max_id(df: DataFrame, col: str = "id") -> int:
    """Largest value of ``col`` (0 for an empty table), as a Python scalar."""
    row = df.agg(F.max(col).alias("m")).first()
    return int(row["m"]) if row is not None and row["m"] is not None else 0


def running_sum(df: DataFrame, key: list[str], order: list[str], value: str, name: str) -> DataFrame:
    """Add ``name``: per ``key``, the sum of ``value`` up to and including each row in
    ``order``, which must be unique within a key.

    Rows are dealt out by ranges of key and order, so a key that holds many rows spans
    several tasks.  Each task sums up its own rows; one total per key and task carries
    the sums on.
    """
    parts = materialize(df.repartitionByRange(*key, *order).withColumn("_part", F.spark_partition_id()))
    totals = parts.groupBy(*key, "_part").agg(F.sum(value).alias("_total"))
    before = Window.partitionBy(*key).orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    carried = totals.select(*key, "_part", F.coalesce(F.sum("_total").over(before), F.lit(0)).alias("_carried"))
    within = Window.partitionBy(*key, "_part").orderBy(*order).rowsBetween(Window.unboundedPreceding, 0)
    return parts.withColumn("_within", F.sum(value).over(within)).join(carried, [*key, "_part"]).select(
        *df.columns, (F.col("_within") + F.col("_carried")).alias(name))
