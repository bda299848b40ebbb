"""Scans of stored tables and raw inputs, cast to their declared schemas."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from retail_analytics.schemas import ALL_TABLES
from retail_analytics.store import Store


def conform(df: DataFrame, table: str) -> DataFrame:
    """Select the declared columns of ``table`` in order, cast to their types.

    Casting is checked (``try_cast``) so a value that does not fit becomes
    null instead of failing the scan; ``store_table_check`` reports such rows.
    """
    schema = ALL_TABLES[table]
    cols = []
    for field in schema.fields:
        if field.name not in df.columns:
            raise ValueError(f"{table} has no column {field.name}")
        if df.schema[field.name].dataType == field.dataType:
            cols.append(F.col(field.name))
        else:
            cols.append(F.col(field.name).try_cast(field.dataType).alias(field.name))
    return df.select(*cols)


def read_table(spark: SparkSession, source: str, table: str) -> DataFrame:
    """Read ``table`` from a folder holding ``<table>.parquet``."""
    return conform(spark.read.parquet(f"{source.rstrip('/')}/{table}.parquet"), table)


def read_store_table(
    spark: SparkSession,
    source: str,
    table: str,
    *,
    jdbc_properties: dict | None = None,
    num_partitions: int | None = None,
) -> DataFrame:
    """Scan one stored table with its declared schema.

    ``source`` is a folder of Parquet files or a ``jdbc:`` URL.  A JDBC scan is
    split into ``num_partitions`` ranges of the key column so that the
    database is read by many tasks in parallel instead of one.
    """
    if not source.startswith("jdbc:"):
        return read_table(spark, source, table)
    props = dict(jdbc_properties or {})
    key = "order_id" if table == "escrows" else "id"
    bounds = (
        spark.read.jdbc(source, f"(SELECT MIN({key}) AS lo, MAX({key}) AS hi FROM {table}) b",
                        properties=props)
        .first()
    )
    lo, hi = (bounds[0], bounds[1]) if bounds is not None else (None, None)
    if lo is None or hi is None:
        df = spark.read.jdbc(source, table, properties=props)
    else:
        n = num_partitions or int(spark.conf.get("spark.sql.shuffle.partitions", "200"))
        df = spark.read.jdbc(
            source, table, column=key, lowerBound=int(lo), upperBound=int(hi) + 1,
            numPartitions=max(1, n), properties=props,
        )
    df = df.toDF(*[c.lower() for c in df.columns])
    return conform(df, table)


def write_store_table(
    df: DataFrame,
    target: str,
    table: str,
    mode: str = "errorifexists",
    *,
    jdbc_properties: dict | None = None,
) -> None:
    """Persist rows of a stored table with its declared schema.

    ``target`` is a folder (the table goes to ``<target>/<table>.parquet``)
    or a ``jdbc:`` URL.  The default mode refuses to replace existing data:
    new snapshots go to new folders, and new rows are added with
    ``mode="append"``, which only adds files or inserts rows.
    """
    rows = conform(df, table)
    if target.startswith("jdbc:"):
        rows.write.mode(mode).jdbc(target, table, properties=dict(jdbc_properties or {}))
    else:
        rows.write.mode(mode).parquet(f"{target.rstrip('/')}/{table}.parquet")


def write_extended(store: Store, target: str, **new_rows: DataFrame) -> None:
    """Write each named table of ``store`` to ``target`` with its old and new rows.

    The tables being read are left as they are; ``target`` can be opened as a store.
    """
    for table, rows in new_rows.items():
        write_store_table(getattr(store, table).unionByName(conform(rows, table)), target, table)
