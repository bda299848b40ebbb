import os
import tempfile

from pyspark.sql import functions as F

from retail_analytics.sources.catalog_files import read_catalog_lines
from retail_analytics.sources.tables import read_store_table, write_store_table


def test_store_table_round_trip(spark, small):
    out = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    orders = read_store_table(spark, small, "store_orders")
    write_store_table(orders, out, "store_orders")
    back = read_store_table(spark, out, "store_orders")
    assert back.schema == orders.schema
    assert back.exceptAll(orders).count() == 0 and orders.exceptAll(back).count() == 0


def test_append_adds_rows(spark, small):
    out = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    lines = read_store_table(spark, small, "order_lines")
    write_store_table(lines, out, "order_lines")
    extra = lines.limit(3).withColumn("id", F.col("id") + 10**9)
    write_store_table(extra, out, "order_lines", mode="append")
    assert read_store_table(spark, out, "order_lines").count() == lines.count() + 3


def test_catalog_files(spark):
    folder = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    # Made-up uploads: a normal one, one ending in an empty line, an empty file.
    files = {"a.txt": "K,P1,1\nK,P2,2", "b.txt": "K,P3,3\n", "c.txt": ""}
    for name, text in files.items():
        with open(os.path.join(folder, name), "w", encoding="utf-8") as fh:
            fh.write(text)
    got = sorted(tuple(r) for r in read_catalog_lines(spark, folder).collect())
    assert got == [("a", 0, "K,P1,1"), ("a", 1, "K,P2,2"), ("b", 0, "K,P3,3"), ("b", 1, "")]
