"""Merging products and categories that are stored more than once under one name."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from retail_analytics.functions.text import fold
from retail_analytics.store import Store


def replaced_ids(rows: DataFrame) -> DataFrame:
    """``removed_id, kept_id``: the lowest id per name (ignoring case) stays."""
    name = fold(F.col("name"))
    kept = rows.groupBy(name.alias("folded")).agg(F.min("id").alias("kept_id"), F.count(F.lit(1)).alias("n"))
    return (
        rows.select(F.col("id").alias("removed_id"), name.alias("folded"))
        .join(kept.filter(F.col("n") > 1), "folded").filter(F.col("removed_id") != F.col("kept_id"))
        .select("removed_id", "kept_id")
    )


def _moved(rows: DataFrame, column: str, replaced: DataFrame) -> DataFrame:
    """``rows`` with removed ids in ``column`` replaced by those that stay."""
    names = rows.columns
    return rows.join(replaced.withColumnRenamed("removed_id", column), column, "left").withColumn(
        column, F.coalesce("kept_id", column)).select(*names)


def merge_catalog(store: Store, products: DataFrame, categories: DataFrame) -> Store:
    """The store after merging, given the replaced ids of both tables.

    Order lines keep their id, order and quantity.  Of links that come to join the
    same product and category, the one with the lowest id stays.
    """
    links = _moved(_moved(store.product_categories, "product_id", products), "category_id", categories)
    gone = lambda replaced: replaced.select(F.col("removed_id").alias("id"))
    return store.with_tables(
        products=store.products.join(gone(products), "id", "left_anti"),
        categories=store.categories.join(gone(categories), "id", "left_anti"),
        product_categories=links.groupBy("product_id", "category_id").agg(F.min("id").alias("id")).select(
            "id", "product_id", "category_id"),
        order_lines=_moved(store.order_lines, "product_id", products),
    )


def merge_report(store: Store, products: DataFrame, categories: DataFrame) -> DataFrame:
    """One row per removed id: what pointed at it in ``store``, the state before merging."""
    def pointing(rows: DataFrame, column: str, replaced: DataFrame, name: str) -> DataFrame:
        removed = replaced.select(F.col("removed_id").alias(column))
        return rows.select(column).join(removed, column, "left_semi").groupBy(F.col(column).alias("removed_id")).agg(
            F.count(F.lit(1)).alias(name))

    def report(kind: str, replaced: DataFrame, column: str) -> DataFrame:
        return replaced.join(pointing(store.product_categories, column, replaced, "n_links"), "removed_id", "left").select(
            F.lit(kind).alias("kind"), "removed_id", "kept_id", F.coalesce("n_links", F.lit(0)).alias("n_links"))

    both = report("product", products, "product_id").withColumn("product", F.col("removed_id")).unionByName(
        report("category", categories, "category_id").withColumn("product", F.lit(None).cast("bigint")))
    lines = pointing(store.order_lines, "product_id", products, "n_lines").withColumnRenamed("removed_id", "product")
    return both.join(lines, "product", "left").select(
        "kind", "removed_id", "kept_id", F.coalesce("n_lines", F.lit(0)).alias("n_lines"), "n_links")


CATALOG_MERGE_SQL = """
WITH named AS (
  SELECT 'product' AS kind, id, lower(name) AS folded FROM products
  UNION ALL SELECT 'category', id, lower(name) FROM categories
), replaced AS (
  SELECT kind, id AS removed_id, min(id) OVER (PARTITION BY kind, folded) AS kept_id FROM named
  QUALIFY removed_id <> kept_id
)
SELECT r.*,
       (SELECT count(*) FROM order_lines l WHERE r.kind = 'product' AND l.product_id = r.removed_id) AS n_lines,
       (SELECT count(*) FROM product_categories c
        WHERE r.removed_id = CASE r.kind WHEN 'product' THEN c.product_id ELSE c.category_id END) AS n_links
FROM replaced r
"""
