"""Search, history and audit queries over a folder of store tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from retail_analytics import load_store
from retail_analytics.operators import audits, history, search

#: Texts the shop's standard searches look for.
PRODUCT_SEARCH_TEXT = "kettle"
CATEGORY_SEARCH_TEXT = "garden"
COMBINED_SEARCH_NAME = "lamp"
COMBINED_SEARCH_CATEGORY = "tool"

SEARCH_PRODUCTS_SQL = search.search_products_sql(name=PRODUCT_SEARCH_TEXT)
SEARCH_CATEGORIES_SQL = search.search_categories_sql(category=CATEGORY_SEARCH_TEXT)
SEARCH_BY_NAME_AND_CATEGORY_SQL = search.search_sql(
    name=COMBINED_SEARCH_NAME, category=COMBINED_SEARCH_CATEGORY
)


def product_documents(spark: SparkSession, source: str) -> DataFrame:
    """Every product with its sorted category names."""
    return search.product_documents(load_store(spark, source))


def search_products(spark: SparkSession, source: str) -> DataFrame:
    """Products whose name contains the product search text."""
    return search.search_products(load_store(spark, source), name=PRODUCT_SEARCH_TEXT)


def search_categories(spark: SparkSession, source: str) -> DataFrame:
    """Categories whose name contains the category search text."""
    return search.search_categories(load_store(spark, source), category=CATEGORY_SEARCH_TEXT)


def search_by_name_and_category(spark: SparkSession, source: str) -> DataFrame:
    """Products and categories matching both a name and a category text."""
    return search.search(
        load_store(spark, source), name=COMBINED_SEARCH_NAME, category=COMBINED_SEARCH_CATEGORY
    )


def order_history(spark: SparkSession, source: str) -> DataFrame:
    """Every order with its nested products."""
    return history.order_history(load_store(spark, source))


def customer_order_history(spark: SparkSession, source: str) -> DataFrame:
    """The busiest customer's orders with nested products."""
    return history.order_history(load_store(spark, source), email=history.BULK_BUYER_EMAIL)


def orders_to_deliver(spark: SparkSession, source: str) -> DataFrame:
    """Orders couriers may pick up."""
    return history.orders_to_deliver(load_store(spark, source))


def order_total_audit(spark: SparkSession, source: str) -> DataFrame:
    """Orders whose total disagrees with their lines."""
    return audits.order_total_audit(load_store(spark, source))


def escrow_consistency_audit(spark: SparkSession, source: str) -> DataFrame:
    """Orders whose escrow is missing or inconsistent."""
    return audits.escrow_consistency_audit(load_store(spark, source))


def duplicate_product_names(spark: SparkSession, source: str) -> DataFrame:
    """Product names stored more than once, ignoring case."""
    return audits.duplicate_product_names(load_store(spark, source))


def orphan_order_lines(spark: SparkSession, source: str) -> DataFrame:
    """Order lines pointing at a missing order or product."""
    return audits.orphan_order_lines(load_store(spark, source))


def orders_without_user(spark: SparkSession, source: str) -> DataFrame:
    """Orders whose customer is not a stored user."""
    return audits.orders_without_user(load_store(spark, source))
