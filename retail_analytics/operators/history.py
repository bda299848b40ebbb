"""Order histories and the courier's delivery queue."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from retail_analytics.operators.search import CATEGORY_NAMES, category_names_per_product
from retail_analytics.store import Store

ORDER_PRODUCTS = T.ArrayType(T.StructType([
    T.StructField("name", T.StringType()),
    T.StructField("price", T.DecimalType(18, 2)),
    T.StructField("quantity", T.LongType()),
    T.StructField("categories", CATEGORY_NAMES),
]))


def order_history(store: Store, email: str | None = None) -> DataFrame:
    """Orders with their products nested: name, price, first quantity, categories.

    A product repeated in an order shows once, with the quantity of its line
    with the lowest id (``min_by`` per order and product, combined map-side).
    Only orders that pass the email filter reach the line join, so one
    customer's history reads their lines, not the whole book.
    """
    orders = store.store_orders
    if email is not None:
        orders = orders.filter(F.col("customer_email") == F.lit(email))
    lines = store.order_lines.select("id", "order_id", "product_id", "quantity")
    if email is not None:
        lines = lines.join(orders.select(F.col("id").alias("order_id")), "order_id", "left_semi")
    first_quantity = lines.groupBy("order_id", "product_id").agg(
        F.min_by("quantity", "id").alias("quantity")
    )
    products = store.products.select(F.col("id").alias("product_id"), "name", "price")
    names = category_names_per_product(store, None if email is None else first_quantity.select("product_id"))
    entries = (
        first_quantity.join(products, "product_id")
        .join(names, "product_id", "left")
        .select(
            "order_id",
            F.struct(
                "name", "price", "quantity",
                F.coalesce("categories", F.array().cast(CATEGORY_NAMES)).alias("categories"),
            ).alias("entry"),
        )
    )
    nested = entries.groupBy("order_id").agg(F.array_sort(F.collect_list("entry")).alias("products"))
    return (
        orders.withColumnRenamed("id", "order_id")
        .join(nested, "order_id", "left")
        .select(
            "order_id", "customer_email", "price", "status", "timestamp",
            F.coalesce("products", F.array().cast(ORDER_PRODUCTS)).alias("products"),
        )
    )


def _history_sql(where: str) -> str:
    return f"""
WITH names AS (
  SELECT pc.product_id, list_sort(list_distinct(list(c.name))) AS categories
  FROM product_categories pc JOIN categories c ON c.id = pc.category_id
  GROUP BY pc.product_id
), firsts AS (
  SELECT order_id, product_id, arg_min(quantity, id) AS quantity
  FROM order_lines GROUP BY order_id, product_id
), entries AS (
  SELECT f.order_id,
         list_sort(list({{'name': p.name, 'price': p.price, 'quantity': f.quantity,
                          'categories': coalesce(n.categories, []::VARCHAR[])}})) AS products
  FROM firsts f JOIN products p ON p.id = f.product_id
  LEFT JOIN names n ON n.product_id = f.product_id
  GROUP BY f.order_id
)
SELECT o.id AS order_id, o.customer_email, o.price, o.status, o.timestamp,
       coalesce(e.products, []) AS products
FROM store_orders o LEFT JOIN entries e ON e.order_id = o.id
WHERE {where}
"""


ORDER_HISTORY_SQL = _history_sql("TRUE")

#: The shop's busiest customer, whose history the customer query lists.
BULK_BUYER_EMAIL = "bulk.buyer@wholesale.test"

CUSTOMER_ORDER_HISTORY_SQL = _history_sql(f"o.customer_email = '{BULK_BUYER_EMAIL}'")


def order_history_by_customer(store: Store) -> DataFrame:
    """One row per customer email with their order histories sorted by order id."""
    history = order_history(store)
    return history.groupBy("customer_email").agg(
        F.count(F.lit(1)).alias("n_orders"),
        F.array_sort(
            F.collect_list(F.struct("order_id", "price", "status", "timestamp", "products"))
        ).alias("orders"),
    )


def orders_to_deliver(store: Store) -> DataFrame:
    """Orders a courier may pick up: status ``CREATED``, paid or not."""
    return store.store_orders.filter(F.col("status") == "CREATED").select(
        "id", F.col("customer_email").alias("email")
    )


ORDERS_TO_DELIVER_SQL = """
SELECT id, customer_email AS email FROM store_orders WHERE status = 'CREATED'
"""
