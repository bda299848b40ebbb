"""Consistency audits of the stored tables.

Each audit returns only the offending rows, so a clean store gives an empty
result.  They use joins on unique keys and per-key aggregations only.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from retail_analytics.functions.text import fold
from retail_analytics.store import Store


def order_total_audit(store: Store) -> DataFrame:
    """Orders whose stored total differs from their lines at current prices.

    Lines whose product is missing add nothing and are counted in
    ``missing_lines``; such orders are reported too.  ``recomputed`` is null where
    the sum does not fit a price.
    """
    products = store.products.select(F.col("id").alias("product_id"), F.col("price").alias("unit"))
    per_order = (
        store.order_lines.select("order_id", "product_id", "quantity")
        .join(products, "product_id", "left")
        .groupBy("order_id")
        .agg(
            F.sum(F.col("unit") * F.col("quantity")).alias("recomputed"),
            F.count_if(F.col("unit").isNull()).alias("missing_lines"),
        )
    )
    return (
        store.store_orders.select(F.col("id").alias("order_id"), "price")
        .join(per_order, "order_id", "left")
        .select(
            "order_id", "price",
            F.coalesce(F.col("recomputed"), F.lit(0)).try_cast("decimal(18,2)").alias("recomputed"),
            F.coalesce(F.col("missing_lines"), F.lit(0)).cast("bigint").alias("missing_lines"),
        )
        .filter(~F.col("recomputed").eqNullSafe(F.col("price")) | (F.col("missing_lines") > 0))
    )


ORDER_TOTAL_AUDIT_SQL = """
WITH per_order AS (
  SELECT l.order_id, SUM(p.price * l.quantity) AS recomputed,
         COUNT(*) FILTER (WHERE p.id IS NULL) AS missing_lines
  FROM order_lines l LEFT JOIN products p ON p.id = l.product_id
  GROUP BY l.order_id
)
SELECT o.id AS order_id, o.price,
       CAST(coalesce(x.recomputed, 0) AS DECIMAL(18,2)) AS recomputed,
       CAST(coalesce(x.missing_lines, 0) AS BIGINT) AS missing_lines
FROM store_orders o LEFT JOIN per_order x ON x.order_id = o.id
WHERE coalesce(x.recomputed, 0) <> o.price OR coalesce(x.missing_lines, 0) > 0
"""

#: Status and escrow state pairs that a correctly run order can be in.
VALID_PAIRS = (
    ("CREATED", "CREATED"),
    ("CREATED", "PAID"),
    ("PENDING", "PICKED_UP"),
    ("COMPLETE", "COMPLETE"),
)


def escrow_consistency_audit(store: Store) -> DataFrame:
    """Orders whose escrow is missing or disagrees with status, total or courier.

    ``pair`` and ``cost`` are judged when both rows exist and ``courier``
    when the escrow exists; a missing side is reported as ``no_escrow`` or
    ``no_order``.
    """
    orders = store.store_orders.select(
        F.col("id").alias("order_id"), "status", "price", F.lit(True).alias("_has_order")
    )
    escrows = store.escrows.select(
        "order_id", "state", "cost", "courier", F.lit(True).alias("_has_escrow")
    )
    joined = orders.join(escrows, "order_id", "full_outer")
    has_order = F.col("_has_order").isNotNull()
    has_escrow = F.col("_has_escrow").isNotNull()
    both = has_order & has_escrow
    valid_pair = F.lit(False)
    for status, state in VALID_PAIRS:
        valid_pair = valid_pair | ((F.col("status") == status) & (F.col("state") == state))
    courier_due = F.col("state").isin("PICKED_UP", "COMPLETE")
    courier_forbidden = F.col("state").isin("CREATED", "PAID")
    courier_bad = (courier_due & F.col("courier").isNull()) | (
        courier_forbidden & F.col("courier").isNotNull()
    )
    issues = F.array_compact(F.array(
        F.when(~has_escrow, F.lit("no_escrow")),
        F.when(~has_order, F.lit("no_order")),
        F.when(both & ~F.coalesce(valid_pair, F.lit(False)), F.lit("pair")),
        F.when(both & ~F.col("cost").eqNullSafe(F.floor("price").cast("bigint")), F.lit("cost")),
        F.when(has_escrow & F.coalesce(courier_bad, F.lit(False)), F.lit("courier")),
    ))
    return (
        joined.select("order_id", "status", "state", issues.alias("issues"))
        .filter(F.size("issues") > 0)
    )


ESCROW_CONSISTENCY_AUDIT_SQL = """
WITH j AS (
  SELECT coalesce(o.id, e.order_id) AS order_id, o.status, e.state, o.price, e.cost, e.courier,
         o.id IS NOT NULL AS has_order, e.order_id IS NOT NULL AS has_escrow
  FROM store_orders o FULL OUTER JOIN escrows e ON e.order_id = o.id
), flagged AS (
  SELECT order_id, status, state, list_filter([
    CASE WHEN NOT has_escrow THEN 'no_escrow' END,
    CASE WHEN NOT has_order THEN 'no_order' END,
    CASE WHEN has_order AND has_escrow AND NOT coalesce(
      (status = 'CREATED' AND state = 'CREATED') OR (status = 'CREATED' AND state = 'PAID') OR
      (status = 'PENDING' AND state = 'PICKED_UP') OR (status = 'COMPLETE' AND state = 'COMPLETE'),
      FALSE) THEN 'pair' END,
    CASE WHEN has_order AND has_escrow AND cost IS DISTINCT FROM CAST(floor(price) AS BIGINT) THEN 'cost' END,
    CASE WHEN has_escrow AND coalesce(
      (state IN ('PICKED_UP', 'COMPLETE') AND courier IS NULL) OR
      (state IN ('CREATED', 'PAID') AND courier IS NOT NULL), FALSE) THEN 'courier' END
  ], lambda x: x IS NOT NULL) AS issues
  FROM j
)
SELECT * FROM flagged WHERE len(issues) > 0
"""


def duplicate_product_names(store: Store) -> DataFrame:
    """Product names stored more than once ignoring case, with ids and spellings."""
    return (
        store.products.groupBy(fold(F.col("name")).alias("folded_name"))
        .agg(
            F.count(F.lit(1)).alias("n"),
            F.array_sort(F.collect_list("id")).alias("ids"),
            F.array_sort(F.collect_set("name")).alias("spellings"),
        )
        .filter(F.col("n") >= 2)
    )


DUPLICATE_PRODUCT_NAMES_SQL = """
SELECT lower(name) AS folded_name, CAST(COUNT(*) AS BIGINT) AS n,
       list_sort(list(id)) AS ids, list_sort(list_distinct(list(name))) AS spellings
FROM products GROUP BY lower(name) HAVING COUNT(*) >= 2
"""


def orphan_order_lines(store: Store) -> DataFrame:
    """Order lines pointing at a missing order or product."""
    orders = store.store_orders.select(F.col("id").alias("order_id"), F.lit(True).alias("_o"))
    products = store.products.select(F.col("id").alias("product_id"), F.lit(True).alias("_p"))
    return (
        store.order_lines.select("id", "order_id", "product_id")
        .join(orders, "order_id", "left")
        .join(products, "product_id", "left")
        .select(
            "id", "order_id", "product_id",
            F.col("_o").isNull().alias("missing_order"),
            F.col("_p").isNull().alias("missing_product"),
        )
        .filter(F.col("missing_order") | F.col("missing_product"))
    )


ORPHAN_ORDER_LINES_SQL = """
SELECT l.id, l.order_id, l.product_id, o.id IS NULL AS missing_order, p.id IS NULL AS missing_product
FROM order_lines l LEFT JOIN store_orders o ON o.id = l.order_id
LEFT JOIN products p ON p.id = l.product_id
WHERE o.id IS NULL OR p.id IS NULL
"""


def orders_without_user(store: Store) -> DataFrame:
    """Orders whose customer email matches no stored user, ignoring case."""
    emails = store.users.select(fold(F.col("email")).alias("_email")).distinct()
    return (
        store.store_orders.select(
            F.col("id").alias("order_id"), "customer_email", "status",
            fold(F.col("customer_email")).alias("_email"),
        )
        .join(emails, "_email", "left_anti")
        .drop("_email")
    )


ORDERS_WITHOUT_USER_SQL = """
SELECT o.id AS order_id, o.customer_email, o.status FROM store_orders o
WHERE NOT EXISTS (SELECT 1 FROM users u WHERE lower(u.email) = lower(o.customer_email))
"""
