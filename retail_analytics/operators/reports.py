"""Sales reports for the shop owner.

Both reports aggregate order lines *before* joining them to names or
categories: the line table is by far the largest, so it is reduced to one row
per product (with map-side partial aggregation, which also absorbs a hot
product) and only that small result meets the dimension tables.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from retail_analytics.store import Store

COMPLETE = "COMPLETE"


def units_per_product(store: Store) -> DataFrame:
    """``product_id, sold, waiting`` over lines whose order exists."""
    orders = store.store_orders.select(F.col("id").alias("order_id"), "status")
    is_complete = F.col("status") == COMPLETE
    return (
        store.order_lines.select("order_id", "product_id", "quantity")
        .join(orders, "order_id")
        .groupBy("product_id")
        .agg(
            F.sum(F.when(is_complete, F.col("quantity")).otherwise(0)).alias("sold"),
            F.sum(F.when(is_complete, F.lit(0)).otherwise(F.col("quantity"))).alias("waiting"),
        )
    )


def product_statistics(store: Store) -> DataFrame:
    """Delivered (``sold``) and undelivered (``waiting``) units per product name.

    Lines count when both their order and their product exist.  Products
    sharing a name share a row; a name appears when either total is positive.
    """
    per_product = units_per_product(store)
    products = store.products.select(F.col("id").alias("product_id"), "name")
    return (
        per_product.join(products, "product_id")
        .groupBy("name")
        .agg(F.sum("sold").cast("bigint").alias("sold"),
             F.sum("waiting").cast("bigint").alias("waiting"))
        .filter((F.col("sold") > 0) | (F.col("waiting") > 0))
    )


PRODUCT_STATISTICS_SQL = """
SELECT p.name,
       CAST(SUM(CASE WHEN o.status = 'COMPLETE' THEN l.quantity ELSE 0 END) AS BIGINT) AS sold,
       CAST(SUM(CASE WHEN o.status = 'COMPLETE' THEN 0 ELSE l.quantity END) AS BIGINT) AS waiting
FROM order_lines l
JOIN store_orders o ON o.id = l.order_id
JOIN products p ON p.id = l.product_id
GROUP BY p.name
HAVING SUM(CASE WHEN o.status = 'COMPLETE' THEN l.quantity ELSE 0 END) > 0
    OR SUM(CASE WHEN o.status = 'COMPLETE' THEN 0 ELSE l.quantity END) > 0
"""


def monthly_category_revenue(store: Store) -> DataFrame:
    """Units and revenue of completed orders per month and category name.

    Revenue is at current prices; a line counts once per link between its product
    and a category of that name.  ``previous_revenue`` is that of the calendar
    month before.  Lines are reduced per month and product before they meet names.
    """
    orders = store.store_orders.filter(F.col("status") == COMPLETE).select(
        F.col("id").alias("order_id"), F.trunc("timestamp", "month").alias("month")
    )
    prices = store.products.select(F.col("id").alias("product_id"), "price")
    sold = (
        store.order_lines.select("order_id", "product_id", "quantity").join(orders, "order_id")
        .groupBy("month", "product_id").agg(F.sum("quantity").alias("units")).join(prices, "product_id")
    )
    names = store.categories.select(F.col("id").alias("category_id"), F.col("name").alias("category"))
    per_month = (
        sold.join(store.product_categories.select("product_id", "category_id").join(names, "category_id"), "product_id")
        .groupBy("month", "category")
        .agg(F.sum("units").cast("bigint").alias("units"), F.sum(F.col("price") * F.col("units")).cast("decimal(38,2)").alias("revenue"))
    )
    # One row per month in each window.
    months = Window.partitionBy("category").orderBy("month")
    follows = F.lag("month").over(months) == F.add_months("month", -1)
    return per_month.withColumn(
        "previous_revenue", F.when(follows, F.lag("revenue").over(months)).otherwise(0).cast("decimal(38,2)")
    )


MONTHLY_CATEGORY_REVENUE_SQL = """
WITH monthly AS (
  SELECT CAST(date_trunc('month', o.timestamp) AS DATE) AS month, c.name AS category,
         CAST(sum(l.quantity) AS BIGINT) AS units, CAST(sum(p.price * l.quantity) AS DECIMAL(38,2)) AS revenue
  FROM order_lines l
  JOIN store_orders o ON o.id = l.order_id AND o.status = 'COMPLETE'
  JOIN products p ON p.id = l.product_id
  JOIN product_categories pc ON pc.product_id = p.id
  JOIN categories c ON c.id = pc.category_id
  GROUP BY ALL
)
SELECT m.*, CAST(coalesce(b.revenue, 0) AS DECIMAL(38,2)) AS previous_revenue
FROM monthly m LEFT JOIN monthly b ON b.category = m.category AND b.month = m.month - INTERVAL 1 MONTH
"""


def customer_retention(store: Store) -> DataFrame:
    """How many customers of each month's newcomers order again in later months.

    Orders are reduced to one row per customer and month first, so one customer with very
    many orders is summed up where they lie.
    """
    months = store.store_orders.groupBy(
        F.lower("customer_email").alias("customer"), F.trunc("timestamp", "month").alias("month")
    ).agg(F.sum("price").alias("spent"))
    first = F.min("month").over(Window.partitionBy("customer"))
    later = F.months_between("month", "cohort").cast("int")
    per_month = months.withColumn("cohort", first).groupBy("cohort", later.alias("months_later")).agg(
        F.count(F.lit(1)).alias("n_customers"), F.sum("spent").cast("decimal(38,2)").alias("revenue"))
    # Everyone orders in their first month; one row per later month in each window.
    size = F.max(F.when(F.col("months_later") == 0, F.col("n_customers"))).over(Window.partitionBy("cohort"))
    return per_month.select("cohort", "months_later", "n_customers", size.alias("cohort_size"), "revenue")


CUSTOMER_RETENTION_SQL = """
WITH o AS (
  SELECT lower(customer_email) AS customer, CAST(date_trunc('month', timestamp) AS DATE) AS month, price FROM store_orders
), f AS (SELECT customer, min(month) AS cohort FROM o GROUP BY customer)
SELECT cohort, CAST(datediff('month', cohort, month) AS INTEGER) AS months_later, count(DISTINCT customer) AS n_customers,
       (SELECT count(*) FROM f g WHERE g.cohort = f.cohort) AS cohort_size, CAST(sum(price) AS DECIMAL(38,2)) AS revenue
FROM o JOIN f USING (customer) GROUP BY ALL
"""


def category_statistics(store: Store) -> DataFrame:
    """Every category name ranked by units delivered in completed orders.

    A product counts in full in each of its categories, once per link; a name
    with no completed line has ``delivered`` null, which ranks after 0.  The
    category list is small and fixed, so the final ranking window over one row
    per name is cheap; the line table is reduced per product first.
    """
    orders = store.store_orders.filter(F.col("status") == COMPLETE).select(
        F.col("id").alias("order_id")
    )
    delivered_per_product = (
        store.order_lines.select("order_id", "product_id", "quantity")
        .join(orders, "order_id", "left_semi")
        .groupBy("product_id")
        .agg(F.sum("quantity").alias("units"))
    )
    categories = store.categories.select(F.col("id").alias("category_id"), "name")
    per_name = (
        store.product_categories.select("product_id", "category_id")
        .join(categories, "category_id")
        .join(delivered_per_product, "product_id")
        .groupBy("name")
        .agg(F.sum("units").alias("delivered"))
    )
    names = store.categories.select("name").distinct()
    rank_order = Window.orderBy(F.col("delivered").desc_nulls_last(), F.col("name").asc())
    return (
        names.join(per_name, "name", "left")
        .select(
            F.row_number().over(rank_order).cast("int").alias("rank"),
            "name",
            F.col("delivered").cast("bigint").alias("delivered"),
        )
    )


CATEGORY_STATISTICS_SQL = """
WITH delivered AS (
  SELECT c.name, SUM(l.quantity) AS delivered
  FROM order_lines l
  JOIN store_orders o ON o.id = l.order_id AND o.status = 'COMPLETE'
  JOIN product_categories pc ON pc.product_id = l.product_id
  JOIN categories c ON c.id = pc.category_id
  GROUP BY c.name
), names AS (SELECT DISTINCT name FROM categories)
SELECT CAST(ROW_NUMBER() OVER (ORDER BY d.delivered DESC NULLS LAST, n.name ASC) AS INTEGER) AS rank,
       n.name, CAST(d.delivered AS BIGINT) AS delivered
FROM names n LEFT JOIN delivered d ON d.name = n.name
"""


def top_selling_products(store: Store, k: int = 10) -> DataFrame:
    """The ``k`` product ids with the most units sold in completed orders.

    Ties go to the smaller id.  ``orderBy(...).limit(k)`` runs as a
    distributed top-k (each task keeps its best ``k``), never a full sort.
    """
    orders = store.store_orders.filter(F.col("status") == COMPLETE).select(
        F.col("id").alias("order_id")
    )
    products = store.products.select(F.col("id").alias("product_id"), "name")
    sold = (
        store.order_lines.select("order_id", "product_id", "quantity")
        .join(orders, "order_id", "left_semi")
        .groupBy("product_id")
        .agg(F.sum("quantity").alias("sold"))
        .filter(F.col("sold") > 0)
        .join(products, "product_id")
    )
    top = sold.orderBy(F.col("sold").desc(), F.col("product_id").asc()).limit(k)
    return top.select(
        F.row_number().over(Window.orderBy(F.col("sold").desc(), F.col("product_id").asc()))
        .cast("int").alias("rank"),
        "product_id",
        "name",
        F.col("sold").cast("bigint").alias("sold"),
    )


TOP_SELLING_PRODUCTS_SQL = """
WITH sold AS (
  SELECT l.product_id, SUM(l.quantity) AS sold
  FROM order_lines l
  JOIN store_orders o ON o.id = l.order_id AND o.status = 'COMPLETE'
  JOIN products p ON p.id = l.product_id
  GROUP BY l.product_id
  HAVING SUM(l.quantity) > 0
)
SELECT CAST(ROW_NUMBER() OVER (ORDER BY s.sold DESC, s.product_id) AS INTEGER) AS rank,
       s.product_id, p.name, CAST(s.sold AS BIGINT) AS sold
FROM sold s JOIN products p ON p.id = s.product_id
ORDER BY s.sold DESC, s.product_id
LIMIT 10
"""


def approx_distinct_buyers_per_product(store: Store, lg_config_k: int = 14) -> DataFrame:
    """Estimated number of distinct customers per ordered product.

    Each task folds its lines into one HyperLogLog sketch per product (so a
    hot product costs one sketch, not its rows, in the shuffle).  The sketch
    keeps exact hash lists while a product has few buyers, so small counts
    come out exact; with ``lg_config_k=14`` larger counts carry about 0.8%
    relative error.
    """
    orders = store.store_orders.select(F.col("id").alias("order_id"), "customer_email")
    return (
        store.order_lines.select("order_id", "product_id")
        .join(orders, "order_id")
        .groupBy("product_id")
        .agg(F.hll_sketch_estimate(F.hll_sketch_agg("customer_email", lg_config_k))
             .cast("bigint").alias("buyers"))
    )


APPROX_DISTINCT_BUYERS_PER_PRODUCT_SQL = """
SELECT l.product_id, CAST(COUNT(DISTINCT o.customer_email) AS BIGINT) AS buyers
FROM order_lines l JOIN store_orders o ON o.id = l.order_id
GROUP BY l.product_id
"""


def approx_order_total_percentiles(store: Store, accuracy: int = 10000) -> DataFrame:
    """Median, 90th and 99th percentile of stored order totals (one row).

    ``percentile_approx`` returns stored values whose rank error is at most
    ``1 / accuracy`` of the row count, using a mergeable summary per task.
    """
    q = F.percentile_approx("price", [0.5, 0.9, 0.99], accuracy)
    return store.store_orders.agg(q.alias("q")).select(
        F.col("q")[0].cast("decimal(18,2)").alias("p50"),
        F.col("q")[1].cast("decimal(18,2)").alias("p90"),
        F.col("q")[2].cast("decimal(18,2)").alias("p99"),
    )


def heavy_products(store: Store, threshold: float = 0.01) -> DataFrame:
    """Products holding at least ``threshold`` of all order lines, with their share.

    Counting lines per product is a map-side combined aggregation whose
    output has one row per product, so the shares are exact; only the total
    line count travels to the driver, as a number.
    """
    lines = store.order_lines.select("product_id")
    total = lines.count()
    if total == 0:
        return lines.select("product_id", F.lit(0.0).alias("share")).limit(0)
    return (
        lines.groupBy("product_id")
        .agg(F.count(F.lit(1)).alias("n"))
        .filter(F.col("n") >= F.lit(threshold * total))
        .select("product_id", (F.col("n") / F.lit(float(total))).alias("share"))
    )


HEAVY_PRODUCTS_SQL = """
SELECT product_id, CAST(COUNT(*) AS DOUBLE) / (SELECT COUNT(*) FROM order_lines) AS share
FROM order_lines GROUP BY product_id
HAVING CAST(COUNT(*) AS DOUBLE) / (SELECT COUNT(*) FROM order_lines) >= 0.01
"""


def customer_spend(store: Store) -> DataFrame:
    """Per customer email: orders placed, and the stored totals of delivered
    (``COMPLETE``) and still open orders.  One aggregation over the order
    table; the hot bulk buyer is combined map-side like everyone else."""
    complete = F.col("status") == COMPLETE
    return store.store_orders.groupBy("customer_email").agg(
        F.count(F.lit(1)).alias("n_orders"),
        F.coalesce(F.sum(F.when(complete, F.col("price"))), F.lit(0)).cast("decimal(18,2)").alias("delivered_total"),
        F.coalesce(F.sum(F.when(~complete, F.col("price"))), F.lit(0)).cast("decimal(18,2)").alias("open_total"),
    )


CUSTOMER_SPEND_SQL = """
SELECT customer_email, CAST(count(*) AS BIGINT) AS n_orders,
       CAST(coalesce(sum(price) FILTER (WHERE status = 'COMPLETE'), 0) AS DECIMAL(18,2)) AS delivered_total,
       CAST(coalesce(sum(price) FILTER (WHERE status <> 'COMPLETE'), 0) AS DECIMAL(18,2)) AS open_total
FROM store_orders GROUP BY customer_email
"""
