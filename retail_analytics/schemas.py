"""Declared schemas of the store tables and the raw inputs."""

from pyspark.sql import types as T

MONEY = T.DecimalType(18, 2)

CATEGORIES = T.StructType([
    T.StructField("id", T.LongType()),
    T.StructField("name", T.StringType()),
])

PRODUCTS = T.StructType([
    T.StructField("id", T.LongType()),
    T.StructField("name", T.StringType()),
    T.StructField("price", MONEY),
])

PRODUCT_CATEGORIES = T.StructType([
    T.StructField("id", T.LongType()),
    T.StructField("product_id", T.LongType()),
    T.StructField("category_id", T.LongType()),
])

USERS = T.StructType([
    T.StructField("id", T.LongType()),
    T.StructField("forename", T.StringType()),
    T.StructField("surname", T.StringType()),
    T.StructField("email", T.StringType()),
    T.StructField("role", T.StringType()),
])

STORE_ORDERS = T.StructType([
    T.StructField("id", T.LongType()),
    T.StructField("customer_email", T.StringType()),
    T.StructField("price", MONEY),
    T.StructField("timestamp", T.TimestampNTZType()),
    T.StructField("status", T.StringType()),
])

ORDER_LINES = T.StructType([
    T.StructField("id", T.LongType()),
    T.StructField("order_id", T.LongType()),
    T.StructField("product_id", T.LongType()),
    T.StructField("quantity", T.LongType()),
])

ESCROWS = T.StructType([
    T.StructField("order_id", T.LongType()),
    T.StructField("owner", T.StringType()),
    T.StructField("buyer", T.StringType()),
    T.StructField("courier", T.StringType()),
    T.StructField("cost", T.LongType()),
    T.StructField("state", T.StringType()),
])

CATALOG_LINES = T.StructType([
    T.StructField("upload_id", T.StringType()),
    T.StructField("line_no", T.LongType()),
    T.StructField("line", T.StringType()),
])

#: Lines of uploads as they arrive; ``n_lines`` is the length of the line's upload.
CATALOG_FEED = T.StructType([
    T.StructField("seq", T.LongType()),
    T.StructField("upload_id", T.StringType()),
    T.StructField("line_no", T.LongType()),
    T.StructField("n_lines", T.LongType()),
    T.StructField("line", T.StringType()),
])

ORDER_REQUESTS = T.StructType([
    T.StructField("request_id", T.LongType()),
    T.StructField("customer_email", T.StringType()),
    T.StructField("ts", T.TimestampNTZType()),
    T.StructField("body", T.StringType()),
])

ORDER_EVENTS = T.StructType([
    T.StructField("event_id", T.LongType()),
    T.StructField("ts", T.TimestampType()),
    T.StructField("received_at", T.TimestampType()),
    T.StructField("action", T.StringType()),
    T.StructField("raw_order_id", T.StringType()),
    T.StructField("actor_email", T.StringType()),
    T.StructField("address", T.StringType()),
    T.StructField("payer_balance", T.DecimalType(38, 0)),
])

REGISTRATIONS = T.StructType([
    T.StructField("request_id", T.LongType()),
    T.StructField("forename", T.StringType()),
    T.StructField("surname", T.StringType()),
    T.StructField("email", T.StringType()),
    T.StructField("password", T.StringType()),
    T.StructField("role", T.StringType()),
])

DELETIONS = T.StructType([
    T.StructField("request_id", T.LongType()),
    T.StructField("email", T.StringType()),
])

#: Stored tables of the shop, by name.
STORE_TABLES = {
    "categories": CATEGORIES,
    "products": PRODUCTS,
    "product_categories": PRODUCT_CATEGORIES,
    "users": USERS,
    "store_orders": STORE_ORDERS,
    "order_lines": ORDER_LINES,
    "escrows": ESCROWS,
}

#: Raw inputs the jobs receive, by name.
INPUT_TABLES = {
    "catalog_lines": CATALOG_LINES,
    "catalog_feed": CATALOG_FEED,
    "order_requests": ORDER_REQUESTS,
    "order_events": ORDER_EVENTS,
    "registrations": REGISTRATIONS,
    "deletions": DELETIONS,
}

ALL_TABLES = {**STORE_TABLES, **INPUT_TABLES}

#: Order status values, in the order an order passes through them.
ORDER_STATUSES = ("CREATED", "PENDING", "COMPLETE")

#: Escrow states, in the order an escrow passes through them.
ESCROW_STATES = ("CREATED", "PAID", "PICKED_UP", "COMPLETE")
