"""The shop's acceptance scenario end to end on small, hand-built rows.

An empty store loads an eleven-product catalog, one customer places four
orders, order 1 goes through every kind of rejected and accepted event, the
other orders are completed, and both reports, the searches and the payouts
are checked.  All names, emails and addresses are made up for the test.
"""

import datetime as dt
import json
from decimal import Decimal

import pytest

from retail_analytics import schemas
from retail_analytics.operators import catalog, reports, search
from retail_analytics.store import Store

CATALOG = [
    ("Category0", "Product0", "27.34"), ("Category0", "Product1", "41.44"),
    ("Category1|Category2", "Product2", "29.89"), ("Category2", "Product3", "37.36"),
    ("Category6", "Product4", "13.64"), ("Category3", "Product5", "26.33"),
    ("Category5", "Product6", "20.09"), ("Category4", "Product7", "47.75"),
    ("Category4", "Product8", "15.47"), ("Category0", "Product9", "41.30"),
    ("Category0|Category1|Category2", "Product10", "17.98"),
]
CUSTOMER = "buyer.one@shop.test"
BUYER = "0x" + "ab" * 20
STRANGER = "0x" + "cd" * 20
COURIER = "0x" + "ef" * 20
OWNER = "0x" + "12" * 20


def empty(spark, schema):
    return spark.createDataFrame([], schema)


@pytest.fixture(scope="module")
def loaded(spark):
    lines = spark.createDataFrame(
        [("upload-1", i, ",".join(row)) for i, row in enumerate(CATALOG)],
        "upload_id string, line_no bigint, line string",
    )
    store = Store(
        categories=empty(spark, schemas.CATEGORIES), products=empty(spark, schemas.PRODUCTS),
        product_categories=empty(spark, schemas.PRODUCT_CATEGORIES),
        users=spark.createDataFrame([(1, "Shop", "Owner", "owner@shop.test", "owner")], schemas.USERS),
        store_orders=empty(spark, schemas.STORE_ORDERS), order_lines=empty(spark, schemas.ORDER_LINES),
        # One settled escrow carries the shop owner's address.
        escrows=spark.createDataFrame([(0, OWNER, BUYER, COURIER, 0, "COMPLETE")], schemas.ESCROWS),
    )
    verdicts = catalog.catalog_upload_verdicts(lines, store.products)
    accepted = catalog.accepted_lines(lines, verdicts)
    products = catalog.load_products(accepted, store.products)
    mentions = catalog.explode_categories(accepted)
    categories = catalog.upsert_categories(mentions, store.categories)
    links = catalog.link_product_categories(mentions, products, categories, store.product_categories)
    return store.with_tables(
        products=products.select("id", "name", "price"),
        categories=categories,
        product_categories=links.select("id", "product_id", "category_id"),
    )


def test_catalog_ids(loaded):
    got = {r.name: (r.id, str(r.price)) for r in loaded.products.collect()}
    assert got["Product0"] == (1, "27.34") and got["Product10"] == (11, "17.98")
    assert loaded.categories.count() == 7 and loaded.product_categories.count() == 14


@pytest.mark.parametrize("name,category,products,cats", [
    (None, None, 11, 7),
    ("0", None, {"Product0", "Product10"}, {"Category0", "Category1", "Category2"}),
    ("2", None, {"Product2"}, {"Category1", "Category2"}),
    (None, "5", {"Product6"}, {"Category5"}),
    (None, "5,name=0", set(), set()),
    ("0", "1", {"Product10"}, {"Category1"}),
])
def test_searches(loaded, name, category, products, cats):
    got_p = {r.name for r in search.search_products(loaded, name, category).collect()}
    got_c = {r.name for r in search.search_categories(loaded, name, category).collect()}
    if isinstance(products, int):
        assert (len(got_p), len(got_c)) == (products, cats)
    else:
        assert (got_p, got_c) == (products, cats)


def test_product_ten_lists_all_categories(loaded):
    row = search.search_products(loaded, "0", "1").collect()[0]
    assert row.categories == ["Category0", "Category1", "Category2"]


ORDERS = [
    [(1, 2), (2, 3)],
    [(1, 2), (2, 8)],
    [(5, 22), (7, 22)],
    [(6, 30)],
]


def event(spark_rows, eid, action, order, address, actor=CUSTOMER, balance=10**6):
    ts = dt.datetime(2026, 4, 1, tzinfo=dt.timezone.utc) + dt.timedelta(minutes=eid)
    spark_rows.append((eid, ts, ts, action, str(order), actor, address,
                       Decimal(balance) if action != "pickup" else None))


ORDER_ONE = [
    ("pickup", COURIER, "Transfer not complete.", "CREATED"),
    ("deliver", BUYER, "Invalid order id.", "CREATED"),
    ("pay", BUYER, None, "CREATED"),
    ("pay", BUYER, "Transfer already complete.", "CREATED"),
    ("pickup", COURIER, None, "PENDING"),
    ("deliver", STRANGER, "Invalid customer account.", "PENDING"),
    ("pickup", COURIER, "Invalid order id.", "PENDING"),
    ("deliver", BUYER, None, "COMPLETE"),
    ("pickup", COURIER, "Invalid order id.", "COMPLETE"),
]
