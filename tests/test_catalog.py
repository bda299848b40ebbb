from decimal import Decimal

import pandas as pd
import pytest

from retail_analytics.operators import catalog
from retail_analytics.plans import catalog_load as q
from tests.conftest import duck
from tests.helpers import assert_same

CASES = [
    ("catalog_line_validation", catalog.CATALOG_LINE_VALIDATION_SQL),
    ("catalog_existing_names", catalog.CATALOG_EXISTING_NAMES_SQL),
    ("catalog_upload_verdicts", catalog.CATALOG_UPLOAD_VERDICTS_SQL),
    ("catalog_new_products", catalog.CATALOG_NEW_PRODUCTS_SQL),
    ("catalog_category_mentions", catalog.CATALOG_CATEGORY_MENTIONS_SQL),
    ("catalog_category_upsert", catalog.CATALOG_CATEGORY_UPSERT_SQL),
    ("catalog_product_links", catalog.CATALOG_PRODUCT_LINKS_SQL),
    ("catalog_upload_job", catalog.CATALOG_UPLOAD_JOB_SQL),
]


@pytest.mark.parametrize("folder", ["small", "odd"])
@pytest.mark.parametrize("name,sql", CASES, ids=[c[0] for c in CASES])
def test_catalog_query_matches_sql(spark, request, folder, name, sql):
    source = request.getfixturevalue(folder)
    df = getattr(q, name)(spark, source)
    assert_same(df, duck(source), sql)


def lines_df(spark, rows):
    return spark.createDataFrame(rows, "upload_id string, line_no bigint, line string")


def products_df(spark, rows):
    return spark.createDataFrame(rows, "id bigint, name string, price decimal(18,2)")


def test_price_rules(spark):
    rows = [
        ("u", 0, "A,p0,1.056e+02"), ("u", 1, "A,p1, 12.5\t"), ("u", 2, "A,p2,nan"),
        ("u", 3, "A,p3,inf"), ("u", 4, "A,p4,1_0"), ("u", 5, "A,p5,-1.2"), ("u", 6, "A,p6,x"),
        ("u", 7, "A,p7,"), ("u", 8, "A,p8,1e16"), ("u", 9, "A,p9,-0"), ("u", 10, "A,p10,-0.001"),
        ("u", 11, "A,p11,12,50"), ("u", 12, ""), ("u", 13, "A,p13,1.005"),
    ]
    got = {r.line_no: (r.price, r.error) for r in catalog.validate_catalog_lines(lines_df(spark, rows)).collect()}
    assert str(got[0][0]) == "105.60" and got[0][1] is None
    assert str(got[1][0]) == "12.50"
    for i in (2, 3, 4, 5, 6, 7, 8, 10):
        assert got[i] == (None, f"Incorrect price on line {i}."), i
    assert str(got[9][0]) == "0.00"
    assert got[11] == (None, "Incorrect number of values on line 11.")
    assert got[12] == (None, "Incorrect number of values on line 12.")
    assert str(got[13][0]) == "1.01"


def brute_force_serial(lines: pd.DataFrame, products: pd.DataFrame) -> dict:
    """Apply uploads one at a time with plain Python, as the rules read."""
    stored = {n.lower() for n in products["name"]}
    out = {}
    for upload_id in sorted(lines["upload_id"].unique()):
        rows = lines[lines["upload_id"] == upload_id].sort_values("line_no")
        error = None
        for r in rows.itertuples():
            parts = r.line.split(",")
            if len(parts) != 3:
                error = f"Incorrect number of values on line {r.line_no}."
                break
            if r.price_ok is False:
                error = f"Incorrect price on line {r.line_no}."
                break
            if parts[1].lower() in stored:
                error = f"Product {parts[1]} already exists."
                break
        if error is None:
            stored |= {r.line.split(",")[1].lower() for r in rows.itertuples()}
        out[upload_id] = (error is None, error, len(rows) if error is None else 0)
    return out


@pytest.mark.parametrize("folder", ["small", "odd"])
def test_serial_matches_brute_force(spark, request, folder):
    from retail_analytics.sources.tables import read_table

    source = request.getfixturevalue(folder)
    lines = read_table(spark, source, "catalog_lines")
    products = read_table(spark, source, "products")
    checked = catalog.validate_catalog_lines(lines).select("upload_id", "line_no", "error").toPandas()
    pl = lines.toPandas().merge(checked, on=["upload_id", "line_no"])
    pl["price_ok"] = ~pl["error"].fillna("").str.startswith("Incorrect price")
    want = brute_force_serial(pl, products.toPandas())
    got = {r.upload_id: (r.accepted, r.error, r.n_added)
           for r in catalog.catalog_upload_serial(lines, products).collect()}
    assert got == want


def test_serial_chain(spark):
    # Made-up uploads: b repeats a's name, c repeats b's, d repeats a's in other case.
    lines = lines_df(spark, [
        ("a", 0, "K,Lamp,1"), ("b", 0, "K,Desk,2"), ("b", 1, "K,lamp,2"),
        ("c", 0, "K,Desk,3"), ("d", 0, "K,LAMP,1"), ("e", 0, "K,Desk,x"), ("f", 0, "K,Chair,1"),
    ])
    products = products_df(spark, [(1, "Stool", Decimal("1.00"))])
    got = {r.upload_id: (r.accepted, r.error, r.n_added)
           for r in catalog.catalog_upload_serial(lines, products).collect()}
    assert got == {
        "a": (True, None, 1),
        "b": (False, "Product lamp already exists.", 0),
        "c": (True, None, 1),
        "d": (False, "Product LAMP already exists.", 0),
        "e": (False, "Incorrect price on line 0.", 0),
        "f": (True, None, 1),
    }
