import pytest

from retail_analytics.operators import audits, history, search
from retail_analytics.plans import catalog_queries as q
from tests.conftest import duck
from tests.helpers import assert_same

CASES = [
    ("product_documents", search.PRODUCT_DOCUMENTS_SQL),
    ("search_products", q.SEARCH_PRODUCTS_SQL),
    ("search_categories", q.SEARCH_CATEGORIES_SQL),
    ("search_by_name_and_category", q.SEARCH_BY_NAME_AND_CATEGORY_SQL),
    ("order_history", history.ORDER_HISTORY_SQL),
    ("customer_order_history", history.CUSTOMER_ORDER_HISTORY_SQL),
    ("orders_to_deliver", history.ORDERS_TO_DELIVER_SQL),
    ("order_total_audit", audits.ORDER_TOTAL_AUDIT_SQL),
    ("escrow_consistency_audit", audits.ESCROW_CONSISTENCY_AUDIT_SQL),
    ("duplicate_product_names", audits.DUPLICATE_PRODUCT_NAMES_SQL),
    ("orphan_order_lines", audits.ORPHAN_ORDER_LINES_SQL),
    ("orders_without_user", audits.ORDERS_WITHOUT_USER_SQL),
]


@pytest.mark.parametrize("folder", ["small", "odd"])
@pytest.mark.parametrize("name,sql", CASES, ids=[c[0] for c in CASES])
def test_query_matches_sql(spark, request, folder, name, sql):
    source = request.getfixturevalue(folder)
    df = getattr(q, name)(spark, source)
    assert_same(df, duck(source), sql)


def test_search_results_not_empty(spark, small):
    assert q.search_products(spark, small).count() > 0
    assert q.search_categories(spark, small).count() > 0
