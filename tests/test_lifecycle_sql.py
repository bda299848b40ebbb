import pytest

from retail_analytics.operators import lifecycle
from retail_analytics.plans import lifecycle as q
from tests.conftest import duck
from tests.helpers import assert_same

CASES = [
    ("order_event_replay", lifecycle.ORDER_EVENT_REPLAY_SQL),
    ("payment_outcomes", lifecycle.PAYMENT_OUTCOMES_SQL),
    ("pickup_outcomes", lifecycle.PICKUP_OUTCOMES_SQL),
    ("delivery_outcomes", lifecycle.DELIVERY_OUTCOMES_SQL),
    ("replayed_store_orders", lifecycle.REPLAYED_STORE_ORDERS_SQL),
    ("replayed_escrows", lifecycle.REPLAYED_ESCROWS_SQL),
    ("replay_settlements", lifecycle.REPLAY_SETTLEMENTS_SQL),
    ("courier_earnings", lifecycle.COURIER_EARNINGS_SQL),
    ("delivery_queue_after_replay", lifecycle.DELIVERY_QUEUE_AFTER_REPLAY_SQL),
    ("stale_orders", lifecycle.STALE_ORDERS_SQL),
    ("refund_candidates", lifecycle.REFUND_CANDIDATES_SQL),
    ("order_settlements", lifecycle.ORDER_SETTLEMENTS_SQL),
    ("late_order_events", lifecycle.LATE_ORDER_EVENTS_SQL),
    ("courier_workload", lifecycle.COURIER_WORKLOAD_SQL),
    ("product_statistics_after_replay", q.PRODUCT_STATISTICS_AFTER_REPLAY_SQL),
    ("category_statistics_after_replay", q.CATEGORY_STATISTICS_AFTER_REPLAY_SQL),
]


@pytest.mark.parametrize("folder", ["small", "odd"])
@pytest.mark.parametrize("name,sql", CASES, ids=[c[0] for c in CASES])
def test_lifecycle_query_matches_sql(spark, request, folder, name, sql):
    source = request.getfixturevalue(folder)
    df = getattr(q, name)(spark, source)
    assert_same(df, duck(source), sql)
