import pytest
from pyspark.sql import functions as F

from retail_analytics import load_store
from retail_analytics.operators import lifecycle
from retail_analytics.sources.tables import read_table
from tests import lifecycle_reference as ref


def _inputs(spark, source, action=None):
    store = load_store(spark, source)
    events = read_table(spark, source, "order_events")
    if action:
        events = events.filter(F.col("action") == action)
    return store, events


@pytest.mark.parametrize("folder", ["small", "odd"])
@pytest.mark.parametrize("action", [None, "pay", "pickup", "deliver"])
def test_replay_matches_sequential(spark, request, folder, action):
    source = request.getfixturevalue(folder)
    store, events = _inputs(spark, source, action)
    want, _ = ref.replay(events.toPandas(), store.store_orders.toPandas(), store.escrows.toPandas())
    got = {
        r.event_id: (r.order_id, r.action, r.error, r.status, r.state, r.courier)
        for r in lifecycle.replay_order_events(events, store).outcomes.collect()
    }
    assert len(got) == len(want)
    diff = {k: (got.get(k), v) for k, v in want.items() if got.get(k) != v}
    assert not diff, list(diff.items())[:5]


@pytest.mark.parametrize("folder", ["small", "odd"])
def test_replayed_tables_match_sequential(spark, request, folder):
    source = request.getfixturevalue(folder)
    store, events = _inputs(spark, source)
    _, book = ref.replay(events.toPandas(), store.store_orders.toPandas(), store.escrows.toPandas())
    replay = lifecycle.replay_order_events(events, store)
    orders = {r.id: r.status for r in lifecycle.replayed_store_orders(store, replay).collect()}
    assert orders == {k: v["status"] for k, v in book.items()}
    escrows = {r.order_id: (r.state, r.courier) for r in lifecycle.replayed_escrows(store, replay).collect()}
    assert escrows == {k: (v["state"], v["courier"]) for k, v in book.items() if v["cost"] is not None}


def test_settlement_amounts_add_up(spark, small):
    escrows = read_table(spark, small, "escrows")
    rows = lifecycle.settle_orders(escrows).groupBy("order_id").agg(F.sum("amount").alias("s")).join(
        escrows.select("order_id", "cost"), "order_id").filter(F.col("s") != F.col("cost"))
    assert rows.count() == 0


def test_payout_split(spark):
    escrows = spark.createDataFrame(
        [(1, "0xowner", "0xb", "0xc", 179, "COMPLETE"), (2, "0xowner", "0xb", "0xc", 4, "COMPLETE"),
         (3, "0xowner", "0xb", None, 50, "PAID")],
        "order_id bigint, owner string, buyer string, courier string, cost bigint, state string",
    )
    got = {(r.order_id, r.party): r.amount for r in lifecycle.settle_orders(escrows).collect()}
    assert got == {(1, "courier"): 35, (1, "owner"): 144, (2, "courier"): 0, (2, "owner"): 4}


def test_earlier_max_with_one_hot_key(spark):
    import datetime as dt
    import random

    rng = random.Random(7)
    base = dt.datetime(2026, 1, 1, tzinfo=dt.timezone.utc)
    rows = []
    for i in range(3000):
        key = "hot" if i % 3 == 0 else f"k{rng.randrange(200)}"
        rows.append((i, key, base + dt.timedelta(seconds=rng.randrange(10**6)), base + dt.timedelta(seconds=i)))
    df = spark.createDataFrame(rows, "event_id bigint, k string, ts timestamp, received_at timestamp")
    old = spark.conf.get("spark.sql.shuffle.partitions")
    spark.conf.set("spark.sql.shuffle.partitions", "11")
    try:
        got = {r.event_id: r.m for r in lifecycle.earlier_max(
            df, key="k", order=["received_at", "event_id"], value="ts", name="m").collect()}
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", old)
    want, seen = {}, {}
    for eid, key, ts, _ in sorted(rows, key=lambda r: (r[3], r[0])):
        prev = seen.get(key)
        want[eid] = None if prev is None else prev.replace(tzinfo=None)
        seen[key] = max(seen.get(key, ts), ts)
    assert got == want
