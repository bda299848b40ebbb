"""Baskets, recommendations, linked accounts, catalog merging and waiting times."""

import datetime as dt
import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from retail_analytics import load_store
from retail_analytics.operators import accounts, merging, waiting
from retail_analytics.operators.graphs import components
from retail_analytics.operators.ids import running_sum
from retail_analytics.operators.lifecycle import replay_order_events
from retail_analytics.plans import jobs, lifecycle, users
from retail_analytics.sources.tables import read_table
from tests.lifecycle_reference import replay
from tests.test_jobs import latest_run


def test_merged_tables_keep_lines_and_totals(spark, odd):
    jobs.catalog_merge_job(spark, odd)
    out = latest_run(spark, "catalog_merge_job")
    before, after = load_store(spark, odd), load_store(spark, out)
    same = lambda store: {tuple(r) for r in store.order_lines.select("id", "order_id", "quantity").collect()}
    assert same(before) == same(after)
    totals = lambda store: {tuple(r) for r in store.order_lines.join(
        store.products.select(F.col("id").alias("product_id"), F.lower("name").alias("name")), "product_id"
    ).groupBy("name").agg(F.sum("quantity")).collect()}
    assert totals(before) == totals(after)
    assert merging.replaced_ids(after.products).isEmpty() and merging.replaced_ids(after.categories).isEmpty()
    links = after.product_categories.select("product_id", "category_id")
    assert links.count() == links.distinct().count()


@pytest.mark.parametrize("folder", ["small", "odd"])
def test_corrections_equal_two_plain_replays(spark, request, folder):
    source = request.getfixturevalue(folder)
    store = load_store(spark, source)
    tables = read_table(spark, source, "order_events").toPandas(), store.store_orders.toPandas(), store.escrows.toPandas()
    live, right = (replay(*tables, order=(clock, "event_id"))[1] for clock in ("received_at", "ts"))
    values = lambda order: (order["status"], order["state"], order["courier"])
    want = {(i, *values(live[i]), *values(right[i])) for i in right if values(live[i]) != values(right[i])}
    assert {tuple(r) for r in lifecycle.late_event_corrections(spark, source).collect()} == want
    assert folder == "small" or want


def test_replay_is_the_same_without_erased_emails(spark, odd):
    jobs.customer_erasure_job(spark, odd)
    out = latest_run(spark, "customer_erasure_job")
    before, after = load_store(spark, odd), load_store(spark, out).with_tables(escrows=read_table(spark, odd, "escrows"))
    outcomes = lambda store, folder: {tuple(r) for r in replay_order_events(
        read_table(spark, folder, "order_events"), store).outcomes.collect()}
    assert outcomes(before, odd) == outcomes(after, out)
    emails = lambda store: {r[0].lower() for r in store.store_orders.select("customer_email").collect()}
    gone = {r[0].lower() for r in before.users.select("email").collect()} - {r[0].lower() for r in after.users.select("email").collect()}
    assert gone & emails(before) and not gone & emails(after)


def test_nobody_is_recommended_what_they_bought(spark, odd):
    store = load_store(spark, odd)
    found = jobs.recommendation_job(spark, odd)
    bought = store.order_lines.filter("quantity > 0").join(store.store_orders.select(
        F.col("id").alias("order_id"), F.lower("customer_email").alias("customer")), "order_id")
    assert found.join(bought, ["customer", "product_id"], "left_semi").isEmpty()


def test_components_of_a_long_chain_and_a_star(spark):
    links = [(i, i + 1) for i in range(100, 160)] + [(7, i) for i in range(1000, 1300)] + [(5, 5)]
    random.Random(1).shuffle(links)
    roots = {r.node: r.root for r in components(spark.createDataFrame(links, "a long, b long")).collect()}
    assert roots == {i: 100 for i in range(100, 161)} | {i: 7 for i in [7, *range(1000, 1300)]}


def test_exact_percentiles_of_far_apart_values(spark):
    rng = np.random.default_rng(6)
    values = np.concatenate([rng.integers(-20_000, 20_000, 700), np.full(300, 4096), rng.integers(0, 10**9, 50)])
    rows = [(["a", "b", None][i % 3], int(v)) for i, v in enumerate(values)] + [("c", -5)]
    shares = {"half": (1, 2), "most": (9, 10), "all": (1, 1)}
    df = waiting.exact_percentiles(spark.createDataFrame(rows, "k string, v long").fillna("none"), ["k"], "v", shares)
    for row in df.collect():
        own = sorted(v for k, v in rows if (k or "none") == row.k)
        assert row.n == len(own)
        assert [row[name] for name in shares] == [own[-(-len(own) * part // of) - 1] for part, of in shares.values()]


def test_running_sum_over_many_tasks(spark):
    rng = random.Random(2)
    rows = [(i * 3, rng.randrange(-5, 9)) for i in range(2000)]
    total, want = 0, {}
    for at, value in rows:
        total += value
        want[at] = total
    rng.shuffle(rows)
    got = running_sum(spark.createDataFrame(rows, "at long, v long"), [], ["at"], "v", "total")
    assert {r["at"]: r.total for r in got.collect()} == want


def test_backlog_counts_moments(spark):
    at = lambda day, hour: dt.datetime(2026, 1, day, hour, tzinfo=dt.timezone.utc)
    rows = [(at(1, 5), 2, 0, 2), (at(1, 9), 0, 1, 1), (at(1, 10), 1, 0, 2), (at(4, 0), 0, 1, 1), (at(4, 1), 0, 1, 0)]
    df = waiting.order_backlog(spark.createDataFrame(rows, "at timestamp, placed long, picked_up long, waiting long"))
    got = [(r.day.day, r.placed, r.picked_up, r.peak, r.peak_at.day, r.peak_at.hour, r.waiting) for r in df.orderBy("day").collect()]
    assert got == [(1, 3, 1, 2, 1, 5, 2), (2, 0, 0, 2, 2, 0, 2), (3, 0, 0, 2, 3, 0, 2), (4, 0, 2, 1, 4, 0, 0)]
