"""Laws that hold whatever the data: totals add up, partitioning does not matter."""

import re
from decimal import ROUND_HALF_UP, Decimal, InvalidOperation

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from retail_analytics import load_store
from retail_analytics.functions.numbers import parse_price
from retail_analytics.operators import lifecycle, reports, users
from retail_analytics.sources.tables import read_table


def test_sold_plus_waiting_is_all_counted_units(spark, odd):
    store = load_store(spark, odd)
    report = {r.name: r.sold + r.waiting for r in reports.product_statistics(store).collect()}
    counted = (
        store.order_lines.join(store.store_orders.select(F.col("id").alias("order_id")), "order_id")
        .join(store.products.select(F.col("id").alias("product_id"), "name"), "product_id")
        .groupBy("name").agg(F.sum("quantity").alias("q")).filter(F.col("q") > 0)
    )
    assert report == {r.name: r.q for r in counted.collect()}


def _with_partitions(spark, n, build):
    old = spark.conf.get("spark.sql.shuffle.partitions")
    spark.conf.set("spark.sql.shuffle.partitions", str(n))
    try:
        return sorted(tuple(r) for r in build().collect())
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", old)


def test_replay_does_not_depend_on_partitioning(spark, odd):
    store = load_store(spark, odd)
    events = read_table(spark, odd, "order_events")
    def build():
        return lifecycle.replay_order_events(events.repartition(5), store).outcomes

    assert _with_partitions(spark, 3, build) == _with_partitions(spark, 17, build)


def test_new_ids_do_not_depend_on_partitioning(spark, odd):
    stored = read_table(spark, odd, "users")
    regs = read_table(spark, odd, "registrations")

    def build():
        verdicts = users.registration_verdicts(regs.repartition(7), stored)
        return users.new_users(verdicts, stored)

    assert _with_partitions(spark, 2, build) == _with_partitions(spark, 19, build)


PRICE_TEXT = re.compile(r"[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?")


def reference_price(text):
    t = text.strip(" \t\n\r\x0b\x0c")
    if not PRICE_TEXT.fullmatch(t):
        return None
    try:
        value = Decimal(t)
    except InvalidOperation:
        return None
    if value < 0:
        return None
    rounded = value.quantize(Decimal("0.01"), rounding=ROUND_HALF_UP) if abs(value) < Decimal(10) ** 20 else None
    if rounded is None or rounded >= Decimal(10) ** 16:
        return None
    return rounded


@settings(max_examples=3, deadline=None)
@given(st.lists(st.text(alphabet="0123456789.-+eE x_", min_size=0, max_size=9), min_size=50, max_size=200))
def test_price_parsing_matches_decimal_rules(spark, texts):
    df = spark.createDataFrame([(t,) for t in texts], "t string")
    got = [r.p for r in df.select(parse_price(F.col("t")).alias("p")).collect()]
    want = [reference_price(t) for t in texts]
    assert got == want


def test_distributed_numbering_equals_window(spark, odd):
    from pyspark.sql import Window

    from retail_analytics.operators import ids

    lines = read_table(spark, odd, "order_lines").select("id", "order_id")
    old = spark.conf.get("spark.sql.shuffle.partitions")
    spark.conf.set("spark.sql.shuffle.partitions", "7")
    try:
        got = {r.id: r.n for r in ids.with_ordinal(lines, ["order_id", "id"], "n").collect()}
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", old)
    want = {r.id: r.n for r in lines.withColumn(
        "n", F.row_number().over(Window.orderBy("order_id", "id"))).collect()}
    assert got == want
