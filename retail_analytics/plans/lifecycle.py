"""Order lifecycle queries: event outcomes, replayed tables, payouts."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from retail_analytics import load_store
from retail_analytics.operators import lifecycle, reports, waiting
from retail_analytics.session import new_run_dir
from retail_analytics.sources.snapshots import write_snapshot
from retail_analytics.sources.tables import read_table


def _replay(spark: SparkSession, source: str, action: str | None = None):
    store = load_store(spark, source)
    events = read_table(spark, source, "order_events")
    if action is not None:
        events = events.filter(F.col("action") == action)
    return store, lifecycle.replay_order_events(events, store)


def payment_outcomes(spark: SparkSession, source: str) -> DataFrame:
    """Every pay event judged against the stored order book."""
    _, replay = _replay(spark, source, lifecycle.PAY)
    return replay.outcomes.select("event_id", "order_id", "error", "state")


def pickup_outcomes(spark: SparkSession, source: str) -> DataFrame:
    """Every pickup event judged against the stored order book."""
    _, replay = _replay(spark, source, lifecycle.PICKUP)
    return replay.outcomes.select("event_id", "order_id", "error", "status", "state", "courier")


def delivery_outcomes(spark: SparkSession, source: str) -> DataFrame:
    """Every deliver event judged against the stored order book."""
    _, replay = _replay(spark, source, lifecycle.DELIVER)
    return replay.outcomes.select("event_id", "order_id", "error", "status", "state")


def order_event_replay(spark: SparkSession, source: str) -> DataFrame:
    """The whole event log replayed per order in (ts, event_id) order."""
    return _replay(spark, source)[1].outcomes


def replayed_store_orders(spark: SparkSession, source: str) -> DataFrame:
    """store_orders after the replay."""
    store, replay = _replay(spark, source)
    return lifecycle.replayed_store_orders(store, replay)


def replayed_escrows(spark: SparkSession, source: str) -> DataFrame:
    """escrows after the replay."""
    store, replay = _replay(spark, source)
    return lifecycle.replayed_escrows(store, replay)


def order_settlements(spark: SparkSession, source: str) -> DataFrame:
    """Courier and owner payouts of every completed escrow."""
    return lifecycle.settle_orders(read_table(spark, source, "escrows"))


def replay_settlements(spark: SparkSession, source: str) -> DataFrame:
    """Payouts for orders that the event log completes."""
    store, replay = _replay(spark, source)
    return lifecycle.replay_settlements(store, replay)


def courier_earnings(spark: SparkSession, source: str) -> DataFrame:
    """What each courier is owed for orders the event log delivered."""
    store, replay = _replay(spark, source)
    return lifecycle.courier_earnings(store, replay)


def delivery_queue_after_replay(spark: SparkSession, source: str) -> DataFrame:
    """Orders couriers may still pick up after the event log."""
    store, replay = _replay(spark, source)
    return lifecycle.delivery_queue_after_replay(store, replay)


def stale_orders(spark: SparkSession, source: str) -> DataFrame:
    """Orders still waiting for a courier 30 days after they were placed."""
    store, replay = _replay(spark, source)
    return lifecycle.stale_orders(read_table(spark, source, "order_events"), store, replay)


def refund_candidates(spark: SparkSession, source: str) -> DataFrame:
    """Paid escrows whose order no courier picked up within 30 days."""
    store, replay = _replay(spark, source)
    return lifecycle.refund_candidates(read_table(spark, source, "order_events"), store, replay)


def product_statistics_after_replay(spark: SparkSession, source: str) -> DataFrame:
    """Product sales report on the replayed order book."""
    store, replay = _replay(spark, source)
    return reports.product_statistics(
        store.with_tables(store_orders=lifecycle.replayed_store_orders(store, replay))
    )


def category_statistics_after_replay(spark: SparkSession, source: str) -> DataFrame:
    """Category ranking on the replayed order book."""
    store, replay = _replay(spark, source)
    return reports.category_statistics(
        store.with_tables(store_orders=lifecycle.replayed_store_orders(store, replay))
    )


def late_order_events(spark: SparkSession, source: str) -> DataFrame:
    """Events that arrived more than an hour late, and whether overtaken."""
    return lifecycle.late_order_events(read_table(spark, source, "order_events"))


PRODUCT_STATISTICS_AFTER_REPLAY_SQL = lifecycle.after_replay_sql(reports.PRODUCT_STATISTICS_SQL)
CATEGORY_STATISTICS_AFTER_REPLAY_SQL = lifecycle.after_replay_sql(reports.CATEGORY_STATISTICS_SQL)


def courier_workload(spark: SparkSession, source: str) -> DataFrame:
    """Orders in transit and delivered per courier after the event log."""
    store, replay = _replay(spark, source)
    return lifecycle.courier_workload(store, replay)


def fulfilment_times(spark: SparkSession, source: str) -> DataFrame:
    """How long orders wait for payment, pickup and delivery, per month."""
    return waiting.fulfilment_times(*_replay(spark, source))


def order_backlog(spark: SparkSession, source: str) -> DataFrame:
    """How many orders waited for a courier, per day, with each day's peak.

    The number after every change is written beside it as ``changes``.
    """
    out = new_run_dir(spark, "order_backlog")
    changes = write_snapshot(waiting.waiting_changes(*_replay(spark, source)), f"{out}/changes")
    return waiting.order_backlog(changes)


def late_event_corrections(spark: SparkSession, source: str) -> DataFrame:
    """Orders that a live stream left in a wrong state because events came late."""
    return lifecycle.late_event_corrections(read_table(spark, source, "order_events"), load_store(spark, source))
