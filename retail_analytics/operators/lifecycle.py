"""Order lifecycle: payment, pickup and delivery events replayed against the
stored orders and escrows, and the payouts they release.

Each order is a small state machine over two fields that the store keeps
separately and that may disagree: the order ``status`` (CREATED, PENDING,
COMPLETE) and the escrow ``state`` (CREATED, PAID, PICKED_UP, COMPLETE).
Only three transitions exist, and each can happen at most once per order:

* pay:     state CREATED -> PAID
* pickup:  status CREATED and state PAID -> status PENDING, state PICKED_UP
* deliver: status PENDING and state past PAID -> both COMPLETE

Whether an event *could* be accepted apart from the order's state (right
signer, enough balance, well-formed address, ...) is a property of the event
alone.  So per order the accepted pay is the first eligible pay, the accepted
pickup is the first eligible pickup after it, and the accepted delivery the
first eligible delivery after that.  Events, orders and escrows are dealt out by
order id once; the three marks are minima over each order's events, taken where
they lie.  The status and state any event saw then follow from its position
relative to the marks, and its error from the rules of its action.  An order's
events meet in one task, which sorts them on disk if need be.

Events are ordered by ``(ts, event_id)``; rows sharing an ``event_id`` are
copies and count once.
"""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from retail_analytics.functions.identity import canonical_address, comparable_address, is_address
from retail_analytics.functions.numbers import parse_whole_number
from retail_analytics.sources.snapshots import materialize
from retail_analytics.store import Store

PAY, PICKUP, DELIVER = "pay", "pickup", "deliver"

MISSING_ID = "Missing order id."
INVALID_ID = "Invalid order id."
INVALID_CREDENTIALS = "Invalid credentials."
INSUFFICIENT_FUNDS = "Insufficient funds."
ALREADY_PAID = "Transfer already complete."
WRONG_ACCOUNT = "Invalid customer account."
MISSING_ADDRESS = "Missing address."
INVALID_ADDRESS = "Invalid address."
NOT_PAID = "Transfer not complete."
NOT_PICKED_UP = "Delivery not complete."


def distinct_events(events: DataFrame) -> DataFrame:
    """Rows sharing an ``event_id`` are copies; keep one."""
    return events.dropDuplicates(["event_id"])


def order_book(store: Store) -> DataFrame:
    """One row per stored order with its escrow: the replay's starting point."""
    escrows = store.escrows.select(
        F.col("order_id").alias("oid"), F.col("state").alias("state0"),
        F.col("courier").alias("courier0"), "cost", "buyer", "owner",
    )
    return store.store_orders.select(
        F.col("id").alias("oid"), F.col("status").alias("status0"), "customer_email",
    ).join(escrows, "oid", "left")


def _eligibility(action: Column) -> dict[str, Column]:
    addr = F.col("address")
    signer_is_buyer = F.coalesce(comparable_address(addr) == comparable_address(F.col("buyer")), F.lit(False))
    return {
        PAY: (action == PAY) & addr.isNotNull()
        & F.coalesce(F.coalesce(F.col("payer_balance"), F.lit(0)) >= F.col("cost"), F.lit(False))
        & signer_is_buyer,
        PICKUP: (action == PICKUP) & addr.isNotNull() & (addr != "") & is_address(addr),
        DELIVER: (action == DELIVER)
        & F.coalesce(F.col("actor_email") == F.col("customer_email"), F.lit(False))
        & addr.isNotNull() & signer_is_buyer,
    }


class Replay:
    """The replay of one event log against one store snapshot.

    ``marks`` holds ``oid, paid_at, picked_at, picked_by, delivered_at`` for
    orders that moved, written once as several tables may be derived from it.
    ``outcomes`` has ``event_id, order_id, action, error, status, state, courier``
    per event.  Both are planned only when first used.
    """

    def __init__(self, events: DataFrame, store: Store):
        self._events = events
        self.book = order_book(store)

    @cached_property
    def marks(self) -> DataFrame:
        # All events of an order carry the same marks, and they already lie together.
        names = ["paid_at", "picked_at", "picked_by", "delivered_at"]
        return materialize(
            _with_marks(self._events, self.book, "inner")
            .groupBy("oid").agg(*[F.max(c).alias(c) for c in names])
            .filter(F.coalesce("paid_at", "picked_at", "delivered_at").isNotNull())
        )

    @cached_property
    def outcomes(self) -> DataFrame:
        return _judged(_with_marks(self._events, self.book, "left"))


def replay_order_events(events: DataFrame, store: Store) -> Replay:
    """Replay ``events`` (any mix of actions) against ``store``."""
    return Replay(events, store)


def _with_marks(events: DataFrame, book: DataFrame, how: str) -> DataFrame:
    """Distinct events with their order's starting values and its three marks."""
    oid = parse_whole_number(F.col("raw_order_id"))
    good = oid.isNotNull() & (oid >= 0) & ~((F.col("action") == PICKUP) & (oid == 0))
    columns = ["event_id", "ts", "action", "raw_order_id", "actor_email", "address", "payer_balance"]
    # Events without a usable id get keys of their own, so they are spread over all tasks.
    keyed = (
        events.select(F.when(good, oid).otherwise(-1 - F.col("event_id")).alias("oid"), good.alias("good"), *columns)
        .repartition("oid").dropDuplicates(["oid", "event_id"])
    )
    order = Window.partitionBy("oid")
    eligible, pos = _eligibility(F.col("action")), F.struct("ts", "event_id")
    status0, state0, paid_at, picked = (F.col(c) for c in ("status0", "state0", "paid_at", "picked"))
    may_pick = (status0 == "CREATED") & ((state0 == "PAID") | (paid_at.isNotNull() & (pos > paid_at)))
    # Either a courier had the order before the log, or one takes it during the log.
    direct = (status0 == "PENDING") & ~F.coalesce(state0.isin("CREATED", "PAID"), F.lit(True))
    may_deliver = direct | ((status0 == "CREATED") & picked.isNotNull() & (pos > picked["pos"]))
    pickup = F.struct(pos.alias("pos"), canonical_address(F.col("address")).alias("courier"))
    return (
        keyed.join(book.withColumn("known", F.lit(True)), "oid", how)
        .withColumn("paid_at", F.min(F.when(eligible[PAY] & (state0 == "CREATED"), pos)).over(order))
        .withColumn("picked", F.min(F.when(eligible[PICKUP] & may_pick, pickup)).over(order))
        .withColumn("delivered_at", F.min(F.when(eligible[DELIVER] & may_deliver, pos)).over(order))
        .withColumn("picked_at", F.col("picked.pos")).withColumn("picked_by", F.col("picked.courier"))
    )


def _judged(events: DataFrame) -> DataFrame:
    """Each event's error, and its order's values after it, by its place among the marks."""
    known, pos, action = F.col("good") & F.col("known").isNotNull(), F.struct("ts", "event_id"), F.col("action")

    def values_at(inclusive: bool) -> tuple[Column, Column, Column]:
        def passed(mark: str) -> Column:
            m = F.col(mark)
            return m.isNotNull() & ((pos >= m) if inclusive else (pos > m))

        status = (F.when(passed("delivered_at"), F.lit("COMPLETE"))
                  .when(passed("picked_at"), F.lit("PENDING")).otherwise(F.col("status0")))
        state = (F.when(passed("delivered_at"), F.lit("COMPLETE"))
                 .when(passed("picked_at"), F.lit("PICKED_UP"))
                 .when(passed("paid_at"), F.lit("PAID")).otherwise(F.col("state0")))
        courier = F.when(passed("picked_at"), F.col("picked_by")).otherwise(F.col("courier0"))
        return status, state, courier

    st, sa, _ = values_at(inclusive=False)
    status_after, state_after, courier_after = values_at(inclusive=True)
    addr = F.col("address")
    wrong_signer = ~F.coalesce(comparable_address(addr) == comparable_address(F.col("buyer")), F.lit(False))
    pay_error = (
        F.when(addr.isNull(), F.lit(INVALID_CREDENTIALS))
        .when(F.coalesce(F.coalesce(F.col("payer_balance"), F.lit(0)) < F.col("cost"), F.lit(False)),
              F.lit(INSUFFICIENT_FUNDS))
        .when(~F.coalesce(sa == "CREATED", F.lit(False)), F.lit(ALREADY_PAID))
        .when(wrong_signer, F.lit(WRONG_ACCOUNT))
    )
    pickup_error = (
        F.when(~F.coalesce(st == "CREATED", F.lit(False)), F.lit(INVALID_ID))
        .when(addr.isNull() | (addr == ""), F.lit(MISSING_ADDRESS))
        .when(~is_address(addr), F.lit(INVALID_ADDRESS))
        .when(~F.coalesce(sa == "PAID", F.lit(False)), F.lit(NOT_PAID))
    )
    deliver_error = (
        F.when(~F.coalesce(F.col("actor_email") == F.col("customer_email"), F.lit(False))
               | ~F.coalesce(st == "PENDING", F.lit(False)), F.lit(INVALID_ID))
        .when(addr.isNull(), F.lit(INVALID_CREDENTIALS))
        .when(wrong_signer, F.lit(WRONG_ACCOUNT))
        .when(F.coalesce(sa == "CREATED", F.lit(False)), F.lit(NOT_PAID))
        .when(F.coalesce(sa == "PAID", F.lit(False)), F.lit(NOT_PICKED_UP))
    )
    error = (
        F.when(F.col("raw_order_id").isNull(), F.lit(MISSING_ID))
        .when(~known, F.lit(INVALID_ID))
        .when(action == PAY, pay_error)
        .when(action == PICKUP, pickup_error)
        .when(action == DELIVER, deliver_error)
    )
    return events.select(
        "event_id",
        F.when(known, F.col("oid")).alias("order_id"),
        "action",
        error.alias("error"),
        F.when(known, status_after).alias("status"),
        F.when(known, state_after).alias("state"),
        F.when(known, courier_after).alias("courier"),
    )


def replayed_store_orders(store: Store, replay: Replay) -> DataFrame:
    """``store_orders`` after the replay; only ``status`` can change."""
    marks = replay.marks.select(F.col("oid").alias("id"), "picked_at", "delivered_at")
    return store.store_orders.join(marks, "id", "left").select(
        "id", "customer_email", "price", "timestamp",
        F.when(F.col("delivered_at").isNotNull(), F.lit("COMPLETE"))
        .when(F.col("picked_at").isNotNull(), F.lit("PENDING"))
        .otherwise(F.col("status")).alias("status"),
    )


def replayed_escrows(store: Store, replay: Replay) -> DataFrame:
    """``escrows`` after the replay; ``state`` and ``courier`` can change."""
    marks = replay.marks.withColumnRenamed("oid", "order_id")
    return store.escrows.join(marks, "order_id", "left").select(
        "order_id", "owner", "buyer",
        F.when(F.col("picked_at").isNotNull(), F.col("picked_by")).otherwise(F.col("courier")).alias("courier"),
        "cost",
        F.when(F.col("delivered_at").isNotNull(), F.lit("COMPLETE"))
        .when(F.col("picked_at").isNotNull(), F.lit("PICKED_UP"))
        .when(F.col("paid_at").isNotNull(), F.lit("PAID"))
        .otherwise(F.col("state")).alias("state"),
    )


def _payouts(escrows: DataFrame) -> DataFrame:
    """Two rows per escrow: a fifth of the cost (rounded down) to the courier,
    the rest to the owner."""
    courier_share = F.expr("cost div 5")
    return escrows.select(
        "order_id",
        F.inline(F.array(
            F.struct(F.lit("courier").alias("party"), F.col("courier").alias("address"),
                     courier_share.alias("amount")),
            F.struct(F.lit("owner").alias("party"), F.col("owner").alias("address"),
                     (F.col("cost") - courier_share).alias("amount")),
        )),
    )


def settle_orders(escrows: DataFrame) -> DataFrame:
    """Payouts of every escrow in state ``COMPLETE``."""
    return _payouts(escrows.filter(F.col("state") == "COMPLETE"))


def replay_settlements(store: Store, replay: Replay, escrows_after: DataFrame | None = None) -> DataFrame:
    """Payouts for orders that an accepted delivery in the log completes.

    ``escrows_after`` may pass an already written ``replayed_escrows``."""
    done = replay.marks.filter(F.col("delivered_at").isNotNull()).select(F.col("oid").alias("order_id"))
    after = escrows_after if escrows_after is not None else replayed_escrows(store, replay)
    escrows = after.join(done, "order_id", "left_semi")
    return _payouts(escrows.withColumn("courier", comparable_address(F.col("courier"))))


def courier_earnings(store: Store, replay: Replay) -> DataFrame:
    """What each courier is owed for orders the log delivered."""
    return (
        replay_settlements(store, replay)
        .filter((F.col("party") == "courier") & F.col("address").isNotNull())
        .groupBy(F.col("address").alias("courier"))
        .agg(F.count(F.lit(1)).alias("n_orders"), F.sum("amount").cast("bigint").alias("amount"))
    )


def delivery_queue_after_replay(store: Store, replay: Replay) -> DataFrame:
    """Orders still waiting for a courier after the replay, and whether paid."""
    orders = replayed_store_orders(store, replay).filter(F.col("status") == "CREATED")
    escrows = replayed_escrows(store, replay).select(F.col("order_id").alias("id"), "state")
    return orders.join(escrows, "id", "left").select(
        "id", F.col("customer_email").alias("email"),
        F.coalesce(F.col("state") == "PAID", F.lit(False)).alias("paid"),
    )


def stored_as_utc(stored: Column) -> Column:
    """A stored time without zone, read as UTC."""
    return F.concat(stored.cast("string"), F.lit("Z")).cast("timestamp")


def _whole_days(since: Column, until: Column) -> tuple[Column, Column]:
    """Whole days between two moments, and whether more than 30 days lie there."""
    micros, day = F.unix_micros(until) - F.unix_micros(since), F.lit(86_400_000_000)
    return F.floor(micros / day).cast("bigint"), micros > 30 * day


def _waiting_orders(events: DataFrame, store: Store, replay: Replay) -> DataFrame:
    """Orders no courier has taken after the replay, with ``now``, the latest arrival in the log."""
    latest = F.lit(events.agg(F.unix_micros(F.max("received_at"))).first()[0]).cast("bigint")
    orders = replayed_store_orders(store, replay).filter(F.col("status") == "CREATED")
    return orders.select(F.col("id").alias("order_id"), "customer_email", "timestamp", F.timestamp_micros(latest).alias("now"))


def stale_orders(events: DataFrame, store: Store, replay: Replay) -> DataFrame:
    """Orders that have waited for a courier for more than 30 days, paid or not."""
    days, overdue = _whole_days(stored_as_utc(F.col("timestamp")), F.col("now"))
    escrows = replayed_escrows(store, replay).select("order_id", "state")
    return _waiting_orders(events, store, replay).filter(overdue).join(escrows, "order_id", "left").select(
        "order_id", "customer_email", "timestamp",
        F.coalesce(F.col("state") == "PAID", F.lit(False)).alias("paid"), days.alias("age_days"),
    )


def refund_candidates(events: DataFrame, store: Store, replay: Replay) -> DataFrame:
    """Escrows paid more than 30 days ago whose order no courier has taken.

    An escrow that was paid before the log counts from its order's timestamp.
    """
    escrows = replayed_escrows(store, replay).filter(F.col("state") == "PAID").select("order_id", "buyer", "cost")
    paid = replay.marks.select(F.col("oid").alias("order_id"), F.col("paid_at.ts").alias("paid_ts"))
    days, overdue = _whole_days(F.col("paid_at"), F.col("now"))
    return (
        _waiting_orders(events, store, replay).join(escrows, "order_id").join(paid, "order_id", "left")
        .withColumn("paid_at", F.coalesce("paid_ts", stored_as_utc(F.col("timestamp"))))
        .filter(overdue)
        .select("order_id", "buyer", "cost", "paid_at", days.alias("waiting_days"))
    )


def late_event_corrections(events: DataFrame, store: Store) -> DataFrame:
    """Orders that end differently when events are applied in order of arrival, as a live
    stream does, than in the order in which they happened."""
    live = replay_order_events(events.withColumn("ts", F.col("received_at")), store)
    right = replay_order_events(events, store)

    def after(replay: Replay, prefix: str) -> DataFrame:
        marks = replay.marks.withColumnRenamed("oid", "order_id")
        picked, delivered = F.col("picked_at").isNotNull(), F.col("delivered_at").isNotNull()
        return marks.select(
            "order_id",
            F.when(delivered, "COMPLETE").when(picked, "PENDING").alias(f"{prefix}status"),
            F.when(delivered, "COMPLETE").when(picked, "PICKED_UP").when(F.col("paid_at").isNotNull(), "PAID").alias(f"{prefix}state"),
            F.when(picked, F.col("picked_by")).alias(f"{prefix}courier"),
        )

    book = right.book.select(F.col("oid").alias("order_id"), "status0", "state0", "courier0")
    names = ["status", "state", "courier"]
    # What an order has not been given by the log is as stored.
    both = after(live, "live_").join(after(right, ""), "order_id", "full").join(book, "order_id").select(
        "order_id", *[F.coalesce(p + n, n + "0").alias(p + n) for p in ("live_", "") for n in names])
    same = [F.col("live_" + n).eqNullSafe(F.col(n)) for n in names]
    return both.filter(~(same[0] & same[1] & same[2]))


def late_order_events(events: DataFrame, lateness_seconds: int = 3600) -> DataFrame:
    """Events that arrived more than ``lateness_seconds`` after they happened.

    ``overtaken`` tells whether another event for the same order text, with a
    later ``ts``, arrived before it, i.e. whether the largest ``ts`` among the
    order's earlier arrivals exceeds the event's own.  That prefix maximum is
    computed without gathering an order's events in one task (see
    ``earlier_max``).  Events with no order text are never overtaken.
    """
    evs = distinct_events(events).select("event_id", "raw_order_id", "action", "ts", "received_at")
    lag_micros = F.unix_micros(F.col("received_at")) - F.unix_micros(F.col("ts"))
    keyed = earlier_max(
        evs.filter(F.col("raw_order_id").isNotNull()),
        key="raw_order_id", order=["received_at", "event_id"], value="ts", name="seen_max_ts",
    )
    unkeyed = evs.filter(F.col("raw_order_id").isNull()).withColumn(
        "seen_max_ts", F.lit(None).cast("timestamp")
    )
    return (
        keyed.unionByName(unkeyed)
        .filter(lag_micros > lateness_seconds * 1_000_000)
        .select(
            "event_id", "raw_order_id", "action",
            F.floor(lag_micros / 1_000_000).cast("bigint").alias("lag_seconds"),
            F.coalesce(F.col("seen_max_ts") > F.col("ts"), F.lit(False)).alias("overtaken"),
        )
    )


def earlier_max(df: DataFrame, key: str, order: list[str], value: str, name: str) -> DataFrame:
    """Add ``name``: the largest ``value`` among rows of the same ``key`` that
    come before the row in ``order`` (null for a key's first row).

    Rows are range partitioned on ``(key, *order)``, so a key holding a large
    share of the rows spans several partitions.  Each partition computes the
    running maximum of its own slice of a key; the per-partition maxima (one
    row per key and partition) carry the running maximum across partitions.
    The partitioned rows are written once so both passes see the same split.
    """
    parts = materialize(
        df.repartitionByRange(key, *order).withColumn("_part", F.spark_partition_id())
    )
    local = Window.partitionBy(key, "_part").orderBy(*order).rowsBetween(Window.unboundedPreceding, -1)
    within = parts.withColumn("_local_max", F.max(value).over(local))
    blocks = parts.groupBy(key, "_part").agg(F.max(value).alias("_block_max"))
    before = Window.partitionBy(key).orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    carried = blocks.select(key, "_part", F.max("_block_max").over(before).alias("_carried_max"))
    return (
        within.join(carried, [key, "_part"])
        .withColumn(name, F.greatest(F.col("_local_max"), F.col("_carried_max")))
        .drop("_part", "_local_max", "_carried_max")
    )


# ---------------------------------------------------------------------------
# Reference SQL (DuckDB).  Unlike the aggregations above, it walks each
# order's events one at a time with a recursive query, so it checks the
# position-based replay against the plain sequential reading of the rules.


def _cmp_sql(a: str) -> str:
    return f"(CASE WHEN lower({a}) LIKE '0x%' THEN lower({a}) ELSE '0x' || lower({a}) END)"


_PAY_ERROR_SQL = f"""CASE
  WHEN e.address IS NULL THEN 'Invalid credentials.'
  WHEN coalesce(coalesce(e.payer_balance, 0) < e.cost, FALSE) THEN 'Insufficient funds.'
  WHEN NOT coalesce(s.state = 'CREATED', FALSE) THEN 'Transfer already complete.'
  WHEN NOT coalesce({_cmp_sql('e.address')} = {_cmp_sql('e.buyer')}, FALSE) THEN 'Invalid customer account.'
END"""

_PICKUP_ERROR_SQL = """CASE
  WHEN NOT coalesce(s.status = 'CREATED', FALSE) THEN 'Invalid order id.'
  WHEN e.address IS NULL OR e.address = '' THEN 'Missing address.'
  WHEN NOT regexp_full_match(e.address, '^(0[xX])?[0-9a-fA-F]{40}$') THEN 'Invalid address.'
  WHEN NOT coalesce(s.state = 'PAID', FALSE) THEN 'Transfer not complete.'
END"""

_DELIVER_ERROR_SQL = f"""CASE
  WHEN NOT coalesce(e.actor_email = e.customer_email, FALSE)
       OR NOT coalesce(s.status = 'PENDING', FALSE) THEN 'Invalid order id.'
  WHEN e.address IS NULL THEN 'Invalid credentials.'
  WHEN NOT coalesce({_cmp_sql('e.address')} = {_cmp_sql('e.buyer')}, FALSE) THEN 'Invalid customer account.'
  WHEN coalesce(s.state = 'CREATED', FALSE) THEN 'Transfer not complete.'
  WHEN coalesce(s.state = 'PAID', FALSE) THEN 'Delivery not complete.'
END"""

_ERROR_SQL = f"""(CASE e.action WHEN 'pay' THEN ({_PAY_ERROR_SQL})
  WHEN 'pickup' THEN ({_PICKUP_ERROR_SQL}) WHEN 'deliver' THEN ({_DELIVER_ERROR_SQL}) END)"""


def replay_cte_sql(action: str | None = None) -> str:
    """CTEs ``outcomes`` (one row per distinct event) and ``final_book``
    (one row per stored order after the replay), for DuckDB."""
    only = f"AND action = '{action}'" if action else ""
    return f"""
evs AS (
  SELECT event_id, any_value(ts) AS ts, any_value(action) AS action, any_value(raw_order_id) AS raw_order_id,
         any_value(actor_email) AS actor_email, any_value(address) AS address,
         any_value(payer_balance) AS payer_balance
  FROM order_events WHERE TRUE {only} GROUP BY event_id
), parsed AS (
  SELECT *, CASE WHEN regexp_full_match(raw_order_id, '^ *[+-]?[0-9]+ *$')
                 THEN try_cast(trim(raw_order_id) AS BIGINT) END AS oid
  FROM evs
), book AS (
  SELECT o.id AS oid, o.status AS status0, o.customer_email, e.state AS state0, e.courier AS courier0,
         e.cost, e.buyer
  FROM store_orders o LEFT JOIN escrows e ON e.order_id = o.id
), checked AS (
  SELECT p.*, b.oid IS NOT NULL AS known,
         CASE WHEN p.raw_order_id IS NULL THEN 'Missing order id.'
              WHEN p.oid IS NULL OR p.oid < 0 OR (p.action = 'pickup' AND p.oid = 0) OR b.oid IS NULL
                THEN 'Invalid order id.' END AS id_error
  FROM parsed p LEFT JOIN book b ON b.oid = p.oid AND p.oid >= 0 AND NOT (p.action = 'pickup' AND p.oid = 0)
), ev AS (
  SELECT c.event_id, c.ts, c.action, c.actor_email, c.address, c.payer_balance, c.oid,
         b.customer_email, b.cost, b.buyer,
         row_number() OVER (PARTITION BY c.oid ORDER BY c.ts, c.event_id) AS rn
  FROM checked c JOIN book b ON b.oid = c.oid WHERE c.id_error IS NULL
), steps AS (
  WITH RECURSIVE walk(oid, rn, event_id, action, error, status, state, courier) AS (
    SELECT b.oid, 0, CAST(NULL AS BIGINT), CAST(NULL AS VARCHAR), CAST(NULL AS VARCHAR),
           b.status0, b.state0, b.courier0
    FROM book b WHERE b.oid IN (SELECT oid FROM ev)
    UNION ALL
    SELECT s.oid, e.rn, e.event_id, e.action, {_ERROR_SQL},
           CASE WHEN {_ERROR_SQL} IS NULL AND e.action = 'pickup' THEN 'PENDING'
                WHEN {_ERROR_SQL} IS NULL AND e.action = 'deliver' THEN 'COMPLETE'
                ELSE s.status END,
           CASE WHEN {_ERROR_SQL} IS NULL AND e.action = 'pay' THEN 'PAID'
                WHEN {_ERROR_SQL} IS NULL AND e.action = 'pickup' THEN 'PICKED_UP'
                WHEN {_ERROR_SQL} IS NULL AND e.action = 'deliver' THEN 'COMPLETE'
                ELSE s.state END,
           CASE WHEN {_ERROR_SQL} IS NULL AND e.action = 'pickup' THEN '0x' || lower(right(e.address, 40))
                ELSE s.courier END
    FROM walk s JOIN ev e ON e.oid = s.oid AND e.rn = s.rn + 1
  )
  SELECT * FROM walk
), outcomes AS (
  SELECT event_id, oid AS order_id, action, error, status, state, courier FROM steps WHERE rn > 0
  UNION ALL
  SELECT event_id, NULL, action, id_error, NULL, NULL, NULL FROM checked WHERE id_error IS NOT NULL
), last_step AS (
  SELECT oid, arg_max(status, rn) AS status, arg_max(state, rn) AS state, arg_max(courier, rn) AS courier,
         max(CASE WHEN action = 'deliver' AND error IS NULL THEN 1 ELSE 0 END) = 1 AS delivered_now
  FROM steps GROUP BY oid
), final_book AS (
  SELECT b.oid, coalesce(l.status, b.status0) AS status,
         CASE WHEN l.oid IS NULL THEN b.state0 ELSE l.state END AS state,
         CASE WHEN l.oid IS NULL THEN b.courier0 ELSE l.courier END AS courier,
         coalesce(l.delivered_now, FALSE) AS delivered_now
  FROM book b LEFT JOIN last_step l USING (oid)
)
"""


ORDER_EVENT_REPLAY_SQL = f"WITH {replay_cte_sql()} SELECT * FROM outcomes"
PAYMENT_OUTCOMES_SQL = f"WITH {replay_cte_sql('pay')} SELECT event_id, order_id, error, state FROM outcomes"
PICKUP_OUTCOMES_SQL = (
    f"WITH {replay_cte_sql('pickup')} SELECT event_id, order_id, error, status, state, courier FROM outcomes"
)
DELIVERY_OUTCOMES_SQL = (
    f"WITH {replay_cte_sql('deliver')} SELECT event_id, order_id, error, status, state FROM outcomes"
)

REPLAYED_STORE_ORDERS_SQL = f"""
WITH {replay_cte_sql()}
SELECT o.id, o.customer_email, o.price, o.timestamp, f.status
FROM store_orders o JOIN final_book f ON f.oid = o.id
"""

REPLAYED_ESCROWS_SQL = f"""
WITH {replay_cte_sql()}
SELECT e.order_id, e.owner, e.buyer, f.courier, e.cost, f.state
FROM escrows e JOIN final_book f ON f.oid = e.order_id
"""

REPLAY_SETTLEMENTS_SQL = f"""
WITH {replay_cte_sql()}, done AS (
  SELECT e.order_id, e.owner, {_cmp_sql('f.courier')} AS courier, e.cost
  FROM escrows e JOIN final_book f ON f.oid = e.order_id WHERE f.delivered_now
)
SELECT order_id, 'courier' AS party, courier AS address, CAST(floor(cost / 5) AS BIGINT) AS amount FROM done
UNION ALL
SELECT order_id, 'owner', owner, CAST(cost - floor(cost / 5) AS BIGINT) FROM done
"""

COURIER_EARNINGS_SQL = f"""
WITH {replay_cte_sql()}
SELECT {_cmp_sql('f.courier')} AS courier, CAST(count(*) AS BIGINT) AS n_orders,
       CAST(sum(floor(e.cost / 5)) AS BIGINT) AS amount
FROM escrows e JOIN final_book f ON f.oid = e.order_id
WHERE f.delivered_now AND f.courier IS NOT NULL
GROUP BY 1
"""

DELIVERY_QUEUE_AFTER_REPLAY_SQL = f"""
WITH {replay_cte_sql()}
SELECT o.id, o.customer_email AS email, coalesce(f.state = 'PAID', FALSE) AS paid
FROM store_orders o JOIN final_book f ON f.oid = o.id WHERE f.status = 'CREATED'
"""

_LATEST_SQL = "latest AS (SELECT epoch_us(max(received_at)) AS now FROM order_events)"

STALE_ORDERS_SQL = f"""
WITH {replay_cte_sql()}, {_LATEST_SQL}
SELECT o.id AS order_id, o.customer_email, o.timestamp, coalesce(f.state = 'PAID', FALSE) AS paid,
       CAST((now - epoch_us(o.timestamp)) // 86400000000 AS BIGINT) AS age_days
FROM store_orders o JOIN final_book f ON f.oid = o.id, latest
WHERE f.status = 'CREATED' AND now - epoch_us(o.timestamp) > 30 * 86400000000
"""

REFUND_CANDIDATES_SQL = f"""
WITH {replay_cte_sql()}, {_LATEST_SQL}, payments AS (
  SELECT x.order_id, min(e.ts) AS ts FROM outcomes x JOIN order_events e USING (event_id)
  WHERE x.action = 'pay' AND x.error IS NULL GROUP BY x.order_id
), paid AS (
  SELECT e.order_id, e.buyer, e.cost, coalesce(p.ts, o.timestamp AT TIME ZONE 'UTC') AS paid_at
  FROM escrows e JOIN store_orders o ON o.id = e.order_id JOIN final_book f ON f.oid = o.id
  LEFT JOIN payments p ON p.order_id = o.id
  WHERE f.status = 'CREATED' AND f.state = 'PAID'
)
SELECT order_id, buyer, cost, paid_at, CAST((now - epoch_us(paid_at)) // 86400000000 AS BIGINT) AS waiting_days
FROM paid, latest WHERE now - epoch_us(paid_at) > 30 * 86400000000
"""

ORDER_SETTLEMENTS_SQL = """
SELECT order_id, 'courier' AS party, courier AS address, CAST(floor(cost / 5) AS BIGINT) AS amount
FROM escrows WHERE state = 'COMPLETE'
UNION ALL
SELECT order_id, 'owner', owner, CAST(cost - floor(cost / 5) AS BIGINT) FROM escrows WHERE state = 'COMPLETE'
"""

LATE_ORDER_EVENTS_SQL = """
WITH evs AS (
  SELECT event_id, any_value(ts) AS ts, any_value(received_at) AS received_at,
         any_value(action) AS action, any_value(raw_order_id) AS raw_order_id
  FROM order_events GROUP BY event_id
)
SELECT e.event_id, e.raw_order_id, e.action,
       CAST(floor((epoch_us(e.received_at) - epoch_us(e.ts)) / 1000000) AS BIGINT) AS lag_seconds,
       EXISTS (SELECT 1 FROM evs f WHERE f.raw_order_id = e.raw_order_id AND f.ts > e.ts
               AND (f.received_at, f.event_id) < (e.received_at, e.event_id)) AS overtaken
FROM evs e
WHERE epoch_us(e.received_at) - epoch_us(e.ts) > CAST(3600000000 AS BIGINT)
"""


def after_replay_sql(report_sql: str) -> str:
    """A report's SQL run over the replayed order statuses."""
    return f"""
WITH {replay_cte_sql()}, replayed AS (
  SELECT o.id, o.customer_email, o.price, o.timestamp, f.status
  FROM store_orders o JOIN final_book f ON f.oid = o.id
)
SELECT * FROM ({report_sql.replace('store_orders', 'replayed')})
"""


def courier_workload(store: Store, replay: Replay) -> DataFrame:
    """Per courier after the replay: orders in transit (picked up, not yet
    delivered) and orders delivered, over all escrows."""
    escrows = replayed_escrows(store, replay).filter(F.col("courier").isNotNull())
    return escrows.groupBy(comparable_address(F.col("courier")).alias("courier")).agg(
        F.count_if(F.col("state") == "PICKED_UP").alias("in_transit"),
        F.count_if(F.col("state") == "COMPLETE").alias("delivered"),
    )


COURIER_WORKLOAD_SQL = f"""
WITH {replay_cte_sql()}
SELECT {_cmp_sql('f.courier')} AS courier,
       CAST(count(*) FILTER (WHERE f.state = 'PICKED_UP') AS BIGINT) AS in_transit,
       CAST(count(*) FILTER (WHERE f.state = 'COMPLETE') AS BIGINT) AS delivered
FROM escrows e JOIN final_book f ON f.oid = e.order_id
WHERE f.courier IS NOT NULL
GROUP BY 1
"""
