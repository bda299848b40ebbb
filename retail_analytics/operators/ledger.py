"""What wallets paid and received by the event log, with running balances."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from retail_analytics.functions.identity import comparable_address
from retail_analytics.operators.ids import running_sum
from retail_analytics.operators.lifecycle import Replay, replay_cte_sql, replayed_escrows
from retail_analytics.store import Store

#: The account that holds money between payment and delivery.
ESCROW = "escrow"
NO_COURIER = "0x" + "0" * 40


def payment_ledger(store: Store, replay: Replay) -> DataFrame:
    """One row per accepted payment or delivery and account that it touches.

    A payment moves an order's cost from its buyer to ``escrow``; a delivery moves a
    fifth of it, rounded down, on to the courier and the rest to the owner.  ``balance``
    is the account's sum so far, from 0 before the log.  Two accounts take part in most
    events; their rows are summed up by many tasks (``running_sum``).
    """
    wallet = lambda name: F.coalesce(comparable_address(F.col(name)), F.lit(NO_COURIER))
    escrows = replayed_escrows(store, replay).select(
        F.col("order_id").alias("oid"), wallet("buyer").alias("buyer"), wallet("owner").alias("owner"),
        wallet("courier").alias("courier"), "cost")
    cost, share = F.col("cost"), F.expr("cost DIV 5")
    move = lambda mark, account, amount: F.struct(F.col(mark).alias("at"), account.alias("account"), amount.alias("amount"))
    moves = replay.marks.join(escrows, "oid").select("oid", F.inline(F.array(
        move("paid_at", F.col("buyer"), -cost), move("paid_at", F.lit(ESCROW), cost),
        move("delivered_at", F.lit(ESCROW), -cost), move("delivered_at", F.col("courier"), share),
        move("delivered_at", F.col("owner"), cost - share),
    ))).filter(F.col("at").isNotNull())
    booked = moves.groupBy("account", "at.event_id", "at.ts", F.col("oid").alias("order_id")).agg(F.sum("amount").alias("amount"))
    exact = booked.withColumn("exact", F.col("amount").cast("decimal(28,0)"))
    return running_sum(exact, ["account"], ["ts", "event_id"], "exact", "balance").select(
        "account", "event_id", "order_id", "ts", "amount", F.col("balance").cast("decimal(38,0)").alias("balance"))


def last_balances(ledger: DataFrame) -> DataFrame:
    """``account, balance`` after each account's last event."""
    return ledger.groupBy("account").agg(F.max_by("balance", F.struct("ts", "event_id")).alias("balance"))


PAYMENT_LEDGER_SQL = f"""
WITH {replay_cte_sql()}, done AS (
  SELECT e.event_id, e.ts, x.action, c.order_id, c.cost, lower(c.buyer) AS buyer, lower(c.owner) AS owner,
         lower(coalesce(x.courier, '{NO_COURIER}')) AS courier
  FROM outcomes x JOIN (SELECT event_id, any_value(ts) AS ts FROM order_events GROUP BY event_id) e USING (event_id)
  JOIN escrows c ON c.order_id = x.order_id WHERE x.error IS NULL
), moves AS (
  SELECT event_id, ts, order_id, buyer AS account, -cost AS amount FROM done WHERE action = 'pay'
  UNION ALL SELECT event_id, ts, order_id, 'escrow', cost FROM done WHERE action = 'pay'
  UNION ALL SELECT event_id, ts, order_id, 'escrow', -cost FROM done WHERE action = 'deliver'
  UNION ALL SELECT event_id, ts, order_id, courier, cost // 5 FROM done WHERE action = 'deliver'
  UNION ALL SELECT event_id, ts, order_id, owner, cost - cost // 5 FROM done WHERE action = 'deliver'
), booked AS (
  SELECT CASE WHEN account = 'escrow' OR account LIKE '0x%' THEN account ELSE '0x' || account END AS account,
         event_id, order_id, ts, CAST(sum(amount) AS BIGINT) AS amount
  FROM moves GROUP BY ALL
)
SELECT *, CAST(sum(amount) OVER (PARTITION BY account ORDER BY ts, event_id) AS DECIMAL(38,0)) AS balance FROM booked
"""
