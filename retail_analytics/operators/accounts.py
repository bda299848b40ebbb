"""Groups of customer accounts that use the same wallets."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from retail_analytics.functions.identity import canonical_address, is_address
from retail_analytics.functions.text import fold
from retail_analytics.operators.graphs import components
from retail_analytics.operators.lifecycle import DELIVER, PAY
from retail_analytics.sources.snapshots import materialize
from retail_analytics.store import Store


def wallet_uses(events: DataFrame, store: Store) -> DataFrame:
    """Distinct ``email, wallet``: buyers of orders and signers of payments and
    deliveries, accepted or not.  Malformed wallets are left out."""
    bought = store.store_orders.select(F.col("id").alias("order_id"), F.col("customer_email").alias("email")).join(
        store.escrows.select("order_id", F.col("buyer").alias("address")), "order_id").select("email", "address")
    signed = events.filter(F.col("action").isin(PAY, DELIVER)).select(F.col("actor_email").alias("email"), "address")
    address = F.col("address")
    return bought.unionByName(signed).filter(is_address(address)).select(
        fold(F.col("email")).alias("email"), canonical_address(address).alias("wallet")).distinct()


def linked_accounts(events: DataFrame, store: Store) -> DataFrame:
    """Emails tied together by shared wallets, directly or through other emails.

    Every email of a wallet is linked with the wallet's first one only, so a wallet
    that many share gives as many links as it has emails, not all their pairs.
    """
    uses = materialize(wallet_uses(events, store))
    first = uses.groupBy("wallet").agg(F.min("email").alias("b"))
    links = uses.join(first, "wallet").select(F.col("email").alias("a"), "b")
    groups = components(links).select(F.col("node").alias("email"), F.col("root").alias("group_email"))
    emails = groups.groupBy("group_email").agg(F.count(F.lit(1)).alias("n_emails"))
    wallets = uses.join(groups, "email").select("group_email", "wallet").distinct().groupBy("group_email").agg(
        F.count(F.lit(1)).alias("n_wallets"))
    return groups.join(emails.join(wallets, "group_email"), "group_email").select(
        "email", "group_email", "n_emails", "n_wallets")


LINKED_ACCOUNTS_SQL = """
WITH RECURSIVE raw AS (
  SELECT o.customer_email AS email, e.buyer AS address FROM store_orders o JOIN escrows e ON e.order_id = o.id
  UNION ALL
  SELECT actor_email, address FROM order_events WHERE action IN ('pay', 'deliver')
), uses AS (
  SELECT DISTINCT lower(email) AS email, '0x' || lower(right(address, 40)) AS wallet
  FROM raw WHERE regexp_full_match(address, '(0[xX])?[0-9a-fA-F]{40}')
), reach(a, b) AS (
  SELECT email, email FROM uses
  UNION
  SELECT r.a, v.email FROM reach r JOIN uses u ON u.email = r.b JOIN uses v ON v.wallet = u.wallet
), grouped AS (SELECT a AS email, min(b) AS group_email, count(*) AS n_emails FROM reach GROUP BY a HAVING count(*) > 1)
SELECT g.*, w.n_wallets FROM grouped g JOIN (
  SELECT group_email, count(DISTINCT wallet) AS n_wallets FROM grouped JOIN uses USING (email) GROUP BY group_email
) w USING (group_email)
"""
