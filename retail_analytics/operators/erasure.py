"""Removing deleted customers' emails from the order book and its logs."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from retail_analytics.functions.text import fold


def erased_emails(users: DataFrame, verdicts: DataFrame, remaining: DataFrame) -> DataFrame:
    """``folded, user_id``: emails that a deletion removed and no remaining user holds, with
    the lowest id of the users removed with it."""
    removed = verdicts.filter(F.col("user_id").isNotNull()).select(F.col("user_id").alias("id"))
    return (
        users.join(removed, "id", "left_semi").groupBy(fold(F.col("email")).alias("folded")).agg(F.min("id").alias("user_id"))
        .join(remaining.select(fold(F.col("email")).alias("folded")), "folded", "left_anti")
    )


def without_emails(rows: DataFrame, column: str, erased: DataFrame, secret: str) -> DataFrame:
    """``rows`` with erased emails in ``column`` replaced, and all else as it is.

    A stand-in is a digest of ``secret`` and the email as written: equal texts get equal
    stand-ins wherever the same secret is used, and without it nobody can try emails out.
    It has no ``@``, so it equals no email.
    """
    stand_in = F.concat(F.lit("erased-"), F.sha2(F.concat(F.lit(secret), F.col(column)), 256))
    names = rows.columns
    # The joined column has a name that no table uses.
    known = erased.select(F.col("folded").alias("_erased_email"))
    return rows.join(known, fold(F.col(column)) == F.col("_erased_email"), "left").withColumn(
        column, F.when(F.col("_erased_email").isNotNull(), stand_in).otherwise(F.col(column))).select(*names)


def erasure_report(erased: DataFrame, tables: dict[str, tuple[DataFrame, str]]) -> DataFrame:
    """``user_id`` and, per entry of ``tables`` (rows and their email column), how many rows
    hold the erased email."""
    report = erased
    for name, (rows, column) in tables.items():
        counts = rows.select(fold(F.col(column)).alias("folded")).join(erased, "folded", "left_semi").groupBy("folded").agg(
            F.count(F.lit(1)).alias(name))
        report = report.join(counts, "folded", "left")
    return report.select("user_id", *[F.coalesce(name, F.lit(0)).alias(name) for name in tables])


CUSTOMER_ERASURE_SQL = """
WITH req AS (
  SELECT lower(email) AS folded, row_number() OVER (PARTITION BY lower(email) ORDER BY request_id) AS k FROM deletions
), holders AS (
  SELECT id, lower(email) AS folded, row_number() OVER (PARTITION BY lower(email) ORDER BY id) AS k FROM users
), erased AS (
  SELECT folded, min(h.id) AS user_id FROM holders h LEFT JOIN req r USING (folded, k)
  GROUP BY folded HAVING count(r.k) = count(*)
)
SELECT user_id, (SELECT count(*) FROM store_orders WHERE lower(customer_email) = folded) AS n_orders,
       (SELECT count(*) FROM order_requests WHERE lower(customer_email) = folded) AS n_requests,
       (SELECT count(*) FROM order_events WHERE lower(actor_email) = folded) AS n_events
FROM erased
"""
