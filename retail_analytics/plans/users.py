"""User registration and deletion queries and jobs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from retail_analytics import load_store
from retail_analytics.operators import accounts
from retail_analytics.operators import users as ops
from retail_analytics.session import new_run_dir
from retail_analytics.sources.snapshots import write_snapshot
from retail_analytics.sources.tables import read_table


def registration_verdicts(spark: SparkSession, source: str) -> DataFrame:
    """Each registration's first error, or acceptance."""
    verdicts = ops.registration_verdicts(
        read_table(spark, source, "registrations"), read_table(spark, source, "users")
    )
    return verdicts.select("request_id", "email", "error")


def registered_users(spark: SparkSession, source: str) -> DataFrame:
    """The users table after adding accepted registrations."""
    users = read_table(spark, source, "users")
    verdicts = ops.registration_verdicts(read_table(spark, source, "registrations"), users)
    return ops.registered_users(ops.new_users(verdicts, users), users)


def user_registration_job(spark: SparkSession, source: str) -> DataFrame:
    """Register a batch of sign-ups; write the new users snapshot and verdicts.

    Passwords are dropped right after the length check: neither the users
    snapshot nor the verdicts carry them.
    """
    users = read_table(spark, source, "users")
    verdicts = ops.registration_verdicts(read_table(spark, source, "registrations"), users)
    added = ops.new_users(verdicts, users)
    out = new_run_dir(spark, "user_registration_job")
    write_snapshot(ops.registered_users(added, users), f"{out}/users")
    results = verdicts.join(
        added.select("request_id", F.col("id").alias("user_id")), "request_id", "left"
    ).select("request_id", "email", "error", "user_id")
    return write_snapshot(results, f"{out}/verdicts")


def deletion_verdicts(spark: SparkSession, source: str) -> DataFrame:
    """Which user each deletion request removes, or unknown."""
    return ops.deletion_verdicts(read_table(spark, source, "deletions"), read_table(spark, source, "users"))


def remaining_users(spark: SparkSession, source: str) -> DataFrame:
    """The users table after the deletion batch."""
    users = read_table(spark, source, "users")
    return ops.remaining_users(users, ops.deletion_verdicts(read_table(spark, source, "deletions"), users))


def user_deletion_job(spark: SparkSession, source: str) -> DataFrame:
    """Delete a batch of users; write the new users snapshot and verdicts."""
    users = read_table(spark, source, "users")
    out = new_run_dir(spark, "user_deletion_job")
    verdicts = write_snapshot(
        ops.deletion_verdicts(read_table(spark, source, "deletions"), users), f"{out}/verdicts"
    )
    write_snapshot(ops.remaining_users(users, verdicts), f"{out}/users")
    return verdicts


def linked_accounts(spark: SparkSession, source: str) -> DataFrame:
    """Groups of customer accounts tied together by shared wallets."""
    return accounts.linked_accounts(read_table(spark, source, "order_events"), load_store(spark, source))
