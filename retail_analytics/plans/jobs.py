"""Jobs that persist or publish: report documents, catalog and history
exports, store snapshots, the event replay job and the whole refresh cycle.

Every job writes into a fresh run folder (``session.new_run_dir``), never
over a path it reads, and returns a DataFrame over what it wrote.
"""

from __future__ import annotations

import secrets

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from retail_analytics import load_store
from retail_analytics.operators import baskets, catalog, erasure, history, ledger, lifecycle, merging, reports, search
from retail_analytics.operators import users as user_ops
from retail_analytics.operators.intake import Intake
from retail_analytics.schemas import ORDER_STATUSES
from retail_analytics.session import new_run_dir
from retail_analytics.sources.json_export import export_document, export_json, export_value_list
from retail_analytics.sources.snapshots import materialize, write_snapshot
from retail_analytics.sources.tables import read_table, write_store_table
from retail_analytics.store import Store


def product_statistics_job(spark: SparkSession, source: str) -> DataFrame:
    """Product report, published as ``{"statistics": [{name, sold, waiting}, ...]}``."""
    out = new_run_dir(spark, "product_statistics_job")
    rows = write_snapshot(reports.product_statistics(load_store(spark, source)), f"{out}/rows")
    export_document(rows, f"{out}/document", "statistics")
    return rows


def category_statistics_job(spark: SparkSession, source: str) -> DataFrame:
    """Category ranking, published as ``{"statistics": [names in rank order]}``."""
    out = new_run_dir(spark, "category_statistics_job")
    rows = write_snapshot(reports.category_statistics(load_store(spark, source)), f"{out}/rows")
    export_value_list(rows, "name", f"{out}/document", "statistics", order=["rank"])
    return rows


def catalog_export(spark: SparkSession, source: str) -> DataFrame:
    """Publish one JSON document per product and the list of category names."""
    store = load_store(spark, source)
    out = new_run_dir(spark, "catalog_export")
    docs = write_snapshot(search.product_documents(store), f"{out}/rows")
    export_json(docs.select("categories", "id", "name", "price"), f"{out}/products")
    export_value_list(store.categories, "name", f"{out}/categories", "categories", order=["name", "id"])
    return docs


def order_history_export(spark: SparkSession, source: str) -> DataFrame:
    """Publish every customer's order history, one JSON document per customer."""
    out = new_run_dir(spark, "order_history_export")
    docs = write_snapshot(history.order_history_by_customer(load_store(spark, source)), f"{out}/rows")
    export_json(docs, f"{out}/documents")
    return docs


def store_table_check(orders: DataFrame) -> DataFrame:
    """``store_orders`` rows with ``valid``: no null column and a known status."""
    no_nulls = F.lit(True)
    for c in orders.columns:
        no_nulls = no_nulls & F.col(c).isNotNull()
    return orders.withColumn(
        "valid", no_nulls & F.coalesce(F.col("status").isin(*ORDER_STATUSES), F.lit(False))
    )


def store_table_read(spark: SparkSession, source: str) -> DataFrame:
    """Read ``store_orders`` with its declared schema and flag rows that do not fit."""
    return store_table_check(read_table(spark, source, "store_orders"))


def fingerprint(df: DataFrame) -> DataFrame:
    """Row count and two order-independent hash sums: equal fingerprints mean
    equal multisets up to a negligible collision chance, without shuffling
    any rows."""
    # Hashes skip nulls, so each column's null flag is hashed beside it.
    cols = [x for c in df.columns for x in (F.col(c), F.col(c).isNull())]
    return df.agg(
        F.count(F.lit(1)).alias("n"),
        F.sum(F.xxhash64(*cols).cast("decimal(38,0)")).alias("h1"),
        F.sum(F.hash(*cols).cast("decimal(38,0)")).alias("h2"),
    )


def same_rows(a: DataFrame, b: DataFrame) -> bool:
    """Whether both have the same column names, types and multiset of rows."""
    return a.dtypes == b.dtypes and tuple(fingerprint(a).first()) == tuple(fingerprint(b).first())


def store_table_write(spark: SparkSession, source: str) -> DataFrame:
    """Write ``store_orders`` and ``order_lines`` as new snapshots and verify them."""
    out = new_run_dir(spark, "store_table_write")
    rows = []
    for table in ("store_orders", "order_lines"):
        src = read_table(spark, source, table)
        write_store_table(src, out, table)
        back = spark.read.parquet(f"{out}/{table}.parquet")
        rows.append((table, back.count(), same_rows(src, back)))
    return spark.createDataFrame(rows, "table string, n_rows bigint, same boolean")


def catalog_merge_job(spark: SparkSession, source: str) -> DataFrame:
    """Merge products and categories stored more than once under one name.

    Writes the four tables that change as complete new ones, and reports every removed
    id with what had pointed at it.
    """
    out = new_run_dir(spark, "catalog_merge_job")
    store = load_store(spark, source)
    products = materialize(merging.replaced_ids(store.products))
    categories = materialize(merging.replaced_ids(store.categories))
    merged = merging.merge_catalog(store, products, categories)
    for table in ("products", "categories", "product_categories", "order_lines"):
        write_store_table(getattr(merged, table), out, table)
    return write_snapshot(merging.merge_report(store, products, categories), f"{out}/merged")


def recommendation_job(spark: SparkSession, source: str) -> DataFrame:
    """Up to five products for every customer, by what is bought together."""
    out = new_run_dir(spark, "recommendation_job")
    store = load_store(spark, source)
    together = write_snapshot(baskets.products_bought_together(store), f"{out}/bought_together")
    return write_snapshot(baskets.recommendations(store, together), f"{out}/recommendations")


def payment_ledger_job(spark: SparkSession, source: str) -> DataFrame:
    """Book every payment and payout of the event log; write the ledger and last balances.

    Raises an error if money was lost or made, that is if the balances do not add up to 0.
    """
    out = new_run_dir(spark, "payment_ledger_job")
    store = load_store(spark, source)
    replay = lifecycle.replay_order_events(read_table(spark, source, "order_events"), store)
    booked = write_snapshot(ledger.payment_ledger(store, replay), f"{out}/ledger")
    balances = write_snapshot(ledger.last_balances(booked), f"{out}/balances")
    left = balances.agg(F.sum("balance")).first()[0]
    if left:
        raise ValueError(f"the balances of all accounts add up to {left}, not 0")
    return booked


def customer_erasure_job(spark: SparkSession, source: str) -> DataFrame:
    """Delete users as asked and remove their emails from orders, requests and events.

    Writes the four tables anew.  The secret behind the stand-ins is kept nowhere.
    """
    out = new_run_dir(spark, "customer_erasure_job")
    users = read_table(spark, source, "users")
    verdicts = materialize(user_ops.deletion_verdicts(read_table(spark, source, "deletions"), users))
    remaining = user_ops.remaining_users(users, verdicts)
    write_store_table(remaining, out, "users")
    erased = materialize(erasure.erased_emails(users, verdicts, remaining))
    secret = secrets.token_hex(32)
    counted = {}
    for name, table, column in (("n_orders", "store_orders", "customer_email"), ("n_requests", "order_requests", "customer_email"),
                                ("n_events", "order_events", "actor_email")):
        rows = read_table(spark, source, table)
        write_store_table(erasure.without_emails(rows, column, erased, secret), out, table)
        counted[name] = (rows, column)
    return write_snapshot(erasure.erasure_report(erased, counted), f"{out}/report")


def replay_outputs(events: DataFrame, store: Store, out: str) -> tuple[DataFrame, Store]:
    """Replay ``events`` on ``store``; write outcomes, both new snapshots and payouts."""
    replay = lifecycle.replay_order_events(events, store)
    outcomes = write_snapshot(replay.outcomes, f"{out}/outcomes")
    orders = write_snapshot(lifecycle.replayed_store_orders(store, replay), f"{out}/store_orders")
    escrows = write_snapshot(lifecycle.replayed_escrows(store, replay), f"{out}/escrows")
    write_snapshot(lifecycle.replay_settlements(store, replay, escrows), f"{out}/payouts")
    return outcomes, store.with_tables(store_orders=orders, escrows=escrows)


def order_event_replay_job(spark: SparkSession, source: str) -> DataFrame:
    """Apply the event log; write outcomes, new snapshots and payouts."""
    out = new_run_dir(spark, "order_event_replay_job")
    outcomes, _ = replay_outputs(read_table(spark, source, "order_events"), load_store(spark, source), out)
    return outcomes


def store_refresh_job(spark: SparkSession, source: str) -> DataFrame:
    """Run the shop's whole batch cycle on one snapshot and publish both reports.

    Steps: catalog uploads, registrations, deletions, order intake (against
    the refreshed catalog), event replay, payouts, then both sales reports on
    the result.  Each step writes only what it changes: new rows to append
    (products, links, orders, lines, escrows) and new snapshots of the tables
    whose existing rows change (categories, users, store_orders, escrows);
    the large unchanged tables are never rewritten.  Every written output is
    read back, which also keeps the lineage of later steps short.  Returns
    the product report of the refreshed store.
    """
    out = new_run_dir(spark, "store_refresh_job")
    store = load_store(spark, source)

    lines = read_table(spark, source, "catalog_lines")
    verdicts = write_snapshot(catalog.catalog_upload_verdicts(lines, store.products), f"{out}/catalog/verdicts")
    accepted = materialize(catalog.accepted_lines(lines, verdicts))
    new_products = write_snapshot(catalog.load_products(accepted, store.products), f"{out}/catalog/new_products")
    mentions = catalog.explode_categories(accepted)
    categories = write_snapshot(catalog.upsert_categories(mentions, store.categories), f"{out}/store/categories")
    links = write_snapshot(
        catalog.link_product_categories(mentions, new_products, categories, store.product_categories),
        f"{out}/catalog/new_links",
    )
    store = store.with_tables(
        products=store.products.unionByName(new_products.select("id", "name", "price")),
        categories=categories,
        product_categories=store.product_categories.unionByName(
            links.select("id", "product_id", "category_id")),
    )

    registrations = read_table(spark, source, "registrations")
    reg_verdicts = user_ops.registration_verdicts(registrations, store.users)
    added = write_snapshot(user_ops.new_users(reg_verdicts, store.users), f"{out}/users/new_users")
    write_snapshot(
        reg_verdicts.join(added.select("request_id", F.col("id").alias("user_id")), "request_id", "left")
        .select("request_id", "email", "error", "user_id"),
        f"{out}/users/registrations",
    )
    users = user_ops.registered_users(added, store.users)
    deletions = read_table(spark, source, "deletions")
    del_verdicts = write_snapshot(user_ops.deletion_verdicts(deletions, users), f"{out}/users/deletions")
    store = store.with_tables(
        users=write_snapshot(user_ops.remaining_users(users, del_verdicts), f"{out}/store/users")
    )

    intake = Intake(read_table(spark, source, "order_requests"), store, materialized=True)
    new_orders = write_snapshot(intake.headers().drop("request_id", "buyer"), f"{out}/intake/new_orders")
    new_lines = write_snapshot(
        intake.lines().select("id", "order_id", "product_id", "quantity"), f"{out}/intake/new_lines")
    new_escrows = write_snapshot(intake.escrows(), f"{out}/intake/new_escrows")
    write_snapshot(intake.results(), f"{out}/intake/results")
    store = store.with_tables(
        store_orders=store.store_orders.unionByName(new_orders),
        order_lines=store.order_lines.unionByName(new_lines),
        escrows=store.escrows.unionByName(new_escrows),
    )

    _, store = replay_outputs(read_table(spark, source, "order_events"), store, f"{out}/events")

    product_report = write_snapshot(reports.product_statistics(store), f"{out}/reports/product_rows")
    export_document(product_report, f"{out}/reports/product_statistics", "statistics")
    category_report = write_snapshot(reports.category_statistics(store), f"{out}/reports/category_rows")
    export_value_list(category_report, "name", f"{out}/reports/category_statistics", "statistics",
                      order=["rank"])
    return product_report
