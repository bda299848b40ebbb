"""Write jobs: rejected inputs write nothing, written rows match the verdicts."""

import datetime
import glob
import json
import os

from pyspark.sql import functions as F

from retail_analytics.plans import catalog_load, jobs, users
from retail_analytics.session import output_root
from retail_analytics.sources.json_export import export_document, export_json
from retail_analytics.sources.tables import read_table


def latest_run(spark, job):
    runs = sorted(glob.glob(output_root(spark).replace("file:", "") + f"/{job}/run-*"), key=os.path.getctime)
    return "file://" + runs[-1] if not runs[-1].startswith("file:") else runs[-1]


def assert_extended(spark, source, out, table, new):
    """The written table holds exactly the stored rows and the new ones."""
    stored, written = read_table(spark, source, table), read_table(spark, f"{out}/store", table)
    assert jobs.same_rows(written, stored.unionByName(new.select(*stored.columns)))


def test_catalog_job_writes_only_accepted_uploads(spark, small):
    verdicts = catalog_load.catalog_upload_job(spark, small)
    out = latest_run(spark, "catalog_upload_job")
    products = spark.read.parquet(f"{out}/new_products")
    links = spark.read.parquet(f"{out}/new_links")
    added = verdicts.agg(F.sum("n_added")).first()[0]
    assert products.count() == added
    rejected = verdicts.filter(F.col("error").isNotNull()).select("upload_id")
    assert products.join(rejected, "upload_id", "left_semi").count() == 0
    assert links.join(rejected, "upload_id", "left_semi").count() == 0
    for table, new in (("products", products), ("product_categories", links)):
        assert_extended(spark, small, out, table, new)
    stored = read_table(spark, small, "categories")
    assert {tuple(r) for r in read_table(spark, f"{out}/store", "categories").collect()} == {
        tuple(r) for r in spark.read.parquet(f"{out}/categories").select("id", "name").collect()}
    assert stored.join(spark.read.parquet(f"{out}/categories"), ["id", "name"], "left_anti").count() == 0


def test_registration_job_stores_no_password(spark, small):
    verdicts = users.user_registration_job(spark, small)
    out = latest_run(spark, "user_registration_job")
    stored = read_table(spark, small, "users")
    written = spark.read.parquet(f"{out}/users")
    assert "password" not in written.columns and "password" not in verdicts.columns
    assert written.count() == stored.count() + verdicts.filter(F.col("error").isNull()).count()


def test_replay_job_is_repeatable(spark, small):
    first = {tuple(r) for r in jobs.order_event_replay_job(spark, small).collect()}
    second = {tuple(r) for r in jobs.order_event_replay_job(spark, small).collect()}
    assert first == second


def written_json(folder):
    (path,) = glob.glob(f"{folder.replace('file://', '').replace('file:', '')}/part-*")
    with open(path, encoding="utf-8") as f:
        return json.load(f)


def test_published_reports_hold_the_returned_rows(spark, small):
    rows = [r.asDict() for r in jobs.product_statistics_job(spark, small).collect()]
    document = written_json(latest_run(spark, "product_statistics_job") + "/document")["statistics"]
    by_name = lambda r: r["name"]
    assert sorted(document, key=by_name) == sorted(rows, key=by_name)
    ranked = jobs.category_statistics_job(spark, small).orderBy("rank").collect()
    document = written_json(latest_run(spark, "category_statistics_job") + "/document")
    assert document == {"statistics": [r["name"] for r in ranked]}


def test_json_of_odd_values_and_no_rows(spark, tmp_path):
    moment = datetime.datetime(2024, 1, 2, 3, 4, 5, 123456)
    df = spark.createDataFrame([(2, 'a "b"\n', moment), (1, None, None)], "n int, s string, t timestamp_ntz")
    export_document(df, f"{tmp_path}/rows", "rows", order=["n"])
    last = {"n": 2, "s": 'a "b"\n', "t": "2024-01-02T03:04:05.123456"}
    assert written_json(f"{tmp_path}/rows") == {"rows": [{"n": 1, "s": None, "t": None}, last]}
    export_document(df.limit(0), f"{tmp_path}/none", "rows")
    assert written_json(f"{tmp_path}/none") == {"rows": []}
    export_json(df.where("n = 2").coalesce(1), f"{tmp_path}/lines")
    assert written_json(f"{tmp_path}/lines") == last


def test_snapshots_differ_by_type_and_place_of_nulls(spark, small):
    assert {r["same"] for r in jobs.store_table_write(spark, small).collect()} == {True}
    rows = lambda values, types: spark.createDataFrame(values, types)
    a = rows([(1, None, 2)], "a int, b int, c int")
    assert jobs.same_rows(a, a)
    assert not jobs.same_rows(a, rows([(1, 2, None)], "a int, b int, c int"))
    assert not jobs.same_rows(a, rows([(1, None, 2)], "a int, b int, c long"))
    assert not jobs.same_rows(a, a.union(a))


def written_lines(folder):
    paths = glob.glob(f"{folder.replace('file://', '').replace('file:', '')}/part-*")
    lines = []
    for path in paths:
        with open(path, encoding="utf-8") as f:
            lines += [json.loads(line) for line in f]
    return lines


def test_catalog_export_publishes_every_product_and_category(spark, small):
    rows = {r.id: (r.name, sorted(r.categories)) for r in jobs.catalog_export(spark, small).collect()}
    out = latest_run(spark, "catalog_export")
    products = {p["id"]: (p["name"], sorted(p["categories"])) for p in written_lines(f"{out}/products")}
    assert products == rows and len(rows) == read_table(spark, small, "products").count()
    names = sorted(r.name for r in read_table(spark, small, "categories").collect())
    assert sorted(written_json(f"{out}/categories")["categories"]) == names


def test_order_history_export_holds_every_order_once(spark, small):
    jobs.order_history_export(spark, small)
    documents = written_lines(latest_run(spark, "order_history_export") + "/documents")
    found = {(d["customer_email"], o["order_id"]) for d in documents for o in d["orders"]}
    stored = {(r.customer_email, r.id) for r in read_table(spark, small, "store_orders").collect()}
    assert found == stored and sum(d["n_orders"] for d in documents) == len(stored)


def test_stored_rows_that_do_not_fit_are_flagged(spark, small):
    assert {r.valid for r in jobs.store_table_read(spark, small).collect()} == {True}
    orders = read_table(spark, small, "store_orders").limit(3)
    odd = orders.withColumn("status", F.lit("LOST")).union(orders.withColumn("price", F.lit(None).cast("decimal(18,2)")))
    assert {r.valid for r in jobs.store_table_check(odd).collect()} == {False}
