"""Streams split into several files and stopped half way must equal the batch results."""

import datetime as dt
import os
import shutil
import tempfile
from decimal import Decimal

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from retail_analytics import load_store
from retail_analytics.operators import users
from retail_analytics.schemas import STORE_TABLES
from retail_analytics.sources.tables import read_table
from retail_analytics.store import Store
from retail_analytics.streaming import catalog_uploads, registrations
from tests.test_properties import reference_price


ARRIVAL = {"order_events": ["received_at", "event_id"], "registrations": ["request_id"], "catalog_feed": ["seq"]}


def _two_phase(source, table, run, n_files=5):
    data = pq.read_table(os.path.join(source, f"{table}.parquet")).sort_by(
        [(c, "ascending") for c in ARRIVAL[table]])
    return _in_two(data, run, n_files)


def _in_two(data, run, n_files):
    """Offer rows in order as files, in two rounds with a restart between."""
    folder = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    size = -(-data.num_rows // n_files)
    os.makedirs(f"{folder}/staging")
    os.makedirs(f"{folder}/input")
    paths = []
    for i in range(n_files):
        p = f"{folder}/staging/part-{i:05d}.parquet"
        pq.write_table(data.slice(i * size, size), p)
        paths.append(p)
    for phase in (paths[:2], paths[2:]):
        for p in phase:
            target = f"{folder}/input/{os.path.basename(p)}"
            shutil.copyfile(p, target)
            stamp = 1_700_000_000 + paths.index(p)
            os.utime(target, (stamp, stamp))
        run(f"file://{folder}/input", f"file://{folder}/out", f"file://{folder}/checkpoint")
    return f"file://{folder}/out"


def test_registration_stream_equals_batch(spark, small):
    stored = read_table(spark, small, "users")
    out = _two_phase(small, "registrations",
                     lambda s, o, c: registrations.run_registration_stream(spark, s, stored, o, c, 1))
    got = {tuple(r) for r in registrations.stream_results(spark, out).collect()}
    verdicts = users.registration_verdicts(read_table(spark, small, "registrations"), stored)
    added = users.new_users(verdicts, stored)
    want = {tuple(r) for r in verdicts.join(added.select("request_id", F.col("id").alias("user_id")),
                                             "request_id", "left")
            .select("request_id", "email", "error", "user_id").collect()}
    assert got == want


def plain_uploads(feed, stored_names):
    """One arriving line at a time: ``upload_id`` to ``accepted, error, n_added``."""
    names, held, lengths, out = {n.lower() for n in stored_names}, {}, {}, {}
    for row in feed.sort_values("seq").itertuples():
        if row.upload_id in out:
            continue
        lines = held.setdefault(row.upload_id, {})
        lines.setdefault(row.line_no, row.line)
        if row.line_no == 0:
            lengths.setdefault(row.upload_id, row.n_lines)
        n = lengths.get(row.upload_id, 0)
        if n < 1 or any(i not in lines for i in range(n)):
            continue
        error = None
        for i in range(n):
            fields = lines[i].split(",")
            if len(fields) != 3:
                error = f"Incorrect number of values on line {i}."
            elif reference_price(fields[2]) is None:
                error = f"Incorrect price on line {i}."
            elif fields[1].lower() in names:
                error = f"Product {fields[1]} already exists."
            if error:
                break
        out[row.upload_id] = (error is None, error, 0 if error else n)
        if error is None:
            names |= {lines[i].split(",")[1].lower() for i in range(n)}
    return out


@pytest.mark.parametrize("folder,n_files", [("odd", 3), ("odd", 7), ("small", 4)])
def test_upload_stream_equals_one_line_at_a_time(spark, request, folder, n_files):
    source = request.getfixturevalue(folder)
    store = load_store(spark, source)
    out = _two_phase(source, "catalog_feed", lambda s, o, c: catalog_uploads.run_catalog_upload_stream(
        spark, s, store, o, c, 1), n_files)
    got = {r.upload_id: (r.accepted, r.error, r.n_added) for r in catalog_uploads.stream_results(spark, out).collect()}
    feed = read_table(spark, source, "catalog_feed").toPandas()
    assert got == plain_uploads(feed, [r.name for r in store.products.collect()])
    products, links = (spark.read.parquet(f"{out}/{t}") for t in ("products", "links"))
    last = max(r.id for r in store.products.collect())
    n_added = sum(n for _, _, n in got.values())
    assert sorted(r.id for r in products.collect()) == list(range(last + 1, last + 1 + n_added))
    categories = store.categories.select("id").union(spark.read.parquet(f"{out}/categories").select("id"))
    assert categories.count() == categories.distinct().count()
    assert links.join(products.select(F.col("id").alias("product_id")), "product_id", "left_anti").isEmpty()
    assert links.join(categories.select(F.col("id").alias("category_id")), "category_id", "left_anti").isEmpty()
    assert links.count() >= n_added


def test_uploads_wait_for_their_last_line(spark):
    # Made-up uploads: a is completed by its first line, b repeats a name of a, c never ends.
    feed = [("a", 1, 2, "x,Two,2"), ("b", 0, 1, "x,one,1"), ("c", 0, 2, "x,Six,1"), ("a", 1, 2, "bad"), ("a", 0, 2, "x|y,One,1"),
            ("a", 0, 2, "x,One,1"), ("d", 0, 1, "x,ONE,1"), ("e", 0, 1, "y,Two ,1"), ("f", 0, 0, "x,Nil,1"), ("e", 5, 1, "late")]
    data = pa.table({"seq": range(len(feed)), **{
        name: [row[i] for row in feed] for i, name in enumerate(("upload_id", "line_no", "n_lines", "line"))}})
    empty = {t: spark.createDataFrame([], STORE_TABLES[t]) for t in STORE_TABLES}
    for n_files in (2, 10):
        out = _in_two(data, lambda s, o, c: catalog_uploads.run_catalog_upload_stream(
            spark, s, Store(**empty), o, c, 1), n_files)
        got = {tuple(r) for r in catalog_uploads.stream_results(spark, out).collect()}
        assert got == {("b", True, None, 1), ("a", False, "Product One already exists.", 0), ("e", True, None, 1),
                       ("d", False, "Product ONE already exists.", 0)}
        assert {tuple(r) for r in spark.read.parquet(f"{out}/products").select("id", "name").collect()} == {(1, "one"), (2, "Two ")}
        assert {tuple(r) for r in spark.read.parquet(f"{out}/categories").select("id", "name").collect()} == {(1, "x"), (2, "y")}


def states_kept(spark, out):
    """How many states the Python step of the stream that wrote ``out`` keeps."""
    checkpoint = out.removesuffix("/out") + "/checkpoint"
    steps = {r.operatorName: r.operatorId for r in spark.read.format("state-metadata").load(checkpoint).collect()}
    return spark.read.format("statestore").option("operatorId", steps["applyInPandasWithState"]).load(checkpoint).count()


def test_uploads_share_states(spark, monkeypatch):
    monkeypatch.setattr(catalog_uploads, "GROUPS", 2)
    # Made-up uploads of one line; the last one never ends.
    data = pa.table({"seq": range(9), "upload_id": [f"u{i}" for i in range(9)], "line_no": [0] * 9,
                     "n_lines": [1] * 8 + [2], "line": [f"x,Name {i},1" for i in range(9)]})
    empty = {t: spark.createDataFrame([], STORE_TABLES[t]) for t in STORE_TABLES}
    out = _in_two(data, lambda s, o, c: catalog_uploads.run_catalog_upload_stream(spark, s, Store(**empty), o, c, 1), 3)
    assert {tuple(r) for r in catalog_uploads.stream_results(spark, out).collect()} == {(f"u{i}", True, None, 1) for i in range(8)}
    assert states_kept(spark, out) <= 2


def test_emails_share_states(spark, odd, monkeypatch):
    monkeypatch.setattr(registrations, "LEAST_GROUPS", 4)
    stored = read_table(spark, odd, "users")
    out = _two_phase(odd, "registrations", lambda s, o, c: registrations.run_registration_stream(spark, s, stored, o, c, 1), 2)
    assert states_kept(spark, out) <= max(4, stored.count() // 256)
    verdicts = users.registration_verdicts(read_table(spark, odd, "registrations"), stored)
    rows = lambda df: {tuple(r) for r in df.select("request_id", "email", "error").collect()}
    assert rows(registrations.stream_results(spark, out)) == rows(verdicts)
