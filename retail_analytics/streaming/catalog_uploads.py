"""Catalog uploads as a stream: lines arrive mixed, each upload loads whole.

The lines of an upload wait in Spark's state store until all have arrived.  A
completed upload leaves the state at the arrival number of the line that completed
it, and only a mark stays, so late copies change nothing.  Uploads share states by a hash
of their id, as a call into Python costs more than an upload.  Uploads are then judged
in the order in which they were completed, each against the stored products and the
lines of all uploads accepted before it.

A micro-batch reads the names of stored products only from the folders that its own
names lie in (``common.Lookup``).  Products, categories and links of accepted uploads
go to one folder per micro-batch and are numbered from where the last one ended, so
neither the size of micro-batches nor a restart changes them.
"""

from __future__ import annotations

import json
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

from retail_analytics.functions.text import fold
from retail_analytics.operators import catalog
from retail_analytics.operators.ids import max_id
from retail_analytics.schemas import CATALOG_FEED
from retail_analytics.sources.snapshots import materialize
from retail_analytics.store import Store
from retail_analytics.streaming.common import (
    Lookup, batch_path, last_counters, read_batches, read_earlier, read_stream, run_available, write_batch,
)

COMPLETED = "upload_id string, completed_at long, line_no long, line string"

#: The uploads of a group as a JSON object: by id the length and the lines by number that
#: have arrived, or null once the upload is complete.
WAITING = "uploads string"

#: Groups of uploads that share a state.
GROUPS = 256

RESULTS = T.StructType([
    T.StructField("upload_id", T.StringType()),
    T.StructField("accepted", T.BooleanType()),
    T.StructField("error", T.StringType()),
    T.StructField("n_added", T.LongType()),
])


def _collect_lines(key, batches: Iterator[pd.DataFrame], state: GroupState) -> Iterator[pd.DataFrame]:
    uploads = json.loads(state.get[0]) if state.exists else {}
    completed = []
    for row in pd.concat(list(batches), ignore_index=True).sort_values("seq").itertuples(index=False):
        upload = uploads.setdefault(row.upload_id, {"n_lines": None, "lines": {}})
        if upload is None:
            continue
        lines = upload["lines"]
        lines.setdefault(str(row.line_no), row.line)
        if upload["n_lines"] is None and row.line_no == 0:
            upload["n_lines"] = row.n_lines
        n_lines = upload["n_lines"]
        if n_lines and 0 < n_lines <= len(lines) and all(str(n) in lines for n in range(n_lines)):
            completed += [(row.upload_id, row.seq, n, lines[str(n)]) for n in range(n_lines)]
            uploads[row.upload_id] = None
    state.update((json.dumps(uploads),))
    if completed:
        yield pd.DataFrame(completed, columns=["upload_id", "completed_at", "line_no", "line"])


def completed_uploads(feed: DataFrame) -> DataFrame:
    """The lines of each upload once all of them have arrived.

    ``feed`` is a stream in ``seq`` order.  Of several rows for one line the first
    counts.  An upload's length is that on its line 0; lines beyond it are ignored.
    """
    # Missing numbers complete nothing, and would turn those beside them into floating point.
    numbered = feed.filter(F.col("line_no").isNotNull()).withColumn("n_lines", F.coalesce("n_lines", F.lit(0)))
    group = F.pmod(F.xxhash64("upload_id"), F.lit(GROUPS))
    return numbered.withColumn("group", group).groupBy("group").applyInPandasWithState(
        _collect_lines, COMPLETED, WAITING, "append", GroupStateTimeout.NoTimeout
    )


def run_catalog_upload_stream(
    spark: SparkSession,
    feed_path: str,
    store: Store,
    out: str,
    checkpoint: str,
    max_files_per_trigger: int | None = None,
) -> None:
    """Process every feed file available under ``feed_path``.

    Writes per batch: ``results`` (one row per completed upload), ``products``,
    ``categories`` and ``links`` (rows to append to the store) and ``counters``
    (the largest ids given so far).
    """
    feed = read_stream(spark, feed_path, CATALOG_FEED, max_files_per_trigger)
    stored = Lookup(
        spark, f"{out}/stored_names", "folded",
        lambda: store.products.select(fold(F.col("name")).alias("folded"), "name", "id"),
    )

    def per_batch(batch: DataFrame, batch_id: int) -> None:
        completed = materialize(batch)
        # Uploads go by the place at which they were completed, which orders them.
        uploads = completed.select("upload_id", F.col("completed_at").alias("place")).distinct()
        lines = completed.select(F.col("completed_at").alias("upload_id"), "line_no", "line")
        if lines.isEmpty():
            write_batch(spark.createDataFrame([], RESULTS), f"{out}/results", batch_id)
            return
        names = catalog.validate_catalog_lines(lines).select(fold(F.col("name")).alias("folded"))
        added_before = read_earlier(spark, f"{out}/products", "id bigint, name string, price decimal(18,2)", batch_id)
        known = stored.find(names).select("id", "name").unionByName(added_before.select("id", "name"))
        verdicts = materialize(catalog.catalog_upload_serial(lines, known))
        accepted = materialize(catalog.accepted_lines(lines, verdicts))

        counters = last_counters(spark, f"{out}/counters", batch_id, ["products", "links"]) or {
            "products": max_id(store.products), "links": max_id(store.product_categories),
        }
        products = materialize(catalog.load_products(accepted, store.products, counters["products"]))
        mentions = catalog.explode_categories(accepted)
        old = store.categories.select("id", "name").unionByName(
            read_earlier(spark, f"{out}/categories", "id bigint, name string", batch_id))
        categories = materialize(catalog.upsert_categories(mentions, old))
        write_batch(catalog.link_product_categories(
            mentions, products, categories, store.product_categories, counters["links"],
        ).select("id", "product_id", "category_id"), f"{out}/links", batch_id)
        write_batch(categories.join(old.select("id"), "id", "left_anti"), f"{out}/categories", batch_id)
        write_batch(products.select("id", "name", "price"), f"{out}/products", batch_id)
        # Ids have no gaps, so the numbers of rows tell the last ones.
        links = spark.read.parquet(batch_path(f"{out}/links", batch_id))
        new = (counters["products"] + accepted.count(), counters["links"] + links.count())
        write_batch(spark.createDataFrame([new], "products bigint, links bigint"), f"{out}/counters", batch_id)
        write_batch(
            uploads.join(verdicts.withColumnRenamed("upload_id", "place"), "place")
            .select("upload_id", "accepted", "error", F.col("n_added").cast("bigint").alias("n_added")),
            f"{out}/results", batch_id,
        )

    completed = completed_uploads(feed)
    run_available(completed.writeStream.foreachBatch(per_batch).option("checkpointLocation", checkpoint))


def stream_results(spark: SparkSession, out: str) -> DataFrame:
    """One row for every upload completed so far."""
    return read_batches(spark, f"{out}/results", RESULTS)
