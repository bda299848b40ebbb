"""Order intake as a stream.

Request ids already seen are dropped by Spark's streaming de-duplication.
Each micro-batch judges its requests against the stored catalog and writes them
once, with the items of accepted ones.  New orders, lines and escrows are numbered
by request id when they are published, so their ids equal those of one batch run
over the whole input, in whatever order and batches requests arrive.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from retail_analytics.operators.intake import Intake
from retail_analytics.schemas import ORDER_REQUESTS
from retail_analytics.sources.snapshots import materialize
from retail_analytics.store import Store
from retail_analytics.streaming.common import read_stream, run_available, write_batch

JUDGED = "request_id bigint, customer_email string, ts timestamp_ntz, error string, buyer string, price decimal(18,2)"
ITEMS = "request_id bigint, pos int, product_id bigint, quantity bigint"


def run_order_request_stream(
    spark: SparkSession,
    requests_path: str,
    store: Store,
    out: str,
    checkpoint: str,
    max_files_per_trigger: int | None = None,
) -> None:
    """Process every request file available under ``requests_path``.

    Writes per batch: ``requests`` (each with its error or total) and ``items``
    (those of accepted requests).
    """
    requests = read_stream(spark, requests_path, ORDER_REQUESTS, max_files_per_trigger).dropDuplicates(
        ["request_id"]
    )

    def per_batch(batch: DataFrame, batch_id: int) -> None:
        intake = Intake(materialize(batch), store, materialized=True)
        judged = materialize(intake.summary)
        accepted = judged.filter(F.col("error").isNull()).select("request_id")
        items = intake.validated.filter(F.col("pos").isNotNull()).join(accepted, "request_id", "left_semi")
        write_batch(items.select("request_id", "pos", "product_id", "quantity"), f"{out}/items", batch_id)
        write_batch(judged, f"{out}/requests", batch_id)

    run_available(requests.writeStream.foreachBatch(per_batch).option("checkpointLocation", checkpoint))


def published_intake(spark: SparkSession, out: str, store: Store) -> Intake:
    """New orders, lines, escrows and results of every request processed so far."""
    return Intake.of_judged(
        spark.read.schema(JUDGED).parquet(f"{out}/requests"), spark.read.schema(ITEMS).parquet(f"{out}/items"), store
    )


def stream_results(spark: SparkSession, out: str, store: Store) -> DataFrame:
    """One row per request processed so far: its error, or its order's id and cost."""
    return published_intake(spark, out, store).results()
