"""User registration as a stream.

Taken emails live in Spark's state store, case-folded and in groups by their hash,
as a call into Python for every single one would cost far more than judging it:
within a micro-batch the lowest passing ``request_id`` of an email wins, and
once an email is accepted every later request for it is rejected, across
micro-batches and restarts.  The stored users' emails are written once and
read as a second stream that marks them taken in the first micro-batch, so
no micro-batch joins the whole user table.  New user ids continue from a counter written
next to the output of the previous batch.
"""

from __future__ import annotations

from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

from retail_analytics.functions.text import fold
from retail_analytics.operators import users as rules
from retail_analytics.operators.ids import max_id, with_new_ids
from retail_analytics.schemas import REGISTRATIONS
from retail_analytics.sources.snapshots import materialize
from retail_analytics.streaming.common import last_counters, read_batches, read_stream, run_available, write_batch, write_once

JUDGED = "request_id long, forename string, surname string, email string, role string, error string"
RESULTS = T.StructType([
    T.StructField("request_id", T.LongType()),
    T.StructField("email", T.StringType()),
    T.StructField("error", T.StringType()),
    T.StructField("user_id", T.LongType()),
])


#: Stored emails in a group, about, and the least number of groups.
GROUP_EMAILS, LEAST_GROUPS = 256, 1000


def _judge_emails(key, batches: Iterator[pd.DataFrame], state: GroupState) -> Iterator[pd.DataFrame]:
    rows = pd.concat(list(batches), ignore_index=True)
    is_stored = rows["is_stored"].astype(bool)
    requests = rows[~is_stored].sort_values("request_id")
    before = set(state.get[0]) if state.exists else set()
    taken = before | set(rows["key"][is_stored])
    errors = []
    for r in requests.itertuples(index=False):
        if r.static_error is not None and not pd.isna(r.static_error):
            errors.append(r.static_error)
        elif r.key in taken:
            errors.append(rules.EMAIL_TAKEN)
        else:
            errors.append(None)
            taken.add(r.key)
    if len(taken) > len(before):
        state.update((list(taken),))
    if len(requests):
        out = requests[["request_id", "forename", "surname", "email", "role"]].copy()
        out["error"] = errors
        yield out


def judged_registrations(registrations: DataFrame, stored_emails: DataFrame, groups: int) -> DataFrame:
    """Streaming verdicts: static rules, then the taken-email state.

    ``stored_emails`` is a stream of case-folded emails already held by
    users (column ``folded``); each marks its email taken.  ``groups`` must stay the
    same for as long as the state is kept.
    """
    checked = registrations.select(
        "request_id", "forename", "surname", "email", "role",
        rules.registration_static_error().alias("static_error"),
    )
    key = F.when(F.col("static_error").isNull(), fold(F.col("email"))).otherwise(
        F.concat(F.lit("\u0000"), F.col("request_id").cast("string"))
    )
    request_rows = checked.select(key.alias("key"), F.lit(False).alias("is_stored"), *checked.columns)
    stored_rows = stored_emails.select(
        F.col("folded").alias("key"), F.lit(True).alias("is_stored"),
        # A null here would turn the ids of requests beside it into floating point.
        F.lit(0).cast("bigint").alias("request_id"),
        *[F.lit(None).cast(checked.schema[c].dataType).alias(c) for c in checked.columns if c != "request_id"],
    )
    group = F.pmod(F.xxhash64("key"), F.lit(groups))
    return request_rows.unionByName(stored_rows).withColumn("emails", group).groupBy("emails").applyInPandasWithState(
        _judge_emails, JUDGED, "taken array<string>", "append", GroupStateTimeout.NoTimeout
    )


def run_registration_stream(
    spark: SparkSession,
    registrations_path: str,
    users: DataFrame,
    out: str,
    checkpoint: str,
    max_files_per_trigger: int | None = None,
) -> None:
    """Process every registration file available under ``registrations_path``.

    Writes per batch: ``results`` (verdict and new user id per request),
    ``users`` (new users, without passwords) and ``counters``.
    """
    stream = read_stream(spark, registrations_path, REGISTRATIONS, max_files_per_trigger)
    stored_path = f"{out}/stored_emails"
    write_once(spark, stored_path, lambda: users.select(fold(F.col("email")).alias("folded")).distinct())
    stored = read_stream(spark, stored_path, T.StructType([T.StructField("folded", T.StringType())]))
    size = F.greatest(F.lit(LEAST_GROUPS), F.count(F.lit(1)) / GROUP_EMAILS).cast("bigint")
    write_once(spark, f"{out}/groups", lambda: users.agg(size.alias("groups")))
    judged = judged_registrations(stream, stored, spark.read.parquet(f"{out}/groups").first()["groups"])

    def per_batch(batch: DataFrame, batch_id: int) -> None:
        counters = last_counters(spark, f"{out}/counters", batch_id, ["users"]) or {"users": max_id(users)}
        frozen = materialize(batch)
        added = with_new_ids(
            frozen.filter(F.col("error").isNull()).select("request_id", "forename", "surname", "email", "role"),
            ["request_id"], counters["users"],
        )
        write_batch(added.select("id", "forename", "surname", "email", "role"), f"{out}/users", batch_id)
        results = frozen.join(added.select("request_id", F.col("id").alias("user_id")), "request_id", "left")
        write_batch(results.select("request_id", "email", "error", "user_id"), f"{out}/results", batch_id)
        written = spark.read.parquet(f"{out}/users/batch_id={batch_id:012d}")
        new = max(counters["users"], max_id(written))
        write_batch(spark.createDataFrame([(new,)], "users bigint"), f"{out}/counters", batch_id)

    run_available(judged.writeStream.foreachBatch(per_batch).option("checkpointLocation", checkpoint))


def stream_results(spark: SparkSession, out: str) -> DataFrame:
    return read_batches(spark, f"{out}/results", RESULTS)
