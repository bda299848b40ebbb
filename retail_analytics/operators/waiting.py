"""How long orders wait, and how many wait at each moment, from the event log."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from retail_analytics.operators.ids import running_sum
from retail_analytics.operators.lifecycle import Replay, replay_cte_sql, stored_as_utc
from retail_analytics.sources.snapshots import materialize
from retail_analytics.store import Store

#: Values that share a block when a percentile is looked up.
_BLOCK = 4096


def exact_percentiles(df: DataFrame, group: list[str], value: str, shares: dict[str, tuple[int, int]]) -> DataFrame:
    """Exact percentiles of a whole number per group, and ``n``, the rows in it.

    ``shares`` maps a column to a fraction: ``(1, 2)`` gives the smallest value that at
    least half of the group's values do not exceed.  Rows are counted per value, values
    per block of 4,096.  Running sums over a group's blocks find the block that holds a
    percentile, those within it the value, so a group is never gathered.
    """
    counts = materialize(df.groupBy(*group, value).agg(F.count(F.lit(1)).alias("_n")).withColumn(
        "_block", F.floor(F.col(value) / _BLOCK)))
    blocks = counts.groupBy(*group, "_block").agg(F.sum("_n").alias("_n"))
    whole, so_far = Window.partitionBy(*group), Window.partitionBy(*group).orderBy("_block")
    placed = blocks.withColumn("n", F.sum("_n").over(whole)).withColumn("_end", F.sum("_n").over(so_far))
    wanted = F.explode(F.array(*[
        F.struct(F.lit(name).alias("_name"), F.ceil(F.col("n") * part / of).alias("_rank")) for name, (part, of) in shares.items()
    ])).alias("_wanted")
    found = placed.select("*", wanted).select("*", "_wanted.*").filter(
        (F.col("_rank") <= F.col("_end")) & (F.col("_rank") > F.col("_end") - F.col("_n"))
    ).select(*group, "_block", "n", "_name", (F.col("_rank") - F.col("_end") + F.col("_n")).alias("_rank"))
    inside = Window.partitionBy(*group, "_name").orderBy(value)
    return (
        found.join(counts, [*group, "_block"]).withColumn("_end", F.sum("_n").over(inside))
        .filter(F.col("_end") >= F.col("_rank"))
        .groupBy(*group).agg(F.first("n").alias("n"), *[F.min(F.when(F.col("_name") == name, F.col(value))).alias(name) for name in shares])
    )


def fulfilment_times(store: Store, replay: Replay) -> DataFrame:
    """Median and 90th percentile, per month of the order, of the time to payment, from
    there to pickup and from there to delivery.  Steps before the log have no time."""
    orders = store.store_orders.select(F.col("id").alias("oid"), "timestamp")
    stage = lambda name, since, until: F.struct(
        F.lit(name).alias("stage"), F.floor((F.unix_micros(until) - F.unix_micros(since)) / 1_000_000).alias("seconds"))
    paid, picked, delivered = (F.col(f"{mark}.ts") for mark in ("paid_at", "picked_at", "delivered_at"))
    times = replay.marks.join(orders, "oid").select(
        F.trunc("timestamp", "month").alias("month"),
        F.inline(F.array(stage("payment", stored_as_utc(F.col("timestamp")), paid), stage("pickup", paid, picked),
                         stage("delivery", picked, delivered))),
    ).filter(F.col("seconds").isNotNull())
    return exact_percentiles(
        times, ["month", "stage"], "seconds", {"median_seconds": (1, 2), "p90_seconds": (9, 10)}
    ).select("month", "stage", F.col("n").alias("n_orders"), "median_seconds", "p90_seconds")


FULFILMENT_TIMES_SQL = f"""
WITH {replay_cte_sql()}, steps_taken AS (
  SELECT x.order_id, x.action, min(e.ts) AS ts FROM outcomes x JOIN order_events e USING (event_id)
  WHERE x.error IS NULL GROUP BY ALL
), marks AS (
  SELECT o.timestamp, o.timestamp AT TIME ZONE 'UTC' AS placed,
         (SELECT ts FROM steps_taken s WHERE s.order_id = o.id AND action = 'pay') AS paid,
         (SELECT ts FROM steps_taken s WHERE s.order_id = o.id AND action = 'pickup') AS picked,
         (SELECT ts FROM steps_taken s WHERE s.order_id = o.id AND action = 'deliver') AS delivered
  FROM store_orders o
), times AS (
  SELECT timestamp, 'payment' AS stage, epoch_us(paid) - epoch_us(placed) AS t FROM marks
  UNION ALL SELECT timestamp, 'pickup', epoch_us(picked) - epoch_us(paid) FROM marks
  UNION ALL SELECT timestamp, 'delivery', epoch_us(delivered) - epoch_us(picked) FROM marks
)
SELECT CAST(date_trunc('month', timestamp) AS DATE) AS month, stage, count(*) AS n_orders,
       quantile_disc(CAST(floor(t / 1000000) AS BIGINT), 0.5) AS median_seconds,
       quantile_disc(CAST(floor(t / 1000000) AS BIGINT), 0.9) AS p90_seconds
FROM times WHERE t IS NOT NULL GROUP BY ALL
"""


def waiting_changes(store: Store, replay: Replay) -> DataFrame:
    """``at, placed, picked_up, waiting``: the number of orders waiting for a courier after
    every moment at which it may have changed.

    Only orders stored as ``CREATED`` count.  One waits from its timestamp until its
    accepted pickup, or for good; one picked up by then never waits.
    """
    start = F.unix_micros(stored_as_utc(F.col("timestamp")))
    picked = replay.marks.select(F.col("oid").alias("id"), F.unix_micros("picked_at.ts").alias("end"))
    waits = store.store_orders.filter(F.col("status") == "CREATED").select("id", start.alias("start")).join(picked, "id", "left")
    moments = waits.filter(F.col("end").isNull() | (F.col("end") > F.col("start"))).select(F.inline(F.array(
        F.struct(F.col("start").alias("micros"), F.lit(1).alias("placed"), F.lit(0).alias("picked_up")),
        F.struct(F.col("end").alias("micros"), F.lit(0).alias("placed"), F.lit(1).alias("picked_up")),
    ))).filter(F.col("micros").isNotNull())
    changes = moments.groupBy("micros").agg(F.sum("placed").alias("placed"), F.sum("picked_up").alias("picked_up"))
    counted = running_sum(changes.withColumn("change", F.col("placed") - F.col("picked_up")), [], ["micros"], "change", "waiting")
    return counted.select(F.timestamp_micros("micros").alias("at"), "placed", "picked_up", "waiting")


def order_backlog(changes: DataFrame) -> DataFrame:
    """Per UTC day: waits that start and end, the peak, its first moment, and who waits at
    the end.  Days without change are included; midnight at a day's start counts."""
    micros, day_micros = F.unix_micros("at"), F.lit(86_400_000_000)
    number = F.floor(micros / day_micros)
    peak = F.max(F.struct(F.col("waiting").alias("waiting"), (-micros).alias("earliest")))
    per_day = changes.groupBy(number.alias("day_no")).agg(
        F.sum("placed").alias("placed"), F.sum("picked_up").alias("picked_up"), peak.alias("peak"),
        F.min(micros).alias("first"), F.max_by("waiting", "at").alias("waiting"))
    # From here on there is one row per day.
    span = per_day.agg(F.min("day_no").alias("a"), F.max("day_no").alias("b")).filter(F.col("a").isNotNull())
    days = span.select(F.explode(F.sequence("a", "b")).alias("day_no")).join(per_day, "day_no", "left")
    earlier = Window.orderBy("day_no").rowsBetween(Window.unboundedPreceding, -1)
    before = F.coalesce(F.last("waiting", ignorenulls=True).over(earlier), F.lit(0))
    midnight = F.col("day_no") * day_micros
    at_midnight = F.struct(F.col("before").alias("waiting"), (-midnight).alias("earliest"))
    top = F.when(F.col("first") == midnight, F.col("peak")).otherwise(F.greatest("peak", at_midnight))
    return days.withColumn("before", before).withColumn("top", top).select(
        F.date_from_unix_date(F.col("day_no").cast("int")).alias("day"),
        F.coalesce("placed", F.lit(0)).alias("placed"), F.coalesce("picked_up", F.lit(0)).alias("picked_up"),
        F.col("top.waiting").alias("peak"), F.timestamp_micros(-F.col("top.earliest")).alias("peak_at"),
        F.coalesce("waiting", "before").alias("waiting"),
    )


ORDER_BACKLOG_SQL = f"""
WITH {replay_cte_sql()}, picks AS (
  SELECT x.order_id, min(epoch_us(e.ts)) AS picked FROM outcomes x JOIN order_events e USING (event_id)
  WHERE x.action = 'pickup' AND x.error IS NULL GROUP BY x.order_id
), waits AS (
  SELECT epoch_us(o.timestamp) AS placed, picked FROM store_orders o LEFT JOIN picks p ON p.order_id = o.id
  WHERE o.status = 'CREATED' AND (picked IS NULL OR picked > epoch_us(o.timestamp))
), moments AS (
  SELECT placed AS moment, 1 AS start, 0 AS stop FROM waits
  UNION ALL SELECT picked, 0, 1 FROM waits WHERE picked IS NOT NULL
), days AS (
  SELECT unnest(generate_series(min(moment) // 86400000000, max(moment) // 86400000000)) AS day_no FROM moments
), points AS (
  SELECT day_no, day_no * 86400000000 AS moment FROM days UNION SELECT moment // 86400000000, moment FROM moments
), levels AS (
  SELECT day_no, moment, (SELECT coalesce(sum(start - stop), 0) FROM moments m WHERE m.moment <= p.moment) AS level FROM points p
)
SELECT CAST(make_timestamp(day_no * 86400000000) AS DATE) AS day,
       (SELECT coalesce(sum(start), 0) FROM moments m WHERE m.moment // 86400000000 = l.day_no) AS placed,
       (SELECT coalesce(sum(stop), 0) FROM moments m WHERE m.moment // 86400000000 = l.day_no) AS picked_up,
       max(level) AS peak, make_timestamp(arg_max(moment, (level, -moment))) AS peak_at, arg_max(level, moment) AS waiting
FROM levels l GROUP BY day_no
"""
