"""Session settings and shared storage locations.

Operators never create or stop a session; they only read two settings from
the caller's one: the checkpoint folder (used to cut lineage and to hold job
outputs) and the shuffle partition count.
"""

from __future__ import annotations

import uuid

from pyspark.sql import SparkSession

#: Settings the jobs are tuned for.  Callers apply them when they build their
#: session; nothing here changes a running session.
RECOMMENDED_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    # Allow a skewed join to be split even when that adds a shuffle after it,
    # so one hot product or order never lands in a single task.
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.ansi.enabled": "true",
    # A key that an order request repeats counts with its last value.
    "spark.sql.variant.allowDuplicateKeys": "true",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
}


def checkpoint_dir(spark: SparkSession) -> str:
    """Return the shared checkpoint folder the session names.

    It is read from the SparkContext (set through ``spark.checkpoint.dir`` or
    ``setCheckpointDir``).  Jobs need it to cut lineage and to write their
    outputs, so a missing setting is an error rather than a silent fallback to
    a machine-local folder.
    """
    sc = spark.sparkContext
    path = sc.getCheckpointDir()
    if not path:
        path = spark.conf.get("spark.checkpoint.dir", None)
        if path:
            sc.setCheckpointDir(path)
            path = sc.getCheckpointDir()
    if not path:
        raise RuntimeError(
            "set spark.checkpoint.dir (a folder every executor can reach) "
            "before running retail_analytics jobs"
        )
    return path


def output_root(spark: SparkSession) -> str:
    """Folder under which jobs write their snapshots and reports.

    ``retail_analytics.output.dir`` wins when set; otherwise a sub-folder of
    the checkpoint folder is used, which is shared storage on a cluster.
    """
    path = spark.conf.get("retail_analytics.output.dir", None)
    if path:
        return path.rstrip("/")
    return checkpoint_dir(spark).rstrip("/") + "/retail_analytics"


def new_run_dir(spark: SparkSession, job: str) -> str:
    """A fresh folder for one run of ``job``; never one a plan is reading."""
    return f"{output_root(spark)}/{job}/run-{uuid.uuid4().hex}"
