"""Small helpers for joins that the text operators share."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: A table of a few short columns up to this many rows may be sent to every task.
BROADCAST_ROWS = 1_000_000


def sized(df: DataFrame, most_rows: int = BROADCAST_ROWS) -> DataFrame:
    """``df`` marked for a broadcast join if it has at most ``most_rows`` rows.

    A larger table is returned as it is, and Spark shuffles both sides.  Pass a
    table that is cheap to read twice, as it is counted first.
    """
    return F.broadcast(df) if df.limit(most_rows + 1).count() <= most_rows else df
