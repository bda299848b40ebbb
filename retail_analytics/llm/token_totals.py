"""Token totals by source, language and tokenizer version, kept by changes.

A change has the token count of a document before and after it: an insert has
none before, a delete none after, a revision both.  Totals are sums of changes,
so a batch of changes is added up and stored as a small table of its own, and
the current totals are the sum of all batches; no document is counted again.

A batch may be committed again after a failure.  Every attempt is stored under
its own name with the number of its rows, and one complete attempt of each batch
counts.  Null sources, languages and versions are groups like others.  A change
without counts changes nothing.  Empty batches are allowed.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructField, StructType

from retail_analytics.llm.texts import slices
from retail_analytics.llm.tokens import word_tokenizer
from retail_analytics.sources.snapshots import materialize

GROUP = ["source", "lang", "tokenizer"]
_STORED = "source string, lang string, tokenizer string, documents long, tokens long, rows long, batch string, attempt string"


def with_token_counts(df: DataFrame, tokenizer: str) -> DataFrame:
    """``df`` with ``n_tokens`` of its ``text``; a column of that name is replaced."""
    df = df.drop("n_tokens")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        words = word_tokenizer(tokenizer)
        for batch in batches:
            found = [np.diff(words.encode(texts)[1]) for texts in slices(batch.column("text"))]
            yield batch.append_column("n_tokens", pa.array(np.concatenate([np.zeros(0, np.int64), *found])))

    return df.mapInArrow(run, StructType(df.schema.fields + [StructField("n_tokens", LongType())]))


def commit(changes: DataFrame, folder: str, batch: str) -> None:
    """Add ``batch`` to the totals in ``folder``.

    ``changes`` has ``source``, ``lang``, ``tokenizer`` and the counts ``before``
    and ``after``.
    """
    present = lambda name: F.col(name).isNotNull().cast("long")
    sums = materialize(
        changes.groupBy(*GROUP).agg(
            F.sum(present("after") - present("before")).alias("documents"),
            F.sum(F.coalesce("after", F.lit(0)) - F.coalesce("before", F.lit(0))).cast("long").alias("tokens"),
        )
    )
    stored = sums.withColumns(
        {"rows": F.lit(sums.count()).cast("long"), "batch": F.lit(batch), "attempt": F.lit(uuid.uuid4().hex)}
    )
    stored.coalesce(1).write.mode("append").parquet(folder)


def totals(spark: SparkSession, folder: str) -> DataFrame:
    """``documents`` and ``tokens`` by source, language and tokenizer version."""
    stored = spark.read.schema(_STORED).parquet(folder)
    whole = stored.groupBy("batch", "attempt").agg(F.count("*").alias("found"), F.max("rows").alias("rows"))
    counted = whole.where("found = rows").groupBy("batch").agg(F.min("attempt").alias("attempt"))
    return (
        stored.join(counted, ["batch", "attempt"])
        .groupBy(*GROUP)
        .agg(F.sum("documents").alias("documents"), F.sum("tokens").alias("tokens"))
        .where("documents <> 0 or tokens <> 0")
    )
