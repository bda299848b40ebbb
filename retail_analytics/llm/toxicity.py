"""Toxicity scores from a sparse logistic regression trained by FTRL-proximal.

Features of a text are its distinct words, word pairs and skip-pairs (two words
with one between them), hashed into ``2**bits`` buckets.  FTRL-proximal keeps a
learning rate for each bucket, and its L1 term leaves most weights at exactly
zero, so the trained model is a short list of buckets and weights that every
task can hold.

Training reads a bounded sample of labelled texts, in one task; scoring reads
every text, whole, where it lies.  Null and empty texts have no features and
get the model's base rate.  Without labelled rows, or with labels of one kind
only, the weights stay empty and every score is the base rate.  Repeated rows
are scored one by one; other columns of the input are passed on.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, StructField, StructType

from retail_analytics.llm.texts import Texts, mix, slices


@dataclass(frozen=True)
class ToxicityModel:
    """Nonzero weights by bucket.  ``bits`` is the width of a bucket's number."""

    buckets: np.ndarray
    weights: np.ndarray
    bias: float
    bits: int


def _features(texts: Texts, bits: int) -> tuple[np.ndarray, np.ndarray]:
    """Buckets of all words, pairs and skip-pairs, and the text each lies in."""
    start, end, firsts = texts.words()
    words = texts.hash_of(texts.prefix_hash(fold=True), start, end)
    owner = np.repeat(np.arange(texts.n), np.diff(firsts))
    found, owners = [words], [owner]
    for gap, salt in ((1, 0xA24BAED4963EE407), (2, 0x9FB21C651E98DF25)):
        same = owner[gap:] == owner[:-gap]
        found.append(mix(words[:-gap] * np.uint64(salt) + words[gap:])[same])
        owners.append(owner[gap:][same])
    return (np.concatenate(found) >> np.uint64(64 - bits)).astype(np.int64), np.concatenate(owners)


def _examples(bits: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            lists = []
            for texts in slices(batch.column("text")):
                buckets, owner = _features(texts, bits)
                key = np.unique((owner << bits) | buckets)
                cuts = np.searchsorted(key >> bits, np.arange(1, texts.n))
                lists += np.split((key & ((1 << bits) - 1)).astype(np.int32), cuts)
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), batch.column("label"), pa.array(lists, pa.list_(pa.int32()))],
                ["doc_id", "label", "features"],
            )

    return run


def ftrl(
    examples: list[tuple[np.ndarray, int]], bits: int, epochs: int = 5, alpha: float = 1.0, beta: float = 1.0, l1: float = 6.0, l2: float = 0.1
) -> tuple[np.ndarray, float]:
    """Weights and bias after ``epochs`` passes over (buckets, label) pairs."""
    z, n = np.zeros(1 << bits), np.zeros(1 << bits)
    positive = sum(label for _, label in examples)
    if not 0 < positive < len(examples):
        return np.zeros(1 << bits), float(np.log((positive + 0.5) / (len(examples) - positive + 0.5))) if examples else -4.0
    bias = float(np.log(positive / (len(examples) - positive)))
    bias_n = 1.0

    def weight(z, n):
        return np.where(np.abs(z) <= l1, 0.0, (np.sign(z) * l1 - z) / ((beta + np.sqrt(n)) / alpha + l2))

    for _ in range(epochs):
        for at, label in examples:
            z_at, n_at = z[at], n[at]
            w = weight(z_at, n_at)
            g = 1 / (1 + np.exp(-np.clip(w.sum() + bias, -30, 30))) - label
            z[at] = z_at + g - (np.sqrt(n_at + g * g) - np.sqrt(n_at)) / alpha * w
            n[at] = n_at + g * g
            bias_n += g * g
            bias -= alpha * g / np.sqrt(bias_n)
    return weight(z, n), float(bias)


def train_toxicity(labelled: DataFrame, most_rows: int = 16_000, bits: int = 20) -> ToxicityModel:
    """Fit the model on ``labelled`` (``doc_id``, ``text``, ``label`` 0 or 1).

    About ``most_rows`` rows are used, chosen by a hash of ``doc_id``; that
    bounds what the one training task holds.  Rows without a label are left out.
    """
    labelled = labelled.where(F.col("label").isNotNull()).select("doc_id", "text", F.col("label").cast("int").alias("label"))
    rows = labelled.count()
    share = min(1.0, most_rows / max(rows, 1))
    sample = labelled.where(F.pmod(F.xxhash64("doc_id"), F.lit(1_000_000)) < int(share * 1_000_000))
    examples = sample.mapInArrow(_examples(bits), "doc_id long, label int, features array<int>")

    def fit(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = []
        for batch in batches:
            features = batch.column("features")
            for i, (doc_id, label) in enumerate(zip(batch.column("doc_id").to_pylist(), batch.column("label").to_pylist())):
                rows.append((doc_id if doc_id is not None else -1, int(label > 0), features[i].values.to_numpy()))
        ids = mix(np.array([r[0] for r in rows], np.int64).astype(np.uint64))
        order = sorted(range(len(rows)), key=lambda i: (ids[i], rows[i][1], len(rows[i][2])))
        weights, bias = ftrl([(rows[i][2], rows[i][1]) for i in order], bits)
        kept = np.flatnonzero(weights)
        yield pa.RecordBatch.from_arrays(
            [pa.array(np.append(kept, -1)), pa.array(np.append(weights[kept], bias))], ["bucket", "weight"]
        )

    model = examples.repartition(1).mapInArrow(fit, "bucket long, weight double").toPandas().sort_values("bucket")
    buckets, weights = model["bucket"].to_numpy(), model["weight"].to_numpy()
    # An empty input runs no task and so leaves no bias either.
    bias = float(weights[0]) if len(weights) else -4.0
    return ToxicityModel(buckets[1:], weights[1:], bias, bits)


def score_toxicity(df: DataFrame, model: ToxicityModel) -> DataFrame:
    """``df`` with ``score`` (0 to 1) for its ``text``; a column of that name is replaced."""
    df = df.drop("score")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        table = np.zeros(1 << model.bits)
        table[model.buckets] = model.weights
        for batch in batches:
            scores = [np.zeros(0)]
            for texts in slices(batch.column("text")):
                buckets, owner = _features(texts, model.bits)
                hit = np.flatnonzero(table[buckets])
                key = np.unique((owner[hit] << model.bits) | buckets[hit])
                total = np.bincount(key >> model.bits, table[key & ((1 << model.bits) - 1)], texts.n)
                scores.append(1 / (1 + np.exp(-np.clip(total + model.bias, -30, 30))))
            yield batch.append_column("score", pa.array(np.concatenate(scores)))

    return df.mapInArrow(run, StructType(df.schema.fields + [StructField("score", DoubleType())]))


def training_rows(documents: DataFrame, labels: DataFrame) -> DataFrame:
    """Labelled texts outside the fifth of the documents that is held out."""
    known = labels.where(F.col("toxic").isNotNull() & F.col("doc_id").isNotNull())
    known = known.groupBy("doc_id").agg(F.max("toxic").alias("label"))
    return (
        documents.select("doc_id", "text")
        .where(~held_out(F.col("doc_id")))
        .join(known.where(~held_out(F.col("doc_id"))), "doc_id")
    )


def held_out(doc_id):
    return F.coalesce(F.pmod(F.crc32(doc_id.cast("string")), F.lit(5)) == 0, F.lit(False))


def document_toxicity(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Score every document; a fifth of the documents never served for training."""
    documents = spark.read.parquet(f"{sf_dir}/documents.parquet")
    labels = spark.read.parquet(f"{sf_dir}/labels.parquet")
    scored = score_toxicity(documents.select("doc_id", "text"), train_toxicity(training_rows(documents, labels)))
    return scored.select(
        "doc_id",
        held_out(F.col("doc_id")).alias("held_out"),
        "score",
        (F.col("score") >= 0.5).cast("int").alias("predicted"),
    )
