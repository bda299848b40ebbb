"""From raw documents to packed training sequences, in five stages.

Each stage is a function of (spark, docs, sf_dir).  ``docs`` is what the stage
before has kept, with the columns of ``documents``; ``sf_dir`` has the other
tables.  ``run`` writes every stage's result as Parquet and reads it again, so a
lost executor never costs more than the stage at work.

Rows with a null text count as empty documents and are kept until packing.  Rows
with a null id are never removed by a stage that tells documents apart by id,
and rows that repeat an id are one document and stay or go together.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from retail_analytics.llm import decontamination, packing, repeats, similar_sets, toxicity
from retail_analytics.llm.tables import sized
from retail_analytics.sources.snapshots import materialize


def _without(docs: DataFrame, ids: DataFrame) -> DataFrame:
    return docs.join(sized(materialize(ids.select("doc_id").distinct())), "doc_id", "left_anti").select(docs.columns)


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that a model trained on the labelled ones scores below a half."""
    labels = spark.read.parquet(f"{sf_dir}/labels.parquet")
    model = toxicity.train_toxicity(toxicity.training_rows(docs, labels))
    return toxicity.score_toxicity(docs, model).where("score < 0.5").select(docs.columns)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document, that of the smallest id, of each group of similar ones."""
    groups = similar_sets.similar_components(docs, size=5, percent=80, parts=1)
    return _without(docs, groups.where(F.col("doc_id") != F.col("component_id")))


def cut_repeats(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """All documents, without passages of over 50 words, or of 400 bytes, that occur again."""
    cut = repeats.without_repeats(docs, words=50).withColumn("text", F.when(F.col("text").isNotNull(), repeats.remaining_text()))
    return cut.withColumn("n_chars", F.length("text").cast("long")).select(docs.columns)


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that contain no benchmark item, exact or nearly so."""
    return _without(docs, decontamination.benchmark_leaks(docs, spark.read.parquet(f"{sf_dir}/benchmark.parquet")))


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Token ids of all documents, laid out in training sequences."""
    return packing.pack_texts(docs, packing.default_tokenizer())


STAGES = [
    ("toxicity", drop_toxic),
    ("near duplicates", drop_near_duplicates),
    ("repeated passages", cut_repeats),
    ("benchmark leaks", drop_benchmark_leaks),
    ("packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to ``documents``."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for _, stage in STAGES:
        docs = materialize(stage(spark, docs, sf_dir))
    return docs
