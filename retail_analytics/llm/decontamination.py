"""Benchmark items found inside documents, exact or slightly edited.

A window of a document is as many words as the item it is compared with.  Only
windows that share a word shingle with an item of their size can be similar to
it, so those are the windows that get a 120-bit SimHash.  The fingerprints are
searched through sixteen blocks of eight bits: two fingerprints at most 31 bits
apart agree on some block up to one bit, and items are listed under every such
value.  What is found is checked by the exact similarity of the two bags of
shingles (shared count over largest count, summed over distinct shingles).

All of it is DataFrame expressions.  The items are a stated query set; they are
broadcast only if few enough.  Null and empty texts match nothing.  A text with
fewer words than a shingle is one shingle.  Rows with a null id are not matched,
repeated ids are matched as one document, and repeated items give one match for
each ``item_id``.  Other columns are ignored.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from retail_analytics.llm.tables import sized
from retail_analytics.sources.snapshots import materialize

_LANE, _BLOCK_BITS, _BLOCKS = 20, 8, 16
_RADIUS = 2 * _BLOCKS - 1


def _word_hashes(text: str) -> Column:
    words = F.filter(F.split(F.lower(F.col(text)), "[\\x20\\x09-\\x0D]+"), lambda w: w != "")
    return F.transform(words, lambda w: F.xxhash64(w))


def _shingles(words: str, size: int) -> Column:
    """Hashes of the successive words in an array column of word hashes."""
    h = F.col(words)
    firsts = F.sequence(F.lit(0), F.greatest(F.size(h) - size, F.lit(0)))
    keys = F.transform(firsts, lambda i: F.xxhash64(*(F.get(h, i + k) for k in range(size))))
    return F.when(F.size(h) > 0, keys).otherwise(F.array().cast("array<bigint>"))


def _simhash(shingles: str) -> Column:
    """Fifteen 8-bit blocks; a bit is set if most shingles' hashes have it set.

    Three counters of 20 bits share a long, so that 20 passes count 60 bits.
    """
    lanes = 1 | 1 << _LANE | 1 << 2 * _LANE
    s, blocks = F.col(shingles), []
    for half in (s, F.transform(s, lambda x: F.xxhash64(x))):
        fill = ((1 << (_LANE - 1)) - 1 - F.floor(F.size(half) / 2)) * lanes
        bits = F.lit(0).cast("long")
        for b in range(_LANE):
            ones = F.aggregate(half, F.lit(0).cast("long"), lambda n, x: n + F.shiftright(x, b).bitwiseAND(F.lit(lanes)))
            bits = bits.bitwiseOR(F.shiftleft(F.shiftright(ones + fill, _LANE - 1).bitwiseAND(F.lit(lanes)), b))
        blocks.append(bits)
    return F.array(*blocks)


def _blocks(prints: str) -> Column:
    """The eight-bit blocks of both halves of a fingerprint, side by side."""
    return F.flatten(
        F.transform(
            F.array(*(F.lit(b) for b in range(0, 3 * _LANE, _BLOCK_BITS))),
            lambda b: F.transform(F.col(prints), lambda x: F.call_function("shiftright", x, b).bitwiseAND(F.lit(255))),
        )
    )


def _similarity(a: str, b: str) -> Column:
    """Weighted Jaccard similarity of two bags given as arrays."""
    a, b = F.col(a), F.col(b)
    count = lambda bag, x: F.size(F.filter(bag, lambda y: y == x))
    total = lambda pick: F.aggregate(
        F.array_union(a, b), F.lit(0), lambda n, x: n + pick(count(a, x), count(b, x))
    )
    return total(F.least) / total(F.greatest)


def benchmark_leaks(documents: DataFrame, items: DataFrame, size: int = 5, similarity: float = 0.8) -> DataFrame:
    """``doc_id``, ``item_id``, ``start`` (word) and ``similarity`` of the best window."""
    known = (
        items.where(F.col("item_id").isNotNull())
        .select("item_id", _word_hashes("text").alias("words"))
        .withColumn("shingles", _shingles("words", size))
        .where(F.size("shingles") > 0)
        .select("item_id", F.size("words").alias("n"), "shingles")
    )
    places = known.select("n", F.posexplode("shingles").alias("at", "shingle")).distinct()
    words = documents.where(F.col("doc_id").isNotNull()).select("doc_id", _word_hashes("text").alias("words"))
    windows = materialize(
        words.select("doc_id", F.posexplode(_shingles("words", size)).alias("pos", "shingle"))
        .join(sized(places), "shingle")
        .select("doc_id", "n", F.greatest(F.col("pos") - F.col("at"), F.lit(0)).alias("start"))
        .distinct()
    )
    found = (
        words.join(sized(windows), "doc_id")
        .select("doc_id", "n", "start", F.slice("words", F.col("start") + 1, F.col("n")).alias("words"))
        .withColumn("window", _shingles("words", size))
        .drop("words")
        .withColumn("print", _simhash("window"))
    )
    flips = F.array(F.lit(0), *(F.lit(1 << b) for b in range(_BLOCK_BITS)))
    listed = (
        known.withColumn("item_print", _simhash("shingles"))
        .select("*", F.posexplode(_blocks("item_print")).alias("block", "bits"))
        .select("*", F.explode(flips).alias("flip"))
        .withColumn("bits", F.col("bits").bitwiseXOR(F.col("flip")))
        .drop("flip")
    )
    apart = F.aggregate(
        F.zip_with("print", "item_print", lambda x, y: F.bit_count(x.bitwiseXOR(y))), F.lit(0), lambda n, x: n + x
    )
    return (
        found.select("*", F.posexplode(_blocks("print")).alias("block", "bits"))
        .join(sized(listed, BROADCAST_LISTED), ["n", "block", "bits"])
        .where(apart <= _RADIUS)
        .withColumn("similarity", _similarity("window", "shingles"))
        .where(F.col("similarity") >= similarity)
        .groupBy("doc_id", "item_id")
        .agg(F.max(F.struct("similarity", (-F.col("start")).alias("before"))).alias("best"))
        .select("doc_id", "item_id", (-F.col("best.before")).alias("start"), F.col("best.similarity").alias("similarity"))
    )


#: Items are listed with their shingles under 144 keys each, so fewer rows may be sent.
BROADCAST_LISTED = 200_000


def document_leaks(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Every benchmark item that some document contains."""
    return benchmark_leaks(
        spark.read.parquet(f"{sf_dir}/documents.parquet"), spark.read.parquet(f"{sf_dir}/benchmark.parquet")
    )
