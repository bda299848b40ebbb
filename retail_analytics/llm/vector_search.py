"""Exact top-k search by inner product over a bit-sliced index.

The components of a vector are attributes.  The index holds, for each block of
rows, one bitmap per attribute and binary digit, so a block answers a query with
bitwise operations that treat 64 rows at once:

1. Both sides are rounded: rows to the upper slices of each attribute, a query to
   a few digits per component.  Slices times small factors are added slice by
   slice with carries, which gives the rounded score of every row in bitmaps.
2. The k-th best rounded score is found from the most significant slice downward.
3. Rounding changes a score by a known amount at most.  Rows that could still
   reach the first k are resolved exactly, from all slices of the index.

Blocks of queries meet blocks of rows in a join over shares of the index, so memory
is bounded by a block on either side.  Rows with a null id take no part.  Equal
scores go to the smaller id.  Of queries with one id, that with the smallest
vector counts; rows with one id are each a candidate.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from retail_analytics.llm.vectors import integer_vectors
from retail_analytics.sources.snapshots import materialize

#: Rows and queries in a block, queries treated at once, slices of an attribute
#: and digits of a query's component that rounded scores are made of.
_ROWS, _QUERIES, _CHUNK, _SLICES, _DIGITS = 2048, 512, 16, 6, 5

INDEX = "ids binary, dims int, bits int, slices binary"
FOUND = "query_id long, vec_id long, score long"


def _index_blocks(scale: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            good, vectors = integer_vectors(batch.column("vector"), scale)
            ids = batch.column("id").to_numpy(zero_copy_only=False)[good].astype("<i8")
            for at in range(0, len(ids), _ROWS):
                block = vectors[at : at + _ROWS]
                bits = int(max(block.max(initial=0), ~block.min(initial=0))).bit_length() + 1
                shifted = (block + (1 << (bits - 1))).T
                slices = shifted[:, None] >> np.arange(bits)[:, None] & 1
                packed = np.packbits(slices.astype(np.uint8), axis=-1, bitorder="little")
                yield pa.RecordBatch.from_pylist([{
                    "ids": ids[at : at + _ROWS].tobytes(), "dims": block.shape[1], "bits": bits, "slices": packed.tobytes(),
                }], pa.schema([("ids", pa.binary()), ("dims", pa.int32()), ("bits", pa.int32()), ("slices", pa.binary())]))

    return run


def build_index(df: DataFrame, id_column: str, vector_column: str, scale: int = 1024) -> DataFrame:
    """Bit-sliced blocks of all rows, with components ``floor(scale * x)``."""
    rows = df.where(F.col(id_column).isNotNull()).select(
        F.col(id_column).cast("long").alias("id"), F.col(vector_column).alias("vector")
    )
    return materialize(rows.mapInArrow(_index_blocks(scale), INDEX))


def _query_blocks(scale: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            good, vectors = integer_vectors(batch.column("vector"), scale)
            ids = batch.column("id").to_numpy(zero_copy_only=False)[good].astype("<i8")
            for at in range(0, len(ids), _QUERIES):
                part = slice(at, at + _QUERIES)
                yield pa.RecordBatch.from_pydict(
                    {"query_ids": [ids[part].tobytes()], "queries": [vectors[part].astype("<i8").tobytes()]}
                )

    return run


def add(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Sums of numbers in bitmaps; the first axis has their binary digits, lowest first."""
    out = np.empty((len(a) + 1, *a.shape[1:]), np.uint64)
    carry = np.zeros(a.shape[1:], np.uint64)
    for x, y, to in zip(a, b, out):
        both = x & y
        one = x ^ y
        np.bitwise_xor(one, carry, out=to)
        carry &= one
        carry |= both
    out[-1] = carry
    return out


def _wider(a: np.ndarray, digits: int) -> np.ndarray:
    return np.concatenate([a, np.zeros((digits - len(a), *a.shape[1:]), np.uint64)])


def kth_largest(digits: np.ndarray, rows: np.ndarray, k: int) -> np.ndarray:
    """The k-th largest number among ``rows`` (the smallest, if there are fewer) of each
    query, from the most significant slice downward."""
    left, value = rows, np.zeros(len(rows), np.int64)
    wanted = np.minimum(k, np.bitwise_count(rows).sum(-1, dtype=np.int64))
    for i in range(len(digits) - 1, -1, -1):
        ones = left & digits[i]
        count = np.bitwise_count(ones).sum(-1, dtype=np.int64)
        high = count >= wanted
        left = np.where(high[:, None], ones, left & ~digits[i])
        wanted = np.where(high, wanted, wanted - count)
        value |= high.astype(np.int64) << i
    return value


def at_least(digits: np.ndarray, rows: np.ndarray, least: np.ndarray) -> np.ndarray:
    """Those of ``rows`` whose number is ``least`` or more."""
    above, equal = np.zeros_like(rows), rows
    for i in range(len(digits) - 1, -1, -1):
        one = -(least >> i & 1).astype(np.uint64)[:, None]
        above |= equal & digits[i] & ~one
        equal = equal & ~(digits[i] ^ one)
    return above | equal


class Block:
    """One block of the index, ready for queries."""

    def __init__(self, ids: bytes, dims: int, bits: int, slices: bytes):
        self.ids, self.dims = np.frombuffer(ids, "<i8"), dims
        n = len(self.ids)
        packed = np.frombuffer(slices, np.uint8).reshape(dims, bits, -1)
        digits = np.unpackbits(packed, axis=-1, count=n, bitorder="little")
        shifted = np.zeros((dims, n), np.int64)
        for i in range(bits):
            shifted |= digits[:, i].astype(np.int64) << i
        half = 1 << (bits - 1)
        self.vectors = np.ascontiguousarray((shifted - half).T)

        words = np.zeros((dims, bits, -(-n // 64) * 8), np.uint8)
        words[..., : packed.shape[-1]] = packed
        kept = min(bits, _SLICES)
        self.step = bits - kept
        top = words.view("<u8")[:, self.step :].transpose(1, 0, 2)
        # Of attribute u: u itself and its complement, which stands in for a negative factor.
        base = np.stack([top, ~top], axis=1)[:, :, None]
        self.most = (1 << kept) - 1
        times = [np.zeros((kept + _DIGITS, 2, 1, *base.shape[3:]), np.uint64), _wider(base, kept + _DIGITS)]
        while sum(t.shape[2] for t in times) < 1 << _DIGITS:
            double = np.concatenate([np.zeros_like(times[-1][:1]), times[-1][:-1]])
            odd = add(double, np.broadcast_to(times[1], double.shape))[:-1]
            times.append(np.stack([double, odd], axis=3).reshape(*double.shape[:2], -1, *double.shape[3:]))
        #: digit, complement, factor, attribute, word
        self.times = np.concatenate(times, axis=2)

        self.centre = ((1 << self.step) - 1) / 2 - half
        rounded = (shifted >> self.step << self.step) + self.centre
        self.off = float(np.sqrt(((self.vectors.T - rounded) ** 2).sum(0)).max(initial=0))
        self.longest = float(np.sqrt((self.vectors.astype(float) ** 2).sum(1)).max(initial=0))
        self.all = np.packbits(np.arange(words.shape[-1] * 8) < n, bitorder="little").view("<u8")

    def search(self, query_ids: np.ndarray, queries: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Query number, row and score of the first ``k`` rows of each query."""
        n, dims = len(queries), min(self.dims, queries.shape[1])
        queries = queries[:, :dims]
        own = np.zeros((n, len(self.all) * 64), np.uint8)
        own[:, : len(self.ids)] = self.ids == query_ids[:, None]
        rows = self.all & ~np.packbits(own, axis=-1, bitorder="little").view("<u8")
        size = np.abs(queries).max(axis=1)
        shift = np.maximum(0, np.ceil(np.log2(size + 1)).astype(np.int64) - _DIGITS)
        factor = np.round(queries / (1 << shift)[:, None]).astype(np.int64).clip(1 - (1 << _DIGITS), (1 << _DIGITS) - 1)
        total = self.times[:, (factor < 0).astype(int), np.abs(factor), np.arange(dims)]
        while total.shape[2] > 1:
            half = total.shape[2] // 2
            rest = total[:, :, 2 * half :]
            total = add(total[:, :, :half], total[:, :, half : 2 * half])
            if rest.shape[2]:
                total = np.concatenate([total, _wider(rest, len(total))], axis=2)
        digits = total[:, :, 0]
        # How far a rounded score may lie from the exact one, in units of the rounded one.
        scale = (1 << shift).astype(float)
        rest = queries - (factor << shift[:, None])
        error = scale * np.sqrt((factor**2.0).sum(1)) * self.off + np.sqrt((rest**2.0).sum(1)) * self.longest
        slack = np.ceil(2 * error / (scale * (1 << self.step)) * (1 + 1e-9)).astype(np.int64) + 1
        rows = at_least(digits, rows, np.maximum(0, kth_largest(digits, rows, k) - slack))
        query, row = np.nonzero(np.unpackbits(rows.view(np.uint8), axis=-1, bitorder="little"))
        score = np.einsum("ij,ij->i", queries[query], self.vectors[row, :dims])
        order = np.lexsort((self.ids[row], -score, query))
        query, row, score = query[order], row[order], score[order]
        first = np.arange(len(query)) - np.searchsorted(query, query) < k
        return query[first], row[first], score[first]


def _search_blocks(k: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        last, block = None, None
        for batch in batches:
            for r in range(batch.num_rows):
                value = {name: batch.column(name)[r].as_py() for name in batch.schema.names}
                if value["block"] != last:
                    last, block = value["block"], Block(value["ids"], value["dims"], value["bits"], value["slices"])
                ids = np.frombuffer(value["query_ids"], "<i8")
                queries = np.frombuffer(value["queries"], "<i8").reshape(len(ids), -1)
                for at in range(0, len(ids), _CHUNK):
                    part = ids[at : at + _CHUNK]
                    query, row, score = block.search(part, queries[at : at + _CHUNK], k)
                    yield pa.RecordBatch.from_arrays(
                        [pa.array(part[query]), pa.array(block.ids[row]), pa.array(score)], ["query_id", "vec_id", "score"]
                    )

    return run


def search(
    index: DataFrame, queries: DataFrame, id_column: str, vector_column: str, k: int = 10, scale: int = 1024
) -> DataFrame:
    """``query_id, rank, vec_id, score``: the ``k`` best rows for each query but its own."""
    n_blocks = max(1, index.count())
    # A share of the index meets every block of queries.
    shares = max(n_blocks // 64, min(n_blocks, 4 * index.sparkSession.sparkContext.defaultParallelism))
    asked = queries.where(F.col(id_column).isNotNull()).groupBy(F.col(id_column).cast("long").alias("id")).agg(
        F.min(vector_column).alias("vector")
    )
    blocks = asked.repartition(max(1, -(-asked.count() // _QUERIES))).mapInArrow(
        _query_blocks(scale), "query_ids binary, queries binary"
    )
    number = F.monotonically_increasing_id()
    # Whole blocks: an id per block, spread evenly over the shares.
    dealt = index.withColumn("block", number).withColumn("share", F.pmod(F.xxhash64("ids"), F.lit(shares)))
    everywhere = blocks.withColumn("share", F.explode(F.sequence(F.lit(0), F.lit(shares - 1)))).withColumn("share", F.col("share").cast("long"))
    pairs = dealt.repartition(shares, "share").join(everywhere.repartition(shares, "share"), "share").drop("share")
    found = pairs.mapInArrow(_search_blocks(k), FOUND)
    best = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return found.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= k).select(
        "query_id", "rank", "vec_id", "score"
    )


def nearest_vectors(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The ten best matches of every hundredth vector among all others."""
    vectors = spark.read.parquet(f"{sf_dir}/embeddings.parquet").select("vec_id", "embedding")
    index = build_index(vectors, "vec_id", "embedding")
    return search(index, vectors.where("vec_id % 100 = 0"), "vec_id", "embedding")
