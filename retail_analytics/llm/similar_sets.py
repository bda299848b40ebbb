"""Exact Jaccard join of documents on word shingles, through PartEnum signatures.

Two sets whose Jaccard similarity reaches a threshold differ in a bounded
number of elements.  Sizes are cut into bands; within a band the domain of the
elements is split into groups and each group into three parts.  So many groups
are made that at least one has at most one differing element, so two of its
three parts are equal: the hash of each pair of parts is a signature, and
similar sets share one.

A large group of copies is never paired up.  Equal sets are one node.  Under
each signature a few nodes are hubs, and the others are compared with these
alone.  What remains are pairs under crowded signatures, none of them a hub.  If
such sets are similar, they share one of their rarest elements, so crowded sets
meet again under these: first with hubs, then all that are still apart and share
an element early enough.  No link between two components is lost.

A null or empty text, or one without words, has an empty set, is linked with
nothing and is its own component; so is a row with a null id, whose component is
null.  A text with fewer words than a shingle has its whole word sequence as its
one element.  Repeated rows are equal sets.  Very long texts are read whole.
Other columns are ignored.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from retail_analytics.llm.tables import sized
from retail_analytics.llm.texts import Texts, mix, shingles, slices
from retail_analytics.operators.graphs import components
from retail_analytics.sources.snapshots import materialize

#: Bits of a shingle's hash that are kept; the rest number the texts of a slice.
_BITS = 50
#: Parts whose hashes make a signature, by the number of parts of a group.
_SUBSETS = {1: ((0, 0),), 3: ((0, 1), (0, 2), (1, 2))}
#: Cells of the histograms by which unlike sets are told apart cheaply, and the
#: size from which a set has the larger one.
_CELLS, _LARGE = (256, 4096), 1500
#: Nodes under a signature with which all others are compared.
_HUBS = 4
#: Size of the table that orders elements by how often they occur.
_ORDER = 1 << 17


def _sets(texts: Texts, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Distinct shingles in order of text, and the text of each."""
    start, end, firsts = texts.words()
    found, owner = shingles(texts.hash_of(texts.prefix_hash(fold=True), start, end), firsts, size)
    key = np.sort((owner.astype(np.uint64) << np.uint64(_BITS)) | (found >> np.uint64(64 - _BITS)))
    key = key[np.append(True, key[1:] != key[:-1])] if len(key) else key
    return key & np.uint64((1 << _BITS) - 1), (key >> np.uint64(_BITS)).astype(np.int64)


def _sums(cells: np.ndarray, values: np.ndarray, n: int) -> np.ndarray:
    """64-bit sums of hashed ``values`` by cell; they do not depend on order."""
    values = mix(values)
    low = np.bincount(cells, (values & np.uint64(0xFFFFFFFF)).astype(float), n)
    high = np.bincount(cells, (values >> np.uint64(32)).astype(float), n)
    return low.astype(np.uint64) + (high.astype(np.uint64) << np.uint64(32))


@lru_cache
def _bands(percent: int, parts: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Smallest size of each band, its number of groups, and its spare groups.

    A set with no more groups that have an empty subset of parts than there are
    spare groups shares a signature that is not empty.  No groups are needed
    where similar sets are equal.
    """
    low, groups, spare = [1], [], []
    while low[-1] < 1 << 40:
        low.append(max(low[-1] + 1, low[-1] * 3 // 2))
        differ = 2 * (100 - percent) * (low[-1] - 1) // (100 + percent)
        need = -(-(differ + 1) // (2 if parts > 1 else 1))
        filled = low[-2] * (2 / 3 if parts > 1 else 1) / need
        extra = 1 + math.ceil(2 * parts * need * math.exp(-filled)) if differ else 0
        groups.append(need + extra if differ else 0)
        spare.append(extra)
    return np.array(low[:-1]), np.array(groups), np.array(spare)


def _signatures(values: np.ndarray, owner: np.ndarray, n: int, percent: int, parts: int) -> tuple[np.ndarray, np.ndarray]:
    """Signatures of each set, and the text of each signature."""
    low, groups, spare = _bands(percent, parts)
    count = np.bincount(owner, minlength=n)
    own = np.searchsorted(low, count, "right") - 1
    out, texts = [np.zeros(0, np.uint64)], [np.zeros(0, np.int64)]
    spread = mix(values + np.uint64(0x632BE59BD9B4E019))
    for ahead in (0, 1, 2):
        band = own + ahead
        used = (count > 0) & (groups[band] > 0) & ((ahead == 0) | (100 * count >= percent * low[band]))
        if not used.any():
            continue
        cells = np.where(used, groups[band], 0)
        first = np.cumsum(cells) - cells
        at = used[owner]
        own_text, total = owner[at], int(cells.sum())
        group = ((spread[at] >> np.uint64(32)) * cells[own_text].astype(np.uint64) >> np.uint64(32)).astype(np.int64)
        part = (first[own_text] + group) * parts + (spread[at] & np.uint64(0xFFFFFF)).astype(np.int64) % parts
        sums = _sums(part, values[at], total * parts).reshape(-1, parts)
        filled = np.bincount(part, minlength=total * parts).reshape(-1, parts) > 0
        text = np.repeat(np.arange(n), cells)
        number = np.arange(total) - first[text]
        bare = np.bincount(text, filled.sum(axis=1) < (parts + 1) // 2, n) > spare[band]
        for k, (a, b) in enumerate(_SUBSETS[parts]):
            keep = filled[:, a] | filled[:, b] | bare[text]
            salt = (band[text] * 3 + k).astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15) + number.astype(np.uint64)
            out.append(mix(mix(sums[:, a] + salt) + sums[:, b])[keep])
            texts.append(text[keep])
    return np.concatenate(out), np.concatenate(texts)


def _nodes(values: np.ndarray, owner: np.ndarray, n: int) -> np.ndarray:
    """One number for each set, equal for equal sets."""
    return mix(_sums(owner, values, n)).astype(np.int64)


def _read(df: DataFrame, size: int, schema: str, make) -> DataFrame:
    """Rows that ``make(texts, ids, values, owner, nodes)`` gives for each slice."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for texts in slices(batch.column("text")):
                values, owner = _sets(texts, size)
                ids = batch.column("doc_id").slice(texts.first, texts.n)
                yield pa.RecordBatch.from_pydict(make(ids, values, owner, _nodes(values, owner, texts.n)))

    return df.select(F.col("doc_id").cast("long").alias("doc_id"), "text").mapInArrow(run, schema)


def _shared(a: str = "a_set", b: str = "b_set"):
    return F.size(F.array_intersect(a, b))


def _linked(pairs: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """The pairs (``a``, ``b``) of nodes whose sets are similar.

    Most sets are in no pair, so only those that are get shuffled.
    """
    pairs = materialize(pairs.select("a", "b"))
    paired = pairs.select(F.explode(F.array("a", "b")).alias("node")).distinct()
    sets = sets.join(sized(paired), "node", "left_semi")
    a = sets.select(F.col("node").alias("a"), F.col("shingles").alias("a_set"))
    b = sets.select(F.col("node").alias("b"), F.col("shingles").alias("b_set"))
    both = F.size("a_set") + F.size("b_set")
    return (
        pairs.join(a, "a")
        .join(b, "b")
        .where((100 + percent) * _shared() >= percent * both)
        .select("a", "b")
    )


def _least_difference(stars: DataFrame, documents: DataFrame) -> DataFrame:
    """``stars`` with ``apart``: a lower bound of how many elements differ, as a
    share of both sizes.  It is the difference of the sets' histograms."""
    nodes = documents.dropDuplicates(["node"])
    mine = nodes.select("node", F.col("cells").alias("a"), F.col("n_shingles").alias("a_n"))
    hubs = nodes.select(F.col("node").alias("hub"), F.col("cells").alias("b"), F.col("n_shingles").alias("b_n"))

    def differ(a: bytes, b: bytes) -> int:
        a, b = (np.frombuffer(x, np.uint8).astype(np.int64) for x in (a, b))
        fold = min(len(a), len(b))
        return int(np.abs(a.reshape(-1, fold).sum(axis=0) - b.reshape(-1, fold).sum(axis=0)).sum())

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            least = np.array([differ(a, b) for a, b in zip(batch.column("a").to_pylist(), batch.column("b").to_pylist())], float)
            both = batch.column("a_n").to_numpy() + batch.column("b_n").to_numpy()
            yield pa.RecordBatch.from_arrays([*batch.columns[:3], pa.array(least / both)], ["hub", "node", "times", "apart"])

    joined = stars.join(mine, "node").join(hubs, "hub").select("hub", "node", "times", "a", "b", "a_n", "b_n")
    return joined.mapInArrow(run, "hub long, node long, times long, apart double")


def similar_components(df: DataFrame, size: int = 5, percent: int = 80, parts: int = 3) -> DataFrame:
    """``doc_id``, ``n_shingles`` and ``component_id`` for every row of ``df``.

    Documents link when the Jaccard similarity of their sets of ``size``-word
    shingles is at least ``percent`` hundredths; ``component_id`` is the
    smallest ``doc_id`` that links lead to.

    ``parts`` is 3, or 1 for a third fewer signatures that more unlike sets share.
    """

    def count(ids, values, owner, nodes):
        rows, first = [], np.searchsorted(owner, np.arange(len(ids) + 1)).tolist()
        for a, b in zip(first, first[1:]):
            cells = _CELLS[b - a >= _LARGE]
            found = np.bincount((values[a:b] % np.uint64(cells)).astype(np.int64), minlength=cells)
            rows.append(np.minimum(found, 255).astype(np.uint8).tobytes())
        return {"doc_id": ids, "n_shingles": np.bincount(owner, minlength=len(ids)), "node": nodes, "cells": pa.array(rows, pa.binary())}

    def sign(ids, values, owner, nodes):
        signature, text = _signatures(values, owner, len(ids), percent, parts)
        return {"signature": signature.astype(np.int64), "node": nodes[text]}

    def spell(ids, values, owner, nodes):
        lists = pa.ListArray.from_arrays(
            np.searchsorted(owner, np.arange(len(ids) + 1)).astype(np.int32), pa.array(values.astype(np.int64))
        )
        return {"node": nodes, "shingles": lists}

    known = df.where(F.col("doc_id").isNotNull())
    documents = materialize(_read(df, size, "doc_id long, n_shingles long, node long, cells binary", count))
    # Both uses of the signatures read the same shuffle.
    signatures = _read(known, size, "signature long, node long", sign).repartition("signature")
    shared = signatures.groupBy("signature").agg(F.min("node").alias("least"), F.max("node").alias("last"))
    entries = materialize(
        signatures.join(shared.where("least != last"), "signature").select("signature", "node").distinct()
    )
    stars, crowded = _hubs(entries)
    allowed = (100 - percent) / (100 + percent) + 1e-9
    near = materialize(_least_difference(stars, documents).where(F.col("apart") <= allowed))
    crowded = materialize(crowded)
    wanted = near.select(F.explode(F.array("node", "hub")).alias("node")).union(crowded)
    wanted = materialize(documents.join(wanted.distinct(), "node").groupBy("node").agg(F.min("doc_id").alias("doc_id")))
    sets = materialize(
        _read(known.join(sized(wanted.select("doc_id")), "doc_id", "left_semi"), size, "node long, shingles array<long>", spell)
        .dropDuplicates(["node"])
    )

    # First each node with the hub it meets most, then what is still apart.
    main = near.groupBy(F.col("node").alias("b")).agg(F.max_by("hub", F.struct("times", "hub")).alias("a"))
    roots = components(_linked(main, sets, percent))
    roots = _joined(roots, _linked(_apart(near, roots), sets, percent))
    if not crowded.isEmpty():
        rarest = materialize(_rarest(sets.join(sized(crowded), "node", "left_semi"), percent))
        stars, _ = _hubs(rarest.select(F.col("element").alias("signature"), "node"))
        near = _least_difference(stars, documents).where(F.col("apart") <= allowed)
        roots = _joined(roots, _linked(_apart(near, roots), sets, percent))
        roots = _joined(roots, _linked(_sharing(rarest, roots, percent), sets, percent))

    documents = documents.drop("cells")
    classes = documents.where(F.col("n_shingles") > 0).join(roots, "node", "left")
    named = (
        classes.groupBy(F.coalesce("root", "node").alias("class")).agg(F.min("doc_id").alias("component_id"))
    )
    filled = (
        classes.where(F.col("doc_id").isNotNull())
        .withColumn("class", F.coalesce("root", "node"))
        .join(named, "class")
        .select("doc_id", "n_shingles", "component_id")
    )
    alone = documents.where((F.col("n_shingles") == 0) | F.col("doc_id").isNull())
    return filled.union(alone.select("doc_id", "n_shingles", F.col("doc_id").alias("component_id")))


def _hubs(entries: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Pairs (``hub``, ``node``) to compare, with the number of signatures they
    share; and every ``node`` that is not a hub under one of its signatures.

    The hubs of a signature are its smallest nodes.  Nodes are numbered at random,
    so the signatures of one group of similar sets mostly have the same hubs.
    """
    place = F.row_number().over(Window.partitionBy("signature").orderBy("node"))
    firsts = entries.withColumn("place", place).where(F.col("place") <= _HUBS)
    hubs = firsts.groupBy("signature").agg(F.array_sort(F.collect_list("node")).alias("hubs"))
    met = entries.join(hubs, "signature")
    stars = met.select("node", F.explode("hubs").alias("hub")).where("hub < node").groupBy("hub", "node").agg(F.count("*").alias("times"))
    crowded = (F.size("hubs") == _HUBS) & (F.col("node") > F.element_at("hubs", -1))
    return stars, met.where(crowded).select("node").distinct()


def _joined(roots: DataFrame, links: DataFrame) -> DataFrame:
    """``roots`` after ``links`` have joined some of their components.

    Many links join the same two components, so these are compared, not nodes.
    """
    a = roots.select(F.col("node").alias("a"), F.col("root").alias("a_root"))
    b = roots.select(F.col("node").alias("b"), F.col("root").alias("b_root"))
    between = links.join(a, "a", "left").join(b, "b", "left").select(F.coalesce("a_root", "a").alias("a"), F.coalesce("b_root", "b").alias("b"))
    joined = components(between.distinct())
    moved = roots.join(joined.select(F.col("node").alias("root"), F.col("root").alias("to")), "root", "left")
    return materialize(moved.select("node", F.coalesce("to", "root").alias("root")).union(joined.join(roots, "node", "left_anti")))


def _apart(stars: DataFrame, roots: DataFrame) -> DataFrame:
    """``stars`` as pairs (``a``, ``b``), where the nodes have different roots so far."""
    pairs = stars.select(F.col("hub").alias("a"), F.col("node").alias("b"))
    a = roots.select(F.col("node").alias("a"), F.col("root").alias("a_root"))
    b = roots.select(F.col("node").alias("b"), F.col("root").alias("b_root"))
    found = pairs.join(a, "a", "left").join(b, "b", "left")
    return found.where(F.coalesce("a_root", "a") != F.coalesce("b_root", "b")).select("a", "b")


def _rarest(sets: DataFrame, percent: int) -> DataFrame:
    """``element``, ``node``, ``size`` and ``place`` of the rarest elements of each set.

    With the elements of all sets in one order, the first common element of two
    similar sets comes early in both.  The order is by how often any element with
    the same low bits occurs, so that a table of fixed size tells it.
    """

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        times = np.zeros(_ORDER, np.int64)
        for batch in batches:
            times += np.bincount(batch.column("shingles").flatten().to_numpy() % _ORDER, minlength=_ORDER)
        cell = np.flatnonzero(times)
        yield pa.RecordBatch.from_pydict({"cell": cell, "times": times[cell]})

    counted = sets.select("shingles").mapInArrow(count, "cell long, times long").groupBy("cell").agg(F.sum("times").alias("times")).toArrow()
    times = np.zeros(_ORDER, np.int64)
    times[counted["cell"].to_numpy()] = counted["times"].to_numpy()
    shared = sets.sparkSession.sparkContext.broadcast(times)

    def pick(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            picked = []
            for elements in batch.column("shingles"):
                values = elements.values.to_numpy()
                order = np.lexsort((values, shared.value[values % _ORDER]))
                picked.append(values[order[: len(values) * (100 - percent) // 100 + 1]])
            found = np.array([len(x) for x in picked], np.int64)
            size = pc.list_value_length(batch.column("shingles")).to_numpy().astype(np.int64)
            yield pa.RecordBatch.from_pydict(
                {
                    "element": np.concatenate([np.zeros(0, np.int64), *picked]),
                    "node": np.repeat(batch.column("node").to_numpy(), found),
                    "size": np.repeat(size, found),
                    "place": np.concatenate([np.zeros(0, np.int64), *(np.arange(1, n + 1) for n in found)]),
                }
            )

    return sets.select("node", "shingles").mapInArrow(pick, "element long, node long, size long, place long")


def _sharing(rarest: DataFrame, roots: DataFrame, percent: int) -> DataFrame:
    """Pairs of nodes with different roots that share one of their rarest elements
    early enough for a link."""
    named = rarest.join(roots, "node", "left").withColumn("root", F.coalesce("root", "node"))
    a, b = (named.select("element", *(F.col(c).alias(f"{side}_{c}") for c in ("node", "root", "size", "place"))) for side in "ab")
    both = F.col("a_size") + F.col("b_size")
    # What comes after the first common element bounds how many there can be.
    most = 1 + F.least(F.col("a_size") - F.col("a_place"), F.col("b_size") - F.col("b_place"))
    return (
        a.join(b, "element")
        .where((F.col("a_node") < F.col("b_node")) & (F.col("a_root") != F.col("b_root")))
        .where((100 + percent) * most >= percent * both)
        .select(F.col("a_node").alias("a"), F.col("b_node").alias("b"))
        .distinct()
    )


def document_components(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Group documents that share at least nine tenths of their 3-word shingles."""
    return similar_components(spark.read.parquet(f"{sf_dir}/documents.parquet"), size=3, percent=90)
