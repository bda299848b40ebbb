"""Removal of long byte strings that occur more than once in a corpus.

Every byte covered by a string of ``length`` bytes that also starts somewhere
else, in any text or the same one, is removed.  Matches never cross texts.

1. Each start of such a string belongs to an anchor: the smallest hash among
   the next 128 places.  Equal strings have equal anchors, so only runs of starts
   whose anchored middle occurs twice can repeat.  This settles most text.
2. Runs that are equal as a whole repeat as a whole.
3. The others share a middle but differ further out.  Their texts are dealt out
   by narrower middles, equal ones once.  Where many pieces share a middle, as
   around a passage that is common in the corpus, each string is dealt out by
   itself.  So what must be compared at once is bounded: a task turns the strings
   of a few middles into shard Burrows-Wheeler transforms over quarter-length
   blocks and merges these; a common prefix of four blocks marks a repeated string.

Null and empty texts lose nothing.  Repeated rows repeat each other, so texts of
at least ``length`` bytes among them are removed whole.  Null and repeated ids
are harmless, as rows are told apart by id and text.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from retail_analytics.llm.bwt import merge, transform
from retail_analytics.llm.tables import sized
from retail_analytics.llm.texts import Texts, mix, slices
from retail_analytics.sources.snapshots import materialize

#: Places among which an anchor is chosen, bytes that it is chosen by, starts in
#: a narrower run, and strings in one shard.
_REACH, _GRAM, _NARROW, _SHARD = 128, 16, 32, 16_384
#: Bytes from which a passage counts by its words.
_SHORT = 200
#: Pieces with one middle that are compared at once; their strings fill a shard.
_PIECES = _SHARD // _NARROW


def _runs(texts: Texts, length: int) -> dict[str, np.ndarray]:
    """Runs of starts with the same anchor: text, first start, count, hashes."""
    sums, n = texts.prefix_hash(), len(texts.data)
    if n < length:
        none = np.zeros(0, np.int64)
        return dict.fromkeys(("text", "start", "count", "middle", "whole", "anchor"), none)
    place = np.arange(n - _GRAM + 1)
    low = np.uint64((1 << 28) - 1)
    least = (texts.hash_of(sums, place, place + _GRAM) & ~low) | place.astype(np.uint64)
    width = 1
    while width < _REACH:
        least = np.minimum(least[:-width], least[width:])
        width *= 2
    text = np.repeat(np.arange(texts.n), np.diff(texts.bounds))[: len(least)]
    start = np.flatnonzero(np.arange(len(least)) + length <= texts.bounds[text + 1])
    anchor, text = (least[start] & low).astype(np.int64), text[start]
    new = np.flatnonzero(np.append(True, (anchor[1:] != anchor[:-1]) | (text[1:] != text[:-1]))[: len(start)])
    count = np.diff(np.append(new, len(start)))
    first, anchor = start[new], anchor[new]
    return {
        "text": text[new],
        "start": first,
        "count": count,
        "middle": texts.hash_of(sums, anchor, anchor + length - _REACH + 1),
        "whole": mix(texts.hash_of(sums, first, first + count - 1 + length) + (anchor - first).astype(np.uint64)),
        "anchor": anchor,
    }


def _find_runs(length: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for texts in slices(batch.column("text")):
                r = _runs(texts, length)
                key = batch.column("key").slice(texts.first, texts.n).to_numpy(zero_copy_only=False)[r["text"]]
                yield pa.RecordBatch.from_pydict(
                    {
                        "key": pa.array(key, pa.int64()),
                        "start": pa.array(r["start"] - texts.bounds[r["text"]], pa.int64()),
                        "count": pa.array(r["count"], pa.int64()),
                        "middle": pa.array(r["middle"].astype(np.int64)),
                        "whole": pa.array(r["whole"].astype(np.int64)),
                        "behind": pa.array(r["anchor"] - r["start"], pa.int64()),
                    }
                )

    return run


def _narrow(length: int):
    """Cut runs into narrower ones, with their text and the hash of their middle."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows: dict[str, list] = {k: [] for k in ("key", "start", "count", "copies", "behind", "middle", "piece", "text")}
            for text, key, runs in zip(batch.column("text"), batch.column("key").to_pylist(), batch.column("runs").to_pylist()):
                data = np.frombuffer(text.as_buffer(), np.uint8)
                whole = Texts(data, np.array([0, len(data)]))
                sums, raw = whole.prefix_hash(), data.tobytes()
                cuts = []
                for r in runs:
                    anchor, start = r["start"] + r["behind"], r["start"]
                    while start < r["start"] + r["count"]:
                        part = (anchor - start) // _NARROW
                        stop = min(anchor - part * _NARROW, r["start"] + r["count"] - 1)
                        cuts.append((start, stop, anchor - part * _NARROW, r["copies"], anchor - part * _NARROW - start))
                        start = stop + 1
                start, stop, inner, copies, behind = np.array(cuts, np.int64).T
                middle = whole.hash_of(sums, inner, inner - _NARROW + 1 + length)
                piece = mix(whole.hash_of(sums, start, stop + length) + behind.astype(np.uint64))
                rows["key"] += [key] * len(start)
                for name, values in (("start", start), ("count", stop - start + 1), ("copies", copies), ("behind", behind), ("middle", middle.astype(np.int64)), ("piece", piece.astype(np.int64))):
                    rows[name] += values.tolist()
                rows["text"] += [raw[a : b + length] for a, b in zip(start.tolist(), stop.tolist())]
            yield pa.RecordBatch.from_pydict({k: pa.array(v, pa.binary() if k == "text" else pa.int64()) for k, v in rows.items()})

    return run


def _dealt(pieces: DataFrame, length: int) -> DataFrame:
    """``pieces`` with middles that few distinct ones share.

    Pieces of a middle that more than ``_PIECES`` share are cut into single strings,
    whose middle is the whole string, so that no middle has more distinct pieces.
    """
    times = pieces.groupBy("middle").agg(F.count("*").alias("n"))
    common = sized(materialize(times.where(F.col("n") > _PIECES).select("middle")))
    single = (
        pieces.join(common, "middle", "left_semi")
        .select("key", "start", "copies", "text", F.explode(F.sequence(F.lit(0), F.octet_length("text") - length)).alias("at"))
        .select("key", (F.col("start") + F.col("at")).alias("start"), "copies", F.substring("text", F.col("at") + 1, F.lit(length)).alias("text"))
        .withColumn("middle", F.xxhash64("text"))
        .withColumn("piece", F.col("middle"))
    )
    return pieces.join(common, "middle", "left_anti").select(single.columns).union(single)


def _whole_middles(batches: Iterator[pa.RecordBatch]) -> Iterator[list[pa.RecordBatch]]:
    """Rows sorted by middle, about a batch at a time, without parting a middle."""
    held: list[pa.RecordBatch] = []
    for batch in batches:
        if not batch.num_rows:
            continue
        middle = batch.column("middle").to_numpy()
        if held and held[-1].column("middle")[-1].as_py() != middle[0]:
            yield held
            held = []
        last = int(np.searchsorted(middle, middle[-1]))
        if last:
            yield [*held, batch.slice(0, last)]
            held = []
        held.append(batch.slice(last))
    if held:
        yield held


def _repeated(length: int):
    """Stretches of starts whose strings occur again under the same middle."""
    block = -(-length // 4)
    at = np.array([0, block, 2 * block, length - block])

    def find(batches: list[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pieces, starts, weights, shards, suffixes, strings = [], [], [], [], [], 0
        for batch in batches:
            for texts in slices(batch.column("text")):
                rows = slice(texts.first, texts.first + texts.n)
                count = np.diff(texts.bounds) - length + 1
                row = np.repeat(np.arange(texts.n), count)
                start = np.arange(len(row)) - np.repeat(np.cumsum(count) - count, count)
                place = (texts.bounds[row] + start)[:, None] + at
                symbols = (texts.hash_of(texts.prefix_hash(), place, place + block) >> np.uint64(16)) | np.uint64(1)
                pieces.append(batch.column("piece").to_numpy()[rows][row])
                weights.append(batch.column("copies").to_numpy()[rows][row])
                starts.append(start)
                for i in range(0, len(symbols), _SHARD):
                    shard, suffix = transform(symbols[i : i + _SHARD])
                    shards.append(shard)
                    suffixes.append(suffix + strings * 5)
                    strings += len(symbols[i : i + _SHARD])
        if not strings:
            return
        source, common = merge(shards, 4)
        suffix = np.concatenate(suffixes)[source]
        group = np.cumsum(common < 4)
        whole = suffix % 5 == 0
        string, group = suffix[whole] // 5, group[whole]
        piece, start, weight = map(np.concatenate, (pieces, starts, weights))
        again = np.zeros(strings, bool)
        again[string] = np.bincount(group, weight[string])[group] > 1
        # Strings of a piece are still side by side; join those that repeat.
        hit = np.flatnonzero(again)
        if len(hit):
            new = np.append(True, (np.diff(hit) != 1) | (start[hit[1:]] == 0))
            first, last = hit[new], hit[np.append(new[1:], True)]
            yield pa.RecordBatch.from_pydict({"piece": piece[first], "first": start[first], "last": start[last]})

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for group in _whole_middles(batches):
            yield from find(group)

    return run


def _whole_words(raw: bytes, start: int, end: int) -> int:
    """Number of words that lie between ``start`` and ``end`` in full."""
    parted = sum(0 < at < len(raw) and not raw[at - 1 : at].isspace() and not raw[at : at + 1].isspace() for at in (start, end))
    return len(raw[start:end].split()) - parted


def _cut(least: int, length: int, words: int | None):
    """Remove the stretches of ``length`` bytes or more than ``words`` words from each text."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            kept, removed, spans = [], [], []
            firsts, lasts = batch.column("firsts"), batch.column("lasts")
            for i, text in enumerate(batch.column("text")):
                raw = text.as_buffer().to_pybytes() if text.is_valid else b""
                first = np.sort(firsts[i].values.to_numpy()) if firsts[i].is_valid else np.zeros(0, np.int64)
                if not len(first):
                    kept.append(raw)
                    removed.append(0)
                    spans.append(0)
                    continue
                last = np.sort(lasts[i].values.to_numpy()) + least
                # Stretches never overlap in their starts, so both sort alike.
                new = np.append(True, first[1:] > last[:-1])
                a, b = first[new], last[np.append(new[1:], True)]
                if words is not None:
                    long = [y - x >= length or _whole_words(raw, x, y) > words for x, y in zip(a.tolist(), b.tolist())]
                    a, b = a[long], b[long]
                kept.append(b"".join(raw[x:y] for x, y in zip([0, *b.tolist()], [*a.tolist(), len(raw)])))
                removed.append(int((b - a).sum()))
                spans.append(len(a))
            columns = {n: batch.column(n) for n in batch.schema.names if n not in ("firsts", "lasts", "key")}
            yield pa.RecordBatch.from_pydict(
                columns | {"kept": pa.array(kept, pa.binary()), "n_removed": pa.array(removed, pa.int64()), "n_spans": pa.array(spans, pa.int64())}
            )

    return run


_RUN = "key long, start long, count long, middle long, whole long, behind long"
_PIECE = "key long, start long, count long, copies long, behind long, middle long, piece long, text binary"


def without_repeats(df: DataFrame, length: int = 400, words: int | None = None) -> DataFrame:
    """``df`` with ``kept`` (the remaining bytes), ``n_removed`` and ``n_spans``.

    Columns of these names in ``df`` are replaced.  ``length`` is at least 256.

    With ``words``, a passage is a stretch whose every string of 200 bytes occurs
    again, and those of more than ``words`` words are removed even if they have
    fewer than ``length`` bytes.
    """
    least = length if words is None else _SHORT
    df = df.drop("kept", "n_removed", "n_spans", "key", "firsts", "lasts")
    keyed = df.withColumn("key", F.xxhash64("doc_id", "text"))
    texts = keyed.where(F.octet_length("text") >= least).select("key", "text")
    runs = texts.mapInArrow(_find_runs(least), _RUN)
    shared = (
        runs.groupBy("middle")
        .agg(F.count("*").alias("times"), (F.min("whole") != F.max("whole")).alias("mixed"))
        .where("times > 1")
        .select("middle", "mixed")
    )
    runs = materialize(runs.join(shared, "middle"))
    mixed = runs.where("mixed")
    copies = materialize(
        mixed.groupBy("middle", "whole").agg(
            F.count("*").alias("copies"), F.min(F.struct("key", "start", "count", "behind")).alias("run")
        )
    )
    twice = copies.where("copies > 1").select("middle", "whole")
    equal = runs.where("not mixed").union(mixed.join(twice, ["middle", "whole"]).select(runs.columns))

    asked = materialize(
        copies.select("run.*", "copies")
        .groupBy("key")
        .agg(F.collect_list(F.struct("start", "count", "behind", "copies")).alias("runs"))
    )
    pieces = materialize(texts.join(sized(asked, 100_000), "key").mapInArrow(_narrow(least), _PIECE))
    pieces = _dealt(pieces, least)
    found = (
        pieces.groupBy("middle", "piece")
        .agg(F.sum("copies").alias("copies"), F.min("text").alias("text"))
        .repartition("middle")
        .sortWithinPartitions("middle")
        .mapInArrow(_repeated(least), "piece long, first long, last long")
    )
    inner = pieces.select("key", "start", "piece").join(found, "piece")
    stretches = equal.select("key", F.col("start").alias("first"), (F.col("start") + F.col("count") - 1).alias("last")).union(
        inner.select("key", F.col("start") + F.col("first"), F.col("start") + F.col("last"))
    )
    spans = stretches.groupBy("key").agg(F.collect_list("first").alias("firsts"), F.collect_list("last").alias("lasts"))
    added = StructType.fromDDL("kept binary, n_removed long, n_spans long")
    return keyed.join(spans, "key", "left").select(*df.columns, "firsts", "lasts").mapInArrow(
        _cut(least, length, words), StructType(df.schema.fields + added.fields)
    )


def remaining_text(kept: str = "kept") -> Column:
    """The remaining bytes as text, without characters that a cut went through."""
    valid = F.make_valid_utf8(F.col(kept).cast("string"))
    return F.when(F.col("n_removed") > 0, F.replace(valid, F.lit("\ufffd"), F.lit(""))).otherwise(valid)


def repeated_passages(spark: SparkSession, sf_dir: str) -> DataFrame:
    """What is left of each document without byte strings of 400 that repeat."""
    documents = spark.read.parquet(f"{sf_dir}/documents.parquet").select("doc_id", "text")
    return without_repeats(documents).select(
        "doc_id",
        F.coalesce(F.octet_length("text"), F.lit(0)).cast("long").alias("n_bytes"),
        "n_removed",
        "n_spans",
        F.sha2("kept", 256).alias("kept_sha256"),
    )
