"""Packing of token sequences for training, by vector bin packing.

A training sequence has three limits at once: tokens, segments (pieces of
different examples) and loss-bearing tokens (those after an example's prompt).
Each open sequence takes, of the examples that still fit whole, the one whose
demands have the largest dot product with what the sequence has left.  When
none fits, the longest is cut to fill the sequence, so no token is lost or
repeated.  A sequence that its other limits close early, or that the last
examples leave short, is split at powers of two, lengths that need no padding.

Every task packs the examples of its own partition, a batch at a time: there
is no shuffle, and memory is bounded by a batch and the longest text.  A null
or empty text still has its end token.  Repeated rows are packed each.  Empty
tables give no sequences.  Other columns of the input are ignored.
"""

from __future__ import annotations

import os
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from retail_analytics.llm.texts import slices
from retail_analytics.llm.tokens import word_tokenizer

PIECES = (
    "doc_id long, start long, length long, ids binary, doc_tokens long, loss_tokens long, sequence_id long, offset long"
)


def fill(
    tokens: np.ndarray, prompts: np.ndarray, limits: tuple[int, int, int]
) -> Iterator[list[tuple[int, int, int]]]:
    """Sequences as lists of (example, start, length).

    ``tokens`` has the lengths of the examples, ``prompts`` how many of their
    first tokens bear no loss, ``limits`` the most tokens, segments and
    loss-bearing tokens of a sequence.
    """
    most = np.array(limits, float)
    start = np.zeros(len(tokens), np.int64)
    left = tokens.astype(np.int64)
    live = np.flatnonzero(left)
    while len(live):
        rest, out = np.array(limits, np.int64), []
        need = left[live]
        loss = need - np.clip(prompts[live] - start[live], 0, need)
        open_ = np.ones(len(live), bool)
        while rest[0] and rest[1]:
            gain = need * (rest[0] / most[0] ** 2) + rest[1] / most[1] ** 2 + loss * (rest[2] / most[2] ** 2)
            fits = open_ & (need <= rest[0]) & (loss <= rest[2])
            if rest[1] == 1:
                fits &= need == rest[0]
            gain[~fits] = -1.0
            k = int(gain.argmax())
            length = int(need[k])
            if gain[k] < 0:  # none fits, or one segment is left to fill the sequence with
                k = int(np.where(open_, need, -1).argmax())
                silent = int(need[k] - loss[k])
                length = min(int(need[k]), int(rest[0]), silent + int(rest[2]))
                if not open_[k] or not length:
                    break
            taken = max(0, length - int(need[k] - loss[k]))
            out.append((int(live[k]), int(start[live[k]]), length))
            start[live[k]] += length
            left[live[k]] -= length
            open_[k] = False
            rest -= (length, 1, taken)
        live = live[left[live] > 0]
        yield out


def without_padding(sequence: list[tuple[int, int, int]], most: int) -> Iterator[list[tuple[int, int, int]]]:
    """The sequence itself if full, else its parts of power-of-two lengths."""
    total = sum(length for _, _, length in sequence)
    if total == most:
        yield sequence
        return
    part, room = [], 1 << (total.bit_length() - 1)
    for example, start, length in sequence:
        while length:
            cut = min(length, room)
            part.append((example, start, cut))
            start, length, room, total = start + cut, length - cut, room - cut, total - cut
            if not room:
                yield part
                part, room = [], 1 << max(total.bit_length() - 1, 0)


def _packed(doc_ids: pa.Array, ids: np.ndarray, firsts: np.ndarray, prompts: np.ndarray, limits, first_sequence: int):
    """Pieces of one batch, and the next free sequence number."""
    rows, sequence_id = [], first_sequence
    for sequence in fill(np.diff(firsts), prompts, limits):
        for part in without_padding(sequence, limits[0]):
            offset = 0
            for example, start, length in part:
                rows.append((example, start, length, sequence_id, offset))
                offset += length
            sequence_id += 1
    example, start, length, sequence, offset = np.array(rows, np.int64).reshape(-1, 5).T
    begin = firsts[example] + start
    data = np.concatenate([np.zeros(0, np.uint32), *(ids[a : a + n] for a, n in zip(begin.tolist(), length.tolist()))])
    bounds = np.concatenate([[0], np.cumsum(length)]) * 4
    pieces = pa.Array.from_buffers(
        pa.large_binary(), len(rows), [None, pa.py_buffer(bounds.astype(np.int64)), pa.py_buffer(data.astype("<u4"))]
    )
    loss = length - np.clip(prompts[example] - start, 0, length)
    return pa.RecordBatch.from_arrays(
        [doc_ids.take(pa.array(example)), pa.array(start), pa.array(length), pieces.cast(pa.binary()),
         pa.array(np.diff(firsts)[example]), pa.array(loss), pa.array(sequence), pa.array(offset)],
        ["doc_id", "start", "length", "ids", "doc_tokens", "loss_tokens", "sequence_id", "offset"],
    ), sequence_id


def pack_texts(
    df: DataFrame,
    tokenizer: str,
    max_tokens: int = 2048,
    max_segments: int = 64,
    max_loss_tokens: int | None = None,
    end_id: int = 1,
    prompt: str | None = None,
) -> DataFrame:
    """Tokenize and pack rows of ``doc_id``, ``text``; one row per piece.

    ``prompt`` names a column of text that stands before ``text`` and bears no
    loss, as in instruction data.  ``ids`` holds a piece's token ids as
    little-endian unsigned 32-bit numbers.  ``sequence_id`` and ``offset`` say
    where the piece lies.
    """
    limits = (max_tokens, max_segments, max_loss_tokens or max_tokens)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        words, sequence = word_tokenizer(tokenizer), TaskContext.get().partitionId() << 33

        def encoded(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
            found = [words.encode(texts) for texts in slices(column)]
            lengths = [np.zeros(0, np.int64), *(np.diff(firsts) for _, firsts in found)]
            return np.concatenate([np.zeros(0, np.uint32), *(ids for ids, _ in found)]), np.concatenate(lengths)

        for batch in batches:
            ids, lengths = encoded(batch.column("text"))
            before, prompts = encoded(batch.column("prompt")) if prompt else (ids[:0], np.zeros(len(lengths), np.int64))
            firsts = np.concatenate([[0], np.cumsum(prompts + lengths + 1)])
            place = np.full(firsts[-1], end_id, np.uint32)
            for found, sizes, begin in ((before, prompts, firsts[:-1]), (ids, lengths, firsts[:-1] + prompts)):
                place[np.arange(len(found)) + np.repeat(begin - np.cumsum(sizes) + sizes, sizes)] = found
            packed, sequence = _packed(batch.column("doc_id"), place, firsts, prompts, limits, sequence)
            yield packed

    columns = [F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text")]
    if prompt:
        columns.append(F.col(prompt).cast("string").alias("prompt"))
    return df.select(*columns).mapInArrow(run, PIECES)


def default_tokenizer() -> str:
    """The word-level BPE file in the folder that ``TOKENIZER_DIR`` names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


def packed_documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Pack all documents into sequences of at most 2048 tokens."""
    pieces = pack_texts(spark.read.parquet(f"{sf_dir}/documents.parquet"), default_tokenizer())
    return pieces.withColumn("ids_crc32", F.crc32("ids")).select(
        "doc_id", "start", "length", "ids_crc32", "doc_tokens", "sequence_id", "offset"
    )
