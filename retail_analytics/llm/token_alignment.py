"""Alignment of two tokenizations of the same texts.

Both tokenizers cut the bytes of a text (with a space in front) into tokens.  Tokens
whose bytes overlap belong together; a group ends where a token of either side
ends.  Groups are found by pointer jumping: every token points to the token of the
other side that reaches furthest right among those that overlap it, and all
successors are doubled until every token points to the last one of its group.

How well a pair of token ids goes together is told by the number of documents in
which the two overlap.  Each document's distinct pairs are written once, counted
over the corpus and looked up again; only a count per pair travels, and documents
are never gathered by pair unless the table of pairs is too large to send to every
task.

A text has no tokens if it is null or empty, or if the tokens of one side do not
spell it (as for U+2581, which stands for a space in one vocabulary).  Memory is
bounded by a slice of texts and the longest text.  Rows are kept apart, so repeated
rows count each, and null ids are kept.  Empty tables give no rows.  Other columns
are ignored.
"""

from __future__ import annotations

import base64
import os
from collections.abc import Iterator
from functools import lru_cache
from hashlib import sha256

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from retail_analytics.llm.tables import sized
from retail_analytics.sources.snapshots import materialize

#: How the byte-level vocabulary's texts are split before bytes are merged.
_SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
#: Bytes of text that are aligned at once; a longer text is aligned alone.
_SLICE = 1_000_000
#: Pairs of two numbers that may be sent to every task.
_MOST_PAIRS = 4_000_000
_ID_BITS, _COUNT_BITS = 16, 31

ALIGNED = "doc_id long, n_a long, n_b long, n_groups long, n_links long, groups binary, pairs array<long>"


class Vocabulary:
    """The bytes of each token id, one after the other."""

    def __init__(self, tokens: list[bytes]):
        self.length = np.array([len(t) for t in tokens], np.int64)
        self.first = np.cumsum(self.length) - self.length
        self.data = np.frombuffer(b"".join(tokens), np.uint8)

    def spell(self, ids: np.ndarray) -> np.ndarray:
        length = self.length[ids]
        ends = np.cumsum(length)
        return self.data[np.repeat(self.first[ids] - ends + length, length) + np.arange(ends[-1] if len(ends) else 0)]


@lru_cache(maxsize=1)
def _tokenizers(ranks: str, pieces: str):
    """Encoders and vocabularies of this Python process, kept between tasks."""
    import sentencepiece
    import tiktoken

    with open(ranks, "rb") as lines:
        rank = {base64.b64decode(token): int(number) for token, number in map(bytes.split, lines)}
    a = tiktoken.Encoding("ranks", pat_str=_SPLIT, mergeable_ranks=rank, special_tokens={})
    b = sentencepiece.SentencePieceProcessor(model_file=pieces)
    names = [b.id_to_piece(i) for i in range(b.get_piece_size())]
    spelt = [bytes([int(n[3:5], 16)]) if b.is_byte(i) else n.replace("▁", " ").encode() for i, n in enumerate(names)]
    by_rank = sorted(rank, key=rank.get)
    return a.encode_ordinary, Vocabulary(by_rank), lambda text: b.encode(text, num_threads=1), Vocabulary(spelt)


def last_tokens(a_ends: np.ndarray, b_ends: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """For each token of side A, then B, the last B token of its group.

    Both sides cover the same bytes; ``a_ends`` and ``b_ends`` say where tokens end.
    """
    a_at = np.repeat(np.arange(len(a_ends)), np.diff(a_ends, prepend=0))
    b_at = np.repeat(np.arange(len(b_ends)), np.diff(b_ends, prepend=0))
    from_a, from_b = b_at[a_ends - 1], a_at[b_ends - 1]
    # B tokens are numbered first.  One that ends together with an A token is the last of its group.
    closed = a_ends[from_b] == b_ends
    after = np.concatenate([np.where(closed, np.arange(len(b_ends)), len(b_ends) + from_b), from_a])
    while True:
        further = after[after]
        if np.array_equal(further, after):
            return after[len(b_ends) :], after[: len(b_ends)]
        after = further


def _digits(size: int) -> np.ndarray:
    """Decimal digits of all ids below ``size`` in five columns, zeros before them as 0 bytes."""
    text = np.char.zfill(np.arange(size).astype("S5"), 5).view(np.uint8).reshape(size, 5).copy()
    text[np.arange(size)[:, None] < 10 ** np.arange(4, -1, -1)] = 0
    text[0, 4] = ord("0")
    return text


_TEXT = _digits(1 << _ID_BITS)


def align(a: np.ndarray, a_ends: np.ndarray, b: np.ndarray, b_ends: np.ndarray, doc_ends: np.ndarray) -> dict[str, list | np.ndarray]:
    """Groups and links of texts that lie one after the other and end at ``doc_ends``."""
    a_last, b_last = last_tokens(a_ends, b_ends)
    is_last = b_last == np.arange(len(b))
    group = np.cumsum(is_last) - 1
    a_group, b_group = group[a_last], group[b_last]
    a_to, b_to = (np.cumsum(np.bincount(g, minlength=int(is_last.sum()))) for g in (a_group, b_group))
    b_before = np.concatenate([[0], b_to[:-1]]).astype(np.int64)

    # a1,a2|b1;a3|b2,b3;
    text = np.zeros((len(a) + len(b), 6), np.uint8)
    a_place, b_place = np.arange(len(a)) + b_before[a_group], np.arange(len(b)) + a_to[b_group]
    text[a_place, :5], text[b_place, :5] = _TEXT[a], _TEXT[b]
    text[:, 5] = ord(",")
    text[a_place[a_to - 1], 5], text[b_place[b_to - 1], 5] = ord("|"), ord(";")
    b_cut = np.searchsorted(b_ends, doc_ends, "right")
    a_cut = np.searchsorted(a_ends, doc_ends, "right")
    lengths = np.concatenate([[0], np.cumsum((text != 0).sum(1))])[a_cut + b_cut]
    text = text[text != 0].tobytes()

    # Every A token overlaps the B tokens from its first byte's to its last byte's.
    b_at = np.repeat(np.arange(len(b)), np.diff(b_ends, prepend=0))
    first, last = b_at[np.concatenate([[0], a_ends[:-1]]).astype(np.int64)], b_at[a_ends - 1]
    n = last - first + 1
    ends = np.cumsum(n)
    other = b[np.arange(ends[-1]) + np.repeat(first - ends + n, n)]
    pair = np.repeat(a, n) << _ID_BITS | other
    link_cut = ends[a_cut - 1]
    pairs, at = [], 0
    for end in link_cut.tolist():
        distinct, count = np.unique(pair[at:end], return_counts=True)
        pairs.append(distinct << _COUNT_BITS | count)
        at = end
    begin = np.concatenate([[0], lengths[:-1]])
    return {
        "n_a": np.diff(a_cut, prepend=0), "n_b": np.diff(b_cut, prepend=0),
        "n_groups": np.diff(np.cumsum(is_last)[b_cut - 1], prepend=0), "n_links": np.diff(link_cut, prepend=0),
        "groups": [sha256(text[x : y - 1]).digest() for x, y in zip(begin.tolist(), lengths.tolist())], "pairs": pairs,
    }


def _aligned(texts: list[str | None], ranks: str, pieces: str) -> dict[str, pa.Array]:
    """Columns of ``ALIGNED`` after ``doc_id`` for a slice of texts."""
    encode_a, vocabulary_a, encode_b, vocabulary_b = _tokenizers(ranks, pieces)
    rows, a, b, ends = [], [], [], []
    for row, text in enumerate(texts):
        if not text:
            continue
        whole = np.frombuffer(f" {text}".encode(), np.uint8)
        ids = [np.array(encode_a(f" {text}"), np.int64), np.array(encode_b(text), np.int64)]
        if all(np.array_equal(v.spell(i), whole) for v, i in zip((vocabulary_a, vocabulary_b), ids)):
            rows.append(row)
            a.append(ids[0])
            b.append(ids[1])
            ends.append(len(whole))
    out = {name: np.zeros(len(texts), np.int64) for name in ("n_a", "n_b", "n_groups", "n_links")}
    groups, pairs = [None] * len(texts), [np.zeros(0, np.int64)] * len(texts)
    if rows:
        a, b = np.concatenate(a), np.concatenate(b)
        found = align(a, np.cumsum(vocabulary_a.length[a]), b, np.cumsum(vocabulary_b.length[b]), np.cumsum(ends))
        for name, column in out.items():
            column[rows] = found[name]
        for row, digest, some in zip(rows, found["groups"], found["pairs"]):
            groups[row], pairs[row] = digest, some
    bounds = np.concatenate([[0], np.cumsum([len(p) for p in pairs])]).astype(np.int32)
    return {name: pa.array(column) for name, column in out.items()} | {
        "groups": pa.array(groups, pa.binary()), "pairs": pa.ListArray.from_arrays(bounds, np.concatenate(pairs)),
    }


def align_tokens(df: DataFrame, ranks: str, pieces: str) -> DataFrame:
    """One row per text: numbers of tokens, groups and links, the SHA-256 digest of its
    groups as text, and its distinct linked pairs.

    ``ranks`` is a byte-level vocabulary (side A) as a file of ranks, ``pieces`` a
    sentencepiece model (side B).  A pair holds the A id, the B id and the number of
    its links in the text, in 16, 16 and 31 bits.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            column = batch.column("text")
            size = np.cumsum([0, *(len(t.as_buffer() or b"") if t.is_valid else 0 for t in column)])
            at = 0
            while at < len(column):
                to = max(at + 1, int(np.searchsorted(size, size[at] + _SLICE, "right")) - 1)
                found = _aligned(column.slice(at, to - at).to_pylist(), ranks, pieces)
                yield pa.RecordBatch.from_pydict({"doc_id": batch.column("doc_id").slice(at, to - at), **found})
                at = to

    return df.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text")).mapInArrow(run, ALIGNED)


def pair_counts(aligned: DataFrame) -> DataFrame:
    """``pair, documents, best``: how many documents hold a pair linked, and whether no
    other pair with its A id is in more."""
    counts = materialize(
        aligned.select(F.explode("pairs").alias("packed"))
        .groupBy(F.shiftright("packed", _COUNT_BITS).alias("pair")).agg(F.count(F.lit(1)).alias("documents"))
    )
    a_id = F.shiftright("pair", _ID_BITS)
    # One row per id of side A: no more than its vocabulary has.
    most = counts.groupBy(a_id.alias("a_id")).agg(F.max("documents").alias("most"))
    return counts.join(F.broadcast(most), a_id == F.col("a_id")).select("pair", "documents", (F.col("documents") == F.col("most")).alias("best"))


def token_alignment(spark: SparkSession, sf_dir: str) -> DataFrame:
    """How the tokens of two public vocabularies line up in every document."""
    folder = os.environ["TOKENIZER_DIR"]
    documents = spark.read.parquet(f"{sf_dir}/documents.parquet")
    aligned = materialize(
        align_tokens(documents, os.path.join(folder, "byte_bpe_50k.tiktoken"), os.path.join(folder, "piece_bpe_32k.model"))
        .withColumn("row", F.monotonically_increasing_id())
    )
    links = F.col("packed").bitwiseAND(F.lit((1 << _COUNT_BITS) - 1))
    sums = (
        aligned.select("row", F.explode("pairs").alias("packed"))
        .select("row", F.shiftright("packed", _COUNT_BITS).alias("pair"), links.alias("links"))
        .join(sized(materialize(pair_counts(aligned)), _MOST_PAIRS), "pair")
        .groupBy("row")
        .agg(F.sum(F.when(F.col("best"), F.col("links")).otherwise(0)).alias("n_best"), F.sum(F.col("links") * F.col("documents")).alias("count_sum"))
    )
    return aligned.join(sums, "row", "left").select(
        "doc_id", "n_a", "n_b", "n_groups", "n_links", F.coalesce("n_best", F.lit(0)).alias("n_best"),
        F.coalesce("count_sum", F.lit(0)).alias("count_sum"), F.coalesce(F.lower(F.hex("groups")), F.lit("")).alias("groups_sha256"),
    )
