"""I-Match fingerprints of documents over randomised lexicons.

The lexicon holds the terms found in a chosen share of all documents, neither
very common nor rare, so it has at most (mean distinct terms of a document) /
(least share) terms, however many documents there are.  Many random parts of it,
from large to small, each give a hash of the document's distinct terms that lie
in it, in sorted order.  Large parts tell that two texts are equal but for
details, small ones that they overlap.  A fingerprint is the row of hashes; their
likeness is the share of equal ones among those that are not empty in both.

All of it is DataFrame expressions.  Texts without lexicon terms, among them null
and empty ones, get a hash of the text itself in every place, so that equal texts
always have equal fingerprints.  Repeated rows have equal fingerprints.  Other
columns are passed on.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from retail_analytics.llm.tables import sized
from retail_analytics.sources.snapshots import materialize

#: Parts of the lexicon: one in so many of its terms, and how many such parts.
PARTS = {1: 2, 2: 3, 4: 4, 8: 6, 16: 8, 32: 8, 64: 8, 128: 8, 256: 8, 512: 8, 1024: 8}
_NUMBER, _DIGITS = sum(PARTS.values()), 6
_EMPTY = "-" * _DIGITS


def text_key(text: str) -> Column:
    """Tells texts apart; a null text counts as empty."""
    return F.xxhash64(F.coalesce(F.col(text), F.lit("")))


def hashed_terms(text: str) -> Column:
    """Distinct words of a text, hashed."""
    words = F.split(F.lower(F.coalesce(F.col(text), F.lit(""))), "[\\x00-/:-@\\[-`{-\\x7F]+")
    return F.transform(F.array_remove(F.array_distinct(words), ""), lambda w: F.xxhash64(w))


def lexicon(df: DataFrame, text: str = "text", least: float = 0.001, most: float = 0.1) -> DataFrame:
    """``term`` for the hashed terms whose share of all texts lies in the band."""
    documents = df.count()
    return materialize(
        df.select(F.explode(hashed_terms(text)).alias("term"))
        .groupBy("term")
        .agg(F.count("*").alias("documents"))
        .where(F.col("documents").between(max(2.0, least * documents), max(2.0, most * documents)))
        .select("term")
    )


def in_lexicon(df: DataFrame, terms: str, known: DataFrame) -> DataFrame:
    """One row for each distinct row of ``df``, with only known ``terms``, sorted.

    The terms of a row lie in one task, so what is shuffled is already one row
    for each text, or a few for a text with many copies.
    """
    others = [c for c in df.columns if c != terms]
    listed = known.select("term", F.col("term").alias("found"))
    return (
        df.select(*others, F.explode_outer(terms).alias("term"))
        .join(sized(listed, 5_000_000), "term", "left")
        .groupBy(*others)
        .agg(F.array_sort(F.collect_set("found")).alias(terms))
    )


def fingerprint(terms: str, key: str) -> Column:
    """Hashes of the parts of a sorted array of terms; ``key`` is its text's key."""
    parts = F.array(*(F.struct(F.lit(n).alias("n"), F.lit(k).alias("k")) for n, k in enumerate(k for k, c in PARTS.items() for _ in range(c))))
    short = lambda value: F.lower(F.right(F.concat(F.lit("0" * _DIGITS), F.hex(value)), F.lit(_DIGITS)))
    chosen = F.transform(parts, lambda p: F.filter(F.col(terms), lambda t: F.pmod(F.hash(t, p["n"]), p["k"]) == 0))
    hashes = F.transform(chosen, lambda ts, n: F.when(F.size(ts) > 0, short(F.xxhash64(n, ts))).otherwise(_EMPTY))
    return F.when(F.size(terms) > 0, F.array_join(hashes, "")).otherwise(F.repeat(short(F.col(key)), F.lit(_NUMBER)))


def fingerprints(df: DataFrame, known: DataFrame, text: str = "text") -> DataFrame:
    """``key`` (see ``text_key``) and ``fingerprint`` of every distinct text."""
    keyed = df.select(text_key(text).alias("key"), hashed_terms(text).alias("terms"))
    return in_lexicon(keyed, "terms", known).select("key", fingerprint("terms", "key").alias("fingerprint"))


def likeness(a: str, b: str) -> Column:
    """Share of equal hashes of two fingerprints, of those not empty in both."""
    pieces = lambda name: F.transform(
        F.sequence(F.lit(0), F.lit(_NUMBER - 1)), lambda i: F.substring(F.col(name), i * _DIGITS + 1, F.lit(_DIGITS))
    )
    pairs = F.filter(F.arrays_zip(pieces(a).alias("a"), pieces(b).alias("b")), lambda p: (p["a"] != _EMPTY) | (p["b"] != _EMPTY))
    return F.transform(
        F.array(pairs), lambda ps: F.coalesce(F.size(F.filter(ps, lambda p: p["a"] == p["b"])) / F.nullif(F.size(ps), F.lit(0)), F.lit(0.0))
    )[0]
