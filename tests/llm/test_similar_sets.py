"""The similarity join against a comparison of all pairs."""

from __future__ import annotations

import random

from corpus_pipeline import drop_near_duplicates
from retail_analytics.llm.similar_sets import _linked, similar_components


def _components(rows, size, percent):
    """Smallest reachable id by comparing every pair."""
    sets, root = {}, {}
    for doc_id, text in rows:
        words = (text or "").lower().split()
        sets[doc_id] = {tuple(words[i : i + size]) for i in range(max(1, len(words) - size + 1))} if words else set()
        root[doc_id] = doc_id
    changed = True
    while changed:
        changed = False
        for a in sets:
            for b in sets:
                common = len(sets[a] & sets[b])
                if common and 100 * common >= percent * len(sets[a] | sets[b]) and root[a] != root[b]:
                    root[a] = root[b] = min(root[a], root[b])
                    changed = True
    return {doc_id: (len(sets[doc_id]), root[doc_id]) for doc_id in sets}


def test_groups_equal_a_comparison_of_all_pairs(spark):
    # Made-up texts: copies of a few originals with one to six words replaced.
    rng = random.Random(5)
    word = lambda: "".join(rng.choices("abcdef", k=5))
    rows = [(0, None), (1, ""), (2, " \n "), (3, "one"), (4, "One"), (5, "two words"), (6, "long " * 3000)]
    for _ in range(5):
        original = [word() for _ in range(rng.choice([20, 60, 150]))]
        for _ in range(25):
            copy = list(original)
            for _ in range(rng.randrange(7)):
                copy[rng.randrange(len(copy))] = word()
            rows.append((len(rows), " ".join(copy)))
    df = spark.createDataFrame(rows, "doc_id long, text string")
    for size, percent, parts in ((3, 90, 3), (5, 80, 1)):
        groups = similar_components(df, size, percent, parts)
        found = {r["doc_id"]: (r["n_shingles"], r["component_id"]) for r in groups.collect()}
        assert found == _components(rows, size, percent)


def test_pairs_without_further_variants_are_linked(spark):
    # Made-up texts: each has one near copy, with another last word.
    rng = random.Random(6)
    rows = []
    for i in range(60):
        text = " ".join("".join(rng.choices("abcdef", k=5)) for _ in range(60))
        rows += [(2 * i, text + " x"), (2 * i + 1, text + " y")]
    df = spark.createDataFrame(rows, "doc_id long, text string")
    for size, percent, parts in ((3, 90, 3), (5, 80, 1)):
        found = {r["doc_id"]: r["component_id"] for r in similar_components(df, size, percent, parts).collect()}
        assert found == {doc_id: doc_id // 2 * 2 for doc_id, _ in rows}


def test_near_copies_among_many_unlike_texts_are_dropped(spark):
    # Made-up short texts: a near copy, and variants whose changed word leaves
    # too few shingles for a link but enough to share signatures.
    rng = random.Random(7)
    word = lambda: "".join(rng.choices("abcdef", k=6))
    rows, kept = [], set()
    for i in range(20):
        original = [word() for _ in range(17)]
        group = [(1000 * i, " ".join(original)), (1000 * i + 1, " ".join([*original[:-1], word()]))]
        for k in range(100):
            variant = list(original)
            variant[rng.randrange(4, 13)] = word()
            group.append((1000 * i + 2 + k, " ".join(variant)))
        rows += group
        kept |= {root for _, root in _components(group, 5, 80).values()}
    found = drop_near_duplicates(spark, spark.createDataFrame(rows, "doc_id long, text string"), "")
    assert {r["doc_id"] for r in found.collect()} == kept


def test_empty_table_repeated_rows_and_null_ids(spark):
    schema = "doc_id long, text string, node string, hub int"
    assert similar_components(spark.createDataFrame([], schema)).count() == 0
    rows = [(7, "a b c d e f", "x", 1), (7, "a b c d e f", "x", 1), (9, "A b c d e f", None, None), (None, "a b c d e f", "y", 2)]
    found = similar_components(spark.createDataFrame(rows, schema)).collect()
    assert sorted((r["doc_id"] or 0, r["component_id"] or 0) for r in found) == [(0, 0), (7, 7), (7, 7), (9, 7)]


def test_only_sets_in_pairs_are_compared(spark):
    sets = spark.createDataFrame([(i, list(range(i % 2, 20))) for i in range(50)], "node long, shingles array<long>")
    linked = _linked(spark.createDataFrame([(1, 2), (3, 5)], "a long, b long"), sets, 80)
    assert sorted(map(tuple, linked.collect())) == [(1, 2), (3, 5)]
    assert "LeftSemi" in linked._jdf.queryExecution().optimizedPlan().toString()
