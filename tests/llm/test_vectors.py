"""Vector search and vector codes against plain computations on made-up vectors."""

import hashlib

import numpy as np
import pytest

from retail_analytics.llm import vector_codes, vector_search

SCHEMA = "vec_id long, embedding array<float>, label int, id string, share string, rank int"


def made_up(spark, seed=1, n=1500, common=500):
    """Random vectors, a third of them equal, and rows that take no part."""
    rng = np.random.default_rng(seed)
    vectors = rng.normal(0, 0.3, (n, 8)).astype(np.float32)
    vectors[rng.choice(n, common, replace=False)] = vectors[0]
    rows = [(i, v.tolist(), [None, 1, 2][i % 3], "x", "y", 0) for i, v in enumerate(vectors)]
    unusable = [None, [None] * 8, [float("nan")] * 8, [float("inf")] + [0.0] * 7]
    rows += [(n + i, v, 1, None, None, None) for i, v in enumerate(unusable)] + [(None, [1.0] * 8, 1, "", "", 1)]
    whole = np.floor(vectors.astype(float) * 1024).astype(np.int64)
    return spark.createDataFrame(rows, SCHEMA).repartition(5), whole


def best(whole, query, k):
    score = whole @ whole[query]
    order = np.lexsort((np.arange(len(whole)), -score))
    return [(query, rank + 1, int(i), int(score[i])) for rank, i in enumerate(order[order != query][:k])]


def test_search_equals_all_scores(spark):
    df, whole = made_up(spark)
    index = vector_search.build_index(df, "vec_id", "embedding")
    found = vector_search.search(index, df.where("vec_id % 100 = 0"), "vec_id", "embedding", k=10)
    want = [row for query in range(0, len(whole), 100) for row in best(whole, query, 10)]
    assert sorted(tuple(r) for r in found.collect()) == want


@pytest.mark.parametrize("scale", [0.0, 1e-3, 50.0, 10000.0])
def test_search_of_few_rows_of_any_size(spark, scale):
    rng = np.random.default_rng(3)
    vectors = (rng.normal(0, scale, (7, 3)) if scale else np.zeros((7, 3))).astype(np.float32)
    df = spark.createDataFrame([(i, v.tolist()) for i, v in enumerate(vectors)], "n long, v array<float>")
    found = vector_search.search(vector_search.build_index(df, "n", "v"), df, "n", "v", k=4)
    whole = np.floor(vectors.astype(float) * 1024).astype(np.int64)
    assert sorted(tuple(r) for r in found.collect()) == [row for q in range(7) for row in best(whole, q, 4)]


def test_search_without_rows(spark):
    df = spark.createDataFrame([], SCHEMA)
    index = vector_search.build_index(df, "vec_id", "embedding")
    assert vector_search.search(index, df, "vec_id", "embedding").collect() == []


def test_search_of_short_and_repeated_vectors(spark):
    df = spark.createDataFrame([(1, [1.0, 1.0]), (2, [1.0]), (2, [1.0]), (3, [])], "n long, v array<float>")
    found = vector_search.search(vector_search.build_index(df, "n", "v"), df.where("n = 1"), "n", "v")
    assert sorted(tuple(r) for r in found.collect()) == [(1, 1, 2, 1 << 20), (1, 2, 2, 1 << 20), (1, 3, 3, 0)]


def plain_codes(whole, parts, entries, rounds):
    width = whole.shape[1] // parts
    codes, error, books = [], np.zeros(len(whole), np.int64), []
    for part in range(parts):
        points = whole[:, part * width : (part + 1) * width]
        book = points[:entries].copy()
        for last in [False] * rounds + [True]:
            distance = ((points[:, None] - book) ** 2).sum(2)
            nearest = distance.argmin(1)
            for entry in set(nearest.tolist()) if not last else ():
                some = points[nearest == entry]
                book[entry] = some.sum(0) // len(some)
        codes.append(nearest)
        error += distance.min(1)
        books.append(book)
    return ["".join(f"{c[i]:02x}" for c in codes) for i in range(len(whole))], error, books


@pytest.mark.parametrize("seed,n,common", [(1, 1500, 500), (2, 40, 10), (5, 300, 300)])
def test_codes_equal_plain_k_means(spark, seed, n, common):
    df, whole = made_up(spark, seed, n, common)
    trees = vector_codes.build_trees(df, "vec_id", "embedding", "label", parts=2)
    books = vector_codes.fit_codebooks(trees, entries=50, rounds=3)
    codes, error, want = plain_codes(whole, 2, 50, 3)
    assert all(np.array_equal(a, b) for a, b in zip(books, want, strict=True))
    got = {r.id: (r.label, r.code, r.error) for r in vector_codes.encode(trees, books).collect()}
    assert got == {i: ([None, "1", "2"][i % 3], codes[i], error[i]) for i in range(n)}


def test_balls_cover_each_point_once():
    points = np.random.default_rng(4).integers(-600, 600, (3000, 5))
    points[:900] = points[0]
    tree = vector_codes.Tree.load(vector_codes.Tree.build(points).dump())
    assert np.array_equal(np.sort(tree.order), np.arange(len(points)))
    for first, last, total, radius in zip(tree.first, tree.last, tree.total, tree.radius):
        assert np.array_equal(tree.points[first:last].sum(0), total)
        centre = total / (last - first)
        assert np.sqrt(((tree.points[first:last] - centre) ** 2).sum(1)).max() <= radius + 1e-6
    ranges = sorted((first, last) for first, last, _, _ in tree.owned(points[::100]))
    assert [r[0] for r in ranges] == [0] + [r[1] for r in ranges[:-1]] and ranges[-1][1] == len(points)


def test_compressed_vectors(spark, tmp_path):
    df, whole = made_up(spark, 7, 600, 200)
    df.write.parquet(f"{tmp_path}/embeddings.parquet")
    codes, error, books = plain_codes(whole, 4, 256, 4)
    digest = hashlib.sha256(",".join(str(x) for b in books for x in b.ravel().tolist()).encode()).hexdigest()
    by_label = [int(error[i::3].sum()) for i in range(3)]
    want = [(i, codes[i], error[i], by_label[i % 3], digest) for i in range(len(whole))]
    assert sorted(tuple(r) for r in vector_codes.compressed_vectors(spark, str(tmp_path)).collect()) == want


def test_compressed_vectors_without_rows(spark, tmp_path):
    spark.createDataFrame([], SCHEMA).write.parquet(f"{tmp_path}/embeddings.parquet")
    assert vector_codes.compressed_vectors(spark, str(tmp_path)).collect() == []
