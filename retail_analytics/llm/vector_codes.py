"""Short codes for vectors: each part of a vector becomes the number of its
nearest codebook entry (product quantisation), with codebooks fitted by k-means.

Every round of k-means must give each part of each vector to its nearest entry.
Metric trees over the parts of a block of rows save most of that work.  They are
built from the middle out: anchors, each chosen as the point furthest from those
before it, take the points nearest to them; balls around anchors are merged in
pairs up to a root and divided in the same way down to small leaves.  Every ball
caches the sum and the number of its points.  A ball inherits its parent's list of
entries and drops those that another one beats for all its points.  Once a single
entry is left, the ball is wholly owned, and its cached sum counts for that entry.

Trees are built once and written to shared storage.  Each round reads them where
they lie and returns one sum per entry and component, a size that does not depend
on the data; only these and the codebooks reach the driver.  All results are exact
integers.

Vectors that are null or hold a null, non-finite or huge component are left out,
as are rows with a null id.  Shorter vectors end in zeros.  Repeated rows count
each.  With fewer rows than entries, codebooks are shorter.  Empty tables have no
codes.
"""

from __future__ import annotations

import io
from collections.abc import Iterator
from dataclasses import dataclass
from hashlib import sha256

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from retail_analytics.llm.tables import sized
from retail_analytics.llm.vectors import integer_vectors
from retail_analytics.sources.snapshots import materialize

#: Rows that share a tree, and points of a ball that is not divided further.
_ROWS, _LEAF = 10_000, 64

TREES = "ids binary, labels array<string>, trees array<binary>"


@dataclass
class Ball:
    """Points ``rows`` of a block, or those of two smaller balls."""

    rows: np.ndarray
    total: np.ndarray
    parts: tuple[Ball, ...] = ()


def _anchors(points: np.ndarray) -> np.ndarray:
    """Which anchor owns each point; there are about as many anchors as points in each."""
    owner = np.zeros(len(points), np.int64)
    pivots = [0]
    distance = np.sqrt(((points - points[0]) ** 2).sum(1))
    for anchor in range(1, int(np.ceil(np.sqrt(len(points))))):
        far = int(distance.argmax())
        if not distance[far]:
            break
        between = np.sqrt(((points[pivots] - points[far]) ** 2).sum(1))
        pivots.append(far)
        # Points closer to their anchor than half way to the new one stay.
        near = np.flatnonzero(2 * distance > between[owner])
        new = np.sqrt(((points[near] - points[far]) ** 2).sum(1))
        taken = new < distance[near]
        owner[near[taken]], distance[near[taken]] = anchor, new[taken]
    return owner


def _merged(balls: list[Ball], points: np.ndarray) -> Ball:
    """One ball over all: the pair that fits the smallest ball is merged first."""
    centres = np.array([b.total / len(b.rows) for b in balls])
    radii = np.array([np.sqrt(((points[b.rows] - c) ** 2).sum(1)).max() for b, c in zip(balls, centres)])
    size = np.sqrt(((centres[:, None] - centres) ** 2).sum(2))
    size = np.maximum((size + radii[:, None] + radii) / 2, np.maximum(radii[:, None], radii))
    np.fill_diagonal(size, np.inf)
    for _ in range(len(balls) - 1):
        a, b = divmod(int(size.argmin()), len(balls))
        one = Ball(np.concatenate([balls[a].rows, balls[b].rows]), balls[a].total + balls[b].total, (balls[a], balls[b]))
        radii[a] = size[a, b]
        centres[a] = one.total / len(one.rows)
        balls[a] = one
        size[b] = size[:, b] = np.inf
        alive = np.isfinite(size[a])
        apart = np.sqrt(((centres - centres[a]) ** 2).sum(1))
        size[a] = np.where(alive, np.maximum((apart + radii + radii[a]) / 2, np.maximum(radii, radii[a])), np.inf)
        size[:, a] = size[a]
        last = one
    return last if len(balls) > 1 else balls[0]


def _grown(points: np.ndarray, rows: np.ndarray) -> Ball:
    whole = Ball(rows, points[rows].sum(0))
    if len(rows) <= _LEAF:
        return whole
    owner = _anchors(points[rows].astype(float))
    if not owner.any():  # all points are equal
        return whole
    by_anchor = np.argsort(owner, kind="stable")
    ends = np.cumsum(np.bincount(owner))[:-1]
    return _merged([_grown(points, rows[some]) for some in np.split(by_anchor, ends) if len(some)], points)


class Tree:
    """A metric tree in arrays: ball 0 is the root, and points lie in tree order."""

    FIELDS = ("order", "points", "first", "last", "children", "total", "radius")

    def __init__(self, **arrays: np.ndarray):
        self.__dict__.update(arrays)

    @classmethod
    def build(cls, points: np.ndarray) -> Tree:
        balls, children, first = [_grown(points, np.arange(len(points)))], [], [0]
        for ball in balls:  # grows as children are added
            at = first[len(children)]
            children.append([len(balls) + i if ball.parts else -1 for i in range(2)])
            for part in ball.parts:
                balls.append(part)
                first.append(at)
                at += len(part.rows)
        order = balls[0].rows
        total = np.array([b.total for b in balls])
        last = np.array(first) + [len(b.rows) for b in balls]
        radius = [np.sqrt(((points[b.rows] - t / len(b.rows)) ** 2).sum(1)).max() for b, t in zip(balls, total)]
        return cls(
            order=order, points=points[order].astype(np.int32), first=np.array(first), last=last,
            children=np.array(children), total=total, radius=np.array(radius),
        )

    def dump(self) -> bytes:
        out = io.BytesIO()
        np.savez(out, **{name: getattr(self, name) for name in self.FIELDS})
        return out.getvalue()

    @classmethod
    def load(cls, data: bytes) -> Tree:
        with np.load(io.BytesIO(data)) as found:
            return cls(**{name: found[name] for name in cls.FIELDS})

    def owned(self, entries: np.ndarray) -> Iterator[tuple[int, int, int | np.ndarray, np.ndarray | None]]:
        """The nearest entry of all points: ``first, last, entry, total`` of wholly owned
        balls, and ``first, last, entries, None`` of leaves that several entries share.
        """
        _, distinct = np.unique(entries, axis=0, return_index=True)  # of equal entries only the first can win
        places = entries.astype(float)
        stack = [(0, np.sort(distinct))]
        while stack:
            ball, live = stack.pop()
            first, last = int(self.first[ball]), int(self.last[ball])
            centre = self.total[ball] / (last - first)
            far = ((places[live] - centre) ** 2).sum(1)
            best = int(far.argmin())
            reach = 2 * self.radius[ball] * np.sqrt(((places[live] - places[live[best]]) ** 2).sum(1))
            live = live[far - far[best] <= reach + 1e-9 * (far + 1)]
            if len(live) == 1:
                yield first, last, int(live[0]), self.total[ball]
            elif self.children[ball, 0] < 0:
                yield first, last, live[squared_distances(self.points[first:last], entries[live]).argmin(1)], None
            else:
                stack += [(int(child), live) for child in self.children[ball]]


def squared_distances(points: np.ndarray, entries: np.ndarray) -> np.ndarray:
    """Exact squared distances of all points to all entries."""
    most = max(int(np.abs(points).max(initial=0)), int(np.abs(entries).max(initial=0)))
    kind = float if 4 * points.shape[1] * most**2 < 1 << 53 else np.int64
    points, entries = points.astype(kind), entries.astype(kind)
    return (points**2).sum(1)[:, None] - 2 * (points @ entries.T) + (entries**2).sum(1)


def build_trees(
    df: DataFrame, id_column: str, vector_column: str, label_column: str, parts: int = 4, scale: int = 1024
) -> DataFrame:
    """Metric trees over the parts of all vectors, one row per block of rows."""
    rows = df.where(F.col(id_column).isNotNull()).select(
        F.col(id_column).cast("long").alias("id"), F.col(vector_column).alias("vector"),
        F.col(label_column).cast("string").alias("label"),
    )
    width = -(-max(1, rows.agg(F.max(F.size("vector"))).first()[0] or 1) // parts)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            good, vectors = integer_vectors(batch.column("vector"), scale)
            kept = batch.filter(pa.array(good))
            vectors = np.pad(vectors, ((0, 0), (0, parts * width - vectors.shape[1]))) if len(vectors) else vectors
            for at in range(0, len(vectors), _ROWS):
                block = vectors[at : at + _ROWS].reshape(-1, parts, width)
                some = kept.slice(at, _ROWS)
                yield pa.RecordBatch.from_pydict({
                    "ids": [some.column("id").to_numpy(zero_copy_only=False).astype("<i8").tobytes()],
                    "labels": pa.array([some.column("label").to_pylist()], pa.list_(pa.string())),
                    "trees": [[Tree.build(block[:, part]).dump() for part in range(parts)]],
                })

    return materialize(rows.mapInArrow(run, TREES))


def _trees(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[np.ndarray, pa.Array, list[Tree]]]:
    for batch in batches:
        for ids, labels, trees in zip(*(batch.column(name) for name in ("ids", "labels", "trees"))):
            yield np.frombuffer(ids.as_py(), "<i8"), labels.values, [Tree.load(tree) for tree in trees.as_py()]


def fit_codebooks(trees: DataFrame, entries: int = 256, rounds: int = 4) -> list[np.ndarray]:
    """A codebook for each part, after ``rounds`` rounds of k-means that start from the
    vectors with the ``entries`` smallest ids."""

    def starts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for ids, _, found in _trees(batches):
            vectors = np.zeros((len(ids), len(found), found[0].points.shape[1]), np.int64)
            for part, tree in enumerate(found):
                vectors[tree.order, part] = tree.points
            low = np.argsort(ids, kind="stable")
            low = low[ids[low] <= ids[low[:entries]][-1]]
            yield pa.RecordBatch.from_pydict({"id": ids[low], "vector": vectors[low].tolist()})

    first = trees.mapInArrow(starts, "id long, vector array<array<long>>").orderBy("id", "vector").limit(entries).collect()
    if not first:
        return []
    books = list(np.array([row.vector for row in first]).transpose(1, 0, 2))

    def tally(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums = np.zeros((len(books), *books[0].shape), np.int64)
        counts = np.zeros(sums.shape[:2], np.int64)
        for _, _, found in _trees(batches):
            for part, tree in enumerate(found):
                for start, end, entry, total in tree.owned(books[part]):
                    if total is not None:
                        sums[part, entry] += total
                        counts[part, entry] += end - start
                    else:
                        np.add.at(sums[part], entry, tree.points[start:end])
                        np.add.at(counts[part], entry, 1)
        used = np.argwhere(counts)
        part, entry = np.repeat(used, sums.shape[2], axis=0).T
        place = np.tile(np.arange(sums.shape[2]), len(used))
        yield pa.RecordBatch.from_pydict(
            {"part": part, "entry": entry, "place": place, "total": sums[part, entry, place], "n": counts[part, entry]}
        )

    for _ in range(rounds):
        found = trees.mapInArrow(tally, "part long, entry long, place long, total long, n long")
        means = found.groupBy("part", "entry", "place").agg(F.sum("total").alias("total"), F.sum("n").alias("n")).collect()
        books = [book.copy() for book in books]
        for row in means:
            books[row.part][row.entry, row.place] = row.total // row.n
    return books


def encode(trees: DataFrame, codebooks: list[np.ndarray]) -> DataFrame:
    """``id, label, code, error``: the numbers of the nearest entries, two hex digits
    each, and the sum of the squared distances to them."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for ids, labels, found in _trees(batches):
            codes, error = np.zeros((len(ids), len(found)), np.uint8), np.zeros(len(ids), np.int64)
            for part, tree in enumerate(found):
                for start, end, entry, _ in tree.owned(codebooks[part]):
                    rows = tree.order[start:end]
                    codes[rows, part] = entry
                    error[rows] += ((tree.points[start:end] - codebooks[part][entry]) ** 2).sum(1)
            digits = codes.tobytes().hex()
            width = 2 * len(found)
            text = [digits[at : at + width] for at in range(0, len(digits), width)]
            yield pa.RecordBatch.from_arrays([pa.array(ids), labels, pa.array(text), pa.array(error)], ["id", "label", "code", "error"])

    return trees.mapInArrow(run, "id long, label string, code string, error long")


def compressed_vectors(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Four-byte codes of all vectors, with what they lose by vector and by label."""
    trees = build_trees(spark.read.parquet(f"{sf_dir}/embeddings.parquet"), "vec_id", "embedding", "label")
    books = fit_codebooks(trees)
    codes = materialize(encode(trees, books))
    by_label = codes.groupBy(F.col("label").alias("same")).agg(F.sum("error").alias("label_error"))
    digest = sha256(",".join(str(x) for book in books for x in book.ravel().tolist()).encode()).hexdigest()
    return codes.join(sized(by_label), F.col("label").eqNullSafe(F.col("same"))).select(
        F.col("id").alias("vec_id"), "code", "error", "label_error", F.lit(digest).alias("codebooks_sha256")
    )
