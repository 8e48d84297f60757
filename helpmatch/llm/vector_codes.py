"""Short codes for vectors: product quantisation, its codebooks found by Lloyd's rounds over cover trees.

Vectors become integers and are cut into equal parts; each part is replaced by
the nearest entry of its position's codebook. Every task builds a cover tree of
each position's parts once and stores it. A round then walks the trees from the
top. If an entry is nearer to a node's centre than any other by more than the
node's diameter, it is nearest to the whole subtree, whose sum comes from running
totals; only the other nodes are opened, down to comparisons of single parts.
All arithmetic on parts is in whole numbers, so the result does not depend on
how rows are spread over tasks.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from helpmatch.llm.text import read, store

SCALE = 256
_LEAF = 16  # points below which a node has no children
_LIMIT = 1 << 27  # larger integers could overflow a squared distance


def cut_vectors(vectors: pa.Array, parts: int) -> np.ndarray:
    """Whole-number parts (position, vector, component) of an array of equally long vectors."""
    values = vectors.flatten().to_numpy(zero_copy_only=False).astype(np.float64)
    if len(values) % (parts * len(vectors)):
        raise ValueError(f"vectors must all have the same length, a multiple of {parts}")
    whole = np.floor(SCALE * values)
    if np.abs(whole).max(initial=0) >= _LIMIT:
        raise ValueError(f"components must lie within {_LIMIT // SCALE} of 0")
    return np.ascontiguousarray(
        whole.astype(np.int64).reshape(len(vectors), parts, -1).transpose(1, 0, 2))


class CoverTree:
    """Points in the order of a tree in which every node covers a run of neighbours.

    A node's centre is its first point, and so is that of its first child. Children's
    centres lie farther from each other than half of their parent's radius.
    """

    def __init__(self, points: np.ndarray, counts: np.ndarray, start: np.ndarray, end: np.ndarray,
                 child: np.ndarray, children: np.ndarray, radius: np.ndarray):
        self.points, self.counts = points, counts
        self.start, self.end, self.child, self.children, self.radius = start, end, child, children, radius
        self.totals = np.zeros((len(points) + 1, points.shape[1]), np.int64)
        np.cumsum(points * counts[:, None], axis=0, out=self.totals[1:])
        self.sizes = np.r_[0, np.cumsum(counts)]

    @classmethod
    def build(cls, rows: np.ndarray) -> tuple[CoverTree, np.ndarray]:
        """The tree of the distinct ``rows``, and the point that each row has become."""
        points, which, counts = np.unique(rows, axis=0, return_inverse=True, return_counts=True)
        order = np.arange(len(points))
        nodes = [[0, len(points), 0, 0, 0.0]]
        for node in nodes:  # grows while it is read: parents come before their children
            start, end = node[:2]
            rest = order[start:end].copy()
            away = np.sqrt(((points[rest] - points[rest[0]]) ** 2).sum(axis=1))
            node[4] = float(away.max())
            if end - start <= _LEAF:
                continue
            node[2], at = len(nodes), start
            while len(rest):
                near = away <= node[4] / 2
                chosen = rest[near]
                order[at:at + len(chosen)] = chosen
                nodes.append([at, at + len(chosen), 0, 0, 0.0])
                at, rest = at + len(chosen), rest[~near]
                if len(rest):
                    away = np.sqrt(((points[rest] - points[rest[0]]) ** 2).sum(axis=1))
            node[3] = len(nodes) - node[2]
        start, end, child, children, radius = map(np.array, zip(*nodes))
        place = np.empty(len(order), np.int64)
        place[order] = np.arange(len(order))
        return cls(points[order], counts[order], start, end, child, children, radius), place[which.ravel()]

    def nearest(self, entries: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Runs of points (start, end) and the entry nearest to all of a run; of equals the first."""
        found = []
        nodes = np.zeros(1, np.int64)
        while len(nodes):
            squares = _squares(self.points[self.start[nodes]], entries)
            best = squares.argmin(axis=1)
            if len(entries) > 1:
                least = np.sqrt(np.partition(squares, 1, axis=1)[:, :2].astype(np.float64))
                sure = least[:, 1] - least[:, 0] > 2 * self.radius[nodes] * (1 + 1e-9) + 1e-6
            else:
                sure = np.ones(len(nodes), bool)
            found.append((self.start[nodes[sure]], self.end[nodes[sure]], best[sure]))
            nodes = nodes[~sure]
            leaves = nodes[self.children[nodes] == 0]
            single = _ranges(self.start[leaves], self.end[leaves] - self.start[leaves])
            found.append((single, single + 1, _squares(self.points[single], entries).argmin(axis=1)))
            nodes = _ranges(self.child[nodes], self.children[nodes])
        return tuple(map(np.concatenate, zip(*found)))

    FIELDS = ("points", "counts", "start", "end", "child", "children", "radius")

    def packed(self) -> list[bytes]:
        return [getattr(self, name).astype(self._kind(name)).tobytes() for name in self.FIELDS]

    @classmethod
    def unpacked(cls, stored: list[bytes]) -> CoverTree:
        arrays = [np.frombuffer(data, cls._kind(name)) for name, data in zip(cls.FIELDS, stored)]
        *whole, radius = arrays
        points, *others = (a.astype(np.int64) for a in whole)
        return cls(points.reshape(len(others[0]), -1), *others, radius)

    @staticmethod
    def _kind(name: str) -> type:
        return np.float64 if name == "radius" else np.int32


def _ranges(starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """The numbers of all ranges, one after another."""
    return np.arange(sizes.sum()) + np.repeat(starts - np.cumsum(sizes) + sizes, sizes)


def _squares(points: np.ndarray, entries: np.ndarray) -> np.ndarray:
    """Squared distances of every point (rows) to every entry, added up component by component."""
    total = np.zeros((len(points), len(entries)), np.int64)
    for a, b in zip(points.T, entries.T):
        total += (a[:, None] - b) ** 2
    return total


def planted_trees(vectors: DataFrame, parts: int) -> DataFrame:
    """``vectors`` (vec_id, label, embedding) in stored blocks, with a cover tree for each part's position."""

    def planted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if not batch.num_rows:
                continue
            trees = [CoverTree.build(part) for part in cut_vectors(batch.column(2), parts)]
            yield pa.RecordBatch.from_arrays(
                [pa.array([c.to_pylist()], t) for c, t in zip(
                    batch.columns, (pa.list_(pa.int64()), pa.list_(pa.string())))]
                + [pa.array([[tree.packed() for tree, _ in trees]], pa.list_(pa.list_(pa.binary()))),
                   pa.array([[place.astype(np.int32).tobytes() for _, place in trees]], pa.list_(pa.binary()))],
                names=["ids", "labels", "trees", "places"])

    return store(vectors.mapInArrow(
        planted, "ids array<bigint>, labels array<string>, trees array<array<binary>>, places array<binary>"),
        "cover_trees")


def _moved(trees: DataFrame, codebooks: np.ndarray) -> np.ndarray:
    """The codebooks after one round: every entry at the mean of the parts nearest to it."""
    parts, size, width = codebooks.shape

    def summed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals = np.zeros((parts, size, width + 1), np.int64)
        for batch in batches:
            for stored in batch.column(0):
                for total, packed, entries in zip(totals, stored.as_py(), codebooks):
                    tree = CoverTree.unpacked(packed)
                    start, end, entry = tree.nearest(entries)
                    np.add.at(total[:, 0], entry, tree.sizes[end] - tree.sizes[start])
                    np.add.at(total[:, 1:], entry, tree.totals[end] - tree.totals[start])
        found = np.flatnonzero(totals)
        yield pa.RecordBatch.from_arrays([pa.array(found), pa.array(totals.ravel()[found])],
                                         names=["place", "total"])

    # At most one row for every component of the codebooks.
    rows = trees.select("trees").mapInArrow(summed, "place bigint, total bigint").groupBy("place").agg(
        F.sum("total")).collect()
    totals = np.zeros(parts * size * (width + 1), np.int64)
    for place, total in rows:
        totals[place] = total
    counts, sums = np.split(totals.reshape(parts, size, width + 1), [1], axis=2)
    return np.where(counts > 0, sums // np.maximum(counts, 1), codebooks)


def fit_codebooks(vectors: DataFrame, trees: DataFrame, parts: int, size: int, rounds: int) -> np.ndarray:
    """(position, entry, component), from the ``size`` vectors with the smallest ids."""
    first = vectors.orderBy(F.asc_nulls_last("vec_id"), "embedding").limit(size).select("embedding").toArrow()
    codebooks = cut_vectors(first.column(0).combine_chunks(), parts)
    for _ in range(rounds):
        codebooks = _moved(trees, codebooks)
    return codebooks


def compress(vectors: DataFrame, parts: int = 16, size: int = 64, rounds: int = 2) -> tuple[DataFrame, np.ndarray]:
    """(vec_id, label, codes, error) of every vector, and the codebooks that ``codes`` refer to.

    ``vectors`` has ``vec_id``, ``embedding`` and ``label``; other columns are ignored.
    ``codes`` holds one entry number a part, ``error`` the squared distance to these
    entries in whole-number units of 1 / 256. Vectors that are null, or hold null or
    non-finite components, are left out. Rows with repeated or null ids are coded
    like any other; null ids come last where ids decide. Without a vector there
    are no rows and no codebooks. Vectors of different lengths, or of one that
    ``parts`` does not divide, are an error.
    """
    finite = F.forall("embedding", lambda x: x.isNotNull() & (F.abs(x) < float("inf")))
    kept = (vectors.where(F.col("embedding").isNotNull() & finite & (F.size("embedding") > 0))
            .select(F.col("vec_id").cast("bigint"), F.col("label").cast("string"), "embedding"))
    if kept.isEmpty():
        return vectors.sparkSession.createDataFrame(
            [], "vec_id bigint, label string, codes binary, error bigint"), np.zeros((parts, 0, 0), np.int64)
    trees = planted_trees(kept, parts)
    codebooks = fit_codebooks(kept, trees, parts, size, rounds)

    def coded(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for ids, labels, stored, places in zip(*batch.columns):
                codes = np.empty((len(ids), parts), np.uint8)
                errors = np.zeros(len(ids), np.int64)
                for i, (packed, place) in enumerate(zip(stored.as_py(), places.as_py())):
                    tree, place = CoverTree.unpacked(packed), np.frombuffer(place, np.int32)
                    start, end, entry = tree.nearest(codebooks[i])
                    code = np.empty(len(tree.points), np.int64)
                    code[_ranges(start, end - start)] = np.repeat(entry, end - start)
                    codes[:, i] = code[place]
                    errors += ((tree.points - codebooks[i][code]) ** 2).sum(axis=1)[place]
                yield pa.RecordBatch.from_arrays(
                    [ids.values, labels.values, pa.array([row.tobytes() for row in codes], pa.binary()),
                     pa.array(errors)], names=["vec_id", "label", "codes", "error"])

    return trees.mapInArrow(coded, "vec_id bigint, label string, codes binary, error bigint"), codebooks


def compressed_embeddings(spark: SparkSession, tables: str) -> DataFrame:
    """Every embedding's code and error, beside its label's whole error and a digest of the codebooks."""
    codes, codebooks = compress(read(spark, tables, "embeddings"))
    codes = store(codes, "vector_codes")
    by_label = codes.groupBy(F.col("label").alias("_label")).agg(F.sum("error").alias("label_error"))
    digest = hashlib.sha256(",".join(map(str, codebooks.ravel().tolist())).encode()).hexdigest()
    return (codes.join(by_label, F.col("label").eqNullSafe(F.col("_label")))
            .select("vec_id", F.lower(F.hex("codes")).alias("code"), "error", "label_error",
                    F.lit(digest).alias("codebooks_sha256")))
