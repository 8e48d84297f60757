"""Approximate nearest neighbours by largest inner product, with an inverted multi-index.

The two halves of every vector are quantised separately, so k entries a half
give k * k cells. A query ranks the entries of either half by their inner product
with its own half, and a heap yields pairs of them by falling sum: the cells in
which its neighbours are likeliest. It visits cells until they hold a set share of
all vectors, and ranks these exactly.

The share depends on how well the data fall into cells. It is fitted on a sample,
such that the cells visited hold the wanted part of the true neighbours there.

Neighbouring cells are stored together in lists of bounded length. A query goes
to the lists that hold its cells, streams past them, and leaves its best there.
Equal vectors are merged before and share one search, so a vector that very many
rows hold costs no more than any other.
"""

from __future__ import annotations

import heapq
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from helpmatch.llm.text import read, store


def _matrix(vectors: pa.Array) -> np.ndarray:
    """One row of doubles for each of an array of equally long vectors."""
    values = vectors.flatten().to_numpy(zero_copy_only=False).astype(np.float64)
    return values.reshape(len(vectors), -1)


def _nearest_entry(rows: np.ndarray, entries: np.ndarray) -> np.ndarray:
    return ((entries ** 2).sum(axis=1) - 2 * rows @ entries.T).argmin(axis=1)


def _entries(rows: np.ndarray, size: int, rounds: int = 10) -> np.ndarray:
    """``size`` means that represent ``rows``, found by Lloyd's rounds from evenly spread rows."""
    entries = rows[np.linspace(0, len(rows) - 1, size).astype(np.int64)].copy()
    for _ in range(rounds):
        nearest = _nearest_entry(rows, entries)
        totals = np.zeros_like(entries)
        np.add.at(totals, nearest, rows)
        counts = np.bincount(nearest, minlength=size)
        entries[counts > 0] = totals[counts > 0] / counts[counts > 0, None]
    return entries


class Cells:
    """The entries of both halves; cell i * k + j stands for entry i of the first and j of the second."""

    def __init__(self, first: np.ndarray, second: np.ndarray):
        self.halves = first, second
        self.size = len(first)

    @classmethod
    def fit(cls, sample: np.ndarray, size: int) -> Cells:
        half = sample.shape[1] // 2
        return cls(_entries(sample[:, :half], size), _entries(sample[:, half:], size))

    def split(self, rows: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        half = self.halves[0].shape[1]
        return rows[:, :half], rows[:, half:]

    def of(self, rows: np.ndarray) -> np.ndarray:
        """The cell of every row."""
        first, second = (_nearest_entry(part, entries)
                         for part, entries in zip(self.split(rows), self.halves))
        return first * self.size + second

    def visited(self, query: np.ndarray, counts: np.ndarray, enough: float) -> list[int]:
        """Cells that hold vectors, by falling inner product, until they hold ``enough`` of them."""
        scores = [(part @ entries.T)[0] for part, entries in zip(self.split(query[None]), self.halves)]
        orders = [np.argsort(-s, kind="stable").tolist() for s in scores]
        (a, b), (first, second) = (s.tolist() for s in scores), orders
        heap, found, held = [(-a[first[0]] - b[second[0]], 0, 0)], [], 0
        while heap and held < enough:
            _, i, j = heapq.heappop(heap)
            cell = first[i] * self.size + second[j]
            if counts[cell]:
                found.append(cell)
                held += counts[cell]
            # Every pair is reached once: along its row, or down the first column.
            if j + 1 < self.size:
                heapq.heappush(heap, (-a[first[i]] - b[second[j + 1]], i, j + 1))
            if j == 0 and i + 1 < self.size:
                heapq.heappush(heap, (-a[first[i + 1]] - b[second[0]], i + 1, 0))
        return found

    def needed_share(self, sample: np.ndarray, k: int, recall: float, queries: int = 300) -> float:
        """The share of ``sample`` that queries must visit to find ``recall`` of their ``k`` nearest."""
        chosen = np.linspace(0, len(sample) - 1, min(queries, len(sample))).astype(np.int64)
        scores = sample[chosen] @ sample.T
        scores[np.arange(len(chosen)), chosen] = -np.inf
        k = min(k, len(sample) - 1)
        if k < 1:
            return 1.0
        near = np.argpartition(-scores, k - 1, axis=1)[:, :k]
        first, second = (part[chosen] @ entries.T for part, entries in zip(self.split(sample), self.halves))
        cell = self.of(sample)
        by_cell = first[:, cell // self.size] + second[:, cell % self.size]
        by_cell.sort(axis=1)
        at = np.take_along_axis(first[:, cell // self.size] + second[:, cell % self.size], near, axis=1)
        before = [len(sample) - np.searchsorted(row, some, "left") for row, some in zip(by_cell, at)]
        return float(np.quantile(np.concatenate(before), recall) / len(sample))


def _lists(counts: np.ndarray, size: int, length: int) -> tuple[np.ndarray, np.ndarray]:
    """The first list of every cell's row (same first half), and over how many lists the row is spread.

    Neighbouring rows share a list while it has room for ``length`` vectors; longer
    rows get several of their own.
    """
    first, spread = np.zeros(size, np.int64), np.ones(size, np.int64)
    number, held = 0, 0
    for i, n in enumerate(counts.reshape(size, size).sum(axis=1)):
        if held and held + n > length:
            number, held = number + 1, 0
        first[i], spread[i] = number, max(1, -(-n // length))
        if spread[i] > 1:
            number, held = number + spread[i], 0
        else:
            held += n
    return first, spread


def _best(scores: np.ndarray, k: int) -> np.ndarray:
    return np.argpartition(-scores, k - 1)[:k] if len(scores) > k else np.arange(len(scores))


def nearest_vectors(vectors: DataFrame, queries: DataFrame, k: int = 20, recall: float = 0.96,
                    sample_rows: int = 20_000, list_length: int = 50_000) -> DataFrame:
    """(query_id, rank, vec_id, score): the ``k`` vectors found nearest to each query.

    Both tables have ``vec_id`` and ``embedding``; other columns are ignored. Nearest
    is the largest inner product, in doubles; equal scores go by ascending ``vec_id``.
    A query never finds its own ``vec_id``. Vectors without an id, null or zero
    ones, and those with null or non-finite components take no part. Equal rows count
    once. All vectors must have one length. Without a query or a vector there are no rows.

    About ``recall`` of the true neighbours are found; the cells, and how many of them a
    query visits, are fitted on ``sample_rows`` vectors chosen by hash. Every vector is indexed.
    """
    spark = vectors.sparkSession

    def usable(rows: DataFrame) -> DataFrame:
        fine = F.forall("embedding", lambda x: x.isNotNull() & (F.abs(x) < float("inf")))
        return (rows.select(F.col("vec_id").cast("bigint"), "embedding").where(
            F.col("vec_id").isNotNull() & F.col("embedding").isNotNull() & fine
            & F.exists("embedding", lambda x: x != 0)).distinct())

    # Of equal vectors a query can only find the k + 1 with the smallest ids, its own included.
    # Ranking them before they are gathered keeps a vector that many rows hold in many tasks.
    place = F.row_number().over(Window.partitionBy("embedding").orderBy("vec_id"))
    merged = store(usable(vectors).withColumn("place", place).where(F.col("place") <= k + 1)
                   .groupBy("embedding").agg(F.array_sort(F.collect_list("vec_id")).alias("ids")), "vectors")
    asked = store(usable(queries), "queries")
    searched = store(asked.select("embedding").distinct().withColumn(
        "query", F.monotonically_increasing_id()), "searches")
    total = merged.count()
    if not total:
        return spark.createDataFrame([], "query_id bigint, rank int, vec_id bigint, score double")

    sample = _matrix(merged.orderBy(F.xxhash64("embedding"), "embedding").limit(sample_rows)
                     .select("embedding").toArrow().column(0).combine_chunks())
    cells = Cells.fit(sample, int(min(128, max(1, (total / 8) ** 0.5))))
    share = cells.needed_share(sample, k, recall)

    def placed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = cells.of(_matrix(batch.column(0))) if batch.num_rows else np.empty(0, np.int64)
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(found)],
                                             names=["embedding", "ids", "cell"])

    kind = merged.schema["embedding"].dataType.simpleString()
    entries = store(merged.select("embedding", "ids").mapInArrow(
        placed, f"embedding {kind}, ids array<bigint>, cell bigint"), "cells")
    counts = np.zeros(cells.size ** 2, np.int64)
    for cell, n in entries.groupBy("cell").count().collect():  # at most one row per cell
        counts[cell] = n
    enough = max(share * total, 4 * (k + 1))
    first, spread = _lists(counts, cells.size, list_length)

    def routed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for i, query in enumerate(_matrix(batch.column(0))) if batch.num_rows else ():
                visited = np.array(cells.visited(query, counts, enough), np.int64)
                flags = np.zeros(len(counts), bool)
                flags[visited] = True
                some = np.unique(visited // cells.size)
                packed = np.packbits(flags).tobytes()
                rows += [(i, number, packed) for number in np.unique(np.concatenate(
                    [np.arange(first[j], first[j] + spread[j]) for j in some]))]
            which, numbers, packed = zip(*rows) if rows else ((), (), ())
            which = pa.array(which, pa.int64())
            yield pa.RecordBatch.from_arrays(
                [pa.array(numbers, pa.int64()), batch.column(1).take(which), batch.column(0).take(which),
                 pa.array(packed, pa.binary())], names=["list", "query", "embedding", "cells"])

    # At most one row per cell row, so that every vector finds its list without a shuffle.
    table = F.broadcast(spark.createDataFrame(
        [(i, int(a), int(n)) for i, (a, n) in enumerate(zip(first, spread))], "row bigint, first bigint, spread bigint"))
    listed = (entries.withColumn("row", F.expr(f"cell div {cells.size}")).join(table, "row").select(
        (F.col("first") + F.pmod(F.xxhash64("embedding"), F.col("spread"))).alias("list"),
        F.lit(None).cast("bigint").alias("query"), "embedding", "ids", "cell",
        F.lit(None).cast("binary").alias("cells")))
    # A query costs far more here than its bytes suggest, so a small table is dealt out, too.
    passing = searched.select("embedding", "query").repartition(
        spark.sparkContext.defaultParallelism).mapInArrow(
        routed, f"list bigint, query bigint, embedding {kind}, cells binary").select(
        "list", "query", "embedding", F.lit(None).cast("array<bigint>").alias("ids"),
        F.lit(None).cast("bigint").alias("cell"), "cells")

    def ranked(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        # Every list's vectors come before the queries that pass it.
        current, held, ready = None, [], None
        for batch in batches:
            numbers = batch.column(0).to_numpy()
            is_query = batch.column(1).is_valid().to_numpy(zero_copy_only=False)
            edges = np.flatnonzero((np.diff(numbers) != 0) | (np.diff(is_query.astype(np.int8)) != 0)) + 1
            for start, end in zip(np.r_[0, edges], np.r_[edges, len(numbers)]):
                if start == end:
                    continue
                if numbers[start] != current:
                    current, held, ready = numbers[start], [], None
                part = batch.slice(start, end - start)
                if not is_query[start]:
                    held.append((_matrix(part.column(2)), part.column(3).to_pylist(), part.column(4).to_numpy()))
                    continue
                if not held:
                    continue
                if ready is None:
                    ready = (np.concatenate([h[0] for h in held]), [ids for h in held for ids in h[1]],
                             np.concatenate([h[2] for h in held]))
                    held = [ready]
                rows = []
                for number, query, packed in zip(part.column(1).to_pylist(), _matrix(part.column(2)),
                                                 part.column(5)):
                    flags = np.unpackbits(np.frombuffer(packed.as_py(), np.uint8)).view(bool)
                    at = np.flatnonzero(flags[ready[2]])
                    at = at[_best(ready[0][at] @ query, 2 * k)]
                    # Summed alike for every row, so that equal products have equal sums.
                    scores = (ready[0][at] * query).sum(axis=1)
                    best = sorted((-s, i) for s, j in zip(scores.tolist(), at) for i in ready[1][j])
                    rows += [(number, i, -s) for s, i in best[:k + 1]]
                yield pa.RecordBatch.from_arrays(
                    [pa.array(c, t) for c, t in zip(zip(*rows) if rows else ((), (), ()),
                                                    (pa.int64(), pa.int64(), pa.float64()))],
                    names=["query", "vec_id", "score"])

    found = (listed.union(passing).repartition("list")
             .sortWithinPartitions("list", F.col("query").isNotNull())
             .mapInArrow(ranked, "query bigint, vec_id bigint, score double"))
    order = [F.desc("score"), F.asc("vec_id")]
    best = (found.withColumn("place", F.row_number().over(Window.partitionBy("query").orderBy(*order)))
            .where(F.col("place") <= k + 1))
    own = asked.select(F.col("vec_id").alias("query_id"), "embedding").join(searched, "embedding").drop("embedding")
    mine = Window.partitionBy("query_id").orderBy(*order)
    return (best.join(own, "query").where("vec_id != query_id")
            .withColumn("rank", F.row_number().over(mine)).where(F.col("rank") <= k)
            .select("query_id", "rank", "vec_id", "score"))


def embedding_neighbours(spark: SparkSession, tables: str) -> DataFrame:
    """The 20 embeddings nearest to every twentieth one."""
    vectors = read(spark, tables, "embeddings")
    return nearest_vectors(vectors, vectors.where("vec_id % 20 = 0"))
