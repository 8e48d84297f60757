"""Comparing all rows of two tables that share a key, without a row per pair.

Both tables are cut into blocks per key, and each pair of blocks is a tile that one
task compares in memory of bounded size. Only what a tile finds best leaves it, so
pairs, by far the most rows, are never shuffled, sorted or stored.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

ROWS = 20_000  # rows of a key that make a block
_CELLS = 2_000_000  # pairs that are compared at once


def compare_in_tiles(left: DataFrame, right: DataFrame, key: str, ids: tuple[str, str],
                     sizes: tuple[DataFrame, DataFrame], schema: str,
                     compare: Callable[[pa.Table, pa.Table], pa.Table], rows: int = ROWS) -> DataFrame:
    """What ``compare`` returns for every tile of ``left`` and ``right`` rows equal in ``key``.

    ``ids`` name the columns that deal the rows of each table to blocks. ``sizes`` are tables
    with at least as many rows per ``key``, cheaper to count than the compared ones.
    """
    n_left, n_right = (rows_of.groupBy(key).agg(F.ceil(F.count("*") / rows).alias(name))
                       for rows_of, name in zip(sizes, ("_lefts", "_rights")))
    # One small row per key, of which there are as many as cities.
    blocks = F.broadcast(n_left.join(n_right, key))

    def dealt(df: DataFrame, column: str, own: str, other: str) -> DataFrame:
        return (df.join(blocks, key)
                .withColumn(own[:-1], F.pmod(F.xxhash64(column), F.col(own)))
                .withColumn(other[:-1], F.explode(F.sequence(F.lit(0).cast("bigint"), F.col(other) - 1)))
                .drop(own, other))

    tile = [key, "_left", "_right"]
    return (dealt(left, ids[0], "_lefts", "_rights").groupBy(*tile)
            .cogroup(dealt(right, ids[1], "_rights", "_lefts").groupBy(*tile))
            .applyInArrow(compare, schema))


def _entries(lists: pa.ChunkedArray) -> tuple[np.ndarray, pa.Array, np.ndarray]:
    """Row, name and weight of every element of lists of (name, weight)."""
    lists = lists.combine_chunks()
    flat = lists.flatten()
    return pc.list_parent_indices(lists).to_numpy(), flat.field(0), flat.field(1).to_numpy(zero_copy_only=False)


def shared_weights(left: pa.ChunkedArray, right: pa.ChunkedArray) -> Iterator[tuple[slice, np.ndarray, np.ndarray]]:
    """Compare each list of ``left`` with all of ``right``, some rows at a time.

    Lists hold (name, weight), each name once. Yields the rows, a matrix with the sum of the
    products of weights over the names that both lists have, and one that tells if there are any.
    """
    columns, wanted, worth = _entries(right)
    rows, held, weight = _entries(left)
    names = pc.unique(wanted)
    of_right = pc.index_in(wanted, value_set=names).to_numpy(zero_copy_only=False)
    of_left = pc.index_in(held, value_set=names).fill_null(-1).to_numpy(zero_copy_only=False)
    order = np.argsort(of_right, kind="stable")
    columns, worth = columns[order], worth[order]
    ends = np.searchsorted(of_right[order], np.arange(len(names) + 1))
    step = max(1, _CELLS // max(1, len(right)))
    for start in range(0, len(left), step):
        stop = min(start + step, len(left))
        total = np.zeros((stop - start, len(right)))
        shared = np.zeros(total.shape, bool)
        here = slice(*np.searchsorted(rows, [start, stop]))
        known = np.flatnonzero(of_left[here] >= 0) + here.start
        known = known[np.argsort(of_left[known], kind="stable")]
        found, firsts = np.unique(of_left[known], return_index=True)
        for name, some in zip(found, np.split(known, firsts[1:])):
            of_name = slice(ends[name], ends[name + 1])
            cells = np.ix_(rows[some] - start, columns[of_name])
            total[cells] += weight[some][:, None] * worth[of_name]
            shared[cells] = True
        yield slice(start, stop), total, shared
