"""Words, word hashes and stored intermediate tables shared by the text operators."""

from __future__ import annotations

import numpy as np
import xxhash
from pyspark.sql import DataFrame, SparkSession

from helpmatch.session import fresh_dir

_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)
_SHIFT = np.uint64(32)


def read(spark: SparkSession, tables: str, name: str) -> DataFrame:
    """The table ``name`` of a folder of Parquet tables."""
    return spark.read.parquet(f"{tables.rstrip('/')}/{name}.parquet")


def store(df: DataFrame, purpose: str, **options: str) -> DataFrame:
    """Write ``df`` to the shared folder and read it back, which cuts its lineage.

    The files outlive lost executors, and later jobs read them in place of
    computing the rows again.
    """
    path = fresh_dir(df.sparkSession, purpose)
    df.write.options(**options).parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def words_of(text: str | None) -> list[bytes]:
    """The words between ASCII white space, as UTF-8; none for a null text."""
    return text.encode("utf-8", "replace").split() if text else []


class WordHashes(dict):
    """64-bit hashes of words, computed once for words that recur.

    The memory is bounded: a full table starts again, which costs time only.
    """

    def __init__(self, limit: int = 400_000):
        super().__init__()
        self.limit = limit

    def __missing__(self, word) -> int:
        if len(self) >= self.limit:
            self.clear()
        value = self[word] = xxhash.xxh3_64_intdigest(word)
        return value

    def of(self, words: list) -> np.ndarray:
        return np.fromiter(map(self.__getitem__, words), np.uint64, len(words))


def mixed(values: np.ndarray) -> np.ndarray:
    """Spread the entropy of 64-bit values over all of their bits."""
    values = (values ^ (values >> _SHIFT)) * _MULTIPLIER
    return values ^ (values >> _SHIFT)


def shingle_hashes(hashes: np.ndarray, width: int) -> np.ndarray:
    """One hash for every ``width`` consecutive words; empty for shorter texts."""
    n = len(hashes) - width + 1
    if n <= 0:
        return np.empty(0, np.uint64)
    out = np.zeros(n, np.uint64)
    for i in range(width):
        out = out * _MULTIPLIER + hashes[i:i + n]
    return mixed(out)


def minimisers(grams: np.ndarray, window: int) -> np.ndarray:
    """For every ``window`` consecutive hashes, the place of the least (the first of equals).

    The choice depends on the content alone, so equal passages choose alike.
    """
    if len(grams) < window:
        return np.empty(0, np.int64)
    parts = []
    for i in range(0, len(grams) - window + 1, 1 << 16):
        part = np.lib.stride_tricks.sliding_window_view(grams[i:i + (1 << 16) + window - 1], window)
        parts.append(part.argmin(axis=1) + np.arange(i, i + len(part)))
    return np.concatenate(parts)
