"""Finding benchmark items inside training documents.

A short item inside a long document has a tiny Jaccard similarity with it, so
items are partitioned by size, and documents are cut into overlapping windows
of twice each size. MinHash then compares an item with windows not much longer
than itself. Items of only a few shingles could slip through and are looked up by
each of them. Every candidate is verified by the exact share of the item's shingles
that the document contains.

Documents stream past the items and are never shuffled. The items come in
blocks of bounded size, one scan of the documents for each; what a scan found is
stored before the next, so that no task holds more than one block.
"""

from __future__ import annotations

import math
import re
from collections import defaultdict
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from helpmatch.llm.text import WordHashes, read, shingle_hashes, store

_WORD = re.compile(r"\w+")
_STEP = 8  # windows start and end at multiples of so many shingles
_CHUNK = 1 << 16  # shingles handled at once
_MATCHES = T.ArrayType(T.StructType([T.StructField("item_id", T.LongType()),
                                     T.StructField("containment", T.DoubleType())]))


def _size_class(shingles: int) -> int:
    """The item sizes 8, 16, 24, 32, 48, 64, 96 ...: the least that holds ``shingles``."""
    size = _STEP
    while size < shingles:
        power = 1 << (size.bit_length() - 1)
        size += _STEP if size < 32 else power // 2
    return size


def _sharing(values: np.ndarray, known: np.ndarray, of: dict[int, set[int]]) -> set[int]:
    """The items that have one of the values; ``known`` holds all of theirs, sorted."""
    at = np.minimum(np.searchsorted(known, values), len(known) - 1)
    return set().union(*(of[value] for value in np.unique(values[known[at] == values]).tolist()))


def _shingles(words: list[str], width: int) -> set[tuple[str, ...]]:
    return set(zip(*(words[i:] for i in range(width))))


class ItemIndex:
    """MinHash values of benchmark items by size, or all hashes of short ones, and their shingles."""

    def __init__(self, items: list[tuple[int, str]], width: int, containment: float, hashes: int):
        self.width, self.containment = width, containment
        draw = np.random.default_rng(7)
        self.factors = draw.integers(0, 1 << 63, hashes, np.uint64) * np.uint64(2) + np.uint64(1)
        self.items, values = [], defaultdict(lambda: defaultdict(set))
        words = WordHashes()
        for item_id, text in items:
            tokens = _WORD.findall((text or "").lower())
            found = _shingles(tokens, width)
            if found:
                own = shingle_hashes(words.of(tokens), width)
                short = len(own) <= _STEP
                for value in (own if short else (own[:, None] * self.factors).min(axis=0)).tolist():
                    values[0 if short else _size_class(len(own))][value].add(len(self.items))
                self.items.append((item_id, found))
        self.sizes = {size: (np.array(sorted(of), np.uint64), of)
                      for size, of in ((k, dict(v)) for k, v in values.items())}
        self.short = self.sizes.pop(0, None)

    def candidates(self, hashes: np.ndarray) -> set[int]:
        """Items that share a MinHash value with a window of the shingles, or are short and share one."""
        found = _sharing(hashes, *self.short) if self.short else set()
        if not self.sizes:
            return found
        blocks = []
        for i in range(0, len(hashes), _CHUNK):
            part = hashes[i:i + _CHUNK]
            part = np.r_[part, np.repeat(part[-1:], -len(part) % _STEP)]
            blocks.append((part[:, None] * self.factors)
                          .reshape(-1, _STEP, len(self.factors)).min(axis=1))
        least = np.concatenate(blocks)
        for size, (known, of) in self.sizes.items():
            halves = np.minimum.reduceat(least, np.arange(0, len(least), size // _STEP), axis=0)
            windows = np.minimum(halves[:-1], halves[1:]) if len(halves) > 1 else halves
            found |= _sharing(np.unique(windows), known, of)
        return found

    def matches(self, text: str | None, words: WordHashes) -> list[dict]:
        tokens = _WORD.findall((text or "").lower())
        hashes = shingle_hashes(words.of(tokens), self.width)
        candidates = self.candidates(hashes) if len(hashes) and self.items else ()
        found = []
        if candidates:
            own = _shingles(tokens, self.width)
            for i in sorted(candidates):
                item_id, shingles = self.items[i]
                share = len(shingles & own) / len(shingles)
                if share >= self.containment:
                    found.append({"item_id": item_id, "containment": share})
        return found


def with_benchmark_matches(docs: DataFrame, benchmark: DataFrame, text_col: str = "text",
                           width: int = 5, containment: float = 0.8, hashes: int = 32,
                           block_chars: int = 20_000_000) -> DataFrame:
    """Add ``matches``: the benchmark items that each document contains.

    ``benchmark`` has ``item_id`` and ``text``. An item is found if at least
    ``containment`` of its distinct shingles of ``width`` words occur in the
    document. Words are compared in lower case and without punctuation. Items
    of fewer than ``width`` words, null and empty texts match nothing. Repeated
    items are each reported. Other columns stay; one called ``matches`` is
    replaced.
    """
    items = benchmark.select(F.col("item_id").cast("bigint"), F.col("text").cast("string"))
    total = items.agg(F.sum(F.length("text"))).first()[0] or 0
    blocks = max(1, math.ceil(total / block_chars))
    docs = docs.drop("matches").withColumn("matches", F.array().cast(_MATCHES))
    block = F.pmod(F.xxhash64("item_id", "text"), F.lit(blocks))
    for number in range(blocks):
        rows = [tuple(r) for r in items.where(block == number).collect()]
        docs = _scan(docs, ItemIndex(rows, width, containment, hashes), text_col)
        if number < blocks - 1:
            docs = store(docs, "benchmark_matches")
    return docs


def _scan(docs: DataFrame, index: ItemIndex, text_col: str) -> DataFrame:
    place = docs.columns.index(text_col)

    def scanned(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        words = WordHashes()
        for batch in batches:
            found = [(before or []) + index.matches(text.as_py(), words) for before, text in zip(
                batch.column(batch.num_columns - 1).to_pylist(), batch.column(place))]
            yield pa.RecordBatch.from_arrays(
                [*batch.columns[:-1], pa.array(found, batch.schema.types[-1])],
                names=batch.schema.names)

    return docs.mapInArrow(scanned, docs.schema)


def benchmark_leaks(spark: SparkSession, tables: str) -> DataFrame:
    """Which documents contain which benchmark items."""
    docs = read(spark, tables, "documents").select("doc_id", "text")
    found = with_benchmark_matches(docs, read(spark, tables, "benchmark"))
    return found.select("doc_id", F.inline("matches"))
