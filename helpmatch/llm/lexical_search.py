"""Ranked search for words in documents, with bit-sliced Bloom signatures as index.

A document's signature has a few bits for every term it holds, and for every
level that the term's number of occurrences reaches. Signatures are stored in
blocks, sliced: one bitmap over the block's documents for each bit. The bitmaps
of a term's bits, taken together, show every document that holds the term and a
few that do not. Summed with the terms' weights they bound each document's score
from above.

The documents with the highest bounds are scored first. The k-th best of them
sets a mark, and every document whose bound reaches it is then scored exactly
from its text, so the result is the same as that of scoring all documents.
"""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from helpmatch.llm.text import WordHashes, mixed, read, store

# Occurrences from which a term also has the bits of the next level, and the most that the
# level stands for; the last level has no upper end.
_LEVELS = (1, 2, 3, 5, 9, 17)
_MOST = (1, 2, 4, 8, 16, None)
_PROBES = 6  # bits per term and level
_MAX_BITS = 20  # a signature has at most 2 ** 20 bits; fuller ones only bound less tightly
_CELLS = 1 << 22  # bits times documents of a block
_MAX_ROWS = 2048

# Terms are runs of letters, digits and characters beyond ASCII; only A-Z are lower-cased.
_FOLD = bytes(i + 32 if 65 <= i <= 90 else i if i >= 128 or bytes([i]).isalnum() else 32
              for i in range(256))


def terms_of(text: str | None) -> list[bytes]:
    """The terms of a text in order, as UTF-8; none for a null text."""
    return text.encode("utf-8", "replace").translate(_FOLD).split() if text else []


def _keys(terms: np.ndarray, level: int) -> np.ndarray:
    return mixed(terms + np.uint64(level))


def _places(keys: np.ndarray, bits: int) -> list[np.ndarray]:
    """The bits of every key in a signature of ``bits`` bits (a power of two)."""
    step = (keys >> np.uint64(32)) | np.uint64(1)
    return [((keys + np.uint64(i) * step) & np.uint64(bits - 1)).astype(np.int64)
            for i in range(_PROBES)]


_INDEX = ("term binary, n_documents bigint, n_terms bigint, bits int, documents binary, "
          "lengths binary, slices binary")


def _index_batch(rows: list[tuple]) -> pa.RecordBatch:
    types = [pa.binary(), pa.int64(), pa.int64(), pa.int32(), *[pa.binary()] * 3]
    columns = zip(*rows) if rows else [()] * len(types)
    return pa.RecordBatch.from_arrays(
        [pa.array(c, t) for c, t in zip(columns, types)],
        names=[part.split()[0] for part in _INDEX.split(", ")])


def _block(bits: int, documents: list[tuple[int, int, np.ndarray]]) -> tuple:
    """One index row for documents (key, number of terms, keys of the terms and levels)."""
    keys = np.concatenate([d[2] for d in documents])
    column = np.repeat(np.arange(len(documents)), [len(d[2]) for d in documents])
    table = np.zeros((bits, len(documents)), bool)
    for places in _places(keys, bits):
        table[places, column] = True
    lengths = np.array([d[1] for d in documents], np.int64)
    return (None, len(documents), int(lengths.sum()), bits,
            np.array([d[0] for d in documents], np.int64).tobytes(), lengths.tobytes(),
            np.packbits(table, axis=1).tobytes())


def build_index(texts: DataFrame) -> DataFrame:
    """The stored index of ``texts`` (key, text): blocks of signatures, and counts of documents per term.

    Every task indexes its own rows. Documents with similar numbers of terms share
    a block, so that short ones do not pay for long ones. Rows with a ``term``
    count its documents in one task; their sum is the whole count.
    """

    def indexed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        hashes, waiting, counts = WordHashes(), {}, Counter()
        for batch in batches:
            for key, text in zip(batch.column(0).to_pylist(), batch.column(1)):
                found = Counter(terms_of(text.as_py()))
                if not found:
                    continue
                counts.update(found.keys())
                terms = hashes.of(list(found))
                often = np.fromiter(found.values(), np.int64, len(found))
                keys = np.concatenate([_keys(terms[often >= least], i)
                                       for i, least in enumerate(_LEVELS)])
                bits = 1 << min(max(6, (len(keys) - 1).bit_length()) + 4, _MAX_BITS)
                block = waiting.setdefault(bits, [])
                block.append((key, int(often.sum()), keys))
                if len(block) >= min(_MAX_ROWS, _CELLS // bits):
                    yield _index_batch([_block(bits, waiting.pop(bits))])
            if len(counts) > 500_000:
                yield _index_batch([(term, n, *[None] * 5) for term, n in counts.items()])
                counts.clear()
        for bits, block in waiting.items():
            yield _index_batch([_block(bits, block)])
        yield _index_batch([(term, n, *[None] * 5) for term, n in counts.items()])

    return store(texts.mapInArrow(indexed, _INDEX), "signatures")


class Searches:
    """Weighted terms of several searches, and the size of the documents they run over."""

    def __init__(self, terms: list[list[bytes]], n_documents: int, n_terms: int,
                 found_in: dict[bytes, int]):
        self.n_documents, self.n_terms = n_documents, max(1, n_terms)
        weights = {term: math.floor(1000 * math.log((2 * n_documents + 2) / (2 * n + 1)))
                   for term, n in found_in.items()}
        self.terms = [{t: weights[t] for t in dict.fromkeys(some) if weights.get(t)} for some in terms]
        known = sorted(set().union(*self.terms))
        place = {term: i for i, term in enumerate(known)}
        self.hashes = WordHashes().of(known)
        self.columns = [(np.array([place[t] for t in some], np.int64),
                         np.array(list(some.values()), np.float64)) for some in self.terms]

    def damping(self, length):
        """What document length adds to the denominator of a term's share."""
        return 8 * (10 + 90 * length * self.n_documents // self.n_terms)

    def bounds(self, bits: int, lengths: np.ndarray, slices: np.ndarray) -> np.ndarray:
        """An upper bound of every search's score (rows) for every document of a block."""
        damping = self.damping(lengths)
        total = np.zeros((len(self.columns), len(lengths)))
        before, present = np.zeros(len(lengths), np.int64), np.uint8(255)
        for level, most in enumerate(_MOST):
            share = 10**9 * most // (1000 * most + damping) if most else np.full_like(before, 10**6)
            # Whoever reaches a level has reached those below it, so ``present`` goes on.
            for places in _places(_keys(self.hashes, level), bits):
                present = present & slices[places]
            held = np.unpackbits(present, axis=1, count=len(lengths)).astype(np.float64)
            for i, (columns, weights) in enumerate(self.columns):
                if len(columns):
                    total[i] += (share - before) * (weights @ held[columns])
            before = share
        return total

    def score(self, search: int, found: Counter, damping: int) -> int:
        return sum(weight * (10**9 * found[term] // (1000 * found[term] + damping))
                   for term, weight in self.terms[search].items() if term in found)


def _blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
    for batch in batches:
        for bits, keys, lengths, slices in zip(*(c.to_pylist() for c in batch.columns)):
            yield (bits, np.frombuffer(keys, np.int64), np.frombuffer(lengths, np.int64),
                   np.frombuffer(slices, np.uint8).reshape(bits, -1))


def _pairs(keys: np.ndarray, searches: np.ndarray, bounds: np.ndarray) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays(
        [pa.array(keys, pa.int64()), pa.array(searches, pa.int64()), pa.array(bounds, pa.float64())],
        names=["key", "search", "bound"])


_PAIRS = "key bigint, search bigint, bound double"


def _most_promising(blocks: DataFrame, searches: Searches, k: int) -> DataFrame:
    """The ``k`` documents with the highest bounds for every search."""

    def best(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        top_keys = np.zeros((len(searches.terms), 0), np.int64)
        top = np.zeros((len(searches.terms), 0))
        for bits, keys, lengths, slices in _blocks(batches):
            top = np.hstack([top, searches.bounds(bits, lengths, slices)])
            top_keys = np.hstack([top_keys, np.broadcast_to(keys, (len(top), len(keys)))])
            if top.shape[1] > k:
                chosen = np.argpartition(-top, k - 1, axis=1)[:, :k]
                top = np.take_along_axis(top, chosen, axis=1)
                top_keys = np.take_along_axis(top_keys, chosen, axis=1)
        search, column = np.nonzero(top)
        yield _pairs(top_keys[search, column], search, top[search, column])

    order = Window.partitionBy("search").orderBy(F.desc("bound"), "key")
    return (blocks.mapInArrow(best, _PAIRS)
            .withColumn("place", F.row_number().over(order)).where(F.col("place") <= k))


def _reaching(blocks: DataFrame, searches: Searches, marks: np.ndarray) -> DataFrame:
    """Every document whose bound is above 0 and reaches the search's mark."""

    def reaching(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for bits, keys, lengths, slices in _blocks(batches):
            bounds = searches.bounds(bits, lengths, slices)
            search, column = np.nonzero((bounds >= marks[:, None]) & (bounds > 0))
            yield _pairs(keys[column], search, bounds[search, column])

    return blocks.mapInArrow(reaching, _PAIRS)


def _scored(texts: DataFrame, pairs: DataFrame, searches: Searches, k: int) -> DataFrame:
    """The ``k`` best documents of every search among ``pairs``, scored from their texts."""
    wanted = store(pairs.groupBy("key").agg(F.collect_set("search").alias("searches")), "candidates")

    def scored(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for doc, text, some in zip(batch.column(0).to_pylist(), batch.column(1),
                                       batch.column(2).to_pylist()):
                found = Counter(terms_of(text.as_py()))
                damping = searches.damping(sum(found.values()))
                rows += [(i, doc, searches.score(i, found, damping)) for i in some]
            columns = zip(*rows) if rows else ((), (), ())
            yield pa.RecordBatch.from_arrays([pa.array(c, pa.int64()) for c in columns],
                                             names=["search", "doc_id", "score"])

    order = Window.partitionBy("search").orderBy(F.desc("score"), F.asc_nulls_last("doc_id"))
    return (texts.join(wanted, "key").select("doc_id", "text", "searches")
            .mapInArrow(scored, "search bigint, doc_id bigint, score bigint").where("score > 0")
            .withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k))


def search(docs: DataFrame, items: DataFrame, k: int = 10, id_col: str = "doc_id",
           text_col: str = "text", block_chars: int = 2_000_000) -> DataFrame:
    """(item_id, rank, doc_id, score): the ``k`` documents that suit each item's text best.

    ``items`` has ``item_id`` and ``text``. A term weighs more the fewer documents
    hold it, and its occurrences count for less the more there are and the longer
    the document is. Equal scores go by ascending document id, null ids last.
    Documents without a term and scores of 0 are left out, so null and empty texts
    on either side, and an empty table, give no rows. Repeated documents are each
    ranked. Equal items count once; different ones that share an id each get their
    own ranking. Other columns are ignored.

    Items are searched for in blocks of about ``block_chars`` characters, each of
    which reads the index anew, so their number is not limited by memory.
    """
    spark = docs.sparkSession
    texts = docs.select(F.col(id_col).cast("bigint").alias("doc_id"),
                        F.col(text_col).cast("string").alias("text"))
    # Equal rows share a key, and so may others by chance: they are scored for nothing, that is all.
    texts = texts.select(F.xxhash64("doc_id", "text").alias("key"), "doc_id", "text")
    index = build_index(texts.select("key", "text"))
    blocks = index.where("bits is not null").select("bits", "documents", "lengths", "slices")
    n_documents, n_terms = index.where("bits is not null").agg(
        F.coalesce(F.sum("n_documents"), F.lit(0)), F.coalesce(F.sum("n_terms"), F.lit(0))).first()

    items = items.select(F.col("item_id").cast("bigint"), F.col("text").cast("string")).distinct()
    total = items.agg(F.sum(F.length("text"))).first()[0] or 0
    parts = max(1, math.ceil(total / block_chars))
    found = []
    for part in range(parts):
        rows = items.where(F.pmod(F.xxhash64("item_id", "text"), F.lit(parts)) == part).collect()
        terms = [terms_of(row["text"]) for row in rows]
        known = spark.createDataFrame([(t,) for t in set().union(*terms)], "term binary")
        found_in = (index.where("term is not null").join(F.broadcast(known), "term")
                    .groupBy("term").agg(F.sum("n_documents")).collect())
        searches = Searches(terms, n_documents, n_terms, {bytes(t): n for t, n in found_in})
        marks = np.zeros(len(rows))
        first = _scored(texts, _most_promising(blocks, searches, 5 * k), searches, k)
        for i, score in first.where(F.col("rank") == k).select("search", "score").collect():
            marks[i] = score
        ids = spark.createDataFrame([(i, row["item_id"]) for i, row in enumerate(rows)],
                                    "search bigint, item_id bigint")
        found.append(_scored(texts, _reaching(blocks, searches, marks), searches, k)
                     .join(F.broadcast(ids), "search").select("item_id", "rank", "doc_id", "score"))
    result = found[0]
    for more in found[1:]:
        result = result.union(more)
    return result


def benchmark_neighbours(spark: SparkSession, tables: str) -> DataFrame:
    """The ten documents closest in wording to every benchmark item."""
    return search(read(spark, tables, "documents"), read(spark, tables, "benchmark"))
