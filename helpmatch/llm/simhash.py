"""Near-duplicate documents by SimHash fingerprints, compared exactly in tiles.

Equal fingerprints are merged first, so copies cost one comparison. Two
fingerprints that differ in at most r bits agree in one of r + 1 bit blocks;
fingerprints that share a block are sorted by their population count and cut
into tiles. Tiles are compared in pairs with exclusive-or and bit counts, except
those whose population counts differ by more than the radius, which cannot hold
a match. A crowded block thus becomes many small comparisons, and a pair of
tiles reports a spanning set of its links, not all of them.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from helpmatch.llm.components import connected_components
from helpmatch.llm.text import read, store

_CHUNK = 1 << 16  # shingles whose bits are counted at once


def simhash(text: str | None, width: int) -> int:
    """The 64-bit fingerprint of a text's word shingles, as a signed integer.

    A bit is set if it is set in over half of the shingles' hashes. A text of
    fewer than ``width`` words is one shingle; one without words has 0.
    """
    words = (text or "").encode("utf-8", "replace").lower().split()
    if not words:
        return 0
    if len(words) <= width:
        shingles = [b" ".join(words)]
    else:
        shingles = list(map(b" ".join, zip(*(words[i:] for i in range(width)))))
    counts = np.zeros(64, np.int64)
    for i in range(0, len(shingles), _CHUNK):
        part = shingles[i:i + _CHUNK]
        hashes = np.fromiter((xxhash.xxh64_intdigest(s, 42) for s in part), "<u8", len(part))
        bits = np.unpackbits(hashes.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little")
        counts += bits.sum(axis=0, dtype=np.int64)
    bits = np.packbits(2 * counts > len(shingles), bitorder="little")
    return int(bits.view("<i8")[0])


def fingerprints(docs: DataFrame, id_col: str, text_col: str, width: int) -> DataFrame:
    """(doc_id, fingerprint) of every row."""

    def hashed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            values = [simhash(text.as_py(), width) for text in batch.column(1)]
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(values, pa.int64())],
                                             names=["doc_id", "fingerprint"])

    return docs.select(F.col(id_col).cast("bigint"), F.col(text_col).cast("string")).mapInArrow(
        hashed, "doc_id bigint, fingerprint bigint")


def _tiles(prints: DataFrame, radius: int, size: int) -> DataFrame:
    """Fingerprints by the value of each bit block, cut into tiles of at most ``size``.

    A tile has its block's key, its least and greatest population count, its
    first fingerprint and all of them as bytes.
    """
    blocks = radius + 1
    edges = [64 * i // blocks for i in range(blocks + 1)]
    keys = F.array(*[
        F.struct(F.lit(i).alias("block"), F.shiftrightunsigned("fingerprint", low)
                 .bitwiseAND(F.lit((1 << (high - low)) - 1 if high - low < 64 else -1)).alias("value"))
        for i, (low, high) in enumerate(zip(edges, edges[1:]))])
    order = ["block", "value", "ones", "fingerprint"]
    # The fingerprint is part of the order, so a crowded block spreads over partitions.
    rows = (prints.select("fingerprint", F.bit_count("fingerprint").alias("ones"),
                          F.explode(keys).alias("key"))
            .select("key.block", "key.value", "ones", "fingerprint")
            .repartitionByRange(*order).sortWithinPartitions(*order))

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            block, value, ones, prints = (c.to_numpy(zero_copy_only=False) for c in batch.columns)
            if not len(block):
                continue
            new = np.flatnonzero((block[1:] != block[:-1]) | (value[1:] != value[:-1])) + 1
            starts = np.concatenate([np.arange(a, b, size) for a, b in zip(
                np.r_[0, new], np.r_[new, len(block)])])
            ends = np.r_[starts[1:], len(block)]
            yield pa.RecordBatch.from_arrays(
                [pa.array(block[starts]), pa.array(value[starts]), pa.array(ones[starts]),
                 pa.array(ones[ends - 1]), pa.array(prints[starts]),
                 pa.array([prints[a:b].tobytes() for a, b in zip(starts, ends)], pa.binary())],
                names=["block", "value", "low", "high", "first", "prints"])

    return rows.mapInArrow(
        cut, "block int, value bigint, low int, high int, first bigint, prints binary")


def spanning_labels(left: np.ndarray, right: np.ndarray, size: int) -> np.ndarray:
    """The least node of each node's component, given links between ``size`` nodes."""
    label = np.arange(size)
    while True:
        least = np.minimum(label[left], label[right])
        new = label.copy()
        np.minimum.at(new, left, least)
        np.minimum.at(new, right, least)
        new = new[new]
        if np.array_equal(new, label):
            return label
        label = new


def linked_fingerprints(prints: DataFrame, radius: int = 3, tile: int = 1024) -> DataFrame:
    """Links (a, b) that connect all distinct fingerprints within ``radius`` bits of each other.

    Every link joins fingerprints of one component; together they connect the
    same fingerprints as all pairs within the radius would.
    """
    tiles = store(_tiles(prints, radius, tile), "tiles")
    other = tiles.select("block", "value", *[F.col(c).alias(f"{c}2")
                                             for c in ("low", "high", "first", "prints")])
    pairs = tiles.join(other, ["block", "value"]).where(
        (F.col("first") <= F.col("first2"))
        & (F.col("low") <= F.col("high2") + radius) & (F.col("low2") <= F.col("high") + radius)
        & ((F.col("first") != F.col("first2")) | (F.length("prints") > 8)))

    def compared(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = []
            for a, b in zip(batch.column(0), batch.column(1)):
                a, b = (np.frombuffer(x.as_py(), np.uint64) for x in (a, b))
                left, right = np.nonzero(np.bitwise_count(a[:, None] ^ b) <= radius)
                if len(left):
                    nodes = np.concatenate([a, b]).view(np.int64)
                    label = spanning_labels(left, right + len(a), len(nodes))
                    found.append(np.stack([nodes, nodes[label]])[:, nodes != nodes[label]])
            a, b = np.concatenate(found, axis=1) if found else np.empty((2, 0), np.int64)
            yield pa.RecordBatch.from_arrays([pa.array(a), pa.array(b)], names=["a", "b"])

    return pairs.select("prints", "prints2").mapInArrow(compared, "a bigint, b bigint")


def near_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                    width: int = 3, radius: int = 3) -> DataFrame:
    """(doc_id, fingerprint, component_id) of every row.

    Texts are linked if their fingerprints differ in at most ``radius`` bits;
    a component's id is its smallest document id. Texts without words have
    fingerprint 0 and are linked like any other. Repeated rows stay and share a
    component; rows with a null id are members but never name one, unless all
    ids are null. An empty table gives no rows.
    """
    rows = store(fingerprints(docs, id_col, text_col, width), "fingerprints")
    prints = store(rows.groupBy("fingerprint").agg(F.min("doc_id").alias("first_id")), "prints")
    members = connected_components(linked_fingerprints(prints, radius))
    named = store(prints.join(members.withColumnRenamed("node", "fingerprint"), "fingerprint", "left")
                  .withColumn("component", F.coalesce("component", "fingerprint")), "members")
    least = named.groupBy("component").agg(F.min("first_id").alias("component_id"))
    return rows.join(named.join(least, "component").select("fingerprint", "component_id"),
                     "fingerprint")


def document_near_duplicates(spark: SparkSession, tables: str) -> DataFrame:
    """The near-duplicate group of every document."""
    return near_duplicates(read(spark, tables, "documents")).select(
        "doc_id", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"),
        "component_id")
