"""Token sequences in a shuffled training order, in shards that can be resumed anywhere.

Documents become a stream of token ids, cut into sequences of equal length. A
keyed permutation gives every sequence its slot in the training order: a
Feistel network over the next power of four, walked on until it lands inside
the number of sequences. It needs no table of the order, and the same key gives
the same order again.

A shard holds the sequences of consecutive slots one after the other, each
taking the same number of bytes, so any slot is found by arithmetic.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import xxhash
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from helpmatch.llm.text import mixed, read, store
from helpmatch.llm.tokens import WordTokens, largest_id, tokenizer_json
from helpmatch.session import fresh_dir


def permuted(index: np.ndarray, size: int, key: int, rounds: int = 4) -> np.ndarray:
    """Where each of ``index`` (0 to size - 1) comes in the order that ``key`` stands for."""
    half = np.uint64(max(1, ((size - 1).bit_length() + 1) // 2))
    mask = (np.uint64(1) << half) - np.uint64(1)
    keys = [np.uint64(xxhash.xxh64_intdigest(f"{key}:{i}")) for i in range(rounds)]
    out = index.astype(np.uint64)
    walking = np.ones(len(out), bool)
    while walking.any():
        value = out[walking]
        left, right = value >> half, value & mask
        for k in keys:
            left, right = right, left ^ (mixed(right + k) & mask)
        out[walking] = left << half | right
        walking = out >= size
    return out.astype(np.int64)


def token_sequences(docs: DataFrame, tokenizer: str, length: int, end_id: int) -> DataFrame:
    """The documents' ids in sequences of ``length``; only a partition's last one is padded.

    Rows have the partition and number of the sequence, the documents in it,
    its ids before the padding, and all ids as little-endian 16-bit integers.
    """

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder, part = WordTokens(tokenizer), TaskContext.get().partitionId()
        ids, docs, number, rows = np.empty(0, "<u4"), [], 0, []

        def batch_of(rows: list[tuple]) -> pa.RecordBatch:
            columns = zip(*rows) if rows else [()] * 5
            types = (pa.int64(), pa.int64(), pa.list_(pa.int64()), pa.int32(), pa.binary())
            return pa.RecordBatch.from_arrays(
                [pa.array(c, t) for c, t in zip(columns, types)],
                names=["part", "number", "doc_ids", "n_tokens", "ids"])

        for batch in batches:
            for doc, text in zip(batch.column(0).to_pylist(), batch.column(1)):
                ids, docs = np.concatenate([ids, encoder.ids(text.as_py(), end_id)]), [*docs, doc]
                done = 0
                while len(ids) - done >= length:
                    rows.append((part, number, docs, length,
                                 ids[done:done + length].astype("<u2").tobytes()))
                    number, done = number + 1, done + length
                    docs = [doc] if len(ids) > done else []
                ids = ids[done:]
            yield batch_of(rows)
            rows = []
        if len(ids):
            full = np.full(length, end_id, "<u2")
            full[:len(ids)] = ids
            yield batch_of([(part, number, docs, len(ids), full.tobytes())])

    return docs.mapInArrow(cut, "part bigint, number bigint, doc_ids array<bigint>, n_tokens int, "
                                "ids binary")


def write_training_order(docs: DataFrame, path: str, tokenizer: str, key: int = 0,
                         length: int = 2048, per_shard: int = 256, end_id: int = 1,
                         id_col: str = "doc_id", text_col: str = "text") -> None:
    """Write all documents as shuffled sequences in fixed-stride shards to ``path``.

    Every document ends with ``end_id``, so null and empty texts are one id
    long. Repeated rows and null ids are written like any other; other columns
    are ignored. An empty table gives no shards. A tokenizer with ids of 65,536 or
    more is refused, as ids are stored in two bytes.
    """
    if max(largest_id(tokenizer), end_id) >= 1 << 16:
        raise ValueError("the tokenizer has ids of 65,536 or more, which two bytes cannot hold")
    texts = docs.select(F.col(id_col).cast("bigint"), F.col(text_col).cast("string"))
    rows = store(token_sequences(texts, tokenizer, length, end_id), "sequences",
                 compression="zstd")
    # One row per partition: small enough for one task and for a broadcast.
    counts = rows.groupBy("part").agg(F.count("*").alias("n"))
    before = counts.select("part", (F.sum("n").over(Window.orderBy("part")) - F.col("n"))
                           .alias("before"))
    size = rows.count()

    @F.pandas_udf("bigint")
    def slot(index: pd.Series) -> pd.Series:
        return pd.Series(permuted(index.to_numpy(), size, key))

    def sharded(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: list[dict] = []  # at most one shard

        def shard() -> pa.RecordBatch:
            return pa.RecordBatch.from_pylist([{
                "shard": held[0]["shard"], "first_slot": held[0]["slot"],
                "doc_ids": [r["doc_ids"] for r in held], "n_tokens": [r["n_tokens"] for r in held],
                "data": b"".join(r["ids"] for r in held)}], schema=pa.schema([
                    ("shard", pa.int64()), ("first_slot", pa.int64()),
                    ("doc_ids", pa.list_(pa.list_(pa.int64()))), ("n_tokens", pa.list_(pa.int32())),
                    ("data", pa.binary())]))

        for batch in batches:
            for start in range(0, batch.num_rows, per_shard):
                for row in batch.slice(start, per_shard).to_pylist():
                    if held and row["shard"] != held[0]["shard"]:
                        yield shard()
                        held = []
                    held.append(row)
        if held:
            yield shard()

    (rows.join(F.broadcast(before), "part")
     .withColumn("slot", slot(F.col("before") + F.col("number")))
     .select(F.floor(F.col("slot") / per_shard).alias("shard"), "slot", "doc_ids", "n_tokens", "ids")
     .repartitionByRange("shard").sortWithinPartitions("shard", "slot")
     .mapInArrow(sharded, "shard bigint, first_slot bigint, doc_ids array<array<bigint>>, "
                          "n_tokens array<int>, data binary")
     .write.option("compression", "zstd").parquet(path))


def read_training_order(spark: SparkSession, path: str, length: int = 2048,
                        per_shard: int = 256, first_slot: int = 0) -> DataFrame:
    """The sequences from ``first_slot`` on; earlier shards are not read."""
    stride = 2 * length
    return (spark.read.parquet(path).where(F.col("shard") >= first_slot // per_shard)
            .select("*", F.posexplode("n_tokens").alias("place", "tokens"))
            .select((F.col("first_slot") + F.col("place")).alias("slot"), "shard",
                    (F.col("place") * stride).cast("bigint").alias("offset"),
                    F.col("tokens").alias("n_tokens"),
                    F.col("doc_ids")[F.col("place")].alias("doc_ids"),
                    F.substring("data", F.col("place") * stride + 1, stride).alias("ids"))
            .where(F.col("slot") >= first_slot))


def ordered_sequences(spark: SparkSession, tables: str) -> DataFrame:
    """Write every document in training order, then list the sequences as the shards hold them."""
    path = fresh_dir(spark, "training")
    write_training_order(read(spark, tables, "documents"), path, tokenizer_json())
    return read_training_order(spark, path).select(
        "slot", "shard", "offset", "n_tokens", "doc_ids", F.crc32("ids").alias("ids_crc32"))
