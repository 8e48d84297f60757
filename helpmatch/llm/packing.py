"""Packing documents into training sequences of a fixed length.

Documents are placed online by the sum-of-squares rule: a level array counts
the open windows by how full they are, and each document goes to the level
that leaves the sum of the squared counts smallest. That keeps the open
windows spread over the levels, so that most later documents find a window
which they fill exactly.

Every task packs the rows of its own partition as they stream by, so nothing
is shuffled. It holds the open windows alone, and no more than a set number:
beyond it, and at the end of the partition, the emptiest windows are cut up
to fill the fullest.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from helpmatch.llm.text import read
from helpmatch.llm.tokens import WordTokens, tokenizer_json

_LOCAL_BITS = 36  # sequence numbers within a partition


class SumOfSquares:
    """Open windows by level, and the pieces that closed windows hold.

    A piece is (document, start in the document, ids, tokens of the document).
    """

    def __init__(self, length: int, max_open: int):
        self.length, self.max_open = length, max_open
        self.counts = np.zeros(length + 1, np.int64)  # open windows per level
        self.windows: dict[int, list[list]] = {}  # level: windows, each a list of pieces
        self.open = 0
        self.closed: list[list] = []

    def place(self, doc, ids: np.ndarray) -> None:
        """Place a document; what exceeds whole windows is its last piece."""
        total, start = len(ids), 0
        while total - start >= self.length:
            self.closed.append([(doc, start, ids[start:start + self.length], total)])
            start += self.length
        if start < total:
            # A copy: a view would keep all of a long document while its window is open.
            self._put((doc, start, ids[start:].copy(), total))
        if self.open > self.max_open:
            self.settle()

    def _put(self, piece: tuple) -> None:
        size = len(piece[2])
        # How the sum of squares changes when a window moves from level h to h + size;
        # level 0 stands for a new window, and a full window leaves the array.
        before = self.counts[:self.length - size + 1]
        change = 2 * (self.counts[size:] - before) + 2
        change[-1] = 1 - 2 * before[-1]
        change[before == 0] = np.iinfo(np.int64).max
        change[0] = 2 * self.counts[size] + 1
        level = len(change) - 1 - int(np.argmin(change[::-1]))  # of equals, the fullest
        if level:
            window = self.windows[level].pop()
            self.counts[level] -= 1
            self.open -= 1
        else:
            window = []
        window.append(piece)
        self._file(window, level + size)

    def _file(self, window: list, level: int) -> None:
        if level == self.length:
            self.closed.append(window)
        else:
            self.windows.setdefault(level, []).append(window)
            self.counts[level] += 1
            self.open += 1

    def settle(self) -> None:
        """Fill the fullest open windows with pieces cut from the emptiest; one may stay open."""
        order = [(level, w) for level in sorted(self.windows) for w in self.windows[level]]
        self.windows, self.open = {}, 0
        self.counts[:] = 0
        spare: list[tuple] = []  # pieces of the windows given up
        first, last = 0, len(order) - 1
        while first <= last:
            level, window = order[last]
            last -= 1
            while level < self.length:
                if not spare:
                    if first > last:
                        break
                    spare = order[first][1]
                    first += 1
                doc, start, ids, total = spare.pop()
                room = self.length - level
                if len(ids) > room:
                    spare.append((doc, start + room, ids[room:], total))
                    ids = ids[:room]
                window.append((doc, start, ids, total))
                level += len(ids)
            self._file(window, level)
        if spare:  # less than one window: all others are full
            self._file(spare, sum(len(piece[2]) for piece in spare))

    def finish(self) -> None:
        self.settle()
        self.closed += [w for same in self.windows.values() for w in same]
        self.windows, self.open = {}, 0


def pack(docs: DataFrame, tokenizer: str, id_col: str = "doc_id", text_col: str = "text",
         length: int = 2048, end_id: int = 1, max_open: int = 4096) -> DataFrame:
    """Pack all documents into sequences of at most ``length`` token ids.

    ``tokenizer`` is a definition from :func:`tokenizer_json`. Returns one row
    per piece: ``doc_id``, ``start`` (the document's ids before the piece),
    ``length``, ``ids`` (little-endian unsigned 32-bit), ``doc_tokens``,
    ``sequence_id`` and ``offset`` in the sequence. All sequences but one per
    input partition are full.

    Every document ends with ``end_id``, so null and empty texts are one id
    long. Rows with a null or repeated id are packed like any other; other
    columns are ignored. An empty table gives no rows.
    """
    fields = [("doc_id", pa.int64()), ("start", pa.int64()), ("length", pa.int64()),
              ("ids", pa.binary()), ("doc_tokens", pa.int64()), ("sequence_id", pa.int64()),
              ("offset", pa.int64())]
    schema = T.StructType([T.StructField(n, T.BinaryType() if n == "ids" else T.LongType())
                           for n, _ in fields])

    def rows(packer: SumOfSquares, first: int) -> pa.RecordBatch:
        columns: list[list] = [[] for _ in fields]
        for number, window in enumerate(packer.closed, first):
            offset = 0
            for doc, start, ids, total in window:
                for column, value in zip(columns, (doc, start, len(ids), ids.tobytes(), total,
                                                   number, offset)):
                    column.append(value)
                offset += len(ids)
        packer.closed = []
        return pa.RecordBatch.from_arrays([pa.array(c, t) for c, (_, t) in zip(columns, fields)],
                                          schema=pa.schema(fields))

    def packed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder, packer = WordTokens(tokenizer), SumOfSquares(length, max_open)
        number = TaskContext.get().partitionId() << _LOCAL_BITS
        for batch in batches:
            for doc, text in zip(batch.column(0).to_pylist(), batch.column(1)):
                packer.place(doc, encoder.ids(text.as_py(), end_id))
                if len(packer.closed) >= 1000:
                    closed = len(packer.closed)
                    yield rows(packer, number)
                    number += closed
        packer.finish()
        yield rows(packer, number)

    return docs.select(F.col(id_col).cast("bigint"), F.col(text_col).cast("string")).mapInArrow(
        packed, schema)


def packed_documents(spark: SparkSession, tables: str) -> DataFrame:
    """Pack every document for training; each piece with a checksum of its ids."""
    pieces = pack(read(spark, tables, "documents"), tokenizer_json())
    return pieces.select("doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"),
                         "doc_tokens", "sequence_id", "offset")
