"""Long passages that occur in several documents, by a sparse suffix array.

Suffixes start at positions that the text itself selects (minimisers), about
one word in thirteen, and any long passage holds some of them at the same
places. The suffixes are sorted by Spark; each is compared with the nearest ones
of other documents on both sides, and the match is extended to the left. A
passage that ends in a common phrase has its suffixes scattered among all holders
of the phrase, so they are also sorted by the words before them, read backwards.

Words are compared in blocks of four, so a passage may lack up to three words
at either end.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from helpmatch.llm.text import WordHashes, minimisers, read, shingle_hashes, words_of

_BLOCK = 4  # words compared at once
_REACH = 8  # blocks kept on either side of a suffix's start
_GRAM = 8  # words of the hashes that select suffixes
_NO_ID = -(1 << 63)  # stands for a null id while rows are compared


def _context(blocks: np.ndarray, starts: np.ndarray, steps: np.ndarray) -> np.ndarray:
    """The block hashes at ``steps`` from each start; 0 outside of the text."""
    at = starts[:, None] + steps * _BLOCK
    inside = (at >= 0) & (at < len(blocks))
    return np.where(inside, blocks[np.clip(at, 0, len(blocks) - 1)], 0).astype(np.uint32)


def sparse_suffixes(docs: DataFrame, min_words: int) -> DataFrame:
    """Selected suffixes: document, position, and hashes of the words after and before it."""
    window = min_words // 2 - 1

    def selected(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        words = WordHashes()
        for batch in batches:
            for doc, text in zip(batch.column(0), batch.column(1)):
                hashes = words.of(words_of(text.as_py()))
                places = np.unique(minimisers(shingle_hashes(hashes, _GRAM), window))
                if not len(places):
                    continue
                blocks = shingle_hashes(hashes, _BLOCK).astype(np.uint32) | np.uint32(1)
                after = _context(blocks, places, np.arange(_REACH))
                before = _context(blocks, places, -1 - np.arange(_REACH))
                yield pa.RecordBatch.from_arrays(
                    [pa.array([doc.as_py()] * len(places), pa.int64()), pa.array(places),
                     pa.array([x.tobytes() for x in after], pa.binary()),
                     pa.array([x.tobytes() for x in before], pa.binary())],
                    names=["doc_id", "place", "after", "before"])

    return docs.mapInArrow(selected, "doc_id bigint, place bigint, after binary, before binary")


def _common(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """How many words the rows of two tables of block hashes share from the start."""
    return _BLOCK * np.logical_and.accumulate((a == b) & (a != 0), axis=1).sum(axis=1)


def _neighbours(doc: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Every row beside the nearest rows of another document before and after it."""
    new = doc[1:] != doc[:-1]
    starts, run = np.flatnonzero(np.r_[True, new, True]), np.r_[0, np.cumsum(new)]
    rows, before, after = np.arange(len(doc)), starts[run] - 1, starts[run + 1]
    return (np.r_[rows[before >= 0], rows[after < len(doc)]],
            np.r_[before[before >= 0], after[after < len(doc)]])


def _merged(spans: Column) -> Column:
    """Sorted spans, with those that touch made one."""
    kind = "array<struct<start:bigint,end:bigint>>"

    def add(done: Column, span: Column) -> Column:
        last = F.element_at(done, -1)
        joined = F.concat(F.slice(done, 1, F.size(done) - 1), F.array(F.struct(
            last["start"].alias("start"), F.greatest(last["end"], span["end"]).alias("end"))))
        return F.when((F.size(done) > 0) & (F.try_element_at(done, F.lit(-1))["end"] >= span["start"]),
                      joined).otherwise(F.concat(done, F.array(span))).cast(kind)

    return F.aggregate(F.array_sort(spans), F.array().cast(kind), add)


def repeated_passages(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                      min_words: int = 50) -> DataFrame:
    """(doc_id, passages): where documents hold passages that other documents hold too.

    Passages are spans of words (start, exclusive end) of about ``min_words`` or
    more; all longer ones that two documents share are found. Documents without
    any, so also null and short texts, have no row. Rows that repeat an id count
    as one document, as do all rows without an id. Other columns are ignored.
    """
    texts = docs.select(F.col(id_col).cast("bigint"), F.col(text_col).cast("string"))
    forward = F.struct(F.lit(False).alias("back"), F.col("after").alias("near"),
                       F.col("before").alias("far"))
    backward = F.struct(F.lit(True).alias("back"), F.col("before").alias("near"),
                        F.col("after").alias("far"))
    # Rows that start alike meet in one partition, which is sorted, not held. Those with
    # too few words before them to match backwards have no second row.
    rows = (sparse_suffixes(texts, min_words)
            .select("doc_id", "place", F.inline(
                F.when(F.col("place") >= _GRAM, F.array(forward, backward)).otherwise(F.array(forward))))
            .repartition("back", F.substring("near", 1, 8))
            .sortWithinPartitions("back", "near", "far", "doc_id", "place"))

    def matches(doc: np.ndarray, place: np.ndarray, back: np.ndarray, near: np.ndarray,
                far: np.ndarray) -> pa.RecordBatch:
        one, other = _neighbours(doc)
        beside, beyond = _common(near[one], near[other]), _common(far[one], far[other])
        found = ((back[one] == back[other]) & (beside >= _GRAM)
                 & (beside + beyond >= min_words - 2 * _BLOCK + 2))
        right, left = np.where(back[one], (beyond, beside), (beside, beyond))
        both = np.concatenate([one[found], other[found]])
        start, end = place[both] - np.tile(left[found], 2), place[both] + np.tile(right[found], 2)
        return pa.RecordBatch.from_arrays(
            [pa.array(doc[both], mask=doc[both] == _NO_ID), pa.array(start), pa.array(end)],
            names=["doc_id", "start", "end"])

    def compared(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        # Held are the last document's rows that start like the last row, and the row before them.
        held = []
        for batch in batches:
            if not batch.num_rows:
                continue
            doc = batch.column(0).fill_null(_NO_ID).to_numpy()
            place = batch.column(1).to_numpy()
            back = batch.column(2).to_numpy(zero_copy_only=False)
            near, far = (np.frombuffer(b"".join(batch.column(i).to_pylist()), np.uint32)
                         .reshape(-1, _REACH) for i in (3, 4))
            again = np.r_[False, (doc[1:] == doc[:-1]) & (place[1:] == place[:-1])
                          & (back[1:] == back[:-1]) & (near[1:] == near[:-1]).all(axis=1)
                          & (far[1:] == far[:-1]).all(axis=1)]
            held.append(tuple(x[~again] for x in (doc, place, back, near, far)))
            alike = (near[:, :_GRAM // _BLOCK] == held[0][3][-1, :_GRAM // _BLOCK]).all()
            if (len(held) > 1 and alike and (doc == held[0][0][-1]).all()
                    and (back == held[0][2][-1]).all()):
                continue
            rows = tuple(map(np.concatenate, zip(*held)))
            yield matches(*rows)
            doc, near = rows[0], rows[3][:, :_GRAM // _BLOCK]
            other = (doc != doc[-1]) | (near != near[-1]).any(axis=1)
            first = max(0, np.flatnonzero(np.r_[True, other])[-1] - 1)
            held = [tuple(x[first:] for x in rows)]
        if len(held) > 1:
            yield matches(*map(np.concatenate, zip(*held)))

    found = rows.mapInArrow(compared, "doc_id bigint, start bigint, end bigint")
    return found.groupBy("doc_id").agg(
        _merged(F.collect_set(F.struct("start", "end"))).alias("passages"))


def document_repeats(spark: SparkSession, tables: str) -> DataFrame:
    """Documents with passages of over 50 words that other documents repeat."""
    found = repeated_passages(read(spark, tables, "documents"))
    return found.select("doc_id", F.aggregate("passages", F.lit(0).cast("bigint"),
                                              lambda n, p: n + p["end"] - p["start"])
                        .alias("n_repeated_words"), "passages")
