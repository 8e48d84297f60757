"""Removing every long run of words that occurs more than once in a corpus.

A window is a fixed number of consecutive words. Equal windows choose the same
group of words inside them (their minimiser), so windows are sent to partitions
by that group, a run of neighbouring windows at a time, and only windows with
equal groups are compared.

A passage that very many documents hold would send all of them to one task. A
small sample shows which groups and windows are that frequent. A window that
the sample holds several times is known to be repeated and needs no comparison;
the other windows of a frequent group are sent one by one, by their own hash.
The sample only decides on the way that windows go, never on the result.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from helpmatch.llm.text import WordHashes, minimisers, mixed, read, shingle_hashes, words_of

_GRAM = 8  # words of the group that windows are sent by


def _hashed(text: str | None, words: WordHashes, width: int) -> tuple[np.ndarray, ...]:
    """A text's windows, the group that each chooses, where that starts, and where runs start."""
    hashes = words.of(words_of(text))
    grams = shingle_hashes(hashes, _GRAM)
    chosen = minimisers(grams, width - _GRAM + 1)
    starts = np.flatnonzero(np.diff(chosen, prepend=-1))
    return shingle_hashes(hashes, width), grams[chosen], chosen, starts


def frequent_hashes(docs: DataFrame, width: int, fraction: float = 0.005,
                    at_most: int = 1_000_000) -> np.ndarray:
    """Hashes of groups and windows that a sample of ``docs`` holds ten times or more.

    Each makes up at least one in ``at_most`` of the sample's hashes, so there are
    never more than that.
    """

    def hashed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        words = WordHashes()
        for batch in batches:
            for text in batch.column(0):
                windows, groups, _, starts = _hashed(text.as_py(), words, width)
                yield pa.RecordBatch.from_arrays(
                    [pa.array(np.r_[windows, groups[starts]].view(np.int64))], names=["hash"])

    counts = (docs.select("text").sample(fraction, seed=1).mapInArrow(hashed, "hash bigint")
              .groupBy("hash").agg(F.count("*").alias("n")))
    total = counts.agg(F.sum("n")).first()[0] or 0
    found = counts.where(F.col("n") >= max(10, total / at_most)).select("hash").toPandas()
    return np.sort(found["hash"].to_numpy(np.int64).view(np.uint64))


def _among(values: np.ndarray, known: np.ndarray) -> np.ndarray:
    """Which ``values`` are in the sorted array ``known``."""
    if not len(known):
        return np.zeros(len(values), bool)
    return known[np.minimum(np.searchsorted(known, values), len(known) - 1)] == values


def window_runs(docs: DataFrame, width: int, frequent: np.ndarray) -> DataFrame:
    """Runs of windows that choose the same group: its hash and each window's.

    ``shift`` is how far before the group the run's first window starts. Windows
    of ``frequent`` groups are runs of their own, with their own hash as group.
    Where those are ``frequent`` themselves, neighbours make one row without
    ``prints``: its ``shift`` is the number of windows, all known to be repeated.
    """

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        words = WordHashes()
        for batch in batches:
            for row, text in zip(batch.column(0), batch.column(1)):
                windows, groups, chosen, starts = _hashed(text.as_py(), words, width)
                if not len(windows):
                    continue
                shifts = chosen - np.arange(len(chosen))
                alone = _among(groups, frequent)
                known = alone & _among(windows, frequent)
                if alone.any():
                    groups = np.where(alone, windows, groups)
                    shifts[alone] = 0
                    new = np.zeros(len(windows), bool)
                    new[starts] = True
                    new |= alone
                    new[1:] &= ~(known[1:] & known[:-1])
                    new[1:] |= alone[:-1] & ~alone[1:]
                    starts = np.flatnonzero(new)
                ends = np.r_[starts[1:], len(windows)]
                sure = known[starts]
                # Rows that need no comparison are spread by where they come from.
                spread = mixed(np.uint64(row.as_py() & (1 << 64) - 1) + starts.astype(np.uint64))
                yield pa.RecordBatch.from_arrays(
                    [pa.array(np.where(sure, spread, groups[starts]).view(np.int64)),
                     pa.array([row.as_py()] * len(starts), pa.int64()),
                     pa.array(starts.astype(np.int32)),
                     pa.array(np.where(sure, ends - starts, shifts[starts]).astype(np.int32)),
                     pa.array([b"" if s else windows[a:b].tobytes()
                               for a, b, s in zip(starts, ends, sure)], pa.binary())],
                    names=["group", "row", "start", "shift", "prints"])

    return docs.mapInArrow(
        cut, "group bigint, row bigint, start int, shift int, prints binary")


def _repeated(rows: pa.Table, width: int) -> pa.RecordBatch:
    """(row, start, end): words under windows that occur twice or more among ``rows``."""
    group, row, start, shift = (rows.column(i).to_numpy() for i in range(4))
    prints = rows.column(4).to_pylist()
    counts = np.array([len(p) // 8 for p in prints], np.int64)
    run = np.repeat(np.arange(len(counts)), counts)
    step = np.arange(len(run)) - np.repeat(np.cumsum(counts) - counts, counts)
    windows = np.frombuffer(b"".join(prints), np.uint64)
    place = (shift[run] - step).astype(np.uint64)
    codes = mixed(mixed(group.view(np.uint64)[run] + place) ^ windows)
    _, same, often = np.unique(codes, return_inverse=True, return_counts=True)
    again = np.flatnonzero(often[same] > 1)
    # Neighbouring windows of a run make one span.
    first = np.r_[True, (np.diff(again) > 1) | (run[again[1:]] != run[again[:-1]])][:len(again)]
    begins, ends = again[first], again[np.r_[first[1:], True][:len(again)]]
    sure = np.flatnonzero(counts == 0)
    return pa.RecordBatch.from_arrays(
        [pa.array(np.r_[row[run[begins]], row[sure]]),
         pa.array(np.r_[start[run[begins]] + step[begins], start[sure]]),
         pa.array(np.r_[start[run[begins]] + step[ends], start[sure] + shift[sure] - 1] + width)],
        names=["row", "start", "end"])


def repeated_spans(docs: DataFrame, width: int, **sampling) -> DataFrame:
    """(row, start, end): the words to remove from each row."""
    frequent = frequent_hashes(docs, width, **sampling)

    def compared(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: list[pa.RecordBatch] = []  # the groups seen so far, the last one maybe not whole
        for batch in batches:
            if batch.num_rows and held:
                last = held[-1].column(0)[-1]
                if batch.column(0)[0] != last or batch.column(0)[-1] != last:
                    cut = int(np.searchsorted(batch.column(0).to_numpy(), last.as_py(), "right"))
                    yield _repeated(pa.Table.from_batches([*held, batch.slice(0, cut)]), width)
                    held, batch = [], batch.slice(cut)
            if batch.num_rows:
                whole = int(np.searchsorted(batch.column(0).to_numpy(), batch.column(0)[-1].as_py()))
                if not held and whole:
                    yield _repeated(pa.Table.from_batches([batch.slice(0, whole)]), width)
                    batch = batch.slice(whole)
                held.append(batch)
        if held:
            yield _repeated(pa.Table.from_batches(held), width)

    return (window_runs(docs, width, frequent).repartition("group").sortWithinPartitions("group")
            .mapInArrow(compared, "row bigint, start bigint, end bigint"))


def without_repeats(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                    width: int = 35, **sampling) -> DataFrame:
    """Every row's id, ``n_words``, ``n_removed`` and ``kept``, its other words.

    A word goes if it lies in a window of ``width`` words that also starts
    anywhere else, in the same document or another. All windows are judged on
    the texts as they come, so no copy stays. Kept words are joined by one
    space. Null, empty and short texts keep all their words. Repeated rows are
    copies of each other; null ids are no exception. Other columns are ignored.
    ``sampling`` goes to ``frequent_hashes`` and does not change the result.
    """
    texts = docs.select(F.col(id_col).alias("doc_id"), F.col(text_col).cast("string").alias("text"))
    texts = texts.withColumn("row", F.xxhash64("doc_id", "text"))
    spans = repeated_spans(texts.select("row", "text"), width, **sampling).groupBy("row").agg(
        F.collect_list("start").alias("starts"), F.collect_list("end").alias("ends"))

    def removed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for text, starts, ends in zip(*batch.columns[1:]):
                words = words_of(text.as_py())
                edges = np.zeros(len(words) + 1, np.int64)
                if starts.is_valid:
                    np.add.at(edges, starts.values.to_numpy(), 1)
                    np.add.at(edges, ends.values.to_numpy(), -1)
                keep = np.cumsum(edges)[:-1] == 0
                kept = b" ".join([words[i] for i in np.flatnonzero(keep)]).decode()
                rows.append((len(words), len(words) - int(keep.sum()), kept))
            sizes, gone, kept = zip(*rows) if rows else ((), (), ())
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(sizes, pa.int64()), pa.array(gone, pa.int64()),
                 pa.array(kept, pa.string())], names=["doc_id", "n_words", "n_removed", "kept"])

    kind = texts.schema["doc_id"].dataType.simpleString()
    return texts.join(spans, "row", "left").select("doc_id", "text", "starts", "ends").mapInArrow(
        removed, f"doc_id {kind}, n_words bigint, n_removed bigint, kept string")


def deduplicated_documents(spark: SparkSession, tables: str) -> DataFrame:
    """Every document without the 35-word runs that the corpus repeats; a digest of what stays."""
    return without_repeats(read(spark, tables, "documents")).select(
        "doc_id", "n_words", "n_removed", F.sha2("kept", 256).alias("kept_sha256"))
