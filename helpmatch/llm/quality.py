"""Quality rules: surface statistics, then likeness to trusted documents.

Two multinomials over hashed word n-grams are compared: one of all documents,
one of trusted ones. The sum of a document's log-likelihood ratios, divided
by its number of n-grams, says whether it reads like the trusted ones, whatever
its length. A ratio counts only as far as it exceeds its own standard error, so
the many rare words add no noise and the few words that trusted documents avoid,
such as insults, decide. The least score that passes is fitted to labelled
documents that the trusted counts leave out.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from helpmatch.llm.text import WordHashes, read, shingle_hashes, store, words_of

BUCKETS = 1 << 18
STEPS = 1 << 17  # of the threshold, per unit of a document's score
MASKS = 1 << 18  # of 64 bits each, to tell documents without a label
SYMBOLS = "#*$%&|<>"
_SPACE = " \t\n\v\f\r"


def ngram_buckets(hashes: np.ndarray, ngram: int) -> np.ndarray:
    """The buckets of every ``ngram`` consecutive words of a text."""
    return (shingle_hashes(hashes, ngram) % np.uint64(BUCKETS)).astype(np.int64)


def repeated_words(hashes: np.ndarray, window: int = 3) -> int:
    """How many words lie in windows of words that occur twice or more in the text."""
    shingles = shingle_hashes(hashes, window)
    if not len(shingles):
        return 0
    _, place, counts = np.unique(shingles, return_inverse=True, return_counts=True)
    again = counts[place] > 1
    covered = np.zeros(len(hashes), bool)
    for i in range(window):
        covered[i:i + len(again)] |= again
    return int(covered.sum())


def surface(text: str, hashes: np.ndarray) -> tuple[int, int, int, int, int]:
    """n_words, word_chars, n_symbols, n_dup_lines and n_repeat_words of a text."""
    lines = [line for line in text.split("\n") if line.strip(_SPACE)]
    return (len(hashes), len(text) - sum(map(text.count, _SPACE)), sum(map(text.count, SYMBOLS)),
            len(lines) - len(set(lines)), repeated_words(hashes))


def with_likely(docs: DataFrame, ids: DataFrame, id_col: str = "doc_id") -> DataFrame:
    """Add ``_likely``: false only for documents whose id is surely not in ``ids``.

    Every id of the first column of ``ids`` sets one bit in a table of bounded size,
    which every task can hold however many ids there are. Only likely documents then
    need to be shuffled with their texts to look up their labels.
    """
    def place(column: str) -> Column:
        return F.pmod(F.xxhash64(F.col(column).cast("string")), F.lit(MASKS * 64))

    def bit(column: str) -> Column:
        return (place(column) % 64).cast("int")

    masks = ids.groupBy(F.floor(place(ids.columns[0]) / 64).alias("_mask")).agg(
        F.bit_or(F.call_function("shiftleft", F.lit(1).cast("bigint"), bit(ids.columns[0]))).alias("_bits"))
    return (docs.join(F.broadcast(masks), F.floor(place(id_col) / 64) == F.col("_mask"), "left")
            .select(*docs.columns, F.coalesce(F.getbit("_bits", bit(id_col)) == 1, F.lit(False)).alias("_likely")))


def ngram_ratios(docs: DataFrame, trusted: DataFrame, id_col: str = "doc_id",
                 text_col: str = "text", ngram: int = 1, prior: float = 1.0,
                 errors: float = 1.5) -> np.ndarray:
    """log(P(bucket | trusted) / P(bucket | all documents)) for every n-gram bucket.

    Both counts get ``prior`` more, scaled to the trusted documents. Each ratio is then
    moved towards 0 by ``errors`` times its standard error, so that a bucket needs many
    documents to count at all.

    ``trusted`` holds the ids of the trusted documents in its first column, however
    many there are. The counts cover all documents, each
    n-gram once per document, so that one document that repeats a word does not
    make the word common. The result is one array of fixed size.
    """

    def counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        words, counts = WordHashes(), np.zeros((2, BUCKETS), np.int64)
        for batch in batches:
            for text, good in zip(batch.column(0), batch.column(1).to_pylist()):
                found = np.unique(ngram_buckets(words.of(words_of(text.as_py())), ngram))
                counts[0, found] += 1
                if good:
                    counts[1, found] += 1
        found = np.flatnonzero(counts[0])
        yield pa.RecordBatch.from_arrays(
            [pa.array(found), pa.array(counts[0, found]), pa.array(counts[1, found])],
            names=["bucket", "n_all", "n_trusted"])

    ids = trusted.select(F.col(trusted.columns[0]).alias(id_col)).distinct()
    texts = with_likely(docs.select(id_col, F.col(text_col).cast("string").alias("_text")), ids, id_col)
    # Merged at any size: there may be as many labels as documents.
    looked_up = (texts.where("_likely").join(ids.withColumn("_good", F.lit(True)).hint("merge"), id_col, "left")
                 .select("_text", F.coalesce("_good", F.lit(False)).alias("_good")))
    rows = (texts.where("not _likely").select("_text", F.lit(False).alias("_good")).unionByName(looked_up)
            .mapInArrow(counted, "bucket bigint, n_all bigint, n_trusted bigint")
            .groupBy("bucket").agg(F.sum("n_all").alias("n_all"), F.sum("n_trusted").alias("n_trusted"))
            .toPandas())
    everywhere, n_trusted = np.zeros(BUCKETS), np.zeros(BUCKETS)
    everywhere[rows["bucket"]] = rows["n_all"]
    n_trusted[rows["bucket"]] = rows["n_trusted"]
    expected = everywhere * (n_trusted.sum() / max(1, everywhere.sum()))
    n_trusted, expected = n_trusted + prior, expected + prior
    ratios = np.log(n_trusted / expected)
    doubt = errors * np.sqrt(1 / n_trusted + 1 / expected)
    return (np.sign(ratios) * np.maximum(0, np.abs(ratios) - doubt)).astype(np.float32)


def _least_clean(scores: np.ndarray, toxic: np.ndarray, clean: np.ndarray, max_lost: float) -> float:
    """The score from which texts pass: the fewest toxic ones kept and clean ones lost, as shares.

    ``scores`` ascend; ``toxic`` and ``clean`` count the texts of each. At most ``max_lost``
    of the clean ones are lost, however few toxic ones there are.
    """
    lost, caught = ((np.cumsum(of) - of) / of.sum() for of in (clean, toxic))
    return float(scores[np.where(lost <= max_lost, lost - caught, np.inf).argmin()])


def judge_quality(docs: DataFrame, ratios: np.ndarray, id_col: str = "doc_id",
                  text_col: str = "text", ngram: int = 1, min_words: int = 50,
                  max_repeated: float = 0.5, min_mean: float = -0.01) -> DataFrame:
    """One row per document: its id, surface statistics, mean ratio and verdict.

    ``base_failed`` marks texts of fewer than ``min_words`` words or with over
    ``max_repeated`` of them in repeated three-word windows. Others are ``kept`` if
    the mean ratio of their n-grams is at least ``min_mean``. Null and empty texts
    have no words and fail. Without a trusted document all ratios are 0, and the
    surface rules decide alone. Repeated rows and null ids are judged like any
    other. The id column may be a struct of all columns, to get whole rows back.
    """
    names = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
             "base_failed", "kept", "mean_ratio"]
    types = [pa.int64()] * 5 + [pa.bool_()] * 2 + [pa.float64()]

    def judged(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        words = WordHashes()
        for batch in batches:
            rows = []
            for item in batch.column(1):
                text = item.as_py() or ""
                hashes = words.of(words_of(text))
                stats = surface(text, hashes)
                failed = stats[0] < min_words or stats[4] > max_repeated * stats[0]
                buckets = ngram_buckets(hashes, ngram)
                mean = float(ratios[buckets].mean(dtype=np.float64)) if len(buckets) else 0.0
                rows.append((*stats, failed, not failed and mean >= min_mean, mean))
            columns = zip(*rows) if rows else [()] * len(names)
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), *(pa.array(c, t) for c, t in zip(columns, types))],
                names=[id_col, *names])

    rows = docs.select(id_col, F.col(text_col).cast("string").alias("_text"))
    kinds = {pa.int64(): T.LongType(), pa.bool_(): T.BooleanType(), pa.float64(): T.DoubleType()}
    return rows.mapInArrow(judged, T.StructType(
        [rows.schema[id_col], *(T.StructField(n, kinds[t]) for n, t in zip(names, types))]))


def labelled_documents(labels: DataFrame) -> DataFrame:
    """(doc_id, toxic, fits): every document labelled good or toxic.

    ``fits`` marks the fifth that the threshold is fitted to; the other good ones are
    the trusted documents.
    """
    known = labels.where("doc_id is not null").groupBy("doc_id").agg(
        F.max(F.coalesce("toxic", F.lit(0)) == 1).alias("toxic"),
        F.min(F.coalesce("quality", F.lit(0)) == 1).alias("good"))
    return known.where("good or toxic").select(
        "doc_id", "toxic", (F.crc32(F.col("doc_id").cast("string")) % 5 == 0).alias("fits"))


def fitted_ratios(docs: DataFrame, labels: DataFrame, max_lost: float = 0.03) -> dict:
    """What ``judge_quality`` needs to judge by the labels.

    The least mean ratio that passes is the one that best parts good from toxic
    documents and loses at most ``max_lost`` of the good ones. Without documents of both
    kinds to fit it to, its default stays.
    """
    labelled = store(labelled_documents(labels), "labelled")
    ratios = ngram_ratios(docs, labelled.where("not toxic and not fits"))
    fits = labelled.where("fits")
    fitting = (with_likely(docs.select("doc_id", "text"), fits).where("_likely")
               .join(fits.hint("merge"), "doc_id"))
    scores = (judge_quality(fitting.select(F.struct("doc_id", "toxic").alias("document"), "text"),
                            ratios, id_col="document")
              .where("not base_failed").groupBy("document").agg(F.min("mean_ratio").alias("score"))
              # Counted in fine steps, so that what is collected does not grow with the labels.
              .groupBy((F.floor(F.col("score") * STEPS) / STEPS).alias("score"))
              .agg(F.count_if("document.toxic").alias("toxic"), F.count_if(~F.col("document.toxic")).alias("clean"))
              .orderBy("score").toPandas())
    toxic, clean = scores["toxic"].to_numpy(), scores["clean"].to_numpy()
    if not toxic.sum() or not clean.sum():
        return {"ratios": ratios}
    return {"ratios": ratios, "min_mean": _least_clean(scores["score"].to_numpy(), toxic, clean, max_lost)}


def document_quality(spark: SparkSession, tables: str) -> DataFrame:
    """Judge every document by rules and by its likeness to the documents labelled good."""
    docs = read(spark, tables, "documents")
    return judge_quality(docs, **fitted_ratios(docs, read(spark, tables, "labels")))
