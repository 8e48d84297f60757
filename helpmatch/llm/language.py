"""Language identification for documents that may mix languages.

Character trigrams of labelled documents give one distribution per language.
A text is then a mixture: each of its words comes from one language, and
expectation-maximisation estimates the languages' shares from the words'
likelihoods. How many languages a text holds is chosen by penalised
likelihood, so that a few ambiguous words do not add a language.
"""

from __future__ import annotations

import functools
from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from helpmatch.llm.text import read

BUCKETS = 1 << 16  # trigrams are hashed to so many counts per language
_CHUNK = 1 << 20  # characters handled at once, fewer if there are many languages
UNKNOWN = "und"


@functools.cache
def _letters() -> np.ndarray:
    """Which code points are letters."""
    return np.fromiter((chr(i).isalpha() for i in range(0x110000)), bool, 0x110000)


def trigrams(text: str, chunk: int = _CHUNK) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Trigram buckets of a text's words, and where in them each word starts.

    A word is a run of letters; its first and last trigram hold its edge.
    """
    text = text.lower()
    for start in range(0, len(text), chunk):
        raw = text[start:start + chunk].encode("utf-32-le", "replace")
        points = np.zeros(len(raw) // 4 + 2, np.uint32)
        points[1:-1] = np.frombuffer(raw, "<u4")
        letter = _letters()[points]
        points[~letter] = 0
        middle = np.flatnonzero(letter)
        if len(middle):
            mixed = (points[middle - 1] * np.uint32(0x9E3779B1)
                     ^ points[middle] * np.uint32(0x85EBCA77)) * np.uint32(0xC2B2AE3D)
            mixed = (mixed ^ points[middle + 1]) * np.uint32(0x27D4EB2F)
            yield ((mixed >> np.uint32(16)).astype(np.int64),
                   np.flatnonzero(~letter[middle - 1]))


def trigram_counts(docs: DataFrame, text_col: str, lang_col: str) -> DataFrame:
    """(lang, bucket, n): how often each trigram bucket occurs in each language's texts."""

    def counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts: dict[str, np.ndarray] = {}
        for batch in batches:
            for text, lang in zip(batch.column(0), batch.column(1).to_pylist()):
                total = counts.setdefault(lang, np.zeros(BUCKETS, np.int64))
                for buckets, _ in trigrams(text.as_py()):
                    total += np.bincount(buckets, minlength=BUCKETS)
        for lang, total in counts.items():
            found = np.flatnonzero(total)
            yield pa.RecordBatch.from_arrays(
                [pa.array([lang] * len(found), pa.string()), pa.array(found), pa.array(total[found])],
                names=["lang", "bucket", "n"])

    return (docs.select(F.col(text_col).cast("string"), F.col(lang_col).cast("string"))
            .dropna().mapInArrow(counted, "lang string, bucket bigint, n bigint")
            .groupBy("lang", "bucket").agg(F.sum("n").alias("n")))


class LanguageModel:
    """Log-probabilities of trigram buckets, one row of ``BUCKETS`` floats per language."""

    cells = 1 << 22  # characters times languages handled at once

    def __init__(self, names: list[str], log_p: np.ndarray):
        self.names, self.log_p = names, log_p

    @classmethod
    def fit(cls, docs: DataFrame, text_col: str = "text", lang_col: str = "lang",
            max_languages: int = 300) -> LanguageModel:
        """Learn from every row that has a text and a language.

        The model's size depends on the number of languages alone; more than
        ``max_languages`` names are refused, as they point to a wrong column.
        """
        counts = trigram_counts(docs, text_col, lang_col)
        rows = counts.limit(max_languages * BUCKETS + 1).toPandas()
        names = sorted(rows["lang"].unique())
        if len(names) > max_languages:
            raise ValueError(f"{lang_col} holds more than {max_languages} languages")
        table = np.full((len(names), BUCKETS), 0.1)
        table[np.searchsorted(names, rows["lang"]), rows["bucket"]] += rows["n"]
        table = np.log(table / table.sum(axis=1, keepdims=True))
        return cls(names, np.ascontiguousarray(table.T, np.float32))

    def likelihoods(self, text: str, chunk: int) -> Iterator[np.ndarray]:
        """How likely each word is in each language, relative to its likeliest one."""
        for buckets, starts in trigrams(text, chunk):
            if len(starts):
                words = np.add.reduceat(self.log_p[buckets], starts, axis=0).astype(np.float64)
                yield np.exp(words - words.max(axis=1, keepdims=True)) + 1e-30

    def identify(self, text: str | None) -> tuple[str, float, dict[str, float]]:
        """The text's main language, its share, and the shares of all its languages.

        Texts longer than one chunk are read again for every pass over their words.
        """
        if not text or not self.names:
            return UNKNOWN, 0.0, {}
        chunk = min(_CHUNK, self.cells // len(self.names))
        held = list(self.likelihoods(text, chunk)) if len(text) <= chunk else None

        def parts() -> Iterable[np.ndarray]:
            return self.likelihoods(text, chunk) if held is None else held

        n_words = sum(map(len, parts()))
        if not n_words:
            return UNKNOWN, 0.0, {}
        shares, _ = mixture(parts, np.arange(len(self.names)))
        order = np.argsort(-shares, kind="stable")
        penalty = 2 * np.log(n_words + 1)
        best, best_value = None, -np.inf
        for size in range(1, len(order) + 1):
            chosen = order[:size]
            share, value = mixture(parts, chosen)
            if value - penalty * size <= best_value:
                break
            best, best_value = dict(zip(chosen, share)), value - penalty * size
        main = max(best, key=lambda k: (best[k], -k))
        return (self.names[main], min(1.0, float(best[main])),
                {self.names[k]: float(v) for k, v in best.items()})


def mixture(parts: Callable[[], Iterable[np.ndarray]], chosen: np.ndarray,
            rounds: int = 30) -> tuple[np.ndarray, float]:
    """The shares of the chosen columns that make the rows most likely, and that log-likelihood.

    ``parts`` gives the rows in blocks, anew for every pass.
    """
    shares = np.full(len(chosen), 1 / len(chosen))
    if len(shares) > 1:
        for _ in range(rounds):
            total, n = np.zeros(len(chosen)), 0
            for likelihood in parts():
                joint = likelihood[:, chosen] * shares
                total += (joint / joint.sum(axis=1, keepdims=True)).sum(axis=0)
                n += len(joint)
            moved = np.abs(total / n - shares).max()
            shares = total / n
            if moved < 1e-3:
                break
    return shares, float(sum(np.log(part[:, chosen] @ shares).sum() for part in parts()))


def identify_languages(docs: DataFrame, model: LanguageModel, id_col: str = "doc_id",
                       text_col: str = "text", keep: tuple[str, ...] = ()) -> DataFrame:
    """Each row's id, the columns in ``keep``, ``lang_pred``, ``score`` and ``languages``.

    ``score`` is the main language's share of the words, ``languages`` the
    share of each language found. A null text, a text without a letter and any
    text under a model that has learned nothing get ``und``, 0 and no
    languages. Rows are judged one by one, so repeated and null ids do no harm.
    """
    answer = "lang_pred string, score double, languages map<string,double>"

    def judged(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [model.identify(text.as_py()) for text in batch.column(batch.num_columns - 1)]
            names, scores, shares = zip(*found) if found else ((), (), ())
            columns = [*batch.columns[:-1], pa.array(names, pa.string()),
                       pa.array(scores, pa.float64()),
                       pa.array([list(x.items()) for x in shares],
                                pa.map_(pa.string(), pa.float64()))]
            yield pa.RecordBatch.from_arrays(
                columns, names=[*batch.schema.names[:-1], "lang_pred", "score", "languages"])

    rows = docs.select(F.col(id_col), *keep, F.col(text_col).cast("string").alias("_text"))
    kept = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in rows.schema.fields[:-1])
    return rows.mapInArrow(judged, f"{kept}, {answer}")


def document_languages(spark: SparkSession, tables: str) -> DataFrame:
    """The language of every document, from a model that never saw a quarter of them."""
    docs = read(spark, tables, "documents").select(
        "doc_id", "text", "lang",
        (F.crc32(F.col("doc_id").cast("string")) % 4 == 2).alias("held_out"))
    model = LanguageModel.fit(docs.where(~F.col("held_out")))
    return identify_languages(docs, model, keep=("held_out",)).drop("languages")
