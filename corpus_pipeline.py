"""From raw documents to packed training sequences, stage by stage.

Every stage takes the documents that the one before it kept and returns the
documents it keeps, with the same columns; the last returns token sequences.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from helpmatch.llm.decontamination import with_benchmark_matches
from helpmatch.llm.packing import pack
from helpmatch.llm.personal_data import masked, with_personal_data
from helpmatch.llm.quality import fitted_ratios, judge_quality
from helpmatch.llm.simhash import near_duplicates
from helpmatch.llm.text import read, store
from helpmatch.llm.tokens import tokenizer_json


def _set_aside(docs: DataFrame) -> DataFrame:
    """The ids and texts, and all other columns as one, so that no operator's columns can clash with them."""
    others = [F.col(f"`{c}`") for c in docs.columns if c != "text"]
    return docs.select("doc_id", "text", F.struct(*others).alias("others"))


def _restored(rows: DataFrame, columns: list[str]) -> DataFrame:
    return rows.select(*[F.col(c) if c == "text" else F.col(f"others.`{c}`") for c in columns])


def keep_good(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """Drop documents that fail the quality rules."""
    fitted = fitted_ratios(docs, read(spark, tables, "labels"))
    whole = docs.select(F.struct(*docs.columns).alias("document"), "text")
    return judge_quality(whole, **fitted, id_col="document").where("kept").select("document.*")


def keep_one_of_each(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """Keep the first row of every group of near duplicates.

    Rows are told apart by a number of their own, as ids may repeat or be null.
    The number is stored, so that it stays the same for every reader.
    """
    rows = store(docs.select(F.monotonically_increasing_id().alias("row"), "text",
                             F.struct(*docs.columns).alias("document")), "numbered")
    first = near_duplicates(rows, id_col="row").where("doc_id = component_id")
    return rows.join(first.select(F.col("doc_id").alias("row")), "row", "left_semi").select("document.*")


def drop_leaks(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """Drop documents that contain a benchmark item."""
    found = with_benchmark_matches(_set_aside(docs), read(spark, tables, "benchmark"))
    return _restored(found.where(F.size("matches") == 0), docs.columns)


def mask_personal_data(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """Replace personal data by its kind, and count the characters anew."""
    found = with_personal_data(_set_aside(docs))
    kept = _restored(found.withColumn("text", masked(F.col("text"), F.col("spans"))), docs.columns)
    if "n_chars" in docs.columns:
        kept = kept.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType))
    return kept


def pack_sequences(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """Pack the documents' token ids into training sequences."""
    return pack(docs, tokenizer_json())


STAGES = [
    ("quality", keep_good),
    ("near_duplicates", keep_one_of_each),
    ("decontamination", drop_leaks),
    ("personal_data", mask_personal_data),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, tables: str) -> DataFrame:
    """Take the documents of a folder of tables through all stages."""
    docs = read(spark, tables, "documents")
    for name, stage in STAGES:
        docs = store(stage(spark, docs, tables), name)
    return docs
