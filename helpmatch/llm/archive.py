"""A content-addressed archive of web pages, kept as WARC records.

Payloads are stored once, under their SHA-256 digest. The exact headers of
every record are a table of their own, and a join of the two gives back the
original records. Both tables are Parquet, so any store that Spark writes to
will do. Of records with equal payloads, the one with the smallest page id is
a response and the others are revisits that refer to it.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from helpmatch.llm.text import read
from helpmatch.session import fresh_dir

_DIGITS, _BASE32 = "0123456789ABCDEFGHIJKLMNOPQRSTUV", "ABCDEFGHIJKLMNOPQRSTUVWXYZ234567"


def sha1_base32(data: Column) -> Column:
    """The SHA-1 of ``data`` in upper-case base32, as WARC headers write it."""
    digest = F.sha1(data)
    parts = [F.lpad(F.conv(F.substring(digest, i, 5), 16, 32), 4, "0") for i in range(1, 41, 5)]
    return F.translate(F.concat(*parts), _DIGITS, _BASE32)


def _record_id(page_id: Column) -> Column:
    return F.concat(F.lit("<urn:page:"), F.coalesce(page_id.cast("string"), F.lit("none")),
                    F.lit(">"))


def _headers(date: str) -> Column:
    """The WARC header block of a record, with the blank line that ends it."""
    # White space in an address would end or split the header line.
    address = F.regexp_replace(F.coalesce("url", F.lit("urn:none")), r"\s", "%20")
    revisit = F.col("page_id") != F.col("first_id")
    return F.concat_ws(
        "\r\n",
        F.lit("WARC/1.1"),
        F.when(revisit, F.lit("WARC-Type: revisit")).otherwise(F.lit("WARC-Type: response")),
        F.concat(F.lit("WARC-Record-ID: "), _record_id(F.col("page_id"))),
        F.concat(F.lit("WARC-Target-URI: "), address),
        F.lit(f"WARC-Date: {date}"),
        F.concat(F.lit("WARC-Payload-Digest: sha1:"), F.col("sha1")),
        F.when(revisit, F.concat(F.lit("WARC-Refers-To: "), _record_id(F.col("first_id")))),
        F.when(revisit, F.lit(
            "WARC-Profile: http://netpreserve.org/warc/1.1/revisit/identical-payload-digest")),
        F.lit("Content-Type: text/html; charset=utf-8"),
        F.concat(F.lit("Content-Length: "),
                 F.when(revisit, F.lit(0)).otherwise(F.col("n_bytes")).cast("string")),
        F.lit("\r\n"))


def write_archive(pages: DataFrame, path: str, date: str = "1970-01-01T00:00:00Z") -> None:
    """Write ``page_id``, ``url`` and ``html`` of every page to a new archive at ``path``.

    ``date`` is the records' capture time. A null page is an empty payload.
    Repeated rows each get a record of their own. Records without a page id are
    responses. Other columns are ignored; an empty table gives an empty archive.
    """
    payload = F.coalesce(F.col("html").cast("string"), F.lit("")).cast("binary")
    pages = pages.select(F.col("page_id").cast("bigint"), F.col("url").cast("string"),
                         payload.alias("payload"))
    keyed = pages.withColumn("sha256", F.sha2("payload", 256))
    # One payload per digest leaves each task, however often it occurs. A digest is
    # verified: all payloads under it must also agree in length and in a second digest.
    (keyed.groupBy("sha256")
     .agg(F.min("page_id").alias("first_id"), F.first("payload").alias("payload"),
          F.min(F.struct(F.length("payload"), F.crc32("payload"))).alias("low"),
          F.max(F.struct(F.length("payload"), F.crc32("payload"))).alias("high"))
     .withColumn("payload", F.when(F.col("low") == F.col("high"), F.col("payload")).otherwise(
         F.raise_error(F.concat(F.lit("different payloads under digest "), "sha256"))
         .cast("binary")))
     .select("sha256", "first_id", "payload").write.parquet(f"{path}/payloads"))
    holders = pages.sparkSession.read.parquet(f"{path}/payloads").select("sha256", "first_id")
    (keyed.select("page_id", "url", "sha256", sha1_base32(F.col("payload")).alias("sha1"),
                  F.length("payload").alias("n_bytes"))
     .join(holders, "sha256")
     .select("sha256", _headers(date).alias("headers"))
     .write.parquet(f"{path}/records"))


def read_archive(spark: SparkSession, path: str) -> DataFrame:
    """The archive's records: ``headers``, ``payload`` and the fields read from the headers.

    Stored payloads are checked against their digest; a damaged one fails the
    read. ``record`` holds the bytes that the record has in a WARC file.
    """
    payloads = spark.read.parquet(f"{path}/payloads").select(
        "sha256", F.when(F.sha2("payload", 256) == F.col("sha256"), F.col("payload")).otherwise(
            F.raise_error(F.concat(F.lit("damaged payload "), "sha256")).cast("binary"))
        .alias("payload")).withColumn("payload_bytes", F.length("payload").cast("bigint"))

    def field(name: str, pattern: str = r"([^\r]*)") -> Column:
        return F.regexp_extract("headers", rf"\r\n{name}: {pattern}\r\n", 1)

    page = r"<urn:page:(-?[0-9]+)>"
    kind = field("WARC-Type")
    body = F.when(kind == "revisit", F.lit(b"")).otherwise(F.col("payload"))
    return spark.read.parquet(f"{path}/records").join(payloads, "sha256").select(
        F.nullif(field("WARC-Record-ID", page), F.lit("")).cast("bigint").alias("page_id"),
        "payload_bytes", field("WARC-Payload-Digest", r"sha1:(\w+)").alias("payload_digest"),
        kind.alias("record_type"),
        F.nullif(field("WARC-Refers-To", page), F.lit("")).cast("bigint").alias("refers_to"),
        "headers", "payload",
        F.concat(F.col("headers").cast("binary"), body, F.lit(b"\r\n\r\n")).alias("record"))


def archived_pages(spark: SparkSession, tables: str) -> DataFrame:
    """Archive every page, then list the records as the archive gives them back."""
    path = fresh_dir(spark, "archive")
    write_archive(read(spark, tables, "pages"), path)
    return read_archive(spark, path).select(
        "page_id", "payload_bytes", "payload_digest", "record_type", "refers_to")
