"""Copies of the volunteer data that can be joined and counted, but name nobody."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from helpmatch.sources.tables import TableSet

_BLOCK = 64  # bytes of a SHA-256 block

LINKED_TABLES = ("volunteer_application", "volunteer_range", "skill_assignment",
                 "interest_assignment", "volunteer_assignment")


def pseudonym(spark: SparkSession, code: Column, secret: str) -> Column:
    """HMAC-SHA-256 of ``code`` under ``secret``, as lowercase hex; NULL for NULL.

    The keys reach the query as a one-row table, because literals would show up
    in query plans and event logs.
    """
    if not secret:
        raise ValueError("a secret is needed: without one, pseudonyms can be found by trying all codes")
    key = secret.encode()
    if len(key) > _BLOCK:
        raise ValueError(f"the secret is longer than {_BLOCK} bytes")
    key = key.ljust(_BLOCK, b"\0")
    keys = spark.createDataFrame(
        [(bytearray(b ^ 0x36 for b in key), bytearray(b ^ 0x5C for b in key))],
        "inner_key binary, outer_key binary")
    inner = F.sha2(F.concat(keys.select("inner_key").scalar(), code.cast("binary")), 256)
    return F.sha2(F.concat(keys.select("outer_key").scalar(), F.unhex(inner)), 256)


@dataclass
class PseudonymisedTables:
    """Where the copies are, and applications with what is known of each applicant."""

    path: str
    applications: DataFrame


def pseudonymise_tables(t: TableSet, out_dir: str, secret: str) -> PseudonymisedTables:
    """Write copies of the six tables on volunteers under ``out_dir``, with ``person`` for the code.

    Equal codes get equal pseudonyms in all tables and in every run with the
    same secret. Names, e-mail and street addresses are left out and birthdates
    shrink to ``birth_year``. Every row stays.
    """
    spark = t.spark

    def stored(df: DataFrame, name: str) -> DataFrame:
        df.write.mode("errorifexists").parquet(f"{out_dir}/{name}")
        return spark.read.schema(df.schema).parquet(f"{out_dir}/{name}")

    people = stored(t.volunteer.select(
        pseudonym(spark, F.col("id"), secret).alias("person"),
        F.year("birthdate").alias("birth_year"), "city_id", "travel_readiness"), "volunteer")
    copies = {}
    for name in LINKED_TABLES:
        rows = t.table(name)
        copies[name] = stored(rows.select(*[
            pseudonym(spark, F.col(c), secret).alias("person") if c == "volunteer_id" else F.col(c)
            for c in rows.columns]), name)
    applications = copies["volunteer_application"].join(people, "person", "left").select(
        "id", "request_id", "person", "modified", "is_valid", "birth_year", "city_id",
        "travel_readiness")
    return PseudonymisedTables(out_dir, applications)
