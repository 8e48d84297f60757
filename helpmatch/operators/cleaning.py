"""Repairing the tables that link volunteers, requests, skills and cities.

Rows that point at nothing go to quarantine, spellings of one skill become one,
and rows stored more than once are kept once. The inputs stay as they are.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from helpmatch.operators.quality import fold_name
from helpmatch.sources.tables import TableSet

# The table that each id column of a link table points at.
ENTITIES = {"request_id": "help_request", "volunteer_id": "volunteer", "city_id": "city"}

# Link tables, with the column that names a skill or interest where they have one.
LINK_TABLES = {"request_skill": "skill_name", "skill_assignment": "skill_name",
               "interest_assignment": "interest_name", "request_location": None,
               "volunteer_range": None, "volunteer_application": None, "volunteer_assignment": None}


def with_dangling_reason(t: TableSet, name: str) -> DataFrame:
    """Link table ``name`` with ``reason``: its first id that does not exist, or NULL."""
    rows = t.table(name)
    columns = rows.columns
    ids = [c for c in ENTITIES if c in columns]
    for column in ids:
        known = t.table(ENTITIES[column]).select(
            F.col("id").alias(column), F.lit(True).alias(f"_known_{column}")).distinct()
        rows = rows.join(known, column, "left")
    reason = F.coalesce(*[F.when(F.col(f"_known_{c}").isNull(), F.lit(f"unknown {c}")) for c in ids])
    return rows.select(*columns, reason.alias("reason"))


def common_spellings(names: DataFrame) -> DataFrame:
    """Add to (table_name, name, n) the ``spelling`` that most rows with the same folded name hold.

    Ties go to the lowest spelling by code point.
    """
    votes = names.groupBy("name").agg(F.sum("n").alias("n"))
    best = (votes.groupBy(fold_name(F.col("name")).alias("folded"))
            .agg(F.min(F.struct((-F.col("n")).alias("n"), "name"))["name"].alias("spelling")))
    return (names.withColumn("folded", fold_name(F.col("name"))).join(best, "folded")
            .select("table_name", "name", "n", "spelling"))


@dataclass
class CleanedTables:
    """Where the cleaned tables are, the tables themselves, and one row of counts for each."""

    path: str
    tables: TableSet
    counts: DataFrame


def clean_link_tables(t: TableSet, out_dir: str) -> CleanedTables:
    """Write repaired copies of the seven link tables under ``out_dir``.

    Rows whose request, volunteer or city does not exist are written to
    ``quarantine/<table>`` with the reason. Among the others, skill and interest
    names that differ only in case or surrounding spaces get their commonest
    spelling, and rows equal in every column are kept once. Cleaning the result
    again changes nothing.

    ``counts`` has, per table, the rows read, quarantined, respelled (before
    repeats are dropped), dropped as repeats, and written.
    """
    spark = t.spark

    def stored(df: DataFrame, path: str) -> DataFrame:
        df.write.mode("errorifexists").parquet(f"{out_dir}/{path}")
        return spark.read.schema(df.schema).parquet(f"{out_dir}/{path}")

    checked = {name: stored(with_dangling_reason(t, name), f"checked/{name}") for name in LINK_TABLES}
    kept = {name: rows.where("reason is null").drop("reason") for name, rows in checked.items()}
    for name, rows in checked.items():
        stored(rows.where("reason is not null"), f"quarantine/{name}")

    names = reduce(DataFrame.unionByName, [
        kept[name].groupBy(F.lit(name).alias("table_name"), F.col(column).alias("name"))
        .agg(F.count("*").alias("n")) for name, column in LINK_TABLES.items() if column])
    spellings = stored(common_spellings(names), "spellings")
    changed = spellings.where("name != spelling")

    cleaned = {}
    for name, column in LINK_TABLES.items():
        rows = kept[name]
        if column:
            new = changed.where(F.col("table_name") == name).select(F.col("name").alias(column), "spelling")
            rows = (rows.join(new, column, "left")
                    .withColumn(column, F.coalesce("spelling", column)).select(rows.columns))
        cleaned[name] = stored(rows.distinct(), name)

    none = F.lit(0).cast("bigint")

    def count(df: DataFrame, name: str | None = None, **counts) -> DataFrame:
        return df.select(
            F.lit(name).alias("table_name") if name else F.col("table_name"),
            *[counts.get(c, none).alias(c) for c in ("read", "quarantined", "respelled", "written")])

    # A row of zeros for each table, so that empty ones are reported too.
    parts = [count(spark.createDataFrame([(n,) for n in LINK_TABLES], "table_name string")),
             count(changed, respelled=F.col("n"))]
    for name in LINK_TABLES:
        parts.append(count(checked[name].agg(F.count("*").alias("r"), F.count("reason").alias("q")),
                           name, read=F.col("r"), quarantined=F.col("q")))
        parts.append(count(cleaned[name].agg(F.count("*").alias("w")), name, written=F.col("w")))
    sums = reduce(DataFrame.unionByName, parts).groupBy("table_name").agg(
        *[F.sum(c).alias(c) for c in ("read", "quarantined", "respelled", "written")])
    counts = sums.select(
        "table_name", F.col("read").alias("rows_read"), "quarantined", "respelled",
        (F.col("read") - F.col("quarantined") - F.col("written")).alias("repeated"),
        F.col("written").alias("rows_written"))
    return CleanedTables(out_dir, t.replace(**cleaned), counts)
