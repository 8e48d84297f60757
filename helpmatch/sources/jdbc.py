"""Reading a table from a relational database in parallel slices.

Spark issues one query per slice of a numeric column. The first slice also
takes values below the lower bound and NULLs, the last values above the upper
bound, so every row is read exactly once whatever bounds are given; the
bounds only decide how evenly the work spreads.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from helpmatch.sources.tables import conform


def read_jdbc_table(spark: SparkSession, url: str, table: str, column: str,
                    lower_bound: int, upper_bound: int, num_partitions: int,
                    properties: dict[str, str] | None = None) -> DataFrame:
    """Read ``table`` over JDBC in ``num_partitions`` slices of ``column``.

    Timestamps without zone come back as TIMESTAMP_NTZ with their microseconds.
    """
    reader = (spark.read.format("jdbc")
              .option("url", url)
              .option("dbtable", table)
              .option("partitionColumn", column)
              .option("lowerBound", str(lower_bound))
              .option("upperBound", str(upper_bound))
              .option("numPartitions", str(num_partitions))
              .option("preferTimestampNTZ", "true"))
    for key, value in (properties or {}).items():
        reader = reader.option(key, value)
    return reader.load()


def read_applications_jdbc(spark: SparkSession, url: str, table: str, lower_bound: int,
                           upper_bound: int, num_partitions: int,
                           properties: dict[str, str] | None = None) -> DataFrame:
    """The application table read over JDBC in slices of ``id``, typed as declared."""
    raw = read_jdbc_table(spark, url, table, "id", lower_bound, upper_bound, num_partitions,
                          properties)
    lower = {c.lower(): c for c in raw.columns}
    renamed = raw.select(*[raw[lower[c]].alias(c) for c in
                           ("id", "request_id", "volunteer_id", "modified", "is_valid")])
    return conform(renamed, "volunteer_application")
