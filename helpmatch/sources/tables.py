"""Typed access to the service's tables.

A :class:`TableSet` hands out one lazily read DataFrame per table name. Every
DataFrame is cast to the declared schema, so the jobs see the same types
whatever wrote the files; when the stored types already match, the casts fold
away and column pruning and filter pushdown reach the Parquet scan unchanged.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from helpmatch.schema import SCHEMAS


def conform(df: DataFrame, name: str, strict: bool = False) -> DataFrame:
    """Select the declared columns of table ``name`` in order, cast to their types.

    Missing columns are NULL, or an error if ``strict``.
    """
    schema = SCHEMAS[name]
    present = set(df.columns)
    if missing := [f.name for f in schema.fields if strict and f.name not in present]:
        raise ValueError(f"{name}: missing columns {missing}")
    cols = []
    for field in schema.fields:
        if field.name in present:
            cols.append(F.col(field.name).cast(field.dataType).alias(field.name))
        else:
            cols.append(F.lit(None).cast(field.dataType).alias(field.name))
    return df.select(*cols)


def read_table(spark: SparkSession, root: str, name: str, fmt: str = "parquet") -> DataFrame:
    """Read table ``name`` stored as ``<root>/<name>.<fmt>``; a missing column is an error."""
    path = f"{root.rstrip('/')}/{name}.{fmt}"
    reader = spark.read.option("header", "true") if fmt == "csv" else spark.read
    return conform(reader.format(fmt).load(path), name, strict=True)


class TableSet:
    """The service's tables, read on first use.

    Build one from a folder with :func:`read_tables`, or from DataFrames with
    :meth:`from_frames` (tests, or tables derived by an earlier job).
    """

    def __init__(self, spark: SparkSession, root: str | None = None, fmt: str = "parquet",
                 frames: Mapping[str, DataFrame] | None = None):
        self.spark = spark
        self.root = root
        self.fmt = fmt
        self._frames: dict[str, DataFrame] = dict(frames or {})

    @classmethod
    def from_frames(cls, spark: SparkSession, frames: Mapping[str, DataFrame]) -> "TableSet":
        return cls(spark, frames={k: conform(v, k) for k, v in frames.items()})

    def table(self, name: str) -> DataFrame:
        if name not in self._frames:
            if self.root is None:
                raise KeyError(f"table {name!r} was not given")
            self._frames[name] = read_table(self.spark, self.root, name, self.fmt)
        return self._frames[name]

    def replace(self, **frames: DataFrame) -> "TableSet":
        """A copy in which the named tables are replaced by new DataFrames."""
        out = TableSet(self.spark, self.root, self.fmt, self._frames)
        for name, df in frames.items():
            out._frames[name] = conform(df, name)
        return out

    city = property(lambda self: self.table("city"))
    volunteer = property(lambda self: self.table("volunteer"))
    help_request = property(lambda self: self.table("help_request"))
    request_skill = property(lambda self: self.table("request_skill"))
    request_location = property(lambda self: self.table("request_location"))
    volunteer_range = property(lambda self: self.table("volunteer_range"))
    skill_assignment = property(lambda self: self.table("skill_assignment"))
    interest_assignment = property(lambda self: self.table("interest_assignment"))
    volunteer_application = property(lambda self: self.table("volunteer_application"))
    volunteer_assignment = property(lambda self: self.table("volunteer_assignment"))
    need_change = property(lambda self: self.table("need_change"))
    signup = property(lambda self: self.table("signup"))


def read_tables(spark: SparkSession, root: str, fmt: str = "parquet") -> TableSet:
    """All tables stored under ``root`` as ``<name>.<fmt>``."""
    return TableSet(spark, root, fmt)
