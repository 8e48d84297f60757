"""Loading raw datasets into typed tables.

Each dataset (Parquet, or CSV with a header) becomes the table of the same
name: cast to the declared schema with ANSI casts, so a value that cannot be
cast fails the load instead of turning into NULL, and so does a CSV row with more
or fewer fields than the header; a spreadsheet row-number column is dropped; the table is replaced, schema included. Text is never
trimmed or re-cased, and CSV columns are read as text so ids keep their
leading zeros.

Replacing never deletes: every load writes a new version folder of the
table and then appends it to the warehouse's version log. Readers take the
latest logged version, so a load that fails halfway leaves the previous
version current, and a reader that started earlier keeps a complete table.
"""

from __future__ import annotations

import time
import uuid
from functools import reduce

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from helpmatch.schema import ROW_NUMBER_COLUMNS, SCHEMAS
from helpmatch.sources.tables import TableSet


def _read_raw(spark: SparkSession, source_dir: str, name: str, fmt: str) -> DataFrame:
    path = f"{source_dir.rstrip('/')}/{name}.{fmt}"
    if fmt == "csv":
        # Every column as text: the declared cast decides the type, not inference.
        # Fields may hold line breaks, so a file is read whole by one task: load
        # large datasets from Parquet. A row with a field too many or too few is an error, also
        # where a column is not needed.
        return (spark.read.option("header", "true").option("inferSchema", "false")
                .option("mode", "FAILFAST").option("columnPruning", "false")
                .option("escape", '"').option("multiLine", "true").csv(path))
    return spark.read.format(fmt).load(path)


def _find_raw(spark: SparkSession, source_dir: str, name: str) -> tuple[DataFrame, str] | None:
    """The dataset stored as ``<name>.parquet`` or else ``<name>.csv``, with its format."""
    for fmt in ("parquet", "csv"):
        try:
            return _read_raw(spark, source_dir, name, fmt), fmt
        except AnalysisException as error:
            if error.getCondition() != "PATH_NOT_FOUND":
                raise
    return None


def _cast_column(raw: DataFrame, field: T.StructField):
    col = F.col(f"`{field.name}`")
    source = raw.schema[field.name].dataType
    if isinstance(field.dataType, T.ArrayType) and isinstance(source, T.StringType):
        # A list written to CSV as JSON text.
        cast = F.from_json(col, field.dataType)
    elif source == field.dataType:
        return col.alias(field.name)
    else:
        cast = col.try_cast(field.dataType)
    # Fails whatever the session's ANSI setting is.
    wrong = F.raise_error(F.concat(F.lit(f"{field.name}: cannot be read as "
                                         f"{field.dataType.simpleString()}: "), col.cast("string")))
    return (F.when(col.isNotNull() & cast.isNull(), wrong.cast(field.dataType)).otherwise(cast)
            .alias(field.name))


def typed(raw: DataFrame, name: str) -> DataFrame:
    """``raw`` cast to the declared schema of ``name``, without row-number columns."""
    schema = SCHEMAS[name]
    raw = raw.drop(*[c for c in raw.columns if c in ROW_NUMBER_COLUMNS])
    missing = [f.name for f in schema.fields if f.name not in raw.columns]
    if missing:
        raise ValueError(f"{name}: missing columns {missing}")
    return raw.select(*[_cast_column(raw, f) for f in schema.fields])


VERSION_LOG = "_versions"
_LOG_SCHEMA = "table_name string, version string, path string, format string"


def _write_version(df: DataFrame, root: str, name: str, fmt: str) -> tuple[str, str, str, str]:
    """Write ``df`` to a new version folder of ``name``; the log entry to publish it."""
    stamp = f"{time.time_ns():020d}-{uuid.uuid4().hex[:8]}"
    path = f"{root}/{name}/v{stamp}"
    df.write.mode("errorifexists").format(fmt).save(path)
    return (name, stamp, path, fmt)


def _publish(spark: SparkSession, root: str, entries: list[tuple[str, str, str, str]],
             schemas: dict[str, T.StructType]) -> None:
    """Append the written versions to the log in one write; re-point the session's names."""
    spark.createDataFrame(entries, _LOG_SCHEMA).coalesce(1).write.mode("append").parquet(
        f"{root}/{VERSION_LOG}")
    for name, _, path, fmt in entries:
        spark.read.schema(schemas[name]).format(fmt).load(path).createOrReplaceTempView(name)


def replace_table(df: DataFrame, target_dir: str, name: str, fmt: str = "parquet") -> str:
    """Store ``df`` as the new version of table ``name`` under ``target_dir``.

    The rows go to a new folder ``<target_dir>/<name>/v<stamp>``; once they are
    written the version is appended to the log, and the session's table
    ``name`` (a temporary view) now reads it. Returns the version's path.
    """
    root = target_dir.rstrip("/")
    entry = _write_version(df, root, name, fmt)
    _publish(df.sparkSession, root, [entry], {name: df.schema})
    return entry[2]


def current_table(spark: SparkSession, target_dir: str, name: str) -> DataFrame:
    """The latest stored version of table ``name`` in ``target_dir``."""
    log = spark.read.parquet(f"{target_dir.rstrip('/')}/{VERSION_LOG}")
    latest = (log.where(F.col("table_name") == name)
              .orderBy(F.col("version").desc()).select("path", "format").first())
    if latest is None:
        raise ValueError(f"no table {name!r} has been loaded into {target_dir}")
    return spark.read.format(latest["format"]).load(latest["path"])


def load_tables(spark: SparkSession, source_dir: str, target_dir: str,
                names: tuple[str, ...] | None = None) -> DataFrame:
    """Load every known dataset found in ``source_dir`` as a table in ``target_dir``.

    Datasets are looked up as ``<name>.parquet``, then ``<name>.csv``. Each
    becomes a new version of its table (see :func:`replace_table`); the new
    versions are logged together after the last one is written. Returns
    (table_name, row_count), the rows written per table, read back from the
    written files (a metadata count for Parquet).
    """
    root = target_dir.rstrip("/")
    entries = []
    for name in names or tuple(SCHEMAS):
        if found := _find_raw(spark, source_dir, name):
            entries.append(_write_version(typed(found[0], name), root, name, "parquet"))
    if not entries:
        raise ValueError(f"no known dataset in {source_dir}")
    # Published together once every table is written: a failed load changes nothing.
    _publish(spark, root, entries, SCHEMAS)
    counts = [spark.read.schema(SCHEMAS[name]).parquet(path).groupBy().count()
              .select(F.lit(name).alias("table_name"), F.col("count").alias("row_count"))
              for name, _, path, _ in entries]
    return reduce(DataFrame.unionByName, counts)


def with_found_types(raw: DataFrame) -> DataFrame:
    """Text columns cast to the first type that keeps every value as it is written.

    Whole numbers, dates, times and truth values must read back as the same text,
    so codes with leading zeros stay text. Decimal numbers may lose zeros at the end,
    but no digit. A column without values stays text.
    """

    def keeps(name: str, kind: str):
        text = F.col(f"`{name}`")
        if kind == "double":
            fits = text.rlike(r"^-?(0|[1-9][0-9]*)(\.[0-9]+)?$") & (
                F.length(F.regexp_replace(text, "[^0-9]", "")) <= 15)
        else:
            fits = F.coalesce(text.try_cast(kind).cast("string") == text, F.lit(False))
        return F.coalesce(F.bool_and(F.when(text.isNotNull(), fits)), F.lit(False))

    kinds = ("boolean", "bigint", "double", "date", "timestamp_ntz")
    fits = raw.agg(*[keeps(c, kind).alias(f"{i}_{kind}")
                     for i, c in enumerate(raw.columns) for kind in kinds]).first()
    return raw.select(*[
        F.col(f"`{c}`").cast(next((k for k in kinds if fits[f"{i}_{k}"]), "string")).alias(c)
        for i, c in enumerate(raw.columns)])


def load_undeclared_tables(spark: SparkSession, source_dir: str, target_dir: str,
                           names: list[str]) -> DataFrame:
    """Load the named datasets, which have no declared schema, as tables in ``target_dir``.

    Parquet columns keep their types; those of CSV files are found from all
    values (:func:`with_found_types`). A name without a readable dataset fails
    the load, and nothing is published. Returns a row per column: table_name,
    column_name, position, column_type, row_count and null_count.
    """
    if declared := sorted(set(names) & set(SCHEMAS)):
        raise ValueError(f"{declared} have declared schemas: use load_tables")
    root = target_dir.rstrip("/")
    entries, schemas = [], {}
    for name in names:
        found = _find_raw(spark, source_dir, name)
        if found is None:
            raise ValueError(f"no dataset {name!r} in {source_dir}")
        table = with_found_types(found[0]) if found[1] == "csv" else found[0]
        entries.append(_write_version(table, root, name, "parquet"))
        schemas[name] = table.schema
    _publish(spark, root, entries, schemas)

    def profile(name: str, path: str) -> DataFrame:
        fields = schemas[name].fields
        counts = spark.read.schema(schemas[name]).parquet(path).agg(
            F.count("*").alias("rows"),
            *[F.count(F.col(f"`{f.name}`")).alias(f"_{i}") for i, f in enumerate(fields)])
        columns = F.array(*[F.struct(
            F.lit(name).alias("table_name"), F.lit(f.name).alias("column_name"),
            F.lit(i + 1).alias("position"), F.lit(f.dataType.simpleString().upper()).alias("column_type"),
            F.col("rows").alias("row_count"), (F.col("rows") - F.col(f"_{i}")).alias("null_count"))
            for i, f in enumerate(fields)])
        return counts.select(F.inline(columns))

    return reduce(DataFrame.unionByName, [profile(name, path) for name, _, path, _ in entries])


def read_warehouse(spark: SparkSession, target_dir: str) -> TableSet:
    """The latest loaded version of every table in ``target_dir``, for the jobs.

    The version log is reduced to one row per table name (at most one per
    declared table) before it reaches the driver.
    """
    log = spark.read.parquet(f"{target_dir.rstrip('/')}/{VERSION_LOG}")
    latest = (log.groupBy("table_name")
              .agg(F.max_by(F.struct("path", "format"), "version").alias("v"))
              .select("table_name", "v.path", "v.format").collect())
    frames = {r["table_name"]: spark.read.schema(SCHEMAS[r["table_name"]])
              .format(r["format"]).load(r["path"])
              for r in latest if r["table_name"] in SCHEMAS}
    return TableSet.from_frames(spark, frames)
