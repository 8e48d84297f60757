"""Sources and sinks shared by the streaming jobs."""

from __future__ import annotations

import time
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from helpmatch.schema import SCHEMAS

BATCHES_PER_GENERATION = 32
_LOG = "_attempts"
_LOG_SCHEMA = "batch_id int, attempt string"


def stream_table(spark: SparkSession, path: str, name: str,
                 max_files_per_trigger: int | None = None) -> DataFrame:
    """Read table ``name`` as a stream of the Parquet files under ``path``.

    ``path`` is a folder that new files are added to, or a single file (read
    through a one-file glob on its folder).
    """
    reader = spark.readStream.schema(SCHEMAS[name])
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    if path.endswith(".parquet"):
        folder, _, base = path.rstrip("/").rpartition("/")
        reader = reader.option("basePath", folder)
        path = f"{folder}/{base[:-1]}[{base[-1]}]"
    return reader.parquet(path)


def _generations(spark: SparkSession, sink: str) -> list[int]:
    """Numbers of the sink's published generations, from the names of its folders alone."""
    root = spark._jvm.org.apache.hadoop.fs.Path(sink)
    files = root.getFileSystem(spark._jsc.hadoopConfiguration())
    if not files.exists(root):
        return []
    names = [status.getPath().getName() for status in files.listStatus(root)]
    return sorted(int(name[1:]) for name in names if name.startswith("g") and files.exists(
        spark._jvm.org.apache.hadoop.fs.Path(f"{sink}/{name}/{_LOG}/_SUCCESS")))


def write_batch_version(df: DataFrame, sink: str, batch_id: int,
                        merge: Callable[[DataFrame], DataFrame] | None = None) -> None:
    """Store one micro-batch's output as a new attempt of batch ``batch_id`` in ``sink``.

    A batch replayed after a failure is written again beside the earlier
    attempt rather than over it: nothing in the sink is ever deleted, and
    :func:`stored_batches` reads only the latest attempt of each batch, so a
    restart never stores a batch twice.

    Every ``BATCHES_PER_GENERATION`` batches a new generation begins. Its first batch
    takes along what ``merge`` makes of all stored rows, as batch -1, so readers need the
    last generation alone, however long the stream has run. ``merge`` returns
    the columns of ``df``. Without it, all batches make one generation.
    """
    spark = df.sparkSession
    generation = batch_id // BATCHES_PER_GENERATION if merge else 0
    folder, attempt = f"{sink}/g{generation}", f"a{time.time_ns():020d}"
    entries = [(batch_id, attempt)]
    df.write.mode("errorifexists").parquet(f"{folder}/batch_id={batch_id}/attempt={attempt}")
    known = _generations(spark, sink) if merge else []
    if known and generation not in known:
        entries.append((-1, attempt))
        merge(stored_batches(spark, sink)).select(df.columns).write.mode("errorifexists").parquet(
            f"{folder}/batch_id=-1/attempt={attempt}")
    # Logged once it is whole: readers never see an attempt that died halfway.
    spark.createDataFrame(entries, _LOG_SCHEMA).coalesce(1).write.mode("append").parquet(f"{folder}/{_LOG}")


def stored_batches(spark: SparkSession, sink: str) -> DataFrame:
    """What ``sink`` holds: the latest whole attempt of each batch of the last generation, with its ``batch_id``."""
    folder = f"{sink}/g{_generations(spark, sink)[-1]}"
    stored = spark.read.parquet(folder)
    latest = (spark.read.schema(_LOG_SCHEMA).parquet(f"{folder}/{_LOG}")
              .groupBy("batch_id").agg(F.max("attempt").alias("attempt")))
    return stored.join(latest, ["batch_id", "attempt"], "left_semi").drop("attempt")
