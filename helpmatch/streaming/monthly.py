"""Monthly counts of valid applications, kept current as applications arrive.

A streaming aggregate keeps one count per month in the state store; rows
arriving late or out of time order still land in their month, because there
is no watermark to drop them and the state is only 13 rows. Progress and
state live in the checkpoint, so a restarted query resumes where it stopped
and never counts a file twice. Each micro-batch stores the complete table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from helpmatch.streaming.common import stored_batches, stream_table, write_batch_version


def monthly_counts(applications: DataFrame) -> DataFrame:
    return (applications.where(F.col("is_valid") == F.lit(True))
            .groupBy(F.month("modified").alias("month"))
            .agg(F.count(F.lit(1)).alias("amount_of_applications")))


def latest_table(stored: DataFrame) -> DataFrame:
    """The table of the last of several batches, each of which stored all months."""
    latest = stored.agg(F.max("batch_id")).scalar()
    return stored.where(F.col("batch_id") == latest).select("month", "amount_of_applications")


def start_monthly_applications(spark: SparkSession, source: str, checkpoint: str, sink: str,
                               available_now: bool = True,
                               max_files_per_trigger: int | None = None) -> StreamingQuery:
    """Start the stream from ``source`` into ``sink`` with progress in ``checkpoint``."""
    counts = monthly_counts(stream_table(spark, source, "volunteer_application",
                                         max_files_per_trigger))
    writer = (counts.writeStream.outputMode("complete")
              .option("checkpointLocation", checkpoint)
              .foreachBatch(lambda df, batch_id: write_batch_version(
                  df, sink, batch_id, latest_table)))
    writer = writer.trigger(availableNow=True) if available_now else writer
    return writer.start()


def current_monthly_applications(spark: SparkSession, sink: str) -> DataFrame:
    """The latest complete table the stream has stored."""
    return latest_table(stored_batches(spark, sink))
