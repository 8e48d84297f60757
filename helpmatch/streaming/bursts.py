"""Bursts of applications to a request, from the stream of applications.

A burst is a run of applications to one request in which each follows the last
within a set gap. Applications may arrive weeks late and lengthen a burst or join
two, so no burst is ever final and none is kept as state. Each micro-batch stores
counts per request and slot of time instead. A slot is as wide as the gap, so all
of its applications belong together, however the stream was cut or ordered; bursts
are put together from the slots when they are read.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from helpmatch.streaming.common import stored_batches, stream_table, write_batch_version

GAP = dt.timedelta(hours=2)
_KEY = ["request_id", "slot"]


def microseconds(time: str | Column) -> Column:
    """Microseconds since 1970 of a timestamp without a zone, whatever the session's zone."""
    whole = F.datediff(time, F.lit("1970-01-01").cast("date")).cast("bigint") * 86_400 + F.hour(
        time) * 3_600 + F.minute(time) * 60
    return whole * 1_000_000 + (F.extract(F.lit("SECOND"), time) * 1_000_000).cast("bigint")


def slots(applications: DataFrame, gap: dt.timedelta = GAP) -> DataFrame:
    """(request_id, slot, first, last, n): applications with a time, counted per slot of width ``gap``."""
    width = gap // dt.timedelta(microseconds=1)
    return (applications.where("modified is not null")
            .withColumn("slot", F.floor(microseconds("modified") / width))
            .groupBy(*_KEY).agg(F.min("modified").alias("first"), F.max("modified").alias("last"),
                                F.count("*").alias("n")))


def merged_slots(counts: DataFrame) -> DataFrame:
    """Slots of several batches as if they had been one batch."""
    return counts.groupBy(*_KEY).agg(F.min("first").alias("first"), F.max("last").alias("last"),
                                     F.sum("n").alias("n"))


def bursts(counts: DataFrame, gap: dt.timedelta = GAP, min_applications: int = 10) -> DataFrame:
    """(request_id, burst_start, burst_end, applications) of runs of at least ``min_applications``.

    A window sorts one row per slot of a request, whose number the calendar limits.
    """
    order = Window.partitionBy("request_id").orderBy("slot")
    pause = microseconds("first") - F.lag(microseconds("last")).over(order)
    apart = F.coalesce(pause >= gap // dt.timedelta(microseconds=1), F.lit(False)).cast("int")
    return (counts.withColumn("apart", apart).withColumn("burst", F.sum("apart").over(order))
            .groupBy("request_id", "burst").agg(
                F.min("first").alias("burst_start"), F.max("last").alias("burst_end"),
                F.sum("n").alias("applications"))
            .where(F.col("applications") >= min_applications).drop("burst"))


def start_slots(spark: SparkSession, source: str, checkpoint: str, sink: str, gap: dt.timedelta = GAP,
                available_now: bool = True, max_files_per_trigger: int | None = None) -> StreamingQuery:
    """Start the stream from ``source`` into ``sink`` with progress in ``checkpoint``."""
    writer = (stream_table(spark, source, "volunteer_application", max_files_per_trigger)
              .writeStream.option("checkpointLocation", checkpoint)
              .foreachBatch(lambda df, batch_id: write_batch_version(
                  slots(df, gap), sink, batch_id, merged_slots)))
    writer = writer.trigger(availableNow=True) if available_now else writer
    return writer.start()


def current_bursts(spark: SparkSession, sink: str, gap: dt.timedelta = GAP,
                   min_applications: int = 10) -> DataFrame:
    """The bursts in all applications that the stream has stored; ``gap`` must be the stream's."""
    return bursts(merged_slots(stored_batches(spark, sink)), gap, min_applications)


APPLICATION_BURSTS_SQL = """
WITH timed AS (
    SELECT request_id, modified, CASE WHEN modified - lag(modified) OVER later < INTERVAL 2 HOUR
                                      THEN 0 ELSE 1 END AS starts
    FROM volunteer_application WHERE modified IS NOT NULL
    WINDOW later AS (PARTITION BY request_id ORDER BY modified)),
numbered AS (SELECT *, sum(starts) OVER (PARTITION BY request_id ORDER BY modified) AS burst FROM timed)
SELECT request_id, min(modified), max(modified), count(*) FROM numbered
GROUP BY request_id, burst HAVING count(*) >= 10
"""
