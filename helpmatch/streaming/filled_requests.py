"""When each request reached its wanted head count, from the stream of applications.

Each micro-batch stores the earliest valid application of every volunteer to
every request in it. The earliest of these is the same however the stream was
cut, ordered or replayed, so the stream itself needs no state.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from helpmatch.streaming.common import stored_batches, stream_table, write_batch_version


def first_applications(applications: DataFrame) -> DataFrame:
    """(request_id, volunteer_id, modified): each volunteer's earliest valid application."""
    return (applications.where("is_valid and modified is not null")
            .groupBy("request_id", "volunteer_id").agg(F.min("modified").alias("modified")))


def earliest(first: DataFrame) -> DataFrame:
    """The first applications of several batches as if they had been one batch."""
    return first.groupBy("request_id", "volunteer_id").agg(F.min("modified").alias("modified"))


def start_first_applications(spark: SparkSession, source: str, checkpoint: str, sink: str,
                             available_now: bool = True,
                             max_files_per_trigger: int | None = None) -> StreamingQuery:
    """Start the stream from ``source`` into ``sink`` with progress in ``checkpoint``."""
    writer = (stream_table(spark, source, "volunteer_application", max_files_per_trigger)
              .writeStream.option("checkpointLocation", checkpoint)
              .foreachBatch(lambda df, batch_id: write_batch_version(
                  first_applications(df), sink, batch_id, earliest)))
    writer = writer.trigger(availableNow=True) if available_now else writer
    return writer.start()


def _reaching(counts: DataFrame, time: str) -> DataFrame:
    """Of rows (request_id, ``time``, n, wanted), the one in which each request gets ``wanted``.

    ``wanted`` becomes what was still wanted when that row began.
    """
    so_far = F.sum("n").over(Window.partitionBy("request_id").orderBy(time))
    return (counts.withColumn("so_far", so_far)
            .where("so_far >= wanted and so_far - n < wanted")
            .withColumn("wanted", F.col("wanted") - F.col("so_far") + F.col("n")))


def filled_requests(help_request: DataFrame, first: DataFrame) -> DataFrame:
    """(request_id, filled_at, days_left) of the requests with as many volunteers as they want.

    ``days_left`` is negative if the deadline had passed, and NULL without one.
    The day is found from counts per day and the time from counts within that
    day, so a campaign's applicants are never sorted in one task.
    """
    wanted = help_request.where("number_of_volunteers >= 1").select(
        F.col("id").alias("request_id"), F.col("number_of_volunteers").alias("wanted"))
    first = first.withColumn("day", F.to_date("modified"))
    days = _reaching(first.groupBy("request_id", "day").agg(F.count("*").alias("n"))
                     .join(wanted, "request_id"), "day").select("request_id", "day", "wanted")
    times = _reaching(first.groupBy("request_id", "day", "modified").agg(F.count("*").alias("n"))
                      .join(days, ["request_id", "day"]), "modified")
    deadlines = help_request.select(F.col("id").alias("request_id"), "register_by_date")
    return times.join(deadlines, "request_id").select(
        "request_id", F.col("modified").alias("filled_at"),
        F.datediff("register_by_date", "day").alias("days_left"))


def current_filled_requests(spark: SparkSession, help_request: DataFrame, sink: str) -> DataFrame:
    """The filled requests, by all applications that the stream has stored."""
    return filled_requests(help_request, earliest(stored_batches(spark, sink)))


FILLED_REQUESTS_SQL = """
WITH first AS (SELECT request_id, volunteer_id, min(modified) AS modified FROM volunteer_application
               WHERE is_valid AND modified IS NOT NULL GROUP BY ALL),
placed AS (SELECT *, row_number() OVER (PARTITION BY request_id ORDER BY modified) AS place FROM first)
SELECT r.id, modified, date_diff('day', CAST(modified AS DATE), register_by_date)
FROM help_request r JOIN placed ON r.id = request_id AND place = number_of_volunteers
"""
