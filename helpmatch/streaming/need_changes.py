"""Request head counts kept current from a streaming change feed.

The stream keeps UPDATE events of existing (request, skill) keys, drops
redelivered copies by ``seq`` and sums ``new - old`` per request in the state
store. Each micro-batch stores, for the requests whose sum changed, the new
head count (stored value plus the running sum; NULL once an image is NULL).
The current table is the original one overlaid with each request's latest
stored value.

No watermark is used: events may arrive hours out of ``ts`` order and none
may be lost, so the de-duplication state holds every counted ``seq``. The
state store keeps it on disk through the checkpoint, and filtering to
counting events first keeps it to the events that matter.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from helpmatch.operators.changes import apply_deltas, head_count_deltas
from helpmatch.streaming.common import stored_batches, stream_table, write_batch_version


def head_count_updates(changes: DataFrame, request_skill: DataFrame) -> DataFrame:
    """Streaming (request_id, delta, unknown) from a change stream."""
    keys = request_skill.select("request_id", "skill_name").distinct()
    counting = (changes.where(F.col("op") == "UPDATE")
                .join(keys, ["request_id", "skill_name"])
                .dropDuplicates(["seq"]))
    return head_count_deltas(counting)


def latest_head_counts(stored: DataFrame) -> DataFrame:
    """(id, number_of_volunteers): of several batches, each request's last value."""
    return stored.groupBy("id").agg(F.max_by("number_of_volunteers", "batch_id").alias("number_of_volunteers"))


def start_head_counts(spark: SparkSession, source: str, help_request: DataFrame,
                      request_skill: DataFrame, checkpoint: str, sink: str,
                      available_now: bool = True,
                      max_files_per_trigger: int | None = None) -> StreamingQuery:
    """Start the head-count stream; changed head counts go to ``sink`` per micro-batch."""
    deltas = head_count_updates(
        stream_table(spark, source, "need_change", max_files_per_trigger), request_skill)
    base = help_request.select("id", "number_of_volunteers")

    def store(batch: DataFrame, batch_id: int) -> None:
        changed = apply_deltas(base.join(batch.select(F.col("request_id").alias("id")), "id",
                                         "left_semi"), batch)
        write_batch_version(
            changed.select("id", "number_of_volunteers"), sink, batch_id, latest_head_counts)

    writer = (deltas.writeStream.outputMode("update")
              .option("checkpointLocation", checkpoint)
              .foreachBatch(store))
    writer = writer.trigger(availableNow=True) if available_now else writer
    return writer.start()


def current_head_counts(spark: SparkSession, help_request: DataFrame, sink: str) -> DataFrame:
    """(id, number_of_volunteers): originals overlaid with the latest stored values."""
    latest = latest_head_counts(stored_batches(spark, sink)).select(
        "id", F.col("number_of_volunteers").alias("latest"), F.lit(True).alias("stored"))
    joined = help_request.select("id", "number_of_volunteers").join(latest, "id", "left")
    value = F.when(F.col("stored"), F.col("latest")).otherwise(F.col("number_of_volunteers"))
    return joined.select("id", value.alias("number_of_volunteers"))
