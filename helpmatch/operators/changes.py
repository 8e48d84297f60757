"""Applying the change feed of skill needs.

The feed holds INSERT, UPDATE and DELETE events on ``request_skill`` with the
``min_need`` before and after. Events are identified by ``seq``; a redelivered
event is an identical copy, so every result here is computed from distinct
events and does not depend on the order, timing or batching of the feed.

* Head counts: each UPDATE of an existing (request, skill) adds
  ``new - old`` to the request's ``number_of_volunteers``, so any surplus a
  coordinator set by hand survives. INSERTs, DELETEs and unknown keys change
  nothing. A NULL image makes the head count unknown (NULL).
* Skill table: the event with the highest ``seq`` per key decides the key's
  current state.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from helpmatch.sources.tables import TableSet


def distinct_events(changes: DataFrame) -> DataFrame:
    """One row per ``seq`` (copies of an event are identical rows)."""
    return changes.dropDuplicates(["seq"])


def counting_updates(changes: DataFrame, request_skill: DataFrame) -> DataFrame:
    """UPDATE events whose key exists in ``request_skill`` (exact text)."""
    keys = request_skill.select("request_id", "skill_name").distinct()
    return (changes.where(F.col("op") == "UPDATE")
            .join(keys, ["request_id", "skill_name"], "left_semi"))


def head_count_deltas(updates: DataFrame) -> DataFrame:
    """(request_id, delta, unknown) from distinct counting UPDATE events."""
    diff = F.col("new_min_need") - F.col("old_min_need")
    return updates.groupBy("request_id").agg(
        F.sum(diff).alias("delta"),
        F.max(diff.isNull().cast("int")).alias("unknown"))


def apply_deltas(help_request: DataFrame, deltas: DataFrame) -> DataFrame:
    """``help_request`` with ``number_of_volunteers`` moved by the deltas."""
    joined = help_request.join(deltas.withColumnRenamed("request_id", "id"), "id", "left")
    moved = (F.when(F.col("delta").isNull() & F.col("unknown").isNull(), F.col("number_of_volunteers"))
             .when(F.col("unknown") == 1, F.lit(None))
             .otherwise(F.col("number_of_volunteers") + F.col("delta")))
    cols = [moved.cast("bigint").alias(c) if c == "number_of_volunteers" else F.col(c)
            for c in help_request.columns]
    return joined.select(*cols)


def requests_after_changes(t: TableSet) -> DataFrame:
    """``help_request`` with head counts kept in step with the feed."""
    updates = counting_updates(distinct_events(t.need_change.where(F.col("op") == "UPDATE")),
                               t.request_skill)
    return apply_deltas(t.help_request, head_count_deltas(updates))


APPLY_NEED_CHANGES_REQUESTS_SQL = """
WITH ev AS (SELECT DISTINCT seq, request_id, skill_name, old_min_need, new_min_need
            FROM need_change WHERE op = 'UPDATE'),
cnt AS (SELECT * FROM ev WHERE EXISTS (SELECT 1 FROM request_skill rs
        WHERE rs.request_id = ev.request_id AND rs.skill_name = ev.skill_name)),
d AS (SELECT request_id, sum(new_min_need - old_min_need) AS delta,
             max(CASE WHEN new_min_need IS NULL OR old_min_need IS NULL THEN 1 ELSE 0 END) AS unknown
      FROM cnt GROUP BY request_id)
SELECT r.id, r.title, r.beneficiary_id,
       CASE WHEN d.request_id IS NULL THEN r.number_of_volunteers
            WHEN d.unknown = 1 THEN NULL
            ELSE r.number_of_volunteers + d.delta END AS number_of_volunteers,
       r.priority_value, r.start_date, r.end_date, r.register_by_date
FROM help_request r LEFT JOIN d ON d.request_id = r.id
"""


def latest_changes(changes: DataFrame) -> DataFrame:
    """(request_id, skill_name, op, new_min_need) of the highest ``seq`` per key.

    Copies share their ``seq`` and values, so no de-duplication is needed
    before taking the maximum.
    """
    return changes.groupBy("request_id", "skill_name").agg(
        F.max_by("op", "seq").alias("op"),
        F.max_by("new_min_need", "seq").alias("new_min_need"))


def skills_after_changes(t: TableSet) -> DataFrame:
    """``request_skill`` merged with the feed: upserts applied, deleted keys removed."""
    latest = latest_changes(t.need_change)
    rows = (t.request_skill.join(latest, ["request_id", "skill_name"], "left")
            .where(F.col("op").isNull() | (F.col("op") != "DELETE")))
    need = F.when(F.col("op").isin("UPDATE", "INSERT"), F.col("new_min_need")) \
        .otherwise(F.col("min_need"))
    kept = rows.select("request_id", "skill_name", need.cast("bigint").alias("min_need"), "value")
    added = (latest.where(F.col("op") == "INSERT")
             .join(t.request_skill.select("request_id", "skill_name").distinct(),
                   ["request_id", "skill_name"], "left_anti")
             .select("request_id", "skill_name", F.col("new_min_need").alias("min_need"),
                     F.lit(None).cast("bigint").alias("value")))
    return kept.unionByName(added)


APPLY_NEED_CHANGES_SKILLS_SQL = """
WITH l AS (SELECT request_id, skill_name, op, new_min_need FROM (
             SELECT *, row_number() OVER (PARTITION BY request_id, skill_name ORDER BY seq DESC) AS rn
             FROM need_change) WHERE rn = 1)
SELECT rs.request_id, rs.skill_name,
       CASE WHEN l.op IN ('UPDATE', 'INSERT') THEN l.new_min_need ELSE rs.min_need END AS min_need,
       rs.value
FROM request_skill rs LEFT JOIN l ON l.request_id = rs.request_id AND l.skill_name = rs.skill_name
WHERE l.op IS NULL OR l.op <> 'DELETE'
UNION ALL
SELECT l.request_id, l.skill_name, l.new_min_need, CAST(NULL AS BIGINT) FROM l
WHERE l.op = 'INSERT' AND NOT EXISTS (SELECT 1 FROM request_skill rs
      WHERE rs.request_id = l.request_id AND rs.skill_name = l.skill_name)
"""


@dataclass
class NeedChanges:
    """Where one run wrote the merged tables, and their contents."""

    path: str
    help_request: DataFrame
    request_skill: DataFrame


def apply_need_changes(t: TableSet, out_dir: str) -> NeedChanges:
    """Write the updated ``help_request`` and merged ``request_skill`` to ``out_dir``.

    Both are derived from the original tables and the whole feed, so a rerun
    over a longer feed is correct and applying the same feed twice is a no-op.
    """
    spark = t.spark
    requests_after_changes(t).write.mode("errorifexists").parquet(f"{out_dir}/help_request")
    skills_after_changes(t).write.mode("errorifexists").parquet(f"{out_dir}/request_skill")
    return NeedChanges(out_dir, spark.read.parquet(f"{out_dir}/help_request"),
                       spark.read.parquet(f"{out_dir}/request_skill"))
