"""What each request needed at the moment an application to it arrived."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from helpmatch.functions.ranking import with_earlier
from helpmatch.operators.changes import distinct_events
from helpmatch.sources.tables import TableSet


def _hour(time: str) -> Column:
    return F.struct(F.to_date(time), F.hour(time))


def need_changes_over_time(t: TableSet) -> DataFrame:
    """(request_id, at, skills, people, known): by how much each event moved its request's needs.

    ``skills`` counts needed skills, ``people`` adds up their min_need, and ``known``
    counts the rows that have one. An event that arrives after one with a higher seq
    moves nothing: of the events so far, the one with the highest seq decides.
    """
    key = ["request_id", "skill_name"]
    stored = t.request_skill.groupBy(*key).agg(
        F.count("*").alias("rows"), F.coalesce(F.sum("min_need"), F.lit(0)).alias("stored_people"),
        F.count("min_need").alias("stored_known"))
    events = distinct_events(t.need_change).join(stored, key, "left")
    # An event changes all of its skill's rows; only an INSERT makes one where there is none.
    rows = F.when(F.col("op") == "DELETE", 0).otherwise(
        F.coalesce("rows", (F.col("op") == "INSERT").cast("bigint")))
    after = F.struct(
        "seq", F.least(rows, F.lit(1)).alias("skills"),
        (rows * F.coalesce("new_min_need", F.lit(0))).alias("people"),
        F.when(F.col("new_min_need").isNull(), 0).otherwise(rows).alias("known"))
    events = with_earlier(events.select(*key, "ts", "seq", "rows", "stored_people", "stored_known",
                                        after.alias("after")),
                          key, _hour("ts"), [F.col("ts"), F.col("seq")], {"before": F.col("after")}, F.max)

    def moved(name: str, at_first: Column) -> Column:
        return (F.col(f"after.{name}") - F.coalesce(F.col(f"before.{name}"), at_first, F.lit(0))).alias(name)

    return (events.where("before is null or before.seq < seq")
            .select("request_id", F.col("ts").alias("at"), moved("skills", F.when(F.col("rows") > 0, 1)),
                    moved("people", F.col("stored_people")), moved("known", F.col("stored_known")))
            .where("skills != 0 or people != 0 or known != 0"))


def need_history(t: TableSet) -> DataFrame:
    """Per application with a time: its request's needs at that time, and now.

    ``skills_needed`` counts the skills listed then, ``people_needed`` adds up their
    min_need (NULL if none has any), and ``people_needed_now`` does so after the
    whole feed. ``request_skill`` holds the needs before the feed. Events at the very
    moment of an application count. Applications to unknown requests need nothing.
    """
    changes = need_changes_over_time(t)
    at_first = t.request_skill.groupBy("request_id").agg(
        F.countDistinct("skill_name").alias("skills_first"), F.sum("min_need").alias("people_first"),
        F.count("min_need").alias("known_first"))
    in_all = changes.groupBy("request_id").agg(F.sum("people").alias("people_moved"),
                                               F.sum("known").alias("known_moved"))
    none = F.lit(0).cast("bigint")
    arrivals = t.volunteer_application.where("modified is not null").select(
        "request_id", F.col("modified").alias("at"), none.alias("skills"), none.alias("people"),
        none.alias("known"), F.col("id").alias("application_id"))
    # Applications and changes go by time together, so that each application adds up the changes before it.
    both = arrivals.unionByName(changes, allowMissingColumns=True)
    order = [F.col("at"), F.col("application_id").asc_nulls_first()]
    so_far = with_earlier(both, ["request_id"], _hour("at"), order, {
        "skills_moved": F.col("skills"), "people_so_far": F.col("people"), "known_so_far": F.col("known")})

    def total(*names: str) -> Column:
        return sum((F.coalesce(n, F.lit(0)) for n in names), F.lit(0)).cast("bigint")

    return (so_far.where("application_id is not null")
            .join(at_first, "request_id", "left").join(in_all, "request_id", "left")
            .select("application_id", "request_id", F.col("at").alias("modified"),
                    total("skills_first", "skills_moved").alias("skills_needed"),
                    F.when(total("known_first", "known_so_far") > 0, total("people_first", "people_so_far"))
                    .alias("people_needed"),
                    F.when(total("known_first", "known_moved") > 0, total("people_first", "people_moved"))
                    .alias("people_needed_now")))


NEED_HISTORY_SQL = """
WITH events AS (
    SELECT DISTINCT seq, ts, op, request_id, skill_name, new_min_need FROM need_change),
moments AS (
    SELECT id, request_id, modified, modified AS upto FROM volunteer_application WHERE modified IS NOT NULL
    UNION ALL
    SELECT DISTINCT NULL, request_id, NULL, TIMESTAMP '9999-01-01' FROM volunteer_application),
points AS (SELECT DISTINCT request_id, upto FROM moments),
latest AS (
    SELECT p.request_id, p.upto, e.skill_name, max_by(e.op, e.seq) AS op,
           max_by([e.new_min_need], e.seq)[1] AS new_min_need
    FROM points p JOIN events e ON e.request_id = p.request_id AND e.ts <= p.upto GROUP BY ALL),
listed AS (
    SELECT p.request_id, p.upto, s.skill_name,
           CASE WHEN l.op IS NULL THEN s.min_need ELSE l.new_min_need END AS min_need
    FROM points p JOIN request_skill s USING (request_id)
    LEFT JOIN latest l ON l.request_id = p.request_id AND l.upto = p.upto AND l.skill_name = s.skill_name
    WHERE l.op IS DISTINCT FROM 'DELETE'
    UNION ALL
    SELECT request_id, upto, skill_name, new_min_need FROM latest l
    WHERE op = 'INSERT' AND NOT EXISTS (SELECT 1 FROM request_skill s
                                        WHERE s.request_id = l.request_id AND s.skill_name = l.skill_name)),
needs AS (
    SELECT request_id, upto, count(DISTINCT skill_name) AS skills, sum(min_need) AS people
    FROM listed GROUP BY ALL)
SELECT m.id, m.request_id, m.modified, coalesce(n.skills, 0), n.people, last.people
FROM moments m LEFT JOIN needs n ON n.request_id = m.request_id AND n.upto = m.upto
LEFT JOIN needs last ON last.request_id = m.request_id AND last.upto = TIMESTAMP '9999-01-01'
WHERE m.id IS NOT NULL
"""
