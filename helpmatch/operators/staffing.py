"""Staffing requests from their valid applicants, all requests in one job.

For each request the job works out, in closed form, what a one-request-at-a-
time staffing loop would do:

* ``min_volunteers`` is the sum of ``min_need`` over the request's skill rows
  (NULL when it has none);
* a skill pass assigns, for every skill row, up to ``min_need`` of the
  (valid application, matching skill row) combinations for that skill;
* a second pass assigns every valid application again;
* ``total_assigned`` counts both passes.

If fewer than ``min_volunteers`` were assigned, the staffing is undone while
the deadline is still ahead ('rolled_back'), or kept with the deadline moved a
week on ('extended'); otherwise it is kept ('assigned'). Kept requests add
their distinct valid applicants to ``volunteer_assignment`` unless the pair is
already there, so rerunning adds nothing new.
"""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from helpmatch.functions.dates import REPORT_DATE, as_date
from helpmatch.operators.relations import applicant_pair_counts, applicant_pairs, counted
from helpmatch.sources.tables import TableSet

EXTENSION_DAYS = 7


def _chosen_requests(t: TableSet, request_ids) -> DataFrame:
    """The requests to staff: all, a few ids given as a list, or a DataFrame of ids.

    A DataFrame (one column of request ids) is applied as a semi join, so a
    selection of millions of requests never becomes a literal in the plan.
    """
    requests = t.help_request
    if request_ids is None:
        return requests
    if isinstance(request_ids, DataFrame):
        chosen = request_ids.select(F.col(request_ids.columns[0]).alias("id"))
        return requests.join(chosen, "id", "left_semi")
    return requests.where(F.col("id").isin(list(request_ids)))


def _outcome(total: F.Column, minimum: F.Column, deadline: F.Column, as_of) -> F.Column:
    short = total < minimum
    return (F.when(short & (deadline > as_date(as_of)), F.lit("rolled_back"))
            .when(short, F.lit("extended"))
            .otherwise(F.lit("assigned")))


def staffing_outcomes(t: TableSet, as_of: dt.date | str | None = None,
                      request_ids=None, apps: DataFrame | None = None) -> DataFrame:
    """(request_id, min_volunteers, total_assigned, outcome) per chosen request.

    ``apps`` may give the valid applications, counted per pair, where they are stored.
    """
    requests = _chosen_requests(t, request_ids).select(
        F.col("id").alias("request_id"), "register_by_date")
    skills = t.request_skill.select("request_id", "skill_name", "min_need")
    minimum = skills.groupBy("request_id").agg(F.sum("min_need").alias("min_volunteers"))

    if apps is None:
        apps = applicant_pair_counts(t, valid_only=True)
    holds = counted(t.skill_assignment, ["volunteer_id", "skill_name"], "n_sa")
    combos = (apps.join(holds, "volunteer_id")
              .groupBy("request_id", "skill_name")
              .agg(F.sum(F.col("n_apps") * F.col("n_sa")).alias("combos")))
    available = F.coalesce(F.col("combos"), F.lit(0))
    taken = F.when(F.col("min_need").isNull(), available).otherwise(F.least(F.col("min_need"), available))
    skill_pass = (skills.join(combos, ["request_id", "skill_name"], "left")
                  .groupBy("request_id").agg(F.sum(taken).alias("skill_pass")))
    second_pass = apps.groupBy("request_id").agg(F.sum("n_apps").alias("second_pass"))

    joined = (requests.join(minimum, "request_id", "left")
              .join(skill_pass, "request_id", "left")
              .join(second_pass, "request_id", "left"))
    total = (F.coalesce(F.col("skill_pass"), F.lit(0))
             + F.coalesce(F.col("second_pass"), F.lit(0))).cast("bigint")
    return joined.select(
        "request_id", F.col("min_volunteers").cast("bigint").alias("min_volunteers"),
        total.alias("total_assigned"),
        _outcome(total, F.col("min_volunteers"), F.col("register_by_date"), as_of).alias("outcome"))


def _outcomes_sql(as_of: dt.date = REPORT_DATE, skills: str = "request_skill") -> str:
    return f"""
WITH req AS (SELECT id AS request_id, register_by_date FROM help_request),
mn AS (SELECT request_id, sum(min_need) AS min_volunteers FROM {skills} GROUP BY request_id),
cmb AS (SELECT va.request_id, sa.skill_name, count(*) AS combos
        FROM volunteer_application va JOIN skill_assignment sa ON sa.volunteer_id = va.volunteer_id
        WHERE va.is_valid GROUP BY va.request_id, sa.skill_name),
sp AS (SELECT rs.request_id,
              sum(CASE WHEN rs.min_need IS NULL THEN coalesce(c.combos, 0)
                       ELSE least(rs.min_need, coalesce(c.combos, 0)) END) AS skill_pass
       FROM {skills} rs LEFT JOIN cmb c ON c.request_id = rs.request_id AND c.skill_name = rs.skill_name
       GROUP BY rs.request_id),
vp AS (SELECT request_id, count(*) AS second_pass FROM volunteer_application WHERE is_valid
       GROUP BY request_id),
t AS (SELECT req.request_id, req.register_by_date, mn.min_volunteers,
             CAST(coalesce(sp.skill_pass, 0) + coalesce(vp.second_pass, 0) AS BIGINT) AS total_assigned
      FROM req LEFT JOIN mn USING (request_id) LEFT JOIN sp USING (request_id)
      LEFT JOIN vp USING (request_id))
SELECT request_id, CAST(min_volunteers AS BIGINT) AS min_volunteers, total_assigned,
       CASE WHEN total_assigned < min_volunteers AND register_by_date > DATE '{as_of}' THEN 'rolled_back'
            WHEN total_assigned < min_volunteers THEN 'extended'
            ELSE 'assigned' END AS outcome
FROM t
"""


ASSIGN_VOLUNTEERS_OUTCOMES_SQL = _outcomes_sql()


def staffing_outcomes_by_people(t: TableSet, as_of: dt.date | str | None = None,
                                request_ids=None) -> DataFrame:
    """Outcomes with ``total_assigned`` counting distinct valid applicants."""
    requests = _chosen_requests(t, request_ids).select(
        F.col("id").alias("request_id"), "register_by_date")
    minimum = t.request_skill.groupBy("request_id").agg(F.sum("min_need").alias("min_volunteers"))
    people = (applicant_pairs(t, valid_only=True).groupBy("request_id")
              .agg(F.count(F.lit(1)).alias("people")))
    joined = requests.join(minimum, "request_id", "left").join(people, "request_id", "left")
    total = F.coalesce(F.col("people"), F.lit(0)).cast("bigint")
    return joined.select(
        "request_id", F.col("min_volunteers").cast("bigint").alias("min_volunteers"),
        total.alias("total_assigned"),
        _outcome(total, F.col("min_volunteers"), F.col("register_by_date"), as_of).alias("outcome"))


ASSIGN_VOLUNTEERS_PEOPLE_COUNT_SQL = f"""
WITH mn AS (SELECT request_id, sum(min_need) AS min_volunteers FROM request_skill GROUP BY request_id),
pp AS (SELECT request_id, count(DISTINCT volunteer_id) AS people FROM volunteer_application
       WHERE is_valid GROUP BY request_id),
t AS (SELECT r.id AS request_id, r.register_by_date, mn.min_volunteers,
             CAST(coalesce(pp.people, 0) AS BIGINT) AS total_assigned
      FROM help_request r LEFT JOIN mn ON mn.request_id = r.id LEFT JOIN pp ON pp.request_id = r.id)
SELECT request_id, CAST(min_volunteers AS BIGINT) AS min_volunteers, total_assigned,
       CASE WHEN total_assigned < min_volunteers AND register_by_date > DATE '{REPORT_DATE}' THEN 'rolled_back'
            WHEN total_assigned < min_volunteers THEN 'extended'
            ELSE 'assigned' END AS outcome
FROM t
"""


def assignments_after(t: TableSet, outcomes: DataFrame, apps: DataFrame) -> DataFrame:
    """``volunteer_assignment`` with the pairs of ``apps`` whose request is kept added once.

    Pairs are unique in the result; the de-duplication of the existing rows
    and the anti join share one shuffle on the pair.
    """
    kept = outcomes.where(F.col("outcome").isin("assigned", "extended")).select("request_id")
    existing = t.volunteer_assignment.select("request_id", "volunteer_id").distinct()
    new_pairs = (apps.select("request_id", "volunteer_id")
                 .join(kept, "request_id", "left_semi")
                 .join(existing, ["request_id", "volunteer_id"], "left_anti"))
    return existing.unionByName(new_pairs)


def _assignments_sql(outcomes_sql: str) -> str:
    return f"""
WITH o AS ({outcomes_sql})
SELECT request_id, volunteer_id FROM volunteer_assignment
UNION
SELECT DISTINCT va.request_id, va.volunteer_id FROM volunteer_application va
JOIN o ON o.request_id = va.request_id AND o.outcome IN ('assigned', 'extended')
WHERE va.is_valid
"""


ASSIGN_VOLUNTEERS_ASSIGNMENTS_SQL = _assignments_sql(ASSIGN_VOLUNTEERS_OUTCOMES_SQL)


def requests_after(t: TableSet, outcomes: DataFrame) -> DataFrame:
    """``help_request`` with the deadlines of 'extended' requests a week later."""
    extended = (outcomes.where(F.col("outcome") == "extended")
                .select(F.col("request_id").alias("id"), F.lit(True).alias("_extended")))
    joined = t.help_request.join(extended, "id", "left")
    deadline = F.when(F.col("_extended"), F.date_add("register_by_date", EXTENSION_DAYS)) \
        .otherwise(F.col("register_by_date"))
    cols = [deadline.alias(c) if c == "register_by_date" else F.col(c)
            for c in t.help_request.columns]
    return joined.select(*cols)


ASSIGN_VOLUNTEERS_REQUESTS_SQL = f"""
WITH o AS ({ASSIGN_VOLUNTEERS_OUTCOMES_SQL})
SELECT r.id, r.title, r.beneficiary_id, r.number_of_volunteers, r.priority_value, r.start_date,
       r.end_date,
       CASE WHEN o.outcome = 'extended' THEN CAST(r.register_by_date + INTERVAL 7 DAY AS DATE)
            ELSE r.register_by_date END AS register_by_date
FROM help_request r LEFT JOIN o ON o.request_id = r.id
"""


@dataclass
class Staffing:
    """Where one staffing run wrote its tables, and their contents."""

    path: str
    outcomes: DataFrame
    volunteer_assignment: DataFrame
    help_request: DataFrame


def assign_volunteers(t: TableSet, out_dir: str, as_of: dt.date | str | None = None,
                      request_ids=None) -> Staffing:
    """Staff the chosen requests and write the results under ``out_dir``.

    ``out_dir`` must be a new folder; the input tables are never overwritten.
    The applications are read once and stored as counts per pair. Outcomes are
    written next and the updated tables are derived from the stored outcomes,
    so every request is decided exactly once per run.
    """
    spark = t.spark
    applicant_pair_counts(t, valid_only=True).write.mode("errorifexists").parquet(
        f"{out_dir}/valid_applications")
    apps = spark.read.parquet(f"{out_dir}/valid_applications")
    staffing_outcomes(t, as_of, request_ids, apps).write.mode("errorifexists").parquet(
        f"{out_dir}/outcomes")
    outcomes = spark.read.parquet(f"{out_dir}/outcomes")
    assignments_after(t, outcomes, apps).write.mode("errorifexists").parquet(
        f"{out_dir}/volunteer_assignment")
    requests_after(t, outcomes).write.mode("errorifexists").parquet(f"{out_dir}/help_request")
    return Staffing(out_dir, outcomes,
                    spark.read.parquet(f"{out_dir}/volunteer_assignment"),
                    spark.read.parquet(f"{out_dir}/help_request"))


def volunteer_workload(t: TableSet) -> DataFrame:
    """Per assigned volunteer: assignments held and how much their periods overlap.

    Columns: volunteer_id, assignments (distinct requests assigned in
    ``volunteer_assignment``; a stored pair repeated counts once),
    dated_assignments (those whose request has a start and an end date, end
    not before start), overlapping_pairs (pairs of dated assignments whose
    periods share a day), max_concurrent (most dated assignments covering one
    day) and overbooked (max_concurrent above one).

    Nothing pairs assignments up. Starts, ends and held assignments are
    first counted per (volunteer, day), which also spreads a very busy
    volunteer over many groups; one running sum per volunteer over those
    days then gives, for each start day, the assignments already ended
    before it and those still running. A volunteer's window holds at most
    one row per calendar day (plus one for undated assignments), however
    many assignments they have. Disjoint pairs are the starts times the ends
    before them, and overlapping pairs the rest of all pairs.
    """
    assigned = t.volunteer_assignment.select("request_id", "volunteer_id").distinct()
    periods = t.help_request.select(F.col("id").alias("request_id"), "start_date", "end_date")
    start, end = F.col("start_date"), F.col("end_date")
    dated = start.isNotNull() & end.isNotNull() & (end >= start)

    def mark(day, starts: int, ends: int, held: int):
        return F.struct(day.alias("day"), F.lit(starts).alias("starts"),
                        F.lit(ends).alias("ends"), F.lit(held).alias("held"))

    # Every assignment is one 'held' mark; a dated one also marks its start
    # and its end day. One pass over the assignments feeds every column.
    marks = (assigned.join(periods, "request_id", "left")
             .select("volunteer_id", F.explode(
                 F.when(dated, F.array(mark(start, 1, 0, 1), mark(end, 0, 1, 0)))
                 .otherwise(F.array(mark(F.lit(None).cast("date"), 0, 0, 1)))).alias("m"))
             .groupBy("volunteer_id", F.col("m.day").alias("day"))
             .agg(F.sum("m.starts").cast("bigint").alias("starts"),
                  F.sum("m.ends").cast("bigint").alias("ends"),
                  F.sum("m.held").cast("bigint").alias("held")))
    by_day = Window.partitionBy("volunteer_id").orderBy(F.col("day").asc_nulls_first())
    ended_before = F.coalesce(
        F.sum("ends").over(by_day.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    started = F.sum("starts").over(by_day.rowsBetween(Window.unboundedPreceding, 0))
    swept = marks.select("volunteer_id", "starts", "held", ended_before.alias("ended_before"),
                         (started - ended_before).alias("running"))
    per_volunteer = swept.groupBy("volunteer_id").agg(
        F.sum("held").alias("assignments"),
        F.sum("starts").alias("dated"),
        F.sum(F.col("starts") * F.col("ended_before")).alias("disjoint"),
        F.max(F.when(F.col("starts") > 0, F.col("running"))).alias("peak"))
    n = F.col("dated")
    peak = F.coalesce(F.col("peak"), F.lit(0)).cast("bigint")
    return per_volunteer.select(
        "volunteer_id", F.col("assignments").cast("bigint").alias("assignments"),
        n.cast("bigint").alias("dated_assignments"),
        (n * (n - 1) / 2 - F.col("disjoint")).cast("bigint").alias("overlapping_pairs"),
        peak.alias("max_concurrent"), (peak > 1).alias("overbooked"))


VOLUNTEER_WORKLOAD_SQL = """
WITH va AS (SELECT DISTINCT request_id, volunteer_id FROM volunteer_assignment),
iv AS (SELECT va.volunteer_id, r.id, r.start_date AS s, r.end_date AS e
            FROM va JOIN help_request r ON r.id = va.request_id
            WHERE r.start_date IS NOT NULL AND r.end_date IS NOT NULL AND r.end_date >= r.start_date),
pairs AS (SELECT a.volunteer_id, count(*) AS n FROM iv a JOIN iv b
          ON a.volunteer_id = b.volunteer_id AND a.id < b.id AND a.s <= b.e AND b.s <= a.e
          GROUP BY a.volunteer_id),
depth AS (SELECT volunteer_id, max(d) AS peak FROM (
            SELECT a.volunteer_id, a.id, count(*) AS d FROM iv a JOIN iv b
            ON a.volunteer_id = b.volunteer_id AND b.s <= a.s AND a.s <= b.e
            GROUP BY a.volunteer_id, a.id) GROUP BY volunteer_id),
dated AS (SELECT volunteer_id, count(*) AS n FROM iv GROUP BY volunteer_id),
held AS (SELECT volunteer_id, count(*) AS assignments FROM va GROUP BY volunteer_id)
SELECT h.volunteer_id, h.assignments, coalesce(d.n, 0) AS dated_assignments,
       coalesce(p.n, 0) AS overlapping_pairs, coalesce(x.peak, 0) AS max_concurrent,
       coalesce(x.peak, 0) > 1 AS overbooked
FROM held h LEFT JOIN dated d USING (volunteer_id) LEFT JOIN pairs p USING (volunteer_id)
LEFT JOIN depth x USING (volunteer_id)
"""
