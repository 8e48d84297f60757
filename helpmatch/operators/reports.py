"""Request and volunteer reports: labels, priorities, demand and activity."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from helpmatch.functions.dates import REPORT_DATE, age_in_years, as_date
from helpmatch.functions.ranking import with_position
from helpmatch.operators.relations import (
    applicant_pair_counts, applicant_pairs, exact_if_small, valid_applications)
from helpmatch.sources.tables import TableSet

# Precision of the HyperLogLog sketches behind the estimated counts: 2^14
# buckets give about 0.8% standard error, and small groups stay exact because
# the sketch keeps individual hashes until it fills.
SKETCH_LG_K = 14


def scan_volunteers(t: TableSet) -> DataFrame:
    """The whole volunteer table as stored, typed, unfiltered and unordered."""
    return t.volunteer


SCAN_VOLUNTEERS_SQL = "SELECT * FROM volunteer"


def request_labels(t: TableSet) -> DataFrame:
    """(id, result): '<title> - from <start> to <end>', a NULL part as empty text."""
    label = F.concat_ws("", F.col("title"), F.lit(" - from "),
                        F.date_format("start_date", "yyyy-MM-dd"), F.lit(" to "),
                        F.date_format("end_date", "yyyy-MM-dd"))
    return t.help_request.select("id", label.alias("result"))


REQUEST_LABELS_SQL = """
SELECT id, concat(coalesce(title, ''), ' - from ', coalesce(strftime(start_date, '%Y-%m-%d'), ''),
                  ' to ', coalesce(strftime(end_date, '%Y-%m-%d'), '')) AS result
FROM help_request
"""


def requests_by_priority(t: TableSet) -> DataFrame:
    """All requests with their place: highest priority, then latest deadline first.

    NULL priority and NULL deadline come first; id breaks ties.
    """
    order = [F.col("priority_value").desc_nulls_first(),
             F.col("register_by_date").desc_nulls_first(), F.col("id").asc()]
    rows = t.help_request.select("title", "id", "priority_value", "register_by_date",
                                 "beneficiary_id")
    return with_position(rows, order)


REQUESTS_BY_PRIORITY_SQL = """
SELECT title, id, priority_value, register_by_date, beneficiary_id,
       row_number() OVER (ORDER BY priority_value DESC NULLS FIRST,
                          register_by_date DESC NULLS FIRST, id) AS position
FROM help_request
"""


def city_request_priorities(t: TableSet) -> DataFrame:
    """Each location row of an existing request, placed by city then priority.

    Order: city_id ascending, priority descending with NULL first, id. Rows
    repeat when location rows repeat.
    """
    rows = (t.request_location
            .join(t.help_request.select(F.col("id").alias("request_id"), "priority_value"),
                  "request_id")
            .select("city_id", F.col("request_id").alias("id"), "priority_value"))
    order = [F.col("city_id").asc(), F.col("priority_value").desc_nulls_first(),
             F.col("id").asc()]
    return with_position(rows, order)


CITY_REQUEST_PRIORITIES_SQL = """
SELECT rl.city_id, r.id, r.priority_value,
       row_number() OVER (ORDER BY rl.city_id, r.priority_value DESC NULLS FIRST, r.id) AS position
FROM request_location rl JOIN help_request r ON r.id = rl.request_id
"""


def skill_importance(t: TableSet) -> DataFrame:
    """(skill_name, co, co_trunc): sum of value over the count of rows, per skill.

    Unlike an average, rows with NULL value stay in the divisor. ``co_trunc``
    is the quotient truncated toward zero, as integer division would give.
    """
    agg = t.request_skill.groupBy("skill_name").agg(
        F.sum("value").alias("total"), F.count(F.lit(1)).alias("rows"))
    return agg.select(
        "skill_name",
        (F.col("total").cast("double") / F.col("rows")).alias("co"),
        F.expr("total div rows").cast("bigint").alias("co_trunc"))


SKILL_IMPORTANCE_SQL = """
SELECT skill_name, CAST(sum(value) AS DOUBLE) / count(*) AS co,
       CAST(trunc(CAST(sum(value) AS DOUBLE) / count(*)) AS BIGINT) AS co_trunc
FROM request_skill GROUP BY skill_name
"""


def beneficiary_skill_demand(t: TableSet) -> DataFrame:
    """(beneficiary_id, skill_name, number_of_requests): distinct requests per pair."""
    return (t.request_skill
            .join(t.help_request.select(F.col("id").alias("request_id"), "beneficiary_id"),
                  "request_id")
            .groupBy("beneficiary_id", "skill_name")
            .agg(F.countDistinct("request_id").alias("number_of_requests")))


BENEFICIARY_SKILL_DEMAND_SQL = """
SELECT r.beneficiary_id, rs.skill_name, count(DISTINCT r.id) AS number_of_requests
FROM request_skill rs JOIN help_request r ON r.id = rs.request_id
GROUP BY r.beneficiary_id, rs.skill_name
"""


def applications_per_volunteer(t: TableSet) -> DataFrame:
    """(volunteer_id, number_of_applications), valid or not.

    Application ids are unique, so counting rows counts distinct ids and the
    aggregate combines map-side even for the busiest volunteer.
    """
    return (t.volunteer_application.groupBy("volunteer_id")
            .agg(F.count(F.lit(1)).alias("number_of_applications")))


APPLICATIONS_PER_VOLUNTEER_SQL = """
SELECT volunteer_id, count(DISTINCT id) AS number_of_applications
FROM volunteer_application GROUP BY volunteer_id
"""


def avg_per_beneficiary(t: TableSet, as_of: dt.date | str | None = None) -> DataFrame:
    """Application-weighted averages per beneficiary.

    Averages run over application rows (valid or not) of existing requests by
    existing volunteers: the request's application count, the applicant's age
    in completed years at ``as_of`` and the request's head count. Rows are
    first summed per request, so the per-beneficiary step sees one row per
    request; sums stay integral until the final division.
    """
    people = t.volunteer.select(F.col("id").alias("volunteer_id"), "birthdate",
                                F.lit(1).alias("known"))
    age = age_in_years(F.col("birthdate"), as_date(as_of))
    # One scan of the applications: pairs counted once, unknown volunteers
    # kept (they count towards the request's application total only).
    per_request = (applicant_pair_counts(t).join(people, "volunteer_id", "left")
                   .groupBy("request_id")
                   .agg(F.sum("n_apps").alias("n"),
                        F.sum(F.when(F.col("known") == 1, F.col("n_apps"))).alias("rows"),
                        F.sum(F.when(age.isNotNull(), F.col("n_apps") * age)).alias("age_sum"),
                        F.sum(F.when(age.isNotNull(), F.col("n_apps"))).alias("age_rows"))
                   .where(F.col("rows").isNotNull()))
    requests = t.help_request.select(F.col("id").alias("request_id"), "beneficiary_id",
                                     "number_of_volunteers")
    joined = per_request.join(requests, "request_id")
    needed = F.col("number_of_volunteers")
    agg = joined.groupBy("beneficiary_id").agg(
        F.sum(F.col("rows") * F.col("n")).alias("n_sum"),
        F.sum("rows").alias("rows"),
        F.sum("age_sum").alias("age_sum"),
        F.sum("age_rows").alias("age_rows"),
        F.sum(F.when(needed.isNotNull(), F.col("rows") * needed)).alias("need_sum"),
        F.sum(F.when(needed.isNotNull(), F.col("rows"))).alias("need_rows"))
    return agg.select(
        "beneficiary_id",
        F.try_divide(F.col("n_sum").cast("double"), F.col("rows")).alias("avg_number_of_applications"),
        F.try_divide(F.col("age_sum").cast("double"), F.col("age_rows")).alias("avg_age"),
        F.try_divide(F.col("need_sum").cast("double"), F.col("need_rows")).alias("avg_number_needed"))


AVG_PER_BENEFICIARY_SQL = f"""
WITH n AS (SELECT request_id, count(DISTINCT id) AS n FROM volunteer_application GROUP BY request_id),
rows AS (
  SELECT r.beneficiary_id, n.n, r.number_of_volunteers,
         CASE WHEN v.birthdate IS NULL THEN NULL ELSE
           year(DATE '{REPORT_DATE}') - year(v.birthdate)
           - CASE WHEN month(DATE '{REPORT_DATE}') < month(v.birthdate)
                    OR (month(DATE '{REPORT_DATE}') = month(v.birthdate)
                        AND day(DATE '{REPORT_DATE}') < day(v.birthdate)) THEN 1 ELSE 0 END
         END AS age
  FROM volunteer_application va
  JOIN help_request r ON r.id = va.request_id
  JOIN volunteer v ON v.id = va.volunteer_id
  JOIN n ON n.request_id = va.request_id)
SELECT beneficiary_id, avg(n) AS avg_number_of_applications, avg(age) AS avg_age,
       avg(number_of_volunteers) AS avg_number_needed
FROM rows GROUP BY beneficiary_id
"""


def approx_applicants_per_request(t: TableSet, lg_k: int = SKETCH_LG_K) -> DataFrame:
    """(request_id, estimated_applicants): sketch-based distinct applicant count.

    One HyperLogLog sketch per request, merged map-side, so a campaign with
    millions of applications costs one small sketch per task. Counts below
    100 are exact.
    """
    estimates = (t.volunteer_application.groupBy("request_id")
                 .agg(F.hll_sketch_estimate(F.hll_sketch_agg("volunteer_id", lg_k))
                      .cast("double").alias("estimated_applicants")))
    return exact_if_small(estimates, t.volunteer_application, "request_id")


def beneficiary_fill_rate(t: TableSet) -> DataFrame:
    """How far each beneficiary's head counts are met by valid applicants.

    Only requests with a positive ``number_of_volunteers`` take part. A
    request is met up to its head count by its distinct valid applicants.
    Per beneficiary (NULL is a group of its own): requests, wanted (sum of
    head counts), met, fill_rate (met over wanted, each person counting
    once), mean_request_fill (the mean of each request's met share, each
    request counting once) and short_requests (requests met below their
    head count). Applicants are counted per request first, so a campaign
    with very many applications reaches the last step as one row.
    """
    applicants = (applicant_pairs(t, valid_only=True).groupBy("request_id")
                  .agg(F.count(F.lit(1)).alias("applicants")))
    head = F.col("number_of_volunteers")
    requests = (t.help_request.where(head > 0)
                .select(F.col("id").alias("request_id"), "beneficiary_id", head.alias("head")))
    met = F.least(F.coalesce(F.col("applicants"), F.lit(0)), F.col("head"))
    per_request = (requests.join(applicants, "request_id", "left")
                   .select("beneficiary_id", "head", met.alias("met")))
    agg = per_request.groupBy("beneficiary_id").agg(
        F.count(F.lit(1)).alias("requests"),
        F.sum("head").alias("wanted"),
        F.sum("met").alias("met"),
        F.avg(F.col("met") / F.col("head")).alias("mean_request_fill"),
        F.count(F.when(F.col("met") < F.col("head"), F.lit(1))).alias("short_requests"))
    return agg.select("beneficiary_id", "requests", "wanted", "met",
                      (F.col("met") / F.col("wanted")).alias("fill_rate"),
                      "mean_request_fill", "short_requests")


BENEFICIARY_FILL_RATE_SQL = """
WITH ap AS (SELECT request_id, count(DISTINCT volunteer_id) AS applicants
            FROM volunteer_application WHERE is_valid GROUP BY request_id),
r AS (SELECT h.beneficiary_id, h.number_of_volunteers AS head,
             least(coalesce(ap.applicants, 0), h.number_of_volunteers) AS met
      FROM help_request h LEFT JOIN ap ON ap.request_id = h.id WHERE h.number_of_volunteers > 0)
SELECT beneficiary_id, count(*) AS requests, sum(head) AS wanted, sum(met) AS met,
       CAST(sum(met) AS DOUBLE) / sum(head) AS fill_rate, avg(CAST(met AS DOUBLE) / head) AS mean_request_fill,
       count(*) FILTER (WHERE met < head) AS short_requests
FROM r GROUP BY beneficiary_id
"""


def application_latency(t: TableSet) -> DataFrame:
    """How far ahead of a request's start its valid applicants sign on.

    For every existing request with a start date: its valid applications
    with a known ``modified``, and ``lead_days``, the days from the date of
    that last change to the start date (negative when changed after the
    start). Columns: request_id, applications, median_lead_days and
    p10_lead_days (exact percentiles, interpolated; the 10th percentile is
    the last-minute tail), min_lead_days, max_lead_days and after_start
    (applications changed after the start date). Applications are
    counted per request and day first, so a campaign with a tenth of all
    applications sends a row per day to the join.
    """
    starts = (t.help_request.where(F.col("start_date").isNotNull())
              .select(F.col("id").alias("request_id"), "start_date"))
    lead = F.datediff(F.col("start_date"), F.to_date("modified"))
    # One row per request and day before the join, however many apply.
    dated = (valid_applications(t).where(F.col("modified").isNotNull())
             .groupBy("request_id", F.to_date("modified").alias("modified"))
             .agg(F.count(F.lit(1)).alias("n"))
             .join(starts, "request_id")
             .select("request_id", "n", lead.alias("lead")))
    return dated.groupBy("request_id").agg(
        F.sum("n").alias("applications"),
        F.percentile("lead", 0.5, F.col("n")).alias("median_lead_days"),
        F.percentile("lead", 0.1, F.col("n")).alias("p10_lead_days"),
        F.min("lead").alias("min_lead_days"),
        F.max("lead").alias("max_lead_days"),
        F.sum(F.when(F.col("lead") < 0, F.col("n")).otherwise(0)).alias("after_start"))


APPLICATION_LATENCY_SQL = """
WITH d AS (SELECT va.request_id, CAST(r.start_date - CAST(va.modified AS DATE) AS INTEGER) AS lead
           FROM volunteer_application va JOIN help_request r ON r.id = va.request_id
           WHERE va.is_valid AND va.modified IS NOT NULL AND r.start_date IS NOT NULL)
SELECT request_id, count(*) AS applications, quantile_cont(lead, 0.5) AS median_lead_days,
       quantile_cont(lead, 0.1) AS p10_lead_days, min(lead) AS min_lead_days,
       max(lead) AS max_lead_days, count(*) FILTER (WHERE lead < 0) AS after_start
FROM d GROUP BY request_id
"""


def skill_supply_demand(t: TableSet, as_of: dt.date | str | None = None) -> DataFrame:
    """Per skill name: the volunteers holding it beside the open demand for it.

    A request is open while ``as_of < register_by_date``. Columns:
    skill_name (exact text), holders (distinct volunteers holding it),
    open_requests (distinct open requests listing it), people_needed (sum of
    ``min_need`` over those requests' rows for the skill, NULLs skipped) and
    holders_per_need (holders over people_needed, NULL when nothing is
    needed). Skills on only one side appear with 0 on the other. The
    distinct holders of a popular skill are counted by a two-level
    aggregate, so the skill never gathers its holders in one task.
    """
    holders = (t.skill_assignment.groupBy("skill_name")
               .agg(F.countDistinct("volunteer_id").alias("holders")))
    open_ids = (t.help_request.where(as_date(as_of) < F.col("register_by_date"))
                .select(F.col("id").alias("request_id")))
    demand = (t.request_skill.join(open_ids, "request_id", "left_semi")
              .groupBy("skill_name")
              .agg(F.countDistinct("request_id").alias("open_requests"),
                   F.sum("min_need").alias("people_needed")))
    held = F.coalesce(F.col("holders"), F.lit(0))
    needed = F.coalesce(F.col("people_needed"), F.lit(0))
    return (holders.join(demand, "skill_name", "full")
            .select("skill_name", held.alias("holders"),
                    F.coalesce(F.col("open_requests"), F.lit(0)).alias("open_requests"),
                    needed.alias("people_needed"),
                    F.try_divide(held.cast("double"), F.when(needed > 0, needed))
                    .alias("holders_per_need")))


SKILL_SUPPLY_DEMAND_SQL = f"""
WITH h AS (SELECT skill_name, count(DISTINCT volunteer_id) AS holders FROM skill_assignment
           GROUP BY skill_name),
d AS (SELECT rs.skill_name, count(DISTINCT rs.request_id) AS open_requests,
             sum(rs.min_need) AS people_needed
      FROM request_skill rs JOIN help_request r ON r.id = rs.request_id
      WHERE DATE '{REPORT_DATE}' < r.register_by_date GROUP BY rs.skill_name)
SELECT coalesce(h.skill_name, d.skill_name) AS skill_name, coalesce(h.holders, 0) AS holders,
       coalesce(d.open_requests, 0) AS open_requests, coalesce(d.people_needed, 0) AS people_needed,
       CASE WHEN coalesce(d.people_needed, 0) > 0
            THEN CAST(coalesce(h.holders, 0) AS DOUBLE) / d.people_needed END AS holders_per_need
FROM h FULL JOIN d ON h.skill_name = d.skill_name
"""


def request_fill_status(t: TableSet, as_of: dt.date | str | None = None) -> DataFrame:
    """Per request: how far it is from being staffed.

    Columns: request_id, title, wanted (``number_of_volunteers``), applicants
    (distinct volunteers with a valid application), assigned (distinct
    volunteers in ``volunteer_assignment``), reachable (distinct volunteers
    who are either), is_open (``as_of`` before the registration deadline; a
    NULL deadline is closed), missing (wanted less assigned, at least 0;
    NULL without a head count) and
    status: 'unknown' without a head count, 'filled' when assigned reaches
    it, 'short' when the reachable volunteers could still fill it,
    'unfillable' when even they would not. Pairs are counted per request
    before the join, so a campaign's applications reach it as one row.
    """
    applied = applicant_pairs(t, valid_only=True)
    staffed = t.volunteer_assignment.select("request_id", "volunteer_id").distinct()
    people = (applied.withColumn("_applied", F.lit(1)).withColumn("_assigned", F.lit(0))
              .unionByName(staffed.withColumn("_applied", F.lit(0)).withColumn("_assigned", F.lit(1)))
              .groupBy("request_id", "volunteer_id")
              .agg(F.max("_applied").alias("_applied"), F.max("_assigned").alias("_assigned"))
              .groupBy("request_id")
              .agg(F.sum("_applied").alias("applicants"), F.sum("_assigned").alias("assigned"),
                   F.count(F.lit(1)).alias("reachable")))
    requests = t.help_request.select(F.col("id").alias("request_id"), "title",
                                     F.col("number_of_volunteers").alias("wanted"),
                                     "register_by_date")
    joined = requests.join(people, "request_id", "left")
    wanted = F.col("wanted")
    got, pool, reach = (F.coalesce(F.col(c), F.lit(0)).cast("bigint")
                        for c in ("assigned", "applicants", "reachable"))
    status = (F.when(wanted.isNull(), F.lit("unknown"))
              .when(got >= wanted, F.lit("filled"))
              .when(reach >= wanted, F.lit("short"))
              .otherwise(F.lit("unfillable")))
    is_open = F.coalesce(as_date(as_of) < F.col("register_by_date"), F.lit(False))
    return joined.select(
        "request_id", "title", "wanted", pool.alias("applicants"), got.alias("assigned"),
        reach.alias("reachable"), is_open.alias("is_open"),
        F.when(wanted.isNotNull(), F.greatest(wanted - got, F.lit(0)))
        .cast("bigint").alias("missing"),
        status.alias("status"))


REQUEST_FILL_STATUS_SQL = f"""
WITH ap AS (SELECT DISTINCT request_id, volunteer_id FROM volunteer_application WHERE is_valid),
asg AS (SELECT DISTINCT request_id, volunteer_id FROM volunteer_assignment),
cnt AS (SELECT request_id,
               count(*) FILTER (WHERE volunteer_id IN (SELECT volunteer_id FROM ap a
                                                       WHERE a.request_id = u.request_id)) AS applicants,
               count(*) FILTER (WHERE volunteer_id IN (SELECT volunteer_id FROM asg s
                                                       WHERE s.request_id = u.request_id)) AS assigned,
               count(*) AS reachable
        FROM (SELECT * FROM ap UNION SELECT * FROM asg) u GROUP BY request_id),
j AS (SELECT r.id AS request_id, r.title, r.number_of_volunteers AS wanted,
             coalesce(c.applicants, 0) AS applicants, coalesce(c.assigned, 0) AS assigned,
             coalesce(c.reachable, 0) AS reachable,
             coalesce(DATE '{REPORT_DATE}' < r.register_by_date, false) AS is_open
      FROM help_request r LEFT JOIN cnt c ON c.request_id = r.id)
SELECT request_id, title, wanted, applicants, assigned, reachable, is_open,
       CASE WHEN wanted IS NOT NULL THEN greatest(wanted - assigned, 0) END AS missing,
       CASE WHEN wanted IS NULL THEN 'unknown' WHEN assigned >= wanted THEN 'filled'
            WHEN reachable >= wanted THEN 'short' ELSE 'unfillable' END AS status
FROM j
"""
