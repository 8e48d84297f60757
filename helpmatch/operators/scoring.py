"""Candidate scoring: rank in-range applicants of each request.

score = points / max_importance * 0.95 + travel_score, where

* points sums ``value + 1`` over the distinct (skill, value) a request lists
  and the applicant holds, times 1.5 for a skill that is also one of the
  applicant's interests (exact text);
* max_importance is 1.5 times the sum of ``value + 1`` over all of the
  request's skill rows, the most any applicant could earn;
* travel_score scales travel readiness into [0, 0.05] over all volunteers.

Everything is a join or an aggregate; the two global extremes of travel
readiness enter as scalar subqueries, so nothing is collected to the driver.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from helpmatch.operators.relations import existing_requests, listed, look_up
from helpmatch.sources.tables import TableSet

BONUS = 1.5        # multiplier for a skill that is also an interest
SKILL_WEIGHT = 0.95
TRAVEL_WEIGHT = 0.05


def request_max_points(t: TableSet) -> DataFrame:
    """(id, max_importance) for existing requests that list a skill.

    Repeated skill rows count each time; NULL values add nothing, and the
    result is NULL when every value is NULL.
    """
    return (t.request_skill
            .join(existing_requests(t), "request_id", "left_semi")
            .groupBy(F.col("request_id").alias("id"))
            .agg((F.lit(BONUS) * F.sum(F.col("value") + F.lit(1)).cast("double"))
                 .alias("max_importance")))


REQUEST_MAX_POINTS_SQL = """
SELECT rs.request_id AS id, 1.5 * CAST(sum(rs.value + 1) AS DOUBLE) AS max_importance
FROM request_skill rs WHERE rs.request_id IN (SELECT id FROM help_request)
GROUP BY rs.request_id
"""


def volunteer_interest_lists(t: TableSet) -> DataFrame:
    """(volunteer_id, interests): every interest of a volunteer, sorted by code point.

    Repeats are kept. Repeated rows are first counted per (volunteer, interest)
    so only distinct names travel through the shuffle; the list is then
    rebuilt with each name repeated as often as it was stored.
    """
    per_name = (t.interest_assignment
                .groupBy("volunteer_id", "interest_name")
                .agg(F.count(F.lit(1)).alias("n")))
    grouped = per_name.groupBy("volunteer_id").agg(
        F.sort_array(F.collect_list(F.struct("interest_name", "n"))).alias("named"))
    return grouped.select(
        "volunteer_id",
        F.flatten(F.transform("named", lambda x: F.array_repeat(x["interest_name"], x["n"].cast("int"))))
        .alias("interests"))


VOLUNTEER_INTEREST_LISTS_SQL = """
SELECT volunteer_id, list_sort(list(interest_name)) AS interests
FROM interest_assignment GROUP BY volunteer_id
"""


def applicant_skill_points(t: TableSet, pairs: DataFrame | None = None) -> DataFrame:
    """(volunteer_id, request, points) for in-range applicants of existing requests.

    Applications count whether valid or not, unless ``pairs`` names those to look at;
    repeats and extra shared cities do not multiply. Pairs holding no listed skill are
    absent. What a request asks for and what a volunteer brings travel as lists, so a
    pair stays one row.
    """
    pairs = pairs if pairs is not None else t.volunteer_application
    needs = (t.request_skill.select("request_id", "skill_name", "value").distinct()
             .join(existing_requests(t), "request_id", "left_semi")
             .groupBy("request_id").agg(F.collect_list(F.struct("skill_name", "value")).alias("needed")))
    asked = listed(t.request_location, "request_id", "city_id", "sites").join(needs, "request_id")
    brought = (listed(t.volunteer_range, "volunteer_id", "city_id", "reach")
               .join(listed(t.skill_assignment, "volunteer_id", "skill_name", "held"), "volunteer_id")
               .join(listed(t.interest_assignment, "volunteer_id", "interest_name", "liked"), "volunteer_id", "left"))

    def earned(need: Column) -> Column:
        worth = F.coalesce((need["value"] + F.lit(1)).cast("double"), F.lit(0.0))
        return F.when(F.array_contains("liked", need["skill_name"]), worth * F.lit(BONUS)).otherwise(worth)

    return (look_up(look_up(pairs.select("request_id", "volunteer_id"), asked, "request_id"), brought, "volunteer_id")
            .where(F.arrays_overlap("reach", "sites"))
            .withColumn("shared", F.filter("needed", lambda need: F.array_contains("held", need["skill_name"])))
            .where(F.size("shared") > 0)
            .select("volunteer_id", F.col("request_id").alias("request"),
                    F.aggregate("shared", F.lit(0.0), lambda total, need: total + earned(need)).alias("points"))
            .distinct())


APPLICANT_SKILL_POINTS_SQL = """
WITH ap AS (SELECT DISTINCT request_id, volunteer_id FROM volunteer_application),
inr AS (SELECT DISTINCT ap.request_id, ap.volunteer_id FROM ap
        JOIN volunteer_range vr ON vr.volunteer_id = ap.volunteer_id
        JOIN request_location rl ON rl.request_id = ap.request_id AND rl.city_id = vr.city_id
        WHERE ap.request_id IN (SELECT id FROM help_request)),
sk AS (SELECT DISTINCT inr.volunteer_id, inr.request_id, rs.skill_name, rs.value FROM inr
       JOIN request_skill rs ON rs.request_id = inr.request_id
       WHERE EXISTS (SELECT 1 FROM skill_assignment sa WHERE sa.volunteer_id = inr.volunteer_id
                     AND sa.skill_name = rs.skill_name))
SELECT sk.volunteer_id, sk.request_id AS request,
       sum(coalesce(CAST(sk.value + 1 AS DOUBLE), 0.0)
           * CASE WHEN EXISTS (SELECT 1 FROM interest_assignment ia
                               WHERE ia.volunteer_id = sk.volunteer_id
                               AND ia.interest_name = sk.skill_name) THEN 1.5 ELSE 1.0 END) AS points
FROM sk GROUP BY sk.volunteer_id, sk.request_id
"""


def travel_scores(t: TableSet) -> DataFrame:
    """(id, travel_score): readiness scaled to [0, 0.05] over all volunteers.

    Score 0 when readiness is NULL or every volunteer has the same readiness.
    The extremes are scalar subqueries, evaluated once and folded into the
    projection.
    """
    v = t.volunteer
    lo = v.agg(F.min("travel_readiness")).scalar()
    hi = v.agg(F.max("travel_readiness")).scalar()
    scaled = F.try_divide((F.col("travel_readiness") - lo).cast("double"),
                          (hi - lo).cast("double")) * F.lit(TRAVEL_WEIGHT)
    return v.select("id", F.coalesce(scaled, F.lit(0.0)).alias("travel_score"))


TRAVEL_SCORES_SQL = """
WITH b AS (SELECT min(travel_readiness) AS lo, max(travel_readiness) AS hi FROM volunteer)
SELECT v.id, coalesce(CAST(v.travel_readiness - b.lo AS DOUBLE) / nullif(CAST(b.hi - b.lo AS DOUBLE), 0) * 0.05, 0.0)
       AS travel_score
FROM volunteer v, b
"""


def match_scores(t: TableSet, pairs: DataFrame | None = None) -> DataFrame:
    """(volunteer_id, request, skill_importance) for every scored applicant pair, or those in ``pairs``.

    NULL when the request's max_importance is NULL; a volunteer missing from
    ``volunteer`` gets travel score 0.
    """
    travel = travel_scores(t).select(F.col("id").alias("volunteer_id"), "travel_score")
    maxima = request_max_points(t).select(F.col("id").alias("request"), "max_importance")
    score = (F.try_divide(F.col("points"), F.col("max_importance")) * F.lit(SKILL_WEIGHT)
             + F.coalesce(F.col("travel_score"), F.lit(0.0)))
    return (applicant_skill_points(t, pairs)
            .join(travel.hint("shuffle_hash"), "volunteer_id", "left")
            .join(maxima.hint("shuffle_hash"), "request", "left")
            .select("volunteer_id", "request", score.alias("skill_importance")))


MATCH_SCORES_SQL = f"""
WITH pts AS ({APPLICANT_SKILL_POINTS_SQL}),
mx AS ({REQUEST_MAX_POINTS_SQL}),
tr AS ({TRAVEL_SCORES_SQL})
SELECT pts.volunteer_id, pts.request,
       pts.points / nullif(mx.max_importance, 0) * 0.95 + coalesce(tr.travel_score, 0.0) AS skill_importance
FROM pts LEFT JOIN mx ON mx.id = pts.request LEFT JOIN tr ON tr.id = pts.volunteer_id
"""


def ranked_candidates(t: TableSet, k: int = 5) -> DataFrame:
    """Top ``k`` scores per request with their 1-based ``rank``.

    Ties go to the lower volunteer id. Spark plans the filter on row_number as
    a window group limit, so each map task keeps only its own best ``k`` per
    request before the shuffle, and a request with very many applicants does
    not send them all to one task.
    """
    order = Window.partitionBy("request").orderBy(F.desc("skill_importance"), F.asc("volunteer_id"))
    return (match_scores(t)
            .where(F.col("skill_importance").isNotNull())
            .withColumn("rank", F.row_number().over(order))
            .where(F.col("rank") <= k)
            .withColumn("rank", F.col("rank").cast("bigint")))


def top_candidates(t: TableSet, k: int = 5) -> DataFrame:
    """(volunteer_id, request, skill_importance): at most ``k`` best per request."""
    return ranked_candidates(t, k).select("volunteer_id", "request", "skill_importance")


def top_candidates_sql(k: int = 5) -> str:
    return f"""
WITH s AS ({MATCH_SCORES_SQL})
SELECT volunteer_id, request, skill_importance FROM (
  SELECT *, row_number() OVER (PARTITION BY request ORDER BY skill_importance DESC, volunteer_id) AS rn
  FROM s WHERE skill_importance IS NOT NULL) WHERE rn <= {k}
"""


TOP_CANDIDATES_SQL = top_candidates_sql(5)


def candidate_contact_sheet(t: TableSet, k: int = 5) -> DataFrame:
    """Top candidates with what a coordinator needs to call them.

    Adds the request's title and deadline and the volunteer's name and email
    (NULL when the volunteer is unknown) to the ranked top ``k``.
    """
    requests = t.help_request.select(F.col("id").alias("request"), "title", "register_by_date")
    people = t.volunteer.select(F.col("id").alias("volunteer_id"), "name", "email")
    return (ranked_candidates(t, k)
            .join(requests, "request")
            .join(people, "volunteer_id", "left")
            .select("request", "title", "register_by_date", "rank", "volunteer_id", "name",
                    "email", "skill_importance"))


CANDIDATE_CONTACT_SHEET_SQL = f"""
WITH s AS ({MATCH_SCORES_SQL}),
r AS (SELECT *, row_number() OVER (PARTITION BY request ORDER BY skill_importance DESC, volunteer_id) AS rank
      FROM s WHERE skill_importance IS NOT NULL)
SELECT r.request, h.title, h.register_by_date, r.rank, r.volunteer_id, v.name, v.email, r.skill_importance
FROM r JOIN help_request h ON h.id = r.request LEFT JOIN volunteer v ON v.id = r.volunteer_id
WHERE r.rank <= 5
"""
