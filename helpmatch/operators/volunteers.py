"""What volunteers could do next, and how steadily they have served so far."""

from __future__ import annotations

import datetime as dt

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from helpmatch.functions.dates import REPORT_DATE, as_date
from helpmatch.functions.tiles import compare_in_tiles, shared_weights
from helpmatch.operators.relations import listed
from helpmatch.operators.scoring import BONUS, request_max_points
from helpmatch.sources.tables import TableSet


_FOUND = pa.schema([("volunteer_id", pa.string()), ("request_id", pa.int64()),
                    ("priority_value", pa.int64()), ("skill_match", pa.float64())])


def _best_requests(people: pa.Table, offers: pa.Table, k: int) -> pa.Table:
    """The ``k`` best of ``offers`` for each of ``people``, without those applied to."""
    if not len(people) or not len(offers):
        return _FOUND.empty_table()
    ids, priority = offers["request_id"].to_numpy(), offers["priority_value"]
    # Of equal scores the first is taken, so offers are put in the order of ties.
    offers = offers.take(np.lexsort((ids, -priority.fill_null(0).to_numpy(), priority.is_null().to_numpy())))
    ids, most = offers["request_id"].to_numpy(), offers["max_importance"].to_numpy()
    by_id = np.argsort(ids)
    applied = people["applied"].combine_chunks()
    who, what = pc.list_parent_indices(applied).to_numpy(), applied.flatten().to_numpy()
    place = by_id[np.minimum(np.searchsorted(ids, what, sorter=by_id), len(ids) - 1)]
    here = ids[place] == what
    who, place = who[here], place[here]
    found = []
    for rows, points, shared in shared_weights(people["skills"], offers["skills"]):
        scores = np.where(shared, points / most, -np.inf)
        known = slice(*np.searchsorted(who, [rows.start, rows.stop]))
        scores[who[known] - rows.start, place[known]] = -np.inf
        every = np.arange(len(scores))
        for _ in range(min(k, len(ids))):
            best = scores.argmax(axis=1)
            score = scores[every, best]
            some = np.isfinite(score)
            found.append((every[some] + rows.start, best[some], score[some]))
            scores[every, best] = -np.inf
    row, best, score = map(np.concatenate, zip(*found))
    return pa.table({"volunteer_id": people["volunteer_id"].take(row), "request_id": ids[best],
                     "priority_value": offers["priority_value"].take(best), "skill_match": score}, _FOUND)


def recommend_requests(t: TableSet, as_of: dt.date | str | None = None, k: int = 5) -> DataFrame:
    """The ``k`` open requests that suit each volunteer best and that they have not applied to.

    A request qualifies if registration is open after ``as_of``, a city of the
    volunteer's range is one of its locations, and the volunteer holds one of its
    skills. ``skill_match`` is the volunteer's skill points over the request's
    maximum; ties go to the higher priority, then the lower id.

    Volunteers and requests of a city are compared in tiles, which return the ``k`` best
    per volunteer, so work on disk grows with the people and not with the pairs.
    """
    requests = (t.help_request.where(F.col("register_by_date") > as_date(as_of))
                .join(request_max_points(t), "id").where("max_importance != 0")
                .select(F.col("id").alias("request_id"), "title", "priority_value", "max_importance"))
    worth = F.coalesce((F.col("value") + 1).cast("double"), F.lit(0.0))
    wanted = (t.request_skill.select("request_id", "skill_name", "value").distinct()
              .groupBy("request_id", "skill_name").agg(F.sum(worth).alias("worth"))
              .groupBy("request_id").agg(F.collect_list(F.struct("skill_name", "worth")).alias("skills"))
              .join(requests.drop("title"), "request_id")
              .join(t.request_location.select("request_id", "city_id").distinct(), "request_id"))
    applied = t.volunteer_application.select("request_id", "volunteer_id").join(
        requests.select("request_id"), "request_id", "left_semi")
    held = (listed(t.skill_assignment, "volunteer_id", "skill_name", "held")
            .join(listed(t.interest_assignment, "volunteer_id", "interest_name", "interests"), "volunteer_id", "left")
            .join(listed(applied, "volunteer_id", "request_id", "applied"), "volunteer_id", "left")
            .join(listed(t.volunteer_range, "volunteer_id", "city_id", "cities"), "volunteer_id")
            .select("volunteer_id", F.transform("held", lambda skill: F.struct(skill, F.when(
                F.array_contains("interests", skill), BONUS).otherwise(1.0).alias("bonus"))).alias("skills"),
                F.coalesce("applied", F.array().cast("array<bigint>")).alias("applied"),
                F.explode("cities").alias("city_id")))
    found = compare_in_tiles(
        held, wanted, "city_id", ("volunteer_id", "request_id"), (t.volunteer_range, t.request_location),
        "volunteer_id string, request_id bigint, priority_value bigint, skill_match double",
        lambda people, offers: _best_requests(people, offers, k))
    # A request found in two cities has one rank.
    best = Window.partitionBy("volunteer_id").orderBy(
        F.desc("skill_match"), F.desc_nulls_last("priority_value"), "request_id")
    return (found.withColumn("rank", F.dense_rank().over(best)).where(F.col("rank") <= k).distinct()
            .join(requests.select("request_id", "title"), "request_id")
            .select("volunteer_id", F.col("rank").cast("bigint"), "request_id", "title", "skill_match"))


RECOMMEND_REQUESTS_SQL = f"""
WITH maxima AS (
    SELECT request_id, 1.5 * sum(value + 1) AS most FROM request_skill GROUP BY request_id),
near AS (
    SELECT DISTINCT r.volunteer_id, l.request_id
    FROM volunteer_range r JOIN request_location l USING (city_id)),
earned AS (
    SELECT n.volunteer_id, n.request_id, sum(coalesce(s.value + 1, 0) * CASE WHEN EXISTS (
        SELECT 1 FROM interest_assignment i
        WHERE i.volunteer_id = n.volunteer_id AND i.interest_name = s.skill_name) THEN 1.5 ELSE 1 END) AS points
    FROM near n
    JOIN (SELECT DISTINCT request_id, skill_name, value FROM request_skill) s USING (request_id)
    JOIN (SELECT DISTINCT volunteer_id, skill_name FROM skill_assignment) h
      ON h.volunteer_id = n.volunteer_id AND h.skill_name = s.skill_name
    WHERE NOT EXISTS (SELECT 1 FROM volunteer_application a
                      WHERE a.volunteer_id = n.volunteer_id AND a.request_id = n.request_id)
    GROUP BY ALL)
SELECT volunteer_id, row_number() OVER (
           PARTITION BY volunteer_id
           ORDER BY CAST(points AS DOUBLE) / CAST(most AS DOUBLE) DESC, priority_value DESC NULLS LAST, request_id) AS rank,
       request_id, title, CAST(points AS DOUBLE) / CAST(most AS DOUBLE) AS skill_match
FROM earned JOIN maxima USING (request_id) JOIN help_request q ON q.id = request_id
WHERE most != 0 AND register_by_date > DATE '{REPORT_DATE}'
QUALIFY rank <= 5
"""


def repeat_volunteers(t: TableSet) -> DataFrame:
    """Per volunteer, the requests they staffed and how many fell in successive months.

    A request counts in the month it starts. Months without a gap between them
    make a run; ``consecutive_requests`` are those in runs of two months or more,
    ``longest_run`` is the longest run's months. ``dropped_out`` marks volunteers
    who staffed a single request.
    """
    started = t.help_request.where("start_date is not null").select(
        F.col("id").alias("request_id"), F.trunc("start_date", "month").alias("month"))
    months = (t.volunteer_assignment.distinct().join(started, "request_id")
              .groupBy("volunteer_id", "month").agg(F.count("*").alias("requests")))
    # In a run, the month's number grows as fast as its place, so their difference stays.
    place = F.row_number().over(Window.partitionBy("volunteer_id").orderBy("month"))
    runs = (months.withColumn("run", F.year("month") * 12 + F.month("month") - place)
            .groupBy("volunteer_id", "run")
            .agg(F.sum("requests").alias("requests"), F.count("*").alias("months"),
                 F.min("month").alias("first_month"), F.max("month").alias("last_month")))
    return runs.groupBy("volunteer_id").agg(
        F.sum("requests").alias("requests"), F.sum("months").alias("months"),
        F.sum(F.when(F.col("months") > 1, F.col("requests")).otherwise(0)).alias("consecutive_requests"),
        F.max("months").alias("longest_run"), F.min("first_month").alias("first_month"),
        F.max("last_month").alias("last_month"), (F.sum("requests") == 1).alias("dropped_out"))


REPEAT_VOLUNTEERS_SQL = """
WITH RECURSIVE staffed AS (
    SELECT DISTINCT a.volunteer_id, a.request_id, CAST(date_trunc('month', r.start_date) AS DATE) AS month
    FROM volunteer_assignment a JOIN help_request r ON r.id = a.request_id
    WHERE r.start_date IS NOT NULL),
served AS (SELECT DISTINCT volunteer_id, month FROM staffed),
runs AS (
    SELECT volunteer_id, month, 1 AS length FROM served
    UNION ALL
    SELECT s.volunteer_id, s.month, runs.length + 1
    FROM runs JOIN served s ON s.volunteer_id = runs.volunteer_id AND s.month = runs.month + INTERVAL 1 MONTH),
longest AS (SELECT volunteer_id, max(length) AS longest_run FROM runs GROUP BY volunteer_id)
SELECT volunteer_id, count(*) AS requests, count(DISTINCT month) AS months,
       count(*) FILTER (WHERE EXISTS (
           SELECT 1 FROM served n WHERE n.volunteer_id = staffed.volunteer_id
           AND n.month IN (staffed.month - INTERVAL 1 MONTH, staffed.month + INTERVAL 1 MONTH))),
       any_value(longest_run), min(month), max(month), count(*) = 1
FROM staffed JOIN longest USING (volunteer_id) GROUP BY volunteer_id
"""
