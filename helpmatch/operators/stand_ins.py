"""Who could take over if a volunteer drops out.

Volunteers alike in skills are interchangeable here, so sets of skills are compared,
not people, and each set once for all places it is asked for in a city. Sets of a city
are compared in tiles, from which only the most similar ones are returned.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from helpmatch.functions.tiles import compare_in_tiles, shared_weights
from helpmatch.session import stored
from helpmatch.sources.tables import TableSet

CROWDED = 20_000  # different sets of skills in a city from which they are compared in parts

_FOUND = pa.schema([("city_id", pa.string()), ("asked", pa.string()), ("other", pa.string()),
                    ("free", pa.int64()), ("similarity", pa.float64())])


def _most_similar(asked: pa.Table, offered: pa.Table, k: int) -> pa.Table:
    """For each set ``asked`` for, the most similar ones ``offered`` that have ``k`` free people together."""
    if not len(asked) or not len(offered):
        return _FOUND.empty_table()
    offered = offered.sort_by("set")
    free = offered["free"].to_numpy()
    sizes, others = (np.diff(table["skills"].combine_chunks().offsets.to_numpy()) for table in (asked, offered))
    found = []
    for rows, both, _ in shared_weights(asked["skills"], offered["skills"]):
        similar = both / (sizes[rows, None] + others - both)
        open_rows, most = np.arange(len(similar)), 4 * k
        while len(open_rows):
            # Most sets have enough people among the first few; only the others are sorted further.
            most = min(most, len(free))
            near = np.argpartition(-similar[open_rows], most - 1, axis=1)[:, :most]
            score = np.take_along_axis(similar[open_rows], near, axis=1)
            order = np.argsort(-score, axis=1, kind="stable")
            near, score = np.take_along_axis(near, order, axis=1), np.take_along_axis(score, order, axis=1)
            ahead = np.cumsum(free[near], axis=1) - free[near]
            done = (ahead[:, -1] >= k) | (score[:, -1] == 0) | (most == len(free))
            row, place = np.nonzero((ahead < k) & (score > 0) & done[:, None])
            found.append((open_rows[row] + rows.start, near[row, place], score[row, place]))
            open_rows, most = open_rows[~done], 4 * most
    row, other, score = map(np.concatenate, zip(*found))
    return pa.table({"city_id": asked["city_id"].take(row), "asked": asked["set"].take(row),
                     "other": offered["set"].take(other), "free": free[other], "similarity": score}, _FOUND)


def stand_in_volunteers(t: TableSet, k: int = 5, crowded: int = CROWDED) -> DataFrame:
    """(request_id, volunteer_id, rank, stand_in, similarity): up to ``k`` per staffed place.

    A stand-in has one of the request's cities in their range, is not assigned to it, and
    shares a skill with the volunteer. ``similarity`` is the number of skills both hold over
    the number either holds. No better stand-in is missed; which of equals are named is open.
    """
    # A set of skills goes by the lowest id of those who have it.
    skills = stored(t.skill_assignment.groupBy("volunteer_id").agg(
        F.array_sort(F.collect_set("skill_name")).alias("skills")), "skills")
    sets = stored(skills.groupBy("skills").agg(F.min("volunteer_id").alias("set")), "sets")
    holders = stored(skills.join(sets, "skills").select("volunteer_id", "set"), "holders")
    assigned = t.volunteer_assignment.distinct()
    staffed = stored(assigned.join(holders, "volunteer_id").select("request_id", "volunteer_id", "set"), "staffed")
    wanted = stored(staffed.select("request_id", "set").distinct()
                    .join(t.request_location.select("request_id", "city_id").distinct(), "request_id"), "wanted")
    living = (t.volunteer_range.distinct().join(holders, "volunteer_id")
              .join(assigned.select("volunteer_id", F.lit(0).alias("idle")).distinct(), "volunteer_id", "left")
              .withColumn("idle", F.coalesce("idle", F.lit(1))))
    # Of people with the same skills in a city, a few who are assigned to nothing are enough for
    # every request. Where these are lacking, as many more are kept as one request can bar.
    taken = (living.join(assigned, "volunteer_id").groupBy("city_id", "set", "request_id").count()
             .groupBy("city_id", "set").agg(F.max("count").alias("taken")))
    same = Window.partitionBy("city_id", "set")
    barred = F.when(F.sum("idle").over(same) >= k, 0).otherwise(F.coalesce("taken", F.lit(0)))
    people = stored(living.join(taken, ["city_id", "set"], "left").withColumn("taken", barred)
                    .withColumn("place", F.row_number().over(same.orderBy(F.desc("idle"), "volunteer_id")))
                    .where(F.col("place") <= F.col("taken") + k), "people")
    offered = stored(people.groupBy("city_id", "set").agg((F.count("*") - F.max("taken")).alias("free")), "offered")

    def weighted(rows: DataFrame) -> DataFrame:
        return rows.join(sets, "set").withColumn(
            "skills", F.transform("skills", lambda skill: F.struct(skill, F.lit(1.0).alias("weight"))))

    asked = stored(wanted.select("city_id", "set").distinct(), "asked")
    near = compare_in_tiles(
        weighted(asked), weighted(offered), "city_id", ("set", "set"), (asked, offered),
        "city_id string, asked string, other string, free bigint, similarity double",
        lambda some, others: _most_similar(some, others, k), crowded)
    best = Window.partitionBy("city_id", "asked").orderBy(F.desc("similarity"), "other")
    ahead = F.coalesce(F.sum("free").over(best.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    choices = (near.withColumn("ahead", ahead).where(F.col("ahead") < k)
               .join(people.select("city_id", F.col("set").alias("other"), F.col("volunteer_id").alias("stand_in")),
                     ["city_id", "other"])
               .select("city_id", F.col("asked").alias("set"), "stand_in", "similarity"))
    barred = assigned.select("request_id", F.col("volunteer_id").alias("stand_in"))
    order = Window.partitionBy("request_id", "set").orderBy(F.desc("similarity"), "stand_in")
    ranked = (wanted.join(choices, ["city_id", "set"])
              .select("request_id", "set", "stand_in", "similarity").distinct()
              .join(barred, ["request_id", "stand_in"], "left_anti")
              .withColumn("rank", F.row_number().over(order).cast("bigint")).where(F.col("rank") <= k))
    return staffed.join(ranked, ["request_id", "set"]).select(
        "request_id", "volunteer_id", "rank", "stand_in", "similarity")
