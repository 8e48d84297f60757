"""People and requests of a city are compared without a row per pair."""

import datetime as dt

import pyarrow as pa
from pyspark.sql import functions as F

from helpmatch.functions.tiles import compare_in_tiles
from helpmatch.operators.stand_ins import stand_in_volunteers
from helpmatch.operators.volunteers import recommend_requests
from helpmatch.sources.tables import TableSet


def shuffled_rows(df):
    """Rows that went through shuffles when ``df`` last ran."""
    def walk(node):
        if node.nodeName() == "AdaptiveSparkPlan":
            return walk(node.executedPlan())
        if "QueryStage" in node.nodeName():
            return walk(node.plan())
        written = node.metrics().get("shuffleRecordsWritten")
        rows = written.get().value() if written.isDefined() else 0
        return rows + sum(walk(node.children().apply(i)) for i in range(node.children().size()))
    return walk(df._jdf.queryExecution().executedPlan())


def crowded_city(spark, n):
    """``n`` made-up volunteers and ``n`` requests in one city, all with one skill."""
    people = spark.range(n).select(F.format_string("v%05d", "id").alias("volunteer_id"))
    requests = spark.range(n).select("id")
    city, skill = F.lit("c").alias("city_id"), F.lit("A").alias("skill_name")
    return TableSet.from_frames(spark, {
        "volunteer_range": people.select("volunteer_id", city),
        "skill_assignment": people.select("volunteer_id", skill),
        "interest_assignment": people.limit(0).select("volunteer_id", F.lit("A").alias("interest_name")),
        "help_request": requests.select("id", F.lit("t").alias("title"), (F.col("id") % 7).alias("priority_value"),
                                        F.lit(dt.date(2030, 1, 1)).alias("register_by_date")),
        "request_skill": requests.select(F.col("id").alias("request_id"), skill, F.lit(1).alias("value")),
        "request_location": requests.select(F.col("id").alias("request_id"), city),
        "volunteer_application": people.select("volunteer_id", F.lit(6).alias("request_id")),
        "volunteer_assignment": people.where("volunteer_id < 'v00100'").select(
            "volunteer_id", (F.substring("volunteer_id", 2, 5).cast("bigint") % 50).alias("request_id"))})


def test_recommendations_shuffle_no_pairs(spark):
    n = 300
    best = recommend_requests(crowded_city(spark, n), dt.date(2024, 6, 1))
    rows = best.collect()
    # Of equal matches the highest priority comes first, then the lowest id; 6 was applied to.
    assert {(r["rank"], r["request_id"]) for r in rows} == {(1, 13), (2, 20), (3, 27), (4, 34), (5, 41)}
    assert len(rows) == 5 * n
    assert shuffled_rows(best) < n * n / 4


def test_stand_ins_do_not_multiply_with_the_staff_of_one_request(spark):
    n = 400
    t = crowded_city(spark, n)
    # Request 0 has half of the people; every third of them has a second skill of their own.
    people = spark.range(n).select(F.format_string("v%05d", "id").alias("volunteer_id"), "id")
    own = people.where("id % 3 = 0").select("volunteer_id", F.concat(F.lit("s"), "id").alias("skill_name"))
    t = t.replace(skill_assignment=t.skill_assignment.unionByName(own), volunteer_assignment=people.where(
        "id % 2 = 0").select("volunteer_id", F.lit(0).alias("request_id")))
    found = stand_in_volunteers(t)
    rows = found.collect()
    assert len(rows) == 5 * n // 2
    assert all(int(r["stand_in"][1:]) % 2 for r in rows)
    assert {r["similarity"] for r in rows} == {1.0, 0.5}
    assert shuffled_rows(found) < 20 * n


def test_tiles_cover_every_pair_once(spark):
    left = spark.range(50).select("id", (F.col("id") % 3).alias("key"))
    right = spark.range(40).select(F.col("id").alias("other"), (F.col("id") % 4).alias("key"))

    def pairs(a, b):
        both = [(x, y) for x in a["id"].to_pylist() for y in b["other"].to_pylist()]
        return pa.table({"id": pa.array([x for x, _ in both], pa.int64()),
                         "other": pa.array([y for _, y in both], pa.int64())})

    found = compare_in_tiles(left, right, "key", ("id", "other"), (left, right), "id bigint, other bigint",
                             pairs, rows=4).collect()
    assert sorted(map(tuple, found)) == [(x, y) for x in range(50) for y in range(40) if x % 3 == y % 4]
