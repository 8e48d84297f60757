"""A key holding a third of all rows is split across tasks, and results stay whole."""

import pytest
from pyspark.sql import functions as F
from helpmatch.sources.tables import TableSet

SKEW_CONF = {
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "2",
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "1k",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "1k",
    "spark.sql.adaptive.coalescePartitions.enabled": "false",
}


@pytest.fixture
def skew_conf(spark):
    old = {k: spark.conf.get(k, None) for k in SKEW_CONF}
    for k, v in SKEW_CONF.items():
        spark.conf.set(k, v)
    yield
    for k, v in old.items():
        if v is None:
            spark.conf.unset(k)
        else:
            spark.conf.set(k, v)


def hot_tables(spark):
    # One made-up volunteer "hot" sends a third of all applications.
    n = 30000
    apps = spark.range(n).select(
        F.col("id"),
        (F.col("id") % 10000).alias("request_id"),
        F.when(F.col("id") % 3 == 0, F.lit("hot"))
         .otherwise(F.concat(F.lit("v"), (F.col("id") % 997).cast("string"))).alias("volunteer_id"),
        F.lit(None).cast("timestamp_ntz").alias("modified"),
        F.lit(True).alias("is_valid"))
    skills = ["A", "B", "C"]
    needs = spark.range(10000).select(
        F.col("id").alias("request_id"),
        F.explode(F.array(*[F.lit(s) for s in skills[:2]])).alias("skill_name"),
        F.lit(1).cast("bigint").alias("min_need"), F.lit(1).cast("bigint").alias("value"))
    people = apps.select("volunteer_id").distinct()
    holds = people.select("volunteer_id",
                          F.explode(F.array(*[F.lit(s) for s in skills])).alias("skill_name"))
    return TableSet.from_frames(spark, {"volunteer_application": apps, "request_skill": needs,
                                        "skill_assignment": holds})


def test_hot_volunteer_workload_is_whole(spark):
    """A made-up volunteer holding a third of all assignments: exact pair counts without pairing."""
    import datetime as dt

    import numpy as np

    from helpmatch.operators import staffing

    n = 3000
    rng = np.random.default_rng(7)
    starts = rng.integers(0, 60, n)
    lengths = rng.integers(0, 10, n)
    base = dt.date(2024, 3, 1)
    requests = spark.createDataFrame(
        [(i, base + dt.timedelta(int(s)), base + dt.timedelta(int(s + ln)))
         for i, (s, ln) in enumerate(zip(starts, lengths))],
        "id bigint, start_date date, end_date date")
    owner = ["hot" if i % 3 == 0 else f"v{i % 101}" for i in range(n)]
    assigned = spark.createDataFrame(list(enumerate(owner)), "request_id bigint, volunteer_id string")
    t = TableSet.from_frames(spark, {"help_request": requests, "volunteer_assignment": assigned})
    got = {r[0]: r[1:] for r in staffing.volunteer_workload(t).collect()}

    for vid in ("hot", "v5"):
        idx = np.array([i for i in range(n) if owner[i] == vid])
        s, e = starts[idx], starts[idx] + lengths[idx]
        overlap = (s[:, None] <= e[None, :]) & (s[None, :] <= e[:, None])
        pairs = int((overlap.sum() - len(idx)) // 2)
        depth = max(int(((s <= d) & (d <= e)).sum()) for d in range(0, 70))
        assert got[vid] == (len(idx), len(idx), pairs, depth, depth > 1)


def test_hot_request_fill_status_is_whole(spark, skew_conf):
    """A made-up campaign request receiving a third of all applications, counted whole."""
    from helpmatch.operators import reports

    n = 30000
    apps = spark.range(n).select(
        F.col("id"),
        F.when(F.col("id") % 3 == 0, F.lit(0)).otherwise(F.col("id") % 500).cast("bigint")
        .alias("request_id"),
        F.concat(F.lit("v"), (F.col("id") % 4001).cast("string")).alias("volunteer_id"),
        F.lit(None).cast("timestamp_ntz").alias("modified"),
        (F.col("id") % 7 != 0).alias("is_valid"))
    requests = spark.range(500).select(
        F.col("id"), F.lit("r").alias("title"), (F.col("id") % 50 + 1).alias("number_of_volunteers"))
    assigned = apps.where("id % 11 = 0").select("request_id", "volunteer_id").distinct()
    t = TableSet.from_frames(spark, {"volunteer_application": apps, "help_request": requests,
                                     "volunteer_assignment": assigned})
    got = {r["request_id"]: (r["applicants"], r["assigned"], r["reachable"])
           for r in reports.request_fill_status(t, "2024-06-01").collect()}
    valid = apps.where("is_valid").select("request_id", "volunteer_id").distinct()
    want_apps = dict(valid.groupBy("request_id").count().collect())
    want_assigned = dict(assigned.groupBy("request_id").count().collect())
    want_reach = dict(valid.unionByName(assigned).distinct().groupBy("request_id").count().collect())
    assert len(got) == 500
    for rid, (a, s, r) in got.items():
        assert (a, s, r) == (want_apps.get(rid, 0), want_assigned.get(rid, 0), want_reach.get(rid, 0))
    assert got[0][0] > 3000


def capital_tables(spark, volunteers, requests):
    # Made up: everybody and everything is in the capital, some also in another city; skills are any of eight.
    def links(n, seed, prefix, entity, name, values, chance):
        drawn = F.pmod(F.xxhash64("id", "value", F.lit(seed)), F.lit(100)) < chance
        return (spark.range(n).withColumn("value", F.explode(F.array(*map(F.lit, values)))).where(drawn)
                .select(F.concat(F.lit(prefix), "id").alias(entity), F.col("value").alias(name)))
    return TableSet.from_frames(spark, {
        "volunteer_range": links(volunteers, 1, "v", "volunteer_id", "city_id", ["capital"], 100)
        .unionByName(links(volunteers, 1, "v", "volunteer_id", "city_id", ["a", "z"], 20)),
        "skill_assignment": links(volunteers, 2, "v", "volunteer_id", "skill_name", "ABCDEFGH", 40),
        "request_location": links(requests, 3, "", "request_id", "city_id", ["capital"], 100)
        .unionByName(links(requests, 3, "", "request_id", "city_id", ["a", "z"], 20)),
        "request_skill": links(requests, 4, "", "request_id", "skill_name", "ABCDEFGH", 25)})
