"""Sketch-based counts stay within 5% and are exact for small groups."""

import os

from pyspark.sql import functions as F

from helpmatch.operators import cities, reports
from helpmatch.sources.tables import TableSet, read_tables


def _check(estimates, exact):
    assert set(estimates) == set(exact)
    for key, count in exact.items():
        est = estimates[key]
        if count < 100:
            assert est == count, (key, est, count)
        else:
            assert abs(est - count) <= 0.05 * count, (key, est, count)


def test_applicants_per_request(spark, data_dir):
    t = read_tables(spark, os.path.join(data_dir, "sf0.01"))
    est = dict(reports.approx_applicants_per_request(t).collect())
    exact = dict(t.volunteer_application.groupBy("request_id")
                 .agg(F.countDistinct("volunteer_id")).collect())
    assert max(exact.values()) >= 100
    _check(est, exact)


def test_applicants_per_city(spark, data_dir):
    t = read_tables(spark, os.path.join(data_dir, "sf0.01"))
    est = {r[0]: r[1] for r in cities.approx_applicants_per_city(t).collect()}
    exact = {r[0]: r[1] for r in cities.applicants_per_city(t).collect()}
    assert max(exact.values()) >= 100
    _check(est, exact)


def test_many_groups_just_below_a_hundred_are_exact(spark):
    applications = spark.range(0, 2000 * 99).select(
        (F.col("id") / 99).cast("bigint").alias("request_id"),
        F.concat(F.lit("v"), F.col("id")).alias("volunteer_id"))
    t = TableSet.from_frames(spark, {"volunteer_application": applications})
    wrong = reports.approx_applicants_per_request(t).where("estimated_applicants != 99")
    assert wrong.count() == 0
