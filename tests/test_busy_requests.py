"""Requests with very many applicants take no more memory than others, and are counted whole."""

import os

import pytest
from pyspark.sql import functions as F

from helpmatch.operators import cities
from helpmatch.plans import jobs
from helpmatch.sources.tables import TableSet

from tests.conftest import rows_of
from tests.test_plans import plan_of


def test_applicants_of_a_request_in_very_many_cities(spark):
    # Made up: request 0 is located in all of 200 cities, of which two are namesakes and two nameless.
    names = F.when(F.col("id") < 2, None).when(F.col("id") < 4, "twin").otherwise(F.concat(F.lit("c"), "id"))
    located = spark.range(200).select(F.lit(0).alias("request_id"), F.col("id").cast("string").alias("city_id"))
    t = TableSet.from_frames(spark, {
        "city": spark.range(201).select(F.col("id").cast("string"), names.alias("name")),
        "request_location": located.unionByName(spark.createDataFrame([(1, "7"), (1, "7"), (2, "1")], located.schema)),
        "volunteer_application": spark.range(900).selectExpr(
            "id", "if(id < 600, 0, id % 2 + 1) as request_id", "concat('v', id % 500) as volunteer_id")})
    expected = {f"c{i}": 500 for i in range(4, 200)} | {"twin": 500, None: 500}
    assert dict(rows_of(cities.applicants_per_city(t))) == expected


@pytest.mark.parametrize("name", [
    "applicants_per_city", "city_supply_vs_applicants", "out_of_range_applicants",
    "applicant_skill_matches_distinct", "smallest_team", "match_scores"])
def test_applications_stream_past_what_is_looked_up(spark, data_dir, name):
    assert "ShuffledHashJoin" in plan_of(getattr(jobs, name)(spark, os.path.join(data_dir, "sf0.001")))
