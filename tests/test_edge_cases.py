"""NULLs, short titles, constant series and other rows the bulk data lacks."""

import datetime as dt

import pytest
from pyspark.sql import functions as F
from pyspark.sql import types as T

from helpmatch.functions.dates import age_in_years, parse_form_date
from helpmatch.operators import reports, scoring, trends
from helpmatch.operators.registration import classify_forms
from helpmatch.schema import SCHEMAS

from tests.conftest import rows_of
from tests.worked_example import d, example_tables, ts


def test_request_label_with_null_parts(spark):
    t = example_tables(spark, help_request=[
        (1, None, 1, 1, 1, d(5, 1, 2023), d(5, 3, 2023), None),
        (2, "Ääni ", 1, 1, 1, None, None, None)])
    assert rows_of(reports.request_labels(t)) == [
        (1, " - from 2023-05-01 to 2023-05-03"), (2, "Ääni  - from  to ")]


def test_travel_score_constant_or_null(spark):
    people = [("a", None, None, "A", None, None, 50), ("b", None, None, "B", None, None, 50),
              ("c", None, None, "C", None, None, None)]
    t = example_tables(spark, volunteer=people)
    assert rows_of(scoring.travel_scores(t)) == [("a", 0.0), ("b", 0.0), ("c", 0.0)]


def test_correlation_of_constant_series_is_null(spark):
    apps = [(i, 1, "v1", dt.datetime(2024, m, 1), True) for i, m in enumerate([1, 2, 3], 1)]
    reqs = [(1, "x needed", 1, 1, 1, d(m, 1), d(m, 2), d(m, 1)) for m in [1]]
    t = example_tables(spark, volunteer_application=apps, help_request=reqs)
    assert rows_of(trends.month_correlation(t)) == [(None, None)]


def test_null_values_in_skill_importance_and_max_points(spark):
    t = example_tables(spark, request_skill=[(1, "A", 1, 3), (1, "A", 1, None), (2, "B", 1, None)])
    assert rows_of(reports.skill_importance(t)) == [("A", 1.5, 1), ("B", None, None)]
    assert rows_of(scoring.request_max_points(t)) == [(1, 6.0), (2, None)]




def test_age_rules(spark):
    df = spark.createDataFrame(
        [(dt.date(2000, 2, 29), dt.date(2001, 2, 28), 0), (dt.date(2000, 2, 29), dt.date(2001, 3, 1), 1),
         (dt.date(1980, 6, 1), dt.date(2024, 6, 1), 44), (dt.date(1990, 6, 2), dt.date(2024, 6, 1), 33)],
        "b date, a date, want int")
    got = df.select(age_in_years(F.col("b"), F.col("a")).alias("age"), "want").collect()
    assert all(r.age == r.want for r in got)


def test_form_dates(spark):
    df = spark.createDataFrame([("1/2/1990",), ("12/31/1990",), ("1990-02-03",), ("02/31/1990",),
                                ("31/12/1990",), ("1990-2-3",), (" 1/2/1990",), (None,)], "s string")
    got = [r[0] for r in df.select(parse_form_date(F.col("s"))).collect()]
    assert got == [dt.date(1990, 1, 2), dt.date(1990, 12, 31), dt.date(1990, 2, 3), None, None, None,
                   None, None]


def test_form_reasons_in_order(spark):
    # Identity codes below are made up for the test.
    forms = [
        (1, ts(1, 1), None, None, None, None, None, None, None, None, None),
        (2, ts(1, 1), "111111-111D", None, None, None, None, None, None, None, None),
        (3, ts(1, 1), "v1", None, None, None, None, None, None, None, None),
        (4, ts(1, 1), "111111-111C", None, None, None, None, None, None, None, None),
        (5, ts(1, 1), "111111-111C", None, None, None, None, None, None, None, None),
        (6, ts(1, 1), "999999-999F", "02/31/1999", None, None, None, None, None, None, None),
        (7, ts(1, 1), "111111A111C", "1/2/1999", None, None, None, None, " n/a ", ["X"], []),
        (8, ts(1, 1), "010101-0101", "2001-01-01", None, None, None, None, " 42 ", None, ["001"]),
    ]
    volunteers = [("v1", None, None, None, None, None, None)]
    signup = spark.createDataFrame(forms, SCHEMAS["signup"])
    vol = spark.createDataFrame(volunteers, SCHEMAS["volunteer"])
    got = rows_of(classify_forms(signup, vol).select("signup_id", "reason"))
    assert got == [(1, "missing_id"), (2, "invalid_id"), (3, "invalid_id"), (4, "repeated_id"),
                   (5, "repeated_id"), (6, "bad_birthdate"), (7, "bad_travel_readiness"), (8, None)]


def test_existing_id_is_rejected(spark):
    forms = [(1, ts(1, 1), "111111-111C", None, None, None, None, None, "7", None, None)]
    volunteers = [("111111-111C", None, None, None, None, None, None)]
    got = classify_forms(spark.createDataFrame(forms, SCHEMAS["signup"]),
                         spark.createDataFrame(volunteers, SCHEMAS["volunteer"])).first()
    assert got.reason == "existing_id"


def test_list_of_interests_keeps_repeats_in_code_point_order(spark):
    t = example_tables(spark, interest_assignment=[("v1", "b"), ("v1", "B"), ("v1", "b"), ("v1", "ä")])
    assert rows_of(scoring.volunteer_interest_lists(t)) == [("v1", ("B", "b", "b", "ä"))]


def test_month_null_rows(spark):
    apps = [(1, 1, "v1", None, True), (2, 1, "v1", None, None), (3, 1, "v1", ts(3, 1), False)]
    t = example_tables(spark, volunteer_application=apps)
    assert rows_of(trends.applications_per_month(t)) == [(None, 1)]
    assert T.IntegerType() == trends.applications_per_month(t).schema["month"].dataType
