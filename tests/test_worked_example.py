import datetime as dt

import pytest

from helpmatch.operators import (
    changes, cities, reports, scoring, staffing, trends)

from tests.conftest import rows_of
from tests.worked_example import AS_OF, example_tables, ts


@pytest.fixture(scope="module")
def t(spark):
    return example_tables(spark)


def test_skill_importance_keeps_nulls_in_divisor(t):
    got = {r[0]: (round(r[1], 6), r[2]) for r in rows_of(reports.skill_importance(t))}
    assert got == {"Rescue": (1.666667, 1), "FirstAid": (1.0, 1), "Driving": (0.0, 0)}


def test_avg_per_beneficiary(t):
    got = [(b, round(n, 6), round(a, 6), round(k, 6))
           for b, n, a, k in rows_of(reports.avg_per_beneficiary(t, AS_OF))]
    assert got == [(10, 3.4, 31.6, 6.6), (20, 1.0, 44.0, 7.0)]


def test_monthly_gap(t):
    got = {m: diff for m, _, _, diff in rows_of(trends.monthly_gap(t))}
    assert got == {4: 1, 5: 3, 7: -2, 8: -1}


def test_skills_vs_applications_merges_namesakes(t):
    assert rows_of(trends.skills_vs_applications(t)) == [("Ann", 4, 3), ("Bo", 2, 1)]


def test_match_scores(t):
    got = [(v, r, round(s, 6)) for v, r, s in rows_of(scoring.match_scores(t))]
    assert got == [("v1", 1, 0.72381), ("v2", 1, 0.386905), ("v2", 2, 0.658333), ("v3", 4, 0.683333)]


def test_top_candidates_breaks_ties_by_lower_id(t):
    got = rows_of(scoring.top_candidates(t, k=1).select("request", "volunteer_id"))
    assert got == [(1, "v1"), (2, "v2"), (4, "v3")]


def test_staffing_outcomes_and_tables(spark, t, tmp_path):
    run = staffing.assign_volunteers(t, str(tmp_path / "run1"), AS_OF)
    assert rows_of(run.outcomes) == [(1, 6, 7, "assigned"), (2, 9, 2, "extended"),
                                     (3, None, 0, "assigned"), (4, 5, 2, "rolled_back")]
    assert rows_of(run.volunteer_assignment) == [(1, "v1"), (1, "v2"), (2, "v2")]
    deadlines = {r[0]: r[1] for r in run.help_request.select("id", "register_by_date").collect()}
    assert deadlines[2] == dt.date(2024, 5, 8)
    # Rerunning on the output adds no pair.
    again = staffing.assign_volunteers(
        t.replace(volunteer_assignment=run.volunteer_assignment), str(tmp_path / "run2"), AS_OF)
    assert rows_of(again.volunteer_assignment) == rows_of(run.volunteer_assignment)


def test_staffing_by_people(t):
    got = rows_of(staffing.staffing_outcomes_by_people(t, AS_OF))
    assert got == [(1, 6, 2, "rolled_back"), (2, 9, 1, "extended"), (3, None, 0, "assigned"),
                   (4, 5, 1, "rolled_back")]


def test_need_changes_add_differences(spark):
    feed = [(1, ts(6, 1), "UPDATE", 4, "Rescue", 5, 8),
            (2, ts(6, 2), "UPDATE", 4, "Rescue", 8, 6),
            (2, ts(6, 2), "UPDATE", 4, "Rescue", 8, 6),       # redelivered copy
            (3, ts(6, 3), "UPDATE", 4, "Unknown", 1, 9),      # key not in request_skill
            (4, ts(6, 4), "INSERT", 3, "Cooking", None, 2),
            (5, ts(6, 5), "DELETE", 2, "Rescue", 9, None)]
    t = example_tables(spark, need_change=feed)
    counts = {r[0]: r[1] for r in changes.requests_after_changes(t)
              .select("id", "number_of_volunteers").collect()}
    assert counts == {1: 6, 2: 9, 3: 1, 4: 8}
    skills = rows_of(changes.skills_after_changes(t))
    assert (4, "Rescue", 6, 0) in skills
    assert (3, "Cooking", 2, None) in skills
    assert not [r for r in skills if r[0] == 2]


def test_city_reports(t):
    assert rows_of(cities.volunteers_per_city(t)) == [("Alpha", 2), ("Beta", 2), ("Gamma", 1)]
    assert rows_of(cities.applicants_per_city(t)) == [("Alpha", 3), ("Beta", 3), ("Gamma", 1)]


def test_staffing_chosen_requests_as_list_or_frame(spark, t):
    by_list = rows_of(staffing.staffing_outcomes(t, AS_OF, request_ids=[2, 4]))
    ids = spark.createDataFrame([(2,), (4,), (4,), (99,)], "request_id bigint")
    by_frame = rows_of(staffing.staffing_outcomes(t, AS_OF, request_ids=ids))
    assert by_list == by_frame == [(2, 9, 2, "extended"), (4, 5, 2, "rolled_back")]
