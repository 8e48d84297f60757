"""Hand-worked answers for the yearly trend, skills against travel, and the nightly run."""

import datetime as dt

import pytest

from helpmatch.operators import staffing, trends
from helpmatch.plans.nightly import nightly_staffing

from tests.conftest import rows_of
from tests.worked_example import AS_OF, d, example_tables, ts


def test_rising_applications_and_seasonal_requests(spark):
    months = [m for m, n in ((1, 1), (2, 5), (3, 1)) for _ in range(n)]
    t = example_tables(
        spark, help_request=[(i, "x", 1, 1, 1, d(m, 5), None, None) for i, m in enumerate(months)],
        volunteer_application=[(10 * m + i, 1, "v1", ts(m, 5), True) for m in range(1, 5) for i in range(m)])
    got = {r["series"]: r for r in trends.seasonal_trend(t).collect()}
    rising, seasonal = got["applications"], got["requests"]
    assert (rising["pattern"], rising["total"], rising["peak_month"], rising["low_month"]) == (
        "rising", 10, 4, 1)
    assert (rising["trend_corr"], rising["slope_per_month"], rising["seasonal_swing"]) == (1.0, 1.0, 1.2)
    assert (seasonal["pattern"], seasonal["total"], seasonal["peak_month"]) == ("seasonal", 7, 2)
    assert seasonal["slope_per_month"] == pytest.approx(0)


def test_travel_readiness_by_number_of_skills(spark):
    rows = rows_of(trends.skill_travel_relation(example_tables(spark)))
    assert [r[:4] for r in rows] == [(0, 1, 200.0, 200.0), (1, 2, 400.0, 400.0), (2, 1, 100.0, 100.0)]
    assert [r[4] for r in rows] == pytest.approx([-100 / (2 * 87500) ** 0.5] * 3)


def test_an_edited_need_changes_how_a_request_is_staffed(spark, tmp_path):
    feed = [(1, ts(5, 20), "UPDATE", 4, "Rescue", 5, 2)]
    before = nightly_staffing(example_tables(spark), str(tmp_path / "before"), AS_OF)
    after = nightly_staffing(example_tables(spark, need_change=feed), str(tmp_path / "after"), AS_OF)
    assert before.outcomes.where("request_id = 4").first()["outcome"] == "rolled_back"
    assert after.outcomes.where("request_id = 4").first()["outcome"] == "assigned"
    assert (4, "v3") in rows_of(after.volunteer_assignment)
    assert (4, "v3") not in rows_of(before.volunteer_assignment)


def test_deadlines_are_judged_today_unless_told_otherwise(spark):
    today = dt.date.today()
    t = example_tables(spark, help_request=[
        (1, "x", 1, 1, 1, None, None, today + dt.timedelta(9)), (2, "y", 1, 1, 1, None, None, today - dt.timedelta(9))])
    got = {r["request_id"]: r["outcome"] for r in staffing.staffing_outcomes(t).collect()}
    assert got == {1: "assigned", 2: "extended"}
