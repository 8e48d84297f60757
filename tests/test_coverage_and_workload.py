"""Coverage gaps, fill rates, workloads, latency, skill supply and the sign-up funnel
on hand-built rows."""

import datetime as dt
import itertools

from helpmatch.operators import registration, reports, staffing

from tests.conftest import rows_of
from tests.worked_example import AS_OF, d, example_tables, ts


def _request(rid, start, end, head=1, beneficiary=10):
    return (rid, f"request {rid} needed", beneficiary, head, 1, start, end, None)


def _brute_workload(assignments, periods):
    """Workload by comparing every pair of assignments and every day."""
    out = []
    for vid in sorted({v for _, v in assignments}):
        held = sorted({r for r, v in assignments if v == vid})
        dated = [periods[r] for r in held
                 if r in periods and None not in periods[r] and periods[r][1] >= periods[r][0]]
        pairs = sum(1 for (s1, e1), (s2, e2) in itertools.combinations(dated, 2)
                    if s1 <= e2 and s2 <= e1)
        days = {s + dt.timedelta(n) for s, e in dated for n in range((e - s).days + 1)}
        peak = max((sum(1 for s, e in dated if s <= day <= e) for day in days), default=0)
        out.append((vid, len(held), len(dated), pairs, peak, peak > 1))
    return out


def test_workload_equals_pairwise_count(spark):
    periods = {
        1: (d(7, 1), d(7, 3)),
        2: (d(7, 3), d(7, 5)),        # touches 1 on its last day: they overlap
        3: (d(7, 6), d(7, 6)),        # one day, after both
        4: (d(7, 2), d(7, 10)),       # spans 1, 2 and 3
        5: (None, d(7, 9)),           # no start: not dated
        6: (d(8, 5), d(8, 1)),        # ends before it starts: not dated
        7: (d(1, 1, 2023), d(12, 31, 2024)),
    }
    requests = [_request(r, s, e) for r, (s, e) in periods.items()]
    assignments = [(1, "v1"), (2, "v1"), (3, "v1"), (4, "v1"), (5, "v1"), (6, "v1"),
                   (1, "v2"), (3, "v2"), (1, "v3"), (7, "v3"), (2, "v3"), (4, "v3"),
                   (5, "v4"), (99, "v4"),            # unknown request 99
                   (2, "v2"), (2, "v2")]             # a stored pair repeated
    t = example_tables(spark, help_request=requests, volunteer_assignment=assignments)
    assert rows_of(staffing.volunteer_workload(t)) == _brute_workload(assignments, periods)


def test_workload_of_a_busy_volunteer(spark):
    # Many assignments on few distinct days: the day-level sweep must equal pairwise counting.
    periods = {r: (d(3, 1 + r % 5), d(3, 3 + r % 7)) for r in range(1, 41)}
    requests = [_request(r, s, e) for r, (s, e) in periods.items()]
    assignments = [(r, "busy") for r in periods] + [(r, "calm") for r in (1, 9)]
    t = example_tables(spark, help_request=requests, volunteer_assignment=assignments)
    assert rows_of(staffing.volunteer_workload(t)) == _brute_workload(assignments, periods)


def test_fill_rate(spark):
    requests = [_request(1, None, None, head=3, beneficiary=10),
                _request(2, None, None, head=1, beneficiary=10),
                _request(3, None, None, head=None, beneficiary=20),
                _request(4, None, None, head=2, beneficiary=None),
                _request(5, None, None, head=0, beneficiary=30)]
    apps = [(1, 1, "v1", ts(5, 1), True), (2, 1, "v1", ts(5, 2), True),
            (3, 1, "v2", ts(5, 3), None), (4, 2, "v2", ts(5, 3), True),
            (5, 2, "v3", ts(5, 4), True), (6, 4, "v9", ts(5, 5), True)]
    t = example_tables(spark, help_request=requests, volunteer_application=apps)
    # Beneficiary 10: request 1 met by v1 only (1 of 3), request 2 capped at 1 of 1.
    assert rows_of(reports.beneficiary_fill_rate(t)) == [
        (10, 2, 4, 2, 0.5, round((1 / 3 + 1) / 2, 9), 1), (None, 1, 2, 1, 0.5, 0.5, 1)]


def test_signup_funnel_counts_every_form_once(spark):
    valid_id = "131052-308T"     # made up for the test; passes the check (so does form 4)
    forms = [
        (1, dt.datetime(2024, 1, 5, 9), valid_id, "01/02/1990", "001", "A", None, None, "5",
         ["Rescue"], ["001"]),
        (2, dt.datetime(2024, 1, 31, 23), None, None, None, None, None, None, None, None, []),
        (3, dt.datetime(2024, 2, 1, 0), "bad", None, None, None, None, None, None, None, []),
        (4, dt.datetime(2024, 2, 2, 0), "010101-123N", "31/02/1990", None, None, None, None,
         None, None, []),
    ]
    t = example_tables(spark, signup=forms)
    got = rows_of(registration.signup_funnel(t))
    assert got == [(d(1, 1), 2, 1, 1, 1, 0, 0, 0, 0, 0), (d(2, 1), 2, 0, 2, 0, 1, 0, 0, 1, 0)]


def test_application_latency(spark):
    requests = [_request(1, d(7, 11), d(7, 12)), _request(2, None, d(7, 12)),
                _request(3, d(5, 1), d(5, 2))]
    apps = [(1, 1, "v1", ts(7, 1), True), (2, 1, "v2", ts(7, 6), True),
            (3, 1, "v3", ts(7, 10), True), (4, 1, "v4", ts(7, 12), True),    # a day after the start
            (5, 1, "v5", ts(6, 1), False), (6, 1, "v6", None, True),
            (7, 2, "v1", ts(6, 1), True), (8, 9, "v1", ts(6, 1), True),      # request 9 is unknown
            (9, 3, "v1", ts(4, 30), None)]
    t = example_tables(spark, help_request=requests, volunteer_application=apps)
    # Request 1: lead days 10, 5, 1 and -1 -> median 3, 10th percentile -1 + 0.3 * 2.
    assert rows_of(reports.application_latency(t)) == [(1, 4, 3.0, round(-1 + 0.3 * 2, 9), -1, 10, 1)]


def test_skill_supply_demand(spark):
    requests = [(1, "a needed", 1, 1, 1, None, None, d(6, 20)),
                (2, "b needed", 1, 1, 1, None, None, d(5, 1)),      # closed before 2024-06-01
                (3, "c needed", 1, 1, 1, None, None, None)]        # no deadline: not open
    t = example_tables(
        spark, help_request=requests,
        request_skill=[(1, "Rescue", 4, 3), (1, "Rescue", None, 3), (1, "Sign", None, 1),
                       (2, "FirstAid", 1, 1), (3, "Cooking", 2, 1), (7, "Rescue", 5, 1)],
        skill_assignment=[("v1", "Rescue"), ("v1", "Rescue"), ("v2", "Rescue"),
                          ("v1", "FirstAid"), ("v3", "rescue")])
    assert rows_of(reports.skill_supply_demand(t, AS_OF)) == [
        ("FirstAid", 1, 0, 0, None), ("Rescue", 2, 1, 4, 0.5), ("Sign", 0, 1, 0, None),
        ("rescue", 1, 0, 0, None)]


def test_request_fill_status(spark):
    requests = [(1, "a needed", 1, 3, 1, None, None, d(6, 20)),
                (2, "b needed", 1, 2, 1, None, None, d(5, 1)),
                (3, "c needed", 1, None, 1, None, None, None),
                (4, "d needed", 1, 4, 1, None, None, d(7, 1))]
    apps = [(1, 1, "v1", ts(5, 1), True), (2, 1, "v1", ts(5, 2), True),    # v1 also assigned
            (3, 1, "v2", ts(5, 3), True), (4, 1, "v3", ts(5, 3), False),
            (5, 2, "v1", ts(5, 3), True), (6, 4, "v5", ts(5, 3), True)]
    assigned = [(1, "v1"), (1, "v4"), (2, "v1"), (2, "v2"), (2, "v2"), (3, "v9")]
    t = example_tables(spark, help_request=requests, volunteer_application=apps,
                       volunteer_assignment=assigned)
    assert rows_of(reports.request_fill_status(t, AS_OF)) == [
        (1, "a needed", 3, 2, 2, 3, True, 1, "short"),
        (2, "b needed", 2, 1, 2, 2, False, 0, "filled"),
        (3, "c needed", None, 0, 1, 1, False, None, "unknown"),
        (4, "d needed", 4, 1, 0, 1, True, 4, "unfillable")]
