"""Rosters, teams, bundles and past needs against plain step-by-step versions; rows are made up."""

import datetime as dt
import itertools
import math
import random
from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

from helpmatch.functions.ranking import with_earlier
from helpmatch.operators import bundles, need_history, roster, scoring, teams
from helpmatch.session import fresh_dir

from tests.worked_example import example_tables

DAY = dt.date(2024, 1, 1)


def _one_after_another(pairs, requests):
    """The roster as one person would fill it in."""
    taken, busy, out = Counter(), defaultdict(list), []
    for request, volunteer in pairs:
        wanted, start, end = requests[request]
        if taken[request] < wanted and not any(a <= end and start <= b for a, b in busy[volunteer]):
            taken[request] += 1
            busy[volunteer].append((start, end))
            out.append((request, volunteer, taken[request]))
    return sorted(out)


@pytest.mark.parametrize("seed", [0, 1])
def test_rounds_settle_the_same_roster_as_a_loop(spark, seed):
    """One volunteer and one request hold a third of all pairs each; some periods last years."""
    draw = random.Random(seed)
    requests = {}
    for r in range(150):
        start = DAY + dt.timedelta(draw.randrange(300))
        length = draw.choice([0, 3, 10, 40, 400, 4000])
        requests[r] = (draw.choice([1, 2, 5]), start, start + dt.timedelta(length))
    requests[0] = (40, DAY, DAY + dt.timedelta(5))
    pairs = {(r, "hot") for r in requests} | {(0, f"v{i}") for i in range(150)}
    pairs |= {(draw.randrange(150), f"v{draw.randrange(40)}") for _ in range(150)}
    pairs = sorted(pairs, key=lambda p: (p[0], draw.random()))
    periods = roster.with_periods(spark.createDataFrame(
        [(r, *v) for r, v in requests.items()], "request_id long, wanted long, start_date date, end_date date"))
    numbered = spark.createDataFrame([(i * 1000, *p) for i, p in enumerate(pairs)],
                                     "number long, request_id long, volunteer_id string").join(periods, "request_id")
    got = roster.greedy_roster(numbered).select("request_id", "volunteer_id", "place").collect()
    assert sorted(map(tuple, got)) == _one_after_another(pairs, requests)


def test_periods_meet_exactly_if_they_share_a_day(spark):
    draw = random.Random(4)
    rows = [(i, DAY + dt.timedelta(draw.randrange(200)), draw.choice([0, 1, 20, 70, 150, 900_000])) for i in range(120)]
    rows = [(i, a, a + dt.timedelta(n)) for i, a, n in rows]
    found = roster.with_periods(spark.createDataFrame(rows, "request_id long, start_date date, end_date date")).collect()
    marks = [set(r["marks"]) for r in found]
    for r in found:
        for other, taken in zip(found, marks):
            shares = r["start_date"] <= other["end_date"] and other["start_date"] <= r["end_date"]
            assert bool(taken & set(r["probes"])) == shares
    assert max(map(len, marks)) < 90


def test_the_roster_takes_the_best_free_applicants(spark):
    def request(i, priority, wanted, first, last):
        return (i, "help", 1, wanted, priority, dt.date(2024, 7, first), dt.date(2024, 7, last), dt.date(2024, 6, 1))

    t = example_tables(
        spark, help_request=[request(1, 5, 1, 1, 3), request(2, 4, 2, 3, 5), request(3, 3, 1, 4, 4),
                             request(4, 2, 0, 9, 9), request(5, 1, 3, 9, 8)],
        request_skill=[(i, "Rescue", 1, 2) for i in range(1, 6)],
        request_location=[(i, "001") for i in range(1, 6)],
        volunteer_range=[(v, "001") for v in ("v1", "v2", "v3")],
        skill_assignment=[(v, "Rescue") for v in ("v1", "v2", "v3")], interest_assignment=[],
        volunteer_application=[(10 * i + j, i, f"v{j}", dt.datetime(2024, 5, 1), j != 3 or i != 1)
                               for i in range(1, 6) for j in (1, 2, 3)])
    got = roster.conflict_free_roster(t, fresh_dir(spark, "roster")).collect()
    # v3 travels most but has no valid application to 1, which then takes v2; of 3's, only v2 is free.
    assert sorted((r["request_id"], r["place"], r["volunteer_id"]) for r in got) == [
        (1, 1, "v2"), (2, 1, "v3"), (2, 2, "v1"), (3, 1, "v2")]
    scores = {(r["request"], r["volunteer_id"]): r["skill_importance"] for r in scoring.match_scores(t).collect()}
    assert all(scores[r["request_id"], r["volunteer_id"]] == r["skill_importance"] for r in got)


def test_the_smallest_cover_is_never_larger_than_any_other():
    draw = random.Random(2)
    for _ in range(300):
        sets = [frozenset(draw.sample("abcdefg", draw.randint(1, 4))) for _ in range(draw.randint(1, 8))]
        everything = frozenset().union(*sets)
        least = next(n for n in range(1, 9) if any(
            frozenset().union(*some) == everything for some in itertools.combinations(sets, n)))
        found = teams.smallest_cover(sets)
        assert len(found) == least and frozenset().union(*(sets[i] for i in found)) == everything
    assert teams.smallest_cover([]) == []


def test_teams_cover_what_can_be_covered(spark):
    skills = [(1, s, 1, 1) for s in ("A", "B", "C", "a")] * 2 + [(2, "A", None, None), (9, "Z", 1, 1)]
    held = [("v1", "A"), ("v2", "B"), ("v2", "C"), ("v3", "A"), ("v3", "B"), ("v3", "C"), ("v4", "a")] * 2
    stamp = dt.datetime(2024, 5, 1)
    applied = [(i, r, v, stamp, ok) for i, (r, v, ok) in enumerate([
        (1, "v1", True), (1, "v2", True), (1, "v2", True), (1, "v3", False), (1, "v4", None), (2, "v3", True)])]
    t = example_tables(spark, request_skill=skills, skill_assignment=held, volunteer_application=applied)
    assert sorted(map(tuple, teams.smallest_team(t).collect())) == [
        (1, 4, 3, 2, ["v1", "v2"]), (2, 1, 1, 1, ["v3"]), (9, 1, 0, 0, [])]


def test_bundles_equal_a_count_of_all_sets(spark):
    draw = random.Random(6)
    wanted = {r: set(draw.sample("ABCDEFGH", draw.randint(1, 5))) for r in range(230)}
    held = {f"v{i}": set(draw.sample("ABCDEFGHIJ", draw.randint(1, 7))) for i in range(300)}
    t = example_tables(
        spark, request_skill=[(r, s, 1, 1) for r, some in wanted.items() for s in some] * 2,
        skill_assignment=[(v, s) for v, some in held.items() for s in some] * 2)
    counts = Counter(c for some in wanted.values() for n in range(1, 6) for c in itertools.combinations(sorted(some), n))
    want = {s: n for s, n in counts.items() if len(s) > 1 and n >= 3}  # 1 % of 230, rounded up
    got = {tuple(r["skills"]): r for r in bundles.skill_bundles(t).collect()}
    assert {s: r["requests"] for s, r in got.items()} == want
    for names, row in got.items():
        assert row["volunteers"] == sum(set(names) <= some for some in held.values())
        chance = math.prod(counts[(s,)] / 230 for s in names)
        assert row["lift"] == pytest.approx(row["requests"] / 230 / chance)
    assert bundles.skill_bundles(example_tables(spark, request_skill=[])).collect() == []


def test_past_needs_follow_the_feed_event_by_event(spark):
    """Events arrive late, repeated and out of order; the expected needs come from replaying them."""
    draw = random.Random(8)
    start = dt.datetime(2024, 1, 1)
    skills = [(r, s, draw.choice([None, 1, 2]), 1) for r in (1, 2) for s in "ABC"] + [(1, "A", 4, 1)]
    feed = [(i, start + dt.timedelta(hours=draw.randrange(90)), draw.choice(["INSERT", "UPDATE", "DELETE"]),
             draw.choice([1, 1, 2, 3]), draw.choice("ABCD"), None, draw.choice([None, 0, 3, 5])) for i in range(60)]
    feed += feed[:20]
    applied = [(i, draw.choice([1, 1, 1, 2, 3, 4]), "v1", draw.choice([None, start + dt.timedelta(hours=draw.randrange(95))]),
                draw.choice([True, False, None])) for i in range(200)]
    t = example_tables(spark, request_skill=skills, need_change=feed, volunteer_application=applied)

    def needs(request, moment):
        rows = [[s, n] for r, s, n, _ in skills if r == request]
        latest = {}
        for seq, ts, op, r, s, _, new in feed:
            if r == request and ts <= moment and seq >= latest.get(s, (-1,))[0]:
                latest[s] = (seq, op, new)
        for s, (_, op, new) in latest.items():
            known = any(name == s for name, _ in rows)
            if op == "DELETE":
                rows = [row for row in rows if row[0] != s]
            elif known:
                rows = [[name, new if name == s else n] for name, n in rows]
            elif op == "INSERT":
                rows.append([s, new])
        numbers = [n for _, n in rows if n is not None]
        return len({s for s, _ in rows}), sum(numbers) if numbers else None

    want = [(i, r, at, *needs(r, at), needs(r, dt.datetime.max)[1]) for i, r, _, at, _ in applied if at]
    assert sorted(map(tuple, need_history.need_history(t).collect())) == want


def test_sums_before_a_row_in_a_group_of_many_parts(spark):
    rows = spark.range(1000).select(F.lit(1).alias("key"), F.col("id"), (F.col("id") % 7).alias("n"))
    got = with_earlier(rows, ["key"], F.floor(F.col("id") / 10), [F.col("id")], {"before": F.col("n")}).collect()
    numbers = [i % 7 for i in range(1000)]
    assert {r["id"]: r["before"] for r in got} == {i: sum(numbers[:i]) for i in range(1000)}
    got = with_earlier(rows, ["key"], F.floor(F.col("id") / 10), [F.col("id")], {"most": F.col("n")}, F.max)
    assert got.where("id = 0").first()["most"] is None and got.where("id = 5").first()["most"] == 4
