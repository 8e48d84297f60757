"""Stand-ins against a comparison of all pairs of people."""

import os
from collections import defaultdict

import pytest

from helpmatch.operators.stand_ins import stand_in_volunteers
from helpmatch.sources.tables import read_tables


@pytest.mark.parametrize("folder, crowded, least", [("odd", 500, 1.0), ("sf0.01", 100, 0.9)])
def test_stand_ins_against_all_pairs(spark, data_dir, folder, crowded, least):
    """With few sets a city all are exact; where they are hashed, nine in ten places must be."""
    t = read_tables(spark, os.path.join(data_dir, folder))

    def links(df):
        found = defaultdict(set)
        for a, b in df.collect():
            found[a].add(b)
        return found

    skills, cities = links(t.skill_assignment), links(t.request_location)
    assigned = links(t.volunteer_assignment)
    people = links(t.volunteer_range.select("city_id", "volunteer_id"))
    got = defaultdict(dict)
    for r in stand_in_volunteers(t, crowded=crowded).collect():
        got[r["request_id"], r["volunteer_id"]][r["rank"]] = (r["stand_in"], r["similarity"])
    places = right = 0
    for request, staff in assigned.items():
        near = set().union(*(people[c] for c in cities[request])) - staff
        for volunteer in staff:
            own = skills[volunteer]
            true = {u: len(own & skills[u]) / len(own | skills[u]) for u in near if own & skills[u]}
            want = sorted(true.values(), reverse=True)[:5]
            found = got.pop((request, volunteer), {})
            assert sorted(found) == list(range(1, len(found) + 1)) and len({u for u, _ in found.values()}) == len(found)
            assert all(true[u] == pytest.approx(s) for u, s in found.values())
            places += len(want)
            right += sum(abs(found.get(i, ("", -1))[1] - s) < 1e-9 for i, s in enumerate(want, 1))
    assert not got and places > 500 and right >= least * places
