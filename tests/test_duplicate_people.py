"""Planted typing errors are found, and valid codes are never brought together. People are made up."""

import datetime as dt
import os
import random
from collections import defaultdict

from helpmatch.functions.identity import CHECK_CHARACTERS
from helpmatch.operators.duplicates import duplicate_volunteers
from helpmatch.sources.tables import read_tables

from tests.worked_example import example_tables


def _code(number):
    """A valid code for the individual ``number`` of one birthday."""
    return f"010190-{number:03d}{CHECK_CHARACTERS[int(f'010190{number:03d}') % 31]}"


def _slip(text, draw):
    i = draw.randrange(len(text) - 1)
    return draw.choice([text[:i] + draw.choice("0123456789ABCDEF") + text[i + 1:], text[:i] + text[i + 1:],
                        text[:i] + text[i] + text[i:], text[:i] + text[i + 1] + text[i] + text[i + 2:]])


def _person(code, name="Ann Berg", email="ann@example.org", birthdate=dt.date(1990, 1, 1)):
    return (code, birthdate, "001", name, email, "Street 1", 1)


def _groups(t):
    groups = defaultdict(set)
    for r in duplicate_volunteers(t).collect():
        groups[r["group_id"]].add((r["source"], r["record_id"]))
    return sorted(map(sorted, groups.values()))


def test_copies_with_typing_errors_join_their_original(spark, data_dir):
    t = read_tables(spark, os.path.join(data_dir, "sf0.01"))
    draw = random.Random(3)
    people = t.volunteer.collect()
    known, copies, rows = {p["id"] for p in people}, {}, []
    for p in draw.sample(people, 400):
        code = _slip(p["id"], draw)
        if code not in known and code not in copies:
            copies[code] = p["id"]
            changed = p.asDict() | {"id": code, "name": p["name"] and _slip(p["name"], draw)}
            rows.append(tuple(changed.values()))
    both = t.volunteer.union(spark.createDataFrame(rows, t.volunteer.schema))
    found = {r["record_id"]: r["group_id"] for r in duplicate_volunteers(t.replace(volunteer=both)).collect()
             if r["source"] == "volunteer"}
    members = defaultdict(set)
    for code, group in found.items():
        members[group].add(code)
    right = [c for c, of in copies.items() if c in found and found[c] == found.get(of)]
    wrong = [c for c, of in copies.items() if c in found and members[found[c]] - {c, of} - copies.keys()]
    assert len(right) >= 0.95 * len(copies) and len(wrong) <= 0.01 * len(copies)


def test_valid_codes_stay_apart_and_equal_ones_together(spark):
    one, two = _code(17), _code(18)
    between, beyond = one[:9] + "8" + one[10], one[:9] + "88" + one[10]  # a slip of both, and a slip of that
    t = example_tables(
        spark, volunteer=[_person(one), _person(two), _person(between), _person(beyond)],
        signup=[(1, dt.datetime(2024, 1, 1), f" {two.lower()} ", "01/01/1990", "001", "Other", None, None, "1", [], []),
                (2, dt.datetime(2024, 1, 1), None, "01/01/1990", "001", "Ann Berg", "ann@example.org", None, "1", [], [])])
    groups = _groups(t)
    together = {code: next((i for i, g in enumerate(groups) if ("volunteer", code) in g), None)
                for code in (one, two, between, beyond)}
    assert together[one] != together[two] and together[between] in (together[one], together[two])
    assert together[beyond] == together[between]
    assert ("signup", "1") in groups[together[two]] and not any(("signup", "2") in g for g in groups)


def test_a_near_code_alone_is_not_enough(spark):
    one = _code(17)
    wrong = one[:-1] + ("0" if one[-1] != "0" else "1")
    stranger = _person(wrong, "Someone Else", "else@example.org", dt.date(1955, 5, 5))[:5] + ("Road 9", 1)
    assert _groups(example_tables(spark, volunteer=[_person(one), stranger])) == []
    # Mistyped codes without a valid one among them still find each other.
    pair = [_person(wrong), _person(wrong[1:])]
    assert _groups(example_tables(spark, volunteer=pair)) == [sorted(("volunteer", p[0]) for p in pair)]
