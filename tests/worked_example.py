"""A hand-sized data set whose answers were worked out by hand.

Cities 001 Alpha, 002 Beta, 003 Gamma; as_of is 2024-06-01. The labels v1-v4
stand in for identity codes.
"""

import datetime as dt

from helpmatch.sources.tables import TableSet

AS_OF = dt.date(2024, 6, 1)


def d(month, day, year=2024):
    return dt.date(year, month, day)


def ts(month, day):
    return dt.datetime(2024, month, day, 12, 0, 0)


def example_tables(spark, **overrides) -> TableSet:
    rows = {
        "city": [("001", "Alpha"), ("002", "Beta"), ("003", "Gamma")],
        "volunteer": [
            ("v1", dt.date(1990, 6, 2), "001", "Ann", "ann@example.org", "Street 1", 100),
            ("v2", dt.date(2000, 2, 29), "001", "Bo", "bo@example.org", "Street 2", 300),
            ("v3", dt.date(1980, 6, 1), "003", "Ann", "ann3@example.org", "Street 3", 500),
            ("v4", dt.date(1970, 1, 1), "002", "Di", "di@example.org", "Street 4", 200),
        ],
        "help_request": [
            (1, "first aid needed", 10, 6, 2, d(7, 1), d(7, 3), d(6, 20)),
            (2, "rescue needed", 10, 9, 5, d(5, 10), d(5, 11), d(5, 1)),
            (3, "food help needed", 20, 1, 2, d(7, 15), d(7, 16), d(7, 10)),
            (4, "rescue needed", 20, 7, 1, d(8, 1), d(8, 2), d(7, 20)),
        ],
        "request_skill": [(1, "Rescue", 4, 3), (1, "FirstAid", 1, 1), (1, "Driving", 1, 0),
                          (2, "Rescue", 9, 2), (4, "Rescue", 5, 0)],
        "request_location": [(1, "001"), (1, "002"), (2, "001"), (3, "002"), (4, "003")],
        "volunteer_range": [("v1", "001"), ("v1", "002"), ("v2", "001"), ("v3", "003"),
                            ("v4", "002")],
        "skill_assignment": [("v1", "Rescue"), ("v1", "FirstAid"), ("v2", "Rescue"),
                             ("v3", "Rescue")],
        "interest_assignment": [("v1", "Rescue"), ("v3", "FirstAid")],
        "volunteer_application": [(1, 1, "v1", ts(5, 5), True), (2, 1, "v2", ts(5, 6), True),
                                  (3, 1, "v3", ts(5, 7), False), (4, 2, "v2", ts(4, 20), True),
                                  (5, 1, "v1", ts(5, 8), True), (6, 4, "v3", ts(5, 9), True)],
        "volunteer_assignment": [],
        "need_change": [],
        "signup": [],
    }
    rows.update(overrides)
    return frames(spark, rows)


def frames(spark, rows) -> TableSet:
    from helpmatch.schema import SCHEMAS
    return TableSet.from_frames(
        spark, {name: spark.createDataFrame(data, SCHEMAS[name]) for name, data in rows.items()})
