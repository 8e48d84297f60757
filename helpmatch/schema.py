"""Declared schemas of the service's tables.

Each table is one flat ``StructType``. Identity codes and city ids are text so
that leading zeros and check letters survive; counts and keys are 64-bit.
"""

from __future__ import annotations

from pyspark.sql import types as T

_S, _L, _D, _B = T.StringType(), T.LongType(), T.DateType(), T.BooleanType()
_TS = T.TimestampNTZType()


def _struct(*fields: tuple[str, T.DataType]) -> T.StructType:
    return T.StructType([T.StructField(name, dtype, True) for name, dtype in fields])


SCHEMAS: dict[str, T.StructType] = {
    "city": _struct(("id", _S), ("name", _S)),
    "volunteer": _struct(("id", _S), ("birthdate", _D), ("city_id", _S), ("name", _S),
                         ("email", _S), ("address", _S), ("travel_readiness", _L)),
    "help_request": _struct(("id", _L), ("title", _S), ("beneficiary_id", _L),
                            ("number_of_volunteers", _L), ("priority_value", _L),
                            ("start_date", _D), ("end_date", _D), ("register_by_date", _D)),
    "request_skill": _struct(("request_id", _L), ("skill_name", _S), ("min_need", _L),
                             ("value", _L)),
    "request_location": _struct(("request_id", _L), ("city_id", _S)),
    "volunteer_range": _struct(("volunteer_id", _S), ("city_id", _S)),
    "skill_assignment": _struct(("volunteer_id", _S), ("skill_name", _S)),
    "interest_assignment": _struct(("volunteer_id", _S), ("interest_name", _S)),
    "volunteer_application": _struct(("id", _L), ("request_id", _L), ("volunteer_id", _S),
                                     ("modified", _TS), ("is_valid", _B)),
    "volunteer_assignment": _struct(("request_id", _L), ("volunteer_id", _S)),
    "need_change": _struct(("seq", _L), ("ts", _TS), ("op", _S), ("request_id", _L),
                           ("skill_name", _S), ("old_min_need", _L), ("new_min_need", _L)),
    "signup": _struct(("signup_id", _L), ("submitted", _TS), ("volunteer_id", _S),
                      ("birthdate", _S), ("city_id", _S), ("name", _S), ("email", _S),
                      ("address", _S), ("travel_readiness", _S),
                      ("skills", T.ArrayType(_S, True)),
                      ("range_cities", T.ArrayType(_S, True))),
}

TABLE_NAMES: tuple[str, ...] = tuple(SCHEMAS)

# Columns a spreadsheet export adds for its row number; never part of a table.
ROW_NUMBER_COLUMNS = ("index", "Unnamed: 0", "")
