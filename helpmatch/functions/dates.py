"""Date expressions."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column
from pyspark.sql import functions as F


# The day that ready-made jobs report on, so that their results can be compared.
REPORT_DATE = dt.date(2024, 6, 1)


def as_date(value: dt.date | str | Column | None) -> Column:
    """The date of a job's ``as_of`` parameter, given as a value or a column; None is today."""
    if value is None:
        return F.current_date()
    if isinstance(value, Column):
        return value
    if isinstance(value, str):
        value = dt.date.fromisoformat(value)
    return F.lit(value)


def age_in_years(birthdate: Column, as_of: Column) -> Column:
    """Completed years from ``birthdate`` to ``as_of``.

    A birthday falling on ``as_of`` counts; someone born on 29 February turns a
    year older on 1 March in common years.
    """
    before_birthday = ((F.month(as_of) < F.month(birthdate))
                       | ((F.month(as_of) == F.month(birthdate))
                          & (F.dayofmonth(as_of) < F.dayofmonth(birthdate))))
    return (F.year(as_of) - F.year(birthdate)
            - F.when(before_birthday, F.lit(1)).otherwise(F.lit(0))).cast("bigint")


def parse_form_date(text: Column) -> Column:
    """A date typed on a form as ``M/D/YYYY`` (month first) or ``YYYY-MM-DD``.

    NULL when the text is in neither shape or names no real day (31/02).
    """
    us = F.when(text.rlike(r"^[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}$"),
                F.try_to_date(text, "M/d/yyyy"))
    iso = F.when(text.rlike(r"^[0-9]{4}-[0-9]{2}-[0-9]{2}$"),
                 F.try_to_date(text, "yyyy-MM-dd"))
    return F.coalesce(us, iso)
