"""Finnish personal identity codes as native Column expressions.

A code is ``DDMMYY`` + century sign + three digits + a check character. The
check character is found by reading the nine digits (date and individual
number, the sign left out) as one number, taking it modulo 31 and using the
remainder as a zero-based position in :data:`CHECK_CHARACTERS`.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# The 31 check characters, in order of the remainder they stand for.
CHECK_CHARACTERS = "0123456789ABCDEFHJKLMNPRSTUVWXY"
# Allowed century signs (character 7).
CENTURY_SIGNS = ("+", "-", "A", "B", "C", "D", "E", "F", "X", "Y", "W", "V", "U")

# Failure reasons, in the order they are tested.
REASONS = ("missing", "length", "separator", "digits", "checksum")


def id_failure_reason(code: Column) -> Column:
    """The first test ``code`` fails, or NULL when it is a valid code.

    No trimming and no case folding: a padded code fails on length and a
    lower-case check letter fails the checksum. There is no calendar check.
    """
    digits = F.concat(F.substring(code, 1, 6), F.substring(code, 8, 3))
    position = (digits.cast("bigint") % F.lit(31)) + F.lit(1)
    expected = F.substring(F.lit(CHECK_CHARACTERS), position.cast("int"), F.lit(1))
    return (F.when(code.isNull(), F.lit("missing"))
            .when(F.length(code) != 11, F.lit("length"))
            .when(~F.substring(code, 7, 1).isin(*CENTURY_SIGNS), F.lit("separator"))
            .when(~digits.rlike("^[0-9]{9}$"), F.lit("digits"))
            .when(F.substring(code, 11, 1) != expected, F.lit("checksum")))


def is_valid_id(code: Column) -> Column:
    """True when ``code`` passes every test of :func:`id_failure_reason`."""
    return id_failure_reason(code).isNull()
