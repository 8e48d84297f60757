"""People who are registered, or have signed up, more than once.

Equal identity codes are one person, and two valid codes are two. That leaves
mistyped codes. Each is compared with the codes it could come from by one slip of
the hand, found through what is left of both when one character is struck out, and
joins the one whose owner it shares most with. It joins no more than one, so a
mistyped code never brings two valid ones together.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from helpmatch.functions.dates import parse_form_date
from helpmatch.functions.identity import is_valid_id
from helpmatch.session import stored
from helpmatch.sources.tables import TableSet

# Lengths of codes that a slip or two can make of a code of eleven characters.
_LENGTHS = (9, 13)


def person_records(t: TableSet) -> DataFrame:
    """All volunteers and sign-up forms alike: source, record_id, code and what else tells people apart."""
    volunteers = t.volunteer.select(
        F.lit("volunteer").alias("source"), F.col("id").alias("record_id"), F.col("id").alias("code"),
        "name", "birthdate", "email", "address")
    forms = t.signup.select(
        F.lit("signup").alias("source"), F.col("signup_id").cast("string").alias("record_id"),
        F.col("volunteer_id").alias("code"), "name", parse_form_date(F.col("birthdate")).alias("birthdate"),
        "email", "address")
    return volunteers.union(forms).withColumn("code", F.upper(F.trim("code")))


def _one_slip(a: Column, b: Column) -> Column:
    """Whether one character changed, dropped, added or swapped with the next makes ``a`` of ``b``."""
    letters = [F.array_sort(F.split(x, "")) for x in (a, b)]
    steps = F.levenshtein(a, b)
    return (steps <= 1) | ((steps == 2) & (letters[0] == letters[1]))


def mistyped_codes(records: DataFrame, max_owners: int = 100) -> DataFrame:
    """(code, near, near_valid, shared): each invalid code with codes one slip away that fit its owner.

    Owners fit if two of name (itself within one slip), birthdate, email and address
    agree; ``shared`` counts those that do. Codes given with more than ``max_owners``
    different descriptions are fillers that say nothing about a person.
    """
    owners = (records.where(F.length("code").between(*_LENGTHS))
              .select("code", F.lower(F.trim("name")).alias("name"), "birthdate",
                      F.lower(F.trim("email")).alias("email"), "address").distinct())
    codes = owners.groupBy("code").agg(F.count("*").alias("n")).where(F.col("n") <= max_owners).select(
        "code", is_valid_id(F.col("code")).alias("valid"))
    struck = F.expr("array_distinct(array_append(transform(sequence(1, length(code)),"
                    " i -> concat(substr(code, 1, i - 1), substr(code, i + 1))), code))")
    codes = stored(codes.select("code", "valid", F.explode(struck).alias("rest")), "struck-codes")
    near = codes.select(F.col("code").alias("near"), F.col("valid").alias("near_valid"), "rest")
    pairs = (codes.where("not valid").join(near, "rest").where("code != near")
             .where(_one_slip(F.col("code"), F.col("near"))).select("code", "near", "near_valid").distinct())
    other = owners.select(F.col("code").alias("near"), *[F.col(c).alias(f"near_{c}") for c in owners.columns[1:]])
    agree = [_one_slip(F.col("name"), F.col("near_name"))] + [
        F.col(c) == F.col(f"near_{c}") for c in ("birthdate", "email", "address")]
    shared = sum((F.coalesce(a, F.lit(False)).cast("int") for a in agree), F.lit(0))
    return (pairs.join(owners, "code").join(other, "near")
            .groupBy("code", "near", "near_valid").agg(F.max(shared).alias("shared")).where("shared >= 2"))


def person_of_code(links: DataFrame) -> DataFrame:
    """(code, person) for every mistyped code of ``links``: the valid code it stands for, if one is in reach.

    Codes next to a valid one join the best fitting. Codes next to those follow them, in
    rounds; slips of slips are rare, so there are few. What has no valid code in reach
    takes the lowest code it is linked to.
    """
    links = stored(links, "mistyped-codes")

    def best(person: str) -> Column:
        return F.max_by(person, F.struct("shared", person)).alias("person")

    more = links.where("near_valid").groupBy("code").agg(best("near"))
    known = None
    while known is None or not more.isEmpty():
        known = stored(more if known is None else known.union(more), "persons")
        more = (links.join(known.select("code"), "code", "left_anti")
                .join(known.withColumnRenamed("code", "near"), "near").groupBy("code").agg(best("person")))
    loose = links.join(known.select("code"), "code", "left_anti")
    lowest = stored(loose.groupBy("code").agg(F.least("code", F.min("near")).alias("person")), "persons")
    while True:
        reached = (loose.join(lowest.withColumnRenamed("code", "near"), "near")
                   .groupBy("code").agg(F.min("person").alias("reached")))
        lower = stored(lowest.join(reached, "code").select(
            "code", F.least("person", "reached").alias("person"), (F.col("reached") < F.col("person")).alias("moved")),
            "persons")
        lowest = lower.drop("moved")
        if lower.where("moved").isEmpty():
            return known.union(lowest)


def duplicate_volunteers(t: TableSet) -> DataFrame:
    """(source, record_id, group_id) of all records that share their person with another record.

    Records without a code stand alone: a name and a birthdate do not make a person.
    """
    records = person_records(t).where("code is not null")
    persons = person_of_code(mistyped_codes(records))
    grouped = records.select("source", "record_id", "code").join(persons, "code", "left").select(
        "source", "record_id", F.coalesce("person", "code").alias("group_id"))
    several = grouped.groupBy("group_id").agg(F.count("*").alias("n")).where("n > 1").select("group_id")
    return grouped.join(several, "group_id", "left_semi").select("source", "record_id", "group_id")
