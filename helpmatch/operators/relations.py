"""Relations most jobs are built from.

A volunteer relates to a request in four ways: they applied to it, a city of
their range is one of its locations (in range), they hold a skill it lists
(skill match), or an interest of theirs names it. Joins here start from
applications or from one side's own rows, so no job forms every
volunteer-request pair. Link tables may repeat rows; each helper says whether
it keeps repeats (as counts) or drops them.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from helpmatch.sources.tables import TableSet


def valid_applications(t: TableSet) -> DataFrame:
    """Applications whose ``is_valid`` is true (NULL is not true)."""
    return t.volunteer_application.where(F.col("is_valid") == F.lit(True))


def applicant_pairs(t: TableSet, valid_only: bool = False) -> DataFrame:
    """Distinct (request_id, volunteer_id) with at least one application."""
    apps = valid_applications(t) if valid_only else t.volunteer_application
    return apps.select("request_id", "volunteer_id").distinct()


def applicant_pair_counts(t: TableSet, valid_only: bool = False) -> DataFrame:
    """(request_id, volunteer_id, n_apps): application rows per pair.

    Counting before any fan-out join keeps repeat applications to one row.
    """
    apps = valid_applications(t) if valid_only else t.volunteer_application
    return apps.groupBy("request_id", "volunteer_id").agg(F.count(F.lit(1)).alias("n_apps"))


def counted(df: DataFrame, keys: list[str], name: str) -> DataFrame:
    """Row multiplicity per key: repeated link rows become one row with a count."""
    return df.groupBy(*keys).agg(F.count(F.lit(1)).alias(name))


def listed(df: DataFrame, key: str, value: str, name: str) -> DataFrame:
    """(``key``, ``name``): the distinct ``value`` of each key as one list.

    Looked up as lists, links leave a row per pair on its way through a join instead
    of a row per pair and link.
    """
    return df.groupBy(key).agg(F.collect_set(value).alias(name))


def look_up(pairs: DataFrame, short: DataFrame, key: str) -> DataFrame:
    """``pairs`` joined with ``short``, which has few rows per ``key`` and is hashed.

    The pairs stream past it, unsorted, so a request with very many applicants takes
    no more memory than any other.
    """
    return pairs.join(short.hint("shuffle_hash"), key)


def with_cities(t: TableSet, pairs: DataFrame) -> DataFrame:
    """``pairs`` whose volunteer has a range and whose request a location, with ``reach`` and ``sites``.

    Volunteers are looked up last: what then removes repeated pairs needs no shuffle of its own.
    """
    located = look_up(pairs, listed(t.request_location, "request_id", "city_id", "sites"), "request_id")
    return look_up(located, listed(t.volunteer_range, "volunteer_id", "city_id", "reach"), "volunteer_id")


def with_skills(t: TableSet, pairs: DataFrame) -> DataFrame:
    """``pairs`` whose request lists skills and whose volunteer has some, with the ``shared`` ones.

    Volunteers are looked up last, as in :func:`with_cities`.
    """
    needing = look_up(pairs, listed(t.request_skill, "request_id", "skill_name", "_needed"), "request_id")
    return (look_up(needing, listed(t.skill_assignment, "volunteer_id", "skill_name", "_held"), "volunteer_id")
            .withColumn("shared", F.array_intersect("_needed", "_held")).drop("_needed", "_held"))


def in_range_applicant_pairs(t: TableSet, pairs: DataFrame | None = None) -> DataFrame:
    """Distinct (request_id, volunteer_id) applicant pairs sharing a city.

    A pair is in range when a city of the volunteer's range is a location of
    the request (exact text). Starts from the applications, or from ``pairs``, which
    may repeat, so the join grows with applications and not with city populations.
    """
    pairs = pairs if pairs is not None else t.volunteer_application
    return (with_cities(t, pairs.select("request_id", "volunteer_id"))
            .where(F.arrays_overlap("reach", "sites"))
            .select("request_id", "volunteer_id").distinct())


def existing_requests(t: TableSet) -> DataFrame:
    """Ids of the requests in ``help_request``."""
    return t.help_request.select(F.col("id").alias("request_id"))


def existing_volunteers(t: TableSet) -> DataFrame:
    """Ids of the volunteers in ``volunteer``."""
    return t.volunteer.select(F.col("id").alias("volunteer_id"))


def exact_if_small(estimates: DataFrame, rows: DataFrame, key: str) -> DataFrame:
    """``estimates`` with exact distinct volunteers in ``rows`` where few are estimated.

    Only groups of a bounded size are counted exactly; 150 is far enough above
    100 for the sketch's error.
    """
    small = estimates.where("estimated_applicants < 150").select(F.col(key).alias("_key"))
    counts = (rows.join(small, F.col(key).eqNullSafe(F.col("_key")), "left_semi")
              .groupBy(F.col(key).alias("_key")).agg(F.countDistinct("volunteer_id").alias("_exact")))
    return (estimates.join(counts, F.col(key).eqNullSafe(F.col("_key")), "left")
            .select(key, F.coalesce(F.col("_exact").cast("double"), "estimated_applicants")
                    .alias("estimated_applicants")))
