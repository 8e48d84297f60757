"""Identity-code gate and bulk registration of volunteers.

Both decide acceptance for every row before anything is written, and write
their outputs to a new folder, never over the input tables.
"""

from __future__ import annotations

import logging
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from helpmatch.functions.dates import parse_form_date
from helpmatch.functions.identity import id_failure_reason
from helpmatch.operators.quality import id_check_sql
from helpmatch.sources.tables import TableSet

log = logging.getLogger(__name__)


class InvalidIdentityCodes(ValueError):
    """Raised by a strict gate when some identity codes fail the check."""


@dataclass
class GateResult:
    """Outcome of :func:`enforce_id_check`."""

    written: bool
    path: str | None
    rejected: DataFrame


def invalid_ids(volunteer: DataFrame) -> DataFrame:
    """(id, reason) for each volunteer row whose identity code fails."""
    reason = id_failure_reason(F.col("id"))
    return volunteer.select("id", reason.alias("reason")).where(F.col("reason").isNotNull())


ENFORCE_VOLUNTEER_ID_CHECK_SQL = f"""
SELECT id, reason FROM (SELECT id, {id_check_sql('id')} AS reason FROM volunteer) WHERE reason IS NOT NULL
"""


def enforce_id_check(volunteer: DataFrame, out_dir: str, on_invalid: str = "fail",
                     strict: bool = False) -> GateResult:
    """Admit only volunteers with valid identity codes into a new volunteer table.

    ``on_invalid='fail'``: one failing row and nothing is written (raises
    :class:`InvalidIdentityCodes` when ``strict``). ``'quarantine'``: passing
    rows go to ``out_dir/volunteer`` unchanged and failing rows, with their
    reason, to ``out_dir/rejected``. The returned ``rejected`` lists failures.
    """
    if on_invalid not in ("fail", "quarantine"):
        raise ValueError("on_invalid must be 'fail' or 'quarantine'")
    spark = volunteer.sparkSession
    reason = id_failure_reason(F.col("id"))
    checked = volunteer.withColumn("_reason", reason)
    rejected = invalid_ids(volunteer)
    if on_invalid == "fail":
        if not rejected.isEmpty():
            log.warning("identity check failed; nothing written to %s", out_dir)
            if strict:
                raise InvalidIdentityCodes(f"invalid identity codes; nothing written to {out_dir}")
            return GateResult(False, None, rejected)
        volunteer.write.mode("errorifexists").parquet(f"{out_dir}/volunteer")
        return GateResult(True, out_dir, rejected)
    (checked.where(F.col("_reason").isNull()).drop("_reason")
     .write.mode("errorifexists").parquet(f"{out_dir}/volunteer"))
    rejected.write.mode("errorifexists").parquet(f"{out_dir}/rejected")
    return GateResult(True, out_dir, spark.read.parquet(f"{out_dir}/rejected"))


# Rejection reasons of a sign-up form, in the order they are tested.
FORM_REASONS = ("missing_id", "invalid_id", "existing_id", "repeated_id", "bad_birthdate",
                "bad_travel_readiness")


def classify_forms(signup: DataFrame, volunteer: DataFrame) -> DataFrame:
    """Every form with ``reason`` (NULL when accepted) and its parsed fields.

    Forms per id are counted with an aggregate joined back, so a code typed on
    very many forms is one partial count per task rather than one big group.
    """
    existing = volunteer.select(F.col("id").alias("volunteer_id"), F.lit(True).alias("_existing"))
    forms_per_id = (signup.where(F.col("volunteer_id").isNotNull())
                    .groupBy("volunteer_id").agg(F.count(F.lit(1)).alias("_forms")))
    readiness = F.trim(F.col("travel_readiness"))
    ready_value = F.when(readiness.rlike(r"^[+-]?[0-9]+$"), readiness.try_cast("bigint"))
    birth = parse_form_date(F.col("birthdate"))
    reason = (F.when(F.col("volunteer_id").isNull(), F.lit("missing_id"))
              .when(id_failure_reason(F.col("volunteer_id")).isNotNull(), F.lit("invalid_id"))
              .when(F.col("_existing"), F.lit("existing_id"))
              .when(F.col("_forms") > 1, F.lit("repeated_id"))
              .when(F.col("birthdate").isNotNull() & birth.isNull(), F.lit("bad_birthdate"))
              .when(F.col("travel_readiness").isNotNull() & ready_value.isNull(),
                    F.lit("bad_travel_readiness")))
    return (signup.join(existing, "volunteer_id", "left")
            .join(forms_per_id, "volunteer_id", "left")
            .select("signup_id", "submitted", "volunteer_id", birth.alias("birth"), "city_id",
                    "name", "email",
                    "address", ready_value.alias("readiness"), "skills", "range_cities",
                    reason.alias("reason")))


def volunteers_after_signup(volunteer: DataFrame, forms: DataFrame) -> DataFrame:
    accepted = forms.where(F.col("reason").isNull()).select(
        F.col("volunteer_id").alias("id"), F.col("birth").alias("birthdate"), "city_id", "name",
        "email", "address", F.col("readiness").alias("travel_readiness"))
    return volunteer.unionByName(accepted)


def skills_after_signup(skill_assignment: DataFrame, forms: DataFrame) -> DataFrame:
    added = (forms.where(F.col("reason").isNull())
             .select("volunteer_id", F.explode("skills").alias("skill_name"))
             .where(F.col("skill_name").isNotNull()))
    return skill_assignment.unionByName(added)


def ranges_after_signup(volunteer_range: DataFrame, forms: DataFrame) -> DataFrame:
    added = (forms.where(F.col("reason").isNull())
             .select("volunteer_id", F.explode("range_cities").alias("city_id"))
             .where(F.col("city_id").isNotNull()))
    return volunteer_range.unionByName(added)


def rejected_forms(forms: DataFrame) -> DataFrame:
    return forms.where(F.col("reason").isNotNull()).select("signup_id", "reason")


_FORM_SQL = f"""
WITH f AS (
  SELECT s.*, (SELECT count(*) FROM signup s2 WHERE s2.volunteer_id = s.volunteer_id) AS forms,
         CASE WHEN regexp_full_match(s.birthdate, '[0-9]{{1,2}}/[0-9]{{1,2}}/[0-9]{{4}}')
              THEN try_strptime(s.birthdate, '%m/%d/%Y')
              WHEN regexp_full_match(s.birthdate, '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}')
              THEN try_strptime(s.birthdate, '%Y-%m-%d') END AS birth,
         CASE WHEN regexp_full_match(trim(s.travel_readiness), '[+-]?[0-9]+')
              THEN TRY_CAST(trim(s.travel_readiness) AS BIGINT) END AS readiness
  FROM signup s),
c AS (SELECT f.*, CASE
  WHEN volunteer_id IS NULL THEN 'missing_id'
  WHEN ({id_check_sql('volunteer_id')}) IS NOT NULL THEN 'invalid_id'
  WHEN volunteer_id IN (SELECT id FROM volunteer) THEN 'existing_id'
  WHEN forms > 1 THEN 'repeated_id'
  WHEN birthdate IS NOT NULL AND birth IS NULL THEN 'bad_birthdate'
  WHEN travel_readiness IS NOT NULL AND readiness IS NULL THEN 'bad_travel_readiness'
  END AS reason FROM f)
"""

REGISTER_VOLUNTEERS_REJECTED_SQL = _FORM_SQL + "SELECT signup_id, reason FROM c WHERE reason IS NOT NULL"
REGISTER_VOLUNTEERS_SQL = _FORM_SQL + """
SELECT id, birthdate, city_id, name, email, address, travel_readiness FROM volunteer
UNION ALL
SELECT volunteer_id, CAST(birth AS DATE), city_id, name, email, address, readiness FROM c WHERE reason IS NULL
"""
REGISTER_VOLUNTEERS_SKILLS_SQL = _FORM_SQL + """
SELECT volunteer_id, skill_name FROM skill_assignment
UNION ALL
SELECT volunteer_id, skill_name FROM (SELECT volunteer_id, unnest(skills) AS skill_name FROM c
                                      WHERE reason IS NULL) WHERE skill_name IS NOT NULL
"""
REGISTER_VOLUNTEERS_RANGES_SQL = _FORM_SQL + """
SELECT volunteer_id, city_id FROM volunteer_range
UNION ALL
SELECT volunteer_id, city_id FROM (SELECT volunteer_id, unnest(range_cities) AS city_id FROM c
                                   WHERE reason IS NULL) WHERE city_id IS NOT NULL
"""


@dataclass
class Registration:
    """Where one bulk registration wrote its tables, and their contents."""

    path: str
    volunteer: DataFrame
    skill_assignment: DataFrame
    volunteer_range: DataFrame
    rejected: DataFrame


def register_volunteers(t: TableSet, out_dir: str) -> Registration:
    """Register the forms in ``signup``, each all or nothing, under ``out_dir``.

    The classification of every form is written first; the three new tables
    are derived from it, so a form is accepted or rejected once for all of
    them, and a rejected form adds no row anywhere.
    """
    spark = t.spark
    classify_forms(t.signup, t.volunteer).write.mode("errorifexists").parquet(f"{out_dir}/forms")
    forms = spark.read.parquet(f"{out_dir}/forms")
    volunteers_after_signup(t.volunteer, forms).write.mode("errorifexists").parquet(
        f"{out_dir}/volunteer")
    skills_after_signup(t.skill_assignment, forms).write.mode("errorifexists").parquet(
        f"{out_dir}/skill_assignment")
    ranges_after_signup(t.volunteer_range, forms).write.mode("errorifexists").parquet(
        f"{out_dir}/volunteer_range")
    return Registration(out_dir, spark.read.parquet(f"{out_dir}/volunteer"),
                        spark.read.parquet(f"{out_dir}/skill_assignment"),
                        spark.read.parquet(f"{out_dir}/volunteer_range"),
                        rejected_forms(forms))


def signup_funnel(t: TableSet) -> DataFrame:
    """Per month of submission: forms received, registered, and rejected by reason.

    Forms are judged exactly as bulk registration judges them (an id typed on
    several forms rejects all of them, whatever month they came in). Columns:
    month (first day, DATE), forms, registered, rejected, then one count per
    rejection reason in the order the reasons are tested. Every count is a
    conditional count in one aggregate, so no pass is needed to find the
    reasons first.
    """
    forms = classify_forms(t.signup, t.volunteer)
    month = F.trunc(F.to_date("submitted"), "month")
    counts = [F.count(F.lit(1)).alias("forms"),
              F.count(F.when(F.col("reason").isNull(), F.lit(1))).alias("registered"),
              F.count("reason").alias("rejected")]
    counts += [F.count(F.when(F.col("reason") == r, F.lit(1))).alias(r) for r in FORM_REASONS]
    return forms.groupBy(month.alias("month")).agg(*counts)


SIGNUP_FUNNEL_SQL = _FORM_SQL + f"""
SELECT CAST(date_trunc('month', submitted) AS DATE) AS month, count(*) AS forms,
       count(*) FILTER (WHERE reason IS NULL) AS registered, count(reason) AS rejected,
       {", ".join(f"count(*) FILTER (WHERE reason = '{r}') AS {r}" for r in FORM_REASONS)}
FROM c GROUP BY 1
"""
