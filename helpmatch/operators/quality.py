"""Data-quality audits: identity codes, dangling references, copies, dates.

Each audit returns the offending rows (with a reason) rather than failing,
so it runs over the whole table and its result can be stored or alerted on.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from helpmatch.functions.identity import id_failure_reason
from helpmatch.schema import SCHEMAS
from helpmatch.sources.tables import TableSet


def audit_ids(df: DataFrame, column: str = "id") -> DataFrame:
    """``df`` with ``is_valid_id`` and ``reason`` for the identity code in ``column``."""
    reason = id_failure_reason(F.col(column))
    return df.select("*", reason.isNull().alias("is_valid_id"), reason.alias("reason"))


def audit_volunteer_ids(t: TableSet) -> DataFrame:
    """(id, is_valid_id, reason) for every volunteer row."""
    return audit_ids(t.volunteer.select("id"), "id")


_ID_CHECKS = """
CASE WHEN {c} IS NULL THEN 'missing'
     WHEN length({c}) <> 11 THEN 'length'
     WHEN substring({c}, 7, 1) NOT IN ('+','-','A','B','C','D','E','F','X','Y','W','V','U') THEN 'separator'
     WHEN NOT regexp_full_match(substring({c}, 1, 6) || substring({c}, 8, 3), '[0-9]{{9}}') THEN 'digits'
     WHEN substring({c}, 11, 1) <> substring('0123456789ABCDEFHJKLMNPRSTUVWXY',
          CAST(CAST(substring({c}, 1, 6) || substring({c}, 8, 3) AS BIGINT) % 31 AS INTEGER) + 1, 1)
          THEN 'checksum'
END"""


def id_check_sql(column: str) -> str:
    """The identity-code test as a SQL CASE over ``column``, for reference queries."""
    return _ID_CHECKS.format(c=column)


AUDIT_VOLUNTEER_IDS_SQL = f"""
SELECT id, ({id_check_sql('id')}) IS NULL AS is_valid_id, {id_check_sql('id')} AS reason FROM volunteer
"""

# Referring columns and the entity table each one points at.
REFERENCES = (
    ("request_skill", "request_id", "help_request"),
    ("request_location", "request_id", "help_request"),
    ("request_location", "city_id", "city"),
    ("volunteer_application", "request_id", "help_request"),
    ("volunteer_application", "volunteer_id", "volunteer"),
    ("volunteer_range", "volunteer_id", "volunteer"),
    ("volunteer_range", "city_id", "city"),
    ("skill_assignment", "volunteer_id", "volunteer"),
    ("interest_assignment", "volunteer_id", "volunteer"),
    ("volunteer_assignment", "request_id", "help_request"),
    ("volunteer_assignment", "volunteer_id", "volunteer"),
)


def reference_audit(t: TableSet) -> DataFrame:
    """(table_name, column_name, value, row_count) for values that refer to nothing.

    Each referring column is counted per value first (so a hot value is one
    row before any join). The counts of all columns that point at the same
    entity table are then looked up together, once per entity table: a left
    join to the ids with a hit marker, keeping the rows without a hit. That
    is an anti join whose result cannot change if an id were stored twice,
    and, unlike an anti join, the optimizer keeps it above the union, so
    each entity table is read and shuffled once.
    """
    parts = []
    for target in dict.fromkeys(ref for _, _, ref in REFERENCES):
        counts = [t.table(table).where(F.col(column).isNotNull())
                  .groupBy(F.col(column).alias("ref"))
                  .agg(F.count(F.lit(1)).alias("row_count"))
                  .select(F.lit(table).alias("table_name"), F.lit(column).alias("column_name"),
                          "ref", "row_count")
                  for table, column, ref in REFERENCES if ref == target]
        ids = t.table(target).select(F.col("id").alias("ref"), F.lit(True).alias("_hit"))
        # Compared in the id's own type; written as text only afterwards.
        parts.append(reduce(DataFrame.unionByName, counts)
                     .join(ids, "ref", "left")
                     .where(F.col("_hit").isNull())
                     .select("table_name", "column_name",
                             F.col("ref").cast("string").alias("value"), "row_count"))
    return reduce(DataFrame.unionByName, parts)


REFERENCE_AUDIT_SQL = "\nUNION ALL\n".join(
    f"SELECT '{table}' AS table_name, '{column}' AS column_name, CAST({column} AS VARCHAR) AS value, "
    f"count(*) AS row_count FROM {table} WHERE {column} IS NOT NULL "
    f"AND {column} NOT IN (SELECT id FROM {target}) GROUP BY {column}"
    for table, column, target in REFERENCES)

LINK_TABLES = ("request_skill", "request_location", "volunteer_range", "skill_assignment",
               "interest_assignment")


def duplicate_link_rows(t: TableSet) -> DataFrame:
    """(table_name, row_image, copies) for rows stored two or more times.

    Copies are rows equal in every column (NULL equal to NULL). The image
    joins the values as text with '|', NULL as empty text, in column order.
    """
    parts = []
    for table in LINK_TABLES:
        cols = [f.name for f in SCHEMAS[table].fields]
        image = F.concat_ws("|", *[F.coalesce(F.col(c).cast("string"), F.lit("")) for c in cols])
        parts.append(t.table(table).groupBy(*cols).agg(F.count(F.lit(1)).alias("copies"))
                     .where(F.col("copies") >= 2)
                     .select(F.lit(table).alias("table_name"), image.alias("row_image"), "copies"))
    return reduce(DataFrame.unionByName, parts)


DUPLICATE_LINK_ROWS_SQL = "\nUNION ALL\n".join(
    "SELECT '{t}' AS table_name, concat_ws('|', {img}) AS row_image, count(*) AS copies "
    "FROM {t} GROUP BY {cols} HAVING count(*) >= 2".format(
        t=table,
        img=", ".join(f"coalesce(CAST({f.name} AS VARCHAR), '')" for f in SCHEMAS[table].fields),
        cols=", ".join(f.name for f in SCHEMAS[table].fields))
    for table in LINK_TABLES)


def repeat_applications(t: TableSet) -> DataFrame:
    """Pairs with two or more applications, with valid count and time span."""
    return (t.volunteer_application.groupBy("request_id", "volunteer_id")
            .agg(F.count(F.lit(1)).alias("applications"),
                 F.count(F.when(F.col("is_valid") == F.lit(True), 1)).alias("valid_applications"),
                 F.min("modified").alias("first_modified"),
                 F.max("modified").alias("last_modified"))
            .where(F.col("applications") >= 2))


REPEAT_APPLICATIONS_SQL = """
SELECT request_id, volunteer_id, count(*) AS applications,
       count(*) FILTER (WHERE is_valid) AS valid_applications,
       min(modified) AS first_modified, max(modified) AS last_modified
FROM volunteer_application GROUP BY request_id, volunteer_id HAVING count(*) >= 2
"""


def late_applications(t: TableSet) -> DataFrame:
    """Applications changed on a calendar day after their request's deadline."""
    deadlines = t.help_request.select(F.col("id").alias("request_id"), "register_by_date")
    days_late = F.datediff(F.to_date("modified"), F.col("register_by_date"))
    return (t.volunteer_application.where(F.col("modified").isNotNull())
            .join(deadlines.where(F.col("register_by_date").isNotNull()), "request_id")
            .where(days_late >= 1)
            .select("id", "request_id", "volunteer_id", "modified", "register_by_date",
                    "is_valid", days_late.cast("int").alias("days_late")))


LATE_APPLICATIONS_SQL = """
SELECT va.id, va.request_id, va.volunteer_id, va.modified, r.register_by_date, va.is_valid,
       CAST(CAST(va.modified AS DATE) - r.register_by_date AS INTEGER) AS days_late
FROM volunteer_application va JOIN help_request r ON r.id = va.request_id
WHERE va.modified IS NOT NULL AND r.register_by_date IS NOT NULL
  AND CAST(va.modified AS DATE) > r.register_by_date
"""

# Leading and trailing white space, Unicode-aware.
_EDGE_SPACE = r"^[\s\p{Z}]+|[\s\p{Z}]+$"


def fold_name(name):
    """A name with surrounding white space removed, lower-cased."""
    return F.lower(F.regexp_replace(name, F.lit("(?U)" + _EDGE_SPACE), F.lit("")))


def skill_name_variants(t: TableSet) -> DataFrame:
    """(folded, name, row_count): exact names sharing a folded form with another name."""
    names = (t.request_skill.select(F.col("skill_name").alias("name"))
             .unionByName(t.skill_assignment.select(F.col("skill_name").alias("name")))
             .unionByName(t.interest_assignment.select(F.col("interest_name").alias("name"))))
    per_name = (names.groupBy("name").agg(F.count(F.lit(1)).alias("row_count"))
                .withColumn("folded", fold_name(F.col("name"))))
    # One row per exact name, so a folded form's window holds only its few variants.
    variants = F.count(F.lit(1)).over(Window.partitionBy("folded"))
    return (per_name.withColumn("variants", variants)
            .where(F.col("variants") >= 2)
            .select("folded", "name", "row_count"))


SKILL_NAME_VARIANTS_SQL = r"""
WITH n AS (SELECT skill_name AS name FROM request_skill UNION ALL SELECT skill_name FROM skill_assignment
           UNION ALL SELECT interest_name FROM interest_assignment),
p AS (SELECT name, count(*) AS row_count,
             lower(regexp_replace(name, '^\s+|\s+$', '', 'g')) AS folded FROM n GROUP BY name)
SELECT folded, name, row_count FROM p
WHERE folded IN (SELECT folded FROM p GROUP BY folded HAVING count(*) >= 2)
"""


def request_date_audit(t: TableSet) -> DataFrame:
    """(id, problem): the first date problem of each request that has one."""
    problem = (F.when(F.col("start_date").isNull(), F.lit("missing_start"))
               .when(F.col("end_date").isNull(), F.lit("missing_end"))
               .when(F.col("end_date") < F.col("start_date"), F.lit("end_before_start"))
               .when(F.col("register_by_date").isNull(), F.lit("missing_deadline"))
               .when(F.col("register_by_date") > F.col("start_date"), F.lit("deadline_after_start")))
    return t.help_request.select("id", problem.alias("problem")).where(F.col("problem").isNotNull())


REQUEST_DATE_AUDIT_SQL = """
SELECT id, problem FROM (SELECT id, CASE
  WHEN start_date IS NULL THEN 'missing_start'
  WHEN end_date IS NULL THEN 'missing_end'
  WHEN end_date < start_date THEN 'end_before_start'
  WHEN register_by_date IS NULL THEN 'missing_deadline'
  WHEN register_by_date > start_date THEN 'deadline_after_start' END AS problem FROM help_request)
WHERE problem IS NOT NULL
"""
