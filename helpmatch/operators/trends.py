"""Seasonality and skill analyses over the year and over volunteers.

Monthly series pool all years (month 1-12). Series are aligned by month
number, never by position, so a month missing from one series cannot shift
the other. Correlations are NULL when undefined instead of failing.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from helpmatch.functions.stats import pearson
from helpmatch.operators.relations import valid_applications
from helpmatch.sources.tables import TableSet


def requests_per_month(t: TableSet) -> DataFrame:
    """(month, amount_of_requests) by month of start_date; NULL dates form month NULL."""
    return (t.help_request.groupBy(F.month("start_date").alias("month"))
            .agg(F.count(F.lit(1)).alias("amount_of_requests")))


REQUESTS_PER_MONTH_SQL = """
SELECT CAST(month(start_date) AS INTEGER) AS month, count(*) AS amount_of_requests
FROM help_request GROUP BY 1
"""


def applications_per_month(t: TableSet) -> DataFrame:
    """(month, amount_of_applications): valid applications by month of ``modified``."""
    return (valid_applications(t).groupBy(F.month("modified").alias("month"))
            .agg(F.count(F.lit(1)).alias("amount_of_applications")))


APPLICATIONS_PER_MONTH_SQL = """
SELECT CAST(month(modified) AS INTEGER) AS month, count(*) AS amount_of_applications
FROM volunteer_application WHERE is_valid GROUP BY 1
"""


def monthly_gap(t: TableSet) -> DataFrame:
    """(month, amount_of_requests, amount_of_applications, difference) per month.

    Months with either series present; the other side counts 0. NULL dates
    are left out.
    """
    req = requests_per_month(t).where(F.col("month").isNotNull())
    app = applications_per_month(t).where(F.col("month").isNotNull())
    joined = req.join(app, "month", "full")
    r = F.coalesce(F.col("amount_of_requests"), F.lit(0)).cast("bigint")
    a = F.coalesce(F.col("amount_of_applications"), F.lit(0)).cast("bigint")
    return joined.select("month", r.alias("amount_of_requests"),
                         a.alias("amount_of_applications"), (a - r).alias("difference"))


MONTHLY_GAP_SQL = f"""
WITH r AS ({REQUESTS_PER_MONTH_SQL}), a AS ({APPLICATIONS_PER_MONTH_SQL})
SELECT coalesce(r.month, a.month) AS month,
       coalesce(r.amount_of_requests, 0) AS amount_of_requests,
       coalesce(a.amount_of_applications, 0) AS amount_of_applications,
       coalesce(a.amount_of_applications, 0) - coalesce(r.amount_of_requests, 0) AS difference
FROM (SELECT * FROM r WHERE month IS NOT NULL) r
FULL JOIN (SELECT * FROM a WHERE month IS NOT NULL) a ON r.month = a.month
"""


def _series(t: TableSet) -> DataFrame:
    """(series, month, amount) with series 'requests' and 'applications'."""
    req = (requests_per_month(t).where(F.col("month").isNotNull())
           .select(F.lit("requests").alias("series"), "month",
                   F.col("amount_of_requests").alias("amount")))
    app = (applications_per_month(t).where(F.col("month").isNotNull())
           .select(F.lit("applications").alias("series"), "month",
                   F.col("amount_of_applications").alias("amount")))
    return req.unionByName(app)


def month_correlation(t: TableSet) -> DataFrame:
    """(requests_corr, applications_corr): each monthly count against the month number.

    Each series uses only its own months; rounded to 4 decimals, NULL when a
    series has fewer than two months or constant counts. Both come out of one
    aggregate over at most 24 rows.
    """
    s = _series(t)

    def corr_of(name: str):
        mine = F.col("series") == F.lit(name)
        return F.round(pearson(F.when(mine, F.col("amount")), F.when(mine, F.col("month"))), 4)

    return s.agg(corr_of("requests").alias("requests_corr"),
                 corr_of("applications").alias("applications_corr"))


MONTH_CORRELATION_SQL = f"""
WITH r AS (SELECT * FROM ({REQUESTS_PER_MONTH_SQL}) WHERE month IS NOT NULL),
a AS (SELECT * FROM ({APPLICATIONS_PER_MONTH_SQL}) WHERE month IS NOT NULL)
SELECT (SELECT round(covar_samp(amount_of_requests, month)
                     / nullif(stddev_samp(amount_of_requests) * stddev_samp(month), 0), 4) FROM r)
         AS requests_corr,
       (SELECT round(covar_samp(amount_of_applications, month)
                     / nullif(stddev_samp(amount_of_applications) * stddev_samp(month), 0), 4) FROM a)
         AS applications_corr
"""


def month_extremes(t: TableSet) -> DataFrame:
    """(series, side, month, amount): busiest ('most') and quietest ('least') months.

    Series 'requests', 'applications' and 'difference' over the months of
    :func:`monthly_gap`; tied months are all kept.
    """
    gap = monthly_gap(t)
    long = gap.select("month", F.expr(
        "stack(3, 'requests', amount_of_requests, 'applications', amount_of_applications, "
        "'difference', difference) AS (series, amount)"))
    per_series = Window.partitionBy("series")
    marked = (long.withColumn("hi", F.max("amount").over(per_series))
              .withColumn("lo", F.min("amount").over(per_series)))
    # One pass: a month equal to both extremes (a constant series) is on both sides.
    sides = F.filter(F.array(F.when(F.col("amount") == F.col("hi"), F.lit("most")),
                             F.when(F.col("amount") == F.col("lo"), F.lit("least"))),
                     lambda side: side.isNotNull())
    return (marked.where((F.col("amount") == F.col("hi")) | (F.col("amount") == F.col("lo")))
            .select("series", F.explode(sides).alias("side"), "month", "amount"))


MONTH_EXTREMES_SQL = f"""
WITH g AS ({MONTHLY_GAP_SQL}),
l AS (SELECT 'requests' AS series, month, amount_of_requests AS amount FROM g
      UNION ALL SELECT 'applications', month, amount_of_applications FROM g
      UNION ALL SELECT 'difference', month, difference FROM g),
m AS (SELECT *, max(amount) OVER (PARTITION BY series) AS hi,
             min(amount) OVER (PARTITION BY series) AS lo FROM l)
SELECT series, 'most' AS side, month, amount FROM m WHERE amount = hi
UNION ALL
SELECT series, 'least' AS side, month, amount FROM m WHERE amount = lo
"""


def seasonal_trend(t: TableSet) -> DataFrame:
    """Whether requests and valid applications follow a yearly trend or a season.

    One row per series ('requests', 'applications') with: months covered,
    total, mean per month, the busiest and quietest month, the Pearson
    correlation of the counts with the month number (a linear trend through
    the year), the least-squares slope per month, and the seasonal swing
    (busiest minus quietest, relative to the mean). ``pattern`` reads these
    as 'rising' or 'falling' when the correlation is at least 0.7 in size,
    'seasonal' when it is not but the swing is at least half the mean, and
    'flat' otherwise.
    """
    s = _series(t)
    busiest = Window.partitionBy("series").orderBy(F.desc("amount"), F.asc("month"))
    quietest = Window.partitionBy("series").orderBy(F.asc("amount"), F.asc("month"))
    ranked = (s.withColumn("b", F.row_number().over(busiest))
              .withColumn("q", F.row_number().over(quietest)))
    x = F.col("month").cast("double")
    y = F.col("amount").cast("double")
    agg = ranked.groupBy("series").agg(
        F.count(F.lit(1)).alias("months"),
        F.sum("amount").alias("total"),
        F.avg(y).alias("mean_per_month"),
        F.max(F.when(F.col("b") == 1, F.col("month"))).alias("peak_month"),
        F.max(F.when(F.col("q") == 1, F.col("month"))).alias("low_month"),
        F.round(pearson(y, x), 4).alias("trend_corr"),
        F.try_divide(F.covar_samp(x, y), F.var_samp(x)).alias("slope_per_month"),
        F.try_divide(F.max(y) - F.min(y), F.avg(y)).alias("seasonal_swing"))
    pattern = (F.when(F.col("trend_corr") >= 0.7, F.lit("rising"))
               .when(F.col("trend_corr") <= -0.7, F.lit("falling"))
               .when(F.col("seasonal_swing") >= 0.5, F.lit("seasonal"))
               .otherwise(F.lit("flat")))
    return agg.withColumn("pattern", pattern)


def _skill_counts(t: TableSet) -> DataFrame:
    return t.skill_assignment.groupBy("volunteer_id").agg(F.count(F.lit(1)).alias("scount"))


def _application_counts(t: TableSet) -> DataFrame:
    return (t.volunteer_application.groupBy("volunteer_id")
            .agg(F.count(F.lit(1)).alias("amount_of_applications")))


def skills_vs_travel(t: TableSet) -> DataFrame:
    """(name, travel_readiness, count): skill rows per name and readiness."""
    people = t.volunteer.select(F.col("id").alias("volunteer_id"), "name", "travel_readiness")
    return (_skill_counts(t).join(people, "volunteer_id")
            .groupBy("name", "travel_readiness")
            .agg(F.sum("scount").cast("bigint").alias("count")))


SKILLS_VS_TRAVEL_SQL = """
SELECT v.name, v.travel_readiness, count(*) AS count
FROM skill_assignment sa JOIN volunteer v ON v.id = sa.volunteer_id
GROUP BY v.name, v.travel_readiness
"""


def skills_vs_applications(t: TableSet) -> DataFrame:
    """(name, amount_of_applications, scount) per non-NULL volunteer name.

    Namesakes merge; both counts must be at least 1.
    """
    people = t.volunteer.where(F.col("name").isNotNull()).select(
        F.col("id").alias("volunteer_id"), "name")
    per_name = (people.join(_application_counts(t), "volunteer_id", "left")
                .join(_skill_counts(t), "volunteer_id", "left")
                .groupBy("name")
                .agg(F.sum(F.coalesce("amount_of_applications", F.lit(0))).cast("bigint")
                     .alias("amount_of_applications"),
                     F.sum(F.coalesce("scount", F.lit(0))).cast("bigint").alias("scount")))
    return per_name.where((F.col("amount_of_applications") >= 1) & (F.col("scount") >= 1))


SKILLS_VS_APPLICATIONS_SQL = """
WITH a AS (SELECT v.name, count(*) AS amount_of_applications FROM volunteer v
           JOIN volunteer_application va ON va.volunteer_id = v.id
           WHERE v.name IS NOT NULL GROUP BY v.name),
s AS (SELECT v.name, count(*) AS scount FROM volunteer v
      JOIN skill_assignment sa ON sa.volunteer_id = v.id
      WHERE v.name IS NOT NULL GROUP BY v.name)
SELECT a.name, a.amount_of_applications, s.scount FROM a JOIN s ON s.name = a.name
"""


def skills_vs_applications_by_id(t: TableSet) -> DataFrame:
    """(id, name, amount_of_applications, scount) per volunteer, namesakes apart."""
    people = t.volunteer.select(F.col("id").alias("volunteer_id"), "name")
    return (people.join(_application_counts(t), "volunteer_id")
            .join(_skill_counts(t), "volunteer_id")
            .select(F.col("volunteer_id").alias("id"), "name", "amount_of_applications",
                    "scount"))


SKILLS_VS_APPLICATIONS_BY_ID_SQL = """
WITH a AS (SELECT volunteer_id, count(*) AS amount_of_applications FROM volunteer_application
           GROUP BY volunteer_id),
s AS (SELECT volunteer_id, count(*) AS scount FROM skill_assignment GROUP BY volunteer_id)
SELECT v.id, v.name, a.amount_of_applications, s.scount
FROM volunteer v JOIN a ON a.volunteer_id = v.id JOIN s ON s.volunteer_id = v.id
"""


def skills_applications_correlation(t: TableSet) -> DataFrame:
    """(corr): Pearson correlation of skill and application counts over names."""
    return skills_vs_applications(t).agg(
        pearson(F.col("scount"), F.col("amount_of_applications")).alias("corr"))


SKILLS_APPLICATIONS_CORRELATION_SQL = f"""
WITH r AS ({SKILLS_VS_APPLICATIONS_SQL})
SELECT covar_samp(scount, amount_of_applications)
       / nullif(stddev_samp(scount) * stddev_samp(amount_of_applications), 0) AS corr FROM r
"""


def skill_travel_relation(t: TableSet) -> DataFrame:
    """Whether volunteers with more skills are more willing to travel.

    One row per number of distinct skills held (0 for volunteers without a
    skill row): volunteers, their mean and median travel readiness, and,
    repeated on every row, the Pearson correlation of skill count with
    readiness over all volunteers with a known readiness. A positive
    correlation with rising means says yes.
    """
    held = (t.skill_assignment.select("volunteer_id", "skill_name").distinct()
            .groupBy("volunteer_id").agg(F.count(F.lit(1)).alias("skills")))
    people = (t.volunteer.select(F.col("id").alias("volunteer_id"), "travel_readiness")
              .join(held, "volunteer_id", "left")
              .select(F.coalesce("skills", F.lit(0)).cast("bigint").alias("skills"),
                      "travel_readiness"))
    overall = people.agg(pearson(F.col("skills"), F.col("travel_readiness"))).scalar()
    return (people.groupBy("skills")
            .agg(F.count(F.lit(1)).alias("volunteers"),
                 F.avg("travel_readiness").alias("avg_travel_readiness"),
                 F.median("travel_readiness").alias("median_travel_readiness"))
            .withColumn("corr_overall", overall))
