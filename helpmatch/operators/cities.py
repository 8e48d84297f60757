"""Supply and demand per city.

Supply counts range rows of named volunteers; demand counts distinct
applicants to requests located in the city. Both group by city *name*, so
namesake cities merge (a NULL name is its own group); the ``_by_id`` variant
keeps cities apart. Rows are reduced per city id before the city table is
joined, so the busiest city never concentrates raw rows in one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from helpmatch.functions.ranking import with_position
from helpmatch.operators.relations import applicant_pairs, exact_if_small, existing_volunteers, look_up
from helpmatch.operators.reports import SKETCH_LG_K
from helpmatch.sources.tables import TableSet


def _cities(t: TableSet) -> DataFrame:
    return t.city.select(F.col("id").alias("city_id"), F.col("name").alias("city"))


def volunteers_per_city(t: TableSet) -> DataFrame:
    """(city, volunteer_amount): range rows of existing, named volunteers per city name."""
    named = t.volunteer.select(F.col("id").alias("volunteer_id"),
                               F.col("name").isNotNull().alias("named"))
    per_id = (t.volunteer_range.join(named, "volunteer_id")
              .groupBy("city_id")
              .agg(F.sum(F.when(F.col("named"), 1).otherwise(0)).alias("n")))
    return (per_id.join(_cities(t), "city_id")
            .groupBy("city")
            .agg(F.sum("n").cast("bigint").alias("volunteer_amount")))


def volunteers_per_city_by_id(t: TableSet) -> DataFrame:
    """(city_id, city, volunteer_amount): distinct existing volunteers per known city id."""
    per_id = (t.volunteer_range.select("volunteer_id", "city_id").distinct()
              .join(existing_volunteers(t), "volunteer_id", "left_semi")
              .groupBy("city_id")
              .agg(F.count(F.lit(1)).alias("volunteer_amount")))
    return per_id.join(_cities(t), "city_id").select("city_id", "city", "volunteer_amount")


VOLUNTEERS_PER_CITY_BY_ID_SQL = """
SELECT c.id AS city_id, c.name AS city, count(DISTINCT vr.volunteer_id) AS volunteer_amount
FROM volunteer_range vr JOIN volunteer v ON v.id = vr.volunteer_id JOIN city c ON c.id = vr.city_id
GROUP BY c.id, c.name
"""


def _located_applicants(t: TableSet) -> DataFrame:
    """Distinct (city, volunteer_id) of applicants to requests located in a named city."""
    places = (t.request_location.select("request_id", "city_id")
              .join(_cities(t), "city_id")
              .select("request_id", "city")
              .distinct())
    return applicant_pairs(t).join(places, "request_id").select("city", "volunteer_id")


def applicants_per_city(t: TableSet) -> DataFrame:
    """(city, applicant_amount): distinct applicants, valid or not, per city name.

    City names are numbered, and 64 of them make one set of bits. A request's cities
    travel as such sets, which are united per applicant and only then counted: a
    campaign in very many cities does not turn each of its applicants into as many
    rows to tell apart.
    """
    names = with_position(t.city.select(F.col("name").alias("city")).distinct(), [F.col("city")], "number").select(
        "city", F.floor(F.col("number") / 64).alias("part"), (F.col("number") % 64).cast("int").alias("bit"))
    numbered = _cities(t).withColumnRenamed("city", "name").join(names, F.col("name").eqNullSafe(names["city"]))
    places = (t.request_location.join(numbered, "city_id").groupBy("request_id", "part")
              .agg(F.bit_or(F.call_function("shiftleft", F.lit(1).cast("bigint"), F.col("bit"))).alias("places")))
    return (look_up(t.volunteer_application.select("request_id", "volunteer_id"), places, "request_id")
            # Shuffled first: a busy request's applicants differ, so its task could not unite any.
            .repartition("volunteer_id")
            .groupBy("volunteer_id", "part").agg(F.bit_or("places").alias("places"))
            .join(names, "part").where(F.getbit("places", F.col("bit")) == 1)
            .groupBy("city").agg(F.count("volunteer_id").alias("applicant_amount")))


def approx_applicants_per_city(t: TableSet, lg_k: int = SKETCH_LG_K) -> DataFrame:
    """(city, estimated_applicants): sketch-based distinct applicants per city name.

    Each request gets one HyperLogLog sketch of its applicants; sketches are
    copied to the request's cities and merged per city name. Applications
    never fan out over locations, which is what makes the estimate cheap for a
    campaign located in dozens of cities. Counts below 100 are exact.
    """
    per_request = (t.volunteer_application.groupBy("request_id")
                   .agg(F.hll_sketch_agg("volunteer_id", lg_k).alias("sketch")))
    places = (t.request_location.select("request_id", "city_id")
              .join(_cities(t), "city_id")
              .select("request_id", "city")
              .distinct())
    estimates = (places.join(per_request, "request_id")
                 .groupBy("city")
                 .agg(F.hll_sketch_estimate(F.hll_union_agg("sketch")).cast("double")
                      .alias("estimated_applicants")))
    return exact_if_small(estimates, _located_applicants(t), "city")


def city_supply_vs_applicants(t: TableSet) -> DataFrame:
    """(city, volunteer_amount, applicant_amount) for names present on both sides."""
    supply = volunteers_per_city(t)
    demand = applicants_per_city(t).withColumnRenamed("city", "d_city")
    return (supply.join(demand, supply["city"].eqNullSafe(demand["d_city"]))
            .select("city", "volunteer_amount", "applicant_amount"))


CITY_SUPPLY_VS_APPLICANTS_SQL = """
WITH held AS (SELECT city_id, count(*) AS n FROM volunteer_range
              WHERE volunteer_id IN (SELECT id FROM volunteer WHERE name IS NOT NULL) GROUP BY city_id),
s AS (SELECT name AS city, sum(coalesce(n, 0)) AS volunteer_amount FROM city LEFT JOIN held ON city_id = id
      WHERE id IN (SELECT city_id FROM volunteer_range WHERE volunteer_id IN (SELECT id FROM volunteer))
      GROUP BY name),
places AS (SELECT DISTINCT request_id, name AS city FROM request_location, city WHERE city_id = id),
d AS (SELECT city, count(*) AS applicant_amount
      FROM (SELECT DISTINCT city, volunteer_id FROM places JOIN volunteer_application USING (request_id))
      GROUP BY city)
SELECT s.city, s.volunteer_amount, d.applicant_amount
FROM s JOIN d ON s.city IS NOT DISTINCT FROM d.city
"""


def city_extremes(t: TableSet, k: int = 2) -> DataFrame:
    """(side, city, volunteer_amount): the ``k`` best and worst supplied cities.

    Taken from :func:`city_supply_vs_applicants`; ties go to the later name
    (NULL counting as latest). The city rows are computed once and each is
    offered to both sides; a ranking per side, filtered to the first ``k``,
    runs as a window group limit, so every task keeps at most ``k`` rows per
    side before the shuffle.
    """
    rows = city_supply_vs_applicants(t).select("city", "volunteer_amount")
    both = rows.select(F.explode(F.array(F.lit("top"), F.lit("bottom"))).alias("side"),
                       "city", "volunteer_amount")
    amount = F.col("volunteer_amount")
    best_first = F.when(F.col("side") == "top", -amount).otherwise(amount)
    order = Window.partitionBy("side").orderBy(best_first, F.col("city").desc_nulls_first())
    return (both.withColumn("_rank", F.row_number().over(order))
            .where(F.col("_rank") <= k)
            .select("side", "city", "volunteer_amount"))


def city_extremes_sql(k: int = 2) -> str:
    return f"""
WITH r AS ({CITY_SUPPLY_VS_APPLICANTS_SQL})
(SELECT 'top' AS side, city, volunteer_amount FROM r
 ORDER BY volunteer_amount DESC, city DESC NULLS FIRST LIMIT {k})
UNION ALL
(SELECT 'bottom' AS side, city, volunteer_amount FROM r
 ORDER BY volunteer_amount ASC, city DESC NULLS FIRST LIMIT {k})
"""


CITY_EXTREMES_SQL = city_extremes_sql(2)
