"""How many people each skill will be wanted for in the months ahead."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from helpmatch.functions.dates import as_date
from helpmatch.sources.tables import TableSet

# The season is judged as if every month of the year had held so many more average
# needs, so that the chance ups and downs of a short history are not taken for one.
_SEASON_PRIOR = 100


def forecast_skill_need(t: TableSet, first_month: dt.date | str) -> DataFrame:
    """(month, skill_name, expected_need) for the twelve months from ``first_month``.

    A skill's forecast is its average monthly need over the last two years (one,
    or the months there are, for a shorter history), raised or lowered by the
    season that all skills together show. Only requests that start before
    ``first_month`` count. Every skill that one of them lists has twelve rows.
    """
    first = F.trunc(as_date(first_month), "month")
    start = F.trunc("start_date", "month")
    earlier = t.help_request.where(F.col("start_date") < first).select(
        F.col("id").alias("request_id"), start.alias("start"),
        F.months_between(first, start).cast("int").alias("ago"))
    history = earlier.agg(F.max("ago")).first()[0] or 1
    months = min(history // 12 * 12, 24) or history

    # Summed per skill and month first, so that a common skill is never one group of rows.
    needs = (t.request_skill.join(earlier, "request_id").groupBy("skill_name", "start", "ago")
             .agg(F.sum(F.coalesce("min_need", F.lit(0))).alias("need"), F.count("*").alias("n")))
    recent = F.when(F.col("ago") <= months, F.col("need")).otherwise(0)
    ahead = F.explode(F.sequence(first, F.add_months(first, 11), F.expr("interval 1 month")))
    forecast = (needs.groupBy("skill_name").agg((F.sum(recent) / months).alias("level"))
                .select("skill_name", "level", ahead.alias("month"))
                .withColumn("of_year", F.month("month")))
    if months >= 12:
        forecast = forecast.join(_seasons(needs.where(F.col("ago") <= months)), "of_year")
    else:
        forecast = forecast.withColumn("season", F.lit(1.0))
    return forecast.select("month", "skill_name", F.greatest(
        F.col("level") * F.col("season"), F.lit(0.0)).alias("expected_need"))


def _seasons(needs: DataFrame) -> DataFrame:
    """(of_year, season): each month of the year's need over that of an average month."""
    found = needs.groupBy(F.month("start").alias("of_year")).agg(
        F.sum("need").alias("need"), F.sum("n").alias("n"))
    # These windows hold twelve rows.
    every = Window.partitionBy(F.lit(1))
    total = F.sum("need").over(every)
    prior = _SEASON_PRIOR * total / F.sum("n").over(every)
    return (needs.sparkSession.range(1, 13).select(F.col("id").cast("int").alias("of_year"))
            .join(found, "of_year", "left")
            .select("of_year", F.when(total > 0, (F.coalesce("need", F.lit(0)) + prior)
                                      / (total / 12 + prior)).otherwise(1.0).alias("season")))
