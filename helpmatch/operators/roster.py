"""Staffing all requests at once without booking anybody twice.

Pairs of a request and an applicant are taken in one order: requests by priority,
applicants by score. A pair is on the roster if its request still has a place
and its volunteer is still free. One after another, that would be a job for a
single task. Here all pairs are judged in rounds by what is known of those before
them: a pair is in once too few earlier pairs remain to take its place or its
volunteer's time, and out once pairs that are in have taken either. Every round
settles the first open pair at least, and in practice about half of them.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from helpmatch.functions.ranking import with_position, with_earlier
from helpmatch.operators.relations import valid_applications
from helpmatch.operators.reports import requests_by_priority
from helpmatch.operators.scoring import match_scores
from helpmatch.session import stored
from helpmatch.sources.tables import TableSet

_BLOCK = 32  # days that make a block
_LEVEL = 1 << 40  # keeps the numbers of days and blocks apart


def _numbers(first: Column, last: Column) -> Column:
    """All whole numbers from ``first`` to ``last``; none if ``last`` is smaller."""
    return F.when(first <= last, F.sequence(first, F.greatest(first, last))).otherwise(
        F.array().cast("array<bigint>"))


def with_periods(requests: DataFrame) -> DataFrame:
    """Add ``marks`` and ``probes``: two periods share a day iff one's marks meet the other's probes.

    Periods that share a day share the later of their start days, so only days on
    which some request starts are numbered. Long periods are cut into whole blocks and
    the days at their ends, so their lists stay short. A day is marked for itself and as
    part of its block; it asks for itself and for blocks that are taken whole.
    """
    starts = requests.agg(F.array_sort(F.collect_set("start_date"))).scalar()  # bounded by the calendar
    first = F.size(F.filter("_starts", lambda d: d < F.col("start_date"))).cast("bigint")
    last = F.size(F.filter("_starts", lambda d: d <= F.col("end_date"))).cast("bigint") - 1
    numbered = requests.withColumn("_starts", starts).withColumn("_first", first).withColumn("_last", last)
    first, last = F.col("_first"), F.col("_last")
    low, high = F.ceil(first / _BLOCK), F.floor((last + 1) / _BLOCK) - 1
    blocks = _numbers(low, high)
    days = F.when(low <= high, F.concat(_numbers(first, low * _BLOCK - 1),
                                        _numbers((high + 1) * _BLOCK, last))).otherwise(_numbers(first, last))
    numbered = numbered.withColumn("_days", days).withColumn("_blocks", blocks)
    block_of = F.transform("_days", lambda d: F.floor(d / _BLOCK))
    whole = F.transform("_blocks", lambda b: b + _LEVEL)
    touched = F.transform(F.array_union(block_of, F.col("_blocks")), lambda b: b + 2 * _LEVEL)
    return numbered.select(
        *requests.columns, F.concat("_days", whole, touched).alias("marks"),
        F.concat(F.col("_days"), F.array_distinct(F.transform(block_of, lambda b: b + _LEVEL)),
                 F.transform("_blocks", lambda b: b + 2 * _LEVEL)).alias("probes"))


def _with_clashes(pairs: DataFrame, asking: DataFrame) -> DataFrame:
    """``asking`` with the volunteer's first and last clashing pair among ``pairs``, and the first that is in."""
    taken = (pairs.select("volunteer_id", "number", "settled", F.explode("marks").alias("mark"))
             .groupBy("volunteer_id", "mark").agg(
                 F.min("number").alias("first"), F.max("number").alias("last"),
                 F.min(F.when(F.col("settled"), F.col("number"))).alias("first_in")))
    found = (asking.select("volunteer_id", "number", F.explode("probes").alias("mark"))
             .join(taken, ["volunteer_id", "mark"])
             .groupBy("number").agg(F.min("first").alias("first_clash"), F.max("last").alias("last_clash"),
                                    F.min("first_in").alias("first_clash_in")))
    return asking.join(found, "number", "left")


def greedy_roster(pairs: DataFrame) -> DataFrame:
    """Of ``pairs``, those on the roster, with their ``place`` in the request.

    ``pairs`` has a ``number`` that gives the order, ``request_id``, ``volunteer_id``,
    the request's ``wanted`` people, and ``marks`` and ``probes`` of its period.
    """
    pairs = pairs.withColumn("settled", F.lit(False))
    # Most volunteers' requests never clash: only pairs that could are asked again each round.
    clashes = _with_clashes(pairs, pairs)
    pairs = stored(clashes.select(*pairs.columns, ((F.col("first_clash") < F.col("number")) | (
        F.col("last_clash") > F.col("number"))).alias("contested")), "roster-pairs")
    size = F.floor(F.col("number") / 4096)
    while not pairs.where(~F.col("settled")).isEmpty():
        placed = with_earlier(pairs, ["request_id"], size, [F.col("number")], {
            "ahead": F.lit(1), "in_ahead": F.col("settled").cast("int")})
        contested = pairs.where("contested")
        clashing = _with_clashes(contested, contested.where(~F.col("settled"))).select(
            F.col("number").alias("_number"), "first_clash", "first_clash_in")
        judged = placed.join(clashing, F.col("number") == F.col("_number"), "left")
        busy = F.coalesce(F.col("first_clash") < F.col("number"), F.lit(False))
        surely_busy = F.coalesce(F.col("first_clash_in") < F.col("number"), F.lit(False))
        out = ~F.col("settled") & ((F.col("in_ahead") >= F.col("wanted")) | surely_busy)
        now_in = F.col("settled") | ((F.col("ahead") < F.col("wanted")) & ~busy)
        pairs = stored(judged.where(~out).withColumn("settled", now_in).select(*pairs.columns), "roster-pairs")
    return with_earlier(pairs, ["request_id"], size, [F.col("number")], {"ahead": F.lit(1)}).withColumn(
        "place", F.col("ahead") + 1)


def conflict_free_roster(t: TableSet, path: str) -> DataFrame:
    """The roster, written to ``path``: (request_id, volunteer_id, place, skill_importance).

    Applicants need a valid application and a score. Requests are served by priority, then
    the latest deadline; applicants by score, compared at nine decimals, then by id.
    Nobody serves two requests on the same day, end days included, and no request gets
    more people than it wants. Requests without dates or a head count, or that end
    before they start, have none.
    """
    requests = with_periods(
        t.help_request.where("start_date <= end_date and number_of_volunteers >= 1")
        .select(F.col("id").alias("request_id"), F.col("number_of_volunteers").alias("wanted"),
                "start_date", "end_date"))
    positions = requests_by_priority(t).select(F.col("id").alias("request_id"), "position")
    pairs = (match_scores(t, valid_applications(t)).where("skill_importance is not null")
             .withColumnRenamed("request", "request_id")
             .join(requests.drop("start_date", "end_date").join(positions, "request_id"), "request_id"))
    numbered = with_position(pairs, [F.col("position"), F.round("skill_importance", 9).desc(),
                                     F.col("volunteer_id")], "number")
    greedy_roster(numbered).select("request_id", "volunteer_id", "place", "skill_importance").write.mode(
        "errorifexists").parquet(path)
    return t.spark.read.parquet(path)
