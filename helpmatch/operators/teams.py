"""The fewest applicants who together bring every skill that a request needs."""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from helpmatch.operators.relations import valid_applications, with_skills
from helpmatch.sources.tables import TableSet


def smallest_cover(sets: list[frozenset[str]]) -> list[int]:
    """Places of the fewest ``sets`` that together hold every element of any of them."""
    useful = [i for i, some in enumerate(sets) if not any(
        some < other or (some == other and j < i) for j, other in enumerate(sets))]
    holders: dict[str, list[int]] = {}
    for i in sorted(useful, key=lambda i: -len(sets[i])):
        for element in sets[i]:
            holders.setdefault(element, []).append(i)
    most = max((len(sets[i]) for i in useful), default=1)

    def cover(missing: frozenset[str], size: int, hopeless: set) -> list[int] | None:
        if not missing:
            return []
        if len(missing) > size * most or (missing, size) in hopeless:
            return None
        # Somebody must bring the rarest missing element.
        for i in holders[min(missing, key=lambda e: (len(holders[e]), e))]:
            rest = cover(missing - sets[i], size - 1, hopeless)
            if rest is not None:
                return [i, *rest]
        hopeless.add((missing, size))
        return None

    everything, hopeless = frozenset(holders), set()
    return next(found for size in range(len(holders) + 1)
                if (found := cover(everything, size, hopeless)) is not None)


def smallest_team(t: TableSet) -> DataFrame:
    """(request_id, needed_skills, covered_skills, team_size, team) per request that lists a skill.

    ``covered_skills`` are those that some valid applicant holds; ``team`` has the fewest
    applicants who hold all of these. Applicants who bring the same skills are
    interchangeable, so only the one with the lowest id is looked at: however many
    apply to a request, its team is sought among its distinct combinations of skills.
    """
    needed = t.request_skill.select("request_id", "skill_name").distinct()
    brought = (with_skills(t, valid_applications(t).select("request_id", "volunteer_id")).where(F.size("shared") > 0)
               .withColumn("skills", F.array_sort("shared"))
               .groupBy("request_id", "skills").agg(F.min("volunteer_id").alias("volunteer_id"))
               .groupBy("request_id").agg(F.array_sort(F.collect_list(F.struct("volunteer_id", "skills")))
                                          .alias("offers")))

    def chosen(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            teams, covered = [], []
            for offers in batch.column(1).to_pylist():
                sets = [frozenset(offer["skills"]) for offer in offers]
                teams.append(sorted(offers[i]["volunteer_id"] for i in smallest_cover(sets)))
                covered.append(len(frozenset().union(*sets)))
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(covered, pa.int64()), pa.array(teams, pa.list_(pa.string()))],
                names=["request_id", "covered_skills", "team"])

    teams = brought.mapInArrow(chosen, "request_id bigint, covered_skills bigint, team array<string>")
    return (needed.groupBy("request_id").agg(F.count("*").alias("needed_skills"))
            .join(teams, "request_id", "left")
            .withColumn("team", F.coalesce("team", F.array().cast("array<string>")))
            .select("request_id", "needed_skills", F.coalesce("covered_skills", F.lit(0)).alias("covered_skills"),
                    F.size("team").cast("bigint").alias("team_size"), "team"))
