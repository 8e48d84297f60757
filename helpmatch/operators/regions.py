"""Regions of cities that volunteers seldom leave.

Spark counts how many volunteers each pair of cities shares. That table has at
most one row for every pair of a country's cities, however many volunteers there
are, so one task can divide it. It moves cities between regions, and then whole
regions, as long as more volunteers stay inside a region than chance would have.
"""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from helpmatch.sources.tables import TableSet


def city_links(t: TableSet) -> DataFrame:
    """(city, other, volunteers): pairs of cities that volunteers have in their range, each once.

    Volunteers with the same range are counted together first, so that many who
    work nationwide make no more pairs than one.
    """
    ranges = (t.volunteer_range.groupBy("volunteer_id").agg(F.array_sort(F.collect_set("city_id")).alias("cities"))
              .groupBy("cities").agg(F.count("*").alias("n")))
    return (ranges.select("n", "cities", F.explode("cities").alias("city"))
            .select("n", "city", F.explode(F.filter("cities", lambda c: c > F.col("city"))).alias("other"))
            .groupBy("city", "other").agg(F.sum("n").alias("volunteers")))


def _moved(links: list[dict[int, int]], own: list[int]) -> list[int]:
    """The group of every node once no single move raises the modularity.

    ``links`` has each node's neighbours with their weights, ``own`` the weight of
    links inside it, counted from both ends.
    """
    degree = [sum(near.values()) + inside for near, inside in zip(links, own)]
    whole, group, total = sum(degree), list(range(len(links))), degree[:]
    waiting, queued = list(range(len(links))), [True] * len(links)
    for node in waiting:  # grows while it is read: neighbours of a moved node are asked again
        queued[node] = False
        total[group[node]] -= degree[node]
        shared = {group[node]: 0}
        for other, weight in links[node].items():
            shared[group[other]] = shared.get(group[other], 0) + weight
        # In whole numbers, so that equal gains are equal: they go to the node's own group, then the lowest.
        best = max(shared, key=lambda g: (shared[g] * whole - total[g] * degree[node], g == group[node], -g))
        total[best] += degree[node]
        if best != group[node]:
            group[node] = best
            for other in sorted(links[node]):
                if group[other] != best and not queued[other]:
                    waiting.append(other)
                    queued[other] = True
    return group


def divided(links: list[dict[int, int]]) -> list[int]:
    """A region number for every node of a weighted graph without links to itself."""
    region, own = list(range(len(links))), [0] * len(links)
    while True:
        group = _moved(links, own)
        names = {g: i for i, g in enumerate(sorted(set(group)))}
        if len(names) == len(links):
            return region
        # Every group becomes one node.
        region = [names[group[r]] for r in region]
        merged: list[dict[int, int]] = [{} for _ in names]
        inside = [0] * len(names)
        for node, near in enumerate(links):
            a = names[group[node]]
            inside[a] += own[node]
            for other, weight in near.items():
                b = names[group[other]]
                if a == b:
                    inside[a] += weight
                else:
                    merged[a][b] = merged[a].get(b, 0) + weight
        links, own = merged, inside


def volunteering_regions(t: TableSet) -> DataFrame:
    """(city_id, region) of every city in a volunteer's range; a region is named by its lowest city id.

    The division seeks the highest modularity: links inside regions beyond those that
    chance would put there. It does not depend on the order of rows. Cities that no
    volunteer shares with another are regions of their own.
    """
    cities = t.volunteer_range.select(F.col("city_id").alias("city"), F.col("city_id").alias("other"),
                                      F.lit(0).cast("bigint").alias("volunteers")).distinct()

    def regions(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = sorted(row for batch in batches for row in zip(*(c.to_pylist() for c in batch.columns)))
        names = [a for a, b, _ in rows if a == b]
        place = {name: i for i, name in enumerate(names)}
        links: list[dict[int, int]] = [{} for _ in names]
        for a, b, weight in rows:
            if a != b:
                links[place[a]][place[b]] = links[place[b]][place[a]] = weight
        first: dict[int, str] = {}
        found = [first.setdefault(r, name) for name, r in zip(names, divided(links))]
        yield pa.RecordBatch.from_arrays([pa.array(names, pa.string()), pa.array(found, pa.string())],
                                         names=["city_id", "region"])

    return city_links(t).union(cities).repartition(1).mapInArrow(regions, "city_id string, region string")
