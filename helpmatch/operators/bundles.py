"""Skills that requests want together, and who holds them all."""

from __future__ import annotations

from pyspark.ml.fpm import FPGrowth
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from helpmatch.sources.tables import TableSet


def skill_bundles(t: TableSet, min_share: float = 0.01, min_requests: int = 2) -> DataFrame:
    """(skills, requests, lift, volunteers) per set of two or more skills that many requests want.

    A set is in if at least ``min_share`` of the requests that list skills, and at
    least ``min_requests``, want all of it. ``lift`` compares that with chance: above
    1, its skills are wanted together more often than if requests chose them
    independently. ``volunteers`` hold all of its skills.
    """
    wanted = t.request_skill.groupBy("request_id").agg(F.collect_set("skill_name").alias("items"))
    total = wanted.count()
    if not total:
        return wanted.sparkSession.createDataFrame(
            [], "skills array<string>, requests bigint, lift double, volunteers bigint")
    # The least count, in whole requests; the half keeps rounding from moving it.
    least = max(min_requests, -int(-total * min_share // 1))
    model = FPGrowth(itemsCol="items", minSupport=(least - 0.5) / total)
    found = model.fit(wanted).freqItemsets.select(F.array_sort("items").alias("skills"), F.col("freq").alias("requests"))
    single = found.where(F.size("skills") == 1).select(
        F.col("skills")[0].alias("name"), (F.col("requests") / total).alias("share"))
    bundles = found.where(F.size("skills") > 1)
    by_chance = (bundles.select("skills", F.explode("skills").alias("name")).join(single, "name")
                 .groupBy("skills").agg(F.product("share").alias("by_chance")))
    # Volunteers alike in the skills that matter here are counted together before they meet the bundles.
    held = (t.skill_assignment.select("volunteer_id", F.col("skill_name").alias("name")).distinct()
            .join(single, "name", "left_semi")
            .groupBy("volunteer_id").agg(F.array_sort(F.collect_list("name")).alias("held"))
            .where(F.size("held") > 1).groupBy("held").agg(F.count("*").alias("n")))
    holders = (held.select("held", "n", F.explode("held").alias("name"))
               .join(bundles.select("skills", F.col("skills")[0].alias("name")), "name")
               .where(F.size(F.array_except("skills", "held")) == 0)
               .groupBy("skills").agg(F.sum("n").alias("volunteers")))
    return (bundles.join(by_chance, "skills").join(holders, "skills", "left")
            .select("skills", "requests", (F.col("requests") / total / F.col("by_chance")).alias("lift"),
                    F.coalesce("volunteers", F.lit(0)).alias("volunteers")))
