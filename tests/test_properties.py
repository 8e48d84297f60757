"""Properties that hold on the whole tables, whatever the data."""

import os

import pytest
from pyspark.sql import functions as F

from helpmatch.operators import changes, scoring, staffing
from helpmatch.sources.tables import read_tables

from tests.conftest import rows_of


@pytest.fixture(scope="module")
def tables(spark, data_dir):
    return read_tables(spark, os.path.join(data_dir, "sf0.01"))


def test_scores_lie_between_zero_and_one(tables):
    scores = scoring.match_scores(tables).where(F.col("skill_importance").isNotNull())
    lo, hi, n = scores.agg(F.min("skill_importance"), F.max("skill_importance"),
                           F.count(F.lit(1))).first()
    assert n > 0 and 0.0 <= lo and hi <= 1.0


def test_rerunning_staffing_adds_no_assignment(spark, tables, tmp_path):
    first = staffing.assign_volunteers(tables, str(tmp_path / "first"), "2024-06-01")
    again = staffing.assign_volunteers(
        tables.replace(volunteer_assignment=first.volunteer_assignment), str(tmp_path / "again"),
        "2024-06-01")
    assert first.volunteer_assignment.count() > tables.volunteer_assignment.count()
    assert rows_of(again.volunteer_assignment) == rows_of(first.volunteer_assignment)
    assert (first.volunteer_assignment.count()
            == first.volunteer_assignment.distinct().count())


@pytest.mark.parametrize("seed", [1, 2, 3])
def test_change_feed_result_ignores_order_and_batching(tables, seed):
    # The same events in another order, split over another number of partitions,
    # with a share of them delivered twice.
    feed = tables.need_change
    shuffled = (feed.unionByName(feed.sample(fraction=0.3, seed=seed))
                .orderBy(F.rand(seed)).repartition(3 + seed))
    other = tables.replace(need_change=shuffled)
    assert (rows_of(changes.requests_after_changes(other))
            == rows_of(changes.requests_after_changes(tables)))
    assert (rows_of(changes.skills_after_changes(other))
            == rows_of(changes.skills_after_changes(tables)))
