"""Physical plans stay in the JVM, avoid Cartesian products and one-task windows,
and push filters and column pruning into the scan."""

import os
import re

import pytest

from helpmatch.plans import jobs

PYTHON_NODES = ("BatchEvalPython", "ArrowEvalPython", "FlatMapGroupsInPandas", "MapInPandas")
PAIR_NODES = ("CartesianProduct", "BroadcastNestedLoopJoin")

REPORTS = ["applicant_skill_matches", "skill_shortfall", "eligible_requests", "interest_matches",
           "out_of_range_applicants", "most_suited_for", "match_scores", "top_candidates",
           "candidate_contact_sheet", "applicants_per_city", "approx_applicants_per_city",
           "requests_by_priority", "city_request_priorities", "monthly_gap", "reference_audit",
           "assign_volunteers_people_count", "avg_per_beneficiary", "travel_scores",
           "city_coverage_gaps", "beneficiary_fill_rate", "volunteer_workload", "signup_funnel",
           "application_latency", "skill_supply_demand", "request_fill_status"]


def plan_of(df):
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("name", REPORTS)
def test_no_python_and_no_pairs(spark, data_dir, name):
    df = getattr(jobs, name)(spark, os.path.join(data_dir, "sf0.001"))
    plan = plan_of(df)
    for node in PYTHON_NODES + PAIR_NODES:
        assert node not in plan, f"{name} uses {node}"


def test_top_k_is_limited_before_the_shuffle(spark, data_dir):
    plan = plan_of(jobs.top_candidates(spark, os.path.join(data_dir, "sf0.001")))
    assert "WindowGroupLimit" in plan


def test_filter_and_columns_reach_the_scan(spark, data_dir):
    df = jobs.applications_per_month(spark, os.path.join(data_dir, "sf0.001"))
    plan = plan_of(df)
    scan = [line for line in plan.splitlines() if "FileScan parquet" in line][0]
    assert "PushedFilters: [IsNotNull(is_valid), EqualTo(is_valid,true)]" in scan
    read_schema = re.search(r"ReadSchema: struct<([^>]*)>", scan).group(1)
    assert set(c.split(":")[0] for c in read_schema.split(",")) == {"modified", "is_valid"}


def test_positions_avoid_a_single_task_window(spark, data_dir):
    ranked = jobs.requests_by_priority(spark, os.path.join(data_dir, "sf0.001"))
    plan = plan_of(ranked)
    # The rows were numbered and stored by several tasks, one file each.
    assert len(ranked.inputFiles()) > 1
    assert "SinglePartition" not in plan.split("BroadcastExchange")[0]


SINGLE_SCANS = {
    "most_suited_for": "volunteer_application",
    "out_of_range_applicants": "volunteer_application",
    "avg_per_beneficiary": "volunteer_application",
    "city_extremes": "volunteer_application",
    "month_extremes": "volunteer_application",
    "volunteer_workload": "volunteer_assignment",
}


@pytest.mark.parametrize("name", sorted(SINGLE_SCANS))
def test_largest_table_is_read_once(spark, data_dir, name):
    df = getattr(jobs, name)(spark, os.path.join(data_dir, "sf0.001"))
    df.write.format("noop").mode("overwrite").save()
    plan = plan_of(df)
    assert plan.count(f"{SINGLE_SCANS[name]}.parquet") == 1
