"""Every job as a function of (spark, tables_dir).

``tables_dir`` holds one Parquet file per table (``<name>.parquet``). Reports
return their result lazily. Jobs that update tables write into a new folder
under the session's shared folder (``spark.checkpoint.dir``) and return the
relevant written table; the inputs are never modified. Jobs that judge deadlines
or ages do so as of ``REPORT_DATE``; other parameters take their defaults.
"""

from __future__ import annotations

import functools
import os
import secrets

from pyspark.sql import DataFrame, SparkSession

from helpmatch.functions.dates import REPORT_DATE
from helpmatch.operators import (
    bundles, changes, cities, cleaning, duplicates, forecast, matching, need_history as history,
    privacy, quality, regions, registration, reports, roster, scoring, staffing, stand_ins, teams,
    trends, volunteers)
from helpmatch.plans import nightly, views
from helpmatch.session import fixed_dir, fresh_dir
from helpmatch.sources.loading import load_tables as _load_tables
from helpmatch.sources.loading import load_undeclared_tables
from helpmatch.sources.tables import read_tables
from helpmatch.streaming import bursts, filled_requests, monthly, need_changes


def _t(spark: SparkSession, tables_dir: str):
    return read_tables(spark, tables_dir)


# Loading and scans

def load_tables(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Load the folder's datasets into the shared warehouse, replacing earlier loads."""
    return _load_tables(spark, tables_dir, fixed_dir(spark, "warehouse"))


def load_other_tables(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Load the folder's order, event and text datasets, whose schemas are not declared."""
    return load_undeclared_tables(spark, tables_dir, fixed_dir(spark, "warehouse"), [
        "nation", "region", "customer", "supplier", "part", "orders", "lineitem", "events",
        "documents", "embeddings", "pages", "benchmark", "labels", "conversations"])


def scan_volunteers(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.scan_volunteers(_t(spark, tables_dir))


# Reports

def request_labels(spark, tables_dir):
    return reports.request_labels(_t(spark, tables_dir))


def requests_by_priority(spark, tables_dir):
    return reports.requests_by_priority(_t(spark, tables_dir))


def city_request_priorities(spark, tables_dir):
    return reports.city_request_priorities(_t(spark, tables_dir))


def skill_importance(spark, tables_dir):
    return reports.skill_importance(_t(spark, tables_dir))


def beneficiary_skill_demand(spark, tables_dir):
    return reports.beneficiary_skill_demand(_t(spark, tables_dir))


def applications_per_volunteer(spark, tables_dir):
    return reports.applications_per_volunteer(_t(spark, tables_dir))


def avg_per_beneficiary(spark, tables_dir):
    """Publishes the ``avg_per_beneficiary`` view and returns it."""
    return views.register_views(_t(spark, tables_dir), REPORT_DATE)["avg_per_beneficiary"]


def approx_applicants_per_request(spark, tables_dir):
    return reports.approx_applicants_per_request(_t(spark, tables_dir))


def beneficiary_fill_rate(spark, tables_dir):
    return reports.beneficiary_fill_rate(_t(spark, tables_dir))


def application_latency(spark, tables_dir):
    return reports.application_latency(_t(spark, tables_dir))


def skill_supply_demand(spark, tables_dir):
    return reports.skill_supply_demand(_t(spark, tables_dir), REPORT_DATE)


def request_fill_status(spark, tables_dir):
    return reports.request_fill_status(_t(spark, tables_dir), REPORT_DATE)


# Matching

def applicant_skill_matches(spark, tables_dir):
    return matching.applicant_skill_matches(_t(spark, tables_dir))


def applicant_skill_matches_distinct(spark, tables_dir):
    return matching.applicant_skill_matches_distinct(_t(spark, tables_dir))


def skill_shortfall(spark, tables_dir):
    return matching.skill_shortfall(_t(spark, tables_dir))


def skill_shortfall_uncovered(spark, tables_dir):
    return matching.skill_shortfall(_t(spark, tables_dir), include_uncovered=True)


def eligible_requests(spark, tables_dir):
    return matching.eligible_requests(_t(spark, tables_dir))


def interest_matches(spark, tables_dir):
    return matching.interest_matches(_t(spark, tables_dir), REPORT_DATE)


def out_of_range_applicants(spark, tables_dir):
    return matching.out_of_range_applicants(_t(spark, tables_dir))


def inactive_volunteers(spark, tables_dir):
    return matching.inactive_volunteers(_t(spark, tables_dir))


def most_suited_for(spark, tables_dir):
    """Publishes the ``most_suited_for`` view and returns it."""
    return views.register_views(_t(spark, tables_dir), REPORT_DATE)["most_suited_for"]


def most_suited_for_distinct(spark, tables_dir):
    return matching.most_suited_for_distinct(_t(spark, tables_dir))


def city_coverage_gaps(spark, tables_dir):
    return matching.city_coverage_gaps(_t(spark, tables_dir))


# Cities

def volunteers_per_city(spark, tables_dir):
    return cities.volunteers_per_city(_t(spark, tables_dir))


def volunteers_per_city_by_id(spark, tables_dir):
    return cities.volunteers_per_city_by_id(_t(spark, tables_dir))


def applicants_per_city(spark, tables_dir):
    return cities.applicants_per_city(_t(spark, tables_dir))


def approx_applicants_per_city(spark, tables_dir):
    return cities.approx_applicants_per_city(_t(spark, tables_dir))


def city_supply_vs_applicants(spark, tables_dir):
    return cities.city_supply_vs_applicants(_t(spark, tables_dir))


def city_extremes(spark, tables_dir):
    return cities.city_extremes(_t(spark, tables_dir))


# Trends and skills

def requests_per_month(spark, tables_dir):
    return trends.requests_per_month(_t(spark, tables_dir))


def applications_per_month(spark, tables_dir):
    return trends.applications_per_month(_t(spark, tables_dir))


def monthly_gap(spark, tables_dir):
    return trends.monthly_gap(_t(spark, tables_dir))


def month_correlation(spark, tables_dir):
    return trends.month_correlation(_t(spark, tables_dir))


def month_extremes(spark, tables_dir):
    return trends.month_extremes(_t(spark, tables_dir))


def seasonal_trend(spark, tables_dir):
    return trends.seasonal_trend(_t(spark, tables_dir))


def skills_vs_travel(spark, tables_dir):
    return trends.skills_vs_travel(_t(spark, tables_dir))


def skills_vs_applications(spark, tables_dir):
    return trends.skills_vs_applications(_t(spark, tables_dir))


def skills_vs_applications_by_id(spark, tables_dir):
    return trends.skills_vs_applications_by_id(_t(spark, tables_dir))


def skills_applications_correlation(spark, tables_dir):
    return trends.skills_applications_correlation(_t(spark, tables_dir))


def skill_travel_relation(spark, tables_dir):
    return trends.skill_travel_relation(_t(spark, tables_dir))


def forecast_skill_need(spark, tables_dir):
    """The need of each month of 2024, as it looked when the year began."""
    return forecast.forecast_skill_need(_t(spark, tables_dir), "2024-01-01")


# Scoring

def request_max_points(spark, tables_dir):
    return scoring.request_max_points(_t(spark, tables_dir))


def volunteer_interest_lists(spark, tables_dir):
    return scoring.volunteer_interest_lists(_t(spark, tables_dir))


def applicant_skill_points(spark, tables_dir):
    return scoring.applicant_skill_points(_t(spark, tables_dir))


def travel_scores(spark, tables_dir):
    return scoring.travel_scores(_t(spark, tables_dir))


def match_scores(spark, tables_dir):
    return scoring.match_scores(_t(spark, tables_dir))


def top_candidates(spark, tables_dir):
    return scoring.top_candidates(_t(spark, tables_dir))


def candidate_contact_sheet(spark, tables_dir):
    return scoring.candidate_contact_sheet(_t(spark, tables_dir))


# Quality

def audit_volunteer_ids(spark, tables_dir):
    return quality.audit_volunteer_ids(_t(spark, tables_dir))


def reference_audit(spark, tables_dir):
    return quality.reference_audit(_t(spark, tables_dir))


def duplicate_link_rows(spark, tables_dir):
    return quality.duplicate_link_rows(_t(spark, tables_dir))


def repeat_applications(spark, tables_dir):
    return quality.repeat_applications(_t(spark, tables_dir))


def late_applications(spark, tables_dir):
    return quality.late_applications(_t(spark, tables_dir))


def skill_name_variants(spark, tables_dir):
    return quality.skill_name_variants(_t(spark, tables_dir))


def request_date_audit(spark, tables_dir):
    return quality.request_date_audit(_t(spark, tables_dir))


# Table updates

def clean_link_tables(spark, tables_dir):
    return cleaning.clean_link_tables(_t(spark, tables_dir), fresh_dir(spark, "cleaned")).counts


@functools.cache
def _passing_secret() -> str:
    """A secret that is forgotten when the process ends."""
    return secrets.token_hex(32)


def pseudonymise_tables(spark, tables_dir):
    """The secret comes from PSEUDONYM_SECRET; without it, only copies of one process match."""
    secret = os.environ.get("PSEUDONYM_SECRET") or _passing_secret()
    return privacy.pseudonymise_tables(
        _t(spark, tables_dir), fresh_dir(spark, "pseudonymised"), secret).applications


def enforce_volunteer_id_check(spark, tables_dir):
    """The default strict gate: returns the failing rows; writes only if there are none."""
    t = _t(spark, tables_dir)
    return registration.enforce_id_check(t.volunteer, fresh_dir(spark, "id-gate")).rejected


def _staffing(spark, tables_dir):
    return staffing.assign_volunteers(_t(spark, tables_dir), fresh_dir(spark, "staffing"), REPORT_DATE)


def assign_volunteers_outcomes(spark, tables_dir):
    return _staffing(spark, tables_dir).outcomes


def assign_volunteers_assignments(spark, tables_dir):
    return _staffing(spark, tables_dir).volunteer_assignment


def assign_volunteers_requests(spark, tables_dir):
    return _staffing(spark, tables_dir).help_request


def assign_volunteers_people_count(spark, tables_dir):
    return staffing.staffing_outcomes_by_people(_t(spark, tables_dir), REPORT_DATE)


def recommend_requests(spark, tables_dir):
    return volunteers.recommend_requests(_t(spark, tables_dir), REPORT_DATE)


def repeat_volunteers(spark, tables_dir):
    return volunteers.repeat_volunteers(_t(spark, tables_dir))


def volunteer_workload(spark, tables_dir):
    return staffing.volunteer_workload(_t(spark, tables_dir))


def _registration(spark, tables_dir):
    return registration.register_volunteers(_t(spark, tables_dir), fresh_dir(spark, "signup"))


def register_volunteers(spark, tables_dir):
    return _registration(spark, tables_dir).volunteer


def register_volunteers_rejected(spark, tables_dir):
    return _registration(spark, tables_dir).rejected


def register_volunteers_skills(spark, tables_dir):
    return _registration(spark, tables_dir).skill_assignment


def register_volunteers_ranges(spark, tables_dir):
    return _registration(spark, tables_dir).volunteer_range


def signup_funnel(spark, tables_dir):
    return registration.signup_funnel(_t(spark, tables_dir))


def apply_need_changes_requests(spark, tables_dir):
    return changes.apply_need_changes(_t(spark, tables_dir), fresh_dir(spark, "need-changes")).help_request


def apply_need_changes_skills(spark, tables_dir):
    return changes.apply_need_changes(_t(spark, tables_dir), fresh_dir(spark, "need-changes")).request_skill


def nightly_staffing(spark, tables_dir):
    return nightly.nightly_staffing(
        _t(spark, tables_dir), fresh_dir(spark, "nightly"), REPORT_DATE).outcomes


# Streams, run until the current input is consumed. Given the ``run_dir`` of an earlier
# run, they resume where it stopped.

def applications_per_month_stream(spark, tables_dir, run_dir=None):
    run = run_dir or fresh_dir(spark, "monthly-stream")
    query = monthly.start_monthly_applications(
        spark, f"{tables_dir.rstrip('/')}/volunteer_application.parquet", f"{run}/checkpoint",
        f"{run}/sink")
    query.awaitTermination()
    return monthly.current_monthly_applications(spark, f"{run}/sink")


def apply_need_changes_stream(spark, tables_dir, run_dir=None):
    t = _t(spark, tables_dir)
    run = run_dir or fresh_dir(spark, "head-count-stream")
    query = need_changes.start_head_counts(
        spark, f"{tables_dir.rstrip('/')}/need_change.parquet", t.help_request, t.request_skill,
        f"{run}/checkpoint", f"{run}/sink")
    query.awaitTermination()
    return need_changes.current_head_counts(spark, t.help_request, f"{run}/sink")


def filled_requests_stream(spark, tables_dir, run_dir=None):
    run = run_dir or fresh_dir(spark, "filled-requests-stream")
    query = filled_requests.start_first_applications(
        spark, f"{tables_dir.rstrip('/')}/volunteer_application.parquet", f"{run}/checkpoint",
        f"{run}/sink")
    query.awaitTermination()
    return filled_requests.current_filled_requests(
        spark, _t(spark, tables_dir).help_request, f"{run}/sink")


def application_bursts_stream(spark, tables_dir, run_dir=None):
    run = run_dir or fresh_dir(spark, "application-bursts-stream")
    query = bursts.start_slots(spark, f"{tables_dir.rstrip('/')}/volunteer_application.parquet",
                               f"{run}/checkpoint", f"{run}/sink")
    query.awaitTermination()
    return bursts.current_bursts(spark, f"{run}/sink")


# Rosters, teams and needs

def conflict_free_roster(spark, tables_dir):
    """Writes the roster as a new table and returns it."""
    return roster.conflict_free_roster(_t(spark, tables_dir), fresh_dir(spark, "roster"))


def smallest_team(spark, tables_dir):
    return teams.smallest_team(_t(spark, tables_dir))


def skill_bundles(spark, tables_dir):
    return bundles.skill_bundles(_t(spark, tables_dir))


def need_history(spark, tables_dir):
    return history.need_history(_t(spark, tables_dir))


def duplicate_volunteers(spark, tables_dir):
    return duplicates.duplicate_volunteers(_t(spark, tables_dir))


def volunteering_regions(spark, tables_dir):
    return regions.volunteering_regions(_t(spark, tables_dir))


def stand_in_volunteers(spark, tables_dir):
    return stand_ins.stand_in_volunteers(_t(spark, tables_dir))
