"""The nightly run: apply pending skill-need edits, then staff every request."""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass

from pyspark.sql import DataFrame

from helpmatch.operators.changes import apply_need_changes
from helpmatch.operators.staffing import assign_volunteers
from helpmatch.sources.tables import TableSet


@dataclass
class NightlyRun:
    path: str
    outcomes: DataFrame
    help_request: DataFrame
    request_skill: DataFrame
    volunteer_assignment: DataFrame


def nightly_staffing(t: TableSet, out_dir: str, as_of: dt.date | str | None = None) -> NightlyRun:
    """Merge the feed into ``request_skill``, update head counts, then staff.

    Staffing reads the merged skill needs and the updated requests as written
    in this run's folder, so it sees exactly what was stored.
    """
    merged = apply_need_changes(t, f"{out_dir}/changes")
    updated = t.replace(help_request=merged.help_request, request_skill=merged.request_skill)
    staffed = assign_volunteers(updated, f"{out_dir}/staffing", as_of)
    return NightlyRun(out_dir, staffed.outcomes, staffed.help_request, merged.request_skill,
                      staffed.volunteer_assignment)
