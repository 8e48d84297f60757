"""Named views, so the two view-shaped reports can be queried from SQL."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame

from helpmatch.operators.matching import most_suited_for
from helpmatch.operators.reports import avg_per_beneficiary
from helpmatch.sources.tables import TableSet


def register_views(t: TableSet, as_of: dt.date | str | None = None) -> dict[str, DataFrame]:
    """Create or replace the session views ``most_suited_for`` and ``avg_per_beneficiary``."""
    views = {"most_suited_for": most_suited_for(t),
             "avg_per_beneficiary": avg_per_beneficiary(t, as_of)}
    for name, df in views.items():
        df.createOrReplaceTempView(name)
    return views
