"""Statistics that stay defined on degenerate input."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def pearson(x: Column, y: Column) -> Column:
    """Sample Pearson correlation of ``x`` and ``y`` as an aggregate.

    Rows where either side is NULL are left out. NULL (instead of an error or
    NaN) when fewer than two rows remain or either side is constant.
    """
    both = x.isNotNull() & y.isNotNull()
    xs = F.when(both, x.cast("double"))
    ys = F.when(both, y.cast("double"))
    return F.try_divide(F.covar_samp(xs, ys), F.stddev_samp(xs) * F.stddev_samp(ys))
