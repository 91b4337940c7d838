"""Join helpers that broadcast only behind a checked size bound."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Largest row count broadcast to every executor by join_small, unless the
# session sets fundlake.broadcast.maxRows.
BROADCAST_MAX_ROWS = 1_000_000
MAX_ROWS_CONF = "fundlake.broadcast.maxRows"


def join_small(
    large: DataFrame,
    small: DataFrame,
    on,
    how: str = "inner",
    max_rows: int | None = None,
) -> DataFrame:
    """Join, broadcasting ``small`` only if it holds at most ``max_rows`` rows.

    The count is a cheap job on a side expected to be small (a dimension, an
    index calendar, a top-k list); a small side that is expensive to compute
    should be written once first (``runtime.materialize``), or it is
    computed for the count and again for the join. Above the bound the join
    is left to the planner (sort-merge with adaptive skew splitting).
    """
    if max_rows is None:
        max_rows = int(small.sparkSession.conf.get(MAX_ROWS_CONF, str(BROADCAST_MAX_ROWS)))
    if small.limit(max_rows + 1).count() <= max_rows:
        return large.join(F.broadcast(small), on, how)
    return large.join(small, on, how)
