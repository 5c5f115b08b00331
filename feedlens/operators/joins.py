"""Join helpers."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

MAX_BROADCAST_ROWS = 200_000


def bounded_broadcast(df: DataFrame, max_rows: int = MAX_BROADCAST_ROWS) -> DataFrame:
    """Mark `df` for broadcast only when it has at most `max_rows` rows.

    The check runs a small job (at most `max_rows + 1` rows are counted). Beyond the
    bound the join is left to the planner, which shuffles both sides (and adaptive
    execution may still broadcast it if its measured size turns out small).
    """
    n = df.limit(max_rows + 1).count()
    return F.broadcast(df) if n <= max_rows else df
