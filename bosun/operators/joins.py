"""Join helpers that keep the large side of a join in place."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Largest row count a side may have to be broadcast on purpose; rows of
# these sides are a few ids wide, so this stays well below executor memory.
BROADCAST_ROWS = 1_000_000


def broadcast_if_small(side: DataFrame, max_rows: int = BROADCAST_ROWS) -> DataFrame:
    """Mark `side` for broadcast when it has at most `max_rows` rows; otherwise leave the join to AQE.

    The rows are counted, so call this on a side that is cheap to count
    (already materialized or a small batch). Above the limit the join falls
    back to a shuffled join, which AQE may still convert after measuring.
    """
    return F.broadcast(side) if side.count() <= max_rows else side
