"""Joins against small derived tables, broadcast only behind a measured size.

Several jobs first find a handful of rows (the latest message of each topic, the
keys of changed messages) and then look those rows up in the large log. Letting
both sides shuffle would move the whole log over the network; broadcasting an
unmeasured side could overwhelm executors. ``small_side`` materialises the derived
table once into the shared checkpoint folder, counts it, and marks it for broadcast
only when the count is under a bound; otherwise the join stays a shuffle join.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from feedframe.session import ensure_rdd_checkpoint_dir

BROADCAST_MAX_ROWS = 1_000_000


def small_side(df: DataFrame, max_rows: int = BROADCAST_MAX_ROWS) -> DataFrame:
    """Materialise ``df`` and return it broadcast-hinted when it has at most ``max_rows`` rows."""
    ensure_rdd_checkpoint_dir(df.sparkSession)
    fixed = df.checkpoint(eager=True)
    if fixed.count() <= max_rows:
        return F.broadcast(fixed)
    return fixed
