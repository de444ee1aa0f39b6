"""Ordered scans within a group that stay parallel when one group is huge.

A plain ``Window.partitionBy(group).orderBy(...)`` sends every row of a group to one
task. One hot topic (or stop, or feed) can hold a large share of all rows, so these
helpers split each group into *buckets*: ranges of a column that never decreases
along the order (the hour of a timestamp, a block of offsets). Each bucket is
ordered in its own task. What crosses a bucket border (the last row of the
previous bucket, the running total of earlier buckets) comes from a one-row-per-bucket
summary, which is small however large the group is.

All helpers take column names for ``group`` and ``order`` (ascending), and a
``bucket`` column expression that is non-decreasing in ``order`` within a group.
Group keys must be non-null.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

_B = "_bucket"


def with_previous(df: DataFrame, group: Sequence[str], order: Sequence[str],
                  cols: Sequence[str], bucket: Column, name: str = "prev") -> DataFrame:
    """Add struct column ``name`` holding ``cols`` of the preceding row in the group.

    The first row of a group gets null. Equivalent to
    ``lag(struct(cols)).over(partitionBy(group).orderBy(order))``.
    """
    return _neighbour(df, list(group), list(order), cols, bucket, name, before=True)


def with_next(df: DataFrame, group: Sequence[str], order: Sequence[str],
              cols: Sequence[str], bucket: Column, name: str = "next") -> DataFrame:
    """Add struct column ``name`` holding ``cols`` of the following row in the group."""
    return _neighbour(df, list(group), list(order), cols, bucket, name, before=False)


def _neighbour(df: DataFrame, group: list[str], order: list[str], cols: Sequence[str],
               bucket: Column, name: str, before: bool) -> DataFrame:
    packed = F.struct(*[F.col(c) for c in cols])
    w = Window.partitionBy(*group, _B).orderBy(*order)
    wall = Window.partitionBy(*group, _B)
    step = F.lag if before else F.lead
    d = df.select("*", bucket.alias(_B)).select(
        "*", step(packed).over(w).alias("_near"), F.row_number().over(w).alias("_rn"),
        F.count(F.lit(1)).over(wall).alias("_n"))
    # The row at the bucket's edge, carried to the neighbouring bucket.
    edge = (F.col("_rn") == F.col("_n")) if before else (F.col("_rn") == 1)
    carry = d.where(edge).select(
        *group, _B, step(packed).over(Window.partitionBy(*group).orderBy(_B)).alias("_carry"))
    at_edge = (F.col("_rn") == 1) if before else (F.col("_rn") == F.col("_n"))
    out = d.join(carry, [*group, _B], "left")
    return out.select(*df.columns,
                      F.when(at_edge, F.col("_carry")).otherwise(F.col("_near")).alias(name))


def with_running(df: DataFrame, group: Sequence[str], order: Sequence[str],
                 value: Column, bucket: Column, name: str, how: str = "sum",
                 inclusive: bool = True) -> DataFrame:
    """Add ``name``: the running ``sum`` or ``max`` of ``value`` along the order.

    With ``inclusive=False`` only strictly earlier rows count (null for the first row
    of a group when ``how="max"``, 0 when ``how="sum"``).
    """
    group, order = list(group), list(order)
    agg = {"sum": F.sum, "max": F.max}[how]
    w = Window.partitionBy(*group, _B).orderBy(*order)
    frame = w.rowsBetween(Window.unboundedPreceding, 0 if inclusive else -1)
    d = df.select("*", bucket.alias(_B), value.alias("_v")).select(
        "*", agg("_v").over(frame).alias("_in"))
    before = Window.partitionBy(*group).orderBy(_B).rowsBetween(Window.unboundedPreceding, -1)
    carry = d.groupBy(*group, _B).agg(agg("_v").alias("_tot")).select(
        *group, _B, agg("_tot").over(before).alias("_carry"))
    out = d.join(carry, [*group, _B], "left")
    if how == "sum":
        res = F.coalesce(F.col("_in"), F.lit(0)) + F.coalesce(F.col("_carry"), F.lit(0))
    else:
        res = F.greatest(F.col("_in"), F.col("_carry"))
    return out.select(*df.columns, res.alias(name))


def hour_bucket(ts: str) -> Column:
    """Bucket by UTC hour of a timestamp column: at most one hour of a group per task."""
    return F.floor(F.unix_seconds(F.col(ts)) / 3600)


def block_bucket(col: str, size: int = 1 << 20) -> Column:
    """Bucket an integer column into blocks of ``size`` values."""
    return F.floor(F.col(col) / size)
