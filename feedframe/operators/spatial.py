"""Distance joins between stops on the sphere.

Points are placed in a 3-D grid over their Cartesian coordinates (metres). Two
points within great-circle distance ``r`` are within chord distance ``r``, so they
sit in the same or an adjacent cell of a grid with cell size ``r``. Each point is
joined only against the 27 cells around it, an equi-join on the cell id, and the
exact haversine distance filters the candidates.

The nearest-neighbour search repeats this on coarser grids for points that have
no verified neighbour yet: a neighbour found at distance ``d <= r`` is exact,
because any closer point would also lie in the searched cells.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from feedframe.functions.geo import haversine_m, unit_xyz
from feedframe.session import ensure_rdd_checkpoint_dir

OFFSETS = [(dx, dy, dz) for dx in (-1, 0, 1) for dy in (-1, 0, 1) for dz in (-1, 0, 1)]

# Search radii in metres for the nearest-neighbour levels; the last exceeds any
# great-circle distance on Earth, so every point with another point is resolved.
LEVELS = (100.0, 1_000.0, 10_000.0, 100_000.0, 1_000_000.0, 21_000_000.0)


def _cells(points: DataFrame, size: float) -> DataFrame:
    x, y, z = unit_xyz(F.col("lat"), F.col("lon"))
    return points.select("*", F.floor(x / size).alias("cx"), F.floor(y / size).alias("cy"),
                         F.floor(z / size).alias("cz"))


def pairs_within(left: DataFrame, right: DataFrame, radius_m: float,
                 alike: Sequence[str] = ()) -> DataFrame:
    """Pairs (left id, right id, distance_m) with distance at most ``radius_m``.

    Both inputs have ``id``, ``lat``, ``lon``; pairs of a point with itself are dropped.
    Only points with equal values in the columns ``alike`` are paired.
    """
    size = max(radius_m, 1.0)
    offs = F.array(*[F.struct(F.lit(a).alias("a"), F.lit(b).alias("b"), F.lit(c).alias("c"))
                     for a, b, c in OFFSETS])
    lc = _cells(left.select("id", "lat", "lon", *alike), size)
    lc = lc.select("id", "lat", "lon", *alike, "cx", "cy", "cz", F.explode(offs).alias("o")).select(
        "id", "lat", "lon", *alike, (F.col("cx") + F.col("o.a")).alias("cx"),
        (F.col("cy") + F.col("o.b")).alias("cy"), (F.col("cz") + F.col("o.c")).alias("cz"))
    rc = _cells(right.select("id", "lat", "lon", *alike), size).select(
        F.col("id").alias("rid"), F.col("lat").alias("rlat"), F.col("lon").alias("rlon"),
        *alike, "cx", "cy", "cz")
    j = lc.join(rc, [*alike, "cx", "cy", "cz"]).where(F.col("id") != F.col("rid"))
    d = haversine_m(F.col("lat"), F.col("lon"), F.col("rlat"), F.col("rlon"))
    return j.select("id", "rid", d.alias("distance_m")).where(F.col("distance_m") <= radius_m)


def nearest_neighbours(points: DataFrame, levels: Sequence[float] = LEVELS,
                       count_within: float = 50.0) -> DataFrame:
    """For each point: the nearest other point (ties to the smallest id), its distance,
    and how many other points lie within ``count_within`` metres."""
    ensure_rdd_checkpoint_dir(points.sparkSession)
    pts = points.select("id", "lat", "lon").checkpoint(eager=True)
    near = pairs_within(pts, pts, count_within).groupBy("id").agg(
        F.count(F.lit(1)).alias("within"))
    pending = pts
    found = None
    for r in levels:
        best = (pairs_within(pending, pts, r).groupBy("id")
                .agg(F.min(F.struct("distance_m", "rid")).alias("b"))
                .select("id", F.col("b.rid").alias("neighbour"),
                        F.col("b.distance_m").alias("distance_m")))
        best = best.checkpoint(eager=True)
        found = best if found is None else found.unionByName(best)
        pending = pending.join(best.select("id"), "id", "left_anti").checkpoint(eager=True)
        if pending.limit(1).count() == 0:
            break
    out = found.join(near, "id", "left")
    return out.select("id", "neighbour", "distance_m",
                      F.coalesce("within", F.lit(0)).cast("long").alias("within"))
