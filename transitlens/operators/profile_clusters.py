"""Groups of stations with alike daily profiles."""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

BANDS = tuple(f"{band}_{way}" for band in ("morning", "midday", "evening", "night") for way in ("entries", "exits"))
CLUSTERS = 4
TOLERANCE = 1e-3


def station_profiles(station_counts: DataFrame) -> DataFrame:
    """Share of every time band and direction in each station's passages; stations without any are left out."""
    sums = station_counts.where("station_id is not null").groupBy("station_id").agg(*[F.sum(b).alias(b) for b in BANDS])
    total = sum((F.col(b) for b in BANDS), F.lit(0.0))
    return sums.where(total > 0).select("station_id", F.array(*[F.col(b) / total for b in BANDS]).alias("profile"))


def _squared_distance(centre: list[float]) -> Column:
    return sum(((F.col("profile")[i] - x) * (F.col("profile")[i] - x) for i, x in enumerate(centre)), F.lit(0.0))


def _nearest(centres: list[list[float]]) -> Column:
    """Squared distance to the nearest centre and that centre's number."""
    return F.least(*[F.struct(_squared_distance(c).alias("distance"), F.lit(i).alias("cluster")) for i, c in enumerate(centres)],
                   F.lit(None))


def _farthest(profiles: DataFrame, centres: list[list[float]]) -> list[float] | None:
    """The profile farthest from all centres; None if every profile is a centre."""
    far = profiles.select(_nearest(centres)["distance"].alias("distance"), "profile", "station_id").agg(
        F.max(F.struct("distance", "profile")).alias("far")).first()["far"]
    return list(far["profile"]) if far["distance"] > 0 else None


def cluster_profiles(profiles: DataFrame, k: int = CLUSTERS, tolerance: float = TOLERANCE) -> DataFrame:
    """Every station's profile and cluster, by k-means: station_id, profile, cluster.

    The first centres lie as far apart as possible, so the result doesn't depend on chance. Each
    pass assigns the stations to the nearest centre and moves the centres to the means of their
    stations, until none moves by more than ``tolerance``. No station can then lie closer to the mean
    of another cluster by more than twice that. A cluster that has lost all its stations starts
    again at the station farthest from every centre. Only centres reach the driver.
    """
    start = profiles.agg(*[F.avg(F.col("profile")[i]) for i in range(len(BANDS))]).first()
    if start[0] is None:
        return profiles.withColumn("cluster", F.lit(0))
    first = profiles.agg(F.min_by("profile", F.struct(_squared_distance(list(start)), "station_id"))).first()[0]
    centres = [list(first)]
    while len(centres) < k and (far := _farthest(profiles, centres)):
        centres.append(far)
    while True:
        assigned = profiles.withColumn("cluster", _nearest(centres)["cluster"])
        means = {row["cluster"]: list(row)[1:] for row in assigned.groupBy("cluster").agg(
            *[F.avg(F.col("profile")[i]) for i in range(len(BANDS))]).collect()}
        moved = [means.get(i) for i in range(len(centres))]
        if None in moved:
            full = [c for c in moved if c]
            moved[moved.index(None)] = _farthest(profiles, full)
            centres = [c for c in moved if c]
        elif max(map(math.dist, centres, moved)) <= tolerance:
            return assigned
        else:
            centres = moved
