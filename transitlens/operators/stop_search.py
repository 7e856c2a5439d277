"""Searches over the timetable's stops: which are near a station, and which are named like one.

Both compare only rows that share a key of an index, never all pairs.
"""

from __future__ import annotations

import math
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from transitlens import config as C

STATION_TYPE = "1"


def _distance(lat: Column, lon: Column, other_lat: Column, other_lon: Column) -> Column:
    """Great-circle distance in metres between two places in degrees."""
    half = lambda a, b: F.pow(F.sin(F.radians(a - b) / 2), 2)
    chord = half(lat, other_lat) + F.cos(F.radians(lat)) * F.cos(F.radians(other_lat)) * half(lon, other_lon)
    return 2 * C.EARTH_RADIUS_M * F.asin(F.least(F.lit(1.0), F.sqrt(chord)))


def station_interchanges(stops: DataFrame, radius: float = C.WALKING_DISTANCE_M,
                         lat_range: tuple[float, float] = C.STATE_LAT_RANGE) -> DataFrame:
    """Street stops within ``radius`` metres of every station, and the distance to the closest.

    ``stops`` are located stops with their type and parent. Places lie in the cells of a grid at
    least ``radius`` wide anywhere in ``lat_range``, so a station meets only the stops of its own
    cell and the eight around it. Stops at one place are counted before the join.
    """
    angle = radius / C.EARTH_RADIUS_M
    widest = math.asin(math.sin(angle) / math.cos(math.radians(max(map(abs, lat_range)))))
    rows, columns = (F.floor(F.col(c) / (math.degrees(a) * 1.001)) for c, a in (("stop_lat", angle), ("stop_lon", widest)))
    stops = stops.withColumns({"row": rows, "column": columns}).distinct()
    is_station = F.coalesce(F.col("location_type") == STATION_TYPE, F.lit(False))
    places = stops.where(~is_station & (F.coalesce(F.trim("parent_station"), F.lit("")) == "")).groupBy(
        "row", "column", F.col("stop_lat").alias("lat"), F.col("stop_lon").alias("lon")).agg(F.count("*").alias("stops"))
    around = lambda name: F.explode(F.sequence(F.col(name) - 1, F.col(name) + 1)).alias(name)
    stations = stops.where(is_station).select(F.col("station_id_gtfs").alias("stop_id"), "station_name", "stop_lat",
                                              "stop_lon", around("row"), "column")
    stations = stations.select("stop_id", "station_name", "stop_lat", "stop_lon", "row", around("column"))
    distance = _distance(F.col("stop_lat"), F.col("stop_lon"), F.col("lat"), F.col("lon"))
    met = stations.join(places, ["row", "column"], "left").withColumn("distance", distance)
    near = F.col("distance") <= radius
    return met.groupBy("stop_id", "station_name").agg(
        F.coalesce(F.sum(F.when(near, F.col("stops"))), F.lit(0)).alias("nearby_stops"),
        F.min(F.when(near, F.col("distance"))).alias("nearest_stop_m"))


MIN_PIECE = 2


def _piece_start(i: Column, length: Column, pieces: int) -> tuple[Column, Column]:
    """Offset and length of piece ``i`` of a name cut into pieces of even length, longer ones last."""
    short, longer = F.floor(length / pieces).cast("int"), length % pieces
    return i * short + F.greatest(F.lit(0), i - (pieces - longer)), short + (i >= pieces - longer).cast("int")


def _within(names: DataFrame, known: DataFrame, edits: int) -> DataFrame:
    """All pairs of a name and a known name at most ``edits`` apart: name, known, distance.

    A known name is cut into one piece more than there are edits, so at least one piece survives in
    the other name, shifted by no more than the edits before and after it. Known names too short
    to be cut into pieces of ``MIN_PIECE`` letters are met by their length alone.
    """
    pieces = edits + 1
    shortest = MIN_PIECE * pieces
    own = F.length("name")
    lengths = lambda low, high: F.explode(F.when(low <= high, F.sequence(low, high))).alias("length")
    each = F.explode(F.sequence(F.lit(0), F.lit(edits))).alias("piece")

    start, size = _piece_start(F.col("piece"), F.col("length"), pieces)
    cut = known.select("known", F.length("known").alias("length")).where(F.col("length") >= shortest)
    cut = cut.select("known", "length", each).select("known", "length", "piece",
                                                     F.substring("known", start + 1, size).alias("text"))
    shift = own - F.col("length")
    after = edits - F.col("piece")
    first = F.greatest(F.lit(0), start - F.col("piece"), start + shift - after)
    last = F.least(own - size, start + F.col("piece"), start + shift + after)
    sought = names.select("name", lengths(F.greatest(F.lit(shortest), own - edits), own + edits))
    sought = sought.select("name", "length", each).withColumns({"size": size, "first": first, "last": last})
    sought = sought.where("first <= last").select(
        "name", "length", "piece", "size", F.explode(F.sequence("first", "last")).alias("place"))
    sought = sought.select("name", "length", "piece", F.substring("name", F.col("place") + 1, F.col("size")).alias("text"))
    by_piece = sought.join(cut, ["length", "piece", "text"]).select("name", "known").distinct()

    short = known.select("known", F.length("known").alias("length")).where(F.col("length") < shortest)
    by_length = names.select("name", lengths(F.greatest(F.lit(0), own - edits), F.least(F.lit(shortest - 1), own + edits)))
    pairs = by_piece.unionByName(by_length.join(short, "length").select("name", "known"))
    return pairs.withColumn("distance", F.levenshtein("name", "known", edits)).where("distance >= 0")


def nearest_names(names: DataFrame, known: DataFrame, cut_lineage, first_edits: int = 2) -> DataFrame:
    """For each distinct ``name`` all ``known`` names with the smallest edit distance.

    The search widens: names without a match within a few edits go on with twice as many, until
    each has found one. ``cut_lineage`` stores what the next round starts from. Without known names
    there are no rows.
    """
    known = cut_lineage(known.where("known is not null").distinct())
    left = cut_lineage(names.where("name is not null").distinct())
    found, edits = [], first_edits
    while not known.isEmpty() and not left.isEmpty():
        pairs = _within(left, known, edits)
        least = pairs.groupBy("name").agg(F.min("distance").alias("distance"))
        found.append(cut_lineage(pairs.join(least, ["name", "distance"]).select("name", "known", "distance")))
        left = cut_lineage(left.join(found[-1].select("name"), "name", "left_anti"))
        edits *= 2
    empty = known.select(F.lit("").alias("name"), "known", F.lit(0).alias("distance")).limit(0)
    return reduce(DataFrame.unionByName, found, empty)


def station_match_candidates(fact_station_flow: DataFrame, dim_station: DataFrame, station_ids: DataFrame,
                             cut_lineage) -> DataFrame:
    """The most similarly named timetable stations for every counted station that has no stop.

    ``station_ids`` holds the ids (``known``) of the stops that are stations. All of the nearest are
    listed; without any, the candidate is null.
    """
    counted = fact_station_flow.where("station_id is not null").groupBy("station_id").agg(
        F.sum("total_flow").alias("total_flow"))
    missing = cut_lineage(counted.join(dim_station.select("station_id"), "station_id", "left_anti"))
    near = nearest_names(missing.select(F.col("station_id").alias("name")), station_ids, cut_lineage)
    near = near.select(F.col("name").alias("station_id"), F.col("known").alias("candidate_id"),
                       F.col("distance").alias("edit_distance"))
    return missing.join(near, "station_id", "left").select("station_id", "candidate_id", "edit_distance", "total_flow").orderBy(
        F.desc("total_flow"), "station_id", "candidate_id")
