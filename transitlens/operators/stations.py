"""Station flow reports, stop and route lookups, and station profiling.

Station rankings group by the cleaned station name over all years, so spelling variants
stay separate stations. Every top-k ends its ordering with the name (nulls last), which
makes the chosen set unique. Top-k runs as Spark's ``TakeOrderedAndProject``: each task
keeps its own k best rows, so no task ever sorts a whole table.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from transitlens import config as C
from transitlens.functions.labels import guarded_ratio, pressure_category
from transitlens.functions.parsing import station_slug, strip_ws


def _name_last() -> Column:
    return F.asc_nulls_last("station_name")


def yearly_station_flow_trend(fact_station_flow: DataFrame) -> DataFrame:
    """Yearly entries, exits and flow, with the unweighted mean bottleneck score of all rows."""
    return (
        fact_station_flow.groupBy("year")
        .agg(
            F.sum("total_entries").alias("total_entries"),
            F.sum("total_exits").alias("total_exits"),
            F.sum("total_flow").alias("total_flow"),
            F.avg("bottleneck_score").alias("avg_bottleneck_score"),
        )
        .orderBy("year")
    )


def top_station_flow(fact_station_flow: DataFrame, k: int = C.TOP_STATIONS_K) -> DataFrame:
    """The k stations with the largest summed flow, with entries, exits and mean score."""
    return (
        fact_station_flow.groupBy("station_name")
        .agg(
            F.sum("total_entries").alias("total_entries"),
            F.sum("total_exits").alias("total_exits"),
            F.sum("total_flow").alias("total_flow"),
            F.avg("bottleneck_score").alias("avg_bottleneck_score"),
        )
        .orderBy(F.desc_nulls_last("total_flow"), _name_last())
        .limit(k)
    )


def peak_station_pressure(fact_station_flow: DataFrame, k: int = C.TOP_STATIONS_K) -> DataFrame:
    """The k stations with the highest peak share of flow, a ratio of sums."""
    agg = fact_station_flow.groupBy("station_name").agg(
        F.sum("morning_total_flow").alias("morning_peak_flow"),
        F.sum("evening_total_flow").alias("evening_peak_flow"),
        F.sum("peak_total_flow").alias("total_peak_flow"),
        F.sum("total_flow").alias("total_flow"),
    )
    return (
        agg.where(F.col("total_flow") > 0)
        .withColumn("peak_flow_share", guarded_ratio("total_peak_flow", "total_flow", "nonzero", 0.0))
        .orderBy(F.desc_nulls_last("peak_flow_share"), F.desc_nulls_last("total_peak_flow"), _name_last())
        .limit(k)
    )


def entry_exit_imbalance(fact_station_flow: DataFrame, k: int = C.TOP_STATIONS_K) -> DataFrame:
    """The k stations with the largest absolute net entries minus exits (absolute after summing)."""
    agg = fact_station_flow.groupBy("station_name").agg(
        F.sum("total_entries").alias("total_entries"),
        F.sum("total_exits").alias("total_exits"),
        F.sum("entry_exit_imbalance").alias("net_entry_exit_imbalance"),
        F.sum("total_flow").alias("total_flow"),
    )
    return (
        agg.where(F.col("total_flow") > 0)
        .select(
            "station_name",
            "total_entries",
            "total_exits",
            "net_entry_exit_imbalance",
            F.abs("net_entry_exit_imbalance").alias("abs_imbalance"),
            "total_flow",
        )
        .orderBy(F.desc_nulls_last("abs_imbalance"), _name_last())
        .limit(k)
    )


def top_bottleneck_stations(fact_station_flow: DataFrame, k: int = C.TOP_BOTTLENECK_K) -> DataFrame:
    """The k stations with the highest mean row-level score, zero-flow rows removed first."""
    return (
        fact_station_flow.where(F.col("total_flow") != 0)
        .groupBy("station_name")
        .agg(F.avg("bottleneck_score").alias("avg_bottleneck_score"), F.sum("total_flow").alias("total_flow"))
        .orderBy(F.desc_nulls_last("avg_bottleneck_score"), _name_last())
        .limit(k)
    )


def station_locations(dim_station: DataFrame) -> DataFrame:
    """One location and region per slug: that of the stop with the smallest stop id (as text).

    ``min_by`` is an ordinary aggregate with a map-side partial step, so a slug shared by
    very many stops never lands whole in one task.
    """
    pick = F.min_by(F.struct("stop_lat", "stop_lon", "region"), F.col("station_id_gtfs")).alias("p")
    return (
        dim_station.where(F.col("station_id").isNotNull())
        .groupBy("station_id")
        .agg(pick)
        .select("station_id", "p.stop_lat", "p.stop_lon", "p.region")
    )


def station_mart(fact_station_flow: DataFrame, locations: DataFrame) -> DataFrame:
    """Every station flow row with its stop location, region and peak pressure category.

    A left join on the slug: row count unchanged, unmatched rows get null coordinates and
    region 'Unmatched / Unknown'. The location table has one row per slug, so the join
    cannot fan out; Spark broadcasts it when its measured size allows and otherwise
    splits skewed slugs at run time. It splits them only if both sides are shuffled for the
    join, so the key is computed anew: locations would stay as their aggregate left them.
    """
    key = F.concat("station_id", F.lit("")).alias("station_id")
    joined = fact_station_flow.join(locations.select(key, "stop_lat", "stop_lon", "region"), "station_id", "left")
    return joined.select(
        *fact_station_flow.columns,
        "stop_lat",
        "stop_lon",
        F.coalesce(F.col("region"), F.lit(C.REGION_UNMATCHED)).alias("region"),
        pressure_category("bottleneck_score").alias("pressure_category"),
    )


def stations_per_region(dim_station: DataFrame, n: int = C.STOPS_PER_REGION_N) -> DataFrame:
    """The n stops with the smallest stop id (as text) in each region.

    A ``row_number() <= n`` filter lets Spark keep only n rows per region in each task
    before the shuffle, so a crowded region never moves whole.
    """
    rank = F.row_number().over(Window.partitionBy("region").orderBy("station_id_gtfs"))
    return (
        dim_station.withColumn("_rank", rank)
        .where(F.col("_rank") <= n)
        .drop("_rank")
        .orderBy("region", "station_id_gtfs")
    )


def station_name_slugs(clean_station_counts: DataFrame) -> DataFrame:
    """Each cleaned station name with its slug and row count, exposing spelling variants."""
    return (
        clean_station_counts.groupBy("station_name", "station_id")
        .agg(F.count(F.lit(1)).alias("row_count"))
        .orderBy(F.asc_nulls_last("station_id"), F.asc_nulls_last("station_name"))
    )


def station_flow_quartiles_approx(fact_station_flow: DataFrame,
                                  accuracy: int = C.APPROX_PERCENTILE_ACCURACY) -> DataFrame:
    """Approximate quartiles of row-level flow per year from a mergeable quantile sketch."""
    q = F.percentile_approx("total_flow", [0.25, 0.5, 0.75], accuracy)
    return (
        fact_station_flow.groupBy("year")
        .agg(F.count(F.lit(1)).alias("row_count"), q.alias("q"))
        .select(
            "year",
            "row_count",
            F.col("q")[0].alias("p25_total_flow"),
            F.col("q")[1].alias("p50_total_flow"),
            F.col("q")[2].alias("p75_total_flow"),
        )
        .orderBy("year")
    )


def approx_station_cardinality(fact_station_flow: DataFrame, rsd: float = C.APPROX_DISTINCT_RSD) -> DataFrame:
    """Exact rows and approximate distinct slugs (HyperLogLog++) per year."""
    return (
        fact_station_flow.groupBy("year")
        .agg(
            F.count(F.lit(1)).alias("row_count"),
            F.approx_count_distinct("station_id", rsd).alias("approx_distinct_stations"),
        )
        .orderBy("year")
    )


def station_flow_yoy(fact_station_flow: DataFrame) -> DataFrame:
    """Each station's yearly flow against its previous calendar year.

    Rows are first summed to one per station and year, so the window that looks back a
    year only ever sees a handful of rows per station, however many gate-count rows a busy
    station has. The previous year's flow is null when the station has no row for the
    year before; growth is null when that flow is null or zero.
    """
    yearly = fact_station_flow.groupBy("station_name", "year").agg(
        F.count(F.lit(1)).alias("row_count"), F.sum("total_flow").alias("total_flow")
    )
    w = Window.partitionBy("station_name").orderBy("year")
    previous = F.when(F.lag("year").over(w) == F.col("year") - 1, F.lag("total_flow").over(w))
    change = F.col("total_flow") - F.col("previous_year_flow")
    return (
        yearly.withColumn("previous_year_flow", previous)
        .select(
            "station_name", "year", "row_count", "total_flow", "previous_year_flow",
            change.alias("flow_change"),
            guarded_ratio(change * 100.0, "previous_year_flow", "nonzero", None).alias("flow_growth_pct"),
        )
        .orderBy(_name_last(), "year")
    )


def station_region_flow(fact_station_flow: DataFrame, locations: DataFrame) -> DataFrame:
    """Yearly entries, exits and flow per stop region, with each region's share.

    Stations without a matched stop form their own region ('Unmatched / Unknown'). Rows are
    first summed to one per year and station, so the join to the locations moves a handful
    of rows per station, however busy it is; the share window then runs over the few
    (year, region) rows only. The share is null when the year's total flow is not positive.
    """
    measures = ("total_entries", "total_exits", "total_flow")
    per_station = fact_station_flow.groupBy("year", "station_id").agg(
        F.count(F.lit(1)).alias("row_count"), *[F.sum(m).alias(m) for m in measures]
    )
    region = F.coalesce(F.col("region"), F.lit(C.REGION_UNMATCHED)).alias("region")
    per_region = per_station.join(locations, "station_id", "left").groupBy("year", region).agg(
        F.count("station_id").alias("station_count"),
        F.sum("row_count").alias("row_count"),
        *[F.sum(m).alias(m) for m in measures],
    )
    year_flow = F.sum("total_flow").over(Window.partitionBy("year"))
    return (
        per_region.withColumn("flow_share_pct", guarded_ratio(F.col("total_flow") * 100.0, year_flow, "positive", None))
        .orderBy(F.asc_nulls_last("year"), F.desc_nulls_last("total_flow"), F.asc_nulls_last("region"))
    )


def station_day_type_flow(counts: DataFrame) -> DataFrame:
    """Yearly entries, exits and flow per station and gate-count day type.

    ``counts`` is the cleaned gate counts with their ``day_type`` column kept (Weekday,
    Saturday, Sunday as written in the feed; a missing day type is its own group).
    Stations group by the cleaned name, like the other station rankings. The aggregate
    runs map-side first, so a station with very many rows never moves whole.
    """
    return (
        counts.groupBy("station_name", "year", "day_type")
        .agg(
            F.count(F.lit(1)).alias("row_count"),
            F.sum("total_entries").alias("total_entries"),
            F.sum("total_exits").alias("total_exits"),
            F.sum("total_flow").alias("total_flow"),
            F.avg("bottleneck_score").alias("avg_bottleneck_score"),
        )
        .orderBy(_name_last(), "year", F.asc_nulls_last("day_type"))
    )


def routes_per_mode(dim_route: DataFrame) -> DataFrame:
    """Distinct routes and operating agencies per readable route mode, largest network first.

    Distinct counts run as two-phase aggregates (deduplicated per task before the
    shuffle), so a mode holding most routes never moves whole. Null route or agency ids
    are not counted.
    """
    return (
        dim_route.groupBy("transport_mode")
        .agg(
            F.count(F.lit(1)).alias("row_count"),
            F.count_distinct("route_id").alias("route_count"),
            F.count_distinct("agency_id").alias("agency_count"),
        )
        .orderBy(F.desc("route_count"), F.asc_nulls_last("transport_mode"))
    )


# Gate-count time bands in time-of-day order, with the hours each covers.
TIME_BANDS = (("morning", "06-10"), ("midday", "10-15"), ("evening", "15-19"), ("night", "19-06"))


def time_band_flow(fact_station_flow: DataFrame) -> DataFrame:
    """Yearly flow per time-of-day band and its share of the year's 24-hour flow.

    One aggregate per year sums the four band flows and the 24-hour flow; the few yearly
    rows are then unpivoted to one row per band. The 24-hour flow comes from its own
    columns, so band shares need not add up to 100. The share is null when the year's
    24-hour flow is not positive.
    """
    yearly = fact_station_flow.groupBy("year").agg(
        *[F.sum(f"{b}_total_flow").alias(b) for b, _ in TIME_BANDS],
        F.sum("total_flow").alias("total_flow"),
    )
    bands = F.explode(F.array(*[
        F.struct(F.lit(i).alias("band_order"), F.lit(b).alias("time_band"), F.lit(h).alias("band_hours"),
                 F.col(b).alias("band_flow"))
        for i, (b, h) in enumerate(TIME_BANDS)
    ])).alias("band")
    return (
        yearly.select("year", "total_flow", bands)
        .select(
            "year", "band.time_band", "band.band_hours", "band.band_flow", "total_flow",
            guarded_ratio(F.col("band.band_flow") * 100.0, "total_flow", "positive", None).alias("band_share_pct"),
            "band.band_order",
        )
        .orderBy(F.asc_nulls_last("year"), "band_order")
        .drop("band_order")
    )


def step_free_access(fact_station_flow: DataFrame, stops: DataFrame) -> DataFrame:
    """Flow of every counted station with its platforms, and how many of them are step-free or unknown.

    A platform without a statement of its own takes that of its station. Timetable stations of the
    same name count together, and stations without one keep their row with no platforms.
    """
    stated = lambda c: F.when(F.col(c).isin("1", "2"), F.col(c))
    stations = stops.where("location_type = '1'").select(
        F.col("stop_id").alias("parent_station"), station_slug(strip_ws("stop_name")).alias("station_id"),
        stated("wheelchair_boarding").alias("station_access"))
    platforms = stops.where("coalesce(location_type, '0') = '0'").select("parent_station", stated("wheelchair_boarding").alias("own"))
    access = F.coalesce("own", "station_access")
    counted = platforms.join(stations, "parent_station").groupBy("station_id").agg(
        F.count(F.lit(1)).alias("platform_count"), F.count_if(access == "1").alias("step_free_platforms"),
        F.count_if(access.isNull()).alias("unknown_platforms"))
    flow = fact_station_flow.where("station_id is not null").groupBy("station_id").agg(F.sum("total_flow").alias("total_flow"))
    numbers = ["platform_count", "step_free_platforms", "unknown_platforms"]
    return flow.join(counted, "station_id", "left").fillna(0, numbers).select("station_id", "total_flow", *numbers).orderBy(
        F.desc("total_flow"), "station_id")
