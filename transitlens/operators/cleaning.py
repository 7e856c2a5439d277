"""Raw feeds to clean, typed tables.

Each function is a lazy ``DataFrame -> DataFrame`` projection with a period filter. No
function deduplicates unless it says so: repeated and republished feed rows stay, so the
facts count what was delivered.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from transitlens import config as C
from transitlens.functions.labels import guarded_ratio, weather_category
from transitlens.functions.parsing import (
    date_from_parts,
    month_name,
    normalize_headers,
    parse_count_lenient,
    parse_count_strict,
    parse_day_first,
    parse_month_label,
    parse_number,
    station_slug,
    strip_ws,
)


def _pick(df: DataFrame, aliases, what: str, required: bool = True) -> str | None:
    for a in aliases:
        if a in df.columns:
            return a
    if required:
        raise ValueError(f"no {what} column among {list(df.columns)}; expected one of {list(aliases)}")
    return None


def _period(start_year: int, end_year: int) -> tuple[dt.date, dt.date]:
    return dt.date(start_year, 1, 1), dt.date(end_year, 12, 31)


TRIP_COLUMNS = ("year_month", "card_type", "travel_mode", "trip")


def clean_trips(raw: DataFrame, start_year: int = C.PERIOD_START_YEAR, end_year: int = C.PERIOD_END_YEAR,
                carry: tuple[str, ...] = ()) -> DataFrame:
    """Monthly trips feed to typed rows of the period.

    The 'Mmm-yyyy' month label is parsed (other labels drop the row); card and mode labels
    stay exactly as delivered; trip counts lose their thousands separators and a count
    that is neither empty nor numeric fails the query. Feed columns named in ``carry`` follow
    unchanged.
    """
    df = normalize_headers(raw)
    lo, hi = _period(start_year, end_year)
    ym = F.col("year_month")
    return (
        df.select(
            parse_month_label("year_month").alias("year_month"),
            F.col("card_type"),
            F.col("travel_mode").alias("transport_mode"),
            F.col("trip"),
            *carry,
        )
        .where(ym.between(F.lit(lo), F.lit(hi)))
        .select(
            ym,
            F.year(ym).alias("year"),
            F.month(ym).alias("month"),
            month_name(ym).alias("month_name"),
            "card_type",
            "transport_mode",
            parse_count_strict("trip").alias("trip_count"),
            *carry,
        )
    )


# Accepted header spellings of the gate-count columns after header normalisation.
STATION_COUNT_HEADERS = {
    "morning_entries": ("entries_06_10", "entries_06:00_to_10:00", "morning_entries"),
    "morning_exits": ("exits_06_10", "exits_06:00_to_10:00", "morning_exits"),
    "midday_entries": ("entries_10_15", "entries_10:00_to_15:00", "midday_entries"),
    "midday_exits": ("exits_10_15", "exits_10:00_to_15:00", "midday_exits"),
    "evening_entries": ("entries_15_19", "entries_15:00_to_19:00", "evening_entries"),
    "evening_exits": ("exits_15_19", "exits_15:00_to_19:00", "evening_exits"),
    "night_entries": ("entries_19_06", "entries_19:00__to_06:00", "entries_19:00_to_06:00", "night_entries"),
    "night_exits": ("exits_19_06", "exits_19:00__to_06:00", "exits_19:00_to_06:00", "night_exits"),
    "total_entries": ("entries_24h", "entries_24_hours", "total_entries"),
    "total_exits": ("exits_24h", "exits_24_hours", "total_exits"),
}
_BANDS = ("morning", "midday", "evening", "night")


def clean_station_counts(raw: DataFrame, start_year: int = C.PERIOD_START_YEAR,
                         end_year: int = C.PERIOD_END_YEAR, keep: tuple[str, ...] = (),
                         carry: tuple[str, ...] = ()) -> DataFrame:
    """Gate-count feed to numeric station indicators, one row per kept input row.

    Rows whose year is not numeric ('2022.0' reads as 2022) or lies outside the period drop.
    Counts are read leniently (see ``parse_count_lenient``). Flows add entries and exits per
    band; the peak is morning plus evening; the bottleneck score is peak over total flow when
    the 24-hour flow is positive, else 0. Feed columns named in ``keep`` (after header
    normalisation) are carried through as trimmed text after the indicators, and those named in
    ``carry`` follow unchanged.
    """
    df = normalize_headers(raw)
    year_col = _pick(df, ("year",), "year")
    station_col = _pick(df, ("station", "station_name"), "station")
    year = parse_number(year_col).try_cast("int")
    counts = {k: parse_count_lenient(_pick(df, v, k)) for k, v in STATION_COUNT_HEADERS.items()}
    kept = [strip_ws(_pick(df, (k,), k)).alias(k) for k in keep]
    base = df.select(year.alias("year"), F.col(station_col).alias("station"), *[c.alias(k) for k, c in counts.items()],
                     *kept, *carry)
    base = base.where(F.col("year").between(start_year, end_year))
    name = strip_ws("station")
    flows = {f"{b}_total_flow": F.col(f"{b}_entries") + F.col(f"{b}_exits") for b in _BANDS}
    total = F.col("total_entries") + F.col("total_exits")
    peak = flows["morning_total_flow"] + flows["evening_total_flow"]
    return base.select(
        "year",
        station_slug(name).alias("station_id"),
        name.alias("station_name"),
        *STATION_COUNT_HEADERS.keys(),
        total.alias("total_flow"),
        *[c.alias(k) for k, c in flows.items()],
        peak.alias("peak_total_flow"),
        (F.col("total_entries") - F.col("total_exits")).alias("entry_exit_imbalance"),
        guarded_ratio(peak, total, "positive", 0.0).alias("bottleneck_score"),
        *keep,
        *carry,
    )


_WEATHER_MEASURES = {
    "rain": ("rainfall_amount_mm", "rainfall_amount_(millimetres)", "rainfall_mm"),
    "max": ("max_temperature_c", "maximum_temperature_(degree_c)", "max_temp"),
    "min": ("min_temperature_c", "minimum_temperature_(degree_c)", "min_temp"),
}


def _daily_measure(raw: DataFrame, kind: str, measure: str, lo: dt.date, hi: dt.date) -> DataFrame:
    df = normalize_headers(raw)
    value = parse_number(_pick(df, _WEATHER_MEASURES[kind], f"{kind} measure"))
    quality = _pick(df, ("quality",), "quality", required=False)
    d = date_from_parts("year", "month", "day")
    out = df.select(
        d.alias("date"),
        value.alias(measure),
        (F.col(quality) if quality else F.lit(None).cast("string")).alias(f"{measure}_quality"),
    )
    return out.where(F.col("date").between(F.lit(lo), F.lit(hi)))


def clean_weather(rain: DataFrame, max_temp: DataFrame, min_temp: DataFrame,
                  start_year: int = C.PERIOD_START_YEAR, end_year: int = C.PERIOD_END_YEAR) -> DataFrame:
    """Three daily weather feeds aligned by date into one clean daily table.

    A full outer join on date: a day found k times in one feed and m times in another
    gives k*m rows, and a feed without the day contributes nulls. Each feed is cut to the
    period before the join. Missing rain counts as 0 mm; temperatures stay null.
    """
    lo, hi = _period(start_year, end_year)
    r = _daily_measure(rain, "rain", "rainfall", lo, hi)
    mx = _daily_measure(max_temp, "max", "max_temp", lo, hi)
    mn = _daily_measure(min_temp, "min", "min_temp", lo, hi)
    joined = r.join(mx, "date", "full").join(mn, "date", "full")
    rain_mm = F.coalesce(F.col("rainfall"), F.lit(0.0))
    return joined.select(
        "date",
        rain_mm.alias("rainfall_mm"),
        "max_temp",
        "min_temp",
        (rain_mm > 0).alias("is_rainy"),
        weather_category(rain_mm, F.col("max_temp")).alias("weather_category"),
        F.col("rainfall_quality"),
        F.col("max_temp_quality"),
        F.col("min_temp_quality"),
    )


def holiday_supplement(spark, rows=C.HOLIDAY_SUPPLEMENT) -> DataFrame:
    """The built-in holiday rows as a (date, holiday_name) DataFrame."""
    return spark.createDataFrame([(dt.date.fromisoformat(d), n) for d, n in rows], "date date, holiday_name string")


def clean_holidays(raw: DataFrame, supplement: DataFrame | None = None,
                   start_year: int = C.PERIOD_START_YEAR, end_year: int = C.PERIOD_END_YEAR,
                   formats=C.HOLIDAY_DATE_FORMATS) -> DataFrame:
    """Public holiday list to one row per distinct (date, holiday_name) of the period.

    'day' may stand for the date column and 'significance', 'name' or 'holiday' for the name;
    without a date column the job fails, without a name column every row is 'Public Holiday'.
    Dates are read day-first per row; unreadable ones drop. ``supplement`` rows (default: the
    built-in 2024-2025 holidays) are appended before deduplication.
    """
    df = normalize_headers(raw)
    date_col = _pick(df, ("date", "day"), "holiday date")
    name_col = _pick(df, ("holiday_name", "significance", "name", "holiday"), "holiday name", required=False)
    lo, hi = _period(start_year, end_year)
    name = strip_ws(name_col) if name_col else F.lit(C.DEFAULT_HOLIDAY_NAME)
    cleaned = df.select(parse_day_first(date_col, formats).alias("date"), name.alias("holiday_name")).where(
        F.col("date").between(F.lit(lo), F.lit(hi))
    )
    if supplement is None:
        supplement = holiday_supplement(df.sparkSession)
    merged = cleaned.unionByName(supplement.select("date", "holiday_name"))
    return merged.dropDuplicates(["date", "holiday_name"]).select(
        "date", "holiday_name", F.lit(True).alias("is_holiday")
    )
