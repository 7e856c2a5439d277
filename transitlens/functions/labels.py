"""Classifiers and lookups as native ``when`` chains (first match wins) and map lookups."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

from transitlens import config as C


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def guarded_ratio(num: Column | str, den: Column | str, guard: str = "positive", fallback=0.0) -> Column:
    """``num / den`` where the guard holds on ``den``, else ``fallback``.

    guard 'positive' tests den > 0; 'nonzero' tests den != 0. A null ``fallback`` gives null.
    """
    n, d = _col(num), _col(den)
    ok = d > 0 if guard == "positive" else d != 0
    return F.when(ok, n / d).otherwise(F.lit(fallback).cast("double"))


def route_type_label(code: Column | str, labels: Mapping[int, str] = C.ROUTE_TYPE_LABELS,
                     other: str = C.ROUTE_TYPE_OTHER) -> Column:
    """Readable transport mode of a GTFS route_type code; unknown or null gives ``other``."""
    pairs = [x for k, v in labels.items() for x in (F.lit(int(k)), F.lit(v))]
    return F.coalesce(F.try_element_at(F.create_map(*pairs), _col(code)), F.lit(other))


def canonical_mode(mode: Column | str, modes: Mapping[str, str] = C.CANONICAL_MODES,
                   other: str = C.CANONICAL_OTHER) -> Column:
    """Standard mode of a raw label, matched case-insensitively without trimming."""
    pairs = [x for k, v in modes.items() for x in (F.lit(k), F.lit(v))]
    return F.coalesce(F.try_element_at(F.create_map(*pairs), F.lower(_col(mode))), F.lit(other))


def season(month: Column | str, seasons: Mapping[str, Sequence[int]] = C.SEASON_MONTHS,
           fallback: str = C.SEASON_FALLBACK) -> Column:
    """Southern-hemisphere season of a month number; anything else is ``fallback``."""
    m = _col(month)
    expr = None
    for label, months in seasons.items():
        cond = m.isin(*months)
        expr = F.when(cond, label) if expr is None else expr.when(cond, label)
    return expr.otherwise(fallback)


def weather_category(rain: Column | str, max_temp: Column | str) -> Column:
    """Daily weather category; a null maximum temperature falls through to 'Clear / Mild'."""
    r, t = _col(rain), _col(max_temp)
    return (
        F.when(r >= C.HEAVY_RAIN_MM, "Heavy Rain")
        .when(r > 0, "Rainy")
        .when(t >= C.HOT_MAX_TEMP, "Hot")
        .when(t <= C.COOL_MAX_TEMP, "Cool")
        .otherwise("Clear / Mild")
    )


_OPS = {
    "<": lambda a, b: a < b,
    "<=": lambda a, b: a <= b,
    ">": lambda a, b: a > b,
    ">=": lambda a, b: a >= b,
}


def region(lat: Column | str, lon: Column | str, rules=C.REGION_RULES,
           fallback: str = C.REGION_FALLBACK, unknown: str = C.REGION_UNKNOWN) -> Column:
    """Coarse region of a coordinate from ordered rules; a null coordinate is ``unknown``."""
    coords = {"lat": _col(lat), "lon": _col(lon)}
    expr = F.when(coords["lat"].isNull() | coords["lon"].isNull(), unknown)
    for label, conditions in rules:
        cond = None
        for coord, op, value in conditions:
            c = _OPS[op](coords[coord], F.lit(float(value)))
            cond = c if cond is None else cond & c
        expr = expr.when(cond, label)
    return expr.otherwise(fallback)


def pressure_category(score: Column | str) -> Column:
    """Peak pressure band of a station bottleneck score."""
    s = _col(score)
    return (
        F.when(s >= C.HIGH_PRESSURE_SCORE, "High Peak Pressure")
        .when(s >= C.MEDIUM_PRESSURE_SCORE, "Medium Peak Pressure")
        .otherwise("Low Peak Pressure")
    )


def forecast_error_category(pct: Column | str) -> Column:
    """Band of an absolute percentage forecast error; null is 'Unknown'."""
    p = _col(pct)
    return (
        F.when(p.isNull(), "Unknown")
        .when(p >= C.HIGH_FORECAST_ERROR_PCT, "High Forecast Error")
        .when(p >= C.MEDIUM_FORECAST_ERROR_PCT, "Medium Forecast Error")
        .otherwise("Low Forecast Error")
    )


def rainfall_month_category(rainy_days: Column | str) -> Column:
    """Band of a month's rainy-day count; null (no weather) is 'Low Rainfall Month'."""
    d = _col(rainy_days)
    return (
        F.when(d >= C.HIGH_RAINFALL_DAYS, "High Rainfall Month")
        .when(d >= C.MODERATE_RAINFALL_DAYS, "Moderate Rainfall Month")
        .otherwise("Low Rainfall Month")
    )
