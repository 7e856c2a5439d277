"""Column expressions: parsers, classifiers and calendar parts."""

from transitlens.functions.calendar import calendar_parts
from transitlens.functions.labels import (
    canonical_mode,
    forecast_error_category,
    guarded_ratio,
    pressure_category,
    rainfall_month_category,
    region,
    route_type_label,
    season,
    weather_category,
)
from transitlens.functions.parsing import (
    date_from_parts,
    month_key,
    month_key_from_parts,
    month_name,
    normalize_header,
    normalize_headers,
    parse_count_lenient,
    parse_count_strict,
    parse_day_first,
    parse_integer,
    parse_month_label,
    parse_number,
    station_slug,
    strip_ws,
)

__all__ = [
    "calendar_parts",
    "canonical_mode",
    "date_from_parts",
    "forecast_error_category",
    "guarded_ratio",
    "month_key",
    "month_key_from_parts",
    "month_name",
    "normalize_header",
    "normalize_headers",
    "parse_count_lenient",
    "parse_count_strict",
    "parse_day_first",
    "parse_integer",
    "parse_month_label",
    "parse_number",
    "pressure_category",
    "rainfall_month_category",
    "region",
    "route_type_label",
    "season",
    "station_slug",
    "strip_ws",
    "weather_category",
]
