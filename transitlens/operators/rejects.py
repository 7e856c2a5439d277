"""Raw rows that cleaning drops, with the reason."""

from __future__ import annotations

import datetime as dt
from collections.abc import Callable
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from transitlens import config as C
from transitlens.functions.parsing import (
    date_from_parts, normalize_headers, parse_day_first, parse_month_label, parse_number,
)

UNREADABLE, OUT_OF_RANGE = "unreadable", "out of range"


def _period(value: Column) -> tuple[Column, Column]:
    first, last = dt.date(C.PERIOD_START_YEAR, 1, 1), dt.date(C.PERIOD_END_YEAR, 12, 31)
    return value.isNull(), value.between(F.lit(first), F.lit(last))


def _count_year(_: DataFrame) -> tuple[Column, Column]:
    year = parse_number("year").try_cast("int")
    return year.isNull(), year.between(C.PERIOD_START_YEAR, C.PERIOD_END_YEAR)


def _place(_: DataFrame) -> tuple[Column, Column]:
    lat, lon = parse_number("stop_lat"), parse_number("stop_lon")
    return lat.isNull() | lon.isNull(), lat.between(*C.STATE_LAT_RANGE) & lon.between(*C.STATE_LON_RANGE)


def _observation_day(_: DataFrame) -> tuple[Column, Column]:
    return _period(date_from_parts("year", "month", "day"))


def _holiday(feed: DataFrame) -> tuple[Column, Column]:
    return _period(parse_day_first("date" if "date" in feed.columns else "day", C.HOLIDAY_DATE_FORMATS))


# For each cleaned feed: whether a row's month, year, date or place can't be read, and whether it is in range.
CHECKS: dict[str, Callable[[DataFrame], tuple[Column, Column]]] = {
    "trip_counts": lambda _: _period(parse_month_label("year_month")),
    "gate_counts": _count_year,
    "gtfs_stops": _place,
    "rain_daily": _observation_day,
    "temp_max_daily": _observation_day,
    "temp_min_daily": _observation_day,
    "holiday_list": _holiday,
}


def rejected_rows(feed: DataFrame, name: str) -> DataFrame:
    """The rows of one feed that cleaning drops: feed, reason and the original values by column name."""
    feed = normalize_headers(feed)
    unreadable, in_range = CHECKS[name](feed)
    values = [part for c in feed.columns for part in (F.lit(c), F.col(f"`{c}`").cast("string"))]
    reason = F.when(unreadable, UNREADABLE).when(~in_range, OUT_OF_RANGE)
    return feed.select(F.lit(name).alias("feed"), reason.alias("reason"), F.create_map(*values).alias("row")).where(
        F.col("reason").isNotNull())


def all_rejected_rows(feeds: dict[str, DataFrame]) -> DataFrame:
    """The rejected rows of several feeds in one table."""
    return reduce(DataFrame.unionByName, [rejected_rows(df, name) for name, df in feeds.items()])


def reject_summary(rejected: DataFrame) -> DataFrame:
    """Rejected rows per feed and reason."""
    return rejected.groupBy("feed", "reason").agg(F.count(F.lit(1)).alias("rejected_rows")).orderBy("feed", "reason")
