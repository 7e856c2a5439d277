"""Calendar parts of a date column."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from transitlens.functions.labels import season
from transitlens.functions.parsing import month_key, month_name


def calendar_parts(d: Column | str) -> dict[str, Column]:
    """Year, quarter, month, names, day, weekday (Monday 0), weekend flag, season and month key."""
    c = F.col(d) if isinstance(d, str) else d
    weekday = F.weekday(c)
    return {
        "year": F.year(c),
        "quarter": F.quarter(c),
        "month": F.month(c),
        "month_name": month_name(c),
        "day": F.dayofmonth(c),
        "weekday": weekday,
        "weekday_name": F.date_format(c, "EEEE"),
        "is_weekend": weekday.isin(5, 6),
        "season": season(F.month(c)),
        "year_month": month_key(c),
    }
