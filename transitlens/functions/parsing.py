"""Text-to-value parsers for the raw feeds, all native Column expressions.

Each parser is null-safe and never raises on bad input unless it says so: unreadable
values become null (or zero, for the lenient count parser) so cleaning stays one
vectorised projection inside whole-stage codegen.
"""

from __future__ import annotations

import re
from collections.abc import Callable, Iterable

from pyspark.sql import Column
from pyspark.sql import functions as F

# White space as Python's str.strip() sees it: the ASCII separators tab to carriage
# return, the file/group/record/unit separators, space, and the Unicode space characters.
_WS_CODE_POINTS = [
    *range(0x09, 0x0E), *range(0x1C, 0x20), 0x20, 0x85, 0xA0, 0x1680,
    *range(0x2000, 0x200B), 0x2028, 0x2029, 0x202F, 0x205F, 0x3000,
]
WHITESPACE = "".join(chr(c) for c in _WS_CODE_POINTS)

# A plain decimal number, optionally signed, with an optional exponent.
NUMBER_PATTERN = r"^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?$"
INTEGER_PATTERN = r"^[+-]?[0-9]+$"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def normalize_header(name: str) -> str:
    """Trim, lower-case and turn each space into '_' ('Travel Mode ' -> 'travel_mode')."""
    return name.strip().lower().replace(" ", "_")


def normalize_headers(df):
    """Apply :func:`normalize_header` to every column name."""
    return df.toDF(*[normalize_header(c) for c in df.columns])


def strip_ws(c: Column | str) -> Column:
    """Remove leading and trailing white space, tabs and Unicode spaces included.

    A character-set trim rather than a regular expression: it is several times cheaper
    per value and gives the same result.
    """
    return F.btrim(_col(c), F.lit(WHITESPACE))


def _digits_as_double(c: Column) -> Column:
    """``c`` as a double when it consists of ASCII digits, else null.

    The check trims the digits off and looks at what is left, so no regular expression runs
    and the text is never copied out of Spark's own strings.
    """
    return F.when((c != "") & (F.btrim(c, F.lit("0123456789")) == ""), c.cast("double"))


def parse_number(c: Column | str) -> Column:
    """Text to double; null when null or not a plain number (so 'nan' and '5d' are null)."""
    raw = _col(c)
    t = strip_ws(raw)
    return F.coalesce(_digits_as_double(raw), F.when(t.rlike(NUMBER_PATTERN), t.cast("double")))


def parse_integer(c: Column | str) -> Column:
    """Text to int; null when null, not an integer literal or out of range."""
    t = strip_ws(c)
    return F.when(t.rlike(INTEGER_PATTERN), t.try_cast("int"))


def parse_count_strict(c: Column | str, what: str = "trip count") -> Column:
    """Counts like '1,234.5': commas removed, then read as a number.

    Null or empty stays null. Any other non-numeric text fails the query with an error
    naming the value, because a silently dropped count would corrupt every total.
    """
    raw = _col(c)
    unseparated = F.replace(raw, F.lit(","), F.lit(""))
    t = strip_ws(unseparated)
    general = (
        F.when(raw.isNull() | (raw == ""), F.lit(None).cast("double"))
        .when(t.rlike(NUMBER_PATTERN), t.cast("double"))
        .otherwise(F.raise_error(F.concat(F.lit(f"non-numeric {what}: '"), raw, F.lit("'"))).cast("double"))
    )
    return F.coalesce(_digits_as_double(unseparated), general)


def parse_count_lenient(c: Column | str) -> Column:
    """Gate counts: commas removed, every '-' turned into '0', trimmed; unreadable gives 0.

    So '-' is 0, '1-2' is 102, '-5' is 5, '<50' and 'n/a' are 0. Values that are plain
    digits after the character mapping (nearly all of them) are cast at once; only
    the rest go through the trim and the general number check. The mapped text is
    handed to these checks as one value, so that none of them maps it again.
    """
    mapped = F.replace(F.replace(_col(c), F.lit("-"), F.lit("0")), F.lit(","), F.lit(""))
    return parse_apart(lambda text: F.coalesce(parse_number(text), F.lit(0.0)), mapped)


def parse_month_label(c: Column | str) -> Column:
    """'Jul-2020' -> 2020-07-01; any other label (including '2020-07') gives null."""
    return F.try_to_date(_col(c), "MMM-yyyy")


def parse_apart(parse: Callable[[Column], Column], c: Column | str) -> Column:
    """``parse(c)`` outside whole-stage code generation; the result is the same.

    For projections that parse many columns: all their parsers in one generated method exceed
    the size that the JVM compiles, and interpreting it takes several times as long.
    """
    return F.transform(F.array(_col(c)), parse)[0]


def date_from_parts(year: Column | str, month: Column | str, day: Column | str) -> Column:
    """Date from text year, month and day numbers; impossible or unreadable gives null."""
    y, m, d = (parse_integer(x) for x in (year, month, day))
    ok = y.between(1, 9999) & m.between(1, 12) & d.between(1, 31)
    return F.when(ok, F.try_to_date(F.format_string("%04d-%02d-%02d", y, m, d), "yyyy-MM-dd"))


def parse_day_first(c: Column | str, formats: Iterable[str]) -> Column:
    """Day-first date text: the first of ``formats`` that reads the trimmed value wins."""
    t = strip_ws(c)
    return F.coalesce(*[F.try_to_date(t, f) for f in formats])


def month_key(d: Column | str) -> Column:
    """Zero-padded 'yyyy-MM' key of a date."""
    return F.date_format(_col(d), "yyyy-MM")


def month_key_from_parts(year: Column | str, month: Column | str) -> Column:
    """Zero-padded 'yyyy-MM' key from integer year and month; null if either is null."""
    return F.concat(
        F.lpad(_col(year).cast("string"), 4, "0"), F.lit("-"), F.lpad(_col(month).cast("string"), 2, "0")
    )


def station_slug(name: Column | str) -> Column:
    """Join key of a station name.

    Lower-case, delete every ' station', turn each run outside a-z0-9 into '_',
    strip outer '_': "St. Ann's Station" -> 'st_ann_s'.
    """
    s = F.replace(F.lower(_col(name)), F.lit(" station"), F.lit(""))
    return F.btrim(F.regexp_replace(s, "[^a-z0-9]+", "_"), F.lit("_"))


def month_name(d: Column | str) -> Column:
    """Full English month name ('July')."""
    return F.date_format(_col(d), "MMMM")


def sql_string(value: str) -> str:
    """Quote a Python string as a Spark SQL literal."""
    return "'" + re.sub(r"(['\\])", r"\\\1", value) + "'"
