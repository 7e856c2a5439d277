"""Data-quality profiles of the final tables.

Each profile is one aggregate per table (a single scan) combined with ``unionByName``;
no table is collected and nothing is counted twice.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def _union(parts: Sequence[DataFrame]) -> DataFrame:
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def _one(v) -> Column:
    return F.lit(v)


# Intended key of each final table. The trips key joins its three parts with no separator
# (null when any part is null), so different keys can produce the same text.
INTENDED_KEYS: dict[str, str] = {
    "fact_trips": "month_id || card_type || transport_mode",
    "fact_station_flow": "station_flow_id",
    "dim_date": "date",
    "dim_station": "station_id_gtfs",
    "dim_route": "route_id",
    "dim_weather": "date",
}

# Rows whose key metric is missing, per final table (rows, not cells).
MISSING_KEY_METRIC: dict[str, str] = {
    "fact_trips": "trip_count IS NULL",
    "fact_station_flow": "total_flow IS NULL",
    "dim_date": "date IS NULL",
    "dim_station": "station_id_gtfs IS NULL",
    "dim_route": "route_id IS NULL",
    "dim_weather": "rainfall_mm IS NULL OR max_temp IS NULL OR min_temp IS NULL",
}


def table_row_counts(tables: Mapping[str, DataFrame], names: Sequence[str] | None = None) -> DataFrame:
    """Rows of each listed table (default all given), repeats included."""
    names = list(names) if names is not None else list(tables)
    unknown = [n for n in names if n not in tables]
    if unknown:
        raise ValueError(f"unknown tables {unknown}; valid tables are {sorted(tables)}")
    return _union(
        [tables[n].agg(F.count(F.lit(1)).alias("row_count")).select(_one(n).alias("table_name"), "row_count")
         for n in names]
    )


def duplicate_keys(tables: Mapping[str, DataFrame], keys: Mapping[str, str] = INTENDED_KEYS) -> DataFrame:
    """Rows beyond the first per intended key; every null-key row counts as a duplicate."""
    parts = [
        tables[n].agg((F.count(F.lit(1)) - F.count_distinct(F.expr(k))).alias("duplicate_count"))
        .select(_one(n).alias("table_name"), "duplicate_count")
        for n, k in keys.items() if n in tables
    ]
    return _union(parts)


def data_quality_summary(tables: Mapping[str, DataFrame], keys: Mapping[str, str] = INTENDED_KEYS,
                         missing: Mapping[str, str] = MISSING_KEY_METRIC) -> DataFrame:
    """One quality row per final table: rows, duplicate intended keys, rows missing their key metric."""
    parts = []
    for n, k in keys.items():
        if n not in tables:
            continue
        agg = tables[n].agg(
            F.count(F.lit(1)).alias("row_count"),
            (F.count(F.lit(1)) - F.count_distinct(F.expr(k))).alias("duplicate_count"),
            F.sum(F.when(F.expr(missing[n]), 1).otherwise(0)).cast("long").alias("missing_key_metric_count"),
        )
        parts.append(agg.select(_one(n).alias("dataset"), "row_count", "duplicate_count", "missing_key_metric_count"))
    return _union(parts)


def _fingerprint(columns: Sequence[str]) -> list[Column]:
    """Two 64-bit hashes that together stand for a whole row.

    Hashes skip nulls, so the places of the nulls are hashed as well.
    """
    cells = [F.col(f"`{c}`") for c in columns]
    cells += [c.isNull() for c in cells]
    return [F.xxhash64(*cells), F.xxhash64(F.lit(1), *cells)]


def table_profile(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Rows, columns, missing cells and rate, and duplicate whole rows (nulls equal) per table.

    Rows are told apart by 128 bits of hashes, so that tasks neither hold nor exchange whole
    rows. Even among a billion rows, two different ones share them with a chance below 1e-20.
    """
    parts = []
    for n, df in tables.items():
        cols = df.columns
        nulls = [F.count_if(F.col(f"`{c}`").isNull()) for c in cols]
        missing = nulls[0]
        for x in nulls[1:]:
            missing = missing + x
        agg = df.agg(
            F.count(F.lit(1)).alias("row_count"),
            F.coalesce(missing, F.lit(0)).cast("long").alias("missing_cells"),
            F.count_distinct(*_fingerprint(cols)).alias("distinct_rows"),
        )
        cells = F.col("row_count") * F.lit(len(cols))
        parts.append(
            agg.select(
                _one(n).alias("dataset"),
                "row_count",
                F.lit(len(cols)).cast("long").alias("column_count"),
                "missing_cells",
                F.when(cells > 0, F.col("missing_cells") / cells).otherwise(0.0).alias("missing_rate"),
                (F.col("row_count") - F.col("distinct_rows")).alias("duplicate_rows"),
            )
        )
    return _union(parts)


def null_counts(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Null count of every column of every table, zero counts included."""
    parts = []
    for n, df in tables.items():
        counts = df.agg(*[F.count_if(F.col(f"`{c}`").isNull()).alias(c) for c in df.columns])
        pairs = F.array(*[F.struct(F.lit(c).alias("column_name"), F.col(f"`{c}`").alias("null_count"))
                          for c in df.columns])
        parts.append(
            counts.select(F.explode(pairs).alias("p")).select(
                _one(n).alias("table_name"), "p.column_name", F.col("p.null_count").cast("long").alias("null_count")
            )
        )
    return _union(parts)


# Categorical columns profiled by value_frequencies: (table, column).
PROFILED_COLUMNS = (
    ("fact_trips", "transport_mode"),
    ("fact_trips", "card_type"),
    ("dim_weather", "weather_category"),
    ("dim_weather", "is_rainy"),
    ("dim_date", "is_weekend"),
    ("dim_date", "season"),
    ("dim_station", "region"),
)


def value_frequencies(tables: Mapping[str, DataFrame], columns=PROFILED_COLUMNS) -> DataFrame:
    """Rows per non-null value of the profiled categorical columns, values as text.

    Each table is read once: it shrinks to the combinations of its profiled columns, which are
    then unpivoted.
    """
    parts = []
    for t in dict.fromkeys(t for t, _ in columns):
        profiled = [c for u, c in columns if u == t]
        cells = F.array(*[F.struct(F.lit(c).alias("column_name"), F.col(c).cast("string").alias("value")) for c in profiled])
        parts.append(
            tables[t].groupBy(*profiled).agg(F.count(F.lit(1)).alias("rows"))
            .select(F.inline(cells), "rows").where(F.col("value").isNotNull())
            .groupBy("column_name", "value")
            .agg(F.sum("rows").alias("count"))
            .select(_one(t).alias("table_name"), "column_name", "value", "count")
        )
    return _union(parts).orderBy("table_name", "column_name", F.desc("count"), "value")


def range_and_cardinality(fact_trips: DataFrame, fact_station_flow: DataFrame, dim_weather: DataFrame) -> DataFrame:
    """One row: trip month bounds, flow year bounds, exact distinct station names, weather date bounds.

    The three inputs are projected to their own columns and unioned, so one aggregate
    computes the row without joining single-row results.
    """
    stacked = (
        fact_trips.select(F.col("year_month").alias("ym"))
        .unionByName(fact_station_flow.select(F.col("year").alias("fy"), F.col("station_name").alias("sn")),
                     allowMissingColumns=True)
        .unionByName(dim_weather.select(F.col("date").alias("wd")), allowMissingColumns=True)
    )
    return stacked.agg(
        F.min("ym").alias("first_trip_month"),
        F.max("ym").alias("last_trip_month"),
        F.min("fy").alias("first_flow_year"),
        F.max("fy").alias("last_flow_year"),
        F.count_distinct("sn").alias("distinct_station_names"),
        F.min("wd").alias("first_weather_date"),
        F.max("wd").alias("last_weather_date"),
    )


# Labels of the data coverage table: (coverage_type, dataset, notes).
COVERAGE_LABELS = {
    "trips": ("Monthly demand", "Monthly trips", "One row per month, card type and travel mode."),
    "flow": ("Yearly station flow", "Station entries and exits", "Gate counts by station and year; other years have no counts."),
    "weather": ("Daily weather", "Weather observations", "Rain and temperatures measured at a single site."),
    "calendar": ("Daily calendar", "Date dimension", "Every day of the period, with public holidays marked."),
}


def _ts_text(c: Column) -> Column:
    return F.concat(F.date_format(c, "yyyy-MM-dd"), F.lit(" 00:00:00"))


def data_coverage(fact_trips: DataFrame, fact_station_flow: DataFrame, dim_weather: DataFrame,
                  dim_date: DataFrame, labels=COVERAGE_LABELS) -> DataFrame:
    """First and last period of each source as text: dates 'yyyy-MM-dd 00:00:00', years bare."""
    specs = [
        ("trips", fact_trips, F.col("year_month"), _ts_text),
        ("flow", fact_station_flow, F.col("year"), lambda c: c.cast("string")),
        ("weather", dim_weather, F.col("date"), _ts_text),
        ("calendar", dim_date, F.col("date"), _ts_text),
    ]
    parts = []
    for key, df, c, fmt in specs:
        coverage, dataset, notes = labels[key]
        parts.append(
            df.agg(F.min(c).alias("lo"), F.max(c).alias("hi")).select(
                _one(dataset).alias("dataset"),
                _one(coverage).alias("coverage_type"),
                fmt(F.col("lo")).alias("start_period"),
                fmt(F.col("hi")).alias("end_period"),
                _one(notes).alias("notes"),
            )
        )
    return _union(parts)


def ordered_preview(df: DataFrame, keys: Sequence[str], n: int = 5) -> DataFrame:
    """The first and the last n rows of ``df`` in the order of ``keys``, nulls last: part, position, columns.

    Spark plans ``orderBy(...).limit(n)`` as a top-k: each task keeps only its own n best rows,
    so the preview never sorts or moves the whole table.
    """
    first = df.orderBy(*[F.asc_nulls_last(k) for k in keys]).limit(n)
    last = df.orderBy(*[F.desc_nulls_first(k) for k in keys]).limit(n)
    both = first.withColumn("part", F.lit("first")).unionByName(last.withColumn("part", F.lit("last")))
    place = F.row_number().over(Window.partitionBy("part").orderBy(*[F.asc_nulls_last(k) for k in keys]))
    return both.select("part", place.alias("position"), *df.columns).orderBy("part", "position")
