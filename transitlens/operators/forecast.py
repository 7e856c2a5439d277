"""Monthly demand forecast tables: base series, history features, split, metrics and marts.

A series is one raw transport mode label in month order. Its data is one row per month,
so the series tables stay small however large the trips fact grows; windows over them
partition by mode.
"""

from __future__ import annotations

import datetime as dt
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from transitlens import config as C
from transitlens.functions.labels import forecast_error_category, season
from transitlens.functions.parsing import month_key, month_name

WEATHER_FEATURES = ["avg_rainfall_mm", "total_rainfall_mm", "rainy_days", "avg_max_temp", "avg_min_temp"]
HISTORY_FEATURES = ["lag_1_demand", "lag_3_demand", "rolling_3m_avg", "rolling_6m_avg"]
NUMERIC_FEATURES = ["year", "month_num", "quarter", *WEATHER_FEATURES, *HISTORY_FEATURES]
CATEGORICAL_FEATURES = ["transport_mode", "season"]
TARGET = "trip_count"

MODEL_LABELS = {
    "baseline_prediction": "Naive Baseline",
    "linear_regression_prediction": "Linear Regression",
    "random_forest_prediction": "Random Forest",
}


def forecast_dataset(fact_trips: DataFrame, demand_weather: DataFrame, ordered: bool = True) -> DataFrame:
    """Monthly trips per raw mode with that month's weather measures.

    Fact rows with a null grouping value are left out and null counts add 0. Weather is
    matched on the month key; months without weather get nulls. ``demand_weather`` is any
    table with ``month_id`` and the weather measures: the monthly weather itself, or the
    monthly demand-with-weather table (same measures for every month that has trips).
    ``ordered=False`` skips the final ordering for callers that re-partition the rows
    anyway (the per-series feature windows).
    """
    keys = ["year_month", "year", "month", "month_name", "transport_mode"]
    cond = None
    for k in keys:
        c = F.col(k).isNotNull()
        cond = c if cond is None else cond & c
    series = (
        fact_trips.where(cond)
        .groupBy(*keys)
        .agg(F.coalesce(F.sum(TARGET), F.lit(0.0)).alias(TARGET))
        .withColumn("month_id", month_key("year_month"))
    )
    measures = demand_weather.select("month_id", *WEATHER_FEATURES).distinct()
    out = series.join(F.broadcast(measures), "month_id", "left").select(*keys, TARGET, "month_id", *WEATHER_FEATURES)
    return out.orderBy("transport_mode", "year_month") if ordered else out


def _trailing_mean(y: Column, n: int, w: Window) -> Column:
    frame = w.rowsBetween(-n, -1)
    return F.when(F.count(y).over(frame) == n, F.avg(y).over(frame))


def forecast_features(dataset: DataFrame, series: str = "transport_mode") -> DataFrame:
    """Calendar, season, lag and trailing-mean features per series; warm-up rows dropped.

    Lags and means count rows, not calendar months, and never use the row's own demand.
    Rows lacking any history feature (the first six of each series) are dropped.
    """
    w = Window.partitionBy(series).orderBy("year_month")
    y = F.col(TARGET)
    feats = dataset.select(
        *dataset.columns,
        F.quarter("year_month").alias("quarter"),
        F.month("year_month").alias("month_num"),
        season(F.month("year_month")).alias("season"),
        F.lag(y, 1).over(w).alias("lag_1_demand"),
        F.lag(y, 3).over(w).alias("lag_3_demand"),
        _trailing_mean(y, 3, w).alias("rolling_3m_avg"),
        _trailing_mean(y, 6, w).alias("rolling_6m_avg"),
    )
    return feats.na.drop(subset=HISTORY_FEATURES)


SPLIT_COLUMNS = ["split", "year_month", "month_id", "transport_mode", TARGET, "year", "month_num", "quarter",
                 "season", *WEATHER_FEATURES, *HISTORY_FEATURES]


def _check_weather(missing_rows: int) -> None:
    if missing_rows:
        raise ValueError(
            f"{missing_rows} forecast rows lack weather features; check the weather feeds cover every month"
        )


def _lacks_weather() -> Column:
    return reduce(Column.__or__, [F.col(m).isNull() for m in WEATHER_FEATURES])


def time_split(features: DataFrame, test_year: int = C.TEST_YEAR, check: bool = True,
               series: str = "transport_mode") -> DataFrame:
    """Training rows before ``test_year`` and test rows of it; later years are dropped.

    With ``check`` the split is validated with one small aggregate: an empty training or
    test set, or a kept row without weather features, raises ValueError.
    """
    split = F.when(F.col("year") < test_year, "train").otherwise("test")
    kept = [series if c == "transport_mode" else c for c in SPLIT_COLUMNS[1:]]
    out = features.where(F.col("year") <= test_year).select(split.alias("split"), *kept)
    if check:
        stats = out.agg(
            F.count_if(F.col("split") == "train").alias("train"),
            F.count_if(F.col("split") == "test").alias("test"),
            F.count_if(_lacks_weather()).alias("missing"),
        ).first()
        if stats["train"] == 0:
            raise ValueError(f"empty training set: no forecast rows before {test_year}")
        if stats["test"] == 0:
            raise ValueError(f"empty test set: no forecast rows in {test_year}")
        _check_weather(stats["missing"])
    return out


def station_flow_dataset(monthly_flow: DataFrame, monthly_weather: DataFrame) -> DataFrame:
    """Monthly flow of every station with that month's weather measures."""
    flow = monthly_flow.select("year_month", F.year("year_month").alias("year"), F.month("year_month").alias("month"),
                               "station_id", F.col("flow").alias(TARGET), month_key("year_month").alias("month_id"))
    return flow.join(F.broadcast(monthly_weather.select("month_id", *WEATHER_FEATURES)), "month_id", "left")


def next_month_features(dataset: DataFrame, monthly_weather: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Features of all months so far, and of the month after the latest one.

    Only modes with a row at the latest month and six rows in all have a next month. Its history
    features come from the mode's last rows, and each weather measure is the mean of the same
    calendar month in earlier years. Missing weather raises ValueError.
    """
    latest = dataset.agg(F.max("year_month")).first()[0]
    if latest is None:
        raise ValueError("no forecast rows to learn from")
    month = dt.date(latest.year + latest.month // 12, latest.month % 12 + 1, 1)
    expected = monthly_weather.where((F.col("month") == month.month) & (F.col("year") < month.year)).agg(
        *[F.avg(m).alias(m) for m in WEATHER_FEATURES]).first()
    day = F.lit(month)
    coming = dataset.where(F.col("year_month") == F.lit(latest)).select(
        day.alias("year_month"), F.year(day).alias("year"), F.month(day).alias("month"), month_name(day).alias("month_name"),
        "transport_mode", F.lit(None).cast("double").alias(TARGET), month_key(day).alias("month_id"),
        *[F.lit(expected[m]).cast("double").alias(m) for m in WEATHER_FEATURES])
    features = forecast_features(dataset.unionByName(coming))
    _check_weather(features.where(_lacks_weather()).count())
    return features.where(F.col("year_month") <= F.lit(latest)), features.where(F.col("year_month") == day)


def naive_forecast(split: DataFrame) -> DataFrame:
    """Test rows with the previous row's demand of the same series as the prediction."""
    return split.where(F.col("split") == "test").select(
        "year_month", "month_id", "transport_mode",
        F.col(TARGET).alias("actual_demand"), F.col("lag_1_demand").alias("baseline_prediction"),
    )


def _metric_aggs(y: Column, p: Column, min_actual: float) -> list[Column]:
    e = y - p
    return [
        F.count(F.lit(1)).alias("n"),
        F.avg(F.abs(e)).alias("MAE"),
        F.sqrt(F.avg(e * e)).alias("RMSE"),
        (F.avg(F.when(y > min_actual, F.abs(e) / y)) * 100.0).alias("Adjusted_MAPE"),
        F.sum(F.abs(e)).alias("abs_err"),
        F.sum(F.abs(y)).alias("abs_y"),
        F.avg(e * e).alias("mse"),
        F.var_pop(y).alias("var_y"),
    ]


def _metric_columns() -> list[Column]:
    r2 = (
        F.when(F.col("n") < 2, F.lit(None).cast("double"))
        .when(F.col("var_y") == 0, F.when(F.col("mse") == 0, 1.0).otherwise(0.0))
        .otherwise(1.0 - F.col("mse") / F.col("var_y"))
    )
    wmape = F.when(F.col("abs_y") != 0, F.col("abs_err") / F.col("abs_y") * 100.0)
    return [F.col("MAE"), F.col("RMSE"), F.col("Adjusted_MAPE"), wmape.alias("WMAPE"), r2.alias("R2")]


def forecast_metrics(scored: DataFrame, prediction: str, model: str | None = None,
                     actual: str = "actual_demand", min_actual: float = C.MIN_ACTUAL_FOR_PCT_ERROR) -> DataFrame:
    """MAE, RMSE, adjusted MAPE, WMAPE and R2 of one prediction column, as one row.

    Adjusted MAPE only uses rows whose actual exceeds ``min_actual``; WMAPE is null when the
    actuals sum to 0; R2 with constant actuals is 1 for a perfect fit and 0 otherwise, and
    null with fewer than two rows.
    """
    agg = scored.agg(*_metric_aggs(F.col(actual), F.col(prediction), min_actual))
    label = model or MODEL_LABELS.get(prediction, prediction)
    return agg.select(F.lit(label).alias("model"), *_metric_columns())


def model_leaderboard(results: DataFrame, predictions=tuple(MODEL_LABELS),
                      min_actual: float = C.MIN_ACTUAL_FOR_PCT_ERROR) -> DataFrame:
    """The metrics of each prediction column over the same rows, lowest RMSE first.

    The prediction columns are unpivoted to (model, prediction) so one grouped aggregate
    scores every model in a single pass.
    """
    long = results.select(
        "actual_demand",
        F.explode(F.array(*[
            F.struct(F.lit(MODEL_LABELS.get(c, c)).alias("model"), F.col(c).alias("prediction")) for c in predictions
        ])).alias("m"),
    ).select("actual_demand", "m.model", "m.prediction")
    agg = long.groupBy("model").agg(*_metric_aggs(F.col("actual_demand"), F.col("prediction"), min_actual))
    return agg.select("model", *_metric_columns()).orderBy("RMSE", "model")


def forest_errors(df: DataFrame, min_actual: float = C.MIN_ACTUAL_FOR_PCT_ERROR) -> DataFrame:
    """Add the forest's signed, absolute and percentage errors (percentage only above ``min_actual``)."""
    err = F.col("actual_demand") - F.col("random_forest_prediction")
    pct = F.when(F.col("actual_demand") > min_actual, F.abs(err) * 100.0 / F.col("actual_demand"))
    return df.withColumns({"rf_error": err, "rf_abs_error": F.abs(err), "rf_abs_percentage_error": pct})


def forecast_monthly_totals(results: DataFrame) -> DataFrame:
    """Actual demand and each model's prediction summed over all modes per test month."""
    cols = ["actual_demand", "baseline_prediction", "linear_regression_prediction", "random_forest_prediction"]
    return results.groupBy("year_month").agg(*[F.sum(c).alias(c) for c in cols]).orderBy("year_month")


def forecast_mart(results: DataFrame) -> DataFrame:
    """Forecast results with calendar labels and the forest's error category."""
    return results.select(
        *results.columns,
        F.year("year_month").alias("year"),
        F.month("year_month").alias("month"),
        month_name("year_month").alias("month_name"),
        forecast_error_category("rf_abs_percentage_error").alias("forecast_error_category"),
    )


def top_features(importance: DataFrame, k: int = C.TOP_FEATURES_K) -> DataFrame:
    """The k most important features (ties by name), listed least important first."""
    top = importance.orderBy(F.desc("importance"), F.asc("feature")).limit(k)
    return top.orderBy(F.asc("importance"), F.desc("feature"))
