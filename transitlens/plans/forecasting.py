"""End-to-end demand forecast: series, features, split, one shared encoding, three models.

The feature table is cut from its lineage before it is checked and split, because fitting runs several jobs over it and a lost
executor must not force the whole star schema to be recomputed.
"""

from __future__ import annotations

import datetime as dt
import math
from collections.abc import Mapping, Sequence
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass
from functools import cached_property, reduce

from pyspark.ml import PipelineModel
from pyspark.ml.functions import vector_to_array
from pyspark.ml.regression import RandomForestRegressionModel
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from transitlens import config as C
from transitlens.operators import forecast, models, weather
from transitlens.schemas import (
    FEATURE_IMPORTANCE, FORECAST_BACKTEST, FORECAST_RESULTS, MODEL_METRICS, NEXT_MONTH_FORECAST, STATION_FLOW_FORECAST,
)
from transitlens.sources.layers import output_root, table_listing, write_table


def cut_lineage(df: DataFrame) -> DataFrame:
    """Write ``df`` to the session's checkpoint folder and read it from there.

    A session without such a folder gets one under the output root.
    """
    context = df.sparkSession.sparkContext
    if not context.getCheckpointDir():
        context.setCheckpointDir(f"{output_root(df.sparkSession)}/_checkpoints")
    return df.checkpoint(eager=True)


@dataclass
class ForecastRun:
    """Every table and fitted model of one forecast run, built lazily and fitted once."""

    fact_trips: DataFrame
    dim_weather: DataFrame
    test_year: int = C.TEST_YEAR

    def _dataset(self, ordered: bool) -> DataFrame:
        # Monthly weather carries the same measures per month as the demand-with-weather
        # table, without a second pass over the trips.
        return forecast.forecast_dataset(self.fact_trips, weather.monthly_weather(self.dim_weather), ordered)

    @cached_property
    def dataset(self) -> DataFrame:
        return self._dataset(ordered=True)

    @cached_property
    def features(self) -> DataFrame:
        # The feature windows partition by series themselves, so no global order first.
        return forecast.forecast_features(self._dataset(ordered=False))

    @cached_property
    def split(self) -> DataFrame:
        return forecast.time_split(cut_lineage(self.features), self.test_year)

    @cached_property
    def train(self) -> DataFrame:
        return self.split.where(F.col("split") == "train")

    @cached_property
    def test(self) -> DataFrame:
        return self.split.where(F.col("split") == "test")

    @cached_property
    def encoder(self) -> PipelineModel:
        return models.fit_encoder(self.train)

    @cached_property
    def feature_names(self) -> list[str]:
        return models.feature_names(self.encoder)

    @cached_property
    def encoded_train(self) -> DataFrame:
        return models.encode(self.encoder, self.train)

    @cached_property
    def encoded_test(self) -> DataFrame:
        return models.encode(self.encoder, self.test)

    @cached_property
    def encoded_features(self) -> DataFrame:
        """Every split row with its feature vector as an array of doubles."""
        enc = models.encode(self.encoder, self.split)
        return enc.select("year_month", "transport_mode", "split",
                          vector_to_array("features").alias("features"))

    @cached_property
    def linear(self) -> models.LeastSquaresModel:
        return models.fit_least_squares(self.encoded_train)

    @cached_property
    def forest(self) -> RandomForestRegressionModel:
        return models.fit_forest(self.encoded_train)

    def _scored(self, *predictions: str) -> DataFrame:
        df = self.encoded_test
        if "linear_regression_prediction" in predictions:
            df = self.linear.transform(df, "linear_regression_prediction")
        if "random_forest_prediction" in predictions:
            df = self.forest.setPredictionCol("random_forest_prediction").transform(df)
        return df.select(
            "year_month", "month_id", "transport_mode", F.col("trip_count").alias("actual_demand"), *predictions
        )

    @cached_property
    def naive(self) -> DataFrame:
        return forecast.naive_forecast(self.split)

    @cached_property
    def linear_predictions(self) -> DataFrame:
        return self._scored("linear_regression_prediction")

    @cached_property
    def forest_predictions(self) -> DataFrame:
        return self._scored("random_forest_prediction")

    @cached_property
    def results(self) -> DataFrame:
        """Actual demand, the three predictions and the forest's errors per test row."""
        scored = self.encoded_test.withColumn("baseline_prediction", F.col("lag_1_demand"))
        scored = self.linear.transform(scored, "linear_regression_prediction")
        scored = self.forest.setPredictionCol("random_forest_prediction").transform(scored)
        out = forecast.forest_errors(scored.select(
            "year_month", "month_id", "transport_mode", F.col("trip_count").alias("actual_demand"),
            "baseline_prediction", "linear_regression_prediction", "random_forest_prediction",
        ))
        return out.select(*FORECAST_RESULTS.names)

    @cached_property
    def leaderboard(self) -> DataFrame:
        return forecast.model_leaderboard(self.results)

    @cached_property
    def importance(self) -> DataFrame:
        rows = models.feature_importance(self.forest, self.feature_names)
        return self.split.sparkSession.createDataFrame(rows, FEATURE_IMPORTANCE)


ROWS_A_PARTITION = 100_000
STATION_ROWS_A_PARTITION = 500_000
MONTHS_AT_ONCE = 4


def _predicted(train: DataFrame, rows: DataFrame, series: str, categories: Sequence[str]) -> DataFrame:
    """``rows`` with the predictions of a linear model and a forest fitted on ``train``."""
    encoder = models.fit_encoder(train, categories=categories)
    encoded, out = models.encode(encoder, train), models.encode(encoder, rows)
    partitions = max(4, math.ceil(train.count() / ROWS_A_PARTITION))
    forest = models.fit_forest(encoded, partitions=partitions, series=series)
    out = models.fit_least_squares(encoded).transform(out, "linear_regression_prediction")
    return forest.setPredictionCol("random_forest_prediction").transform(out)


def next_month_forecast(fact_trips: DataFrame, dim_weather: DataFrame) -> DataFrame:
    """Demand of the month after the latest one per mode, by all three models fitted on all history."""
    monthly = weather.monthly_weather(dim_weather)
    dataset = cut_lineage(forecast.forecast_dataset(fact_trips, monthly, ordered=False))
    history, coming = forecast.next_month_features(dataset, monthly)
    scored = _predicted(cut_lineage(history), coming, "transport_mode", forecast.CATEGORICAL_FEATURES)
    return scored.withColumn("baseline_prediction", F.col("lag_1_demand")).select(*NEXT_MONTH_FORECAST.names)


def forecast_backtest(fact_trips: DataFrame, dim_weather: DataFrame, test_year: int = C.TEST_YEAR) -> DataFrame:
    """Next-month forecasts for every month of ``test_year``, each from what was known before it.

    A month is tested if the month before it has rows. Both models are refitted for each, at most
    twelve times. Rows whose mode or season the training rows lack are left out.
    """
    monthly = cut_lineage(weather.monthly_weather(dim_weather))
    dataset = cut_lineage(forecast.forecast_dataset(fact_trips, monthly, ordered=False))
    present = {row[0] for row in dataset.select("year_month").distinct().collect()}
    earlier = lambda month: dt.date(month.year - (month.month == 1), (month.month - 2) % 12 + 1, 1)
    tested = sorted(m for m in present if m.year == test_year and earlier(m) in present)
    if not tested:
        raise ValueError(f"no month of {test_year} can be tested: none follows a month with trips")

    def replayed(month: dt.date) -> DataFrame:
        known = monthly.where(F.make_date("year", "month", F.lit(1)) < F.lit(month))
        history, coming = forecast.next_month_features(dataset.where(F.col("year_month") < F.lit(month)), known)
        history = cut_lineage(history)
        for column in forecast.CATEGORICAL_FEATURES:
            coming = coming.join(F.broadcast(history.select(column).distinct()), column, "left_semi")
        actual = dataset.where(F.col("year_month") == F.lit(month)).select("transport_mode", F.col(forecast.TARGET).alias("actual_demand"))
        scored = _predicted(history, coming, "transport_mode", forecast.CATEGORICAL_FEATURES)
        return scored.join(actual, "transport_mode").withColumn("baseline_prediction", F.col("lag_1_demand")).select(
            *FORECAST_BACKTEST.names)

    # A month's jobs are many and small, so several months share the cluster.
    with ThreadPoolExecutor(MONTHS_AT_ONCE) as pool:
        return reduce(DataFrame.unionByName, pool.map(replayed, tested))


def station_flow_forecast(monthly_flow: DataFrame, dim_weather: DataFrame, test_year: int = C.TEST_YEAR) -> DataFrame:
    """Flow of every station and month of the test year next to its three predictions.

    One linear model and one forest learn from all stations together. Stations have no columns of
    their own in the feature vector, which keeps its size however many there are.
    """
    dataset = forecast.station_flow_dataset(monthly_flow, weather.monthly_weather(dim_weather))
    features = cut_lineage(forecast.forecast_features(dataset, "station_id"))
    split = forecast.time_split(features, test_year, series="station_id")
    train, test = (split.where(F.col("split") == part) for part in ("train", "test"))
    encoder = models.fit_encoder(train, categories=["season"])
    encoded = cut_lineage(models.encode(encoder, train))
    partitions = max(4, math.ceil(encoded.count() / STATION_ROWS_A_PARTITION))
    forests = models.fit_joined_forests(encoded, "station_id", partitions)
    scored = models.fit_least_squares(encoded).transform(models.encode(encoder, test), "linear_regression_prediction")
    scored = forests.transform(scored, "random_forest_prediction")
    return scored.withColumns({"actual_flow": F.col(forecast.TARGET), "baseline_prediction": F.col("lag_1_demand")}).select(
        *STATION_FLOW_FORECAST.names)


def forecast_run(tables: Mapping[str, DataFrame], test_year: int = C.TEST_YEAR) -> ForecastRun:
    """A lazy forecast run over the trips fact and daily weather of a star schema."""
    return ForecastRun(tables["fact_trips"], tables["dim_weather"], test_year)


def write_forecast_outputs(run: ForecastRun, models_dir: str) -> dict[str, str]:
    """Write forecast results, model metrics and feature importance; return their paths."""
    paths = {
        "forecast_results": write_table(run.results, f"{models_dir}/forecast_results", FORECAST_RESULTS),
        "model_metrics": write_table(run.leaderboard, f"{models_dir}/model_metrics", MODEL_METRICS),
        "feature_importance": write_table(run.importance, f"{models_dir}/feature_importance", FEATURE_IMPORTANCE),
    }
    return paths


def written_listing(spark, paths: Mapping[str, str]) -> DataFrame:
    """table_name, row_count of written tables, counted from what was written."""
    return table_listing(spark, {n: spark.read.parquet(p) for n, p in paths.items()}, with_columns=False)
