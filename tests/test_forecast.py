"""Forecast features, metrics and models against brute-force NumPy and pandas versions."""

from __future__ import annotations

import datetime as dt

import numpy as np
import pandas as pd
import pytest
from pyspark.ml.linalg import Vectors, VectorUDT
from pyspark.sql import functions as F
from pyspark.sql import types as T

from transitlens.operators import forecast, models
from transitlens.plans import jobs

from table_folders import feeds_dir


def _schema(**fields):
    kinds = {"vector": VectorUDT(), "double": T.DoubleType(), "string": T.StringType(), "date": T.DateType()}
    return T.StructType([T.StructField(k, kinds[v]) for k, v in fields.items()])


def _months(n, start=dt.date(2023, 1, 1)):
    out, y, m = [], start.year, start.month
    for _ in range(n):
        out.append(dt.date(y, m, 1))
        y, m = (y + 1, 1) if m == 12 else (y, m + 1)
    return out


def test_least_squares_matches_numpy(spark):
    rng = np.random.default_rng(7)
    n = 400
    level = rng.integers(0, 3, n)
    onehot = np.eye(3)[level]  # a full one-hot block: collinear with the intercept
    x = np.column_stack([onehot, rng.normal(size=(n, 3)) * [1.0, 1e3, 1e6], np.full(n, 5.0)])
    y = x[:, 3:6] @ [2.0, -0.5, 1e-3] + level * 10.0 + rng.normal(size=n)
    rows = [(Vectors.dense(x[i].tolist()), float(y[i])) for i in range(n)]
    train = spark.createDataFrame(rows, _schema(features="vector", trip_count="double")).repartition(5)
    fit = models.fit_least_squares(train)
    fitted = np.array([r.p for r in fit.transform(train, "p").select("p", "trip_count").orderBy("trip_count").collect()])
    design = np.column_stack([np.ones(n), x])
    coef, *_ = np.linalg.lstsq(design, y, rcond=None)
    want = np.sort(y)
    order = np.argsort(y)
    assert np.allclose(fitted, (design @ coef)[order], rtol=1e-9, atol=1e-6)
    assert want.shape == fitted.shape
    assert fit.coefficients[-1] == 0.0  # the constant column adds nothing beyond the intercept


def test_least_squares_rejects_empty(spark):
    empty = spark.createDataFrame([], _schema(features="vector", trip_count="double"))
    with pytest.raises(ValueError, match="empty"):
        models.fit_least_squares(empty)


def test_metrics_match_numpy(spark):
    rng = np.random.default_rng(3)
    actual = np.concatenate([rng.uniform(500, 5e6, 30), [0.0, 999.0, 1000.0]])
    pred = actual + rng.normal(0, 1e5, actual.size)
    df = spark.createDataFrame(pd.DataFrame({"actual_demand": actual, "p": pred}))
    got = forecast.forecast_metrics(df, "p", "m").first()
    e = actual - pred
    keep = actual > 1000.0
    assert got.model == "m"
    assert got.MAE == pytest.approx(np.mean(np.abs(e)), rel=1e-12)
    assert got.RMSE == pytest.approx(np.sqrt(np.mean(e ** 2)), rel=1e-12)
    assert got.Adjusted_MAPE == pytest.approx(np.mean(np.abs(e[keep]) / actual[keep]) * 100, rel=1e-12)
    assert got.WMAPE == pytest.approx(np.sum(np.abs(e)) / np.sum(np.abs(actual)) * 100, rel=1e-12)
    r2 = 1 - np.sum(e ** 2) / np.sum((actual - actual.mean()) ** 2)
    assert got.R2 == pytest.approx(r2, rel=1e-10)


def test_metric_edge_cases(spark):
    const = spark.createDataFrame([(5.0, 5.0), (5.0, 5.0)], "actual_demand double, p double")
    assert forecast.forecast_metrics(const, "p").first().R2 == 1.0
    off = spark.createDataFrame([(5.0, 6.0), (5.0, 4.0)], "actual_demand double, p double")
    row = forecast.forecast_metrics(off, "p").first()
    assert row.R2 == 0.0 and row.Adjusted_MAPE is None
    one = spark.createDataFrame([(0.0, 1.0)], "actual_demand double, p double")
    row = forecast.forecast_metrics(one, "p").first()
    assert row.R2 is None and row.WMAPE is None


def test_leaderboard_scores_every_model_like_single_metrics(spark):
    rng = np.random.default_rng(11)
    a = rng.uniform(1e4, 1e6, 25)
    pdf = pd.DataFrame({
        "actual_demand": a,
        "baseline_prediction": a * 1.10,
        "linear_regression_prediction": a + rng.normal(0, 1e3, a.size),
        "random_forest_prediction": a * 0.95,
    })
    df = spark.createDataFrame(pdf)
    board = forecast.model_leaderboard(df).collect()
    assert [r.model for r in board] == ["Linear Regression", "Random Forest", "Naive Baseline"]
    for col in ("baseline_prediction", "linear_regression_prediction", "random_forest_prediction"):
        single = forecast.forecast_metrics(df, col).first()
        row = next(r for r in board if r.model == single.model)
        for m in ("MAE", "RMSE", "Adjusted_MAPE", "WMAPE", "R2"):
            assert row[m] == pytest.approx(single[m], rel=1e-12)


def _series_frame(spark):
    months = _months(14)
    rows = []
    for mode, base in (("Bus", 100.0), ("Ferry", 7.0)):
        for i, m in enumerate(months):
            if mode == "Ferry" and i == 4:
                continue  # a missing month: lags count rows, not calendar months
            rows.append((m, m.year, m.month, mode, base * (i + 1) + (i % 3)))
    pdf = pd.DataFrame(rows, columns=["year_month", "year", "month", "transport_mode", "trip_count"])
    for c in forecast.WEATHER_FEATURES:
        pdf[c] = 1.0
    pdf["month_name"] = pd.to_datetime(pdf["year_month"]).dt.month_name()
    pdf["month_id"] = pd.to_datetime(pdf["year_month"]).dt.strftime("%Y-%m")
    return spark.createDataFrame(pdf), pdf


def test_history_features_match_pandas(spark):
    df, pdf = _series_frame(spark)
    got = forecast.forecast_features(df).toPandas().sort_values(["transport_mode", "year_month"])
    expect = []
    for _, g in pdf.sort_values("year_month").groupby("transport_mode"):
        y = g["trip_count"]
        h = g.assign(
            lag_1_demand=y.shift(1), lag_3_demand=y.shift(3),
            rolling_3m_avg=y.shift(1).rolling(3).mean(), rolling_6m_avg=y.shift(1).rolling(6).mean(),
        )
        expect.append(h.dropna(subset=forecast.HISTORY_FEATURES))
    want = pd.concat(expect).sort_values(["transport_mode", "year_month"])
    assert len(got) == len(want) == (14 - 6) + (13 - 6)
    for c in forecast.HISTORY_FEATURES:
        assert np.allclose(got[c].to_numpy(), want[c].to_numpy(), rtol=1e-12)


def test_time_split_and_naive(spark):
    df, _ = _series_frame(spark)
    split = forecast.time_split(forecast.forecast_features(df), test_year=2024)
    counts = {r.split: r["count"] for r in split.groupBy("split").count().collect()}
    assert counts["test"] == 2 + 2 and counts["train"] == (14 - 6 - 2) + (13 - 6 - 2)
    naive = forecast.naive_forecast(split).collect()
    for r in naive:
        prev = split.where((F.col("transport_mode") == r.transport_mode) & (F.col("year_month") < r.year_month))
        last = prev.orderBy(F.desc("year_month")).first()
        assert r.baseline_prediction == last.trip_count
    with pytest.raises(ValueError, match="empty test set"):
        forecast.time_split(forecast.forecast_features(df), test_year=2030)


def test_forest_is_deterministic(spark):
    rng = np.random.default_rng(5)
    rows = [(Vectors.dense(rng.normal(size=4).tolist()), "Bus" if i % 2 else "Ferry", dt.date(2020 + i % 5, 1, 1),
             float(i)) for i in range(120)]
    train = spark.createDataFrame(
        rows, _schema(features="vector", transport_mode="string", year_month="date", trip_count="double"))
    a = models.fit_forest(train, num_trees=10, max_depth=4)
    b = models.fit_forest(train, num_trees=10, max_depth=4)
    pa = [r.prediction for r in a.transform(train).orderBy("trip_count").collect()]
    pb = [r.prediction for r in b.transform(train).orderBy("trip_count").collect()]
    assert pa == pb
    imp = models.feature_importance(a, ["a", "b", "c", "d"])
    assert sum(v for _, v in imp) == pytest.approx(1.0)
    assert [v for _, v in imp] == sorted((v for _, v in imp), reverse=True)


def test_joined_forests_predict_the_mean_of_all_trees(spark):
    rng = np.random.default_rng(5)
    rows = [(f"s{i % 9}", m, Vectors.dense(rng.normal(size=3).tolist()), float(rng.normal() * 10)) for i, m in enumerate(_months(12) * 15)]
    train = spark.createDataFrame(rows, _schema(station_id="string", year_month="date", features="vector", trip_count="double"))
    joined = models.fit_joined_forests(train, "station_id", partitions=2, num_trees=6, trees_a_forest=2)
    trees = [tree for forest in joined.forests for tree in forest.trees]
    assert len({tree.toDebugString.split("\n", 1)[1] for tree in trees}) == len(trees) == 6
    for row in joined.transform(train.limit(20), "p").collect():
        assert row.p == pytest.approx(np.mean([tree.predict(row.features) for tree in trees]))
    again = models.fit_joined_forests(train, "station_id", partitions=2, num_trees=6, trees_a_forest=2)
    assert [f.toDebugString.split("\n", 1)[1] for f in again.forests] == [f.toDebugString.split("\n", 1)[1] for f in joined.forests]
    with pytest.raises(ValueError, match="shared out"):
        models.fit_joined_forests(train, "station_id", partitions=2, num_trees=5, trees_a_forest=2)


@pytest.fixture(scope="module")
def forecast_tables(spark):
    folder = feeds_dir("sf0.01")
    return {
        "results": jobs.forecast_results(spark, folder).toPandas(),
        "board": jobs.model_leaderboard(spark, folder).toPandas(),
        "importance": jobs.feature_importance(spark, folder).toPandas(),
        "top": jobs.top_features(spark, folder).toPandas(),
        "totals": jobs.forecast_monthly_totals(spark, folder).toPandas(),
        "encoded": jobs.encoded_features(spark, folder).toPandas(),
        "split": jobs.time_split(spark, folder).toPandas(),
    }


def test_forecast_tables_agree(forecast_tables):
    res, board = forecast_tables["results"], forecast_tables["board"]
    assert list(board["model"].sort_values()) == ["Linear Regression", "Naive Baseline", "Random Forest"]
    assert board["RMSE"].is_monotonic_increasing
    for label, col in forecast.MODEL_LABELS.items():
        e = res["actual_demand"] - res[label]
        row = board.set_index("model").loc[col]
        assert row["RMSE"] == pytest.approx(float(np.sqrt(np.mean(e ** 2))), rel=1e-9)
    totals = forecast_tables["totals"].set_index("year_month")
    want = res.groupby("year_month")[["actual_demand", "random_forest_prediction"]].sum()
    assert np.allclose(totals.loc[want.index, "actual_demand"], want["actual_demand"])
    assert np.allclose(totals.loc[want.index, "random_forest_prediction"], want["random_forest_prediction"])


def test_importance_and_encoding(forecast_tables):
    imp, top = forecast_tables["importance"], forecast_tables["top"]
    assert imp["importance"].sum() == pytest.approx(1.0)
    assert len(top) == min(15, len(imp))
    assert top["importance"].is_monotonic_increasing
    enc, split = forecast_tables["encoded"], forecast_tables["split"]
    width = {len(v) for v in enc["features"]}
    modes = split.loc[split["split"] == "train", "transport_mode"].nunique()
    seasons = split.loc[split["split"] == "train", "season"].nunique()
    assert width == {modes + seasons + len(forecast.NUMERIC_FEATURES)}
    assert len(enc) == len(split)


def test_encoder_one_slot_per_training_level(spark):
    cols = ["transport_mode", "season", *forecast.NUMERIC_FEATURES]
    train = spark.createDataFrame(
        [("bus", "Winter", *[1.0] * 12), ("Bus", "Summer", *[2.0] * 12), ("Ferry", "Winter", *[3.0] * 12)],
        ", ".join(f"`{c}` {'string' if i < 2 else 'double'}" for i, c in enumerate(cols)),
    )
    enc = models.fit_encoder(train)
    assert models.feature_names(enc)[:5] == [
        "transport_mode_Bus", "transport_mode_Ferry", "transport_mode_bus", "season_Summer", "season_Winter",
    ]
    unseen = train.limit(1).selectExpr("'Tram' AS transport_mode", "'Spring' AS season", *cols[2:])
    got = [list(r.features) for r in models.encode(enc, train.unionByName(unseen)).collect()]
    assert all(len(v) == 3 + 2 + 12 for v in got)
    assert got[0][:5] == [0.0, 0.0, 1.0, 0.0, 1.0]
    assert got[3][:5] == [0.0] * 5 and got[3][5:] == [1.0] * 12
