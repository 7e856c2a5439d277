"""Feature encoding and the two fitted demand models.

The encoding is one MLlib ``PipelineModel`` fitted once on training rows and shared by
both models. The linear model is ordinary least squares solved by a distributed QR: tasks reduce their
rows to small triangular factors and only those reach the driver. The forest is MLlib's random forest regressor.
"""

from __future__ import annotations

from collections.abc import Sequence
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.feature import OneHotEncoder, StringIndexer, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.ml.regression import RandomForestRegressionModel, RandomForestRegressor
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from transitlens import config as C
from transitlens.operators.forecast import CATEGORICAL_FEATURES, NUMERIC_FEATURES, TARGET


def fit_encoder(train: DataFrame, features_col: str = "features",
                categories: Sequence[str] = CATEGORICAL_FEATURES) -> PipelineModel:
    """One-hot categories (mode and season) over training levels (code-point order), then the numeric features.

    A level unseen in training encodes as all zeros; numeric features are not scaled.
    The indexer maps unseen levels to one extra index after the training levels, and the
    encoder drops that last slot, so each block has exactly one slot per training level.
    """
    idx = [f"{c}_index" for c in categories]
    ohe = [f"{c}_onehot" for c in categories]
    pipeline = Pipeline(stages=[
        StringIndexer(inputCols=list(categories), outputCols=idx, handleInvalid="keep",
                      stringOrderType="alphabetAsc"),
        OneHotEncoder(inputCols=idx, outputCols=ohe, dropLast=True, handleInvalid="error"),
        VectorAssembler(inputCols=[*ohe, *NUMERIC_FEATURES], outputCol=features_col, handleInvalid="error"),
    ])
    return pipeline.fit(train)


def feature_names(encoder: PipelineModel) -> list[str]:
    """Names of the encoded slots: '<column>_<level>' for one-hot slots, then the numeric names."""
    labels = encoder.stages[0].labelsArray
    names = [f"{col}_{level}" for col, levels in zip(CATEGORICAL_FEATURES, labels) for level in levels]
    return names + list(NUMERIC_FEATURES)


def encode(encoder: PipelineModel, df: DataFrame) -> DataFrame:
    """Rows of ``df`` with the encoded feature vector added (helper index columns dropped)."""
    out = encoder.transform(df)
    return out.drop(*[c for c in out.columns if c.endswith("_index") or c.endswith("_onehot")])


@dataclass
class LeastSquaresModel:
    """Ordinary least squares with intercept; minimum-norm coefficients when rank-deficient.

    Fitted values (and predictions for rows inside the training span, e.g. seen levels)
    are the unique least-squares ones whatever solution is picked.
    """

    coefficients: np.ndarray
    intercept: float
    features_col: str = "features"

    def prediction(self) -> Column:
        arr = vector_to_array(F.col(self.features_col))
        expr = F.lit(float(self.intercept))
        for i, b in enumerate(self.coefficients):
            if b != 0.0:
                expr = expr + arr[i] * F.lit(float(b))
        return expr

    def transform(self, df: DataFrame, prediction_col: str = "prediction") -> DataFrame:
        return df.withColumn(prediction_col, self.prediction())


def _partial_r_factory(means: np.ndarray, scales: np.ndarray, y_mean: float):
    """The per-partition QR step, built as a closure so it ships to Python workers by value.

    Rows are centred and scaled with the given column statistics before the QR, which
    keeps the small triangular factors well conditioned.
    """

    def partial_r(batches):
        r = None
        for pdf in batches:
            if len(pdf) == 0:
                continue
            z = (np.stack(pdf["x"].to_numpy()) - means) / scales
            m = np.column_stack([np.ones(len(pdf)), z, pdf["y"].to_numpy() - y_mean])
            r = np.linalg.qr(m if r is None else np.vstack([r, m]), mode="r")
        if r is not None:
            yield pd.DataFrame({"r": [row.astype(float) for row in r]})

    return partial_r


def fit_least_squares(train: DataFrame, features_col: str = "features", label_col: str = TARGET) -> LeastSquaresModel:
    """Ordinary least squares with intercept by tall-skinny QR (TSQR).

    One aggregate gives column means and deviations. Each task then QR-factors its own
    centred, scaled rows ``[1, z, y]`` with NumPy and returns only the triangular R factor,
    at most (features + 2) rows; the driver stacks those factors, factors them once more
    and solves the small triangular system by minimum-norm least squares. This has the
    accuracy of a QR solve on the whole matrix, no task or driver ever holds more than
    one partition of rows, and the full one-hot blocks next to the intercept are handled
    by the minimum-norm solve (fitted values are unique either way).
    """
    rows = train.select(vector_to_array(F.col(features_col)).alias("x"), F.col(label_col).cast("double").alias("y"))
    size = rows.select(F.max(F.size("x")).alias("p")).first()["p"]
    if size is None:
        raise ValueError("cannot fit least squares on an empty training set")
    stats = rows.agg(
        F.avg("y").alias("my"),
        *[F.avg(F.col("x")[i]).alias(f"m{i}") for i in range(size)],
        *[F.stddev_pop(F.col("x")[i]).alias(f"s{i}") for i in range(size)],
    ).first()
    means = np.array([stats[f"m{i}"] for i in range(size)], dtype=float)
    scales = np.array([stats[f"s{i}"] for i in range(size)], dtype=float)
    constant = ~(scales > 0)
    scales[constant] = 1.0
    y_mean = float(stats["my"])
    parts = rows.mapInPandas(_partial_r_factory(means, scales, y_mean), "r array<double>").collect()
    r = np.linalg.qr(np.array([row["r"] for row in parts], dtype=float), mode="r")
    k = size + 1
    design = r[:k, :k].copy()
    design[:, 1:][:, constant] = 0.0
    solution, *_ = np.linalg.lstsq(design, r[:k, k], rcond=None)
    coef = solution[1:] / scales
    coef[constant] = 0.0
    intercept = y_mean + solution[0] - float(means @ coef)
    return LeastSquaresModel(coef, float(intercept), features_col)


def _regressor(num_trees: int, seed: int, max_depth: int = C.FOREST_MAX_DEPTH, features_col: str = "features",
               label_col: str = TARGET) -> RandomForestRegressor:
    return RandomForestRegressor(
        featuresCol=features_col, labelCol=label_col, numTrees=num_trees, maxDepth=max_depth,
        seed=seed, featureSubsetStrategy="all", maxBins=64,
    )


def fit_forest(train: DataFrame, features_col: str = "features", label_col: str = TARGET,
               num_trees: int = C.FOREST_NUM_TREES, max_depth: int = C.FOREST_MAX_DEPTH,
               seed: int = C.FOREST_SEED, partitions: int = 4,
               series: str = "transport_mode") -> RandomForestRegressionModel:
    """Pooled regression forest; every feature is considered at each split.

    The training rows are hash-partitioned into a fixed number of partitions and sorted
    within them, so the seeded bootstrap sees the same layout on every run.
    """
    laid_out = train.repartition(partitions, series).sortWithinPartitions(series, "year_month")
    return _regressor(num_trees, seed, max_depth, features_col, label_col).fit(laid_out)


@dataclass
class JoinedForests:
    """Forests of the same size that predict as one: the mean of all their trees."""

    forests: list[RandomForestRegressionModel]

    def transform(self, df: DataFrame, prediction_col: str = "prediction") -> DataFrame:
        names = [f"_{prediction_col}_{i}" for i in range(len(self.forests))]
        for name, forest in zip(names, self.forests):
            df = forest.setPredictionCol(name).transform(df)
        return df.withColumn(prediction_col, sum(map(F.col, names), F.lit(0.0)) / len(names)).drop(*names)


def fit_joined_forests(train: DataFrame, series: str, partitions: int, num_trees: int = C.FOREST_NUM_TREES,
                       trees_a_forest: int = 20, at_once: int = 4) -> JoinedForests:
    """A pooled forest of ``num_trees`` for many rows, fitted as several smaller ones on all of them.

    While trees grow, each task holds the histograms of all their open nodes, and each row its weight
    in every tree. Both are small for a few trees at a time. ``trees_a_forest`` must divide ``num_trees``.
    """
    if num_trees % trees_a_forest:
        raise ValueError(f"{num_trees} trees can't be shared out among forests of {trees_a_forest}")
    rows = train.repartition(partitions, series).sortWithinPartitions(series, "year_month").persist()
    # Seeds lie far apart, because a partition's number is added to its forest's seed.
    fit = lambda i: _regressor(trees_a_forest, seed=C.FOREST_SEED + (i << 32)).fit(rows)
    try:
        with ThreadPoolExecutor(at_once) as pool:
            return JoinedForests([*pool.map(fit, range(num_trees // trees_a_forest))])
    finally:
        rows.unpersist()


def feature_importance(forest: RandomForestRegressionModel, names: list[str]) -> list[tuple[str, float]]:
    """(feature, importance) pairs of the forest, largest first; importances sum to 1."""
    imp = forest.featureImportances.toArray()
    pairs = [(n, float(v)) for n, v in zip(names, imp)]
    return sorted(pairs, key=lambda t: (-t[1], t[0]))
