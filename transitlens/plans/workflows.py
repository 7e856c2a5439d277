"""Jobs that write layers: star schema build and load, processed layer, catalog publishing,
report export, the forecast workflow and the dashboard export.

Each job takes a SparkSession and the raw feeds folder, writes under
``run_root(spark, feeds_dir, output_dir)`` and returns a small listing DataFrame counted
from what was written. Every write replaces only the table folder it names, so a job
stopped half-way can simply be rerun.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession

from transitlens import config as C
from transitlens.operators import demand, forecast, quality, stations
from transitlens.plans.forecasting import ForecastRun, forecast_run, write_forecast_outputs
from transitlens.plans.reports import REPORTS, export_reports, named_report
from transitlens.plans.star import STAR_TABLE_NAMES, LoadedStar, StarSchema, counted_locations
from transitlens.schemas import (
    CLEAN_LAYER,
    FEATURE_IMPORTANCE,
    FORECAST_RESULTS,
    MODEL_METRICS,
    STAR_TABLES,
)
from transitlens.sources.layers import load_star_schema, read_table, run_root, table_listing, write_table


# Table that lists what the final layer holds; written last, so it marks a layer that is complete.
CONTENTS = "layer_contents"


def final_dir(spark: SparkSession, feeds_dir: str, output_dir: str | None = None) -> str:
    return f"{run_root(spark, feeds_dir, output_dir)}/final"


def build_star_schema(spark: SparkSession, feeds_dir: str, output_dir: str | None = None,
                      fmt: str = "parquet") -> str:
    """Build the six final tables from the raw feeds and write them; returns the final folder.

    ``fmt`` 'csv' writes headered CSV for tools that read text; Parquet is the default.
    """
    target = final_dir(spark, feeds_dir, output_dir)
    if fmt != "parquet":
        target = f"{target}_{fmt}"
    star = StarSchema(spark, feeds_dir)
    for name, df in star.tables().items():
        write_table(df, f"{target}/{name}", STAR_TABLES[name], fmt)
    contents = spark.createDataFrame([(name,) for name in STAR_TABLES], "table_name string")
    write_table(contents, f"{target}/{CONTENTS}")
    return target


def star_schema_build(spark: SparkSession, feeds_dir: str, output_dir: str | None = None) -> DataFrame:
    """Raw feeds to the final layer; lists table_name, row_count, column_count as written."""
    target = build_star_schema(spark, feeds_dir, output_dir)
    return table_listing(spark, load_star_schema(spark, target))


def star_schema_load(spark: SparkSession, feeds_dir: str, output_dir: str | None = None) -> DataFrame:
    """Load the final layer with declared types and list what was loaded.

    A layer that was never built as a whole is built first. Otherwise a missing table fails the
    job with its name.
    """
    target = final_dir(spark, feeds_dir, output_dir)
    try:
        spark.read.parquet(f"{target}/{CONTENTS}")
    except AnalysisException:
        build_star_schema(spark, feeds_dir, output_dir)
    return table_listing(spark, load_star_schema(spark, target))


def clean_layer_export(spark: SparkSession, feeds_dir: str, output_dir: str | None = None,
                       fmt: str = "parquet") -> DataFrame:
    """Write the processed layer (clean feeds and three dimensions) and list it.

    ``fmt`` 'csv' writes headered CSV instead of Parquet.
    """
    target = f"{run_root(spark, feeds_dir, output_dir)}/processed"
    if fmt != "parquet":
        target = f"{target}_{fmt}"
    star = StarSchema(spark, feeds_dir)
    written = {}
    for name, df in star.clean_layer().items():
        write_table(df, f"{target}/{name}", CLEAN_LAYER[name], fmt)
        written[name] = read_table(spark, f"{target}/{name}", CLEAN_LAYER[name], name, fmt)
    return table_listing(spark, written)


def publish_tables(spark: SparkSession, final: str, database: str | None = None) -> dict[str, str]:
    """Register the six final tables in the catalog as external tables over the final layer.

    Earlier tables of the same names are dropped first (their files are not touched, and
    no data is copied), so publishing twice gives the same catalog. Names are qualified with
    the database (default: the current one), which leaves temporary views alone.
    """
    names, database = {}, database or spark.catalog.currentDatabase()
    for name in STAR_TABLE_NAMES:
        qualified = f"{database}.{name}"
        spark.sql(f"DROP TABLE IF EXISTS {qualified}")
        spark.catalog.createTable(qualified, path=f"{final}/{name}", source="parquet", schema=STAR_TABLES[name])
        names[name] = qualified
    return names


def catalog_publish(spark: SparkSession, feeds_dir: str, output_dir: str | None = None,
                    database: str | None = None) -> DataFrame:
    """Build the final layer and publish it as catalog tables; list table_name, row_count."""
    target = build_star_schema(spark, feeds_dir, output_dir)
    names = publish_tables(spark, target, database)
    return table_listing(spark, {n: spark.table(q) for n, q in names.items()}, with_columns=False)


def publish_views(star: StarSchema) -> None:
    """Expose the six (lazy) final tables as temporary views for ad hoc SQL."""
    for name, df in star.tables().items():
        df.createOrReplaceTempView(name)


DEFAULT_ADHOC_SQL = """
WITH trips AS (
  SELECT year, month_id, transport_mode, SUM(trip_count) AS trips
  FROM fact_trips GROUP BY year, month_id, transport_mode
), days AS (
  SELECT date_format(date, 'yyyy-MM') AS month_id, COUNT(DISTINCT date) AS weather_days
  FROM dim_weather GROUP BY date_format(date, 'yyyy-MM')
)
SELECT year, transport_mode, SUM(trips) AS total_trips, COALESCE(SUM(weather_days), 0) AS weather_days
FROM trips LEFT JOIN days USING (month_id)
GROUP BY year, transport_mode
ORDER BY year, transport_mode
"""


def adhoc_sql(spark: SparkSession, feeds_dir: str, query: str = DEFAULT_ADHOC_SQL) -> DataFrame:
    """Run a user's SQL (Spark dialect) over the star-schema tables published as views."""
    publish_views(StarSchema(spark, feeds_dir))
    return spark.sql(query)


def named_report_job(spark: SparkSession, feeds_dir: str, name: str = "monthly_demand_trend") -> DataFrame:
    """Run one of the thirteen named reports by name over the star schema."""
    return named_report(StarSchema(spark, feeds_dir).tables(), name)


def report_export(spark: SparkSession, feeds_dir: str, names: Sequence[str] | None = None,
                  output_dir: str | None = None) -> DataFrame:
    """Write all (or the listed) named reports from the written final layer; list report_name, row_count."""
    if names is not None:
        unknown = [n for n in names if n not in REPORTS]
        if unknown:
            raise ValueError(f"unknown report(s) {unknown}; valid reports are: {', '.join(REPORTS)}")
    target = build_star_schema(spark, feeds_dir, output_dir)
    tables = LoadedStar(spark, target).tables()
    reports_dir = f"{run_root(spark, feeds_dir, output_dir)}/reports"
    return export_reports(spark, tables, reports_dir, names)


def run_forecast_workflow(spark: SparkSession, feeds_dir: str, output_dir: str | None = None,
                          test_year: int = C.TEST_YEAR) -> ForecastRun:
    """Fit and score the three forecasts, write the model tables and return the run.

    The returned run keeps the shared encoder and both fitted models for the caller.
    """
    run = forecast_run(StarSchema(spark, feeds_dir).tables(), test_year)
    write_forecast_outputs(run, f"{run_root(spark, feeds_dir, output_dir)}/models")
    return run


def forecast_workflow(spark: SparkSession, feeds_dir: str, output_dir: str | None = None,
                      test_year: int = C.TEST_YEAR) -> DataFrame:
    """End-to-end demand forecast; returns the written model leaderboard, best RMSE first."""
    run_forecast_workflow(spark, feeds_dir, output_dir, test_year)
    models_dir = f"{run_root(spark, feeds_dir, output_dir)}/models"
    return read_table(spark, f"{models_dir}/model_metrics", MODEL_METRICS).orderBy("RMSE", "model")


def _model_tables(spark: SparkSession, models_dir: str) -> dict[str, DataFrame]:
    return {
        "forecast_results": read_table(spark, f"{models_dir}/forecast_results", FORECAST_RESULTS),
        "model_metrics": read_table(spark, f"{models_dir}/model_metrics", MODEL_METRICS),
        "feature_importance": read_table(spark, f"{models_dir}/feature_importance", FEATURE_IMPORTANCE),
    }


def table_profile(spark: SparkSession, feeds_dir: str, output_dir: str | None = None) -> DataFrame:
    """Profile the six final and the three forecast tables, and write the data quality dashboard table."""
    root = run_root(spark, feeds_dir, output_dir)
    tables = LoadedStar(spark, build_star_schema(spark, feeds_dir, output_dir)).tables()
    write_forecast_outputs(forecast_run(tables), f"{root}/models")
    profile = quality.table_profile({**tables, **_model_tables(spark, f"{root}/models")})
    return spark.read.parquet(write_table(profile, f"{root}/dashboard/table_profile"))


def dashboard_export(spark: SparkSession, feeds_dir: str, output_dir: str | None = None,
                     test_year: int = C.TEST_YEAR) -> DataFrame:
    """Write the seven dashboard tables and the three model tables; list table_name, row_count.

    The final layer is written first and the dashboard tables are built from it, so the
    facts are scanned from Parquet rather than re-cleaned for each table.
    """
    root = run_root(spark, feeds_dir, output_dir)
    final = build_star_schema(spark, feeds_dir, output_dir)
    tables = LoadedStar(spark, final).tables()
    run = forecast_run(tables, test_year)
    models_dir = f"{root}/models"
    write_forecast_outputs(run, models_dir)
    model_tables = _model_tables(spark, models_dir)
    dash = f"{root}/dashboard"
    outputs = {
        "demand_overview": demand.demand_overview(tables["fact_trips"]),
        "station_mart": stations.station_mart(
            tables["fact_station_flow"],
            counted_locations(tables["fact_station_flow"], stations.station_locations(tables["dim_station"])),
        ),
        "forecast_mart": forecast.forecast_mart(model_tables["forecast_results"]),
        "model_leaderboard": model_tables["model_metrics"].orderBy("RMSE", "model"),
        "feature_importance": model_tables["feature_importance"],
        "table_profile": quality.table_profile({**tables, **model_tables}),
        "data_coverage": quality.data_coverage(
            tables["fact_trips"], tables["fact_station_flow"], tables["dim_weather"], tables["dim_date"]
        ),
    }
    written = {}
    for name, df in outputs.items():
        written[name] = spark.read.parquet(write_table(df, f"{dash}/{name}"))
    written["forecast_results"] = model_tables["forecast_results"]
    written["model_metrics"] = model_tables["model_metrics"]
    return table_listing(spark, written, with_columns=False)
