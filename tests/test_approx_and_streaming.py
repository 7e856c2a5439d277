"""Approximate profiles against exact answers, and streaming totals against the batch jobs."""

from __future__ import annotations

import os
import shutil

import numpy as np
import pytest
from pyspark.sql import functions as F

from transitlens.plans import jobs
from transitlens.plans.star import StarSchema
from transitlens.streaming import totals

from table_folders import feeds_dir


def test_quartiles_within_sketch_rank_error(spark):
    folder = feeds_dir("odd")
    approx = {r.year: r for r in jobs.station_flow_quartiles_approx(spark, folder).collect()}
    flows = StarSchema(spark, folder).fact_station_flow.select("year", "total_flow").toPandas()
    assert set(approx) == set(flows["year"].dropna().astype(int)) | (
        {None} if flows["year"].isna().any() else set())
    for year, g in flows.groupby("year"):
        v = np.sort(g["total_flow"].dropna().to_numpy())
        row = approx[int(year)]
        assert row.row_count == len(g)
        for q, got in ((0.25, row.p25_total_flow), (0.5, row.p50_total_flow), (0.75, row.p75_total_flow)):
            # the sketch returns a value whose rank is within n / accuracy of the target rank
            lo = np.searchsorted(v, got, side="left")
            hi = np.searchsorted(v, got, side="right")
            target = q * len(v)
            slack = len(v) / 10000 + 1
            assert lo - slack <= target <= hi + slack


def test_approx_cardinality_close_to_exact(spark):
    folder = feeds_dir("odd")
    approx = {r.year: r for r in jobs.approx_station_cardinality(spark, folder).collect()}
    exact = (StarSchema(spark, folder).fact_station_flow.groupBy("year")
             .agg(F.countDistinct("station_id").alias("n"), F.count(F.lit(1)).alias("rows")).collect())
    for r in exact:
        got = approx[r.year]
        assert got.row_count == r.rows
        assert abs(got.approx_distinct_stations - r.n) <= max(2, 0.04 * r.n)


def _rows(df):
    rows = [tuple(round(v, 6) if isinstance(v, float) else v for v in r) for r in df.collect()]
    return sorted(rows, key=lambda r: tuple((v is None, v if v is not None else 0) for v in r))


def test_stream_totals_match_batch_and_rerun(spark, tmp_path):
    folder = feeds_dir("odd")
    out = str(tmp_path / "out")
    streamed = totals.station_flow_stream_totals(spark, folder, output_dir=out)
    batch = (StarSchema(spark, folder).clean_station_counts.groupBy("year", "station_id")
             .agg(F.sum("total_entries").alias("total_entries"), F.sum("total_exits").alias("total_exits"),
                  F.sum("total_flow").alias("total_flow"), F.count(F.lit(1)).alias("row_count")))
    assert _rows(streamed) == _rows(batch.select(*streamed.columns))
    again = totals.station_flow_stream_totals(spark, folder, output_dir=out)
    assert _rows(again) == _rows(streamed)


def test_monthly_stream_picks_up_appended_files(spark, tmp_path):
    source = feeds_dir("sf0.001")
    feeds = tmp_path / "feeds"
    (feeds / "trip_counts.parquet").mkdir(parents=True)
    shutil.copy(os.path.join(source, "trip_counts.parquet"), feeds / "trip_counts.parquet" / "part-0.parquet")
    out = str(tmp_path / "out")
    first = {(r.year, r.month): r.total_trips for r in totals.monthly_demand_stream(spark, str(feeds), out).collect()}
    shutil.copy(os.path.join(source, "trip_counts.parquet"), feeds / "trip_counts.parquet" / "part-1.parquet")
    second = {(r.year, r.month): r.total_trips for r in totals.monthly_demand_stream(spark, str(feeds), out).collect()}
    assert set(first) == set(second)
    for k, v in first.items():
        assert second[k] == pytest.approx(2 * v)
    batch = {(r.year, r.month): r.total_trips for r in jobs.monthly_demand_trend(spark, source).collect()}
    assert first.keys() == batch.keys()
    assert all(first[k] == pytest.approx(batch[k]) for k in batch)
