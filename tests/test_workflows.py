"""Jobs that write layers: exact round trips, catalog publishing, ad hoc SQL and report export."""

from __future__ import annotations

import os
from collections import Counter

import pytest
from pyspark.sql import functions as F

from transitlens import config as C
from transitlens.operators import demand, stations
from transitlens.plans import refresh, workflows
from transitlens.plans.reports import REPORT_NAMES, named_report
from transitlens.plans.star import LoadedStar, StarSchema, counted_locations
from transitlens.schemas import STAR_TABLES
from transitlens.sources import layers

from table_folders import feeds_dir


def _multiset(df):
    return df.groupBy(*df.columns).count()


def test_final_layer_round_trip_is_exact(spark, out_dir):
    folder = feeds_dir("odd")
    final = workflows.build_star_schema(spark, folder, out_dir)
    loaded = LoadedStar(spark, final).tables()
    built = StarSchema(spark, folder).tables()
    assert set(loaded) == set(STAR_TABLES)
    for name, df in built.items():
        got = loaded[name]
        assert got.schema == STAR_TABLES[name], name
        assert _multiset(got).exceptAll(_multiset(df.select(*got.columns))).isEmpty(), name
        assert _multiset(df.select(*got.columns)).exceptAll(_multiset(got)).isEmpty(), name


def test_rebuild_replaces_rather_than_appends(spark, out_dir):
    folder = feeds_dir("sf0.001")
    first = {r.table_name: r.row_count for r in workflows.star_schema_build(spark, folder, out_dir).collect()}
    second = {r.table_name: r.row_count for r in workflows.star_schema_build(spark, folder, out_dir).collect()}
    assert first == second


def test_catalog_publish_twice_and_query(spark, out_dir):
    folder = feeds_dir("sf0.001")
    a = {r.table_name: r.row_count for r in workflows.catalog_publish(spark, folder, out_dir).collect()}
    b = {r.table_name: r.row_count for r in workflows.catalog_publish(spark, folder, out_dir).collect()}
    assert a == b and set(a) == set(STAR_TABLES)
    assert spark.table("fact_trips").count() == a["fact_trips"]


def test_adhoc_sql_over_star_views(spark):
    folder = feeds_dir("odd")
    got = workflows.adhoc_sql(spark, folder, "SELECT card_type, SUM(trip_count) AS t FROM fact_trips GROUP BY card_type")
    want = StarSchema(spark, folder).fact_trips.groupBy("card_type").agg(F.sum("trip_count").alias("t"))
    assert sorted(got.collect(), key=str) == sorted(want.collect(), key=str)
    default = workflows.adhoc_sql(spark, folder)
    assert default.columns == ["year", "transport_mode", "total_trips", "weather_days"]


def test_named_report_rejects_unknown_names(spark):
    with pytest.raises(ValueError, match="monthly_demand_trend"):
        named_report(StarSchema(spark, feeds_dir("sf0.001")).tables(), "no_such_report")
    with pytest.raises(ValueError, match="unknown report"):
        workflows.report_export(spark, feeds_dir("sf0.001"), ["no_such_report"])


def test_report_export_writes_each_report(spark, out_dir):
    folder = feeds_dir("sf0.001")
    names = ["yearly_mode_demand", "top_station_flow", "data_quality_summary"]
    listing = {r.report_name: r.row_count for r in workflows.report_export(spark, folder, names, out_dir).collect()}
    assert set(listing) == set(names)
    tables = StarSchema(spark, folder).tables()
    for n in names:
        assert listing[n] == named_report(tables, n).count()
    everything = workflows.report_export(spark, folder, None, out_dir)
    assert {r.report_name for r in everything.collect()} == set(REPORT_NAMES)
    assert len(REPORT_NAMES) == 13


def test_csv_final_layer_round_trip(spark, out_dir):
    folder = feeds_dir("odd")
    from transitlens.sources.layers import load_star_schema

    csv_dir = workflows.build_star_schema(spark, folder, out_dir, fmt="csv")
    parquet_dir = workflows.build_star_schema(spark, folder, out_dir)
    as_csv = load_star_schema(spark, csv_dir, "csv")
    as_parquet = load_star_schema(spark, parquet_dir)
    for name in STAR_TABLES:
        a, b = _multiset(as_csv[name]), _multiset(as_parquet[name])
        assert a.exceptAll(b).isEmpty() and b.exceptAll(a).isEmpty(), name
    listing = {r.table_name: r.row_count for r in workflows.clean_layer_export(spark, folder, out_dir, "csv").collect()}
    built = StarSchema(spark, folder).clean_layer()
    assert listing == {n: df.count() for n, df in built.items()}


def test_ordered_preview_head_and_tail(spark):
    from transitlens.operators.quality import ordered_preview

    rows = [(i % 7, None if i % 5 == 0 else float(i)) for i in range(40)] + [(3, 3.0)] * 2
    df = spark.createDataFrame(rows, "k int, v double").repartition(4)
    want = sorted(rows, key=lambda r: (r[0], r[1] is None, r[1] or 0))
    for n in (6, 100):
        got = [tuple(r) for r in ordered_preview(df, ["k", "v"], n).collect()]
        parts = {"first": want[:n], "last": want[-n:]}
        assert got == [(part, i, *row) for part, part_rows in parts.items() for i, row in enumerate(part_rows, 1)]


def test_refresh_brings_all_four_tables_up_to_date(spark, tmp_path, monkeypatch):
    folder, out = feeds_dir("odd"), str(tmp_path / "made")
    star = StarSchema(spark, folder)
    tables = {"fact_trips": star.fact_trips, "fact_station_flow": star.fact_station_flow,
              "demand_overview": demand.demand_overview(star.fact_trips),
              "station_mart": stations.station_mart(star.fact_station_flow, stations.station_locations(star.dim_station))}

    def same():
        for name, want in tables.items():
            got = spark.read.parquet(f"{out}/refreshed/{name}").select(want.columns)
            # Sums of doubles depend on their order in the last digits.
            shown = lambda df: df.select(*[F.round(c, 6).alias(c) if t == "double" else F.col(c) for c, t in df.dtypes])
            if not (_multiset(shown(got)).exceptAll(_multiset(shown(want))).isEmpty() and got.count() == want.count()):
                return False
        return True

    # Stopped before the second fact: the next run finishes the work.
    mart = refresh.stations.station_mart
    monkeypatch.setattr(refresh.stations, "station_mart", lambda *_: 1 / 0)
    with pytest.raises(ZeroDivisionError):
        refresh.dashboard_refresh(spark, folder, output_dir=out)
    monkeypatch.setattr(refresh.stations, "station_mart", mart)
    first = refresh.dashboard_refresh(spark, folder, output_dir=out).collect()
    assert same()
    untouched = os.path.getmtime(f"{out}/refreshed/fact_trips/period=2020-02")
    assert "2020-02" not in {r.period for r in first}
    assert refresh.dashboard_refresh(spark, folder, output_dir=out).collect() == first and same()
    assert os.path.getmtime(f"{out}/refreshed/fact_trips/period=2020-02") == untouched


def test_first_refresh_writes_every_row_once(spark, tmp_path, monkeypatch):
    folder, out = str(tmp_path / "feeds"), str(tmp_path / "made")
    for name in ("trip_counts", "gate_counts", "gtfs_stops"):
        feed = spark.read.parquet(f"{feeds_dir('odd')}/{name}.parquet")
        if "loaded_at" in feed.columns:  # rows without a load time belong to the last run
            feed = feed.withColumn("loaded_at", F.when(F.crc32(F.to_json(F.struct("*"))) % 5 > 0, F.col("loaded_at")))
        feed.write.parquet(f"{folder}/{name}.parquet")
    star, write, written = StarSchema(spark, folder), refresh._write, Counter()

    def counting(rows, period, path, *how, **where):
        written[os.path.basename(path)] += rows.count()
        write(rows, period, path, *how, **where)

    monkeypatch.setattr(refresh, "_write", counting)
    changes = refresh.dashboard_refresh(spark, folder, output_dir=out).collect()
    trips, flow = star.fact_trips.count(), star.fact_station_flow.count()
    assert (written["fact_trips"], written["fact_station_flow"], written["station_mart"]) == (trips, flow, flow)
    late = star.trip_deliveries.where(F.col("loaded_at") >= F.lit(C.DELIVERY_START)).count()
    assert sum(r.rows_after - r.rows_before for r in changes if r.table_name == "fact_trips") == late > 0

    # Stopped after the delivery was appended to the fact: the next run adds nothing twice.
    def stopped(rows, period, path, mode="overwrite", replaced="static"):
        write(rows, period, path, mode, replaced)
        if mode == "append":
            raise RuntimeError("stopped")

    again = str(tmp_path / "again")
    monkeypatch.setattr(refresh, "_write", stopped)
    with pytest.raises(RuntimeError, match="stopped"):
        refresh.dashboard_refresh(spark, folder, output_dir=again)
    monkeypatch.setattr(refresh, "_write", write)
    shown = lambda rows: sorted((r.table_name, r.period, r.rows_before, r.rows_after, round(r.total_after, 3)) for r in rows)
    assert shown(refresh.dashboard_refresh(spark, folder, output_dir=again).collect()) == shown(changes)
    assert spark.read.parquet(f"{again}/refreshed/fact_trips").count() == trips


def test_partitioned_writes_and_locations_need_no_sort(spark, tmp_path):
    spark.sql(f"create table flow_by_year (station_id string, year int) using parquet partitioned by (year) location '{tmp_path}/t'")
    insert = "explain insert overwrite flow_by_year select concat('s', id % 9), cast(id % 5 as int) from range(100)"
    with layers.unsorted_partitions(spark):
        assert "Sort" not in spark.sql(insert).first()[0]
        spark.sql(insert.removeprefix("explain "))
    assert "Sort" in spark.sql(insert).first()[0]
    flow = spark.table("flow_by_year").withColumn("bottleneck_score", F.lit(0.5))
    places = spark.range(50).selectExpr("concat('s', id + 3) station_id", "id + 0D stop_lat", "0D stop_lon", "'North' region")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        mart = stations.station_mart(flow, counted_locations(flow, places))
        plan, rows = mart._jdf.queryExecution().executedPlan().toString(), mart.collect()
    finally:
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")
        spark.sql("drop table flow_by_year")
    assert "BroadcastHashJoin" in plan and "Sort" not in plan and "hashpartitioning" not in plan
    assert len(rows) == 100 and {(r.station_id, r.stop_lat) for r in rows} == {(f"s{i}", i - 3.0 if i >= 3 else None) for i in range(9)}


def test_load_names_a_missing_table(spark, tmp_path):
    folder = feeds_dir("sf0.001")
    out = str(tmp_path / "made")
    first = workflows.star_schema_load(spark, folder, out).collect()
    kept = spark.read.parquet(f"{out}/final/dim_route").limit(3).collect()
    spark.createDataFrame(kept, STAR_TABLES["dim_route"]).write.mode("overwrite").parquet(f"{out}/final/dim_route")
    again = {r.table_name: r.row_count for r in workflows.star_schema_load(spark, folder, out).collect()}
    assert again == {r.table_name: 3 if r.table_name == "dim_route" else r.row_count for r in first}
    os.rename(f"{out}/final/dim_date", f"{out}/dim_date")
    with pytest.raises(FileNotFoundError, match="dim_date"):
        workflows.star_schema_load(spark, folder, out)
