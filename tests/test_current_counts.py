"""The current gate counts: order of arrival, restarts, late rows, other headers and anomalies."""

from __future__ import annotations

import datetime as dt
import os
import statistics
from functools import reduce

import pytest
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from transitlens.operators import gate_counts
from transitlens.plans import jobs
from transitlens.plans.star import StarSchema
from transitlens.streaming import current_counts, totals

from table_folders import feeds_dir


def rows_of(df):
    return sorted(map(tuple, df.collect()), key=str)


def append(df, folder, name, part):
    df.coalesce(1).write.mode("append").parquet(os.path.join(folder, f"{name}.parquet"))


def test_any_order_of_arrival_gives_the_same_table(spark, tmp_path):
    raw = spark.read.parquet(f"{feeds_dir('odd')}/gate_counts.parquet")
    want = rows_of(StarSchema(spark, feeds_dir("odd")).current_gate_counts)
    parts = [raw.where(F.pmod(F.xxhash64("station", "gate", "loaded_at"), F.lit(3)) == i) for i in range(3)]
    results = []
    for n, order in enumerate(((0, 1, 2), (2, 0, 1))):
        feeds, out = str(tmp_path / f"feeds{n}"), str(tmp_path / f"out{n}")
        for i in order:
            append(parts[i], feeds, "gate_counts", i)
            table = current_counts.current_gate_counts(spark, feeds, out)
        results.append(rows_of(table))
        assert rows_of(current_counts.current_gate_counts(spark, feeds, out)) == results[-1]
        left_out = spark.read.parquet(f"{out}/streams/unmatched_gate_counts")
        deliveries = gate_counts.deliveries(raw)
        assert left_out.count() == gate_counts.unmatched(deliveries).count() > 0
        assert table.agg(F.sum("delivery_count")).first()[0] + left_out.count() == deliveries.count()
    assert results[0] == results[1] == want


def test_a_batch_stopped_half_way_is_merged_once(spark, tmp_path, monkeypatch):
    folder, out = feeds_dir("odd"), str(tmp_path / "out")
    merge = current_counts.merge_changes

    def stopped(changed, batch_id, table):
        merge(changed, batch_id, table)
        raise RuntimeError("stopped before the batch was noted as done")

    monkeypatch.setattr(current_counts, "merge_changes", stopped)
    with pytest.raises(Exception, match="stopped before"):
        current_counts.current_gate_counts(spark, folder, out)
    monkeypatch.setattr(current_counts, "merge_changes", merge)
    got = current_counts.current_gate_counts(spark, folder, out)
    assert rows_of(got) == rows_of(StarSchema(spark, folder).current_gate_counts)


def test_a_finished_copy_is_put_in_place_again(spark, tmp_path):
    table = str(tmp_path / "table")
    current = StarSchema(spark, feeds_dir("odd")).current_gate_counts
    current.limit(0).write.parquet(table)
    current.where("month <= 6").write.partitionBy("year", "month").parquet(f"{table}_pending/7")
    current_counts.merge_changes(current.limit(0), 7, table)
    assert rows_of(current_counts._read(spark, table)) == rows_of(current.where("month <= 6"))


def test_a_merged_batch_is_not_counted_again(spark, tmp_path):
    table = str(tmp_path / "table")
    rows = gate_counts.deliveries(spark.read.parquet(f"{feeds_dir('odd')}/gate_counts.parquet"))
    changes = gate_counts.current_counts(rows)
    changes.limit(0).write.parquet(table)
    totals_of = lambda: current_counts._read(spark, table).agg(F.count("*"), F.sum("delivery_count")).first()
    for batch_id, times in ((0, 1), (0, 1), (1, 2)):
        current_counts.merge_changes(changes, batch_id, table)
        assert tuple(totals_of()) == (changes.count(), times * gate_counts.matched(rows).count())


def test_a_first_batch_goes_straight_into_the_table(spark, tmp_path, monkeypatch):
    table = str(tmp_path / "table")
    rows = gate_counts.deliveries(spark.read.parquet(f"{feeds_dir('odd')}/gate_counts.parquet"))
    changes = gate_counts.current_counts(rows)
    changes.limit(0).write.parquet(table)
    note = current_counts._note

    def stopped(spark, path):
        if path.endswith("_merged"):
            raise RuntimeError("stopped before the batch was noted as merged")
        note(spark, path)

    monkeypatch.setattr(current_counts, "_note", stopped)
    with pytest.raises(RuntimeError, match="stopped before"):
        current_counts.merge_changes(changes, 0, table)
    assert [f for f in os.listdir(f"{table}_pending") if not f.startswith(".")] == ["0_begun"]  # no copy aside
    monkeypatch.setattr(current_counts, "_note", note)
    current_counts.merge_changes(changes, 0, table)
    got = current_counts._read(spark, table).agg(F.count("*"), F.sum("delivery_count")).first()
    assert tuple(got) == (changes.count(), gate_counts.matched(rows).count())


def test_only_rows_without_a_part_of_the_key_are_set_aside(spark):
    raw = spark.read.parquet(f"{feeds_dir('odd')}/gate_counts.parquet").where("year = '2022'").limit(1)
    part = {"month": ["13", None], "station": [None, "", " Station ", "-"], "gate": [None, ""], "day_type": [None, " "]}
    variants = [raw.withColumn(c, F.lit(v).cast("string")) for c, values in part.items() for v in values]
    rows = gate_counts.deliveries(reduce(DataFrame.unionByName, variants))
    missing = lambda r: any(r[c] is None for c in gate_counts.COUNT_KEY)
    assert [missing(r) for r in gate_counts.unmatched(rows).collect()] == [True] * 5
    assert [missing(r) for r in gate_counts.matched(rows).collect()] == [False] * 5


def test_streams_read_feeds_under_other_headers(spark, tmp_path):
    feeds = str(tmp_path / "feeds")
    for name in ("trip_counts", "gate_counts"):
        raw = spark.read.parquet(f"{feeds_dir('odd')}/{name}.parquet")
        raw.toDF(*[c.replace("_", " ").title() + " " for c in raw.columns]).write.parquet(f"{feeds}/{name}.parquet")
    trend = totals.monthly_demand_stream(spark, feeds, str(tmp_path / "a"))
    assert rows_of(trend) == rows_of(jobs.monthly_demand_trend(spark, feeds_dir("odd")))
    current = current_counts.current_gate_counts(spark, feeds, str(tmp_path / "b"))
    assert current.count() == StarSchema(spark, feeds_dir("odd")).current_gate_counts.count()
    spark.read.parquet(f"{feeds}/trip_counts.parquet").drop("Trip ").write.parquet(str(tmp_path / "less/trip_counts.parquet"))
    with pytest.raises(ValueError, match="no column trip"):
        totals.monthly_demand_stream(spark, str(tmp_path / "less"), str(tmp_path / "c"))


def test_anomalies_look_back_only(spark):
    months = [dt.date(2020 + i // 12, i % 12 + 1, 1) for i in range(30)]
    flows = {"steady": [5.0] * 20 + [6.0] + [5.0] * 9, "busy": [100.0 + i % 5 for i in range(25)] + [900.0] + [100.0] * 4,
             "new": [1.0] * 11}
    rows = [(s, m, f) for s, values in flows.items() for m, f in zip(months, values)]
    table = spark.createDataFrame(rows, "station_id string, year_month date, flow double")
    got = {(r.station_id, r.year_month): r for r in gate_counts.station_flow_anomalies(table).collect()}
    want = {}
    for station, values in flows.items():
        for i in range(12, len(values)):
            past = values[i - 12:i]
            mean, spread = statistics.mean(past), statistics.stdev(past)
            if abs(values[i] - mean) > 3 * spread:
                want[station, months[i]] = None if spread == 0 else (values[i] - mean) / spread
    assert set(got) == set(want) and ("steady", months[20]) in want and ("busy", months[25]) in want
    for key, deviation in want.items():
        assert got[key].deviation == (deviation if deviation is None else pytest.approx(deviation))
    cut = table.where(F.col("year_month") <= F.lit(months[26]))
    early = {(r.station_id, r.year_month) for r in gate_counts.station_flow_anomalies(cut).collect()}
    assert early == {k for k in want if k[1] <= months[26]}
