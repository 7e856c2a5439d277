"""Stop searches, revisions, rejects, profile clusters and the new forecasts, held against their own rules."""

from __future__ import annotations

import datetime as dt
import itertools
import math
import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from transitlens.operators import profile_clusters, rejects, revisions, stop_search
from transitlens.plans import forecasting, jobs
from transitlens.plans.forecasting import cut_lineage
from transitlens.plans.star import StarSchema

from table_folders import feeds_dir


def edit_distance(a: str, b: str) -> int:
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        last, row[0] = row[0], i
        for j, y in enumerate(b, 1):
            last, row[j] = row[j], min(row[j] + 1, row[j - 1] + 1, last + (x != y))
    return row[-1]


def test_nearest_names_equal_brute_force(spark):
    pick = random.Random(6)
    word = lambda letters, longest: "".join(pick.choice(letters) for _ in range(pick.randrange(longest)))
    known = [word("ab_", 14) for _ in range(150)] + [word("abcdefgh", 40) for _ in range(40)] + [""]
    names = [word("ab_", 16) for _ in range(60)] + [k[:3] + "x" + k[4:] + "yz" for k in known[150:170]] + ["q" * 70]
    frame = lambda values, name: spark.createDataFrame([(v,) for v in values] + [(None,)], f"{name} string")
    got = stop_search.nearest_names(frame(names, "name"), frame(known, "known"), cut_lineage)
    want = set()
    for name in names:
        distances = {k: edit_distance(name, k) for k in known}
        least = min(distances.values())
        want |= {(name, k, least) for k, d in distances.items() if d == least}
    rows = [tuple(r) for r in got.collect()]
    assert len(rows) == len(set(rows)) and set(rows) == want
    assert stop_search.nearest_names(frame(names, "name"), frame([], "known"), cut_lineage).count() == 0


def test_interchanges_equal_all_pairs(spark):
    pick = random.Random(7)
    place = lambda: (-33.9 + pick.uniform(-0.02, 0.02), 151.2 + pick.uniform(-0.02, 0.02))
    crowd = place()
    rows = [(str(i), f"S{i % 9}", *(crowd if i % 7 == 0 else place()), "1" if i % 5 == 0 else pick.choice([None, "0"]),
             "7" if i % 11 == 0 else None) for i in range(600)]
    stops = spark.createDataFrame(rows, "station_id_gtfs string, station_name string, stop_lat double, stop_lon double, "
                                        "location_type string, parent_station string")
    found = stop_search.station_interchanges(stops)
    plan = found._jdf.queryExecution().executedPlan().toString()
    assert "NestedLoop" not in plan and "Cartesian" not in plan

    def metres(a, b):
        (lat, lon), (other_lat, other_lon) = (map(math.radians, x) for x in (a, b))
        chord = (math.sin((lat - other_lat) / 2) ** 2
                 + math.cos(lat) * math.cos(other_lat) * math.sin((lon - other_lon) / 2) ** 2)
        return 2 * 6_371_000 * math.asin(math.sqrt(chord))

    got = {r.stop_id: r for r in found.collect()}
    street = [r[2:4] for r in rows if r[4] != "1" and r[5] is None]
    assert set(got) == {r[0] for r in rows if r[4] == "1"}
    for row in (r for r in rows if r[4] == "1"):
        near = [d for d in (metres(row[2:4], s) for s in street) if d <= 400]
        assert got[row[0]].nearby_stops == len(near)
        assert got[row[0]].nearest_stop_m == (pytest.approx(min(near), abs=1e-6) if near else None)


def test_repeated_rows_change_only_the_delivered_trips(spark):
    deliveries = StarSchema(spark, feeds_dir("odd")).trip_deliveries
    once = {r.year_month: r for r in revisions.demand_revisions(deliveries).collect()}
    more = deliveries.unionByName(deliveries.where("line is not null and month % 2 = 0"))
    for row in revisions.demand_revisions(more).collect():
        before = once[row.year_month].asDict()
        changed = {k for k, v in row.asDict().items() if v != before[k]}
        assert changed <= {"delivered_trips"} and (bool(changed) == (row.year_month.month % 2 == 0))


def test_operators_keep_the_yearly_total(spark):
    folder = feeds_dir("odd")
    star = StarSchema(spark, folder)
    routes = star.feed("gtfs_routes")
    versions = routes.unionByName(routes.withColumn("route_long_name", F.lit("a revised version")))
    got = revisions.operator_demand(star.trip_deliveries, versions).groupBy("year").agg(F.sum("total_trips").alias("t"))
    want = {r[0]: r[-1] for r in jobs.yearly_demand(spark, folder).collect()}
    assert {r.year: pytest.approx(r.t) for r in got.collect()} == want


def test_rejected_and_cleaned_rows_add_up(spark):
    folder = feeds_dir("odd")
    star = StarSchema(spark, folder)
    summary = {}
    for r in jobs.cleaning_rejects(spark, folder).collect():
        summary[r.feed] = summary.get(r.feed, 0) + r.rejected_rows
    for feed, cleaned in (("trip_counts", star.clean_trips), ("gate_counts", star.clean_station_counts), ("gtfs_stops", star.typed_stops)):
        assert star.feed(feed).count() == cleaned.count() + summary.get(feed, 0)
    one = rejects.rejected_rows(star.feed("trip_counts"), "trip_counts").where("reason = 'unreadable'").first()
    assert set(one["row"]) == set(star.feed("trip_counts").columns)


def test_no_station_is_nearer_to_another_cluster(spark):
    profiles = profile_clusters.station_profiles(StarSchema(spark, feeds_dir("sf0.01")).clean_station_counts)
    rows = profile_clusters.cluster_profiles(cut_lineage(profiles)).collect()
    groups = {}
    for r in rows:
        assert sum(r.profile) == pytest.approx(1)
        groups.setdefault(r.cluster, []).append(r.profile)
    assert set(groups) == set(range(4)) and len(rows) == profiles.count()
    centres = {c: np.mean(members, axis=0) for c, members in groups.items()}
    for r in rows:
        own = math.dist(r.profile, centres[r.cluster])
        assert all(own - math.dist(r.profile, other) <= 0.01 for other in centres.values())


@pytest.mark.parametrize("different", [1, 3, 4, 5])
def test_few_profiles_give_as_many_clusters(spark, different):
    rows = [(f"s{i}", [1.0 if i % different == j else 0.0 for j in range(8)]) for i in range(4 * different)]
    table = spark.createDataFrame(rows, "station_id string, profile array<double>")
    clusters = profile_clusters.cluster_profiles(table).collect()
    assert len({r.cluster for r in clusters}) == min(4, different)
    assert profile_clusters.cluster_profiles(table.limit(0)).count() == 0


def trips_and_weather(spark, months):
    """Made-up trips of three modes, one of which ends early, and daily weather."""
    days = [dt.date(2022, 1, 1) + dt.timedelta(i) for i in range(31 * months)]
    month_starts = sorted({d.replace(day=1) for d in days})[:months]
    trips = [(m, m.year, m.month, m.strftime("%B"), mode, 1000.0 + 10 * i + 7 * m.month)
             for i, m in enumerate(month_starts) for mode in ("Bus", "Train", "Tram") if mode != "Tram" or i < months - 1]
    weather = [(d, float(d.day % 4), 20.0 + d.month, 10.0 + d.day % 3, d.day % 4 > 0) for d in days]
    return (spark.createDataFrame(trips, "year_month date, year int, month int, month_name string, transport_mode string, trip_count double"),
            spark.createDataFrame(weather, "date date, rainfall_mm double, max_temp double, min_temp double, is_rainy boolean"), month_starts)


def test_next_month_follows_the_latest(spark):
    trips, weather, months = trips_and_weather(spark, 24)
    got = {r.transport_mode: r for r in forecasting.next_month_forecast(trips, weather).collect()}
    assert set(got) == {"Bus", "Train"} and {r.year_month for r in got.values()} == {dt.date(2024, 1, 1)}
    last = 1000.0 + 10 * 23 + 7 * 12
    assert all(r.baseline_prediction == last and 1000 < r.random_forest_prediction <= last for r in got.values())
    with pytest.raises(ValueError, match="lack weather"):
        forecasting.next_month_forecast(trips, weather.where("year(date) = 2022"))
    with pytest.raises(ValueError, match="no forecast rows"):
        forecasting.next_month_forecast(trips.limit(0), weather)


def test_backtest_never_looks_ahead(spark):
    trips, weather, months = trips_and_weather(spark, 15)
    got = {(r.year_month, r.transport_mode): r for r in forecasting.forecast_backtest(trips, weather, 2023).collect()}
    # The autumn of 2022 only warms the series up, so no model knows the season of March.
    assert {m for m, _ in got} == {dt.date(2023, 1, 1), dt.date(2023, 2, 1)}
    later = F.col("year_month") >= F.lit(dt.date(2023, 2, 1))
    changed = trips.withColumn("trip_count", F.when(later, 5.0).otherwise(F.col("trip_count")))
    for r in forecasting.forecast_backtest(changed, weather, 2023).collect():
        before = got[r.year_month, r.transport_mode]
        assert r[3:] == before[3:] and (r.actual_demand == before.actual_demand) == (r.year_month.month < 2)
    with pytest.raises(ValueError, match="can be tested"):
        forecasting.forecast_backtest(trips, weather, 2030)


def test_station_forecast_scores_every_test_row(spark):
    folder = feeds_dir("sf0.001")
    rows = jobs.station_flow_forecast(spark, folder).toPandas()
    flow = jobs.gate_counts.monthly_station_flow(StarSchema(spark, folder).current_gate_counts).toPandas()
    flow = flow.sort_values("year_month")
    history = {s: list(zip(g["year_month"], g["flow"])) for s, g in flow.groupby("station_id")}
    want = {(s, m): (v, h[i - 1][1]) for s, h in history.items() for i, (m, v) in enumerate(h) if i >= 6 and m.year == 2025}
    got = {(r.station_id, r.year_month): (r.actual_flow, r.baseline_prediction) for r in rows.itertuples()}
    assert got == want and rows.notna().all().all()
    learned = list(itertools.chain.from_iterable([v for m, v in h[6:] if m.year < 2025] for h in history.values()))
    assert rows["random_forest_prediction"].between(min(learned), max(learned)).all()
