"""Stations, map tiles, refunds, coverage, and trips compared in time, against plain versions."""

import math
from bisect import bisect_left
from collections import Counter, defaultdict
from datetime import datetime, time, timedelta
from statistics import median

import pytest
from pyspark.sql import functions as F

from tripmart import schemas
from tripmart.jobs import pipeline
from tripmart.plans import overview, traffic
from tripmart.plans.inputs import load
from tripmart.sources import raw


def test_stations_against_a_plain_version(spark, small):
    i, ends = load(spark, small), defaultdict(list)
    for r in i.bike.collect():
        ends[r.start_station_id].append((r.start_station_name, r.start_lat, r.start_lng, r.started_at))
        ends[r.end_station_id].append((r.end_station_name, r.end_lat, r.end_lng, r.ended_at))
    got = {r.station_id: r for r in overview.station_dimension(spark, small).collect()}
    assert got.keys() == ends.keys() - {None}
    for key, r in got.items():
        names = Counter(e[0] for e in ends[key] if e[0] is not None)
        lats = [e[1] for e in ends[key] if e[1] is not None]
        assert (r.station_name, r.names, r.endpoints) == (min(names, key=lambda n: (-names[n], n), default=None), len(names), len(ends[key]))
        assert r.lat == pytest.approx(median(lats)) and r.last_date == max(e[3] for e in ends[key]).date()


def test_tiles_against_the_formula(spark, small):
    expected = Counter()
    for r in raw.read_bike_trips(spark, small).collect():
        for role, lng, lat in (("start", r.start_lng, r.start_lat), ("end", r.end_lng, r.end_lat)):
            if lng is not None and lat is not None and not math.isnan(lng + lat):
                y = (1 - math.log(math.tan(math.radians(lat)) + 1 / math.cos(math.radians(lat))) / math.pi) / 2
                expected.update((role, z, math.floor(2**z * (lng + 180) / 360), math.floor(2**z * y)) for z in (0, 7, 16))
    got = {tuple(r)[:4]: r.trips for r in overview.trip_map_tiles(spark, small).where("zoom in (0, 7, 16)").collect()}
    assert got == expected


def test_refunds_cancel_their_charges(spark, small):
    taxi = raw.read_taxi_trips(spark, small).select(*schemas.RAW_TAXI.names)
    charge = taxi.where("total_amount > 0 and congestion_surcharge is null").limit(1)
    refund = charge.withColumns({c: -F.col(c) for c in schemas.TAXI_MONEY})

    def left(charges, refunds):
        rows = charge.limit(0)
        for _ in range(charges):
            rows = rows.unionByName(charge)
        for _ in range(refunds):
            rows = rows.unionByName(refund)
        return Counter((r.total_amount > 0, r.open_refund) for r in overview.net_of_refunds(rows).collect())

    assert left(3, 1) == {(True, False): 2}
    assert left(1, 3) == {(False, True): 2}
    assert left(2, 2) == {}


def test_coverage_adds_up_to_the_fact(spark, small):
    got = overview.trip_fact_coverage(spark, small).collect()
    fact, i = pipeline.build_mart(spark, small), load(spark, small)
    for mode, table in (("bike", i.raw_bike), ("taxi", i.raw_taxi)):
        assert sum(r.trips for r in got if r["mode"] == mode) == table.count()
    paired = {r.zone: r.trips for r in got if r["mode"] == "taxi" and r.outcome == "paired"}
    assert paired == {r[0]: r[1] for r in fact.groupBy("start_locationID").agg(F.countDistinct("yellowtaxi_trip_id")).collect()}


def test_nearest_taxi_against_a_search(spark, small):
    i, taxis, expected = load(spark, small), defaultdict(lambda: defaultdict(list)), Counter()
    for r in i.taxi.collect():
        taxis[r.PULocationID, r.DOLocationID][r.tpep_pickup_datetime].append(r.duration)
    for r in i.bike.collect():
        starts = sorted(taxis.get((r.start_region, r.end_region), ()))
        if starts:
            at = bisect_left(starts, r.started_at)
            near = starts[max(0, at - 1):at + 1]
            apart = min(abs(t - r.started_at) for t in near)
            found = [d for t in near if abs(t - r.started_at) == apart for d in taxis[r.start_region, r.end_region][t]]
            expected[r.ride_id, r.started_at, round(sum(found) / len(found), 6), apart.total_seconds()] += 1
    got = traffic.nearest_taxi_trip(spark, small).collect()
    assert Counter((r.ride_id, r.started_at, round(r.taxi_duration, 6), r.seconds_apart) for r in got) == expected


def test_peaks_of_trips_over_several_days(spark):
    day = datetime(2023, 1, 1)
    trips = [(day + timedelta(hours=a), day + timedelta(hours=b)) for a, b in ((1, 3), (2, 4), (3, 5), (23, 75), (30, 30), (31, 29), (47, 49))]
    got = {r.date: (r.peak, r.peak_at) for r in traffic.peaks(
        spark.createDataFrame([("x", *t) for t in trips], "k string, a timestamp_ntz, b timestamp_ntz"), ["k"], "a", "b").collect()}
    midnight = [datetime.combine(day.date() + timedelta(k), time()) for k in range(4)]
    assert got == {midnight[0].date(): (2, day + timedelta(hours=2)), midnight[1].date(): (2, day + timedelta(hours=47)),
                   midnight[2].date(): (2, midnight[2]), midnight[3].date(): (1, midnight[3])}


def test_nearest_in_time_reads_each_row_of_a_slice_once(spark, small):
    # A frame that reaches from the current row to the end takes time with the square of a slice's rows.
    plan = traffic.nearest_taxi_trip(spark, small)._jdf.queryExecution().optimizedPlan().toString()
    assert "unboundedpreceding" in plan and "unboundedfollowing" not in plan
