"""A made-up city of three square zones, small enough to work out every table by hand."""

from collections import Counter
from datetime import date, datetime

import pytest
from pyspark.sql import functions as F

from tripmart import schemas
from tripmart.jobs import pipeline
from tripmart.operators import spatial
from tripmart.plans import checks, maps
from tripmart.plans.inputs import load
from tripmart.session import scratch_path
from tripmart.sinks.warehouse import Warehouse
from tripmart.sources import files, raw

LONG_NAME = "The zone whose name is far too long for the landing table"


def square(x):
    return [[{"x": x + dx, "y": y} for dx, y in ((0.0, 0.0), (0.0, 1.0), (1.0, 1.0), (1.0, 0.0), (0.0, 0.0))]]


def ride(ride_id, start, end, x1, x2, station="First\nStreet \"A\\\""):
    return (ride_id, "classic_bike", start, end, station, "1.0", None, None, 0.5, x1, 0.5, x2, "member")


def taxi(pickup, dropoff, start, end, fare=10.0):
    return (1, pickup, dropoff, 1.0, 2.0, 1.0, "N", start, end, 1, fare, 0.0, 0.5, 1.0, 0.0, 1.0, fare + 2.5, 0.0, 0.0)


RIDES = [ride("A", "2023-02-01 08:00:00", "2023-02-01 08:10:00", 0.5, 1.5), ride("A", "2023-02-01 08:00:00", "2023-02-01 08:10:00", 0.5, 1.5),
         ride("A", "2023-02-01 08:00:00", "2023-02-01 08:40:00", 0.5, 1.5), ride("B", "2023-02-02 09:00:00.750", "2023-02-02 09:03:00", 2.5, 2.5),
         ride("C", "2023-02-03 09:00:00", "2023-02-03 09:03:00", 0.5, 1.5), ride("D", "2023-02-30 09:00:00", "2023-02-03 09:03:00", 0.5, 0.5),
         ride("E", "2023-02-01 10:00:00", "2023-02-01 10:03:00", 9.0, None), ride("F", "2023-02-01 10:00:00", "2023-02-01 10:03:00", 0.5, 0.5, "s" * 46)]
TAXIS = [taxi(datetime(2023, 2, 1, 12), datetime(2023, 2, 1, 12, 6), 1, 2), taxi(datetime(2023, 2, 9, 12), datetime(2023, 2, 9, 12, 12), 1, 2),
         taxi(datetime(2023, 2, 9, 12), datetime(2023, 2, 9, 12, 1), 3, 3)]
ZONES = [(1, 4.0, 1.0, "West", 1, "X", square(0.0)), (2, 4.0, 1.0, "Middle", 2, "X", square(1.0)),
         (3, 4.0, 1.0, LONG_NAME, 3, None, square(2.0)), (4, 4.0, 1.0, "MIDDLE", 2, "X", square(5.0))]
WEATHER = [("2/1/2023", 1.0, 0.0, 30.0), ("2/1/2023", 1.5, 0.2, 31.0), ("2/2/2023", 2.0, None, 32.0), ("2/31/2023", 2.0, 0.0, 33.0)]


@pytest.fixture(scope="module")
def city(spark, tmp_path_factory):
    folder = str(tmp_path_factory.mktemp("city"))
    zones = [(*z, "+proj=longlat +datum=WGS84") for z in ZONES]
    for name, rows, schema in (("bike_trips", RIDES, schemas.RAW_BIKE), ("taxi_trips", TAXIS, schemas.RAW_TAXI),
                               ("taxi_zones", zones, schemas.RAW_ZONES), ("weather_daily", WEATHER, schemas.RAW_WEATHER)):
        spark.createDataFrame(rows, schema).coalesce(1).write.parquet(raw.table_path(folder, name))
    return folder


@pytest.fixture(scope="module")
def warehouse(spark, city):
    wh = Warehouse(spark, scratch_path(spark, "city"), catalog_prefix="city_")
    pipeline.full_refresh_into(wh, city)
    return wh


def rows_of(df, *columns):
    return sorted((tuple(r) for r in df.select(*columns).collect()), key=str)


def test_weather_and_zones_land(spark, city):
    weather = pipeline.ingest_weather(spark, city)
    assert rows_of(weather, "date", "AWND", "PRCP", "TAVG") == sorted(
        [(date(2023, 2, 1), 1.0, 0.0, 30.0), (date(2023, 2, 1), 1.5, 0.2, 31.0), (date(2023, 2, 2), 2.0, None, 32.0)], key=str)
    assert weather.select("weather_id").distinct().count() == 3
    assert rows_of(pipeline.ingest_zones(spark, city), "LocationID", "Zone") == [(1, "West"), (2, "MIDDLE"), (2, "Middle")]


@pytest.mark.parametrize("ingest", [pipeline.ingest_bike_trips, pipeline.ingest_bike_staged])
def test_bike_trips_land(spark, city, ingest):
    got = ingest(spark, city)
    assert rows_of(got, "ride_id", "duration", "start_region", "end_region") == sorted(
        [("A", 10.0, 1, 2), ("A", 10.0, 1, 2), ("A", 40.0, 1, 2), ("B", 3.0, 3, 3), ("C", 3.0, 1, 2), ("E", 3.0, None, None)], key=str)
    assert {r.start_station_name for r in got.collect()} == {RIDES[0][4]}
    assert got.where("ride_id = 'B'").first().started_at == datetime(2023, 2, 2, 9)


def test_dimensions_hold_each_landed_row_once(warehouse):
    read = lambda t: warehouse.read("mart", t, schemas.MART_TABLES[t][0])
    assert rows_of(read("date_time"), "time_id") == [(date(2023, 2, 1),), (date(2023, 2, 2),)]
    assert read("weather").count() == 3
    assert rows_of(read("zone"), "*") == [(1, "West"), (2, "MIDDLE"), (2, "Middle")]
    assert Counter(r.ride_id for r in read("citibike").collect()) == {"A": 2, "B": 1, "C": 1, "E": 1}
    assert read("yellow_taxi").count() == 3
    # Two rides A on a day with two weather rows, two taxis on their route; B and its taxi.
    assert Counter(r.duration_diff for r in read("trip_fact").collect()) == {4.0: 2, -2.0: 2, 34.0: 2, 28.0: 2, 2.0: 1}


def test_tables_are_in_the_catalog(spark, warehouse):
    assert spark.sql("select count(*) from city_mart.trip_fact where time_id = '2023-02-01'").first()[0] == 8
    assert spark.sql("select count(*) from city_landing.citibike").first()[0] == 6
    assert {r.namespace for r in spark.sql("show databases").collect()} >= {"city_landing", "city_mart", "city_results", "city_quarantine"}
    assert warehouse.create_namespaces() == [f"city_{n}" for n in ("landing", "quarantine", "mart", "results")]


def test_key_checks_find_the_planted_faults(spark, city):
    keys = Counter((r.table_name, r.rows) for r in checks.check_primary_keys(spark, city).collect())
    # Zone 2 has two names, ride A was issued again, which repeats its facts with two taxis on two weather rows.
    assert keys == {("zone", 2): 1, ("citibike", 2): 1, ("trip_fact", 2): 4}
    orphans = {tuple(str(v) for v in r) for r in checks.check_foreign_keys(spark, city).collect()}
    # Zone 3 did not land, as its name is too long.
    assert {o[0] for o in orphans} == {"start_locationID", "end_locationID"} and {"3" in o for o in orphans} == {True}


def test_each_endpoint_is_looked_up_once(spark, city, monkeypatch):
    looked_up, lookup = [], spatial.with_zone_matches
    monkeypatch.setattr(spatial, "with_zone_matches", lambda df, *a: looked_up.append(df.count()) or lookup(df, *a))
    got = maps.spatial_join_all_matches(spark, city)
    assert looked_up == [4]
    assert Counter((r.endpoint, r.OBJECTID, r.LocationID) for r in got.collect()) == {
        ("start", 1, 1): 6, ("start", 3, 3): 1, ("end", 2, 2): 4, ("end", 3, 3): 1, ("end", 1, 1): 2}


def test_map_layers(spark, city):
    corners = rows_of(maps.zone_outlines(spark, city).where("OBJECTID = 2"), "ring", "seq", "lng", "lat")
    assert corners == [(0, 0, 1.0, 0.0), (0, 1, 1.0, 1.0), (0, 2, 2.0, 1.0), (0, 3, 2.0, 0.0), (0, 4, 1.0, 0.0)]
    points = {(r.role, r.lng): r.trips for r in maps.station_points(spark, city).collect()}
    assert points == {("start", 0.5): 6, ("start", 2.5): 1, ("start", 9.0): 1, ("end", 1.5): 4, ("end", 2.5): 1, ("end", 0.5): 2}


def test_preview_takes_the_first_rows(spark, city):
    assert [r.ride_id for r in pipeline.head_rows(spark, city, 5).collect()] == ["A", "A", "A", "B", "C"]


def test_appends_keep_rows_and_number_them_on(spark, city):
    taxis = pipeline.append_by_name(spark, city)
    assert (taxis.count(), taxis.select("yellowtaxi_trip_id").distinct().count()) == (6, 6)
    assert Counter(r.duration for r in taxis.collect()) == {6.0: 2, 12.0: 2, 1.0: 2}
    weather = pipeline.append_columns(spark, city)
    assert weather.select("weather_id").distinct().count() == 6
    assert rows_of(weather.groupBy("date", "AWND", "TAVG").count(), "count") == [(2,)] * 3


def test_months_do_not_share_ids(spark, city):
    wh = Warehouse(spark, scratch_path(spark, "city-months"))
    for month in ("2023-01", "2023-02", "2023-02"):
        counts = {r.table_name: r.row_count for r in pipeline.ingest_month_into(wh, city, month).collect()}
    assert counts == {"weather": 3, "citibike": 6, "yellow_taxi": 3}
    ids = [r[0] for r in wh.read("landing", "yellow_taxi").select("yellowtaxi_trip_id").collect()]
    assert sorted(ids) == list(range(min(ids), min(ids) + 3))


def test_export_brings_back_every_row(spark, city):
    landed = load(spark, city).bike
    assert Counter(map(str, pipeline.export_jdbc(spark, city).collect())) == Counter(map(str, landed.collect()))


def test_weather_files_of_differing_headers(spark, tmp_path):
    (tmp_path / "a.csv").write_text("DATE,AWND,PRCP,TAVG\n2/1/2023,1.5,,30\n")
    (tmp_path / "b.csv").write_text("﻿TAVG,PRCP,AWND,DATE\n31,0.1,2,2/2/2023\n")
    assert rows_of(files.scan_weather_csv(spark, str(tmp_path)), "*") == [("2/1/2023", 1.5, None, 30.0), ("2/2/2023", 2.0, 0.1, 31.0)]
    (tmp_path / "a.csv").write_text("DATE,AWND,PRCP,TAVG\n2/1/2023,windy,,30\n")
    with pytest.raises(Exception, match="windy"):
        files.scan_weather_csv(spark, str(tmp_path)).collect()
