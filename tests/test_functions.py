"""Column functions: time parsing, rounding, projection and point-in-polygon."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from tripmart.functions import geo
from tripmart.functions.time import (duration_minutes, hour_of, parse_trip_time,
                                     parse_trip_time_seconds, parse_weather_date)


def test_rounding_is_half_to_even_on_exact_seconds(spark):
    secs = [3, 9, 15, 21, 45, -1, -90, 0]
    rows = [(dt.datetime(2023, 2, 1, 12, 0, 0), dt.datetime(2023, 2, 1, 12, 0, 0) + dt.timedelta(seconds=s))
            for s in secs]
    df = spark.createDataFrame(rows, "s timestamp_ntz, e timestamp_ntz")
    got = [r[0] for r in df.select(duration_minutes("s", "e")).collect()]
    assert got == [0.0, 0.2, 0.2, 0.4, 0.8, 0.0, -1.5, 0.0]
    assert all(str(v) != "-0.0" for v in got)


def test_fractions_count_before_truncation(spark):
    df = spark.createDataFrame([("2023-02-01 00:00:00.0", "2023-02-01 00:00:03.9")], "a string, b string")
    row = df.select(duration_minutes(parse_trip_time("a"), parse_trip_time("b")).alias("d"),
                    parse_trip_time_seconds("b").alias("b")).first()
    assert row["d"] == 0.1
    assert row["b"] == dt.datetime(2023, 2, 1, 0, 0, 3)


def test_bad_trip_times_are_null(spark):
    texts = ["2023-02-30 10:00:00", "2/14/2023 8:01", "2023-02-01T10:00:00", None,
             "2023-02-01 10:00:00", "2023-02-01 10:00:00.123"]
    df = spark.createDataFrame([(t,) for t in texts], "t string")
    got = [r[0] for r in df.select(parse_trip_time("t")).collect()]
    assert got[:4] == [None, None, None, None]
    assert got[4] == dt.datetime(2023, 2, 1, 10, 0)
    assert got[5] == dt.datetime(2023, 2, 1, 10, 0, 0, 123000)


def test_clock_change_keeps_wall_clock_length(spark):
    old = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", "America/New_York")
    try:
        df = spark.createDataFrame([("2023-03-12 01:50:00", "2023-03-12 03:10:00", "2023-03-12 02:30:00")],
                                   "a string, b string, c string")
        row = df.select(duration_minutes(parse_trip_time("a"), parse_trip_time("b")).alias("d"),
                        hour_of(parse_trip_time("c")).alias("h")).first()
        assert row["d"] == 80.0
        assert row["h"] == dt.datetime(2023, 3, 12, 2, 0)
    finally:
        spark.conf.set("spark.sql.session.timeZone", old)


def test_weather_dates_unpadded(spark):
    df = spark.createDataFrame([("2/7/2023",), ("12/31/2023",), ("02/07/2023",), ("2023-02-07",)], "d string")
    got = [r[0] for r in df.select(parse_weather_date("d")).collect()]
    assert got[:3] == [dt.date(2023, 2, 7), dt.date(2023, 12, 31), dt.date(2023, 2, 7)]
    assert got[3] is None


def _inverse(spark, crs, x, y):
    df = spark.createDataFrame([(crs, [[{"x": x, "y": y}]])],
                               "crs string, rings array<array<struct<x:double,y:double>>>")
    return geo.reproject(df).first()["rings"][0][0]


def test_lambert_inverse_matches_published_example(spark):
    # Snyder (1987) worked example: Clarke 1866, parallels 33 and 45, origin 23N 96W.
    crs = "+proj=lcc +lat_1=33 +lat_2=45 +lat_0=23 +lon_0=-96 +a=6378206.4 +es=0.00676866 +units=m"
    p = _inverse(spark, crs, 1894410.9, 1564649.5)
    assert p["x"] == pytest.approx(-75.0, abs=1e-6)
    assert p["y"] == pytest.approx(35.0, abs=1e-6)


def test_plain_longitude_latitude_passes_through(spark):
    p = _inverse(spark, "+proj=longlat +ellps=WGS84 +no_defs", -73.9, 40.7)
    assert (p["x"], p["y"]) == (-73.9, 40.7)


def test_unknown_projection_fails(spark):
    with pytest.raises(Exception):
        _inverse(spark, "+proj=merc +ellps=WGS84", 1.0, 2.0)


def test_even_odd_rule_with_hole_and_two_parts(spark):
    square = [(0, 0), (0, 4), (4, 4), (4, 0), (0, 0)]
    hole = [(1, 1), (3, 1), (3, 3), (1, 3), (1, 1)]
    second = [(10, 0), (10, 1), (11, 1), (11, 0), (10, 0)]
    rings = [[{"x": float(x), "y": float(y)} for x, y in r] for r in (square, hole, second)]
    pts = [(0.5, 0.5, True), (2.0, 2.0, False), (10.5, 0.5, True), (4.0, 2.0, True),
           (1.0, 2.0, True), (5.0, 5.0, False), (0.0, 0.0, True)]
    df = spark.createDataFrame([(x, y, want, rings) for x, y, want in pts],
                               "x double, y double, want boolean, rings array<array<struct<x:double,y:double>>>")
    got = df.select("want", geo.inside_edges(F.col("x"), F.col("y"), geo.ring_edges(F.col("rings"))).alias("got"))
    for r in got.collect():
        assert r["got"] == r["want"]


def test_shoelace_area_subtracts_holes(spark):
    outer = [(0, 0), (0, 4), (4, 4), (4, 0), (0, 0)]
    hole = [(1, 1), (3, 1), (3, 3), (1, 3), (1, 1)]
    rings = [[{"x": float(x), "y": float(y)} for x, y in r] for r in (outer, hole)]
    df = spark.createDataFrame([(rings,)], "rings array<array<struct<x:double,y:double>>>")
    row = df.select(geo.rings_area(F.col("rings")).alias("a"), geo.rings_perimeter(F.col("rings")).alias("p")).first()
    assert row["a"] == 16.0 - 4.0
    assert row["p"] == 16.0 + 8.0
