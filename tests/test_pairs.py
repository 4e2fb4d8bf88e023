"""The trip fact and the route means computed without it, on a hand-worked example."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from tripmart import schemas
from tripmart.plans import pairs
from tripmart.plans.routes import exact_medians


def ts(month, day, h, m, s=0):
    return dt.datetime(2023, month, day, h, m, s)


def bike_row(ride, start, end, dur, sr, er):
    return (ride, "classic_bike", start, end, dur, sr, "A St", "1.10", er, "B St", "2.20",
            40.7, -73.9, 40.8, -73.8, "member")


@pytest.fixture(scope="module")
def example(spark):
    # Made-up trips: zone 1 and zone 2 side by side, weather on Feb 1 (id 1) and Feb 2 (id 2).
    bikes = [
        bike_row("b1", ts(2, 1, 8, 0), ts(2, 1, 8, 10), 10.0, 1, 2),
        bike_row("b2", ts(2, 2, 23, 50), ts(2, 3, 0, 10, 15), 20.2, 1, 2),
        bike_row("b2", ts(2, 2, 23, 50), ts(2, 3, 0, 10, 15), 20.2, 1, 2),
        bike_row("b3", ts(1, 31, 23, 55), ts(2, 1, 0, 5), 10.0, 1, 2),
        bike_row("b4", ts(2, 1, 9, 0), ts(2, 1, 9, 5), 5.0, 1, None),
        bike_row("b5", ts(2, 1, 10, 0), ts(2, 1, 10, 4), 4.0, 2, 2),
        bike_row("b6", ts(2, 1, 11, 0), ts(2, 1, 11, 7), 7.0, 2, 1),
    ]
    taxis = [
        (1, 1, ts(2, 1, 8, 0), ts(2, 1, 8, 8), 8.0, 1, 2),
        (2, 1, ts(2, 20, 12, 0), ts(2, 20, 12, 12), 12.0, 1, 2),
        (3, 1, ts(2, 21, 10, 0), ts(2, 21, 9, 58, 30), -1.5, 2, 2),
        (4, 1, ts(2, 22, 10, 0), ts(2, 22, 10, 6), 6.0, 999, 1),
    ]
    weather = [(1, dt.date(2023, 2, 1), 5.0, 0.0, 30.0), (2, dt.date(2023, 2, 2), 6.0, 0.1, 31.0)]
    b = spark.createDataFrame(bikes, schemas.LANDING_BIKE)
    t = spark.createDataFrame(
        taxis, "yellowtaxi_trip_id long, VendorID int, tpep_pickup_datetime timestamp_ntz, "
               "tpep_dropoff_datetime timestamp_ntz, duration double, PULocationID int, DOLocationID int")
    w = spark.createDataFrame(weather, schemas.LANDING_WEATHER)
    return b, t, w


@pytest.mark.parametrize("stored_by", ["time_id", "source_month"])
def test_a_write_by_partition_does_not_sort_the_pairs(example, stored_by):
    b, t, w = example
    taxis = pairs.taxi_side(t, F.date_format("tpep_pickup_datetime", "yyyy-MM").alias("source_month"))
    fact = pairs.fact_pairs(pairs.bike_side(b, w).drop("PRCP"), taxis, stored_by=stored_by)
    written = fact.sortWithinPartitions(stored_by)  # what a partitioned write asks for
    plan = written._jdf.queryExecution().executedPlan().toString()
    above, join, below = plan.partition("HashJoin")
    assert join and "Sort [" not in above and f"Sort [{stored_by}#" in below
    assert written.count() == 5


def test_fact_rows_match_hand_computation(example):
    b, t, w = example
    fact = pairs.trip_fact(b, t, w, pairs_per_task=1)
    got = sorted((r["time_id"].day, r["weather_id"], r["citibike_trip_id"], r["yellowtaxi_trip_id"],
                  r["start_locationID"], r["end_locationID"], round(r["duration_diff"], 9))
                 for r in fact.collect())
    assert got == sorted([
        (1, 1, "b1", 1, 1, 2, 2.0), (1, 1, "b1", 2, 1, 2, -2.0),
        (2, 2, "b2", 1, 1, 2, 12.2), (2, 2, "b2", 2, 1, 2, 8.2),
        (1, 1, "b5", 3, 2, 2, 5.5)])


def test_route_means_without_pairs(example):
    b, t, w = example
    got = {(r[0], r[1]): r[2] for r in pairs.route_avg_duration_diff(b, t, w).collect()}
    assert set(got) == {(1, 2), (2, 2)}
    assert got[(1, 2)] == pytest.approx(5.1, abs=1e-9)
    assert got[(2, 2)] == pytest.approx(5.5, abs=1e-9)


def test_salting_does_not_change_the_fact(example):
    b, t, w = example
    one = pairs.trip_fact(b, t, w, pairs_per_task=10**9)
    many = pairs.trip_fact(b, t, w, pairs_per_task=1)
    assert sorted(one.collect()) == sorted(many.collect())


def test_hot_route_is_cut_on_both_sides(spark):
    # Made-up trips: one route with 300 bike and 500 taxi trips, a third of all bikes.
    bikes = spark.range(900).selectExpr(
        "date'2023-02-01' time_id", "1L weather_id", "string(id) ride_id",
        "int(if(id < 300, 1, id)) start_locationid", "2 end_locationid", "1d duration")
    taxis = spark.range(500).selectExpr("id yellowtaxi_trip_id", "1 start_locationid", "2 end_locationid", "1d duration")
    b, t = pairs._salted(bikes, taxis, 1000)
    cells = b.join(t, [*pairs.ROUTE, "salt"]).groupBy("salt").count()
    assert cells.agg(F.sum("count")).first()[0] == 300 * 500
    assert cells.agg(F.max("count")).first()[0] < 3000
    assert b.count() + t.count() < 15_000  # 75,600 if only one side were cut


def test_repeated_weather_date_counts_twice(spark, example):
    b, t, w = example
    w2 = w.unionByName(spark.createDataFrame([(3, dt.date(2023, 2, 1), 1.0, 0.0, 1.0)], schemas.LANDING_WEATHER))
    fact = pairs.trip_fact(b, t, w2)
    means = {(r[0], r[1]): r[2] for r in pairs.route_avg_duration_diff(b, t, w2).collect()}
    agg = {(r[0], r[1]): r[2] for r in fact.groupBy("start_locationID", "end_locationID")
           .agg(F.avg("duration_diff")).collect()}
    assert fact.count() == 8
    for k, v in agg.items():
        assert means[k] == pytest.approx(v, abs=1e-9)


def test_null_duration_keeps_route_with_null_mean(spark, example):
    _, t, w = example
    b = spark.createDataFrame([bike_row("x", ts(2, 1, 8, 0), ts(2, 1, 8, 0), None, 1, 2)], schemas.LANDING_BIKE)
    got = pairs.route_avg_duration_diff(b, t, w).collect()
    assert [(r[0], r[1], r[2]) for r in got] == [(1, 2, None)]


def test_exact_medians(spark):
    rows = [("a", v) for v in (5.0, 1.0, 3.0)] + [("b", v) for v in (1.0, 2.0, 2.0, 10.0)] + [("c", None)]
    df = spark.createDataFrame(rows, "k string, v double")
    got = {r["k"]: r["median"] for r in exact_medians(df, ["k"], "v").collect()}
    assert got == {"a": 3.0, "b": 2.0}
