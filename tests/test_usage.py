"""Usage and neighbourhood reports against plain Python over the same trips."""

import datetime as dt
from collections import defaultdict

import pytest

from tripmart.jobs import pipeline
from tripmart.plans import maps, routes, usage


def test_rebalancing_need_by_hand(spark):
    at = dt.datetime
    # Made-up rides: "r1" is reported three times with two ends, "r3" ends after midnight.
    rides = [("r1", "A", at(2023, 2, 1, 8, 5), "B", at(2023, 2, 1, 8, 20)),
             ("r1", "A", at(2023, 2, 1, 8, 5), "A", at(2023, 2, 1, 9, 0)),
             ("r1", "A", at(2023, 2, 1, 8, 5), "A", at(2023, 2, 1, 9, 0)),
             ("r2", "A", at(2023, 2, 1, 8, 59), None, at(2023, 2, 1, 9, 30)),
             ("r3", "B", at(2023, 2, 1, 23, 50), "A", at(2023, 2, 2, 0, 10))]
    df = spark.createDataFrame(rides, "ride_id string, start_station_id string, started_at timestamp_ntz, "
                                      "end_station_id string, ended_at timestamp_ntz")
    got = sorted((r.date.day, r.hour, r.station_id, r.taken, r.returned, r.net_taken, r.day_need)
                 for r in usage.rebalancing_need(df).collect())
    assert got == [(1, 8, "A", 2, 0, 2, 2), (1, 9, "A", 0, 1, 1, 2), (1, 23, "B", 1, 0, 1, 1), (2, 0, "A", 0, 1, -1, 0)]


def test_gaps_by_hour_and_neighbourhood_equal_means_over_the_fact(spark, small):
    fact = pipeline.build_mart(spark, small)
    trips = fact.select("start_locationID", "end_locationID", "duration_diff").collect()

    by_hour = defaultdict(lambda: [0.0, 0])
    for r in routes.route_gap_by_hour(spark, small).collect():
        if r.avg_duration_diff is not None:
            by_hour[r[0], r[1]][0] += r.avg_duration_diff * r.fact_rows
        by_hour[r[0], r[1]][1] += r.fact_rows
        assert 0 <= r.hour < 24
    per_route = defaultdict(list)
    for a, b, diff in trips:
        per_route[a, b].append(diff)
    assert {k: v[1] for k, v in by_hour.items()} == {k: len(v) for k, v in per_route.items()}
    for key, diffs in per_route.items():
        assert by_hour[key][0] == pytest.approx(sum(diffs), abs=1e-6)

    around = defaultdict(set)
    for r in maps.zone_adjacency(spark, small).collect():
        around[r.zone_a].add(r.zone_b)
        around[r.zone_b].add(r.zone_a)
    want = defaultdict(list)
    for (a, b), diffs in per_route.items():
        for start in around[a] | {a}:
            for end in around[b] | {b}:
                want[start, end] += diffs
    got = {(r[0], r[1]): r for r in routes.neighbourhood_route_gap(spark, small).collect()}
    assert set(got) == set(want)
    for key, diffs in want.items():
        assert got[key].neighbourhood_rows == len(diffs)
        assert got[key].own_rows == len(per_route.get(key, []))
        assert got[key].avg_duration_diff == pytest.approx(sum(diffs) / len(diffs), abs=1e-9)
