"""Queries over the smallest generated tables, checked against brute-force versions."""

import os
import shutil
import tempfile

import numpy as np
import pytest
from pyspark.sql import functions as F

from tripmart.functions import geo
from tripmart.jobs import pipeline
from tripmart.operators import spatial
from tripmart.plans import maps, routes, usage
from tripmart.plans.inputs import load
from tripmart.sources import raw


def test_grid_join_equals_brute_force(spark, small):
    i = load(spark, small)
    fast = maps.spatial_join_all_matches(spark, small).filter("endpoint = 'start'")
    zd = spatial.zones_in_degrees(i.raw_zones).select(
        "OBJECTID", "LocationID", geo.ring_edges(F.col("rings")).alias("edges"))
    pts = i.raw_bike.select("ride_id", "start_lng", "start_lat").filter(
        "start_lng is not null and not isnan(start_lng)")
    # Every point against every record: the slow definition, fine on a few hundred rows.
    slow = (pts.crossJoin(F.broadcast(zd))
            .filter(geo.inside_edges(F.col("start_lng"), F.col("start_lat"), F.col("edges")))
            .select("ride_id", "OBJECTID", "LocationID"))
    a = sorted(tuple(r) for r in fast.select("ride_id", "OBJECTID", "LocationID").collect())
    b = sorted(tuple(r) for r in slow.collect())
    assert a == b
    assert len(a) > 0


def test_zone_assignment_keeps_every_row(spark, small):
    got = maps.assign_trip_zones(spark, small)
    assert got.count() == raw.read_bike_trips(spark, small).count()


def test_algebraic_mean_equals_pairwise_mean(spark, small):
    i = load(spark, small)
    fast = {(r[0], r[1]): r[2] for r in routes.route_avg_duration_diff(spark, small).collect()}
    fact = pipeline.build_mart(spark, small)
    slow = {(r[0], r[1]): r[2] for r in fact.groupBy("start_locationID", "end_locationID")
            .agg(F.avg("duration_diff")).collect()}
    assert set(fast) == set(slow)
    for k, v in slow.items():
        assert fast[k] == pytest.approx(v, rel=1e-12, abs=1e-9)
    assert i.bike.count() > 0


def test_staged_load_equals_direct_load(spark, small):
    direct = pipeline.ingest_bike_trips(spark, small)
    staged = pipeline.ingest_bike_staged(spark, small)
    norm = [F.coalesce(F.col(c).cast("string"), F.lit("<null>")) for c in direct.columns]
    assert direct.select(*norm).exceptAll(staged.select(*norm)).count() == 0
    assert staged.select(*norm).exceptAll(direct.select(*norm)).count() == 0


def test_taxi_ids_unique_including_repeats(spark, small):
    t = pipeline.ingest_taxi_trips(spark, small)
    assert t.count() == raw.read_taxi_trips(spark, small).count()
    assert t.select("yellowtaxi_trip_id").distinct().count() == t.count()


def test_pagerank_matches_dense_power_iteration(spark):
    edges = [(1, 2, 3.0), (2, 3, 1.0), (3, 1, 1.0), (1, 3, 1.0), (4, 4, 5.0), (2, 4, 2.0)]
    df = spark.createDataFrame(edges, "src long, dst long, w double")
    got = {r["node"]: r["rank"] for r in usage.pagerank(df).collect()}
    nodes = sorted({1, 2, 3, 4})
    n = len(nodes)
    w = np.zeros((n, n))
    for s, d, x in edges:
        if s != d:
            w[nodes.index(s), nodes.index(d)] += x
    r = np.full(n, 1.0 / n)
    for _ in range(1000):
        out = w.sum(axis=1)
        flow = np.zeros(n)
        for i in range(n):
            if out[i] > 0:
                flow += r[i] * w[i] / out[i]
        dangling = r[out == 0].sum()
        r = 0.15 / n + 0.85 * (flow + dangling / n)
    for k, node in enumerate(nodes):
        assert got[node] == pytest.approx(r[k], rel=1e-6)
