"""Queries that have reference SQL are compared with DuckDB over the same files."""

import math
import os

import duckdb
import pytest

from tripmart.plans import quality, usage

CASES = [
    (usage.taxi_od_matrix, usage.TAXI_OD_MATRIX_SQL),
    (usage.taxi_fare_per_minute_by_zone, usage.TAXI_FARE_PER_MINUTE_SQL),
    (quality.unknown_taxi_zones, quality.UNKNOWN_TAXI_ZONES_SQL),
    (quality.weather_date_conflicts, quality.WEATHER_DATE_CONFLICTS_SQL),
]


def _norm(v):
    if isinstance(v, float):
        return None if math.isnan(v) else round(v, 6)
    return v


@pytest.mark.parametrize("query,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
def test_matches_reference_sql(spark, data_dir, query, sql, scale):
    folder = os.path.join(data_dir, scale)
    con = duckdb.connect()
    for name in ("taxi_trips", "taxi_zones", "weather_daily", "bike_trips"):
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{folder}/{name}.parquet')")
    want = sorted(tuple(_norm(v) for v in r) for r in con.execute(sql).fetchall())
    got = sorted(tuple(_norm(v) for v in r) for r in query(spark, folder).collect())
    assert got == want
