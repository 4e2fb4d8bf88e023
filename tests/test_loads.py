"""Loads that run again, get corrections, or meet columns and rows they must reject."""

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from tripmart import schemas
from tripmart.functions.time import parse_trip_time
from tripmart.jobs import landing, pipeline
from tripmart.session import scratch_path
from tripmart.sinks.warehouse import Warehouse
from tripmart.sources import raw


def test_time_with_line_break_is_rejected(spark):
    rows = spark.createDataFrame([("2023-01-02 03:04:05\n",), ("2023-01-02 03:04:05",)], "t string")
    assert [r[0] is None for r in rows.select(parse_trip_time(F.col("t"))).collect()] == [True, False]


def test_months_stored_with_other_types_read_alike(spark, small, tmp_path):
    taxi = spark.read.parquet(raw.table_path(small, "taxi_trips"))
    path = raw.table_path(str(tmp_path), "taxi_trips")
    other = taxi.withColumn("passenger_count", F.col("passenger_count").cast("long")).withColumn(
        "PULocationID", F.col("PULocationID").cast("double")).withColumnRenamed("Airport_fee", "airport_fee")
    taxi.write.parquet(path)
    other.write.mode("append").parquet(path)
    got, once = raw.scan_taxi_parquet(spark, str(tmp_path)), raw.scan_taxi_parquet(spark, small)
    assert got.schema == once.schema
    assert got.exceptAll(once.unionAll(once)).count() == 0
    assert got.count() == 2 * once.count()


def test_weather_correction_replaces_the_stored_day(spark):
    wh = Warehouse(spark, scratch_path(spark, "correction"))
    first = spark.sql("select 5L weather_id, date'2023-02-03' date, 1d AWND, 2d PRCP, 3d TAVG"
                      " union all select 6L, date'2023-02-04', 1d, 1d, 1d")
    second = spark.sql("select 0L weather_id, date'2023-02-03' date, 9d AWND, 9d PRCP, 9d TAVG")
    columns = [F.col(f.name).cast(f.dataType) for f in schemas.LANDING_WEATHER.fields]
    for load in (first, second, second):
        got = pipeline.upsert_into(wh, load.select(*columns), "weather", schemas.LANDING_WEATHER, "date",
                                   ["weather_id"], newer_wins=True)
    assert sorted((str(r.date), float(r.AWND)) for r in got.collect()) == [("2023-02-03", 9.0), ("2023-02-04", 1.0)]


def test_rebuilt_mart_drops_facts_of_a_withdrawn_day(spark, small):
    wh = Warehouse(spark, scratch_path(spark, "withdrawn"))
    pipeline.land_all(wh, spark, small)
    day = pipeline.build_mart_into(wh).groupBy("time_id").count().orderBy(F.desc("count")).first()["time_id"]
    kept = wh.read("landing", "weather", schemas.LANDING_WEATHER).where(F.col("date") != F.lit(day)).collect()
    wh.overwrite(spark.createDataFrame(kept, schemas.LANDING_WEATHER), "landing", "weather")
    fact = pipeline.build_mart_into(wh)
    assert fact.count() > 0
    assert fact.where(F.col("time_id") == F.lit(day)).count() == 0


def test_month_load_keeps_rejected_rows(spark, small):
    wh = Warehouse(spark, scratch_path(spark, "month"))
    for _ in range(2):
        pipeline.ingest_month_into(wh, small, "2023-02")
    rejected = wh.read("quarantine", "citibike")
    starts = raw.read_bike_trips(spark, small).where("started_at like '2023-02-%'")
    landed = wh.read("landing", "citibike").count()
    assert landed + rejected.where("started_at like '2023-02-%'").count() == starts.count()
    assert {r.rule for r in rejected.select("rule").distinct().collect()} <= {"bad_time", "text_too_long"}
