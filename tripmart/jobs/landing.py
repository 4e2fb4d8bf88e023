"""Loads of the four raw inputs into the landing tables.

Each load is split into a pure transform (``*_rows``: raw DataFrame in, landing rows and
quarantined rows out) and a write step (``land_*``), so the same transforms serve the
direct loads, the staged loads, the monthly load and the streaming loads.

Rules shared by every load:

* rows are never deduplicated: repeats land as repeats;
* text longer than the warehouse's 45-character columns, times that are not exactly
  'yyyy-MM-dd HH:mm:ss[.f]' or not real calendar times, and weather dates that do not
  parse go to a quarantine table with the reason, never to landing;
* NaN becomes NULL;
* weather and taxi rows get a unique long id in the same pass as the write.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tripmart import schemas
from tripmart.functions.time import (parse_trip_time, parse_trip_time_seconds,
                                     parse_weather_date, with_duration_minutes)
from tripmart.operators import spatial
from tripmart.operators.rows import any_too_long, spread, with_row_ids, too_long
from tripmart.sinks.warehouse import Warehouse, conform_by_name

BIKE_TEXT = schemas.LANDED_TEXT_COLUMNS["bike_trips"]


@dataclass
class Split:
    """Rows that land and rows that are quarantined (raw columns plus ``rule``)."""

    landed: DataFrame
    quarantined: DataFrame


# Weather -----------------------------------------------------------------------------

def weather_rows(raw: DataFrame) -> Split:
    """Raw weather -> (date, AWND, PRCP, TAVG) without ids; unparsable dates quarantined."""
    parsed = raw.withColumn("date", parse_weather_date(F.col("DATE")))
    landed = parsed.filter(F.col("date").isNotNull()).select("date", "AWND", "PRCP", "TAVG")
    bad = parsed.filter(F.col("date").isNull()).select(
        "DATE", "AWND", "PRCP", "TAVG", F.lit("bad_date").alias("rule"))
    return Split(landed, bad)


def land_weather(wh: Warehouse, raw: DataFrame) -> DataFrame:
    """Appends weather rows with fresh ids; returns the rows of this load."""
    split = weather_rows(raw)
    start = wh.next_id("landing", "weather", "weather_id")
    rows = with_row_ids(split.landed, "weather_id", start).select(
        *[f.name for f in schemas.LANDING_WEATHER.fields])
    wh.append(rows, "landing", "weather")
    wh.append(split.quarantined, "quarantine", "weather")
    return wh.read("landing", "weather", schemas.LANDING_WEATHER).filter(
        F.col("weather_id") >= start)


# Zones -------------------------------------------------------------------------------

def zone_rows(raw_zones: DataFrame) -> Split:
    """One (LocationID, Zone) row per shape record; names over 45 characters quarantined."""
    named = raw_zones.select("OBJECTID", "LocationID", F.col("zone").alias("Zone"))
    landed = named.filter(~too_long(F.col("Zone"))).select("LocationID", "Zone")
    bad = named.filter(too_long(F.col("Zone"))).withColumn("rule", F.lit("text_too_long"))
    return Split(landed, bad)


def land_zones(wh: Warehouse, raw_zones: DataFrame) -> DataFrame:
    split = zone_rows(raw_zones)
    wh.append(split.landed, "landing", "zone")
    wh.append(split.quarantined, "quarantine", "zone")
    return wh.read("landing", "zone", schemas.LANDING_ZONE)


# Bike trips --------------------------------------------------------------------------

def bike_checks(raw: DataFrame) -> DataFrame:
    """Adds parsed times and the two blocking flags ``bad_time`` and ``text_too_long``."""
    return (raw
            .withColumn("__start", parse_trip_time(F.col("started_at")))
            .withColumn("__end", parse_trip_time(F.col("ended_at")))
            .withColumn("__bad_time", F.col("__start").isNull() | F.col("__end").isNull())
            .withColumn("__too_long", any_too_long(BIKE_TEXT)))


def bike_timed_rows(raw: DataFrame) -> Split:
    """Raw bike rows -> landing rows without zones (times and rounded duration)."""
    checked = bike_checks(raw)
    ok = checked.filter(~F.col("__bad_time") & ~F.col("__too_long"))
    ok = with_duration_minutes(ok, F.col("__start"), F.col("__end"), "duration")
    timed = ok.select(
        "ride_id", "rideable_type",
        parse_trip_time_seconds(F.col("started_at")).alias("started_at"),
        parse_trip_time_seconds(F.col("ended_at")).alias("ended_at"),
        "duration",
        "start_station_name", "start_station_id", "end_station_name", "end_station_id",
        "start_lat", "start_lng", "end_lat", "end_lng", "member_casual")
    bad = checked.filter(F.col("__bad_time") | F.col("__too_long")).select(
        *raw.columns,
        F.when(F.col("__bad_time"), F.lit("bad_time")).otherwise(F.lit("text_too_long")).alias("rule"))
    return Split(timed, bad)


def bike_rows(raw: DataFrame, index: spatial.GridIndex) -> Split:
    """Raw bike rows -> landing rows (times, rounded duration, start and end zone)."""
    timed = bike_timed_rows(raw)
    zoned = spatial.assign_trip_zones(spread(timed.landed), index)
    landed = zoned.select(*[f.name for f in schemas.LANDING_BIKE.fields])
    return Split(landed, timed.quarantined)


def land_bike(wh: Warehouse, raw: DataFrame, index: spatial.GridIndex,
              mode: str = "append") -> DataFrame:
    split = bike_rows(raw, index)
    if mode == "overwrite":
        wh.overwrite(split.landed, "landing", "citibike")
        wh.overwrite(split.quarantined, "quarantine", "citibike")
    else:
        wh.append(split.landed, "landing", "citibike")
        wh.append(split.quarantined, "quarantine", "citibike")
    return wh.read("landing", "citibike", schemas.LANDING_BIKE)


# Taxi trips --------------------------------------------------------------------------

def taxi_rows(raw: DataFrame) -> DataFrame:
    """Raw taxi rows -> landing columns without the id; duration added, types declared.

    Source columns are matched by name ignoring case; an unknown source column fails."""
    with_duration = with_duration_minutes(
        raw, F.col("tpep_pickup_datetime"), F.col("tpep_dropoff_datetime"), "duration")
    no_id = schemas.LANDING_TAXI.fields[1:]
    return conform_by_name(with_duration, T.StructType(no_id))


def land_taxi(wh: Warehouse, raw: DataFrame, mode: str = "append") -> DataFrame:
    rows = taxi_rows(raw)
    start = 0 if mode == "overwrite" else wh.next_id("landing", "yellow_taxi", "yellowtaxi_trip_id")
    with_ids = with_row_ids(rows, "yellowtaxi_trip_id", start).select(
        *[f.name for f in schemas.LANDING_TAXI.fields])
    if mode == "overwrite":
        wh.overwrite(with_ids, "landing", "yellow_taxi")
    else:
        wh.append(with_ids, "landing", "yellow_taxi")
    return wh.read("landing", "yellow_taxi", schemas.LANDING_TAXI).filter(
        F.col("yellowtaxi_trip_id") >= start)
