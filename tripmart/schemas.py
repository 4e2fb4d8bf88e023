"""Declared schemas of the raw inputs, the landing tables and the star schema.

Nothing is inferred: every reader and writer uses these types. Text columns of the
landing and mart tables are declared ``VARCHAR(45)`` in the warehouse, which is why
loads quarantine longer values (``MAX_TEXT_LENGTH``).
"""

from __future__ import annotations

from pyspark.sql import types as T

MAX_TEXT_LENGTH = 45

POINT = T.StructType([T.StructField("x", T.DoubleType()), T.StructField("y", T.DoubleType())])
RINGS = T.ArrayType(T.ArrayType(POINT))


def _struct(spec: list[tuple[str, T.DataType]]) -> T.StructType:
    return T.StructType([T.StructField(name, dtype, True) for name, dtype in spec])


RAW_BIKE = _struct([
    ("ride_id", T.StringType()),
    ("rideable_type", T.StringType()),
    ("started_at", T.StringType()),
    ("ended_at", T.StringType()),
    ("start_station_name", T.StringType()),
    ("start_station_id", T.StringType()),
    ("end_station_name", T.StringType()),
    ("end_station_id", T.StringType()),
    ("start_lat", T.DoubleType()),
    ("start_lng", T.DoubleType()),
    ("end_lat", T.DoubleType()),
    ("end_lng", T.DoubleType()),
    ("member_casual", T.StringType()),
])

RAW_TAXI = _struct([
    ("VendorID", T.IntegerType()),
    ("tpep_pickup_datetime", T.TimestampNTZType()),
    ("tpep_dropoff_datetime", T.TimestampNTZType()),
    ("passenger_count", T.DoubleType()),
    ("trip_distance", T.DoubleType()),
    ("RatecodeID", T.DoubleType()),
    ("store_and_fwd_flag", T.StringType()),
    ("PULocationID", T.IntegerType()),
    ("DOLocationID", T.IntegerType()),
    ("payment_type", T.IntegerType()),
    ("fare_amount", T.DoubleType()),
    ("extra", T.DoubleType()),
    ("mta_tax", T.DoubleType()),
    ("tip_amount", T.DoubleType()),
    ("tolls_amount", T.DoubleType()),
    ("improvement_surcharge", T.DoubleType()),
    ("total_amount", T.DoubleType()),
    ("congestion_surcharge", T.DoubleType()),
    ("Airport_fee", T.DoubleType()),
])

# The eight money columns whose sum should equal total_amount.
TAXI_MONEY_PARTS = ["fare_amount", "extra", "mta_tax", "tip_amount", "tolls_amount",
                    "improvement_surcharge", "congestion_surcharge", "Airport_fee"]
TAXI_MONEY = TAXI_MONEY_PARTS + ["total_amount"]

RAW_ZONES = _struct([
    ("OBJECTID", T.LongType()),
    ("Shape_Leng", T.DoubleType()),
    ("Shape_Area", T.DoubleType()),
    ("zone", T.StringType()),
    ("LocationID", T.IntegerType()),
    ("borough", T.StringType()),
    ("rings", RINGS),
    ("crs", T.StringType()),
])

RAW_WEATHER = _struct([
    ("DATE", T.StringType()),
    ("AWND", T.DoubleType()),
    ("PRCP", T.DoubleType()),
    ("TAVG", T.DoubleType()),
])

LANDING_WEATHER = _struct([
    ("weather_id", T.LongType()),
    ("date", T.DateType()),
    ("AWND", T.DoubleType()),
    ("PRCP", T.DoubleType()),
    ("TAVG", T.DoubleType()),
])

LANDING_ZONE = _struct([
    ("LocationID", T.IntegerType()),
    ("Zone", T.StringType()),
])

LANDING_BIKE = _struct([
    ("ride_id", T.StringType()),
    ("rideable_type", T.StringType()),
    ("started_at", T.TimestampNTZType()),
    ("ended_at", T.TimestampNTZType()),
    ("duration", T.DoubleType()),
    ("start_region", T.IntegerType()),
    ("start_station_name", T.StringType()),
    ("start_station_id", T.StringType()),
    ("end_region", T.IntegerType()),
    ("end_station_name", T.StringType()),
    ("end_station_id", T.StringType()),
    ("start_lat", T.DoubleType()),
    ("start_lng", T.DoubleType()),
    ("end_lat", T.DoubleType()),
    ("end_lng", T.DoubleType()),
    ("member_casual", T.StringType()),
])

LANDING_TAXI = _struct(
    [("yellowtaxi_trip_id", T.LongType())]
    + [(f.name, f.dataType) for f in RAW_TAXI.fields[:3]]
    + [("duration", T.DoubleType())]
    + [(f.name, f.dataType) for f in RAW_TAXI.fields[3:]]
)

MART_DATE_TIME = _struct([("time_id", T.DateType())])

TRIP_FACT = _struct([
    ("time_id", T.DateType()),
    ("weather_id", T.LongType()),
    ("citibike_trip_id", T.StringType()),
    ("yellowtaxi_trip_id", T.LongType()),
    ("start_locationID", T.IntegerType()),
    ("end_locationID", T.IntegerType()),
    ("duration_diff", T.DoubleType()),
])

ROUTE_AVG = _struct([
    ("start_locationid", T.IntegerType()),
    ("end_locationid", T.IntegerType()),
    ("avg_duration_diff", T.DoubleType()),
])

# Landing tables: name -> schema, in the warehouse's column order.
LANDING_TABLES = {
    "weather": LANDING_WEATHER,
    "zone": LANDING_ZONE,
    "citibike": LANDING_BIKE,
    "yellow_taxi": LANDING_TAXI,
}

# Mart tables with their declared primary keys.
MART_TABLES = {
    "date_time": (MART_DATE_TIME, ["time_id"]),
    "weather": (LANDING_WEATHER, ["weather_id"]),
    "zone": (LANDING_ZONE, ["LocationID"]),
    "citibike": (LANDING_BIKE, ["ride_id"]),
    "yellow_taxi": (LANDING_TAXI, ["yellowtaxi_trip_id"]),
    "trip_fact": (TRIP_FACT, ["time_id", "weather_id", "citibike_trip_id",
                              "yellowtaxi_trip_id", "start_locationID", "end_locationID"]),
}

# Foreign keys of the trip fact: fact column -> (dimension table, dimension column).
TRIP_FACT_LINKS = {
    "time_id": ("date_time", "time_id"),
    "weather_id": ("weather", "weather_id"),
    "citibike_trip_id": ("citibike", "ride_id"),
    "yellowtaxi_trip_id": ("yellow_taxi", "yellowtaxi_trip_id"),
    "start_locationID": ("zone", "LocationID"),
    "end_locationID": ("zone", "LocationID"),
}

# Text columns stored as VARCHAR(45) by each landing load, per raw table.
LANDED_TEXT_COLUMNS = {
    "bike_trips": ["ride_id", "rideable_type", "start_station_name", "start_station_id",
                   "end_station_name", "end_station_id", "member_casual"],
    "taxi_trips": ["store_and_fwd_flag"],
    "taxi_zones": ["zone"],
}


def ddl(schema: T.StructType) -> str:
    """Column list in SQL DDL form, text declared as VARCHAR(45)."""
    parts = []
    for field in schema.fields:
        if isinstance(field.dataType, T.StringType):
            sql_type = f"VARCHAR({MAX_TEXT_LENGTH})"
        else:
            sql_type = field.dataType.simpleString().upper()
        parts.append(f"`{field.name}` {sql_type}")
    return ", ".join(parts)
