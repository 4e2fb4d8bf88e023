"""Key checks for the star schema.

The warehouse declares a primary key on each mart table and six foreign keys on the
trip fact, but enforces none of them (and Spark's Parquet tables cannot declare them).
These checks return the violations instead.

``duplicate_keys`` and ``orphan_keys`` work on any table. For the trip fact, whose size
is quadratic per route, the same answers are derived from the linear-size bike tuples
and per-route taxi counts, so the check never builds the pairs.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tripmart import schemas
from tripmart.jobs.landing import zone_rows
from tripmart.plans import pairs
from tripmart.plans.inputs import Inputs, load

ROUTE = pairs.ROUTE


def key_text(cols: list[str]) -> Column:
    """Key columns as text joined by '|', NULL written as empty."""
    return F.concat_ws("|", *[F.coalesce(F.col(c).cast("string"), F.lit("")) for c in cols])


def duplicate_keys(table: DataFrame, name: str, key: list[str]) -> DataFrame:
    """(table_name, key_value, rows) for keys with a NULL part or on two or more rows."""
    any_null = F.lit(False)
    for c in key:
        any_null = any_null | F.col(c).isNull()
    g = table.groupBy(*key).agg(F.count(F.lit(1)).alias("rows"))
    return g.filter((F.col("rows") > 1) | any_null).select(
        F.lit(name).alias("table_name"), key_text(key).alias("key_value"), "rows")


def orphan_keys(counts: DataFrame, column: str, dim: DataFrame, dim_column: str,
                link: str) -> DataFrame:
    """(link, key_value, fact_rows) for non-NULL ``column`` values of ``counts`` (with a
    ``fact_rows`` column) that have no ``dim_column`` in ``dim``."""
    keys = dim.select(F.col(dim_column).alias("__k")).distinct()
    c = counts.filter(F.col(column).isNotNull())
    missing = c.join(keys, c[column] == keys["__k"], "left_anti")
    return missing.groupBy(column).agg(F.sum("fact_rows").cast("long").alias("fact_rows")).select(
        F.lit(link).alias("link"), F.col(column).cast("string").alias("key_value"), "fact_rows")


def mart_dimensions(i: Inputs) -> dict[str, DataFrame]:
    """The five mart dimensions as build_mart fills them (distinct landing rows)."""
    return {
        "date_time": i.weather.select(F.col("date").alias("time_id")).distinct(),
        "weather": i.weather.distinct(),
        "zone": zone_rows(i.raw_zones).landed.distinct(),
        "citibike": i.bike.distinct(),
        "yellow_taxi": i.taxi.distinct(),
    }


def fact_key_duplicates(i: Inputs) -> DataFrame:
    """Trip fact keys on two or more rows, without building the fact: a key repeats when
    bike tuples share (time_id, weather_id, ride_id, start, end) but differ in duration;
    each such bike key repeats once per taxi row on its route."""
    bikes = pairs.bike_side(i.bike, i.weather)
    keys = ["time_id", "weather_id", "ride_id", *ROUTE]
    shared = bikes.groupBy(*keys).agg(F.count(F.lit(1)).alias("rows")).filter(F.col("rows") > 1)
    taxis = pairs.taxi_side(i.taxi).select("yellowtaxi_trip_id", *ROUTE)
    j = shared.join(taxis, ROUTE, "inner")
    cols = ["time_id", "weather_id", "ride_id", "yellowtaxi_trip_id", *ROUTE]
    return j.select(F.lit("trip_fact").alias("table_name"), key_text(cols).alias("key_value"),
                    F.col("rows").cast("long").alias("rows"))


def check_primary_keys(spark: SparkSession, folder: str) -> DataFrame:
    """Declared mart keys that are NULL or on more than one row, per table."""
    i = load(spark, folder)
    dims = mart_dimensions(i)
    out = fact_key_duplicates(i)
    for name, (_, key) in schemas.MART_TABLES.items():
        if name == "trip_fact":
            continue
        out = out.unionByName(duplicate_keys(dims[name], name, key))
    return out


def check_foreign_keys(spark: SparkSession, folder: str) -> DataFrame:
    """Trip fact key values with no row in their dimension, with their fact row counts.

    Fact rows per key come from bike tuples times the taxi count of their route (and
    taxi rows times the bike-tuple count of theirs), which is linear in the trips."""
    i = load(spark, folder)
    dims = mart_dimensions(i)
    bikes = pairs.bike_side(i.bike, i.weather)
    taxis = pairs.taxi_side(i.taxi)
    tcount = taxis.groupBy(*ROUTE).agg(F.count(F.lit(1)).alias("n"))
    bcount = bikes.groupBy(*ROUTE).agg(F.count(F.lit(1)).alias("m"))
    per_bike = bikes.join(tcount, ROUTE, "inner").withColumn("fact_rows", F.col("n"))
    per_taxi = taxis.join(bcount, ROUTE, "inner").withColumn("fact_rows", F.col("m"))
    parts = [
        orphan_keys(per_bike, "time_id", dims["date_time"], "time_id", "time_id"),
        orphan_keys(per_bike, "weather_id", dims["weather"], "weather_id", "weather_id"),
        orphan_keys(per_bike, "ride_id", dims["citibike"], "ride_id", "citibike_trip_id"),
        orphan_keys(per_taxi, "yellowtaxi_trip_id", dims["yellow_taxi"], "yellowtaxi_trip_id",
                    "yellowtaxi_trip_id"),
        orphan_keys(per_bike, "start_locationid", dims["zone"], "LocationID", "start_locationID"),
        orphan_keys(per_bike, "end_locationid", dims["zone"], "LocationID", "end_locationID"),
    ]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out
