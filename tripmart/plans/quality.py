"""Data-quality reports over the raw inputs and the landed rows.

The warehouse declares text limits and keys but enforces nothing, and the raw exports
carry repeats, re-issued records, broken times and unknown zones. These reports find
such rows before (or instead of) a load failing or silently dropping them. Each takes
``(spark, folder)`` with the raw tables in ``folder``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tripmart import schemas
from tripmart.functions import geo
from tripmart.functions.time import elapsed_micros
from tripmart.jobs.landing import bike_checks
from tripmart.plans.inputs import load
from tripmart.session import scratch_path
from tripmart.sinks.warehouse import Warehouse

DAY_MICROS = 24 * 3600 * 1_000_000


def bike_rule_flags(raw: DataFrame) -> DataFrame:
    """Raw bike rows with one boolean column per validation rule."""
    c = bike_checks(raw)
    micros = elapsed_micros(F.col("__start"), F.col("__end"))
    missing_end = (F.col("end_lat").isNull() | F.col("end_lng").isNull()
                   | F.isnan(F.coalesce(F.col("end_lat"), F.lit(0.0)))
                   | F.isnan(F.coalesce(F.col("end_lng"), F.lit(0.0))))
    return (c.withColumn("bad_time", F.col("__bad_time"))
             .withColumn("text_too_long", F.col("__too_long"))
             .withColumn("missing_end", missing_end)
             .withColumn("negative_duration", ~F.col("__bad_time") & (micros < 0))
             .withColumn("over_one_day", ~F.col("__bad_time") & (micros > DAY_MICROS)))


BIKE_RULES = ["bad_time", "text_too_long", "missing_end", "negative_duration", "over_one_day"]
BLOCKING_BIKE_RULES = ["bad_time", "text_too_long"]


def _explode_rules(df: DataFrame, rules: list[str], keep: list[str]) -> DataFrame:
    failed = F.filter(F.array(*[F.when(F.col(r), F.lit(r)) for r in rules]),
                      lambda x: x.isNotNull())
    return df.select(*keep, F.explode(failed).alias("rule"))


def validate_bike_trips(spark: SparkSession, folder: str) -> DataFrame:
    """One row per (raw bike row, failed rule); only bad_time and text_too_long keep a
    row from landing, the rest flag suspect values. The rows that cannot land are also
    written whole to a quarantine table under the shared checkpoint folder."""
    i = load(spark, folder)
    wh = Warehouse(spark, scratch_path(spark, "validate-bike"))
    wh.overwrite(bike_quarantine(i.raw_bike), "quarantine", "citibike")
    return _explode_rules(bike_rule_flags(i.raw_bike), BIKE_RULES, ["ride_id"])


def bike_quarantine(raw: DataFrame) -> DataFrame:
    """Raw bike rows that cannot land, with every blocking rule they fail."""
    return _explode_rules(bike_rule_flags(raw), BLOCKING_BIKE_RULES, raw.columns)


def validate_taxi_trips(spark: SparkSession, folder: str) -> DataFrame:
    """One row per (raw taxi row, failed rule): times, period, zones, refunds, totals."""
    i = load(spark, folder)
    t = i.raw_taxi
    zones = i.raw_zones.select(F.col("LocationID").cast("long").alias("zid")).distinct()
    # The zone map is fixed in size; both lookups are broadcast semi-joins by flag.
    zl = F.broadcast(zones.withColumn("known", F.lit(True)))
    t = (t.join(zl.withColumnRenamed("zid", "PULocationID").withColumnRenamed("known", "pu_known"),
                "PULocationID", "left")
          .join(zl.withColumnRenamed("zid", "DOLocationID").withColumnRenamed("known", "do_known"),
                "DOLocationID", "left"))
    parts = sum((F.coalesce(F.col(c), F.lit(0.0)) for c in schemas.TAXI_MONEY_PARTS), F.lit(0.0))
    negative = F.lit(False)
    for c in schemas.TAXI_MONEY:
        negative = negative | F.coalesce(F.col(c) < 0, F.lit(False))
    pick = F.col("tpep_pickup_datetime")
    flags = t.select(
        "VendorID", "tpep_pickup_datetime", "tpep_dropoff_datetime", "PULocationID",
        "DOLocationID", "total_amount",
        (F.col("tpep_dropoff_datetime") <= pick).alias("not_after_pickup"),
        ((pick < F.lit("2023-01-01 00:00:00").cast("timestamp_ntz"))
         | (pick >= F.lit("2023-04-01 00:00:00").cast("timestamp_ntz"))).alias("outside_period"),
        (F.col("pu_known").isNull() | F.col("do_known").isNull()).alias("unknown_zone"),
        negative.alias("negative_amount"),
        (F.abs(F.coalesce(F.col("total_amount"), F.lit(0.0)) - parts) > 0.01).alias("total_mismatch"))
    rules = ["not_after_pickup", "outside_period", "unknown_zone", "negative_amount", "total_mismatch"]
    out = _explode_rules(flags, rules, ["VendorID", "tpep_pickup_datetime", "tpep_dropoff_datetime",
                                        "PULocationID", "DOLocationID", "total_amount"])
    return out.select(F.col("VendorID").cast("long"), "tpep_pickup_datetime", "tpep_dropoff_datetime",
                      F.col("PULocationID").cast("long"), F.col("DOLocationID").cast("long"),
                      "total_amount", "rule")


def conflicting_bike_rides(spark: SparkSession, folder: str) -> DataFrame:
    """Ride ids carried by rows that differ in some column."""
    i = load(spark, folder)
    b = i.raw_bike
    whole = b.groupBy(*b.columns).agg(F.count(F.lit(1)).alias("c"))
    per_ride = whole.groupBy("ride_id").agg(F.count(F.lit(1)).alias("versions"),
                                            F.sum("c").alias("rows"))
    return per_ride.filter(F.col("versions") > 1).select(
        "ride_id", F.col("versions").cast("long"), F.col("rows").cast("long"))


def duplicate_taxi_rows(spark: SparkSession, folder: str) -> DataFrame:
    """Taxi rows that occur more than once, identical in all 19 columns."""
    i = load(spark, folder)
    t = i.raw_taxi
    g = t.groupBy(*t.columns).agg(F.count(F.lit(1)).alias("copies")).filter(F.col("copies") > 1)
    return g.select(F.col("VendorID").cast("long"), "tpep_pickup_datetime", "tpep_dropoff_datetime",
                    F.col("PULocationID").cast("long"), F.col("DOLocationID").cast("long"),
                    "trip_distance", "total_amount", "copies")


def weather_coverage_gaps(spark: SparkSession, folder: str) -> DataFrame:
    """Dates with landed bike trips but no weather row, with their trip counts."""
    i = load(spark, folder)
    days = i.bike_timed.groupBy(F.to_date("started_at").alias("date")).agg(
        F.count(F.lit(1)).alias("bike_trips"))
    weather_days = i.weather.select("date").distinct()
    return days.join(weather_days, "date", "left_anti")


def weather_date_conflicts(spark: SparkSession, folder: str) -> DataFrame:
    """Dates reported more than once, with the number of rows and of distinct values."""
    i = load(spark, folder)
    w = i.weather
    per_values = w.groupBy("date", "AWND", "PRCP", "TAVG").agg(F.count(F.lit(1)).alias("c"))
    return (per_values.groupBy("date")
            .agg(F.sum("c").cast("long").alias("rows"),
                 F.count(F.lit(1)).cast("long").alias("distinct_rows"))
            .filter(F.col("rows") > 1))


def station_pairs(raw_bike: DataFrame) -> DataFrame:
    """(station_id, name) pairs from both ends of every row, NULLs left out."""
    s = raw_bike.select(F.col("start_station_id").alias("station_id"),
                        F.col("start_station_name").alias("name"))
    e = raw_bike.select(F.col("end_station_id").alias("station_id"),
                        F.col("end_station_name").alias("name"))
    return s.unionByName(e).filter(F.col("station_id").isNotNull() & F.col("name").isNotNull())


def station_name_conflicts(spark: SparkSession, folder: str) -> DataFrame:
    """Station ids seen under two or more exact names, with the sorted names."""
    i = load(spark, folder)
    names = station_pairs(i.raw_bike).distinct()
    # One row per distinct (id, name): the list per id is as long as its distinct names.
    g = names.groupBy("station_id").agg(F.count(F.lit(1)).alias("names"),
                                        F.sort_array(F.collect_list("name")).alias("name_list"))
    return g.filter(F.col("names") > 1).select("station_id", F.col("names").cast("long"), "name_list")


def oversize_text_values(spark: SparkSession, folder: str) -> DataFrame:
    """Per table and text column: values over 45 characters and the longest length."""
    i = load(spark, folder)
    frames = []
    sources = {"bike_trips": i.raw_bike, "taxi_trips": i.raw_taxi, "taxi_zones": i.raw_zones}
    for table, cols in schemas.LANDED_TEXT_COLUMNS.items():
        df = sources[table]
        stacked = df.select(F.explode(F.array(*[
            F.struct(F.lit(c).alias("column_name"), F.char_length(F.col(c)).alias("len"))
            for c in cols])).alias("v")).select("v.*")
        frames.append(stacked.filter(F.col("len") > schemas.MAX_TEXT_LENGTH)
                      .groupBy("column_name")
                      .agg(F.count(F.lit(1)).alias("values"), F.max("len").cast("int").alias("max_length"))
                      .select(F.lit(table).alias("table_name"), "column_name", "values", "max_length"))
    out = frames[0]
    for f in frames[1:]:
        out = out.unionByName(f)
    return out


# Reference SQL (DuckDB dialect, tables as views under their names) for unknown_taxi_zones.
UNKNOWN_TAXI_ZONES_SQL = """
WITH ids AS (
    SELECT 'pickup' AS role, CAST(PULocationID AS BIGINT) AS location_id FROM taxi_trips
    UNION ALL
    SELECT 'dropoff', CAST(DOLocationID AS BIGINT) FROM taxi_trips
)
SELECT role, location_id, COUNT(*) AS trips
FROM ids
WHERE location_id IS NOT NULL
  AND location_id NOT IN (SELECT LocationID FROM taxi_zones)
GROUP BY role, location_id
"""

# Reference SQL for weather_date_conflicts.
WEATHER_DATE_CONFLICTS_SQL = """
WITH w AS (SELECT try_strptime(DATE, '%m/%d/%Y')::DATE AS date, AWND, PRCP, TAVG FROM weather_daily)
SELECT date, COUNT(*) AS rows, COUNT(DISTINCT (AWND, PRCP, TAVG)) AS distinct_rows
FROM w
WHERE date IS NOT NULL
GROUP BY date
HAVING COUNT(*) > 1
"""


def unknown_taxi_zones(spark: SparkSession, folder: str) -> DataFrame:
    """Taxi trips per role and zone id that has no shape in the zone map."""
    i = load(spark, folder)
    t = i.raw_taxi
    ids = t.select(F.explode(F.array(
        F.struct(F.lit("pickup").alias("role"), F.col("PULocationID").cast("long").alias("location_id")),
        F.struct(F.lit("dropoff").alias("role"), F.col("DOLocationID").cast("long").alias("location_id")),
    )).alias("v")).select("v.*").filter(F.col("location_id").isNotNull())
    counts = ids.groupBy("role", "location_id").agg(F.count(F.lit(1)).alias("trips"))
    zones = i.raw_zones.select(F.col("LocationID").cast("long").alias("location_id")).distinct()
    return counts.join(F.broadcast(zones), "location_id", "left_anti").select("role", "location_id", "trips")


def trips_outside_zones(spark: SparkSession, folder: str) -> DataFrame:
    """Landed bike rows whose start or end lies outside every zone, per role and station."""
    i = load(spark, folder)
    b = i.bike
    v = b.select(F.explode(F.array(
        F.struct(F.lit("start").alias("role"), F.col("start_station_id").alias("station_id"),
                 F.col("start_region").isNull().alias("outside")),
        F.struct(F.lit("end").alias("role"), F.col("end_station_id").alias("station_id"),
                 F.col("end_region").isNull().alias("outside")),
    )).alias("v")).select("v.*").filter("outside")
    return v.groupBy("role", "station_id").agg(F.count(F.lit(1)).alias("trips"))


def validate_zone_geometry(spark: SparkSession, folder: str) -> DataFrame:
    """Per zone shape record and failed rule: open rings, short rings, no geometry and
    stored area or perimeter more than 1% away from the geometry's own."""
    i = load(spark, folder)
    z = i.raw_zones
    ring_open = F.exists("rings", lambda r: (F.size(r) > 0) & (
        (r[0]["x"] != r[F.size(r) - 1]["x"]) | (r[0]["y"] != r[F.size(r) - 1]["y"])))
    too_few = F.exists("rings", lambda r: F.size(r) < 4)
    no_geom = F.coalesce(F.size("rings"), F.lit(0)) <= 0
    area = geo.rings_area(F.col("rings"))
    perim = geo.rings_perimeter(F.col("rings"))
    m = z.select("OBJECTID", "LocationID", "Shape_Area", "Shape_Leng",
                 F.coalesce(ring_open, F.lit(False)).alias("ring_not_closed"),
                 F.coalesce(too_few, F.lit(False)).alias("too_few_vertices"),
                 no_geom.alias("no_geometry"),
                 area.alias("area"), perim.alias("perimeter"))
    def row(rule: str, stated, computed):
        return F.struct(F.lit(rule).alias("rule"), stated.cast("double").alias("stated"),
                        computed.cast("double").alias("computed"))

    null = F.lit(None).cast("double")
    checks = F.array(
        F.when(F.col("ring_not_closed"), row("ring_not_closed", null, null)),
        F.when(F.col("too_few_vertices"), row("too_few_vertices", null, null)),
        F.when(F.col("no_geometry"), row("no_geometry", null, null)),
        F.when(F.abs(F.col("Shape_Area") - F.col("area")) > 0.01 * F.col("area"),
               row("area_mismatch", F.col("Shape_Area"), F.col("area"))),
        F.when(F.abs(F.col("Shape_Leng") - F.col("perimeter")) > 0.01 * F.col("perimeter"),
               row("length_mismatch", F.col("Shape_Leng"), F.col("perimeter"))))
    return m.select("OBJECTID", "LocationID", F.explode(F.filter(checks, lambda x: x.isNotNull())).alias("f")) \
        .select("OBJECTID", "LocationID", "f.rule", "f.stated", "f.computed")
