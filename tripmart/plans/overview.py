"""The trips as a whole: stations, map tiles, refunded charges, and what reaches the trip fact."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tripmart import schemas
from tripmart.functions.time import nan_to_null, parse_trip_time
from tripmart.jobs import landing
from tripmart.operators import spatial
from tripmart.operators.rows import spread
from tripmart.plans.inputs import load
from tripmart.plans.pairs import ROUTE
from tripmart.plans.routes import exact_medians
from tripmart.session import scratch_path
from tripmart.sinks.warehouse import Warehouse

#: The deepest zoom level of the trip map, and the latitude where its square ends.
DEEPEST, LAST_LATITUDE = 16, 85.05


def _ends(bike: DataFrame, columns: dict[str, tuple[str, str]]) -> DataFrame:
    """Two rows for each trip: its start and its end, with ``role``."""
    return bike.select(F.explode(F.array(*[
        F.struct(F.lit(role).alias("role"), *[F.col(source[k]).alias(name) for name, source in columns.items()])
        for k, role in enumerate(("start", "end"))])).alias("x")).select("x.*")


# Stations -------------------------------------------------------------------------------

def stations(bike: DataFrame, index: spatial.GridIndex) -> DataFrame:
    """One row per docking station id of landed trips: its commonest name, how many names it
    has, the median of its positions, the zone of that point, and when it was in use."""
    both = {"station_id": ("start_station_id", "end_station_id"), "name": ("start_station_name", "end_station_name"),
            "lat": ("start_lat", "end_lat"), "lng": ("start_lng", "end_lng"), "at": ("started_at", "ended_at")}
    ends = _ends(bike, both).where("station_id is not null")
    use = ends.groupBy("station_id").agg(F.min(F.to_date("at")).alias("first_date"), F.max(F.to_date("at")).alias("last_date"),
                                         F.count(F.lit(1)).alias("endpoints"))
    named = ends.groupBy("station_id", "name").agg(F.count("name").alias("n")).groupBy("station_id").agg(
        F.min(F.when(F.col("name").isNotNull(), F.struct(-F.col("n"), "name")))["name"].alias("station_name"), F.count("name").alias("names"))
    places = [exact_medians(ends, ["station_id"], c, keep_empty=True).withColumnRenamed("median", c) for c in ("lat", "lng")]
    whole = use.join(named, "station_id").join(places[0], "station_id").join(places[1], "station_id")
    return spatial.with_zone_id(whole, index, "lng", "lat", "zone").select(
        "station_id", "station_name", "names", "lat", "lng", "zone", "first_date", "last_date", "endpoints")


def station_dimension(spark: SparkSession, folder: str) -> DataFrame:
    """The mart table ``station``, which a rerun replaces."""
    i, wh = load(spark, folder), Warehouse(spark, scratch_path(spark, "stations"))
    wh.overwrite(stations(i.bike, i.index), "mart", "station")
    return wh.read("mart", "station")


# Map tiles ------------------------------------------------------------------------------

def map_tiles(bike: DataFrame, deepest: int = DEEPEST) -> DataFrame:
    """Trip starts and ends per tile of the web map at each zoom level up to ``deepest``.

    Points are counted in the smallest tiles first. Each larger tile is the sum of those
    inside it, so the levels above cost as much as there are tiles, not trips."""
    points = _ends(bike, {"lat": ("start_lat", "end_lat"), "lng": ("start_lng", "end_lng")}).where(
        (F.col("lng") >= -180) & (F.col("lng") < 180) & (F.abs("lat") <= LAST_LATITUDE))
    side, lat = float(1 << deepest), F.radians("lat")
    x = F.floor(side * (F.col("lng") + 180) / 360)
    y = F.floor(side * (1 - F.ln(F.tan(lat) + 1 / F.cos(lat)) / F.pi()) / 2)
    tiles = points.groupBy("role", x.alias("x"), y.alias("y")).agg(F.count(F.lit(1)).alias("n"))
    up = tiles.withColumn("zoom", F.explode(F.sequence(F.lit(0), F.lit(deepest))))
    return up.groupBy("role", "zoom", *[F.expr(f"cast(shiftright({c}, {deepest} - zoom) as int)").alias(f"tile_{c}") for c in "xy"]).agg(
        F.sum("n").alias("trips"))


def trip_map_tiles(spark: SparkSession, folder: str) -> DataFrame:
    return map_tiles(load(spark, folder).raw_bike)


# Refunds --------------------------------------------------------------------------------

def net_of_refunds(taxi: DataFrame) -> DataFrame:
    """Taxi rows without the charges that were refunded and their refunds.

    A refund (a negative total) cancels one row with the opposite amounts that is equal
    otherwise. Both kinds are counted side by side, so only equal rows meet, and as many
    cancel as there are of the rarer kind. ``open_refund`` marks refunds without a charge."""
    refund = F.coalesce(F.col("total_amount") < 0, F.lit(False))

    def amount(name: str) -> Column:
        value = nan_to_null(F.col(name))
        # Adding 0 makes a negative zero equal to zero.
        return (F.when(refund, -value).otherwise(value) + F.lit(0.0)).alias(name)

    doubles = [f.name for f in schemas.RAW_TAXI.fields if f.dataType.simpleString() == "double" and f.name not in schemas.TAXI_MONEY]
    rows = taxi.withColumns({c: nan_to_null(F.col(c)) for c in doubles}).select(
        *[amount(c) if c in schemas.TAXI_MONEY else F.col(c) for c in schemas.RAW_TAXI.names], refund.alias("_refund"))
    counts = rows.groupBy(*schemas.RAW_TAXI.names).agg(F.sum(F.when(F.col("_refund"), -1).otherwise(1)).alias("left"))
    left = counts.where("left <> 0").withColumn("_copy", F.explode(F.sequence(F.lit(1).cast("long"), F.abs("left"))))
    open_refund = F.col("left") < 0
    return left.select(*[F.when(open_refund, -F.col(c)).otherwise(F.col(c)).alias(c) if c in schemas.TAXI_MONEY else F.col(c)
                         for c in schemas.RAW_TAXI.names], open_refund.alias("open_refund"))


# Coverage of the trip fact --------------------------------------------------------------

def trip_fact_coverage(spark: SparkSession, folder: str) -> DataFrame:
    """Trips per mode, zone and outcome: whether they reach the trip fact, and why not."""
    i = load(spark, folder)
    checked = landing.bike_checks(spatial.assign_trip_zones(spread(i.raw_bike), i.index))
    rides = checked.select(F.to_date(parse_trip_time("started_at")).alias("date"), F.col("start_region").cast("long").alias(ROUTE[0]),
                           F.col("end_region").cast("long").alias(ROUTE[1]), (F.col("__bad_time") | F.col("__too_long")).alias("rejected"))
    # Equal rides are counted before they are joined, so a busy route is a few rows.
    rides = rides.groupBy("date", *ROUTE, "rejected").agg(F.count(F.lit(1)).alias("trips"))
    taxis = i.raw_taxi.groupBy(F.col("PULocationID").cast("long").alias(ROUTE[0]), F.col("DOLocationID").cast("long").alias(ROUTE[1])).agg(
        F.count(F.lit(1)).alias("trips"))
    days = i.weather.select("date", F.lit(True).alias("weather")).distinct()
    judged = rides.join(days, "date", "left").join(taxis.select(*ROUTE, F.lit(True).alias("partner")), ROUTE, "left").withColumn(
        "outcome", F.when(F.col("rejected"), "rejected").when(F.col(ROUTE[0]).isNull() | F.col(ROUTE[1]).isNull(), "no_zone")
        .when(F.col("weather").isNull(), "no_weather").when(F.col("partner").isNull(), "no_partner").otherwise("paired"))
    paired = judged.where("outcome = 'paired'").select(*ROUTE, F.lit(True).alias("partner")).distinct()
    taxis = taxis.join(paired, ROUTE, "left").withColumn("outcome", F.when(F.col("partner"), "paired").otherwise("no_partner"))
    both = [df.select(F.lit(mode).alias("mode"), F.col(ROUTE[0]).cast("int").alias("zone"), "outcome", "trips")
            for mode, df in (("bike", judged), ("taxi", taxis))]
    return both[0].unionByName(both[1]).groupBy("mode", "zone", "outcome").agg(F.sum("trips").alias("trips"))
